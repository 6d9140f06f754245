"""Command line: run a rule-driven job, build the profile, or write a report.

    python -m tagloom job --rules /data/tag_rules.parquet --id 16 --keyed-root /warehouse/keyed \\
        --as-of 2026-07-01 [--path /data/resolver/2026-03/=/landing/log] [--table ods.resolver_log=ods.log]
    python -m tagloom profile --tables /data/tables --keyed-root /warehouse/keyed --as-of 2026-07-01
    python -m tagloom ingest --servers broker:9092 --topic resolver --to ods.resolver_stream --checkpoint /checkpoints/ingest
    python -m tagloom report top-clients --tables /data/tables --out /reports/top_clients --format parquet

The session comes from ``SparkSession.builder.getOrCreate()``, so
``spark-submit`` settings (master, memory, ``spark.checkpoint.dir``) apply.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession

from tagloom.operators.rules import rules_to_entries
from tagloom.plans import model_reports, profile, reports
from tagloom.plans.jobs import JobEnvironment, run_rule_job
from tagloom.plans.tables import read_table
from tagloom.streaming import logs as stream_logs
from tagloom.streaming import reports as stream_reports

REPORTS = {
    "top-clients": reports.top_clients_report,
    "hourly-volume": reports.hourly_volume_report,
    "top-domains": reports.top_domains_report,
    "cohort-retention": reports.cohort_retention_report,
    "order-quality": reports.order_quality_report,
    "audience-sizes": reports.audience_sizes_report,
    "duplicate-check": reports.duplicate_check_report,
    "distinct-clients": reports.distinct_clients_report,
    "approx-distinct-clients": reports.approx_distinct_clients_report,
    "dedup-log": reports.dedup_report,
    "parsed-envelopes": stream_reports.parsed_envelopes_report,
    "rule-validation": reports.rule_validation_report,
    "rule-entries": reports.rule_entries_report,
    "consume-cycle": reports.consume_cycle_tag_report,
    "payment-type": reports.payment_type_tag_report,
    "age-range": reports.age_range_tag_report,
    "rfm-metrics": reports.rfm_metrics_report,
    "rfm-scores": reports.rfm_scores_report,
    "rfm-quintile-scores": reports.rfm_quintile_scores_report,
    "rfm-quintiles": reports.rfm_quintiles_report,
    "rfm-quintile-segment": reports.rfm_quintile_segment_report,
    "rfm-segment": reports.rfm_segment_report,
    "passenger-survival": model_reports.passenger_survival_report,
    "house-prices": model_reports.house_price_report,
    "flower-k-sweep": model_reports.flower_k_sweep_report,
    "model-figures": model_reports.model_figures_report,
    "repurchase": model_reports.repurchase_report,
    "unseen-items": model_reports.unseen_items_report,
    "ratings": model_reports.rating_recommender_report,
}


def _pairs(values: list[str] | None) -> dict[str, str]:
    out = {}
    for v in values or []:
        k, sep, target = v.partition("=")
        if not sep:
            raise SystemExit(f"expected FROM=TO, got {v!r}")
        out[k] = target
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tagloom")
    sub = parser.add_subparsers(dest="command", required=True)

    job = sub.add_parser("job", help="run one job as its rule row directs")
    job.add_argument("--rules", required=True, help="rule table (Parquet)")
    job.add_argument("--id", type=int, required=True)
    job.add_argument("--keyed-root", required=True)
    job.add_argument("--as-of")
    job.add_argument("--now", type=int)
    job.add_argument("--seed", type=int, default=42)
    job.add_argument("--on-missing", default="error", choices=["error", "null", "drop"])
    job.add_argument("--path", action="append", help="rule hdfsAddress=actual path")
    job.add_argument("--table", action="append", help="rule tableName=actual catalog table")
    job.add_argument(
        "--database", action="append", nargs=2, metavar=("RULE_URL", "URL"),
        help="JDBC url to read instead of a rule's own (user and password from SOURCE_USER, SOURCE_PASSWORD)",
    )
    job.add_argument("--database-driver", help="their driver class")
    job.add_argument("--sink-url", help="JDBC url that database sinks write to (user and password from SINK_USER, SINK_PASSWORD)")
    job.add_argument("--sink-driver", help="its driver class")

    ingest = sub.add_parser("ingest", help="append resolver messages to a table as they arrive")
    source = ingest.add_mutually_exclusive_group(required=True)
    source.add_argument("--servers", help="message broker (needs --topic)")
    source.add_argument("--landing", help="folder where envelopes land as Parquet files")
    ingest.add_argument("--topic")
    ingest.add_argument("--to", required=True, help="target catalog table")
    ingest.add_argument("--checkpoint", required=True)
    ingest.add_argument("--trigger-seconds", type=int, default=10)
    ingest.add_argument("--max-records", type=int, help="most broker messages in one batch")
    ingest.add_argument("--once", action="store_true", help="stop when all that is there has been taken")

    prof = sub.add_parser("profile", help="build the member profile from a folder of tables")
    prof.add_argument("--tables", required=True)
    prof.add_argument("--keyed-root", required=True)
    prof.add_argument("--as-of", required=True)
    prof.add_argument("--seed", type=int, default=42)

    rep = sub.add_parser("report", help="write or show a ready-made report")
    rep.add_argument("name", choices=sorted(REPORTS))
    rep.add_argument("--tables", required=True)
    rep.add_argument("--out", help="output folder; without it the first rows are shown")
    rep.add_argument("--format", default="parquet")
    rep.add_argument("--show", type=int, default=20)

    args = parser.parse_args(argv)
    if args.command == "ingest" and args.servers and not args.topic:
        parser.error("--servers needs --topic")
    spark = SparkSession.builder.appName(f"tagloom-{args.command}").getOrCreate()

    if args.command == "job":
        env = JobEnvironment(
            keyed_root=args.keyed_root,
            paths=_pairs(args.path),
            tables=_pairs(args.table),
            now=args.now,
            seed=args.seed,
            on_missing=args.on_missing,
        )
        login = {"user": os.environ.get("SOURCE_USER"), "password": os.environ.get("SOURCE_PASSWORD")}
        for rule_url, url in args.database or []:
            env.databases[rule_url] = {"url": url, "driver": args.database_driver, **login}
        if args.sink_url:
            login = {"user": os.environ.get("SINK_USER"), "password": os.environ.get("SINK_PASSWORD")}
            env.sink_database = {"url": args.sink_url, "driver": args.sink_driver, **login}
        if args.as_of:
            env.as_of = args.as_of
        result = run_rule_job(spark, spark.read.parquet(args.rules), args.id, env)
        if result is not None:
            result.show(20, truncate=False)
    elif args.command == "ingest":
        if args.landing:
            envelopes = stream_logs.envelope_file_stream(spark, args.landing)
        else:
            envelopes = stream_logs.broker_stream(spark, args.servers, args.topic, max_offsets_per_trigger=args.max_records)
        stream_logs.start_log_ingest(envelopes, args.to, args.checkpoint, args.trigger_seconds, args.once).awaitTermination()
    elif args.command == "profile":
        entries = rules_to_entries(read_table(spark, args.tables, "tag_rules"))
        built = profile.build_member_profile(
            spark,
            read_table(spark, args.tables, "members"),
            read_table(spark, args.tables, "member_orders"),
            entries,
            args.keyed_root,
            args.as_of,
            args.seed,
        )
        built.show(20, truncate=False)
    else:
        df = REPORTS[args.name](spark, args.tables)
        if args.out:
            df.write.mode("errorifexists").format(args.format).save(args.out)
        else:
            df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
