"""The rule-driven job runner: read the source a rule row names, transform, write its sink.

A rule row's ``input_source_rule`` picks the source (``inType`` = hdfs, hive,
hbase or mysql, any case) and ``output_source_rule`` the sink (``outType`` =
hive, hbase or mysql; an empty section saves nothing).  The ``hbase`` type is
served by the keyed Parquet store in :mod:`tagloom.sources.keyed`.

Rule rows name production addresses; a :class:`JobEnvironment` maps them onto
the deployment (file paths, database connections, the keyed-table root)
without editing the rule table.  Option values are never logged.
"""

from __future__ import annotations

import re
import logging
import time
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.dates import today_utc
from tagloom.operators import logs, rfm, rules, tags
from tagloom.plans import profile
from tagloom.sources import catalog, files, jdbc, keyed

log = logging.getLogger("tagloom.jobs")


class RuleError(ValueError):
    """A rule row that cannot run: unknown source or sink, or a missing key."""


@dataclass
class JobEnvironment:
    """Where a rule row's named sources and sinks live in this deployment.

    ``paths`` maps a rule's ``hdfsAddress`` to the path to read; ``databases``
    maps a rule's JDBC ``url`` to connection options (``url``, ``user``,
    ``password``, ``driver``); ``sink_database`` gives the connection of the
    ``mysql`` sink; ``tables`` maps a rule's catalog ``tableName`` to the
    table to write.
    """

    keyed_root: str
    paths: dict[str, str] = field(default_factory=dict)
    tables: dict[str, str] = field(default_factory=dict)
    databases: dict[str, dict[str, str]] = field(default_factory=dict)
    sink_database: dict[str, str] | None = None
    as_of: str = field(default_factory=today_utc)
    now: int | None = None
    seed: int = 42
    on_missing: str = "error"


def read_source(spark: SparkSession, src: dict[str, str], env: JobEnvironment) -> DataFrame:
    kind = src.get("inType", "").lower()
    if kind == "hdfs":
        path = env.paths.get(src["hdfsAddress"], src["hdfsAddress"])
        options = {k: v for k, v in src.items() if k not in files.RULE_ONLY_KEYS}
        return files.scan_files(spark, path, src["format"], options)
    if kind == "hive":
        sql = src["hiveSql"]
        if env.tables:
            # One pass over the text: a name that another was mapped to is not mapped again.
            names = "|".join(map(re.escape, sorted(env.tables, key=len, reverse=True)))
            sql = re.sub(rf"(?<![\w.`])(?:{names})(?![\w.`])", lambda found: env.tables[found[0]], sql)
        return catalog.scan_catalog_sql(spark, sql)
    if kind == "hbase":
        fields = [f.strip() for f in src["selectFieldNames"].split(",") if f.strip()]
        return keyed.read_keyed_columns(spark, env.keyed_root, src["hbaseTable"], src["family"], fields)
    if kind == "mysql":
        # A mapped database brings its own connection and credentials; the
        # rule's are used only when the url is not mapped.
        conn = env.databases.get(src["url"])
        if conn is None:
            conn = {k: src[k] for k in ("url", "driver", "user", "password") if k in src}
        return jdbc.scan_jdbc(
            spark,
            conn["url"],
            src["dbtable"],
            driver=conn.get("driver"),
            user=conn.get("user"),
            password=conn.get("password"),
            partition_column=conn.get("partitionColumn", src.get("partitionColumn")),
            num_partitions=int(src.get("numPartitions", 8)),
            lower_bound=int(src["lowerBound"]) if "lowerBound" in src else None,
            upper_bound=int(src["upperBound"]) if "upperBound" in src else None,
        )
    raise RuleError("unknown source type")


def write_sink(
    spark: SparkSession,
    df: DataFrame,
    dst: dict[str, str],
    env: JobEnvironment,
    latest_by: str | None = None,
) -> None:
    """Write the job's result where the sink section says; ``latest_by`` resolves repeated
    keys for the keyed sink (the row with the greatest value of that column wins)."""
    kind = dst.get("outType", "").lower()
    if kind == "hive":
        catalog.save_to_catalog(df, env.tables.get(dst["tableName"], dst["tableName"]), dst["saveMode"])
    elif kind == "hbase":
        keyed.upsert_keyed(
            spark, env.keyed_root, dst["hbaseTable"], dst["family"], df, dst["RowKey"], latest_by=latest_by
        )
    elif kind == "mysql":
        if env.sink_database is None:
            raise RuleError("the mysql sink needs a connection in the job environment")
        conn = env.sink_database
        jdbc.write_jdbc(
            df, conn["url"], dst["tableName"], dst["saveMode"],
            driver=conn.get("driver"), user=conn.get("user"), password=conn.get("password"),
        )
    else:
        raise RuleError("unknown sink type")


Transform = Callable[[SparkSession, DataFrame, "rules.RuleBook", JobEnvironment, int], "DataFrame | None"]


def _code_tag_transform(column: str) -> Transform:
    def run(spark, df, entries, env, job_id):
        return tags.code_tag(df, entries, column, on_missing=env.on_missing, job_id=job_id)

    return run


def _top_clients(spark, df, entries, env, job_id):
    rule = rules.rule_section(entries, job_id, "rule")
    return logs.top_clients(df, int(rule.get("topN", "10")))


def _orders(spark, df, entries, env, job_id):
    now = env.now if env.now is not None else int(time.time())
    return profile.prepared_orders(df, now, env.seed)


TRANSFORMS: dict[int, Transform] = {
    1: lambda spark, df, entries, env, job_id: logs.log_import_rows(df),
    2: _top_clients,
    3: lambda spark, df, entries, env, job_id: df,
    4: lambda spark, df, entries, env, job_id: profile.prepared_users(df, env.seed),
    5: lambda spark, df, entries, env, job_id: df,
    6: _orders,
    **{job: _code_tag_transform(col) for col, job in tags.CODE_TAG_JOBS.items()},
    15: lambda spark, df, entries, env, job_id: tags.age_range_tag(df, entries, job_id),
    16: lambda spark, df, entries, env, job_id: tags.consume_cycle_tag(df, entries, env.as_of, job_id),
    17: lambda spark, df, entries, env, job_id: tags.payment_type_tag(df, entries, env.on_missing, job_id),
    18: lambda spark, df, entries, env, job_id: rfm.rfm_segment_tag(df, entries, env.as_of, seed=env.seed, job_id=job_id),
    37: lambda spark, df, entries, env, job_id: df,
}

# Jobs whose result is one tag per member: a member on several result rows
# keeps its greatest label in the profile, as a profile cell holds one value.
TAG_JOBS = frozenset(range(7, 19))


def run_rule_job(
    spark: SparkSession,
    rule_table: DataFrame,
    job_id: int,
    env: JobEnvironment,
    transforms: dict[int, Transform] | None = None,
) -> DataFrame:
    """Run job ``job_id`` as its rule row directs and return the transformed table.

    The row is validated first; a problem fails the job with the problem's
    name only.  The result is written to the sink unless the sink section is
    empty.
    """
    transforms = transforms or TRANSFORMS
    row = rule_table.where(F.col("id") == job_id)
    checks = rules.validate_rule_rows(row).collect()
    if not checks:
        raise RuleError(f"no rule row with id {job_id}")
    if checks[0]["problem"] is not None:
        raise RuleError(f"rule {job_id}: {checks[0]['problem']}")
    if job_id not in transforms:
        raise RuleError(f"no transform registered for job {job_id}")
    entries = rules.RuleBook(rules.rules_to_entries(row))
    src = entries.section(job_id, "input_source_rule")
    dst = entries.section(job_id, "output_source_rule")
    log.info("job %s: %s -> %s", job_id, src.get("inType"), dst.get("outType", "none"))
    source = read_source(spark, src, env)
    result = transforms[job_id](spark, source, entries, env, job_id)
    if result is not None and dst:
        latest_by = result.columns[1] if job_id in TAG_JOBS else None
        write_sink(spark, result, dst, env, latest_by=latest_by)
    return result
