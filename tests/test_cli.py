"""The command line runs a report into a folder and a rule job against a keyed store."""

from __future__ import annotations

from tagloom import cli
from tagloom.plans.tables import read_table
from tagloom.session import fresh_folder, fresh_name
from tagloom.sources import keyed
from tagloom.streaming.logs import parse_envelopes


def test_report_to_folder(spark, small):
    out = fresh_folder(spark, "cli-test")
    assert cli.main(["report", "top-clients", "--tables", small, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10


def test_rule_job(spark, small):
    root = fresh_folder(spark, "cli-test")
    orders = read_table(spark, small, "member_orders").dropDuplicates(["id"])
    keyed.upsert_keyed(spark, root, "tbl_orders", "detail", orders, "id")
    rules = f"{small}/tag_rules.parquet"
    assert cli.main(["job", "--rules", rules, "--id", "17", "--keyed-root", root, "--on-missing", "null"]) == 0
    got = keyed.read_keyed_columns(spark, root, "tbl_profile", "user", ["userId", "payment"])
    assert got.count() > 0


def test_ingest_from_landing_folder(spark, small):
    landing, table = fresh_folder(spark, "landing-test"), fresh_name("cli_ingest")
    envelopes = read_table(spark, small, "log_envelopes")
    envelopes.write.parquet(landing)
    command = ["ingest", "--landing", landing, "--to", table, "--checkpoint", fresh_folder(spark, "ckpt-test"), "--once"]
    assert cli.main(command) == 0
    assert spark.table(table).count() == parse_envelopes(envelopes).count()
