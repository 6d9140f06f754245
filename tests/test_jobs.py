"""The rule-driven runner end to end over a keyed store, and its refusals."""

from __future__ import annotations

import pytest

from tagloom.plans.jobs import JobEnvironment, RuleError, run_rule_job
from tagloom.plans.tables import read_table
from tagloom.session import fresh_folder
from tagloom.sources import keyed


def test_job_16_over_keyed_orders(spark, small):
    rules = read_table(spark, small, "tag_rules")
    root = fresh_folder(spark, "keyed-test")
    orders = read_table(spark, small, "member_orders").dropDuplicates(["id"])
    keyed.upsert_keyed(spark, root, "tbl_orders", "detail", orders, "id")
    env = JobEnvironment(keyed_root=root, as_of="2026-07-01")
    result = run_rule_job(spark, rules, 16, env).collect()
    profile = keyed.read_keyed_columns(spark, root, "tbl_profile", "user", ["userId", "consumerCycle"]).collect()
    assert len(result) == len(profile) > 0
    assert {r["consumerCycle"] for r in profile} <= {
        "7 days", "2 weeks", "1 month", "2 months", "3 months", "4 months", "5 months", "6 months", "over 6 months"}


def test_refusals(spark, small):
    rules = read_table(spark, small, "tag_rules")
    env = JobEnvironment(keyed_root=fresh_folder(spark, "keyed-test"))
    with pytest.raises(RuleError, match="unknown source"):
        run_rule_job(spark, rules, 40, env)
    with pytest.raises(RuleError, match="missing source"):
        run_rule_job(spark, rules, 41, env)
    with pytest.raises(RuleError, match="no rule row"):
        run_rule_job(spark, rules, 999, env)


def test_jobs_1_and_2_through_catalog(spark, small):
    from tagloom.operators.logs import top_clients
    from tagloom.sources import files

    rules = read_table(spark, small, "tag_rules")
    log = read_table(spark, small, "dns_log")
    csv = fresh_folder(spark, "resolver-csv")
    files.write_csv(log.repartition(3), csv)
    spark.sql("DROP TABLE IF EXISTS ods.resolver_log")
    env = JobEnvironment(keyed_root=fresh_folder(spark, "keyed-test"), paths={"/data/resolver/2026-03/": csv})
    imported = run_rule_job(spark, rules, 1, env)
    assert "time" not in imported.columns and imported.columns[0] == "id"
    assert spark.table("ods.resolver_log").count() == log.count()
    top = run_rule_job(spark, rules, 2, env).collect()
    expected = top_clients(log, 10).collect()
    assert [tuple(r) for r in top] == [tuple(r) for r in expected]


def test_tag_job_with_repeated_member_ids(spark, small):
    from tagloom.plans import profile

    rules = read_table(spark, small, "tag_rules")
    root = fresh_folder(spark, "keyed-test")
    # Made-up users.  The keyed users table holds one row per id, so repeated
    # member ids reach the profile sink only from other sources; the direct
    # write_sink call below covers that case.
    users = spark.createDataFrame([("1", "1"), ("2", "2")], "id string, gender string")
    keyed.upsert_keyed(spark, root, *profile.USERS, users, "id")
    env = JobEnvironment(keyed_root=root, on_missing="null")
    out = run_rule_job(spark, rules, 7, env).collect()
    assert sorted((r["userId"], r["gender"]) for r in out) == [("1", "male"), ("2", "female")]
    from tagloom.plans.jobs import write_sink

    write_sink(spark, spark.createDataFrame([("5", "a"), ("5", "b")], "userId string, gender string"),
               {"outType": "hbase", "hbaseTable": "tbl_profile", "family": "user", "RowKey": "userId"}, env, latest_by="gender")
    got = {r["userId"]: r["gender"] for r in keyed.read_keyed_columns(spark, root, "tbl_profile", "user", ["userId", "gender"]).collect()}
    assert got["5"] == "b" and got["1"] == "male"
