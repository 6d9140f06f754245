"""Imports into the keyed store and the twelve-tag member profile."""

from __future__ import annotations

from pyspark.sql import functions as F

from tagloom.operators import backfill
from tagloom.operators.rules import rules_to_entries
from tagloom.plans import profile, reports
from tagloom.plans.tables import read_table
from tagloom.session import fresh_folder


def test_import_users(spark, small):
    users = reports.imported_users_report(spark, small)
    members = read_table(spark, small, "members").where("id is not null")
    assert users.count() == users.select("id").distinct().count() == members.select("id").distinct().count()
    expected = members.select(
        F.col("id").cast("string").alias("id"),
        backfill.skewed_code(F.col("id"), 42, "edu", 1, 7, 10).alias("edu"),
        backfill.skewed_code(F.col("id"), 42, "nation", 0, 6, 10).alias("nation"),
        backfill.uniform_code(F.col("id"), 42, "nativePlace", 1, 6).alias("nativePlace"),
    ).distinct()
    assert sorted(map(tuple, users.select("id", "edu", "nation", "nativePlace").collect())) == sorted(map(tuple, expected.collect()))
    once = members.groupBy("id").count().where("count = 1").select(F.col("id").cast("string").alias("id"))
    src = members.select(F.col("id").cast("string").alias("id"), "gender", "birthday").join(once, "id")
    got = users.join(once, "id").select("id", "gender", "birthday")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, src.collect()), key=str)
    again = reports.imported_users_report(spark, small)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, users.collect()), key=str)


def test_profile_build_and_export(spark, tiny):
    root = fresh_folder(spark, "keyed-test")
    entries = rules_to_entries(read_table(spark, tiny, "tag_rules"))
    members = read_table(spark, tiny, "members")
    orders = read_table(spark, tiny, "member_orders")
    built = profile.build_member_profile(spark, members, orders, entries, root, "2026-07-01")
    rows = built.collect()
    assert len(rows) == len({r["userId"] for r in rows})
    by_user = {r["userId"]: r for r in rows}
    assert {r["gender"] for r in rows} <= {"male", "female", None}
    once = {str(r["id"]) for r in members.where("id is not null").groupBy("id").count().where("count = 1").collect()}
    gender = {str(r["userId"]): r["gender"] for r in reports.gender_tag_report(spark, tiny).collect()}
    assert all(by_user[u]["gender"] == g for u, g in gender.items() if u in once)
    # Every member-table tag equals its own tag job run over the imported users.
    from tagloom.operators import tags as tag_ops

    imported = profile.prepared_users(members)
    for column in tag_ops.CODE_TAG_JOBS:
        single = tag_ops.code_tag(imported.select("id", column), entries, column, on_missing="null").collect()
        assert all(by_user[str(r["userId"])][column] == r[column] for r in single), column
    ages = tag_ops.age_range_tag(imported.select("id", "birthday"), entries).collect()
    assert all(by_user[str(r["userId"])]["ageRange"] == r["ageRange"] for r in ages)
    cycle = {str(r["userId"]): r["consumerCycle"] for r in reports.consume_cycle_tag_report(spark, tiny).collect()}
    assert all(by_user[u]["consumerCycle"] == c for u, c in cycle.items())
    pay = {str(r["userId"]): r["payment"] for r in reports.payment_type_tag_report(spark, tiny).collect()}
    assert all(by_user[u]["payment"] == p for u, p in pay.items())
    exported = profile.export_profile(spark, root).collect()
    assert {r["userId"] for r in exported} <= set(by_user)
    assert all(any(r[c] is not None for c in profile.TAG_COLUMNS) for r in exported)
    rebuilt = profile.build_member_profile(spark, members, orders, entries, fresh_folder(spark, "keyed-test"), "2026-07-01")
    assert sorted(map(tuple, rebuilt.drop("rfm").collect()), key=str) == sorted(map(tuple, built.drop("rfm").collect()), key=str)
