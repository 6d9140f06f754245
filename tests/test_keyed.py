"""Keyed wide table: upsert and column reads."""

from __future__ import annotations

import pytest

from tagloom.session import fresh_folder
from tagloom.sources import keyed


def test_upsert_cases(spark):
    root = fresh_folder(spark, "keyed-test")
    old = spark.createDataFrame([("1", "m", "a"), ("2", "f", "b"), ("3", "m", None)], "userId string, gender string, marriage string")
    keyed.upsert_keyed(spark, root, "t", "f", old, "userId")
    upd = spark.createDataFrame([("2", None, "x"), ("4", "c", "y")], "userId string, marriage string, job string")
    merged = keyed.upsert_keyed(spark, root, "t", "f", upd, "userId")
    got = {r["userId"]: (r["gender"], r["marriage"], r["job"]) for r in merged.collect()}
    assert got == {"1": ("m", "a", None), "2": ("f", None, "x"), "3": ("m", None, None), "4": (None, "c", "y")}
    again = keyed.upsert_keyed(spark, root, "t", "f", upd, "userId")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.select(*again.columns).collect()))
    with pytest.raises(keyed.KeyConflictError):
        keyed.upsert_keyed(spark, root, "t", "f", spark.createDataFrame([(None, "z")], "userId string, job string"), "userId")
    with pytest.raises(keyed.KeyConflictError):
        keyed.upsert_keyed(spark, root, "t", "f", spark.createDataFrame([("9", "z"), ("9", "w")], "userId string, job string"), "userId")
    latest = keyed.read_keyed(spark, root, "t", "f")
    assert latest.count() == 4


def test_read_columns(spark):
    root = fresh_folder(spark, "keyed-test")
    rows = spark.createDataFrame([(1, "m", None), (2, None, "x"), (3, None, None)], "id long, gender string, job string")
    keyed.upsert_keyed(spark, root, "u", "d", rows, "id")
    got = {r["id"]: (r["gender"], r["nickname"]) for r in keyed.read_keyed_columns(spark, root, "u", "d", ["id", "gender", "nickname"]).collect()}
    assert got == {"1": ("m", None)}
    empty = keyed.read_keyed_columns(spark, root, "missing", "d", ["id", "x"])
    assert empty.count() == 0 and empty.columns == ["id", "x"]


def test_latest_by_and_null_as_empty(spark):
    root = fresh_folder(spark, "keyed-test")
    rows = spark.createDataFrame([("1", "a", 1), ("1", "b", 2), ("2", None, 1)], "id string, v string, ts int")
    merged = keyed.upsert_keyed(spark, root, "t", "f", rows, "id", latest_by="ts")
    assert sorted((r["id"], r["v"]) for r in merged.collect()) == [("1", "b"), ("2", None)]
    got = keyed.read_keyed_columns(spark, root, "t", "f", ["id", "v", "ts"], null_as_empty=True).collect()
    assert sorted((r["id"], r["v"]) for r in got) == [("1", "b"), ("2", "")]


def test_bucketed_versions_skip_the_old_side_shuffle(spark):
    root = fresh_folder(spark, "keyed-test")
    old = spark.range(200).selectExpr("cast(id as string) as k", "'a' as x")
    keyed.upsert_keyed(spark, root, "b", "f", old, "k", buckets=4)
    new = spark.range(150, 300).selectExpr("cast(id as string) as k", "'b' as y")
    stored = keyed.read_keyed(spark, root, "b", "f")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = keyed.merge_by_key(stored, keyed.stringify(new), "k")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") == 1
    merged = keyed.upsert_keyed(spark, root, "b", "f", new, "k", buckets=4)
    got = {r["k"]: (r["x"], r["y"]) for r in merged.collect()}
    assert len(got) == 300 and got["10"] == ("a", None) and got["160"] == ("a", "b") and got["250"] == (None, "b")
    assert keyed.read_keyed(spark, root, "b", "f").count() == 300
