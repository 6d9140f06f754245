"""Code lookups, range bands, consumption cycle and payment ranking on small built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tagloom.operators import tags
from tagloom.operators.lookup import label_codes, tag_by_bands
from tagloom.operators.rules import rules_to_entries

RULES = "id long, rule string, input_source_rule string, output_source_rule string"


def rule_entries(spark):
    rows = [
        (7, "1=male\n2=female", None, None),
        (15, "1950s=19500101-19591231\n1960s=19600101-19691231", None, None),
        (16, "7 days=0-7\n2 weeks=8-14\nlate=10-12", None, None),
        (17, "alipay=Alipay\ncod=cash on delivery", None, None),
    ]
    return rules_to_entries(spark.createDataFrame(rows, RULES))


def members(spark):
    rows = [(1, "1"), (2, "2"), (3, " 1"), (4, None), (5, "9"), (None, "1"), (1, "2")]
    return spark.createDataFrame(rows, "id long, gender string")


def test_code_lookup_modes(spark):
    e = rule_entries(spark)
    got = sorted(tags.code_tag(members(spark), e, "gender", on_missing="null").collect(), key=str)
    assert [(r["userId"], r["gender"]) for r in got] == sorted(
        [(1, "male"), (2, "female"), (3, None), (4, None), (5, None), (1, "female")], key=str
    )
    dropped = tags.code_tag(members(spark), e, "gender", on_missing="drop").collect()
    assert sorted((r["userId"], r["gender"]) for r in dropped) == [(1, "female"), (1, "male"), (2, "female")]
    with pytest.raises(Exception):
        tags.code_tag(members(spark), e, "gender", on_missing="error").collect()
    with pytest.raises(ValueError):
        label_codes(members(spark), "id", "gender", {}, on_missing="ignore")


def test_age_bands(spark):
    rows = [(1, "1950-01-01"), (2, "1959-12-31"), (3, "1949-12-31"), (4, "1988/07/14"), (5, "19600714"),
            (6, None), (7, ""), (8, "1960-13-45")]
    df = spark.createDataFrame(rows, "id long, birthday string")
    got = {r["userId"]: r["ageRange"] for r in tags.age_range_tag(df, rule_entries(spark)).collect()}
    assert got == {1: "1950s", 2: "1950s", 5: "1960s", 8: "1960s"}


def test_overlapping_bands_give_two_rows(spark):
    df = spark.createDataFrame([(1, 11), (2, 13), (3, None), (4, 100)], "id long, v int")
    got = sorted((r["userId"], r["b"]) for r in tag_by_bands(df, "id", F.col("v"), [("x", 8, 14), ("y", 10, 12)], "b").collect())
    assert got == [(1, "x"), (1, "y"), (2, "x")]


def test_consume_cycle_midnight(spark):
    # 2026-06-30 23:59:59 UTC and 2026-07-01 00:00:00 UTC fall on different dates.
    rows = [(1, 1782863999), (2, 1782864000), (3, None), (None, 1782864000), (4, 1781000000), (4, 1782518400),
            (5, 1700000000)]
    orders = spark.createDataFrame(rows, "memberId long, finishTime long")
    got = sorted((r["userId"], r["consumerCycle"]) for r in tags.consume_cycle_tag(orders, rule_entries(spark), "2026-07-08").collect())
    # Member 4's latest order is 11 days old, inside two overlapping bands; member 5 is in none.
    assert got == [(1, "2 weeks"), (2, "7 days"), (4, "2 weeks"), (4, "late")]


def test_payment_rank_ties_and_null(spark):
    rows = [(1, "cod"), (1, "alipay"), (1, "wxpay"), (2, None), (2, None), (2, "cod"), (3, "ALIPAY"), (None, "cod")]
    orders = spark.createDataFrame(rows, "memberId long, paymentCode string")
    ranked = {(r["memberId"], r["paymentCode"]): r["rnk"] for r in tags.rank_payment_methods(orders).collect()}
    assert ranked[(1, "alipay")] == 1 and ranked[(1, "cod")] == 2 and ranked[(1, "wxpay")] == 3
    assert ranked[(2, None)] == 1
    got = {r["userId"]: r["payment"] for r in tags.payment_type_tag(orders, rule_entries(spark), "null").collect()}
    assert got == {1: "Alipay", 2: None, 3: None}
    ties = spark.createDataFrame([(5, "cod"), (5, None)], "memberId long, paymentCode string")
    assert tags.rank_payment_methods(ties).where("rnk = 1").collect()[0]["paymentCode"] == "cod"
