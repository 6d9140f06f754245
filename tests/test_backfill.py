"""Repeatable backfills: independent of partitioning, in range, with the documented skew."""

from __future__ import annotations

from pyspark.sql import functions as F

from tagloom.operators import backfill


def test_codes_ignore_partitioning(spark):
    df = spark.range(2000).withColumnRenamed("id", "id")
    a = {r["id"]: r["code"] for r in backfill.backfill_uniform_code(df, "id", "c", 1, 6).collect()}
    b = {r["id"]: r["code"] for r in backfill.backfill_uniform_code(df.repartition(7), "id", "c", 1, 6).collect()}
    assert a == b
    assert set(a.values()) == {str(i) for i in range(1, 7)}


def test_skew_power_zero_means_ten(spark):
    df = spark.range(5000)
    p0 = backfill.backfill_skewed_code(df, "id", "edu", 1, 7, 0).collect()
    p10 = backfill.backfill_skewed_code(df, "id", "edu", 1, 7, 10).collect()
    assert p0 == p10
    share = sum(r["code"] == "1" for r in p0) / len(p0)
    assert 0.78 < share < 0.86
    assert {r["code"] for r in p0} <= {str(i) for i in range(1, 8)}


def test_remap_and_rebase(spark):
    rows = [(1, 5, 100), (2, 950, 200), (3, 10_000, None), (4, None, 50), (2, 950, 200)]
    df = spark.createDataFrame(rows, "id long, memberId long, finishTime long")
    remapped = df.select("id", backfill.remap_ids(F.col("memberId"), F.col("id")).alias("m")).collect()
    vals = [r["m"] for r in remapped]
    assert vals[0] == 5 and vals[3] is None and vals[1] == vals[4]
    assert all(1 <= v <= 950 for v in vals if v is not None)
    rebased = [r["finishTime"] for r in backfill.rebase_times(df, "finishTime", 1000).collect()]
    assert rebased == [900, 1000, None, 850, 1000]


def test_order_number_and_payment(spark):
    df = spark.range(50)
    nums = backfill.order_number_backfill(df).collect()
    assert all(len(r["orderSn"]) == 15 and r["orderSn"].isalnum() for r in nums)
    assert len({r["orderSn"] for r in nums}) == 50
    pay = backfill.payment_backfill(df).collect()
    names = dict(zip(backfill.PAYMENT_CODES, backfill.PAYMENT_NAMES))
    assert all(names[r["paymentCode"]] == r["paymentName"] for r in pay)
    amounts = backfill.amount_backfill(df, (5.0, 9.5)).collect()
    assert {r["orderAmount"] for r in amounts} <= {"5.0", "9.5"}
