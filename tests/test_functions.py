"""Shared column expressions: dates, strict parsing and the repeatable hash."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from tagloom.functions import days_between, epoch_to_text, epoch_to_utc_date, money_or_null, strict_int, unit_random


def test_dates(spark):
    df = spark.createDataFrame([(1782863999,), (1782864000,), (-1,)], "t long")
    got = df.select(
        epoch_to_utc_date(F.col("t")).cast("string").alias("d"),
        epoch_to_text(F.col("t")).alias("s"),
        days_between(epoch_to_utc_date(F.col("t")), "2026-07-02").alias("n"),
    ).collect()
    assert [(r["d"], r["n"]) for r in got] == [("2026-06-30", 2), ("2026-07-01", 1), ("1969-12-31", 20637)]
    assert got[0]["s"] == "2026-06-30"


def test_parsing(spark):
    df = spark.createDataFrame([("12",), (" 1",), ("99999999999",), ("1.5",), (None,), ("０",)], "s string")
    assert [r[0] for r in df.select(strict_int(F.col("s"))).collect()] == [12, None, None, None, None, None]
    m = spark.createDataFrame([("10.005",), (" 5 ",), ("N/A",), ("12,999.00",), ("-3.10",), ("123456789.00",)], "s string")
    assert [r[0] for r in m.select(money_or_null(F.col("s"))).collect()] == [
        Decimal("10.01"), Decimal("5.00"), None, None, Decimal("-3.10"), None]


def test_unit_random_is_in_range_and_keyed(spark):
    df = spark.range(1000).select(unit_random(42, "x", F.col("id")).alias("u"))
    us = [r["u"] for r in df.collect()]
    assert all(0 <= u < 1 for u in us) and len(set(us)) > 990
    again = spark.range(1000).repartition(5).select("id", unit_random(42, "x", F.col("id")).alias("u")).orderBy("id")
    assert [r["u"] for r in again.collect()] == us


def test_money_matches_decimal_half_up(spark):
    import re
    from decimal import ROUND_HALF_UP, Decimal as D

    from hypothesis import given, settings, HealthCheck
    from hypothesis import strategies as st

    text = st.one_of(
        st.decimals(min_value=-10**9, max_value=10**9, places=3, allow_nan=False).map(str),
        st.sampled_from(["N/A", "12,999.00", " 7.5 ", "", "+1.005", ".5", "5.", "99999999.995", "1e3", "-0.004"]),
    )

    def plain(s):
        t = s.strip(" ")
        if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
            return None
        v = D(t).quantize(D("0.01"), rounding=ROUND_HALF_UP)
        return v if abs(v) < D("100000000") else None

    @settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(values=st.lists(text, min_size=1, max_size=15))
    def check(values):
        df = spark.createDataFrame([(v,) for v in values], "s string")
        got = [r[0] for r in df.select(money_or_null(F.col("s"))).collect()]
        assert got == [plain(v) for v in values]

    check()
