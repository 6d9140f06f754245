"""Repeatable backfills: fill or rewrite columns from a hash of each row's key.

A value depends only on the seed, the column name and the row key, never on
partitioning, order or re-execution after a lost executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions.hashing import unit_random

PAYMENT_CODES = ("alipay", "wxpay", "chinapay", "cod")
# Display names of the four payment codes, in the same order.
PAYMENT_NAMES = ("Alipay", "WeChat Pay", "UnionPay", "cash on delivery")

# Characters of a backfilled order number: a-z, then A-Z, then 0-9 (62, in that order).
ORDER_NUMBER_ALPHABET = (
    "abcdefghijklmnopqrstuvwxyz" "ABCDEFGHIJKLMNOPQRSTUVWXYZ" "0123456789"
)


def uniform_code(key: Column, seed: int, name: str, lo: int, hi: int) -> Column:
    """Uniform integer in ``lo..hi`` (both inclusive), as text."""
    u = unit_random(seed, name, key)
    return (F.lit(lo) + F.floor(u * F.lit(hi - lo + 1))).cast("string")


def skewed_code(key: Column, seed: int, name: str, lo: int, hi: int, power: float) -> Column:
    """Integer in ``lo..hi`` skewed toward ``lo``; a power of zero or below means 10."""
    p = power if power > 0 else 10
    u = unit_random(seed, name, key)
    return (F.lit(lo) + F.floor(F.pow(u, F.lit(float(p))) * F.lit(hi - lo + 1))).cast("string")


def backfill_uniform_code(
    df: DataFrame, key_col: str, name: str, lo: int, hi: int, seed: int = 42
) -> DataFrame:
    return df.where(F.col(key_col).isNotNull()).select(
        key_col, uniform_code(F.col(key_col), seed, name, lo, hi).alias("code")
    )


def backfill_skewed_code(
    df: DataFrame, key_col: str, name: str, lo: int, hi: int, power: float = 0, seed: int = 42
) -> DataFrame:
    return df.where(F.col(key_col).isNotNull()).select(
        key_col, skewed_code(F.col(key_col), seed, name, lo, hi, power).alias("code")
    )


def remap_ids(id_col: Column, key: Column, limit: int = 950, seed: int = 42, name: str = "memberId") -> Column:
    """Ids at or above ``limit`` fold into ``1..limit``; smaller ids stay; NULL stays NULL."""
    u = unit_random(seed, name, key)
    folded = (F.lit(1) + F.floor(u * F.lit(limit))).cast("long")
    return F.when(id_col >= limit, folded).otherwise(id_col)


def payment_backfill(orders: DataFrame, seed: int = 42, key_col: str = "id") -> DataFrame:
    """``(id, paymentCode, paymentName)`` picked uniformly from the four methods."""
    u = unit_random(seed, "paymentCode", F.col(key_col))
    idx = (F.floor(u * F.lit(len(PAYMENT_CODES))) + 1).cast("int")
    codes = F.array(*[F.lit(c) for c in PAYMENT_CODES])
    names = F.array(*[F.lit(n) for n in PAYMENT_NAMES])
    return orders.select(
        key_col,
        F.element_at(codes, idx).alias("paymentCode"),
        F.element_at(names, idx).alias("paymentName"),
    )


def order_number(key: Column, seed: int = 42, length: int = 15) -> Column:
    """A ``length``-character alphanumeric text; character i comes from ``seed:orderSn:key:i``."""
    alphabet = F.lit(ORDER_NUMBER_ALPHABET)
    n = len(ORDER_NUMBER_ALPHABET)
    positions = F.sequence(F.lit(1), F.lit(length))
    chars = F.transform(
        positions,
        lambda i: F.substring(
            alphabet,
            (F.floor(unit_random(seed, "orderSn", F.concat(key.cast("string"), F.lit(":"), i.cast("string"))) * F.lit(n)) + 1).cast("int"),
            1,
        ),
    )
    return F.array_join(chars, "")


def order_number_backfill(orders: DataFrame, seed: int = 42, length: int = 15) -> DataFrame:
    return orders.select("id", order_number(F.col("id"), seed, length).alias("orderSn"))


def amount_backfill(
    orders: DataFrame, prices: Sequence[float], power: float = 2, seed: int = 42
) -> DataFrame:
    """``(id, orderAmount)``: the ``floor(u**p * len(P)) + 1``-th price, as text."""
    u = unit_random(seed, "orderAmount", F.col("id"))
    idx = (F.floor(F.pow(u, F.lit(float(power))) * F.lit(len(prices))) + 1).cast("int")
    price_array = F.array(*[F.lit(float(p)) for p in prices])
    return orders.select("id", F.element_at(price_array, idx).cast("string").alias("orderAmount"))


def rebase_times(df: DataFrame, time_col: str, now: int) -> DataFrame:
    """Shift every time by ``now - max(time)``: the latest lands at ``now``, gaps are kept.

    The maximum is a scalar subquery: Spark computes it once (a partial
    aggregate per task) and folds the single value into the projection, so
    there is no join and no shuffle of the table.
    """
    latest = df.select(F.max(time_col)).scalar()
    return df.withColumn(time_col, F.col(time_col) + (F.lit(now) - latest))
