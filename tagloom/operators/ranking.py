"""Counting, ranking and top-k.

Ties are broken by ascending value with NULL after every text, so every
result is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def count_by_keys(df: DataFrame, keys: Sequence[str], count_col: str = "count") -> DataFrame:
    """Rows per key combination; NULL is a group of its own.  Partial aggregation runs map-side."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))


def rank_within_key(
    counts: DataFrame, key: str, value: str, count_col: str = "count", rank_col: str = "rnk"
) -> DataFrame:
    """Number each key's values 1, 2, ... by falling count, then ascending value (NULL last).

    The window partitions by ``key`` after aggregation, so a key owns at most
    as many rows as it has distinct values: a hot key stays small here.
    """
    w = Window.partitionBy(key).orderBy(F.col(count_col).desc(), F.col(value).asc_nulls_last())
    return counts.withColumn(rank_col, F.row_number().over(w))


def most_frequent_per_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """``(key, value, count)`` of each key's most frequent value."""
    ranked = rank_within_key(count_by_keys(df, [key, value]), key, value)
    return ranked.where(F.col("rnk") == 1).drop("rnk")


def top_k(df: DataFrame, order: Sequence, k: int) -> DataFrame:
    """The first ``k`` rows in the given order (a bounded top-k, planned as TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(k)
