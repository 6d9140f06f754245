"""Repeatable pseudo-random numbers derived from row keys.

Backfills, splits and remaps must give the same answer however the data is
partitioned or re-read, and must be reproducible outside Spark.  The value
``u`` for a (seed, name, key) triple is the first eight hex digits of
``md5("seed:name:key")`` read as an unsigned integer and divided by 2**32, so
``0 <= u < 1``.  DuckDB computes the same number with
``('0x' || substr(md5(text), 1, 8))::bigint / 4294967296.0``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def hash_text_to_unit(text: Column) -> Column:
    """``u`` in [0, 1) from any text column; NULL text gives NULL."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long") / F.lit(TWO_POW_32)


def unit_random(seed: int | str, name: str, key: Column) -> Column:
    """``u`` for ``seed:name:key``, with the key rendered as text."""
    text = F.concat(F.lit(f"{seed}:{name}:"), key.cast("string"))
    return hash_text_to_unit(text)


def sql_unit_random(seed: int | str, name: str, key_sql: str) -> str:
    """The same number as DuckDB SQL text, for oracles."""
    return (
        f"(('0x' || substr(md5('{seed}:{name}:' || CAST({key_sql} AS VARCHAR)), 1, 8))::BIGINT"
        " / 4294967296.0)"
    )
