"""Parsing raw numeric text lines into training rows, dropping malformed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.functions.parsing import NUMBER, SIGNED_DIGITS

HOUSING_FIELDS = 14


def parse_housing_lines(lines: DataFrame, keep_key: bool = False) -> DataFrame:
    """``(features array<double>, label double)`` from whitespace-separated lines.

    A line is stripped of spaces and tabs at both ends and split at each run of
    them; it is kept only with exactly 14 fields that all read as numbers.  The
    first 13 are the features, the last the price.  With ``keep_key`` the
    stripped line is kept as ``line_key`` for repeatable splitting.
    """
    stripped = F.regexp_replace("line", r"^[ \t]+|[ \t]+$", "")
    parts = F.split(stripped, r"[ \t]+")
    rows = lines.select(stripped.alias("line_key"), parts.alias("parts"))
    ok = (F.size("parts") == HOUSING_FIELDS) & F.forall("parts", lambda x: x.rlike(NUMBER))
    numbers = F.transform("parts", lambda x: x.try_cast("double"))
    parsed = rows.where(ok).select(
        "line_key",
        F.slice(numbers, 1, HOUSING_FIELDS - 1).alias("features"),
        F.element_at(numbers, HOUSING_FIELDS).alias("label"),
    )
    return parsed if keep_key else parsed.drop("line_key")


def parse_rating_lines(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """``(user int, item int, rating double)`` from ``user<TAB>item<TAB>rating<TAB>time`` lines.

    Exactly four tab-separated fields (trailing empty fields count), whole
    numbers that fit an int for user and item, and a number for the rating;
    the time field is neither checked nor kept.
    """
    parts = F.split("line", "\t", -1)
    rows = lines.select("line", parts.alias("p"))
    user = F.when(F.get("p", 0).rlike(SIGNED_DIGITS), F.get("p", 0).try_cast("int"))
    item = F.when(F.get("p", 1).rlike(SIGNED_DIGITS), F.get("p", 1).try_cast("int"))
    rating = F.when(F.get("p", 2).rlike(NUMBER), F.get("p", 2).try_cast("double"))
    parsed = rows.where(F.size("p") == 4).select(
        "line", user.alias("user"), item.alias("item"), rating.alias("rating")
    ).where(F.col("user").isNotNull() & F.col("item").isNotNull() & F.col("rating").isNotNull())
    return parsed if keep_line else parsed.drop("line")
