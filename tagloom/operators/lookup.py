"""Code-to-label lookups and range-band tagging.

Both dictionaries come from a single rule row, so they are bounded by the size
of a configuration text.  They are applied as literal expressions inside the
scan's whole-stage code: no join, no shuffle and no broadcast exchange, which
also keeps a hot code (one value on a third of the rows) harmless.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ON_MISSING = ("error", "null", "drop")


def map_literal(mapping: Mapping[str, str]) -> Column:
    """A ``map<string,string>`` literal; an empty mapping gives an empty typed map."""
    if not mapping:
        return F.create_map().cast("map<string,string>")
    parts: list[Column] = []
    for k, v in mapping.items():
        parts += [F.lit(k), F.lit(v)]
    return F.create_map(*parts)


def lookup_label(code: Column, mapping: Mapping[str, str]) -> Column:
    """The label of an exact-text code, NULL for a NULL or unknown code."""
    return F.when(code.isNotNull(), F.try_element_at(map_literal(mapping), code.cast("string")))


def label_codes(
    df: DataFrame,
    key_col: str,
    code_col: str,
    mapping: Mapping[str, str],
    out_col: str | None = None,
    on_missing: str = "error",
    key_alias: str = "userId",
) -> DataFrame:
    """Replace a code column by its label: ``(key_alias, out_col)``.

    Codes compare as exact text (no trimming, case-sensitive).  ``on_missing``
    decides what a NULL or unknown code does: ``error`` fails the job, ``null``
    gives a NULL label and ``drop`` leaves the row out.
    """
    if on_missing not in ON_MISSING:
        raise ValueError(f"on_missing must be one of {ON_MISSING}")
    out_col = out_col or code_col
    label = lookup_label(F.col(code_col), mapping)
    if on_missing == "error":
        label = F.when(
            label.isNull(),
            F.raise_error(F.lit(f"unknown or NULL code in column {code_col}")),
        ).otherwise(label)
    result = df.select(F.col(key_col).alias(key_alias), label.alias(out_col))
    if on_missing == "drop":
        result = result.where(F.col(out_col).isNotNull())
    return result


def band_array(bands: Sequence[tuple[str, int, int]]) -> Column:
    """Bands as a literal ``array<struct<name, start, end>>``."""
    if not bands:
        return F.array().cast("array<struct<name:string,start:int,end:int>>")
    return F.array(
        *[F.struct(F.lit(n).alias("name"), F.lit(s).alias("start"), F.lit(e).alias("end")) for n, s, e in bands]
    )


def tag_by_bands(
    df: DataFrame,
    key_col: str,
    value: Column,
    bands: Sequence[tuple[str, int, int]],
    out_col: str,
    key_alias: str = "userId",
) -> DataFrame:
    """Inner range join on ``start <= value <= end``, one output row per matching band.

    The bands are a literal array, filtered per row and exploded: a row in no
    band (or with a NULL value) gives nothing, a row in two overlapping bands
    gives two rows.
    """
    # The value is projected once, so the per-band test does not re-evaluate it.
    hits = F.filter(band_array(bands), lambda b: F.col("_v").between(b["start"], b["end"]))
    return (
        df.select(F.col(key_col).alias(key_alias), value.alias("_v"))
        .where(F.col("_v").isNotNull())
        .select(key_alias, F.explode(hits).alias("band"))
        .select(key_alias, F.col("band.name").alias(out_col))
    )
