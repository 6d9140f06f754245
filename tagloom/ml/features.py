"""Feature preparation: imputation, indexing, one-hot encoding, assembly, scaling, splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions.hashing import hash_text_to_unit, unit_random


def impute_mean(df: DataFrame, col: str, out_col: str, places: int = 2) -> DataFrame:
    """Add ``out_col``: ``col`` where present, else the column mean rounded half up.

    The mean is a scalar subquery (one partial aggregate per task), folded into
    the projection without a join; the original column is kept.
    """
    mean = df.select(F.round(F.avg(col), places)).scalar()
    return df.withColumn(out_col, F.coalesce(F.col(col), mean))


def index_strings(df: DataFrame, col: str, out_col: str) -> DataFrame:
    """Category to 0.0, 1.0, ... by falling frequency; equal counts in ascending text order."""
    indexer = StringIndexer(inputCol=col, outputCol=out_col, stringOrderType="frequencyDesc")
    return indexer.fit(df).transform(df)


def one_hot(df: DataFrame, index_col: str, out_col: str) -> DataFrame:
    """One-hot vector over every category (no category dropped)."""
    encoder = OneHotEncoder(inputCols=[index_col], outputCols=[out_col], dropLast=False)
    return encoder.fit(df).transform(df)


def assemble(df: DataFrame, cols: Sequence[str], out_col: str = "features") -> DataFrame:
    """Concatenate numeric and vector columns into one vector."""
    return VectorAssembler(inputCols=list(cols), outputCol=out_col).transform(df)


def scale_by_std(df: DataFrame, vector_col: str, out_col: str) -> DataFrame:
    """Divide each component by its sample standard deviation (n - 1), without centring.

    A component with zero deviation scales to 0.0.
    """
    scaler = StandardScaler(inputCol=vector_col, outputCol=out_col, withStd=True, withMean=False)
    return scaler.fit(df).transform(df)


def as_array(col: str | Column) -> Column:
    """An ML vector as ``array<double>`` for storage and exchange."""
    return vector_to_array(F.col(col) if isinstance(col, str) else col)


def as_vector(col: str | Column) -> Column:
    return array_to_vector(F.col(col) if isinstance(col, str) else col)


def split_part(key: Column, weight: float = 0.8, seed: int = 42) -> Column:
    """``train`` when the key's repeatable ``u`` (``seed:split:key``) is below ``weight``, else ``test``."""
    return F.when(unit_random(seed, "split", key) < weight, F.lit("train")).otherwise(F.lit("test"))


def split_unit(key: Column, seed: int = 42) -> Column:
    """The repeatable ``u`` of ``seed:split:key`` for custom split rules."""
    return hash_text_to_unit(F.concat(F.lit(f"{seed}:split:"), key))
