"""Evaluation metrics computed in single aggregation passes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regression_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``(rmse, r2)`` in one pass: squared error sum, count and population variance of the label."""
    err = F.col(label) - F.col(prediction)
    agg = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(err * err).alias("sse"),
        F.var_pop(label).alias("var"),
    )
    return agg.select(
        F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
        (F.lit(1.0) - F.col("sse") / (F.col("var") * F.col("n"))).alias("r2"),
    )


def classification_metrics(
    df: DataFrame, label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """``(metric, value)``: accuracy, per-label precision and weighted precision, recall and F1.

    Confusion counts are aggregated first; each label's figures and the weighted
    means follow from them without leaving the cluster.
    """
    confusion = df.groupBy(
        F.col(label).cast("double").alias("l"), F.col(prediction).cast("double").alias("p")
    ).agg(F.count(F.lit(1)).alias("n"))
    none, n = F.lit(0).cast("long"), F.col("n")
    sides = F.array(
        F.struct(F.col("l").alias("label"), n.alias("actual"), none.alias("predicted"), F.when(F.col("l") == F.col("p"), n).otherwise(none).alias("correct")),
        F.struct(F.col("p").alias("label"), none.alias("actual"), n.alias("predicted"), none.alias("correct")),
    )
    ratio = lambda a, b: F.when(b > 0, a / b).otherwise(0.0)
    labels = (
        confusion.select(F.inline(sides)).groupBy("label").agg(*(F.sum(c).alias(c) for c in ("actual", "predicted", "correct")))
        .withColumn("precision", ratio(F.col("correct"), F.col("predicted")))
        .withColumn("recall", ratio(F.col("correct"), F.col("actual")))
        .withColumn("f1", ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    )
    weighted = lambda c: F.coalesce(F.try_divide(F.sum(F.col("actual") * F.col(c)), F.sum("actual")), F.lit(0.0))
    overall = labels.agg(
        F.coalesce(F.try_divide(F.sum("correct"), F.sum("actual")), F.lit(0.0)).alias("accuracy"),
        *(weighted(c).alias(f"weighted_{c}") for c in ("precision", "recall", "f1")),
    )
    name = F.when(F.col("label") == F.floor("label"), F.floor("label").cast("string")).otherwise(F.col("label").cast("string"))
    return overall.unpivot([], overall.columns, "metric", "value").union(
        labels.select(F.concat(F.lit("precision_"), name), "precision")
    )
