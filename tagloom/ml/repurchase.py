"""Which members will order again: a classifier on their orders so far."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.ml.features import as_array, split_part
from tagloom.ml.figures import show_figures
from tagloom.operators.rfm import rfm_metrics

INPUTS = ("log_recency", "log_frequency", "log_monetary", "no_amount")


def _epoch(day: str) -> int:
    return int(dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc).timestamp())


def labelled_members(orders: DataFrame, cutoff: str, end: str) -> DataFrame:
    """RFM metrics of the members who ordered before ``cutoff``, and whether they order from then to ``end``.

    Both are days, starting at midnight UTC; ``end`` itself is left out.
    """
    known = orders.where(F.col("memberId").isNotNull() & F.col("finishTime").isNotNull())
    time = F.col("finishTime")
    later = known.where((time >= _epoch(cutoff)) & (time < _epoch(end))).select(F.col("memberId").alias("userId"), F.lit(1.0).alias("again"))
    return (
        rfm_metrics(known.where(time < _epoch(cutoff)), cutoff)
        .join(later.distinct(), "userId", "left")
        .withColumn("label", F.coalesce("again", F.lit(0.0))).drop("again")
    )


def fit_repurchase(members: DataFrame) -> PipelineModel:
    """Logistic regression on the logarithms of the metrics, since all three have long tails."""
    logs = SQLTransformer(statement="""
        SELECT *, log1p(greatest(coalesce(recency, 0), 0)) AS log_recency, log1p(frequency) AS log_frequency,
               log1p(greatest(coalesce(CAST(monetary AS DOUBLE), 0D), 0D)) AS log_monetary,
               CAST(monetary IS NULL AS DOUBLE) AS no_amount
        FROM __THIS__""")
    stages = [logs, VectorAssembler(inputCols=list(INPUTS), outputCol="features"), LogisticRegression(regParam=0.001)]
    return Pipeline(stages=stages).fit(members)


def predict_repurchase(orders: DataFrame, cutoff: str, end: str, model_folder: str, seed: int = 42) -> DataFrame:
    """``(userId, label, probability)`` of the fifth of members that the model did not learn from.

    The model is saved to ``model_folder`` (a new folder), where
    ``PipelineModel.load`` finds it for later scoring.  Shows the area under the ROC
    curve on the held-out members.
    """
    members = labelled_members(orders, cutoff, end).withColumn("part", split_part(F.col("userId"), 0.8, seed)).persist()
    try:
        model = fit_repurchase(members.where("part = 'train'"))
        model.write().save(model_folder)
        scored = model.transform(members.where("part = 'test'"))
        show_figures("repurchase model", {"area under ROC on held-out members": BinaryClassificationEvaluator().evaluate(scored)})
    finally:
        members.unpersist()
    return scored.select("userId", "label", F.get(as_array("probability"), 1).alias("probability"))
