"""Recency, frequency and monetary (RFM) metrics, scores and value segments."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tagloom.functions.dates import days_between, epoch_to_utc_date
from tagloom.functions.parsing import money_or_null
from tagloom.ml.clustering import refine_to_fixed_point
from tagloom.operators.rules import RuleBook, rule_section
from tagloom.session import ensure_checkpoint_dir

RFM_SEGMENT_JOB = 18
SCORE_COLUMNS = ("r_score", "f_score", "m_score")


@dataclass(frozen=True)
class RfmThresholds:
    """Half-open cut points: a score is 5 at the best end, then 4, 3, 2, else 1.

    ``recency_max`` are the largest day counts for scores 5, 4, 3 and 2;
    ``frequency_min`` and ``monetary_min`` the smallest values for 5, 4, 3, 2.
    """

    recency_max: tuple[int, int, int, int] = (3, 6, 9, 15)
    frequency_min: tuple[int, int, int, int] = (200, 150, 100, 50)
    monetary_min: tuple[float, float, float, float] = (200000, 100000, 50000, 10000)


def rfm_metrics(orders: DataFrame, as_of: str) -> DataFrame:
    """``(userId, recency, frequency, monetary)`` per member, in one aggregation.

    recency: calendar days from the UTC date of the latest order to ``as_of``;
    frequency: rows with an order number (repeats count); monetary: the sum of
    amounts read as ``decimal(10,2)``, bad text skipped.
    """
    rows = orders.where(F.col("memberId").isNotNull())
    agg = rows.groupBy("memberId").agg(
        F.max(F.col("finishTime").try_cast("long")).alias("latest"),
        F.count("orderSn").alias("frequency"),
        F.sum(money_or_null(F.col("orderAmount"))).alias("monetary"),
    )
    return agg.select(
        F.col("memberId").alias("userId"),
        days_between(epoch_to_utc_date(F.col("latest")), as_of).cast("int").alias("recency"),
        F.col("frequency").cast("long").alias("frequency"),
        F.col("monetary").cast("decimal(20,2)").alias("monetary"),
    )


def member_code_summary(orders: DataFrame) -> DataFrame:
    """Orders pre-aggregated per (memberId, paymentCode): row count, latest time, order count, amount sum.

    Both the RFM metrics and the payment ranking roll up from this table, so a
    job needing both scans and shuffles the orders once.
    """
    rows = orders.where(F.col("memberId").isNotNull())
    return rows.groupBy("memberId", "paymentCode").agg(
        F.count(F.lit(1)).alias("count"),
        F.max(F.col("finishTime").try_cast("long")).alias("latest"),
        F.count("orderSn").alias("frequency"),
        F.sum(money_or_null(F.col("orderAmount"))).alias("monetary"),
    )


def metrics_from_summary(summary: DataFrame, as_of: str) -> DataFrame:
    """The same ``(userId, recency, frequency, monetary)`` as :func:`rfm_metrics`, from the summary."""
    agg = summary.groupBy("memberId").agg(
        F.max("latest").alias("latest"),
        F.sum("frequency").alias("frequency"),
        F.sum("monetary").alias("monetary"),
    )
    return agg.select(
        F.col("memberId").alias("userId"),
        days_between(epoch_to_utc_date(F.col("latest")), as_of).cast("int").alias("recency"),
        F.col("frequency").cast("long").alias("frequency"),
        F.col("monetary").cast("decimal(20,2)").alias("monetary"),
    )


def _score_down(value, cuts):
    """5 when value <= cuts[0], 4 when <= cuts[1], ... else 1; NULL stays NULL."""
    expr = F.when(value.isNull(), F.lit(None).cast("double"))
    for score, cut in zip((5.0, 4.0, 3.0, 2.0), cuts):
        expr = expr.when(value <= cut, F.lit(score))
    return expr.otherwise(F.lit(1.0))


def _score_up(value, cuts):
    """5 when value >= cuts[0], 4 when >= cuts[1], ... else 1; NULL stays NULL."""
    expr = F.when(value.isNull(), F.lit(None).cast("double"))
    for score, cut in zip((5.0, 4.0, 3.0, 2.0), cuts):
        expr = expr.when(value >= F.lit(cut), F.lit(score))
    return expr.otherwise(F.lit(1.0))


def rfm_scores(metrics: DataFrame, thresholds: RfmThresholds = RfmThresholds()) -> DataFrame:
    """``(userId, r_score, f_score, m_score)`` as doubles 1.0 to 5.0; a NULL metric scores NULL."""
    return metrics.select(
        "userId",
        _score_down(F.col("recency"), thresholds.recency_max).alias("r_score"),
        _score_up(F.col("frequency"), thresholds.frequency_min).alias("f_score"),
        _score_up(F.col("monetary"), thresholds.monetary_min).alias("m_score"),
    )


def label_clusters_by_rank(centres: DataFrame, labels: dict[str, str]) -> DataFrame:
    """``(cluster, rnk, label)``: rank 0 for the largest coordinate sum, ties by cluster number.

    ``centres`` is a model-sized table ``(cluster, r, f, m)``; the ranking window
    runs over its few rows only.
    """
    total = F.col("r") + F.col("f") + F.col("m")
    w = Window.orderBy(total.desc(), F.col("cluster").asc())
    ranked = centres.select(
        F.col("cluster").cast("int").alias("cluster"),
        (F.row_number().over(w) - 1).cast("int").alias("rnk"),
    )
    from tagloom.operators.lookup import lookup_label

    return ranked.select("cluster", "rnk", lookup_label(F.col("rnk").cast("string"), labels).alias("label"))


def score_points(scores: DataFrame) -> DataFrame:
    """The distinct score triples (125 at most) with their numbers of members as ``weight``, in order.

    One partition holds them, so a fit doesn't depend on the shuffle, and one sort
    orders them: a sort for each triple would hold a memory page of its own.
    """
    return (
        scores.groupBy(*SCORE_COLUMNS)
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
        .withColumn("features", F.array(*[F.col(c) for c in SCORE_COLUMNS]))
        .repartition(1)
        .sortWithinPartitions(*SCORE_COLUMNS)
    )


def rfm_segment(
    scores: DataFrame,
    labels: dict[str, str],
    k: int = 5,
    max_iter: int = 20,
    seed: int = 42,
) -> tuple[DataFrame, DataFrame]:
    """Cluster members on their (r, f, m) scores and name clusters as value tiers.

    Scores take at most 5 values each, so members collapse to at most 125
    distinct weighted points before k-means: the fit's size does not grow with
    the member count, and members with equal points always share a cluster.
    Members with a NULL score take no part and get a NULL label.
    Returns ``(userId, r_score, f_score, m_score, rfm)`` and the labelled centres ``(cluster, r, f, m, rnk, label)``.
    """
    spark: SparkSession = scores.sparkSession
    # Scores feed two passes (distinct points, then labelling); a reliable
    # checkpoint keeps the orders aggregation behind them from running twice.
    ensure_checkpoint_dir(spark)
    scores = scores.checkpoint(eager=True)
    complete = scores.where(
        F.col("r_score").isNotNull() & F.col("f_score").isNotNull() & F.col("m_score").isNotNull()
    )
    points = score_points(complete).cache()
    n_points = points.count()
    centre_schema = "cluster int, r double, f double, m double"
    if n_points == 0:
        point_labels = spark.createDataFrame([], "r_score double, f_score double, m_score double, cluster int")
        centres = spark.createDataFrame([], centre_schema)
    else:
        kk = max(1, min(k, n_points))
        if kk > 1:
            assembled = VectorAssembler(inputCols=list(SCORE_COLUMNS), outputCol="vec").transform(points)
            model = KMeans(
                k=kk, maxIter=max_iter, seed=seed, weightCol="weight", featuresCol="vec"
            ).fit(assembled)
            init = [list(map(float, c)) for c in model.clusterCenters()]
        else:
            init = [[1.0, 1.0, 1.0]]
        # Finish Lloyd's steps on the weighted points until every point's
        # nearest centre is its own cluster's weighted mean.
        steps = max_iter - model.summary.numIter if kk > 1 else 1
        assigned, cent = refine_to_fixed_point(points, "features", init, max(1, steps), weight_col="weight")
        point_labels = assigned.select(*SCORE_COLUMNS, "cluster")
        centres = spark.createDataFrame(
            [(i, float(c[0]), float(c[1]), float(c[2])) for i, c in enumerate(cent)], centre_schema
        )
    points.unpersist()
    named = centres.join(label_clusters_by_rank(centres, labels), "cluster")
    point_names = point_labels.join(named.select("cluster", "label"), "cluster")
    tagged = scores.join(point_names, list(SCORE_COLUMNS), "left").select(
        "userId", *SCORE_COLUMNS, F.col("label").alias("rfm")
    )
    return tagged, named


def rfm_segment_tag(
    orders: DataFrame,
    entries: DataFrame | RuleBook,
    as_of: str,
    thresholds: RfmThresholds = RfmThresholds(),
    seed: int = 42,
    job_id: int = RFM_SEGMENT_JOB,
) -> DataFrame:
    """Job 18: ``(userId, rfm)`` from orders, with tier labels from the rule row."""
    labels = rule_section(entries, job_id, "rule")
    scores = rfm_scores(rfm_metrics(orders, as_of), thresholds)
    tagged, _ = rfm_segment(scores, labels, seed=seed)
    return tagged.select("userId", "rfm")


def segment_from_metrics(
    metrics: DataFrame,
    entries: DataFrame | RuleBook,
    thresholds: RfmThresholds = RfmThresholds(),
    seed: int = 42,
    job_id: int = RFM_SEGMENT_JOB,
) -> DataFrame:
    """Job 18 over metrics already computed (shared with other member tags)."""
    labels = rule_section(entries, job_id, "rule")
    tagged, _ = rfm_segment(rfm_scores(metrics, thresholds), labels, seed=seed)
    return tagged.select("userId", "rfm")


QUANTILES = (0.2, 0.4, 0.6, 0.8)


def approx_rfm_quintiles(metrics: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``(metric, quantile, value)``: approximate quintile cut points for data-driven thresholds.

    One pass with a mergeable quantile sketch per metric (rank error about
    1/accuracy of the non-NULL count); no sort of the table.
    """
    qs = list(QUANTILES)
    agg = metrics.agg(
        F.percentile_approx(F.col("recency").cast("double"), qs, accuracy).alias("recency"),
        F.percentile_approx(F.col("frequency").cast("double"), qs, accuracy).alias("frequency"),
        F.percentile_approx(F.col("monetary").cast("double"), qs, accuracy).alias("monetary"),
    )
    entries = [
        F.struct(
            F.lit(m).alias("metric"),
            F.lit(q).cast("double").alias("quantile"),
            F.get(F.col(m), i).cast("double").alias("value"),
        )
        for m in ("recency", "frequency", "monetary")
        for i, q in enumerate(qs)
    ]
    return agg.select(F.explode(F.array(*entries)).alias("e")).select(
        "e.metric", "e.quantile", "e.value"
    ).where(F.col("value").isNotNull())


def quintile_thresholds(metrics: DataFrame, accuracy: int = 10000) -> RfmThresholds:
    """Cut points from the data: the 20/40/60/80% approximate quantiles of each metric.

    Recency scores 5 at or below its 20% point; frequency and monetary score 5
    at or above their 80% point.  Twelve numbers come back to the driver.
    """
    cuts = {(r["metric"], r["quantile"]): r["value"] for r in approx_rfm_quintiles(metrics, accuracy).collect()}

    def points(metric, order):
        return tuple(cuts.get((metric, q), float("inf") if metric != "recency" else float("-inf")) for q in order)

    return RfmThresholds(
        recency_max=points("recency", QUANTILES),
        frequency_min=points("frequency", tuple(reversed(QUANTILES))),
        monetary_min=points("monetary", tuple(reversed(QUANTILES))),
    )
