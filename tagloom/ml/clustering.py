"""K-means clustering, its cost, silhouettes and a sweep over k."""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.ml.features import as_vector
from tagloom.ml.figures import show_figures


def _squared_distance(features: Column, centre: Sequence[float]) -> Column:
    c = F.array(*[F.lit(float(x)) for x in centre])
    return F.aggregate(F.zip_with(features, c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x)


def nearest_centre(features: Column, centres: Sequence[Sequence[float]]) -> Column:
    """Index of the nearest centre (squared Euclidean); ties go to the lower index."""
    if len(centres) == 1:
        return F.lit(0)
    cands = [F.struct(_squared_distance(features, c).alias("d"), F.lit(i).alias("i")) for i, c in enumerate(centres)]
    return F.least(*cands)["i"]


def refine_to_fixed_point(
    points: DataFrame,
    features_col: str,
    centres: Sequence[Sequence[float]],
    max_steps: int = 20,
    weight_col: str | None = None,
) -> tuple[DataFrame, list[list[float]]]:
    """Lloyd steps until no point changes its cluster, ``max_steps`` at most.

    Starts from a fitted model's centres.  Each step is one distributed
    aggregation that returns the (weighted) mean of every cluster and the number
    of points that moved.  Warns if points still move after the last step.
    """
    dim = len(centres[0])
    weight = F.lit(1.0) if weight_col is None else F.col(weight_col)
    means = [(F.sum(F.get(F.col(features_col), j) * weight) / F.sum(weight)).alias(f"c{j}") for j in range(dim)]
    current = [list(map(float, c)) for c in centres]
    before = None
    cached = points.persist()
    try:
        for _ in range(max_steps + 1):
            cluster = nearest_centre(F.col(features_col), current)
            moved = F.lit(True) if before is None else cluster != nearest_centre(F.col(features_col), before)
            rows = (
                cached.withColumns({"cluster": cluster, "moved": moved})
                .groupBy("cluster").agg(F.count_if("moved").alias("moved"), *means).orderBy("cluster").collect()
            )
            if not any(r["moved"] for r in rows):
                break
            # Clusters without points keep their centre, so numbers stay comparable between steps.
            before, current = current, list(current)
            for r in rows:
                current[r["cluster"]] = [r[f"c{j}"] for j in range(dim)]
        else:
            warnings.warn(f"k-means has not settled after {max_steps} further steps", stacklevel=2)
    finally:
        cached.unpersist()
    assigned = points.withColumn("cluster", nearest_centre(F.col(features_col), current).cast("int"))
    return assigned, current


def kmeans_clusters(
    df: DataFrame,
    features_col: str = "features",
    k: int = 3,
    max_iter: int = 20,
    seed: int = 42,
    distance: str = "euclidean",
    refine: bool = True,
) -> tuple[DataFrame, list[list[float]]]:
    """Fit k-means (parallel k-means|| start) and assign every row a ``cluster``.

    ``features_col`` holds ``array<double>``.  With Euclidean distance the fit
    is finished to a fixed point, so equal points share a cluster and every
    point is nearest to its own cluster's mean.  Returns rows with ``cluster``
    and the centres.
    """
    vec = df.withColumn("_vec", as_vector(features_col))
    vec = vec.persist()
    try:
        model = KMeans(
            k=k, maxIter=max_iter, seed=seed, featuresCol="_vec", predictionCol="cluster",
            distanceMeasure=distance,
        ).fit(vec)
        centres = [list(map(float, c)) for c in model.clusterCenters()]
        if distance == "euclidean" and refine:
            left = max(1, max_iter - model.summary.numIter)
            result, centres = refine_to_fixed_point(df, features_col, centres, left)
        else:
            result = model.transform(vec).drop("_vec").withColumn("cluster", F.col("cluster").cast("int"))
        show_figures("k-means", {"k": k, "cost": model.summary.trainingCost, "centres": centres})
        return result, centres
    finally:
        vec.unpersist()


def kmeans_cost(points: DataFrame, features_col: str, centres: Sequence[Sequence[float]]) -> DataFrame:
    """``cost``: sum over points of the squared Euclidean distance to the nearest centre."""
    if not centres:
        raise ValueError("at least one centre is needed")
    held = F.array(*[F.lit(float(x)) for c in centres for x in c])
    dim = len(centres[0])
    each = F.transform(
        F.sequence(F.lit(0), F.lit(len(centres) - 1)),
        lambda i: F.aggregate(
            F.zip_with(F.col(features_col), F.slice(held, i * dim + 1, dim), lambda a, b: (a - b) * (a - b)),
            F.lit(0.0), lambda s, x: s + x,
        ),
    )
    return points.agg(F.coalesce(F.sum(F.array_min(each)), F.lit(0.0)).alias("cost"))


def silhouette(
    df: DataFrame, features_col: str, cluster_col: str, distance: str = "squaredEuclidean"
) -> float:
    """Mean silhouette of an assignment (``squaredEuclidean`` or ``cosine``), computed distributed."""
    vec = df.select(as_vector(features_col).alias("_vec"), F.col(cluster_col).cast("double").alias("_c"))
    evaluator = ClusteringEvaluator(
        featuresCol="_vec", predictionCol="_c", metricName="silhouette", distanceMeasure=distance
    )
    return float(evaluator.evaluate(vec))


def k_sweep(
    df: DataFrame,
    features_col: str = "features",
    ks: Sequence[int] = (2, 3, 4, 5, 6),
    distance: str = "cosine",
    max_iter: int = 20,
    seed: int = 42,
) -> DataFrame:
    """``(k, silhouette, sizes)`` for each k; the features are cached once for all fits."""
    spark = df.sparkSession
    measure = "cosine" if distance == "cosine" else "squaredEuclidean"
    vec = df.select(as_vector(features_col).alias("features")).persist()
    try:
        out = []
        for k in ks:
            model = KMeans(k=k, maxIter=max_iter, seed=seed, distanceMeasure=distance).fit(vec)
            pred = model.transform(vec)
            score = ClusteringEvaluator(distanceMeasure=measure).evaluate(pred)
            sizes = sorted(
                (r["n"] for r in pred.groupBy("prediction").agg(F.count(F.lit(1)).alias("n")).collect()),
                reverse=True,
            )
            out.append((int(k), float(score), sizes))
        return spark.createDataFrame(out, "k int, silhouette double, sizes array<long>")
    finally:
        vec.unpersist()
