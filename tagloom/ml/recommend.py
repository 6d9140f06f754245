"""Explicit-feedback matrix factorisation (ALS) for ratings: fit, score, recommend, persist."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tagloom.functions.hashing import hash_text_to_unit
from tagloom.ml.figures import show_figures
from tagloom.session import ensure_checkpoint_dir


def split_ratings(parsed: DataFrame, holdout: float = 0.1, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Hold out rows whose ``u`` of ``seed:split:line`` is at least ``1 - holdout``.

    Repeated lines fall on the same side.  ``parsed`` keeps the raw ``line``.
    """
    u = hash_text_to_unit(F.concat(F.lit(f"{seed}:split:"), F.col("line")))
    marked = parsed.withColumn("_u", u)
    train = marked.where(F.col("_u") < 1 - holdout).select("user", "item", "rating")
    test = marked.where(F.col("_u") >= 1 - holdout).select("user", "item", "rating")
    return train, test


def fit_factors(
    train: DataFrame,
    rank: int = 10,
    max_iter: int = 20,
    reg_param: float = 0.01,
    seed: int = 42,
    checkpoint_interval: int = 10,
) -> ALSModel:
    """ALS on ``(user, item, rating)``; unseen users or items are dropped when scoring.

    Factor blocks are checkpointed every ``checkpoint_interval`` iterations
    under the shared checkpoint folder so long lineages survive lost executors.
    """
    ensure_checkpoint_dir(train.sparkSession)
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg_param,
        seed=seed,
        userCol="user",
        itemCol="item",
        ratingCol="rating",
        implicitPrefs=False,
        coldStartStrategy="drop",
        checkpointInterval=checkpoint_interval,
    )
    return als.fit(train)


def factor_table(model: ALSModel) -> DataFrame:
    """``(side, id, factors)`` for every user and item the model knows."""
    users = model.userFactors.select(F.lit("user").alias("side"), F.col("id").cast("int").alias("id"), "features")
    items = model.itemFactors.select(F.lit("item").alias("side"), F.col("id").cast("int").alias("id"), "features")
    return users.unionByName(items).select(
        "side", "id", F.col("features").cast("array<float>").alias("factors")
    )


def predict_pairs(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """``(user, item, prediction)`` for pairs whose user and item both have factors."""
    return model.transform(pairs.select("user", "item")).select("user", "item", "prediction")


def scored_holdout(model: ALSModel, test: DataFrame) -> DataFrame:
    """``(user, item, rating, prediction)`` for held-out ratings with known user and item."""
    return model.transform(test).select(
        "user", "item", "rating", F.col("prediction").cast("double").alias("prediction")
    )


def holdout_rmse(model: ALSModel, test: DataFrame) -> DataFrame:
    """``(n, rmse)`` over held-out ratings with known user and item (never NaN)."""
    scored = model.transform(test)
    err = F.col("rating") - F.col("prediction")
    return scored.agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.sqrt(F.avg(err * err)).alias("rmse")
    )


def items_for_user(model: ALSModel, user: int, n: int = 10) -> DataFrame:
    """The ``n`` best items for one user (rated items included): ``(user, rank, item, score)``."""
    spark = model.userFactors.sparkSession
    who = spark.createDataFrame([(int(user),)], "user int")
    recs = model.recommendForUserSubset(who, n)
    return recs.select("user", F.posexplode("recommendations").alias("pos", "rec")).select(
        F.col("user").cast("int"),
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("rec.item").cast("int").alias("item"),
        F.col("rec.rating").cast("float").alias("score"),
    )


def users_for_item(model: ALSModel, item: int, n: int = 10) -> DataFrame:
    """The ``n`` users scoring one item highest: ``(item, rank, user, score)``."""
    spark = model.itemFactors.sparkSession
    what = spark.createDataFrame([(int(item),)], "item int")
    recs = model.recommendForItemSubset(what, n)
    return recs.select("item", F.posexplode("recommendations").alias("pos", "rec")).select(
        F.col("item").cast("int"),
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("rec.user").cast("int").alias("user"),
        F.col("rec.rating").cast("float").alias("score"),
    )


def unseen_items(model: ALSModel, ratings: DataFrame, n: int = 10) -> DataFrame:
    """``(user, rank, item, score)``: each user's ``n`` best items among those the user has not rated.

    The best ``n + r`` items of a user with ``r`` rated ones hold all that can be
    wanted.  Users are scored in classes by the size of ``r``, doubling from class to
    class, so nobody's list is much longer than their own ratings call for.
    """
    seen = ratings.select("user", "item").distinct()
    size = F.ceil(F.log2(F.count(F.lit(1)))).cast("int")
    users = seen.groupBy("user").agg(size.alias("size")).persist()
    best = None
    for r in users.select("size").distinct().orderBy("size").collect():
        recs = model.recommendForUserSubset(users.where(F.col("size") == r["size"]), n + 2 ** r["size"])
        best = recs if best is None else best.unionByName(recs)
    if best is None:
        return ratings.sparkSession.createDataFrame([], "user int, rank int, item int, score float")
    scored = best.select("user", F.explode("recommendations").alias("rec")).select(
        "user", F.col("rec.item").alias("item"), F.col("rec.rating").alias("score")
    )
    order = Window.partitionBy("user").orderBy(F.desc("score"), "item")
    unseen = scored.join(seen, ["user", "item"], "left_anti").withColumn("rank", F.row_number().over(order))
    return unseen.where(F.col("rank") <= n).select("user", "rank", "item", "score")


def save_and_reload(model: ALSModel, path: str) -> ALSModel:
    """Persist the model to ``path`` (a new folder) and load the copy back."""
    model.write().save(path)
    return ALSModel.load(path)


def score_with_copy(model: ALSModel, copy: ALSModel, pairs: DataFrame) -> DataFrame:
    """``(user, item, prediction, reloaded)``: both models score the same rows."""
    first = model.transform(pairs.select("user", "item"))
    copy.setPredictionCol("reloaded")
    both = copy.transform(first)
    return both.select("user", "item", "prediction", "reloaded")


@dataclass
class RatingProgram:
    """Everything the rating program reports, plus the scored held-out ratings."""

    model: ALSModel
    scored: DataFrame
    figures: dict = field(default_factory=dict)


def run_rating_program(
    parsed: DataFrame,
    copy_path: str,
    holdout: float = 0.1,
    seed: int = 42,
    top_user: int = 1,
    top_item: int = 1,
    n: int = 10,
) -> RatingProgram:
    """Split, fit, score the held-out ratings, recommend, save and reload.

    Reports (in ``figures``, and in the log) the held-out RMSE, the top items
    for one user and the top users for one item, and whether the reloaded
    copy scores the held-out pairs exactly like the original.
    """
    train, test = split_ratings(parsed, holdout, seed)
    model = fit_factors(train, seed=seed)
    copy = save_and_reload(model, copy_path)
    copy.setPredictionCol("reloaded")
    # Scored once; all figures and the result come from the stored scores.
    scored = copy.transform(model.transform(test)).checkpoint()
    err = F.col("rating") - F.col("prediction")
    found = scored.agg(
        F.count(F.lit(1)), F.sqrt(F.avg(err * err)), F.count_if(~F.col("prediction").eqNullSafe(F.col("reloaded")))
    )
    n_scored, rmse, mismatches = found.collect()[0]
    figures = {
        "heldout_n": n_scored,
        "heldout_rmse": rmse,
        "top_items": [(r["item"], r["score"]) for r in items_for_user(model, top_user, n).collect()],
        "top_users": [(r["user"], r["score"]) for r in users_for_item(model, top_item, n).collect()],
        "reloaded_mismatches": mismatches,
    }
    show_figures("rating recommender", figures)
    return RatingProgram(model, scored.select("user", "item", "rating", F.col("prediction").cast("double").alias("prediction")), figures)
