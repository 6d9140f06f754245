"""Ready-made model reports over a folder of business tables.

Each function takes a session and the folder holding the tables as Parquet
and returns a DataFrame.  Fits use fixed seeds, so all rating reports of the same
ratings describe the same factors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.ml import clustering, features, lines, models, recommend, repurchase
from tagloom.plans.tables import read_table
from tagloom.session import fresh_folder

SEED = 42

# ---------------------------------------------------------------- parsing


def housing_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """House price lines as 13 features and a price label."""
    return lines.parse_housing_lines(read_table(spark, folder, "housing_lines"))


def rating_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rating lines as (user, item, rating)."""
    return lines.parse_rating_lines(read_table(spark, folder, "rating_lines"))


PARSE_RATING_LINES_SQL = r"""
WITH p AS (SELECT string_split(line, chr(9)) AS f FROM rating_lines)
SELECT TRY_CAST(f[1] AS INTEGER) AS "user", TRY_CAST(f[2] AS INTEGER) AS item, TRY_CAST(f[3] AS DOUBLE) AS rating
FROM p
WHERE len(f) = 4 AND regexp_matches(f[1], '^[+-]?[0-9]+$') AND regexp_matches(f[2], '^[+-]?[0-9]+$')
  AND regexp_matches(f[3], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
  AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
"""

PARSE_HOUSING_LINES_SQL = r"""
WITH p AS (
  SELECT regexp_split_to_array(regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g'), '[ \t]+') AS f
  FROM housing_lines
)
SELECT list_transform(f[1:13], lambda x: CAST(x AS DOUBLE)) AS features, CAST(f[14] AS DOUBLE) AS label
FROM p
WHERE len(f) = 14
  AND len(list_filter(f, lambda x: NOT regexp_matches(x, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'))) = 0
"""

# ---------------------------------------------------------------- passengers


def imputed_age_report(spark: SparkSession, folder: str) -> DataFrame:
    """Passenger ages with gaps filled by the rounded mean age."""
    p = read_table(spark, folder, "passengers").select("PassengerId", "Age")
    return features.impute_mean(p, "Age", "defaultAge")


IMPUTE_MEAN_AGE_SQL = """
SELECT PassengerId, Age, coalesce(Age, (SELECT round(CAST(avg(Age) AS DECIMAL(38, 10)), 2)::DOUBLE FROM passengers)) AS defaultAge
FROM passengers
"""


def sex_index_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sex as a frequency-ordered index."""
    p = read_table(spark, folder, "passengers").select("PassengerId", "Sex")
    return features.index_strings(p, "Sex", "sexIndex")


INDEX_STRINGS_SQL = """
WITH c AS (SELECT Sex, count(*) AS n FROM passengers GROUP BY Sex),
r AS (SELECT Sex, CAST(row_number() OVER (ORDER BY n DESC, Sex) - 1 AS DOUBLE) AS sexIndex FROM c)
SELECT p.PassengerId, p.Sex, r.sexIndex FROM passengers p JOIN r USING (Sex)
"""


def sex_one_hot_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sex index as a one-hot list keeping every category."""
    indexed = sex_index_report(spark, folder)
    encoded = features.one_hot(indexed, "sexIndex", "sexVec")
    return encoded.select("PassengerId", "sexIndex", features.as_array("sexVec").alias("sexVector"))


def passenger_feature_report(spark: SparkSession, folder: str) -> DataFrame:
    """The passenger feature vector as a list of doubles, with the survival label."""
    feats = models.passenger_features(read_table(spark, folder, "passengers"))
    return feats.select("PassengerId", "label", features.as_array("features").alias("features"))


def passenger_split_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repeatable 80/20 train/test assignment of passengers."""
    p = read_table(spark, folder, "passengers").select("PassengerId")
    return p.select("PassengerId", features.split_part(F.col("PassengerId"), 0.8, SEED).alias("part"))


SPLIT_TRAIN_TEST_SQL = """
SELECT PassengerId,
  CASE WHEN (('0x' || substr(md5('42:split:' || CAST(PassengerId AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0) < 0.8
       THEN 'train' ELSE 'test' END AS part
FROM passengers
"""


def passenger_survival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Survival probability and prediction for the held-out passengers."""
    return models.passenger_survival(read_table(spark, folder, "passengers"), 0.8, SEED).predictions


# ---------------------------------------------------------------- houses


def house_price_report(spark: SparkSession, folder: str) -> DataFrame:
    """Elastic-net house price predictions for the held-out lines."""
    parsed = lines.parse_housing_lines(read_table(spark, folder, "housing_lines"), keep_key=True)
    return models.house_price_regression(parsed, 0.8, SEED).predictions


# ---------------------------------------------------------------- flowers


def scaled_flowers_report(spark: SparkSession, folder: str) -> DataFrame:
    """Flower measurements divided by their sample standard deviations."""
    return models.scaled_flower_measurements(read_table(spark, folder, "flower_samples"))


SCALE_FEATURES_SQL = """
WITH s AS (SELECT stddev_samp(sepal_length) a, stddev_samp(sepal_width) b, stddev_samp(petal_length) c,
                  stddev_samp(petal_width) d FROM flower_samples)
SELECT class, [CASE WHEN a = 0 THEN 0.0 ELSE sepal_length / a END, CASE WHEN b = 0 THEN 0.0 ELSE sepal_width / b END,
               CASE WHEN c = 0 THEN 0.0 ELSE petal_length / c END, CASE WHEN d = 0 THEN 0.0 ELSE petal_width / d END] AS scaled
FROM flower_samples, s
"""


def flower_k_sweep_report(spark: SparkSession, folder: str) -> DataFrame:
    """Silhouette and cluster sizes of cosine k-means for k = 2..6."""
    flowers = read_table(spark, folder, "flower_samples")
    pts = flowers.select(F.array(*[F.col(c) for c in models.FLOWER_FEATURES]).alias("features"))
    return clustering.k_sweep(pts, "features", (2, 3, 4, 5, 6), "cosine", 20, SEED)


def model_figures_report(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients and quality of the house, passenger and flower models."""
    houses = lines.parse_housing_lines(read_table(spark, folder, "housing_lines"), keep_key=True)
    return models.figures_table(
        models.house_price_regression(houses, 0.8, SEED),
        models.passenger_survival(read_table(spark, folder, "passengers"), 0.8, SEED),
        models.flower_species_classifier(read_table(spark, folder, "flower_samples")),
    )


# ---------------------------------------------------------------- members


def repurchase_report(spark: SparkSession, folder: str) -> DataFrame:
    """How likely the held-out members were to order again in the second quarter of 2026."""
    orders = read_table(spark, folder, "member_orders")
    return repurchase.predict_repurchase(orders, "2026-04-01", "2026-07-01", fresh_folder(spark, "repurchase-model"), SEED)


# ---------------------------------------------------------------- ratings

def rating_fit(spark: SparkSession, folder: str):
    """``(model, train, test)`` for the folder's ratings."""
    parsed = lines.parse_rating_lines(read_table(spark, folder, "rating_lines"), keep_line=True)
    train, test = recommend.split_ratings(parsed, 0.1, SEED)
    model = recommend.fit_factors(train, rank=10, max_iter=20, reg_param=0.01, seed=SEED)
    return model, train, test


def rating_recommender_report(spark: SparkSession, folder: str) -> DataFrame:
    """The full rating program; returns held-out ratings with the model's prediction."""
    parsed = lines.parse_rating_lines(read_table(spark, folder, "rating_lines"), keep_line=True)
    program = recommend.run_rating_program(parsed, fresh_folder(spark, "rating-model"), 0.1, SEED)
    return program.scored


def rating_factors_report(spark: SparkSession, folder: str) -> DataFrame:
    """User and item factor vectors of the fitted rating model."""
    model, _, _ = rating_fit(spark, folder)
    return recommend.factor_table(model)


def rating_pairs_report(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the held-out (user, item) pairs."""
    model, _, test = rating_fit(spark, folder)
    return recommend.predict_pairs(model, test)


def rating_rmse_report(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out RMSE of the rating model."""
    model, _, test = rating_fit(spark, folder)
    return recommend.holdout_rmse(model, test)


def items_for_user_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best items for user 1."""
    model, _, _ = rating_fit(spark, folder)
    return recommend.items_for_user(model, 1, 10)


def users_for_item_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best users for item 1."""
    model, _, _ = rating_fit(spark, folder)
    return recommend.users_for_item(model, 1, 10)


def saved_scoring_report(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out pairs scored by the model and by its saved-and-reloaded copy."""
    model, _, test = rating_fit(spark, folder)
    copy = recommend.save_and_reload(model, fresh_folder(spark, "rating-model"))
    return recommend.score_with_copy(model, copy, test)


def unseen_items_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best unrated items of every user, written together with the factors behind them."""
    ratings = lines.parse_rating_lines(read_table(spark, folder, "rating_lines")).persist()
    model = recommend.fit_factors(ratings, rank=10, max_iter=20, reg_param=0.01, seed=SEED)
    target = fresh_folder(spark, "unseen-items")
    recommend.factor_table(model).write.parquet(f"{target}/factors")
    recommend.unseen_items(model, ratings, 10).write.parquet(f"{target}/recommendations")
    ratings.unpersist()
    return spark.read.parquet(f"{target}/recommendations")


ONE_HOT_ENCODE_SQL = f"""
WITH idx AS ({INDEX_STRINGS_SQL}), c AS (SELECT CAST(max(sexIndex) AS INTEGER) + 1 AS c FROM idx)
SELECT PassengerId, sexIndex,
       list_transform(range(c.c), lambda i: CASE WHEN i = sexIndex THEN 1.0 ELSE 0.0 END) AS sexVector
FROM idx, c
"""

ASSEMBLE_FEATURES_SQL = f"""
WITH oh AS ({ONE_HOT_ENCODE_SQL}), age AS ({IMPUTE_MEAN_AGE_SQL})
SELECT p.PassengerId, CAST(p.Survived AS DOUBLE) AS label,
       list_concat([CAST(p.Pclass AS DOUBLE)], oh.sexVector,
                   [CAST(p.SibSp AS DOUBLE), CAST(p.Parch AS DOUBLE), p.Fare, age.defaultAge]) AS features
FROM passengers p JOIN oh USING (PassengerId) JOIN age USING (PassengerId)
"""
