"""Supervised models: house-price regression, passenger survival, flower species.

Each function returns a small result object: the fitted model, the figures a
data team reports (coefficients, training error, accuracy) and the lazy
prediction DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.ml.features import (
    as_array,
    as_vector,
    assemble,
    impute_mean,
    index_strings,
    one_hot,
    scale_by_std,
    split_part,
    split_unit,
)
from tagloom.ml.figures import show_figures

FLOWER_FEATURES = ("sepal_length", "sepal_width", "petal_length", "petal_width")
PASSENGER_FEATURES = ("Pclass", "sexVector", "SibSp", "Parch", "Fare", "defaultAge")


@dataclass
class FitResult:
    model: object
    predictions: DataFrame
    figures: dict = field(default_factory=dict)


# ---------------------------------------------------------------- passengers


def passenger_features(passengers: DataFrame) -> DataFrame:
    """Imputed age, indexed and one-hot sex, then ``(PassengerId, label, features vector)``."""
    imputed = impute_mean(passengers, "Age", "defaultAge")
    indexed = index_strings(imputed, "Sex", "sexIndex")
    encoded = one_hot(indexed, "sexIndex", "sexVector")
    assembled = assemble(encoded, PASSENGER_FEATURES, "features")
    return assembled.select(
        "PassengerId", F.col("Survived").cast("double").alias("label"), "features"
    )


def passenger_survival(
    passengers: DataFrame, train_weight: float = 0.8, seed: int = 42
) -> FitResult:
    """Elastic-net logistic regression (0.1 penalty, 0.8 of it L1, 100 iterations, standardised).

    Trains on the hash-split training share and predicts the test share:
    ``(PassengerId, label, probability, prediction)``.
    """
    feats = passenger_features(passengers).withColumn(
        "part", split_part(F.col("PassengerId"), train_weight, seed)
    )
    train = feats.where(F.col("part") == "train")
    test = feats.where(F.col("part") == "test")
    lr = LogisticRegression(
        family="binomial", maxIter=100, regParam=0.1, elasticNetParam=0.8, standardization=True
    )
    model = lr.fit(train)
    p1 = F.get(as_array("probability"), 1)
    predictions = model.transform(test).select(
        "PassengerId",
        "label",
        p1.alias("probability"),
        F.when(p1 > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
    )
    accuracy = predictions.select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).collect()[0][0]
    figures = {"coefficients": model.coefficients.toArray().tolist(), "intercept": model.intercept, "test_accuracy": accuracy}
    show_figures("passenger survival", figures)
    return FitResult(model, predictions, figures)


# ---------------------------------------------------------------- house prices


def house_price_regression(parsed: DataFrame, train_weight: float = 0.8, seed: int = 42) -> FitResult:
    """Elastic-net linear regression (penalty 1, 0.4 of it L1, 30 iterations, standardised).

    ``parsed`` holds ``(line_key, features array, label)``; rows whose key
    hashes below ``train_weight`` train the model, the rest are predicted:
    ``(label, prediction)``.  Training RMSE and R2 come from the fit summary.
    """
    rows = parsed.select(
        split_unit(F.col("line_key"), seed).alias("u"), as_vector("features").alias("features"), "label"
    )
    train = rows.where(F.col("u") < train_weight)
    test = rows.where(F.col("u") >= train_weight)
    lr = LinearRegression(
        maxIter=30, regParam=1.0, elasticNetParam=0.4, standardization=True, fitIntercept=True
    )
    model = lr.fit(train)
    summary = model.summary
    figures = {
        "coefficients": model.coefficients.toArray().tolist(),
        "intercept": model.intercept,
        "train_rmse": summary.rootMeanSquaredError,
        "train_r2": summary.r2,
    }
    show_figures("house prices", figures)
    predictions = model.transform(test).select("label", "prediction")
    return FitResult(model, predictions, figures)


# ---------------------------------------------------------------- flowers


def flower_features(flowers: DataFrame) -> DataFrame:
    """``(class, classIndex, features)``: species indexed by frequency, measurements scaled by std."""
    indexed = index_strings(flowers, "class", "classIndex")
    raw = assemble(indexed, FLOWER_FEATURES, "raw")
    return scale_by_std(raw, "raw", "features").select("class", "classIndex", "features")


def scaled_flower_measurements(flowers: DataFrame) -> DataFrame:
    """``(class, scaled array<double>)``: the four measurements divided by their sample std."""
    raw = assemble(flowers, FLOWER_FEATURES, "raw")
    return scale_by_std(raw, "raw", "scaledVec").select("class", as_array("scaledVec").alias("scaled"))


def flower_species_classifier(flowers: DataFrame) -> FitResult:
    """Unregularised multinomial logistic regression (30 iterations) fitted on every row.

    Returns per-class training precision and the overall training accuracy:
    ``(class, classIndex, precision, accuracy)``.
    """
    feats = flower_features(flowers)
    lr = LogisticRegression(family="multinomial", maxIter=30, regParam=0.0, labelCol="classIndex")
    model = lr.fit(feats)
    pred = model.transform(feats).select("class", "classIndex", "prediction")
    accuracy = pred.select(
        F.avg((F.col("classIndex") == F.col("prediction")).cast("double"))
    ).scalar()
    per_prediction = pred.groupBy(F.col("prediction").alias("classIndex")).agg(
        F.count(F.lit(1)).alias("predicted"),
        F.count_if(F.col("classIndex") == F.col("prediction")).alias("correct"),
    )
    classes = feats.select("class", "classIndex").distinct()
    result = classes.join(per_prediction, "classIndex", "left").select(
        "class",
        "classIndex",
        F.coalesce(F.col("correct") / F.col("predicted"), F.lit(0.0)).alias("precision"),
        accuracy.alias("accuracy"),
    )
    matrix = model.coefficientMatrix
    figures = {"coefficient_matrix": matrix.toArray().tolist(), "intercepts": model.interceptVector.toArray().tolist()}
    show_figures("flower species", figures)
    return FitResult(model, result, figures)


# ---------------------------------------------------------------- figures


def figures_table(houses: FitResult, passengers: FitResult, flowers: FitResult) -> DataFrame:
    """``(model, figure, item, value)``: coefficients, intercepts and quality of the three models.

    ``item`` is a feature's position from 1, for the flowers after the species and
    a colon; it is the species where a figure belongs to one, else empty.
    """
    rows = []
    for model, fit in (("house", houses), ("passenger", passengers)):
        rows += [(model, "coefficient", str(i), c) for i, c in enumerate(fit.figures["coefficients"], 1)]
        rows.append((model, "intercept", "", fit.figures["intercept"]))
    rows += [("house", "rmse", "", houses.figures["train_rmse"]), ("house", "r2", "", houses.figures["train_r2"])]
    rows.append(("passenger", "accuracy", "", passengers.figures["test_accuracy"]))
    species = flowers.predictions.orderBy("classIndex").collect()
    for r, coefficients, intercept in zip(species, flowers.figures["coefficient_matrix"], flowers.figures["intercepts"]):
        rows += [("flower", "coefficient", f"{r['class']}:{i}", c) for i, c in enumerate(coefficients, 1)]
        rows += [("flower", "intercept", r["class"], intercept), ("flower", "precision", r["class"], r["precision"])]
    rows += [("flower", "accuracy", "", r["accuracy"]) for r in species[:1]]
    spark = houses.predictions.sparkSession
    return spark.createDataFrame([(*r[:3], float(r[3])) for r in rows], "model string, figure string, item string, value double")
