"""Model jobs: parsing, features, metrics against brute force, clustering and ALS laws."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagloom.ml import clustering, features, lines, metrics, models, recommend
from tagloom.plans import model_reports
from tagloom.plans.tables import read_table
from tagloom.session import fresh_folder


def test_parse_lines_edge_cases(spark):
    good = "  " + "   ".join(str(i) for i in range(1, 14)) + "  24.5"
    rows = [(good,), (good + "\t",), ("   ",), ("1 2 3",), (" ".join(["x"] * 14),)]
    parsed = lines.parse_housing_lines(spark.createDataFrame(rows, "line string")).collect()
    assert len(parsed) == 2 and parsed[0]["label"] == 24.5 and parsed[0]["features"][:2] == [1.0, 2.0]
    rating_rows = [("1\t2\t3\t999",), ("1\t2\t3",), ("",), ("1\t2\tx\t9",), ("1\t2\t3\t4\t5",), ("1\t2\t4.5\t",),
                   ("99999999999\t2\t3\t4",), ("1\t2\t3\t999",)]
    got = lines.parse_rating_lines(spark.createDataFrame(rating_rows, "line string")).collect()
    assert sorted(map(tuple, got)) == [(1, 2, 3.0), (1, 2, 3.0), (1, 2, 4.5)]


def test_feature_steps(spark, small):
    p = read_table(spark, small, "passengers")
    imputed = features.impute_mean(p, "Age", "defaultAge")
    assert imputed.where("defaultAge is null").count() == 0
    onehot = model_reports.sex_one_hot_report(spark, small).collect()
    assert all(sum(r["sexVector"]) == 1.0 and r["sexVector"][int(r["sexIndex"])] == 1.0 for r in onehot)
    feats = model_reports.passenger_feature_report(spark, small).collect()
    assert all(len(r["features"]) == 7 for r in feats)
    split = model_reports.passenger_split_report(spark, small)
    share = split.where("part = 'train'").count() / split.count()
    assert 0.72 < share < 0.88


def test_metrics_against_brute_force(spark):
    rows = [(3.0, 2.5), (1.0, 1.0), (4.0, 5.0), (2.0, 2.0)]
    df = spark.createDataFrame(rows, "label double, prediction double")
    got = metrics.regression_metrics(df).collect()[0]
    y = np.array([r[0] for r in rows]); p = np.array([r[1] for r in rows])
    assert math.isclose(got["rmse"], math.sqrt(np.mean((y - p) ** 2)))
    assert math.isclose(got["r2"], 1 - np.sum((y - p) ** 2) / np.sum((y - y.mean()) ** 2))
    cls = spark.createDataFrame([(1.0, 1.0), (1.0, 0.0), (0.0, 0.0), (0.0, 0.0), (0.0, 1.0)], "label double, prediction double")
    m = {r["metric"]: r["value"] for r in metrics.classification_metrics(cls).collect()}
    assert math.isclose(m["accuracy"], 0.6)
    assert math.isclose(m["precision_1"], 0.5) and math.isclose(m["precision_0"], 2 / 3)
    assert math.isclose(m["weighted_recall"], 0.6)


def test_supervised_models(spark, small):
    surv = model_reports.passenger_survival_report(spark, small).collect()
    acc = sum(r["prediction"] == r["label"] for r in surv) / len(surv)
    assert acc >= 0.75 and all(0 <= r["probability"] <= 1 for r in surv)
    assert all((r["probability"] > 0.5) == (r["prediction"] == 1.0) for r in surv)
    parsed = lines.parse_housing_lines(read_table(spark, small, "housing_lines"), keep_key=True)
    fit = models.house_price_regression(parsed)
    assert fit.figures["train_r2"] > 0
    flowers = models.flower_species_classifier(read_table(spark, small, "flower_samples")).predictions.collect()
    assert len(flowers) == 3 and flowers[0]["accuracy"] >= 0.95


def test_kmeans_fixed_point(spark, small):
    pts = read_table(spark, small, "flower_samples").select(
        F.array("sepal_length", "sepal_width", "petal_length", "petal_width").alias("features"))
    assigned, centres = clustering.kmeans_clusters(pts, "features", k=3, seed=42)
    rows = assigned.collect()
    X = np.array([r["features"] for r in rows]); c = np.array([r["cluster"] for r in rows])
    means = np.array([X[c == k].mean(axis=0) for k in sorted(set(c))])
    d = ((X[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(X)), np.searchsorted(sorted(set(c)), c)]
    assert np.all(own <= d.min(axis=1) + 1e-6)
    cost = clustering.kmeans_cost(pts, "features", means.tolist()).collect()[0]["cost"]
    assert math.isclose(cost, float(d.min(axis=1).sum()), rel_tol=1e-9)


def test_k_sweep(spark, small):
    out = model_reports.flower_k_sweep_report(spark, small).collect()
    n = read_table(spark, small, "flower_samples").count()
    assert [r["k"] for r in out] == [2, 3, 4, 5, 6]
    assert all(-1 <= r["silhouette"] <= 1 and sum(r["sizes"]) == n and len(r["sizes"]) <= r["k"] for r in out)


def test_als_laws(spark, small):
    model, train, test = model_reports.rating_fit(spark, small)
    factors = {(r["side"], r["id"]): np.array(r["factors"]) for r in recommend.factor_table(model).collect()}
    users = {r["user"] for r in train.select("user").distinct().collect()}
    items = {r["item"] for r in train.select("item").distinct().collect()}
    assert {k[1] for k in factors if k[0] == "user"} == users
    assert {k[1] for k in factors if k[0] == "item"} == items
    preds = recommend.predict_pairs(model, test).collect()
    assert all(r["user"] in users and r["item"] in items for r in preds)
    for r in preds[:50]:
        assert math.isclose(r["prediction"], float(factors[("user", r["user"])] @ factors[("item", r["item"])]), rel_tol=1e-4, abs_tol=1e-4)
    copy = recommend.save_and_reload(model, fresh_folder(spark, "als-test"))
    both = recommend.score_with_copy(model, copy, test).collect()
    assert all(r["prediction"] == r["reloaded"] for r in both)
    rmse = recommend.holdout_rmse(model, test).collect()[0]
    mean = train.agg(F.avg("rating")).collect()[0][0]
    base = math.sqrt(np.mean([(r["rating"] - mean) ** 2 for r in recommend.scored_holdout(model, test).collect()]))
    assert rmse["rmse"] < base
    top = recommend.items_for_user(model, 1, 10).collect()
    if ("user", 1) in factors:
        scores = sorted((float(factors[("user", 1)] @ v) for (s, _), v in factors.items() if s == "item"), reverse=True)
        assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
        assert math.isclose(top[0]["score"], scores[0], rel_tol=1e-4)
    item = min(items)
    score = {k: float(v @ factors["item", item]) for (side, k), v in factors.items() if side == "user"}
    found = recommend.users_for_item(model, item, 10).orderBy("rank").collect()
    assert [(r["item"], r["rank"]) for r in found] == [(item, k + 1) for k in range(min(10, len(users)))]
    assert [r["score"] for r in found] == pytest.approx(sorted(score.values(), reverse=True)[:10], rel=1e-4)
    assert all(score[r["user"]] == pytest.approx(r["score"], rel=1e-4) for r in found)


def test_rating_program_figures(spark):
    """Ratings made up for the test, each the product of a user's and an item's number."""
    rows = [(f"{u},{i}", u, i, float((1 + u % 3) * (1 + i % 2))) for u in range(1, 25) for i in range(1, 13)]
    ratings = spark.createDataFrame(rows, "line string, user int, item int, rating double")
    program = recommend.run_rating_program(ratings, fresh_folder(spark, "als-test"), holdout=0.2)
    scored, figures = program.scored.collect(), program.figures
    errors = [r["rating"] - r["prediction"] for r in scored]
    assert figures["heldout_n"] == len(scored) > 20 and figures["reloaded_mismatches"] == 0
    assert figures["heldout_rmse"] == pytest.approx(math.sqrt(np.mean(np.square(errors)))) and figures["heldout_rmse"] < 0.3
    assert {i % 2 for i, _ in figures["top_items"][:6]} == {1} and {u % 3 for u, _ in figures["top_users"][:8]} == {2}


def test_unseen_items_match_brute_force(spark):
    import numpy as np

    from tagloom.ml import recommend

    # User 0 has rated all items but two; the others between one and twelve.
    pairs = [(0, i) for i in range(18)] + [(u, (u * 3 + j) % 20) for u in range(1, 12) for j in range(u + 1)]
    rows = [(u, i, float((u * 7 + i * 5) % 5 + 1)) for u, i in pairs]
    ratings = spark.createDataFrame(rows + rows[:3], "user int, item int, rating double")
    model = recommend.fit_factors(ratings, rank=3, max_iter=5)
    users = {r["id"]: np.array(r["features"]) for r in model.userFactors.collect()}
    items = {r["id"]: np.array(r["features"]) for r in model.itemFactors.collect()}
    got = {(r["user"], r["rank"]): (r["item"], r["score"]) for r in recommend.unseen_items(model, ratings, 4).collect()}
    seen = set(pairs)
    for user, factors in users.items():
        scores = sorted((float(factors @ f) for i, f in items.items() if (user, i) not in seen), reverse=True)[:4]
        mine = [got[user, k + 1] for k in range(len(scores))]
        assert (user, len(scores) + 1) not in got and not any((user, item) in seen for item, _ in mine)
        assert np.allclose([s for _, s in mine], scores, atol=1e-4)


def test_figures_explain_the_predictions(spark, small, capsys):
    from tagloom.ml import lines
    from tagloom.ml.features import split_unit
    from tagloom.plans import model_reports
    from tagloom.plans.tables import read_table

    got = {(r["model"], r["figure"], r["item"]): r["value"] for r in model_reports.model_figures_report(spark, small).collect()}
    shown = capsys.readouterr().err
    assert all(name in shown for name in ("house prices train_r2", "passenger survival test_accuracy", "flower species intercepts"))
    rows = lines.parse_housing_lines(read_table(spark, small, "housing_lines"), keep_key=True)
    train = rows.where(split_unit(rows["line_key"], 42) < 0.8).collect()
    weights = [got["house", "coefficient", str(i)] for i in range(1, 14)]
    errors = [r["label"] - got["house", "intercept", ""] - sum(w * x for w, x in zip(weights, r["features"])) for r in train]
    assert abs((sum(e * e for e in errors) / len(errors)) ** 0.5 - got["house", "rmse", ""]) < 1e-6
    assert sum(k[:2] == ("flower", "coefficient") for k in got) == 12
