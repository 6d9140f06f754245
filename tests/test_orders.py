"""Order checks, cohorts, audiences, tiers and the repurchase model on small built rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from tagloom.ml import repurchase
from tagloom.operators import logs
from tagloom.plans import profile, reports
from tagloom.plans.tables import read_table
from tagloom.session import fresh_folder
from tests.test_logs_streaming import log_rows

SCHEMA = "id long, memberId long, orderSn string, orderAmount string, finishTime long, paymentCode string"
APRIL = 1775001600  # 2026-04-01 00:00 UTC


def test_top_domains_join_spellings_and_break_ties(spark):
    day = "20260302101500"
    rows = [("1", "B.com.", day), ("1", "b.COM", day), ("2", "a.com", day), (None, "a.com.", day), ("1", "c.com..", day), ("1", None, day), ("1", "x", "2026")]
    got = [tuple(r) for r in logs.top_domains_by_day(log_rows(spark, rows), 2).orderBy("rank").collect()]
    assert got == [(20260302, 1, "a.com", 2, 1), (20260302, 2, "b.com", 2, 1)]


def test_audiences_count_every_member_once_per_tag(spark):
    rows = [("1", "m"), ("2", "m"), ("3", None), ("4", "f")]
    empty = {t: None for t in profile.TAG_COLUMNS}
    table = spark.createDataFrame([{**empty, "userId": u, "gender": g} for u, g in rows], "userId string, " + ", ".join(f"{t} string" for t in profile.TAG_COLUMNS))
    got = profile.audience_sizes(table).collect()
    assert {(r["label"], r["members"], r["share"]) for r in got if r["tag"] == "gender"} == {("m", 2, 0.5), ("f", 1, 0.25), (None, 1, 0.25)}
    assert {(r["label"], r["members"]) for r in got if r["tag"] == "rfm"} == {(None, 4)}
    assert len({r["tag"] for r in got}) == 12


def test_quintile_tiers_rank_as_their_labels(spark, small):
    rows = [r for r in reports.rfm_quintile_segment_report(spark, small).collect() if r["rfm"] is not None]
    tiers, points = defaultdict(list), defaultdict(set)
    for r in rows:
        scores = (r["r_score"], r["f_score"], r["m_score"])
        tiers[r["rfm"]].append(sum(scores))
        points[scores].add(r["rfm"])
    assert len(tiers) == 5 and all(len(labels) == 1 for labels in points.values())
    means = {t: sum(v) / len(v) for t, v in tiers.items()}
    labels = ["high value", "upper-middle", "middle", "lower-middle", "very low"]
    named = [means[t] for t in labels if t in means]
    assert named == sorted(named, reverse=True) and means["high value"] == max(means.values())


@pytest.mark.parametrize("width", [1, 8])
def test_tiers_do_not_depend_on_the_shuffle(spark, small, width):
    before = Counter(map(tuple, reports.rfm_quintile_segment_report(spark, small).collect()))
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(width))
    try:
        assert Counter(map(tuple, reports.rfm_quintile_segment_report(spark, small).collect())) == before
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def test_repurchase_model_is_saved_and_better_than_chance(spark, small, capsys):
    folder = fresh_folder(spark, "repurchase-test")
    rows = read_table(spark, small, "member_orders")
    got = {r["userId"]: r for r in repurchase.predict_repurchase(rows, "2026-04-01", "2026-07-01", folder).collect()}
    assert all(0 <= r["probability"] <= 1 for r in got.values())
    assert "area under ROC" in capsys.readouterr().err
    members = repurchase.labelled_members(rows, "2026-04-01", "2026-07-01")
    scored = PipelineModel.load(folder).transform(members)
    assert BinaryClassificationEvaluator().evaluate(scored) > 0.55
    later = {r["memberId"] for r in rows.where(f"finishTime >= {APRIL} AND finishTime < 1782864000").collect()}
    assert all((r["label"] == 1.0) == (user in later) for user, r in got.items())
