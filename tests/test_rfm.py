"""RFM thresholds, segment laws and cluster labelling."""

from __future__ import annotations

from decimal import Decimal

import numpy as np

from tagloom.operators import rfm


def test_score_thresholds(spark):
    rows = [(1, 0, 49, Decimal("9999.99")), (2, 3, 50, Decimal("49999.50")), (3, 4, 200, Decimal("200000")),
            (4, 15, 150, Decimal("100000")), (5, 16, 1, Decimal("-5")), (6, None, None, None)]
    m = spark.createDataFrame(rows, "userId long, recency int, frequency long, monetary decimal(20,2)")
    got = {r["userId"]: (r["r_score"], r["f_score"], r["m_score"]) for r in rfm.rfm_scores(m).collect()}
    assert got[1] == (5.0, 1.0, 1.0)
    assert got[2] == (5.0, 2.0, 2.0)
    assert got[3] == (4.0, 5.0, 5.0)
    assert got[4] == (2.0, 4.0, 4.0)
    assert got[5] == (1.0, 1.0, 1.0)
    assert got[6] == (None, None, None)


def test_metrics_from_orders(spark):
    rows = [
        (1, "a", "10.005", 1782864000), (1, "b", " 5.00 ", 1782777600), (1, "c", "N/A", None),
        (1, "c", "12,999.00", 1782000000), (2, "d", None, 1782864000), (2, "e", "123456789.00", None),
        (None, "f", "1.00", 1782864000),
    ]
    orders = spark.createDataFrame(rows, "memberId long, orderSn string, orderAmount string, finishTime long")
    got = {r["userId"]: r for r in rfm.rfm_metrics(orders, "2026-07-02").collect()}
    assert got[1]["recency"] == 1 and got[1]["frequency"] == 4 and got[1]["monetary"] == Decimal("15.01")
    assert got[2]["monetary"] is None and got[2]["frequency"] == 2
    assert None not in got


def _check_segment_laws(scores_rows, tagged, centres):
    labels = {r["userId"]: r["rfm"] for r in tagged}
    pts = {u: p for u, p in scores_rows}
    by_point = {}
    for u, p in pts.items():
        if None in p:
            assert labels[u] is None
            continue
        by_point.setdefault(p, set()).add(labels[u])
    assert all(len(v) == 1 for v in by_point.values())
    groups = {}
    for u, p in pts.items():
        if None not in p:
            groups.setdefault(labels[u], []).append(p)
    assert len(groups) <= 5
    means = {lab: np.mean(np.array(ps), axis=0) for lab, ps in groups.items()}
    for lab, ps in groups.items():
        for p in ps:
            own = np.sum((np.array(p) - means[lab]) ** 2)
            assert all(own <= np.sum((np.array(p) - m) ** 2) + 1e-6 for m in means.values())
    ranked = sorted(means.items(), key=lambda kv: -kv[1].sum())
    order = ["high value", "upper-middle", "middle", "lower-middle", "very low"]
    assert [lab for lab, _ in ranked] == order[: len(ranked)] or len({round(m.sum(), 9) for _, m in ranked}) < len(ranked)


def test_segment_laws(spark):
    rng = np.random.default_rng(7)
    rows = [(i, float(rng.integers(1, 6)), float(rng.integers(1, 6)), float(rng.integers(1, 6))) for i in range(400)]
    rows.append((999, None, 2.0, 3.0))
    scores = spark.createDataFrame(rows, "userId long, r_score double, f_score double, m_score double")
    labels = {"0": "high value", "1": "upper-middle", "2": "middle", "3": "lower-middle", "4": "very low"}
    tagged, centres = rfm.rfm_segment(scores, labels, seed=42)
    _check_segment_laws([(r[0], (r[1], r[2], r[3])) for r in rows], tagged.collect(), centres)


def test_segment_with_fewer_points_than_k(spark):
    rows = [(1, 5.0, 5.0, 5.0), (2, 5.0, 5.0, 5.0), (3, 1.0, 1.0, 1.0)]
    scores = spark.createDataFrame(rows, "userId long, r_score double, f_score double, m_score double")
    tagged, centres = rfm.rfm_segment(scores, {"0": "top", "1": "low"}, seed=1)
    got = {r["userId"]: r["rfm"] for r in tagged.collect()}
    assert got == {1: "top", 2: "top", 3: "low"}


def test_label_clusters_by_rank(spark):
    c = spark.createDataFrame([(0, 1.0, 1.0, 1.0), (1, 3.0, 0.0, 0.0), (2, 0.0, 0.0, 3.0), (3, 9.0, 9.0, 9.0)],
                              "cluster int, r double, f double, m double")
    got = {r["cluster"]: (r["rnk"], r["label"]) for r in rfm.label_clusters_by_rank(c, {"0": "a", "1": "b", "2": "c"}).collect()}
    assert got == {3: (0, "a"), 0: (1, "b"), 1: (2, "c"), 2: (3, None)}


def test_quintile_scores_spread(spark, small):
    from tagloom.plans import reports

    rows = reports.rfm_quintile_scores_report(spark, small).collect()
    for col in ("r_score", "f_score", "m_score"):
        counts = {}
        for r in rows:
            if r[col] is not None:
                counts[r[col]] = counts.get(r[col], 0) + 1
        assert len(counts) >= 3, col


def test_segment_laws_on_tables(spark, small):
    from tagloom.plans import reports

    scores = reports.rfm_scores_report(spark, small).collect()
    tagged = reports.rfm_segment_report(spark, small).collect()
    pts = [(r["userId"], (r["r_score"], r["f_score"], r["m_score"])) for r in scores]
    _check_segment_laws(pts, tagged, None)


def test_score_points_are_sorted_once(spark):
    """All triples in one partition, under a single sort: many small sorts in a task each hold a page of memory."""
    triples = [(float(r), float(f), float(m)) for r in range(5, 0, -1) for f in range(1, 6) for m in (3, 1)]
    points = rfm.score_points(spark.createDataFrame(triples * 2, "r_score double, f_score double, m_score double"))
    assert [tuple(r[:4]) for r in points.collect()] == [(*t, 2.0) for t in sorted(triples)]
    plan = points._jdf.queryExecution().executedPlan().toString()
    assert "Coalesce" not in plan and "rangepartitioning" not in plan
