"""Hourly log views, suspicion scores and names asked together, on small built rows."""

from __future__ import annotations
from itertools import combinations

import numpy as np
import pytest

from tagloom.ml.baskets import domains_asked_together
from tagloom.operators.suspicion import client_links, suspicion_scores
from tests.test_logs_streaming import log_rows

DAY = "20260302101500"


def test_suspicion_solves_its_equations(spark):
    rng = np.random.default_rng(3)
    pairs = {(int(c), int(c) // 2 + int(d)) for c, d in zip(rng.integers(0, 40, 90), rng.integers(0, 3, 90))} | {(99, 99)}
    rows = [(f"c{c}", f"D{d}.", DAY) for c, d in pairs] * 2 + [(None, "d1", DAY), ("c1", None, DAY)]
    suspects = spark.createDataFrame([("d0",), ("D0.",), ("elsewhere",), (None,)], "domain string")
    clients, names = sorted({c for c, _ in pairs}), sorted({d for _, d in pairs})
    asks = np.array([[(c, d) in pairs for d in names] for c in clients], float)
    to_client, to_name = asks / asks.sum(1, keepdims=True), (asks / asks.sum(0)).T
    exact = np.linalg.solve(np.eye(len(names)) - to_name @ to_client / 2, np.where(np.array(names) == 0, 0.5, 0.0))
    expected = {("domain", f"d{d}"): x for d, x in zip(names, exact)} | {("client", f"c{c}"): x for c, x in zip(clients, to_client @ exact)}
    got = {(r["kind"], r["name"]): r["score"] for r in suspicion_scores(log_rows(spark, rows), suspects).collect()}
    assert got == pytest.approx(expected, rel=0.001, abs=1e-12) and got["domain", "d99"] == 0
    assert suspicion_scores(log_rows(spark, []), suspects).count() == 0


def test_rules_are_those_of_all_sets(spark):
    rng = np.random.default_rng(5)
    baskets = [{f"n{i}" for i in range(6) if rng.random() < (0.8 if i < 3 else 0.3)} for _ in range(50)]
    rows = [(f"c{k}", name.upper() + ".", DAY) for k, names in enumerate(baskets) for name in names] * 2
    baskets = [b for b in baskets if b]
    support = lambda names: sum(names <= b for b in baskets)
    expected = {}
    for size in range(2, 7):
        for names in map(set, combinations([f"n{i}" for i in range(6)], size)):
            for last in names:
                n, left = support(names), support(names - {last})
                if n * 5 >= len(baskets) and n * 2 >= left:
                    expected[tuple(sorted(names - {last})), last] = (n, n / left, n / left / (support({last}) / len(baskets)))
    got = {(tuple(r["antecedent"]), r["consequent"]): tuple(r)[2:] for r in domains_asked_together(log_rows(spark, rows), 5).collect()}
    assert got.keys() == expected.keys() and all(got[k] == pytest.approx(expected[k]) for k in got)
    assert domains_asked_together(log_rows(spark, [])).count() == 0


def test_steps_by_client_move_no_links(spark):
    links = spark.range(1000).selectExpr("id % 50 AS client", "id % 7 AS name", "0.0D AS own")
    with client_links(links) as kept:
        by_client = kept.groupBy("client").count()
        assert "Exchange" not in by_client._jdf.queryExecution().executedPlan().toString()
        assert {tuple(r) for r in by_client.collect()} == {(c, 20) for c in range(50)}
