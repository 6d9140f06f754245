"""Mixing sources against plain calculations; all documents are made up for the tests."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tagloom.llm.source_mix import cheapest_flow, mix_documents


def plain_targets(sizes, weights, most):
    """Share by weight, stop at the limits, share the excess again until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    target, open_, left = {}, set(names), float(sum(sizes.values()))
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level > most * sizes[s]}
        if not full:
            return target | {s: weight[s] * level for s in open_}
        target |= {s: float(most * sizes[s]) for s in full}
        left -= sum(target[s] for s in full)
        open_ -= full
    return target


def test_each_source_gets_its_target(spark):
    pick = random.Random(4)
    rows = [(k, pick.randint(1, 400), pick.choice(["hot", "hot", "hot", "a", "b", "é", None, ""])) for k in range(600)]
    rows += [(900, 20_000, "hot"), (901, 0, "a"), (902, 0, "silent"), (903, 5, "tiny"), (904, 7, "tiny"), (None, 50, "a"), (None, 50, "a"), (3, 60, "b"), (3, 60, "b")]
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], "doc_id long, size int, source string, taken int, sources string")
    docs = docs.withColumn("sources", F.array("source"))
    found = mix_documents(docs.repartition(5)).collect()
    assert Counter((r["doc_id"], r["size"], r["sources"][0]) for r in found) == Counter(rows)
    sizes, taken = Counter(), Counter()
    for r in found:
        sizes[r["sources"][0]] += r["size"]
        taken[r["sources"][0]] += r["taken"]
        assert r["taken"] in [r["size"] * k for k in range(4)]
    expected = plain_targets({s: sizes[s] for s in sizes}, (1, 2, 3), 3)
    assert {r["sources"][0]: r["shares"][0]["target"] for r in found} == pytest.approx(expected)
    assert all(abs(taken[s] - expected[s]) <= 10 for s in sizes)
    again = mix_documents(docs.repartition(2)).collect()
    assert Counter((r["doc_id"], r["taken"]) for r in again) == Counter((r["doc_id"], r["taken"]) for r in found)


def test_shared_documents_serve_the_source_that_lacks_words(spark):
    rows = [(k, 10, ["a"] if k < 80 else ["a", "b"] if k < 90 else ["b", "c", "b"] if k < 99 else []) for k in range(100)]
    found = mix_documents(spark.createDataFrame(rows, "doc_id long, size long, sources array<string>"), weights=(1,)).collect()
    taken = defaultdict(int)
    for r in found:
        taken[tuple(r["sources"])] += r["taken"]
    # c stops at three times its 90 words, a and b should get 360 each: a from its own, b from what it shares with a.
    assert taken == {("a",): 360, ("a", "b"): 300, ("b", "c"): 270, (): 0}


def test_the_flow_is_the_cheapest():
    pick = random.Random(9)
    for _ in range(60):
        sizes = [pick.randint(0, 2) for _ in range(3)]
        members = [sorted(pick.sample(range(3), pick.randint(1, 3))) for _ in sizes]
        quotas = {s: pick.randint(0, 4) for s in range(3)}

        def fits(given):
            """Hall's condition: no set of groups gives more than its sources take."""
            groups = [g for g in range(3) if given[g]]
            return all(sum(given[g] for g in some) <= sum(quotas[s] for s in set().union(*(members[g] for g in some)))
                       for n in range(1, len(groups) + 1) for some in itertools.combinations(groups, n))

        cost = lambda given: sum(max(0, x - size) + max(0, x - 2 * size) for x, size in zip(given, sizes))
        best = min((-sum(x), cost(x)) for x in itertools.product(*(range(3 * s + 1) for s in sizes)) if fits(x))
        found = cheapest_flow(sizes, members, dict(quotas), 3)
        assert fits(found) and (-sum(found), cost(found)) == best


def test_an_empty_table(spark):
    assert mix_documents(spark.createDataFrame([], "doc_id long, size long, sources array<string>")).count() == 0
