"""Resampling against a plain recount; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tagloom.llm.importance_resampling import gain_planes, gain_sums, resample


def plain_draw(rows, target, percent, least, buckets, longest):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))
        runs = [" ".join(words[k:k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    corpus, wanted = (Counter(b for t in texts for b in features(t)[1]) for texts in ([r[1] for r in rows], target))
    s, t = sum(corpus.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1.0) * (s + buckets) / ((corpus[b] + 1.0) * (t + buckets)))) for b in range(buckets)]
    scored = []
    for doc_id, text in rows:
        n, found = features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        scored.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n >= least])
    long = sorted((r for r in scored if r[4]), key=lambda r: (-r[3], r[0] is None, r[0]))
    rank = {id(r): k for k, r in enumerate(long[:len(long) * percent // 100], 1)}
    return Counter((*r[:4], rank.get(id(r))) for r in scored)


@pytest.mark.parametrize("buckets, longest", [(10_000, 1), (77, 3)])
def test_the_draw_matches_a_plain_one(spark, buckets, longest):
    pick = random.Random(2)
    words = ["Stone", "river's", "été", "x1", "日本", "a_b", *(f"w{k}" for k in range(40))]
    rows = [(k - 5, " ".join(pick.choices(words[k % 9:], k=pick.randint(0, 60)))) for k in range(200)]
    rows += [(7, rows[3][1]), (7, rows[3][1]), (None, rows[4][1]), (None, None), (400, ""), (401, "stone, River " * 30_000)]
    target = [rows[k][1] for k in range(0, 40, 2)] + [None]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, text string, weight string, row int").repartition(3)
    found = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), 30, 20, buckets, longest)
    assert Counter(tuple(r) for r in found.collect()) == plain_draw(rows, target, 30, 20, buckets, longest)


def test_bit_planes_add_up_to_the_plain_sum():
    pick = np.random.default_rng(1)
    gains = pick.integers(-9000, 9000, 1000)
    owners, found = pick.integers(0, 7, 50_000), pick.integers(0, 30, 50_000) ** 2
    assert gain_sums(found, owners, 8, gain_planes(gains)).tolist() == [int(gains[found[owners == k]].sum()) for k in range(8)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "a word")], "doc_id long, text string")
    assert resample(none, one).count() == 0
    assert [r["rank"] for r in resample(one, none).collect()] == [None]
