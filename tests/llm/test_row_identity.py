"""Missing and repeated ids, tree walks over many vectors, languages beyond the largest ones, and alias tags.

All texts, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from tagloom.llm import embedding_join, language_id, quality_rules, simhash, url_filter

VECTORS = "vec_id long, embedding array<double>"


def test_fingerprints_link_through_rows_without_an_id(spark, monkeypatch):
    # Fingerprints 0, 7 and 63 are a chain of three bits a step; the texts stand for them.
    rows = [(9, "0"), (None, "7"), (4, "63"), (4, str(1 << 40)), (None, str(0xFFFF << 20)), (2, str((1 << 40) + (0xFF << 50)))]
    monkeypatch.setattr(simhash, "_fingerprints", lambda docs, shingle: docs.selectExpr("doc_id", "CAST(text AS long) AS bits"))
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    groups = {int(r["fingerprint"], 16): r["component_id"] for r in found}
    # 1 << 40 is one bit from 0, so its group is the same.
    assert groups == {0: 4, 7: 4, 63: 4, 1 << 40: 4, 0xFFFF << 20: None, (1 << 40) + (0xFF << 50): 2}
    assert len(found) == len(rows)


def test_crowded_cells_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 16)
    rng = np.random.default_rng(6)
    bits = np.unique(np.bitwise_or.reduce(1 << rng.integers(0, 63, (400, 3)), axis=1))
    links = simhash.near_links(spark.createDataFrame([(int(b), int(b)) for b in bits], "id long, bits long"), 3).collect()
    root, expected = np.arange(len(bits)), np.arange(len(bits))
    at = {int(b): k for k, b in enumerate(bits)}
    simhash.join_links(root, np.array([at[r["a"]] for r in links]), np.array([at[r["b"]] for r in links]))
    simhash.join_links(expected, *np.nonzero(np.bitwise_count(bits[:, None] ^ bits[None]) <= 3))
    assert root.tolist() == expected.tolist()


def test_vectors_may_share_an_id_or_have_none(spark):
    rows = [(5, [1.0, 0.0]), (5, [0.0, 1.0]), (7, [1.0, 0.1]), (8, [0.1, 1.0]), (None, [-1.0, 0.0]), (3, [-1.0, 0.1]), (None, [0.0, -1.0])]
    found = sorted((tuple(r) for r in embedding_join.link_embeddings(spark.createDataFrame(rows, VECTORS)).collect()), key=str)
    assert found == sorted([
        (5, 1, 5, True), (5, 1, 5, True), (7, 1, 5, False), (8, 1, 5, False), (None, 1, 3, False), (3, 1, 3, True), (None, 0, None, False)
    ], key=str)


def test_trees_and_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(embedding_join, "BLOCK", 200)
    monkeypatch.setattr(embedding_join, "LEAF", 8)
    monkeypatch.setattr(embedding_join, "CENTRES", 4)
    rng = np.random.default_rng(8)
    points = np.repeat(rng.normal(size=(300, 6)), 4, axis=0) + rng.normal(size=(1200, 6)) * 0.2
    found = embedding_join.link_embeddings(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(points)], VECTORS)).collect()
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    links, root = unit @ unit.T >= 0.9, np.arange(len(points))
    simhash.join_links(root, *np.nonzero(links))
    assert sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in found) == [
        (i, n - 1, r) for i, (n, r) in enumerate(zip(links.sum(axis=1).tolist(), root.tolist()))]


def test_small_languages_are_judged_by_their_own_reference(spark, monkeypatch):
    pick = random.Random(9)
    prose = lambda letters, common: " ".join(
        pick.choice(common) if pick.random() < 0.4 else "".join(pick.choice(letters) for _ in range(pick.randint(4, 8))) for _ in range(150))
    rows = [(i, prose("aeinorst", ["the", "of", "and"]), "large") for i in range(60)]
    rows += [(100 + i, prose("AEINORST", ["UN", "ET", "LA"]), "small") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    columns = ("doc_id", "kept", "class_distance", "word_distance")
    found = {most: None for most in (200, 1)}
    for most in found:
        monkeypatch.setattr(quality_rules, "MAX_LANGUAGES", most)
        found[most] = sorted(tuple(r[c] if not isinstance(r[c], float) else round(r[c], 9) for c in columns) for r in quality_rules.judge_documents(docs).collect())
    assert found[1] == found[200] and all(r[1] for r in found[1])


def test_only_the_relation_of_a_tag_makes_an_alias(spark):
    html = [
        '<link rel="stylesheet" href="/canonical.css">', "<link href=/a rel=canonical>", "<LINK REL='nofollow canonical' HREF='/b'/>",
        '<link rel="canonical-ish" href="/c">', '<meta name="refresh" content="0; url=/d">', '<meta http-equiv="Refresh" content="0; URL=/e">',
        '<link rel="icon" href="/f"><link rel="canonical" href="/g">',
    ]
    pages = spark.createDataFrame([("https://x.test/", h) for h in html], "url string, html string")
    assert sorted(r["b"] for r in url_filter.page_aliases(pages).collect()) == [f"https://x.test/{k}" for k in "abeg"]


def test_marks_without_a_letter_are_no_word():
    texts = pa.array(["́̂", "áb ́", "1́c", None])
    at, words, ends = language_id.split_words(texts)
    found = [[w for w in (words[i].as_py() for i in at[a:b]) if w] for a, b in zip(ends, ends[1:])]
    assert found == [[], ["áb"], ["c"], []]


def test_a_vector_is_sent_once_for_each_block(spark, monkeypatch):
    """Random vectors, which no tree can keep apart, are not multiplied beyond the comparisons they take part in."""
    monkeypatch.setattr(embedding_join, "BLOCK", 500)
    monkeypatch.setattr(embedding_join, "CENTRES", 4)
    points = np.random.default_rng(5).normal(size=(2_000, 32))
    rows = spark.createDataFrame([(v.tolist(), i, 1) for i, v in enumerate(points)], "v array<double>, id long, n long")
    sent, blocks = embedding_join.blocks_to_compare(rows, 0.9)
    assert 4 <= blocks <= 4 + 2_000 // 500
    assert sent.groupBy("id").count().where(f"count > {blocks}").count() == 0
    assert sent.where("i = j").count() == 2_000
