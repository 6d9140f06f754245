"""The corpus operators on small tables, against brute force and the tokenizer library.

All texts, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tagloom.llm import (
    bpe_automaton, embedding_join, language_id, license_scan, packing, quality_classifier, quality_rules, simhash, token_files, url_filter,
)
from tagloom.llm.components import connected_components
from tagloom.session import fresh_folder

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, component string, part int"
EMPTY = "doc_id long, text string, lang string, source string"


def ids_of(text, end):
    return Tokenizer.from_file(TOKENIZER).encode(text or "", add_special_tokens=False).ids + [end]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: nulls, repeats, a long text, copies, odd white space, columns with clashing names."""
    pick = random.Random(7)
    words = {"en": "the of and to river stone walks under bright".split(), "fr": "le la de et une rivière pierre marche sous".split()}
    rows = []
    for i in range(60):
        lang = "en" if i % 2 else "fr"
        text = " ".join(pick.choice(words[lang]) + pick.choice(["", "", ",", "."]) for _ in range(pick.randint(12, 80)))
        rows.append((i, text, lang, "hot" if i % 3 == 0 else f"s{i % 4}"))
    long = " ".join(pick.choice(words["en"]) for _ in range(30_000))
    rows += [(100, None, "en", None), (101, "", None, "hot"), (102, "  \t\n ", "en", "s1"), (103, long, None, "hot"),
             (104, rows[1][1], "en", "s1"), (104, rows[1][1], "en", "s1"), (None, "a word\r\n\r\nmore  blanks <|endoftext|> 日本", "fr", "s2"),
             (105, "one two three four five six " * 20, "en", "s3"), (106, "A\nA\nb # $\n\nA", None, None)]
    return spark.createDataFrame([(*r, 0, "clash", 9) for r in rows], COLUMNS).repartition(3).persist()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], EMPTY)


def test_quality_rules_match_a_plain_reading(docs, empty):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        grams = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(grams)
        covered = {i + k for i, g in enumerate(grams) if often[g] > 1 for k in range(5)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)

    expected = Counter((r["doc_id"], *plain(r["text"])) for r in docs.collect())
    found = quality_rules.judge_documents(docs).collect()
    assert Counter(tuple(r[:6]) for r in found) == expected
    assert all(not r["kept"] for r in found if r["base_failed"])
    assert quality_rules.judge_documents(empty).count() == 0


def test_quality_rules_reject_an_unusual_make_up(spark):
    pick = random.Random(3)
    prose = lambda: " ".join("".join(pick.choice("aeinorst") for _ in range(pick.randint(1, 7))) for _ in range(80))
    rows = [(i, prose(), "en") for i in range(40)] + [(90, prose().upper(), "en"), (91, prose().replace(" ", "*** "), "en")]
    kept = {r["doc_id"] for r in quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")).where("kept").collect()}
    assert kept == set(range(40))


def test_quality_rules_reject_a_long_text_without_common_words(spark):
    pick = random.Random(4)
    rare = lambda: "".join(pick.choice("aeinorst") for _ in range(pick.randint(4, 8)))
    prose = lambda n, share: " ".join(pick.choice(["the", "of", "and", "to", "in"]) if pick.random() < share else rare() for _ in range(n))
    rows = [(i, prose(50 + 20 * i, 0.25), "en") for i in range(40)] + [(90, prose(1000, 0), "en")]
    found = quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert {r["doc_id"] for r in found if r["kept"]} == set(range(40))


def test_packing_is_whole_gapless_and_mixed(docs, empty):
    pieces = packing.pack_documents(docs, TOKENIZER).collect()
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p["sequence_id"]].append(p)
    sizes = []
    for k in sorted(sequences):
        at = 0
        for p in sorted(sequences[k], key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        sizes.append(at)
    assert sorted(sequences) == list(range(len(sizes))) and set(sizes[:-1]) <= {1024}
    rows = [(r["doc_id"], ids_of(r["text"], 0)) for r in docs.collect()]
    assert sum(sizes) == sum(len(ids) for _, ids in rows)
    texts = dict(rows)
    for p in pieces:
        own = texts[p["doc_id"]][p["start"]:p["start"] + p["length"]]
        assert p["doc_tokens"] == len(texts[p["doc_id"]]) and zlib.crc32(np.array(own, "<u4").tobytes()) == p["ids_crc32"]
    assert packing.pack_documents(empty, TOKENIZER).count() == 0


def test_packing_mixes_more_sources_than_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "MAX_GROUPS", 4)
    monkeypatch.setattr(packing, "WINDOW_SEQUENCES", 1)
    rows = [(100 * s + i, "a b c d e f g " * (20 + s), f"s{s}") for s in range(10) for i in range(20 - s)] + [(9999, "a b " * 700, "rare")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    for shares in (None, {"rare": 0.5}):
        pieces = packing.pack_documents(docs, TOKENIZER, shares=shares).collect()
        tokens, windows, places = Counter(), Counter(), []
        for p in pieces:
            tokens[p["queue"]] += p["length"]
            windows[p["sequence_id"], p["queue"]] += p["length"]
            places.append((p["sequence_id"] * 1024 + p["offset"], p["length"]))
        places.sort()
        total = sum(tokens.values())
        assert set(tokens) == {r[2] for r in rows} and [a for a, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1]]
        weights = {q: (shares or {}).get(q, n / total) for q, n in tokens.items()}
        for q in tokens:
            assert abs(windows[0, q] - 1024 * weights[q] / sum(weights.values())) <= 3, (q, shares)


def test_queues_keep_within_a_token_of_their_share():
    totals, shares = np.array([700.0, 200.0, 3.0]), np.array([700.0, 200.0, 3.0]) / 903
    out = packing.served(totals, shares, np.arange(0.0, 904.0))
    assert (out.sum(axis=1) == np.arange(904)).all() and (np.diff(out, axis=0) >= 0).all()
    assert (abs(out - np.arange(904)[:, None] * shares) <= 1).all()


def test_token_files_round_trip(spark, docs, empty):
    folder = fresh_folder(spark, "files")
    token_files.write_token_files(docs, folder, TOKENIZER, end_id=2)
    found = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r["start"])
    expected = Counter((r["doc_id"], len(i := ids_of(r["text"], 2)), zlib.crc32(np.array(i, "<u4").tobytes())) for r in docs.collect())
    assert Counter((r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in found) == expected
    names = [-1 if r["doc_id"] is None else r["doc_id"] for r in found]
    assert names == sorted(names) and [r["start"] for r in found] == [0, *np.cumsum([r["n_tokens"] for r in found])[:-1]]
    nothing = fresh_folder(spark, "files")
    token_files.write_token_files(empty, nothing, TOKENIZER, end_id=2)
    assert token_files.read_token_files(spark, nothing).count() == 0


def test_token_files_keep_negative_and_missing_ids(spark):
    names = [None, -(1 << 63), -2, -1, 0, (1 << 63) - 1]
    folder = fresh_folder(spark, "files")
    token_files.write_token_files(spark.createDataFrame([(i, "a word") for i in names], "doc_id long, text string"), folder, TOKENIZER, end_id=2)
    assert [r["doc_id"] for r in token_files.read_token_files(spark, folder).orderBy("start").collect()] == names


def test_rans_codes_skewed_and_single_symbols():
    rng = np.random.default_rng(5)
    for ids in (np.minimum(rng.geometric(0.02, 70_001), 900), np.full(1000, 3), np.arange(300)):
        ids = ids.astype(np.uint32)
        freq = token_files.frequencies(np.bincount(ids))
        assert freq.sum() == 1 << token_files.SCALE
        cumulative, slots = token_files._tables(freq)
        coded = token_files.encode_block(ids, freq, cumulative)
        assert (token_files.decode_block(len(ids), *coded, freq, cumulative, slots) == ids).all()


def test_automaton_encodes_as_the_library_does(docs, empty):
    library = Tokenizer.from_file(TOKENIZER)
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    expected = Counter()
    for r in docs.collect():
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids
        expected[r["doc_id"], len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False))] += 1
    assert Counter(map(tuple, bpe_automaton.encode_and_decode(docs, TOKENIZER).collect())) == expected
    assert bpe_automaton.encode_and_decode(empty, TOKENIZER).count() == 0


def test_languages_of_held_out_texts(docs, empty):
    truth = {r["doc_id"]: r["lang"] for r in docs.collect()}
    found = language_id.identify_languages(docs).collect()
    assert len(found) == docs.count()
    for r in found:
        assert r["lang_pred"] == ("und" if r["doc_id"] in (100, 101, 102) else r["lang_pred"]) and 0 <= r["score"] <= 1
        if r["doc_id"] is not None and r["doc_id"] < 60:
            assert r["lang_pred"] == truth[r["doc_id"]] and r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0)
    assert language_id.identify_languages(empty).count() == 0


def test_joined_language_models_keep_every_ngram(spark, docs, monkeypatch):
    rare = spark.createDataFrame([(700 + i, "日本語の文章です", "ja", "s") for i in range(8)], EMPTY)
    rows = docs.select("doc_id", "text", "lang", "source").union(rare)
    key = lambda r: (r["doc_id"] is None, r["doc_id"] or 0)
    sent = sorted(language_id.identify_languages(rows).collect(), key=key)
    monkeypatch.setattr(language_id, "MAX_SENT_NGRAMS", 20)
    joined = sorted(language_id.identify_languages(rows).collect(), key=key)
    assert {r["lang_pred"] for r in joined if r["doc_id"] and r["doc_id"] >= 700} == {"ja"}
    assert len(sent) == len(joined)
    for a, b in zip(sent, joined):
        assert (a["doc_id"], a["held_out"], a["lang_pred"], a["accepted"]) == (b["doc_id"], b["held_out"], b["lang_pred"], b["accepted"])
        assert a["score"] == pytest.approx(b["score"], abs=1e-4) and a["entropy"] == pytest.approx(b["entropy"], abs=1e-4)


def test_quality_votes_on_held_out_texts(spark, docs, empty):
    good = [r["doc_id"] for r in docs.where("doc_id < 60").collect()]
    noisy = docs.where("doc_id < 60").selectExpr("doc_id + 1000 AS doc_id", "replace(upper(text), ' ', '!! ') AS text")
    labels = spark.createDataFrame([(i, 1) for i in good] + [(i + 1000, 0) for i in good], "doc_id long, quality int")
    both = docs.select("doc_id", "text").union(noisy)
    found = [r for r in quality_classifier.classify_quality(both, labels).collect() if r["held_out"] and r["doc_id"] % 1000 < 60]
    assert found and all(r["predicted"] == (r["doc_id"] < 1000) for r in found)
    assert quality_classifier.classify_quality(empty, labels).count() == 0
    assert {r["score"] for r in quality_classifier.classify_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_pipeline_learns_quality_from_texts_that_were_dropped(spark, docs, tmp_path, monkeypatch):
    import corpus_pipeline

    good = docs.where("doc_id < 60").select("doc_id", "text")
    noisy = good.selectExpr("doc_id + 1000 AS doc_id", "replace(upper(text), ' ', '!! ') AS text")
    good.union(noisy).write.parquet(f"{tmp_path}/documents.parquet")
    # Most labels belong to documents that don't exist.
    labels = [(i, int(i < 1000)) for i in [*range(60), *range(1000, 1060), *range(2000, 4000)]]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    monkeypatch.setattr(quality_classifier, "MAX_EXAMPLES", 40)
    left = corpus_pipeline.quality_classifier(spark, good.union(noisy.where("doc_id = 1007")), str(tmp_path))
    assert {r["doc_id"] for r in left.collect()} == set(range(60))


def test_simhash_links_what_is_three_bits_apart(spark, docs, empty):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 300, dtype=np.int64)
    flips = np.array([np.bitwise_xor.reduce(1 << rng.choice(63, n % 5, replace=False)) if n % 5 else 0 for n in range(300)])
    bits = np.unique(np.concatenate([base, base ^ flips]))
    links = simhash.near_links(spark.createDataFrame([(i, int(b)) for i, b in enumerate(bits)], "id long, bits long"), 3)
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    root = np.arange(len(bits))
    a, b = np.nonzero(np.bitwise_count(bits[:, None] ^ bits[None]) <= 3)
    simhash.join_links(root, a, b)
    assert [found.get(i, i) for i in range(len(bits))] == root.tolist()
    grouped = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert grouped[104] == 1 and grouped[101] == grouped[102] == 100
    assert simhash.near_duplicates(empty).count() == 0


def test_embeddings_match_brute_force(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(40, 8))
    near = np.concatenate([points, points[:20] + rng.normal(size=(20, 8)) * 0.15, points[:3]])
    rows = [(i, v.tolist()) for i, v in enumerate(near)]
    odd = [(900, None), (901, [0.0] * 8), (902, [1.0, None] + [0.0] * 6), (903, [float("nan")] * 8), (904, []), (905, [1.0, 2.0])]
    found = {r["vec_id"]: r for r in embedding_join.link_embeddings(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = near / np.linalg.norm(near, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    root = np.arange(len(near))
    simhash.join_links(root, *np.nonzero(links))
    for i in range(len(near)):
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (links[i].sum() - 1, root[i], root[i] == i)
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i, _ in odd)
    assert embedding_join.link_embeddings(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100)}


def test_url_rules_and_aliases(spark):
    page = lambda to: f'<html><head><link rel="canonical" href="{to}"></head></html>'
    rows = [
        (1, "http://A.example.NET/en/x?q", None), (2, "http://a.example.net/de/", None), (3, "no url", None), (4, None, None),
        (5, "https://mirror.test/a", page("http://b.example.com/de/1")), (6, "https://copy.test/", page("https://mirror.test/a")),
        (7, "https://both.test/", page("https://x.org/fr/")), (8, "http://y.net/", page("https://both.test/")), (9, "http://net", None),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: tuple(r)[1:] for r in url_filter.judge_urls(pages, url_filter.page_aliases(pages)).collect()}
    assert found[1] == ("a.example.net", "/en/x", "example.net/en/", "allow") and found[2][2:] == ("net/", "block")
    assert found[3] == found[4] == ("", "", None, "allow") and found[9] == ("net", "", None, "allow")
    assert found[5][2:] == found[6][2:] == (None, "block")
    assert found[7][2:] == (None, "allow") and found[8][2:] == ("net/", "block")


def test_relative_links_name_aliases(spark):
    links = {
        "//b.test/x": "https://b.test/x", "page.html": "https://a.test/d/e/page.html", "?id=1": "https://a.test/d/e/f?id=1", "#top": "https://a.test/d/e/f?q#top",
        "../x/./y?u=http://c.test/": "https://a.test/d/x/y?u=http://c.test/", "/z/..": "https://a.test/", "../../../up": "https://a.test/up", "HTTP://C.test": "HTTP://C.test",
    }
    rows = [("https://a.test/d/e/f?q", f'<link rel="canonical" href="{to}">') for to in links]
    rows += [("http://bare.test", '<meta http-equiv="refresh" content="0; url=page">'), ("no url", '<link rel="canonical" href="page">'), ("http://m.test/", '<link rel="canonical" href="mailto:x">')]
    found = [r["b"] for r in url_filter.page_aliases(spark.createDataFrame(rows, "url string, html string")).collect()]
    assert sorted(found) == sorted([*links.values(), "http://bare.test/page"])
    pages = spark.createDataFrame([(1, "https://a.test/", '<link rel="canonical" href="//b.example.com/de/1">')], "page_id long, url string, html string")
    assert url_filter.judge_urls(pages, url_filter.page_aliases(pages)).first()["verdict"] == "block"


def test_licenses_pass_down_the_directories(spark):
    rows = [
        (1, "http://a.test/lib/LICENSE", "<p>Released under the MIT License.</p>"), (2, "http://a.test/lib/x/page.html", "<p>text</p>"),
        (3, "http://a.test/other.html", "<p>text</p>"), (4, "http://a.test/lib/own.html", "Licensed under the Apache License, Version 2.0."), (5, None, None),
    ]
    found = {r["page_id"]: (r["license"], r["stated_in"]) for r in license_scan.scan_licenses(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: ("MIT", "page"), 2: ("MIT", "a.test/lib/"), 3: (None, None), 4: ("Apache-2.0", "page"), 5: (None, None)}


def test_common_words_do_not_hide_a_license(spark):
    notices = ["Software released under the MIT license", "Software licensed under the Apache License, Version 2.0", "Software licensed under CC BY-NC 4.0"]
    rows = [(i, f"http://a.test/{i}.html", f"<p>{notices[i % 3]}</p>") for i in range(600)]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert Counter(r["license"] for r in found) == {"MIT": 200, "Apache-2.0": 200, "CC-BY-NC-4.0": 200}


def test_pipeline_decides_by_row(spark, tmp_path):
    import corpus_pipeline

    pick = random.Random(5)
    prose = lambda: " ".join("".join(pick.choice("aeinorst") for _ in range(pick.randint(1, 7))) for _ in range(80))
    texts = [prose() for _ in range(30)]
    rows = [*enumerate(texts), (None, prose()), (None, prose()), (3, texts[3]), (None, texts[4]), (5, "again and again " * 30), (6, prose())]
    spark.createDataFrame([(*r, "en", "s") for r in rows], EMPTY).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(30)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).where("start = 0")
    assert Counter(r["doc_id"] for r in packed.collect()) == Counter([*range(30), None, None, 6])


def test_pipeline_keeps_columns_until_it_packs(spark, small):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        folder = fresh_folder(spark, "stage")
        stage(spark, docs, small).write.parquet(folder)
        left = spark.read.parquet(folder)
        assert left.columns == columns and 0 < left.count() <= docs.count(), name
        docs = left
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_pipeline_takes_no_column_for_its_keys(spark, tmp_path):
    """A text that must go does, though the table already has columns named like row keys."""
    import corpus_pipeline

    pick = random.Random(5)
    prose = lambda: " ".join("".join(pick.choice("aeinorst") for _ in range(pick.randint(1, 7))) for _ in range(80))
    rows = [(k, prose(), "en", 7, 7) for k in range(9)] + [(9, "again and again " * 30, "en", 7, 7)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, row_key int, ROW_KEY_0 int").write.parquet(f"{tmp_path}/docs")
    left = corpus_pipeline.quality_rules(spark, spark.read.parquet(f"{tmp_path}/docs"), str(tmp_path))
    assert sorted(r["doc_id"] for r in left.collect()) == list(range(9)) and left.columns[-1] == "ROW_KEY_0"


def test_many_different_ids_fit_the_frequency_table():
    counts = np.ones((1 << 20) + 5, np.int64)
    freq = token_files.frequencies(counts)
    assert freq.min() >= 1 and int(freq.sum()).bit_count() == 1
    ids = np.random.default_rng(3).integers(0, len(counts), 70_000).astype(np.uint32)
    cumulative, slots = token_files._tables(freq)
    words, states, places = token_files.encode_block(ids, freq, cumulative)
    assert (token_files.decode_block(len(ids), words, states, places, freq, cumulative, slots) == ids).all()
