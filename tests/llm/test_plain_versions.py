"""Corpus operators against plain versions of their methods, on texts and links made up for the tests."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from tagloom.llm import language_id, packing, quality_classifier, token_ids, url_filter
from tagloom.llm.bpe_automaton import Automaton
from tagloom.llm.token_ids import byte_letters


def test_automaton_follows_any_ordered_merge_rules():
    pick, compared = random.Random(1), 0
    for _ in range(300):
        vocabulary, merges, tokens = {c: i for i, c in enumerate(byte_letters())}, [], list("abc")
        for _ in range(12):
            a, b = pick.choice(tokens), pick.choice(tokens)
            if (a, b) not in merges:
                merges.append((a, b))
                if a + b not in vocabulary:
                    vocabulary[a + b] = len(vocabulary)
                    tokens.append(a + b)
        try:
            automaton = Automaton(vocabulary, merges)
        except ValueError:
            continue
        library = Tokenizer(models.BPE(vocab=vocabulary, merges=merges))
        for _ in range(40):
            word = "".join(pick.choice("abc") for _ in range(pick.randint(1, 14)))
            assert automaton.encode(word.encode()) == library.encode(word).ids, (word, merges)
            compared += 1
    assert compared > 5_000


def test_words_are_encoded_as_in_their_text(monkeypatch):
    """Texts made up of odd words, also while the table of words starts anew again and again."""
    pick, path = random.Random(6), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = ["river", "Stone", "é", "e\u0301", "ß", "日本", "4", "½", ".", ",", "!!", "'", "'s", "'t", "(", "_", "—", "…", "<|endoftext|>", "ÿ"]
    word = lambda: "".join(pick.choice(pieces) for _ in range(pick.randint(1, 4)))
    texts = ["".join(word() + pick.choice("    \n") for _ in range(60)) + "end" for _ in range(60)]
    library = Tokenizer.from_file(path)
    for most in (token_ids.KEPT_WORDS, 5):
        monkeypatch.setattr(token_ids, "KEPT_WORDS", most)
        encoder = token_ids.WordEncoder(path)
        for k in range(0, len(texts), 10):
            for text, ids in zip(texts[k:k + 10], encoder.encode(pa.array(texts[k:k + 10]))):
                assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_words_met_before_do_not_go_to_the_library_again(monkeypatch):
    encoder = token_ids.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = pa.array(["Read (all) 3 rules!! Don't shout...\nIt's 4.5, isn't it?"])
    first, sent = encoder.encode(texts)[0].tolist(), []
    monkeypatch.setattr(encoder, "text_ids", lambda words: sent.extend(words) or [[0]] * len(words))
    assert encoder.encode(texts)[0].tolist() == first and sent == []


def test_votes_match_a_plain_version(spark):
    """Neighbours, their weights and the labels that count, from the latent vectors on."""
    pick = random.Random(2)
    word = lambda letters: "".join(pick.choice(letters) for _ in range(5))
    texts = {i: " ".join(word("abcde" if i % 2 else "cdefg") for _ in range(30)) for i in range(60)}
    labels = [(i, i % 2) for i in range(50)] + [(4, 1), (7, 0), (7, 0), (8, 0)]
    docs, marks = spark.createDataFrame(list(texts.items()), "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int")
    found = {r["doc_id"]: r["score"] for r in quality_classifier.classify_quality(docs, marks, "doc_id >= 50").collect()}
    known = [i for i in range(50) if i not in (4, 7)]  # those two are labelled both ways
    rows = {i: quality_classifier.term_weights(t).astype(float) for i, t in texts.items()}
    fitted = np.stack([rows[i] for i in known])
    idf = np.log((1 + len(known)) / (1 + (fitted > 0).sum(axis=0))) + 0.1
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    _, values, axes = np.linalg.svd(unit(fitted * idf), full_matrices=False)
    axes = axes[:quality_classifier.DIMENSIONS][values[:quality_classifier.DIMENSIONS] ** 2 > 1e-6]
    vectors = unit(unit(fitted * idf) @ axes.T)
    for i, row in rows.items():
        likeness = vectors @ unit(unit(row * idf) @ axes.T)
        near = np.argsort(-likeness)[:quality_classifier.NEIGHBOURS]
        votes = np.maximum(likeness[near], 1e-6)
        assert found[i] == pytest.approx(sum(v for v, k in zip(votes, near) if known[k] % 2) / votes.sum(), abs=1e-3)


def test_language_models_match_plain_kneser_ney(spark):
    pick = random.Random(3)
    texts = [("ab"[i % 2], " ".join("".join(pick.choice("abcd" if i % 2 else "cdef") for _ in range(pick.randint(1, 6))) for _ in range(9))) for i in range(12)]
    order, discount = language_id.ORDER, language_id.DISCOUNT
    counted = language_id.count_ngrams(spark.createDataFrame(texts, "lang string, text string"))
    fitted = language_id.fit_models(counted)
    counts = defaultdict(Counter)
    for r in counted.collect():
        counts[r["lang"]][r["gram"]] = r["n"]
    floor = 2.0 ** fitted.floor

    def probability(own, gram):
        if not gram:
            return floor
        level = own
        for _ in range(order - len(gram)):
            level = Counter(g[1:] for g in level)
        after = {g: n for g, n in level.items() if g[:-1] == gram[:-1]}
        shorter = probability(own, gram[1:])
        if not after:
            return shorter
        return (max(level[gram] - discount, 0) + discount * len(after) * shorter) / sum(after.values())

    every = sorted({g for own in counts.values() for g in own})
    scored = {r["gram"]: r["logs"] for r in language_id.score_ngrams(counted, counted.select("gram").distinct(), fitted.langs).collect()}
    assert len(every) > 50
    for gram in every:
        for k, lang in enumerate(fitted.langs):
            assert scored[gram][k] == pytest.approx(math.log2(probability(counts[lang], gram)), abs=1e-6)


def test_texts_of_one_labelled_id(spark):
    """The same text stands for the id whatever the order of the rows."""
    rows = [(1, "good words here"), (1, "QQ ZZ QQ ZZ"), (2, "bad ## ## ##"), (3, "some good words")]
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    scores = [
        sorted((r["doc_id"], r["score"]) for r in quality_classifier.classify_quality(spark.createDataFrame(order, "doc_id long, text string"), labels, "false").collect())
        for order in (rows, rows[::-1])
    ]
    assert scores[0] == scores[1]


def test_url_verdicts_match_a_plain_version(spark):
    pick = random.Random(4)
    hosts = ["a.net", "example.net", "x.example.com", "b.org", "c.test", "d.test", "e.test", "f.test"]
    urls = [f"http://{h}{p}{k}" for h in hosts for p in ("/en/", "/fr/", "/de/") for k in range(6)]
    links = [(pick.choice(urls), pick.choice(urls)) for _ in range(60)]
    group = {u: {u} for u in urls}
    for a, b in links:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for u in group[b]:
                group[u] = group[a]

    def rule(url):
        host, path = url[7:].split("/", 1)
        fits = [(len(h + p), verdict) for verdict, h, p in url_filter.RULES if f".{host}".endswith(f".{h}") and f"/{path}".startswith(p)]
        return max(fits)[1] if fits else None

    def verdict(url):
        others = {rule(u) for u in group[url]}
        return rule(url) or ("allow" if "allow" in others else "block" if "block" in others else "allow")

    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_filter.judge_urls(pages, spark.createDataFrame(links, "a string, b string")).collect()
    assert {urls[r["page_id"]]: r["verdict"] for r in found} == {u: verdict(u) for u in urls}
    assert {verdict(u) for u in urls if rule(u) is None} == {"allow", "block"}
    assert url_filter.judge_urls(pages.limit(0), spark.createDataFrame([], "a string, b string")).count() == 0


def test_url_of_great_length(spark):
    url = "http://c.test/" + "x/" * 200_000
    pages = spark.createDataFrame([(1, url, f'<link rel="canonical" href="http://a.net/">{"<p>text</p>" * 50_000}')], "page_id long, url string, html string")
    assert url_filter.judge_urls(pages, url_filter.page_aliases(pages)).first()["verdict"] == "block"


def test_packing_refuses_a_share_of_nothing(spark):
    docs = spark.createDataFrame([(1, "text", "s")], "doc_id long, text string, source string")
    with pytest.raises(ValueError):
        packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), shares={"s": 0})
