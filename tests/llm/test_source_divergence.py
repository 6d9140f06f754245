"""The source audit against a plain recount; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tagloom.llm import source_divergence
from tagloom.llm.source_divergence import audit_sources


def plain_audit(rows, least, top):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    documents, counts, sources = Counter(), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
        documents.update((lang, t) for t in set(terms))
        counts[lang, source].update(terms)
        sources[lang].add(source)
    result = set()
    for lang in sources:
        kept = [t for (l, t), n in documents.items() if l == lang and n >= least]
        whole = sum((counts[lang, s] for s in sources[lang]), Counter())

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p, q = {s: shares(counts[lang, s]) for s in sources[lang]}, shares(whole)
        for s in sources[lang]:
            pair = [(sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in sources[lang] if o != s]
            term = [(p[s][t] - q[t], t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, items, most in (("pair", pair, None), ("term", term, top)):
                ranked = sorted(items, key=lambda x: (-x[0], x[1].encode()))[:most]
                result |= {(lang, s, part, item, value, k) for k, (value, item) in enumerate(ranked, 1)}
    return result


@pytest.fixture(scope="module")
def rows():
    """Odd rows too: nulls, an empty text, a very long one, copies, a language of one document, chunks that share terms."""
    pick = random.Random(5)
    words = ["stone", "Stone,", "river", "(river)", "été", "éTÉ", "well-known", "known", "x1y", "日本", "rare-rare", "ÀB", *(f"w{chr(97 + k)}" for k in range(20))]
    texts = [" ".join(pick.choices(words[k % 5:], k=pick.randint(0, 25))) for k in range(150)]
    rows = [(t, pick.choice(["en", "en", "de", None]), pick.choice(["hot", "hot", "a", "b", None])) for t in texts]
    rows += [rows[0]] * 12 + [(None, "en", "silent"), ("", "en", ""), ("stone  river\t\n" * 20_000, "en", "hot"), ("only here", "fr", "z"), ("or here", "fr", "y")]
    return rows


@pytest.mark.parametrize("least", [1, 9, 30])
def test_the_audit_matches_a_plain_recount(spark, rows, least, monkeypatch):
    monkeypatch.setattr(source_divergence, "SLICE_ROWS", 20)
    monkeypatch.setattr(source_divergence, "BLOCK_ROWS", 25)
    docs = spark.createDataFrame([(*r, "clash", 3) for r in rows], "text string, lang string, source string, term string, n int").repartition(3)
    found = audit_sources(docs, min_documents=least, top=4).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == plain_audit(rows, least, 4)


def test_no_documents_give_no_rows(spark):
    assert audit_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
