"""Licence notices: texts, links inside notices, and a plain version of the comparison.

All pages here are made up for the tests; the licence wordings are the usual ones.
"""

from __future__ import annotations

import math
import random
from collections import Counter

from tagloom.llm import license_scan

PAGES = "page_id long, url string, html string"
MIT = """<pre>The MIT License

Copyright (c) someone

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:</pre>"""


def licenses(spark, texts):
    rows = [(i, f"http://a.test/{i}.html", text) for i, text in enumerate(texts)]
    return [r["license"] for r in license_scan.scan_licenses(spark.createDataFrame(rows, PAGES)).orderBy("page_id").collect()]


def test_texts_and_linked_names_of_licenses(spark):
    cases = {
        MIT: "MIT",
        MIT.replace("The MIT License", ""): "MIT",
        '<p>Licensed under the <a href="/l">Apache License</a>, <b>Version 2.0</b></p>': "Apache-2.0",
        "GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991": "GPL-2.0",
        "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007": "GPL-3.0",
        "This work is licensed under the GNU Lesser General Public License, version 3": "LGPL-3.0",
        "<p>You need a driving licence and the permission of your parents.</p>": None,
        "<p>Apache</p><p>License</p>": None,
        "": None,
        "plain words " * 100_000 + "\nReleased under the MIT license": "MIT",
    }
    assert licenses(spark, cases) == list(cases.values())


def test_nothing_is_stated_by_an_empty_table(spark):
    assert license_scan.scan_licenses(spark.createDataFrame([], PAGES)).count() == 0


def test_similarities_match_a_plain_version(spark):
    pick = random.Random(8)
    wordings = [(name, text.split()) for name, texts in license_scan.TEMPLATES.items() for text in texts]
    passages = []
    for _ in range(120):
        words = [w for w in pick.choice(wordings)[1] if pick.random() < 0.8] + pick.choices(["our", "code", "is", "the"], k=pick.randint(0, 3))
        passages.append(["license", *words])
    every = passages + [words for _, words in wordings]
    seen = Counter(w for words in every for w in set(words))
    weigh = lambda words: {w: n * (1 + math.log(len(every) / seen[w])) for w, n in Counter(words).items()}
    size = lambda x: math.sqrt(sum(v * v for v in x.values()))
    expected = {}
    for row, words in enumerate(passages):
        x = weigh(words)
        found = max((sum(x.get(w, 0) * v for w, v in y.items()) / size(x) / size(y), name) for name, t in wordings for y in [weigh(t)])
        if found[0] >= license_scan.MIN_COSINE:
            expected[row] = found
    pages = spark.createDataFrame([(row, " ".join(words)) for row, words in enumerate(passages)], "row long, html string")
    found = {r["row"]: (r["similarity"], r["license"]) for r in license_scan.stated_licenses(pages).collect()}
    assert found.keys() == expected.keys() and 20 < len(found)
    for row, (similarity, name) in found.items():
        assert abs(similarity - expected[row][0]) < 1e-9 and name == expected[row][1]
