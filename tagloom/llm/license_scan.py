"""Licences of web pages: stated by the page itself, or by the nearest directory above it.

Statements are found by the TF-IDF cosine of short passages to templates of
well-known licence notices.  A page that is a licence file or the index of its
directory speaks for the directory; a page without a statement of its own takes
over that of its nearest ancestor directory.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.url_filter import host_of, path_of
from tagloom.session import fresh_folder

#: Usual wordings of licence notices, titles and first paragraphs, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": [
        "licensed under the apache license version 2.0",
        "apache license version 2.0 january 2004",
        "licensed under the apache license version 2.0 the license you may not use this file except in compliance with the license"
        " you may obtain a copy of the license at",
    ],
    "MIT": [
        "released under the mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation"
        " files the software to deal in the software without restriction including without limitation the rights to use copy modify"
        " merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is"
        " furnished to do so subject to the following conditions",
    ],
    "ISC": [
        "released under the isc license",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"
        " provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "BSD-3-Clause": ["redistribution and use in source and binary forms with or without modification are permitted"],
    "MPL-2.0": ["this source code form is subject to the terms of the mozilla public license version 2.0"],
    "CC-BY-4.0": ["this work is licensed under a creative commons attribution 4.0 international license"],
    "CC-BY-NC-4.0": ["licensed under cc by-nc 4.0"],
    "CC0-1.0": ["dedicated to the public domain under cc0 1.0 universal"],
}
#: Licences of one family share their wordings: identifier, name, version and date.
GNU = [
    ("GPL-2.0", "gnu general public license", "2", "june 1991"),
    ("GPL-3.0", "gnu general public license", "3", "29 june 2007"),
    ("LGPL-2.1", "gnu lesser general public license", "2.1", "february 1999"),
    ("LGPL-3.0", "gnu lesser general public license", "3", "29 june 2007"),
    ("AGPL-3.0", "gnu affero general public license", "3", "19 november 2007"),
]
for _id, _name, _version, _date in GNU:
    TEMPLATES[_id] = [
        f"this work is licensed under the {_name} version {_version}",
        f"{_name} version {_version} {_date}",
        f"this program is free software you can redistribute it and or modify it under the terms of the {_name} as published by the"
        f" free software foundation either version {_version} of the license or at your option any later version",
    ]
#: Every notice has one of these, so other passages need no comparison.
SIGNS = r"(?i)licen[cs]e|permission|permitted|public domain"
#: Tags that stand within a sentence.
INLINE = r"(?i)</?(?:a|abbr|b|cite|code|em|font|i|kbd|mark|q|s|samp|small|span|strong|sub|sup|time|tt|u|var)(?:\s[^>]*)?>"
MIN_COSINE = 0.7
#: The pages of a directory are dealt over this many groups, as one directory may hold a large part of all.
PIECES = 32
SPEAKS = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$|/$|(^|/)index\.[a-z]+$"


def _passages() -> Column:
    """Paragraphs and lines that could be a notice, each as a list of lower-case words.

    Tags within a sentence count as blanks, all others end a paragraph, as empty lines do.
    """
    text = F.regexp_replace(F.coalesce("html", F.lit("")), INLINE, " ")
    paragraphs = F.filter(F.split(text, r"<[^>]*>|\n\s*\n"), lambda x: x.rlike(SIGNS))
    lines = F.flatten(F.transform(paragraphs, lambda x: F.split(x, "\n")))
    parts = F.array_distinct(F.concat(paragraphs, F.filter(lines, lambda x: x.rlike(SIGNS))))
    words = lambda x: F.array_remove(F.split(F.lower(x), r"[^\p{L}\p{Nd}.\-]+|\.(?=\s|$)|\.$"), "")
    return F.transform(parts, words)


def stated_licenses(pages: DataFrame) -> DataFrame:
    """Per row of ``pages`` with a notice: row, license and similarity of the best passage.

    Inverse document frequencies come from all candidate passages and the templates.
    """
    spark = pages.sparkSession
    folder = fresh_folder(spark, "notices")
    pages.select("row", F.posexplode(_passages()).alias("passage", "words")).where("size(words) > 0").write.parquet(folder)
    passages = spark.read.parquet(folder)
    templates = {(name, k): text.split() for name, texts in TEMPLATES.items() for k, text in enumerate(texts)}
    vocabulary = sorted({w for words in templates.values() for w in words})
    total = passages.count() + len(templates)
    seen = {w: sum(w in words for words in templates.values()) for w in vocabulary}
    known = F.array(*map(F.lit, vocabulary))
    for r in passages.select(F.explode(F.array_intersect("words", known)).alias("word")).groupBy("word").count().collect():
        seen[r["word"]] += r["count"]
    idf = {w: 1 + math.log(total / n) for w, n in seen.items()}
    others = (
        passages.select(F.explode(F.array_except("words", known)).alias("word")).groupBy("word").count()
        .select("word", (1 + F.log(total / F.col("count"))).alias("idf"))
    )
    norm = {name: math.sqrt(sum((words.count(w) * idf[w]) ** 2 for w in set(words))) for name, words in templates.items()}
    terms = [(*name, w, idf[w], words.count(w) * idf[w] / norm[name]) for name, words in templates.items() for w in sorted(set(words))]
    table = spark.createDataFrame(terms, "license string, wording int, word string, idf double, weight double")
    counted = passages.select("row", "passage", F.explode("words").alias("word")).groupBy("row", "passage", "word").count()
    weights = table.select("word", "idf").distinct().union(others)
    weighed = counted.join(weights, "word").withColumn("x", F.col("count") * F.col("idf"))
    norms = weighed.groupBy("row", "passage").agg(F.sqrt(F.sum(F.col("x") * F.col("x"))).alias("norm"))
    scored = (
        weighed.join(F.broadcast(table.select("word", "license", "wording", "weight")), "word").groupBy("row", "passage", "license", "wording")
        .agg(F.sum(F.col("x") * F.col("weight")).alias("dot")).join(norms, ["row", "passage"])
        .select("row", F.struct((F.col("dot") / F.col("norm")).alias("similarity"), F.col("license")).alias("best"))
    )
    best = scored.groupBy("row").agg(F.max("best").alias("best"))
    return best.select("row", "best.license", "best.similarity").where(F.col("similarity") >= MIN_COSINE)


def scan_licenses(pages: DataFrame) -> DataFrame:
    """Find the licence of every row of ``pages`` (page_id, url, html).

    Returns page_id, directory (host and path up to the last slash), license
    (SPDX identifier, null if none is known), similarity (null if inherited) and
    stated_in: ``page`` or the directory that the licence comes from.  Equally
    similar templates, and equal claims on a directory, rank by identifier.  Null
    pages state nothing, and null URLs lie in no directory.
    """
    spark = pages.sparkSession
    place = F.concat(host_of(F.col("url")), path_of(F.col("url")))
    folder = fresh_folder(spark, "licensed-pages")
    numbered = pages.select("page_id", "url", "html", F.xxhash64("page_id", "url", "html").alias("row"))
    stated = stated_licenses(numbered.dropDuplicates(["row"]))
    numbered.select("page_id", "row", place.alias("place"), F.regexp_extract(place, r"(?s)\A(.*/)", 1).alias("directory")).join(
        stated, "row", "left").write.parquet(folder)
    placed = spark.read.parquet(folder)
    directories = (
        placed.where(F.col("license").isNotNull() & F.col("place").rlike(SPEAKS) & (F.col("directory") != "")).groupBy("directory")
        .agg(F.max(F.struct("similarity", "license"))["license"].alias("inherited")).withColumnRenamed("directory", "above")
    )
    steps = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(steps) - 1), lambda n: F.concat(F.array_join(F.slice(steps, 1, n), "/"), F.lit("/")))
    nearest = (
        placed.where("license IS NULL AND directory <> ''").select("directory").distinct()
        .select("directory", F.explode(above).alias("above")).join(directories, "above").groupBy("directory")
        .agg(F.max(F.struct(F.length("above"), "above", "inherited")).alias("near")).select("directory", "near.above", "near.inherited")
    )
    own = F.col("license").isNotNull()
    dealt = placed.withColumn("piece", F.monotonically_increasing_id() % PIECES)
    copies = nearest.withColumn("piece", F.explode(F.expr(f"sequence(0L, {PIECES - 1}L)")))
    return dealt.join(copies, ["directory", "piece"], "left").select(
        "page_id", "directory", F.coalesce("license", "inherited").alias("license"), "similarity",
        F.when(own, "page").otherwise(F.col("above")).alias("stated_in"),
    )


def page_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Find the licences of the whole ``pages`` table of a folder."""
    return scan_licenses(spark.read.parquet(f"{tables}/pages.parquet"))
