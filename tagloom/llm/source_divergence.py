"""Source divergence: how the wording of each source differs from its language and from its other sources.

The texts are taken apart into chunks between white space, which recur far more
often than texts do.  Every run of documents is summed up as one row for each
source and distinct chunk.  Equal chunks then meet in one group, where each is
split into its terms once, and the terms take over the chunk's occurrences and
documents.

A term counts if enough documents of its language hold it.  Several chunks of
one document may hold the same term ("word" and "word,"), so documents cannot
simply be added up.  A chunk that enough documents hold settles the matter for
its terms.  All other chunks are in few documents and carry their numbers, and
these are counted without repeats.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagloom.llm.words import byte_map, slices, split_words
from tagloom.session import fresh_folder

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
#: What lies between terms; a chunk is counted without it at either end.
BETWEEN = "".join(chr(b) for b in range(128) if not chr(b).isalpha())
#: Bytes of text and documents that are summed up at once.
SLICE_BYTES, SLICE_ROWS = 16_000_000, 20_000
#: Shares are whole numbers out of this many.
UNIT = 1_000_000_000
#: Counts of terms that one task compares at once.
BLOCK_ROWS = 500_000
CHUNKS = "lang string, source string, chunk string, occurrences long, documents long, rows array<long>"
TERMS = "lang string, source string, term string, occurrences long, common boolean, rows array<long>"
PAIRS = "lang string, source string, item string, value long"


def _lists(values: np.ndarray, owner: np.ndarray, n: int) -> pa.Array:
    """``n`` lists of ``values``, which are sorted by the list they go to."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32()), pa.array(values, pa.int64()))


def count_chunks(docs: DataFrame, min_documents: int) -> DataFrame:
    """Occurrences and documents of each chunk in a run of documents, by language and source.

    ``rows`` numbers the documents if they are fewer than ``min_documents``.
    """
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = byte_map()
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES, SLICE_ROWS):
                numbers, kinds, owners = split_words(part.column("text"), table)
                trimmed = pc.ascii_trim(kinds, BETWEEN).dictionary_encode()
                numbers, kinds = trimmed.indices.to_numpy()[numbers], trimmed.dictionary
                groups = pa.StructArray.from_arrays([part.column("lang"), part.column("source")], names=["lang", "source"])
                names = {}
                group = np.array([names.setdefault((g["lang"], g["source"]), len(names)) for g in groups.to_pylist()], np.int64)
                # Documents in order of their group, so that one sort puts each chunk's groups together too.
                order = np.argsort(group, kind="stable")
                place = np.empty_like(order)
                place[order] = np.arange(len(order))
                held, times = np.unique(numbers.astype(np.int64) * len(part) + place[owners], return_counts=True)
                chunk, doc = held // len(part), order[held % len(part)]
                key = chunk * len(names) + group[doc]
                starts = np.flatnonzero(np.diff(key, prepend=-1))
                if not len(starts):
                    continue
                documents = np.diff(np.append(starts, len(key)))
                few = documents < min_documents
                owner = np.repeat(np.arange(len(starts)), documents)
                listed = few[owner]
                by_group = pa.array(group[doc[starts]])
                lang, source = (pa.array([g[k] for g in names], pa.string()).take(by_group) for k in (0, 1))
                yield pa.RecordBatch.from_arrays([
                    lang, source, kinds.take(pa.array(chunk[starts])).cast(pa.string()),
                    pa.array(np.add.reduceat(times, starts)), pa.array(documents),
                    _lists(part.column("row").to_numpy()[doc[listed]], owner[listed], len(starts)),
                ], names=[x.split()[0] for x in CHUNKS.split(", ")])

    return rows.mapInArrow(count, CHUNKS)


def chunk_terms(chunks: DataFrame, min_documents: int) -> DataFrame:
    """Split every distinct chunk once and hand its counts to its terms.

    Chunks are dealt by their hash, so that all rows of one chunk meet.
    ``common`` tells that a single chunk of the term is in enough documents of the
    language; otherwise ``rows`` numbers the documents.
    """
    n = 4 * int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def split(table: pa.Table) -> pa.Table:
        codes = {c: table.column(c).combine_chunks().dictionary_encode() for c in ("lang", "source", "chunk")}
        lang, source, chunk = (codes[c].indices.to_numpy().astype(np.int64) for c in codes)
        found = [TERM.findall(x) for x in codes["chunk"].dictionary.to_pylist()]
        terms = pa.array([t for ts in found for t in ts], pa.string()).dictionary_encode()
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        documents = table.column("documents").to_numpy()
        _, same = np.unique(lang * len(found) + chunk, return_inverse=True)
        common = np.bincount(same, documents)[same] >= min_documents
        # One entry for each term of each row's chunk.
        times = sizes[chunk]
        row = np.repeat(np.arange(len(chunk)), times)
        at = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times) + np.repeat((np.cumsum(sizes) - sizes)[chunk], times)
        term = terms.indices.to_numpy().astype(np.int64)[at]
        key = (lang[row] * len(codes["source"].dictionary) + source[row]) * max(1, len(terms.dictionary)) + term
        keys, first, group = np.unique(key, return_index=True, return_inverse=True)
        occurrences = np.zeros(len(keys), np.int64)
        np.add.at(occurrences, group, table.column("occurrences").to_numpy()[row])
        lists = table.column("rows").combine_chunks()
        bounds, flat = lists.offsets.to_numpy().astype(np.int64), lists.values.to_numpy()
        rare = ~common[row]
        counts = np.diff(bounds)[row[rare]]
        listed = np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(bounds[row[rare]], counts)
        owner, holder = np.repeat(group[rare], counts), flat[listed]
        order = np.lexsort((holder, owner))
        owner, holder = owner[order], holder[order]
        new = np.ones(len(owner), bool)
        new[1:] = (np.diff(owner) != 0) | (np.diff(holder) != 0)
        origin = pa.array(row[first])
        return pa.table({
            "lang": codes["lang"].take(origin).cast(pa.string()), "source": codes["source"].take(origin).cast(pa.string()),
            "term": terms.take(pa.array(at[first])).cast(pa.string()), "occurrences": occurrences,
            "common": np.bincount(group, common[row], len(keys)) > 0, "rows": _lists(holder[new], owner[new], len(keys)),
        })

    return chunks.withColumn("bucket", F.pmod(F.xxhash64("chunk"), F.lit(n))).groupBy("bucket").applyInArrow(split, TERMS)


def term_counts(docs: DataFrame, min_documents: int) -> DataFrame:
    """``(lang, source, term, n)``: occurrences of the terms that at least ``min_documents`` documents of the language hold."""
    spark = docs.sparkSession
    folder = fresh_folder(spark, "terms")
    chunk_terms(count_chunks(docs, min_documents), min_documents).write.parquet(folder)
    terms = spark.read.parquet(folder)
    kept = (
        terms.select("lang", "term", "common", F.explode_outer("rows").alias("row")).groupBy("lang", "term")
        .agg(F.max("common").alias("common"), F.count_distinct("row").alias("documents"))
        .where(F.col("common") | (F.col("documents") >= min_documents)).select("lang", "term")
    )
    totals = terms.groupBy("lang", "source", "term").agg(F.sum("occurrences").alias("n"))
    return totals.join(kept, ["lang", "term"]).select("lang", "source", "term", "n")


def share(count: str, total: str, kept: str) -> F.Column:
    """A term's smoothed share of all occurrences, in exact whole numbers."""
    return F.expr(f"1 + ({UNIT} * (cast({count} AS decimal(20, 0)) + 5)) div (cast({total} AS decimal(20, 0)) + 5 * {kept})")


def source_distances(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """For each two sources of a language the sum of the differences between their shares, over all terms.

    The terms of a language are dealt over many blocks.  A block holds the shares
    of its terms in every source and adds up its part of all distances.
    """
    blocks = F.ceil(F.col("entries") / BLOCK_ROWS)
    shares = counts.join(groups, ["lang", "source"]).select(
        "lang", F.pmod(F.xxhash64("term"), blocks).alias("block"), "source", "term", share("n", "total", "kept").alias("p")
    )
    everywhere = groups.where("kept > 0").select(
        "lang", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"), "source", share("0", "total", "kept").alias("p")
    )

    def differ(key: tuple, own: pa.Table, sources: pa.Table) -> pa.Table:
        names = sources.column("source").to_pylist()
        number = {s: k for k, s in enumerate(names)}
        absent = sources.column("p").to_numpy()
        terms = own.column("term").combine_chunks().dictionary_encode()
        term = terms.indices.to_numpy()
        column = np.array([number[s] for s in own.column("source").to_pylist()], np.int64)
        p = own.column("p").to_numpy()
        order = np.argsort(term, kind="stable")
        sums = np.zeros((len(names), len(names)), np.int64)
        step = max(1, 2_000_000 // len(names))
        for low in range(0, len(terms.dictionary), step):
            here = order[slice(*np.searchsorted(term[order], [low, low + step]))]
            held = np.tile(absent, (min(step, len(terms.dictionary) - low), 1))
            held[term[here] - low, column[here]] = p[here]
            for k in range(len(names)):
                sums[k] += np.abs(held - held[:, k:k + 1]).sum(axis=0)
        a, b = np.nonzero(~np.eye(len(names), dtype=bool))
        names = pa.array(names, pa.string())
        return pa.table({
            "lang": pa.array([key[0].as_py()] * len(a), pa.string()), "source": names.take(pa.array(a)), "item": names.take(pa.array(b)), "value": sums[a, b],
        })

    parts = shares.groupBy("lang", "block").cogroup(everywhere.groupBy("lang", "block")).applyInArrow(differ, PAIRS)
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, min_documents: int = 30, top: int = 50) -> DataFrame:
    """How every source of ``docs`` (text, lang, source) differs in wording from the rest of its language.

    Part ``pair`` compares a source with each other source of the language, part
    ``term`` names up to ``top`` terms that it uses more than the language as a
    whole.  Nulls count as empty text, and rows that repeat are documents of their
    own.  A source without terms takes part with equal shares; where a language
    keeps no terms, all its sources are at distance 0.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "term-counts")
    term_counts(docs, min_documents).write.parquet(folder)
    counts = spark.read.parquet(folder)
    present = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    kept = counts.groupBy("lang").agg(F.count_distinct("term").alias("kept"), F.sum("n").alias("lang_total"), F.count("*").alias("entries"))
    groups = (
        present.join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").join(kept, "lang", "left")
        .select("lang", "source", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "kept", "lang_total", "entries")])
    )
    apart = source_distances(counts, groups)
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = (
        groups.select("lang", "source").join(others, "lang").where("source <> item").join(apart, ["lang", "source", "item"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    )
    overall = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    above = (
        counts.where("n > 0").join(groups, ["lang", "source"]).join(overall, ["lang", "term"])
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                (share("n", "total", "kept") - share("lang_n", "lang_total", "kept")).alias("value"))
        .where("value > 0")
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(above.withColumn("rank", rank).where(F.col("rank") <= top))


def document_source_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Audit the sources of the whole ``documents`` table of a folder."""
    return audit_sources(spark.read.parquet(f"{tables}/documents.parquet"))
