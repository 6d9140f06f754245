"""Importance resampling: draw the documents that look most like a target set.

Words and word runs are hashed into buckets.  A bucket's gain tells how much more
often the target texts use it than the corpus does; a document's weight is the
mean gain of its features.  A fixed random amount for each document (Gumbel noise)
turns taking the highest scores into a weighted draw without replacement.

The weights are exact sums of whole numbers, worked out on bits.  The bucket
counts of a document are laid out as bit planes: plane j holds, for every bucket,
bit j of its count.  The gains are laid out likewise in two's complement, where
the last plane counts as negative.  Each pair of planes j and k then gives
2 ** (j + k) times the number of buckets that have both bits.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.running_totals import with_totals_before
from tagloom.llm.words import byte_map, slices, split_words
from tagloom.session import fresh_folder

#: ASCII characters that end a word: all but letters and digits.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
#: Bytes of text and documents that are worked on at once.
SLICE_BYTES, SLICE_ROWS = 8_000_000, 2_000
WEIGHTS = "doc_id long, row long, n_words long, n_features long, weight long"


def text_features(texts: pa.Array, table: np.ndarray, buckets: int, longest_run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each feature's bucket and text, and the number of words of each text."""
    words, kinds, owners = split_words(texts, table)
    spelled = kinds.to_pylist()
    hashed = np.array([zlib.crc32(w.encode()) % buckets for w in spelled], np.int64)
    found, held = [hashed[words]], [owners]
    for length in range(2, min(longest_run, len(words)) + 1):
        inside = np.flatnonzero(owners[length - 1:] == owners[:len(owners) - length + 1])
        runs, which = np.unique(words[inside[:, None] + np.arange(length)], axis=0, return_inverse=True)
        hashed_runs = np.array([zlib.crc32(" ".join(spelled[k] for k in run).encode()) % buckets for run in runs.tolist()], np.int64)
        found.append(hashed_runs[which.ravel()])
        held.append(owners[inside])
    return np.concatenate(found), np.concatenate(held), np.bincount(owners, minlength=len(texts))


def bucket_counts(docs: DataFrame, buckets: int, longest_run: int) -> np.ndarray:
    """How many features of all texts fall in each bucket: one row for each bucket and task, summed up by Spark."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, seen = byte_map(SEPARATORS), np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES, SLICE_ROWS):
                seen += np.bincount(text_features(part.column("text"), table, buckets, longest_run)[0], minlength=buckets)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], names=["bucket", "n"])

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[counted.column("bucket").to_numpy()] = counted.column("n").to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of each bucket's smoothed share of the target over that of the corpus."""
    n, s, t = len(corpus), float(corpus.sum()), float(target.sum())
    ratio = (target + 1.0) * (s + n) / ((corpus + 1.0) * (t + n))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio.tolist()], np.int64)


def gain_planes(gains: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """The gains' bit planes in two's complement: what a bit of each plane counts, and its bits in 64-bit words."""
    width = int(np.abs(gains).max()).bit_length() + 1
    padded = np.zeros(-(-len(gains) // 64) * 64, np.int64)
    padded[: len(gains)] = gains
    planes = [np.packbits((padded >> k & 1).astype(np.uint8), bitorder="little").view(np.uint64) for k in range(width)]
    return [(-(1 << k) if k == width - 1 else 1 << k, plane) for k, plane in enumerate(planes)]


def gain_sums(found: np.ndarray, owners: np.ndarray, n: int, planes: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """The sum of gains over the features of each of ``n`` texts."""
    size = planes[0][1].nbytes
    held, times = np.unique(owners * (8 * size) + found, return_counts=True)
    sums, bit = np.zeros(n, np.int64), 0
    while len(held):
        odd = held[times & 1 == 1]
        texts, row = np.unique(odd // (8 * size), return_inverse=True)
        # Different bits of one byte add up like their union.
        place = row * size + odd % (8 * size) // 8
        plane = np.bincount(place, 1 << (odd & 7), len(texts) * size).astype(np.uint8).view(np.uint64).reshape(len(texts), size // 8)
        for factor, gains in planes:
            sums[texts] += (factor << bit) * np.bitwise_count(plane & gains).sum(axis=1, dtype=np.int64)
        times, bit = times >> 1, bit + 1
        held, times = held[times > 0], times[times > 0]
    return sums


def document_weights(docs: DataFrame, gains: np.ndarray, longest_run: int) -> DataFrame:
    """For each row of ``docs`` its words, features and weight, the floored mean gain of its features.

    ``row`` tells rows with the same doc_id apart once the result is stored.
    """

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, planes = byte_map(SEPARATORS), gain_planes(gains)
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES, SLICE_ROWS):
                found, owners, words = text_features(part.column("text"), table, len(gains), longest_run)
                features = np.bincount(owners, minlength=len(part))
                weights = gain_sums(found, owners, len(part), planes) // np.maximum(1, features)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("row"), pa.array(words), pa.array(features), pa.array(weights)],
                    names=[x.split()[0] for x in WEIGHTS.split(", ")],
                )

    rows = docs.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row"), F.col("text").cast("string"))
    return rows.mapInArrow(weigh, WEIGHTS)


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, buckets: int = 10_000, longest_run: int = 1, seed: int = 2024
) -> DataFrame:
    """Draw ``percent`` % of the documents with at least ``min_words`` words, those like ``target`` most likely.

    ``docs`` has doc_id and text, ``target`` has text.  Returns every row's doc_id,
    n_features, weight, score and rank; rank is null for rows that are not drawn.
    A null text has no features and weight 0.  Equal scores go by the smaller
    doc_id, null ids last.  Rows with the same doc_id have the same random amount,
    and so have all rows without one, but each row is drawn for itself.
    """
    spark = docs.sparkSession
    gains = bucket_gains(*(bucket_counts(texts, buckets, longest_run) for texts in (docs, target)))
    folder = fresh_folder(spark, "weights")
    document_weights(docs, gains, longest_run).write.parquet(folder)
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    scored = spark.read.parquet(folder).withColumns({
        "score": F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))), "short": F.col("n_words") < min_words,
    })
    drawn = scored.where("NOT short").count() * percent // 100
    placed = with_totals_before(scored, [], [F.asc("short"), F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("row")], F.lit(1))
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("before") < drawn, F.col("before") + 1).alias("rank"))


def benchmark_like_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Draw a tenth of the ``documents`` table of a folder, those most like the texts of ``benchmark``."""
    return resample(*(spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "benchmark")))
