"""Quality classifier: the labels of the most similar labelled texts vote.

A text's terms are pairs of neighbouring characters, weighted by TF-IDF, and how
often a word repeats the one before it.  Latent semantic analysis (a truncated
singular value decomposition) of the labelled texts turns them into short
vectors.  Every text is compared with every labelled vector, in blocks, and its
nearest neighbours vote with their similarity as weight.

The model is fitted on at most ``MAX_EXAMPLES`` labelled texts of each class, the
ones with the lowest hashes of their ids, which bounds what is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_EXAMPLES = 1_000
DIMENSIONS = 48
NEIGHBOURS = 15
GOOD_FROM = 0.3
#: Bytes fold into so many kinds: ASCII as it is, others by their low bits.
KINDS = 144
TERMS = KINDS * KINDS + 1
SCORED = "doc_id long, held_out boolean, score double, predicted int"

FOLD = np.where(np.arange(256) < 128, np.arange(256), 128 + np.arange(256) % 16).astype(np.int64)


def term_weights(text: str | None) -> np.ndarray:
    """Square roots of the shares of a text's character pairs, and of its repeated words."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    found = np.zeros(TERMS, np.float32)
    for k in range(0, len(raw), 1 << 20):
        kinds = FOLD[np.frombuffer(raw[k:k + (1 << 20) + 1], np.uint8)]
        found[:-1] += np.bincount(kinds[:-1] * KINDS + kinds[1:], minlength=TERMS - 1)
    found /= max(1, len(raw) - 1)
    words = raw.split()
    found[-1] = sum(a == b for a, b in zip(words, words[1:])) / max(1, len(words))
    return np.sqrt(found)


class Voters:
    """Latent vectors of labelled texts."""

    def __init__(self, weights: np.ndarray, terms: np.ndarray, labels: np.ndarray) -> None:
        """``weights`` has a row for each text and a column for each of ``terms``, those that occur."""
        self.labels = labels.astype(np.float32)
        seen = np.zeros(TERMS, np.int64)
        seen[terms] = (weights > 0).sum(axis=0)
        self.idf = np.log((1 + len(weights)) / (1 + seen)).astype(np.float32) + np.float32(0.1)
        scaled = self._unit(weights * self.idf[terms])
        values, vectors = np.linalg.eigh(scaled @ scaled.T)
        top = np.argsort(-values)[:DIMENSIONS]
        top = top[values[top] > 1e-6]
        axes = (scaled.T @ vectors[:, top] / np.sqrt(values[top])).astype(np.float32)
        self.vectors = self._unit(scaled @ axes)
        self.axes = np.zeros((TERMS, axes.shape[1]), np.float32)
        self.axes[terms] = axes

    @staticmethod
    def _unit(rows: np.ndarray) -> np.ndarray:
        return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """The weighted share of label 1 among the nearest neighbours of each row."""
        likeness = self._unit(self._unit(weights * self.idf) @ self.axes) @ self.vectors.T
        k = min(NEIGHBOURS, likeness.shape[1])
        near = np.argpartition(-likeness, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(likeness, near, axis=1), 1e-6).astype(float)
        return np.clip((votes * self.labels[near]).sum(axis=1) / votes.sum(axis=1), 0, 1)


def fit_voters(docs: DataFrame, labels: DataFrame, held_out: str) -> Voters | None:
    """Fit on labelled rows that aren't held out; None if there are none.

    An id that is labelled both good and bad says nothing and is left out.  Of
    several texts with one id, the one with the lowest hash stands for it.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    known = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int")).where(f"quality IN (0, 1) AND doc_id IS NOT NULL AND NOT ({held_out})")
    known = known.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("highest")).where("quality = highest").drop("highest")
    known = known.join(texts.select("doc_id"), "doc_id", "left_semi")
    order = F.xxhash64("doc_id")
    chosen = None
    for label in (0, 1):
        own = known.where(F.col("quality") == label).orderBy(order, "doc_id").limit(MAX_EXAMPLES)
        chosen = own if chosen is None else chosen.union(own)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [term_weights(t.as_py()) for t in batch.column("text")]
            used = [np.flatnonzero(r) for r in rows]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("quality"), batch.column("place"),
                pa.array([u.astype(np.int32) for u in used], pa.list_(pa.int32())),
                pa.array([r[u] for r, u in zip(rows, used)], pa.list_(pa.float32())),
            ], names=["doc_id", "quality", "place", "terms", "weights"])

    found = (
        texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", F.xxhash64("text").alias("place"), "text")
        .mapInArrow(weigh, "doc_id long, quality int, place long, terms array<int>, weights array<float>")
        .groupBy("doc_id").agg(*(F.min_by(c, "place").alias(c) for c in ("quality", "terms", "weights"))).orderBy("doc_id").toArrow()
    )
    if not found.num_rows:
        return None
    used = np.unique(np.concatenate([t.values.to_numpy() for t in found.column("terms")]))
    weights = np.zeros((found.num_rows, len(used)), np.float32)
    for row, terms, values in zip(weights, found.column("terms"), found.column("weights")):
        row[np.searchsorted(used, terms.values.to_numpy())] = values.values.to_numpy()
    return Voters(weights, used, found.column("quality").to_numpy())


def classify_quality(
    docs: DataFrame, labels: DataFrame, held_out: str = "pmod(crc32(cast(doc_id AS string)), 5) = 0", examples: DataFrame | None = None
) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) by the quality marks in ``labels`` (doc_id, quality).

    Returns doc_id, held_out, score (0 to 1, higher: better) and predicted (1
    from ``GOOD_FROM`` on).  Labels of rows where ``held_out`` is true are never
    used.  Null and empty texts have no terms and get the share of good labels;
    without any label every score is 0.5.  The labelled texts are looked up in
    ``examples`` (doc_id, text), by default in ``docs``; a table that has already
    been filtered by quality lacks most of the bad ones.
    """
    voters = fit_voters(docs if examples is None else examples, labels, held_out)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.full(batch.num_rows, 0.5)
            if voters:
                texts = batch.column("text")
                for k in range(0, len(texts), 256):
                    weights = np.stack([term_weights(t.as_py()) for t in texts[k:k + 256]])
                    found[k:k + 256] = np.where(weights.any(axis=1), voters.scores(weights), float(voters.labels.mean()))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("held_out"), pa.array(found), pa.array((found >= GOOD_FROM).astype(np.int32)),
            ], names=["doc_id", "held_out", "score", "predicted"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"), "text")
    return rows.mapInArrow(score, SCORED)


def document_quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score the whole ``documents`` table of a folder by its ``labels``."""
    return classify_quality(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet"))
