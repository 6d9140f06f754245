"""SimHash near-duplicates, found through the bit counts of fingerprint segments.

Two fingerprints that differ in d bits have per-segment bit counts whose
Manhattan distance is d at most.  The counts of two-bit segments are the
coordinates of a grid.  If the distance is at most k, then in three of k + 3 equal
parts of the fingerprint all counts agree, so only fingerprints that share a grid
cell over some three parts are compared; in a cell, only those whose total bit
counts are within k.  What is left is verified bit by bit.

Equal fingerprints are collapsed first.  A crowded cell is dealt out as pairs of
blocks, and each task returns a forest of its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.components import smallest_names
from tagloom.session import fresh_folder

SHINGLE = 3
MAX_BITS = 3
#: Parts of a fingerprint that make up a grid cell; more give smaller cells, but more of them for each fingerprint.
CELL_PARTS = 3
#: Fingerprints that are compared at once with as many others.
BLOCK = 8_192


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 without a word.

    Words are runs of characters other than the six ASCII blanks, with A-Z in
    lower case.  Each shingle is hashed with XXH64 (seed 42); a bit is set if it
    is set in over half of the hashes.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    flat, digest = b" ".join(words), xxhash.xxh64_intdigest
    if len(words) <= shingle:
        return digest(flat, 42)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-shingle]]).tolist()
    hashes = np.fromiter((digest(flat[a:b], 42) for a, b in zip(starts, (ends[shingle - 1:] - 1).tolist())), np.uint64, len(starts))
    bits = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        bits += np.unpackbits(hashes[k:k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view(np.uint64)[0])


def _fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(hash_texts, "doc_id long, bits long")


def join_links(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Ties the sets of ``a[i]`` and ``b[i]``; ``root`` has each element's smallest partner."""
    while True:
        x, y = root[a], root[b]
        if (apart := x != y).sum() == 0:
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root != (up := root[root])).any():
            root[:] = up


def _near(left: np.ndarray, right: np.ndarray | None, most: int) -> np.ndarray:
    """Sets of near fingerprints among ``left``, or between ``left`` and ``right`` (one after the other)."""
    every = left if right is None else np.concatenate([left, right])
    root = np.arange(len(every))
    other = np.arange(len(left)) if right is None else np.arange(len(left), len(every))
    counts = np.bitwise_count(every).astype(np.int64)
    rows, other = np.argsort(counts[: len(left)], kind="stable"), other[np.argsort(counts[other], kind="stable")]
    for k in range(0, len(rows), 256):
        own = rows[k:k + 256]
        low = np.searchsorted(counts[other], counts[own[0]] - most)
        high = np.searchsorted(counts[other], counts[own[-1]] + most, side="right")
        near = other[low:high]
        same = np.bitwise_count(every[own, None] ^ every[None, near]) <= most
        i, j = np.nonzero(same & (root[own][:, None] != root[near][None]))
        if len(i):
            join_links(root, own[i], near[j])
    return root


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect what differs in at most ``max_bits`` bits.

    ``prints`` has distinct ``bits`` with an ``id`` each.
    """
    parts = max_bits + CELL_PARTS
    edges = [round(64 * k / parts / 2) * 2 for k in range(parts + 1)]
    low, high = (x.bitwiseAND(F.lit(0x5555555555555555)) for x in (F.col("bits"), F.shiftrightunsigned("bits", 1)))
    counts = low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))
    masks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    signed = lambda mask: (mask + (1 << 63)) % (1 << 64) - (1 << 63)
    cells = prints.withColumn("counts", counts).select(
        "id", "bits", F.explode(F.array(*(
            F.struct(F.lit(k).alias("part"), F.col("counts").bitwiseAND(F.lit(signed(reduce(int.__or__, chosen)))).alias("cell"))
            for k, chosen in enumerate(combinations(masks, CELL_PARTS))
        ))).alias("at"),
    ).select("id", "bits", "at.part", "at.cell")
    # A fingerprint that is alone in its cell needs no comparison there.
    sizes = cells.groupBy("part", "cell").agg(F.count("*").alias("n")).where("n > 1").select(
        "part", "cell", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int")
    dealt = (
        cells.join(sizes, ["part", "cell"]).withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("part", "cell", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "id", "bits")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, group in sorted_groups(batches, ["part", "cell", "i", "j"]):
            if len(group["id"]) < 2:
                continue
            bits, ids = group["bits"].view(np.uint64), group["id"]
            if keys[2] == keys[3]:
                root = _near(bits, None, max_bits)
            else:
                first = group["block"] == keys[2]
                ids = np.concatenate([ids[first], ids[~first]])
                root = _near(bits[first], bits[~first], max_bits)
            tied = np.flatnonzero(root != np.arange(len(root)))
            if len(tied):
                yield pa.RecordBatch.from_arrays([pa.array(ids[tied]), pa.array(ids[root[tied]])], names=["a", "b"])

    keys = ["part", "cell", "i", "j"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(link, "a long, b long")


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[tuple, dict[str, np.ndarray]]]:
    """The groups of rows with equal integer keys, from batches that are sorted by them."""
    held: list[dict[str, np.ndarray]] = []
    last: tuple | None = None
    joined = lambda: {c: np.concatenate([h[c] for h in held]) for c in held[0]}
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in batch.schema.names}
        new = np.zeros(batch.num_rows, bool)
        for k in keys:
            new[1:] |= columns[k][1:] != columns[k][:-1]
        cuts = [0, *np.flatnonzero(new).tolist(), batch.num_rows]
        for lo, hi in zip(cuts, cuts[1:]):
            key = tuple(columns[k][lo].item() for k in keys)
            if held and key != last:
                yield last, joined()
                held = []
            held.append({c: v[lo:hi] for c, v in columns.items()})
            last = key
    if held:
        yield last, joined()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """Group every row of ``docs`` (doc_id, text): doc_id, fingerprint, component_id.

    ``component_id`` is the smallest doc_id that can be reached through
    fingerprints at most ``max_bits`` bits apart, the row's own included.  Texts
    without a word have fingerprint zero and are linked like any other.  Repeated
    rows stay.  Rows without a doc_id link others, but name no group.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "fingerprints")
    _fingerprints(docs, shingle).write.parquet(folder)
    hashed = spark.read.parquet(folder)
    prints = hashed.groupBy(F.col("bits").alias("node")).agg(F.min("doc_id").alias("name"))
    named = smallest_names(prints, near_links(prints.select(F.col("node").alias("id"), F.col("node").alias("bits")), max_bits))
    groups = prints.join(named, "node", "left").select(F.col("node").alias("bits"), F.coalesce("least", "name").alias("component_id"))
    return hashed.join(groups, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Group the whole ``documents`` table of a folder."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
