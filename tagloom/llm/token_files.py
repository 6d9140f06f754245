"""Token-id files: compressed with a range asymmetric numeral system (rANS).

One table of frequencies, measured over all ids, serves every block.  A block
holds whole documents in ascending order of doc_id.  Its ids are dealt in turn
to ``LANES`` coder states that share one stream of 32-bit words, so numpy codes
a row of ids at a time.  Every ``CHECKPOINT`` rows the block notes the states and
the place in the stream; a reader decodes from all checkpoints at once and
compares each block with its checksum.

Files are Parquet, written by Spark's own committed writer: ``ids`` holds the
blocks and ``table`` the frequencies.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagloom.llm.token_ids import word_encoder
from tagloom.llm.words import slices
from tagloom.session import fresh_folder

#: Bytes of text and documents that are encoded at once, which bounds a task's memory.
SLICE_BYTES, SLICE_ROWS = 4_000_000, 2_000
LANES = 1024
CHECKPOINT = 64
BLOCK = 262_144
#: Frequencies add up to 2 ** SCALE, or to a higher power of two if there are very many different ids.
SCALE = 20
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)
STORED = "doc_id long, shard int, start long, ids binary"
BLOCKS = "shard int, start long, n_ids long, doc_ids array<long>, sizes binary, words binary, states binary, places binary, crc32 long"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to a sum that is a power of two, at least 1 for each id that occurs."""
    total = int(counts.sum())
    if not total:
        return np.zeros(len(counts), np.uint64)
    whole = 1 << max(SCALE, int(np.count_nonzero(counts)).bit_length() + 1)
    scaled = np.where(counts > 0, np.maximum(1, counts.astype(float) * whole / total), 0).astype(np.int64)
    order = np.argsort(-scaled, kind="stable")
    while (rest := whole - int(scaled.sum())) != 0:
        if rest > 0:
            scaled[order[0]] += rest
        else:
            room = scaled[order] - 1
            take = np.minimum(room, np.maximum(1, -rest * room // max(1, int(room.sum())))) * (room > 0)
            take = np.minimum(take, np.maximum(0, -rest - (np.cumsum(take) - take)))
            scaled[order] -= take
    return scaled.astype(np.uint64)


def _scale(freq: np.ndarray) -> int:
    """The power of two that the frequencies add up to."""
    return max(1, int(freq.sum())).bit_length() - 1


def encode_block(ids: np.ndarray, freq: np.ndarray, cumulative: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The block's words, and for each checkpoint its states and place in the words."""
    states = np.full(LANES, LOW, np.uint64)
    rows = -(-len(ids) // LANES)
    words, kept, places, written = [], [], [], 0
    f, c = freq[ids], cumulative[ids]
    shift = np.uint64(_scale(freq))
    most = f << (np.uint64(63) - shift)
    for row in range(rows - 1, -1, -1):
        own = slice(row * LANES, min(len(ids), (row + 1) * LANES))
        x, fr = states[: own.stop - own.start], f[own]
        full = x >= most[own]
        if full.any():
            words.append(x[full].astype(np.uint32))
            written += len(words[-1])
            x = np.where(full, x >> WORD, x)
        quotient = x // fr
        states[: len(x)] = (quotient << shift) + (x - quotient * fr) + c[own]
        if row % CHECKPOINT == 0:
            kept.append(states.copy())
            places.append(written)
    stream = np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32)
    return stream, np.array(kept[::-1], np.uint64).reshape(-1, LANES), written - np.array(places[::-1], np.int64)


def decode_block(
    n: int, words: np.ndarray, states: np.ndarray, places: np.ndarray, freq: np.ndarray, cumulative: np.ndarray, slots: np.ndarray
) -> np.ndarray:
    """The ids of a block, all checkpoints in step."""
    runs = len(places)
    ids = np.zeros((runs, CHECKPOINT * LANES), np.uint32)
    states, places = states.copy(), places.copy()
    lane = np.arange(LANES)
    words = np.append(words, np.uint32(0))
    shift = np.uint64(_scale(freq))
    mask = (np.uint64(1) << shift) - np.uint64(1)
    for row in range(CHECKPOINT):
        live = (np.arange(runs)[:, None] * CHECKPOINT + row) * LANES + lane < n
        if not live.any():
            break
        slot = states & mask
        found = slots[slot]
        after = freq[found] * (states >> shift) + slot - cumulative[found]
        states = np.where(live, after, states)
        ids[:, row * LANES:(row + 1) * LANES] = found
        empty = live & (states < LOW)
        ahead = np.cumsum(empty, axis=1)
        at = np.minimum(places[:, None] + ahead - 1, len(words) - 1)
        states = np.where(empty, (states << WORD) | words[at], states)
        places += ahead[:, -1]
    return ids.ravel()[:n]


def _tables(freq: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.cumsum(freq) - freq, np.repeat(np.arange(len(freq), dtype=np.uint32), freq.astype(np.int64))


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    fields = [x.split() for x in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, types[t]) for c, (_, t) in zip(columns, fields)], names=[n for n, _ in fields])


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Write every row of ``docs`` (doc_id, text) to ``folder``, in ascending order of doc_id.

    A null text counts as empty and is one end id; null doc_ids come first, and
    rows with the same doc_id stay separate documents.
    """
    spark = docs.sparkSession
    sorted_ids = fresh_folder(spark, "sorted-ids")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, start = word_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in (part for whole in batches for part in slices(whole, "text", SLICE_BYTES, SLICE_ROWS)):
            rows = []
            for doc_id, x in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text"))):
                rows.append((doc_id, shard, start, np.append(x, np.uint32(end_id)).tobytes()))
                start += len(x) + 1
            yield _batch(rows, STORED)

    # The hash deals rows that share an id, or have none, over several tasks.
    order = ("doc_id", F.xxhash64("text"))
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(encode, STORED).write.parquet(sorted_ids)
    stored = spark.read.parquet(sorted_ids)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.int64)
        for batch in batches:
            own = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), np.uint32))
            seen, own = (own, seen) if len(own) > len(seen) else (seen, own)
            seen[: len(own)] += own
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], names=["id", "n"])

    counted = stored.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    at = counted.column("id").to_numpy()
    counts = np.zeros(int(at.max()) + 1 if len(at) else 0, np.int64)
    counts[at] = counted.column("n").to_numpy()
    freq = frequencies(counts)
    cumulative, _ = _tables(freq)
    spark.createDataFrame(pa.table({"id": np.flatnonzero(freq), "frequency": freq[freq > 0].astype(np.int64)})).coalesce(1).write.parquet(f"{folder}/table")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(docs: list[tuple]) -> tuple:
            raw = b"".join(d[3] for d in docs)
            ids = np.frombuffer(raw, np.uint32)
            words, states, places = encode_block(ids, freq, cumulative)
            sizes = np.array([len(d[3]) // 4 for d in docs], np.int64)
            return (docs[0][1], docs[0][2], len(ids), [d[0] for d in docs], sizes.tobytes(), words.tobytes(), states.tobytes(), places.tobytes(), zlib.crc32(raw))

        docs, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "shard", "start", "ids"))):
                follows = docs and row[1] == docs[0][1] and row[2] == docs[0][2] + size
                if docs and (size >= BLOCK or not follows):
                    yield _batch([block(docs)], BLOCKS)
                    docs, size = [], 0
                docs.append(row)
                size += len(row[3]) // 4
        if docs:
            yield _batch([block(docs)], BLOCKS)

    stored.mapInArrow(compress, BLOCKS).write.option("compression", "uncompressed").parquet(f"{folder}/ids")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the files: per document its place among all ids, its length and its ids' checksum.

    A block whose ids don't match its checksum fails the job.
    """
    table = spark.read.parquet(f"{folder}/table").toArrow()
    at = table.column("id").to_numpy()
    freq = np.zeros(int(at.max()) + 1 if len(at) else 0, np.uint64)
    freq[at] = table.column("frequency").to_numpy().astype(np.uint64)
    blocks = spark.read.parquet(f"{folder}/ids")
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # Stored, the places have a known size, and the join needn't move the blocks if it is small.
    places = fresh_folder(spark, "shard-places")
    blocks.groupBy("shard").agg(F.sum("n_ids").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    ).write.parquet(places)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cumulative, slots = _tables(freq)
        for batch in batches:
            for b in batch.to_pylist():
                states = np.frombuffer(b["states"], np.uint64).reshape(-1, LANES)
                ids = decode_block(
                    b["n_ids"], np.frombuffer(b["words"], np.uint32), states, np.frombuffer(b["places"], np.int64), freq, cumulative, slots
                )
                if zlib.crc32(ids) != b["crc32"]:
                    raise ValueError(f"block at {b['start']} of shard {b['shard']} doesn't match its checksum")
                sizes = np.frombuffer(b["sizes"], np.int64)
                ends = np.cumsum(sizes)
                first = b["before"] + b["start"]
                yield _batch([
                    (name, first + end - n, n, zlib.crc32(ids[end - n:end]))
                    for name, n, end in zip(b["doc_ids"], sizes.tolist(), ends.tolist())
                ], DOCUMENTS)

    return blocks.join(spark.read.parquet(places), "shard").mapInArrow(decode, DOCUMENTS)


def document_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write the whole ``documents`` table of a folder as token files, and read them back."""
    folder = fresh_folder(spark, "token-files")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(spark.read.parquet(f"{tables}/documents.parquet"), folder, path, end_id=2)
    return read_token_files(spark, folder)
