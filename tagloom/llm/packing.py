"""Packing: every document's tokens into full sequences, with the sources evenly mixed.

Each source has a queue of its documents' tokens.  A mixture window is a run of
sequences, and deficit round-robin over the queues fills each window to the
target token proportions: a queue that got a fraction of a token too little in
one window is served first in the next.  What the queues have been served after
any number of windows follows from the proportions alone, so every task works
out its own windows, and deficits carry over from partition to partition
without any task waiting for another.

With very many sources, groups of them are mixed first; what a group has been
served by the end of a window is dealt over its sources in the same way.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagloom.llm.token_ids import word_encoder
from tagloom.llm.words import slices
from tagloom.session import fresh_folder

SEQUENCE = 1024
#: Bytes of text and documents that are encoded at once, which bounds a task's memory.
SLICE_BYTES, SLICE_ROWS = 1_000_000, 2_000
WINDOW_SEQUENCES = 64
#: With more sources than this, they are mixed in so many groups.
MAX_GROUPS = 1_000
QUEUED = "doc_id long, queue string, part int, queued long, n_tokens long, ids binary"
PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, queue string"
)


def queue_documents(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Token ids of every document, with its queue and its place in the task's share of that queue."""
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("queue"), "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(tokenizer), TaskContext.get().partitionId()
        queued: dict[str, int] = defaultdict(int)
        for batch in (part for whole in batches for part in slices(whole, "text", SLICE_BYTES, SLICE_ROWS)):
            ids = [np.append(x, np.uint32(end_id)) for x in encoder.encode(batch.column("text"))]
            before = []
            for queue, x in zip(batch.column("queue").to_pylist(), ids):
                before.append(queued[queue])
                queued[queue] += len(x)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("queue"), pa.array([part] * len(ids), pa.int32()),
                pa.array(before, pa.int64()), pa.array(map(len, ids), pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary()),
            ], names=["doc_id", "queue", "part", "queued", "n_tokens", "ids"])

    return rows.mapInArrow(encode, QUEUED)


def served(totals: np.ndarray, shares: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """What each queue has been served once ``tokens`` tokens are out, a row for each entry.

    A queue's j-th token is due at (j + 1/2) / share, and tokens go out as they
    fall due, equal times in the order of the queues.  So every queue keeps
    within a token of its share until it runs dry, and the others then share
    what it would have had.
    """
    due = lambda t: np.minimum(totals, np.floor(t[:, None] * shares + 0.5))
    low = np.zeros(len(tokens))
    high = np.full(len(tokens), (totals / shares).max() + 1 / shares.min())
    for _ in range(80):
        middle = (low + high) / 2
        enough = due(middle).sum(axis=1) >= tokens
        low, high = np.where(enough, low, middle), np.where(enough, middle, high)
    least, most = due(low), due(high)
    missing = tokens - least.sum(axis=1)
    extra = most - least
    taken = np.clip(missing[:, None] - (np.cumsum(extra, axis=1) - extra), 0, extra)
    return (least + taken).astype(np.int64)


def group_queues(names: list[str], shares: dict[str, float]) -> list[np.ndarray]:
    """Numbers of the queues in each group: one each if they are few enough.

    Queues with a target of their own stay alone.  The others have shares in
    proportion to their tokens and run dry together, so a group keeps their mix.
    """
    if len(names) <= MAX_GROUPS:
        return [np.array([k]) for k in range(len(names))]
    alone = [np.array([k]) for k, q in enumerate(names) if q in shares]
    others = np.array([k for k, q in enumerate(names) if q not in shares], np.int64)
    n = min(len(others), max(1, MAX_GROUPS - len(alone)))
    return alone + [others[k::n] for k in range(n)]


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, shares: dict[str, float] | None = None) -> DataFrame:
    """Pack every row of ``docs`` (doc_id, text, source) into sequences of 1,024 tokens.

    ``shares`` gives target proportions by source (others: in proportion to their
    tokens); by default each source has its share of all tokens, so that the mix
    stays the same from the first window to the last.  A null or empty text is
    one end id.  Returns one row per piece; all sequences but the last are full.
    A source is never left out, so its share must be above 0.
    Rows with a null or repeated doc_id are packed like any other.
    """
    if not all(0 < share < float("inf") for share in (shares or {}).values()):
        raise ValueError("shares of sources must be numbers above 0")
    spark = docs.sparkSession
    folder = fresh_folder(spark, "token-queues")
    queue_documents(docs, tokenizer, end_id).write.parquet(folder)
    stored = spark.read.parquet(folder)
    parts = stored.groupBy("queue", "part").agg(F.sum("n_tokens").alias("tokens"))
    sizes = {r["queue"]: r["tokens"] for r in parts.groupBy("queue").agg(F.sum("tokens").alias("tokens")).orderBy("queue").collect()}
    names = list(sizes)
    totals = np.array([sizes[q] for q in names], float)
    wanted = np.array([(shares or {}).get(q, n / max(1.0, totals.sum())) for q, n in sizes.items()], float)
    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # Stored, the starts have a known size, and the join needn't move the ids if it is small.
    folder = fresh_folder(spark, "queue-starts")
    parts.select("queue", "part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before")).write.parquet(folder)
    placed = stored.join(spark.read.parquet(folder), ["queue", "part"]).select(
        "doc_id", "queue", (F.col("before") + F.col("queued")).alias("at"), "ids"
    )
    window = SEQUENCE * WINDOW_SEQUENCES
    groups = group_queues(names, shares or {})
    column = {names[q]: (g, k) for g, members in enumerate(groups) for k, q in enumerate(members)}
    group_totals, group_wanted = (np.array([x[members].sum() for members in groups]) for x in (totals, wanted))
    total = totals.sum()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        inner: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

        def group_bounds(w: int) -> tuple[np.ndarray, np.ndarray]:
            """What the groups have been served before window ``w``, and where each begins in it."""
            if w not in known:
                if len(known) > 4096:
                    known.clear()
                run = np.arange(w, w + 17)
                out = served(group_totals, group_wanted, np.minimum(run * float(window), total))
                for k in range(16):
                    taken = out[k + 1] - out[k]
                    known[w + k] = out[k], np.cumsum(taken) - taken
            return known[w]

        def bounds(w: int, g: int) -> tuple[np.ndarray, np.ndarray]:
            """The same for the queues of group ``g``."""
            members = groups[g]
            if len(members) == 1:
                before, begins = group_bounds(w)
                return before[g:g + 1], begins[g:g + 1]
            if (w, g) not in inner:
                if len(inner) > 4096:
                    inner.clear()
                out = served(totals[members], wanted[members], np.array([group_bounds(w + k)[0][g] for k in range(17)], float))
                for k in range(16):
                    taken = out[k + 1] - out[k]
                    inner[w + k, g] = out[k], group_bounds(w + k)[1][g] + np.cumsum(taken) - taken
            return inner[w, g]

        def first_window(g: int, k: int, at: int) -> int:
            """The window that token ``at`` of the group's queue ``k`` goes to."""
            q = groups[g][k]
            low, high = 0, int(total // window) + 1
            guess = int(np.minimum(group_totals, at / wanted[q] * group_wanted).sum() // window)
            low, high = max(low, guess - 1), min(high, guess + 2)
            while bounds(high, g)[0][k] <= at < totals[q] and high * window < total:
                high += 1
            while low and bounds(low, g)[0][k] > at:
                low -= 1
            while low + 1 < high and bounds(low + 1, g)[0][k] <= at:
                low += 1
            return low

        for batch in batches:
            rows = []
            for doc_id, queue, at, ids in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "queue", "at", "ids"))):
                (g, k), n, done = column[queue], len(ids) // 4, 0
                w, view = first_window(g, k, at), memoryview(ids)
                while done < n:
                    while bounds(w + 1, g)[0][k] <= at + done:
                        w += 1
                    begin, inside = bounds(w, g)
                    place = w * window + int(inside[k]) + at + done - int(begin[k])
                    size = min(n - done, int(bounds(w + 1, g)[0][k]) - at - done, SEQUENCE - place % SEQUENCE)
                    crc = zlib.crc32(view[4 * done:4 * (done + size)])
                    rows.append((doc_id, done, size, crc, n, place // SEQUENCE, place % SEQUENCE, queue))
                    done += size
            columns = list(zip(*rows)) or [()] * 8
            types = [pa.int64()] * 7 + [pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[x.split()[0] for x in PIECES.split(", ")])

    return placed.mapInArrow(cut, PIECES)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Pack the whole ``documents`` table of a folder with the tokenizer in ``TOKENIZER_DIR``."""
    return pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
