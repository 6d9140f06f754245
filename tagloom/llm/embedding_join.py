"""Exact near-duplicates among embeddings, by dual traversal of cover trees.

For unit vectors a cosine of at least t is a distance of at most
sqrt(2 - 2t), so the search runs in a metric space.

* The top of the tree is a few centres from a bounded sample.  Every vector has its
  home with the nearest centre, and the vectors of a centre are dealt out in blocks
  that fit into a task.  A vector goes to the comparison of its block with another one
  only if it could have a partner there: if neither the plane between the two centres
  nor the region around the other centre is farther away than the limit.  Whatever
  the sample, no pair is lost.
* Within a comparison, a task builds a tree of nested nodes with halving radii for each
  block and walks pairs of nodes.  A pair is dropped once the distance of its centres,
  less both covering radii, exceeds the limit; pairs of leaves are compared
  exactly, in double precision.

A vector is sent once for each block at most, so what is moved grows with the number of
blocks: vectors that lie too far apart for the tree to tell still need all comparisons.
Equal vectors are collapsed first.
Tasks return numbers of links and a forest of them, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.components import smallest_names
from tagloom.llm.simhash import join_links, sorted_groups
from tagloom.session import fresh_folder

MIN_COSINE = 0.9
#: Most centres at the top of the tree, and the rows they are chosen from.
CENTRES = 16
SAMPLE = 4_096
#: Most vectors of a block, and its size in double precision; a task holds two.
BLOCK = 65_536
BLOCK_BYTES = 32_000_000
#: Vectors that are sent out at once.
SEND_ROWS = 1_000
LEAF = 512
SLACK = 1e-7


def unit_vectors(rows: pa.Array) -> np.ndarray:
    """The rows as unit vectors in double precision; lengths must be equal."""
    flat = rows.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(rows), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.sqrt((flat * flat).sum(axis=1, keepdims=True))


def spread_centres(points: np.ndarray, most: int, radius: float) -> np.ndarray:
    """Rows that are more than ``radius`` from one another, taken farthest first."""
    chosen = [0]
    gap = np.full(len(points), np.inf)
    while len(chosen) < most:
        gap = np.minimum(gap, 2 - 2 * points @ points[chosen[-1]])
        if gap[far := int(gap.argmax())] <= radius * radius:
            break
        chosen.append(far)
    return np.array(chosen)


class Node:
    """A node of a cover tree: a centre, its covering radius, and children or rows."""

    __slots__ = ("centre", "radius", "rows", "children")

    def __init__(self, points: np.ndarray, rows: np.ndarray, centre: int, radius: float) -> None:
        self.centre = points[centre]
        self.radius = float(np.sqrt(max(0.0, (2 - 2 * points[rows] @ self.centre).max())))
        self.rows, self.children = rows, []
        if len(rows) > LEAF and self.radius > SLACK:
            centres = rows[spread_centres(points[rows], min(32, 1 + 2 * len(rows) // LEAF), radius / 2)]
            home = (points[rows] @ points[centres].T).argmax(axis=1)
            if len(centres) > 1:
                self.children = [Node(points, rows[home == k], c, radius / 2) for k, c in enumerate(centres) if (home == k).any()]
            else:
                self.children = [Node(points, part, int(part[0]), radius / 2) for part in np.array_split(rows, -(-len(rows) // LEAF))] if radius < 1e-3 else [
                    Node(points, rows, int(rows[0]), radius / 2)]


def leaf_pairs(a: Node, b: Node, limit: float) -> Iterator[tuple[Node, Node]]:
    """Pairs of leaves that may hold vectors within ``limit`` of each other."""
    todo = [(a, b)]
    while todo:
        a, b = todo.pop()
        if np.sqrt(max(0.0, 2 - 2 * float(a.centre @ b.centre))) > a.radius + b.radius + limit + SLACK:
            continue
        if not a.children and not b.children:
            yield a, b
        elif not b.children or (a.children and a.radius >= b.radius):
            todo += [(child, b) for child in a.children]
        else:
            todo += [(a, child) for child in b.children]


def count_links(points: np.ndarray, weights: np.ndarray, own: int, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links between the first ``own`` points and those after them, and the sets they form.

    Without any points after them, the first ones are compared with each other, and each with itself.
    """
    links, root = np.zeros(len(points), np.int64), np.arange(len(points))
    limit = float(np.sqrt(2 - 2 * min_cosine))
    left = Node(points, np.arange(own), 0, 1.0)
    right = Node(points, np.arange(own, len(points)), own, 1.0) if own < len(points) else left
    # Single precision tells most leaves without a link; its error stays below this margin.
    short, margin = points.astype(np.float32), 1e-7 * (points.shape[1] + 10)
    for a, b in leaf_pairs(left, right, limit):
        if (short[a.rows] @ short[b.rows].T).max() < min_cosine - margin:
            continue
        near = points[a.rows] @ points[b.rows].T >= min_cosine
        if near.any():
            links[a.rows] += near @ weights[b.rows]
            if right is not left:
                links[b.rows] += weights[a.rows] @ near
            i, j = np.nonzero(near & (root[a.rows][:, None] != root[b.rows][None]))
            join_links(root, a.rows[i], b.rows[j])
    return links, root


def link_embeddings(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Link every row of ``vectors`` (vec_id, embedding) to all others of cosine ``min_cosine`` or more.

    Returns vec_id, n_links (other rows linked directly), component_id (smallest
    vec_id within reach) and kept (vec_id = component_id).  Null or zero vectors
    and vectors with null or non-finite components link with nothing, as do
    vectors of different lengths with each other.  Rows without a vec_id count as
    partners but name no component.
    """
    spark = vectors.sparkSession
    kind = "array<float>" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    number = F.col("embedding").cast(kind)
    finite = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(number, lambda x: x != 0)
    folder = fresh_folder(spark, "vectors")
    rows = vectors.select(F.col("vec_id").cast("long"), F.when(finite, number).alias("v"))
    rows.where("v IS NOT NULL").groupBy("v").agg(F.min("vec_id").alias("name"), F.count("*").alias("n")).select(
        "*", F.monotonically_increasing_id().alias("node"), F.size("v").alias("size")).write.partitionBy("size").parquet(folder)
    distinct = spark.read.schema(f"v {kind}, name long, n long, node long, size int").parquet(folder)
    found = None
    for size in sorted(r["size"] for r in distinct.select("size").distinct().collect()):
        part = _links_of_one_size(distinct.where(F.col("size") == size).select("v", F.col("node").alias("id"), "n"), min_cosine)
        found = part if found is None else found.union(part)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    results = fresh_folder(spark, "vector-links")
    found.write.parquet(results)
    found = spark.read.parquet(results)
    counts = found.groupBy("a").agg(F.sum("links").alias("links"))
    named = smallest_names(distinct.select("node", "name"), found.where("b IS NOT NULL").select("a", "b"))
    groups = (
        distinct.join(counts.withColumnRenamed("a", "node"), "node", "left").join(named, "node", "left")
        .select("v", (F.coalesce("links", F.lit(0)) - 1).alias("links"), F.coalesce("least", "name").alias("component"))
    )
    linked = rows.join(groups, "v", "left")
    component = F.coalesce("component", "vec_id")
    return linked.select(
        "vec_id", F.greatest(F.coalesce("links", F.lit(0)), F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )


def blocks_to_compare(distinct: DataFrame, min_cosine: float) -> tuple[DataFrame, int]:
    """Distinct vectors (v, id, n) for each comparison of two blocks ``i`` and ``j``, and the number of blocks.

    ``own`` tells the vectors of block ``i``; a block is also compared with itself.
    """
    sample = distinct.orderBy(F.xxhash64("v"), "id").limit(SAMPLE).select("v").toArrow().column("v").combine_chunks()
    sample = unit_vectors(sample.chunk(0) if isinstance(sample, pa.ChunkedArray) else sample)
    size = sample.shape[1]
    # A few vectors don't need many comparisons.
    centres = sample[spread_centres(sample, min(CENTRES, 1 + 64 * distinct.count() // BLOCK), 0.0)]
    limit = float(np.sqrt(2 - 2 * min_cosine))
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 1e-12))

    def homes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = unit_vectors(batch.column("v")) @ centres.T
                yield pa.RecordBatch.from_arrays([pa.array(near.argmax(axis=1)), pa.array(near.max(axis=1))], names=["cell", "near"])

    rows, radius = np.zeros(len(centres), np.int64), np.zeros(len(centres))
    for cell, n, near in distinct.select("v").mapInArrow(homes, "cell long, near double").groupBy("cell").agg(F.count("*"), F.min("near")).collect():
        rows[cell], radius[cell] = n, np.sqrt(max(0.0, 2 - 2 * near))
    parts = -(-rows // max(1, min(BLOCK, BLOCK_BYTES // (8 * size))))
    first, cell_of = np.cumsum(parts) - parts, np.repeat(np.arange(len(parts)), parts)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, SEND_ROWS) for b in batches for k in range(0, b.num_rows, SEND_ROWS)):
            near = unit_vectors(batch.column("v")) @ centres.T
            home = near.argmax(axis=1)
            plane = (near[np.arange(len(home)), home][:, None] - near) / apart[home]
            gap = np.sqrt(np.maximum(2 - 2 * near, 0)) - radius
            reached = (np.maximum(plane, gap) <= limit + SLACK) | (np.arange(len(centres)) == home[:, None])
            row, other = np.nonzero(reached[:, cell_of])
            block = (first[home] + batch.column("id").to_numpy() % parts[home])[row]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.minimum(block, other)), pa.array(np.maximum(block, other)), pa.array(block <= other),
                 *(batch.column(c).take(pa.array(row)) for c in ("id", "n", "v"))],
                names=["i", "j", "own", "id", "n", "v"],
            )

    kind = distinct.schema["v"].dataType.simpleString()
    return distinct.mapInArrow(send, f"i long, j long, own boolean, id long, n long, v {kind}"), len(cell_of)


def _links_of_one_size(distinct: DataFrame, min_cosine: float) -> DataFrame:
    """Numbers of links (a, links) and forest links (a, b) of distinct vectors (v, id, n)."""
    sent, blocks = blocks_to_compare(distinct, min_cosine)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def columns_of(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = unit_vectors(batch.column("v")) if batch.num_rows else np.zeros((0, 1))
            packed = pa.array(list(np.ascontiguousarray(rows).view(f"V{8 * rows.shape[1]}").ravel().tolist()), pa.binary())
            return batch.drop_columns("v").append_column("v", packed)

        for _, group in sorted_groups(map(columns_of, batches), ["i", "j"]):
            order = np.argsort(~group["own"].astype(bool), kind="stable")
            size = int(group["own"].sum())
            if group["i"][0] != group["j"][0] and size in (0, len(order)):
                continue
            ids = group["id"][order]
            points = np.frombuffer(b"".join(group["v"][order]), float).reshape(len(order), -1)
            links, root = count_links(points, group["n"][order], size, min_cosine)
            linked, tied = np.flatnonzero(links), np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([ids[linked], ids[tied]])), pa.array(np.concatenate([links[linked], np.zeros(len(tied), np.int64)])),
                pa.concat_arrays([pa.nulls(len(linked), pa.int64()), pa.array(ids[root[tied]], pa.int64())]),
            ], names=["a", "links", "b"])

    # Comparisons are long and their rows few, so each gets a task of its own.
    tasks = blocks * (blocks + 1) // 2
    return sent.repartition(tasks, "i", "j").sortWithinPartitions("i", "j").mapInArrow(compare, "a long, links long, b long")


def linked_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Link the whole ``embeddings`` table of a folder."""
    return link_embeddings(spark.read.parquet(f"{tables}/embeddings.parquet"))
