"""Mixing sources to target weights when documents may belong to several sources.

Documents with the same sources are alike to the mix, so they are summed up first.
What remains is a flow of words: from each such group, to any of its sources, up
to what the source should get.  Taking a group's words again costs more with each
repetition, so fresh text goes first and repetitions spread evenly.  The cheapest
flow tells how many words each group gives; the documents that give them are then
picked in a seeded random order.

Sources that share no documents, directly or through others, are routed apart.
"""

from __future__ import annotations

from collections import deque

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagloom.llm.components import connected_components
from tagloom.llm.running_totals import with_totals_before
from tagloom.session import fresh_folder

WORD = r"[^\x20\x09-\x0D]+"
ROUTED = "sources array<string>, shares array<struct<number:long,source:string,source_size:long,target:double>>, group_size long, words long"
SHARES = pa.list_(pa.struct({"number": pa.int64(), "source": pa.string(), "source_size": pa.int64(), "target": pa.float64()}))


def source_targets(groups: DataFrame, weights: tuple[int, ...], most_copies: int) -> DataFrame:
    """``(number, source, source_size, target)``: how many words each source should get.

    Sources in code point order, null last, take the weights in turn and share all
    words by them.  No source gets more than ``most_copies`` times its size; what it
    leaves goes to the others by their weights.  So each gets its weight times one
    common level, or its limit.  The level is the highest that any number of the
    first sources to reach their limits gives.
    """
    total = groups.agg(F.coalesce(F.sum("group_size"), F.lit(0)).alias("words"))
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    sources = groups.select(F.explode("sources").alias("source"), "group_size").groupBy("source").agg(F.sum("group_size").alias("source_size"))
    weighted = sources.withColumn("number", F.row_number().over(by_name).cast("long")).withColumns({
        "weight": F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("number") - 1, F.lit(len(weights))) + 1).cast("int")),
        "most": F.col("source_size") * most_copies,
    })
    onward = Window.orderBy(F.col("most") / F.col("weight"), "number").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    full = F.sum("most").over(Window.partitionBy()) - F.sum("most").over(onward)
    levels = weighted.select(full.alias("full"), F.sum("weight").over(onward).alias("rest")).crossJoin(F.broadcast(total))
    level = levels.agg(F.max((F.col("words") - F.col("full")) / F.col("rest")).alias("level"))
    target = F.least(F.col("most").cast("double"), F.col("weight") * level.scalar())
    return weighted.select("number", "source", "source_size", target.alias("target"))


def cheapest_flow(sizes: list[int], members: list[list[int]], quotas: dict[int, int], most_copies: int) -> list[int]:
    """Words that each group gives: as many as the quotas take, with as little repetition as possible.

    Costs rise with each copy and are equal for all groups, so the cheapest path is
    always one that starts at a group with words left of the current copy.
    """
    given, sent = [0] * len(sizes), [dict.fromkeys(m, 0) for m in members]
    holders: dict[int, list[int]] = {s: [] for s in quotas}
    for g, own in enumerate(members):
        for s in own:
            holders[s].append(g)
    for copy in range(1, most_copies + 1):
        for start, size in enumerate(sizes):
            while given[start] < copy * size:
                # Breadth first: to a source with room, by way of groups that can send elsewhere what they gave a full one.
                came, seen, queue, end = {}, {start}, deque([start]), None
                while queue and end is None:
                    g = queue.popleft()
                    for s in members[g]:
                        if s in came:
                            continue
                        came[s] = g
                        if quotas[s] > 0:
                            end = s
                            break
                        for other in holders[s]:
                            if other not in seen and sent[other][s] > 0:
                                seen.add(other)
                                came[-1 - other] = s
                                queue.append(other)
                if end is None:
                    break
                path, s = [], end
                while True:
                    g = came[s]
                    path.append((g, s))
                    if g == start:
                        break
                    s = came[-1 - g]
                words = min([copy * size - given[start], quotas[end], *(sent[g][s] for (g, _), (_, s) in zip(path, path[1:]))])
                for k, (g, s) in enumerate(path):
                    sent[g][s] += words
                    if k + 1 < len(path):
                        sent[g][path[k + 1][1]] -= words
                quotas[end] -= words
                given[start] += words
    return given


def route_groups(groups: DataFrame, targets: DataFrame, most_copies: int) -> DataFrame:
    """How many words each group of documents gives (``words``), with its sources' sizes and targets (``shares``)."""
    member = groups.select("sources", "group_size", F.explode("sources").alias("member"))
    share = F.struct("number", "source", "source_size", "target")
    shared = member.join(targets, F.col("member").eqNullSafe(F.col("source"))).groupBy("sources").agg(
        F.first("group_size").alias("group_size"), F.sort_array(F.collect_list(share)).alias("shares")
    )
    first = F.col("shares")[0]["number"]
    links = shared.select(first.alias("a"), F.explode(F.slice("shares", 2, F.greatest(F.size("shares") - 1, F.lit(0)))).alias("other"))
    components = connected_components(links.select("a", F.col("other.number").alias("b")))

    def route(table: pa.Table) -> pa.Table:
        shares = table.column("shares").to_pylist()
        quotas = {s["number"]: round(s["target"]) for own in shares for s in own}
        words = cheapest_flow(table.column("group_size").to_pylist(), [[s["number"] for s in own] for own in shares], quotas, most_copies)
        return pa.table({
            "sources": pa.array(table.column("sources").to_pylist(), pa.list_(pa.string())), "shares": pa.array(shares, SHARES),
            "group_size": table.column("group_size"), "words": pa.array(words, pa.int64()),
        })

    joined = shared.withColumn("node", first).join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    return joined.select("sources", "shares", "group_size", "component").groupBy("component").applyInArrow(route, ROUTED)


def fill_up(placed: DataFrame, most_copies: int) -> DataFrame:
    """Rows that fit in what their group still has to give after the first ones: ``(group, row, extra)``.

    Of the documents not taken yet, each group offers two of every size class, the
    first in its order, and takes them from the largest down while they fit.  Then it
    does the same with documents that it has taken, if they may be taken once more.
    """
    left = placed.groupBy("group").agg(F.first("rest").alias("rest"), F.coalesce(F.sum(F.when(F.col("first"), F.col("size"))), F.lit(0)).alias("used"))
    by_size = Window.partitionBy("group", "first", "class").orderBy("place", "doc_id", "row")
    offered = (
        placed.where(f"size > 0 AND size <= rest AND (NOT first OR copies + 2 <= {most_copies})").withColumn("class", F.floor(F.log2("size")))
        .withColumn("n", F.row_number().over(by_size)).where("n <= 2")
        .groupBy("group").agg(F.sort_array(F.collect_list(F.struct((~F.col("first")).alias("fresh"), "size", "place", "row")), asc=False).alias("offers"))
    )
    start = F.struct((F.col("rest") - F.col("used")).alias("room"), F.array().cast("array<bigint>").alias("taken"))
    take = lambda so_far, offer: F.when(
        offer["size"] <= so_far["room"],
        F.struct((so_far["room"] - offer["size"]).alias("room"), F.array_append(so_far["taken"], offer["row"]).alias("taken")),
    ).otherwise(so_far)
    return offered.join(left, "group").select("group", F.explode(F.aggregate("offers", start, take)["taken"]).alias("row"), F.lit(1).alias("extra"))


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_copies: int = 3, seed: int = 1) -> DataFrame:
    """Pick documents so that each source gets its target of words: ``(doc_id, sources, size, shares, taken)``.

    ``docs`` has doc_id, size (its words) and sources, an array of one or more names
    (null is a name too).  ``taken`` is the document's words times the copies the mix
    takes; every document is taken whole.  Documents without a source are not taken
    and have null ``shares``.  The pick depends on the seed and the ids, not on how
    the table is stored; only rows that share an id and a size may change places.
    """
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        folder = fresh_folder(spark, name)
        df.write.parquet(folder)
        return spark.read.parquet(folder)

    rows = stored(docs.select(
        F.col("doc_id").cast("long"), F.col("size").cast("long"), F.array_sort(F.array_distinct("sources")).alias("sources"),
        F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"), F.col("size").cast("long")).alias("place"), F.monotonically_increasing_id().alias("row"),
    ), "sized-documents")
    groups = rows.where(F.size("sources") > 0).groupBy("sources").agg(F.sum("size").alias("group_size"))
    targets = stored(source_targets(groups, weights, most_copies), "source-targets")
    plan = stored(route_groups(groups, targets, most_copies).withColumn("group", F.monotonically_increasing_id()), "source-plan")
    copies = F.when(F.col("group_size") > 0, F.floor(F.col("words") / F.col("group_size"))).otherwise(0)
    grouped = rows.join(plan, "sources", "left").withColumn("group", F.coalesce("group", F.lit(-1))).withColumn("copies", F.coalesce(copies, F.lit(0)))
    grouped = grouped.withColumn("rest", F.coalesce(F.col("words") - F.col("copies") * F.col("group_size"), F.lit(0)))
    ordered = with_totals_before(grouped, ["group"], [F.asc("place"), F.asc("doc_id"), F.asc("row")], F.col("size"))
    placed = stored(ordered.withColumn("first", F.col("before") + F.col("size") <= F.col("rest")), "placed-documents")
    taken = F.col("size") * (F.col("copies") + F.col("first").cast("int") + F.coalesce("extra", F.lit(0)))
    return placed.join(fill_up(placed, most_copies), ["group", "row"], "left").select("doc_id", "sources", "size", "shares", taken.alias("taken"))


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Mix the whole ``documents`` table of a folder, with sizes in words and one source for each document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
    mixed = mix_documents(docs.select("doc_id", size.alias("size"), F.array("source").alias("sources")))
    share = F.col("shares")[0]
    return mixed.select("doc_id", "size", share["source_size"].alias("source_size"), share["target"].alias("target"), "taken")
