"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.session import fresh_folder


def smallest_names(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """For each node of ``links`` (a, b) the smallest name within reach: (node, least).

    ``nodes`` has each ``node`` once, with a ``name`` that may be null or occur
    repeatedly; ``least`` is null where no node within reach has a name.
    """
    reached = connected_components(links)
    least = reached.join(nodes, "node").groupBy("component").agg(F.min("name").alias("least"))
    return reached.join(least, "component").select("node", "least")


def connected_components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (a, b) the smallest node it can reach: (node, component).

    Every step ties each node's larger neighbours to its smallest one, then its
    smaller neighbours too, until all that is left is one star per component.
    The number of steps grows with the logarithm of the longest path.  Each step
    is written to the shared folder, so a lost executor costs one step.  Links
    with a null end are ignored.
    """
    spark = links.sparkSession

    def kept(df: DataFrame) -> DataFrame:
        folder = fresh_folder(spark, "links")
        df.write.parquet(folder)
        return spark.read.parquet(folder)

    def star(pairs: DataFrame, least: DataFrame) -> DataFrame:
        """Ties every partner in ``pairs`` to the smallest node next to ``a``."""
        return pairs.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct()

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    down = kept(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(
        "a IS NOT NULL AND b IS NOT NULL AND a <> b").distinct())
    before = state(down)
    while before[0]:
        both = down.union(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = kept(star(both.where("b > a"), least).union(down.join(least, "a").where("least = b").select("a", "b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        down = kept(star(large, least).union(least.select("a", F.col("least").alias("b"))).distinct())
        after = state(down)
        if after == before:
            break
        before = after
    return down.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        down.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
