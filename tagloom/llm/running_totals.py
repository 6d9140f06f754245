"""Running totals in one order over a whole table, without a single task that sees all of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.session import fresh_folder


def with_totals_before(rows: DataFrame, group: list[str], order: list[Column], value: Column) -> DataFrame:
    """``rows`` with ``before``: the sum of ``value`` over the rows of the same group that come earlier.

    Rows are dealt over ranges of the order, so a group of any size is shared by
    many tasks; each range then starts from the sum of the ranges before it.
    ``order`` must tell all rows of a group apart, and no group column may be null.
    The ranges are written to the shared folder, which keeps them as they are.
    """
    spark = rows.sparkSession
    folder = fresh_folder(spark, "ranges")
    dealt = rows.withColumn("total_value", value).repartitionByRange(*group, *order)
    dealt.withColumn("total_range", F.spark_partition_id()).write.parquet(folder)
    stored = spark.read.parquet(folder)
    earlier = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    keys = [*group, "total_range"]
    ranges = stored.groupBy(*keys).agg(F.sum("total_value").alias("n"))
    starts = ranges.select(*keys, F.coalesce(F.sum("n").over(earlier(*group).orderBy("total_range")), F.lit(0)).alias("range_start"))
    inside = F.coalesce(F.sum("total_value").over(earlier(*keys).orderBy(*order)), F.lit(0))
    return stored.join(starts, keys).withColumn("before", F.col("range_start") + inside).drop("total_value", "total_range", "range_start")
