"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables) and returns a table that is written as
Parquet and read again as the next stage's documents.  All stages but the last
return the columns they were given.  They decide on every row by itself, whether
its doc_id is missing or repeated, with the help of a key that each row has.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.packing import pack_documents
from tagloom.llm.quality_classifier import classify_quality
from tagloom.llm.quality_rules import judge_documents
from tagloom.llm.simhash import near_duplicates
from tagloom.session import fresh_folder, remove_folder, scratch_folders


def without(docs: DataFrame, rejected: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``docs`` without the rows that ``rejected`` names.

    ``rejected`` gets the rows with a key in a column of the given name, and returns
    the keys to drop.  ``docs`` must be a stored table, whose rows are numbered alike
    each time it is read.  The keys are stored too, so their size is known: while they
    are few they go to the texts, and the texts are not moved.  What the decision
    needed on disk is removed.
    """
    spark = docs.sparkSession
    taken = {c.lower() for c in docs.columns}
    key = next(name for k in range(len(taken) + 1) if (name := f"row_key_{k}") not in taken)
    rows = docs.withColumn(key, F.monotonically_increasing_id())
    folder = fresh_folder(spark, "rejected-rows")
    with scratch_folders(spark):
        rejected(rows, key).select(F.col(key)).write.parquet(folder)
    return rows.join(spark.read.parquet(folder), key, "left_anti").select(docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return without(docs, lambda rows, key: judge_documents(rows.withColumn("doc_id", F.col(key))).where("NOT kept").withColumnRenamed("doc_id", key))


def quality_classifier(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the classifier takes for bad; it learns from the whole ``documents`` table."""
    labels, examples = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("labels", "documents"))

    def bad(rows: DataFrame, key: str) -> DataFrame:
        scored = classify_quality(rows.withColumn("doc_id", F.col(key)), labels, examples=examples)
        return scored.where("predicted = 0").withColumnRenamed("doc_id", key)

    return without(docs, bad)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: the one with the smallest id, if any has one."""

    def later(rows: DataFrame, key: str) -> DataFrame:
        groups = near_duplicates(rows.withColumn("doc_id", F.col(key))).select(F.col("doc_id").alias(key), "component_id")
        ranked = groups.join(rows.select(key, "doc_id"), key).withColumn("rank", F.struct(F.col("doc_id").isNull(), "doc_id", key))
        first = ranked.groupBy("component_id").agg(F.min("rank")[key].alias(key))
        return groups.join(first, key, "left_anti")

    return without(docs, later)


def packing(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack what is left into full sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("SimHash near-duplicates", near_duplicate_removal),
    ("packing", packing),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder; of what they store, only the last result stays."""
    docs, stored = spark.read.parquet(f"{tables}/documents.parquet"), None
    for _, stage in STAGES:
        folder = fresh_folder(spark, "pipeline-stage")
        with scratch_folders(spark):
            stage(spark, docs, tables).write.parquet(folder)
        if stored:
            remove_folder(spark, stored)
        docs, stored = spark.read.parquet(folder), folder
    return docs
