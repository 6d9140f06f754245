"""Copying business tables out as JSON lines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def export_tables_json(spark: SparkSession, tables: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Write each table in full to ``<folder>/<name>`` as JSON lines, replacing earlier copies.

    Returns ``(table, rows)`` with the row count read back from each folder.
    NULL fields are left out of a JSON line, as Spark's JSON writer does.
    """
    results = []
    for name, df in tables.items():
        target = f"{folder.rstrip('/')}/{name}"
        df.write.mode("overwrite").json(target)
        results.append((name, spark.read.schema(df.schema).json(target).count()))
    return spark.createDataFrame(results, "table string, rows long")
