"""Catalog tables: SQL as a job source, saves under each save mode, previews."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

SAVE_MODES = ("overwrite", "append", "ignore", "error")


def scan_catalog_sql(spark: SparkSession, sql: str) -> DataFrame:
    """A user's SQL over catalog tables as a job source; Catalyst optimises it with the job."""
    return spark.sql(sql)


def ensure_database(spark: SparkSession, table: str) -> None:
    """Create the database part of ``db.table`` if it is missing."""
    if "." in table:
        db = table.split(".", 1)[0]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")


def save_to_catalog(df: DataFrame, table: str, mode: str = "error") -> None:
    """Save a managed table: ``overwrite``, ``append``, ``ignore`` or ``error``."""
    mode = mode.lower()
    if mode == "errorifexists":
        mode = "error"
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}")
    ensure_database(df.sparkSession, table)
    df.write.mode(mode).saveAsTable(table)


def save_mode_outcomes(df: DataFrame, table: str) -> DataFrame:
    """Save ``df`` to a new table under each mode in turn and report what each did.

    Returns ``(step, mode, outcome, rows)``: written, appended, skipped (the
    table exists) and failed (the table exists, nothing changes), with the
    table's row count after each step.  The table must not exist beforehand,
    so the overwrite step creates it rather than replacing anything.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        raise ValueError(f"table {table} already exists; the save-mode check needs a new table")
    results = []
    for step, mode in enumerate(SAVE_MODES, start=1):
        existed = spark.catalog.tableExists(table)
        try:
            save_to_catalog(df, table, mode)
            if mode == "overwrite":
                outcome = "written"
            elif mode == "append":
                outcome = "appended"
            elif mode == "ignore":
                outcome = "skipped" if existed else "written"
            else:
                outcome = "written"
        except AnalysisException:
            outcome = "failed"
        rows = spark.table(table).count()
        results.append((step, mode, outcome, rows))
    return spark.createDataFrame(results, "step int, mode string, outcome string, rows long")


def preview(spark: SparkSession, table: str, n: int = 10) -> DataFrame:
    """Any ``n`` rows of a catalog table (a connectivity check, not a sample)."""
    return spark.table(table).limit(n)
