"""Keyed wide tables: sparse text cells under a unique row key, updated by upsert.

A keyed table lives at ``<root>/<table>/<family>`` as immutable Parquet
versions in uniquely named folders (``v0000000001-<tag>``, ...).  An upsert
never rewrites the folder it reads: it writes the merged table to a new
folder, checks it, then records ``<version> <folder>`` under ``_commits``.
Readers take the highest committed version, so a failed or interrupted
upsert leaves the previous table in place, and its folder is never reused.

Every cell is text, as in a column-family store: NULL means "no cell".  Old
versions are kept as history; pruning them is an operational choice.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.session import ensure_checkpoint_dir


_COMMITS = threading.Lock()


class KeyConflictError(ValueError):
    """An update holds a NULL key or the same key twice."""


def _identifier(name: str) -> str:
    return "".join(ch if ch.isalnum() else "_" for ch in name).lower()


def table_path(root: str, table: str, family: str) -> str:
    return f"{root.rstrip('/')}/{table}/{family}"


def _latest_commit(spark: SparkSession, path: str) -> tuple[int, str | None, str | None]:
    """``(version, folder, catalog table)`` of the highest commit; ``(0, None, None)`` if never written."""
    try:
        commits = spark.read.option("recursiveFileLookup", "true").text(f"{path}/_commits")
    except AnalysisException:
        return 0, None, None
    parts = F.split("value", " ")
    row = (
        commits.select(
            F.get(parts, 0).try_cast("int").alias("v"),
            F.get(parts, 1).alias("folder"),
            F.get(parts, 2).alias("catalog_table"),
        )
        .where(F.col("v").isNotNull())
        .orderBy(F.col("v").desc())
        .limit(1)
        .collect()
    )
    if not row:
        return 0, None, None
    return row[0]["v"], row[0]["folder"], row[0]["catalog_table"]


def _next_version(spark: SparkSession, path: str, version: int) -> int:
    """The number after ``version`` and after every record's name, even of one that a crash left empty."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_commits")
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
    return max([version, *(int(n) for n in names if n.isdigit())]) + 1


def _read_version(spark: SparkSession, path: str, folder: str, catalog_table: str | None) -> DataFrame:
    """A version through the catalog when it is registered there (bucketed, so joins on the
    key skip its shuffle), else straight from its folder."""
    if catalog_table and spark.catalog.tableExists(catalog_table):
        return spark.table(catalog_table)
    return spark.read.parquet(f"{path}/{folder}")


def read_keyed(spark: SparkSession, root: str, table: str, family: str) -> DataFrame | None:
    """The latest committed version, or None when the table has never been written."""
    path = table_path(root, table, family)
    version, folder, catalog_table = _latest_commit(spark, path)
    if version == 0:
        return None
    return _read_version(spark, path, folder, catalog_table)


def _without_exponent(number: Column) -> Column:
    """The same digits as ``number`` (such as ``-1.25E-7``) with the point moved to its place."""
    part = lambda k: F.regexp_extract(number, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)\z", k)
    digits = F.concat(part(2), F.regexp_replace(part(3), r"0+\z", ""))
    power = part(4).cast("int")
    whole = F.rpad(F.substring(digits, F.lit(1), power + 1), power + 1, F.lit("0"))
    rest = F.substring(digits, power + 2, F.length(digits))
    large = F.concat(whole, F.lit("."), F.when(rest == "", "0").otherwise(rest))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    return F.concat(part(1), F.when(power < 0, small).otherwise(large))


def stringify(df: DataFrame) -> DataFrame:
    """Every column as text (numbers in plain form), as the keyed store holds cells."""

    def text(name: str, kind: str):
        cell = F.col(name).cast("string")
        if kind not in ("double", "float"):
            return cell.alias(name)
        return F.when(cell.contains("E"), _without_exponent(cell)).otherwise(cell).alias(name)

    return df.select(*[text(c, kind) for c, kind in df.dtypes])


def find_key_conflict(df: DataFrame, key: str) -> str | None:
    """``NULL key``, ``duplicate key`` or None: one aggregation, a single row comes back."""
    bad = (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col(key).isNull() | (F.col("n") > 1))
        .limit(1)
        .collect()
    )
    if not bad:
        return None
    return "NULL key" if bad[0][key] is None else "duplicate key"


def merge_by_key(old: DataFrame | None, updates: DataFrame, key: str) -> DataFrame:
    """Upsert semantics as a full outer join on the key.

    For a key in ``updates`` its columns take the update's values, even NULL;
    other columns keep the old cells.  Keys only in ``old`` keep every cell.
    New keys get NULL in columns the update does not carry.
    """
    if old is None:
        return updates
    new = updates.select(*[F.col(c).alias(f"n_{c}") for c in updates.columns], F.lit(True).alias("_in_new"))
    old_cols = old.columns
    o = old.select(*[F.col(c).alias(f"o_{c}") for c in old_cols])
    joined = o.join(new, F.col(f"o_{key}") == F.col(f"n_{key}"), "full_outer")
    in_new = F.coalesce(F.col("_in_new"), F.lit(False))
    out = []
    for c in old_cols + [c for c in updates.columns if c not in old_cols]:
        if c in updates.columns and c in old_cols:
            out.append(F.when(in_new, F.col(f"n_{c}")).otherwise(F.col(f"o_{c}")).alias(c))
        elif c in updates.columns:
            out.append(F.col(f"n_{c}").alias(c))
        else:
            out.append(F.col(f"o_{c}").alias(c))
    return joined.select(*out)


def _commit(spark: SparkSession, path: str, record: str) -> bool:
    """Put the commit record in place unless there is one.

    The record is written under a hidden name first, so it never shows half written,
    whenever the job stops.  Shared file systems rename without overwriting as one
    step; the lock does the same for threads on a local disk.
    """
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    hidden = spark._jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{target.getName()}-{uuid.uuid4().hex}")
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    with _COMMITS:
        files.mkdirs(target.getParent())
        if files.exists(target):
            return False
        out = files.create(hidden, False)
        out.write(bytearray(record.encode()))
        out.close()
        if files.rename(hidden, target):
            return True
        files.delete(hidden, False)
        if files.exists(target):
            return False
        raise OSError(f"cannot write the commit record {path}")


def upsert_keyed(
    spark: SparkSession,
    root: str,
    table: str,
    family: str,
    updates: DataFrame,
    key: str,
    latest_by: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Merge ``updates`` into the keyed table by ``key`` and commit the result as a new version.

    With ``latest_by``, an update holding a key more than once keeps the row
    with the greatest value of that column; without it a repeated key is an
    error.

    With ``buckets`` the new version is written bucketed and sorted by the key
    and registered in the catalog as an external table over its folder; the
    next merge then reads it already partitioned by key, so only the update
    is shuffled.  Readers without the catalog entry read the folder.

    The update is computed once and its keys are checked before anything is
    merged.  Several jobs may write at the same time: only one can commit a
    version, and the others merge again on top of it.  Values are stored as
    text.  Returns the new version.
    """
    if latest_by is not None:
        others = [c for c in updates.columns if c != key]
        updates = (
            updates.groupBy(key)
            .agg(F.max(F.struct(F.col(latest_by).alias("_order"), F.struct(*others).alias("cells"))).alias("_row"))
            .select(key, "_row.cells.*")
        )
    ensure_checkpoint_dir(spark)
    updates = stringify(updates).checkpoint()
    conflict = find_key_conflict(updates, key)
    if conflict is not None:
        raise KeyConflictError(f"update rejected: {conflict} in column {key}")
    while (written := _merge_and_commit(spark, table_path(root, table, family), f"{table}_{family}", updates, key, buckets)) is None:
        pass
    return written


def _merge_and_commit(
    spark: SparkSession, path: str, name: str, updates: DataFrame, key: str, buckets: int | None
) -> DataFrame | None:
    """Merge on top of the latest version; None if another job committed one meanwhile."""
    version, folder, catalog_table = _latest_commit(spark, path)
    old = None if version == 0 else _read_version(spark, path, folder, catalog_table)
    merged = merge_by_key(old, updates, key)
    new_version = _next_version(spark, path, version)
    tag = uuid.uuid4().hex[:8]
    new_folder = f"v{new_version:010d}-{tag}"
    new_table = None
    if buckets:
        new_table = f"keyed_{_identifier(name)}_v{new_version}_{tag}"
        (
            merged.write.mode("errorifexists")
            .format("parquet")
            .bucketBy(buckets, key)
            .sortBy(key)
            .option("path", f"{path}/{new_folder}")
            .saveAsTable(new_table)
        )
        written = spark.table(new_table)
    else:
        merged.write.mode("errorifexists").parquet(f"{path}/{new_folder}")
        written = spark.read.parquet(f"{path}/{new_folder}")
    record = f"{new_version} {new_folder}" + (f" {new_table}" if new_table else "")
    return written if _commit(spark, f"{path}/_commits/{new_version:010d}", record) else None


def read_keyed_columns(
    spark: SparkSession,
    root: str,
    table: str,
    family: str,
    columns: Sequence[str],
    key: str | None = None,
    null_as_empty: bool = False,
) -> DataFrame:
    """Chosen columns as text; unknown columns read as NULL.

    With ``null_as_empty`` a missing cell of a present column reads as empty
    text, as column-family stores return a cell written empty.

    Rows whose chosen non-key cells are all NULL are left out, as a scan of a
    column-family store returns only rows with at least one chosen cell.
    ``key`` defaults to the first chosen column.
    """
    key = key or columns[0]
    df = read_keyed(spark, root, table, family)
    if df is None:
        schema = ", ".join(f"`{c}` string" for c in columns)
        return spark.createDataFrame([], schema)
    present = set(df.columns)
    cols = [
        (F.col(c).cast("string") if c in present else F.lit(None).cast("string")).alias(c)
        for c in columns
    ]
    selected = df.select(*cols)
    others = [c for c in columns if c != key and c in present]
    if not others:
        return selected.limit(0)
    any_cell = F.lit(False)
    for c in others:
        any_cell = any_cell | F.col(c).isNotNull()
    result = selected.where(any_cell)
    if null_as_empty:
        result = result.select(
            *[F.coalesce(F.col(c), F.lit("")).alias(c) if c in present else F.col(c) for c in columns]
        )
    return result
