"""File sources: any Spark format, CSV variants, raw text lines and LIBSVM."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Reader options a rule row may carry that are not passed through to Spark.
RULE_ONLY_KEYS = {"inType", "hdfsAddress", "format"}
#: CSV readers take a field without quotes and text as NULL.  Naming a character that no text holds as
#: the null value keeps an empty text in quotes apart from it.
NO_TEXT = "\uffff"


def scan_files(
    spark: SparkSession,
    path: str,
    fmt: str,
    options: Mapping[str, str] | None = None,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read ``path`` in any format Spark knows; every other option goes to the reader.

    Quotes inside a quoted CSV field are doubled unless the options say otherwise.

    A declared schema avoids the extra pass that inference costs on large inputs.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    opts = {k: v for k, v in (options or {}).items() if k not in RULE_ONLY_KEYS}
    if fmt.lower() == "csv":
        opts.setdefault("escape", '"')
        opts.setdefault("nullValue", NO_TEXT)
    if opts.get("encoding", "").lower() not in ("", "utf-8", "utf8"):
        allow_legacy_charsets(spark)
    return reader.options(**opts).load(path)


def read_csv_multiline(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Headered CSV whose quoted fields may hold line breaks; every column is a nullable string.

    Multi-line parsing cannot split a file, so each file is one task: keep
    files moderately sized upstream.
    """
    return spark.read.options(header=True, multiLine=True, encoding=encoding, escape='"', nullValue=NO_TEXT).csv(path)


def allow_legacy_charsets(spark: SparkSession) -> None:
    """Spark 4 only decodes a fixed set of charsets unless the legacy switch is on (GBK needs it)."""
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")


def read_csv_charset(spark: SparkSession, path: str, encoding: str, header: bool = True) -> DataFrame:
    """Headered CSV in a legacy charset (for example GBK); all columns as strings."""
    allow_legacy_charsets(spark)
    return spark.read.options(header=header, encoding=encoding, escape='"', nullValue=NO_TEXT).csv(path)


def read_csv_declared(
    spark: SparkSession, path: str, schema: StructType | str, header: bool = False
) -> DataFrame:
    """CSV with a declared schema; a field that does not fit becomes NULL instead of failing."""
    return spark.read.schema(schema).options(header=header, mode="PERMISSIVE", nullValue=NO_TEXT).csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Headered CSV with column types inferred from the values (one extra pass over the data)."""
    return spark.read.options(header=True, inferSchema=True, escape='"', nullValue=NO_TEXT).csv(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, column ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """Sparse labelled vectors: ``(label double, features vector)``; width given or inferred."""
    reader = spark.read.format("libsvm")
    if num_features is not None:
        reader = reader.option("numFeatures", str(num_features))
    return reader.load(path)


def write_libsvm(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``(label, features)`` as LIBSVM text (1-based positions, zeros omitted)."""
    df.select("label", "features").write.format("libsvm").mode(mode).save(path)


def write_csv(
    df: DataFrame, path: str, header: bool = True, encoding: str = "UTF-8", mode: str = "errorifexists"
) -> None:
    """CSV with quotes where needed (inner quotes doubled) and NULL as an empty field."""
    if encoding.lower() not in ("utf-8", "utf8"):
        allow_legacy_charsets(df.sparkSession)
    (
        df.write.mode(mode)
        .options(header=header, encoding=encoding, escape='"', quoteAll=False,
                 ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(path)
    )
