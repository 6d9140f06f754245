"""Resolver-log messages: one parser for batch and stream, plus the stream's sinks.

A broker message's ``value`` is UTF-8 JSON whose ``message`` field is the
nine log fields joined by commas.  The same column expressions parse a batch
DataFrame of envelopes and a streaming one, so the stream is tested by
comparing it with the batch result.

The pipeline is stateless: no watermark, no deduplication.  A late record is
appended to the partition of its own date, and a message sent twice is kept
twice.  Exactly-once output comes from the file sink's commit log together
with the checkpointed source offsets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagloom.operators.logs import LOG_COLUMNS

ENVELOPE_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset long, "
    "timestamp timestamp, timestampType int"
)
MESSAGE_SCHEMA = "message string"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
#: With it, all states of an executor share one limit of memory.
STATE_MEMORY = "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage"
ENRICHED_COLUMNS = ("id", *LOG_COLUMNS, "year", "month", "day")


def message_fields(envelopes: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """``fields array<string>`` of every well-formed message, and the envelope's columns named in ``also``.

    Values that are not valid JSON, or hold no ``message``, are dropped (the
    stream keeps running).  The message splits at every comma (quotes are not
    special); trailing empty fields are dropped, and only records with exactly
    nine fields remain.  Inner empty fields stay empty text.
    """
    # In brackets, a value followed by anything else is no longer valid JSON or has more elements.
    value = F.try_parse_json(F.concat(F.lit("["), F.col("value").cast("string"), F.lit("]")))
    only = F.size(F.try_variant_get(value, "$", "array<variant>")) == 1
    message = F.try_variant_get(value, "$[0].message", "variant")
    parsed = envelopes.select(
        F.when(only & (F.schema_of_variant(message) == "STRING"), F.try_variant_get(message, "$", "string")).alias("message"),
        *also,
    )
    fields = F.split(F.regexp_replace("message", r",+\z", ""), ",", -1)
    split = parsed.select(fields.alias("fields"), *also)
    # One row or none for each message: behind a filter, every later condition on a field would parse the JSON again.
    record = F.when(F.size("fields") == len(LOG_COLUMNS), F.array("fields"))
    return split.select(F.explode(record).alias("fields"), *also)


def parse_log_messages(envelopes: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """The nine log fields as text columns, one row per kept message, with the envelope's columns named in ``also``."""
    fields = message_fields(envelopes, also)
    return fields.select(*[F.get("fields", i).alias(c) for i, c in enumerate(LOG_COLUMNS)], *also)


def response_code() -> Column:
    """``rcode`` as an integer if it is an optional sign and digits that fit, else 99."""
    code = F.when(F.col("rcode").rlike(r"^[+-]?[0-9]+\z"), F.col("rcode").try_cast("int"))
    return F.coalesce(code, F.lit(99)).cast("int")


def enrich_log_records(records: DataFrame) -> DataFrame:
    """Keep times of at least 8 characters; add ``id``, an integer ``rcode`` and date parts.

    ``rcode`` is the code as an integer when it is an optional sign and digits
    that fit, else 99.  ``id`` joins client, domain and time with no separator;
    ``year``, ``month`` and ``day`` are characters 1-4, 5-6 and 7-8 of time.
    """
    kept = records.where(F.length("time") >= 8)
    return kept.select(
        F.concat("client_ip", "domain", "time").alias("id"),
        "client_ip",
        "domain",
        "time",
        "target_ip",
        response_code().alias("rcode"),
        "query_type",
        "authority_record",
        "add_msg",
        "dns_ip",
        F.substring("time", 1, 4).alias("year"),
        F.substring("time", 5, 2).alias("month"),
        F.substring("time", 7, 2).alias("day"),
    )


def parse_envelopes(envelopes: DataFrame) -> DataFrame:
    """Batch or stream: envelopes to enriched log records."""
    return enrich_log_records(parse_log_messages(envelopes))


def broker_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to a topic; lost offsets are tolerated and offset fetches are retried.

    Needs the Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "false")
        .option("fetchOffset.numRetries", "3")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def envelope_file_stream(
    spark: SparkSession, path: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Envelopes landing as files in a folder (the broker's shape, one file per drop)."""
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def ingest_to_table(
    records: DataFrame,
    table: str,
    checkpoint: str,
    trigger_seconds: int = 10,
    available_now: bool = False,
    query_name: str | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Append enriched records to a table partitioned by year, month and day (Parquet or ORC).

    Runs every ``trigger_seconds`` (or drains what is available and stops).
    The checkpoint holds source offsets and the sink's commit log, so a
    restart resumes where it stopped without loss or duplicates.
    """
    writer = (
        records.writeStream.format(fmt)
        .outputMode("append")
        .partitionBy("year", "month", "day")
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{trigger_seconds} seconds"
    )
    return writer.toTable(table)


def start_log_ingest(
    envelopes: DataFrame, table: str, checkpoint: str, trigger_seconds: int = 10, available_now: bool = False
) -> StreamingQuery:
    """The whole ingest: parse a stream of envelopes and append the records to ``table``."""
    return ingest_to_table(parse_envelopes(envelopes), table, checkpoint, trigger_seconds, available_now)


def preview_stream(
    records: DataFrame,
    checkpoint: str,
    table: str | None = None,
    query_name: str | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Append-mode preview of parsed records: on the console, or in a catalog ``table`` to query."""
    writer = records.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.format("parquet").toTable(table) if table else writer.format("console").start()


def failure_rates(envelopes: DataFrame) -> DataFrame:
    """``(time, dns_ip, requests, failures)`` per hour and resolver, resent messages counted once.

    Messages are the same if their bytes are.  A message may be resent at any later
    time, so a stream keeps a 32-byte digest of each one for good; :func:`keep_failure_rates`
    holds them on disk.  A failure is a code other than 0; records without an hour of ten
    digits are not counted.
    """
    once = envelopes.withColumn("digest", F.unhex(F.sha2("value", 256))).dropDuplicates(["digest"])
    hour = F.substring("time", 1, 10)
    return (
        parse_envelopes(once).where(hour.rlike(r"^[0-9]{10}\z"))
        .groupBy(hour.cast("long").alias("time"), "dns_ip")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("rcode") != 0).alias("failures"))
    )


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams that start inside the block keep their state in RocksDB, so it may outgrow the executors' memory."""
    # A stream keeps the settings that hold when it starts.
    settings = {STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider", STATE_MEMORY: "true"}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def append_updates(changes: DataFrame, table: str, checkpoint: str, trigger_seconds: int, available_now: bool) -> StreamingQuery:
    """Append the rows that each batch changed to ``table``; a batch may be written twice after a failure."""

    def append(changed: DataFrame, batch: int) -> None:
        changed.write.mode("append").saveAsTable(table)

    trigger = {"availableNow": True} if available_now else {"processingTime": f"{trigger_seconds} seconds"}
    with state_on_disk(changes.sparkSession):
        return changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(append).trigger(**trigger).start()


def keep_failure_rates(
    envelopes: DataFrame, table: str, checkpoint: str, trigger_seconds: int = 10, available_now: bool = False
) -> StreamingQuery:
    """Keep the failure rates of a stream up to date in ``table``, which :func:`latest_failure_rates` reads.

    Each batch appends the new totals of the hours and resolvers it touched.  Totals
    only grow, so a batch that is written twice after a failure changes nothing.  The
    stream's state lies in RocksDB, so it may outgrow the executors' memory.
    """
    return append_updates(failure_rates(envelopes), table, checkpoint, trigger_seconds, available_now)


def latest_failure_rates(spark: SparkSession, table: str) -> DataFrame:
    """The current totals per hour and resolver."""
    return spark.table(table).groupBy("time", "dns_ip").agg(F.max("requests").alias("requests"), F.max("failures").alias("failures"))
