"""Resolver (DNS) log analytics.

The log has nine text columns exactly as the resolver writes them; ``time`` is
``yyyyMMddHHmmss`` text.  Every summary here is an aggregation with map-side
partial aggregation, so a client that sends a large share of all rows costs
one partial count per task rather than a hot shuffle partition.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.functions.parsing import strict_int
from tagloom.operators.ranking import count_by_keys, top_k

LOG_COLUMNS = (
    "client_ip",
    "domain",
    "time",
    "target_ip",
    "rcode",
    "query_type",
    "authority_record",
    "add_msg",
    "dns_ip",
)

CAMEL_CASE = {
    "client_ip": "clientIP",
    "target_ip": "targetIP",
    "query_type": "queryType",
    "authority_record": "authorityRecord",
    "add_msg": "addMsg",
    "dns_ip": "dnsIp",
}


def add_row_id(df: DataFrame, name: str = "id") -> DataFrame:
    """Prepend a text id unique over the table (unique, not dense: no shuffle, no single task)."""
    return df.select(F.monotonically_increasing_id().cast("string").alias(name), *df.columns)


def log_import_rows(log: DataFrame) -> DataFrame:
    """Job 1's transform: a unique text id first, the time column dropped."""
    return add_row_id(log.select(*LOG_COLUMNS)).drop("time")


def rename_log_columns(log: DataFrame) -> DataFrame:
    """A row id first, then the nine columns with six renamed to camel case."""
    with_id = add_row_id(log.select(*LOG_COLUMNS))
    return with_id.select("id", *[F.col(c).alias(CAMEL_CASE.get(c, c)) for c in LOG_COLUMNS])


def top_clients(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` clients with the most rows; ties by ascending client, NULL group last."""
    counts = count_by_keys(log.select("client_ip"), ["client_ip"])
    return top_k(counts, [F.col("count").desc(), F.col("client_ip").asc_nulls_last()], k)


TOP_CLIENTS_SQL = """
SELECT client_ip, CAST(count(*) AS BIGINT) AS count
FROM dns_log GROUP BY client_ip
ORDER BY count DESC, client_ip ASC NULLS LAST
LIMIT 10
"""


def volume_by_time(log: DataFrame, grain: int = 10) -> DataFrame:
    """Rows per time bucket: the first ``grain`` characters of ``time`` (10 = hour, 12 = minute).

    Rows whose prefix is missing, short or not all ASCII digits are not counted.
    """
    if grain < 1 or grain > 14:
        raise ValueError("grain must be between 1 and 14 characters")
    prefix = F.substring("time", 1, grain)
    bucket = F.when(prefix.rlike(rf"^[0-9]{{{grain}}}\z"), prefix.cast("long"))
    counts = (
        log.select(bucket.alias("time"))
        .where(F.col("time").isNotNull())
        .groupBy("time")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return counts.orderBy("time")


VOLUME_BY_HOUR_SQL = """
SELECT CAST(substr(time, 1, 10) AS BIGINT) AS time, CAST(count(*) AS BIGINT) AS count
FROM dns_log WHERE regexp_matches(substr(time, 1, 10), '^[0-9]{10}$')
GROUP BY 1 ORDER BY 1
"""


VOLUME_BY_MINUTE_SQL = """
SELECT CAST(substr(time, 1, 12) AS BIGINT) AS time, CAST(count(*) AS BIGINT) AS count
FROM dns_log WHERE regexp_matches(substr(time, 1, 12), '^[0-9]{12}$')
GROUP BY 1 ORDER BY 1
"""


def codes_by_hour(log: DataFrame) -> DataFrame:
    """Rows per hour and response code, with the code's share of the hour.

    A code that isn't a whole number counts as 99; rows without an hour are not counted.
    """
    hour = F.substring("time", 1, 10)
    counts = (
        log.where(hour.rlike(r"^[0-9]{10}\z"))
        .groupBy(hour.cast("long").alias("time"), F.coalesce(strict_int(F.col("rcode"), signed=True), F.lit(99)).alias("rcode"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return counts.withColumn("share", F.col("count") / F.sum("count").over(Window.partitionBy("time")))


CODES_BY_HOUR_SQL = """
WITH r AS (
  SELECT CAST(substr(time, 1, 10) AS BIGINT) AS time,
         coalesce(CASE WHEN regexp_full_match(rcode, '[+-]?[0-9]+') THEN TRY_CAST(rcode AS INTEGER) END, 99) AS rcode
  FROM dns_log WHERE regexp_full_match(substr(time, 1, 10), '[0-9]{10}')
)
SELECT time, rcode, CAST(count(*) AS BIGINT) AS count, count(*) / sum(count(*)) OVER (PARTITION BY time) AS share
FROM r GROUP BY time, rcode
"""


def row_digest() -> Column:
    """Sixteen bytes that stand for a whole log row: half of its SHA-256.

    The lengths of the texts go in first, a dash for a missing one, so only equal rows
    give the same input.  Even among 10**12 different rows, the chance that any two
    share a digest is about 10**-15.
    """
    lengths = [F.coalesce(F.octet_length(c).cast("string"), F.lit("-")) for c in LOG_COLUMNS]
    return F.unhex(F.substring(F.sha2(F.concat_ws(",", *lengths, *LOG_COLUMNS), 256), 1, 32))


def duplicate_check(log: DataFrame) -> DataFrame:
    """``(rows, distinct_rows)``: all rows and distinct rows over the nine columns, NULL equal to NULL.

    Rows are compared by digest, so their texts are not shuffled.
    """
    digests = log.select(row_digest().alias("digest"))
    return digests.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("digest").alias("distinct_rows"))


DUPLICATE_CHECK_SQL = """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM dns_log) AS rows,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM dns_log)) AS distinct_rows
"""


def distinct_clients(log: DataFrame) -> DataFrame:
    """``ip_count``: distinct non-NULL clients, compared as exact text."""
    return log.agg(F.count_distinct("client_ip").cast("long").alias("ip_count"))


DISTINCT_CLIENTS_SQL = "SELECT CAST(count(DISTINCT client_ip) AS BIGINT) AS ip_count FROM dns_log"


def approx_distinct_clients(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``estimate``: HyperLogLog++ count of distinct non-NULL clients.

    One fixed-size sketch per task is merged at the end, so memory does not
    grow with the log and there is no shuffle of client values.
    """
    return log.agg(F.approx_count_distinct("client_ip", rsd).cast("double").alias("estimate"))


def dedup(log: DataFrame) -> DataFrame:
    """The log without exact repeats (nine columns, NULL equal to NULL, case-sensitive).

    Shuffled rows hold their columns in the order of the grouping.  Columns with few
    different values lie side by side at its start, as neighbouring rows then share
    longer runs of bytes and compress better.
    """
    few_values = ("query_type", "rcode", "add_msg", "dns_ip", "time")
    others = [c for c in LOG_COLUMNS if c not in few_values]
    return count_by_keys(log, [*few_values, *others]).select(*LOG_COLUMNS)


DEDUP_SQL = "SELECT DISTINCT client_ip, domain, time, target_ip, rcode, query_type, authority_record, add_msg, dns_ip FROM dns_log"


def domain_name() -> Column:
    """The name asked for: A-Z lower-cased, without one final dot."""
    return F.regexp_replace(F.translate("domain", string.ascii_uppercase, string.ascii_lowercase), r"\.\z", "")


def top_domains_by_day(log: DataFrame, k: int = 10) -> DataFrame:
    """``(day, rank, domain, requests, clients)``: the ``k`` most requested names of each day.

    Names that differ only in the case of A-Z or in one final dot are the same.
    Rows without a day of eight digits or without a domain are left out.  Ranks
    follow falling requests, then ascending name.  Each task keeps only its own
    ``k`` best names of a day before the ranking shuffle, so a busy day is no hot spot.
    """
    day = F.substring("time", 1, 8)
    rows = log.where(day.rlike(r"^[0-9]{8}\z") & F.col("domain").isNotNull())
    by_client = rows.groupBy(
        day.cast("int").alias("day"), domain_name().alias("domain"), "client_ip"
    ).agg(F.count(F.lit(1)).alias("n"))
    by_name = by_client.groupBy("day", "domain").agg(F.sum("n").alias("requests"), F.count("client_ip").alias("clients"))
    order = Window.partitionBy("day").orderBy(F.desc("requests"), "domain")
    ranked = by_name.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("day", "rank", "domain", "requests", "clients")


TOP_DOMAINS_BY_DAY_SQL = """
WITH n AS (
  SELECT CAST(substr(time, 1, 8) AS INTEGER) AS day, client_ip,
         regexp_replace(translate(domain, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.]$', '') AS domain
  FROM dns_log WHERE regexp_full_match(substr(time, 1, 8), '[0-9]{8}') AND domain IS NOT NULL
), c AS (
  SELECT day, domain, CAST(count(*) AS BIGINT) AS requests, CAST(count(DISTINCT client_ip) AS BIGINT) AS clients
  FROM n GROUP BY day, domain
)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY requests DESC, domain) AS INTEGER) AS rank, domain, requests, clients
FROM c QUALIFY rank <= 10
"""
