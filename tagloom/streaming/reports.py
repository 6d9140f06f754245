"""Batch form of the stream parser over the envelope table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom.plans.tables import read_table
from tagloom.streaming.logs import parse_envelopes


def parsed_envelopes_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every envelope parsed and enriched exactly as the streaming ingest does."""
    return parse_envelopes(read_table(spark, folder, "log_envelopes"))


PARSE_ENVELOPES_SQL = r"""
WITH j AS (
  SELECT CASE WHEN json_valid(decode(value)) THEN json_extract_string(decode(value), '$.message') END AS m
  FROM log_envelopes
), f AS (
  SELECT string_split(regexp_replace(m, ',+$', ''), ',') AS f FROM j WHERE m IS NOT NULL
), r AS (
  SELECT f[1] AS client_ip, f[2] AS domain, f[3] AS time, f[4] AS target_ip, f[5] AS rcode_text,
         f[6] AS query_type, f[7] AS authority_record, f[8] AS add_msg, f[9] AS dns_ip
  FROM f WHERE len(f) = 9
)
SELECT client_ip || domain || time AS id, client_ip, domain, time, target_ip,
       coalesce(CASE WHEN regexp_matches(rcode_text, '^[+-]?[0-9]+$') THEN TRY_CAST(rcode_text AS INTEGER) END, 99) AS rcode,
       query_type, authority_record, add_msg, dns_ip,
       substr(time, 1, 4) AS year, substr(time, 5, 2) AS month, substr(time, 7, 2) AS day
FROM r WHERE length(time) >= 8
"""

FAILURE_RATES_SQL = f"""
WITH log_envelopes AS (SELECT DISTINCT value FROM main.log_envelopes), p AS ({PARSE_ENVELOPES_SQL})
SELECT CAST(substr(time, 1, 10) AS BIGINT) AS time, dns_ip, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE rcode <> 0) AS BIGINT) AS failures
FROM p WHERE regexp_full_match(substr(time, 1, 10), '[0-9]{{10}}') GROUP BY ALL
"""
