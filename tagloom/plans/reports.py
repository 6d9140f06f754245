"""Ready-made reports over a folder of business tables.

Each function takes a session and the folder holding the tables as Parquet
(``<folder>/<table>.parquet``) and returns a lazy DataFrame.  The parameters
are the production defaults of each job.  Where a report has an exact
definition in SQL, the SQL sits beside it as a constant; the test suite runs
it in DuckDB over the same files and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.hashing import sql_unit_random
from tagloom.ml import baskets
from tagloom.operators import backfill, history, log_hours, logs, orders, rfm, rules, suspicion, tags
from tagloom.operators.rules import rules_to_entries as _rules_to_entries
from tagloom.plans import profile as _profile
from tagloom.plans.tables import read_table
from tagloom.session import ensure_checkpoint_dir
from tagloom.session import fresh_folder as _fresh_folder
from tagloom.session import fresh_name as _fresh_name
from tagloom.sources import catalog as _catalog
from tagloom.sources import export as _export
from tagloom.sources import jdbc as _jdbc
from tagloom.sources import keyed as _keyed

SEED = 42
AS_OF = "2026-07-01"
NOW_EPOCH = 1782864000
MEMBER_ID_LIMIT = 950


def _entries(spark: SparkSession, folder: str) -> DataFrame:
    return rules.rules_to_entries(read_table(spark, folder, "tag_rules"))


# ---------------------------------------------------------------- backfills


def uniform_code_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repeatable uniform native-place codes 1..6 for every member with an id."""
    members = read_table(spark, folder, "members")
    return backfill.backfill_uniform_code(members, "id", "nativePlace", 1, 6, SEED)


UNIFORM_CODE_SQL = f"""
SELECT id, CAST(1 + floor({sql_unit_random(SEED, 'nativePlace', 'id')} * 6) AS BIGINT)::VARCHAR AS code
FROM members WHERE id IS NOT NULL
"""


def skewed_code_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repeatable education codes 1..7 skewed toward 1 (power 0, meaning 10)."""
    members = read_table(spark, folder, "members")
    return backfill.backfill_skewed_code(members, "id", "edu", 1, 7, 0, SEED)


SKEWED_CODE_SQL = f"""
SELECT id, CAST(1 + floor(pow({sql_unit_random(SEED, 'edu', 'id')}, 10) * 7) AS BIGINT)::VARCHAR AS code
FROM members WHERE id IS NOT NULL
"""


def remapped_member_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with member ids of 950 or more folded into 1..950, as text."""
    orders = read_table(spark, folder, "member_orders")
    return orders.select(
        "id",
        backfill.remap_ids(F.col("memberId"), F.col("id"), MEMBER_ID_LIMIT, SEED)
        .cast("string")
        .alias("memberId"),
    )


REMAP_MEMBER_IDS_SQL = f"""
SELECT id,
  CASE WHEN memberId >= 950 THEN CAST(1 + floor({sql_unit_random(SEED, 'memberId', 'id')} * 950) AS BIGINT)
       ELSE memberId END::VARCHAR AS memberId
FROM member_orders
"""


def payment_backfill_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every order with a repeatable payment code and its display name."""
    return backfill.payment_backfill(read_table(spark, folder, "member_orders"), SEED)


PAYMENT_BACKFILL_SQL = f"""
SELECT id,
  (['alipay', 'wxpay', 'chinapay', 'cod'])[CAST(floor({sql_unit_random(SEED, 'paymentCode', 'id')} * 4) AS INTEGER) + 1] AS paymentCode,
  (['Alipay', 'WeChat Pay', 'UnionPay', 'cash on delivery'])[CAST(floor({sql_unit_random(SEED, 'paymentCode', 'id')} * 4) AS INTEGER) + 1] AS paymentName
FROM member_orders
"""


def order_number_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every order with a repeatable 15-character order number."""
    return backfill.order_number_backfill(read_table(spark, folder, "member_orders"), SEED, 15)


ORDER_NUMBER_SQL = f"""
SELECT id, string_agg(substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789',
         CAST(floor({sql_unit_random(SEED, 'orderSn', "id::VARCHAR || ':' || i::VARCHAR")} * 62) AS INTEGER) + 1, 1), '' ORDER BY i) AS orderSn
FROM (SELECT id, row_number() OVER () AS row_key FROM member_orders) o, generate_series(1, 15) AS t(i)
GROUP BY row_key, id
"""


#: Twenty example prices, each a fifth above the one before.
EXAMPLE_PRICES = tuple(round(24.5 * 1.2 ** k, 2) for k in range(20))


def amount_backfill_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every order with an amount drawn from the price list, skewed toward its start."""
    return backfill.amount_backfill(read_table(spark, folder, "member_orders"), EXAMPLE_PRICES, 2, SEED)


AMOUNT_BACKFILL_SQL = f"""
SELECT id, ({list(str(p) for p in EXAMPLE_PRICES)!r})[CAST(floor(pow({sql_unit_random(SEED, 'orderAmount', 'id')}, 2) * 20) AS INTEGER) + 1] AS orderAmount
FROM member_orders
"""


def rebased_order_times(spark: SparkSession, folder: str) -> DataFrame:
    """Order times shifted so the latest order falls at the fixed ``now``."""
    orders = read_table(spark, folder, "member_orders").select("id", "finishTime")
    return backfill.rebase_times(orders, "finishTime", NOW_EPOCH)


REBASE_TIMES_SQL = f"""
SELECT id, finishTime + ({NOW_EPOCH} - (SELECT max(finishTime) FROM member_orders)) AS finishTime
FROM member_orders
"""

# ---------------------------------------------------------------- resolver log


def top_clients_report(spark: SparkSession, folder: str) -> DataFrame:
    """Job 2: the ten busiest clients of the resolver log."""
    return logs.top_clients(read_table(spark, folder, "dns_log"), 10)


def hourly_volume_report(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per hour of the resolver log, ascending."""
    return logs.volume_by_time(read_table(spark, folder, "dns_log"), 10)


def minute_volume_report(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per minute of the resolver log, ascending."""
    return logs.volume_by_time(read_table(spark, folder, "dns_log"), 12)


def codes_by_hour_report(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per hour and response code of the resolver log."""
    return logs.codes_by_hour(read_table(spark, folder, "dns_log"))


def duplicate_check_report(spark: SparkSession, folder: str) -> DataFrame:
    """All rows and distinct rows of the resolver log."""
    return logs.duplicate_check(read_table(spark, folder, "dns_log"))


def distinct_clients_report(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct clients."""
    return logs.distinct_clients(read_table(spark, folder, "dns_log"))


def approx_distinct_clients_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimate of the number of distinct clients."""
    return logs.approx_distinct_clients(read_table(spark, folder, "dns_log"))


def dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """The resolver log without exact repeats."""
    return logs.dedup(read_table(spark, folder, "dns_log"))


def renamed_log_report(spark: SparkSession, folder: str) -> DataFrame:
    """The resolver log with a row id and camel-case column names."""
    return logs.rename_log_columns(read_table(spark, folder, "dns_log"))


RENAMED_LOG_SQL = """
SELECT client_ip AS clientIP, domain, time, target_ip AS targetIP, rcode, query_type AS queryType,
       authority_record AS authorityRecord, add_msg AS addMsg, dns_ip AS dnsIp
FROM dns_log
"""


def top_domains_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most requested domain names of each day."""
    return logs.top_domains_by_day(read_table(spark, folder, "dns_log"))


def unusual_hours_report(spark: SparkSession, folder: str) -> DataFrame:
    """Hours in which a resolver got far more or far fewer requests than in the day before."""
    return log_hours.unusual_hours(read_table(spark, folder, "dns_log"))


def suspicion_scores_report(spark: SparkSession, folder: str) -> DataFrame:
    """Clients and names by their ties to names of over 60 characters, which programs make up."""
    log = read_table(spark, folder, "dns_log")
    return suspicion.suspicion_scores(log, log.select(logs.domain_name().alias("domain")).where(F.length("domain") > 60))


def domains_together_report(spark: SparkSession, folder: str) -> DataFrame:
    """Names that clients ask for on the same day as certain others."""
    return baskets.domains_asked_together(read_table(spark, folder, "dns_log"))


# ---------------------------------------------------------------- orders


def return_curve_report(spark: SparkSession, folder: str) -> DataFrame:
    """How long members wait until they order again, to time reminders."""
    return orders.return_curve(read_table(spark, folder, "member_orders"), AS_OF)


def cohort_retention_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many members of each first-order month order again in later months."""
    return orders.cohort_retention(read_table(spark, folder, "member_orders"))


def order_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every order's problems; sound orders and the others go to a new table each."""
    codes = list(rules.rule_section(_entries(spark, folder), tags.PAYMENT_TYPE_JOB, "rule"))
    ensure_checkpoint_dir(spark)
    checked = orders.order_problems(
        read_table(spark, folder, "member_orders"), read_table(spark, folder, "members"), codes
    ).checkpoint()
    orders.split_orders(checked, _fresh_name("sound_orders"), _fresh_name("quarantined_orders"))
    return checked.select("id", "problems")


# ---------------------------------------------------------------- rule table


def rule_entries_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every rule text expanded into ``(id, section, key, value)``."""
    return _entries(spark, folder)


def rule_bands_report(spark: SparkSession, folder: str) -> DataFrame:
    """Range bands of the age-range (15) and consumption-cycle (16) rules."""
    return rules.rules_to_bands(_entries(spark, folder), [15, 16])


def rule_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Source, sink and first problem of every rule row."""
    return rules.validate_rule_rows(read_table(spark, folder, "tag_rules"))


# ---------------------------------------------------------------- tags


def _tag_job(spark: SparkSession, tag: DataFrame, column: str) -> DataFrame:
    """Write a tag into a keyed profile, as the tag job does, and return its rows (computed once)."""
    ensure_checkpoint_dir(spark)
    tag = tag.checkpoint()
    _profile.write_tag(spark, _fresh_folder(spark, "keyed"), tag, column)
    return tag


def _code_tag(spark: SparkSession, folder: str, column: str) -> DataFrame:
    members = read_table(spark, folder, "members").select("id", column)
    return _tag_job(spark, tags.code_tag(members, _entries(spark, folder), column, on_missing="null"), column)


def gender_tag_report(spark: SparkSession, folder: str) -> DataFrame:
    """Job 7: gender labels per member."""
    return _code_tag(spark, folder, "gender")


def education_tag_report(spark: SparkSession, folder: str) -> DataFrame:
    """Job 8: education labels per member."""
    return _code_tag(spark, folder, "edu")


def occupation_tag_report(spark: SparkSession, folder: str) -> DataFrame:
    """Job 9: occupation labels per member."""
    return _code_tag(spark, folder, "job")


def marital_status_tag_report(spark: SparkSession, folder: str) -> DataFrame:
    """Job 10: marital status labels per member."""
    return _code_tag(spark, folder, "marriage")


def nationality_tag_report(spark: SparkSession, folder: str) -> DataFrame:
    """Job 11: nationality labels per member."""
    return _code_tag(spark, folder, "nationality")


def ethnic_group_tag_report(spark: SparkSession, folder: str) -> DataFrame:
    """Job 12: ethnic group labels per member."""
    return _code_tag(spark, folder, "nation")


def native_place_tag_report(spark: SparkSession, folder: str) -> DataFrame:
    """Job 13: native place labels per member."""
    return _code_tag(spark, folder, "nativePlace")


def political_status_tag_report(spark: SparkSession, folder: str) -> DataFrame:
    """Job 14: political status labels per member."""
    return _code_tag(spark, folder, "politicalface")


def code_tag_sql(column: str, job_id: int) -> str:
    """Oracle for a code tag: a left join of members to the rule's dictionary entries."""
    return f"""
WITH entries AS ({rules.RULES_TO_ENTRIES_SQL})
SELECT m.id AS userId, e.value AS "{column}"
FROM members m LEFT JOIN entries e
  ON e.id = {job_id} AND e.section = 'rule' AND e.key = m."{column}"
WHERE m.id IS NOT NULL
"""


def age_range_tag_report(spark: SparkSession, folder: str) -> DataFrame:
    """Job 15: birth-decade band per member."""
    members = read_table(spark, folder, "members").select("id", "birthday")
    return _tag_job(spark, tags.age_range_tag(members, _entries(spark, folder)), "ageRange")


AGE_RANGE_TAG_SQL = f"""
WITH bands AS ({rules.RULES_TO_BANDS_SQL}),
v AS (
  SELECT id, CASE WHEN regexp_matches(replace(birthday, '-', ''), '^[0-9]+$')
                  THEN TRY_CAST(replace(birthday, '-', '') AS INTEGER) END AS v
  FROM members WHERE id IS NOT NULL
)
SELECT v.id AS userId, b.name AS ageRange
FROM v JOIN bands b ON b.id = 15 AND v.v BETWEEN b.start AND b."end"
"""


def consume_cycle_tag_report(spark: SparkSession, folder: str) -> DataFrame:
    """Job 16: days-since-last-order band per member, as of the fixed date."""
    orders = read_table(spark, folder, "member_orders").select("memberId", "finishTime")
    return _tag_job(spark, tags.consume_cycle_tag(orders, _entries(spark, folder), AS_OF), "consumerCycle")


CONSUME_CYCLE_TAG_SQL = f"""
WITH bands AS ({rules.RULES_TO_BANDS_SQL}),
latest AS (
  SELECT memberId, max(finishTime) AS t FROM member_orders
  WHERE memberId IS NOT NULL AND finishTime IS NOT NULL GROUP BY memberId
), d AS (
  SELECT memberId, date_diff('day', CAST(to_timestamp(t) AT TIME ZONE 'UTC' AS DATE), DATE '{AS_OF}') AS days
  FROM latest
)
SELECT d.memberId AS userId, b.name AS consumerCycle
FROM d JOIN bands b ON b.id = 16 AND d.days BETWEEN b.start AND b."end"
"""


def payment_rank_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each member's payment methods numbered by falling use."""
    return tags.rank_payment_methods(read_table(spark, folder, "member_orders"))


PAYMENT_RANK_SQL = """
SELECT memberId, paymentCode, CAST(count(*) AS BIGINT) AS count,
       CAST(row_number() OVER (PARTITION BY memberId ORDER BY count(*) DESC, paymentCode ASC NULLS LAST) AS INTEGER) AS rnk
FROM member_orders WHERE memberId IS NOT NULL
GROUP BY memberId, paymentCode
"""


def payment_type_tag_report(spark: SparkSession, folder: str) -> DataFrame:
    """Job 17: label of each member's most used payment method."""
    orders = read_table(spark, folder, "member_orders").select("memberId", "paymentCode")
    return _tag_job(spark, tags.payment_type_tag(orders, _entries(spark, folder), on_missing="null"), "payment")


PAYMENT_TYPE_TAG_SQL = f"""
WITH entries AS ({rules.RULES_TO_ENTRIES_SQL}),
ranked AS ({PAYMENT_RANK_SQL})
SELECT r.memberId AS userId, e.value AS payment
FROM ranked r LEFT JOIN entries e ON e.id = 17 AND e.section = 'rule' AND e.key = r.paymentCode
WHERE r.rnk = 1
"""


def tag_history_report(spark: SparkSession, folder: str) -> DataFrame:
    """The days on which each member's order-based tags held, written to a table and read from it."""
    found = history.tag_history(read_table(spark, folder, "member_orders"), _entries(spark, folder), AS_OF)
    table = _fresh_name("tag_history")
    _catalog.save_to_catalog(found, table)
    return spark.table(table)


TAG_HISTORY_SQL = history.tag_history_sql(AS_OF)


def tags_at_purchase_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every order with the tags its member held the day before."""
    return history.tags_at_purchase(read_table(spark, folder, "member_orders"), _entries(spark, folder))


# ---------------------------------------------------------------- RFM


def _rfm_metrics(spark: SparkSession, folder: str) -> DataFrame:
    orders = read_table(spark, folder, "member_orders").select(
        "memberId", "orderSn", "orderAmount", "finishTime"
    )
    return rfm.rfm_metrics(orders, AS_OF)


def rfm_metrics_report(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary value per member."""
    return _rfm_metrics(spark, folder)


RFM_METRICS_SQL = f"""
SELECT memberId AS userId,
  CAST(date_diff('day', CAST(to_timestamp(max(finishTime)) AT TIME ZONE 'UTC' AS DATE), DATE '{AS_OF}') AS INTEGER) AS recency,
  CAST(count(orderSn) AS BIGINT) AS frequency,
  CAST(sum(CASE WHEN regexp_matches(trim(orderAmount), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
                 AND abs(TRY_CAST(trim(orderAmount) AS DECIMAL(38, 10))) < 99999999.995
            THEN round(CAST(trim(orderAmount) AS DECIMAL(38, 10)), 2) END) AS DECIMAL(20, 2)) AS monetary
FROM member_orders WHERE memberId IS NOT NULL
GROUP BY memberId
"""


def rfm_scores_report(spark: SparkSession, folder: str) -> DataFrame:
    """RFM scores 1..5 per member against the fixed thresholds."""
    return rfm.rfm_scores(_rfm_metrics(spark, folder))


RFM_SCORES_SQL = f"""
WITH m AS ({RFM_METRICS_SQL})
SELECT userId,
  CASE WHEN recency IS NULL THEN NULL WHEN recency <= 3 THEN 5.0 WHEN recency <= 6 THEN 4.0
       WHEN recency <= 9 THEN 3.0 WHEN recency <= 15 THEN 2.0 ELSE 1.0 END AS r_score,
  CASE WHEN frequency IS NULL THEN NULL WHEN frequency >= 200 THEN 5.0 WHEN frequency >= 150 THEN 4.0
       WHEN frequency >= 100 THEN 3.0 WHEN frequency >= 50 THEN 2.0 ELSE 1.0 END AS f_score,
  CASE WHEN monetary IS NULL THEN NULL WHEN monetary >= 200000 THEN 5.0 WHEN monetary >= 100000 THEN 4.0
       WHEN monetary >= 50000 THEN 3.0 WHEN monetary >= 10000 THEN 2.0 ELSE 1.0 END AS m_score
FROM m
"""


def rfm_segment_report(spark: SparkSession, folder: str) -> DataFrame:
    """Job 18: value-tier segment per member from k-means on RFM scores."""
    orders = read_table(spark, folder, "member_orders").select(
        "memberId", "orderSn", "orderAmount", "finishTime"
    )
    return _tag_job(spark, rfm.rfm_segment_tag(orders, _entries(spark, folder), AS_OF, seed=SEED), "rfm")


def rfm_quintile_scores_report(spark: SparkSession, folder: str) -> DataFrame:
    """RFM scores 1..5 against cut points taken from the data's own quintiles."""
    ensure_checkpoint_dir(spark)
    metrics = _rfm_metrics(spark, folder).checkpoint()
    return rfm.rfm_scores(metrics, rfm.quintile_thresholds(metrics))


def rfm_quintile_segment_report(spark: SparkSession, folder: str) -> DataFrame:
    """Value tiers from k-means on scores against the data's own quintiles."""
    ensure_checkpoint_dir(spark)
    metrics = _rfm_metrics(spark, folder).checkpoint()
    labels = rules.rule_section(_entries(spark, folder), rfm.RFM_SEGMENT_JOB, "rule")
    return rfm.rfm_segment(rfm.rfm_scores(metrics, rfm.quintile_thresholds(metrics)), labels, seed=SEED)[0]


def rfm_quintiles_report(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quintile cut points of the RFM metrics."""
    return rfm.approx_rfm_quintiles(_rfm_metrics(spark, folder))

# ---------------------------------------------------------------- keyed imports and profile


def imported_users_report(spark: SparkSession, folder: str) -> DataFrame:
    """Job 4 into an empty keyed store: the users table as stored."""
    root = _fresh_folder(spark, "keyed")
    return _profile.import_users(spark, read_table(spark, folder, "members"), root, SEED)


_MEMBER_ROW_ORDER = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in ("gender", "birthday", "job", "marriage", "nationality", "politicalface", "edu", "nation", "nativePlace")
)

# For an id on several rows the import keeps the greatest row (columns compared
# in table order, NULL lowest); the window below picks the same row.
IMPORT_USERS_SQL = f"""
WITH u AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_MEMBER_ROW_ORDER}) AS rk
  FROM members WHERE id IS NOT NULL
)
SELECT CAST(id AS VARCHAR) AS id, gender, birthday, job, marriage, nationality, politicalface,
  CAST(1 + floor(pow({sql_unit_random(SEED, 'edu', 'id')}, 10) * 7) AS BIGINT)::VARCHAR AS edu,
  CAST(floor(pow({sql_unit_random(SEED, 'nation', 'id')}, 10) * 7) AS BIGINT)::VARCHAR AS nation,
  CAST(1 + floor({sql_unit_random(SEED, 'nativePlace', 'id')} * 6) AS BIGINT)::VARCHAR AS nativePlace
FROM u WHERE rk = 1
"""

KEYED_COLUMNS_SQL = f"""
WITH u AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_MEMBER_ROW_ORDER}) AS rk
  FROM members WHERE id IS NOT NULL
)
SELECT CAST(id AS VARCHAR) AS id, gender, CAST(NULL AS VARCHAR) AS nickname FROM u WHERE rk = 1 AND gender IS NOT NULL
"""


def imported_orders_report(spark: SparkSession, folder: str) -> DataFrame:
    """Job 6 into an empty keyed store: the orders table as stored."""
    root = _fresh_folder(spark, "keyed")
    return _profile.import_orders(spark, read_table(spark, folder, "member_orders"), root, NOW_EPOCH, SEED)


IMPORT_ORDERS_SQL = f"""
SELECT DISTINCT CAST(id AS VARCHAR) AS id,
  CAST(CASE WHEN memberId >= 950 THEN CAST(1 + floor({sql_unit_random(SEED, 'memberId', 'id')} * 950) AS BIGINT)
       ELSE memberId END AS VARCHAR) AS memberId,
  orderSn, orderAmount,
  CAST(finishTime + ({NOW_EPOCH} - (SELECT max(finishTime) FROM member_orders)) AS VARCHAR) AS finishTime,
  paymentCode, paymentName
FROM member_orders
"""


def imported_goods_report(spark: SparkSession, folder: str) -> DataFrame:
    """Job 3 into an empty keyed store: the goods table as stored."""
    root = _fresh_folder(spark, "keyed")
    return _profile.import_goods(spark, read_table(spark, folder, "goods"), root)


IMPORT_GOODS_SQL = """
SELECT CAST(id AS VARCHAR) AS id, goodsName, brandName, CAST(categoryId AS VARCHAR) AS categoryId, price,
       CAST(stock AS VARCHAR) AS stock, createTime
FROM goods
"""


def keyed_columns_report(spark: SparkSession, folder: str) -> DataFrame:
    """Columns id, gender and a missing nickname read back from the imported users table."""
    root = _fresh_folder(spark, "keyed")
    _profile.import_users(spark, read_table(spark, folder, "members"), root, SEED)
    return _keyed.read_keyed_columns(spark, root, *_profile.USERS, ["id", "gender", "nickname"])


def member_profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """All twelve tags merged into a fresh keyed profile table."""
    root = _fresh_folder(spark, "keyed")
    entries = _rules_to_entries(read_table(spark, folder, "tag_rules"))
    return _profile.build_member_profile(
        spark,
        read_table(spark, folder, "members"),
        read_table(spark, folder, "member_orders"),
        entries,
        root,
        AS_OF,
        SEED,
    )


def audience_sizes_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many members carry each label of each profile tag."""
    return _profile.audience_sizes(member_profile_report(spark, folder))


def exported_profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """Job 37: the profile built from the tables, read back with every tag as text."""
    root = _fresh_folder(spark, "keyed")
    entries = _rules_to_entries(read_table(spark, folder, "tag_rules"))
    _profile.build_member_profile(
        spark,
        read_table(spark, folder, "members"),
        read_table(spark, folder, "member_orders"),
        entries,
        root,
        AS_OF,
        SEED,
    )
    return _profile.export_profile(spark, root)

# ---------------------------------------------------------------- sources and sinks


def orders_jdbc_round_trip_report(spark: SparkSession, folder: str) -> DataFrame:
    """Orders written to a database table (overwrite) and read back in id-range slices.

    Runs against an embedded in-memory Derby database, which lives inside the
    driver's JVM: it serves local sessions only.  On a cluster pass a shared
    database's url to :func:`tagloom.sources.jdbc.write_jdbc` and ``scan_jdbc``.
    """
    orders = read_table(spark, folder, "member_orders")
    url = f"jdbc:derby:memory:{_fresh_name('orders')};create=true"
    driver = "org.apache.derby.jdbc.EmbeddedDriver"
    varchar = _jdbc.varchar_lengths(orders)
    _jdbc.write_jdbc(orders, url, "MEMBER_ORDERS", "overwrite", driver=driver, varchar_columns=varchar)
    back = _jdbc.scan_jdbc(spark, url, "MEMBER_ORDERS", driver=driver, partition_column="id", num_partitions=4)
    names = {c.lower(): c for c in back.columns}
    return back.select(*[F.col(names[c.lower()]).alias(c) for c in orders.columns])


def save_modes_report(spark: SparkSession, folder: str) -> DataFrame:
    """Orders saved to a new catalog table under overwrite, append, ignore and error in turn."""
    orders = read_table(spark, folder, "member_orders")
    return _catalog.save_mode_outcomes(orders, _fresh_name("member_orders_copy"))


def json_export_report(spark: SparkSession, folder: str) -> DataFrame:
    """Members, orders and goods copied to JSON folders, with the row counts read back."""
    target = _fresh_folder(spark, "json-export")
    tables = {name: read_table(spark, folder, name) for name in ("members", "member_orders", "goods")}
    return _export.export_tables_json(spark, tables, target)


ORDERS_ROUND_TRIP_SQL = "SELECT id, memberId, orderSn, orderAmount, finishTime, paymentCode, paymentName FROM member_orders"

SAVE_MODES_SQL = """
WITH n AS (SELECT CAST(count(*) AS BIGINT) AS n FROM member_orders)
SELECT * FROM (VALUES (1, 'overwrite', 'written'), (2, 'append', 'appended'), (3, 'ignore', 'skipped'), (4, 'error', 'failed')) v(step, mode, outcome),
  LATERAL (SELECT CASE WHEN v.step = 1 THEN n ELSE 2 * n END AS rows FROM n)
"""

JSON_EXPORT_SQL = """
SELECT 'members' AS "table", CAST(count(*) AS BIGINT) AS rows FROM members
UNION ALL SELECT 'member_orders', CAST(count(*) AS BIGINT) FROM member_orders
UNION ALL SELECT 'goods', CAST(count(*) AS BIGINT) FROM goods
"""
