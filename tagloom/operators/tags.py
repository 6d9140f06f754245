"""Customer profile tags: code lookups, range bands and most-used values.

Each tag takes the business table and the expanded rule table and returns
``(userId, <tag>)``.  Dictionaries and bands are read from the tag's own rule
row (a few lines of configuration) and applied as literal expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.functions.dates import days_between, epoch_to_utc_date
from tagloom.functions.parsing import strict_int
from tagloom.operators.lookup import label_codes, tag_by_bands
from tagloom.operators.ranking import count_by_keys, rank_within_key
from tagloom.operators.rules import RuleBook, rule_bands, rule_section

# Rule-table job number of each code tag, keyed by the member column it labels.
CODE_TAG_JOBS = {
    "gender": 7,
    "edu": 8,
    "job": 9,
    "marriage": 10,
    "nationality": 11,
    "nation": 12,
    "nativePlace": 13,
    "politicalface": 14,
}
AGE_RANGE_JOB = 15
CONSUME_CYCLE_JOB = 16
PAYMENT_TYPE_JOB = 17


def code_tag(
    members: DataFrame,
    entries: DataFrame | RuleBook,
    column: str,
    on_missing: str = "error",
    job_id: int | None = None,
    key_col: str = "id",
) -> DataFrame:
    """Label one member column by the dictionary in its rule row: ``(userId, column)``."""
    job_id = CODE_TAG_JOBS[column] if job_id is None else job_id
    mapping = rule_section(entries, job_id, "rule")
    rows = members.where(F.col(key_col).isNotNull())
    return label_codes(rows, key_col, column, mapping, column, on_missing)


def birthday_number(birthday):
    """``yyyy-MM-dd`` (or ``yyyyMMdd``) as the whole number yyyyMMdd; any other form is NULL."""
    return strict_int(F.regexp_replace(birthday, "-", ""))


def age_range_tag(
    members: DataFrame, entries: DataFrame | RuleBook, job_id: int = AGE_RANGE_JOB, key_col: str = "id"
) -> DataFrame:
    """``(userId, ageRange)``: the birth-decade band containing the birthday."""
    bands = rule_bands(entries, job_id)
    rows = members.where(F.col(key_col).isNotNull())
    return tag_by_bands(rows, key_col, birthday_number(F.col("birthday")), bands, "ageRange")


def latest_order_time(orders: DataFrame, key_col: str = "memberId", time_col: str = "finishTime") -> DataFrame:
    """``(memberId, latest)``: each member's largest order time, times cast to numbers first."""
    t = F.col(time_col).try_cast("long")
    return (
        orders.where(F.col(key_col).isNotNull() & t.isNotNull())
        .groupBy(key_col)
        .agg(F.max(t).alias("latest"))
    )


def consume_cycle_tag(
    orders: DataFrame, entries: DataFrame | RuleBook, as_of: str, job_id: int = CONSUME_CYCLE_JOB
) -> DataFrame:
    """``(userId, consumerCycle)``: the band of days from the last order's UTC date to ``as_of``."""
    bands = rule_bands(entries, job_id)
    latest = latest_order_time(orders)
    days = days_between(epoch_to_utc_date(F.col("latest")), as_of)
    return tag_by_bands(latest, "memberId", days, bands, "consumerCycle")


def consume_cycle_from_recency(
    metrics: DataFrame, entries: DataFrame | RuleBook, job_id: int = CONSUME_CYCLE_JOB
) -> DataFrame:
    """Job 16 from RFM metrics: recency is exactly the day count the cycle bands use."""
    bands = rule_bands(entries, job_id)
    return tag_by_bands(metrics, "userId", F.col("recency"), bands, "consumerCycle")


def rank_payment_methods(orders: DataFrame) -> DataFrame:
    """``(memberId, paymentCode, count, rnk)``: each member's methods numbered by falling use."""
    rows = orders.where(F.col("memberId").isNotNull()).select("memberId", "paymentCode")
    return rank_within_key(count_by_keys(rows, ["memberId", "paymentCode"]), "memberId", "paymentCode")


def payment_type_from_counts(
    counts: DataFrame, entries: DataFrame | RuleBook, on_missing: str = "error", job_id: int = PAYMENT_TYPE_JOB
) -> DataFrame:
    """Job 17 from ``(memberId, paymentCode, count)`` rows already aggregated."""
    mapping = rule_section(entries, job_id, "rule")
    winners = rank_within_key(counts.select("memberId", "paymentCode", "count"), "memberId", "paymentCode")
    winners = winners.where(F.col("rnk") == 1)
    return label_codes(winners, "memberId", "paymentCode", mapping, "payment", on_missing)


def payment_type_tag(
    orders: DataFrame, entries: DataFrame | RuleBook, on_missing: str = "error", job_id: int = PAYMENT_TYPE_JOB
) -> DataFrame:
    """``(userId, payment)``: the label of each member's most used payment code."""
    mapping = rule_section(entries, job_id, "rule")
    winners = rank_payment_methods(orders).where(F.col("rnk") == 1)
    return label_codes(winners, "memberId", "paymentCode", mapping, "payment", on_missing)
