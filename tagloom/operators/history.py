"""The order-based tags over time: which held on which days, and which held when an order was placed.

A member's orders are first summed up by day and payment code.  After that a member
has at most one row for each day and code, however many orders it places, and
everything else is sorting within a member and carrying values forward.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.functions.dates import epoch_to_utc_date
from tagloom.operators.lookup import band_array, lookup_label
from tagloom.operators.rules import RULES_TO_BANDS_SQL, RULES_TO_ENTRIES_SQL, RuleBook, rule_bands, rule_section
from tagloom.operators.tags import CONSUME_CYCLE_JOB, PAYMENT_TYPE_JOB


def order_days(orders: DataFrame) -> DataFrame:
    """``(userId, day, code)``: each member's order days with the payment code that leads from then on.

    The leader has the most orders so far, repeats counted; ties go to the smaller
    code, NULL last.  Counts only grow, so the best count that any code has reached is
    that of the leader.  Orders without member or time are left out.
    """
    day = epoch_to_utc_date(F.col("finishTime")).alias("day")
    counts = (
        orders.where("memberId IS NOT NULL AND finishTime IS NOT NULL")
        .groupBy(F.col("memberId").alias("userId"), day, F.col("paymentCode").alias("code")).agg(F.count(F.lit(1)).alias("n"))
    )
    so_far = F.sum("n").over(Window.partitionBy("userId", "code").orderBy("day"))
    rank = F.struct((-so_far).alias("n"), F.col("code").isNull().alias("none"), "code")
    best = counts.withColumn("rank", rank).groupBy("userId", "day").agg(F.min("rank").alias("rank"))
    leader = F.min("rank").over(Window.partitionBy("userId").orderBy("day"))
    return best.select("userId", "day", leader["code"].alias("code"))


def joined_runs(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Runs of days (``valid_from`` up to but not including ``valid_to``) of the same keys that overlap or touch become one."""
    by_start = Window.partitionBy(*keys).orderBy("valid_from", "valid_to")
    reached = F.max("valid_to").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("valid_from") > reached, F.lit(True))
    numbered = runs.withColumn("opens", opens.cast("int")).withColumn("run", F.sum("opens").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "run").agg(F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to")).drop("run")


def tag_history(orders: DataFrame, entries: DataFrame | RuleBook, as_of: str) -> DataFrame:
    """``(userId, tag, value, valid_from, valid_to)``: the days on which each order-based tag held, up to ``as_of``.

    ``valid_to`` is the day after the last one, NULL if the tag still holds on ``as_of``.
    The rows of any day are the tags that the tag jobs give for the orders up to that
    day; tags without a value have no rows.
    """
    end = F.date_add(F.lit(as_of).cast("date"), 1)
    days = order_days(orders).where(F.col("day") < end)
    # What a day's orders lead to holds until the member's next order day.
    days = days.withColumn("until", F.coalesce(F.lead("day").over(Window.partitionBy("userId").orderBy("day")), end))
    payment = days.select(
        "userId", F.lit("payment").alias("tag"), lookup_label(F.col("code"), rule_section(entries, PAYMENT_TYPE_JOB, "rule")).alias("value"),
        F.col("day").alias("valid_from"), F.col("until").alias("valid_to"),
    )
    span = F.datediff("until", "day")
    band = days.withColumn("band", F.explode(band_array(rule_bands(entries, CONSUME_CYCLE_JOB))))
    cycle = band.select(
        "userId", F.lit("consumerCycle").alias("tag"), F.col("band.name").alias("value"),
        F.date_add("day", F.greatest(F.lit(0), F.least(F.col("band.start"), span)).cast("int")).alias("valid_from"),
        F.date_add("day", F.least(F.col("band.end") + 1, span).cast("int")).alias("valid_to"),
    )
    runs = joined_runs(payment.union(cycle).where("value IS NOT NULL AND valid_from < valid_to"), ["userId", "tag", "value"])
    return runs.withColumn("valid_to", F.when(F.col("valid_to") < end, F.col("valid_to")))


def tags_on(history: DataFrame, day: str) -> DataFrame:
    """``(userId, tag, value)``: the tags that held on a day."""
    date = F.lit(day).cast("date")
    return history.where((F.col("valid_from") <= date) & (F.col("valid_to").isNull() | (F.col("valid_to") > date))).select("userId", "tag", "value")


def _cycle_after(days: Column, entries: DataFrame | RuleBook) -> Column:
    """The label of a number of days since the last order; the smallest if bands overlap."""
    bands = F.filter(band_array(rule_bands(entries, CONSUME_CYCLE_JOB)), lambda b: days.between(b["start"], b["end"]))
    return F.array_min(F.transform(bands, lambda b: b["name"]))


def tags_at_purchase(orders: DataFrame, entries: DataFrame | RuleBook) -> DataFrame:
    """``(id, userId, day, consumerCycle, payment)``: each order with the tags its member held the day before.

    Only the member's earlier order days matter, and the last of them has all there is
    to know, so each order day takes over what the one before it led to.  Rows with
    equal id are one order.  An order without member or time has no tags.
    """
    days = order_days(orders)
    by_day = Window.partitionBy("userId").orderBy("day")
    before = days.select("userId", "day", F.lag("day").over(by_day).alias("last"), F.lag("code").over(by_day).alias("code")).where("last IS NOT NULL")
    tags = before.select(
        "userId", "day", (F.datediff("day", "last") - 1).alias("days"),
        lookup_label(F.col("code"), rule_section(entries, PAYMENT_TYPE_JOB, "rule")).alias("payment"),
    )
    day = epoch_to_utc_date(F.col("finishTime")).alias("day")
    once = orders.select("id", F.col("memberId").alias("userId"), day).dropDuplicates(["id"])
    return once.join(tags, ["userId", "day"], "left").select("id", "userId", "day", _cycle_after(F.col("days"), entries).alias("consumerCycle"), "payment")


def tags_by_day_sql(days: str) -> str:
    """DuckDB SQL for the tags of every member on each day of ``days`` (a query with a column ``d``), rebuilt day by day."""
    return f"""
WITH e AS ({RULES_TO_ENTRIES_SQL}), bands AS ({RULES_TO_BANDS_SQL}), days AS ({days}),
o AS (
  SELECT memberId AS userId, paymentCode, CAST(to_timestamp(finishTime) AT TIME ZONE 'UTC' AS DATE) AS day
  FROM member_orders WHERE memberId IS NOT NULL AND finishTime IS NOT NULL
), c AS (
  SELECT d, userId, paymentCode, count(*) AS n FROM days JOIN o ON day <= d GROUP BY ALL
), p AS (
  SELECT d, userId, paymentCode FROM c QUALIFY row_number() OVER (PARTITION BY d, userId ORDER BY n DESC, paymentCode NULLS LAST) = 1
), l AS (
  SELECT d, userId, date_diff('day', max(day), d) AS age FROM days JOIN o ON day <= d GROUP BY d, userId
), tags AS (
  SELECT d, userId, 'payment' AS tag, e.value FROM p JOIN e ON e.id = 17 AND e.section = 'rule' AND e.key = p.paymentCode
  UNION ALL
  SELECT d, userId, 'consumerCycle', b.name FROM l JOIN bands b ON b.id = 16 AND l.age BETWEEN b.start AND b."end"
)"""


def tag_history_sql(as_of: str) -> str:
    """DuckDB SQL for :func:`tag_history`: every day rebuilt, then days in a row joined."""
    return f"""{tags_by_day_sql(f"SELECT CAST(unnest(generate_series(DATE '2024-12-25', DATE '{as_of}', INTERVAL 1 DAY)) AS DATE) AS d")},
runs AS (
  SELECT *, d - CAST(row_number() OVER (PARTITION BY userId, tag, value ORDER BY d) AS INTEGER) AS run
  FROM (SELECT DISTINCT * FROM tags)
)
SELECT userId, tag, value, min(d) AS valid_from, CASE WHEN max(d) < DATE '{as_of}' THEN max(d) + 1 END AS valid_to
FROM runs GROUP BY userId, tag, value, run
"""


TAGS_AT_PURCHASE_SQL = f"""{tags_by_day_sql("SELECT DISTINCT CAST(to_timestamp(finishTime) AT TIME ZONE 'UTC' AS DATE) - 1 AS d FROM member_orders")},
orders AS (
  SELECT id, any_value(memberId) AS userId, CAST(to_timestamp(any_value(finishTime)) AT TIME ZONE 'UTC' AS DATE) AS day FROM member_orders GROUP BY id
), before AS (
  SELECT userId, d + 1 AS day, min(value) FILTER (WHERE tag = 'consumerCycle') AS consumerCycle, min(value) FILTER (WHERE tag = 'payment') AS payment
  FROM tags GROUP BY ALL
)
SELECT id, userId, day, consumerCycle, payment FROM orders LEFT JOIN before USING (userId, day)
"""
