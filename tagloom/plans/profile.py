"""Imports into keyed tables and the member profile that the tag jobs build.

The profile is one keyed table (``tbl_profile``, family ``user``) with one
text column per tag.  All twelve tags are computed first and merged into the
profile in a single upsert, so the table is rewritten once per build rather
than once per tag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tagloom.operators import backfill, rfm, tags
from tagloom.operators.lookup import band_array, lookup_label
from tagloom.operators.rules import RuleBook
from tagloom.session import ensure_checkpoint_dir
from tagloom.sources import keyed

USERS = ("tbl_users", "detail")
ORDERS = ("tbl_orders", "detail")
GOODS = ("tbl_goods", "detail")
ACCESS_LOGS = ("tbl_logs", "detail")
PROFILE = ("tbl_profile", "user")

TAG_COLUMNS = (
    "gender",
    "edu",
    "job",
    "marriage",
    "nationality",
    "nation",
    "nativePlace",
    "politicalface",
    "ageRange",
    "consumerCycle",
    "payment",
    "rfm",
)


def prepared_users(members: DataFrame, seed: int = 42) -> DataFrame:
    """Job 4's transform: drop rows without id, one row per id, fill edu, nation and nativePlace.

    The fills replace source values with repeatable codes: education 1..7 and
    ethnic group 0..6 skewed low (power 10), native place 1..6 uniform.
    """
    # For an id on several rows, keep the row whose values sort highest: the same
    # row on every run and every task retry.
    others = [c for c in members.columns if c != "id"]
    rows = (
        members.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max(F.struct(*others)).alias("_row"))
        .select("id", "_row.*")
    )
    key = F.col("id")
    return rows.select(
        "id",
        "gender",
        "birthday",
        "job",
        "marriage",
        "nationality",
        "politicalface",
        backfill.skewed_code(key, seed, "edu", 1, 7, 10).alias("edu"),
        backfill.skewed_code(key, seed, "nation", 0, 6, 10).alias("nation"),
        backfill.uniform_code(key, seed, "nativePlace", 1, 6).alias("nativePlace"),
    )


def prepared_orders(orders: DataFrame, now: int, seed: int = 42, limit: int = 950) -> DataFrame:
    """Job 6's transform: fold member ids into ``1..limit`` and move the latest order to ``now``."""
    remapped = orders.withColumn(
        "memberId", backfill.remap_ids(F.col("memberId"), F.col("id"), limit, seed)
    )
    return backfill.rebase_times(remapped, "finishTime", now).dropDuplicates(["id"])


def import_users(spark: SparkSession, members: DataFrame, root: str, seed: int = 42) -> DataFrame:
    """Job 4: members into the keyed users table, key ``id``."""
    return keyed.upsert_keyed(spark, root, *USERS, prepared_users(members, seed), "id")


def import_orders(spark: SparkSession, orders: DataFrame, root: str, now: int, seed: int = 42) -> DataFrame:
    """Job 6: orders into the keyed orders table, key ``id``."""
    return keyed.upsert_keyed(spark, root, *ORDERS, prepared_orders(orders, now, seed), "id")


def import_goods(spark: SparkSession, goods: DataFrame, root: str) -> DataFrame:
    """Job 3: the goods catalogue copied unchanged (as text) into the keyed goods table."""
    return keyed.upsert_keyed(spark, root, *GOODS, goods, "id")


def import_access_logs(spark: SparkSession, logs: DataFrame, root: str, key: str = "id") -> DataFrame:
    """Job 5: access logs copied unchanged (as text) into the keyed access-log table."""
    return keyed.upsert_keyed(spark, root, *ACCESS_LOGS, logs, key)


def member_table_tags(users: DataFrame, rules: RuleBook, on_missing: str = "null") -> DataFrame:
    """The eight code tags and the birth-decade band of each user, from one scan of the users table.

    A birthday inside two overlapping bands keeps the greatest band name, as a
    profile cell holds one value.
    """
    cols = [F.col("id").alias("userId")]
    for column, job in tags.CODE_TAG_JOBS.items():
        mapping = rules.section(job, "rule")
        label = lookup_label(F.col(column), mapping)
        if on_missing == "error":
            label = F.when(label.isNull(), F.raise_error(F.lit(f"unknown or NULL code in column {column}"))).otherwise(label)
        cols.append(label.alias(column))
    bands = band_array(rules.bands(tags.AGE_RANGE_JOB))
    value = tags.birthday_number(F.col("birthday"))
    names = F.transform(F.filter(bands, lambda b: value.between(b["start"], b["end"])), lambda b: b["name"])
    cols.append(F.array_max(names).alias("ageRange"))
    return users.where(F.col("id").isNotNull()).select(*cols)


def wide_tags(tag_results: dict[str, DataFrame]) -> DataFrame:
    """Combine tag results into one row per user with all tag columns.

    Each result holds ``userId`` and one or more tag columns.  The results are
    stacked with NULL in the other tags and reduced by one aggregation on
    ``userId``: a single shuffle however many tags there are.
    """
    stacked = None
    for df in tag_results.values():
        present = set(df.columns)
        cols = [F.col("userId").cast("string").alias("userId")] + [
            (F.col(t).cast("string") if t in present else F.lit(None).cast("string")).alias(t)
            for t in TAG_COLUMNS
        ]
        part = df.select(*cols)
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked.groupBy("userId").agg(*[F.max(t).alias(t) for t in TAG_COLUMNS])


def member_tags(
    spark: SparkSession,
    users: DataFrame,
    orders: DataFrame,
    entries: DataFrame | RuleBook,
    as_of: str,
    seed: int = 42,
    on_missing: str = "null",
) -> dict[str, DataFrame]:
    """The twelve tags as a few results: member-table tags, consumption cycle, payment, RFM.

    The users table is scanned once for nine tags.  The orders are aggregated
    once per (member, payment code) into a checkpointed summary; the payment
    ranking, the RFM metrics, the consumption cycle (recency) and the RFM
    segment all derive from it.
    """
    rules = entries if isinstance(entries, RuleBook) else RuleBook(entries)
    ensure_checkpoint_dir(spark)
    summary = rfm.member_code_summary(orders).checkpoint(eager=True)
    metrics = rfm.metrics_from_summary(summary, as_of)
    return {
        "member": member_table_tags(users, rules, on_missing),
        "consumerCycle": tags.consume_cycle_from_recency(metrics, rules),
        "payment": tags.payment_type_from_counts(summary, rules, on_missing=on_missing),
        "rfm": rfm.segment_from_metrics(metrics, rules, seed=seed),
    }


def write_tag(spark: SparkSession, root: str, tag: DataFrame, column: str) -> None:
    """Upsert one tag's ``(userId, column)`` rows into the keyed profile.

    A member id on several tag rows keeps the greatest label (a profile cell
    holds one value), so the write is the same on every run.
    """
    rows = tag.select(F.col("userId"), F.col(column))
    keyed.upsert_keyed(spark, root, *PROFILE, rows, "userId", latest_by=column)


def build_member_profile(
    spark: SparkSession,
    members: DataFrame,
    orders: DataFrame,
    entries: DataFrame,
    root: str,
    as_of: str,
    seed: int = 42,
    buckets: int | None = None,
) -> DataFrame:
    """Import users, run all twelve tag jobs and upsert them into the keyed profile by userId.

    The profile is stored bucketed by userId (``buckets``, default the
    session's shuffle width), so a later build merges into it without
    shuffling the existing profile.
    """
    users = import_users(spark, members, root, seed)
    results = member_tags(spark, users, orders, entries, as_of, seed)
    if buckets is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return keyed.upsert_keyed(spark, root, *PROFILE, wide_tags(results), "userId", buckets=buckets)


def export_profile(spark: SparkSession, root: str) -> DataFrame:
    """Job 37: the whole profile with every tag as text; rows with no tag at all are left out."""
    return keyed.read_keyed_columns(spark, root, *PROFILE, ["userId", *TAG_COLUMNS], key="userId")


def audience_sizes(profile: DataFrame) -> DataFrame:
    """``(tag, label, members, share)``: profile rows per tag and label, NULL being a label of its own."""
    pairs = F.array(*[F.struct(F.lit(t).alias("tag"), F.col(t).alias("label")) for t in TAG_COLUMNS])
    counts = profile.select(F.inline(pairs)).groupBy("tag", "label").agg(F.count(F.lit(1)).alias("members"))
    return counts.withColumn("share", F.col("members") / F.sum("members").over(Window.partitionBy("tag")))
