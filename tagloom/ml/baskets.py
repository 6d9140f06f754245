"""Names that clients ask for together, found with frequent-pattern trees."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.operators.logs import domain_name
from tagloom.session import fresh_folder


def domains_asked_together(log: DataFrame, one_in: int = 200, min_confidence: float = 0.5) -> DataFrame:
    """``(antecedent, consequent, support, confidence, lift)``: who asks for these names also asks for that one.

    A basket holds the names that one client asked for on one day.  A rule's names
    are together in at least one of every ``one_in`` baskets, and at least
    ``min_confidence`` of the baskets with the antecedent hold the consequent too.
    ``support`` counts baskets; ``lift`` compares the confidence with the
    consequent's share of all baskets.  Rows without client, name or day are left out.
    """
    spark = log.sparkSession
    day = F.substring("time", 1, 8)
    rows = log.where(day.rlike(r"^[0-9]{8}\z") & F.col("client_ip").isNotNull() & F.col("domain").isNotNull())
    folder = fresh_folder(spark, "baskets")
    rows.groupBy("client_ip", day.alias("day")).agg(F.collect_set(domain_name()).alias("items")).select("items").write.parquet(folder)
    baskets = spark.read.parquet(folder)
    total = max(1, baskets.count())
    # Half a basket less keeps rounding from moving the limit.
    least = max(1, -(-total // one_in)) - 0.5
    rules = FPGrowth(minSupport=least / total, minConfidence=min_confidence).fit(baskets).associationRules
    return rules.select(
        F.array_sort("antecedent").alias("antecedent"), F.col("consequent")[0].alias("consequent"),
        F.round(F.col("support") * total).cast("long").alias("support"), "confidence", "lift",
    )
