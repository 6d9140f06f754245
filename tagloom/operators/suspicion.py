"""Trace unwanted software through the graph of clients and the names they ask for."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.operators.logs import domain_name
from tagloom.session import fresh_folder, fresh_name, scratch_folders

#: Scores are this close to the solution, relative to their size.
PRECISION = 0.0005
#: Steps between two writes.
STEPS = 4


@contextmanager
def client_links(links: DataFrame) -> Iterator[DataFrame]:
    """``links`` on disk in buckets of ``client``, so steps by client move none of them."""
    spark, table = links.sparkSession, fresh_name("client_links")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links.repartition(buckets, "client").write.bucketBy(buckets, "client").sortBy("client").option(
        "path", fresh_folder(spark, "client-links")).saveAsTable(table)
    try:
        yield spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")


def suspicion_scores(log: DataFrame, suspects: DataFrame) -> DataFrame:
    """``(kind, name, score)``: how closely requests tie each client and name to the ``suspects`` (domain).

    A client's score is the mean of the names it asked for.  A name's score is half
    the mean of the clients that asked for it, plus 0.5 for a suspect.  Repeated
    requests add nothing.  Every step halves what is missing at most, so the scores
    are done when that is small against the smallest one and no name is newly reached.
    Scores are written to the shared folder every few steps, and nothing but two
    figures reaches the driver.  Clients and names have numbers meanwhile, and the
    links stay dealt out by client, so a step moves little more than the names' scores.
    """
    spark = log.sparkSession
    result = fresh_folder(spark, "suspicion-scores")
    with scratch_folders(spark):
        listed = suspects.select(domain_name().alias("domain"), F.lit(0.5).alias("own")).where("domain IS NOT NULL").distinct()
        pairs = log.where("client_ip IS NOT NULL AND domain IS NOT NULL").select("client_ip", domain_name().alias("domain")).distinct()

        def kept(df: DataFrame, name: str) -> DataFrame:
            folder = fresh_folder(spark, name)
            df.write.parquet(folder)
            return spark.read.parquet(folder)

        pairs = kept(pairs, "requests")
        number = F.monotonically_increasing_id()
        clients = kept(pairs.select("client_ip").distinct().withColumn("client", number), "clients")
        domains = kept(pairs.select("domain").distinct().join(listed, "domain", "left").fillna(0.0, ["own"]).withColumn("name", number), "names")
        with client_links(pairs.join(clients, "client_ip").join(domains, "domain").select("client", "name", "own")) as links:

            def client_scores(names: DataFrame) -> DataFrame:
                return links.join(names, "name").groupBy("client").agg(F.avg("score").alias("score"))

            names = domains.select("name", F.col("own").alias("score"))
            missing, reached = 0.5, -1
            while True:
                for _ in range(STEPS):
                    mean = links.join(client_scores(names), "client").groupBy("name", "own").agg(F.avg("score").alias("mean"))
                    names = mean.select("name", (F.col("own") + F.col("mean") / 2).alias("score"))
                names = kept(names, "name-scores")
                missing /= 2 ** STEPS
                before = reached
                reached, least = names.where("score > 0").agg(F.count("*"), F.min("score")).first()
                if reached == before and missing <= PRECISION * (least or 1.0):
                    break
            client_scores(names).join(clients, "client").select(F.lit("client").alias("kind"), F.col("client_ip").alias("name"), "score").union(
                names.join(domains, "name").select(F.lit("domain"), "domain", "score")).write.parquet(result)
    return spark.read.parquet(result)
