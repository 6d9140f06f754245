"""URL filter: block and allow rules, carried over to the aliases of a page.

A rule names a host, with all its subdomains, and the beginning of a path; the
longest rule that fits a URL decides.  URLs that redirect to each other or name
each other as canonical are aliases.  A URL without a rule of its own is blocked
if an alias is, unless a rule allows another of its aliases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.components import connected_components

#: (verdict, host, beginning of the path)
RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, A-Z in lower case."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """From the end of the host to the next ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict; null if none does."""
    fits = [
        F.when(
            ((host == h) | host.endswith(f".{h}")) & path.startswith(p),
            F.struct(F.lit(len(h + p)).alias("size"), F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, h, p in rules
    ]
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<size:int,rule:string,verdict:string>")


def resolved(to: Column, url: Column) -> Column:
    """The absolute URL that a link ``to`` has in the page ``url``; null if the page's own URL isn't absolute."""
    origin, path = F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*", 0), path_of(url)
    own, rest = F.regexp_extract(to, r"(?s)\A[^?#]*", 0), F.regexp_extract(to, r"(?s)\A[^?#]*(.*)", 1)
    directory = F.concat(F.lit("/"), F.regexp_extract(path, r"(?s)\A/(.*/)", 1))
    whole = F.when(own.startswith("/"), own).otherwise(F.concat(directory, own))
    steps = F.split(F.when(whole.rlike(r"/\.\.?$"), F.concat(whole, F.lit("/"))).otherwise(whole), "/")
    walked = F.aggregate(
        steps, F.expr("CAST(array() AS array<string>)"),
        lambda done, x: F.when(x == ".", done).when(x == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).otherwise(F.concat(done, F.array(x))),
    )
    return (
        F.when(to.rlike(r"\A[A-Za-z][A-Za-z0-9+.\-]*:"), to)
        .when(origin == "", F.lit(None))
        .when(to.startswith("//"), F.concat(F.regexp_extract(url, r"(?s)\A(.*?:)//", 1), to))
        .when(to.startswith("#"), F.concat(F.regexp_extract(url, r"(?s)\A[^#]*", 0), to))
        .when(to.startswith("?"), F.concat(origin, path, to))
        .otherwise(F.concat(origin, F.array_join(walked, "/"), rest))
    )


def _links_of(tag: str, attribute: str, word: str, link: str) -> Column:
    """What the ``link`` pattern finds in those tags of a page whose ``attribute`` has the ``word``."""
    value = rf"""\"(?:[^\"]*\s)?{word}(?:\s[^\"]*)?\"|'(?:[^']*\s)?{word}(?:\s[^']*)?'|{word}(?=[\s/>])"""
    tags = F.regexp_extract_all("html", F.lit(rf"(?is)<{tag}\s[^>]*>"), F.lit(0))
    fitting = F.filter(tags, lambda x: x.rlike(rf"(?is)\s{attribute}\s*=\s*(?:{value})"))
    return F.transform(fitting, lambda x: F.regexp_extract(x, link, 1))


def page_aliases(pages: DataFrame) -> DataFrame:
    """Links (a, b) from each page's URL to its canonical URL and to where it redirects."""
    canonical = _links_of("link", "rel", "canonical", r"(?is)\shref\s*=\s*[\"']?([^\"'\s>]+)")
    refresh = _links_of("meta", "http-equiv", "refresh", r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)")
    to = F.replace(F.col("to"), F.lit("&amp;"), F.lit("&"))
    return (
        pages.where("url IS NOT NULL AND html IS NOT NULL").select("url", F.explode(F.concat(canonical, refresh)).alias("to")).where("to <> ''")
        .select(F.col("url").alias("a"), resolved(to, F.col("url")).alias("b"))
        .where(F.col("b").contains("://"))
    )


def judge_urls(pages: DataFrame, aliases: DataFrame, rules: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Judge the URL of every row of ``pages`` (page_id, url): page_id, host, path, rule, verdict.

    ``aliases`` has links (a, b) between URLs, which may lie outside ``pages``.
    ``rule`` is null where no rule fits.  A null URL, or one without ``://``, has
    an empty host and path, and is allowed.  Rules of equal length that both fit
    rank by their text.
    """
    rules = RULES if rules is None else rules
    found = fitting_rule(F.col("host"), F.col("path"), rules)
    reached = connected_components(aliases)
    ruled = reached.select("component", host_of(F.col("node")).alias("host"), path_of(F.col("node")).alias("path")).select(
        "component", found["verdict"].alias("verdict")
    )
    decided = ruled.where("verdict IS NOT NULL").groupBy("component").agg(F.min("verdict").alias("inherited"))  # allow comes before block
    inherited = reached.join(decided, "component").select(F.col("node").alias("url"), "inherited")
    judged = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")).withColumn("found", found)
    return judged.join(inherited, "url", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "inherited", F.lit("allow")).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Judge the whole ``pages`` table of a folder by the links in its pages."""
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    return judge_urls(pages, page_aliases(pages))
