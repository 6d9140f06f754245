"""The rule table: one row per job, three ``key=value`` texts per row.

Every job is directed by a row of the rule table: ``rule`` holds the business
dictionary (codes and labels, range bands, cluster labels), while
``input_source_rule`` and ``output_source_rule`` name the source and sink.
This module expands those texts into entries for the whole table at once and
derives the tables jobs need from them: range bands, dictionaries and a
validation report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.functions.parsing import strip_blanks

SECTIONS = ("rule", "input_source_rule", "output_source_rule")

# Required keys per source and sink type, as the rule table's readers and
# writers expect them.
SOURCE_KEYS = {
    "hdfs": ("hdfsAddress", "format"),
    "hive": ("hiveSql",),
    "hbase": ("zkHosts", "zkPort", "hbaseTable", "family", "selectFieldNames"),
    "mysql": ("url", "dbtable"),
}
SINK_KEYS = {
    "hive": ("saveMode", "tableName"),
    "hbase": ("zkHosts", "zkPort", "hbaseTable", "family", "RowKey"),
    "mysql": ("saveMode", "tableName"),
}


def rules_to_entries(rules: DataFrame, sections: tuple[str, ...] = SECTIONS) -> DataFrame:
    """Expand rule texts into ``(id, section, key, value)`` rows.

    Lines are split at line feeds and stripped of carriage returns, spaces and
    tabs at both ends; empty lines are skipped.  A line splits at its first
    ``=`` (inner and trailing ``=`` stay in the value); a line without ``=`` is a
    key with an empty value.  Within one section the last repeat of a key wins.
    """
    stacked = rules.select(
        "id",
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("section"), F.col(s).alias("text")) for s in sections])
        ).alias("s"),
    ).select("id", "s.section", "s.text")
    lines = stacked.select(
        "id", "section", F.posexplode(F.split("text", "\n")).alias("pos", "raw")
    ).select("id", "section", "pos", strip_blanks(F.col("raw")).alias("line"))
    eq = F.instr("line", "=")
    parsed = lines.where(F.col("line") != "").select(
        "id",
        "section",
        "pos",
        F.when(eq > 0, F.substring_index("line", "=", 1)).otherwise(F.col("line")).alias("key"),
        F.when(eq > 0, F.expr("substring(line, instr(line, '=') + 1)"))
        .otherwise(F.lit(""))
        .alias("value"),
    )
    return parsed.groupBy("id", "section", "key").agg(F.max_by("value", "pos").alias("value"))


RULES_TO_ENTRIES_SQL = r"""
WITH s AS (
  SELECT id, 'rule' AS section, rule AS text FROM tag_rules
  UNION ALL SELECT id, 'input_source_rule', input_source_rule FROM tag_rules
  UNION ALL SELECT id, 'output_source_rule', output_source_rule FROM tag_rules
), p AS (
  SELECT id, section, string_split(text, chr(10)) AS parts FROM s WHERE text IS NOT NULL
), l AS (
  SELECT id, section, i AS pos,
         regexp_replace(parts[i], '^[\r \t]+|[\r \t]+$', '', 'g') AS line
  FROM p, generate_series(1, len(parts)) AS t(i)
), e AS (
  SELECT id, section, pos,
         CASE WHEN strpos(line, '=') > 0 THEN substr(line, 1, strpos(line, '=') - 1) ELSE line END AS key,
         CASE WHEN strpos(line, '=') > 0 THEN substr(line, strpos(line, '=') + 1) ELSE '' END AS value
  FROM l WHERE line <> ''
)
SELECT id, section, key, arg_max(value, pos) AS value FROM e GROUP BY id, section, key
"""


def rules_to_bands(entries: DataFrame, ids: list[int] | None = None) -> DataFrame:
    """Turn ``name=lo-hi`` entries of the ``rule`` section into ``(id, name, start, end)``.

    ``lo`` and ``hi`` are non-negative integers split at the first ``-``; both
    ends are inclusive.  Entries of any other form are skipped.
    """
    rows = entries.where(F.col("section") == "rule")
    if ids is not None:
        rows = rows.where(F.col("id").isin(list(ids)))
    lo = F.substring_index("value", "-", 1)
    hi = F.expr("substring(value, instr(value, '-') + 1)")
    bands = rows.where(F.col("value").rlike(r"^[0-9]+-[0-9]+$")).select(
        "id",
        F.col("key").alias("name"),
        lo.try_cast("int").alias("start"),
        hi.try_cast("int").alias("end"),
    )
    return bands.where(F.col("start").isNotNull() & F.col("end").isNotNull())


RULES_TO_BANDS_SQL = f"""
WITH entries AS ({RULES_TO_ENTRIES_SQL})
SELECT id, key AS name,
       CAST(split_part(value, '-', 1) AS INTEGER) AS start,
       CAST(substr(value, strpos(value, '-') + 1) AS INTEGER) AS "end"
FROM entries
WHERE section = 'rule' AND id IN (15, 16) AND regexp_matches(value, '^[0-9]+-[0-9]+$')
"""


class RuleBook:
    """Every entry of a rule table, collected once for jobs that read several rule rows.

    A rule table is configuration (a few hundred lines), so one collect serves
    all the tag jobs of a profile build instead of one small job per tag.
    """

    def __init__(self, entries: DataFrame):
        rows = entries.select("id", "section", "key", "value").collect()
        self._sections: dict[tuple[int, str], dict[str, str]] = {}
        for r in rows:
            self._sections.setdefault((r["id"], r["section"]), {})[r["key"]] = r["value"]

    def section(self, job_id: int, section: str) -> dict[str, str]:
        return dict(self._sections.get((job_id, section), {}))

    def bands(self, job_id: int) -> list[tuple[str, int, int]]:
        out = []
        for name, value in self.section(job_id, "rule").items():
            lo, sep, hi = value.partition("-")
            if sep and lo.isdigit() and hi.isdigit() and lo.isascii() and hi.isascii():
                start, end = int(lo), int(hi)
                if start < 2**31 and end < 2**31:
                    out.append((name, start, end))
        return sorted(out, key=lambda b: (b[1], b[2], b[0]))


def rule_section(entries: DataFrame | RuleBook, job_id: int, section: str) -> dict[str, str]:
    """One job's section as a dict: the only rule data a job brings to the driver."""
    if isinstance(entries, RuleBook):
        return entries.section(job_id, section)
    rows = (
        entries.where((F.col("id") == job_id) & (F.col("section") == section))
        .select("key", "value")
        .collect()
    )
    return {r["key"]: r["value"] for r in rows}


def rule_bands(entries: DataFrame | RuleBook, job_id: int) -> list[tuple[str, int, int]]:
    """One job's range bands as ``(name, start, end)`` tuples, sorted by start."""
    if isinstance(entries, RuleBook):
        return entries.bands(job_id)
    rows = rules_to_bands(entries, [job_id]).collect()
    return sorted(((r["name"], r["start"], r["end"]) for r in rows), key=lambda b: (b[1], b[2], b[0]))


def _required_keys_ok(options, type_col, table: dict[str, tuple[str, ...]]):
    """True when every key required for the row's type holds a non-empty value."""
    expr = F.lit(None).cast("boolean")
    for kind, keys in table.items():
        required = F.array(*[F.lit(k) for k in keys])
        present = F.forall(required, lambda k: F.coalesce(F.element_at(options, k) != "", F.lit(False)))
        expr = F.when(type_col == kind, present).otherwise(expr)
    return expr


def validate_rule_rows(rules: DataFrame) -> DataFrame:
    """Check every rule row before any job runs.

    One row per rule id: the lower-cased source type, the lower-cased sink type
    (``none`` for an empty sink section, meaning the job saves nothing) and the
    first problem among ``unknown source``, ``missing source``, ``missing key``
    and ``unknown sink``; NULL when the row is sound.  Option values never
    appear in the report.
    """
    entries = rules_to_entries(rules, ("input_source_rule", "output_source_rule"))
    per_id = entries.groupBy("id").agg(
        F.map_from_entries(
            F.collect_list(F.when(F.col("section") == "input_source_rule", F.struct("key", "value")))
        ).alias("src"),
        F.map_from_entries(
            F.collect_list(F.when(F.col("section") == "output_source_rule", F.struct("key", "value")))
        ).alias("dst"),
    )
    empty = F.create_map().cast("map<string,string>")
    typed = (
        rules.select("id")
        .join(per_id, "id", "left")
        .select(
            "id",
            F.coalesce(F.col("src"), empty).alias("src"),
            F.coalesce(F.col("dst"), empty).alias("dst"),
        )
        .select(
            "id",
            "src",
            "dst",
            F.lower(F.element_at("src", F.lit("inType"))).alias("source"),
            F.when(F.size("dst") == 0, F.lit("none"))
            .otherwise(F.lower(F.element_at("dst", F.lit("outType"))))
            .alias("sink"),
        )
    )
    flagged = typed.select(
        "id",
        "source",
        "sink",
        F.col("source").isin(list(SOURCE_KEYS)).alias("src_known"),
        (F.col("sink").isin(list(SINK_KEYS)) | (F.col("sink") == "none")).alias("sink_known"),
        _required_keys_ok(F.col("src"), F.col("source"), SOURCE_KEYS).alias("src_ok"),
        F.when(F.col("sink") == "none", F.lit(True))
        .otherwise(_required_keys_ok(F.col("dst"), F.col("sink"), SINK_KEYS))
        .alias("dst_ok"),
    )
    problem = (
        F.when(F.col("source").isNotNull() & ~F.col("src_known"), F.lit("unknown source"))
        .when(F.col("source").isNull(), F.lit("missing source"))
        .when(
            ~F.col("src_ok") | (F.col("sink_known") & ~F.coalesce(F.col("dst_ok"), F.lit(True))),
            F.lit("missing key"),
        )
        .when(F.col("sink").isNull() | ~F.col("sink_known"), F.lit("unknown sink"))
    )
    return flagged.select(
        F.col("id").cast("long").alias("id"), "source", "sink", problem.alias("problem")
    )


def _sql_required(map_sql: str, type_sql: str, table: dict[str, tuple[str, ...]]) -> str:
    branches = []
    for kind, keys in table.items():
        checks = " AND ".join(f"coalesce({map_sql}['{k}'] <> '', false)" for k in keys)
        branches.append(f"WHEN {type_sql} = '{kind}' THEN ({checks})")
    return "CASE " + " ".join(branches) + " END"


VALIDATE_RULE_ROWS_SQL = f"""
WITH entries AS ({RULES_TO_ENTRIES_SQL}),
m AS (
  SELECT r.id,
         map_from_entries(list({{'k': e.key, 'v': e.value}}) FILTER (WHERE e.section = 'input_source_rule')) AS src,
         map_from_entries(list({{'k': e.key, 'v': e.value}}) FILTER (WHERE e.section = 'output_source_rule')) AS dst,
         count(*) FILTER (WHERE e.section = 'output_source_rule') AS n_dst
  FROM tag_rules r LEFT JOIN entries e ON e.id = r.id
  GROUP BY r.id
), t AS (
  SELECT id, src, dst,
         lower(src['inType']) AS source,
         CASE WHEN n_dst = 0 THEN 'none' ELSE lower(dst['outType']) END AS sink
  FROM m
)
SELECT id, source, sink,
  CASE
    WHEN source IS NOT NULL AND source NOT IN ('hdfs', 'hive', 'hbase', 'mysql') THEN 'unknown source'
    WHEN source IS NULL THEN 'missing source'
    WHEN NOT ({_sql_required('src', 'source', SOURCE_KEYS)})
      OR (sink IN ('hive', 'hbase', 'mysql') AND NOT ({_sql_required('dst', 'sink', SINK_KEYS)}))
      THEN 'missing key'
    WHEN sink IS NULL OR sink NOT IN ('hive', 'hbase', 'mysql', 'none') THEN 'unknown sink'
  END AS problem
FROM t
"""
