"""Rule-table parsing: entries, bands and validation on hand-made rule rows."""

from __future__ import annotations

import pytest

from tagloom.operators import rules

SCHEMA = "id long, rule string, input_source_rule string, output_source_rule string"


def entries_of(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    out = rules.rules_to_entries(df).collect()
    return {(r["id"], r["section"], r["key"]): r["value"] for r in out}


def test_entry_parsing_edge_cases(spark):
    text = "a=b=c\r\n\nd=e==\nlonely\n\t spaced = x \r\nk=1\nk=2\nname=北京"
    got = entries_of(spark, [(1, text, None, "")])
    rule = {k[2]: v for k, v in got.items() if k[1] == "rule"}
    assert rule["a"] == "b=c"
    assert rule["d"] == "e=="
    assert rule["lonely"] == ""
    assert rule["spaced "] == " x"
    assert rule["k"] == "2"
    assert rule["name"] == "北京"
    assert "" not in rule
    assert not any(k[1] != "rule" for k in got)


def test_bands_skip_malformed(spark):
    df = spark.createDataFrame(
        [(15, "a=1-5\nb=7-9\nc=x-1\nd=-3\ne=3\nf=1-2-3", None, None)], SCHEMA
    )
    bands = {r["name"]: (r["start"], r["end"]) for r in rules.rules_to_bands(rules.rules_to_entries(df)).collect()}
    assert bands == {"a": (1, 5), "b": (7, 9)}
    book = rules.RuleBook(rules.rules_to_entries(df))
    assert book.bands(15) == [("a", 1, 5), ("b", 7, 9)]


@pytest.mark.parametrize(
    "src,dst,expected",
    [
        ("inType=HDFS\nhdfsAddress=/x\nformat=csv", "outType=hive\nsaveMode=append\ntableName=t", ("hdfs", "hive", None)),
        ("inType=ftp\npath=/x", "", ("ftp", "none", "unknown source")),
        ("", "outType=hive\nsaveMode=a\ntableName=t", (None, "hive", "missing source")),
        ("inType=hdfs\nhdfsAddress=\nformat=csv", "", ("hdfs", "none", "missing key")),
        ("inType=hive\nhiveSql=select 1", "outType=hbase\nzkHosts=z", ("hive", "hbase", "missing key")),
        ("inType=hive\nhiveSql=select 1", "outType=kafka\ntopic=t", ("hive", "kafka", "unknown sink")),
        ("inType=mysql\nurl=u\ndbtable=t", "saveMode=x", ("mysql", None, "unknown sink")),
    ],
)
def test_validation(spark, src, dst, expected):
    df = spark.createDataFrame([(1, "", src, dst)], SCHEMA)
    row = rules.validate_rule_rows(df).collect()[0]
    assert (row["source"], row["sink"], row["problem"]) == expected
