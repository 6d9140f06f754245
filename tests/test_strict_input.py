"""Input that earlier readings let through, or that several writers send at once."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from tagloom.functions.parsing import money_or_null, strict_int
from tagloom.session import fresh_folder
from tagloom.sources import files, keyed
from tagloom.streaming.logs import parse_log_messages


def test_a_final_line_feed_makes_a_number_text(spark):
    row = spark.createDataFrame([("12.00\n", "0\n", "12.00", "7")], "a string, b string, c string, d string").select(
        money_or_null(F.col("a")), strict_int(F.col("b")), money_or_null(F.col("c")), strict_int(F.col("d"))
    ).first()
    assert row[0] is None and row[1] is None and float(row[2]) == 12.0 and row[3] == 7


def test_only_valid_envelopes_with_a_text_message_count(spark):
    line = "1,2,3,4,5,6,7,8,9"
    values = [
        f'{{"message": "{line}"}}',
        f'{{"message": "{line}"}} junk',
        f'{{"message": "{line}"}}, 1',
        f"{{'message': '{line}'}}",
        f'{{"message": ["{line}"]}}',
        '{"host": "a"}',
        '{"message": "1,2',
        None,
    ]
    df = spark.createDataFrame([(v.encode() if v else None,) for v in values], "value binary")
    assert [tuple(r) for r in parse_log_messages(df).collect()] == [tuple("123456789")]


def test_csv_fields_come_back_unchanged(spark):
    rows = [('say "hi", bye', " pad "), ("line\nbreak", "x")]
    path = fresh_folder(spark, "csv")
    files.write_csv(spark.createDataFrame(rows, "a string, b string"), path)
    back = files.scan_files(spark, path, "csv", {"header": "true", "multiLine": "true"})
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_parallel_upserts_keep_every_column(spark):
    root = fresh_folder(spark, "keyed")

    def write(column):
        keyed.upsert_keyed(spark, root, "t", "f", spark.createDataFrame([(1, column)], f"id int, {column} string"), "id")

    with ThreadPoolExecutor(3) as pool:
        list(pool.map(write, ["a", "b", "c"]))
    assert keyed.read_keyed(spark, root, "t", "f").first().asDict() == {"id": "1", "a": "a", "b": "b", "c": "c"}


def test_a_row_without_an_order_value_keeps_its_cells(spark):
    root = fresh_folder(spark, "keyed")
    rows = spark.createDataFrame([(1, None, "x"), (2, 5, "old"), (2, 7, "new")], "id int, t int, v string")
    keyed.upsert_keyed(spark, root, "t", "f", rows, "id", latest_by="t")
    assert {r["id"]: r["v"] for r in keyed.read_keyed(spark, root, "t", "f").collect()} == {"1": "x", "2": "new"}


def test_large_doubles_are_written_plainly(spark):
    df = spark.createDataFrame([(12345678.5, 0.25)], "a double, b double")
    assert tuple(keyed.stringify(df).first()) == ("12345678.5", "0.25")


def test_a_final_line_feed_stays_part_of_the_message(spark):
    # Made-up messages: only empty fields at the true end are dropped.
    envelopes = spark.createDataFrame([(b'{"message": "1,2,3,4,5,6,7,8,9,,\\n"}',), (b'{"message": "1,2,3,4,5,6,7,8,9,,"}',)], "value binary")
    assert [r["dns_ip"] for r in parse_log_messages(envelopes).collect()] == ["9"]


def test_csv_keeps_empty_text_and_null_apart(spark):
    rows = [("1", "", None), ("2", None, ""), ("3", "x", "")]
    path = fresh_folder(spark, "csv-test")
    files.write_csv(spark.createDataFrame(rows, "id string, a string, b string"), path)
    schema = "id string, a string, b string"
    for back in (files.read_csv_multiline(spark, path), files.read_csv_charset(spark, path, "UTF-8"), files.read_csv_declared(spark, path, schema, header=True),
                 files.scan_files(spark, path, "csv", {"header": "true"})):
        assert sorted(map(tuple, back.collect())) == rows


def test_numbers_read_back_from_keyed_cells(spark):
    numbers = [1e-15, 1.23456789012345e-5, -2.5e-300, 1e7, -1.25e9, 1.7976931348623157e308, 123456789.123, 0.1, 5e-324, 0.0, 9007199254740993.0]
    cells = [r["x"] for r in keyed.stringify(spark.createDataFrame([(x,) for x in numbers], "x double")).collect()]
    assert [float(c) for c in cells] == numbers and not any("E" in c for c in cells)
    assert cells[:5] == ["0.000000000000001", "0.0000123456789012345", "-0." + "0" * 299 + "25", "10000000.0", "-1250000000.0"]


def test_an_upsert_succeeds_after_a_crash_left_an_empty_record(spark):
    root = fresh_folder(spark, "keyed-test")
    one = spark.createDataFrame([("1", "a")], "id string, x string")
    keyed.upsert_keyed(spark, root, "t", "f", one, "id")
    open(f"{root}/t/f/_commits/{2:010d}", "w").close()
    keyed.upsert_keyed(spark, root, "t", "f", one.selectExpr("'2' AS id", "x"), "id")
    keyed.upsert_keyed(spark, root, "t", "f", one.selectExpr("'3' AS id", "x"), "id")
    assert sorted(r["id"] for r in keyed.read_keyed(spark, root, "t", "f").collect()) == ["1", "2", "3"]
