"""Round trips through files, catalog tables, an embedded database and JSON folders."""

from __future__ import annotations

from tagloom.session import fresh_folder, fresh_name
from tagloom.sources import catalog, export, files


def test_csv_multiline_and_charset(spark):
    # Made-up rows with commas, quotes, line breaks and Chinese text.
    rows = [("1", "a,b", "line1\nline2"), ("2", 'say "hi"', None), ("3", "北京，上海", "x")]
    df = spark.createDataFrame(rows, "id string, name string, note string")
    path = fresh_folder(spark, "csv-test")
    files.write_csv(df, path)
    back = files.read_csv_multiline(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    gbk = fresh_folder(spark, "gbk-test")
    files.write_csv(df.where("id <> '1'").coalesce(1), gbk, encoding="GBK")
    back = files.read_csv_charset(spark, gbk, "GBK")
    assert sorted(map(tuple, back.collect())) == sorted(r for r in rows if r[0] != "1")


def test_declared_and_inferred_csv(spark):
    path = fresh_folder(spark, "csv-test")
    files.write_csv(spark.createDataFrame([(1.5, "a"), (2.0, "b")], "x double, c string"), path, header=False)
    back = files.read_csv_declared(spark, path, "x double, c string")
    assert sorted(map(tuple, back.collect())) == [(1.5, "a"), (2.0, "b")]
    path2 = fresh_folder(spark, "csv-test")
    files.write_csv(spark.createDataFrame([(1, 2.5, "Doe, J")], "a long, b double, c string"), path2)
    inferred = files.read_csv_inferred(spark, path2)
    assert dict(inferred.dtypes) == {"a": "int", "b": "double", "c": "string"}
    assert inferred.collect()[0]["c"] == "Doe, J"


def test_save_modes_and_json_export(spark):
    df = spark.range(5)
    table = fresh_name("modes")
    got = [(r["mode"], r["outcome"], r["rows"]) for r in catalog.save_mode_outcomes(df, table).orderBy("step").collect()]
    assert got == [("overwrite", "written", 5), ("append", "appended", 10), ("ignore", "skipped", 10), ("error", "failed", 10)]
    assert catalog.preview(spark, table, 3).count() == 3
    folder = fresh_folder(spark, "json-test")
    first = export.export_tables_json(spark, {"a": df, "b": df.limit(2)}, folder).collect()
    second = export.export_tables_json(spark, {"a": df, "b": df.limit(2)}, folder).collect()
    assert first == second == [("a", 5), ("b", 2)] or [tuple(r) for r in second] == [("a", 5), ("b", 2)]
