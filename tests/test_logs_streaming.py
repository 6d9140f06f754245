"""Resolver-log summaries and the message parser, in batch and as a stream."""

from __future__ import annotations

import json
import re

from pyspark.sql import functions as F

from tagloom.operators import logs
from tagloom.session import fresh_folder, fresh_name
from tagloom.streaming import logs as stream

LOG_SCHEMA = ", ".join(f"{c} string" for c in logs.LOG_COLUMNS)


def log_rows(spark, rows):
    full = [tuple(list(r) + [None] * (9 - len(r))) for r in rows]
    return spark.createDataFrame(full, LOG_SCHEMA)


def test_top_clients_ties_and_null(spark):
    rows = [("b",), ("a",), ("c",), ("c",), (None,), (None,), ("a",)]
    got = [(r["client_ip"], r["count"]) for r in logs.top_clients(log_rows(spark, rows), 3).collect()]
    assert got == [("a", 2), ("c", 2), (None, 2)]


def test_volume_buckets(spark):
    rows = [("x", "d", "20260302101500"), ("x", "d", "2026030210"), ("x", "d", "2026030"), ("x", "d", None),
            ("x", "d", "2026O30210aaaa"), ("x", "d", "20260302095959")]
    got = [(r["time"], r["count"]) for r in logs.volume_by_time(log_rows(spark, rows), 10).collect()]
    assert got == [(2026030209, 1), (2026030210, 2)]
    minutes = [(r["time"], r["count"]) for r in logs.volume_by_time(log_rows(spark, rows), 12).collect()]
    assert minutes == [(202603020959, 1), (202603021015, 1)]


def test_duplicates_and_distinct(spark):
    rows = [("a", "D."), ("a", "D."), ("a", "d."), (None, None), (None, None)]
    df = log_rows(spark, rows)
    dup = logs.duplicate_check(df).collect()[0]
    assert (dup["rows"], dup["distinct_rows"]) == (5, 3)
    assert logs.dedup(df).count() == 3
    assert logs.distinct_clients(df).collect()[0]["ip_count"] == 1
    ids = [r["id"] for r in logs.rename_log_columns(df.repartition(3)).collect()]
    assert len(set(ids)) == 5


def test_duplicate_check_tells_similar_rows_apart(spark):
    """Texts that read alike when joined, and missing, empty or dashed ones, are different rows."""
    rows = [("ab", "c"), ("a", "bc"), ("a", None), (None, "a"), ("", None), (None, ""), ("-", None), (None, None), ("1:a", "b"), ("a", "1:b"), ("ü", "u"), ("u", "ü")]
    found = logs.duplicate_check(log_rows(spark, [*rows, *rows[:3], rows[7], rows[7]])).first()
    assert (found["rows"], found["distinct_rows"]) == (17, 12)
    assert tuple(logs.duplicate_check(log_rows(spark, rows).limit(0)).first()) == (0, 0)


def test_duplicate_check_shuffles_no_texts(spark, small):
    plan = logs.duplicate_check(spark.read.parquet(f"{small}/dns_log.parquet"))._jdf.queryExecution().executedPlan().toString()
    shuffled = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffled and not any(column in line for line in shuffled for column in ("client_ip", "domain", "authority_record"))


def test_dedup_keeps_one_of_each_row_and_shuffles_codes_first(spark):
    rows = [("a", "b"), ("b", "a"), ("a", None), (None, "a"), ("", None), (None, None)]
    found = logs.dedup(log_rows(spark, [*rows, *rows, rows[5]]))
    assert found.columns == list(logs.LOG_COLUMNS)
    assert sorted(map(str, found.collect())) == sorted(map(str, log_rows(spark, rows).collect()))
    plan = logs.dedup(log_rows(spark, rows))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Exchange hashpartitioning\(query_type#\d+, rcode#\d+, add_msg#\d+, dns_ip#\d+, time#", plan)
    assert "count" not in plan


def envelope(message=None, raw=None, drop_message=False):
    # Made-up broker envelopes for the parser tests.
    if raw is None:
        body = {"@timestamp": "t", "host": "h", "source": "s"}
        if not drop_message:
            body["message"] = message
        raw = json.dumps(body)
    return (None, bytearray(raw.encode("utf-8")), "dns", 0, 0, None, 0)


CASES = [
    envelope("1.1.1.1,a.com.,20260308101010,2.2.2.2,0,1,,,10.0.0.1"),
    envelope("1.1.1.1,a.com.,20260308101010,2.2.2.2,NX,1,,,10.0.0.1"),
    envelope("1.1.1.1,a.com.,20260308101010,2.2.2.2,+3,1,,note,10.0.0.1,,"),
    envelope("1.1.1.1,a.com.,2026030,2.2.2.2,0,1,,,10.0.0.1"),
    envelope("1.1.1.1,a.com.,20260308101010,2.2.2.2,0,1,,,"),
    envelope("1.1.1.1,a.com.,20260308101010,2.2.2.2,0,1,,10.0.0.1"),
    envelope("1.1.1.1,a.com.,20260308101010,2.2.2.2,0,1,x,y,z,10.0.0.1"),
    envelope(raw='{"host": "h", "message": "1,2,3'),
    envelope(drop_message=True),
    envelope(None),
]


def test_parse_envelope_edge_cases(spark):
    env = spark.createDataFrame(CASES, stream.ENVELOPE_SCHEMA)
    got = [(r["time"], r["rcode"], r["add_msg"], r["dns_ip"], r["id"], r["year"], r["day"]) for r in stream.parse_envelopes(env).collect()]
    assert sorted(got) == sorted([
        ("20260308101010", 0, "", "10.0.0.1", "1.1.1.1a.com.20260308101010", "2026", "08"),
        ("20260308101010", 99, "", "10.0.0.1", "1.1.1.1a.com.20260308101010", "2026", "08"),
        ("20260308101010", 3, "note", "10.0.0.1", "1.1.1.1a.com.20260308101010", "2026", "08"),
    ])
    preview = stream.parse_log_messages(env).collect()
    assert len(preview) == 4 and all(r["rcode"] is not None for r in preview)


def test_conditions_on_fields_do_not_parse_messages_again(spark):
    """Parsing is most of the work, so it is done once however many conditions a record must meet."""
    records = stream.parse_log_messages(spark.createDataFrame([*CASES, (None,) * 7], stream.ENVELOPE_SCHEMA))
    kept = records.where("client_ip <> '' AND rcode = '0' AND dns_ip LIKE '10.%'")
    parses = [df._jdf.queryExecution().optimizedPlan().toString().count("parseJson") for df in (records, kept)]
    assert parses[0] == parses[1] > 0
    assert sorted(r["time"] for r in kept.collect()) == ["2026030", "20260308101010"]


def test_stream_matches_batch_and_resumes(spark):
    landing = fresh_folder(spark, "landing-test")
    checkpoint = fresh_folder(spark, "ckpt-test")
    table = fresh_name("stream_test")
    env = spark.createDataFrame(CASES, stream.ENVELOPE_SCHEMA)
    env.coalesce(1).write.parquet(landing)
    q = stream.ingest_to_table(stream.parse_envelopes(stream.envelope_file_stream(spark, landing)), table, checkpoint, available_now=True)
    q.awaitTermination()
    env.where(F.col("offset") == 0).limit(2).coalesce(1).write.mode("append").parquet(landing)
    q = stream.ingest_to_table(stream.parse_envelopes(stream.envelope_file_stream(spark, landing)), table, checkpoint, available_now=True)
    q.awaitTermination()
    q = stream.ingest_to_table(stream.parse_envelopes(stream.envelope_file_stream(spark, landing)), table, checkpoint, available_now=True)
    q.awaitTermination()
    out = spark.table(table)
    batch = stream.parse_envelopes(spark.read.parquet(landing))
    assert sorted(map(tuple, out.select(*batch.columns).collect())) == sorted(map(tuple, batch.collect()))
    assert {f.name: f.dataType.simpleString() for f in out.schema.fields}["month"] == "string"


def test_stop_midway_and_resume(spark, small):
    import time as _time

    from tagloom.plans.tables import read_table

    env = read_table(spark, small, "log_envelopes")
    landing = fresh_folder(spark, "landing-test")
    env.repartition(6).write.parquet(landing)
    checkpoint = fresh_folder(spark, "ckpt-test")
    table = fresh_name("stream_resume")
    stream_df = stream.parse_envelopes(stream.envelope_file_stream(spark, landing, max_files_per_trigger=1))
    q = stream.ingest_to_table(stream_df, table, checkpoint, trigger_seconds=1)
    deadline = _time.time() + 120
    while (q.lastProgress is None or q.lastProgress.get("numInputRows", 0) == 0) and _time.time() < deadline:
        _time.sleep(0.5)
    q.stop()
    partial = spark.table(table).count()
    q = stream.ingest_to_table(
        stream.parse_envelopes(stream.envelope_file_stream(spark, landing, max_files_per_trigger=1)),
        table, checkpoint, available_now=True,
    )
    q.awaitTermination()
    out = spark.table(table)
    batch = stream.parse_envelopes(env)
    assert 0 < partial
    assert sorted(map(tuple, out.select(*batch.columns).collect())) == sorted(map(tuple, batch.collect()))


def test_failure_rates_count_resent_messages_once(spark):
    # Made-up messages; the first is sent again later, in another batch and after a restart.
    ok, late, bad = CASES[0], envelope("1.1.1.1,b.com.,20260308091010,2.2.2.2,3,1,,,10.0.0.1"), CASES[1]
    landing, checkpoint, table = fresh_folder(spark, "landing-test"), fresh_folder(spark, "ckpt-test"), fresh_name("rates")
    for batch in ([ok, ok, bad], [ok, late], [CASES[7], late]):
        spark.createDataFrame(batch, stream.ENVELOPE_SCHEMA).write.mode("append").parquet(landing)
        envelopes = stream.envelope_file_stream(spark, landing, max_files_per_trigger=1)
        stream.keep_failure_rates(envelopes, table, checkpoint, available_now=True).awaitTermination()
    got = {tuple(r) for r in stream.latest_failure_rates(spark, table).collect()}
    assert got == {(2026030810, "10.0.0.1", 2, 1), (2026030809, "10.0.0.1", 1, 1)}
    assert got == {tuple(r) for r in stream.failure_rates(spark.read.parquet(landing)).collect()}
