"""Line parsing and time bucketing against plain-Python readings, on generated dirty inputs."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tagloom.ml.lines import parse_rating_lines
from tagloom.operators.logs import LOG_COLUMNS, volume_by_time

FIELD = st.sampled_from(["1", "42", "-3", "+7", "2147483648", "3.5", "x", "", " 1", "4e1"])
LINE = st.lists(FIELD, min_size=0, max_size=6).map("\t".join)

INT = re.compile(r"^[+-]?[0-9]+$")
NUM = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def plain_rating(line: str):
    f = line.split("\t")
    if len(f) != 4 or not INT.match(f[0]) or not INT.match(f[1]) or not NUM.match(f[2]):
        return None
    u, i = int(f[0]), int(f[1])
    if not (-(2**31) <= u < 2**31 and -(2**31) <= i < 2**31):
        return None
    return (u, i, float(f[2]))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(LINE, min_size=1, max_size=12))
def test_rating_lines_match_plain_parse(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = Counter(tuple(r) for r in parse_rating_lines(df).collect())
    expected = Counter(p for p in map(plain_rating, lines) if p is not None)
    assert got == expected


TIME = st.one_of(
    st.none(),
    st.text(alphabet="0123456789O ", min_size=0, max_size=14),
    st.sampled_from(["20260302101500", "2026030210", "2026030"]),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(times=st.lists(TIME, min_size=1, max_size=12))
def test_hour_buckets_match_plain_count(spark, times):
    rows = [tuple([None, None, t] + [None] * (len(LOG_COLUMNS) - 3)) for t in times]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in LOG_COLUMNS))
    got = [(r["time"], r["count"]) for r in volume_by_time(df, 10).collect()]
    counts = Counter(int(t[:10]) for t in times if t is not None and re.fullmatch(r"[0-9]{10}", t[:10] or "x"))
    assert got == sorted(counts.items())
