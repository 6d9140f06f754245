"""Keyed upsert against a plain-Python merge of dicts, on generated tables."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tagloom.session import fresh_folder
from tagloom.sources import keyed

KEYS = st.sampled_from([str(i) for i in range(8)])
VALUES = st.one_of(st.none(), st.sampled_from(["a", "b", "", "北"]))


def table(columns):
    return st.dictionaries(KEYS, st.tuples(*[VALUES for _ in columns]), max_size=6)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(old=table(["x", "y"]), new=table(["y", "z"]))
def test_upsert_matches_dict_merge(spark, old, new):
    root = fresh_folder(spark, "keyed-prop")
    expected: dict[str, dict[str, str | None]] = {}
    if old:
        rows = [(k, *v) for k, v in old.items()]
        keyed.upsert_keyed(spark, root, "t", "f", spark.createDataFrame(rows, "k string, x string, y string"), "k")
        expected = {k: {"x": v[0], "y": v[1]} for k, v in old.items()}
    rows = [(k, *v) for k, v in new.items()]
    merged = keyed.upsert_keyed(spark, root, "t", "f", spark.createDataFrame(rows, "k string, y string, z string"), "k")
    for k, (y, z) in new.items():
        cell = expected.setdefault(k, {})
        cell["y"], cell["z"] = y, z
    got = {r["k"]: {c: r[c] for c in merged.columns if c != "k"} for r in merged.collect()}
    cols = [c for c in merged.columns if c != "k"]
    assert got == {k: {c: v.get(c) for c in cols} for k, v in expected.items()}
