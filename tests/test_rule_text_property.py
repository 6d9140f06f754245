"""Rule-text expansion against a plain-Python reading of the same texts, on generated inputs."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tagloom.operators.rules import rules_to_entries

PIECES = st.sampled_from(["a", "b", "k", "=", " ", "\t", "\r", "北", "x=y", "1-2", ""])
LINES = st.lists(st.lists(PIECES, max_size=5).map("".join), max_size=6).map("\n".join)


def plain_entries(text: str | None) -> dict[str, str]:
    """The rule format read line by line in Python."""
    out: dict[str, str] = {}
    if text is None:
        return out
    for raw in text.split("\n"):
        line = raw.strip(" \t\r")
        if not line:
            continue
        key, sep, value = line.partition("=")
        out[key] = value if sep else ""
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(st.one_of(st.none(), LINES), min_size=1, max_size=4))
def test_expansion_matches_plain_reading(spark, texts):
    rows = [(i, t, None, None) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "id long, rule string, input_source_rule string, output_source_rule string")
    got: dict[int, dict[str, str]] = {}
    for r in rules_to_entries(df).collect():
        got.setdefault(r["id"], {})[r["key"]] = r["value"]
    for i, t in enumerate(texts):
        assert got.get(i, {}) == plain_entries(t)
