"""The tag history against the tag jobs themselves; all orders are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tagloom.operators import history, tags
from tagloom.operators.rules import rules_to_entries
from tagloom.plans.tables import read_table

COLUMNS = "id long, memberId long, finishTime long, paymentCode string"


@pytest.fixture(scope="module")
def entries(spark, small):
    return rules_to_entries(read_table(spark, small, "tag_rules")).cache()


@pytest.fixture(scope="module")
def orders(spark):
    """Ties between codes, days without a band, times at midnight, copies, and rows without member or time."""
    pick = random.Random(6)
    day = int(dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc).timestamp())
    rows = [(k, pick.choice([1, 1, 1, 2, 3]), day + pick.choice([0, 86_399, 86_400, pick.randrange(0, 200 * 86_400)]), pick.choice(["alipay", "cod", "wxpay", "ALIPAY", None])) for k in range(60)]
    return spark.createDataFrame(rows + rows[:5] + [(90, None, day, "cod"), (91, 1, None, "cod"), (92, 4, day + 900 * 86_400, "cod")], COLUMNS)


@pytest.mark.parametrize("day", ["2025-12-31", "2026-01-01", "2026-01-02", "2026-03-15", "2026-07-01", "2026-08-20"])
def test_each_day_equals_a_rebuild(spark, orders, entries, day):
    found = {tuple(r) for r in history.tags_on(history.tag_history(orders, entries, "2026-08-20"), day).collect()}
    end = dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
    then = orders.where(f"finishTime < {int(end.timestamp())}")
    cycle, payment = tags.consume_cycle_tag(then, entries, day), tags.payment_type_tag(then, entries, on_missing="null")
    assert found == {(r[0], kind, r[1]) for kind, tag in (("consumerCycle", cycle), ("payment", payment)) for r in tag.collect() if r[1] is not None}


def test_later_orders_change_no_earlier_tags(spark, orders, entries):
    before = {r["id"]: r for r in history.tags_at_purchase(orders.where("finishTime < 1773000000"), entries).collect()}
    after = {r["id"]: r for r in history.tags_at_purchase(orders, entries).collect()}
    assert before.items() <= after.items()
    assert len(after) == 63 and after[91]["day"] is None and after[90]["payment"] is None and after[92]["consumerCycle"] is None


def test_runs_that_touch_are_joined(spark):
    d = lambda k: dt.date(2026, 1, k)
    runs = spark.createDataFrame([(1, d(1), d(9)), (1, d(2), d(3)), (1, d(9), d(10)), (1, d(11), d(12)), (2, d(1), d(2))], "k long, valid_from date, valid_to date")
    assert {tuple(r) for r in history.joined_runs(runs, ["k"]).collect()} == {(1, d(1), d(10)), (1, d(11), d(12)), (2, d(1), d(2))}
