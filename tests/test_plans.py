"""Plan checks: no Python UDFs, no Cartesian products, pruned and pushed-down scans."""

from __future__ import annotations

import pytest

from tagloom.operators import rules, tags
from tagloom.plans import reports
from tagloom.plans.tables import read_table
from tagloom.streaming import reports as stream_reports


def tag_of(tag, table, *args, **options):
    """A tag's own plan; the tag reports return a copy that is already computed."""

    def build(spark, folder):
        entries = rules.rules_to_entries(read_table(spark, folder, "tag_rules"))
        return tag(read_table(spark, folder, table), entries, *args, **options)

    build.__name__ = tag.__name__
    return build


CODE = tag_of(tags.code_tag, "members", "gender", on_missing="null")
AGE_RANGE = tag_of(tags.age_range_tag, "members")
CONSUME_CYCLE = tag_of(tags.consume_cycle_tag, "member_orders", reports.AS_OF)
PAYMENT_TYPE = tag_of(tags.payment_type_tag, "member_orders", on_missing="null")

REPORTS = [
    CODE, AGE_RANGE, CONSUME_CYCLE, PAYMENT_TYPE, reports.top_domains_report, reports.cohort_retention_report,
    reports.top_clients_report, reports.hourly_volume_report, reports.duplicate_check_report,
    reports.dedup_report, reports.gender_tag_report, reports.age_range_tag_report,
    reports.consume_cycle_tag_report, reports.payment_type_tag_report, reports.rfm_scores_report,
    reports.rebased_order_times, reports.uniform_code_report, stream_reports.parsed_envelopes_report,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", REPORTS, ids=[r.__name__ for r in REPORTS])
def test_plan_is_jvm_only(spark, small, report):
    text = plan_text(report(spark, small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_scan_reads_only_needed_columns(spark, small):
    text = plan_text(reports.top_clients_report(spark, small))
    assert "ReadSchema: struct<client_ip:string>" in text
    text = plan_text(CONSUME_CYCLE(spark, small))
    assert "ReadSchema: struct<memberId:bigint,finishTime:bigint>" in text
    assert "PushedFilters: [IsNotNull(memberId)" in text


def test_windows_are_partitioned(spark, small):
    text = plan_text(reports.payment_rank_report(spark, small))
    assert "Window" in text and "SinglePartition" not in text
    text = plan_text(PAYMENT_TYPE(spark, small))
    assert "WindowGroupLimit" in text and "SinglePartition" not in text


def test_tags_are_computed_once(spark, small):
    text = plan_text(reports.consume_cycle_tag_report(spark, small))
    assert "member_orders" not in text and "FileScan" not in text and "Exchange" not in text
