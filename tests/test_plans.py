"""Query plans: built-in operators only, partial top-1 before the shuffle,
partition pruning for report slices, no broadcast forced on growing data."""

from __future__ import annotations

import pytest

from cartwheel import jobs
from cartwheel.plans import build, reports
from cartwheel.plans.models import ModelSet

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

LAZY_JOBS = [
    "stg_customer_sessions", "stg_profiles", "int_session_cart_items", "customer_summary",
    "customer_product_summary", "product_sales_summary", "channel_sales_summary", "discount_summary",
    "report_overview", "tier_category_preferences", "promotion_effect", "entity_reconciliation",
    "cdc_event_audit", "conform_cast_failures", "list_source_files", "approx_order_value_quantiles",
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_in_plans(spark, small_dir, name):
    text = plan(getattr(jobs, name)(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES)


def test_latest_event_is_limited_before_the_shuffle(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(jobs.stg_customer_sessions(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in text


def test_channel_mart_does_not_join_cart_lines_back(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(jobs.channel_sales_summary(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "explode(" not in text  # cart lines are never exploded and joined back
    assert "BroadcastExchange" in text or "SortMergeJoin" in text  # only the bad-file anti join


def test_sliced_report_prunes_year_partitions(spark, small_dir, scratch_dir):
    m = ModelSet.from_lines(jobs.session_lines(spark, small_dir), jobs.profile_lines(spark, small_dir))
    mart = build.write_model(m.product_sales_summary, scratch_dir, "product_sales_summary")
    text = plan(reports.report_product_kpis(mart))
    assert "PartitionFilters: [isnotnull(order_year" in text and "= 2024)" in text


def test_line_scan_reads_only_needed_columns(spark, small_dir):
    assert "ReadSchema: struct<path:string,size_bytes:bigint>" in plan(jobs.pending_files(spark, small_dir))
    scans = [x for x in plan(jobs.stg_customer_sessions(spark, small_dir)).splitlines() if "ReadSchema" in x]
    assert scans and all("line_no" not in x.split("ReadSchema")[1] for x in scans)
