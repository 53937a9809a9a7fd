"""Plan checks: filters reach the scan and no job runs Python per row."""

from __future__ import annotations

import re

import pytest

from tradelake import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

READ_ONLY_JOBS = ["price_series", "price_chart", "series_arrays", "rows_to_json", "district_totals",
                  "monthly_district_prices", "approx_price_quantiles", "approx_distinct_complexes",
                  "district_dimension", "request_grid", "current_fetches", "fetch_failure_report", "xml_items",
                  "parse_trades", "quarantine_items", "cancelled_sales", "parse_quality_report",
                  "duplicate_items", "fetch_changes", "missing_requests", "stale_cells", "latest_per_key",
                  "duplicate_key_report", "upsert_change_report", "grid_to_table", "clean_grid",
                  "file_line_counts", "record_files_to_table"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scan_metadata(df) -> dict:
    """Metadata of the (single) file scan in the physical plan, unabbreviated."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    for i in range(leaves.size()):
        node = leaves.apply(i)
        if node.nodeName().startswith("Scan"):
            meta = node.metadata()
            return {k: meta.get(k).get() for k in ("PushedFilters", "ReadSchema") if meta.contains(k)}
    raise AssertionError("no file scan")


def test_chart_filters_reach_the_scan(spark, sf_tiny):
    meta = scan_metadata(jobs.price_series(spark, sf_tiny))
    assert "EqualTo(apartment,두산)" in meta["PushedFilters"]
    assert "GreaterThanOrEqual(deal_date,2024-01-01)" in meta["PushedFilters"]
    assert "LessThanOrEqual(deal_date,2024-12-31)" in meta["PushedFilters"]
    assert meta["ReadSchema"] == "struct<deal_date:date,amount:bigint,apartment:string>"


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_in_job_plans(spark, sf_tiny, name):
    plan = plan_text(getattr(jobs, name)(spark, sf_tiny))
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize("name", ["xml_items", "parse_trades"])
def test_no_body_is_shuffled_to_drop_copies(spark, sf_tiny, name):
    plan = plan_text(getattr(jobs, name)(spark, sf_tiny))
    assert "HashAggregate" not in plan and "SortAggregate" not in plan, plan


@pytest.mark.parametrize("name", ["xml_items", "parse_trades"])
def test_code_for_item_rows_is_short_enough_to_be_compiled(spark, sf_tiny, name):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan shows its code only after a run
    try:
        execution = getattr(jobs, name)(spark, sf_tiny)._jdf.queryExecution()
        code = spark._jvm.PythonSQLUtils.explainString(execution, "codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) <= 8000, sizes


def test_changes_are_not_grouped_by_item_text(spark, sf_tiny):
    plan = plan_text(jobs.fetch_changes(spark, sf_tiny))
    assert not re.search(r"keys=\[[^]]*item_xml", plan), plan
