"""Every job with reference SQL returns the same multiset of rows as that SQL."""

from __future__ import annotations

import pytest

from tests.compare import diff, duck, duck_rows, spark_rows
from tradelake import jobs
from tradelake import reference_sql as R

CASES = {
    "price_series": (jobs.price_series, R.PRICE_SERIES),
    "price_chart": (jobs.price_chart, R.PRICE_CHART),
    "series_arrays": (jobs.series_arrays, R.SERIES_ARRAYS),
    "rows_to_json": (jobs.rows_to_json, R.ROWS_TO_JSON),
    "district_totals": (jobs.district_totals, R.DISTRICT_TOTALS),
    "monthly_district_prices": (jobs.monthly_district_prices, R.MONTHLY_DISTRICT_PRICES),
    "district_dimension": (jobs.district_dimension, R.DISTRICT_DIMENSION),
    "request_grid": (jobs.request_grid, R.REQUEST_GRID),
    "ok_responses": (jobs.ok_responses, R.OK_RESPONSES),
    "current_fetches": (jobs.current_fetches, R.CURRENT_FETCHES),
    "fetch_failure_report": (jobs.fetch_failure_report, R.FETCH_FAILURE_REPORT),
    "xml_items": (jobs.xml_items, R.XML_ITEMS),
    "parse_trades": (jobs.parse_trades, R.PARSE_TRADES),
    "quarantine_items": (jobs.quarantine_items, R.QUARANTINE_ITEMS),
    "cancelled_sales": (jobs.cancelled_sales, R.CANCELLED_SALES),
    "parse_quality_report": (jobs.parse_quality_report, R.PARSE_QUALITY_REPORT),
    "duplicate_items": (jobs.duplicate_items, R.DUPLICATE_ITEMS),
    "fetch_changes": (jobs.fetch_changes, R.FETCH_CHANGES),
    "missing_requests": (jobs.missing_requests, R.MISSING_REQUESTS),
    "stale_cells": (jobs.stale_cells, R.STALE_CELLS),
    "full_refresh": (jobs.full_refresh, R.FULL_REFRESH),
    "incremental_ingest": (jobs.incremental_ingest, R.INCREMENTAL_INGEST),
    "incremental_district_totals": (jobs.incremental_district_totals, R.INCREMENTAL_DISTRICT_TOTALS),
    "file_line_counts": (jobs.file_line_counts, R.FILE_LINE_COUNTS),
    "dataset_publish": (jobs.dataset_publish, R.DATASET_PUBLISH),
    "jsonl_append": (jobs.jsonl_append, R.JSONL_APPEND),
    "latest_per_key": (jobs.latest_per_key, R.LATEST_PER_KEY),
    "pii_safe_view": (jobs.pii_safe_view, R.PII_SAFE_VIEW),
    "duplicate_key_report": (jobs.duplicate_key_report, R.DUPLICATE_KEY_REPORT),
    "upsert_change_report": (jobs.upsert_change_report, R.UPSERT_CHANGE_REPORT),
    "summary_build": (jobs.summary_build, R.SUMMARY_BUILD),
    "input_checks": (jobs.input_checks, R.INPUT_CHECKS),
    "output_checks": (jobs.output_checks, R.OUTPUT_CHECKS),
    "checked_publish": (jobs.checked_publish, R.CHECKED_PUBLISH),
    "summary_chain": (jobs.summary_chain, R.SUMMARY_CHAIN),
    "query_to_sheet": (jobs.query_to_sheet, R.QUERY_TO_SHEET),
    "totals_after_load": (jobs.totals_after_load, R.TOTALS_AFTER_LOAD),
    "area_prices": (jobs.area_prices, R.AREA_PRICES),
    "sheets_to_warehouse": (jobs.sheets_to_warehouse, R.SHEETS_TO_WAREHOUSE),
    "clean_grid": (jobs.clean_grid, R.CLEAN_GRID),
    "grid_to_table": (jobs.grid_to_table, R.GRID_TO_TABLE),
    "sheet_to_csv": (jobs.sheet_to_csv, R.SHEET_TO_CSV),
    "record_files_to_table": (jobs.record_files_to_table, R.RECORD_FILES_TO_TABLE),
    "csv_snapshot": (jobs.csv_snapshot, R.CSV_SNAPSHOT),
    "incremental_quarantine": (jobs.incremental_quarantine, R.INCREMENTAL_QUARANTINE),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf_small, name):
    job, sql = CASES[name]
    got = spark_rows(job(spark, sf_small))
    want = duck_rows(duck(sf_small), sql)
    assert got == want, diff(got, want)
