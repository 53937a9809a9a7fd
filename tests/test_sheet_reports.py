"""District reports in spreadsheets, with deliberately damaged rows made up for the test."""

from __future__ import annotations

import datetime as dt

from tradelake.plans.sheet_reports import REPORT, load_reports
from tradelake.plans.workspace import ensure_database

HEADER = list(REPORT)
GRID = "sheet_id string, tab_no int, row_no long, cells array<string>"


def test_readable_rows_are_loaded_and_others_set_aside(spark):
    good = ["중구", "2024-02", "1,200", "$10,500.5", "-1.5%", " said \"so\" "]
    cells = [["title"], good, HEADER, good, good, HEADER, [None] * 6, ["", " 2024-12 ", "+7", "1e3", "0.5", "5%"],
             good[:5], [*good, ""], None, ["x", "2024-13", "1", "1", "1", ""], ["x", "0000-01", "1", "1", "1", ""], ["x", "2024-01", "1.0", "1", "1", ""],
             ["x", "2024-01", "9" * 20, "1", "1", ""], ["x", "2024-01", "1", "NaN", "1", ""], ["x", "2024-01", "1", "1", "a%", ""]]
    rows = [("s", 2, i, c) for i, c in enumerate(cells)] + [("s", 1, 1, good), ("t", 1, 1, [*HEADER, "more"]), ("t", 1, 2, good)]
    ensure_database(spark, "sheet_tests")
    names = "sheet_tests.reports", "sheet_tests.reports_rejected"
    first = ("중구", dt.date(2024, 2, 1), 1200, 10500.5, -0.015, " said \"so\" ")
    for _ in range(2):  # a second load replaces the first
        got = load_reports(spark, spark.createDataFrame(rows, GRID), *names).orderBy("row_no").collect()
        assert [tuple(r) for r in got] == [
            ("s", 2, 3, *first), ("s", 2, 4, *first), ("s", 2, 6, "", None, None, None, None, ""),
            ("s", 2, 7, "", dt.date(2024, 12, 1), 7, 1000.0, 0.5, "0.05")]
        bad = spark.table(names[1]).orderBy("row_no").collect()
        assert [(r.row_no, r.reason) for r in bad] == [
            (8, "cell_count"), (9, "cell_count"), (10, "cell_count"), (11, "month"), (12, "month"), (13, "deals"), (14, "deals"),
            (15, "avg_price"), (16, "change_rate")]
        assert bad[0].cells == good[:5]
    assert load_reports(spark, spark.createDataFrame([], GRID), *names).count() == 0
