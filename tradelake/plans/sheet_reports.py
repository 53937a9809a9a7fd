"""District reports kept in spreadsheets, as one typed warehouse table.

A report may stand in any tab and start on any row; its header row tells where. Rows
are read one by one, so a row with a typing error is set aside with the reason while
the rest of its sheet is loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.parsing import parse_decimal, parse_whole, strip_space
from tradelake.operators.grids import clean_cells, rows_below
from tradelake.plans.catalog import replace_with
from tradelake.plans.workspace import materialized


def parse_month(c):
    """First day of a month written as 'yyyy-MM'; NULL if it is not one."""
    t = strip_space(c)
    return F.when(t.rlike("^[0-9]{4}-[0-9]{2}$") & ~t.startswith("0000"), F.try_to_date(F.concat(t, F.lit("-01")), "yyyy-MM-dd"))


#: The report's columns in the order of its header; None keeps the cell's text.
REPORT = {
    "district": None,
    "month": parse_month,
    "deals": lambda c: parse_whole(c, "long"),
    "avg_price": parse_decimal,
    "change_rate": parse_decimal,
    "note": None,
}


def report_rows(grids: DataFrame, columns: dict = REPORT) -> DataFrame:
    """Every data row of the tabs that hold a report, typed, with its ``cells`` and a
    ``reason`` where it cannot be loaded: ``cell_count`` or the first unreadable column.

    Money signs are removed and percentages become fractions. A missing cell counts as
    empty, and an empty cell gives NULL in typed columns.
    """
    cells = F.transform("cells", lambda c: F.coalesce(c, F.lit("")))
    rows = rows_below(grids, list(columns)).withColumn("_clean", clean_cells(cells))
    values, reason = [], F.when(F.col("cells").isNull() | (F.size("cells") != len(columns)), "cell_count")
    for i, (name, parse) in enumerate(columns.items()):
        text = F.get("_clean", F.lit(i))
        values.append((parse(text) if parse else text).alias(name))
        if parse:
            reason = reason.when((strip_space(text) != "") & parse(text).isNull(), name)
    return rows.select("sheet_id", "tab_no", "row_no", *values, "cells", reason.alias("reason"))


def load_reports(spark: SparkSession, grids: DataFrame, table: str, rejected: str) -> DataFrame:
    """Replace ``table`` by the readable report rows and ``rejected`` by the others, as
    they were typed in; returns the table."""
    rows = materialized(report_rows(grids), "report-rows")
    replace_with(spark, rows.where("reason is not null").select("sheet_id", "tab_no", "row_no", "cells", "reason"), rejected)
    replace_with(spark, rows.where("reason is null").drop("cells", "reason"), table)
    return spark.table(table)
