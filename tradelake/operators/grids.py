"""Exported spreadsheet grids: header lookup, header-keyed rows, cell cleaning.

A grid table holds one row per spreadsheet row: ``sheet_id, tab, tab_no,
row_no, cells``. A tab may start with a few preamble rows, then a header row,
then data rows in which the header can repeat. The header of each sheet is
found with a join on (sheet_id, tab_no), not a window, so one very large
sheet is split across tasks (adaptive skew-join handling) instead of sorted
in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.cells import bad_percent, clean_cell


def chosen_tab(grids: DataFrame, tab: str | None = None) -> DataFrame:
    """Rows of the chosen tab of each sheet: tab_no 1 when ``tab`` is None,
    else the tab whose title equals ``tab`` exactly."""
    if tab is None:
        return grids.where(F.col("tab_no") == 1)
    return grids.where(F.col("tab") == F.lit(tab))


def with_header(grids: DataFrame, tab: str | None = None, header_line: int = 1) -> DataFrame:
    """Rows after the header line of the chosen tab, with the header cells.

    Sheets without that tab or line give no rows. Adds ``header``; rows equal
    to the header (repeated headers) are kept here and flagged ``is_header``.
    """
    rows = chosen_tab(grids, tab).where(F.col("row_no") >= header_line)
    headers = rows.where(F.col("row_no") == header_line).select(
        "sheet_id", "tab_no", F.col("cells").alias("header"))
    body = rows.where(F.col("row_no") > header_line)
    return (body.join(headers, ["sheet_id", "tab_no"])
            .withColumn("is_header", F.col("cells") == F.col("header")))


def rows_below(grids: DataFrame, header: list[str]) -> DataFrame:
    """The rows below the first row equal to ``header`` in every tab that has one,
    without repeats of it."""
    is_header = F.col("cells") == F.array(*map(F.lit, header))
    first = grids.where(is_header).groupBy("sheet_id", "tab_no").agg(F.min("row_no").alias("_header_row"))
    return (grids.where(~is_header | F.col("cells").isNull()).join(first, ["sheet_id", "tab_no"])
            .where("row_no > _header_row").drop("_header_row"))


def keyed_values(header: Column, cells: Column) -> Column:
    """Map from header text to the cell at the same position.

    Positions past the row's end give NULL, cells past the header's end are
    dropped, a NULL header text is skipped and for a repeated header text
    the later position wins.
    """
    entries = F.transform(header, lambda k, i: F.struct(k.alias("k"), F.get(cells, i).alias("v"), i.alias("i")))
    last = F.filter(entries, lambda e: e["k"].isNotNull()
                    & ~F.array_contains(F.slice(header, e["i"] + 2, F.size(header) + 1), e["k"]))
    return F.map_from_entries(F.transform(last, lambda e: F.struct(e["k"], e["v"])))


def grid_to_table(grids: DataFrame, tab: str | None = None, header_line: int = 1) -> DataFrame:
    """Data rows of one tab of every sheet, keyed by the header's names.

    Repeated header rows are dropped, compared before any cleaning.
    Columns: sheet_id, row_no, values (map<string,string>).
    """
    rows = with_header(grids, tab, header_line).where(~F.col("is_header"))
    return rows.select("sheet_id", "row_no", keyed_values(F.col("header"), F.col("cells")).alias("values"))


def clean_cells(cells: Column, remove_dollar_comma: bool = True, rate_to_float: bool = True) -> Column:
    return F.transform(cells, lambda c: clean_cell(c, remove_dollar_comma, rate_to_float))


def bad_cells(cells: Column, remove_dollar_comma: bool = True) -> Column:
    """True when some '%' cell, after currency cleaning, is not a number."""
    stripped = F.transform(cells, lambda c: clean_cell(c, remove_dollar_comma, False))
    return F.exists(stripped, bad_percent)


def clean_grid(grids: DataFrame) -> DataFrame:
    """Every grid row with money and percent cells cleaned and a ``bad`` flag."""
    return grids.select("sheet_id", "tab_no", "row_no", clean_cells(F.col("cells")).alias("cells"),
                        bad_cells(F.col("cells")).alias("bad"))


def sheet_rows(grids: DataFrame, tab: str | None = None, header_line: int = 2, remove_dollar_comma: bool = True,
               rate_to_float: bool = True) -> tuple[DataFrame, DataFrame]:
    """Cleaned data rows of each sheet's chosen tab, and the sheets that fail.

    A sheet fails when a data row's cell count differs from the header's, or
    (with ``rate_to_float``) a '%' cell does not read as a number. Returns
    ``(rows, failures)``: rows of passing sheets with ``sheet_id, row_no,
    header, cells`` and failures with ``sheet_id, reason``.
    """
    data = with_header(grids, tab, header_line).where(~F.col("is_header"))
    ragged = F.size("cells") != F.size("header")
    bad = bad_cells(F.col("cells"), remove_dollar_comma) if rate_to_float else F.lit(False)
    flagged = data.select("sheet_id", "row_no", "header", "cells", ragged.alias("_ragged"), bad.alias("_bad"))
    failures = (flagged.groupBy("sheet_id")
                .agg(F.max("_ragged").alias("ragged"), F.max("_bad").alias("bad"))
                .where(F.col("ragged") | F.col("bad"))
                .select("sheet_id", F.when(F.col("ragged"), "ragged_row").otherwise("bad_percent").alias("reason")))
    ok = (flagged.join(failures.select("sheet_id"), "sheet_id", "left_anti")
          .select("sheet_id", "row_no", "header",
                  clean_cells(F.col("cells"), remove_dollar_comma, rate_to_float).alias("cells")))
    return ok, failures
