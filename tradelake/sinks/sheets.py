"""Spreadsheet sinks: cleaned tabs as headed CSV files, query results as tabs.

A *grid store* is a Parquet dataset in the grid layout (``sheet_id, tab,
tab_no, row_no, cells``) partitioned by sheet and tab, so replacing one tab
is a dynamic partition overwrite that leaves every other tab alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.cells import as_text, csv_field
from tradelake.operators.grids import chosen_tab, sheet_rows
from tradelake.operators.ordering import global_row_number
from tradelake.sources.tables import SHEET_GRIDS


def write_sheet_csvs(grids: DataFrame, target: str, *, tab: str | None = None, header_line: int = 2,
                     remove_dollar_comma: bool = True, rate_to_float: bool = True,
                     failures_path: str | None = None) -> DataFrame:
    """Write the cleaned chosen tab of every sheet as one headed UTF-8 CSV.

    Files land in ``<target>/sheet_id=<id>/``. Sheets that fail (ragged rows
    or unreadable percentages) get no file; they are written to
    ``failures_path`` with the reason when one is given. Returns the cleaned
    data rows of the sheets that were written.
    """
    rows, failures = sheet_rows(grids, tab, header_line, remove_dollar_comma, rate_to_float)
    rows = rows.drop("header")
    if failures_path is not None:
        failures.write.mode("overwrite").parquet(failures_path)
    headers = (chosen_tab(grids, tab).where(F.col("row_no") == header_line)
               .join(failures.select("sheet_id"), "sheet_id", "left_anti")
               .select("sheet_id", "row_no", "cells"))
    line = F.concat_ws(",", F.transform("cells", lambda c: csv_field(c)))
    lines = headers.unionByName(rows).select("sheet_id", "row_no", line.alias("value"))
    # One text value per sheet, its lines in row order: the file's content then
    # does not depend on how tasks split the rows. A tab is bounded by the
    # spreadsheet's own size limit, so one sheet per value is safe.
    ordered = F.array_sort(F.collect_list(F.struct("row_no", "value")))
    text = F.concat_ws("\n", F.transform(ordered, lambda x: x["value"]))
    (lines.groupBy("sheet_id").agg(text.alias("value"))
     .write.mode("overwrite").partitionBy("sheet_id").option("encoding", "UTF-8").text(target))
    return rows


def result_to_grid(result: DataFrame, sheet_id: str, tab: str, order_by: list | None = None) -> DataFrame:
    """Lay a query result out as a tab: row 1 the column names, then one row
    per result row as text cells (NULL as '', dates 'yyyy-MM-dd',
    timestamps 'yyyy-MM-dd HH:mm:ss')."""
    cells = F.array(*[F.coalesce(as_text(F.col(f"`{f.name}`"), f.dataType.simpleString()), F.lit(""))
                      for f in result.schema.fields])
    order = order_by or [F.col(f"`{result.columns[0]}`").asc_nulls_first()]
    numbered = global_row_number(result, order, "_seq")
    body = numbered.select((F.col("_seq") + 1).cast("long").alias("row_no"), cells.alias("cells"))
    spark = result.sparkSession
    header = spark.range(1).select(F.lit(1).cast("long").alias("row_no"),
                                   F.array(*[F.lit(c) for c in result.columns]).alias("cells"))
    return (header.unionByName(body)
            .select(F.lit(sheet_id).alias("sheet_id"), F.lit(tab).alias("tab"), F.lit(1).alias("tab_no"),
                    "row_no", "cells"))


def replace_tab(spark: SparkSession, grid: DataFrame, store: str) -> None:
    """Replace the tabs present in ``grid`` within the grid store; the tabs'
    old rows are all removed, other tabs are untouched."""
    (grid.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("sheet_id", "tab").parquet(store))


def read_tab(spark: SparkSession, store: str, sheet_id: str, tab: str) -> DataFrame:
    return (spark.read.schema(SHEET_GRIDS).parquet(store)
            .where((F.col("sheet_id") == sheet_id) & (F.col("tab") == tab))
            .select("sheet_id", "tab", F.col("tab_no").cast("int"), F.col("row_no").cast("long"), "cells"))
