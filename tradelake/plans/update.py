"""Bringing a city's trade table up to date with as few requests as possible.

Only cells without a complete fetch are requested, and those whose current fetch is
older than the end of their reporting window, as sales may still have been reported or
cancelled since. The new responses land beside the earlier ones; the table then follows
from all of them, as in a full refresh.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.dates import reporting_end
from tradelake.operators import fetches as FX
from tradelake.plans.refresh import RefreshResult, full_refresh, grid_cells, responses_of
from tradelake.plans.workspace import materialized, path_exists
from tradelake.sources.fetch import Transport, as_landed, fetch_responses
from tradelake.sources.tables import LANDED_ANSWERS


def due_cells(grid: DataFrame, current: DataFrame, report_days: int) -> DataFrame:
    """(request_code, deal_month) of the grid's cells that have no current fetch, or one
    from before the end of their reporting window."""
    cells = grid.select(F.col("district_code").alias("request_code"), "deal_month")
    ends = reporting_end(F.col("deal_month"), report_days).cast("timestamp_ntz")
    return (cells.join(current.select("request_code", "deal_month", "fetched_at"), ["request_code", "deal_month"], "left")
            .where(F.col("fetched_at").isNull() | (F.col("fetched_at") < ends)).select("request_code", "deal_month"))


def daily_update(spark: SparkSession, responses: DataFrame, codes: DataFrame, transport: Transport, *, out_dir: str,
                 city: str, start_year: int, as_of: dt.date | str, report_days: int = 30, num_rows: int = 100,
                 retries: int = 12, **refresh) -> RefreshResult:
    """Request what is due and publish the trade table of ``city`` under ``out_dir``.

    New responses land in ``out_dir/landed``, where later runs find them, and pages
    without a usable answer are listed in ``out_dir/unanswered``. A cell whose new fetch
    stays incomplete keeps the items it had. ``refresh`` takes the other arguments of
    ``full_refresh``, which writes the table, its snapshot, the quarantine and the
    cells still missing.
    """
    out, landing = out_dir.rstrip("/"), f"{out_dir.rstrip('/')}/landed"
    if path_exists(spark, landing):
        earlier = spark.read.schema(LANDED_ANSWERS).parquet(f"{landing}/run-*/round=*")
        responses = responses.unionByName(as_landed(earlier))
    grid = grid_cells(codes, city, start_year, as_of)
    meta = materialized(FX.response_meta(responses_of(responses, grid)), "update-meta")
    due = materialized(due_cells(grid, FX.current_fetches(meta), report_days), "due-cells")
    latest = meta.agg(F.max("fetched_at").cast("string")).first()[0]
    if not due.isEmpty():
        fetched = fetch_responses(due, transport, landing, num_rows=num_rows, retries=retries, not_before=latest)
        fetched.unanswered().write.mode("overwrite").parquet(f"{out}/unanswered")
        responses = responses.unionByName(as_landed(fetched.responses))
    return full_refresh(spark, responses, codes, out_dir=out, city=city, start_year=start_year, as_of=as_of, **refresh)
