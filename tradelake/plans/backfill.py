"""Rebuilding dated snapshots of days on which no export ran.

A snapshot holds the trade table as it would have stood that day, so only responses
landed by then count. What a fetch amounts to changes only on days when one of its
responses lands. Each such *state* is judged once, on the responses' metadata, and holds
until the next one. The bodies that any snapshot needs are then parsed once for all
snapshots, each item carrying the days it belongs to.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelake.operators import fetches as FX
from tradelake.operators import trades as TR
from tradelake.plans.refresh import apply_policies, grid_cells, responses_of
from tradelake.plans.workspace import materialized
from tradelake.sinks.files import write_csv_snapshot

#: Snapshots written at the same time.
WRITERS = 4


def fetch_states(meta: DataFrame, days: list[dt.date]) -> DataFrame:
    """``meta`` with a row for every state of its fetch that a response is part of.

    ``fetch_id`` becomes a struct of the fetch and ``since``, the number of the first
    day in ``days`` on which the state held. Responses landed after the last day drop out.
    """
    landed = F.to_date("landed_at")
    since = F.size(F.filter(F.array(*map(F.lit, days)), lambda d: d < landed))
    rows = meta.withColumn("since", since).where(F.col("since") < len(days))
    states = rows.select("fetch_id", F.col("since").alias("state")).distinct()
    return (rows.join(states, "fetch_id").where("since <= state")
            .withColumn("fetch_id", F.struct("fetch_id", F.col("state").alias("since"))).drop("since", "state"))


def current_by_day(states: DataFrame, days: list[dt.date]) -> DataFrame:
    """The current fetch of every cell on every day, by the day's number.

    Columns: request_code, deal_month, day, fetch_id (a state) and pages.
    """
    following = F.lead("fetch_id.since", 1, len(days)).over(Window.partitionBy("fetch_id.fetch_id").orderBy("fetch_id.since"))
    held = (FX.fetch_status(states).withColumn("until", following).where("complete")
            .withColumn("day", F.explode(F.sequence("fetch_id.since", F.col("until") - 1))))
    best = held.groupBy("code", "deal_month", "day").agg(
        F.max_by(F.struct("fetch_id", "pages"), F.struct("fetched_at", "fetch_id.fetch_id")).alias("b"))
    return best.select(F.col("code").alias("request_code"), "deal_month", "day", "b.*")


def backfill_snapshots(spark: SparkSession, responses: DataFrame, codes: DataFrame, days: list[dt.date], *, snapshot_root: str,
                       city: str, start_year: int, missing_tag: str = "null_row", bad_value: str = "null_row") -> DataFrame:
    """Write one headerless CSV snapshot below ``snapshot_root`` for each of ``days``,
    replacing an earlier one of that day; returns their rows with ``snapshot_date``.

    A snapshot covers the months up to its own and has the rows of a full refresh over
    what had landed by the end of its day. A day without rows gets no snapshot.
    """
    days = sorted(set(days))
    grid = grid_cells(codes, city, start_year, days[-1])
    responses = responses_of(responses, grid)
    states = fetch_states(materialized(FX.response_meta(responses), "backfill-meta"), days)
    month = F.element_at(F.array(*(F.lit(f"{d:%Y%m}") for d in days)), F.col("day") + 1)
    cells = grid.select(F.col("district_code").alias("request_code"), "deal_month", "district")
    current = current_by_day(states, days).where(F.col("deal_month") <= month).join(cells, ["request_code", "deal_month"])
    pages = (FX.fetch_pages(states, current).groupBy("response_id", "district")
             .agg(F.collect_list("day").alias("days")))
    items = TR.with_parse_status(FX.items_of_pages(responses, pages, keep=["district", "days"]))
    typed = items.select("parse_status", "district", "days", *TR.typed_columns(F.lit(True)))
    rows = materialized(apply_policies(typed, missing_tag, bad_value, keep=["days"]), "backfill-rows")

    def write(day: int) -> None:
        write_csv_snapshot(rows.where(F.array_contains("days", day)).drop("days"), snapshot_root, days[day])

    filled = [r[0] for r in rows.select(F.explode("days")).distinct().collect()]
    with ThreadPoolExecutor(WRITERS) as pool:
        list(pool.map(write, filled))
    date = F.element_at(F.array(*map(F.lit, days)), F.col("day") + 1)
    return (rows.withColumn("day", F.explode("days"))
            .select(date.alias("snapshot_date"), *(c for c in rows.columns if c != "days")))
