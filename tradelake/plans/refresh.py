"""Full refresh: rebuild a city's trade table from landed API responses.

Steps: districts of the city and the request grid; the current complete fetch
of every grid cell; the items of those fetches, parsed and typed once and
written to the checkpoint folder (so the XML is parsed a single time however
many outputs follow); a quarantine of items that fail parsing; a report of
grid cells without a complete fetch; then the trade table, overwritten, and a
headerless CSV snapshot named by the as-of date.

Policies for a defect kind (``missing_tag`` or ``bad_value``):
``null_row`` keeps the item with NULL in the ten typed columns, ``drop``
leaves it out, ``fail`` stops the run before anything is written.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.operators import districts as D
from tradelake.operators import fetches as FX
from tradelake.operators import trades as TR
from tradelake.plans.workspace import checkpoint_dir
from tradelake.sinks.files import write_csv_snapshot
from tradelake.sources.responses import cell_code
from tradelake.sources.tables import TRADES

POLICIES = ("null_row", "drop", "fail")


class RefreshRefused(RuntimeError):
    """The refresh stopped before overwriting the published table."""


@dataclass
class RefreshResult:
    table_path: str
    snapshot_path: str
    quarantine_path: str
    missing_cells_path: str


def grid_cells(codes: DataFrame, city: str, start_year: int, as_of) -> DataFrame:
    return D.request_grid(D.district_dimension(codes, city), start_year, as_of)


def responses_of(responses: DataFrame, grid: DataFrame) -> DataFrame:
    """The responses to requests of the grid's districts and months. Both lists are
    short, so others are left out where they are read, before any XML is parsed."""
    codes, months = ([r[0] for r in grid.select(c).distinct().collect()] for c in ("district_code", "deal_month"))
    return responses.where(F.col("deal_month").isin(months) & cell_code(F.col("request_code")).isin(codes))


def current_grid_fetches(meta: DataFrame, grid: DataFrame) -> DataFrame:
    """Current fetches of the grid's cells, with the district name."""
    cells = grid.select(F.col("district_code").alias("request_code"), "deal_month", "district")
    return FX.current_fetches(meta).join(cells, ["request_code", "deal_month"])


def parsed_items(responses: DataFrame, meta: DataFrame, current: DataFrame) -> DataFrame:
    """Items of the given current fetches with parse status, deciding field,
    raw item text and all ten typed values (not yet nulled)."""
    pages = FX.fetch_pages(meta, current)
    items = FX.items_of_pages(responses, pages, keep=["request_code", "deal_month", "fetch_id", "page",
                                                      "district"], with_xml=True)
    staged = TR.with_parse_status(items)
    return staged.select("response_id", "item_no", "request_code", "deal_month", "fetch_id", "district",
                         "parse_status", "field", "item_xml", *TR.typed_columns(F.lit(True)))


def apply_policies(items: DataFrame, missing_tag: str, bad_value: str, keep: list[str] | None = None) -> DataFrame:
    """Trade rows from parsed items under the two defect policies, with the columns
    ``keep`` of the items."""
    for p in (missing_tag, bad_value):
        if p not in POLICIES:
            raise ValueError(f"unknown policy {p!r}; use one of {POLICIES}")
    status = F.col("parse_status")
    stays = F.lit(True)
    if missing_tag == "drop":
        stays = stays & (status != "missing_tag")
    if bad_value == "drop":
        stays = stays & (status != "bad_value")
    ok = status == "ok"
    typed = [F.when(ok, F.col(c)).alias(c) for c in TR.TYPED_COLUMNS]
    rows = items.where(stays).select(*typed, "district", *(keep or []))
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in TRADES.fields], *(keep or []))


def full_refresh(spark: SparkSession, responses: DataFrame, codes: DataFrame, *, out_dir: str,
                 city: str = "서울특별시", start_year: int = 2023, as_of: dt.date | str | None = None,
                 allow_partial: bool = False, missing_tag: str = "null_row", bad_value: str = "fail",
                 bom: bool = False) -> RefreshResult:
    """Rebuild and publish the trade table of ``city`` under ``out_dir``.

    Writes ``out_dir/trades`` (overwritten), ``out_dir/snapshots/trades_<as_of>``,
    ``out_dir/quarantine`` and ``out_dir/missing_cells``. Refuses to overwrite
    when a grid cell lacks a complete fetch (unless ``allow_partial``), when a
    policy is ``fail`` and such an item exists, or when the result is empty.
    """
    as_of = as_of or dt.date.today()
    grid = grid_cells(codes, city, start_year, as_of)
    responses = responses_of(responses, grid)
    # per-response metadata (no bodies) feeds the fetch choice and the missing-cell
    # report; keeping it avoids parsing every envelope twice
    meta = FX.response_meta(responses).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _refresh(spark, responses, meta, grid, out_dir, as_of, allow_partial, missing_tag, bad_value, bom)
    finally:
        meta.unpersist()


def _refresh(spark, responses, meta, grid, out_dir, as_of, allow_partial, missing_tag, bad_value,
             bom) -> RefreshResult:
    current = current_grid_fetches(meta, grid)

    work = f"{checkpoint_dir(spark)}/full_refresh/{uuid.uuid4().hex}"
    parsed_items(responses, meta, current).write.parquet(f"{work}/items")
    items = spark.read.parquet(f"{work}/items")

    out = out_dir.rstrip("/")
    result = RefreshResult(f"{out}/trades", f"{out}/snapshots", f"{out}/quarantine", f"{out}/missing_cells")
    (items.where(F.col("parse_status") != "ok")
     .select("response_id", "item_no", "request_code", "deal_month", "parse_status", "field", "item_xml")
     .write.mode("overwrite").parquet(result.quarantine_path))

    for kind, policy in (("missing_tag", missing_tag), ("bad_value", bad_value)):
        if policy == "fail" and not items.where(F.col("parse_status") == kind).isEmpty():
            raise RefreshRefused(f"current items with {kind}; see {result.quarantine_path}")

    missing = grid.join(current.select(F.col("request_code").alias("district_code"), "deal_month"),
                        ["district_code", "deal_month"], "left_anti")
    missing.write.mode("overwrite").parquet(result.missing_cells_path)
    if not allow_partial and not spark.read.parquet(result.missing_cells_path).isEmpty():
        raise RefreshRefused(f"grid cells without a complete fetch; see {result.missing_cells_path}")

    # Everything is computed before the published table is touched.
    apply_policies(items, missing_tag, bad_value).write.parquet(f"{work}/trades")
    trades = spark.read.schema(TRADES).parquet(f"{work}/trades")
    if trades.isEmpty():
        raise RefreshRefused("refusing to publish an empty trade table")
    trades.write.mode("overwrite").parquet(result.table_path)
    result.snapshot_path = write_csv_snapshot(spark.read.parquet(result.table_path), result.snapshot_path, as_of,
                                              bom=bom)
    return result
