"""Named jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds the landed and warehouse tables as Parquet files named
after the tables (``api_responses.parquet``, ``ledger_trades.parquet`` ...).
Parameters default to the values of a standard run and can be overridden by
keyword. Jobs that write take an optional output folder; without one they
write into the session's run folder (see ``plans.workspace``).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.dates import reporting_end
from tradelake.operators import districts as D
from tradelake.operators import fetches as FX
from tradelake.operators import keyed as K
from tradelake.operators import series as S
from tradelake.operators import stats as ST
from tradelake.operators import trades as TR
from tradelake.sources.responses import CANCEL_TAGS
from tradelake.sources.tables import read_responses, read_table, spread

CITY = "서울특별시"  # Seoul, the city the ingest covers by default
START_YEAR = 2023
AS_OF = dt.date(2027, 1, 8)
ESTIMATES_FROM = "2026-01-01"
CHART_APARTMENT = "두산"
CHART_FROM = "2024-01-01"
CHART_TO = "2024-12-31"


# ---------------------------------------------------------------- price charts

def price_series(spark: SparkSession, tables_dir: str, apartment: str = CHART_APARTMENT,
                 from_date=CHART_FROM, to_date=CHART_TO) -> DataFrame:
    """Sale dates and prices of one apartment over a date range, in order."""
    return S.price_series(read_table(spark, tables_dir, "ledger_trades"), apartment, from_date, to_date)


def price_chart(spark: SparkSession, tables_dir: str, apartment: str = CHART_APARTMENT,
                from_date=CHART_FROM, to_date=CHART_TO) -> DataFrame:
    """One row of parallel date and price arrays for one apartment."""
    return S.price_chart(read_table(spark, tables_dir, "ledger_trades"), apartment, from_date, to_date)


def series_arrays(spark: SparkSession, tables_dir: str, from_date=CHART_FROM, to_date=CHART_TO) -> DataFrame:
    """Chart arrays for every apartment name at once."""
    return S.series_arrays(read_table(spark, tables_dir, "ledger_trades"), from_date, to_date)


def rows_to_json(spark: SparkSession, tables_dir: str, apartment: str = CHART_APARTMENT,
                 from_date=CHART_FROM, to_date=CHART_TO) -> DataFrame:
    """Price-series rows as numbered JSON objects, as the chart endpoint serves them."""
    rows = S.sales_in_range(read_table(spark, tables_dir, "ledger_trades"), from_date, to_date, apartment)
    return S.rows_to_json(rows.select("deal_date", "amount"))


# ---------------------------------------------------------------- statistics

def district_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale count and total price per district of the published table."""
    return ST.district_totals(read_table(spark, tables_dir, "ledger_trades"))


def monthly_district_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly count and exact median prices per district code."""
    return ST.monthly_district_prices(read_table(spark, tables_dir, "ledger_trades"))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartile, median and 90th percentile price per district."""
    return ST.approx_price_quantiles(read_table(spark, tables_dir, "ledger_trades"))


def approx_distinct_complexes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of apartment complexes traded per district code."""
    return ST.approx_distinct_complexes(read_table(spark, tables_dir, "ledger_trades"))


def price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly price level of each district, the mix of complexes held constant."""
    from tradelake.operators.price_index import price_index as levels
    return levels(read_table(spark, tables_dir, "ledger_trades"))


def price_estimates(spark: SparkSession, tables_dir: str, split_date=ESTIMATES_FROM) -> DataFrame:
    """An expected price for every sale from ``split_date`` on, learned from earlier sales."""
    from tradelake.operators.estimates import price_estimates as estimates
    return estimates(read_table(spark, tables_dir, "ledger_trades"), split_date).select(
        "deal_id", "deal_date", "district_code", "dong", "apartment", "area_m2", "floor_no", "amount", "estimate")


def area_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly median price per square metre of every city, district and neighbourhood."""
    from tradelake.operators.areas import area_prices as prices
    return prices(read_table(spark, tables_dir, "ledger_trades"), read_table(spark, tables_dir, "area_codes"))


# ---------------------------------------------------------------- districts

def district_dimension(spark: SparkSession, tables_dir: str, city: str = CITY) -> DataFrame:
    """District codes of a city with their names, from the area-code registry."""
    return D.district_dimension(read_table(spark, tables_dir, "area_codes"), city)


def request_grid(spark: SparkSession, tables_dir: str, city: str = CITY, start_year: int = START_YEAR,
                 as_of=AS_OF) -> DataFrame:
    """Every (district, month) request one full run makes."""
    return D.request_grid(district_dimension(spark, tables_dir, city), start_year, as_of)


# ---------------------------------------------------------------- landed responses

def _responses(spark, tables_dir):
    return read_responses(spark, tables_dir)


def _single_responses(spark, tables_dir):
    """The landed responses without copies, spread over all cores for parsing."""
    return spread(FX.without_copies(read_table(spark, tables_dir, "api_responses")), "response_id")


def _kept(meta: DataFrame) -> DataFrame:
    """Per-response metadata (no bodies) read by more than one branch of a
    job: cached so that every envelope is parsed once."""
    return meta.persist(StorageLevel.MEMORY_AND_DISK)


def current_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest complete fetch of every district and month."""
    return FX.current_fetches(FX.response_meta(_responses(spark, tables_dir)))


def ok_responses(spark: SparkSession, tables_dir: str, failures_dir: str | None = None) -> DataFrame:
    """Responses with HTTP status 200; the others are written to a failure table."""
    from tradelake.plans.workspace import new_dir
    ok, failed = FX.split_by_status(_single_responses(spark, tables_dir))
    failed.write.mode("overwrite").parquet(failures_dir or new_dir(spark, "failed_responses"))
    return ok.select("response_id", "fetch_id", "request_code", "deal_month", "page", "fetched_at", "body")


def fetch_failure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed response that yields no usable data, with the reason."""
    return FX.failed_responses(FX.response_meta(_responses(spark, tables_dir)))


def xml_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per item of every usable response, with the raw tag texts."""
    return FX.usable_items(_single_responses(spark, tables_dir))


def parse_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable item typed into a trade record with its parse status."""
    return TR.parse_trades(FX.usable_items(_single_responses(spark, tables_dir)))


def quarantine_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current items that fail parsing, with the deciding field and raw item."""
    items = FX.current_items(_responses(spark, tables_dir), with_xml=True)
    staged = TR.with_parse_status(items)
    return staged.where(F.col("parse_status") != "ok").select(
        "response_id", "item_no", "request_code", "deal_month", "parse_status", "field", "item_xml")


def cancelled_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current sales flagged as cancelled, with the cancellation date."""
    items = FX.current_items(_responses(spark, tables_dir), extra_tags=CANCEL_TAGS)
    flagged = items.where(TR.is_cancelled(F.col("cancel_flag_txt")))
    typed = TR.parse_trades(flagged, keep=["response_id", "item_no", "request_code", "deal_month",
                                           "cancel_date_txt"])
    return typed.select("response_id", "item_no", "request_code", "deal_month", "deal_date", "amount",
                        "apartment", TR.cancel_date(F.col("cancel_date_txt")).alias("cancel_date"))


def parse_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed, incomplete and unparseable current items per district and month."""
    responses = _responses(spark, tables_dir)
    meta = _kept(FX.response_meta(responses))
    cells = FX.current_fetches(meta).select("request_code", "deal_month")
    items = TR.with_parse_status(FX.current_items(responses, meta=meta))
    counts = items.groupBy("request_code", "deal_month").agg(
        *[F.count_if(F.col("parse_status") == s).alias(s) for s in TR.STATUSES])
    out = cells.join(counts, ["request_code", "deal_month"], "left").na.fill(0, TR.STATUSES)
    return out.select("request_code", "deal_month",
                      (F.col("ok") + F.col("missing_tag") + F.col("bad_value")).alias("items"),
                      *TR.STATUSES)


def duplicate_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items listed more than once within the same current fetch."""
    items = FX.current_items(_responses(spark, tables_dir), tags=False)
    return FX.duplicate_items(items)


def fetch_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items added or removed between consecutive complete fetches of a cell."""
    return FX.fetch_changes(_responses(spark, tables_dir))


def missing_requests(spark: SparkSession, tables_dir: str, city: str = CITY, start_year: int = START_YEAR,
                     as_of=AS_OF) -> DataFrame:
    """Grid cells without a complete fetch, so they can be requested again."""
    grid = request_grid(spark, tables_dir, city, start_year, as_of)
    meta = _kept(FX.response_meta(_responses(spark, tables_dir)))
    current = FX.current_fetches(meta).select(F.col("request_code").alias("district_code"), "deal_month")
    attempts = FX.fetch_attempts(meta).withColumnRenamed("request_code", "district_code")
    missing = grid.join(current, ["district_code", "deal_month"], "left_anti")
    return (missing.join(attempts, ["district_code", "deal_month"], "left")
            .select("district_code", "deal_month", "district",
                    F.when(F.col("attempts").isNull(), "never_fetched").otherwise("incomplete").alias("reason"),
                    F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts")))


def stale_cells(spark: SparkSession, tables_dir: str, city: str = CITY, start_year: int = START_YEAR,
                as_of=AS_OF, report_days: int = 30) -> DataFrame:
    """Grid cells whose current fetch predates the end of the reporting window."""
    grid = request_grid(spark, tables_dir, city, start_year, as_of)
    current = FX.current_fetches(FX.response_meta(_responses(spark, tables_dir)))
    as_of_date = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    window_end = reporting_end(F.col("deal_month"), report_days)
    return (grid.join(current.withColumnRenamed("request_code", "district_code"), ["district_code", "deal_month"])
            .withColumn("window_end", window_end)
            .where((F.col("fetched_at") < F.col("window_end").cast("timestamp_ntz"))
                   & (F.col("window_end") <= F.lit(as_of_date)))
            .select("district_code", "deal_month", "district", "fetch_id", "fetched_at", "window_end"))


def landing_retention(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Move responses that newer complete fetches supersede to an archive table; returns
    those that stay. Both tables are in ``database``, or in a new one."""
    from tradelake.plans.retention import shrink_landing
    from tradelake.plans.workspace import ensure_database
    database = database or f"landing_{uuid.uuid4().hex[:12]}"
    ensure_database(spark, database)
    responses = FX.without_copies(read_table(spark, tables_dir, "api_responses"))
    return shrink_landing(spark, responses, f"{database}.api_responses", f"{database}.superseded_responses")


# ---------------------------------------------------------------- apartment complexes

def _current_sales(spark, tables_dir) -> DataFrame:
    """Current items that parse, with whether and when each sale was cancelled."""
    items = FX.current_items(_responses(spark, tables_dir), extra_tags=CANCEL_TAGS)
    typed = TR.parse_trades(items, keep=["response_id", "item_no", "cancel_flag_txt", "cancel_date_txt"])
    cancelled = F.coalesce(TR.is_cancelled(F.col("cancel_flag_txt")), F.lit(False))
    return typed.where("parse_status = 'ok'").select(
        "response_id", "item_no", *TR.TYPED_COLUMNS, cancelled.alias("cancelled"),
        F.when(cancelled, TR.cancel_date(F.col("cancel_date_txt"))).alias("cancel_date"))


def complex_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spelling of every apartment complex, with the complex's most used one."""
    from tradelake.operators.complexes import registry
    return registry(_current_sales(spark, tables_dir))


def record_high_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales above every earlier price of the same flat type, and whether they were
    cancelled later, a known sign of talked-up prices."""
    from tradelake.operators.complexes import record_highs
    from tradelake.plans.workspace import materialized
    return record_highs(materialized(_current_sales(spark, tables_dir), "current-sales")).select(
        "response_id", "item_no", "district_code", "apartment", "area_m2", "deal_date", "amount", "previous_high",
        "cancelled", "cancel_date")


# ---------------------------------------------------------------- warehouse table

def _ledger(spark, tables_dir):
    return read_table(spark, tables_dir, "ledger_trades")


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest row per deal_id of the warehouse trade table."""
    return K.latest_per_key(_ledger(spark, tables_dir), ["deal_id"], "revision")


def duplicate_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """deal_id values held by more than one row."""
    return K.duplicate_keys(_ledger(spark, tables_dir))


def upsert_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How merging the incoming batch would change the warehouse table."""
    return K.upsert_outcomes(_ledger(spark, tables_dir), read_table(spark, tables_dir, "incoming_trades"),
                             ["deal_id"], "revision")


# ---------------------------------------------------------------- files and exports

SNAPSHOT_DATE = "2027-01-08"


def csv_snapshot(spark: SparkSession, tables_dir: str, snapshot_date=SNAPSHOT_DATE, out_dir: str | None = None,
                 bom: bool = False) -> DataFrame:
    """Export the published trade table as a dated headerless CSV snapshot;
    returns the snapshot's records. A rerun on the same date replaces it."""
    from tradelake.plans.workspace import new_dir
    from tradelake.sinks.files import read_csv_snapshot, write_csv_snapshot
    root = out_dir or new_dir(spark, "snapshots")
    ledger = _ledger(spark, tables_dir)
    path = write_csv_snapshot(ledger, root, snapshot_date, bom=bom)
    return read_csv_snapshot(spark, path, ledger.columns).select("line")


def snapshot_with_bom(spark: SparkSession, tables_dir: str, snapshot_date=SNAPSHOT_DATE,
                      out_dir: str | None = None) -> DataFrame:
    """The dated CSV snapshot for spreadsheet programs that need a byte-order mark
    at the start of every file; returns its records and whether their file has one."""
    from tradelake.functions.cells import shortest_double_text
    from tradelake.plans.workspace import new_dir
    from tradelake.sinks.files import files_with_bom, read_csv_snapshot, write_csv_snapshot
    root = out_dir or new_dir(spark, "snapshots")
    ledger = _ledger(spark, tables_dir)
    plain = ledger.withColumn("area_m2", shortest_double_text(F.col("area_m2")))
    path = write_csv_snapshot(plain, root, snapshot_date, bom=True)
    return (read_csv_snapshot(spark, path, ledger.columns).join(files_with_bom(spark, path), "file_path")
            .select("line", "file_has_bom"))


def dataset_publish(spark: SparkSession, tables_dir: str, target: str | None = None,
                    replace: bool = False) -> DataFrame:
    """Copy the landed record files to a publishing location; returns the
    target read back."""
    from tradelake.plans.workspace import new_dir
    from tradelake.sinks.files import publish_dataset
    target = target or new_dir(spark, "published")
    publish_dataset(spark, {"record_files": read_table(spark, tables_dir, "record_files")}, target,
                    replace=replace)
    return spark.read.parquet(target).drop("input")


def jsonl_append(spark: SparkSession, tables_dir: str, path: str | None = None, times: int = 2) -> DataFrame:
    """Append the published trade rows to a JSON Lines dataset (twice by
    default, as a rerun would) and read the dataset back."""
    from tradelake.plans.workspace import new_dir
    from tradelake.sinks.files import append_jsonl, read_jsonl
    from tradelake.sources.tables import LEDGER_TRADES
    path = path or new_dir(spark, "jsonl")
    ledger = _ledger(spark, tables_dir)
    for _ in range(times):
        append_jsonl(ledger, path)
    return read_jsonl(spark, path, LEDGER_TRADES)


def file_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line count of every landed text file."""
    from tradelake.sources.record_files import file_line_counts as counts
    return counts(read_table(spark, tables_dir, "record_files"))


def record_files_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records of the landed JSON Lines files, flagging corrupt lines."""
    from tradelake.sources.record_files import records
    return records(read_table(spark, tables_dir, "record_files"))


# ---------------------------------------------------------------- spreadsheets

def grid_to_table(spark: SparkSession, tables_dir: str, tab: str | None = None, header_line: int = 2) -> DataFrame:
    """Data rows of one tab of every sheet, keyed by the header's names."""
    from tradelake.operators.grids import grid_to_table as to_table
    return to_table(read_table(spark, tables_dir, "sheet_grids"), tab, header_line)


def clean_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All sheet rows with money and percent cells cleaned."""
    from tradelake.operators.grids import clean_grid as clean
    return clean(read_table(spark, tables_dir, "sheet_grids"))


def sheet_to_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None, tab: str | None = None,
                 header_line: int = 2, remove_dollar_comma: bool = True, rate_to_float: bool = True) -> DataFrame:
    """Write the cleaned chosen tab of each sheet as a headed CSV; returns
    the rows written."""
    from tradelake.plans.workspace import new_dir
    from tradelake.sinks.sheets import write_sheet_csvs
    out = out_dir or new_dir(spark, "sheet_csv")
    rows = write_sheet_csvs(read_table(spark, tables_dir, "sheet_grids"), f"{out}/csv", tab=tab,
                            header_line=header_line, remove_dollar_comma=remove_dollar_comma,
                            rate_to_float=rate_to_float, failures_path=f"{out}/failed_sheets")
    return rows


def sheets_to_warehouse(spark: SparkSession, tables_dir: str, table: str = "analytics.district_reports") -> DataFrame:
    """Load the district reports among the exported sheets into a warehouse table.

    Rows that cannot be read go to ``<table>_rejected`` with the reason.
    """
    from tradelake.plans.sheet_reports import load_reports
    from tradelake.plans.workspace import ensure_database
    ensure_database(spark, table.split(".")[0])
    return load_reports(spark, read_table(spark, tables_dir, "sheet_grids"), table, f"{table}_rejected")


DISTRICT_TOTALS_SQL = ("SELECT district, count(*) AS n, sum(amount) AS total FROM ledger_trades "
                       "GROUP BY district")


def query_to_sheet(spark: SparkSession, tables_dir: str, store: str | None = None, sheet_id: str = "report",
                   tab: str = "district_totals", sql: str = DISTRICT_TOTALS_SQL) -> DataFrame:
    """Run a query over the tables and lay its result into a spreadsheet tab,
    replacing what the tab held; returns the tab's rows."""
    from tradelake.plans.workspace import new_dir
    from tradelake.sinks.sheets import read_tab, replace_tab, result_to_grid
    register_tables(spark, tables_dir)
    store = store or new_dir(spark, "grid_store")
    replace_tab(spark, result_to_grid(spark.sql(sql), sheet_id, tab), store)
    return read_tab(spark, store, sheet_id, tab)


# ---------------------------------------------------------------- warehouse views and summaries

def register_tables(spark: SparkSession, tables_dir: str,
                    names=("ledger_trades", "incoming_trades", "api_responses", "area_codes")) -> None:
    """Expose the given tables to SQL under their own names."""
    for name in names:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)


def pii_safe_view(spark: SparkSession, tables_dir: str, pii_fields=("REPORTER_EMAIL",),
                  view: str = "analytics.ledger_trades_public") -> DataFrame:
    """Publish a view of the warehouse trade table without personal data."""
    from tradelake.plans.loads import publish_safe_view
    from tradelake.plans.workspace import ensure_database
    from tradelake.sources.tables import table_path
    ensure_database(spark, view.split(".")[0])
    source = f"parquet.`{table_path(tables_dir, 'ledger_trades')}`"
    return publish_safe_view(spark, source, view, list(pii_fields))


def district_totals_spec():
    from tradelake.plans.summaries import SummarySpec
    return SummarySpec(
        schema="analytics", table="district_totals", main_sql=DISTRICT_TOTALS_SQL,
        input_check=[{"sql": "SELECT count(*) FROM ledger_trades", "count": 100},
                     {"sql": "SELECT count(DISTINCT district) FROM ledger_trades", "count": 25}],
        output_check=[{"sql": "SELECT count(*) FROM {schema}.temp_{table}", "op": "eq", "count": 73},
                      {"sql": "SELECT sum(n) FROM {schema}.temp_{table}", "count": 1}])


def summary_build(spark: SparkSession, tables_dir: str, spec=None) -> DataFrame:
    """Build a summary table into its staging twin."""
    from tradelake.plans.summaries import build
    register_tables(spark, tables_dir)
    return build(spark, spec or district_totals_spec())


def input_checks(spark: SparkSession, tables_dir: str, spec=None) -> DataFrame:
    """Evaluate a summary's input checks, stopping at the first failure."""
    from tradelake.plans.summaries import input_checks as run, report_frame
    register_tables(spark, tables_dir)
    return report_frame(spark, run(spark, spec or district_totals_spec()), with_op=False)


def output_checks(spark: SparkSession, tables_dir: str, spec=None) -> DataFrame:
    """Build a summary's staging table and evaluate its output checks."""
    from tradelake.plans.summaries import build, output_checks as run, report_frame
    spec = spec or district_totals_spec()
    register_tables(spark, tables_dir)
    build(spark, spec)
    return report_frame(spark, run(spark, spec))


def _live_or_empty(spark, name, schema: str) -> DataFrame:
    if spark.catalog.tableExists(name):
        return spark.table(name)
    return spark.createDataFrame([], schema)


def checked_publish(spark: SparkSession, tables_dir: str, spec=None) -> DataFrame:
    """Publish a summary only when all its checks pass; returns the live table."""
    from tradelake.plans.summaries import CheckFailed, publish
    spec = spec or district_totals_spec()
    register_tables(spark, tables_dir)
    try:
        publish(spark, spec)
    except CheckFailed:
        pass
    return _live_or_empty(spark, spec.live, "district string, n bigint, total bigint")


def totals_after_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale count and total price per district after the incoming batch is merged in,
    worked out from the totals before it and the rows that the batch changes."""
    from tradelake.operators.running_totals import after_upsert, totals
    from tradelake.plans.workspace import materialized
    stored = materialized(latest_per_key(spark, tables_dir), "stored-trades")
    after = after_upsert(totals(stored, ["district"], "amount"), stored, read_table(spark, tables_dir, "incoming_trades"),
                         ["deal_id"], "revision", ["district"], "amount")
    return after.select("district", "n", F.when(F.col("known") > 0, F.col("total")).alias("total"))


def summary_chain_specs():
    from tradelake.plans.summaries import SummarySpec
    return [
        SummarySpec(schema="analytics", table="district_totals", main_sql=DISTRICT_TOTALS_SQL,
                    input_check=[{"sql": "SELECT count(*) FROM ledger_trades", "count": 1}],
                    output_check=[{"sql": "SELECT count(*) FROM {schema}.temp_{table}", "count": 1}]),
        SummarySpec(schema="analytics", table="district_share",
                    main_sql="SELECT district, total, total / sum(total) OVER () AS share "
                             "FROM analytics.district_totals",
                    output_check=[{"sql": "SELECT count(*) FROM {schema}.temp_{table}", "count": 1}]),
    ]


def summary_chain(spark: SparkSession, tables_dir: str, specs=None) -> DataFrame:
    """Build the summary chain in order; returns the last table of the chain."""
    from tradelake.plans.summaries import CheckFailed, build_chain
    specs = specs or summary_chain_specs()
    register_tables(spark, tables_dir)
    try:
        build_chain(spark, specs)
    except CheckFailed:
        pass
    return _live_or_empty(spark, specs[-1].live, "district string, total bigint, share double")


# ---------------------------------------------------------------- ingest

def full_refresh(spark: SparkSession, tables_dir: str, city: str = CITY, start_year: int = START_YEAR,
                 as_of=AS_OF, allow_partial: bool = True, out_dir: str | None = None) -> DataFrame:
    """Rebuild, publish and snapshot a city's trade table from landed responses."""
    from tradelake.plans.refresh import full_refresh as run
    from tradelake.plans.workspace import new_dir
    result = run(spark, _responses(spark, tables_dir), read_table(spark, tables_dir, "area_codes"),
                 out_dir=out_dir or new_dir(spark, "full_refresh"), city=city, start_year=start_year,
                 as_of=as_of, allow_partial=allow_partial, missing_tag="null_row", bad_value="null_row")
    return spark.read.parquet(result.table_path)


def _api(spark, tables_dir, transport):
    """The given transport, or one that replays the recorded answers of ``api_replies``."""
    from tradelake.sources.fetch import recorded
    return transport or recorded(read_table(spark, tables_dir, "api_replies"))


def fetch_responses(spark: SparkSession, tables_dir: str, transport=None, city: str = CITY, start_year: int = START_YEAR,
                    as_of=AS_OF, num_rows: int = 10, out_dir: str | None = None) -> DataFrame:
    """Request every page of every district and month of a city, landing the responses
    and a list of the pages that no attempt got a usable answer for."""
    from tradelake.plans.workspace import new_dir
    from tradelake.sources.fetch import fetch_responses as fetch
    out = out_dir or new_dir(spark, "fetched")
    cells = request_grid(spark, tables_dir, city, start_year, as_of).withColumnRenamed("district_code", "request_code")
    fetched = fetch(cells, _api(spark, tables_dir, transport), f"{out}/landed", num_rows=num_rows)
    fetched.unanswered().write.mode("overwrite").parquet(f"{out}/unanswered")
    return fetched.responses


def daily_update(spark: SparkSession, tables_dir: str, transport=None, city: str = CITY, start_year: int = START_YEAR,
                 as_of=AS_OF, report_days: int = 30, num_rows: int = 10, allow_partial: bool = True,
                 out_dir: str | None = None) -> DataFrame:
    """Request a city's missing and still changing cells, then publish its trade table."""
    from tradelake.plans.update import daily_update as run
    from tradelake.plans.workspace import new_dir
    result = run(spark, read_table(spark, tables_dir, "api_responses"), read_table(spark, tables_dir, "area_codes"),
                 _api(spark, tables_dir, transport), out_dir=out_dir or new_dir(spark, "daily_update"), city=city,
                 start_year=start_year, as_of=as_of, report_days=report_days, num_rows=num_rows, allow_partial=allow_partial,
                 missing_tag="null_row", bad_value="null_row")
    return spark.read.parquet(result.table_path)


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    months = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    return [dt.date(m // 12, m % 12 + 1, 1) for m in months]


def snapshot_backfill(spark: SparkSession, tables_dir: str, days: list[dt.date] | None = None, city: str = CITY,
                      start_year: int = START_YEAR, out_dir: str | None = None) -> DataFrame:
    """Write the dated snapshots of past days (by default each month's first, since
    February of the start year), as the trade table would have stood then."""
    from tradelake.plans.backfill import backfill_snapshots
    from tradelake.plans.workspace import new_dir
    return backfill_snapshots(spark, _responses(spark, tables_dir), read_table(spark, tables_dir, "area_codes"),
                              days or month_starts(dt.date(start_year, 2, 1), AS_OF), city=city, start_year=start_year,
                              snapshot_root=f"{out_dir or new_dir(spark, 'backfill')}/snapshots")


def _ingest(spark, tables_dir, city, start_year, as_of, root):
    from tradelake.plans.workspace import checkpoint_dir, is_folder
    from tradelake.sources.tables import table_path
    from tradelake.streaming.ingest import run_incremental_ingest
    landed = table_path(tables_dir, "api_responses")
    # A file stream reads folders, so a table held in one file is picked out of its folder.
    folder, only = (landed, None) if is_folder(spark, landed) else landed.rsplit("/", 1)
    root = root or f"{checkpoint_dir(spark)}/incremental_ingest/{uuid.uuid4().hex}"
    return run_incremental_ingest(spark, folder, read_table(spark, tables_dir, "area_codes"), root,
                                  city=city, start_year=start_year, as_of=as_of,
                                  file_glob=only)


def incremental_ingest(spark: SparkSession, tables_dir: str, city: str = CITY, start_year: int = START_YEAR,
                       as_of=AS_OF, root: str | None = None) -> DataFrame:
    """Consume the landed responses as a stream and return the kept-current trade table."""
    return _ingest(spark, tables_dir, city, start_year, as_of, root).trades()


def incremental_district_totals(spark: SparkSession, tables_dir: str, city: str = CITY,
                                start_year: int = START_YEAR, as_of=AS_OF, root: str | None = None) -> DataFrame:
    """Monthly sale counts and totals per district, maintained by the stream."""
    return _ingest(spark, tables_dir, city, start_year, as_of, root).district_totals()


def incremental_quarantine(spark: SparkSession, tables_dir: str, city: str = CITY, start_year: int = START_YEAR,
                           as_of=AS_OF, root: str | None = None) -> DataFrame:
    """Items of the grid's current fetches that failed parsing, as the stream keeps them."""
    return _ingest(spark, tables_dir, city, start_year, as_of, root).quarantine()
