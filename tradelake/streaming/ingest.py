"""Incremental ingest: keep the trade table current as responses land.

Landed responses are read as a file stream with a declared schema and
processed in micro-batches (``foreachBatch``). Each batch

1. records the envelope metadata of responses not seen before (landed copies
   are skipped) in ``state/meta``;
2. works out again the current complete fetch of every cell the batch touched, from
   all metadata seen so far, so an older fetch landing after a newer one
   changes nothing;
3. keeps in ``state/items`` the parsed items of the touched cells' current fetches and of
   those that may still become current, and lets go of the items of outranked fetches,
   so polling a cell again and again does not make this table grow;
4. replaces the touched cells' rows in ``trades``, ``quarantine`` and ``cell_totals``. A
   cell whose current fetch has no items gets a marker row, so a month can be emptied too.

A late page can lift an outranked fetch above the current one. Its earlier pages are then
parsed again from the landing folder, which is the only case that reads it a second time.
``state/meta`` keeps one short row for every response, by which copies and late pages are
recognised.

All tables are partitioned by deal month, and a batch reads and rewrites only its own
months. A month is staged as a whole next to its table before its partition is replaced. A
large month is written by several tasks. Every rewrite gives the same rows when a batch is
replayed, and a stage that a stop left complete is used as it is, so a restart after any
failure neither loses nor repeats rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.operators import fetches as FX
from tradelake.operators import trades as TR
from tradelake.plans.refresh import grid_cells
from tradelake.plans.workspace import path_exists
from tradelake.sources.responses import item_records, with_envelope
from tradelake.sources.tables import API_RESPONSES, TRADES, spread

CELL = ["request_code", "deal_month"]


@dataclass
class IngestPaths:
    root: str

    @property
    def meta(self):
        return f"{self.root}/state/meta"

    @property
    def items(self):
        return f"{self.root}/state/items"

    @property
    def trades(self):
        return f"{self.root}/trades"

    @property
    def quarantine(self):
        return f"{self.root}/quarantine"

    @property
    def cell_totals(self):
        return f"{self.root}/cell_totals"

    @property
    def checkpoint(self):
        return f"{self.root}/_checkpoint"


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """A state table, or None before its first write. Partition values are
    read back as text ('202301' stays a month label, not a number)."""
    if not path_exists(spark, path):
        return None
    df = spark.read.parquet(path)
    if "deal_month" in df.columns:
        df = df.withColumn("deal_month", F.col("deal_month").cast("string"))
    return df


def _overwrite_months(df: DataFrame, path: str) -> None:
    """Replace exactly the months present in ``df``. Small months share a writer and
    large ones get several, by the size of their rows."""
    (df.hint("rebalance", "deal_month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("deal_month").parquet(path))


def _delete(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


class IncrementalIngest:
    """The per-batch logic of the incremental ingest for one city's grid.

    ``landed`` reads all responses landed so far.
    """

    def __init__(self, spark: SparkSession, landed: DataFrame, codes: DataFrame, root: str, *, city: str = "서울특별시",
                 start_year: int = 2023, as_of: dt.date | str | None = None, missing_tag: str = "null_row",
                 bad_value: str = "null_row"):
        self.spark = spark
        self.landed = landed
        self.paths = IngestPaths(root.rstrip("/"))
        self.grid = grid_cells(codes, city, start_year, as_of or dt.date.today()).select(
            F.col("district_code").alias("request_code"), "deal_month", "district")
        self.missing_tag, self.bad_value = missing_tag, bad_value

    # -- state ---------------------------------------------------------------
    def _stored(self, path: str, months: list[str]) -> DataFrame | None:
        """The rows of the given months; only their folders are read."""
        df = _read_or_none(self.spark, path)
        return None if df is None else df.where(F.col("deal_month").isin(months))

    def _replace_months(self, rows: DataFrame, path: str, batch_id: int) -> None:
        """Make ``rows`` the only rows of their months. They may be derived from the
        table itself, so they are staged first."""
        if not path_exists(self.spark, path):
            _overwrite_months(rows, path)
            return
        stage = f"{self.paths.root}/_staging/{path.rsplit('/', 1)[-1]}/{batch_id}"
        if path_exists(self.spark, f"{stage}/_SUCCESS"):
            # An earlier run stopped while it replaced months; some may be missing now.
            _overwrite_months(self.spark.read.schema(rows.schema).parquet(stage), path)
            return
        rows.write.mode("overwrite").parquet(stage)
        _overwrite_months(self.spark.read.schema(rows.schema).parquet(stage), path)
        _delete(self.spark, stage)

    def _replace_cells(self, rows: DataFrame, path: str, touched: DataFrame, batch_id: int, months: list[str]) -> None:
        """Replace the rows of the touched cells, keeping those of their months' other cells."""
        old = self._stored(path, months)
        if old is not None:
            rows = old.join(touched, CELL, "left_anti").unionByName(rows)
        self._replace_months(rows, path, batch_id)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = spread(batch, "response_id")
        meta = (with_envelope(batch).withColumn("code", FX.cell_code(F.col("request_code")))
                .select(*FX.META_COLUMNS).dropDuplicates(["response_id"])
                .join(self.grid.select(F.col("request_code").alias("code"), "deal_month"), ["code", "deal_month"],
                      "left_semi")
                .persist(StorageLevel.MEMORY_AND_DISK))
        # The deal months this batch lands responses for. They are bounded by
        # the grid's calendar span, and every state read below is pruned to them
        # (landed copies of a response share its month).
        months = sorted(r.deal_month for r in meta.select("deal_month").distinct().collect())
        try:
            if months:
                self._process(batch, meta, months, batch_id)
        finally:
            meta.unpersist()

    def _process(self, batch: DataFrame, meta: DataFrame, months: list[str], batch_id: int) -> None:
        seen = self._stored(self.paths.meta, months)
        meta = meta.withColumn("batch_id", F.lit(batch_id).cast("long"))
        if seen is not None:
            # A replayed batch finds its own rows here, and writes them again.
            seen = seen.where(F.col("batch_id") < batch_id)
            meta = seen.unionByName(meta.join(seen.select("response_id"), "response_id", "left_anti"))
        self._replace_months(meta, self.paths.meta, batch_id)

        meta = self._stored(self.paths.meta, months)
        touched = meta.where(F.col("batch_id") == batch_id).select(F.col("code").alias("request_code"), "deal_month").distinct()
        meta = meta.join(touched.withColumnRenamed("request_code", "code"), ["code", "deal_month"], "left_semi")
        self._replace_cells(self._items(batch, meta, months, batch_id), self.paths.items, touched, batch_id, months)

        current = FX.current_fetches(meta).join(self.grid, CELL)
        pages = FX.fetch_pages(meta, current).select("response_id", *CELL, "district")
        # These items feed three outputs, so they are kept for the batch.
        items = self._stored(self.paths.items, months).join(pages, ["response_id", *CELL]).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._publish(items, touched, batch_id, months)
        finally:
            items.unpersist()

    def _items(self, batch: DataFrame, meta: DataFrame, months: list[str], batch_id: int) -> DataFrame:
        """The items of the cells' fetches that are current or may become so."""
        fetch = ["code", "deal_month", "fetch_id"]
        useful = meta.where("usable").join(FX.fetch_ranks(meta).where("not outranked"), fetch, "left_semi")
        new = useful.where(F.col("batch_id") == batch_id)
        parsed = _parsed(batch, new)
        stored = self._stored(self.paths.items, months)
        if stored is None:
            return parsed
        earlier = F.col("batch_id") < batch_id
        let_go = FX.fetch_ranks(meta.where(earlier)).where("outranked")
        held = useful.where(earlier).join(let_go, fetch, "left_anti")
        rows = stored.join(held.select("response_id"), "response_id", "left_semi").unionByName(parsed)
        risen = useful.where(earlier).join(let_go, fetch, "left_semi")
        if risen.isEmpty():
            return rows
        return rows.unionByName(_parsed(self.landed.where(F.col("deal_month").isin(months)), risen))

    def _publish(self, items: DataFrame, touched: DataFrame, batch_id: int, months: list[str]) -> None:
        """Replace the touched cells' rows in the three result tables."""
        markers = touched.join(self.grid, CELL)
        rows = _with_cell(apply_policies_keyed(items, self.missing_tag, self.bad_value))
        marker_rows = markers.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in TRADES.fields
                                       if f.name != "district"], "district", *CELL)
        trades = (rows.withColumn("is_marker", F.lit(False))
                  .unionByName(marker_rows.withColumn("is_marker", F.lit(True))))
        self._replace_cells(trades, self.paths.trades, touched, batch_id, months)

        bad = items.where(F.col("parse_status") != "ok").select(
            "response_id", "item_no", *CELL, "parse_status", "field", "item_xml", F.lit(False).alias("is_marker"))
        bad_markers = touched.select(F.lit(None).cast("long").alias("response_id"),
                                     F.lit(None).cast("int").alias("item_no"), *CELL,
                                     *[F.lit(None).cast("string").alias(c) for c in
                                       ("parse_status", "field", "item_xml")], F.lit(True).alias("is_marker"))
        self._replace_cells(bad.unionByName(bad_markers), self.paths.quarantine, touched, batch_id, months)

        totals = (rows.where(F.col("deal_date").isNotNull())
                  .groupBy(*CELL, "district", F.trunc("deal_date", "month").alias("month"))
                  .agg(F.count("*").alias("n"), F.sum("amount").alias("total"))
                  .withColumn("is_marker", F.lit(False)))
        total_markers = touched.select(*CELL, F.lit(None).cast("string").alias("district"),
                                       F.lit(None).cast("date").alias("month"), F.lit(None).cast("long").alias("n"),
                                       F.lit(None).cast("long").alias("total"), F.lit(True).alias("is_marker"))
        self._replace_cells(totals.unionByName(total_markers), self.paths.cell_totals, touched, batch_id, months)

    # -- results -------------------------------------------------------------
    def trades(self) -> DataFrame:
        df = _read_or_none(self.spark, self.paths.trades)
        if df is None:
            return self.spark.createDataFrame([], TRADES)
        return df.where(~F.col("is_marker")).select(*[F.col(f.name).cast(f.dataType) for f in TRADES.fields])

    def quarantine(self) -> DataFrame:
        """Current items of the grid's cells that failed parsing."""
        df = _read_or_none(self.spark, self.paths.quarantine)
        if df is None:
            return self.spark.createDataFrame(
                [], "response_id bigint, item_no int, request_code string, deal_month string, "
                    "parse_status string, field string, item_xml string")
        return df.where(~F.col("is_marker")).select(
            "response_id", "item_no", "request_code", "deal_month", "parse_status", "field", "item_xml")

    def district_totals(self) -> DataFrame:
        df = _read_or_none(self.spark, self.paths.cell_totals)
        if df is None:
            return self.spark.createDataFrame([], "district string, month date, n bigint, total bigint")
        return (df.where(~F.col("is_marker")).groupBy("district", "month")
                .agg(F.sum("n").cast("long").alias("n"), F.sum("total").cast("long").alias("total")))


def _parsed(responses: DataFrame, wanted: DataFrame) -> DataFrame:
    """The typed items of the wanted responses, one copy of each."""
    bodies = (responses.select("response_id", "body")
              .join(wanted.select("response_id", F.col("code").alias("request_code"), "deal_month"), "response_id")
              .dropDuplicates(["response_id"]))
    items = TR.with_parse_status(item_records(bodies, keep=["response_id", *CELL], with_xml=True))
    # the raw element text is kept only where the quarantine needs it
    return items.select("response_id", "item_no", *CELL, "parse_status", "field",
                        F.when(F.col("parse_status") != "ok", F.col("item_xml")).alias("item_xml"),
                        *TR.typed_columns(F.lit(True)))


def apply_policies_keyed(rows: DataFrame, missing_tag: str, bad_value: str) -> DataFrame:
    """Like ``refresh.apply_policies`` but keeping the cell keys."""
    status = F.col("parse_status")
    keep = F.lit(True)
    if missing_tag == "drop":
        keep = keep & (status != "missing_tag")
    if bad_value == "drop":
        keep = keep & (status != "bad_value")
    ok = status == "ok"
    typed = [F.when(ok, F.col(c)).alias(c) for c in TR.TYPED_COLUMNS]
    return rows.where(keep).select(*CELL, "district", *typed)


def _with_cell(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in TRADES.fields], *CELL)


def run_incremental_ingest(spark: SparkSession, landing_path: str, codes: DataFrame, root: str, *,
                           city: str = "서울특별시", start_year: int = 2023, as_of=None,
                           max_files_per_trigger: int | None = None, file_glob: str | None = None,
                           checkpoint: str | None = None) -> IncrementalIngest:
    """Process every response file landed in the folder ``landing_path`` so
    far (only names matching ``file_glob`` when given), then stop.

    Reuses the checkpoint under ``root`` (or ``checkpoint``), so a later call
    continues where the previous one stopped.
    """
    named = {"pathGlobFilter": file_glob} if file_glob else {}
    ingest = IncrementalIngest(spark, spark.read.schema(API_RESPONSES).options(**named).parquet(landing_path), codes, root,
                               city=city, start_year=start_year, as_of=as_of)
    reader = spark.readStream.schema(API_RESPONSES).options(**named)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(landing_path)
    query = (stream.writeStream
             .foreachBatch(ingest.process)
             .option("checkpointLocation", checkpoint or ingest.paths.checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return ingest
