"""Declared schemas of the landed and warehouse tables, and a reader for them.

Every reader passes an explicit schema so that a scan never infers types and
column pruning reaches the Parquet files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

API_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("fetch_id", T.LongType()),
    T.StructField("request_code", T.StringType()),
    T.StructField("deal_month", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("num_rows", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# Responses as a fetching run lands them: which attempt they answer, and whether the
# page has to be requested again.
LANDED_ANSWERS = T.StructType([
    *API_RESPONSES.fields[:6],
    T.StructField("attempt", T.IntegerType()),
    *API_RESPONSES.fields[6:],
    T.StructField("retry", T.BooleanType()),
])

# Answers of the API that were recorded, one row for each request.
API_REPLIES = T.StructType([
    *API_RESPONSES.fields[2:5],
    T.StructField("attempt", T.IntegerType()),
    *API_RESPONSES.fields[8:],
])

AREA_CODES = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("is_exist", T.StringType()),
])

# The published warehouse trade table and the incoming batches share it.
LEDGER_TRADES = T.StructType([
    T.StructField("deal_id", T.LongType()),
    T.StructField("revision", T.IntegerType()),
    T.StructField("deal_date", T.DateType()),
    T.StructField("amount", T.LongType()),
    T.StructField("build_year", T.StringType()),
    T.StructField("road_name", T.StringType()),
    T.StructField("dong", T.StringType()),
    T.StructField("apartment", T.StringType()),
    T.StructField("area_m2", T.DoubleType()),
    T.StructField("lot_no", T.StringType()),
    T.StructField("district_code", T.IntegerType()),
    T.StructField("floor_no", T.IntegerType()),
    T.StructField("district", T.StringType()),
    T.StructField("reporter_email", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

# The trade table built from the API, in the column order of the export.
TRADES = T.StructType([
    T.StructField("deal_date", T.DateType()),
    T.StructField("amount", T.LongType()),
    T.StructField("build_year", T.StringType()),
    T.StructField("road_name", T.StringType()),
    T.StructField("dong", T.StringType()),
    T.StructField("apartment", T.StringType()),
    T.StructField("area_m2", T.DoubleType()),
    T.StructField("lot_no", T.StringType()),
    T.StructField("district_code", T.IntegerType()),
    T.StructField("floor_no", T.IntegerType()),
    T.StructField("district", T.StringType()),
])

SHEET_GRIDS = T.StructType([
    T.StructField("sheet_id", T.StringType()),
    T.StructField("tab", T.StringType()),
    T.StructField("tab_no", T.IntegerType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

RECORD_FILES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("modified_at", T.TimestampNTZType()),
    T.StructField("content", T.StringType()),
])

SCHEMAS = {
    "api_responses": API_RESPONSES,
    "api_replies": API_REPLIES,
    "area_codes": AREA_CODES,
    "ledger_trades": LEDGER_TRADES,
    "incoming_trades": LEDGER_TRADES,
    "sheet_grids": SHEET_GRIDS,
    "record_files": RECORD_FILES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition a scan on ``keys`` when it has fewer partitions than the
    cluster has cores.

    A small landed table can arrive as one or two large Parquet row groups;
    parsing its XML bodies would then run in one or two tasks. A large table
    already scans as many partitions and is left as it is, so no shuffle is
    added where the scan is parallel anyway. Partitioning on ``response_id``
    also lets later deduplication and joins on that key reuse it.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # sessions without RDD access (remote clients) keep the scan as it is
        return df
    if partitions >= cores:
        return df
    return df.repartition(cores, *keys)


def read_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed responses, spread over all cores for parsing."""
    return spread(read_table(spark, tables_dir, "api_responses"), "response_id")
