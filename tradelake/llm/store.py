"""Intermediate tables: on storage that every executor shares, or small and from the driver."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tradelake.plans.workspace import checkpoint_dir


def new_path(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet and read back: later uses neither repeat
    its work nor depend on the executors that did it."""
    spark = df.sparkSession
    path = new_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_table(spark: SparkSession, **columns: tuple[Sequence, pa.DataType]) -> DataFrame:
    """A few rows from the driver, by column: values and type. They are part of the query
    plan; a list of rows would start further Python workers on every executor."""
    return spark.createDataFrame(pa.table({name: pa.array(values, kind) for name, (values, kind) in columns.items()}))
