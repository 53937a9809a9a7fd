"""JDBC sink and source.

Writes run in parallel, one connection per partition (``numPartitions``),
and an empty frame is refused so a failed upstream step can never wipe the
target. Reads can be split on a numeric column for a parallel scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def overwrite_table(df: DataFrame, url: str, table: str, *, properties: dict | None = None,
                    num_partitions: int = 8, batch_size: int = 10000) -> None:
    """Replace ``table``'s rows with ``df`` (truncating, so its definition stays)."""
    if df.isEmpty():
        raise ValueError(f"refusing to overwrite {table} with an empty result")
    (df.write.format("jdbc")
     .option("url", url).option("dbtable", table)
     .option("truncate", "true")
     .option("numPartitions", str(num_partitions))
     .option("batchsize", str(batch_size))
     .options(**(properties or {}))
     .mode("overwrite").save())


def read_query(spark: SparkSession, url: str, *, query: str | None = None, table: str | None = None,
               partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
               num_partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Read a table or the result of a query; a table with ``partition_column``
    and bounds is read by ``num_partitions`` parallel range queries."""
    reader = spark.read.format("jdbc").option("url", url).options(**(properties or {}))
    if query is not None:
        return reader.option("query", query).load()
    reader = reader.option("dbtable", table)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()
