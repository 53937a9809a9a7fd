"""Distributed ordering helpers: global row numbers and exact ranks per group.

A window without ``partitionBy`` moves every row into one task. These helpers
number rows across many tasks instead: the rows are range-partitioned on the
sort key (a hot group is split across partitions), sorted inside each
partition and numbered there; a per-partition count table, one row per
partition and group, gives each partition its offset. The numbered rows are
written once and both steps read that copy, because a second range partitioning
may cut the rows elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.plans.workspace import materialized

_PART_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def _locally_numbered(df: DataFrame, group: list[str], order: list[Column]) -> DataFrame:
    keys = [F.col(g) for g in group] + order
    mid = F.monotonically_increasing_id()
    return (df.repartitionByRange(*keys)
            .sortWithinPartitions(*keys)
            .withColumn("_mid", mid)
            .withColumn("_pid", F.shiftright(F.col("_mid"), _PART_BITS))
            .withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid"), _PART_BITS)))


def ranked_within(df: DataFrame, group: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based row number within each group, in ``order``.

    Ties get distinct consecutive numbers in an arbitrary order. With an
    empty ``group`` this numbers the whole frame. Also adds ``_group_n``, the
    row count of the row's group.
    """
    local = materialized(_locally_numbered(df, group, order), "numbered-rows")
    counts = local.groupBy("_pid", *group).agg(F.count("*").alias("_cnt"), F.min("_local").alias("_first"))
    w = Window.partitionBy(*group).orderBy("_pid") if group else Window.orderBy("_pid")
    offsets = (counts
               .withColumn("_offset", F.coalesce(F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                                                 F.lit(0)))
               .withColumn("_group_n", F.sum("_cnt").over(Window.partitionBy(*group) if group else Window.partitionBy()))
               .drop("_cnt"))
    joined = local.join(offsets, ["_pid", *group])
    return (joined.withColumn(name, F.col("_offset") + F.col("_local") - F.col("_first") + 1)
            .drop("_mid", "_pid", "_local", "_first", "_offset"))


def global_row_number(df: DataFrame, order: list[Column], name: str = "seq") -> DataFrame:
    """Number all rows 1..n in ``order`` without funnelling them through one task."""
    return ranked_within(df, [], order, name).drop("_group_n")
