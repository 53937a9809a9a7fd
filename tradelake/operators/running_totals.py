"""Totals of a keyed table, kept current by what a load changes.

Rebuilding a summary reads the whole table. An upsert changes only the rows of the
batch's keys, so it is enough to take the old rows of these keys out of the totals and
to put their new rows in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.operators.fetches import join_bounded
from tradelake.operators.keyed import merge_newest


def totals(rows: DataFrame, by: list[str], value: str) -> DataFrame:
    """Per group: the rows ``n``, the ``known`` values among them and their ``total``.

    ``value`` holds whole numbers or decimals, whose sums are exact."""
    return rows.groupBy(*by).agg(F.count("*").alias("n"), F.count(value).alias("known"),
                                 F.coalesce(F.sum(value), F.lit(0)).alias("total"))


def after_upsert(summary: DataFrame, stored: DataFrame, batch: DataFrame, keys: list[str], order_key: str,
                 by: list[str], value: str) -> DataFrame:
    """The ``totals`` of ``stored`` after the upsert of ``batch``, from the ``summary`` before it.

    ``stored`` is the table before the load and holds each key once, as every upsert
    leaves it. Groups that lose their last row are dropped.
    """
    key = F.struct(*keys)  # one value, so that NULL keys match too
    touched = batch.select(key.alias("_key")).distinct()
    old = join_bounded(stored.withColumn("_key", key), touched, "_key", "left_semi").select(*stored.columns)
    removed = totals(old, by, value).select(*by, *[(-F.col(c)).alias(c) for c in ("n", "known", "total")])
    added = totals(merge_newest(old, batch, keys, order_key), by, value)
    return (summary.unionByName(removed).unionByName(added).groupBy(*by)
            .agg(*[F.sum(c).alias(c) for c in ("n", "known", "total")]).where("n > 0"))
