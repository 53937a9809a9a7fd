"""Keyed merges: newest row per primary key, and reports on keyed loads.

The newest row per key is found with one hash aggregation, ``max`` over a
struct whose leading fields encode the ranking. Unlike a window, this is
combined map-side, so a key held by a huge number of rows never lands in a
single task as a whole.

Ranking: the highest order key wins and, by default, a NULL order key ranks
above every number (as a plain ``DESC`` does in the warehouse). On a tie an
incoming row beats a stored one (when a source flag is given), then the row
greatest by the remaining columns in table order, NULL lowest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SOURCE_COL = "_incoming"


def _rank_struct(df: DataFrame, keys: list[str], order_key: str, null_first: bool,
                 source: str | None) -> Column:
    order = F.col(order_key)
    leading = [(order.isNull() if null_first else order.isNotNull()).alias("_r0"), order.alias("_r1")]
    if source is not None:
        leading.append(F.col(source).alias("_r2"))
    rest = [F.col(c) for c in df.columns if c not in keys and c != order_key and c != source]
    return F.struct(*leading, *rest)


def newest_per_key(df: DataFrame, keys: list[str], order_key: str, *, null_first: bool = True,
                   source: str | None = None) -> DataFrame:
    """One row per key: the winner under the ranking above. Columns keep the
    input's order; ``source`` (if given) is kept too."""
    if not keys or not order_key:
        raise ValueError("a primary key needs an order key and vice versa")
    cols = df.columns
    win = df.groupBy(*keys).agg(F.max(_rank_struct(df, keys, order_key, null_first, source)).alias("_w"))
    pick = []
    for c in cols:
        if c in keys:
            pick.append(F.col(c))
        elif c == order_key:
            pick.append(F.col("_w._r1").alias(c))
        elif c == source:
            pick.append(F.col("_w._r2").alias(c))
        else:
            pick.append(F.col(f"_w.{c}").alias(c))
    return win.select(*pick)


def latest_per_key(df: DataFrame, keys: list[str], order_key: str, *, null_first: bool = True) -> DataFrame:
    """Keep the newest row per key, collapsing duplicates left by earlier loads."""
    return newest_per_key(df, keys, order_key, null_first=null_first)


def merge_newest(target: DataFrame, incoming: DataFrame, keys: list[str], order_key: str, *,
                 null_first: bool = True) -> DataFrame:
    """Upsert: pool the stored and incoming rows and keep the newest per key.

    Incoming columns are matched to the target's by name.
    """
    pool = (target.withColumn(SOURCE_COL, F.lit(False))
            .unionByName(incoming.select(*target.columns).withColumn(SOURCE_COL, F.lit(True))))
    return newest_per_key(pool, keys, order_key, null_first=null_first, source=SOURCE_COL).drop(SOURCE_COL)


def duplicate_keys(df: DataFrame, key: str = "deal_id", order_key: str = "revision") -> DataFrame:
    """Keys held by more than one row, with their revision spread."""
    return (df.groupBy(key)
            .agg(F.count("*").alias("rows"),
                 F.countDistinct(order_key).alias("distinct_revisions"),
                 F.max(F.col(order_key).isNull()).alias("has_null_revision"))
            .where(F.col("rows") > 1))


OUTCOMES = ["inserted", "replaced", "kept", "collapsed"]


def upsert_outcomes(target: DataFrame, incoming: DataFrame, keys: list[str], order_key: str, *,
                    null_first: bool = True) -> DataFrame:
    """How an upsert changes the table: keys inserted, replaced or kept, and
    stored duplicates collapsed for keys the batch does not touch.

    One aggregation per key decides the winner and counts both sides'
    rows; a second, global one sums the outcomes. Every outcome gets a row.
    """
    pool = (target.withColumn(SOURCE_COL, F.lit(False))
            .unionByName(incoming.select(*target.columns).withColumn(SOURCE_COL, F.lit(True))))
    per_key = pool.groupBy(*keys).agg(
        F.max(_rank_struct(pool, keys, order_key, null_first, SOURCE_COL)).alias("_w"),
        F.count_if(~F.col(SOURCE_COL)).alias("_t"),
        F.count_if(F.col(SOURCE_COL)).alias("_i"))
    t, i, won_incoming = F.col("_t"), F.col("_i"), F.col("_w._r2")
    totals = per_key.agg(
        F.count_if((i > 0) & (t == 0)).alias("inserted"),
        F.count_if((i > 0) & (t > 0) & won_incoming).alias("replaced"),
        F.count_if((i > 0) & (t > 0) & ~won_incoming).alias("kept"),
        F.coalesce(F.sum(F.when(i == 0, t - 1)), F.lit(0)).alias("collapsed"))
    stacked = ", ".join(f"'{o}', `{o}`" for o in OUTCOMES)
    return totals.selectExpr(f"stack({len(OUTCOMES)}, {stacked}) AS (outcome, n)").select(
        "outcome", F.col("n").cast("long"))
