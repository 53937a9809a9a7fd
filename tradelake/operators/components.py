"""Connected components of an edge table, by alternating star contractions.

Each step replaces a node's edges with edges to the smallest node it touches,
so long paths shrink to stars in a logarithmic number of steps. Only edges are
shuffled, and no step gathers the neighbours of one node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.plans.workspace import materialized


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """One contraction: ``large`` re-hangs the greater neighbours of every node,
    otherwise the smaller ones. Edges are (a, b) with a > b."""
    if large:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        moved = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
        out = moved.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("low"))
        kept = edges.join(least, "a")
        out = kept.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                            F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e")).select("e.*")
    return out.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (two columns of one type);
    the component is its smallest node. Self-loops and nulls are ignored."""
    a, b = edges.columns
    now = materialized(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                  .where("a > b").distinct(), "edges")
    while True:
        # Done when every node hangs on one other and none of those hangs itself.
        ends = (now.select("a", F.lit(1).alias("hangs"), F.lit(0).alias("holds"))
                .unionAll(now.select("b", F.lit(0), F.lit(1))).groupBy("a").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds")))
        if ends.where("hangs + holds > 1 and hangs > 0").isEmpty():
            break
        now = materialized(_stars(_stars(now, large=True), large=False), "edges")
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
