"""Connected components of an edge table, by alternating star contractions.

Each step replaces a node's edges with edges to the smallest node it touches,
so long paths shrink to stars in a logarithmic number of steps. A step shuffles
the edges twice, and no row holds the neighbours of one node.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.llm.store import written


def _with_lowest(pairs: DataFrame) -> DataFrame:
    """Distinct ``pairs`` (a, b) with ``low``, the least of ``a`` and all its ``b``."""
    around = Window.partitionBy("a").orderBy("b")
    first = F.first("b").over(around.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (pairs.select("a", "b", F.least("a", first).alias("low"), F.lag("b").over(around).alias("before"))
            .where("before is null or before < b"))


def _contracted(edges: DataFrame) -> DataFrame:
    """One step: every node's greater neighbours are hung on the smallest node it
    touches, then its smaller ones. Edges are (a, b) with a > b, and so are the
    results, of which there are no more."""
    def hung(node: Column) -> list[Column]:
        return [node.alias("a"), F.col("low").alias("b")]
    a, b = F.col("a"), F.col("b")
    large = _with_lowest(edges.unionAll(edges.select(b, a).toDF("a", "b"))).where("b > a").select(hung(b))
    return _with_lowest(large).select(hung(F.when(b > F.col("low"), b).otherwise(a)))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (two columns of one type);
    the component is its smallest node. Self-loops and nulls are ignored."""
    a, b = edges.columns
    now = written(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b"), "edges")
    while True:
        # Done when every node hangs on one other and none of those hangs itself.
        ends = (now.select("a", "b", F.lit(False).alias("holds")).unionAll(now.select("b", F.lit(None), F.lit(True)))
                .groupBy("a").agg(F.min("b").alias("low"), F.max("b").alias("high"), F.max("holds").alias("holds")))
        if ends.where("low < high or (low is not null and holds)").isEmpty():
            break
        now = written(_contracted(now), "edges")
    return (now.select(F.explode(F.array("a", "b")).alias("node"), F.col("b").alias("component"))
            .groupBy("node").agg(F.min("component").alias("component")))
