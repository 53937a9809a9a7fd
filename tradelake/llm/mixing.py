"""Mix sources to target sizes by entropy balancing.

Every document gets a rate, the number of times the mix takes it. Among all rates
that give each source its target, entropy balancing picks those closest to 1 in
relative entropy: exponentials of the document's size, cut at the most that a
document may repeat. One number per source fixes them; Newton steps on the convex
dual find it, each step being one aggregation over the whole corpus.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.llm.store import small_table, written

#: Documents rounded together; their sizes are balanced within such a group.
GROUP = 2_000
#: Steps in which a source's rounding threshold is narrowed, and the parts of each.
LOOKS, BINS = 4, 256


def word_count(text: Column) -> Column:
    """The number of runs between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def cycled_weights(sources: list[str | None], cycle: tuple[float, ...] = (3, 1, 2)) -> dict[str | None, float]:
    """Weights that repeat over the sources in code-point order, null last."""
    ordered = sorted((s for s in sources if s is not None)) + [None] * (None in sources)
    return {s: cycle[i % len(cycle)] for i, s in enumerate(ordered)}


def targets(sizes: dict[str | None, int], weights: dict[str | None, float], share: float, most: float) -> dict[str | None, float]:
    """Divide ``share`` of all sizes by weight. A source stops at ``most`` times its
    size, and the others take over the excess by weight."""
    left = share * sum(sizes.values())
    open_sources = [s for s in sizes if weights.get(s, 0) > 0]
    goal = {s: 0.0 for s in sizes}
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        full = [s for s in open_sources if weights[s] * unit > most * sizes[s]]
        for s in full or open_sources:
            goal[s] = most * sizes[s] if full else weights[s] * unit
            left -= goal[s]
        open_sources = [s for s in open_sources if s not in full] if full else []
    return goal


def _tilts(counts: DataFrame, sources: list[str | None], sizes: np.ndarray, goal: np.ndarray, most: float, steps: int = 60) -> np.ndarray:
    """The exponent per word of every source, by Newton steps kept inside a
    bracket. ``counts`` has (source, size, n)."""
    spark = counts.sparkSession
    tilt, low, high = np.zeros(len(sources)), np.full(len(sources), -np.inf), np.full(len(sources), np.inf)
    live = (goal > 0) & (goal < most * sizes)
    tilt[goal <= 0], tilt[goal >= most * sizes] = -np.inf, np.inf
    for _ in range(steps):
        if not live.any():
            break
        at = np.flatnonzero(live)
        now = small_table(spark, s=([sources[i] for i in at], pa.string()), i=(at, pa.int32()), tilt=(tilt[at], pa.float64()))
        rate = F.least(F.exp(F.least(F.col("tilt") * F.col("size"), F.lit(50.0))), F.lit(most))
        sums = (counts.join(F.broadcast(now), F.col("source").eqNullSafe(F.col("s"))).groupBy("i")
                .agg(F.sum(F.col("n") * F.col("size") * rate).alias("words"),
                     F.sum(F.when(rate < most, F.col("n") * F.col("size") * F.col("size") * rate)).alias("slope")))
        for i, words, slope in sums.collect():
            gap = words - goal[i]
            if abs(gap) <= 1e-6 * goal[i] + 0.01:
                live[i] = False
                continue
            low[i], high[i] = (low[i], tilt[i]) if gap > 0 else (tilt[i], high[i])
            step = tilt[i] - gap / slope if slope else np.nan
            if not low[i] < step < high[i]:
                far = max(abs(tilt[i]), 1e-6) * 4
                step = (low[i] + high[i]) / 2 if np.isfinite(low[i]) and np.isfinite(high[i]) else tilt[i] - np.copysign(far, gap)
            tilt[i] = step
    return tilt


def _balanced(docs: DataFrame, weights: dict[str | None, float] | None, share: float, most: int, id_col: str, text_col: str,
              source_col: str) -> tuple[DataFrame, DataFrame]:
    """(id, source, size) of every row, and the plan of every source: its size and
    number of documents, its target and its documents' exponent per word."""
    rows = written(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                               word_count(F.col(text_col)).alias("size")), "sizes")
    counts = written(rows.groupBy("source", "size").agg(F.count("*").alias("n")), "size-counts")
    found = counts.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("size"), F.sum("n").alias("n")).collect()
    sizes = {r["source"]: r["size"] for r in found}
    sources = list(sizes)
    goal = targets(sizes, weights or cycled_weights(sources), share, most)
    tilt = _tilts(counts, sources, np.array(list(sizes.values()), dtype=float), np.array([goal[s] for s in sources]), most)
    plan = small_table(
        docs.sparkSession, s=(sources, pa.string()), source_size=([r["size"] for r in found], pa.int64()),
        target=([goal[s] for s in sources], pa.float64()), tilt=(tilt, pa.float64()),
        groups=([1 + r["n"] // GROUP for r in found], pa.int64()))
    return rows, plan


def _rate(size: Column, most: int) -> Column:
    """How often the mix takes a document of ``size`` words, before rounding."""
    return (F.when(F.col("tilt") == float("inf"), float(most)).when(F.col("tilt") == float("-inf"), 0.0)
            .otherwise(F.least(F.exp(F.least(F.col("tilt") * size, F.lit(50.0))), F.lit(float(most)))))


def mixed(docs: DataFrame, weights: dict[str | None, float] | None = None, share: float = 1.5, most: int = 2,
          id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """(id, source, size, source_size, target, rate, copies, taken) for every row.

    Sizes count words. ``taken`` is size times ``copies``, and the copies of a
    source come to its ``target``. Without ``weights`` the sources weigh 3, 1, 2,
    repeating. Null is a source of its own. The number of sources must fit the
    driver; a mix has a weight for each. Reruns give the same copies. Repeated
    rows each give a row; other columns are ignored.
    """
    rows, plan = _balanced(docs, weights, share, most, id_col, text_col, source_col)
    rated = (rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("s"))).withColumn("rate", _rate(F.col("size"), most))
             .withColumn("part", F.pmod(F.xxhash64("id"), F.col("groups"))).drop("s", "tilt", "groups"))

    def rounded(group: pd.DataFrame) -> pd.DataFrame:
        """Whole copies, largest documents first; what rounding leaves over or
        short passes on to the next."""
        group = group.sort_values(["size", "id"], ascending=[False, True], kind="stable", ignore_index=True)
        copies, owed = [], 0.0
        for size, rate in zip(group["size"].tolist(), group["rate"].tolist(), strict=True):
            n = min(most, max(0, int(rate + (owed / size if size else 0) + 0.5)))
            owed += (rate - n) * size
            copies.append(n)
        group["copies"] = copies
        group["taken"] = group["copies"] * group["size"]
        return group[["id", "source", "size", "source_size", "target", "rate", "copies", "taken"]]

    kind = docs.schema[id_col].dataType.simpleString()
    out = rated.groupBy("source", "part").applyInPandas(
        rounded, f"id {kind}, source string, size long, source_size long, target double, rate double, copies int, taken long")
    return out.withColumnRenamed("id", id_col).withColumnRenamed("source", source_col)


def _thresholds(rows: DataFrame, plan: DataFrame, most: int) -> DataFrame:
    """``plan`` with ``below``: documents whose lot is below it are rounded up, so that
    the copies of each source come to its target. Each step looks closer at where the
    target is reached; the sums it collects are few, however many documents there are."""
    size = F.col("size")
    lots = (rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("s")))
            .select("s", "size", "target", _rate(size, most).alias("rate"), _uniform(F.col("id")).alias("u")))
    whole = {r["s"]: r["left"] for r in lots.groupBy("s").agg((F.max("target") - F.sum(F.floor("rate") * size)).alias("left")).collect()}
    low, width = {s: -1.0 for s in whole}, 2.0
    for _ in range(LOOKS):
        at = small_table(rows.sparkSession, t=(list(low), pa.string()), low=(list(low.values()), pa.float64()))
        bins = (lots.where(F.col("rate") < most).join(F.broadcast(at), F.col("s").eqNullSafe(F.col("t")))
                .withColumn("bin", F.floor((_lot(F.col("u"), F.col("rate")) - F.col("low")) * (BINS / width)))
                .where(F.col("bin").between(0, BINS - 1)).groupBy("s", "bin").agg(F.sum("size").alias("size")).orderBy("bin").collect())
        width /= BINS
        reached = {s: False for s in low}
        for s, k, words in bins:
            if not reached[s] and whole[s] < words:
                low[s], reached[s] = low[s] + k * width, True
            elif not reached[s]:
                whole[s] -= words
        low = {s: x if reached[s] else x + BINS * width for s, x in low.items()}
    found = small_table(rows.sparkSession, t=(list(low), pa.string()), below=(list(low.values()), pa.float64()))
    return plan.join(F.broadcast(found), F.col("s").eqNullSafe(F.col("t"))).drop("t")


def _uniform(key: Column) -> Column:
    """A number from 0 to 1 that only the key decides."""
    return F.pmod(F.xxhash64(key), F.lit(1 << 52)) / float(1 << 52)


def _lot(u: Column, rate: Column) -> Column:
    """The smaller, the sooner a document is rounded up."""
    return u - (rate - F.floor(rate))


def mixture(docs: DataFrame, weights: dict[str | None, float] | None = None, share: float = 1.5, most: int = 2,
            id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The rows of ``docs``, each as often as a mix takes it, with ``_copy`` from 1.

    Rates are those of ``mixed``. Each row is rounded where it is read, up or down by
    lot, so no text is shuffled; a source misses its target by about one document. Rows
    with equal id and size are taken equally often. Reruns give the same copies.
    """
    rows, plan = _balanced(docs, weights, share, most, id_col, text_col, source_col)
    plan = written(_thresholds(rows, plan, most), "mix")
    rate = _rate(word_count(F.col(text_col)), most)
    up = (F.col("_rate") < most) & (_lot(_uniform(F.col(id_col)), F.col("_rate")) < F.col("below"))
    return (docs.join(F.broadcast(plan), F.col(source_col).cast("string").eqNullSafe(F.col("s")))
            .select(*docs.columns, "below", rate.alias("_rate"))
            .withColumn("_copies", (F.floor("_rate") + up.cast("int")).cast("int")).where("_copies > 0")
            .select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy")))
