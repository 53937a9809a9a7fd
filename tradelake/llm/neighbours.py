"""Approximate nearest neighbours by inner product.

Distinct vectors are dealt over shards of bounded size and of about one vector length. Each shard is a
hierarchical navigable small-world graph, kept as flat arrays of neighbour
numbers. Queries go to every shard in blocks and walk its graph side by side; the
shards' results are merged.

A graph needs a distance, so every vector gets one more coordinate that makes all
lengths in a shard equal; then the nearest vector is the one with the largest
inner product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.llm.store import written

LINKS = 24
_BLOCK = 256


def _nearest(vectors: np.ndarray, few: int) -> np.ndarray:
    """For each vector the numbers of the ``few`` nearest others, nearest first."""
    out = np.empty((len(vectors), few), dtype=np.int32)
    for i in range(0, len(vectors), 1024):
        part = vectors[i:i + 1024] @ vectors.T
        part[np.arange(len(part)), np.arange(i, i + len(part))] = -np.inf
        top = np.argpartition(-part, few - 1, axis=1)[:, :few] if few < len(vectors) - 1 else np.argsort(-part, axis=1)[:, :few]
        order = np.argsort(-np.take_along_axis(part, top, axis=1), axis=1, kind="stable")
        out[i:i + 1024] = np.take_along_axis(top, order, axis=1)
    return out


def layer(vectors: np.ndarray, links: int) -> np.ndarray:
    """Neighbour numbers of one layer, -1 where a row has fewer.

    A near vector is linked unless one already linked is nearer to it; the nearest
    of the rest fill up. Links are made both ways while there is room.
    """
    n, few = len(vectors), min(len(vectors) - 1, 2 * links)
    if few < 1:
        return np.full((n, 2 * links), -1, dtype=np.int32)
    near = _nearest(vectors, few)
    chosen = np.zeros((n, few), dtype=bool)
    for i in range(0, n, 512):
        some = vectors[near[i:i + 512]]
        own = np.einsum("qkd,qd->qk", some, vectors[i:i + 512])
        among = some @ some.transpose(0, 2, 1)
        for k in range(few):
            chosen[i:i + 512, k] = ~((among[:, k] > own[:, k:k + 1]) & chosen[i:i + 512]).any(axis=1)
    order = np.argsort(~chosen, axis=1, kind="stable")[:, :links]
    ahead = np.take_along_axis(near, order, axis=1)
    out = np.full((n, 2 * links), -1, dtype=np.int32)
    out[:, :ahead.shape[1]] = ahead
    # The other direction: the first links of every vector, as long as there is room.
    to, start = ahead.T.ravel(), np.tile(np.arange(n, dtype=np.int32), ahead.shape[1])
    order = np.argsort(to, kind="stable")
    to, start = to[order], start[order]
    place = np.arange(len(to)) - np.searchsorted(to, to) + ahead.shape[1]
    room = place < 2 * links
    out[to[room], place[room]] = start[room]
    return out


def build(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(members, neighbour numbers) of every layer, the sparsest first. A vector
    reaches each higher layer with a chance of 1 in ``LINKS``."""
    chance = np.random.default_rng(len(vectors)).random(len(vectors))
    layers, members = [], np.arange(len(vectors))
    while True:
        layers.append((members, layer(vectors[members], LINKS)))
        members = np.flatnonzero(chance < float(LINKS) ** -len(layers))
        if len(members) < LINKS:
            return layers[::-1]


def walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, starts: np.ndarray, width: int, at_once: int = 4) -> np.ndarray:
    """The numbers of about the ``width`` nearest vectors to each query, nearest
    first; -1 where fewer were found. All queries take each step together."""
    q, width = len(queries), min(width, len(vectors))
    rows = np.arange(q)[:, None]
    seen = np.zeros((q, len(vectors) + 1), dtype=bool)
    beam, score = np.full((q, width), -1, dtype=np.int32), np.full((q, width), -np.inf, dtype=np.float32)
    done = np.ones((q, width), dtype=bool)
    starts = starts[:, :width]
    beam[:, :starts.shape[1]] = starts
    score[:, :starts.shape[1]] = np.einsum("qkd,qd->qk", vectors[starts], queries)
    done[:, :starts.shape[1]] = False
    seen[rows, starts] = True
    while not done.all():
        waiting = np.where(done, -np.inf, score)
        pick = np.argpartition(-waiting, min(at_once, width) - 1, axis=1)[:, :at_once]
        live = ~np.take_along_axis(done, pick, axis=1)
        done[rows, pick] = True
        new = np.where(live[:, :, None], links[np.take_along_axis(beam, pick, axis=1)], -1).reshape(q, -1)
        new = np.sort(new, axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        new[seen[rows, new]] = -1
        seen[rows, new] = True
        seen[:, -1] = False
        near = np.einsum("qkd,qd->qk", vectors[new], queries)
        near[new < 0] = -np.inf
        every = np.concatenate([score, near], axis=1)
        top = np.argpartition(-every, width - 1, axis=1)[:, :width]
        score = np.take_along_axis(every, top, axis=1)
        beam = np.take_along_axis(np.concatenate([beam, new], axis=1), top, axis=1)
        done = np.take_along_axis(np.concatenate([done, new < 0], axis=1), top, axis=1)
    return np.take_along_axis(beam, np.argsort(-score, axis=1, kind="stable"), axis=1)


def search(vectors: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]], queries: np.ndarray, width: int) -> np.ndarray:
    """As ``walk``, entering at the top layer and going down."""
    top = layers[0][0]
    at = np.tile(top[:LINKS], (len(queries), 1))
    for members, links in layers:
        last = len(members) == len(vectors)
        found = walk(vectors[members], links, queries, np.searchsorted(members, at), width if last else 8)
        if last:
            return found
        at = members[np.where(found < 0, found[:, :1], found)][:, :1]
    return at


def _flat(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float32).reshape(len(vectors), -1)


def _even(vectors: np.ndarray) -> np.ndarray:
    """Unit-scale vectors of one length, by an added coordinate."""
    size = np.einsum("nd,nd->n", vectors.astype(np.float64), vectors)
    most = max(size.max(), np.finfo(np.float64).tiny)
    return np.c_[vectors / np.sqrt(most), np.sqrt(np.maximum(1 - size / most, 0))].astype(np.float32)


def _index(table: pa.Table) -> pa.Table:
    """One shard's row: its vectors and layers as flat arrays."""
    table = table.combine_chunks()
    vectors = _flat(table["v"].combine_chunks())
    layers = build(_even(vectors))
    return pa.table({
        "dim": table["dim"][:1], "shard": table["shard"][:1], "vectors": pa.array([vectors.tobytes()], pa.binary()),
        "keys": pa.array([table["key"].to_numpy().tobytes()], pa.binary()),
        "members": pa.array([[m.astype(np.int32).tobytes() for m, _ in layers]], pa.list_(pa.binary())),
        "links": pa.array([[x.tobytes() for _, x in layers]], pa.list_(pa.binary())),
    })


def _found(table: pa.Table, few: int, width: int) -> pa.Table:
    """(query, key, score): the best vectors of one shard for a block of queries."""
    row = {c: table[c][0].as_py() for c in table.column_names}
    vectors = np.frombuffer(row["vectors"], dtype=np.float32).reshape(-1, row["dim"])
    keys = np.frombuffer(row["keys"], dtype=np.int64)
    layers = [(np.frombuffer(m, dtype=np.int32), np.frombuffer(x, dtype=np.int32).reshape(-1, 2 * LINKS))
              for m, x in zip(row["members"], row["links"], strict=True)]
    queries = np.array(row["queries"], dtype=np.float32)
    unit = queries / np.linalg.norm(queries.astype(np.float64), axis=1, keepdims=True)
    unit = np.c_[unit, np.zeros(len(queries))].astype(np.float32)
    even, out = _even(vectors), []
    for i in range(0, len(queries), _BLOCK):
        near = search(even, layers, unit[i:i + _BLOCK], width)
        exact = np.einsum("qkd,qd->qk", vectors[near].astype(np.float64), queries[i:i + _BLOCK].astype(np.float64))
        exact[near < 0] = -np.inf
        best = np.lexsort((keys[near], -exact), axis=1)[:, :few]
        exact, near = np.take_along_axis(exact, best, axis=1), np.take_along_axis(near, best, axis=1)
        a, b = np.nonzero(near >= 0)
        out.append((np.array(row["ids"])[i + a], keys[near[a, b]], exact[a, b]))
    query, key, score = (np.concatenate(x) for x in zip(*out, strict=True))
    return pa.table({"query": pa.array(query), "key": pa.array(key), "score": pa.array(score)})


def nearest(vectors: DataFrame, queries: DataFrame, few: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            shard_rows: int = 8_192, width: int = 160, block: int = 1_024) -> DataFrame:
    """(query_id, rank, id, score): for each row of ``queries`` its ``few`` rows of
    ``vectors`` with the largest inner product, itself (by id) left out.

    Ties go to the smaller id. Null and zero vectors, those that hold null or
    non-finite components and rows with a null id take no part; vectors only meet
    those of their own length. Repeated rows count once. ``width`` is how many
    vectors a walk keeps in view: more find more and take longer.
    """
    def usable(rows: DataFrame) -> DataFrame:
        v = F.col(vector_col).cast("array<float>")
        fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
        return rows.select(F.col(id_col).cast("long").alias("id"), F.transform(v, lambda x: x + F.lit(0).cast("float")).alias("v")).where("id is not null").where(fine)

    # Copies of a vector share a place in the index. A query can use no more than
    # the smallest ids of a place: as many as it asks for, and itself.
    order = Window.partitionBy("v").orderBy("id")
    rows = usable(vectors).distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= few + 1)
    places = written(rows.groupBy("v").agg(F.min("id").alias("key"), F.array_sort(F.collect_list("id")).alias("ids"))
                     .withColumn("dim", F.size("v")), "distinct-vectors")
    # Vectors of about one length share a shard: its added coordinate is then small.
    length = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    sized = places.withColumn("size", F.floor(F.log2(length)).cast("long"))
    counts = sized.groupBy("dim", "size").agg(F.ceil(F.count("*") / shard_rows).cast("long").alias("shards"))
    first = F.col("size") * (1 << 32)
    dealt = (sized.join(F.broadcast(counts), ["dim", "size"])
             .select("dim", (first + F.pmod(F.xxhash64("key"), F.col("shards"))).alias("shard"), "key", "v"))
    kind = "dim int, shard long, vectors binary, keys binary, members array<binary>, links array<binary>"
    index = written(dealt.groupBy("dim", "shard").applyInArrow(_index, kind), "vector-index")

    asked = usable(queries).dropDuplicates(["id"]).withColumn("dim", F.size("v"))
    blocks = asked.groupBy("dim").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    asked = (asked.join(F.broadcast(blocks), "dim").groupBy("dim", F.pmod(F.xxhash64("id"), F.col("blocks")).alias("block"))
             .agg(F.sort_array(F.collect_list(F.struct("id", "v"))).alias("q"))
             .select("dim", "block", F.col("q.id").alias("ids"), F.col("q.v").alias("queries")))
    asked = (asked.join(F.broadcast(counts), "dim")
             .withColumn("shard", F.explode(F.sequence(first, first + F.col("shards") - 1))).drop("shards", "size"))
    found = (asked.join(index, ["dim", "shard"]).groupBy("dim", "shard", "block")
             .applyInArrow(lambda t: _found(t, few + 1, max(width, few + 1)), "query long, key long, score double"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    top = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    found = found.withColumn("n", F.row_number().over(top)).where(F.col("n") <= few + 1)
    return (found.join(places.select("key", "ids"), "key").select("query", "score", F.explode("ids").alias("id")).where("id <> query")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= few)
            .select(F.col("query").alias("query_id"), "rank", F.col("id").alias(id_col), "score"))
