"""The vector search against brute force."""

from __future__ import annotations

import numpy as np

from tradelake.llm import neighbours


def brute_force(rows: list[tuple], queries: list[int], few: int = 20) -> dict[int, list[tuple[int, float]]]:
    good = [(i, np.array(v, dtype=np.float32).astype(np.float64)) for i, v in rows
            if v is not None and None not in v and np.isfinite(v).all() and np.any(v)]
    ids, matrix = np.array([i for i, _ in good]), np.array([v for _, v in good])
    out = {}
    for i, v in good:
        if i in queries:
            score = matrix @ v
            order = [k for k in np.lexsort((ids, -np.round(score, 12))) if ids[k] != i][:few]
            out[i] = [(int(ids[k]), float(score[k])) for k in order]
    return out


def result(df) -> dict[int, list[tuple[int, float]]]:
    out: dict[int, list[tuple[int, float]]] = {}
    for r in sorted(df.collect(), key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


def recall(got: dict, want: dict) -> float:
    return float(np.mean([len({i for i, _ in got[q]} & {i for i, _ in w}) / len(w) for q, w in want.items()]))


def test_recall_on_the_whole_table(spark, sf_small):
    table = spark.read.parquet(f"{sf_small.replace('sf0.01', 'sf0.1')}/embeddings.parquet")
    rows = [(r["vec_id"], r["embedding"]) for r in table.collect()]
    want = brute_force(rows, [i for i, _ in rows if i % 20 == 0])
    got = result(neighbours.nearest(table, table.where("vec_id % 20 = 0"), shard_rows=1_500))
    assert got.keys() == want.keys() and all(len(x) == 20 for x in got.values())
    assert recall(got, want) >= 0.95


def test_copies_lengths_and_unusable_vectors(spark):
    """Made-up vectors: a third are one vector, and lengths differ widely."""
    rng = np.random.default_rng(3)
    rows = [(i, (rng.normal(size=8) * rng.choice([0.1, 1, 5])).astype(np.float32).tolist()) for i in range(400)]
    rows += [(i, rows[7][1]) for i in range(400, 600)]
    rows += [(600, None), (620, [0.0] * 8), (640, [float("nan")] + [1.0] * 7), (660, [None] + [1.0] * 7), (680, [float("inf")] * 8)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, score int")
    want = brute_force(rows, list(range(0, 700, 20)))
    got = result(neighbours.nearest(table, table.where("vec_id % 20 = 0"), shard_rows=150))
    assert got.keys() == want.keys() and recall(got, want) >= 0.97
    copies = [i for i, _ in got[400]]
    assert copies == [i for i, _ in want[400]]


def test_few_candidates_and_empty_tables(spark):
    kind = "vec_id long, embedding array<float>"
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.5, 0.5]), (20, [-1.0, 0.0])]
    table = spark.createDataFrame(rows, kind)
    assert result(neighbours.nearest(table, table.where("vec_id % 20 = 0"))) == brute_force(rows, [0, 20])
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0
    assert neighbours.nearest(table.limit(1), table.limit(1)).count() == 0


def test_recall_on_random_vectors_of_varied_length(spark):
    """Made-up vectors, enough to fill a shard, with lengths that differ up to a hundredfold."""
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(8_192, 32)) * np.exp(rng.normal(size=(8_192, 1)))).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = result(neighbours.nearest(table, table.where("vec_id % 50 = 0")))
    assert recall(got, brute_force(rows, list(range(0, 8_192, 50)))) >= 0.9


def test_ties_go_to_the_smaller_ids(spark):
    """Made-up vectors with one and the same score for the query."""
    rows = [(0, [1.0, 0.0])] + [(i, [0.5, i / 1000]) for i in range(100, 0, -1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert [i for i, _ in result(neighbours.nearest(table, table.where("vec_id = 0")))[0]] == list(range(1, 21))
