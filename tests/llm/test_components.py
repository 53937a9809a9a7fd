"""Connected components against a plain search."""

from __future__ import annotations

import random

from tradelake.llm.components import connected_components


def test_paths_stars_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 560)] + [(700, 700), (None, 3)]
    edges += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(110)]
    root = {n: n for e in edges for n in e if n is not None}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a, b in edges:
        if a is not None:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    linked = {n for a, b in edges if a is not None and a != b for n in (a, b)}
    got = connected_components(spark.createDataFrame(edges, "x long, y long")).collect()
    assert len(got) == len(linked) and {r["node"]: r["component"] for r in got} == {n: find(n) for n in linked}
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0
