"""Totals kept by changes equal a full rebuild after random loads of made-up rows."""

from __future__ import annotations

import random

from tradelake.operators.keyed import merge_newest
from tradelake.operators.running_totals import after_upsert, totals
from tradelake.plans.workspace import materialized

ROWS = "id long, revision int, place string, amount long"


def test_totals_after_each_load_equal_a_rebuild(spark):
    rng = random.Random(6)

    def batch(n: int):
        return spark.createDataFrame([(rng.choice([None, *range(60)]), rng.choice([None, 1, 2, 3, 4]), rng.choice(["a", "b", "c", "d", None]),
                                       rng.choice([None, rng.randrange(1000)])) for _ in range(n)], ROWS)

    stored = spark.createDataFrame([(1, 1, "only here", None)], ROWS)
    kept = totals(stored, ["place"], "amount")
    for n in (40, 0, 5, 80):
        new = materialized(batch(n), "batch")
        kept = materialized(after_upsert(kept, stored, new, ["id"], "revision", ["place"], "amount"), "totals")
        stored = materialized(merge_newest(stored, new, ["id"], "revision"), "stored")
        rebuilt = totals(stored, ["place"], "amount").collect()
        assert sorted(map(str, kept.collect())) == sorted(map(str, rebuilt))
