"""Price levels against a dense least-squares solution. The sales are made up."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from tradelake.operators.price_index import price_index

SALES = "deal_date date, amount long, area_m2 double, district_code int, dong string, apartment string"


def dense(rows: list[tuple]) -> dict[dt.date, float]:
    """The levels of one district, from one equation for each sale and each effect."""
    months = sorted({r[0].replace(day=1) for r in rows})
    complexes = sorted({(str(r[4]), str(r[5])) for r in rows})
    table = np.zeros((len(rows) + len(complexes), len(months) + len(complexes)))
    for i, r in enumerate(rows):
        table[i, months.index(r[0].replace(day=1))] = table[i, len(months) + complexes.index((str(r[4]), str(r[5])))] = 1
    table[len(rows):, len(months):] = np.eye(len(complexes))
    prices = [np.log(r[1] / r[2]) for r in rows] + [0.0] * len(complexes)
    return dict(zip(months, np.linalg.lstsq(table, np.array(prices), rcond=None)[0]))


def test_levels_equal_a_dense_solution(spark):
    rng = random.Random(1)
    rows = [(dt.date(2024, rng.randrange(1, 13), rng.randrange(1, 29)), rng.randrange(5_000, 90_000), rng.choice([59.9, 84.97]), rng.choice([1, 2, 3]),
             rng.choice(["a", "b", None]), rng.choice(["x", "y", "z", None])) for _ in range(400)]
    rows += [(dt.date(2023, 5, 1), 700, 10.0, 4, "a", "x"), rows[0], rows[0]]
    odd = [(None, 5, 1.0, 1, "a", "x"), (rows[0][0], 0, 1.0, 1, "a", "x"), (rows[0][0], 5, float("nan"), 1, "a", "x"), (rows[0][0], None, 1.0, 1, "a", "x"),
           (rows[0][0], 5, float("inf"), 1, "a", "x"), (rows[0][0], 5, 1.0, None, "a", "x"), (rows[0][0], 5, None, 1, "a", "x"), (rows[0][0], 5, -1.0, 1, "a", "x")]
    found = price_index(spark.createDataFrame(rows + odd, SALES).repartition(5)).collect()
    for district in (1, 2, 3, 4):
        own = [r for r in rows if r[3] == district]
        levels, got = dense(own), {r.month: r for r in found if r.district_code == district}
        assert set(got) == set(levels) and sum(r.n for r in got.values()) == len(own)
        for month, level in levels.items():
            assert got[month].price_per_m2 == pytest.approx(np.exp(level), rel=1e-9)
            assert got[month].index_value == pytest.approx(100 * np.exp(level - levels[min(levels)]), rel=1e-9)
    assert len(found) == sum(len({r[0].replace(day=1) for r in rows if r[3] == d}) for d in (1, 2, 3, 4))
    assert price_index(spark.createDataFrame(odd, SALES)).count() == 0
