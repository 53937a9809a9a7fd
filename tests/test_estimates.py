"""Price estimates: accuracy on later sales, and what may not influence them."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import pytest

from tradelake import jobs
from tradelake.operators.estimates import price_estimates
from tradelake.sources.tables import read_table

SALES = "deal_id long, deal_date date, amount long, area_m2 double, district_code int, dong string, apartment string"
SPLIT = dt.date(2024, 1, 1)


def made_up_market(growth: float) -> list[tuple]:
    """Two years of sales in a market that grows by ``growth`` a month."""
    rng, rows = random.Random(3), []
    for i in range(1500):
        month, place = rng.randrange(24), rng.randrange(40)
        area = rng.choice([59.9, 84.9])
        price = area * math.exp(7 + place % 4 / 3 + place / 50 + growth * month + rng.gauss(0, 0.05))
        rows.append((i, dt.date(2022 + month // 12, month % 12 + 1, 5), round(price), area, place % 4, f"d{place % 8}" if place else None, f"a{place}"))
    last = [(5000 + i, SPLIT, round(84.9 * math.exp(7 + i % 4 / 3 + i / 50 + growth * 24)), 84.9, i % 4, f"d{i % 8}" if i else None, f"a{i}") for i in range(40)]
    return rows + last


@pytest.mark.parametrize("growth", [0.0, 0.02])
def test_estimates_follow_place_and_market(spark, growth):
    got = price_estimates(spark.createDataFrame(made_up_market(growth), SALES), SPLIT).collect()
    assert len(got) == 40
    # With a growing market, averages over six months lag some months behind.
    assert statistics.mean(abs(math.log(r.estimate / r.amount)) for r in got) < 0.04 + 1.5 * growth


def test_later_prices_have_no_influence_and_repeated_rows_stay(spark):
    rows = made_up_market(0.0)
    new = [(9000, SPLIT, 7, 1.5, 77, None, None), (9001, SPLIT, 9, 59.9, 0, None, None)]
    changed = [r if r[1] < SPLIT else (r[0] + 10_000, r[1], r[2] * 50, *r[3:]) for r in rows + new * 2]
    first, second = (sorted((r.deal_id % 10_000, r.estimate) for r in price_estimates(spark.createDataFrame(x, SALES), SPLIT).collect())
                     for x in (rows + new * 2, changed))
    assert [i for i, _ in first] == [i for i, _ in second] and len(first) == 44
    assert [e for _, e in first] == pytest.approx([e for _, e in second], rel=1e-9)
    assert all(0 < e < math.inf for _, e in first)
    with pytest.raises(ValueError, match="no sales before"):
        price_estimates(spark.createDataFrame(new, SALES), SPLIT)


def test_estimates_beat_the_district_median(spark, sf_small):
    got = jobs.price_estimates(spark, sf_small).collect()
    past: dict = {}
    for r in read_table(spark, sf_small, "ledger_trades").where("deal_date < '2026-01-01' and amount > 0 and area_m2 > 0").collect():
        past.setdefault(r.district_code, []).append(r.amount / r.area_m2)
    every = [v for values in past.values() for v in values]
    plain = [abs(math.log(r.area_m2 * statistics.median(past.get(r.district_code, every)) / r.amount)) for r in got]
    assert statistics.mean(abs(math.log(r.estimate / r.amount)) for r in got) <= 0.85 * statistics.mean(plain)
