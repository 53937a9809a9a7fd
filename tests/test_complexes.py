"""Complexes and their record prices against plain loops over the same sales."""

from __future__ import annotations

import datetime as dt
import random
import unicodedata
from collections import Counter

from tradelake.operators import complexes as C


def fold(text: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", text) if not c.isspace()).lower()


def plain_complexes(spellings: set[tuple]) -> dict[tuple, set[tuple]]:
    """Each spelling's complex, by merging every pair that matches."""
    of = {s: {s} for s in spellings}
    for a in spellings:
        for b in spellings:
            same = a[0] == b[0] and fold(a[1]) == fold(b[1]) and any(fold(x) and fold(x) == fold(y) for x, y in zip(a[2:], b[2:], strict=True))
            if same and of[a] is not of[b]:
                merged = of[a] | of[b]
                for s in merged:
                    of[s] = merged
    return of


def made_up_sales() -> list[tuple]:
    rng = random.Random(5)
    lots, names = ["1", " 1", "2", "3-1", "", "4", "5", "6"], ["가나", "가 나", unicodedata.normalize("NFD", "가나"), "Abc", "ABC", "", "다", "라", "마"]
    return [(i, rng.choice([1, 2]), rng.choice(["동", "동 ", "읍"]), rng.choice(lots), rng.choice(names), rng.choice([59.9, 59.1, 84.0]),
             dt.date(2024, 1, 1) + dt.timedelta(days=rng.randrange(40)), rng.randrange(100, 130), rng.random() < 0.2) for i in range(150)]


KIND = ("item_no int, district_code int, dong string, lot_no string, apartment string, area_m2 double, deal_date date, amount long, "
        "cancelled boolean")


def test_registry_links_spellings_over_any_number_of_steps(spark):
    rows = made_up_sales()
    count = Counter(r[1:5] for r in rows)
    want = {s: min(group, key=lambda g: (-count[g], g[1:]))[1:] for s, group in plain_complexes(set(count)).items()}
    got = C.registry(spark.createDataFrame(rows, KIND)).collect()
    assert {tuple(r)[:4]: tuple(r)[5:] for r in got} == want
    assert {tuple(r)[:4]: r["sales"] for r in got} == count and len(got) == len(count)
    assert C.registry(spark.createDataFrame([], KIND)).count() == 0


def test_record_highs_ignore_cancelled_prices_and_the_same_day(spark):
    rows = made_up_sales()
    of = plain_complexes({r[1:5] for r in rows})
    want = []
    for r in rows:
        earlier = [o[7] for o in rows if of[o[1:5]] is of[r[1:5]] and int(o[5]) == int(r[5]) and o[6] < r[6] and not o[8]]
        if earlier and r[7] > max(earlier):
            want.append((r[0], max(earlier)))
    got = C.record_highs(spark.createDataFrame(rows, KIND)).select("item_no", "previous_high").collect()
    assert want and sorted(map(tuple, got)) == want
