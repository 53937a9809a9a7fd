"""Area prices on a small made-up registry."""

from __future__ import annotations

import datetime as dt

from tradelake.operators.areas import area_prices

CODES = [
    ("1100000000", "가시", "존재"), ("1111000000", "가시  나구 ", "존재"), ("1111010100", "가시 나구 다동", "존재"),
    ("1111010200", "가시 나구 다동", "존재"), ("1111010300", "가시 나구 라동", "폐지"), ("1111010201", "가시 나구 다동 마리", "존재"),
    ("1122000000", "가시 바구", "폐지"),
]
SALES = "deal_date date, amount long, area_m2 double, district_code int, dong string"


def sale(year: int, amount: int, dong: str | None = " 다동", district: int | None = 11110, area: float = 10.0) -> tuple:
    return dt.date(year, 3, 1), amount, area, district, dong


def test_sales_count_at_every_level_in_force(spark):
    rows = [sale(2020, 100), sale(2020, 200), sale(2020, 200), sale(2020, 600), sale(2021, 400, "라동"), sale(2021, 800, None),
            sale(2021, 1000, "다동", 11220), sale(2023, 300), sale(2023, 0), sale(2023, 5, area=float("nan")), sale(2023, 5, district=None)]
    found = area_prices(spark.createDataFrame(rows, SALES), spark.createDataFrame(CODES, "code string, name string, is_exist string"))
    city, district, place = ("1100000000", "가시", "city"), ("1111000000", "가시 나구", "district"), ("1111010200", "가시 나구 다동", "neighbourhood")
    want = {(*a, 2020, 4, 20.0, None) for a in (city, district, place)} | {(*a, 2023, 1, 30.0, None) for a in (city, district, place)}
    want |= {(*city, 2021, 3, 80.0, 4.0), (*district, 2021, 2, 60.0, 3.0)}
    got = [tuple(r) for r in found.select("code", "name", "level", "year", "n", "median_per_m2", "ratio").collect()]
    assert len(got) == len(want) and set(got) == want
