"""Districts of a city and the request grid of one ingest run.

The area-code registry lists every legal area with a ten-digit code whose
first five digits are the district. A district's name is the second word of
its full name. The grid pairs each district with every month from January of
the start year through the as-of month: the requests one full run makes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.dates import month_spine_column

IN_FORCE = "존재"  # registry flag of an area code in force ("exists")


def _words(name: Column) -> Column:
    return F.split(F.regexp_replace(name, r"^\s+|\s+$", ""), r"\s+")


def active_codes(codes: DataFrame) -> DataFrame:
    """Registry rows whose flag says the code is in force."""
    return codes.where(F.col("is_exist") == IN_FORCE)


def city_rows(codes: DataFrame, city: str) -> DataFrame:
    """Rows naming a place inside ``city``: the name contains it and has at
    least two words, so the city's own row is left out."""
    return codes.where(F.col("name").contains(city) & (F.size(_words(F.col("name"))) >= 2))


def district_dimension(codes: DataFrame, city: str = "서울특별시") -> DataFrame:
    """One row per five-digit district code of ``city`` with its name.

    The name comes from the kept row with the greatest code, compared as
    text. Columns: district_code, district.
    """
    kept = city_rows(active_codes(codes), city)
    return (kept.select(F.substring("code", 1, 5).alias("district_code"),
                        F.col("code"), F.get(_words(F.col("name")), 1).alias("district"))
            .groupBy("district_code")
            .agg(F.max_by("district", "code").alias("district")))


def request_grid(districts: DataFrame, start_year: int, as_of: dt.date | str) -> DataFrame:
    """Every (district, month) request of a full run, with the district name.

    The months are generated next to each district row, so the grid needs no
    join. Columns: district_code, deal_month ('yyyyMM'), district.
    """
    months = month_spine_column(start_year, as_of)
    return (districts.select("district_code", "district", F.explode(months).alias("_m"))
            .select("district_code", F.date_format("_m", "yyyyMM").alias("deal_month"), "district"))
