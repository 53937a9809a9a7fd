"""Price levels of official areas: cities, their districts and neighbourhoods.

The registry's ten-digit codes hold the hierarchy: two digits for the city, three for
the district, three for the neighbourhood, then zeros. A sale names its district by
code and its neighbourhood by name only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.parsing import strip_space
from tradelake.operators.districts import active_codes
from tradelake.operators.fetches import join_bounded
from tradelake.operators.price_index import priced_sales
from tradelake.operators.stats import exact_median


def areas(codes: DataFrame) -> DataFrame:
    """(place, code, name, level) of the areas in force.

    ``place`` is what a sale knows of the area: the code's first two or five digits, and
    for neighbourhoods also the last word of the name. Of areas with one place, the
    greatest code stays.
    """
    code, name = F.col("code"), F.regexp_replace(strip_space(F.col("name")), r"\s+", " ")
    level = (F.when(code.endswith("0" * 8), "city").when(code.endswith("0" * 5), "district")
             .when(code.endswith("00"), "neighbourhood"))
    place = (F.when(level == "city", code.substr(1, 2)).when(level == "district", code.substr(1, 5))
             .otherwise(F.concat(code.substr(1, 5), F.lit(" "), F.substring_index(name, " ", -1))))
    return (active_codes(codes).where(level.isNotNull())
            .groupBy(place.alias("place")).agg(F.max(F.struct("code", name.alias("name"), level.alias("level"))).alias("area"))
            .select("place", "area.*"))


def area_prices(trades: DataFrame, codes: DataFrame) -> DataFrame:
    """(code, year, name, level, n, median_per_m2, ratio) for every area and year with sales.

    ``ratio`` compares the median with the year before and is NULL without sales then.
    Sales need a date, a district, a positive price and a finite positive area. A sale
    whose neighbourhood is unknown or no longer in force still counts for its district
    and city.
    """
    district = F.col("district_code").cast("string")
    places = F.array(district.substr(1, 2), district, F.concat(district, F.lit(" "), strip_space(F.col("dong"))))
    sales = priced_sales(trades).select(F.year("deal_date").alias("year"), (F.col("amount") / F.col("area_m2")).alias("per_m2"),
                                        F.explode(places).alias("place"))
    named = areas(codes)
    placed = join_bounded(sales, named.select("place", "code"), "place")
    medians = exact_median(placed, ["code", "year"], "per_m2", "median_per_m2", count="n")
    years = Window.partitionBy("code").orderBy("year")
    before = F.when(F.lag("year").over(years) == F.col("year") - 1, F.lag("median_per_m2").over(years))
    return (medians.withColumn("ratio", F.col("median_per_m2") / before)
            .join(named.drop("place"), "code")
            .select("code", "year", "name", "level", "n", "median_per_m2", "ratio"))
