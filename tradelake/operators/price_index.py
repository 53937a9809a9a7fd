"""Price levels per district and month with the mix of complexes held constant.

The logarithm of a sale's price per square metre is explained by a level for its month
and an effect for its complex. Squared residuals plus squared effects are minimised,
so a complex with few sales says little about its effect.

For given levels, an effect is the sum of its sales' residuals divided by their number
plus one. Putting this into the equations of the levels removes the complexes by plain
aggregation. What is left of a district is one system of equations, as large as its
number of months.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVELS = "district_code int, month date, n long, price_per_m2 double, index_value double"


def priced_sales(trades: DataFrame) -> DataFrame:
    """The rows with a date, a district, a positive price and a finite positive area."""
    return trades.where("deal_date is not null and district_code is not null and amount > 0 and area_m2 > 0 "
                        "and area_m2 < double('infinity')")


def level_equations(trades: DataFrame) -> DataFrame:
    """(district_code, month, other, n, weight, total): the equations of the levels.

    A row with a null ``other`` has a month's number of sales and the right-hand side of
    its equation; the others have the coefficients.
    """
    sales = priced_sales(trades).select("district_code", F.trunc("deal_date", "MM").alias("month"), "dong", "apartment",
                                        F.log(F.col("amount") / F.col("area_m2")).alias("y"))
    # A complex has one entry for each month at most, however many sales it has.
    months = (sales.groupBy("district_code", "dong", "apartment", "month").agg(F.count("*").alias("n"), F.sum("y").alias("y"))
              .groupBy("district_code", "dong", "apartment")
              .agg(F.sum("n").alias("all_n"), F.sum("y").alias("all_y"), F.collect_list(F.struct("month", "n", "y")).alias("months")))
    each = months.select("*", F.explode("months").alias("m"))
    share = F.col("m.n") / (F.col("all_n") + 1)
    own = F.struct(F.lit(None).cast("date").alias("other"), F.col("m.n").alias("n"), F.lit(0.0).alias("weight"),
                   (F.col("m.y") - share * F.col("all_y")).alias("total"))
    pairs = F.transform("months", lambda o: F.struct(
        o["month"].alias("other"), F.lit(0).cast("long").alias("n"),
        (F.when(o["month"] == F.col("m.month"), F.col("m.n")).otherwise(0) - share * o["n"]).alias("weight"), F.lit(0.0).alias("total")))
    return (each.select("district_code", F.col("m.month").alias("month"), F.inline(F.concat(F.array(own), pairs)))
            .groupBy("district_code", "month", "other").agg(F.sum("n").alias("n"), F.sum("weight").alias("weight"), F.sum("total").alias("total")))


def _solved(rows: pd.DataFrame) -> pd.DataFrame:
    """The levels of one district."""
    own = rows[rows["other"].isna()].sort_values("month")
    months = pd.Index(own["month"])
    pairs = rows[rows["other"].notna()]
    system = np.zeros((len(months), len(months)))
    system[months.get_indexer(pairs["month"]), months.get_indexer(pairs["other"])] = pairs["weight"]
    level = np.linalg.solve(system, own["total"].to_numpy())
    return pd.DataFrame({"district_code": own["district_code"], "month": own["month"], "n": own["n"],
                         "price_per_m2": np.exp(level), "index_value": 100 * np.exp(level - level[0])})


def price_index(trades: DataFrame) -> DataFrame:
    """(district_code, month, n, price_per_m2, index_value) for every month with sales.

    ``index_value`` is 100 in a district's first month. Sales without a date, a
    district, a positive price or a finite positive area are left out.
    """
    return level_equations(trades).groupBy("district_code").applyInPandas(_solved, LEVELS)
