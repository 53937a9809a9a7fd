"""Expected sale prices, learned from earlier sales.

A flat's price per square metre is explained by the market's level at the time and by
where the flat is: its district, neighbourhood, complex and size, each a refinement of
the one before. Every average is drawn towards the wider one as if that were ``prior``
further sales, so a complex with one sale is judged mostly by its neighbourhood, and one
without any sale gets the neighbourhood's average.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.operators.price_index import price_index, priced_sales
from tradelake.plans.workspace import materialized

PLACE = ["district_code", "dong", "apartment", "size"]


def market_levels(past: DataFrame, months: int = 6) -> DataFrame:
    """(month, level): logarithm of the price per square metre with the mix of districts
    held constant, averaged over the sales of ``months`` months up to each month."""
    whole = past.select(F.lit(0).alias("district_code"), "deal_date", "amount", "area_m2",
                        F.col("district_code").alias("dong"), F.lit(None).cast("string").alias("apartment"))
    # One row for each month with sales, so one task may order them all.
    number = F.year("month") * 12 + F.month("month")
    recent = Window.orderBy(number).rangeBetween(1 - months, 0)
    return price_index(whole).select("month", (F.sum(F.col("n") * F.log("price_per_m2")).over(recent) / F.sum("n").over(recent)).alias("level"))


def _key(columns: list[str]) -> Column:
    """Columns as one value, which a join also matches where some are NULL."""
    return F.struct(*columns)


def place_levels(sums: DataFrame, prior: float = 1.0) -> DataFrame:
    """``PLACE`` and its ``effect`` for every row of ``sums``, which has the number ``n``
    and the ``total`` of each place's known values. Places without any may be among them."""
    everything = sums.agg((F.sum("total") / F.sum("n")).alias("effect"))
    out = sums.select(*PLACE).crossJoin(F.broadcast(everything))  # a single row
    for depth in range(1, len(PLACE) + 1):
        part = PLACE[:depth]
        own = sums.groupBy(_key(part).alias("_key")).agg(F.sum("n").alias("_n"), F.sum("total").alias("_total"))
        out = (out.withColumn("_key", _key(part)).join(own, "_key")
               .withColumn("effect", (F.col("_total") + prior * F.col("effect")) / (F.col("_n") + prior))
               .drop("_key", "_n", "_total"))
    return out


def price_estimates(trades: DataFrame, split_date, prior: float = 1.0) -> DataFrame:
    """The sales from ``split_date`` on, with the ``estimate`` that earlier sales suggest.

    Sales need a date, a district, a positive price and a finite positive area; others
    are left out. Later prices never influence an estimate. Without earlier sales there
    is nothing to learn from, which is an error.
    """
    sales = priced_sales(trades).withColumn("size", F.floor("area_m2"))
    is_past = F.col("deal_date") < F.lit(split_date).cast("date")
    levels = materialized(market_levels(sales.where(is_past)), "market-levels")
    latest = levels.agg(F.max_by("level", "month")).first()[0]
    if latest is None:
        raise ValueError(f"no sales before {split_date} to learn prices from")
    value = F.log("amount") - F.log("area_m2") - F.col("level")
    past = (sales.where(is_past).withColumn("month", F.trunc("deal_date", "month")).join(levels, "month")
            .groupBy(*PLACE).agg(F.count("*").alias("n"), F.sum(value).alias("total")))
    asked = sales.where(~is_past).groupBy(*PLACE).agg(F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("total"))
    sums = materialized(past.unionByName(asked).groupBy(*PLACE).agg(F.sum("n").alias("n"), F.sum("total").alias("total")), "place-sums")
    effects = place_levels(sums, prior).select(_key(PLACE).alias("_place"), "effect")
    return (sales.where(~is_past).withColumn("_place", _key(PLACE)).join(effects, "_place")
            .withColumn("estimate", F.exp(F.log("area_m2") + F.col("effect") + F.lit(latest)))
            .drop("_place", "effect", "size"))
