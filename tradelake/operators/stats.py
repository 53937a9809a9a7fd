"""Aggregate statistics over the published trade table.

Counts and sums use partial (map-side) aggregation, so a district holding a
large share of all sales costs no more than any other. Exact medians are
computed by distributed ranking (see ``ordering.ranked_within``) instead of
collecting a group's values into one task; approximate quantiles and
distinct counts use bounded-size sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.operators.ordering import ranked_within


def district_totals(trades: DataFrame) -> DataFrame:
    """Row count and total amount per district text (NULL total if no amounts)."""
    return trades.groupBy("district").agg(F.count("*").alias("n"), F.sum("amount").alias("total"))


def exact_median(df: DataFrame, group: list[str], value: str, name: str, count: str | None = None) -> DataFrame:
    """Exact median of ``value`` per group; the mean of the two middle values
    for an even count. Rows with a NULL value are ignored. With ``count``, a column
    of that name holds the group's number of values."""
    rows = df.where(F.col(value).isNotNull()).select(*group, value)
    ranked = ranked_within(rows, group, [F.col(value).asc()], "_rank")
    n = F.col("_group_n")
    middle = (F.col("_rank") == F.floor((n + 1) / 2)) | (F.col("_rank") == F.floor(n / 2) + 1)
    counts = [F.max("_group_n").alias(count)] if count else []
    return ranked.where(middle).groupBy(*group).agg(F.avg(F.col(value).cast("double")).alias(name), *counts)


def monthly_district_prices(trades: DataFrame) -> DataFrame:
    """Per district code and month: sale count, median amount and median
    amount per square metre. Rows need a date, an amount, a district code and
    a positive area."""
    rows = (trades.where(F.col("deal_date").isNotNull() & F.col("amount").isNotNull()
                         & F.col("district_code").isNotNull() & (F.col("area_m2") > 0))
            .select("district_code", F.trunc("deal_date", "month").alias("month"), "amount",
                    (F.col("amount") / F.col("area_m2")).alias("per_m2")))
    keys = ["district_code", "month"]
    counts = rows.groupBy(*keys).agg(F.count("*").alias("n"))
    med_amount = exact_median(rows, keys, "amount", "median_amount")
    med_m2 = exact_median(rows, keys, "per_m2", "median_per_m2")
    return counts.join(med_amount, keys).join(med_m2, keys).select(
        *keys, "n", "median_amount", "median_per_m2")


def approx_price_quantiles(trades: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per district: exact count and approximate 25th, 50th and 90th
    percentile amounts. Each quantile is an amount present in the district
    whose rank is within ``n / accuracy`` of the exact rank."""
    q = F.percentile_approx("amount", [0.25, 0.5, 0.9], accuracy)
    return (trades.where(F.col("amount").isNotNull())
            .groupBy("district")
            .agg(F.count("*").alias("n"), q.alias("_q"))
            .select("district", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p90")))


def approx_distinct_complexes(trades: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct apartment names per district code (HyperLogLog++).

    ``rsd`` 0.01 keeps the 5% error bound several standard deviations away.
    """
    return (trades.where(F.col("district_code").isNotNull() & F.col("apartment").isNotNull())
            .groupBy("district_code")
            .agg(F.approx_count_distinct("apartment", rsd).alias("complexes")))
