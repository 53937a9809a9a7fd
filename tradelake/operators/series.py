"""Price history of apartments: the rows and arrays a price chart draws.

The filter on apartment and date reaches the Parquet scan as pushed filters,
so a chart query reads only the row groups that can match.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.operators.ordering import global_row_number

# The range used when either bound of a chart request is left blank.
BLANK_RANGE = ("2023-01-01", "2023-01-02")


def _blank(v) -> bool:
    return v is None or (isinstance(v, str) and v.strip() == "")


def resolve_range(from_date, to_date) -> tuple[dt.date, dt.date]:
    """Both bounds as dates; if either is blank both fall back to BLANK_RANGE."""
    if _blank(from_date) or _blank(to_date):
        from_date, to_date = BLANK_RANGE
    as_date = (lambda v: v if isinstance(v, dt.date) else dt.date.fromisoformat(str(v).strip()))
    return as_date(from_date), as_date(to_date)


def sales_in_range(trades: DataFrame, from_date, to_date, apartment: str | None = None) -> DataFrame:
    """Trades with deal_date in the inclusive range and, if given, that apartment."""
    lo, hi = resolve_range(from_date, to_date)
    cond = F.col("deal_date").between(F.lit(lo), F.lit(hi))
    if apartment is not None:
        cond = cond & (F.col("apartment") == F.lit(apartment))
    return trades.where(cond)


def price_series(trades: DataFrame, apartment: str = "두산", from_date=None, to_date=None) -> DataFrame:
    """Sale date and amount of one apartment in a date range, in date order.

    The name matches exactly (no trimming, case folding or prefix match);
    same-day sales are all kept and ordered by amount.
    """
    return (sales_in_range(trades, from_date, to_date, apartment)
            .select("deal_date", "amount")
            .orderBy(F.col("deal_date").asc(), F.col("amount").asc_nulls_first()))


def _sorted_pairs():
    return F.array_sort(F.collect_list(F.struct("deal_date", "amount")))


def price_chart(trades: DataFrame, apartment: str = "두산", from_date=None, to_date=None) -> DataFrame:
    """One row: parallel arrays ``x`` (dates) and ``y`` (amounts) of the series.

    Empty arrays when nothing matches. The pairs are gathered with partial
    aggregation and sorted once.
    """
    rows = sales_in_range(trades, from_date, to_date, apartment)
    return (rows.agg(_sorted_pairs().alias("_p"))
            .select(F.transform("_p", lambda p: p["deal_date"]).alias("x"),
                    F.transform("_p", lambda p: p["amount"]).alias("y")))


def series_arrays(trades: DataFrame, from_date=None, to_date=None) -> DataFrame:
    """Chart arrays for every apartment name at once over a date range."""
    rows = sales_in_range(trades, from_date, to_date).where(F.col("apartment").isNotNull())
    return (rows.groupBy("apartment").agg(_sorted_pairs().alias("_p"))
            .select("apartment",
                    F.transform("_p", lambda p: p["deal_date"]).alias("x"),
                    F.transform("_p", lambda p: p["amount"]).alias("y"),
                    F.size("_p").cast("long").alias("n")))


def rows_to_json(series: DataFrame) -> DataFrame:
    """Number price-series rows and serialise each as a JSON object.

    The object holds ``DealYMD`` (date text) and ``거래금액`` (the amount as a
    number), the field names the chart endpoint serves, with NULLs written as
    ``null``.
    """
    numbered = global_row_number(series, [F.col("deal_date").asc(), F.col("amount").asc_nulls_first()])
    payload = F.to_json(
        F.struct(F.date_format("deal_date", "yyyy-MM-dd").alias("DealYMD"), F.col("amount").alias("거래금액")),
        {"ignoreNullFields": "false"})
    return numbered.select(F.col("seq").cast("long"), payload.alias("payload"))


def preview(df: DataFrame, n: int = 10, order: list | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order`` when given, so a preview repeats."""
    return (df.orderBy(*order) if order else df).limit(n)
