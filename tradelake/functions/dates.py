"""Date expressions: month spines and the labels used in names and exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def month_spine_column(start_year: int, as_of: dt.date | str) -> Column:
    """Array of first-of-month dates from January ``start_year`` to ``as_of``'s month.

    Empty when ``as_of`` is before the start year.
    """
    start = dt.date(int(start_year), 1, 1)
    end = _as_date(as_of).replace(day=1)
    if end < start:
        return F.array().cast("array<date>")
    return F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 month"))


def month_label(deal_month: Column) -> Column:
    """'yyyyMM' request month to the 'yyyy-MM' label."""
    return F.date_format(F.to_date(deal_month, "yyyyMM"), "yyyy-MM")


def day_stamp(d: dt.date | str) -> str:
    """The 'yyyy-MM-dd' stamp put in export names."""
    return _as_date(d).isoformat()


def reporting_end(deal_month: Column, report_days: int) -> Column:
    """The day from which all sales of a 'yyyyMM' month are reported: ``report_days``
    after the month has ended."""
    return F.date_add(F.add_months(F.try_to_date(deal_month, "yyyyMM"), 1), report_days)
