"""Column expressions that turn raw tag text into typed values.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation. Each ``*_ok`` predicate says whether a text parses; the
matching value expression yields the typed value, NULL when it does not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_NUMBER = r"^[+-]?[0-9]+$"
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space (tabs and line breaks too)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def amount_text(c: Column) -> Column:
    """Amount text with every comma removed, then trimmed."""
    return strip_space(F.regexp_replace(c, ",", ""))


def parse_amount(c: Column) -> Column:
    """Price text such as ``'    82,500'`` to a long; NULL if not a whole number."""
    t = amount_text(c)
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast("long"))


def amount_ok(c: Column) -> Column:
    return parse_amount(c).isNotNull()


def parse_whole(c: Column, to: str = "int") -> Column:
    """Trimmed whole number with an optional sign; NULL when it does not fit."""
    t = strip_space(c)
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast(to))


def parse_decimal(c: Column) -> Column:
    """Trimmed decimal number, optionally with an exponent, as a double."""
    t = strip_space(c)
    return F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double"))


def assemble_date(year: Column, month: Column, day: Column) -> Column:
    """Calendar date from year, month and day texts; NULL if impossible.

    The year has four digits, month and day one or two; no padding or sign is
    accepted and an impossible day such as 30 February gives NULL.
    """
    shaped = (year.rlike(r"^[0-9]{4}$") & (year != "0000")
              & month.rlike(r"^[0-9]{1,2}$") & day.rlike(r"^[0-9]{1,2}$"))
    return F.when(shaped, F.try_to_date(F.concat_ws("-", year, month, day), "yyyy-M-d"))


def month_start(d: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(d, "month")
