"""Text-cell expressions for spreadsheet grids and text exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelake.functions.parsing import DECIMAL_NUMBER, strip_space


def strip_currency(c: Column) -> Column:
    """Remove every ',' and '$' from a cell, prose included."""
    return F.translate(c, ",$", "")


def percent_rest(c: Column) -> Column:
    """The cell with '%' signs stripped from both ends."""
    return F.regexp_replace(c, r"^%+|%+$", "")


def is_percent(c: Column) -> Column:
    return c.endswith("%")


def percent_ok(c: Column) -> Column:
    """A '%' cell whose rest reads as a decimal number."""
    return strip_space(percent_rest(c)).rlike(DECIMAL_NUMBER)


def percent_value(c: Column) -> Column:
    """The number of a '%' cell divided by 100, as a double."""
    return strip_space(percent_rest(c)).try_cast("double") / F.lit(100.0)


def shortest_double_text(v: Column) -> Column:
    """Shortest round-trip text of a double, in the common notation.

    Plain notation for decimal exponents -4 to 15 (``0.5``, ``12.5``,
    ``0.0001``, ``100.0``), scientific otherwise (``1e-05``, ``1.5e+16``).
    Spark's own text already holds the shortest digits; only its scientific
    form (below 0.001 or from 1e7) is rewritten.
    """
    java = v.cast("string")
    sign = F.when(java.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    body = F.regexp_replace(java, "^-", "")
    mant = F.substring_index(body, "E", 1)
    exp = F.substring_index(body, "E", -1).cast("int")
    digits_raw = F.regexp_replace(mant, r"\.", "")
    digits = F.regexp_replace(digits_raw, r"0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    nd = F.length(digits)
    # the mantissa is d.ddd, so ``exp`` is the decimal exponent of the first digit
    plain_small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    plain_big = (F.when(nd <= exp + 1, F.concat(digits, F.repeat(F.lit("0"), exp + 1 - nd), F.lit(".0")))
                 .otherwise(F.concat(digits.substr(F.lit(1), exp + 1), F.lit("."),
                                     digits.substr(exp + 2, F.lit(400)))))
    sci_mant = F.when(nd > 1, F.concat(digits.substr(F.lit(1), F.lit(1)), F.lit("."),
                                       digits.substr(F.lit(2), F.lit(400)))).otherwise(digits)
    sci_exp = F.concat(F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")), F.lpad(F.abs(exp).cast("string"), 2, "0"))
    sci = F.concat(sci_mant, F.lit("e"), sci_exp)
    rewritten = (F.when(exp < -4, sci)
                 .when(exp < 0, plain_small)
                 .when(exp < 16, plain_big)
                 .otherwise(sci))
    return F.when(v.isNull(), F.lit(None).cast("string")) \
        .when(F.isnan(v) | ~java.contains("E"), java) \
        .otherwise(F.concat(sign, rewritten))


def clean_cell(c: Column, remove_dollar_comma: bool = True, rate_to_float: bool = True) -> Column:
    """Apply the cleaning steps to one cell: currency signs, then percentages."""
    out = strip_currency(c) if remove_dollar_comma else c
    if rate_to_float:
        out = F.when(is_percent(out) & percent_ok(out), shortest_double_text(percent_value(out))).otherwise(out)
    return out


def bad_percent(c: Column) -> Column:
    """True for a '%' cell that does not read as a number."""
    return is_percent(c) & ~percent_ok(c)


def csv_field(c: Column) -> Column:
    """One CSV field: quoted when it holds a comma, quote or line break,
    with inner quotes doubled; NULL becomes an empty field."""
    needs = c.rlike("[,\"\r\n]")
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs, quoted).otherwise(c), F.lit(""))


def as_text(c: Column, data_type: str) -> Column:
    """A value as sheet or CSV text: dates 'yyyy-MM-dd', timestamps
    'yyyy-MM-dd HH:mm:ss', numbers in plain decimal, NULL as NULL."""
    if data_type == "date":
        return F.date_format(c, "yyyy-MM-dd")
    if data_type.startswith("timestamp"):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")
