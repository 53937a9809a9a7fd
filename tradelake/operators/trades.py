"""Typing landed items into trade records.

Fields are checked in a fixed order; the first one whose tag is missing makes
the item ``missing_tag`` and the first one whose text does not parse makes it
``bad_value``. The date, assembled from year, month and day, is checked last.
A record that is not ``ok`` keeps NULL in every typed column. Everything here
is a single projection of built-in expressions over the item rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.parsing import assemble_date, parse_amount, parse_decimal, parse_whole

TYPED_COLUMNS = ["deal_date", "amount", "build_year", "road_name", "dong", "apartment", "area_m2",
                 "lot_no", "district_code", "floor_no"]

STATUSES = ["ok", "missing_tag", "bad_value"]


# Fields in the order they are checked: (name, raw text column, parsed value
# column or None for free text kept as it is).
FIELDS = [
    ("amount", "amount_txt", "_v_amount"),
    ("build_year", "build_year_txt", None),
    ("year", "year_txt", None),
    ("road", "road_txt", None),
    ("dong", "dong_txt", None),
    ("apartment", "apartment_txt", None),
    ("month", "month_txt", None),
    ("day", "day_txt", None),
    ("area", "area_txt", "_v_area"),
    ("lot", "lot_txt", None),
    ("code", "code_txt", "_v_code"),
    ("floor", "floor_txt", "_v_floor"),
]

_VALUES = ["_v_amount", "_v_area", "_v_code", "_v_floor", "_v_date"]


def with_values(items: DataFrame) -> DataFrame:
    """Add the parsed value of every typed field (NULL when it does not parse)."""
    return items.select(
        "*",
        parse_amount(F.col("amount_txt")).alias("_v_amount"),
        parse_decimal(F.col("area_txt")).alias("_v_area"),
        parse_whole(F.col("code_txt"), "int").alias("_v_code"),
        parse_whole(F.col("floor_txt"), "int").alias("_v_floor"),
        assemble_date(F.col("year_txt"), F.col("month_txt"), F.col("day_txt")).alias("_v_date"))


def with_parse_status(items: DataFrame) -> DataFrame:
    """Add ``parse_status``, ``field`` (the deciding field, NULL when ok) and
    the parsed values used by :func:`typed_columns`."""
    staged = with_values(items)
    status = field = None
    for name, raw, value in FIELDS:
        for bad, kind in ((F.col(raw).isNull(), "missing_tag"),
                          (F.col(value).isNull() if value else None, "bad_value")):
            if bad is None:
                continue
            status = F.when(bad, kind) if status is None else status.when(bad, kind)
            field = F.when(bad, name) if field is None else field.when(bad, name)
    bad_date = F.col("_v_date").isNull()
    status = status.when(bad_date, "bad_value").otherwise("ok")
    field = field.when(bad_date, "date")
    return staged.withColumn("parse_status", status).withColumn("field", field)


def typed_columns(ok: Column) -> list[Column]:
    """The ten typed trade columns from a frame with parsed values, NULL
    unless ``ok`` holds."""
    values = {
        "deal_date": F.col("_v_date"),
        "amount": F.col("_v_amount"),
        "build_year": F.col("build_year_txt"),
        "road_name": F.col("road_txt"),
        "dong": F.col("dong_txt"),
        "apartment": F.col("apartment_txt"),
        "area_m2": F.col("_v_area"),
        "lot_no": F.col("lot_txt"),
        "district_code": F.col("_v_code"),
        "floor_no": F.col("_v_floor"),
    }
    return [F.when(ok, values[c]).alias(c) for c in TYPED_COLUMNS]


def parse_trades(items: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Type item rows into trade records with their ``parse_status``.

    ``keep`` lists item columns carried through (default response_id and
    item_no).
    """
    keep = keep or ["response_id", "item_no"]
    staged = with_parse_status(items)
    ok = F.col("parse_status") == "ok"
    return staged.select(*keep, "parse_status", *typed_columns(ok))


def is_cancelled(flag: Column) -> Column:
    """Whether a sale's cancellation flag is set (NULL without one)."""
    return F.regexp_replace(flag, r"^\s+|\s+$", "") == "O"


def cancel_date(c: Column) -> Column:
    """A cancellation date written 'yy.MM.dd' (years 2000 to 2099), else NULL."""
    shaped = c.rlike(r"^[0-9]{2}\.[0-9]{2}\.[0-9]{2}$")
    return F.when(shaped, F.try_to_date(F.concat(F.lit("20"), c), "yyyy.MM.dd"))
