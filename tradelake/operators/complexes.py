"""Apartment complexes: which spellings mean the same one, and its record prices.

Sales name their complex by neighbourhood, lot number and apartment name, each typed by
hand. Two spellings of one district and neighbourhood mean the same complex if their lot
numbers or their names match, and so do spellings linked through others.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tradelake.operators.components import connected_components
from tradelake.operators.fetches import join_bounded
from tradelake.plans.workspace import materialized

SPELLING = ["district_code", "dong", "lot_no", "apartment"]

# The characters that Unicode counts as white space.
WHITE_SPACE = ("\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")
_FOLD = {ord(c): None for c in WHITE_SPACE} | {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


@F.pandas_udf(StringType())
def folded(texts: pd.Series) -> pd.Series:
    """Texts in canonical decomposition, without white space, A-Z in lower case."""
    return texts.map(lambda t: unicodedata.normalize("NFD", t).translate(_FOLD), na_action="ignore")


def complexes(sales: DataFrame) -> DataFrame:
    """Every spelling with its number of ``sales`` and the ``complex`` it means.

    The complex's number holds within this result only. Spellings are compared as a
    table of their own, so a complex with very many sales costs no more than others.
    """
    counted = sales.groupBy(*SPELLING).agg(F.count("*").alias("sales"))
    named = materialized(counted.select(
        "*", folded("dong").alias("_dong"), folded("lot_no").alias("_lot"), folded("apartment").alias("_name"),
        F.monotonically_increasing_id().alias("id")), "spellings")
    links = None
    for part in ("_lot", "_name"):
        place = ["district_code", "_dong", part]
        alike = named.where(F.col(part) != "").select("id", *place)
        first = alike.groupBy(*place).agg(F.min("id").alias("first"))
        found = alike.join(first, place).where("id > first").select("id", "first")
        links = found if links is None else links.unionByName(found)
    groups = connected_components(links).withColumnRenamed("node", "id")
    return (named.join(groups, "id", "left")
            .select(*SPELLING, "sales", F.coalesce("component", "id").alias("complex")))


def registry(sales: DataFrame) -> DataFrame:
    """Every spelling, with the most used spelling of its complex."""
    spelled = materialized(complexes(sales), "complexes")
    # The least of these is the one with the most sales, then the smallest text.
    rank = F.struct((-F.col("sales")).alias("less"), *SPELLING[1:])
    main = spelled.groupBy("complex").agg(F.min(rank).alias("main"))
    return spelled.join(main, "complex").select(*SPELLING, "sales", *[F.col(f"main.{c}").alias(f"main_{c}") for c in SPELLING[1:]])


def record_highs(sales: DataFrame) -> DataFrame:
    """The sales above every earlier uncancelled price of their flat type, with that
    ``previous_high``.

    Flats of one complex and the same whole number of square metres are one type. Needs
    the spelling's columns, ``area_m2``, ``deal_date``, ``amount`` and ``cancelled``. Sales
    of one day are not compared. Prices are first reduced to one row for each type and
    day, so the running maximum never sees more rows of a type than there are days.
    """
    flat = ["complex", "size"]
    sales = materialized(join_bounded(sales, complexes(sales).drop("sales"), SPELLING)
                         .withColumn("size", F.floor("area_m2")), "sales-by-flat")
    days = sales.groupBy(*flat, "deal_date").agg(F.max(F.when(~F.col("cancelled"), F.col("amount"))).alias("high"))
    before = Window.partitionBy(*flat).orderBy("deal_date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*flat, "deal_date", F.max("high").over(before).alias("previous_high"))
    return sales.join(days.where("previous_high is not null"), [*flat, "deal_date"]).where("amount > previous_high")
