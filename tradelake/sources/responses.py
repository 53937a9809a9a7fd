"""Landed API responses: envelope checks and per-item records.

A landed response carries the XML document the open-data API returned for one
page of one district and month. The document is parsed in the JVM with
``from_xml`` (a streaming StAX parser), never with Python:

- :func:`with_envelope` reads only the header and the paging fields. A body
  cut off mid-document fails to parse and is reported as malformed.
- :func:`item_records` explodes ``response/body/items/item`` into one row per
  item, holding the raw text of the tags the ingest reads.

Text is kept exactly as sent (``ignoreSurroundingSpaces`` off), entities are
decoded by the parser, an empty element gives ``''`` and a missing tag NULL.
Each tag is read as an array so that a repeated tag yields its first value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.functions.parsing import strip_space

# Child tags of <item> read into the trade table, in the order they are
# checked, with the column that holds each one's raw text.
ITEM_TAGS = [
    ("거래금액", "amount_txt"),
    ("건축년도", "build_year_txt"),
    ("년", "year_txt"),
    ("월", "month_txt"),
    ("일", "day_txt"),
    ("도로명", "road_txt"),
    ("법정동", "dong_txt"),
    ("아파트", "apartment_txt"),
    ("전용면적", "area_txt"),
    ("지번", "lot_txt"),
    ("지역코드", "code_txt"),
    ("층", "floor_txt"),
]

# Cancellation tags: the flag ('O' when the sale was cancelled) and the date
# the cancellation was reported, as 'yy.MM.dd'.
CANCEL_TAGS = [
    ("해제여부", "cancel_flag_txt"),
    ("해제사유발생일", "cancel_date_txt"),
]

XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": "_corrupt_record",
}

_ENVELOPE = T.StructType([
    T.StructField("header", T.StructType([T.StructField("resultCode", T.StringType())])),
    T.StructField("body", T.StructType([
        T.StructField("numOfRows", T.StringType()),
        T.StructField("pageNo", T.StringType()),
        T.StructField("totalCount", T.StringType()),
    ])),
    T.StructField("_corrupt_record", T.StringType()),
])

# A raw <item> element: an empty one, or from its start tag to its end tag. An
# end tag inside a CDATA section is text.
ITEM_ELEMENT = (r"(?s)<item(?:\s[^<>]*)?/>"
                r"|<item(?:\s[^<>]*)?>(?:[^<]++|<!\[CDATA\[.*?\]\]>|<(?!/item\s*>))*+</item\s*>")
# Comments, and the CDATA sections in which they would be text.
COMMENT = r"(?s)(<!\[CDATA\[.*?\]\]>)|<!--.*?-->"
# The end of a document; only comments and white space may follow the root.
DOCUMENT_END = r"(?s)</response\s*>\s*(?:<!--.*?-->\s*)*$"


def _items_schema(tags: list[tuple[str, str]]) -> T.StructType:
    item = T.StructType([T.StructField(tag, T.ArrayType(T.StringType())) for tag, _ in tags])
    return T.StructType([
        T.StructField("body", T.StructType([
            T.StructField("items", T.StructType([
                T.StructField("item", T.ArrayType(item)),
            ])),
        ])),
    ])


def cell_code(request_code: Column) -> Column:
    """The district code of a request with surrounding white space removed."""
    return strip_space(request_code)


def with_envelope(responses: DataFrame) -> DataFrame:
    """Add envelope fields and the usability verdict of each response.

    Added columns: ``well_formed`` (the body is a complete XML document),
    ``result_code``, ``total_count`` (int), ``usable`` (status 200, a complete
    document and result code ``'00'``) and ``reason`` (NULL when usable, else
    ``http_status``, ``malformed`` or ``api_error``).
    """
    env = F.from_xml(F.col("body"), _ENVELOPE, XML_OPTIONS)
    # The envelope comes out of a one-row generator: a later filter on its
    # fields is then pushed down only to the generator's output, instead of
    # inlining (and repeating) the XML parse below it and below any
    # repartitioning of the scan.
    out = (responses
           .select("*", F.inline(F.array(F.struct(env.alias("_env")))))
           .withColumn("well_formed", F.col("body").isNotNull() & F.col("_env").isNotNull()
                       & F.col("_env._corrupt_record").isNull() & F.col("body").rlike(DOCUMENT_END))
           .withColumn("result_code", F.when(F.col("well_formed"), F.col("_env.header.resultCode")))
           .withColumn("total_count", strip_space(F.col("_env.body.totalCount")).try_cast("int"))
           .drop("_env"))
    usable = (F.col("status") == 200) & F.col("well_formed") & (F.col("result_code") == "00")
    reason = (F.when(F.col("status").isNull() | (F.col("status") != 200), "http_status")
              .when(~F.col("well_formed"), "malformed")
              .when(F.col("result_code").isNull() | (F.col("result_code") != "00"), "api_error"))
    return (out.withColumn("usable", F.coalesce(usable, F.lit(False)))
               .withColumn("reason", F.when(~F.col("usable"), reason)))


# Items the regular-expression reader cannot take exactly: entity or
# character references, CDATA or comments, carriage returns (which XML
# normalises) and tags with attributes or inner spaces. These go through the
# XML parser, which decodes and normalises them (see :func:`needs_parser`).
SPECIAL_TAG = r"<(?:!|[^<>\s]*+\s)"

# One child element of a plain item: its name, then either '/>' or its text
# (no markup inside) and the matching end tag.
CHILD_ELEMENT = r"<([^<>/\s]+)(?:/>|>([^<]*)</\1>)"


def _item_schema(tags: list[tuple[str, str]]) -> T.StructType:
    return T.StructType([T.StructField(tag, T.ArrayType(T.StringType())) for tag, _ in tags])


def needs_parser(item: Column) -> Column:
    """Whether a raw item has to be read by the XML parser.

    Single characters are searched for as text: as alternatives of the regular
    expression they would be tried at every character of the item.
    """
    return item.contains("&") | item.contains("\r") | item.rlike(SPECIAL_TAG)


def item_elements(body: Column) -> Column:
    """The raw ``<item>`` elements inside ``<items>`` of a body, in order."""
    body = F.when(body.contains("<!--"), F.regexp_replace(body, COMMENT, "$1")).otherwise(body)
    items = F.regexp_extract(body, r"(?s)<items(?:\s[^<>]*)?>(.*)</items\s*>", 1)
    return F.regexp_extract_all(items, F.lit(ITEM_ELEMENT), 0)


def item_records(responses: DataFrame, *, keep: list[str] | None = None,
                 with_xml: bool = False, extra_tags: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row per ``<item>`` of each response body, in document order.

    ``keep`` lists response columns carried onto every item row (default
    ``response_id``). ``item_no`` counts from 1 within a response. Each tag
    column holds the text of the tag's first occurrence. With ``with_xml`` the
    raw element text, from ``<item>`` to ``</item>``, is added as ``item_xml``.
    A response without items gives no rows.

    Items are split out of the body with a regular expression and plain
    items are read with built-in string expressions; an item using XML
    features those cannot read exactly (see :func:`needs_parser`) is parsed with
    ``from_xml`` instead. Both give the same values.
    """
    keep = keep or ["response_id"]
    tags = ITEM_TAGS + (extra_tags or [])
    schema = _item_schema(tags)
    # The tag texts are read before the explode, so the items come out of the
    # generator with them as plain columns: a later filter on the parse
    # outcome is then pushed down to the generator's output and cannot inline
    # (and repeat) the regular expressions. It also keeps the code that Spark
    # generates for the item rows short: a method of more than 8,000 bytes is
    # never compiled by the JVM, and the lookups of twelve tags exceed that.
    raw = lambda e: [e["xml"].alias("xml")] if with_xml else []
    flagged = F.transform(item_elements(F.col("body")),
                          lambda x: F.struct(x.alias("xml"), needs_parser(x).alias("needs")))
    split = F.transform(flagged, lambda e: F.struct(
        *raw(e),
        F.when(e["needs"], F.from_xml(e["xml"], schema, XML_OPTIONS)).alias("parsed"),
        F.when(~e["needs"], F.regexp_extract_all(e["xml"], F.lit(CHILD_ELEMENT), 1)).alias("names"),
        F.when(~e["needs"], F.regexp_extract_all(e["xml"], F.lit(CHILD_ELEMENT), 2)).alias("texts")))
    # An item has either ``parsed`` or ``names`` and ``texts``; a missing tag is at position 0.
    text = lambda e, tag: F.coalesce(F.get(e["parsed"][tag], F.lit(0)),
                                     F.get(e["texts"], (F.array_position(e["names"], tag) - 1).cast("int")))
    read = F.transform(split, lambda e: F.struct(*raw(e), *[text(e, tag).alias(name) for tag, name in tags]))
    exploded = responses.select(*keep, F.posexplode(read).alias("_pos", "_it"))
    out = [*keep, (F.col("_pos") + 1).cast("int").alias("item_no"), *[F.col(f"_it.{name}") for _, name in tags]]
    if with_xml:
        out.append(F.col("_it.xml").alias("item_xml"))
    return exploded.select(*out)


def item_texts(responses: DataFrame, *, keep: list[str] | None = None) -> DataFrame:
    """One row per ``<item>`` with only its raw element text (``item_xml``)
    and ``item_no``; for jobs that compare items as text and read no tags."""
    keep = keep or ["response_id"]
    return (responses.select(*keep, F.posexplode(item_elements(F.col("body"))).alias("_pos", "item_xml"))
            .select(*keep, (F.col("_pos") + 1).cast("int").alias("item_no"), "item_xml"))
