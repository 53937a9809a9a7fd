"""Rendering items as XML and parsing them back changes nothing.

The tag values are generated; they are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from xml.sax.saxutils import escape

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tradelake.sources.responses import ITEM_TAGS, item_records
from tradelake.sources.tables import API_RESPONSES

# Printable text without carriage returns (which XML normalises) and without
# characters XML cannot carry.
TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs", "Cc"), blacklist_characters="\r\ufffe\uffff"),
               max_size=12) | st.sampled_from(["", " ", "  82,500", "A & B", "<x>", "\"q\"", "it's", "두산 "])
VALUE = st.none() | TEXT  # None leaves the tag out
ITEM = st.lists(VALUE, min_size=len(ITEM_TAGS), max_size=len(ITEM_TAGS))


def render(values) -> str:
    parts = []
    for (tag, _), v in zip(ITEM_TAGS, values):
        if v is None:
            continue
        parts.append(f"<{tag}/>" if v == "" else f"<{tag}>{escape(v)}</{tag}>")
    return "<item>" + "".join(parts) + "</item>"


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ITEM, min_size=1, max_size=12))
def test_items_round_trip(spark, items):
    body = ('<?xml version="1.0"?><response><header><resultCode>00</resultCode></header><body><items>'
            + "".join(render(v) for v in items) + "</items><totalCount>1</totalCount></body></response>")
    ts = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(1, 1, "11110", "202301", 1, 10, ts, ts, 200, body)], API_RESPONSES)
    rows = sorted(item_records(df).collect(), key=lambda r: r.item_no)
    assert len(rows) == len(items)
    for row, values in zip(rows, items):
        assert [row[name] for _, name in ITEM_TAGS] == list(values)
