"""Parsing landed responses: envelope verdicts, item tags and parse status.

All XML bodies here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tradelake.operators import fetches as FX
from tradelake.operators import trades as TR
from tradelake.sources.responses import item_records, needs_parser, with_envelope
from tradelake.sources.tables import API_RESPONSES

BASE_TAGS = [("거래금액", "    82,500"), ("건축년도", "1999"), ("년", "2023"), ("월", "1"), ("일", "2"),
             ("도로명", "가나로"), ("법정동", " 가나동"), ("아파트", "두산"), ("전용면적", "84.97"),
             ("지번", "232-1"), ("지역코드", "11110"), ("층", "7")]


def item(**changes) -> str:
    """An <item> built from BASE_TAGS; a value of None drops the tag, '/' makes
    it empty (<tag/>), a list repeats it."""
    parts = []
    for tag, value in BASE_TAGS:
        v = changes.get(tag, value)
        if v is None:
            continue
        for one in (v if isinstance(v, list) else [v]):
            parts.append(f"<{tag}/>" if one == "/" else f"<{tag}>{one}</{tag}>")
    return "<item>" + "".join(parts) + "</item>"


def body(*items: str, total: int | None = None, code: str = "00") -> str:
    total = len(items) if total is None else total
    return ('<?xml version="1.0" encoding="UTF-8"?><response><header><resultCode>' + code
            + "</resultCode></header><body><items>" + "".join(items)
            + f"</items><numOfRows>10</numOfRows><pageNo>1</pageNo><totalCount>{total}</totalCount></body></response>")


def responses(spark, rows):
    """rows: (response_id, fetch_id, code, month, page, fetched_at day, status, body)."""
    data = []
    for rid, fid, code, month, page, day, status, b in rows:
        ts = dt.datetime(2024, 1, 1) + dt.timedelta(days=day)
        data.append((rid, fid, code, month, page, 10, ts, ts + dt.timedelta(hours=1), status, b))
    return spark.createDataFrame(data, API_RESPONSES)


def parse_one(spark, xml_item: str):
    df = responses(spark, [(1, 1, "11110", "202301", 1, 0, 200, body(xml_item))])
    rows = TR.with_parse_status(item_records(df)).collect()
    assert len(rows) == 1
    return rows[0]


def test_base_item_keeps_text_exactly(spark):
    r = parse_one(spark, item())
    assert r.parse_status == "ok" and r.field is None
    typed = TR.parse_trades(item_records(responses(spark, [(1, 1, "11110", "202301", 1, 0, 200,
                                                                 body(item()))]))).first()
    assert typed.amount == 82500 and typed.deal_date == dt.date(2023, 1, 2)
    assert typed.dong == " 가나동" and typed.area_m2 == 84.97 and typed.floor_no == 7


@pytest.mark.parametrize("changes,status,field", [
    ({"층": "-1"}, "ok", None),
    ({"도로명": "/"}, "ok", None),
    ({"층": ["7", "9"]}, "ok", None),
    ({"도로명": None}, "missing_tag", "road"),
    ({"층": "/"}, "bad_value", "floor"),
    ({"월": "2", "일": "30"}, "bad_value", "date"),
    ({"거래금액": "abc", "층": None}, "bad_value", "amount"),
    ({"도로명": None, "층": "x"}, "missing_tag", "road"),
    ({"거래금액": "-"}, "bad_value", "amount"),
    ({"지역코드": " 11110 "}, "ok", None),
    ({"전용면적": ""}, "bad_value", "area"),
    ({"년": "0000"}, "bad_value", "date"),
])
def test_parse_status_follows_field_order(spark, changes, status, field):
    r = parse_one(spark, item(**changes))
    assert (r.parse_status, r.field) == (status, field)


def test_first_of_repeated_tag_and_empty_text(spark):
    r = parse_one(spark, item(층=["7", "9"], 도로명="/"))
    assert r.floor_txt == "7" and r.road_txt == ""


def test_entities_and_character_references_are_decoded(spark):
    # Items with references go through the XML parser; values must match.
    r = parse_one(spark, item(아파트="A &amp; B &#54620;", 도로명="&lt;가&gt;"))
    assert r.apartment_txt == "A & B 한" and r.road_txt == "<가>"


@pytest.mark.parametrize("name", ["두산", "두산 &amp; 가나", "<![CDATA[두산]]>"])
def test_odd_items_read_the_same_with_and_without_the_parser(spark, name):
    # Made-up items; names with a reference or CDATA go through the XML parser.
    odd = [item(아파트=name, 층=["/", "9"]), item(아파트=name, 도로명=None, 월="  "), "<item/>", "<item></item>"]
    df = responses(spark, [(rid, 1, "11110", "202301", 1, 0, 200, b) for rid, b in
                           [(None, body(*odd)), (2, body(*odd)), (2, body(*odd)), (3, None), (4, "")]])
    rows = item_records(df, keep=["response_id"]).collect()
    assert sorted((r.response_id or 0, r.item_no) for r in rows) == sorted(
        (rid, no) for rid in (0, 2, 2) for no in (1, 2, 3, 4))
    texts = {r.item_no: (r.floor_txt, r.road_txt, r.month_txt) for r in rows}
    assert texts == {1: ("", "가나로", "1"), 2: ("7", None, "  "), 3: (None, None, None), 4: (None, None, None)}


def test_only_items_with_special_markup_need_the_parser(spark):
    # Made-up items, some of them deliberately not well-formed.
    plain = [item(), "<item/>", "", "<a>b c > d !</a>", "<a> <b> </b>\n</a>", "a b", "<a", "<a<b>c d</b>"]
    special = ["<a>&lt;</a>", "<a>b\r</a>", "<a><!-- b --></a>", "<![CDATA[a]]>", '<a b="c"/>', "<a\n>b</a>", "<a>b</a >",
               "< a>", "<a ", "<a<b c>"]
    rows = spark.createDataFrame([(x,) for x in [*plain, *special, None]], "x string")
    got = {r.x: r.needs for r in rows.select("x", needs_parser(F.col("x")).alias("needs")).collect()}
    assert got == dict.fromkeys(plain, False) | dict.fromkeys(special, True) | {None: None}


def test_plain_items_find_tags_inside_other_elements(spark):
    r = parse_one(spark, item(도로명=None, 층="<b>3</b>").replace("</item>", "<x><도로명>가나로</도로명></x></item>"))
    assert r.road_txt == "가나로" and r.floor_txt is None


def test_items_keep_document_order_and_repeats(spark):
    df = responses(spark, [(1, 1, "11110", "202301", 1, 0, 200, body(item(층="1"), item(층="2"), item(층="1")))])
    rows = item_records(df, with_xml=True).orderBy("item_no").collect()
    assert [r.floor_txt for r in rows] == ["1", "2", "1"]
    assert [r.item_no for r in rows] == [1, 2, 3]
    assert rows[0].item_xml == rows[2].item_xml == item(층="1")


def test_envelope_verdicts(spark):
    df = responses(spark, [
        (1, 1, "11110", "202301", 1, 0, 200, body(item())),
        (2, 2, "11110", "202301", 1, 0, 500, None),
        (3, 3, "11110", "202301", 1, 0, 200, body(item())[:150]),
        (4, 4, "11110", "202301", 1, 0, 200, body(code="22")),
        (5, 5, "11110", "202301", 1, 0, 503, "<html><body>busy</body></html>"),
        (6, 6, "11110", "202301", 1, 0, 200, None),
    ])
    got = {r.response_id: (r.usable, r.reason, r.result_code) for r in with_envelope(df).collect()}
    assert got[1] == (True, None, "00")
    assert got[2][1] == "http_status" and got[5][1] == "http_status"
    assert got[3][:2] == (False, "malformed")
    assert got[4] == (False, "api_error", "22")
    assert got[6][:2] == (False, "malformed")


def test_no_items_gives_no_rows(spark):
    df = responses(spark, [(1, 1, "11110", "202301", 1, 0, 200, body(total=0))])
    assert item_records(df).count() == 0


# ----------------------------------------------------------------- fetch choice

def test_complete_fetch_selection(spark):
    two_pages = [item(층=str(i)) for i in range(12)]
    rows = [
        # fetch 1: two pages of 10, complete, older
        (1, 1, "11110", "202301", 1, 0, 200, body(*two_pages[:10], total=12)),
        (2, 1, "11110", "202301", 2, 0, 200, body(*two_pages[10:], total=12)),
        # fetch 2: newer but page 2 missing -> incomplete
        (3, 2, "11110", "202301", 1, 5, 200, body(*two_pages[:10], total=12)),
        # fetch 3: newest, page 2 failed once then retried -> complete; the retry stands for page 2
        (4, 3, " 11110", "202301", 1, 7, 200, body(*two_pages[:10], total=12)),
        (5, 3, "11110", "202301", 2, 7, 500, None),
        (6, 3, "11110", "202301", 2, 8, 200, body(item(층="99"), item(층="98"), total=12)),
        # landed twice
        (6, 3, "11110", "202301", 2, 8, 200, body(item(층="99"), item(층="98"), total=12)),
        # other cell: pages disagree on the total -> incomplete
        (7, 4, "11140", "202301", 1, 0, 200, body(*two_pages[:10], total=12)),
        (8, 4, "11140", "202301", 2, 0, 200, body(*two_pages[10:], total=13)),
        # other cell: an empty complete fetch
        (9, 5, "11170", "202301", 1, 0, 200, body(total=0)),
    ]
    df = responses(spark, rows)
    meta = FX.response_meta(df)
    cur = {(r.request_code, r.deal_month): r for r in FX.current_fetches(meta).collect()}
    assert set(cur) == {("11110", "202301"), ("11170", "202301")}
    assert cur[("11110", "202301")].fetch_id == 3 and cur[("11110", "202301")].pages == 2
    assert cur[("11170", "202301")].pages == 1 and cur[("11170", "202301")].total_count == 0
    items = FX.current_items(df, meta=meta).collect()
    assert sorted(r.floor_txt for r in items if r.page == 2) == ["98", "99"]
    assert len(items) == 12


def test_fetch_changes_counts_multiset_differences(spark):
    a, b, c = item(층="1"), item(층="2"), item(층="3")
    df = responses(spark, [
        (1, 1, "11110", "202301", 1, 0, 200, body(a, b, b)),
        (2, 2, "11110", "202301", 1, 3, 200, body(a, b, c)),
        (3, 3, "11110", "202301", 1, 6, 200, body(a, b, c)),
    ])
    got = {(r.prev_fetch_id, r.fetch_id, r.change, r.item_xml, r.n) for r in FX.fetch_changes(df).collect()}
    assert got == {(1, 2, "removed", b, 1), (1, 2, "added", c, 1)}


def test_responses_that_landed_twice_change_nothing(spark):
    a, b, c = item(층="1"), item(층="2"), item(층="3")
    rows = [
        (1, 1, "11110", "202301", 1, 0, 200, body(a, b, b)),
        (2, 2, "11110", "202301", 1, 3, 200, body(a, b, c, c)),
        (3, 3, "11110", "202301", 1, 6, 200, body(a, b, b)),
    ]
    changes = lambda rows: sorted(map(tuple, FX.fetch_changes(responses(spark, rows)).collect()))
    assert changes([*rows, *rows[1:]]) == changes(rows) and len(changes(rows)) == 4


# ----------------------------------------------------------------- full refresh

def refresh_inputs(spark, first_item: str):
    from tradelake.sources.tables import AREA_CODES
    codes = spark.createDataFrame([("1100000000", "서울특별시", "존재"), ("1111000000", "서울특별시 종로구", "존재")],
                                  AREA_CODES)
    df = responses(spark, [(1, 1, "11110", "202301", 1, 0, 200, body(first_item, item()))])
    return df, codes


def test_full_refresh_policies_and_refusals(spark, tmp_path):
    from tradelake.plans.refresh import RefreshRefused, full_refresh
    df, codes = refresh_inputs(spark, item(층="x"))
    kw = dict(start_year=2023, as_of="2023-01-31")
    with pytest.raises(RefreshRefused):
        full_refresh(spark, df, codes, out_dir=str(tmp_path / "a"), allow_partial=True, **kw)
    assert spark.read.parquet(str(tmp_path / "a" / "quarantine")).count() == 1
    dropped = full_refresh(spark, df, codes, out_dir=str(tmp_path / "b"), allow_partial=True, bad_value="drop", **kw)
    assert spark.read.parquet(dropped.table_path).count() == 1
    kept = full_refresh(spark, df, codes, out_dir=str(tmp_path / "c"), allow_partial=True, bad_value="null_row", **kw)
    rows = spark.read.parquet(kept.table_path).collect()
    assert len(rows) == 2 and all(r.district == "종로구" for r in rows)
    assert sum(r.amount is None for r in rows) == 1
    assert kept.snapshot_path.endswith("trades_2023-01-31")
    lines = sorted(r.value for r in spark.read.text(kept.snapshot_path).collect())
    assert lines == [",,,,,,,,,,종로구", "2023-01-02,82500,1999,가나로, 가나동,두산,84.97,232-1,11110,7,종로구"]
    with pytest.raises(RefreshRefused):
        full_refresh(spark, df, codes, out_dir=str(tmp_path / "d"), bad_value="null_row",
                     start_year=2023, as_of="2023-02-28")
    empty = responses(spark, [(1, 1, "11110", "202301", 1, 0, 200, body(total=0))])
    with pytest.raises(RefreshRefused):
        full_refresh(spark, empty, codes, out_dir=str(tmp_path / "e"), allow_partial=True, **kw)
