"""WARC archives: exact round trips, also where pages hold archive text."""

from __future__ import annotations

import base64
import hashlib

import pytest

from tradelake.llm import warc

FAKE = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"


def digest(html: str) -> str:
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


def expected(rows: list[tuple]) -> list[tuple]:
    first: dict[str, int] = {}
    for i, _, html in rows:
        first[html or ""] = min(i, first.get(html or "", i))
    out = []
    for i, _, html in rows:
        html, home = html or "", first[html or ""]
        out.append((f"<urn:page:{i}>", "response" if i == home else "revisit", None if i == home else f"<urn:page:{home}>",
                    digest(html), len(html.encode()), html.encode() if i == home else None))
    return sorted(out, key=str)


def found(df) -> list[tuple]:
    rows = df.select("record_id", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload").collect()
    return sorted(((*r[:5], None if r[5] is None else bytes(r[5])) for r in rows), key=str)


@pytest.mark.parametrize("split", [None, "700", "5000"])
def test_round_trip_with_archive_text_inside_pages(spark, scratch, split):
    """Made-up pages; some hold whole fake records, over several file splits."""
    pages = [(i, f"http://a.example/{i}", f"<p>{i}</p>" + "é" * (i * 7 % 90)) for i in range(60)]
    pages += [(100, None, None), (101, "x\r\ny", ""), (102, "http://b", FAKE * 40), (103, "http://b", "WARC/1." * 900), (7_000, "http://c", FAKE * 40),
              (104, "http://b", "\r\n\r\nWARC/1.0\r\n"), (105, "http://b", "WARC/1.1\r\nContent-Length: 99999\r\n\r\n")]
    path = f"{scratch}/warc-{split}"
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    warc.write_archives(df, path)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        if split:
            spark.conf.set("spark.sql.files.maxPartitionBytes", split)
            spark.conf.set("spark.sql.files.openCostInBytes", "0")
        assert found(warc.read_archives(spark, path)) == expected(pages)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_small_payloads_can_stay_whole_and_empty_tables_give_nothing(spark, scratch):
    kind = "page_id long, url string, html string"
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    warc.write_archives(spark.createDataFrame(rows, kind), f"{scratch}/warc-small", revisit_from=3)
    types = {r["record_id"]: r["record_type"] for r in warc.read_archives(spark, f"{scratch}/warc-small").collect()}
    assert [types[f"<urn:page:{i}>"] for i in (1, 2, 3, 4)] == ["response", "response", "response", "revisit"]
    warc.write_archives(spark.createDataFrame([], kind), f"{scratch}/warc-none")
    assert warc.read_archives(spark, f"{scratch}/warc-none").count() == 0


@pytest.mark.parametrize("length", [200, 20, 9_000])
def test_a_torn_record_is_reported_without_what_follows_it(spark, scratch, length):
    """A made-up archive whose second record is shorter than its header says."""
    one = "WARC/1.0\r\nWARC-Type: metadata\r\nWARC-Record-ID: <a>\r\nContent-Length: 2\r\n\r\nhi"
    torn = one.replace("<a>", "<b>").replace("Length: 2", f"Length: {length}")
    path = f"{scratch}/warc-torn-{length}"
    spark.createDataFrame([(x,) for x in (one, torn, one, one, one)], "value string").coalesce(1).write.option("lineSep", "\r\n\r\n").text(path)
    got = warc.read_archives(spark, path).select("record_id", "torn", "payload").collect()
    assert sorted((r[0], r[1], r[2] and bytes(r[2])) for r in got) == [("<a>", False, b"hi"), ("<b>", True, None)]
