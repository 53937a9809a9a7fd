"""Personal data against a plain Python version. All addresses and numbers are made up for the test."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tradelake.llm import personal_data as pd


def luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def base_spans(text: str) -> list[str]:
    """The spans of the kinds that always count, by the plain patterns."""
    def digits(m: str) -> str:
        return re.sub("[^0-9]", "", m)
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    ]
    return [f"{kind}:{m.start()}:{m.end()}" for kind, pattern, right in rules for m in re.finditer(pattern, text) if right(m[0])]


def spans(df) -> list[list[str]]:
    rows = pd.with_spans(df).orderBy("doc_id").select(pd.listed(F.col("spans")).alias("s")).collect()
    return [r["s"].split(",") if r["s"] else [] for r in rows]


ODD = [
    "a@b.com_x@y.org a@b.c@d.e .@-.- x@y x@y..z x@y.z. é@a.b aé@b.co",
    "1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.255 0000000.0.0.0 1.2.3.4444 9999999999999.1.1.1 1..2.3.4",
    "4111 1111 1111 1111 4111-1111-1111-1112 4111  1111 1111 1111 378282246310005 4111111111111111 7",
    "+1 (227) 555-6608, +12345678 +1234567 ++44 20 7946 0958- +1..........2 +123456789012345678",
    "🙂🙂 mail 🙂 joe@example.com 🙂 +49 30 901820",
    "a" * 5_000 + "@" + "b" * 10 + ".c", "1" * 5_000, "1." * 2_500, "+1" + "-" * 5_000, None, "", "@ + 1.1.1.1",
]


def test_base_spans_on_odd_texts(spark):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, spans string")
    got = [[s for s in row if s.split(":")[0] in pd.CERTAIN] for row in spans(df)]
    assert got == [base_spans(t or "") for t in ODD]


def test_base_spans_on_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    texts = [r["text"] for r in docs.orderBy("doc_id").collect()]
    assert [[s for s in row if s.split(":")[0] in pd.CERTAIN] for row in spans(docs)] == [base_spans(t or "") for t in texts]


def test_checksums_and_context_decide_the_other_kinds(spark):
    texts = ["GB82 WEST 1234 5698 7654 32", "GB83 WEST 1234 5698 7654 32", "ssn 123-45-6789", "part 123-45-6789", "DE89370400440532013000."]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [[s for s in row if s.split(":")[0] not in pd.CERTAIN] for row in spans(df)]
    assert found == [["iban:0:27"], [], ["ssn:4:15"], [], ["iban:0:22"]]


def test_bank_accounts_end_where_their_country_says(spark):
    """Made-up lines around published example accounts."""
    texts = ["IBAN: DE89 3704 0044 0532 0130 00 BIC: COBADEFFXXX", "DE89 3704 0044 0532 0130 00 EUR 500", "GB82WEST12345698765432 GBP 20",
             "NO93 8601 1117 947 NO93 8601 1117 947", "ref BE12 DE89 3704 0044 0532 0130 00 500", "DE89 3704 0044 0532 0130 001"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = pd.with_spans(df).orderBy("doc_id").select(F.filter("spans", lambda s: s["kind"] == "iban").alias("s"), "text").collect()
    assert [[r["text"][s["start"]:s["end"]] for s in r["s"]] for r in found] == [
        ["DE89 3704 0044 0532 0130 00"], ["DE89 3704 0044 0532 0130 00"], ["GB82WEST12345698765432"],
        ["NO93 8601 1117 947"] * 2, ["DE89 3704 0044 0532 0130 00"], []]


def test_masking_replaces_spans_and_nothing_else(spark):
    texts = ["Write to joe@example.com or +49 30 901820.", "plain", None, "", "joe@10.0.0.1 end"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = pd.with_spans(df).orderBy("doc_id").select(pd.masked(F.col("text"), F.col("spans")).alias("t")).collect()
    assert [r["t"] for r in rows] == ["Write to <EMAIL> or <PHONE>.", "plain", None, "", "<EMAIL> end"]
    assert pd.with_spans(df.limit(0)).count() == 0


def test_very_long_runs_take_linear_time(spark):
    """Runs that would make a backtracking matcher start anew at every character."""
    texts = ["a" * 2_000_000, "1" * 1_000_000, "+1" + "-" * 1_000_000, "@" * 1_000_000, "x" * 1_000_000 + "@y.z"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert spans(df) == [[], [], [], [], ["email:0:1000004"]]
