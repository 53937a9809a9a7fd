"""Unusual but valid XML and JSON, folder tables and refused input. All bodies are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tradelake import jobs
from tradelake.plans.loads import conform
from tradelake.sources.record_files import records
from tradelake.sources.responses import item_records, with_envelope

HEAD = "<response><header><resultCode>00</resultCode></header><body>"
TAIL = "<totalCount>2</totalCount></body></response>"


@pytest.mark.parametrize("items, years", [
    ("<items><item /><item><년>2001</년></item></items>", [None, "2001"]),
    ("<items ><item><년>2001</년></item></items >", ["2001"]),
    ("<items><item><년><![CDATA[20</item>01]]></년></item><item><년>7</년></item></items>", ["20</item>01", "7"]),
    ("<items><!-- <item><년>1</년></item> --><item><년>2</년></item></items>", ["2"]),
    ('<items><item a="1"><년>&#50;</년></item ></items>', ["2"]),
])
def test_items_in_any_notation(spark, items, years):
    df = spark.createDataFrame([(1, HEAD + items + TAIL)], "response_id long, body string")
    rows = item_records(df, keep=["response_id"]).orderBy("item_no")
    assert [r[rows.columns.index("year_txt")] for r in rows.collect()] == years


def test_only_white_space_and_comments_may_follow_the_document(spark):
    whole = HEAD + "<items/>" + TAIL
    bodies = [whole, whole + " \n", whole + "<!-- end -->", whole + "text", whole + "<open>", whole[:-3]]
    df = spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)], "response_id long, status int, body string")
    assert [r["usable"] for r in with_envelope(df).orderBy("response_id").collect()] == [True, True, True, False, False, False]


def test_json_lines_are_objects_or_corrupt(spark):
    lines = ['{"district":"a"} x', '{"district":"a"} {"district":"b"}', "{'district':'a'}", '{"district":"a"}] x', '{"district":"a"}} x', "[1]",
             '{"district":"a","amount":1.5}', '{"district":"a","amount":"12"}', '{"district":"a","amount":3}']
    df = spark.createDataFrame([("f", "\n".join(lines))], "file_path string, content string")
    rows = records(df).orderBy("line_no").collect()
    assert [r["corrupt"] for r in rows] == [True] * 6 + [False] * 3
    assert [r["district"] for r in rows] == [None] * 6 + ["a"] * 3


def test_ingest_reads_a_table_stored_as_a_folder(spark, sf_tiny, scratch):
    folder = f"{scratch}/folder-tables"
    for name in ("api_responses", "area_codes"):
        spark.read.parquet(f"{sf_tiny}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    from_parts = jobs.incremental_ingest(spark, folder)
    assert from_parts.count() > 0
    assert from_parts.exceptAll(jobs.full_refresh(spark, sf_tiny)).count() == 0
    assert from_parts.count() == jobs.full_refresh(spark, folder).count()
    with pytest.raises(Exception, match="(?i)not exist|not found"):
        jobs.incremental_ingest(spark, f"{scratch}/nowhere")


def test_unknown_load_columns_are_refused(spark):
    batch = spark.range(1).withColumn("amount", F.lit(1))
    with pytest.raises(ValueError, match="amonut"):
        conform(batch, batch.schema, ["id", "amonut"])
