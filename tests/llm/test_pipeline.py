"""Every pipeline stage on odd documents. All texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tradelake.llm import contamination, jobs, mixing

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, score string, predicted string, copy string, "
          "copies string, size string, spans string, word string, maybe string")
OWN = ("own score", "own verdict", "own copy", "own copies", "own size", "own spans", "own word", "own maybe")


@pytest.fixture(scope="module")
def documents(spark, sf_tiny):
    good = [r["text"] for r in spark.read.parquet(f"{sf_tiny}/documents.parquet").join(
        spark.read.parquet(f"{sf_tiny}/labels.parquet").where("quality = 1 and toxic = 0"), "doc_id").limit(12).collect()]
    rows = [(i, text) for i, text in enumerate(good)]
    rows += [(1, good[1]), (None, "no id " + good[2]), (None, "no id " + good[2]), (50, None), (51, ""), (None, None)]
    return spark.createDataFrame([(i, t, "en", "a", len(t or ""), *OWN) for i, t in rows], SCHEMA)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_keep_the_columns_and_take_odd_rows(spark, sf_tiny, documents, name, stage):
    after = stage(spark, documents, sf_tiny)
    assert after.columns == documents.columns
    rows = after.collect()
    assert rows and {tuple(r)[5:] for r in rows} == {OWN}
    assert stage(spark, documents.limit(0), sf_tiny).count() == 0


def test_one_of_several_equal_rows_stays(spark, sf_tiny):
    words = " ".join(f"w{i}" for i in range(80))
    rows = [(1, words), (1, words), (None, words), (None, words), (2, words + " more"), (3, "alone"), (None, "x"), (None, "x"), (4, None), (5, None)]
    docs = spark.createDataFrame([(i, t, "a") for i, t in rows], "doc_id long, text string, source string")
    kept = Counter((r["doc_id"], r["text"]) for r in jobs.keep_first_copies(spark, docs, sf_tiny).collect())
    assert kept == Counter([(1, words), (3, "alone"), (None, "x"), (4, None), (5, None)])


def test_secrets_are_masked(spark, sf_tiny):
    token = "9f" * 20
    docs = spark.createDataFrame([(1, f'set token = "{token}" here', 0), (2, f"commit {token} fixed it", 0)], "doc_id long, text string, n_chars long")
    texts = [r["text"] for r in jobs.mask_personal_data(spark, docs, sf_tiny).orderBy("doc_id").collect()]
    assert texts == ['set token = "<SECRET>" here', f"commit {token} fixed it"]


def test_only_documents_that_may_be_dropped_are_shuffled(spark, sf_tiny):
    docs = spark.read.parquet(f"{sf_tiny}/documents.parquet")
    plan = jobs.keep_first_copies(spark, docs, sf_tiny)._jdf.queryExecution().sparkPlan()
    while "Union" not in plan.nodeName():
        plan = plan.children().head()
    branches = [plan.children().apply(i) for i in range(plan.children().size())]
    joins = [[line for line in str(b).splitlines() if "Join" in line] for b in branches]
    assert len(joins[0]) == 1 and "BroadcastHashJoin" in joins[0][0] and len(joins[1]) == 2


def test_the_mix_meets_its_targets_without_moving_texts(spark, sf_tiny):
    rng = random.Random(8)
    rows = [(i, "w " * rng.randrange(1, 60), rng.choice(["a", "a", "b", "c", None])) for i in range(4_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = jobs.mix_sources(spark, docs, sf_tiny)
    targets = {r["source"]: r["target"] for r in mixing.mixed(docs).select("source", "target").distinct().collect()}
    taken = mix.groupBy("source").agg(F.sum(F.size(F.split("text", " ")) - 1).alias("words"), F.max("copy").alias("copy")).collect()
    assert all(abs(r["words"] - targets[r["source"]]) <= 120 and r["copy"] <= 2 for r in taken) and len(taken) == 4
    assert "SortMergeJoin" not in mix._jdf.queryExecution().sparkPlan().toString()
    again = jobs.mix_sources(spark, docs.repartition(5), sf_tiny)
    assert mix.exceptAll(again).count() == again.exceptAll(mix).count() == 0


def test_small_tables_start_no_python_workers(spark, sf_tiny):
    docs, items = (spark.read.parquet(f"{sf_tiny}/{name}.parquet") for name in ("documents", "benchmark"))
    for df in (mixing.mixed(docs), contamination.leaks(docs, items)):
        assert "ExistingRDD" not in df._jdf.queryExecution().toString()
