"""The two trained models: held-out accuracy and odd rows."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tradelake.llm import jobs, language, quality


def test_quality_on_held_out_documents(spark, sf_small):
    folder = sf_small.replace("sf0.01", "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = jobs.document_quality(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 500
    assert sum(r["predicted"] == r["quality"] for r in rows) / len(rows) > 0.98


def test_quality_of_odd_rows(spark):
    kind = "doc_id long, text string, score string"
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "a " * 500_000, None), (3, "a " * 500_000, None), (None, "one", "y")], kind)
    labels = spark.createDataFrame([(1, 1), (2, None), (3, 0), (9, 1), (None, 1)], "doc_id long, good int")
    rows = quality.scored(docs, quality.train(docs, labels, "good", most_bytes=2_000_000)).collect()
    assert len(rows) == 5 and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in rows)
    none = quality.train(docs.limit(0), labels.limit(0), "good")
    assert {r["score"] for r in quality.scored(docs, none).collect()} == {0.5}
    assert quality.scored(docs.limit(0), none).count() == 0


def test_language_on_held_out_documents(spark, sf_small):
    folder = sf_small.replace("sf0.01", "sf0.1")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").where("lang is not null")
    rows = jobs.document_languages(spark, folder).where("held_out").join(truth, "doc_id").collect()
    assert len(rows) > 1_500
    assert sum(r["lang_pred"] == r["lang"] for r in rows) / len(rows) > 0.97


def test_language_of_odd_rows(spark):
    """Made-up languages of different letters; two rows carry a wrong label."""
    rng = random.Random(1)
    say = lambda letters, n: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(n))
    known = [(i, say("abcde", 60), "x") for i in range(12)] + [(i, say("cdefg", 60), "y") for i in range(20, 32)] + [(40, say("abcde", 60), "y"), (41, None, "y"), (42, "abc", None)]
    model = language.train(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    odd = [(1, None), (2, ""), (3, "12 !?"), (4, say("abcde", 3)), (5, say("cdefg", 50_000)), (6, "漢字"), (7, say("CDEFG", 9))]
    got = {r["doc_id"]: r for r in language.predicted(spark.createDataFrame([(*r, 1) for r in odd], "doc_id long, text string, score int"), model).collect()}
    assert [got[i]["lang_pred"] for i in (1, 2, 3, 4, 5, 7)] == ["und", "und", "und", "x", "y", "y"]
    assert got[6]["lang_pred"] in ("x", "y") and all(0 <= r["score"] <= 1 for r in got.values())
    nothing = language.train(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert nothing.predict(["abc"]) == (["und"], [0.0])


def test_automaton_accepts_exactly_the_substrings():
    text = [1, 2, 1, 1, 2, 3, 2, 1]
    step = language.suffix_automaton(text)
    accepted, todo = set(), [(0, ())]
    while todo:
        state, word = todo.pop()
        accepted.add(word)
        todo += [(t, (*word, c)) for c, t in step[state].items()]
    assert accepted == {tuple(text[i:j]) for i in range(9) for j in range(i, 9)}


def test_scores_ignore_labels_of_the_scored_rows(spark, sf_tiny):
    docs = spark.read.parquet(f"{sf_tiny}/documents.parquet")
    model = language.train(docs)
    plain = {r["doc_id"]: r["lang_pred"] for r in language.predicted(docs, model).collect()}
    turned = language.predicted(docs.withColumn("lang", F.lit("zz")), model)
    assert {r["doc_id"]: r["lang_pred"] for r in turned.collect()} == plain


def test_the_parse_equals_a_plain_greedy_parse():
    """Made-up texts; with few symbols, most letters are spelled."""
    rng = random.Random(6)
    say = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    samples = {"x": [say("abc de", 300)], "y": [say("bcdé f", 500), say("日本語文字", 200)]}
    for own in (3, 120):
        model = language.build(samples, own)
        texts = [say("abcdéfg 日本語火.", rng.randrange(1, 1500)) for _ in range(20)]
        names, _ = model.predict(texts)
        for text, name in zip(texts, names):
            bits = []
            for lang, weight in zip(model.languages, model.weights):
                known = [c for t in samples[lang] for c in [*model.codes(t).tolist(), 1]]
                known = bytes(c for i, c in enumerate(known) if c and (c != 1 or i and known[i - 1] != 1))
                codes, phrases = model.codes(text).tobytes(), 0
                for i in range(0, len(codes), language.BLOCK):
                    phrase = b""
                    for c in codes[i:i + language.BLOCK]:
                        phrase += bytes([c])
                        if phrase not in known:
                            phrases += 1
                            phrase = phrase[-1:] if phrase[-1:] in known else b""
                bits.append((1 + phrases) * weight)
            assert name == model.languages[int(np.argmin(bits))]


def test_scripts_of_many_letters_and_texts_without_letters(spark):
    """Two made-up languages that share a script of 3,000 letters, one of them known from a
    single long text only."""
    rng = random.Random(9)
    words = [["".join(chr(0x4E00 + rng.randrange(3_000)) for _ in range(2)) for _ in range(400)] for _ in range(2)]
    say = lambda k, n: "".join(rng.choice(words[k]) for _ in range(n))
    rows = [(i, say(0, 150), "aa") for i in range(30)] + [(99, say(1, 60_000), "bb")]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(i, say(i % 2, 60)) for i in range(40)] + [(100, "😀😀"), (101, "12 😀"), (102, "…"), (103, None)]
    found = {r["doc_id"]: r["lang_pred"] for r in language.predicted(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert [found[i] for i in range(40)] == ["aa", "bb"] * 20
    assert {found[i] for i in range(100, 104)} == {"und"}


def test_quality_training_holds_little_more_than_its_texts():
    texts = pa.array([f"word{i} of a long text. " * 20_000 for i in range(50)])
    tracemalloc.start()
    quality.fit(texts, np.arange(50) % 2, passes=1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 5 * texts.nbytes
