"""Token counts, benchmark leaks, source mixing, address rules and the pipeline."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tradelake.llm import contamination, jobs, mixing, tokens, url_filter


def vocabulary(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def test_token_counts_equal_the_library(spark, sf_tiny):
    from tokenizers import Tokenizer
    path = vocabulary("word_bpe_49k.json")
    odd = [None, "", " \n", "<|endoftext|> a<|endoftext|>b <|ENDOFTEXT|>", "é ́x a b　c", "x" * 20_000, "İI ΑΣ 'S it's 123", "a " * 60_000]
    texts = odd + [r["text"] for r in spark.read.parquet(f"{sf_tiny}/documents.parquet").collect()]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    library = Tokenizer.from_file(path)
    want = [(len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for t in texts]
    got = tokens.token_counts(docs, path).orderBy("doc_id").collect()
    assert [(r["n_bytes"], r["n_tokens"]) for r in got] == want
    assert all(r["over_limit"] == (r["n_tokens"] > 2048) for r in got)
    assert tokens.token_counts(docs.limit(0), path).count() == 0


def test_tokenizers_that_keep_white_space_are_refused(spark):
    with pytest.raises(ValueError, match="white space"):
        tokens.token_counts(spark.range(1).selectExpr("id as doc_id", "'a' as text"), vocabulary("byte_bpe_50k.json"))


def plain_alignment(item: list[int], text: list[int]) -> int:
    h = np.zeros((len(item) + 1, len(text) + 1), dtype=int)
    for i, a in enumerate(item, 1):
        for j, b in enumerate(text, 1):
            h[i, j] = max(0, h[i - 1, j - 1] + (1 if a == b else -1), h[i - 1, j] - 1, h[i, j - 1] - 1)
    return int(h.max())


def test_alignment_scores_equal_the_plain_recurrence():
    rng = np.random.default_rng(0)
    items, texts = rng.integers(1, 6, (200, 9)), rng.integers(1, 6, (200, 14))
    score, _ = contamination.smith_waterman(items.astype(np.uint64), texts.astype(np.uint64))
    assert score.tolist() == [plain_alignment(a, b) for a, b in zip(items.tolist(), texts.tolist(), strict=True)]


def test_leaks_survive_edits_and_spare_clean_documents(spark):
    """Made-up items, copied into documents whole or with edits."""
    rng = random.Random(2)
    words = [f"w{i}" for i in range(800)]
    say = lambda n: [rng.choice(words) for _ in range(n)]
    items = [say(n) for n in (15, 25, 40, 57, 300)]
    rows, want = [], set()
    for i in range(100):
        body = say(rng.randrange(0, 300))
        if i % 2:
            k, copy = i % 5, list(items[i % 5])
            for _ in range(len(copy) // 10 if i % 4 == 1 else 0):
                at = rng.randrange(len(copy))
                copy[at:at + 1] = rng.choice([[], [rng.choice(words)], [copy[at], rng.choice(words)]])
            at = rng.randrange(len(body) + 1)
            body[at:at] = copy
            want.add((i, k))
        rows.append((i, ", ".join(body).upper(), "x"))
    rows += [(200, None, "x"), (201, "", "x")]
    tests = [(i, " ".join(t)) for i, t in enumerate(items)] + [(10, None), (11, "w1 w2"), (12, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    bench = spark.createDataFrame(tests, "item_id long, text string")
    found = contamination.leaks(docs, bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == want
    blocks = contamination.leaks(docs, bench, block_bytes=1_000)
    assert {(r["doc_id"], r["item_id"]) for r in blocks.collect()} == want
    assert contamination.leaks(docs, bench.limit(0)).count() == 0 and contamination.leaks(docs.limit(0), bench).count() == 0


def test_edited_copies_and_short_items_are_found_however_many_documents_hold_them(spark):
    """Made-up items, each leaked into more documents than any rare phrase is in."""
    rng = random.Random(3)
    say = lambda n: [f"w{rng.randrange(5_000)}" for _ in range(n)]
    items = [say(n) for n in (3, 4, 5, 30, 41)]
    rows, want = [], set()
    for i in range(200):
        copy = list(items[i % 5])
        if len(copy) > 5:
            copy[4::5] = say(len(copy[4::5]))
        rows.append((i, " ".join(say(50) + copy + say(50))))
        want.add((i, i % 5))
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = contamination.leaks(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == want


def test_leaks_equal_an_alignment_with_whole_texts(spark):
    """Made-up items and edited copies from so few words that pairs also meet by chance."""
    rng = random.Random(8)
    say = lambda n: [f"w{rng.randrange(60)}" for _ in range(n)]
    items = [say(n) for n in (1, 2, 3, 4, 5, 6, 9, 16, 25, 40)]
    texts = [say(rng.randrange(0, 80)) for _ in range(100)]
    for i in range(300):
        copy = list(items[i % 10])
        for _ in range(rng.randrange(0, 2 + len(copy) // 3)):
            at = rng.randrange(len(copy) + 1)
            copy[at:at + rng.randrange(2)] = say(rng.randrange(2))
        texts.append(say(rng.randrange(30)) + copy + say(rng.randrange(30)))
    # A word added after every second one leaves no three words in a row.
    texts.append([w for i, word in enumerate(items[9]) for w in ([word, f"new{i}"] if i % 2 and i < 39 else [word])])
    number = {w: i + 1 for i, w in enumerate(sorted({w for t in texts + items for w in t}))}
    want = {}
    for k, item in enumerate(items):
        windows = np.zeros((len(texts), max(map(len, texts))), dtype=np.uint64)
        for i, text in enumerate(texts):
            windows[i, :len(text)] = [number[w] for w in text]
        rows = np.tile(np.array([number[w] for w in item], dtype=np.uint64), (len(texts), 1))
        score, _ = contamination.smith_waterman(rows, windows)
        want |= {(i, k): s / len(item) for i, s in enumerate(score.tolist()) if s >= max(3, len(item) / 2)}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["similarity"] for r in contamination.leaks(docs, bench).collect()}
    assert found == want and want[400, 9] == 21 / 40


def test_a_copy_after_many_repeats_of_its_own_phrase_is_found(spark):
    """A made-up item whose opening words are repeated at short intervals before the copy."""
    item = [f"w{i}" for i in range(60)]
    lines = [w for i in range(40) for w in [*item[:3], *(f"x{i}y{k}" for k in range(5))]]
    docs = spark.createDataFrame([(0, " ".join(lines + item)), (1, " ".join(lines))], "doc_id long, text string")
    bench = spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")
    found = contamination.leaks(docs, bench).collect()
    assert [(r["doc_id"], r["similarity"], r["last_word"]) for r in found] == [(0, 1.0, len(lines) + 59)]


def test_targets_stop_at_the_cap_and_share_the_excess():
    goal = mixing.targets({"a": 10, "b": 100, "c": 100, None: 0}, {"a": 3, "b": 1, "c": 2, None: 3}, 1.5, 2)
    assert goal == {"a": 20, "b": pytest.approx(295 / 3), "c": pytest.approx(590 / 3), None: 0}
    assert mixing.cycled_weights(["b", None, "a", "é", "c"]) == {"a": 3, "b": 1, "c": 2, "é": 3, None: 1}


def test_mix_meets_its_targets_and_repeats_itself(spark):
    rng = random.Random(4)
    rows = [(i, " ".join("w" * rng.randrange(1, 9) for _ in range(int(rng.paretovariate(1.1) * 20) % 5_000)), rng.choice(["a", "a", "a", "b", "c", None]), 1)
            for i in range(3_000)] + [(9_000, None, "a", 1), (9_001, "", "only empty", 1), (9_002, "x y", None, 1), (9_002, "x y", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int").repartition(4)
    mix = mixing.mixed(docs)
    got = mix.collect()
    sizes = sorted((i, len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))) for i, t, _, _ in rows)
    assert sorted((r["doc_id"], r["size"]) for r in got) == sizes
    for source in {r["source"] for r in got}:
        own = [r for r in got if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 0.005 * own[0]["target"] + 5
    assert all(r["taken"] == r["copies"] * r["size"] and 0 <= r["copies"] <= 2 for r in got)
    again = mixing.mixed(docs.repartition(7)).collect()
    key = lambda r: (r["doc_id"], r["copies"])
    assert sorted(map(key, again)) == sorted(map(key, got))
    assert mixing.mixed(docs.limit(0)).count() == 0


RULES = [url_filter.Rule("org", "/", "allow"), url_filter.Rule("example.org", "/es/", "block"), url_filter.Rule("com", "/de/", "block")]


def test_hosts_paths_and_the_longest_rule(spark):
    urls = ["http://A.Example.ORG/es/1?x=/", "x://org", "http://notorg/", "http://a.com/de/x#y", "http://a.com?b/de/", "no scheme/de/", None, "",
            "a://b://c.org/d", "http://example.org/ES/", "http://É.org/é\n/x?"]
    pages = spark.createDataFrame([(i, u, 1) for i, u in enumerate(urls)], "page_id long, url string, host int")
    got = url_filter.filtered(pages, RULES).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"]) for r in got] == [
        ("a.example.org", "/es/1", "example.org/es/"), ("org", "", None), ("notorg", "/", None), ("a.com", "/de/x", "com/de/"), ("a.com", "", None),
        ("", "", None), ("", "", None), ("", "", None), ("b:", "//c.org/d", None), ("example.org", "/ES/", "org/"), ("É.org", "/é\n/x", "org/")]
    assert {r["verdict"] for r in got} <= {"allow", "block"}
    assert url_filter.filtered(pages.limit(0), RULES).count() == 0


def test_mined_rules_decide_other_addresses(spark):
    """Made-up addresses: labelled sites block one folder and allow the other."""
    rows = [(i, f"http://s{i % 7}.example.{'org' if i % 3 else 'net'}/{'es' if i % 2 else 'en'}/{i}") for i in range(600)]
    rules = [url_filter.Rule("org", "/en/", "allow"), url_filter.Rule("org", "/es/", "block")]
    got = url_filter.filtered(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()
    assert all(r["verdict"] == ("block" if "/es/" in r["path"] else "allow") for r in got)
    assert {r["rule"] for r in got if r["host"].endswith("net")} == {None}


def test_mined_rules_see_folders_behind_dates_and_all_host_labels(spark):
    """Made-up addresses: a deep folder, or the first of many host labels, decides."""
    rows = [(i, f"http://{'ads' if i % 4 == 1 else 'www'}.b.c{i % 5}.example.{'org' if i % 3 else 'net'}/2024/0{1 + i % 9}/x/"
                f"{'casino' if i % 4 == 3 else 'news'}/{i}") for i in range(600)]
    rules = [url_filter.Rule(f"{a}.b.c{k}.example.org", f"/2024/0{m}/x/{f}/", "block" if a == "ads" or f == "casino" else "allow")
             for a in ("ads", "www") for f in ("casino", "news") for k in range(5) for m in range(1, 10)]
    got = url_filter.filtered(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()
    assert all(r["verdict"] == ("block" if r["page_id"] % 2 else "allow") for r in got)


def test_documents_without_an_id_are_decided_one_by_one(spark, sf_tiny):
    """Made-up documents, one of them around a benchmark item."""
    item = spark.read.parquet(f"{sf_tiny}/benchmark.parquet").first()["text"]
    rows = [(None, f"clean {i} text of its own", "a") for i in range(40)] + [(None, f"before {item} after", "a"), (7, "with an id", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    clean = jobs.drop_leaks(spark, docs, sf_tiny)
    assert sorted(r["text"] for r in clean.collect()) == sorted(t for _, t, _ in rows if not t.startswith("before"))
    mix = jobs.mix_sources(spark, clean, sf_tiny).collect()
    words = sum(len(t.split()) for _, t, _ in rows if not t.startswith("before"))
    assert len({r["text"] for r in mix}) == 41 and abs(sum(len(r["text"].split()) for r in mix) - 1.5 * words) <= 6


def test_pipeline_keeps_clean_documents_and_applies_every_stage(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    columns, count = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, sf_small).cache()
        ids = after.select("doc_id").distinct().count()
        assert count * 0.6 < ids <= count, name
        if name != "source_mix":
            assert after.columns == columns and after.count() == ids
        docs, count = after, ids
    assert docs.where(F.col("text").rlike(r"[a-z0-9.]+@[a-z0-9]+\.(com|org)")).count() == 0
    assert docs.groupBy("doc_id").count().agg(F.max("count")).first()[0] == 2
