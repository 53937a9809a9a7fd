"""The shingle join against a brute-force version."""

from __future__ import annotations

import random
import re

from tradelake.llm import near_duplicates as nd


def brute_force(rows: list[tuple[int, str | None]], size: int = 5) -> dict[int, tuple[int, int]]:
    """{id: (set size, smallest id reachable)} by comparing all pairs."""
    sets = {}
    for i, text in rows:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", folded)
        k = min(size, len(words))
        sets[i] = {tuple(words[j:j + k]) for j in range(len(words) - k + 1)} if words else set()
    root = {i: i for i in sets}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for x in ids:
        for y in ids:
            if x < y and sets[x] and find(x) != find(y):
                common = len(sets[x] & sets[y])
                if 100 * common >= 75 * (len(sets[x]) + len(sets[y]) - common):
                    a, b = sorted((find(x), find(y)))
                    root[b] = a
    return {i: (len(sets[i]), find(i)) for i in ids}


def result(df) -> dict[int, tuple[int, int]]:
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in df.collect()}


def test_matches_brute_force_on_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    rows = [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]
    assert result(nd.near_duplicates(docs)) == brute_force(rows)


def test_large_groups_of_near_copies_and_borderline_pairs(spark):
    """Made-up texts: chains of edits around a few bases, more than one run holds at once."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    rows, i = [], 0
    for n in (6, 12, 40, 90):
        base = [rng.choice(vocabulary) for _ in range(n)]
        for _ in range(60):
            words = list(base)
            for _ in range(rng.randrange(0, 4)):
                words[rng.randrange(n)] = rng.choice(vocabulary)
            if rng.random() < 0.2:
                base = words
            rows.append((i, " ".join(words)))
            i += 1
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert result(nd.near_duplicates(docs)) == brute_force(rows)


def test_odd_rows(spark):
    long_text = " ".join(f"t{i}" for i in range(120_000))
    rows = [(1, None, 0), (2, "", 0), (3, " \t\n", 0), (4, "One two", 0), (5, "one TWO", 0), (6, "one two three", 0),
            (7, long_text, 0), (8, long_text + " end", 0), (9, "É a b c d e", 0), (10, "é a b c d e", 0), (11, "x" * 3_000_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_shingles int")
    got = result(nd.near_duplicates(docs))
    assert got == brute_force([r[:2] for r in rows])
    assert got[5] == (1, 4) and got[8] == (119_997, 7) and got[2] == (0, 2)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    kind = "doc_id long, text string"
    rows = spark.createDataFrame([(2, "a b c"), (2, "a b c"), (1, "a b c"), (None, "a b c")], kind)
    got = sorted((r["doc_id"] or 0, r["n_shingles"], r["component_id"]) for r in nd.near_duplicates(rows).collect() if r["doc_id"])
    assert got == [(1, 1, 1), (2, 1, 1), (2, 1, 1)]
    assert nd.near_duplicates(rows).where("doc_id is null").first()["component_id"] is None
    assert nd.near_duplicates(spark.createDataFrame([], kind)).count() == 0


def test_a_large_group_of_near_copies_takes_few_stages(spark):
    """Made-up texts: a chain of 200 edits. Every stage costs a task for each shuffle partition."""
    rng = random.Random(3)
    words, rows = [f"w{i}" for i in range(60)], []
    for i in range(200):
        words[rng.randrange(60)] = f"edit{i}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    context = spark.sparkContext
    context.setJobGroup("near-copies", "near copies")
    try:
        got = result(nd.near_duplicates(docs))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup("near-copies")]
    assert got == brute_force(rows)
    assert len({stage for job in jobs for stage in job.stageIds}) < 270
