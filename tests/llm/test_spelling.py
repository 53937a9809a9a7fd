"""Spelling variants against a comparison of all pairs. The words are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tradelake.llm import spelling


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter makes the words equal."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    rows = {}
    for word, n in counts.items():
        others = sorted((-m, other) for other, m in counts.items() if near(word, other))
        form = others[0][1] if others and -others[0][0] >= 2 * n else None
        rows[word] = (form, n, len(others), counts.get(form))
    roots = {}
    for word in rows:
        root = word
        while rows[root][0]:
            root = rows[root][0]
        roots[word] = root
    return {w: (r[0], roots[w], *r[1:]) for w, r in rows.items()}


def invented(rng: random.Random, size: int) -> Counter:
    """Few letters and many runs of one letter, so that many words are near."""
    words = ["".join(rng.choices("abé", [5, 3, 1], k=rng.choice([5, 5, 6, 7, 8, 11]))) for _ in range(size)]
    return Counter(w for w in words for _ in range(rng.choice([1, 2, 4, 9])))


@pytest.mark.parametrize("block, groups", [(40, 5), (50_000, 64)])
def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch, block, groups):
    monkeypatch.setattr(spelling, "BLOCK", block)
    monkeypatch.setattr(spelling, "GROUPS", groups)
    counts = invented(random.Random(block), 500)
    counts |= Counter({"ab" * 3000: 3, "ab" * 3000 + "b": 7, "abcd": 50})
    rows = [(w, i) for w, n in counts.items() for i in range(n)] + [(None, 0)]
    found = spelling.variants(spark.createDataFrame(rows, "word string, n int")).collect()
    wanted = expected({w: n for w, n in counts.items() if n >= 3 and len(w) >= 5})
    assert {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in found} == wanted
    assert len(found) == len(wanted)


def test_words_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "ÉCOLE École x2y×"), (2, None), (3, ""), (4, "日本 -")], "doc_id long, text string")
    rows = spelling.words_in(docs, "text", "doc_id").collect()
    assert [(r["doc_id"], r["word"]) for r in rows] == [(1, "École"), (1, "École"), (1, "x"), (1, "y×")]
    assert spelling.variants(spelling.words_in(docs)).count() == 0
