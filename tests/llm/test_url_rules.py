"""Mined address rules against plain counting. All addresses are made up."""

from __future__ import annotations

import random
import time
from itertools import combinations

import pytest

from tradelake.llm import url_filter


def counted_rules(rows: list[tuple], support: float, confidence: float) -> dict[tuple, tuple]:
    """Every rule, by counting all combinations of parts; then without those that a
    rule with one part less makes needless."""
    counts: dict[tuple, dict[str, int]] = {}
    for tokens, verdict in rows:
        for k in range(1, len(tokens) + 1):
            for some in combinations(sorted(tokens), k):
                own = counts.setdefault(some, {})
                own[verdict] = own.get(verdict, 0) + 1
    rules = {(some, v): (n / sum(own.values()), n / len(rows)) for some, own in counts.items() for v, n in own.items()
             if n >= support * len(rows) and n >= confidence * sum(own.values())}
    known = {}
    for (some, _), (sure, _) in rules.items():
        known[some] = max(sure, known.get(some, 0))
    return {key: value for key, value in rules.items()
            if not any(known.get(key[0][:i] + key[0][i + 1:], 0) >= value[0] for i in range(len(key[0])))}


def test_rules_equal_plain_counting(spark):
    rng = random.Random(1)
    rows = []
    for _ in range(400):
        tokens = sorted(rng.sample("abcdefg", rng.randrange(0, 6)))
        rows.append((tokens, "block" if ("a" in tokens and "b" in tokens) or rng.random() < 0.2 else "allow"))
    found = url_filter.mined_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string"), 0.02, 0.7).collect()
    wanted = counted_rules(rows, 0.02, 0.7)
    assert {(tuple(r.antecedent), r.verdict) for r in found} == set(wanted) and len(found) == len(wanted)
    assert all((r.confidence, r.support) == pytest.approx(wanted[tuple(r.antecedent), r.verdict]) for r in found)


def test_deep_paths_are_mined_in_seconds(spark):
    """One path in 30 has 40 folders, with a page of its own in each of them."""
    deep = [f"f{i}x" for i in range(40)]
    rows = [f"http://www.example.{'org' if i % 2 else 'net'}/{'/'.join(deep[:40 - i % 3])}/{i}" for i in range(400)]
    rows += [f"http://www.example.org/{'/'.join(deep[:i])}/" for i in range(40)]
    rows += [f"http://s{i % 9}.example.{'org' if i % 3 else 'net'}/{'es' if i % 2 else 'en'}/{i}" for i in range(12_000)]
    rules = [url_filter.Rule("org", "/en/", "allow"), url_filter.Rule("org", "/es/", "block"), url_filter.Rule("org", "/f0x/", "block")]
    start = time.monotonic()
    got = url_filter.filtered(spark.createDataFrame(list(enumerate(rows)), "page_id long, url string"), rules).collect()
    assert time.monotonic() - start < 60
    assert all(r["verdict"] == ("allow" if "/en/" in r["path"] else "block") for r in got if r["host"].endswith("net"))
