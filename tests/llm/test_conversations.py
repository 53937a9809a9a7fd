"""Conversation repair against a search over all edits. All turns are made up."""

from __future__ import annotations

import heapq
import random

import pytest

from tradelake.llm.conversations import BLOCK, audits, best_edits, edited, repaired

#: Which role may follow the last one put out.
FOLLOWERS = {"^": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(symbols: str) -> tuple[int, str]:
    """The cheapest edits, and the smallest audit among them, by plain search."""
    queue, seen = [(0, "", 0, "^")], set()
    while queue:
        cost, audit, i, state = heapq.heappop(queue)
        if i == len(symbols) and state in "^a":
            return cost, audit
        if (i, state) in seen:
            continue
        seen.add((i, state))
        for role in FOLLOWERS[state]:
            if role != "s":
                heapq.heappush(queue, (cost + 5, audit + "I", i, role))
            if i < len(symbols) and symbols[i] != "x":
                more = 5 * symbols[i].isupper()
                if symbols[i].lower() == role:
                    heapq.heappush(queue, (cost + more, audit + "K", i + 1, role))
                elif role != "s":
                    heapq.heappush(queue, (cost + more + 1, audit + "R", i + 1, role))
        if i < len(symbols):
            heapq.heappush(queue, (cost + 2, audit + "D", i + 1, state))
    raise AssertionError("no repair found")


def as_turn(symbol: str, i: int) -> tuple:
    role = {"u": "user", "a": "assistant", "s": "system"}.get(symbol.lower(), "tool")
    return i, role, f"text {i}", "blank" if symbol == "x" else "truncated" if symbol.isupper() else None


@pytest.mark.parametrize("seed", range(5))
def test_edits_are_the_cheapest(seed):
    rng = random.Random(seed)
    for _ in range(150):
        symbols = "".join(rng.choices("uasoxUASO", [6, 6, 1, 1, 2, 1, 1, 1, 1], k=rng.randrange(1, 11)))
        ways = best_edits(symbols, "^")
        assert min(ways[end] for end in "^a" if end in ways) == cheapest(symbols), symbols


def test_long_conversations_are_repaired_block_by_block():
    rng = random.Random(7)
    for size in (BLOCK - 1, BLOCK, BLOCK + 1, 3 * BLOCK + 5):
        symbols = "s" + "".join(rng.choices("uaoxUA", [8, 8, 1, 2, 1, 1], k=size - 1))
        steps = list(edited(as_turn(c, i) for i, c in enumerate(symbols)))
        assert (sum(s[5] for s in steps), "".join(s[0] for s in steps)) == cheapest(symbols)
        assert [s[1] for s in steps if s[0] != "I"] == list(range(size))


def test_repair_of_odd_rows(spark):
    rows = [(1, 2, "assistant", "Fine."), (1, 0, "user", "How are you?"), (1, 2, "assistant", "Fine."),
            (2, None, "user", None), (2, 5, None, "Who is there?"), (2, 7, "assistant", "cut sho"),
            (None, 1, "assistant", "Alone."), (3, 0, "system", "Be kind.")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, cost string")
    ids = spark.createDataFrame([(1,), (2,), (3,), (4,), (4,), (None,)], "conv_id long")
    found = {r["conv_id"]: r for r in audits(turns, ids).collect()}
    assert len(found) == 5
    assert [found[1][c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")] == [1, 0, 1, 0, 1, 2, "KKD"]
    assert [found[2][c] for c in ("gaps", "blank", "truncated", "cost", "audit")] == [1, 1, 1, 6, "DDD"]
    assert [found[3]["cost"], found[3]["audit"], found[4]["cost"], found[4]["audit"]] == [2, "D", 0, ""]
    assert found[None]["audit"] == "D" and found[4]["repaired_sha256"] == found[3]["repaired_sha256"]
    kept = repaired(turns).where("conv_id = 1 and edit <> 'D'").orderBy("step").collect()
    assert [(r["role"], r["text"]) for r in kept] == [("user", "How are you?"), ("assistant", "Fine.")]
    assert repaired(turns.limit(0)).count() == 0 and audits(turns.limit(0), ids.limit(0)).count() == 0
