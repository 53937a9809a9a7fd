"""Repairing the turn structure of conversations.

A well-formed conversation has an optional system turn, then user and assistant
turns in pairs: its role initials spell ``(s?(ua)+)?``. Turns are aligned to every
string of this grammar that could still be cheapest, with a Wagner-Fischer table for
each. Ukkonen's band leaves out the cells that only dearer edits than the best ones
so far can reach. The edits are traced back through the table, and of equally cheap
ones the smallest audit in ASCII order is taken.

=======  ======  ==========================================================
edit     cost    meaning
=======  ======  ==========================================================
K keep   0       the turn stays
R role   1       the turn gets the role ``user`` or ``assistant``
D drop   2       the turn goes; blank and duplicate turns always do
I new    5       an empty ``user`` or ``assistant`` turn is put in
=======  ======  ==========================================================

A truncated turn that stays costs 5 more.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

REROLE, DROP, NEW, TRUNCATED = 1, 2, 5, 5
#: Turns aligned at a time; longer conversations continue from state to state.
BLOCK = 32
ROWS = 4096
WHITE = " \t\n\x0b\x0c\r"
LEGAL = ("su", "ua", "au")
FULL_ROLE = {"u": "user", "a": "assistant"}


def _bound(more: int) -> int:
    """Least cost of giving a stretch of turns ``more`` turns than it has."""
    return NEW * more if more > 0 else -DROP * more


def aligned(turns: str, target: str, most: int) -> tuple[int, str] | None:
    """(cost, audit) of the cheapest edits that turn ``turns`` into the roles
    ``target``, or None if they cost more than ``most``.

    A turn is its role's initial, in upper case if the turn is truncated, or ``x``
    if it has to go.
    """
    n, m = len(turns), len(target)
    band = [d for d in range(-n, m + 1) if _bound(d) + _bound(m - n - d) <= most]
    cost = {(n, m): 0}
    for i in range(n, -1, -1):
        for d in reversed(band):
            j = i + d
            if 0 <= j <= m and (i, j) != (n, m):
                cost[i, j] = min((c for _, c, _, _ in _edits(turns, target, i, j, cost)), default=most + 1)
    if cost.get((0, 0), most + 1) > most:
        return None
    i = j = 0
    audit = []
    while (i, j) != (n, m):
        edit, _, i, j = min(e for e in _edits(turns, target, i, j, cost) if e[1] == cost[i, j])
        audit.append(edit)
    return cost[0, 0], "".join(audit)


def _edits(turns: str, target: str, i: int, j: int, cost: dict) -> Iterator[tuple[str, int, int, int]]:
    """(edit, cost from here to the end, next turn, next role) of every edit at a cell."""
    if i < len(turns) and (i + 1, j) in cost:
        yield "D", DROP + cost[i + 1, j], i + 1, j
    if j == len(target):
        return
    if target[j] != "s" and (i, j + 1) in cost:
        yield "I", NEW + cost[i, j + 1], i, j + 1
    if i < len(turns) and turns[i] != "x" and (i + 1, j + 1) in cost:
        rest = cost[i + 1, j + 1] + TRUNCATED * turns[i].isupper()
        if turns[i].lower() == target[j]:
            yield "K", rest, i + 1, j + 1
        elif target[j] != "s":
            yield "R", rest + REROLE, i + 1, j + 1


@lru_cache(maxsize=1 << 16)
def best_edits(turns: str, state: str) -> dict[str, tuple[int, str]]:
    """The best (cost, audit) for each state that a block of turns can end in.

    A state is the last role put out so far: ``^`` for none, ``s``, ``u`` or ``a``.
    """
    n = len(turns)
    best: dict[str, tuple[int, str]] = {}
    # Dropping nearly everything is always possible, so the shortest strings give
    # the first bounds. Longer ones follow by their least cost.
    most = n + (DROP * n) // NEW + 2
    for m in [0, 1, 2, *sorted(range(3, most + 1), key=lambda m: _bound(m - n))]:
        pairs = "au" if state == "u" else "ua"
        targets = {(pairs * m)[:m]} | ({("s" + "ua" * m)[:m]} if state == "^" else set())
        for target in targets:
            end = target[-1] if target else state
            limit = best[end][0] if end in best else DROP * n + NEW * m + TRUNCATED
            if _bound(m - n) <= limit and (found := aligned(turns, target, limit)):
                best[end] = min(found, best.get(end, found))
    return best


def _symbol(role: str, fault: str | None) -> str:
    if fault in ("blank", "duplicate"):
        return "x"
    initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
    return initial.upper() if fault == "truncated" else initial


def edited(turns: Iterable[tuple]) -> Iterator[tuple]:
    """One conversation's (turn, role, text, fault) rows as edits:
    (edit, turn, role, text, fault, cost, illegal).

    Edits are put out as soon as all states agree on them, so a long conversation
    is never held whole.
    """
    turns = iter(turns)
    waiting: deque[tuple] = deque()
    paths, last, before = {"^": (0, "")}, "^", None

    def put_out(audit: str) -> Iterator[tuple]:
        nonlocal last, before
        for edit in audit:
            turn, role, text, fault = (None, "", "", None) if edit == "I" else waiting.popleft()
            illegal = False
            if edit != "I":
                illegal = before is not None and before + role[:1] not in LEGAL
                before = role[:1]
            cost = {"K": 0, "R": REROLE, "D": DROP, "I": NEW}[edit] + TRUNCATED * (fault == "truncated" and edit != "D")
            if edit in "RI":
                role = FULL_ROLE["a" if last == "u" else "u"]
            if edit != "D":
                last = role[:1]
            yield edit, turn, role, text, fault, cost, illegal

    while block := list(islice(turns, BLOCK)):
        waiting.extend(block)
        symbols = "".join(_symbol(role, fault) for _, role, _, fault in block)
        ways: dict[str, tuple[int, str]] = {}
        for state, (cost, audit) in paths.items():
            for end, (more, rest) in best_edits(symbols, state).items():
                way = (cost + more, audit + rest)
                ways[end] = min(way, ways.get(end, way))
        agreed = commonprefix([audit for _, audit in ways.values()])
        yield from put_out(agreed)
        paths = {end: (cost, audit[len(agreed):]) for end, (cost, audit) in ways.items()}
    yield from put_out(min(paths[end] for end in ("^", "a") if end in paths)[1])


def _with_faults(turns: DataFrame, id_col: str) -> DataFrame:
    text = F.rtrim("text", F.lit(WHITE))
    seen = F.row_number().over(Window.partitionBy(id_col, "role", "text").orderBy("turn")) > 1
    fault = (F.when(text == "", "blank").when(seen, "duplicate")
             .when(~F.right(text, F.lit(1)).isin(".", "!", "?"), "truncated"))
    return turns.withColumn("fault", fault)


def repaired(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The edits that make every conversation well-formed, one row each.

    ``turns`` has the columns ``id_col``, turn, role and text. A conversation's turns
    are taken by turn (nulls first), then role and text. Each has at most one fault:
    *blank* (no text but white space), *duplicate* (role and text came before) or
    *truncated* (no ``.``, ``!`` or ``?`` at the end).

    Columns: ``id_col``, step (from 0), edit (K, R, D or I), turn, role and text
    after the edit, fault, cost, illegal (whether the turn's role may not follow the
    one before it in the input). The rows that are not D, by step, are the repaired
    conversation. A null role or text counts as empty; turns without an id are one
    conversation; an empty table gives none; other columns are ignored.

    A conversation is read in order by one task, which holds a few blocks of it.
    """
    ordered = (_with_faults(turns.select(id_col, "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
                            .repartition(id_col), id_col)
               .sortWithinPartitions(id_col, "turn", "role", "text"))
    kinds = {f.name: f.dataType.simpleString() for f in ordered.schema}
    schema = StructType.fromDDL(f"`{id_col}` {kinds[id_col]}, step long, edit string, turn {kinds['turn']}, role string, "
                                "text string, fault string, cost long, illegal boolean")
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        edits = ((key, step, *edit) for key, group in groupby(rows, key=lambda r: r[0])
                 for step, edit in enumerate(edited(r[1:] for r in group)))
        while part := list(islice(edits, ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), arrow)], schema=arrow)

    return ordered.mapInArrow(run, schema)


def audits(turns: DataFrame, conversations: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """What is wrong with each conversation, and how it was repaired: one row for
    every distinct id in ``conversations``, which may have lost all its turns.

    Columns: ``id_col``; gaps (turn numbers missing between the first and the last);
    the numbers of blank, duplicate, truncated and illegal turns; cost; audit (the
    edits in order); repaired_sha256 (of the repaired ``role:text`` lines).
    """
    line = F.when(F.col("edit") != "D", F.concat("role", F.lit(":"), "text"))
    steps = F.sort_array(F.collect_list(F.struct("step", "edit", line.alias("line"))))
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    span = F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn"))
    found = repaired(turns, id_col).groupBy(F.col(id_col).alias("_id")).agg(
        F.coalesce(span, F.lit(0)).cast("long").alias("gaps"), count("blank"), count("duplicate"), count("truncated"),
        F.count_if("illegal").alias("illegal"), F.sum("cost").alias("cost"), steps.alias("steps"))
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    found = found.select("_id", *numbers, F.array_join("steps.edit", "").alias("audit"),
                         F.sha2(F.array_join("steps.line", "\n"), 256).alias("repaired_sha256"))
    every = conversations.select(id_col).distinct().join(found, F.col(id_col).eqNullSafe(F.col("_id")), "left")
    return every.select(id_col, *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers),
                        F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
