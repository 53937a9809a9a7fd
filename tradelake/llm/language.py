"""Language identification by cross-parsing.

Every language has a suffix automaton of some labelled text. A text is parsed
into phrases, each the longest match that the language's text contains; the
language that needs the fewest phrases, weighed by the logarithm of its text's
length, wins. Texts are cut into blocks that walk the automata side by side, so
the parse is a few array operations for each place in a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from tradelake.llm.words import by_bytes

#: Characters in a block; a phrase ends where its block ends.
BLOCK = 512
UNDETERMINED = "und"
_OTHER, _GAP = 0, 1  # symbols of letters that no sample has, and of anything but letters
#: Symbols that spell the letters which have no symbol of their own.
DIGITS = 64


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring."""
    step, link, length, last = [{}], [-1], [0], 0
    for c in codes:
        new = len(step)
        step.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p >= 0 and c not in step[p]:
            step[p][c] = new
            p = link[p]
        if p >= 0:
            q = step[p][c]
            if length[q] != length[p] + 1:
                step.append(dict(step[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                twin = len(step) - 1
                link[q] = twin
                while p >= 0 and step[p].get(c) == q:
                    step[p][c] = twin
                    p = link[p]
                q = twin
            link[new] = q
        last = new
    return step


@dataclass(frozen=True)
class Model:
    """``classes`` maps code points to symbols. Values from ``width`` on stand for rarer
    letters, each spelled by ``spelled`` digits, which are the symbols from ``digit`` on.
    ``tables`` has for every language and state the next state's row, doubled, plus 1
    where a phrase ends."""

    languages: list[str]
    classes: np.ndarray
    width: int
    digit: int
    spelled: int
    tables: list[np.ndarray]
    weights: np.ndarray

    def codes(self, text: str) -> np.ndarray:
        points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
        symbols = self.classes[points]
        rare = symbols >= self.width
        if rare.any():
            sizes = np.where(rare, self.spelled, 1)
            place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            symbols, rare = np.repeat(symbols, sizes), np.repeat(rare, sizes)
            symbols = np.where(rare, self.digit + (symbols - self.width) // DIGITS ** place % DIGITS, symbols)
        return symbols.astype(np.uint8)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The language of every text and how far ahead it is (0 to 1)."""
        coded = [self.codes(t or "") for t in texts]
        blocks = np.array([-(-len(c) // BLOCK) for c in coded])
        first = np.concatenate([[0], np.cumsum(blocks)])
        grid = np.full((first[-1], BLOCK), self.width - 1, dtype=np.uint8)
        for c, row in zip(coded, first[:-1], strict=True):
            grid[row:].reshape(-1)[:len(c)] = c
        columns = np.ascontiguousarray(grid.T)
        bits = np.zeros((len(self.languages), len(texts)))
        owner = np.repeat(np.arange(len(texts)), blocks)
        for k, table in enumerate(self.tables):
            at, phrases = np.zeros(first[-1], dtype=np.int32), np.zeros(first[-1], dtype=np.int32)
            for column in columns:
                at = table[(at >> 1) + column]
                phrases += at & 1
            bits[k] = (1 + np.bincount(owner, phrases, minlength=len(texts))) * self.weights[k]
        names, scores = [], []
        order = np.argsort(bits, axis=0, kind="stable")
        for i, c in enumerate(coded):
            if not self.languages or not np.any(c != _GAP):
                names.append(UNDETERMINED)
                scores.append(0.0)
                continue
            names.append(self.languages[order[0, i]])
            scores.append(1.0 if len(order) < 2 else float(1 - bits[order[0, i], i] / bits[order[1, i], i]))
        return names, scores


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """The symbol of every code point before any letter is known."""
    return np.array([_OTHER if chr(c).isalpha() else _GAP for c in range(0x110000)], dtype=np.int32)


def build(samples: dict[str, list[str]], own_symbols: int = 120) -> Model:
    """A model from texts of each language. The ``own_symbols`` most frequent letters
    have a symbol each; all others are spelled with a few, so scripts of thousands of
    letters are told apart as well."""
    seen: dict[str, int] = {}
    for texts in samples.values():
        for ch in "".join(texts).lower():
            if ch.isalpha():
                seen[ch] = seen.get(ch, 0) + 1
    letters = sorted(seen, key=lambda ch: (-seen[ch], ch))
    rare = letters[own_symbols:]
    digit = min(len(letters), own_symbols) + 2
    width = digit + (DIGITS if rare else 0) + 1
    classes = _kinds().copy()
    for i, ch in enumerate(letters):
        classes[ord(ch)] = i + 2 if i < own_symbols else width + i - own_symbols
    spelled = next(n for n in range(1, 5) if DIGITS ** n >= len(rare))
    model = Model(sorted(samples), classes, width, digit, spelled, [], np.ones(len(samples)))
    for k, name in enumerate(model.languages):
        codes = [c for t in samples[name] for c in [*model.codes(t).tolist(), _GAP]]
        step = suffix_automaton([c for i, c in enumerate(codes) if c != _OTHER and (c != _GAP or i and codes[i - 1] != _GAP)])
        table = np.full((len(step), width), -1, dtype=np.int64)
        for state, moves in enumerate(step):
            table[state, list(moves)] = list(moves.values())
        fresh = np.where(table[0] < 0, 0, table[0])
        table = np.where(table < 0, 2 * width * fresh + 1, 2 * width * table)
        table[:, width - 1] = 2 * width * np.arange(len(step))
        model.tables.append(table.astype(np.int32).ravel())
        model.weights[k] = np.log2(len(codes) + 1)
    return model


def consistent(samples: dict[str, list[str]]) -> dict[str, list[str]]:
    """The samples without texts that contradict the rest: each half is judged by
    a model of the other, so a mislabelled text and its copies do not teach."""
    halves = [{name: texts[k::2] for name, texts in samples.items() if texts[k::2]} for k in (0, 1)]
    if len(halves[1]) < len(samples):
        return samples
    kept: dict[str, list[str]] = {name: [] for name in samples}
    for half, judge in zip(halves, (build(halves[1]), build(halves[0])), strict=True):
        for name, texts in half.items():
            kept[name] += [t for t, found in zip(texts, judge.predict(texts)[0], strict=True) if found == name]
    return {name: texts or samples[name] for name, texts in kept.items()}


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
          most_rows: int = 40, bytes_each: tuple[int, int] = (200, 2_000), most_letters: int = 100_000) -> Model:
    """Learn from at most ``most_rows`` texts a language, those whose ids hash
    lowest, of a size within ``bytes_each`` (any size where a language has none
    such, then up to ``most_letters`` of one text) and leave out those that contradict
    the others. Rows with a null text or language are not used."""
    size = F.octet_length("text")
    rank = Window.partitionBy("lang").orderBy("unfit", "at", "text")
    rows = (docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.xxhash64(id_col).alias("at"))
            .where("text is not null and lang is not null")
            .withColumn("unfit", ~size.between(*bytes_each)).withColumn("rank", F.row_number().over(rank))
            .where(F.col("rank") <= most_rows).withColumn("text", F.left("text", F.lit(most_letters)))
            .orderBy("lang", "rank").collect())
    samples: dict[str, list[str]] = {}
    for r in rows:
        if not r["unfit"] or r["rank"] == 1:
            samples.setdefault(r["lang"], []).append(r["text"])
    return build(consistent(samples))


def predicted(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``.

    Only the text decides, the whole of it. A null text and one without a letter
    give ``und`` and 0. Columns named like the added ones are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, text_col, 2 << 20):
                names, scores = shared.value.predict(part.column(part.schema.get_field_index(text_col)).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                                 names=[*part.schema.names, "lang_pred", "score"])
    schema = StructType([*docs.schema.fields]).add("lang_pred", StringType()).add("score", DoubleType())
    return docs.mapInArrow(run, schema)
