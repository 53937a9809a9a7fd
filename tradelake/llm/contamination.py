"""Benchmark items that leaked into training documents, edited copies included.

The seeds of an item are those of its word pairs that are rarest in the documents.
A copy that is similar enough keeps so many pairs that it cannot miss all of them,
so no copy is lost, however often the item leaked. A count of shared word pairs then
rules out the documents that cannot hold enough of the item. In the others the item
is aligned with the words around its seeds by the Smith-Waterman method, which
tolerates replaced, added and dropped words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tradelake.llm.words import ALPHANUMERIC, by_bytes, hashed_words, mix, shingles

#: What the alignment of a copy must score at least, so that two words in a row,
#: which any text may share with a short item, are not taken for one.
LEAST_SCORE = 3
_NO_WORD = np.uint64(0)


def runs(words: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Where ``n`` words of one text follow each other, and the hash of each such run."""
    at = np.arange(max(0, len(words) - n + 1))
    at = at[at + n <= first[np.searchsorted(first, at, side="right")]]
    return at, shingles(words, n)[at]


def _ranges(start: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts`` numbers from each ``start``, one range after the other."""
    return np.repeat(start - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _slices(counts: np.ndarray, most: int = 1 << 20) -> Iterator[slice]:
    """Slices of ``counts`` that each sum to about ``most``."""
    cuts = np.flatnonzero(np.diff(np.cumsum(counts) // most)) + 1
    return (slice(a, b) for a, b in pairwise([0, *cuts.tolist(), len(counts)]))


class Items:
    """Benchmark items as word hashes, with the places of their seeds.

    Matched words fall into at most one run more than there are edits, and a run has one
    pair less than words. A copy therefore keeps at least ``need - 1`` of its item's word
    pairs, where ``need`` is the score that it must reach.
    """

    def __init__(self, ids: list, texts: list[str], least: float) -> None:
        words, first = hashed_words(pa.array(texts, pa.large_string()), ALPHANUMERIC)
        self.ids, self.words, self.first, self.length = ids, words, first, np.diff(first)
        self.need = np.maximum(np.ceil(least * self.length - 1e-9).astype(np.int64), LEAST_SCORE)
        self.pairs = shingles(words, 2)
        self.places, self.grams = runs(words, first, 2)
        self.owners = np.searchsorted(first, self.places, side="right") - 1
        self._keep(self.length[self.owners] >= self.need[self.owners])

    def _keep(self, which: np.ndarray) -> None:
        self.places, self.grams, self.owners = self.places[which], self.grams[which], self.owners[which]

    def keep_rarest(self, pairs: np.ndarray, frequency: np.ndarray) -> None:
        """Keep as seeds one pair more than a copy of the item can lack, the rarest first.
        ``pairs`` are all seeds so far, in order and once each."""
        order = np.lexsort((self.places, frequency[np.searchsorted(pairs, self.grams)], self.owners))
        self._keep(order)
        rank = np.arange(len(order)) - np.searchsorted(self.owners, self.owners)
        self._keep(rank <= (self.length - self.need)[self.owners])
        self._keep(np.argsort(self.grams, kind="stable"))

    def seeds(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(text, item, where the item would begin in the text) of the seeds that the
        texts share with items of which they may hold a copy."""
        at, grams = runs(words, first, 2)
        text = np.searchsorted(first, at, side="right") - 1
        low = np.searchsorted(self.grams, grams)
        found = self.grams[np.minimum(low, len(self.grams) - 1)] == grams
        if not found.any():
            return
        held = _PairsOfTexts(text, grams)
        at, low, grams, text = at[found], low[found], grams[found], text[found]
        counts = np.searchsorted(self.grams, grams, side="right") - low
        for part in _slices(counts):
            which = _ranges(low[part], counts[part])
            t, begin, k = np.repeat(text[part], counts[part]), np.repeat(at[part], counts[part]), self.owners[which]
            begin = begin - first[t] - (self.places[which] - self.first[k])
            both, back = np.unique(t * len(self.ids) + k, return_inverse=True)
            fit = self._may_reach(*np.divmod(both, len(self.ids)), held)[back]
            yield t[fit], k[fit], begin[fit]

    def _may_reach(self, text: np.ndarray, item: np.ndarray, held: _PairsOfTexts) -> np.ndarray:
        """Whether each text holds enough word pairs of its item."""
        shared, counts = np.zeros(len(text), dtype=np.int64), self.length[item] - 1
        for part in _slices(counts):
            n = counts[part]
            if len(n):
                known = held.has(np.repeat(text[part], n), self.pairs[_ranges(self.first[item[part]], n)])
                shared[part] = np.add.reduceat(known, np.cumsum(n) - n, dtype=np.int64)
        return shared + 1 >= self.need[item]


class _PairsOfTexts:
    """The word pairs of each text, as a table of bits that may also say yes to a few others."""

    def __init__(self, text: np.ndarray, pairs: np.ndarray) -> None:
        self.bits = np.zeros(1 << max(10, (8 * len(pairs)).bit_length()), dtype=bool)
        self.bits[self._slot(text, pairs)] = True

    def _slot(self, text: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        return (pairs ^ mix(text.astype(np.uint64))) & np.uint64(len(self.bits) - 1)

    def has(self, text: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        return self.bits[self._slot(text, pairs)]


def smith_waterman(items: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment of each row of ``items`` with its row of ``windows``
    (0 pads both): its score and where it ends in the window. A match adds 1; a
    replaced, added or dropped word takes 1."""
    rows, width = windows.shape
    place = np.arange(width, dtype=np.int32)
    above = np.zeros((rows, width), dtype=np.int32)
    best, end = np.zeros(rows, dtype=np.int32), np.zeros(rows, dtype=np.int64)
    for k in range(items.shape[1]):
        word = items[:, k:k + 1]
        diagonal = np.zeros_like(above)
        diagonal[:, 1:] = above[:, :-1]
        now = np.maximum(diagonal + np.where((windows == word) & (word != _NO_WORD), 1, -1), above - 1)
        np.maximum(now, 0, out=now)
        above = np.maximum.accumulate(now + place, axis=1).astype(np.int32) - place
        top = above.argmax(axis=1)
        value = above[np.arange(rows), top]
        better = value > best
        best[better], end[better] = value[better], top[better]
    return best, end


def _align(items: Items, words: np.ndarray, first: np.ndarray, least: float) -> Iterator[tuple[int, int, float, int]]:
    """(text, item, similarity, last word) for every text that holds a copy of an item."""
    found = [np.unique(np.stack(x, axis=1), axis=0) for x in items.seeds(words, first)]
    if not sum(map(len, found)):
        return
    places, length = np.concatenate(found), items.length
    # An alignment that reaches ``least`` adds or drops at most ``reach`` words. The
    # seeds of a text and item whose beginnings lie in one stretch of ``reach`` words
    # are one candidate, and its window holds every such alignment through them.
    reach = 1 + (max(0.0, 1 - least) * length).astype(np.int64)
    places[:, 2] //= reach[places[:, 1]]
    places = np.unique(places, axis=0)
    order = np.argsort(length[places[:, 1]], kind="stable")
    best: dict[tuple[int, int], tuple[int, int]] = {}
    padded = np.concatenate([words, [_NO_WORD]])
    i = 0
    while i < len(order):
        longest = int(length[places[order[min(i + 2048, len(order)) - 1], 1]])
        part = order[i:i + max(1, min(2048, 4_000_000 // (4 * longest + 3)))]
        i += len(part)
        t, k, d = places[part].T
        span = np.arange(longest)
        own = np.where(span < length[k][:, None], items.words[np.minimum(items.first[k][:, None] + span, len(items.words) - 1)], _NO_WORD)
        span = np.arange((length[k] + 3 * reach[k]).max())
        at = (first[t] + (d - 1) * reach[k])[:, None] + span
        inside = (at >= first[t][:, None]) & (at < first[t + 1][:, None])
        score, end = smith_waterman(own, padded[np.where(inside, at, len(words))])
        for a, b, s, e in zip(t.tolist(), k.tolist(), score.tolist(), (at[np.arange(len(part)), end] - first[t]).tolist(), strict=True):
            best[a, b] = max(best.get((a, b), (0, 0)), (s, e))
    for (a, b), (s, e) in best.items():
        if s >= items.need[b]:
            yield a, b, s / int(length[b]), e


def _frequencies(docs: DataFrame, pairs: np.ndarray) -> np.ndarray:
    """How often each of the sorted word ``pairs`` occurs in the documents."""
    shared = docs.sparkSession.sparkContext.broadcast(pairs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = shared.value
        counts = np.zeros(len(pairs), dtype=np.int64)
        for batch in batches:
            for part in by_bytes(batch, "text"):
                grams = runs(*hashed_words(part.column(0), ALPHANUMERIC), 2)[1]
                at = np.minimum(np.searchsorted(pairs, grams), len(pairs) - 1)
                which, n = np.unique(at[pairs[at] == grams], return_counts=True)
                counts[which] += n
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["pair", "n"])

    found = docs.select("text").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(len(pairs), dtype=np.int64)
    out[found["pair"].to_numpy()] = found["n"].to_numpy()
    return out


def leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
          item_text_col: str = "text", least: float = 0.5, block_bytes: int = 32 << 20) -> DataFrame:
    """(id, item, similarity, last_word) for every document that holds a benchmark item.

    ``similarity`` is the alignment's score over the item's number of words, at
    least ``least``: 1 for a whole copy, less 2 for each replaced word's share.
    ``last_word`` is where the copy ends in the document. The matched words of a copy
    outnumber its edits by at least three. Every such copy is found, however many
    documents hold the item. Case and punctuation do not count. Items of fewer than three words and
    null texts match nothing. Repeated rows each give their rows; other columns are
    ignored. The benchmark travels to the tasks in blocks of about ``block_bytes``, and
    the documents are read twice for each: for the frequency of its word pairs, then for
    the copies.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    asked = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("text is not null")
    blocks = 1 + (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    id_kind, item_kind = (d.schema[c].dataType.simpleString() for d, c in ((docs, "id"), (asked, "item")))
    kind = f"`{id_col}` {id_kind}, `{item_col}` {item_kind}, similarity double, last_word long"
    item_type = to_arrow_type(asked.schema["item"].dataType)
    out = []
    for k in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).orderBy("item", "text").collect()
        items = Items([r["item"] for r in rows], [r["text"] for r in rows], least)
        if not len(items.grams):
            continue
        pairs = np.unique(items.grams)
        items.keep_rarest(pairs, _frequencies(docs, pairs))
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items = shared.value
            for batch in batches:
                for part in by_bytes(batch, "text"):
                    words, first = hashed_words(part.column(1), ALPHANUMERIC)
                    found = sorted(_align(items, words, first, least))
                    yield pa.RecordBatch.from_arrays([
                        part.column(0).take(pa.array([x[0] for x in found], pa.int64())),
                        pa.array([items.ids[x[1]] for x in found]).cast(item_type),
                        pa.array([x[2] for x in found], pa.float64()), pa.array([x[3] for x in found], pa.int64()),
                    ], names=[id_col, item_col, "similarity", "last_word"])

        out.append(docs.mapInArrow(run, kind))
    return reduce(DataFrame.unionByName, out) if out else docs.sparkSession.createDataFrame([], kind)
