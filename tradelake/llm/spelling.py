"""Grouping the spelling variants of a corpus's words.

Two words are *near* if one inserted, deleted or replaced letter makes them equal.
Near words are found by searching an index, not by comparing pairs. If two words are
near, then either the first or the second half of the one stands unchanged in the
other. So each half is matched exactly, and the search goes on from there across the
other half, allowing one error.

The index is a pair of FM-indexes over the vocabulary, every word between delimiters:
one extends a match to the left, the other, over the reversed words, to the right. A
match is the interval of suffixes that start with it, and one more letter narrows it.

The vocabulary is dealt out by the last two letters of its words for the one index and
by the first two for the other, as near words share these. Letters that begin or end
very many words are cut into blocks, and each of their words is looked up in every block.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.store import written

LETTERS = "[A-Za-z\u00c0-\u00ff]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words in one index, about.
BLOCK = 50_000
#: Groups that the vocabulary is dealt into at least, for each of the two indexes.
GROUPS = 64
#: Words searched for at a time.
SEARCHED = 4096


class Words:
    """Words as one array of symbols; 0 is the delimiter."""

    def __init__(self, words: list[str]) -> None:
        text = np.frombuffer(("\0" + "\0".join(words) + "\0").encode("utf-32-le"), dtype="<u4")
        self.letters, self.symbols = np.unique(text, return_inverse=True)
        edges = np.flatnonzero(self.symbols == 0)
        self.starts, self.sizes = edges[:-1] + 1, np.diff(edges) - 1


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in sorted order, by doubling the compared length."""
    width = max(1, int(symbols.max()).bit_length())
    length = min(62 // width, len(symbols))
    rank = np.zeros(len(symbols), dtype=np.int64)
    for k in range(length):
        rank <<= width
        rank[:len(symbols) - k] |= symbols[k:]
    while True:
        order = np.argsort(rank, kind="stable")
        found = np.empty(len(symbols), dtype=np.int64)
        found[order] = np.cumsum(np.r_[1, rank[order][1:] != rank[order][:-1]])
        if found[order[-1]] == len(symbols):
            return order
        rank = found * (len(symbols) + 1)
        rank[:-length] += found[length:]
        length *= 2


class Index:
    """An FM-index of the first ``count`` words: intervals of suffixes, extended to
    the left."""

    def __init__(self, words: Words, count: int) -> None:
        symbols = words.symbols[:words.starts[count - 1] + words.sizes[count - 1] + 1]
        order = suffix_order(symbols)
        before = symbols[order - 1].astype(np.int64)  # the symbol to the left of each suffix
        self.size = len(order)
        self.keys = np.sort(before * self.size + np.arange(self.size))
        self.ends = count + 1  # suffixes that start with a delimiter; they come first
        self.word = np.searchsorted(words.starts, order[:self.ends] + 1)

    def extended(self, low: np.ndarray, high: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that have ``symbol`` in front of a match."""
        return np.searchsorted(self.keys, symbol * self.size + low), np.searchsorted(self.keys, symbol * self.size + high)


def one_error(words: Words, index: Index, asked: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(word asked for, word found) pairs: the words that equal one asked for but for
    one letter in front of its last ``exact`` letters."""
    ends, sizes = words.starts + words.sizes, words.sizes
    letters = np.arange(1, len(words.letters))
    symbol = lambda q, t: words.symbols[ends[asked[q]] - 1 - t]  # the letter before t matched ones; the delimiter at last
    q = np.arange(len(asked))
    low, high = np.zeros(len(asked), np.int64), np.full(len(asked), index.ends)
    erred: dict[int, list[tuple[np.ndarray, ...]]] = defaultdict(list)  # matches with their error, by letters matched
    found = []

    def kept(t: int, q: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        some = high > low
        if some.any():
            erred[t].append((q[some], low[some], high[some]))

    t = 0
    while len(q) or erred[t]:
        free = exact[q] <= t
        f, f_low, f_high = q[free], low[free], high[free]
        if len(f):
            own, inside = symbol(f, t), sizes[asked[f]] > t
            # A letter left out. In a run of one letter only the first may go, as all give the same word.
            out = np.flatnonzero(inside)
            out = out[own[out] != symbol(f[out], t + 1)]
            kept(t + 1, f[out], f_low[out], f_high[out])
            # Another letter, replacing the word's own or put in behind it.
            each, other = np.repeat(np.arange(len(f)), len(letters)), np.tile(letters, len(f))
            differs = other != own[each]
            each, other = each[differs], other[differs]
            new_low, new_high = index.extended(f_low[each], f_high[each], other)
            some = new_high > new_low
            each, new_low, new_high = each[some], new_low[some], new_high[some]
            kept(t, f[each], new_low, new_high)
            each, new_low, new_high = (x[inside[each]] for x in (each, new_low, new_high))
            kept(t + 1, f[each], new_low, new_high)
        if erred[t]:
            e, e_low, e_high = (np.concatenate(x) for x in zip(*erred.pop(t)))
            e_low, e_high = index.extended(e_low, e_high, symbol(e, t))
            whole = (sizes[asked[e]] == t) & (e_high > e_low)
            found.append((e[whole], index.word[e_low[whole]]))
            more = sizes[asked[e]] > t
            kept(t + 1, e[more], e_low[more], e_high[more])
        more = sizes[asked[q]] > t
        q, low, high = q[more], low[more], high[more]
        low, high = index.extended(low, high, symbol(q, t))
        some = high > low
        q, low, high = q[some], low[some], high[some]
        t += 1
    pairs = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 2
    return asked[pairs[0]], pairs[1]


def _start_alike(words: Words, a: np.ndarray, b: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Whether the first ``letters`` letters of words ``a`` and ``b`` are equal."""
    alike, k = np.ones(len(a), dtype=bool), 0
    open_ = np.flatnonzero(letters > 0)
    while len(open_):
        same = words.symbols[words.starts[a[open_]] + k] == words.symbols[words.starts[b[open_]] + k]
        alike[open_[~same]] = False
        k += 1
        open_ = open_[same & (letters[open_] > k)]
    return alike


def near_in_group(group: pa.Table) -> pa.Table:
    """For each word of a group: how many near words the group's index holds, and the
    most frequent of them.

    ``group`` has the columns word, n, indexed and backwards (the same in all rows).
    Errors lie in the first half of a word or, where ``backwards`` holds, in the second.
    Pairs that fit both ways count only there.
    """
    group = group.sort_by([("indexed", "descending"), ("n", "descending"), ("word", "ascending")])
    texts, count = group["word"].to_pylist(), sum(group["indexed"].to_pylist())
    backwards = group["backwards"][0].as_py()
    words = Words([w[::-1] for w in texts] if backwards else texts)
    near, best = np.zeros(len(texts), dtype=np.int64), np.full(len(texts), -1)
    index = Index(words, count) if count else None
    for i in range(0, len(texts) if count else 0, SEARCHED):
        asked = np.arange(i, min(i + SEARCHED, len(texts)))
        half = words.sizes[asked] // 2
        a, b = one_error(words, index, asked, half if backwards else words.sizes[asked] - half)
        if not backwards:
            only = ~_start_alike(words, a, b, words.sizes[a] // 2)
            a, b = a[only], b[only]
        near += np.bincount(a, minlength=len(texts))
        order = np.lexsort((b, a))  # indexed words are in the order in which they are preferred
        first, at = np.unique(a[order], return_index=True)
        best[first] = b[order][at]
    found = pa.array(best, mask=best < 0)
    return pa.table({"word": group["word"], "n": group["n"], "n_near": near, "near": group["word"].take(found), "near_n": group["n"].take(found)})


def words_in(docs: DataFrame, text_col: str = "text", *keep: str) -> DataFrame:
    """Every run of Latin letters in every text, with A-Z in lower case, in the column
    ``word``; the columns ``keep`` stay. A null text has none."""
    runs = F.regexp_extract_all(text_col, F.lit(LETTERS), F.lit(0))
    return docs.select(*keep, F.explode(runs).alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))


def _groups(vocabulary: DataFrame, shared: int) -> DataFrame:
    """The vocabulary dealt out for the search, once for each index: near words share
    their first or last ``shared`` letters, and so a group."""
    parts = max(GROUPS, vocabulary.count() // BLOCK)
    ends = F.array(F.struct(F.lit(False).alias("backwards"), F.right("word", F.lit(shared)).alias("letters")),
                   F.struct(F.lit(True).alias("backwards"), F.left("word", F.lit(shared)).alias("letters")))
    dealt = vocabulary.select("word", "n", F.inline(ends))
    blocks = dealt.groupBy("backwards", "letters").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("word"), "blocks")
    return (dealt.join(blocks, ["backwards", "letters"])
            .select("word", "n", "backwards", F.pmod(F.xxhash64("letters"), F.lit(parts)).alias("part"), own.alias("own"),
                    F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
            .withColumn("indexed", F.col("own") == F.col("block")).drop("own"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms of each word lead to. A form is at least twice as
    frequent as its word, so there are no circles; the steps double each time."""
    now = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        now = written(now.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                              F.col("next").isNotNull().alias("moved")), "roots")
        if now.where("moved").isEmpty():
            return now.select("word", "root")
        now = now.select("word", "root")


def variants(words: DataFrame, min_letters: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Every word of the column ``word`` of ``words`` (a row for each occurrence) that
    has ``min_letters`` letters and occurs ``min_count`` times, and its usual spelling.

    Columns: word; form, its most frequent near word (on ties the first in code-point
    order) if that is at least ``ratio`` times (2 or more) as frequent, else null; root,
    the last word reached by following forms; n, its occurrences; n_near, the number of
    its near words; form_n, the occurrences of form. Null words don't count; other
    columns are ignored. No words give no rows.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or forms could go in circles")
    vocabulary = written(words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
                         .where(F.col("n") >= min_count), "vocabulary")
    found = (_groups(vocabulary, min_letters // 2).groupBy("backwards", "part", "block")
             .applyInArrow(near_in_group, "word string, n long, n_near long, near string, near_n long"))
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("rank"), "near")))
    near = found.groupBy("word").agg(F.first("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
    usual = -F.col("best.rank") >= ratio * F.col("n")
    formed = written(near.select("word", F.when(usual, F.col("best.near")).alias("form"), "n", "n_near",
                                 F.when(usual, -F.col("best.rank")).alias("form_n")), "forms")
    return (formed.join(_roots(formed.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
