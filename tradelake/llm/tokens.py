"""Token counts without token ids.

A text's count is the sum of its pre-tokens' counts. Every task tokenises each
distinct pre-token once, keeps its number of pieces, and joins that to the
pre-tokens of its texts. Pre-tokens here are the runs between ASCII white space,
so this fits tokenizers that drop white space; others are refused.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.words import EXACT, by_bytes, hash_spans, text_buffer, word_spans

#: Known pre-tokens a task keeps; beyond it the oldest knowledge is dropped and
#: found again when needed.
MOST_KNOWN = 4_000_000
_PROBE = "Ab  cd\t\n it's 12,5 x"


@lru_cache(maxsize=2)
def loaded(definition: str) -> Any:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def pieces(definition: str, words: list[str]) -> np.ndarray:
    """The number of tokens of every word."""
    if not words:
        return np.zeros(0, dtype=np.int64)
    owners = loaded(definition).encode(words, is_pretokenized=True, add_special_tokens=False).word_ids
    return np.bincount(np.array(owners, dtype=np.int64), minlength=len(words))


class _Known:
    """Piece counts by pre-token hash, in sorted arrays."""

    def __init__(self, definition: str) -> None:
        self.definition = definition
        self.keys, self.counts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)

    def of(self, keys: np.ndarray, word: Any) -> np.ndarray:
        """Counts of sorted distinct ``keys``; ``word(i)`` gives the text of one."""
        at = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        new = np.flatnonzero(self.keys[at] != keys) if len(self.keys) else np.arange(len(keys))
        found = self.counts[at] if len(self.keys) else np.zeros(len(keys), dtype=np.int64)
        for i in range(0, len(new), 20_000):
            part = new[i:i + 20_000]
            found[part] = pieces(self.definition, [word(k) for k in part])
        if len(self.keys) > MOST_KNOWN:
            self.keys, self.counts = keys, found
        else:
            every = np.concatenate([self.keys, keys[new]])
            order = np.argsort(every, kind="stable")
            self.keys, self.counts = every[order], np.concatenate([self.counts, found[new]])[order]
        return found


@lru_cache(maxsize=1)
def _known(definition: str) -> _Known:
    return _Known(definition)  # outlives a task where Spark reuses its Python worker


def count_tokens(texts: pa.Array, definition: str) -> np.ndarray:
    data, bounds = text_buffer(texts)
    starts, ends = word_spans(data, bounds)
    keys, example, inverse = np.unique(hash_spans(data, starts, ends, EXACT), return_index=True, return_inverse=True)
    word = lambda k: data[starts[example[k]]:ends[example[k]]].tobytes().decode("utf-8", "replace")
    counts = _known(definition).of(keys, word)[inverse]
    sums = np.concatenate([[0], np.cumsum(counts)])
    return np.diff(sums[np.searchsorted(starts, bounds)])


def token_counts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 2048) -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit) for every row of ``docs``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file that the caller's process
    can read; its content travels with the tasks. No begin, end or padding
    tokens are counted, and special strings in a text count as the library takes
    them. A null text is empty. Repeated rows each give a row; other columns are
    ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    whole = len(loaded(definition).encode(_PROBE, add_special_tokens=False).ids)
    if whole != pieces(definition, _PROBE.split()).sum():
        raise ValueError(f"{tokenizer_file}: this tokenizer makes tokens of white space")
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "text"):
                n = count_tokens(part.column(1), shared.value)
                size = np.diff(text_buffer(part.column(1))[1])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(size), pa.array(n), pa.array(n > limit)],
                                                 names=[id_col, "n_bytes", "n_tokens", "over_limit"])
    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col), F.col(text_col).alias("text"))
            .mapInArrow(run, f"`{id_col}` {kind}, n_bytes long, n_tokens long, over_limit boolean"))
