"""A document-quality classifier: logistic regression on hashed word n-grams.

Words, runs of punctuation and their pairs are hashed to a fixed number of
weights. Training follows the regularised leader (FTRL-proximal), which adapts
the step of every weight and keeps rare ones at zero. A score is one sparse dot
product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructType

from tradelake.llm.words import PUNCTUATED, by_bytes, hashed_words, mix

BUCKETS = 1 << 18
_REPEAT = np.uint64(0x5851F42D4C957F2D)


@dataclass(frozen=True)
class Model:
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for every text; an empty one gets the prior."""
        total = np.array([self.weights[i] @ x for i, x in features(texts)])
        return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(buckets, values) of every text: its word and word-pair frequencies as a
    unit vector, and a constant in the last bucket. A word that repeats the one
    before it counts as a repeat, whatever the word."""
    words, first = hashed_words(texts, PUNCTUATED)
    repeated = np.zeros(len(words), dtype=bool)
    repeated[1:] = words[1:] == words[:-1]
    repeated[first[:-1][first[:-1] < len(words)]] = False
    words = np.where(repeated, _REPEAT, words)
    single = (words % np.uint64(BUCKETS - 1)).astype(np.int64)
    double = (mix(words[:-1] * np.uint64(3) + words[1:]) % np.uint64(BUCKETS - 1)).astype(np.int64) if len(words) else single
    for a, b in zip(first[:-1], first[1:], strict=True):
        where, n = np.unique(np.concatenate([single[a:b], double[a:max(a, b - 1)]]), return_counts=True)
        value = np.sqrt(n)
        yield np.append(where, BUCKETS - 1), np.append(value / max(np.sqrt(n.sum()), 1), 1.0)


def fit(texts: pa.Array, labels: np.ndarray, passes: int = 4, alpha: float = 2.0,
        beta: float = 1.0, l1: float = 0.005, l2: float = 0.01) -> Model:
    """FTRL-proximal over the rows in the order given. Texts are read in pieces, so that
    little more than their features is held at once."""
    z, n = np.zeros(BUCKETS), np.zeros(BUCKETS)

    def weights(i: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[i]) * np.maximum(np.abs(z[i]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[i])) / alpha + l2)

    pieces = by_bytes(pa.RecordBatch.from_arrays([texts], names=["text"]), "text")
    found = ((i.astype(np.int32), x) for piece in pieces for i, x in features(piece.column(0)))
    rows = list(zip(found, labels.tolist(), strict=True))
    for _ in range(passes):
        for (i, x), y in rows:
            w = weights(i)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - y) * x
            root = np.sqrt(n[i])
            n[i] += gradient ** 2
            z[i] += gradient - (np.sqrt(n[i]) - root) / alpha * w
    return Model(weights(slice(None)))


def train(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text",
          most_rows: int = 6_000, most_bytes: int = 200_000) -> Model:
    """Fit on at most ``most_rows`` labels, those whose ids hash lowest, with
    texts of at most ``most_bytes``.

    Rows with a null id, text or label are left out. Without rows the model
    scores 0.5 everywhere.
    """
    sample = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).dropna()
              .orderBy(F.xxhash64("id"), "id", "label").limit(most_rows))
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .where(F.octet_length("text") <= most_bytes).join(F.broadcast(sample), "id")
            .select(F.xxhash64("id").alias("at"), "text", "label"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [b for b in batches if len(b)]
        if found:
            table = pa.Table.from_batches(found)
            table = table.set_column(1, "text", table["text"].cast(pa.large_string()))
            table = table.sort_by([("at", "ascending"), ("text", "ascending")]).combine_chunks()
            model = fit(table["text"].chunk(0), table["label"].to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array([model.weights.astype(np.float32).tobytes()], pa.binary())], names=["weights"])

    found = rows.repartition(1).mapInArrow(run, "weights binary").collect()
    return Model(np.frombuffer(found[0]["weights"], dtype=np.float32) if found else np.zeros(BUCKETS, dtype=np.float32))


def scored(docs: DataFrame, model: Model, text_col: str = "text", threshold: float = 0.7) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold``).

    Whole texts are scored; a null text counts as empty. Columns named like the
    added ones are replaced.
    """
    docs = docs.drop("score", "predicted")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, text_col):
                score = shared.value.scores(part.column(part.schema.get_field_index(text_col))).astype(np.float64)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(score), pa.array((score >= threshold).astype(np.int32))],
                    names=[*part.schema.names, "score", "predicted"])

    schema = StructType([*docs.schema.fields]).add("score", DoubleType()).add("predicted", IntegerType())
    return docs.mapInArrow(run, schema)
