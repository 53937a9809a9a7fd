"""Token ids of a corpus as flat binary files, ready to be memory-mapped.

A folder holds the documents in ascending order of their id, cut into parts:

``ids-<part>.bin``      all token ids of the part's documents, one after the other, as
                        little-endian unsigned integers of 16 bits, or 32 where the
                        vocabulary needs them
``offsets-<part>.bin``  where each document starts in the ids file, counted in ids, and
                        the end of the last one: unsigned 64-bit integers
``docs-<part>.arrow``   the documents' ids, one record batch for each stretch written
``parts``               a Parquet table: part, documents, tokens and *base*, the number of
                        ids in all parts before it (the prefix sum of tokens)

A document's place in the whole corpus is its part's base plus its offset.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from typing import Any

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from tradelake.llm.tokens import loaded
from tradelake.llm.words import EXACT, by_bytes, hash_spans, text_buffer

#: Token ids of known pieces that a task keeps; beyond it they are found again.
MOST_KNOWN = 20_000_000
#: Documents read back at a time.
ROWS = 4096

_WHITE = np.zeros(256, dtype=bool)
_WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: First bytes of the white space beyond ASCII, and of some letters.
_MAYBE_WHITE = np.zeros(256, dtype=bool)
_MAYBE_WHITE[[0xC2, 0xE1, 0xE2, 0xE3]] = True


def piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where texts can be cut so that the pieces give the ids of the whole.

    A cut lies before a run of white space. White space beyond ASCII belongs to such
    a run too, so there is no cut right after a character that could be some.
    """
    white = _WHITE[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[1:-1] = white[1:] & ~white[:-1]
    cut[2:-1] &= ~_MAYBE_WHITE[data[:-2]]
    cut[3:-1] &= ~_MAYBE_WHITE[data[:-3]]
    cut[bounds] = True
    return np.flatnonzero(cut)


class _Known:
    """Token ids by the hash of a piece, in sorted arrays."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = loaded(definition)
        self.forget()

    def forget(self) -> None:
        self.keys, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        """Add new ``keys`` with the ids of their ``pieces``."""
        ids, sizes = [self.ids], []
        for i in range(0, len(pieces), 20_000):
            part = pieces[i:i + 20_000]
            found = self.tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(found.ids, dtype=np.uint32))
            sizes.append(np.bincount(np.array(found.word_ids, dtype=np.int64), minlength=len(part)))
        sizes = np.concatenate(sizes)
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        every = np.concatenate([self.keys, keys])
        order = np.argsort(every, kind="stable")
        self.keys, self.ids = every[order], np.concatenate(ids)
        self.starts, self.sizes = np.concatenate([self.starts, starts])[order], np.concatenate([self.sizes, sizes])[order]

    def unknown(self, keys: np.ndarray) -> np.ndarray:
        return np.flatnonzero(~np.isin(keys, self.keys, assume_unique=True))


@lru_cache(maxsize=1)
def _known(definition: str) -> _Known:
    return _Known(definition)  # outlives a task where Spark reuses its Python worker


def encoded(texts: pa.Array, definition: str, end_id: int | None) -> tuple[np.ndarray, np.ndarray]:
    """(token ids of all texts, number of ids of each text), every text closed by
    ``end_id``. Each distinct piece of text is tokenised once."""
    data, bounds = text_buffer(texts)
    cuts = piece_starts(data, bounds)
    starts, ends = cuts[:-1], cuts[1:]
    keys, example, inverse = np.unique(hash_spans(data, starts, ends, EXACT), return_index=True, return_inverse=True)
    known = _known(definition)
    if len(known.ids) > MOST_KNOWN:
        known.forget()
    new = known.unknown(keys)
    if len(new):
        known.learn(keys[new], [data[starts[k]:ends[k]].tobytes().decode("utf-8", "replace") for k in example[new]])
    at = np.searchsorted(known.keys, keys)[inverse] if len(keys) else np.zeros(0, np.int64)
    sizes = known.sizes[at]
    first = np.searchsorted(starts, bounds)
    before = np.concatenate([[0], np.cumsum(sizes)])
    ids = known.ids[np.repeat(known.starts[at] - before[:-1], sizes) + np.arange(before[-1])]
    closing = before[first[1:]]
    if end_id is None:
        return ids, np.diff(before[first])
    return np.insert(ids, closing, end_id), np.diff(before[first]) + 1


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if re.match(r"[a-z0-9]+:/", path) else (fs.LocalFileSystem(), path)


def _unsigned(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


class _Part:
    """The three files of one part, which get their names once they are complete."""

    def __init__(self, folder: str, part: int, key_type: pa.DataType, kind: str) -> None:
        self.store, root = _open(folder)
        attempt = uuid.uuid4().hex
        self.names = {n: (f"{root}/.{n}-{attempt}", f"{root}/{n}-{part:06d}.{e}")
                      for n, e in (("ids", "bin"), ("offsets", "bin"), ("docs", "arrow"))}
        self.files = {n: self.store.open_output_stream(draft) for n, (draft, _) in self.names.items()}
        self.docs = pa.ipc.new_stream(self.files["docs"], pa.schema([("id", key_type)]))
        self.files["offsets"].write(np.zeros(1, "<u8").tobytes())
        self.kind, self.documents, self.tokens = kind, 0, 0

    def add(self, keys: pa.Array, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.files["ids"].write(ids.astype(self.kind).tobytes())
        self.files["offsets"].write((self.tokens + np.cumsum(sizes)).astype("<u8").tobytes())
        self.docs.write_batch(pa.record_batch([keys], names=["id"]))
        self.documents += len(keys)
        self.tokens += len(ids)

    def close(self) -> None:
        self.docs.close()
        for name, (draft, final) in self.names.items():
            self.files[name].close()
            self.store.move(draft, final)


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, *, end_id: int | None = None, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Encode every text and write the ids below ``folder``, a new folder that all
    executors reach; returns its table of parts.

    ``tokenizer_file`` is a ``tokenizers`` JSON file that splits text as byte-level
    BPE does; its content travels with the tasks. Special strings in a text count as
    the library takes them. ``end_id`` closes each document.

    A null text is empty. Documents without an id come first; repeated ids follow one
    another in a fixed order. An empty table gives no parts. Other columns are ignored.
    Documents are dealt out by ranges of their ids, so the texts move once. A task that
    runs again writes the same part again.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    tokenizer = loaded(definition)
    kind = _unsigned(max(tokenizer.get_vocab_size(), (end_id or 0) + 1))
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    key_type = to_arrow_type(docs.schema[id_col].dataType)
    store, root = _open(folder)
    store.create_dir(root)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = None, TaskContext.get().partitionId()
        for batch in batches:
            for some in by_bytes(batch, "text"):
                part = part or _Part(folder, number, key_type, kind)
                part.add(some.column(0).cast(key_type), *encoded(some.column(1), shared.value, end_id))
        if part:
            part.close()
            yield pa.RecordBatch.from_pydict({"part": [number], "documents": [part.documents], "tokens": [part.tokens]})

    order = [F.col("id"), F.xxhash64("text")]  # the hash deals out an id that many rows share
    parts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).repartitionByRange(*order)
             .sortWithinPartitions(*order, "text").mapInArrow(run, "part long, documents long, tokens long"))
    parts.write.parquet(f"{folder}/sizes")
    sizes = docs.sparkSession.read.schema(parts.schema).parquet(f"{folder}/sizes")
    before = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")  # one row for each part, not for each document
    sizes.withColumn("base", before).withColumn("kind", F.lit(kind)).write.parquet(f"{folder}/parts")
    return docs.sparkSession.read.parquet(f"{folder}/parts")


def _mapped(store: fs.FileSystem, path: str) -> pa.Buffer:
    """A file's bytes: mapped into memory where the file system is local."""
    if isinstance(store, fs.LocalFileSystem):
        return pa.memory_map(path).read_buffer()
    with store.open_input_file(path) as f:
        return f.read_buffer()


def documents_of(folder: str, part: int, kind: str) -> Iterator[tuple[Any, int, np.ndarray]]:
    """(id, offset, token ids) of every document of a part; the ids stay in the file
    until they are used."""
    store, root = _open(folder)
    ids = np.frombuffer(_mapped(store, f"{root}/ids-{part:06d}.bin"), dtype=kind)
    offsets = np.frombuffer(_mapped(store, f"{root}/offsets-{part:06d}.bin"), dtype="<u8").astype(np.int64)
    at = 0
    for batch in pa.ipc.open_stream(_mapped(store, f"{root}/docs-{part:06d}.arrow")):
        for key in batch.column(0).to_pylist():
            yield key, int(offsets[at]), ids[offsets[at]:offsets[at + 1]]
            at += 1


def read_token_files(spark: SparkSession, folder: str, id_type: str = "long") -> DataFrame:
    """What the files of ``folder`` hold: (doc_id, start, n_tokens, ids_crc32) of every
    document. ``start`` counts all ids before it; the checksum is over its ids as
    little-endian unsigned 32-bit integers."""
    names = ["doc_id", "start", "n_tokens", "ids_crc32"]
    types = [to_arrow_type(StructType.fromDDL(f"id {id_type}")[0].dataType), *[pa.int64()] * 3]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((key, base + offset, len(ids), zlib.crc32(ids.astype("<u4"))) for batch in batches
                for part, base, kind in zip(*(c.to_pylist() for c in batch.columns)) for key, offset, ids in documents_of(folder, part, kind))
        while some := list(islice(rows, ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), types)], names=names)

    parts = spark.read.parquet(f"{folder}/parts").select("part", "base", "kind")
    return parts.repartition("part").mapInArrow(run, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")
