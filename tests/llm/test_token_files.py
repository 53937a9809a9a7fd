"""Token-id files: ids against the tokenizer on whole texts, and a round trip."""

from __future__ import annotations

import os
import random
import uuid
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tradelake.llm.token_files import documents_of, encoded, read_token_files, write_token_files

#: Made-up text: white space of every kind, special strings, marks, several scripts.
BITS = ["word", "Ünï", "12", "345,6", "'s", "'", "...", "日本", "かな", "한글", "é", "😀", " ", "  ", "\n", "\t", "\r\n", "\u00a0", "\u2003",
        "\u3000", "\u0085", "\u2028", "\x1c", "<|endoftext|>", "<|", "a", "Â", "€", "\u200b"]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_give_the_ids_of_whole_texts(tokenizer_file):
    rng = random.Random(3)
    texts = ["".join(rng.choices(BITS, k=rng.randrange(0, 40))) for _ in range(4000)] + [None, "", " ", "x" * 5000]
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    ids, sizes = encoded(pa.array(texts), definition, 2)
    whole = Tokenizer.from_str(definition)
    for text, got in zip(texts, np.split(ids, np.cumsum(sizes)[:-1])):
        assert got.tolist() == whole.encode(text or "", add_special_tokens=False).ids + [2], repr(text)
    assert encoded(pa.array([], pa.string()), definition, None)[0].tolist() == []


def test_files_hold_all_documents_in_order(spark, scratch, tokenizer_file):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(BITS, k=30)), "x") for i in rng.sample(range(-500, 5000), 700)]
    rows += [(None, "no id", "x"), (None, None, None), (7777, "twice", "x"), (7777, "twice", "x"), (9999, "long " * 200_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(7)
    folder = f"{scratch}/ids-{uuid.uuid4().hex}"
    parts = write_token_files(docs, tokenizer_file, folder, end_id=2).orderBy("part").collect()
    found = read_token_files(spark, folder).orderBy("start").collect()

    whole = Tokenizer.from_file(tokenizer_file)
    wanted = sorted(((d is not None, d or 0), [*whole.encode(t or "", add_special_tokens=False).ids, 2]) for d, t, _ in rows)
    assert [r["doc_id"] for r in found] == [key if known else None for (known, key), _ in wanted]
    assert [r["start"] for r in found] == [0, *np.cumsum([r["n_tokens"] for r in found])[:-1].tolist()]
    checksums = lambda pairs: sorted((str(k), n, c) for k, n, c in pairs)
    assert checksums((r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in found) == checksums(
        (key if known else None, len(ids), zlib.crc32(np.array(ids, "<u4"))) for (known, key), ids in wanted)
    assert sum(p["documents"] for p in parts) == len(rows) and parts[0]["base"] == 0
    key, offset, ids = next(documents_of(folder, parts[-1]["part"], parts[-1]["kind"]))
    assert offset == 0 and ids[-1] == 2


def test_an_empty_table_gives_no_documents(spark, scratch, tokenizer_file):
    docs = spark.createDataFrame([], "doc_id string, text string")
    folder = f"{scratch}/ids-{uuid.uuid4().hex}"
    assert write_token_files(docs, tokenizer_file, folder).count() == 0
    assert read_token_files(spark, folder, "string").count() == 0
    empty = spark.createDataFrame([("a", "")], docs.schema)
    write_token_files(empty, tokenizer_file, folder + "-2")
    assert [tuple(r) for r in read_token_files(spark, folder + "-2", "string").collect()] == [("a", 0, 0, 0)]
