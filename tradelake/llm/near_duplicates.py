"""Near-duplicate documents by an exact Jaccard join on word shingles.

Two documents link when the Jaccard similarity of their sets of distinct
shingles reaches a threshold. The join runs in these steps:

1. Documents with equal sets collapse to one *set*, so copies cost nothing more.
2. Shingles are ordered rare first. Two similar sets must share a shingle among
   the first few of each (the *prefix*), so only prefixes are shuffled.
3. Sets that share a prefix shingle become candidates if their lengths and the
   shingle's positions allow the threshold. The *suffix filter* then compares
   parity bitmaps of the whole sets: the number of differing bits never exceeds
   the number of differing shingles, so it only drops pairs that cannot link.
4. Remaining pairs are verified on the full sets, once each. Pairs whose sets are
   already connected need no check, so a large group of near copies costs a few
   checks per member and not one per pair. Of a shingle that many sets share,
   adjacent sets and those with one central set are tried first, then every pair
   that is still in different components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tradelake.llm.components import connected_components
from tradelake.llm.store import written
from tradelake.llm.words import by_bytes, hashed_words, shingles

#: Counters of the shingle-frequency sketch; its size never depends on the data.
COUNTERS = 1 << 20
_SLICES = 64
#: Runs of more sets than this after the first are long: only adjacent sets are
#: paired at once, and the rest after the first components are known.
NEAR = 8
#: Words of 64 bits in the table that tells which keys may be wanted.
ID_WORDS = 1 << 20


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Slices of (id, text) rows with each text's sorted distinct shingles."""
    for part in by_bytes(batch, "text"):
        hashes, first = hashed_words(part.column("text"))
        every = shingles(hashes, size)
        yield part, [np.unique(every[a:b - size + 1] if b - a >= size else shingles(hashes[a:b], size))
                     for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]


def _set_id(grams: np.ndarray) -> int:
    """A 64-bit fingerprint of a set."""
    mixed = grams * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    total = (int(mixed.sum()) * 0xFF51AFD7ED558CCD + len(grams)) & 0xFFFFFFFFFFFFFFFF
    return (total ^ total >> 29) - (1 << 63)


def _bitmap(grams: np.ndarray) -> bytes:
    """The set's size in 8 bytes, then the parity of the shingles that fall on
    each bit, with at least 2 bits a shingle."""
    bits = 1 << max(6, int(2 * len(grams) - 1).bit_length())
    parity = np.bincount((grams & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return len(grams).to_bytes(8, "little") + np.packbits(parity.astype(np.uint8), bitorder="little").tobytes()


def differing(left: bytes, right: bytes) -> int:
    """A lower bound of the number of shingles that only one of two sets has."""
    a, b = int.from_bytes(left[8:], "little"), int.from_bytes(right[8:], "little")
    m, n = 8 * (len(left) - 8), 8 * (len(right) - 8)
    while m != n:
        if m < n:
            a, b, m, n = b, a, n, m
        m //= 2
        a = (a >> m) ^ (a & ((1 << m) - 1))
    return (a ^ b).bit_count()


def _describe(docs: DataFrame, size: int) -> DataFrame:
    """(id, n, set_id, bits) for every row; set_id is null where nothing can link.
    Every task adds rows with a ``slice`` of its shingle counters."""
    kind = pa.schema([("id", to_arrow_type(docs.schema["id"].dataType)), ("n", pa.int64()), ("set_id", pa.int64()),
                      ("bits", pa.binary()), ("slice", pa.int32()), ("counts", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for part, sets in _sets(batch, size):
                live = [len(s) > 0 and ok for s, ok in zip(sets, part.column("id").is_valid().to_pylist(), strict=True)]
                total += np.bincount((np.concatenate(sets) & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
                yield pa.RecordBatch.from_arrays([
                    part.column("id").cast(kind.field("id").type),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_set_id(s) if ok else None for s, ok in zip(sets, live, strict=True)], pa.int64()),
                    pa.array([_bitmap(s) if ok else None for s, ok in zip(sets, live, strict=True)], pa.binary()),
                    pa.nulls(len(sets), pa.int32()), pa.nulls(len(sets), pa.binary()),
                ], schema=kind)
        if total.any():
            slices = [x.astype(np.int32).tobytes() for x in total.reshape(_SLICES, -1)]
            yield pa.RecordBatch.from_arrays([*(pa.nulls(_SLICES, f.type) for f in list(kind)[:4]),
                                              pa.array(range(_SLICES), pa.int32()), pa.array(slices, pa.binary())], schema=kind)
    name = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {name}, n long, set_id long, bits binary, slice int, counts binary")


def _frequencies(counted: DataFrame) -> np.ndarray:
    """How many documents' shingles fall on each counter: the tasks' counters,
    added up slice by slice."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                sums[k] = sums.get(k, 0) + np.frombuffer(counts.as_buffer(), dtype=np.int32).astype(np.int64)
        yield pa.RecordBatch.from_arrays([
            pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary()),
        ], names=["slice", "counts"])

    out = np.zeros((_SLICES, COUNTERS // _SLICES), dtype=np.int64)
    for row in counted.repartition(8, "slice").mapInArrow(add, "slice int, counts binary").collect():
        out[row["slice"]] = np.frombuffer(row["counts"], dtype=np.int64)
    return np.minimum(out.ravel(), np.iinfo(np.int32).max).astype(np.int32)


def _prefixes(docs: DataFrame, size: int, percent: int, common: np.ndarray) -> DataFrame:
    """(gram, set_id, n, at): the rarest shingles of every set, enough that two
    linked sets share one. Copies within a task are left out."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, seen = shared.value, set()
        for batch in batches:
            for part, sets in _sets(batch, size):
                grams, owners, sizes, places = [], [], [], []
                for known, s in zip(part.column("id").is_valid().to_pylist(), sets, strict=True):
                    if not known or not len(s) or (name := _set_id(s)) in seen:
                        continue
                    seen.add(name)
                    n, length = len(s), len(s) - (percent * len(s) + 99) // 100 + 1
                    order = np.argsort(common[(s & np.uint64(COUNTERS - 1)).astype(np.int64)], kind="stable")[:length]
                    grams.append(s[order])
                    owners.append(np.full(length, name))
                    sizes.append(np.full(length, n, dtype=np.int32))
                    places.append(np.arange(length, dtype=np.int32))
                if grams:
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.concatenate(grams).view(np.int64)), pa.array(np.concatenate(owners)),
                        pa.array(np.concatenate(sizes)), pa.array(np.concatenate(places)),
                    ], names=["gram", "set_id", "n", "at"])
    return docs.mapInArrow(run, "gram long, set_id long, n int, at int")


def _neighbours(postings: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets that share a shingle: all pairs of its run if that is
    short, else those next to each other when sorted by length. Rows with a null
    ``b`` are the postings of the longer runs."""
    names = ["a", "b", "gram", "n", "at"]

    def rows(*columns: np.ndarray | None) -> pa.RecordBatch:
        filled = [*columns, None, None, None][:len(names)]
        return pa.RecordBatch.from_arrays(
            [pa.nulls(len(columns[0]), pa.int64()) if c is None else pa.array(c, pa.int64()) for c in filled], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.zeros(0, dtype=np.int64)] * 4
        for batch in batches:
            new = [c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns]
            old = len(kept[0])
            gram, owner, n, at = (np.concatenate(x) for x in zip(kept, new, strict=True))
            fresh = np.ones(len(gram), dtype=bool)
            fresh[1:] = (gram[1:] != gram[:-1]) | (owner[1:] != owner[:-1])
            fresh[:old] = True
            gram, owner, n, at = gram[fresh], owner[fresh], n[fresh], at[fresh]
            j = np.arange(max(old, NEAR + 1), len(gram))
            j = j[gram[j] == gram[j - NEAR - 1]]
            inside = np.zeros(len(gram) + 1, dtype=np.int64)
            np.add.at(inside, j - NEAR - 1, 1)
            np.add.at(inside, j + 1, -1)
            long = np.cumsum(inside[:-1]) > 0
            a, b = [], []
            for step in range(1, NEAR + 1):
                j = np.arange(max(old, step), len(gram))
                i = j - step
                same = (gram[i] == gram[j]) & ((step == 1) | ~long[j])
                i, j = i[same], j[same]
                room = np.minimum(n[i] - at[i], n[j] - at[j])
                fits = (100 * n[i] >= percent * n[j]) & ((100 + percent) * room >= percent * (n[i] + n[j]))
                a.append(owner[i[fits]])
                b.append(owner[j[fits]])
            a, b = np.concatenate(a), np.concatenate(b)
            pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0)
            yield rows(pairs[:, 0], pairs[:, 1])
            yield rows(owner[long], None, gram[long], n[long], at[long])
            kept = [x[-NEAR - 1:] for x in (gram, owner, n, at)]
    return (postings.repartition("gram").sortWithinPartitions("gram", "n", "set_id")
            .select("gram", "set_id", "n", "at").mapInArrow(run, "a long, b long, gram long, n long, at long"))


def marked(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` with the column ``maybe``: true where ``key`` is in ``keys`` (one
    column) and in few other rows. The broadcast table has at most ``ID_WORDS`` rows,
    whatever the number of keys."""
    word, bit = "pmod(xxhash64({0}), {1})", "cast(pmod(xxhash64({0}, 1), 64) as int)"
    table = (keys.toDF("key").groupBy(F.expr(word.format("key", ID_WORDS)).alias("word"))
             .agg(F.expr(f"bit_or(shiftleft(1L, {bit.format('key')}))").alias("mask")))
    return (rows.withColumn("word", F.expr(word.format(key, ID_WORDS))).join(F.broadcast(table), "word", "left")
            .select(*rows.columns, F.expr(f"coalesce(getbit(mask, {bit.format(key)}) = 1, false)").alias("maybe")))


def _maybe_wanted(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    return marked(rows, keys, key).where("maybe").drop("maybe")


def _with_both(pairs: DataFrame, sets: DataFrame, value: str) -> DataFrame:
    """``pairs``, which are read twice, with ``value`` of both sets, as left and
    right. Only values that a pair may need are shuffled."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("set_id"))
    needed = _maybe_wanted(sets.select("set_id", value), ends, "set_id")
    return (pairs.join(needed.toDF("a", "left"), "a").join(needed.toDF("b", "right"), "b")
            .select("a", "b", "left", "right"))


def _pack(text: pa.Buffer) -> bytes:
    """A text's length in 8 bytes, then the text compressed: a fraction of the
    size of its shingle hashes."""
    return text.size.to_bytes(8, "little") + pa.compress(text, "zstd", asbytes=True)


def _unpack(packed: bytes, size: int) -> np.ndarray:
    """The sorted distinct shingles of a packed text."""
    text = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)
    hashes, _ = hashed_words(pa.array([text], pa.large_binary()).cast(pa.large_string()))
    return np.unique(shingles(hashes, size))


def _may_link(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that can link as far as the bitmaps of their sets tell."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3), strict=True):
                x, y = left.as_py(), right.as_py()
                m, n = int.from_bytes(x[:8], "little"), int.from_bytes(y[:8], "little")
                keep.append((100 + percent) * differing(x, y) <= (100 - percent) * (m + n))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return _with_both(pairs, sets, "bits").mapInArrow(run, "a long, b long")


def _linked(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose full sets reach the threshold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Neighbouring rows often share a text.
        grams = lru_cache(maxsize=8)(lambda packed: _unpack(packed, size))
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3), strict=True):
                x, y = grams(left.as_py()), grams(right.as_py())
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return _with_both(pairs, texts, "packed").mapInArrow(run, "a long, b long")


def _packed_texts(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """(set_id, packed): one text of every set in ``wanted`` (set_id, id)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, sets in _sets(batch, size):
                rows = [(_set_id(s), _pack(text.as_buffer())) for s, text in zip(sets, part.column("text"), strict=True) if len(s)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary()),
                ], names=["set_id", "packed"])
    return (_maybe_wanted(docs, wanted.select("id"), "id").mapInArrow(run, "set_id long, packed binary")
            .join(wanted.select("set_id"), "set_id", "left_semi").dropDuplicates(["set_id"]))


def _crossing(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs whose sets are in different components so far."""
    side = lambda key, name: groups.select(F.col("node").alias(key), F.col("component").alias(name))
    return (pairs.join(side("a", "ga"), "a", "left").join(side("b", "gb"), "b", "left")
            .where("coalesce(ga, a) <> coalesce(gb, b)").select("a", "b"))


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The components after adding ``links``."""
    links = written(links, "links")
    if links.isEmpty():
        return groups
    return connected_components(links.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))))


def _with_centres(runs: DataFrame) -> DataFrame:
    """The set of every posting of a long run, paired with the run's set that is in most long
    runs: the least edited copy of a group links with most others."""
    weights = runs.groupBy("set_id").agg(F.count("*").alias("weight"))
    centres = runs.join(weights, "set_id").groupBy("gram").agg(F.max(F.struct("weight", "set_id"))["set_id"].alias("centre"))
    return (runs.join(centres, "gram").where("set_id <> centre")
            .select(F.least("set_id", "centre").alias("a"), F.greatest("set_id", "centre").alias("b")))


def _rest_of_runs(runs: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Every remaining candidate pair of the postings of long runs, where a run
    still holds more than one component."""
    own = groups.select(F.col("node").alias("set_id"), "component")
    rows = (runs.join(own, "set_id", "left")
            .withColumn("component", F.coalesce("component", "set_id")).distinct())
    mixed = rows.groupBy("gram").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    rows = written(rows.join(mixed.select("gram"), "gram", "left_semi"), "runs")
    x, y = rows.alias("x"), rows.alias("y")
    return (x.join(y, (F.col("x.gram") == F.col("y.gram")) & (F.col("x.component") < F.col("y.component"))
                   & F.expr(f"100 * least(x.n, y.n) >= {percent} * greatest(x.n, y.n)")
                   & F.expr(f"{100 + percent} * least(x.n - x.at, y.n - y.at) >= {percent} * (x.n + y.n)"))
            .select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")).distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    size: int = 5, percent: int = 75) -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id that links reach from the row, itself
    included. Words are separated by ASCII white space and compared without
    regard to the case of A-Z. A text of fewer than ``size`` words is one
    shingle. A null or blank text has none and links with nothing, and neither
    does a row with a null id. Repeated rows each give a row. Other columns are
    ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    described = written(_describe(docs, size), "sets")
    rows = described.where("slice is null").select("id", "n", "set_id", "bits")
    common = _frequencies(described.where("slice is not null").select("slice", "counts"))
    sets = written(rows.where("set_id is not null").groupBy("set_id").agg(
        F.min("id").alias("id"), F.max("bits").alias("bits")), "distinct-sets")
    found = written(_neighbours(_prefixes(docs, size, percent, common), percent).distinct(), "candidates")
    runs = found.where("b is null").select(F.col("a").alias("set_id"), "gram", "n", "at")
    tried = found.where("b is not null").select("a", "b")
    long_runs = not runs.isEmpty()
    if long_runs:
        tried = written(tried.union(_with_centres(runs)).distinct(), "tried")
    pairs = written(_may_link(tried, sets, percent), "pairs")

    # Only texts of sets that may link are shuffled.
    ends = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).union(runs.select("set_id")).distinct()
    wanted = written(sets.join(ends, "set_id", "left_semi").select("set_id", "id"), "wanted")
    texts = written(_packed_texts(docs, wanted, size), "texts")
    # Each set first tries its outermost partners; that connects most of a group.
    outer = written(pairs.groupBy("a").agg(F.max("b").alias("b"))
                    .unionByName(pairs.groupBy("b").agg(F.min("a").alias("a"))).distinct(), "outer")
    groups = connected_components(_linked(outer, texts, size, percent))
    rest = written(_crossing(pairs.join(outer, ["a", "b"], "left_anti"), groups), "rest")
    groups = _joined(groups, _linked(rest, texts, size, percent))
    if long_runs:
        more = written(_rest_of_runs(runs, groups, percent), "rest")
        more = written(_may_link(more, sets, percent), "rest")
        groups = _joined(groups, _linked(more, texts, size, percent))
    named = (sets.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
             .select("set_id", "id", F.coalesce("component", "set_id").alias("component")))
    lowest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    named = named.join(lowest, "component").select("set_id", "component_id")
    return rows.join(named, "set_id", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
