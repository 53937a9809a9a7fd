"""Write and read WARC archives of web pages.

Writing gives one record for each page. A page whose payload equals an earlier
page's becomes a *revisit*, which names that page and does not repeat the bytes.

Reading needs no index and splits large files. Tasks cut their part of a file at
every ``WARC/1.`` and treat each place as the possible start of a record, whose
header gives the place of its successor. Within a part these links are followed at
once; pointer jumping then follows them from part to part, from the file's first
byte. Only places on that chain are records; the others are text inside payloads.
Archives are read uncompressed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelake.llm.store import written

MAGIC = "WARC/1."
_PLACE = "file string, split long, at long, next long, records long, size long"
_RECORD = ("record_id string, record_type string, refers_to string, target_uri string, payload_digest string, "
           "payload_bytes long, payload binary, torn boolean")


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base 32."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   revisit_from: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` as WARC files under ``path``, a record for each row.

    Of equal payloads of at least ``revisit_from`` bytes, the page with the
    smallest id is a response and the others revisit it. A null page is empty.
    Rows with a null id are responses. Other columns are ignored.
    """
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    digest = base32_sha1(F.encode("html", "UTF-8"))
    digests = written(pages.where("id is not null").where(F.octet_length("html") >= revisit_from)
                      .select("id", digest.alias("digest")), "payload-digests")
    first = digests.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    later = written(digests.join(first, "digest").where("id > first").select("id", "digest", "first").distinct(), "revisits")
    rows = pages.withColumn("digest", digest).join(later, ["id", "digest"], "left")
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html").cast("string"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(F.col("first").isNull(), F.col("html")).otherwise(""))
    line = lambda key, value: F.concat(F.lit(f"{key}: "), value, F.lit("\r\n"))
    uri = F.replace(F.replace(F.coalesce("url", F.lit("urn:unknown")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    record = F.concat(
        F.lit(f"{MAGIC}0\r\n"), line("WARC-Type", F.when(F.col("first").isNull(), "response").otherwise("revisit")),
        line("WARC-Record-ID", name("id")), line("WARC-Date", F.lit(date)), line("WARC-Target-URI", uri),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(F.col("first").isNotNull(), F.concat(
            line("WARC-Refers-To", name("first")),
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length("block").cast("string")), F.lit("\r\n"), F.col("block"))
    rows.withColumn("block", block).select(record.alias("value")).write.option("lineSep", "\r\n\r\n").text(path)


def _cuts(spark: SparkSession, path: str) -> DataFrame:
    """(file, split, piece): what lies between the places of ``MAGIC``, in order
    within each task."""
    return (spark.read.option("lineSep", MAGIC).text(path)
            .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
                    F.col("value").cast("binary").alias("piece")))


def _located(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, int, bytes]]:
    """(file, split, place, piece) of every cut. The place is that of the magic
    before the piece, counted from where the split's first piece starts."""
    here, at = None, 0
    for batch in batches:
        files, splits = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for file, split, piece in zip(files, splits, batch.column(2), strict=True):
            if (file, split) != here:
                here, at = (file, split), -len(MAGIC)
            piece = piece.as_py()
            yield file, split, at, piece
            at += len(MAGIC) + len(piece)


def _length(piece: bytes) -> int | None:
    """The size of the record that starts with ``piece`` (after the magic), with
    its closing line ends; None if this is no header."""
    end = piece.find(b"\r\n\r\n")
    size = re.search(rb"(?i)\r\ncontent-length:[ \t]*([0-9]+)[ \t]*(?:\r\n|$)", piece[:end]) if end >= 0 and re.match(rb"[0-9]\r\n", piece) else None
    return len(MAGIC) + end + 4 + int(size[1]) + 4 if size else None


def _places(cuts: DataFrame) -> DataFrame:
    """A row for every cut. Where a record could start, ``next`` is the first place
    beyond the split that its chain leads to, after ``records`` records."""
    def followed(file: str, split: int, rows: list[tuple[int, int | None, int]]) -> pa.RecordBatch:
        beyond: dict[int, tuple[int, int]] = {}
        for at, length, _ in reversed(rows):
            if length is not None:
                after, n = beyond.get(at + length, (at + length, 0))
                beyond[at] = after, n + 1
        next_, records = zip(*(beyond.get(at, (None, None)) for at, _, _ in rows), strict=True)
        return pa.RecordBatch.from_arrays([
            pa.array([file] * len(rows), pa.string()), pa.array([split] * len(rows), pa.int64()), pa.array([r[0] for r in rows], pa.int64()),
            pa.array(next_, pa.int64()), pa.array(records, pa.int64()), pa.array([r[2] for r in rows], pa.int64()),
        ], names=["file", "split", "at", "next", "records", "size"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, rows = None, []
        for file, split, at, piece in _located(batches):
            if here != (file, split):
                if rows:
                    yield followed(*here, rows)
                here, rows = (file, split), []
            rows.append((at, _length(piece), len(MAGIC) + len(piece)))
        if rows:
            yield followed(*here, rows)
    return cuts.mapInArrow(run, _PLACE)


def _entries(places: DataFrame) -> DataFrame:
    """The places, at most one in each split, by which the chain from its file's
    start enters the split. Every round doubles the length of the jumps."""
    starts = places.where("next is not null").select("file", "at")
    jumps = places.where("next is not null").select("file", "at", "next")
    found, n = written(starts.where("at = 0"), "entries"), 0
    while (now := found.count()) > n:
        n = now
        ahead = found.join(jumps, ["file", "at"]).select("file", F.col("next").alias("at"))
        found = written(found.unionByName(ahead.join(starts, ["file", "at"], "left_semi")).distinct(), "entries")
        further = jumps.select("file", F.col("at").alias("next"), F.col("next").alias("beyond"))
        jumps = written(jumps.join(further, ["file", "next"]).select("file", "at", F.col("beyond").alias("next")), "jumps")
    return found.join(places, ["file", "at"]).select("file", "split", "at", "records")


def _records(cuts: DataFrame, starts: dict[tuple[str, int], tuple[int, int | None]]) -> DataFrame:
    """(file, at, need, data) of every record, without its magic. Data that other
    splits hold is missing: their rows have a null ``need``."""
    shared = cuts.sparkSession.sparkContext.broadcast(starts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, due, record, need, data = None, None, None, None, []

        def rows(found: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in found], k) for i, k in enumerate(kinds)], names=["file", "at", "need", "data"])

        done, held = [], 0
        for file, split, at, piece in _located(batches):
            if (file, split) != here:
                if data:
                    done.append((here[0], record, need, b"".join(data)))
                here, data = (file, split), []
                base, due = shared.value[here]
            at += base
            if at == due:
                if data:
                    done.append((file, record, need, b"".join(data)))
                length = _length(piece)
                if length is None:
                    due, data = -1, []
                    continue
                record, need, due, data = at, length - len(MAGIC), at + length, [piece]
            elif data and at < due:
                data.append(MAGIC.encode() + piece)
            elif not data and at >= 0 and (due is None or at < due):
                done.append((file, at, None, MAGIC.encode() + piece))
            held += len(piece)
            if held > 8 << 20:
                yield rows(done)
                done, held = [], 0
        if data:
            done.append((here[0], record, need, b"".join(data)))
        yield rows(done)
    return cuts.mapInArrow(run, "file string, at long, need long, data binary")


def _stitched(parts: pd.DataFrame) -> pd.DataFrame:
    """Records of one file whose data lies in more than one split."""
    out, need = [], 0
    for row in parts.sort_values("at").itertuples():
        if not pd.isna(row.need):
            out.append([row.file, row.at, row.need, [row.data]])
            need = row.need - len(row.data)
        elif need > 0:
            out[-1][3].append(row.data)
            need -= len(row.data)
    return pd.DataFrame([(f, a, n, b"".join(d)) for f, a, n, d in out], columns=["file", "at", "need", "data"])


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records, as (need, data) without the magic, to their fields. A whole record is
    followed by line ends and then by the next record or the file's end."""
    for batch in batches:
        rows = []
        for need, data in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            data = data.as_py()
            torn = len(data) < need - 4 or bool(data[need - 4:].strip(b"\r\n"))
            head, _, rest = data.partition(b"\r\n\r\n")
            fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])}
            block = rest[:int(fields["content-length"])]
            http, payload = b"", block
            if fields.get("content-type", "").startswith("application/http"):
                http, _, payload = block.partition(b"\r\n\r\n")
            stated = re.search(rb"(?i)\r\ncontent-length:[ \t]*([0-9]+)", http)
            revisit = fields.get("warc-type") == "revisit"
            rows.append((fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-refers-to"), fields.get("warc-target-uri"),
                         fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                         None if torn else int(stated[1]) if revisit and stated else len(payload), None if revisit or torn else payload, torn))
        if rows:
            kinds = [*[pa.string()] * 5, pa.int64(), pa.binary(), pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)],
                                             names=[x.split()[0] for x in _RECORD.split(", ")])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC files under ``path``, with their payloads.

    A revisit has a null payload and the size of the page it refers to. Reading a
    file ends where its chain of records breaks. The record there, which was cut short or
    states a wrong length, is ``torn``: it has its header's fields, but no payload or size. The driver holds one row for each
    file split, and no content.
    """
    cuts = _cuts(spark, path)
    local = written(_places(cuts), "places")
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (local.groupBy("file", "split").agg(F.sum("size").alias("size"), F.count("*").alias("cuts"))
              .withColumn("base", F.coalesce(F.sum("size").over(before), F.lit(0))))
    splits = written(splits.select("file", "split", "base", "cuts"), "splits")
    places = written(local.join(splits, ["file", "split"]).select(
        "file", "split", (F.col("at") + F.col("base")).alias("at"), (F.col("next") + F.col("base")).alias("next"), "records"), "places")
    entries = _entries(places)
    found = splits.join(entries, ["file", "split"], "left").select("file", "split", "base", "at", "records", "cuts").collect()
    records = _records(cuts, {(r["file"], r["split"]): (r["base"], r["at"]) for r in found})
    opening = len({r["file"] for r in found})
    if sum(r["cuts"] for r in found) - opening != sum(r["records"] or 0 for r in found):
        lacking = "need is null or length(data) < need - 4"
        torn = records.where(lacking).groupBy("file").applyInPandas(_stitched, records.schema)
        records = records.where(f"not ({lacking})").unionByName(torn)
    return records.select("need", "data").mapInArrow(_parsed, _RECORD)
