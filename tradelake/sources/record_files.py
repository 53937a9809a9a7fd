"""Landed JSON Lines files held as text: line counts and typed records.

A record-file table holds one row per landed file: ``file_path, modified_at,
content``. Lines are split with built-in array functions and parsed with
``from_json``; a file is never read by one Python process.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD = T.StructType([
    T.StructField("district", T.StringType()),
    T.StructField("apartment", T.StringType()),
    T.StructField("amount", T.LongType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("meta", T.StructType([T.StructField("page", T.IntegerType())])),
    T.StructField("_corrupt_record", T.StringType()),
])


def line_count(content: Column) -> Column:
    """Newline characters, plus one when text follows the last newline.

    A carriage return before a newline belongs to that line end. Empty text
    gives 0 and NULL gives NULL.
    """
    newlines = F.length(content) - F.length(F.replace(content, F.lit("\n"), F.lit("")))
    tail = F.when((F.length(content) > 0) & ~content.endswith("\n"), 1).otherwise(0)
    return (newlines + tail).cast("long")


def file_line_counts(files: DataFrame) -> DataFrame:
    """Lines per file. Columns: file_path, lines."""
    return files.select("file_path", line_count(F.col("content")).alias("lines"))


def file_lines(files: DataFrame) -> DataFrame:
    """One row per line: file_path, line_no (from 1) and the text without a
    trailing carriage return. Empty and NULL files give no rows; a final
    newline does not open an extra line."""
    body = F.regexp_replace(F.col("content"), r"\n$", "")
    parts = F.split(body, "\n", -1)
    return (files.where(F.col("content").isNotNull() & (F.length("content") > 0))
            .select("file_path", F.posexplode(parts).alias("_pos", "_line"))
            .select("file_path", (F.col("_pos") + 1).cast("int").alias("line_no"),
                    F.regexp_replace(F.col("_line"), "\r$", "").alias("line")))


def records(files: DataFrame) -> DataFrame:
    """Typed records of every non-blank line, flagging lines that are not one
    JSON object. A corrupt line has NULL in every parsed column."""
    lines = file_lines(files).where(F.col("line").rlike(r"\S"))
    parsed = F.from_json(F.col("line"), RECORD, {"mode": "PERMISSIVE",
                                                 "columnNameOfCorruptRecord": "_corrupt_record"})
    staged = lines.select("file_path", "line_no", "line", parsed.alias("r"))
    # A line is one JSON object if it stays valid both as an array's only element
    # and as a field's value. A field of another type is NULL, not corruption.
    inside = [F.try_parse_json(F.concat(F.lit(a), F.col("line"), F.lit(b))) for a, b in (("[", "]"), ('{"r":', "}"))]
    corrupt = (F.col("r").isNull() | inside[0].isNull() | inside[1].isNull()
               | ~F.col("line").rlike(r"^\s*\{"))
    staged = staged.withColumn("corrupt", corrupt)
    ok = ~F.col("corrupt")
    return staged.select(
        "file_path", "line_no",
        F.when(ok, F.col("r.district")).alias("district"),
        F.when(ok, F.col("r.apartment")).alias("apartment"),
        F.when(ok, F.col("r.amount")).alias("amount"),
        F.when(ok, F.col("r.tags")).alias("tags"),
        F.when(ok, F.col("r.meta.page")).alias("page"),
        "corrupt")


def line_counts_of_files(spark, paths: str | list[str]) -> DataFrame:
    """Line counts of text files on storage, one row per file (file_path, lines).

    Lines are read splittably (a large file is counted by many tasks) and
    counted per file with partial aggregation; the file listing (without
    content) is left-joined so an empty file reports 0. ``paths`` are files or
    folders of files. Lines end at a
    newline; a carriage return before it belongs to the line end.
    """
    from tradelake.plans.workspace import list_files, qualified_path
    paths = [paths] if isinstance(paths, str) else list(paths)
    # File scans skip zero-length files, so the listing comes from the file
    # system (the same listing any file source makes when it plans a scan).
    names = [f for p in paths for f in (list_files(spark, p) or [qualified_path(spark, p)])]
    listing = spark.createDataFrame([(n,) for n in names], "file_path string")
    counts = (spark.read.option("lineSep", "\n").text(paths)
              .groupBy(F.col("_metadata.file_path").alias("file_path"))
              .agg(F.count("*").alias("lines")))
    return (listing.join(counts, "file_path", "left")
            .select("file_path", F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines")))
