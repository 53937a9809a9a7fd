"""File sinks: dated CSV snapshots, JSON Lines datasets and dataset publishing.

All writers run in parallel, one file per task; nothing is funnelled through
the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.functions.cells import as_text, csv_field
from tradelake.plans.workspace import path_exists

BOM = "\ufeff"  # UTF-8 byte-order mark


def csv_lines(df: DataFrame) -> DataFrame:
    """Each row as one headerless CSV line, columns in table order.

    Dates are 'yyyy-MM-dd', timestamps 'yyyy-MM-dd HH:mm:ss', doubles their
    round-trip text; a field is quoted only when it holds a comma, quote or
    line break, and NULL is an empty field. Spaces are kept.
    """
    fields = [csv_field(as_text(F.col(f"`{f.name}`"), f.dataType.simpleString())) for f in df.schema.fields]
    return df.select(F.concat_ws(",", *fields).alias("value"))


def _with_bom_on_first_line(lines: DataFrame, records_per_file: int) -> DataFrame:
    # A task writes its partition's rows in order and opens a new file after every
    # ``records_per_file`` rows.
    local = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    opens = local % records_per_file == 0
    return lines.select(F.when(opens, F.concat(F.lit(BOM), F.col("value"))).otherwise(F.col("value")).alias("value"))


def snapshot_dir(root: str, snapshot_date: dt.date | str, name: str = "trades") -> str:
    """The folder of a dated snapshot, e.g. ``<root>/trades_2027-01-08``."""
    d = snapshot_date if isinstance(snapshot_date, str) else snapshot_date.isoformat()
    return f"{root.rstrip('/')}/{name}_{d}"


def write_csv_snapshot(df: DataFrame, root: str, snapshot_date: dt.date | str, *, name: str = "trades",
                       bom: bool = False, records_per_file: int = 1_000_000) -> str:
    """Write the frame as a headerless UTF-8 CSV snapshot named by date, in files
    of at most ``records_per_file`` records.

    A rerun on the same date replaces that date's snapshot. Returns its path.
    """
    target = snapshot_dir(root, snapshot_date, name)
    lines = csv_lines(df)
    if bom:
        lines = _with_bom_on_first_line(lines, records_per_file)
    (lines.write.mode("overwrite").option("encoding", "UTF-8")
     .option("maxRecordsPerFile", records_per_file).text(target))
    return target


def read_csv_snapshot(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The records of a snapshot with these columns: (line, file_path).

    ``line`` is the record as written, without a byte-order mark; a line break
    inside a quoted field does not end it.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    records = (spark.read.schema(schema).option("multiLine", True).option("lineSep", "\n").option("escape", '"')
               .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
               .option("mode", "FAILFAST").csv(path))
    return records.select(F.concat_ws(",", *(csv_field(F.col(f"`{c}`")) for c in columns)).alias("line"),
                          F.col("_metadata.file_path").alias("file_path"))


def files_with_bom(spark: SparkSession, path: str) -> DataFrame:
    """(file_path, file_has_bom) of every snapshot file: whether it starts with
    exactly one byte-order mark. Each file is read whole, which
    ``records_per_file`` keeps small."""
    start = F.substring("value", 1, 2)
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_path"),
        (start.startswith(BOM) & (start != BOM + BOM)).alias("file_has_bom"))


def append_jsonl(df: DataFrame, path: str) -> None:
    """Append rows as JSON Lines: every column present, NULL as ``null``,
    dates 'yyyy-MM-dd' and timestamps in ISO-8601. Earlier files are not
    rewritten."""
    (df.write.mode("append")
     .option("ignoreNullFields", "false")
     .option("dateFormat", "yyyy-MM-dd")
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")
     .json(path))


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (spark.read.schema(schema)
            .option("dateFormat", "yyyy-MM-dd")
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
            .json(path))


def publish_dataset(spark: SparkSession, inputs: dict[str, DataFrame], target: str, *,
                    replace: bool = False) -> str:
    """Copy one or more datasets under one target prefix, each in its own
    ``input=<name>`` folder so none overwrites another.

    Without ``replace`` an existing target makes the job fail before anything
    is written; with it the old contents are replaced.
    """
    if not inputs:
        raise ValueError("nothing to publish")
    if not replace and path_exists(spark, target):
        raise FileExistsError(f"publish target exists and replace is off: {target}")
    frames = [df.withColumn("input", F.lit(name)) for name, df in inputs.items()]
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f, allowMissingColumns=True)
    union.write.mode("overwrite" if replace else "errorifexists").partitionBy("input").parquet(target)
    return target
