"""Where jobs write, and small file-system helpers.

Outputs go under an *output root*: the session setting ``tradelake.output.dir``
when present, else the SQL warehouse directory (shared storage on a cluster).
Each session works in its own run folder below it, so reruns never collide
with folders left by earlier sessions. Streaming checkpoints and lineage cuts
use ``spark.checkpoint.dir`` when the cluster names one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "tradelake.output.dir"
RUN_ROOT_CONF = "tradelake.run.root"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        return None
    return value or None


def output_base(spark: SparkSession) -> str:
    return (_conf(spark, OUTPUT_DIR_CONF) or _conf(spark, "spark.sql.warehouse.dir")
            or "spark-warehouse").rstrip("/")


def run_root(spark: SparkSession) -> str:
    """This session's run folder below the output base (created lazily)."""
    root = _conf(spark, RUN_ROOT_CONF)
    if root is None:
        root = f"{output_base(spark)}/tradelake-runs/{uuid.uuid4().hex}"
        spark.conf.set(RUN_ROOT_CONF, root)
    return root


def new_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder for one job run."""
    return f"{run_root(spark)}/{name}/{uuid.uuid4().hex[:12]}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's checkpoint folder, or one in this session's run folder."""
    return (_conf(spark, "spark.checkpoint.dir") or f"{run_root(spark)}/checkpoints").rstrip("/")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder; a path that does not exist is an error."""
    fs, p = _fs(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def materialized(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to shared storage and read back, so that several uses
    see the very same rows."""
    path = f"{checkpoint_dir(df.sparkSession)}/{name}/{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Data files directly in a folder (names not starting with '_' or '.')."""
    fs, p = _fs(spark, path)
    if not fs.exists(p) or fs.getFileStatus(p).isFile():
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")):
            out.append(status.getPath().toString())
    return sorted(out)


def ensure_database(spark: SparkSession, name: str) -> None:
    """Create ``name`` if missing, located in this session's run folder."""
    if not spark.catalog.databaseExists(name):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{run_root(spark)}/{name}.db'")


def qualified_path(spark: SparkSession, path: str) -> str:
    """The path with its file-system scheme, as Spark reports file paths."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString()
