"""Loading a file batch into a warehouse table: append, truncate or upsert.

- *append* adds the batch; existing rows are untouched.
- *truncate* replaces every row with the batch and takes precedence over
  keys; nothing is deduplicated.
- *upsert* pools stored and incoming rows and keeps the newest row per
  primary key (see ``operators.keyed``); stored duplicates collapse too.

The target must exist. Incoming columns are matched by name and cast to the
target's types; with a column list, unlisted columns arrive as NULL.
Personal-data columns named in ``pii_fields`` are checked before anything is
written and left out of an analyst view published next to the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.operators.keyed import merge_newest
from tradelake.plans.catalog import Layout, replace_with


def conform(incoming: DataFrame, target_schema, columns: list[str] | None = None) -> DataFrame:
    """Incoming rows in the target's column order and types.

    A listed column that the target or the incoming rows lack is an error;
    without a list, target columns that the incoming rows lack become NULL.
    """
    names = {c.lower(): c for c in incoming.columns}
    unknown = [c for c in columns or [] if c.lower() not in names or c.lower() not in {f.name.lower() for f in target_schema.fields}]
    if unknown:
        raise ValueError(f"columns to load are missing from the target or the batch: {unknown}")
    listed = {c.lower() for c in (columns or [f.name for f in target_schema.fields])}
    out = []
    for f in target_schema.fields:
        src = names.get(f.name.lower())
        if f.name.lower() in listed and src is not None:
            out.append(F.col(f"`{src}`").cast(f.dataType).alias(f.name))
        else:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
    return incoming.select(*out)


def read_delimited(spark: SparkSession, path: str, target_schema, columns: list[str], *, fmt: str = "csv",
                   options: dict[str, str] | None = None) -> DataFrame:
    """The records of files under ``path``, with the types that ``columns`` have in
    the target.

    Fields belong to columns by position, whatever a header says. An empty field is
    NULL, a quoted empty one is empty text. A record with a
    wrong number of fields, or with a value that its column's type cannot take,
    fails the read, and so does a column that the target lacks.
    """
    types = {f.name.lower(): f for f in target_schema.fields}
    unknown = [c for c in columns if c.lower() not in types]
    if unknown:
        raise ValueError(f"columns to load are missing from the target: {unknown}")
    schema = T.StructType([types[c.lower()] for c in columns])
    # Spark takes a field equal to nullValue for NULL, also a quoted empty one.
    # With a text that no file holds, only an empty field without quotes is NULL.
    default = {"nullValue": "\0"}
    # Every field is parsed, also those that a later step does not use.
    strict = {"mode": "FAILFAST", "enforceSchema": "true", "columnPruning": "false"}
    return spark.read.format(fmt).schema(schema).options(**default | (options or {}) | strict).load(path)


def visible_columns(table_columns: list[str], pii_fields: list[str] | None) -> list[str]:
    """Table columns minus the personal-data ones, in table order.

    Names are compared lower-cased; a name that is not a column is an error.
    """
    lowered = [c.lower() for c in table_columns]
    hidden = [p.lower() for p in (pii_fields or [])]
    unknown = [p for p in hidden if p not in lowered]
    if unknown:
        raise ValueError(f"personal-data fields are not columns of the table: {unknown}")
    return [c for c in table_columns if c.lower() not in hidden]


def publish_safe_view(spark: SparkSession, table: str, view: str, pii_fields: list[str] | None) -> DataFrame:
    """A view of ``table`` (a table name or a path reference such as
    ``parquet.`/path```) without the personal-data columns."""
    cols = visible_columns(spark.sql(f"SELECT * FROM {table}").columns, pii_fields)
    select = ", ".join(f"`{c}`" for c in cols)
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {select} FROM {table}")
    return spark.table(view)


def _layout_of(spark: SparkSession, table: str) -> Layout:
    parts = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    return Layout(partition_by=parts)


def load(spark: SparkSession, target: str, incoming: DataFrame, *, columns: list[str] | None = None,
         truncate: bool = False, primary_key: list[str] | str | None = None, order_key: str | None = None,
         pii_fields: list[str] | None = None, view: str | None = None, null_first: bool = True) -> DataFrame:
    """Load ``incoming`` into the catalog table ``target``; returns the table.

    Mode: truncate when asked, else upsert when both keys are given, else
    append. A primary key without an order key (or the reverse) is an error,
    as is a missing target. With ``view`` a personal-data-free view is
    published after the load.
    """
    keys = [primary_key] if isinstance(primary_key, str) else list(primary_key or [])
    if bool(keys) != bool(order_key):
        raise ValueError("a primary key needs an order key and an order key needs a primary key")
    if not spark.catalog.tableExists(target):
        raise ValueError(f"load target does not exist: {target}")
    current = spark.table(target)
    if view is not None or pii_fields:
        visible_columns(current.columns, pii_fields)
    batch = conform(incoming, current.schema, columns)
    if truncate:
        replace_with(spark, batch, target, _layout_of(spark, target))
    elif keys:
        merged = merge_newest(current, batch, keys, order_key, null_first=null_first)
        replace_with(spark, merged, target, _layout_of(spark, target))
    else:
        batch.write.insertInto(target)
    if view is not None:
        publish_safe_view(spark, target, view, pii_fields)
    return spark.table(target)


def load_files(spark: SparkSession, target: str, path: str, *, columns: list[str], fmt: str = "csv",
               options: dict[str, str] | None = None, **how) -> DataFrame:
    """Load delimited files into the catalog table ``target``; returns the table.

    ``how`` takes the arguments of ``load``. Nothing is written when a record
    cannot be read.
    """
    if not spark.catalog.tableExists(target):
        raise ValueError(f"load target does not exist: {target}")
    batch = read_delimited(spark, path, spark.table(target).schema, columns, fmt=fmt, options=options)
    return load(spark, target, batch, columns=columns, **how)
