"""Checked summary tables: build into staging, check, then publish.

A spec names a table and the SQL that computes it, plus checks:

- *input checks*: scalar queries that must reach a minimum before anything is
  built (their ``op`` is ignored);
- *output checks*: scalar queries over the staged table, usually with
  ``{schema}`` and ``{table}`` placeholders; ``op == 'eq'`` compares the value
  as an integer for equality, any other op means "at least".

A NULL or missing value fails a check, and evaluation stops at the first
failure. Only the scalar check values reach the driver. The staged table is
swapped in only when every check passes, after which ``after_sql`` runs.
Specs of a chain are built in order, so later ones can read tables published
earlier; the first failing spec stops the chain.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tradelake.plans.catalog import Layout, save_table, swap_in
from tradelake.plans.workspace import ensure_database

CHECK_SCHEMA = T.StructType([
    T.StructField("check_no", T.IntegerType()),
    T.StructField("sql", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("actual", T.LongType()),
    T.StructField("expected", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])


@dataclass
class Check:
    sql: str
    count: int
    op: str | None = None

    @classmethod
    def of(cls, d: dict | Check) -> Check:
        return d if isinstance(d, Check) else cls(d["sql"], int(d["count"]), d.get("op"))


@dataclass
class SummarySpec:
    schema: str
    table: str
    main_sql: str
    input_check: list = field(default_factory=list)
    output_check: list = field(default_factory=list)
    pre_sql: list[str] = field(default_factory=list)
    after_sql: list[str] = field(default_factory=list)
    attributes: dict | None = None
    overwrite: bool = True

    def __post_init__(self):
        if not self.overwrite:
            raise ValueError("summary tables are always rebuilt; overwrite=False is not supported")
        self.input_check = [Check.of(c) for c in self.input_check]
        self.output_check = [Check.of(c) for c in self.output_check]
        if isinstance(self.pre_sql, str):
            self.pre_sql = [self.pre_sql]
        if isinstance(self.after_sql, str):
            self.after_sql = [self.after_sql]

    @property
    def live(self) -> str:
        return f"{self.schema}.{self.table}"

    @property
    def staging(self) -> str:
        return f"{self.schema}.temp_{self.table}"

    def expand(self, sql: str) -> str:
        return sql.replace("{schema}", self.schema).replace("{table}", self.table)


class CheckFailed(RuntimeError):
    def __init__(self, report: list[tuple]):
        super().__init__(f"check failed: {report[-1]}")
        self.report = report


def _scalar(spark: SparkSession, sql: str):
    row = spark.sql(sql).limit(1).collect()
    if not row or row[0][0] is None:
        return None
    return row[0][0]


def _evaluate(spark: SparkSession, checks: list[Check], expand, use_op: bool) -> list[tuple]:
    report = []
    for no, check in enumerate(checks, start=1):
        sql = expand(check.sql)
        value = _scalar(spark, sql)
        actual = None
        if value is not None:
            try:
                actual = int(value)
            except (TypeError, ValueError):
                actual = None
        if actual is None:
            passed = False
        elif use_op and check.op == "eq":
            passed = actual == check.count
        else:
            passed = actual >= check.count
        report.append((no, sql, check.op if use_op else None, actual, check.count, passed))
        if not passed:
            break
    return report


def report_frame(spark: SparkSession, report: list[tuple], with_op: bool = True) -> DataFrame:
    df = spark.createDataFrame(report, CHECK_SCHEMA)
    return df if with_op else df.drop("op")


def input_checks(spark: SparkSession, spec: SummarySpec) -> list[tuple]:
    """Evaluate the input checks in order, stopping after the first failure."""
    return _evaluate(spark, spec.input_check, lambda s: s, use_op=False)


def output_checks(spark: SparkSession, spec: SummarySpec) -> list[tuple]:
    """Evaluate the output checks against the staged table."""
    return _evaluate(spark, spec.output_check, spec.expand, use_op=True)


def build(spark: SparkSession, spec: SummarySpec) -> DataFrame:
    """Run ``pre_sql`` one statement at a time, drop stale staging and store
    ``main_sql``'s result as the staging table with the spec's layout. The
    live table is not touched."""
    ensure_database(spark, spec.schema)
    for stmt in spec.pre_sql:
        spark.sql(stmt)
    spark.sql(f"DROP TABLE IF EXISTS {spec.staging}")
    save_table(spark.sql(spec.main_sql), spec.staging, Layout.of(spec.attributes))
    return spark.table(spec.staging)


def publish(spark: SparkSession, spec: SummarySpec) -> DataFrame:
    """Input checks, build, output checks, then swap and ``after_sql``.

    Raises :class:`CheckFailed` (carrying the check report) when a check
    fails; the live table then keeps its previous rows.
    """
    report = input_checks(spark, spec)
    if not all(r[-1] for r in report):
        raise CheckFailed(report)
    build(spark, spec)
    report = output_checks(spark, spec)
    if not all(r[-1] for r in report):
        raise CheckFailed(report)
    swap_in(spark, spec.staging, spec.live)
    for stmt in spec.after_sql:
        spark.sql(spec.expand(stmt))
    return spark.table(spec.live)


def first_by_name(specs: list[SummarySpec]) -> list[SummarySpec]:
    """Keep the first spec of each table name, in list order."""
    seen, out = set(), []
    for s in specs:
        if s.live not in seen:
            seen.add(s.live)
            out.append(s)
    return out


def build_chain(spark: SparkSession, specs: list[SummarySpec]) -> list[str]:
    """Publish each spec in order; a failure stops the chain. Returns the
    tables published."""
    done = []
    for spec in first_by_name(specs):
        publish(spark, spec)
        done.append(spec.live)
    return done
