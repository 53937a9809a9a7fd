"""The legal-area code registry as a tab-separated text file.

The file has one header line whose text is ignored; its three columns are
named by position (code, name, in-force flag) and read as text, so codes keep
their leading digits exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelake.sources.tables import AREA_CODES


def read_code_table(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read a headed TSV registry into ``code, name, is_exist`` (all strings)."""
    return (spark.read.schema(AREA_CODES)
            .option("sep", "\t").option("header", "true").option("enforceSchema", "true")
            .option("encoding", encoding)
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .csv(path))
