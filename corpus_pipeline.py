"""From raw documents to a training mix.

Every stage takes (spark, docs, tables_dir), works on all documents that the stage
before it kept, and returns the next documents. ``run`` writes each stage's result
to the shared folder, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelake.llm import jobs
from tradelake.llm.store import written

STAGES = [
    ("quality", jobs.keep_good),
    ("near_duplicates", jobs.keep_first_copies),
    ("benchmark_leaks", jobs.drop_leaks),
    ("personal_data", jobs.mask_personal_data),
    ("source_mix", jobs.mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name)
    return docs
