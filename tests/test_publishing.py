"""Swapping tables while others read them."""

from __future__ import annotations

import threading

from pyspark.sql import functions as F
from tradelake.plans.loads import load
from tradelake.plans.workspace import ensure_database


def test_readers_always_find_old_or_new_rows(spark):
    ensure_database(spark, "swaps")
    spark.range(10).withColumn("version", F.lit(0)).write.saveAsTable("swaps.live")
    seen, stop = [], threading.Event()

    def read() -> None:
        while not stop.is_set():
            try:
                seen.append(tuple(spark.table("swaps.live").agg(F.count("*"), F.min("version"), F.max("version")).first()))
            except Exception as error:
                seen.append(str(error)[:300])

    reader = threading.Thread(target=read)
    reader.start()
    try:
        for version in range(1, 7):
            load(spark, "swaps.live", spark.range(10 + version).withColumn("version", F.lit(version)), truncate=True)
    finally:
        stop.set()
        reader.join()
    assert set(seen) <= {(10 + v, v, v) for v in range(7)} and len(set(seen)) > 1
    kept = [r["tableName"] for r in spark.sql("SHOW TABLES IN swaps").collect() if not r["isTemporary"]]
    assert len(kept) == 2 and "live" in kept
