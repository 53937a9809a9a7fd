"""The incremental ingest equals the full refresh across stops and restarts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.compare import spark_rows
from tradelake import jobs
from tradelake.sources.tables import API_RESPONSES, read_table
from tradelake.streaming.ingest import run_incremental_ingest

AS_OF = dt.date(2027, 1, 8)


def test_restart_and_late_older_fetches_match_full_refresh(spark, sf_small, tmp_path):
    responses = read_table(spark, sf_small, "api_responses")
    median = responses.select(F.percentile_approx(F.unix_timestamp("fetched_at"), 0.5)).first()[0]
    newer = responses.where(F.unix_timestamp("fetched_at") >= median)
    older = responses.where(F.unix_timestamp("fetched_at") < median)
    landing = str(tmp_path / "landing")
    root = str(tmp_path / "ingest")
    codes = read_table(spark, sf_small, "area_codes")

    # Newer fetches land first; the run stops after them.
    newer.coalesce(1).write.parquet(f"{landing}/part=1")
    first = run_incremental_ingest(spark, landing, codes, root, as_of=AS_OF, file_glob="*.parquet")
    assert first.trades().count() > 0

    # Older fetches land later (with a copy of an already landed response) and
    # the run resumes from its checkpoint.
    older.unionByName(newer.limit(1)).coalesce(2).write.parquet(f"{landing}/part=2")
    resumed = run_incremental_ingest(spark, landing, codes, root, as_of=AS_OF, file_glob="*.parquet",
                                     max_files_per_trigger=1)

    expected = jobs.full_refresh(spark, sf_small, as_of=AS_OF)
    assert spark_rows(resumed.trades()) == spark_rows(expected)
    totals = (expected.where(F.col("deal_date").isNotNull())
              .groupBy("district", F.trunc("deal_date", "month").alias("month"))
              .agg(F.count("*").alias("n"), F.sum("amount").alias("total")))
    assert spark_rows(resumed.district_totals()) == spark_rows(totals)

    # Running again with nothing new changes nothing.
    again = run_incremental_ingest(spark, landing, codes, root, as_of=AS_OF, file_glob="*.parquet")
    assert spark_rows(again.trades()) == spark_rows(expected)


def landed_page(response_id: int, fetch_id: int, page: int, hour: int, amounts: list[int], total: int) -> tuple:
    """A made-up response to a request for one district and month, two items a page."""
    item = ("<item><거래금액>{}</거래금액><건축년도>2001</건축년도><년>2024</년><도로명>가로</도로명><법정동>가동</법정동><아파트>가</아파트>"
            "<월>1</월><일>2</일><전용면적>59.9</전용면적><지번>1</지번><지역코드>11110</지역코드><층>3</층></item>")
    body = ("<response><header><resultCode>00</resultCode><resultMsg>OK</resultMsg></header><body><items>"
            + "".join(item.format(a) for a in amounts) + f"</items><numOfRows>2</numOfRows><pageNo>{page}</pageNo>"
            f"<totalCount>{total}</totalCount></body></response>")
    at = dt.datetime(2024, 3, 1) + dt.timedelta(hours=hour)
    return response_id, fetch_id, "11110", "202401", page, 2, at, at, 200, body


def test_state_stays_flat_over_polls_and_a_late_page_revives_its_fetch(spark, tmp_path):
    codes = spark.createDataFrame([("1111000000", "서울특별시 종로구", "존재")], "code string, name string, is_exist string")
    landing, root = str(tmp_path / "landing"), str(tmp_path / "ingest")

    def poll(*pages: tuple):
        spark.createDataFrame(list(pages), API_RESPONSES).coalesce(1).write.mode("append").parquet(landing)
        ingest = run_incremental_ingest(spark, landing, codes, root, as_of=dt.date(2024, 3, 8), start_year=2024)
        stored = spark.read.parquet(ingest.paths.items)
        return sorted(r["amount"] for r in ingest.trades().collect()), stored.count(), len(stored.inputFiles())

    # The first fetch lacks its second page, so the polls after it are current in turn.
    assert poll(landed_page(1, 1, 1, 0, [10, 11], 3)) == ([], 2, 1)
    for n in range(2, 5):
        assert poll(landed_page(n, n, 1, n, [n, n], 2)) == ([n, n], 2, 1)
    # Its second page arrives with a later fetch time than all of them.
    assert poll(landed_page(50, 1, 2, 50, [12], 3)) == ([10, 11, 12], 3, 1)
    assert poll(landed_page(51, 51, 1, 51, [], 0))[0] == []
