"""Districts, months, price series, keyed merges, statistics and ordering.

The registry rows and trades here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from tradelake.functions.cells import shortest_double_text
from tradelake.operators import districts as D
from tradelake.operators import keyed as K
from tradelake.operators import series as S
from tradelake.operators import stats as ST
from tradelake.operators.ordering import global_row_number, ranked_within
from tradelake.sources.tables import AREA_CODES


def test_district_dimension_and_grid(spark):
    codes = spark.createDataFrame([
        ("1100000000", "서울특별시", "존재"),
        ("1111000000", "서울특별시 종로구", "존재"),
        ("1111010100", "서울특별시 종로구  청운동", "존재"),
        ("1114000000", "서울특별시 중구 ", "존재"),
        ("1199900000", "서울특별시 옛구", "폐지"),
        ("2611000000", "부산광역시 중구", "존재"),
    ], AREA_CODES)
    dims = {(r.district_code, r.district) for r in D.district_dimension(codes).collect()}
    assert dims == {("11110", "종로구"), ("11140", "중구")}
    grid = D.request_grid(D.district_dimension(codes), 2023, "2024-02-29")
    assert grid.count() == 28
    assert D.request_grid(D.district_dimension(codes), 2023, "2023-01-01").count() == 2
    assert D.request_grid(D.district_dimension(codes), 2023, "2022-12-31").count() == 0


def trades(spark, rows):
    return spark.createDataFrame(rows, "deal_date date, amount bigint, apartment string")


def test_price_series_range_ties_and_exact_name(spark):
    t = trades(spark, [
        (dt.date(2023, 1, 2), 82500, "두산"), (dt.date(2023, 1, 1), 80000, "두산"),
        (dt.date(2023, 1, 2), 79000, "두산"), (dt.date(2023, 1, 3), 90000, "두산"),
        (dt.date(2023, 1, 1), 70000, "두산위브"), (None, None, None),
    ])
    rows = [tuple(r) for r in S.price_series(t, "두산", "", None).collect()]
    assert rows == [(dt.date(2023, 1, 1), 80000), (dt.date(2023, 1, 2), 79000), (dt.date(2023, 1, 2), 82500)]
    chart = S.price_chart(t, "두산", "2023-01-01", "2023-01-02").first()
    assert chart.y == [80000, 79000, 82500]
    empty = S.price_chart(t, "없음", "2023-01-01", "2023-01-02").first()
    assert empty.x == [] and empty.y == []
    numbered = S.rows_to_json(S.sales_in_range(t, "2023-01-01", "2023-01-02", "두산").select("deal_date", "amount"))
    payloads = [r.payload for r in numbered.orderBy("seq").collect()]
    assert payloads[0] == '{"DealYMD":"2023-01-01","거래금액":80000}'


LEDGER = ("deal_id bigint, version int, val string, email string")


def test_upsert_truncate_append_semantics(spark):
    target = spark.createDataFrame([(1, 1, "a", "x"), (2, 5, "b", "y"), (3, 1, "c", None), (4, 1, "d", None)], LEDGER)
    incoming = spark.createDataFrame([(1, 2, "A", None), (2, 4, "B", None), (3, None, "C", None),
                                      (5, 1, "E", None), (5, 2, "F", None)], LEDGER)
    merged = {tuple(r)[:3] for r in K.merge_newest(target, incoming, ["deal_id"], "version").collect()}
    assert merged == {(1, 2, "A"), (2, 5, "b"), (3, None, "C"), (4, 1, "d"), (5, 2, "F")}
    again = K.merge_newest(K.merge_newest(target, incoming, ["deal_id"], "version"), incoming, ["deal_id"], "version")
    assert {tuple(r)[:3] for r in again.collect()} == merged
    outcomes = {r.outcome: r.n for r in K.upsert_outcomes(target, incoming, ["deal_id"], "version").collect()}
    assert outcomes == {"inserted": 1, "replaced": 2, "kept": 1, "collapsed": 0}
    with pytest.raises(ValueError):
        K.newest_per_key(target, ["deal_id"], "")


def test_latest_per_key_tie_break_and_null_first(spark):
    df = spark.createDataFrame([(1, 2, "a", None), (1, 2, "b", None), (1, 1, "z", None),
                                (2, None, "n", None), (2, 9, "m", None), (3, 1, None, None), (3, 1, "q", None)],
                               LEDGER)
    got = {tuple(r)[:3] for r in K.latest_per_key(df, ["deal_id"], "version").collect()}
    assert got == {(1, 2, "b"), (2, None, "n"), (3, 1, "q")}


def test_exact_median_matches_python(spark):
    rng = random.Random(7)
    rows = [(rng.choice("abc"), float(rng.randint(0, 50))) for _ in range(301)] + [("d", 1.0), ("d", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.m for r in ST.exact_median(df, ["g"], "v", "m").collect()}
    for g in "abcd":
        assert got[g] == statistics.median([v for k, v in rows if k == g])


def test_global_row_number_is_a_permutation_in_order(spark):
    rng = random.Random(3)
    vals = [rng.randint(0, 30) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in vals], "v int").repartition(7)
    rows = global_row_number(df, [F.col("v").asc()]).collect()
    assert sorted(r.seq for r in rows) == list(range(1, 501))
    assert [r.v for r in sorted(rows, key=lambda r: r.seq)] == sorted(vals)
    ranked = ranked_within(df.withColumn("g", F.col("v") % 3), ["g"], [F.col("v").asc()], "rk").collect()
    for g in range(3):
        part = sorted((r.rk, r.v) for r in ranked if r.g == g)
        assert [rk for rk, _ in part] == list(range(1, len(part) + 1))
        assert [v for _, v in part] == sorted(v for v in vals if v % 3 == g)


def test_approximate_statistics_stay_within_bounds(spark):
    rng = random.Random(11)
    rows = [("d1" if i % 3 else "d2", rng.randint(1, 10_000), 11110 + (i % 2), f"apt-{rng.randint(0, 400)}")
            for i in range(6000)]
    df = spark.createDataFrame(rows, "district string, amount bigint, district_code int, apartment string")
    for r in ST.approx_price_quantiles(df).collect():
        vals = sorted(a for d, a, _, _ in rows if d == r.district)
        n = len(vals)
        assert r.n == n
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.9, r.p90)):
            ranks = [i for i, v in enumerate(vals, start=1) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
    for r in ST.approx_distinct_complexes(df).collect():
        exact = len({a for _, _, c, a in rows if c == r.district_code})
        assert abs(r.complexes - exact) <= 0.05 * exact


@pytest.mark.parametrize("value", [0.5, 12.5, -0.012, 0.0001, 0.00001, 0.0005, 100.0, 1e7, 1e16, 1.5e-7,
                                   123456789.125, -0.011000000000000001, 0.0, 15.72, 1e22])
def test_shortest_double_text_matches_python_repr(spark, value):
    got = spark.range(1).select(shortest_double_text(F.lit(value).cast("double")).alias("t")).first().t
    assert got == repr(value)


def test_hot_group_is_split_across_tasks_and_ranked_whole(spark):
    from tradelake.operators.ordering import _locally_numbered
    rows = [("hot", i) for i in range(6000)] + [(f"g{i % 7}", i) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, v int")
    # Adaptive execution merges small shuffle partitions up to its advisory
    # size, so a few thousand rows would all land in one; switch that off here
    # to see how a group larger than one partition is laid out.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        parts = (_locally_numbered(df, ["g"], [F.col("v").asc()]).where(F.col("g") == "hot")
                 .select("_pid").distinct())
        assert parts.count() > 1
        ranked = ranked_within(df, ["g"], [F.col("v").asc()], "rk").where(F.col("g") == "hot")
        assert sorted(r.rk for r in ranked.collect()) == list(range(1, 6001))
    finally:
        spark.conf.set(key, before)


def test_newest_per_key_combines_map_side(spark):
    df = spark.createDataFrame([(1, i % 5, "v", None) for i in range(1000)] + [(2, 1, "w", None)], LEDGER)
    out = K.latest_per_key(df, ["deal_id"], "version")
    assert "partial_max" in out._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.deal_id, r.version) for r in out.collect()) == [(1, 4), (2, 1)]


def test_preview_is_ordered_and_limited(spark):
    df = spark.createDataFrame([(i,) for i in [5, 3, 9, 1]], "v int")
    assert [r.v for r in S.preview(df, 2, [F.col("v").asc()]).collect()] == [1, 3]


def test_csv_lines_format_dates_timestamps_doubles_and_nulls(spark):
    from tradelake.sinks.files import csv_lines
    df = spark.createDataFrame(
        [(dt.date(2024, 1, 2), dt.datetime(2024, 1, 2, 3, 4, 5, 600000), 84.97, None, " x ", "a\nb")],
        "d date, t timestamp_ntz, a double, n bigint, s string, m string")
    assert csv_lines(df).first().value == '2024-01-02,2024-01-02 03:04:05,84.97,, x ,"a\nb"'


def test_row_numbers_of_a_large_table_with_other_columns(spark, scratch):
    """A million file-backed rows: every number once, and in order."""
    path = f"{scratch}/numbered"
    spark.range(1_000_000).selectExpr("id * 7919 % 1000003 as v", "repeat(cast(id as string), 3) as payload").write.parquet(path)
    rows = global_row_number(spark.read.parquet(path), [F.col("v").asc()])
    w = rows.selectExpr("seq", "v", "payload").groupBy(F.floor(F.col("seq") / 1000)).agg(
        F.countDistinct("seq").alias("n"), F.min("v").alias("low"), F.max("v").alias("high"), F.min("seq").alias("first"), F.max("seq").alias("last")).orderBy("first").collect()
    assert sum(r["n"] for r in w) == 1_000_000 and w[0]["first"] == 1 and w[-1]["last"] == 1_000_000
    assert all(a["high"] < b["low"] for a, b in zip(w, w[1:]))
