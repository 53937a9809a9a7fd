"""Catalog loads, checked summaries, file sinks, grids and the streaming ingest.

All rows, files and XML bodies here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tradelake.operators.grids import clean_grid, grid_to_table
from tradelake.plans import summaries as SM
from tradelake.plans.loads import load, load_files
from tradelake.plans.workspace import ensure_database
from tradelake.sinks.files import (append_jsonl, files_with_bom, publish_dataset, read_csv_snapshot, read_jsonl,
                                   write_csv_snapshot)
from tradelake.sinks.sheets import read_tab, replace_tab, result_to_grid, write_sheet_csvs
from tradelake.sources.record_files import file_line_counts, records
from tradelake.sources.tables import RECORD_FILES, SHEET_GRIDS

LEDGER = "deal_id bigint, version int, val string, email string"


def fresh_db(spark) -> str:
    db = f"t_{uuid.uuid4().hex[:8]}"
    ensure_database(spark, db)
    return db


def seed(spark, db, partitioned=False):
    df = spark.createDataFrame([(1, 1, "a", "x@t"), (2, 5, "b", None), (3, 1, "c", None), (4, 1, "d", None)],
                               LEDGER)
    w = df.write.format("parquet")
    if partitioned:
        w = w.partitionBy("version")
    w.saveAsTable(f"{db}.ledger")
    return f"{db}.ledger"


INCOMING = [(1, 2, "A", None), (2, 4, "B", None), (3, None, "C", None), (5, 1, "E", None), (5, 2, "F", None)]


@pytest.mark.parametrize("partitioned", [False, True])
def test_load_modes(spark, partitioned):
    inc = spark.createDataFrame(INCOMING, LEDGER)
    db = fresh_db(spark)
    t = seed(spark, db, partitioned)
    assert load(spark, t, inc).count() == 9
    db = fresh_db(spark)
    t = seed(spark, db, partitioned)
    got = load(spark, t, inc, truncate=True, primary_key="deal_id", order_key="version")
    assert sorted(r.val for r in got.collect()) == ["A", "B", "C", "E", "F"]
    db = fresh_db(spark)
    t = seed(spark, db, partitioned)
    got = load(spark, t, inc, primary_key="deal_id", order_key="version", pii_fields=["EMAIL"], view=f"{db}.v")
    assert sorted((r.deal_id, r.val) for r in got.collect()) == [(1, "A"), (2, "b"), (3, "C"), (4, "d"), (5, "F")]
    assert spark.table(f"{db}.v").columns == [c for c in spark.table(t).columns if c != "email"]


def test_load_refusals(spark):
    inc = spark.createDataFrame(INCOMING, LEDGER)
    db = fresh_db(spark)
    t = seed(spark, db)
    with pytest.raises(ValueError):
        load(spark, t, inc, pii_fields=["phone"], view=f"{db}.v")
    assert spark.table(t).count() == 4
    with pytest.raises(ValueError):
        load(spark, t, inc, primary_key="deal_id")
    with pytest.raises(ValueError):
        load(spark, f"{db}.missing", inc)
    short = load(spark, t, inc, columns=["deal_id", "val"])
    assert short.where(F.col("version").isNull()).count() == 5


def spec(db, *, minimum=1, eq=None, after=None, attributes=None):
    return SM.SummarySpec(
        schema=db, table="totals",
        main_sql="SELECT val, count(*) AS n FROM ledger_src GROUP BY val",
        input_check=[{"sql": "SELECT count(*) FROM ledger_src", "count": minimum}],
        output_check=[{"sql": "SELECT count(*) FROM {schema}.temp_{table}", "op": "eq", "count": eq}]
        if eq is not None else [],
        after_sql=after or [], attributes=attributes)


def test_checked_publish_gates_on_checks(spark):
    db = fresh_db(spark)
    spark.createDataFrame([(1, 1, "a", None), (2, 1, "b", None)], LEDGER).createOrReplaceTempView("ledger_src")
    with pytest.raises(SM.CheckFailed):
        SM.publish(spark, spec(db, minimum=3))
    assert not spark.catalog.tableExists(f"{db}.temp_totals")
    assert not spark.catalog.tableExists(f"{db}.totals")
    SM.publish(spark, spec(db, eq=2, after=["CREATE OR REPLACE VIEW {schema}.after_ran AS SELECT 1 AS x"]))
    assert spark.table(f"{db}.totals").count() == 2
    assert spark.catalog.tableExists(f"{db}.after_ran")
    assert not spark.catalog.tableExists(f"{db}.temp_totals")
    spark.createDataFrame([(1, 1, "a", None)], LEDGER).createOrReplaceTempView("ledger_src")
    with pytest.raises(SM.CheckFailed):
        SM.publish(spark, spec(db, eq=2, after=["DROP TABLE {schema}.{table}"]))
    assert spark.table(f"{db}.totals").count() == 2


def test_partitioned_summary_stays_readable_after_swaps(spark):
    db = fresh_db(spark)
    spark.createDataFrame([(1, 1, "a", None), (2, 1, "b", None)], LEDGER).createOrReplaceTempView("ledger_src")
    s = spec(db, attributes={"partition_by": ["val"]})
    SM.publish(spark, s)
    SM.publish(spark, s)
    assert spark.table(f"{db}.totals").count() == 2


def test_chain_first_spec_wins_and_failure_stops(spark):
    db = fresh_db(spark)
    spark.createDataFrame([(1, 1, "a", None)], LEDGER).createOrReplaceTempView("ledger_src")
    first = spec(db)
    dup = SM.SummarySpec(schema=db, table="totals", main_sql="SELECT 1 AS never")
    share = SM.SummarySpec(schema=db, table="share", main_sql=f"SELECT val FROM {db}.totals",
                           output_check=[{"sql": "SELECT count(*) FROM {schema}.temp_{table}", "count": 5}])
    with pytest.raises(SM.CheckFailed):
        SM.build_chain(spark, [first, dup, share])
    assert spark.table(f"{db}.totals").columns == ["val", "n"]
    assert not spark.catalog.tableExists(f"{db}.share")


def files_df(spark, contents):
    return spark.createDataFrame([(f"f{i}.jsonl", dt.datetime(2024, 1, 1), c) for i, c in enumerate(contents)],
                                 RECORD_FILES)


def test_line_counts_and_records(spark):
    df = files_df(spark, ["a\n\nb", "", None, "x\r\n", '{"district": "d", "amount": null, "tags": []}\n{"di'])
    counts = {r.file_path: r.lines for r in file_line_counts(df).collect()}
    assert counts == {"f0.jsonl": 3, "f1.jsonl": 0, "f2.jsonl": None, "f3.jsonl": 1, "f4.jsonl": 2}
    recs = {(r.file_path, r.line_no): r for r in records(df).collect()}
    good = recs[("f4.jsonl", 1)]
    assert not good.corrupt and good.district == "d" and good.amount is None and good.tags == []
    assert recs[("f4.jsonl", 2)].corrupt and recs[("f4.jsonl", 2)].district is None
    assert recs[("f0.jsonl", 1)].corrupt and ("f0.jsonl", 2) not in recs


def test_jsonl_append_keeps_nulls_and_appends(spark, tmp_path):
    df = spark.createDataFrame([(1, None, "v", None)], LEDGER)
    path = str(tmp_path / "out")
    append_jsonl(df, path)
    append_jsonl(df, path)
    lines = [line for f in glob.glob(f"{path}/*.json") for line in open(f, encoding="utf-8")]
    assert len(lines) == 2 and all('"version":null' in line for line in lines)
    assert read_jsonl(spark, path, df.schema).count() == 2


def test_files_load_by_position_and_bad_records_change_nothing(spark, tmp_path):
    target = f"{fresh_db(spark)}.ledger"
    spark.createDataFrame([(1, 1, "old", None)], LEDGER).write.saveAsTable(target)
    options = {"sep": "|", "header": "true", "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}

    def put(name: str, text: str) -> str:
        (tmp_path / name).write_text(text, encoding="utf-8", newline="")
        return str(tmp_path / name)

    good = put("good.csv", 'x|y\n a\\ |2\n""|3\n|4\n"b|""c""\r\nd"|5\n')
    load_files(spark, target, good, columns=["val", "deal_id"], options=options)
    want = {(1, 1, "old", None), (2, None, " a\\ ", None), (3, None, "", None), (4, None, None, None), (5, None, 'b|"c"\r\nd', None)}
    assert {tuple(r) for r in spark.table(target).collect()} == want
    for text in ("x|y\na|1\nb\n", "x|y\na|1\nb|2|3\n", "x|y\na|1\nb|two\n"):
        with pytest.raises(Exception, match="(?i)malformed|FAILED_READ"):
            load_files(spark, target, put("bad.csv", text), columns=["val", "deal_id"], options=options)
    with pytest.raises(ValueError, match="missing"):
        load_files(spark, target, good, columns=["val", "deal_number"], options=options)
    assert {tuple(r) for r in spark.table(target).collect()} == want


def test_snapshot_replaces_same_day_and_bom(spark, tmp_path):
    df = spark.createDataFrame([(1, 2, " a,b", 'q"x')], LEDGER)
    root = str(tmp_path)
    write_csv_snapshot(df, root, "2027-01-08")
    path = write_csv_snapshot(df, root, "2027-01-08", bom=True)
    assert "2027-01-08" in path
    lines = [line for f in glob.glob(f"{path}/part-*") for line in open(f, encoding="utf-8")]
    assert lines == ['\ufeff1,2," a,b","q""x"\n']


def test_snapshot_records_keep_line_breaks_and_every_file_has_one_mark(spark, tmp_path):
    rows = [(1, 2, "a\r\nb", 'q"x'), (2, None, "", " c\\ "), (3, 1, "\ufeffd\n\ufeffe", None), (4, 1, "\r", ","), (5, 1, "f", "g")]
    df = spark.createDataFrame(rows, LEDGER).coalesce(1)
    path = write_csv_snapshot(df, str(tmp_path), "2027-01-08", bom=True, records_per_file=2)
    got = read_csv_snapshot(spark, path, df.columns)
    assert sorted(r["line"] for r in got.collect()) == [
        '1,2,"a\r\nb","q""x"', "2,,, c\\ ", '3,1,"\ufeffd\n\ufeffe",', '4,1,"\r",","', "5,1,f,g"]
    marks = files_with_bom(spark, path)
    assert [r["file_has_bom"] for r in marks.collect()] == [True] * 3
    assert got.join(marks, "file_path").count() == 5


def test_publish_refuses_existing_target(spark, tmp_path):
    df = files_df(spark, ["a"])
    target = str(tmp_path / "pub")
    publish_dataset(spark, {"one": df, "two": df}, target)
    with pytest.raises(FileExistsError):
        publish_dataset(spark, {"one": df}, target)
    assert spark.read.parquet(target).count() == 2
    publish_dataset(spark, {"one": df}, target, replace=True)
    assert spark.read.parquet(target).count() == 1


def grid(spark):
    rows = [("s1", "raw", 1, 1, ["Report", "", ""]), ("s1", "raw", 1, 2, ["name", "price", "rate"]),
            ("s1", "raw", 1, 3, ["A, Ltd", "$1,200", "50%"]), ("s1", "raw", 1, 4, ["name", "price", "rate"]),
            ("s1", "raw", 1, 5, ["B", "", "1,250%"]),
            ("s2", "raw", 1, 1, ["h", "h"]), ("s2", "raw", 1, 2, ["k", "k"]), ("s2", "raw", 1, 3, ["1", "2"]),
            ("s2", "raw", 1, 4, ["x%"])]
    return spark.createDataFrame(rows, SHEET_GRIDS)


def test_grid_cleaning_and_header_keys(spark, tmp_path):
    g = grid(spark)
    cleaned = {(r.sheet_id, r.row_no): (r.cells, r.bad) for r in clean_grid(g).collect()}
    assert cleaned[("s1", 3)] == (["A Ltd", "1200", "0.5"], False)
    assert cleaned[("s1", 5)] == (["B", "", "12.5"], False)
    assert cleaned[("s2", 4)] == (["x%"], True)
    table = {(r.sheet_id, r.row_no): r.values for r in grid_to_table(g, None, 2).collect()}
    assert set(table) == {("s1", 3), ("s1", 5), ("s2", 3), ("s2", 4)}
    assert table[("s2", 3)] == {"k": "2"} and table[("s2", 4)] == {"k": None}
    out = str(tmp_path / "csv")
    rows = write_sheet_csvs(g, out, header_line=2, failures_path=str(tmp_path / "failed")).collect()
    assert {r.sheet_id for r in rows} == {"s1"}
    text = "".join(open(f, encoding="utf-8").read() for f in glob.glob(f"{out}/sheet_id=s1/part-*"))
    assert text == "name,price,rate\nA Ltd,1200,0.5\nB,,12.5\n"
    assert not os.path.exists(f"{out}/sheet_id=s2")
    assert spark.read.parquet(str(tmp_path / "failed")).first().sheet_id == "s2"


def test_query_to_sheet_replaces_tab(spark, tmp_path):
    store = str(tmp_path / "store")
    old = spark.createDataFrame([("r", "t", 1, 1, ["old"]), ("r", "t", 1, 2, ["old2"]), ("r", "other", 2, 1, ["keep"])],
                                SHEET_GRIDS)
    replace_tab(spark, old, store)
    result = spark.createDataFrame([("b", 2, dt.date(2024, 1, 2)), (None, 1, None)], "k string, n bigint, d date")
    replace_tab(spark, result_to_grid(result, "r", "t"), store)
    rows = sorted((r.row_no, r.cells) for r in read_tab(spark, store, "r", "t").collect())
    assert rows == [(1, ["k", "n", "d"]), (2, ["", "1", ""]), (3, ["b", "2", "2024-01-02"])]
    assert read_tab(spark, store, "r", "other").count() == 1


def test_line_counts_of_files_on_storage(spark, tmp_path):
    from tradelake.sources.record_files import line_counts_of_files
    folder = tmp_path / "texts"
    folder.mkdir()
    contents = {"a.txt": "a\n\nb", "b.txt": "", "c.txt": "x\r\ny\n", "d.txt": "one line"}
    for name, text in contents.items():
        (folder / name).write_bytes(text.encode("utf-8"))
    got = {r.file_path.rsplit("/", 1)[-1]: r.lines for r in line_counts_of_files(spark, str(folder)).collect()}
    assert got == {"a.txt": 3, "b.txt": 0, "c.txt": 2, "d.txt": 1}
    single = line_counts_of_files(spark, [str(folder / "a.txt"), str(folder / "b.txt")]).collect()
    assert sorted(r.lines for r in single) == [0, 3]
