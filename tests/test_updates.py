"""Requests, daily updates and backfilled snapshots, against plain restatements."""

from __future__ import annotations

import datetime as dt
import re
import uuid
import xml.etree.ElementTree as ET
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tradelake import jobs
from tradelake.functions.dates import reporting_end
from tradelake.operators import fetches as FX
from tradelake.sources.tables import read_table


def usable_total(status: int | None, body: str | None) -> tuple[bool, int]:
    """Whether an answer is usable, and its number of items."""
    try:
        root = ET.fromstring(body) if status == 200 and body else None
    except ET.ParseError:
        return False, 0
    if root is None or root.findtext("header/resultCode") != "00":
        return False, 0
    total = (root.findtext("body/totalCount") or "").strip()
    return True, int(total) if re.fullmatch(r"[0-9]+", total) else 0


def requests_made(answers: dict, cells: list[tuple[str, str]]) -> set[tuple]:
    """(code, month, page, attempt, retry) of every request, cell by cell."""
    made = set()
    for code, month in cells:
        page, last = 1, 1
        while page <= last:
            for attempt in range(1, 14):
                usable, total = usable_total(*answers.get((code, month, page, attempt), (None, None)))
                made.add((code, month, page, attempt, not usable))
                if usable:
                    last = -(-total // 10) if page == 1 else last
                    break
            page += 1
    return made


@pytest.fixture(scope="module")
def answers(spark, sf_tiny):
    rows = read_table(spark, sf_tiny, "api_replies").collect()
    return {(r.request_code, r.deal_month, r.page, r.attempt): (r.status, r.body) for r in rows}


def test_every_page_is_requested_as_often_as_needed(spark, sf_tiny, answers, tmp_path):
    fetched = jobs.fetch_responses(spark, sf_tiny, out_dir=str(tmp_path)).collect()
    cells = [(r.district_code, r.deal_month) for r in jobs.request_grid(spark, sf_tiny).collect()]
    made = requests_made(answers, cells)
    assert {(r.request_code, r.deal_month, r.page, r.attempt, r.retry) for r in fetched} == made and len(fetched) == len(made)
    assert all((r.status, r.body) == answers.get((r.request_code, r.deal_month, r.page, r.attempt), (None, None)) for r in fetched)
    got = {m[:3] for m in made if not m[4]}
    left = {tuple(r)[:3] for r in spark.read.parquet(str(tmp_path / "unanswered")).collect()}
    assert left == {m[:3] for m in made} - got and left


def test_an_update_requests_due_cells_only_and_keeps_the_others(spark, sf_tiny, answers, tmp_path):
    table = jobs.daily_update(spark, sf_tiny, out_dir=str(tmp_path))
    rows = Counter(map(tuple, table.collect()))
    landed = spark.read.parquet(*map(str, tmp_path.glob("landed/run-*/round=*")))
    asked = {tuple(r) for r in landed.select("request_code", "deal_month").distinct().collect()}
    meta = FX.response_meta(read_table(spark, sf_tiny, "api_responses"))
    current = FX.current_fetches(meta)
    fresh = {tuple(r) for r in current.where(F.col("fetched_at") >= reporting_end(F.col("deal_month"), 30))
             .select("request_code", "deal_month").collect()}
    grid = {(r.district_code, r.deal_month): r.district for r in jobs.request_grid(spark, sf_tiny).collect()}
    assert asked == set(grid) - fresh

    # Cells that the API answered in full have as many rows as it reported; the others keep theirs.
    full = set()
    for code, month in asked:
        pages = {m[2]: m[4] for m in sorted(requests_made(answers, [(code, month)]))}
        totals = {usable_total(*v)[1] for k, v in answers.items() if k[:2] == (code, month) and usable_total(*v)[0] and k[2] in pages}
        if not any(pages.values()) and len(totals) == 1:
            full.add((code, month))
    kept = {(r.request_code, r.deal_month): r.total_count for r in current.collect() if (r.request_code, r.deal_month) in grid}
    wanted = Counter()
    for cell, district in grid.items():
        wanted[district] += usable_total(*next(v for k, v in sorted(answers.items()) if k[:3] == (*cell, 1) and usable_total(*v)[0]))[1] \
            if cell in full else kept.get(cell, 0)
    assert Counter(r[-1] for r in rows.elements()) == +wanted
    again = Counter(map(tuple, jobs.daily_update(spark, sf_tiny, out_dir=str(tmp_path)).collect()))
    assert again == rows


def test_backfilled_snapshots_equal_a_refresh_over_what_had_landed(spark, sf_tiny, tmp_path):
    days = [dt.date(2023, 3, 1), dt.date(2024, 7, 15), dt.date(2024, 7, 16), dt.date(2026, 12, 31)]
    found = jobs.snapshot_backfill(spark, sf_tiny, days=days, out_dir=str(tmp_path)).collect()
    responses = read_table(spark, sf_tiny, "api_responses")
    for day in days:
        folder = tmp_path / uuid.uuid4().hex
        responses.where(F.to_date("landed_at") <= F.lit(day)).write.parquet(str(folder / "api_responses.parquet"))
        read_table(spark, sf_tiny, "area_codes").write.parquet(str(folder / "area_codes.parquet"))
        own = Counter(tuple(r)[1:] for r in found if r.snapshot_date == day)
        try:
            wanted = Counter(map(tuple, jobs.full_refresh(spark, str(folder), as_of=day, out_dir=str(folder / "out")).collect()))
        except RuntimeError:
            wanted = Counter()
        assert own == wanted, day
        snapshot = tmp_path / "snapshots" / f"trades_{day}"
        assert (spark.read.text(str(snapshot)).count() if snapshot.exists() else 0) == sum(own.values())
    assert {r.snapshot_date for r in found} >= set(days[1:])
