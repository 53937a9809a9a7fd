"""Fetching pages through a transport, and reading the code registry file.

The responses and registry lines here are made up for the tests.
"""

from __future__ import annotations

from tradelake.operators import districts as D
from tradelake.operators import fetches as FX
from tradelake.sources.area_codes import read_code_table
from tradelake.sources.fetch import as_landed, calling, fetch_responses


def page_body(n_items: int, total: int) -> str:
    items = "".join(f"<item><층>{i}</층></item>" for i in range(n_items))
    return ('<?xml version="1.0"?><response><header><resultCode>00</resultCode></header><body><items>'
            f"{items}</items><totalCount>{total}</totalCount></body></response>")


def test_pages_are_requested_until_an_answer_is_usable(spark, tmp_path):
    """11110 has three pages, the second failing at first; 11140 none; 11170 is down."""
    def call(code, month, page, num_rows):
        if code == "11170":
            return None, None
        if code == "11110" and page == 2 and not (tmp_path / "failed").exists():
            (tmp_path / "failed").touch()
            return 503, None
        total = 25 if code == "11110" else 0
        return 200, page_body(max(0, min(num_rows, total - (page - 1) * num_rows)), total)

    cells = spark.createDataFrame([(c, "202301") for c in ("11110", "11140", "11170")], "request_code string, deal_month string")
    fetched = fetch_responses(cells, calling(call), str(tmp_path / "landed"), num_rows=10, retries=2)
    rows = fetched.responses.collect()
    assert sorted((r.request_code, r.page, r.attempt, r.status or 0, r.retry) for r in rows) == [
        ("11110", 1, 1, 200, False), ("11110", 2, 1, 503, True), ("11110", 2, 2, 200, False), ("11110", 3, 1, 200, False),
        ("11140", 1, 1, 200, False), ("11170", 1, 1, 0, True), ("11170", 1, 2, 0, True), ("11170", 1, 3, 0, True)]
    assert len({r.response_id for r in rows}) == 8 and len({r.fetch_id for r in rows}) == 3
    assert [tuple(r) for r in fetched.unanswered().collect()] == [("11170", "202301", 1, 3, None)]
    landed = as_landed(fetched.responses)
    current = {r.request_code: r for r in FX.current_fetches(FX.response_meta(landed)).collect()}
    assert current["11110"].pages == 3 and current["11140"].total_count == 0 and "11170" not in current
    assert FX.current_items(landed).count() == 25
    again = fetch_responses(cells, calling(call), str(tmp_path / "landed"), num_rows=10, retries=0, not_before="2999-01-01 00:00:00")
    later = again.responses.collect()
    assert not {r.response_id for r in rows} & {r.response_id for r in later} and min(r.fetched_at for r in later).year == 2999


def test_code_table_is_read_by_position(spark, tmp_path):
    path = tmp_path / "codes.txt"
    path.write_text("법정동코드\t법정동명\t폐지여부\n"
                    "1100000000\t서울특별시\t존재\n"
                    "1111000000\t서울특별시 종로구\t존재\n"
                    "1114000000\t서울특별시 중구 \t존재\n", encoding="utf-8")
    codes = read_code_table(spark, str(path))
    assert codes.columns == ["code", "name", "is_exist"]
    assert {(r.district_code, r.district) for r in D.district_dimension(codes).collect()} == {
        ("11110", "종로구"), ("11140", "중구")}


def test_command_line_lists_every_job():
    from tradelake.__main__ import job_names
    names = job_names()
    assert "price_series" in names and "incremental_ingest" in names and "register_tables" not in names
