"""Reference SQL (DuckDB dialect) stating what each job returns.

Each constant is one query over the tables registered as views under their
own names, with the jobs' default parameters. The tests run it next to the
Spark job and compare the results as multisets. The XML-derived queries here
parse bodies with regular expressions, independently of the Spark jobs'
XML parser, so the two implementations check each other.
"""

# --------------------------------------------------------------------------
# Shared building blocks (CTE text) for the landed-response queries.

def _tag(tag: str) -> str:
    """Raw text of the first <tag> of ``item`` with entities decoded; '' for an
    empty element, NULL when missing."""
    value = f"regexp_extract(item, '(?s)<{tag}>(.*?)</{tag}>|<{tag}/>', 1)"
    decoded = (f"replace(replace(replace(replace(replace({value}, '&lt;', '<'), '&gt;', '>'), "
               f"'&quot;', '\"'), '&apos;', ''''), '&amp;', '&')")
    return f"CASE WHEN regexp_matches(item, '<{tag}>|<{tag}/>') THEN {decoded} END"


_RESPONSES = """
r AS (
  SELECT * FROM api_responses
  QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY landed_at) = 1
),
env AS (
  SELECT response_id, fetch_id, request_code, deal_month, page, num_rows, fetched_at, landed_at, status, body,
         regexp_replace(request_code, '^\\s+|\\s+$', '', 'g') AS code,
         body IS NOT NULL AND regexp_matches(body, '</response>\\s*$') AS well_formed,
         CASE WHEN regexp_matches(body, '<resultCode>')
              THEN regexp_extract(body, '(?s)<resultCode>(.*?)</resultCode>', 1) END AS result_code,
         TRY_CAST(regexp_replace(regexp_extract(body, '(?s)<totalCount>(.*?)</totalCount>', 1),
                                 '^\\s+|\\s+$', '', 'g') AS INTEGER) AS total_count
  FROM r
),
meta AS (
  SELECT *, coalesce(status = 200 AND well_formed AND result_code = '00', false) AS usable FROM env
),
fagg AS (
  SELECT code, deal_month, fetch_id, max(fetched_at) AS fetched_at,
         count(*) FILTER (WHERE usable) AS n_usable,
         count(*) FILTER (WHERE usable AND total_count IS NULL) AS n_null,
         min(total_count) FILTER (WHERE usable) AS tmin,
         max(total_count) FILTER (WHERE usable) AS tmax,
         max(num_rows) FILTER (WHERE usable) AS nr
  FROM meta GROUP BY code, deal_month, fetch_id
),
ftot AS (
  SELECT *, CASE WHEN n_usable > 0 AND n_null = 0 AND tmin = tmax THEN tmin END AS total FROM fagg
),
fpages AS (
  SELECT *, CASE WHEN total IS NOT NULL AND nr > 0 THEN CAST(greatest(1, ceil(total / nr)) AS INTEGER) END AS pages
  FROM ftot
),
pagepick AS (
  SELECT fetch_id, page, response_id FROM meta WHERE usable
  QUALIFY row_number() OVER (PARTITION BY fetch_id, page ORDER BY fetched_at DESC, response_id DESC) = 1
),
fstat AS (
  SELECT f.*, coalesce(f.pages IS NOT NULL AND
         (SELECT count(DISTINCT p.page) FROM pagepick p
          WHERE p.fetch_id = f.fetch_id AND p.page BETWEEN 1 AND f.pages) = f.pages, false) AS complete
  FROM fpages f
),
cur AS (
  SELECT code AS request_code, deal_month, fetch_id, fetched_at, pages, total AS total_count FROM fstat
  WHERE complete
  QUALIFY row_number() OVER (PARTITION BY code, deal_month ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
curpages AS (
  SELECT c.request_code, c.deal_month, c.fetch_id, p.page, p.response_id
  FROM cur c JOIN pagepick p ON p.fetch_id = c.fetch_id AND p.page BETWEEN 1 AND c.pages
)"""


def _items_from(source: str, keep: str) -> str:
    """CTE body: one row per <item> of the responses in ``source``."""
    return f"""
  SELECT {keep}, item_no, item AS item_xml,
         {_tag('거래금액')} AS amount_txt, {_tag('건축년도')} AS build_year_txt,
         {_tag('년')} AS year_txt, {_tag('월')} AS month_txt, {_tag('일')} AS day_txt,
         {_tag('도로명')} AS road_txt, {_tag('법정동')} AS dong_txt, {_tag('아파트')} AS apartment_txt,
         {_tag('전용면적')} AS area_txt, {_tag('지번')} AS lot_txt, {_tag('지역코드')} AS code_txt,
         {_tag('층')} AS floor_txt, {_tag('해제여부')} AS cancel_flag_txt,
         {_tag('해제사유발생일')} AS cancel_date_txt
  FROM (
    SELECT {keep}, unnest(xs) AS item, generate_subscripts(xs, 1) AS item_no
    FROM (SELECT {keep}, regexp_extract_all(body, '(?s)<item(?:\\s[^>]*)?>.*?</item>|<item\\s*/>') AS xs
          FROM {source})
  )"""


_AMT = "regexp_replace(replace(amount_txt, ',', ''), '^\\s+|\\s+$', '', 'g')"
_AREA = "regexp_replace(area_txt, '^\\s+|\\s+$', '', 'g')"
_CODE = "regexp_replace(code_txt, '^\\s+|\\s+$', '', 'g')"
_FLOOR = "regexp_replace(floor_txt, '^\\s+|\\s+$', '', 'g')"
_WHOLE = "'^[+-]?[0-9]+$'"
_DEC = "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$'"

_TYPED = f"""
  SELECT *,
    CASE WHEN regexp_matches({_AMT}, {_WHOLE}) THEN TRY_CAST({_AMT} AS BIGINT) END AS v_amount,
    CASE WHEN regexp_matches({_AREA}, {_DEC}) THEN TRY_CAST({_AREA} AS DOUBLE) END AS v_area,
    CASE WHEN regexp_matches({_CODE}, {_WHOLE}) THEN TRY_CAST({_CODE} AS INTEGER) END AS v_code,
    CASE WHEN regexp_matches({_FLOOR}, {_WHOLE}) THEN TRY_CAST({_FLOOR} AS INTEGER) END AS v_floor,
    CASE WHEN regexp_matches(year_txt, '^[0-9]{{4}}$') AND year_txt <> '0000'
              AND regexp_matches(month_txt, '^[0-9]{{1,2}}$') AND regexp_matches(day_txt, '^[0-9]{{1,2}}$')
         THEN TRY_CAST(year_txt || '-' || lpad(month_txt, 2, '0') || '-' || lpad(day_txt, 2, '0') AS DATE)
    END AS v_date
  FROM items"""

_STATUS = """
  SELECT *,
    CASE WHEN amount_txt IS NULL THEN 'missing_tag' WHEN v_amount IS NULL THEN 'bad_value'
         WHEN build_year_txt IS NULL THEN 'missing_tag' WHEN year_txt IS NULL THEN 'missing_tag'
         WHEN road_txt IS NULL THEN 'missing_tag' WHEN dong_txt IS NULL THEN 'missing_tag'
         WHEN apartment_txt IS NULL THEN 'missing_tag' WHEN month_txt IS NULL THEN 'missing_tag'
         WHEN day_txt IS NULL THEN 'missing_tag'
         WHEN area_txt IS NULL THEN 'missing_tag' WHEN v_area IS NULL THEN 'bad_value'
         WHEN lot_txt IS NULL THEN 'missing_tag'
         WHEN code_txt IS NULL THEN 'missing_tag' WHEN v_code IS NULL THEN 'bad_value'
         WHEN floor_txt IS NULL THEN 'missing_tag' WHEN v_floor IS NULL THEN 'bad_value'
         WHEN v_date IS NULL THEN 'bad_value' ELSE 'ok' END AS parse_status,
    CASE WHEN amount_txt IS NULL OR v_amount IS NULL THEN 'amount'
         WHEN build_year_txt IS NULL THEN 'build_year' WHEN year_txt IS NULL THEN 'year'
         WHEN road_txt IS NULL THEN 'road' WHEN dong_txt IS NULL THEN 'dong'
         WHEN apartment_txt IS NULL THEN 'apartment' WHEN month_txt IS NULL THEN 'month'
         WHEN day_txt IS NULL THEN 'day' WHEN area_txt IS NULL OR v_area IS NULL THEN 'area'
         WHEN lot_txt IS NULL THEN 'lot' WHEN code_txt IS NULL OR v_code IS NULL THEN 'code'
         WHEN floor_txt IS NULL OR v_floor IS NULL THEN 'floor' WHEN v_date IS NULL THEN 'date' END AS field
  FROM typed"""

_TRADE_COLUMNS = """
    CASE WHEN parse_status = 'ok' THEN v_date END AS deal_date,
    CASE WHEN parse_status = 'ok' THEN v_amount END AS amount,
    CASE WHEN parse_status = 'ok' THEN build_year_txt END AS build_year,
    CASE WHEN parse_status = 'ok' THEN road_txt END AS road_name,
    CASE WHEN parse_status = 'ok' THEN dong_txt END AS dong,
    CASE WHEN parse_status = 'ok' THEN apartment_txt END AS apartment,
    CASE WHEN parse_status = 'ok' THEN v_area END AS area_m2,
    CASE WHEN parse_status = 'ok' THEN lot_txt END AS lot_no,
    CASE WHEN parse_status = 'ok' THEN v_code END AS district_code,
    CASE WHEN parse_status = 'ok' THEN v_floor END AS floor_no"""

_CURRENT_ITEMS = f"""WITH {_RESPONSES.strip()},
curbodies AS (
  SELECT cp.request_code, cp.deal_month, cp.fetch_id, cp.page, cp.response_id, m.body
  FROM curpages cp JOIN meta m USING (response_id)
),
items AS ({_items_from('curbodies', 'response_id, request_code, deal_month, fetch_id, page')}),
typed AS ({_TYPED}),
parsed AS ({_STATUS})"""

_USABLE_ITEMS = f"""WITH {_RESPONSES.strip()},
ub AS (SELECT response_id, body FROM meta WHERE usable),
items AS ({_items_from('ub', 'response_id')}),
typed AS ({_TYPED}),
parsed AS ({_STATUS})"""

_DISTRICTS = """
dd AS (
  SELECT substr(code, 1, 5) AS district_code,
         arg_max(string_split_regex(regexp_replace(name, '^\\s+|\\s+$', '', 'g'), '\\s+')[2], code) AS district
  FROM area_codes
  WHERE is_exist = '존재' AND contains(name, '서울특별시')
    AND len(string_split_regex(regexp_replace(name, '^\\s+|\\s+$', '', 'g'), '\\s+')) >= 2
  GROUP BY 1
),
grid AS (
  SELECT district_code, strftime(m, '%Y%m') AS deal_month, district
  FROM dd, (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2027-01-01', INTERVAL 1 MONTH)) AS m)
)"""

# --------------------------------------------------------------------------
# Price charts and statistics over the published table.

PRICE_SERIES = """
SELECT deal_date, amount FROM ledger_trades
WHERE apartment = '두산' AND deal_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
ORDER BY deal_date, amount NULLS FIRST
"""

PRICE_CHART = """
SELECT coalesce(list(deal_date ORDER BY deal_date, amount NULLS FIRST), []) AS x,
       coalesce(list(amount ORDER BY deal_date, amount NULLS FIRST), []) AS y
FROM ledger_trades
WHERE apartment = '두산' AND deal_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
"""

SERIES_ARRAYS = """
SELECT apartment, list(deal_date ORDER BY deal_date, amount NULLS FIRST) AS x,
       list(amount ORDER BY deal_date, amount NULLS FIRST) AS y, count(*) AS n
FROM ledger_trades
WHERE apartment IS NOT NULL AND deal_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
GROUP BY apartment
"""

ROWS_TO_JSON = """
SELECT row_number() OVER (ORDER BY deal_date, amount NULLS FIRST) AS seq,
       '{"DealYMD":' || coalesce('"' || strftime(deal_date, '%Y-%m-%d') || '"', 'null')
       || ',"거래금액":' || coalesce(CAST(amount AS VARCHAR), 'null') || '}' AS payload
FROM ledger_trades
WHERE apartment = '두산' AND deal_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
"""

DISTRICT_TOTALS = """
SELECT district, count(*) AS n, sum(amount) AS total FROM ledger_trades GROUP BY district
"""

MONTHLY_DISTRICT_PRICES = """
WITH rows AS (
  SELECT district_code, date_trunc('month', deal_date)::DATE AS month, amount, amount / area_m2 AS per_m2
  FROM ledger_trades
  WHERE deal_date IS NOT NULL AND amount IS NOT NULL AND district_code IS NOT NULL AND area_m2 > 0
),
ra AS (SELECT *, row_number() OVER (PARTITION BY district_code, month ORDER BY amount) AS ka,
              row_number() OVER (PARTITION BY district_code, month ORDER BY per_m2) AS km,
              count(*) OVER (PARTITION BY district_code, month) AS n
       FROM rows)
SELECT district_code, month, any_value(n) AS n,
       avg(amount) FILTER (WHERE ka = (n + 1) // 2 OR ka = n // 2 + 1) AS median_amount,
       avg(per_m2) FILTER (WHERE km = (n + 1) // 2 OR km = n // 2 + 1) AS median_per_m2
FROM ra GROUP BY district_code, month
"""

# --------------------------------------------------------------------------
# Districts and the request grid.

DISTRICT_DIMENSION = f"""WITH {_DISTRICTS.strip()}
SELECT district_code, district FROM dd
"""

REQUEST_GRID = f"""WITH {_DISTRICTS.strip()}
SELECT district_code, deal_month, district FROM grid
"""

# --------------------------------------------------------------------------
# Landed responses.

OK_RESPONSES = """
SELECT DISTINCT response_id, fetch_id, request_code, deal_month, page, fetched_at, body
FROM api_responses WHERE status = 200
"""

CURRENT_FETCHES = f"""WITH {_RESPONSES.strip()}
SELECT request_code, deal_month, fetch_id, fetched_at, pages, total_count FROM cur
"""

FETCH_FAILURE_REPORT = f"""WITH {_RESPONSES.strip()}
SELECT response_id, fetch_id, code AS request_code, deal_month, page, status,
       CASE WHEN status IS NULL OR status <> 200 THEN 'http_status'
            WHEN NOT well_formed THEN 'malformed' ELSE 'api_error' END AS reason,
       CASE WHEN status = 200 AND well_formed THEN result_code END AS result_code,
       fetched_at
FROM meta WHERE NOT usable
"""

XML_ITEMS = f"""{_USABLE_ITEMS}
SELECT response_id, CAST(item_no AS INTEGER) AS item_no, amount_txt, build_year_txt, year_txt, month_txt,
       day_txt, road_txt, dong_txt, apartment_txt, area_txt, lot_txt, code_txt, floor_txt
FROM items
"""

PARSE_TRADES = f"""{_USABLE_ITEMS}
SELECT response_id, CAST(item_no AS INTEGER) AS item_no, parse_status, {_TRADE_COLUMNS.strip()}
FROM parsed
"""

QUARANTINE_ITEMS = f"""{_CURRENT_ITEMS}
SELECT response_id, CAST(item_no AS INTEGER) AS item_no, request_code, deal_month, parse_status, field, item_xml
FROM parsed WHERE parse_status <> 'ok'
"""

CANCELLED_SALES = f"""{_CURRENT_ITEMS}
SELECT response_id, CAST(item_no AS INTEGER) AS item_no, request_code, deal_month,
       CASE WHEN parse_status = 'ok' THEN v_date END AS deal_date,
       CASE WHEN parse_status = 'ok' THEN v_amount END AS amount,
       CASE WHEN parse_status = 'ok' THEN apartment_txt END AS apartment,
       CASE WHEN regexp_matches(cancel_date_txt, '^[0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{2}}$')
            THEN TRY_CAST(strptime('20' || cancel_date_txt, '%Y.%m.%d') AS DATE) END AS cancel_date
FROM parsed
WHERE regexp_replace(cancel_flag_txt, '^\\s+|\\s+$', '', 'g') = 'O'
"""

PARSE_QUALITY_REPORT = f"""{_CURRENT_ITEMS}
SELECT c.request_code, c.deal_month,
       count(p.parse_status) AS items,
       count(*) FILTER (WHERE p.parse_status = 'ok') AS ok,
       count(*) FILTER (WHERE p.parse_status = 'missing_tag') AS missing_tag,
       count(*) FILTER (WHERE p.parse_status = 'bad_value') AS bad_value
FROM cur c LEFT JOIN parsed p ON p.request_code = c.request_code AND p.deal_month = c.deal_month
GROUP BY c.request_code, c.deal_month
"""

DUPLICATE_ITEMS = f"""{_CURRENT_ITEMS}
SELECT request_code, deal_month, item_xml, count(*) AS copies
FROM parsed GROUP BY request_code, deal_month, item_xml HAVING count(*) > 1
"""

FETCH_CHANGES = f"""WITH {_RESPONSES.strip()},
cf AS (
  SELECT code AS request_code, deal_month, fetch_id, pages,
         lag(fetch_id) OVER (PARTITION BY code, deal_month ORDER BY fetched_at, fetch_id) AS prev_fetch_id
  FROM fstat WHERE complete
),
fb AS (
  SELECT cf.request_code, cf.deal_month, cf.fetch_id, m.body
  FROM cf JOIN pagepick p ON p.fetch_id = cf.fetch_id AND p.page BETWEEN 1 AND cf.pages
  JOIN meta m ON m.response_id = p.response_id
),
items AS ({_items_from('fb', 'request_code, deal_month, fetch_id')}),
cnt AS (SELECT request_code, deal_month, fetch_id, item_xml, count(*) AS c FROM items GROUP BY ALL),
pairs AS (SELECT request_code, deal_month, prev_fetch_id, fetch_id FROM cf WHERE prev_fetch_id IS NOT NULL)
SELECT request_code, deal_month, prev_fetch_id, fetch_id,
       CASE WHEN delta > 0 THEN 'added' ELSE 'removed' END AS change, item_xml, abs(delta) AS n
FROM (
  SELECT p.request_code, p.deal_month, p.prev_fetch_id, p.fetch_id, x.item_xml,
         sum(CASE WHEN x.fetch_id = p.fetch_id THEN x.c ELSE -x.c END) AS delta
  FROM pairs p JOIN cnt x ON x.request_code = p.request_code AND x.deal_month = p.deal_month
       AND x.fetch_id IN (p.fetch_id, p.prev_fetch_id)
  GROUP BY ALL
) WHERE delta <> 0
"""

MISSING_REQUESTS = f"""WITH {_RESPONSES.strip()}, {_DISTRICTS.strip()},
att AS (SELECT code, deal_month, count(DISTINCT fetch_id) AS attempts FROM meta GROUP BY ALL)
SELECT g.district_code, g.deal_month, g.district,
       CASE WHEN a.attempts IS NULL THEN 'never_fetched' ELSE 'incomplete' END AS reason,
       coalesce(a.attempts, 0) AS attempts
FROM grid g
LEFT JOIN att a ON a.code = g.district_code AND a.deal_month = g.deal_month
WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.request_code = g.district_code AND c.deal_month = g.deal_month)
"""

STALE_CELLS = f"""WITH {_RESPONSES.strip()}, {_DISTRICTS.strip()}
SELECT g.district_code, g.deal_month, g.district, c.fetch_id, c.fetched_at,
       CAST(strptime(g.deal_month, '%Y%m') + INTERVAL 1 MONTH + INTERVAL 30 DAY AS DATE) AS window_end
FROM grid g JOIN cur c ON c.request_code = g.district_code AND c.deal_month = g.deal_month
WHERE c.fetched_at < CAST(strptime(g.deal_month, '%Y%m') + INTERVAL 1 MONTH + INTERVAL 30 DAY AS DATE)
  AND CAST(strptime(g.deal_month, '%Y%m') + INTERVAL 1 MONTH + INTERVAL 30 DAY AS DATE) <= DATE '2027-01-08'
"""

FULL_REFRESH = f"""{_CURRENT_ITEMS.replace('WITH ', 'WITH ' + _DISTRICTS.strip() + ', ', 1)}
SELECT {_TRADE_COLUMNS.strip()}, g.district
FROM parsed p JOIN grid g ON g.district_code = p.request_code AND g.deal_month = p.deal_month
"""

INCREMENTAL_INGEST = FULL_REFRESH

INCREMENTAL_QUARANTINE = f"""{_CURRENT_ITEMS.replace('WITH ', 'WITH ' + _DISTRICTS.strip() + ', ', 1)}
SELECT response_id, CAST(item_no AS INTEGER) AS item_no, p.request_code, p.deal_month, parse_status, field, item_xml
FROM parsed p JOIN grid g ON g.district_code = p.request_code AND g.deal_month = p.deal_month
WHERE parse_status <> 'ok'
"""

INCREMENTAL_DISTRICT_TOTALS = f"""WITH fr AS ({FULL_REFRESH})
SELECT district, CAST(date_trunc('month', deal_date) AS DATE) AS month, count(*) AS n, sum(amount) AS total
FROM fr WHERE deal_date IS NOT NULL GROUP BY ALL
"""

# --------------------------------------------------------------------------
# Files.

FILE_LINE_COUNTS = """
SELECT file_path,
       CASE WHEN content IS NULL THEN NULL
            ELSE length(content) - length(replace(content, chr(10), ''))
                 + CASE WHEN length(content) > 0 AND NOT ends_with(content, chr(10)) THEN 1 ELSE 0 END
       END AS lines
FROM record_files
"""

DATASET_PUBLISH = "SELECT file_path, modified_at, content FROM record_files"

JSONL_APPEND = "SELECT * FROM ledger_trades UNION ALL SELECT * FROM ledger_trades"

# --------------------------------------------------------------------------
# Warehouse table.

_RANKED_POOL = """
  SELECT *, row_number() OVER (
      PARTITION BY deal_id
      ORDER BY revision IS NULL DESC, revision DESC, src DESC,
               deal_date DESC NULLS LAST, amount DESC NULLS LAST, build_year DESC NULLS LAST,
               road_name DESC NULLS LAST, dong DESC NULLS LAST, apartment DESC NULLS LAST,
               area_m2 DESC NULLS LAST, lot_no DESC NULLS LAST, district_code DESC NULLS LAST,
               floor_no DESC NULLS LAST, district DESC NULLS LAST, reporter_email DESC NULLS LAST,
               loaded_at DESC NULLS LAST) AS rk
  FROM pool"""

_COLUMNS = ("deal_id, revision, deal_date, amount, build_year, road_name, dong, apartment, area_m2, lot_no, "
            "district_code, floor_no, district, reporter_email, loaded_at")

LATEST_PER_KEY = f"""WITH pool AS (SELECT *, 0 AS src FROM ledger_trades),
ranked AS ({_RANKED_POOL})
SELECT {_COLUMNS} FROM ranked WHERE rk = 1
"""

LOAD_UPSERT = f"""WITH pool AS (SELECT *, 0 AS src FROM ledger_trades UNION ALL SELECT *, 1 AS src FROM incoming_trades),
ranked AS ({_RANKED_POOL})
SELECT {_COLUMNS} FROM ranked WHERE rk = 1
"""

TOTALS_AFTER_LOAD = f"SELECT district, count(*) AS n, sum(amount) AS total FROM ({LOAD_UPSERT}) GROUP BY district"

LOAD_APPEND = "SELECT * FROM ledger_trades UNION ALL SELECT * FROM incoming_trades"

LOAD_TRUNCATE = "SELECT * FROM incoming_trades"

PII_SAFE_VIEW = """
SELECT deal_id, revision, deal_date, amount, build_year, road_name, dong, apartment, area_m2, lot_no,
       district_code, floor_no, district, loaded_at
FROM ledger_trades
"""

DUPLICATE_KEY_REPORT = """
SELECT deal_id, count(*) AS rows, count(DISTINCT revision) AS distinct_revisions,
       bool_or(revision IS NULL) AS has_null_revision
FROM ledger_trades GROUP BY deal_id HAVING count(*) > 1
"""

UPSERT_CHANGE_REPORT = f"""WITH pool AS (SELECT *, 0 AS src FROM ledger_trades UNION ALL SELECT *, 1 AS src FROM incoming_trades),
ranked AS ({_RANKED_POOL}),
k AS (
  SELECT deal_id, count(*) FILTER (WHERE src = 0) AS t, count(*) FILTER (WHERE src = 1) AS i,
         max(CASE WHEN rk = 1 THEN src END) AS winner
  FROM ranked GROUP BY deal_id
)
SELECT 'inserted' AS outcome, count(*) FILTER (WHERE i > 0 AND t = 0) AS n FROM k
UNION ALL SELECT 'replaced', count(*) FILTER (WHERE i > 0 AND t > 0 AND winner = 1) FROM k
UNION ALL SELECT 'kept', count(*) FILTER (WHERE i > 0 AND t > 0 AND winner = 0) FROM k
UNION ALL SELECT 'collapsed', coalesce(sum(t - 1) FILTER (WHERE i = 0), 0) FROM k
"""

SUMMARY_BUILD = DISTRICT_TOTALS

INPUT_CHECKS = """
WITH c1 AS (SELECT count(*) AS actual FROM ledger_trades),
c2 AS (SELECT count(DISTINCT district) AS actual FROM ledger_trades)
SELECT 1 AS check_no, 'SELECT count(*) FROM ledger_trades' AS sql, actual, 100 AS expected,
       actual >= 100 AS passed FROM c1
UNION ALL
SELECT 2, 'SELECT count(DISTINCT district) FROM ledger_trades', c2.actual, 25, c2.actual >= 25
FROM c2, c1 WHERE c1.actual >= 100
"""

OUTPUT_CHECKS = """
WITH t AS (SELECT district, count(*) AS n FROM ledger_trades GROUP BY district),
c1 AS (SELECT count(*) AS actual FROM t),
c2 AS (SELECT sum(n) AS actual FROM t)
SELECT 1 AS check_no, 'SELECT count(*) FROM analytics.temp_district_totals' AS sql, 'eq' AS op,
       actual, 73 AS expected, coalesce(actual = 73, false) AS passed FROM c1
UNION ALL
SELECT 2, 'SELECT sum(n) FROM analytics.temp_district_totals', NULL, c2.actual, 1, coalesce(c2.actual >= 1, false)
FROM c2, c1 WHERE c1.actual = 73
"""

CHECKED_PUBLISH = """
WITH t AS (SELECT district, count(*) AS n, sum(amount) AS total FROM ledger_trades GROUP BY district),
ok AS (
  SELECT (SELECT count(*) FROM ledger_trades) >= 100
     AND (SELECT count(DISTINCT district) FROM ledger_trades) >= 25
     AND (SELECT count(*) FROM t) = 73
     AND coalesce((SELECT sum(n) FROM t) >= 1, false) AS passed
)
SELECT district, n, total FROM t, ok WHERE ok.passed
"""

SUMMARY_CHAIN = """
WITH t AS (SELECT district, sum(amount) AS total FROM ledger_trades GROUP BY district)
SELECT district, total, total / sum(total) OVER () AS share FROM t
"""

QUERY_TO_SHEET = """
WITH r AS (SELECT district, count(*) AS n, sum(amount) AS total FROM ledger_trades GROUP BY district)
SELECT 'report' AS sheet_id, 'district_totals' AS tab, 1 AS tab_no, 1 AS row_no,
       ['district', 'n', 'total'] AS cells
UNION ALL
SELECT 'report', 'district_totals', 1, 1 + row_number() OVER (ORDER BY district NULLS FIRST),
       [coalesce(district, ''), CAST(n AS VARCHAR), coalesce(CAST(total AS VARCHAR), '')]
FROM r
"""

AREA_PRICES = """
WITH a AS (
  SELECT code, regexp_replace(trim(name), '\\s+', ' ', 'g') AS name,
         CASE WHEN code LIKE '%00000000' THEN 'city' WHEN code LIKE '%00000' THEN 'district' ELSE 'neighbourhood' END AS level
  FROM area_codes WHERE is_exist = '존재' AND code LIKE '%00'),
s AS (
  SELECT CAST(district_code AS VARCHAR) AS district, trim(dong) AS dong, year(deal_date) AS year, amount / area_m2 AS per_m2
  FROM ledger_trades
  WHERE deal_date IS NOT NULL AND district_code IS NOT NULL AND amount > 0 AND area_m2 > 0 AND isfinite(area_m2)),
placed AS (
  SELECT max(code) AS code, year, per_m2 FROM (SELECT *, row_number() OVER () AS i FROM s) s JOIN a ON
    (level = 'city' AND left(code, 2) = left(district, 2)) OR (level = 'district' AND left(code, 5) = district)
    OR (level = 'neighbourhood' AND left(code, 5) = district AND split_part(name, ' ', -1) = dong)
  GROUP BY i, level, year, per_m2),
m AS (SELECT code, year, count(*) AS n, median(per_m2) AS median_per_m2 FROM placed GROUP BY ALL)
SELECT m.code, m.year, name, level, m.n, m.median_per_m2, m.median_per_m2 / b.median_per_m2 AS ratio
FROM m JOIN a ON a.code = m.code LEFT JOIN m b ON b.code = m.code AND b.year = m.year - 1
"""

# --------------------------------------------------------------------------
# Spreadsheet grids.

_PCT_REST = "regexp_replace(regexp_replace({c}, '^%+|%+$', '', 'g'), '^\\s+|\\s+$', '', 'g')"
_PCT_OK = f"(ends_with({{c}}, '%') AND regexp_matches({_PCT_REST}, {_DEC}))"
_CLEAN = (f"CASE WHEN {_PCT_OK} THEN CAST(TRY_CAST({_PCT_REST} AS DOUBLE) / 100 AS VARCHAR) ELSE {{c}} END")


def _clean_cell(c: str) -> str:
    stripped = f"replace(replace({c}, ',', ''), '$', '')"
    return _CLEAN.replace("{c}", stripped)


def _bad_cell(c: str) -> str:
    stripped = f"replace(replace({c}, ',', ''), '$', '')"
    return f"(ends_with({stripped}, '%') AND NOT {_PCT_OK.replace('{c}', stripped)})"


CLEAN_GRID = f"""
SELECT sheet_id, tab_no, row_no, list_transform(cells, lambda c: {_clean_cell('c')}) AS cells,
       coalesce(list_bool_or(list_transform(cells, lambda c: {_bad_cell('c')})), false) AS bad
FROM sheet_grids
"""

_GRID_ROWS = """
h AS (SELECT sheet_id, tab_no, cells AS header FROM sheet_grids WHERE tab_no = 1 AND row_no = 2),
d AS (
  SELECT g.sheet_id, g.row_no, g.cells, h.header
  FROM sheet_grids g JOIN h USING (sheet_id, tab_no)
  WHERE g.tab_no = 1 AND g.row_no > 2 AND g.cells IS DISTINCT FROM h.header
)"""

GRID_TO_TABLE = f"""WITH {_GRID_ROWS.strip()}
SELECT sheet_id, row_no,
       map_from_entries(list_transform(
         list_filter(range(1, len(header) + 1),
                     lambda i: header[i] IS NOT NULL AND NOT list_contains(header[i + 1:], header[i])),
         lambda i: {{'k': header[i], 'v': cells[i]}})) AS "values"
FROM d
"""

SHEET_TO_CSV = f"""WITH {_GRID_ROWS.strip()},
failed AS (
  SELECT sheet_id FROM d
  GROUP BY sheet_id
  HAVING bool_or(len(cells) <> len(header))
      OR bool_or(coalesce(list_bool_or(list_transform(cells, lambda c: {_bad_cell('c')})), false))
)
SELECT sheet_id, row_no, list_transform(cells, lambda c: {_clean_cell('c')}) AS cells
FROM d WHERE sheet_id NOT IN (SELECT sheet_id FROM failed)
"""

# --------------------------------------------------------------------------
# JSON Lines files and the CSV snapshot.

_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
_MONTH, _DEALS, _PRICE, _RATE = (_TRIM.format(c=f"c[{i}]") for i in (2, 3, 4, 5))

SHEETS_TO_WAREHOUSE = f"""
WITH h AS (
  SELECT sheet_id, tab_no, min(row_no) AS first FROM sheet_grids
  WHERE cells = ['district', 'month', 'deals', 'avg_price', 'change_rate', 'note'] GROUP BY ALL),
d AS (
  SELECT g.sheet_id, g.tab_no, g.row_no, list_transform(g.cells, lambda c: {_clean_cell("coalesce(c, '')")}) AS c
  FROM sheet_grids g JOIN h USING (sheet_id, tab_no)
  WHERE g.row_no > h.first AND len(g.cells) = 6
    AND g.cells IS DISTINCT FROM ['district', 'month', 'deals', 'avg_price', 'change_rate', 'note'])
SELECT sheet_id, tab_no, row_no, c[1] AS district, TRY_CAST(nullif({_MONTH}, '') || '-01' AS DATE) AS month,
       TRY_CAST({_DEALS} AS BIGINT) AS deals, TRY_CAST({_PRICE} AS DOUBLE) AS avg_price,
       TRY_CAST({_RATE} AS DOUBLE) AS change_rate, c[6] AS note
FROM d
WHERE regexp_matches({_MONTH}, '^([0-9]{{4}}-(0[1-9]|1[0-2]))?$')
  AND regexp_matches({_DEALS}, '^([+-]?[0-9]+)?$')
  AND ({_PRICE} = '' OR regexp_matches({_PRICE}, {_DEC}))
  AND ({_RATE} = '' OR regexp_matches({_RATE}, {_DEC}))
"""

RECORD_FILES_TO_TABLE = """
WITH lines AS (
  SELECT file_path, CAST(generate_subscripts(parts, 1) AS INTEGER) AS line_no,
         regexp_replace(unnest(parts), '\\r$', '') AS line
  FROM (SELECT file_path, string_split(content, chr(10)) AS parts FROM record_files
        WHERE content IS NOT NULL AND length(content) > 0)
),
j AS (
  SELECT *, NOT CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS corrupt FROM lines
  WHERE regexp_matches(line, '\\S')
)
SELECT file_path, line_no,
       CASE WHEN NOT corrupt THEN json_extract_string(line, '$.district') END AS district,
       CASE WHEN NOT corrupt THEN json_extract_string(line, '$.apartment') END AS apartment,
       CASE WHEN NOT corrupt THEN TRY_CAST(json_extract(line, '$.amount') AS BIGINT) END AS amount,
       CASE WHEN NOT corrupt THEN CAST(json_extract(line, '$.tags') AS VARCHAR[]) END AS tags,
       CASE WHEN NOT corrupt THEN TRY_CAST(json_extract(line, '$.meta.page') AS INTEGER) END AS page,
       corrupt
FROM j
"""


def _csv(expr: str) -> str:
    return (f"coalesce(CASE WHEN regexp_matches({expr}, '[,\"\\r\\n]') "
            f"THEN '\"' || replace({expr}, '\"', '\"\"') || '\"' ELSE {expr} END, '')")


CSV_SNAPSHOT = "SELECT " + " || ',' || ".join([
    _csv("CAST(deal_id AS VARCHAR)"), _csv("CAST(revision AS VARCHAR)"),
    _csv("strftime(deal_date, '%Y-%m-%d')"), _csv("CAST(amount AS VARCHAR)"), _csv("build_year"),
    _csv("road_name"), _csv("dong"), _csv("apartment"), _csv("CAST(area_m2 AS VARCHAR)"), _csv("lot_no"),
    _csv("CAST(district_code AS VARCHAR)"), _csv("CAST(floor_no AS VARCHAR)"), _csv("district"),
    _csv("reporter_email"), _csv("strftime(loaded_at, '%Y-%m-%d %H:%M:%S')"),
]) + " AS line FROM ledger_trades\n"
