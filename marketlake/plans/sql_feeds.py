"""Reference SQL (DuckDB dialect) for the payload parsers, map assets and load checks."""

from marketlake.plans.sql_filings import ANNUAL_SUMMARY_SQL, _num
from marketlake.plans.sql_macro import COMPANY_VERSIONS_SQL
from marketlake.plans.sql_news import GOLD_NEWS_SQL, SILVER_NEWS_SQL
from marketlake.plans.sql_prices import LATEST_PRICES_SQL, PRICE_FACTS_SQL, SILVER_PRICES_SQL


def _pay(kind: str) -> str:
    return f"SELECT * FROM feed_payloads WHERE source = '{kind}' AND json_valid(body)"


def _items(doc: str, path: str, alias: str = "i") -> str:
    """Zero-based positions of the JSON array at ``path`` (none when it is not an array)."""
    return (f"CROSS JOIN LATERAL (SELECT unnest(range(0, CASE WHEN json_type({doc}, '{path}') = 'ARRAY' "
            f"THEN CAST(json_array_length({doc}, '{path}') AS BIGINT) ELSE 0 END)) AS {alias}) g")


EXCHANGE_BARS_SQL = f"""
WITH p AS (
  SELECT seq, run_date, context['ticker'] AS ticker, body,
    least({", ".join(f"coalesce(CASE WHEN json_type(body, '$.{k}') = 'ARRAY' THEN json_array_length(body, '$.{k}') END, 0)" for k in "tohlcv")}) AS n
  FROM ({_pay('exchange_bars')}) x
  WHERE json_extract_string(body, '$.s') = 'ok' AND json_type(body, '$.t') = 'ARRAY' AND json_array_length(body, '$.t') > 0
)
SELECT seq, CAST(i AS INTEGER) AS pos, ticker,
  CAST(timezone('UTC', to_timestamp(CAST({_num('body', "$.t[' || i || ']")} AS BIGINT))) AS DATE) AS date,
  {_num('body', "$.o[' || i || ']")} AS open, {_num('body', "$.h[' || i || ']")} AS high, {_num('body', "$.l[' || i || ']")} AS low,
  {_num('body', "$.c[' || i || ']")} AS close, {_num('body', "$.v[' || i || ']")} AS volume,
  'KZT' AS currency, 'AQX' AS exchange, run_date
FROM p CROSS JOIN LATERAL (SELECT unnest(range(0, CAST(n AS BIGINT))) AS i) g
"""

INDICATOR_SQL = f"""
SELECT seq, CAST(i AS INTEGER) AS pos,
  CASE WHEN json_type(body, '$[1][' || i || '].country') = 'OBJECT' THEN json_extract_string(body, '$[1][' || i || '].country.id')
       ELSE json_extract_string(body, '$[1][' || i || '].countryiso3code') END AS country,
  json_extract_string(body, '$[1][' || i || '].indicator.id') AS indicator_code, context['indicator'] AS indicator_name,
  json_extract_string(body, '$[1][' || i || '].date') AS date, {_num('body', "$[1][' || i || '].value")} AS value, run_date
FROM ({_pay('indicator_page')}) p {_items('body', '$[1]')}
WHERE json_type(body) = 'ARRAY'
"""

FLIGHT_STATES_SQL = f"""
SELECT * FROM (
  SELECT seq, CAST(i AS INTEGER) AS pos, json_extract_string(body, '$.states[' || i || '][0]') AS id,
    trim(json_extract_string(body, '$.states[' || i || '][1]')) AS callsign,
    {_num('body', "$.states[' || i || '][5]")} AS lon, {_num('body', "$.states[' || i || '][6]")} AS lat,
    {_num('body', "$.states[' || i || '][7]")} AS altitude, {_num('body', "$.states[' || i || '][9]")} AS speed,
    {_num('body', "$.states[' || i || '][10]")} AS heading
  FROM ({_pay('flight_states')}) p {_items('body', '$.states')}
) x WHERE lon IS NOT NULL AND lat IS NOT NULL
"""


def _truthy_first(doc: str, names: list[str], as_type: str) -> str:
    whens = []
    for n in names:
        t = f"json_type(e, '$.{n}')"
        v = f"json_extract_string(e, '$.{n}')"
        truthy = (f"(({t} IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND CAST({v} AS DOUBLE) <> 0) "
                  f"OR ({t} = 'VARCHAR' AND {v} <> '') OR ({t} = 'BOOLEAN' AND {v} = 'true') OR {t} IN ('OBJECT', 'ARRAY'))")
        whens.append(f"WHEN {truthy} THEN TRY_CAST({v} AS {as_type})")
    return "CASE " + " ".join(whens) + " END"


VESSELS_SQL = f"""
WITH p AS (
  SELECT seq, CASE WHEN json_type(body) = 'ARRAY' THEN body ELSE json_extract(body, '$.vessels') END AS lst
  FROM ({_pay('vessels')}) x
),
e AS (SELECT seq, CAST(i AS INTEGER) AS pos, json_extract(lst, '$[' || i || ']') AS e FROM p {_items('lst', '$')})
SELECT * FROM (
  SELECT seq, pos, TRY_CAST(json_extract_string(e, '$.mmsi') AS BIGINT) AS mmsi,
    {_truthy_first('e', ['name', 'shipname'], 'VARCHAR')} AS name, {_truthy_first('e', ['lat', 'latitude'], 'DOUBLE')} AS lat,
    {_truthy_first('e', ['lon', 'longitude'], 'DOUBLE')} AS lon, {_truthy_first('e', ['speed', 'sog'], 'DOUBLE')} AS speed,
    {_truthy_first('e', ['heading', 'cog'], 'DOUBLE')} AS heading
  FROM e
) x WHERE lat IS NOT NULL AND lon IS NOT NULL
"""

MAP_FEATURES_SQL = f"""
WITH f AS (
  SELECT layer, json_extract(body, '$.features[' || i || ']') AS f
  FROM (SELECT * FROM map_layers WHERE json_valid(body)) m {_items('body', '$.features')}
)
SELECT layer, json_extract_string(f, '$.properties.id') AS feature_id, json_extract_string(f, '$.properties.name') AS name,
  json_extract_string(f, '$.properties.ticker') AS ticker, json_extract_string(f, '$.geometry.type') AS geometry_type,
  CASE WHEN json_extract_string(f, '$.geometry.type') = 'Point' THEN {_num('f', '$.geometry.coordinates[0]')} END AS lon,
  CASE WHEN json_extract_string(f, '$.geometry.type') = 'Point' THEN {_num('f', '$.geometry.coordinates[1]')} END AS lat,
  CASE WHEN json_extract_string(f, '$.geometry.type') = 'LineString'
       THEN CAST(json_extract(f, '$.geometry.coordinates') AS DOUBLE[][]) END AS path,
  CASE layer WHEN 'mines' THEN {_num('f', '$.properties.production_tpa')} WHEN 'oil_fields' THEN {_num('f', '$.properties.capacity_bpd')}
             WHEN 'ports' THEN {_num('f', '$.properties.annual_tonnage_mt')} WHEN 'rail' THEN {_num('f', '$.properties.connections')} END AS size
FROM f
"""

ASSET_SIZE_SQL = f"""
SELECT layer, feature_id, size_used,
  CAST(CASE layer
    WHEN 'mines' THEN (size_used >= 4000)::INT + (size_used >= 15000)::INT + (size_used >= 1000000)::INT
    WHEN 'oil_fields' THEN (size_used >= 150000)::INT + (size_used >= 450000)::INT
    WHEN 'rail' THEN (size_used >= 11)::INT + (size_used >= 21)::INT
    WHEN 'ports' THEN (size_used >= 8000000)::INT + (size_used >= 18000000)::INT END AS INTEGER) AS size_class
FROM (
  SELECT layer, feature_id, coalesce(size, CASE layer WHEN 'mines' THEN 1000.0 WHEN 'oil_fields' THEN 80000.0
                                                   WHEN 'rail' THEN 10.0 WHEN 'ports' THEN 5000000.0 END) AS size_used
  FROM ({MAP_FEATURES_SQL}) m
) x
"""

FILING_CANDIDATES_SQL = rf"""
WITH p AS (
  SELECT seq, context['ticker'] AS ticker,
    CASE WHEN json_type(body) = 'ARRAY' THEN body
         WHEN json_type(body, '$.results') = 'ARRAY' AND json_array_length(body, '$.results') > 0 THEN json_extract(body, '$.results')
         ELSE json_extract(body, '$.data') END AS lst
  FROM ({_pay('filing_list')}) x
),
it AS (
  SELECT seq, ticker, CAST(i AS INTEGER) AS pos, json_extract_string(e, '$.org_code') AS org_code,
    {_num('e', '$.category_id')} AS category_id, json_extract_string(e, '$.link') AS link, json_extract_string(e, '$.name') AS name,
    CAST(try_strptime(json_extract_string(e, '$.date0'), '%Y-%m-%d') AS DATE) AS date0
  FROM (SELECT seq, ticker, lst, i, json_extract(lst, '$[' || i || ']') AS e FROM p {_items('lst', '$')}) y
),
f AS (
  SELECT * FROM it WHERE org_code = ticker AND category_id = 3 AND ends_with(lower(link), '.pdf')
  QUALIFY row_number() OVER (PARTITION BY seq, link ORDER BY pos) = 1
),
n AS (
  SELECT *, lower(regexp_replace(regexp_replace(name, '\s+', ' ', 'g'), '^ | $', '', 'g')) AS n FROM f
),
y AS (
  SELECT *, CASE WHEN regexp_extract(n, '(?:^|[^\w])(20\d\d)(?:[^\w]|$)', 1) <> ''
                 THEN CAST(regexp_extract(n, '(?:^|[^\w])(20\d\d)(?:[^\w]|$)', 1) AS BIGINT) END AS y0
  FROM n
  WHERE (contains(n, 'аудиторский отчет') OR contains(n, 'auditor'))
    AND NOT (contains(n, 'квартал') OR contains(n, 'полугод') OR contains(n, 'январь-март') OR contains(n, 'январь–март')
             OR contains(n, 'январь-июнь') OR contains(n, 'январь–июнь') OR contains(n, 'январь-сентябрь') OR contains(n, 'январь–сентябрь'))
),
z AS (
  SELECT *, CASE WHEN y0 = year(date0) AND month(date0) <= 6 THEN y0 - 1 ELSE y0 END AS fiscal_year FROM y WHERE y0 IS NOT NULL
)
SELECT substr(sha256(ticker || ':' || fiscal_year || ':annual_ifrs'), 1, 16) AS report_id, ticker, fiscal_year,
  link AS source_url, date0 AS filing_date,
  CASE WHEN contains(n, 'english') OR contains(n, ' en ') THEN 'en' ELSE 'ru' END AS language
FROM z
QUALIFY row_number() OVER (PARTITION BY ticker, fiscal_year
  ORDER BY seq, CASE WHEN contains(lower(link), 'консолидированной') THEN 0 ELSE 1 END, pos) = 1
"""


def _quality(table: str, cols: list[str], keys: list[str]) -> str:
    nulls = ", ".join(f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS n{i}" for i, c in enumerate(cols))
    rows = " UNION ALL ".join(f"SELECT '{table}' AS dataset, '{c}' AS column_name, t, n{i}, t - k FROM a" for i, c in enumerate(cols))
    return (f"SELECT * FROM (WITH a AS (SELECT count(*) AS t, count(DISTINCT ({', '.join(keys)})) AS k, {nulls} FROM {table}) {rows}) q")


_RAW_COLUMNS = {
    "bars_raw": (["feed", "ticker", "date", "open", "high", "low", "close", "adj_close", "volume", "currency", "exchange", "run_date", "seq"],
                 ["ticker", "date"]),
    "news_raw": (["feed", "article_id", "source", "source_type", "ticker", "title", "link", "url", "pub_date", "description", "language",
                  "doc_type", "is_new", "run_date", "seq"], ["article_id"]),
    "company_snapshots": (["symbol", "shortName", "sector", "industry", "country", "marketCap", "currency", "run_date"], ["symbol", "run_date"]),
    "macro_raw": (["country", "indicator_code", "indicator_name", "date", "value", "run_date", "source"],
                  ["country", "indicator_name", "date", "run_date"]),
}

QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT dataset, column_name, CAST(t AS BIGINT) AS total_rows, CAST(n AS BIGINT) AS null_count, CAST(d AS BIGINT) AS duplicate_keys "
    f"FROM ({_quality(t, c, k)}) x(dataset, column_name, t, n, d)" for t, (c, k) in _RAW_COLUMNS.items())

_WATCH_BOARD = f"""
WITH w AS (SELECT DISTINCT ticker FROM fundamentals_static),
nm AS (SELECT ticker, shortName FROM ({COMPANY_VERSIONS_SQL}) v WHERE is_current),
lp AS ({LATEST_PRICES_SQL})
SELECT w.ticker, nm.shortName AS name, lp.close, lp.open, lp.date,
  CASE WHEN lp.open IS NOT NULL AND lp.open <> 0 THEN (lp.close - lp.open) / lp.open * 100 END AS change_pct
FROM w LEFT JOIN nm USING (ticker) LEFT JOIN lp USING (ticker)
"""

QUOTE_BOARD_SQL = f"SELECT ticker, name, close, change_pct FROM ({_WATCH_BOARD}) b"

RANGE_RETURN_SQL = f"""
WITH b AS ({_WATCH_BOARD}), f AS ({PRICE_FACTS_SQL}),
r AS (SELECT ticker, CAST(date - 28 AS DATE) AS start_date, date AS end_date, change_pct FROM b WHERE date IS NOT NULL)
SELECT r.ticker, r.start_date, r.end_date,
  CASE WHEN s.close IS NOT NULL AND e.close IS NOT NULL
       THEN (CAST(e.close AS DOUBLE) - CAST(s.close AS DOUBLE)) / CAST(s.close AS DOUBLE) * 100 ELSE r.change_pct END AS return_pct,
  NOT (s.close IS NOT NULL AND e.close IS NOT NULL) AS fallback
FROM r LEFT JOIN f s ON s.ticker = r.ticker AND s.date = r.start_date LEFT JOIN f e ON e.ticker = r.ticker AND e.date = r.end_date
"""

VALUATION_SQL = f"""
WITH y AS (SELECT * FROM ({ANNUAL_SUMMARY_SQL}) a QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fiscal_year DESC) = 1),
lp AS ({LATEST_PRICES_SQL}),
b AS (
  SELECT f.ticker, CASE WHEN lp.close <> 0 THEN lp.close END AS price,
    CAST(CASE WHEN f.shares_outstanding <> 0 THEN f.shares_outstanding END AS DOUBLE) AS shares,
    y.eps, y.book_value_ps, y.dps, y.ebitda_bn, y.total_debt_bn, y.cash_bn
  FROM fundamentals_static f LEFT JOIN lp USING (ticker) LEFT JOIN y USING (ticker)
)
SELECT ticker, price, price * shares / 1e9 AS market_cap_bn,
  price / CASE WHEN eps <> 0 THEN eps END AS pe, price / CASE WHEN book_value_ps <> 0 THEN book_value_ps END AS pb,
  CASE WHEN dps <> 0 THEN dps END / price * 100 AS div_yield_pct,
  CASE WHEN price * shares / 1e9 IS NOT NULL AND ebitda_bn > 0 THEN (price * shares / 1e9 + total_debt_bn - cash_bn) / ebitda_bn END AS ev_ebitda
FROM b
"""

COVERAGE_SQL = f"""
SELECT 'prices' AS dataset, currency AS grp, count(*) AS rows, min(date) AS first_date, max(date) AS last_date,
       list_sort(list(DISTINCT ticker) FILTER (WHERE ticker IS NOT NULL)) AS entities
FROM ({SILVER_PRICES_SQL}) p GROUP BY currency
UNION ALL
SELECT 'news', source, count(*), min(CAST(pub_date AS DATE)), max(CAST(pub_date AS DATE)),
       list_sort(list(DISTINCT language) FILTER (WHERE language IS NOT NULL))
FROM ({SILVER_NEWS_SQL}) n GROUP BY source
"""

REPORT_CATALOG_UPSERT_SQL = f"""
WITH c AS ({FILING_CANDIDATES_SQL})
SELECT report_id, ticker, fiscal_year, doc_type, quarter, source_url, storage_path, filing_date, language, extracted, indexed_at
FROM report_index
UNION ALL
SELECT report_id, ticker, fiscal_year, 'annual_ifrs', CAST(NULL AS BIGINT), source_url, CAST(NULL AS VARCHAR), filing_date, language,
       false, TIMESTAMPTZ '2027-01-01 00:00:00+00:00'
FROM c WHERE report_id NOT IN (SELECT report_id FROM report_index WHERE report_id IS NOT NULL)
"""

NEWS_BUCKETING_SQL = r"""
WITH b AS (
  SELECT article_id, feed, seq, run_date, CAST(try_strptime(substr(pub_date, 1, 10), '%Y-%m-%d') AS DATE) AS pub_day
  FROM news_raw
  WHERE article_id IS NOT NULL AND article_id <> '' AND regexp_matches(pub_date, '^\d{4}-\d{2}-\d{2}')
)
SELECT article_id, feed, pub_day AS bucket, seq FROM b
WHERE feed = 'birzha_news' AND pub_day BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
UNION ALL
SELECT article_id, max({'seq': seq, 'feed': feed}).feed, pub_day, max(seq) FROM b WHERE feed IN ('delovoy', 'stepnoy') AND pub_day IS NOT NULL
GROUP BY article_id, pub_day
UNION ALL
SELECT article_id, feed, CAST(date_trunc('month', CAST(try_strptime(run_date, '%Y-%m-%d') AS DATE)) AS DATE), seq FROM b
WHERE feed = 'zakon_portal' AND pub_day IS NOT NULL AND try_strptime(run_date, '%Y-%m-%d') IS NOT NULL
"""

ASSET_NEWS_SQL = f"""
WITH a AS (SELECT layer, feature_id, ticker FROM ({MAP_FEATURES_SQL}) m WHERE ticker IS NOT NULL),
nm AS (SELECT ticker, shortName AS company_name FROM ({COMPANY_VERSIONS_SQL}) v WHERE is_current),
g AS ({GOLD_NEWS_SQL}),
top AS (
  SELECT t.ticker, g.article_id, g.title, g.pub_date,
    row_number() OVER (PARTITION BY t.ticker ORDER BY g.pub_date DESC NULLS LAST, g.article_id, g.run_date) AS rank
  FROM (SELECT DISTINCT ticker FROM a) t JOIN g ON contains(g.companies, t.ticker) AND g.companies <> ''
  QUALIFY rank <= 5
)
SELECT a.layer, a.feature_id, a.ticker, nm.company_name, CAST(top.rank AS INTEGER) AS rank, top.article_id, top.title, top.pub_date
FROM a LEFT JOIN nm USING (ticker) LEFT JOIN top USING (ticker)
"""

LISTING_SQL = r"""
WITH p AS (
  SELECT seq, run_date, url AS page_url, context['source'] AS source,
    regexp_extract_all(body, '(?is)(<div\b[^>]*class\s*=\s*["''](?:[^"'']*\s)?card(?:\s[^"'']*)?["''][^>]*>.*?</div\s*>)', 1) AS cards
  FROM feed_payloads WHERE source = 'listing'
),
c AS (SELECT seq, run_date, page_url, source, unnest(cards) AS card, unnest(range(len(cards))) AS cpos FROM p),
e AS (
  SELECT *,
    regexp_extract(card, '(?is)(<a\b[^>]*class\s*=\s*["''](?:[^"'']*\s)?card-title(?:\s[^"'']*)?["''][^>]*>.*?</a\s*>)', 1) AS a,
    regexp_extract(card, '(?is)(<span\b[^>]*class\s*=\s*["''](?:[^"'']*\s)?card-date(?:\s[^"'']*)?["''][^>]*>.*?</span\s*>)', 1) AS d
  FROM c
),
f AS (
  SELECT seq, cpos, run_date, source,
    regexp_replace(regexp_replace(a, '<[^>]*>', '', 'g'), '^\s+|\s+$', '', 'g') AS title,
    regexp_extract(regexp_extract(a, '^(<[^>]*>)', 1), '(?i)\shref\s*=\s*["'']([^"'']*)["'']', 1) AS href,
    regexp_replace(regexp_replace(d, '<[^>]*>', '', 'g'), '^\s+|\s+$', '', 'g') AS date_text, page_url
  FROM e
),
g AS (
  SELECT *, CASE WHEN starts_with(href, 'http') THEN href
                 ELSE regexp_extract(page_url, '^([a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]+)', 1) || href END AS abs_url,
    try_strptime(regexp_replace(regexp_replace(date_text, '\s+', ' ', 'g'), '^ | $', '', 'g'), '%d.%m.%Y · %H:%M') AS ts
  FROM f WHERE title <> '' AND href <> ''
)
SELECT md5(abs_url) AS article_id, source, title, abs_url AS url,
  CASE WHEN ts IS NOT NULL THEN strftime(ts, '%Y-%m-%dT%H:%M:%S') || '+05:00' ELSE date_text END AS pub_date, run_date
FROM g
QUALIFY row_number() OVER (PARTITION BY md5(abs_url) ORDER BY seq DESC, cpos DESC) = 1
"""

ORACLES = {
    "flight_states_parse": FLIGHT_STATES_SQL,
    "vessel_positions": VESSELS_SQL,
    "map_features_read": MAP_FEATURES_SQL,
    "asset_size_class": ASSET_SIZE_SQL,
    "quality_report": QUALITY_REPORT_SQL,
    "quote_board": QUOTE_BOARD_SQL,
    "range_return": RANGE_RETURN_SQL,
    "valuation": VALUATION_SQL,
    "coverage_report": COVERAGE_SQL,
    "news_history_bucketing": NEWS_BUCKETING_SQL,
    "asset_news": ASSET_NEWS_SQL,
}
