"""Reference SQL (DuckDB dialect) for the chained daily loads: the SQL of each layer over fetched and landed rows together."""

from marketlake.plans.sql_feeds import EXCHANGE_BARS_SQL
from marketlake.plans.sql_macro import COMPANY_VERSIONS_SQL
from marketlake.plans.sql_news import SILVER_NEWS_SQL
from marketlake.plans.sql_prices import FACT_PRICES_LOAD_SQL

PRICE_FEED_SQL = f"""
WITH fetched AS (
  SELECT *, row_number() OVER (ORDER BY seq, pos) AS place FROM ({EXCHANGE_BARS_SQL}) e
),
all_bars AS (
  SELECT feed, ticker, date, open, high, low, close, volume, run_date, seq FROM bars_raw
  UNION ALL
  SELECT 'exchange', ticker, CAST(date AS VARCHAR), open, high, low, close, volume, CAST(run_date AS VARCHAR),
         (SELECT max(seq) FROM bars_raw) + place FROM fetched
)
{FACT_PRICES_LOAD_SQL.replace("FROM bars_raw", "FROM all_bars")}
"""


def _text(name: str) -> str:
    return f"CASE WHEN json_type(body, '$.{name}') = 'VARCHAR' THEN json_extract_string(body, '$.{name}') END AS {name}"


#: The versions of every company, without the surrogate key.
COMPANY_PROFILE_SQL = f"""
WITH all_snapshots AS (
  SELECT symbol, shortName, sector, industry, country, marketCap, currency, run_date FROM company_snapshots
  UNION ALL
  SELECT {", ".join(map(_text, ("symbol", "shortName", "sector", "industry", "country")))},
    CASE WHEN json_type(body, '$.marketCap') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(trunc(CAST(json_extract_string(body, '$.marketCap') AS DOUBLE)) AS BIGINT) END,
    {_text("currency")}, CAST(run_date AS VARCHAR)
  FROM site_payloads WHERE source = 'company_profile' AND json_valid(body) AND json_type(body) = 'OBJECT'
)
SELECT * FROM ({COMPANY_VERSIONS_SQL.replace("FROM company_snapshots", "FROM all_snapshots")}) v
"""

_NEWS_COLUMNS = "feed, article_id, source, source_type, ticker, title, link, url, pub_date, description, language, doc_type, is_new"
_GREATEST = ", ".join(f"{c} DESC NULLS LAST" for c in ["seq", *_NEWS_COLUMNS.split(", ")])

NEWS_HISTORY_SQL = f"""
WITH dated AS (
  SELECT *, CASE WHEN regexp_matches(pub_date, '^\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN CAST(try_strptime(substr(pub_date, 1, 10), '%Y-%m-%d') AS DATE) END AS day
  FROM news_raw
),
filed AS (
  SELECT {_NEWS_COLUMNS}, seq, CAST(day AS VARCHAR) AS run_date FROM dated
  WHERE article_id <> '' AND feed = 'birzha_news' AND day BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
  UNION ALL (
    SELECT {_NEWS_COLUMNS}, seq, CAST(day AS VARCHAR) FROM dated WHERE article_id <> '' AND feed IN ('delovoy', 'stepnoy') AND day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY article_id, day ORDER BY {_GREATEST}) = 1)
  UNION ALL
  SELECT {_NEWS_COLUMNS}, seq, CAST(date_trunc('month', try_strptime(run_date, '%Y-%m-%d')) AS DATE)::VARCHAR FROM dated
  WHERE article_id <> '' AND feed = 'zakon_portal' AND day IS NOT NULL
  UNION ALL
  SELECT {_NEWS_COLUMNS}, seq, run_date FROM news_raw WHERE feed IN ('rss', 'channel')
),
history AS (
  SELECT * REPLACE (row_number() OVER () AS seq) FROM (
    SELECT * FROM filed WHERE article_id IS NOT NULL AND article_id <> '' AND title IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY article_id, try_strptime(run_date, '%Y-%m-%d') ORDER BY {_GREATEST}) = 1)
)
SELECT * FROM ({SILVER_NEWS_SQL.replace("FROM news_raw", "FROM history")}) s
"""

ORACLES = {
    "price_feed_refresh": PRICE_FEED_SQL,
    "news_history_reload": NEWS_HISTORY_SQL,
}
