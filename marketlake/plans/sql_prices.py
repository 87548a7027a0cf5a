"""Reference SQL (DuckDB dialect) for the price jobs, over the landed tables
registered as views under their own names.  Tests compare each job with it."""

SILVER_PRICES_SQL = r"""
SELECT date, ticker, open, high, low, close, volume, currency, run_date FROM (
  SELECT
    CASE WHEN regexp_full_match(substr(date, 1, 10), '\d{4}-\d{2}-\d{2}')
         THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS date,
    upper(trim(ticker)) AS ticker,
    CAST(CASE WHEN isnan(open) THEN NULL ELSE open END AS FLOAT) AS open,
    CAST(CASE WHEN isnan(high) THEN NULL ELSE high END AS FLOAT) AS high,
    CAST(CASE WHEN isnan(low) THEN NULL ELSE low END AS FLOAT) AS low,
    CAST(CASE WHEN isnan(close) THEN NULL ELSE close END AS FLOAT) AS close,
    TRY_CAST(trunc(CASE WHEN isnan(volume) THEN NULL ELSE volume END) AS BIGINT) AS volume,
    CASE feed WHEN 'exchange' THEN 'KZT' WHEN 'global' THEN 'USD' END AS currency,
    CAST(try_strptime(run_date, '%Y-%m-%d') AS DATE) AS run_date,
    CASE feed WHEN 'exchange' THEN 0 WHEN 'global' THEN 1 END AS feed_rank,
    seq, feed
  FROM bars_raw
) c
WHERE ticker IS NOT NULL AND ticker <> '' AND date IS NOT NULL AND close IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, date
                           ORDER BY run_date DESC NULLS LAST, feed_rank ASC NULLS LAST, seq DESC NULLS LAST,
                                    close ASC NULLS LAST, open ASC NULLS LAST, high ASC NULLS LAST, low ASC NULLS LAST,
                                    volume ASC NULLS LAST) = 1
"""

PRICE_FACTS_SQL = f"""
SELECT CAST(year(date) * 10000 + month(date) * 100 + day(date) AS INTEGER) AS date_key, date, ticker,
       open, high, low, close, volume, currency
FROM ({SILVER_PRICES_SQL}) s
WHERE date BETWEEN DATE '2000-01-01' AND DATE '2030-12-31'
"""

FACT_PRICES_LOAD_SQL = f"""
SELECT date_key, ticker, open, high, low, close, volume, currency, DATE '2027-01-01' AS run_date
FROM ({PRICE_FACTS_SQL}) f
"""

LATEST_PRICES_SQL = f"""
SELECT ticker, date, CAST(open AS DOUBLE) AS open, CAST(high AS DOUBLE) AS high, CAST(low AS DOUBLE) AS low,
       CAST(close AS DOUBLE) AS close, volume, currency
FROM ({PRICE_FACTS_SQL}) f
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) = 1
"""

PRICE_HISTORY_SQL = f"""
SELECT ticker, date, CAST(open AS DOUBLE) AS open, CAST(high AS DOUBLE) AS high, CAST(low AS DOUBLE) AS low,
       CAST(close AS DOUBLE) AS close, volume, currency
FROM ({PRICE_FACTS_SQL}) f
WHERE date BETWEEN DATE '2026-01-01' AND DATE '2026-12-31'
"""

PRICE_MOVE_SQL = f"""
WITH facts AS ({PRICE_FACTS_SQL}),
req AS (
  SELECT t.ticker, CAST(r.d AS DATE) AS date
  FROM (SELECT DISTINCT ticker FROM facts) t
  CROSS JOIN range(TIMESTAMP '2026-12-01', TIMESTAMP '2027-01-01', INTERVAL 1 DAY) r(d)
),
cand AS (
  SELECT r.ticker, r.date, f.date AS bar_date, CAST(f.open AS DOUBLE) AS open, CAST(f.high AS DOUBLE) AS high,
         CAST(f.low AS DOUBLE) AS low, CAST(f.close AS DOUBLE) AS close, f.currency,
         row_number() OVER (PARTITION BY r.ticker, r.date ORDER BY f.date DESC) AS rn
  FROM req r JOIN facts f ON f.ticker = r.ticker AND f.date BETWEEN r.date - 5 AND r.date
)
SELECT a.ticker, a.date, a.bar_date, a.open, a.high, a.low, a.close, a.currency, b.close AS prev_close,
       CASE WHEN b.close IS NULL OR b.close = 0 THEN NULL
            ELSE sign(100.0 * (a.close - b.close) / b.close)
                 * floor(abs(100.0 * (a.close - b.close) / b.close) * 100 + 0.5) / 100 + 0.0 END AS change_pct
FROM cand a LEFT JOIN cand b ON a.ticker = b.ticker AND a.date = b.date AND b.rn = 2
WHERE a.rn = 1
"""

PERIOD_RANGE_SQL = f"""
WITH facts AS ({PRICE_FACTS_SQL}),
tf AS (SELECT * FROM (VALUES ('30', 30), ('90', 90), ('365', 365), ('all', NULL)) v(timeframe, n))
SELECT f.ticker, tf.timeframe, max(CAST(f.close AS DOUBLE)) AS high_close, min(CAST(f.close AS DOUBLE)) AS low_close
FROM facts f JOIN tf ON tf.n IS NULL OR f.date BETWEEN DATE '2026-12-31' - tf.n AND DATE '2026-12-31'
GROUP BY f.ticker, tf.timeframe
"""

LAST_TRADING_DAY_SQL = f"""
SELECT ticker,
       coalesce(max(date) FILTER (WHERE date BETWEEN DATE '2026-12-21' AND DATE '2026-12-30'), DATE '2026-12-30') AS last_day,
       max(date) FILTER (WHERE date BETWEEN DATE '2026-12-21' AND DATE '2026-12-30') IS NOT NULL AS had_bar
FROM ({SILVER_PRICES_SQL}) s
GROUP BY ticker
"""

DIM_DATE_SQL = rf"""
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS date, CAST(year(d) AS INTEGER) AS year,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month, CAST(weekofyear(d) AS INTEGER) AS week,
       CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week, dayofweek(d) IN (0, 6) AS is_weekend,
       (SELECT count(DISTINCT ticker) FROM ({SILVER_PRICES_SQL}) s WHERE s.date = CAST(d AS DATE)) AS tickers_traded
FROM range(TIMESTAMP '2000-01-01', TIMESTAMP '2031-01-01', INTERVAL 1 DAY) r(d)
"""

ORACLES = {
    "silver_prices_load": SILVER_PRICES_SQL,
    "fact_prices_load": FACT_PRICES_LOAD_SQL,
    "latest_prices": LATEST_PRICES_SQL,
    "price_history": PRICE_HISTORY_SQL,
    "price_move": PRICE_MOVE_SQL,
    "period_range": PERIOD_RANGE_SQL,
    "last_trading_day": LAST_TRADING_DAY_SQL,
    "dim_date_build": DIM_DATE_SQL,
}
