"""Reference SQL (DuckDB dialect) for the macro jobs and the company dimension."""

SILVER_MACRO_SQL = r"""
SELECT country, indicator_code, indicator_name, date, CAST(value AS FLOAT) AS value,
       CAST(try_strptime(run_date, '%Y-%m-%d') AS DATE) AS run_date, source, TRY_CAST(date AS INTEGER) AS year
FROM macro_raw
WHERE TRY_CAST(date AS INTEGER) IS NOT NULL AND country IS NOT NULL AND value IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY country, indicator_name, TRY_CAST(date AS INTEGER), CAST(try_strptime(run_date, '%Y-%m-%d') AS DATE)
  ORDER BY CASE source WHEN 'central_bank' THEN 0 WHEN 'worldbank' THEN 1 ELSE 2 END,
           CAST(value AS FLOAT) DESC NULLS LAST, indicator_code DESC NULLS LAST, date ASC NULLS LAST, source ASC NULLS LAST) = 1
"""

MACRO_FACTS_SQL = f"""
SELECT country AS country_code, indicator_name, year, value, DATE '2027-01-01' AS run_date
FROM ({SILVER_MACRO_SQL}) s
QUALIFY row_number() OVER (
  PARTITION BY country, indicator_name, year
  ORDER BY CASE source WHEN 'central_bank' THEN 0 WHEN 'worldbank' THEN 1 ELSE 2 END,
           run_date DESC NULLS LAST, value DESC NULLS LAST) = 1
"""

DIM_COUNTRY_SQL = f"""
SELECT DISTINCT country,
  CASE country WHEN 'KZ' THEN 'Kazakhstan' WHEN 'RU' THEN 'Russia' WHEN 'CN' THEN 'China'
               WHEN 'US' THEN 'United States' WHEN 'GB' THEN 'United Kingdom' END AS country_name
FROM ({SILVER_MACRO_SQL}) s
"""

MACRO_SERIES_SQL = f"""
SELECT country_code, indicator_name, year, value FROM ({MACRO_FACTS_SQL}) f
WHERE indicator_name = 'inflation_cpi' AND country_code IN ('KZ', 'RU') AND year BETWEEN 2010 AND 2026
"""

MACRO_COMPARISON_SQL = f"""
SELECT year,
  max(value) FILTER (WHERE country_code = 'KZ') AS kz, max(value) FILTER (WHERE country_code = 'RU') AS ru,
  max(value) FILTER (WHERE country_code = 'CN') AS cn, max(value) FILTER (WHERE country_code = 'US') AS us
FROM ({MACRO_FACTS_SQL}) f
WHERE indicator_name = 'gdp_growth' AND country_code IN ('KZ', 'RU', 'CN', 'US')
GROUP BY year
"""

MACRO_LATEST_SQL = f"""
WITH f AS (SELECT * FROM ({MACRO_FACTS_SQL}) x WHERE indicator_name = 'gdp_growth'),
best AS (SELECT country_code, year, value FROM f QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY year DESC) = 1)
SELECT c.country_code, b.year, b.value
FROM (VALUES ('KZ'), ('RU'), ('CN'), ('US'), ('BR')) c(country_code) LEFT JOIN best b USING (country_code)
"""

INDICATOR_LIST_SQL = f"SELECT DISTINCT indicator_name FROM ({MACRO_FACTS_SQL}) f"

SILVER_COMPANIES_SQL = r"""
SELECT ticker, shortName, sector, industry, country, marketCap, currency, run_date FROM (
  SELECT upper(trim(symbol)) AS ticker, shortName, sector, industry, country, marketCap, currency,
         CAST(try_strptime(run_date, '%Y-%m-%d') AS DATE) AS run_date
  FROM company_snapshots
) s
WHERE ticker IS NOT NULL AND ticker <> '' AND sector IS NOT NULL AND run_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, run_date
  ORDER BY marketCap DESC NULLS LAST, shortName DESC NULLS LAST, industry DESC NULLS LAST,
           sector ASC NULLS LAST, country ASC NULLS LAST, currency ASC NULLS LAST) = 1
"""

COMPANY_VERSIONS_SQL = f"""
WITH s AS ({SILVER_COMPANIES_SQL}),
l AS (
  SELECT *, lag(run_date) OVER w AS p_d,
    (sector IS DISTINCT FROM lag(sector) OVER w) OR (industry IS DISTINCT FROM lag(industry) OVER w)
    OR (country IS DISTINCT FROM lag(country) OVER w) OR (marketCap IS DISTINCT FROM lag(marketCap) OVER w)
    OR (currency IS DISTINCT FROM lag(currency) OVER w) AS changed
  FROM s WINDOW w AS (PARTITION BY ticker ORDER BY run_date)
),
v AS (SELECT * FROM l WHERE p_d IS NULL OR changed)
SELECT ticker, shortName, sector, industry, country, marketCap, currency, run_date AS valid_from,
       coalesce(lead(run_date) OVER (PARTITION BY ticker ORDER BY run_date), DATE '9999-12-31') AS valid_to,
       lead(run_date) OVER (PARTITION BY ticker ORDER BY run_date) IS NULL AS is_current
FROM v
"""

COMPANY_PROFILE_SQL = f"""
SELECT * FROM ({COMPANY_VERSIONS_SQL}) v
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY valid_from DESC) = 1
"""

LISTING_STUB_FILL_SQL = f"""
WITH s AS ({SILVER_COMPANIES_SQL}),
want AS (SELECT d.run_date, t.ticker FROM (SELECT DISTINCT run_date FROM s) d
         CROSS JOIN (SELECT DISTINCT ticker FROM fundamentals_static WHERE ticker IS NOT NULL) t)
SELECT * FROM s
UNION ALL
SELECT w.ticker, NULL, NULL, NULL, 'KZ', NULL, 'KZT', w.run_date
FROM want w ANTI JOIN s ON s.ticker = w.ticker AND s.run_date = w.run_date
"""

ORACLES = {
    "silver_macro_load": SILVER_MACRO_SQL,
    "fact_macro_load": MACRO_FACTS_SQL,
    "dim_country_build": DIM_COUNTRY_SQL,
    "macro_series": MACRO_SERIES_SQL,
    "macro_comparison": MACRO_COMPARISON_SQL,
    "macro_latest": MACRO_LATEST_SQL,
    "indicator_list": INDICATOR_LIST_SQL,
    "silver_company_load": SILVER_COMPANIES_SQL,
    "company_profile": COMPANY_PROFILE_SQL,
    "listing_stub_fill": LISTING_STUB_FILL_SQL,
}
