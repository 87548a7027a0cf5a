"""Reference SQL (DuckDB dialect) for the statement, flow and analytics jobs."""

from marketlake.functions.lineitems import LINE_ITEM_PATTERNS
from marketlake.sources.schemas import STATEMENT_METRICS


def _answers(kind: str) -> str:
    """Answers of one kind whose text (code fence removed) is a JSON object, as ``body``."""
    return rf"""
SELECT report_id, extracted_at, extractor, body FROM (
  SELECT report_id, extracted_at, extractor,
    CASE WHEN starts_with(t, '```')
         THEN regexp_replace(regexp_replace(split_part(t, '```', 2), '^json', ''), '^\s+|\s+$', '', 'g')
         ELSE t END AS body
  FROM (SELECT *, regexp_replace(text, '^\s+|\s+$', '', 'g') AS t FROM model_responses
        WHERE kind = '{kind}' AND text IS NOT NULL) x
) a
WHERE json_valid(body) AND json_type(body) = 'OBJECT'
"""


def _num(doc: str, path: str) -> str:
    return (f"CASE WHEN json_type({doc}, '{path}') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') "
            f"THEN CAST(json_extract({doc}, '{path}') AS DOUBLE) END")


CATALOG_KEYS_SQL = """
SELECT report_id, ticker, fiscal_year, quarter FROM report_index
QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY ticker ASC NULLS LAST, fiscal_year ASC NULLS LAST,
                                                             quarter ASC NULLS LAST) = 1
"""

_METRICS = ", ".join(f"{_num('body', '$.' + m)} AS {m}" for m in STATEMENT_METRICS)
_ANY_METRIC = " OR ".join(f"{m} IS NOT NULL" for m in STATEMENT_METRICS)
_METRIC_COLS = ", ".join(STATEMENT_METRICS)

STATEMENT_LOAD_SQL = f"""
WITH m AS (
  SELECT report_id, extracted_at, extractor, json_extract_string(body, '$.currency') AS currency,
         json_extract_string(body, '$.units') AS units, {_METRICS}
  FROM ({_answers('statement')}) a
),
m2 AS (
  SELECT * FROM m WHERE {_ANY_METRIC}
  QUALIFY row_number() OVER (PARTITION BY report_id, extracted_at ORDER BY extractor DESC NULLS LAST, currency, units) = 1
)
SELECT m2.report_id, c.ticker, c.fiscal_year, c.quarter, m2.currency, m2.units, {_METRIC_COLS}, m2.extracted_at, m2.extractor
FROM m2 JOIN ({CATALOG_KEYS_SQL}) c USING (report_id)
"""

LATEST_ROWS_SQL = f"""
SELECT * FROM ({STATEMENT_LOAD_SQL}) s
QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY extracted_at DESC, extractor DESC NULLS LAST) = 1
"""

LATEST_STATEMENTS_SQL = f"""
SELECT report_id, ticker, fiscal_year, quarter, currency, units, revenue, operating_profit, ebitda, net_income,
       total_assets, total_equity, total_debt, extracted_at
FROM ({LATEST_ROWS_SQL}) l
"""


def _bn(v: str, rule: str) -> str:
    u = "coalesce(lower(units), 'millions')"
    if rule == "analytics":
        return f"CASE WHEN contains({u}, 'thousand') THEN ({v}) / 1e6 WHEN contains({u}, 'million') THEN ({v}) / 1e3 ELSE ({v}) END"
    if rule == "api":
        v0 = f"coalesce({v}, 0.0)"
        return (f"CASE WHEN {u} = 'billions' THEN {v0} WHEN {u} = 'millions' THEN {v0} / 1e3 "
                f"WHEN {u} = 'thousands' THEN {v0} / 1e6 ELSE {v0} / 1e9 END")
    return (f"CASE WHEN contains({u}, 'thousand') OR {u} IN ('тыс', 'тысяч') THEN ({v}) / 1e6 "
            f"WHEN contains({u}, 'million') OR {u} = 'млн' THEN ({v}) / 1e3 ELSE ({v}) END")


def _r(x: str, n: int) -> str:
    s = 10 ** n
    return f"(sign({x}) * floor(abs({x}) * {s} + 0.5) / {s} + 0.0)"


def _pct(a: str, b: str) -> str:
    return f"CASE WHEN ({a}) <> 0 AND ({b}) <> 0 THEN {_r(f'100.0 * ({a}) / ({b})', 1)} END"


EFFECTIVE_SQL = f"""
SELECT *, coalesce(net_interest_income, revenue) AS eff_revenue,
  CASE WHEN ebitda IS NOT NULL THEN ebitda WHEN ticker NOT IN ('SRBK', 'ORKB') THEN operating_profit END AS eff_ebitda,
  ebitda IS NULL AND ticker NOT IN ('SRBK', 'ORKB') AND operating_profit IS NOT NULL AS ebitda_fallback
FROM ({LATEST_ROWS_SQL}) l
"""

AMOUNTS_SQL = f"""
SELECT report_id, {_bn('revenue', 'analytics')} AS revenue_bn_analytics, {_bn('revenue', 'api')} AS revenue_bn_api,
       {_bn('revenue', 'financials')} AS revenue_bn_financials
FROM ({LATEST_ROWS_SQL}) l
"""

EFFECTIVE_METRICS_SQL = f"SELECT report_id, ticker, fiscal_year, eff_revenue, eff_ebitda, ebitda_fallback FROM ({EFFECTIVE_SQL}) e"

MARGINS_SQL = f"""
SELECT ticker, fiscal_year, {_pct('eff_ebitda', 'eff_revenue')} AS ebitda_margin,
  {_pct('operating_profit', 'eff_revenue')} AS operating_margin, {_pct('net_income', 'eff_revenue')} AS net_margin,
  bool_or(ebitda_fallback) OVER (PARTITION BY ticker) AS uses_fallback
FROM ({EFFECTIVE_SQL}) e
"""

EARNINGS_QUALITY_SQL = f"""
SELECT ticker, fiscal_year, {_bn('net_income', 'analytics')} AS net_income_bn,
  {_bn('coalesce(free_cash_flow, operating_cash_flow + capex)', 'analytics')} AS fcf_bn
FROM ({LATEST_ROWS_SQL}) l
"""

_RATIO = f"CASE WHEN eff_ebitda IS NOT NULL AND eff_ebitda <> 0 AND total_debt IS NOT NULL THEN {_r('total_debt / eff_ebitda', 2)} END"

LEVERAGE_SQL = f"""
SELECT ticker, fiscal_year, ratio,
  CASE WHEN ratio IS NULL THEN NULL WHEN ratio < 0 THEN 'negative' WHEN ratio < 1 THEN '0-1' WHEN ratio < 2 THEN '1-2'
       WHEN ratio < 3 THEN '2-3' WHEN ratio < 4 THEN '3-4' ELSE '4+' END AS band
FROM (SELECT ticker, fiscal_year, {_RATIO} AS ratio FROM ({EFFECTIVE_SQL}) e) x
"""

METRIC_COMPARISON_SQL = f"""
SELECT fiscal_year, ticker, 'revenue' AS metric, {_bn('revenue', 'analytics')} AS value FROM ({LATEST_ROWS_SQL}) l
UNION ALL SELECT fiscal_year, ticker, 'net_income', {_bn('net_income', 'analytics')} FROM ({LATEST_ROWS_SQL}) l
UNION ALL SELECT fiscal_year, ticker, 'total_debt', {_bn('total_debt', 'analytics')} FROM ({LATEST_ROWS_SQL}) l
UNION ALL SELECT fiscal_year, ticker, 'eps', eps FROM ({LATEST_ROWS_SQL}) l
"""

_STATIC_MAP = [("revenue", "revenue_bn"), ("ebitda", "ebitda_bn"), ("net_income", "net_income_bn"),
               ("total_assets", "total_assets_bn"), ("total_equity", "total_equity_bn"), ("total_debt", "total_debt_bn"),
               ("cash_and_equivalents", "cash_bn"), ("capex", "capex_bn"), ("eps", "eps")]

STATEMENTS_WITH_FALLBACK_SQL = f"""
SELECT ticker, fiscal_year, 'extracted' AS origin, currency, units, {", ".join(d for d, _ in _STATIC_MAP)}
FROM ({LATEST_ROWS_SQL}) l
UNION ALL
SELECT ticker, CAST(a.year AS BIGINT), 'static', 'KZT', 'billions', {", ".join(f"a.{s}" for _, s in _STATIC_MAP)}
FROM (SELECT ticker, unnest(annual) AS a FROM fundamentals_static
      WHERE ticker NOT IN (SELECT ticker FROM ({LATEST_ROWS_SQL}) l WHERE ticker IS NOT NULL)) f
"""

ANNUAL_SUMMARY_SQL = f"""
WITH s AS ({STATEMENTS_WITH_FALLBACK_SQL}),
ps AS (SELECT ticker, CAST(a.year AS BIGINT) AS fiscal_year, a.dps, a.book_value_ps
       FROM (SELECT ticker, unnest(annual) AS a FROM fundamentals_static) x
       QUALIFY row_number() OVER (PARTITION BY ticker, CAST(a.year AS BIGINT)) = 1)
SELECT s.ticker, s.fiscal_year, {_bn('revenue', 'api')} AS revenue_bn, {_bn('ebitda', 'api')} AS ebitda_bn,
  {_bn('net_income', 'api')} AS net_income_bn, {_bn('total_assets', 'api')} AS total_assets_bn,
  {_bn('total_equity', 'api')} AS total_equity_bn, {_bn('total_debt', 'api')} AS total_debt_bn,
  {_bn('cash_and_equivalents', 'api')} AS cash_bn, {_bn('capex', 'api')} AS capex_bn,
  coalesce(eps, 0.0) AS eps, coalesce(ps.dps, 0.0) AS dps, coalesce(ps.book_value_ps, 0.0) AS book_value_ps
FROM s LEFT JOIN ps USING (ticker, fiscal_year)
"""

BALANCE_CHECK_SQL = f"""
SELECT report_id, extracted_at,
  CASE WHEN total_assets <> 0 AND total_equity <> 0 AND total_liabilities <> 0
       THEN abs(total_assets - (total_equity + total_liabilities)) / total_assets * 100 END AS diff_pct,
  coalesce(CASE WHEN total_assets <> 0 AND total_equity <> 0 AND total_liabilities <> 0
       THEN abs(total_assets - (total_equity + total_liabilities)) / total_assets * 100 > 1.0 END, false) AS flagged
FROM ({STATEMENT_LOAD_SQL}) s
"""

FLOW_LOAD_SQL = f"""
WITH a AS ({_answers('flows')}),
st AS (SELECT DISTINCT report_id FROM ({STATEMENT_LOAD_SQL}) s),
f AS (
  SELECT a.report_id, a.extracted_at, json_extract_string(a.body, '$.currency') AS currency,
         json_extract_string(a.body, '$.units') AS units, CAST(g.i - 1 AS INTEGER) AS pos,
         json_extract(a.body, '$.flows[' || (g.i - 1) || ']') AS f
  FROM a SEMI JOIN st USING (report_id)
  CROSS JOIN LATERAL (SELECT unnest(range(1, CAST(coalesce(json_array_length(a.body, '$.flows'), 0) AS BIGINT) + 1)) AS i) g
  WHERE json_type(a.body, '$.flows') = 'ARRAY'
),
l AS (
  SELECT report_id, extracted_at, currency, units, pos, json_extract_string(f, '$.source') AS source_label,
         json_extract_string(f, '$.target') AS target_label, {_num('f', '$.value')} AS value
  FROM f
)
SELECT l.report_id, c.ticker, c.fiscal_year, l.pos, l.source_label, l.target_label, abs(l.value) AS value, l.currency, l.units,
       l.extracted_at
FROM l JOIN (SELECT report_id, ticker, fiscal_year FROM ({CATALOG_KEYS_SQL}) k) c USING (report_id)
WHERE l.source_label <> '' AND l.target_label <> '' AND l.value IS NOT NULL
"""

FLOW_YEAR_LIST_SQL = f"SELECT DISTINCT ticker, fiscal_year FROM ({FLOW_LOAD_SQL}) f"

STATEMENT_TICKER_LIST_SQL = f"""
SELECT DISTINCT ticker, false AS from_fallback FROM ({STATEMENT_LOAD_SQL}) s
UNION ALL
SELECT DISTINCT ticker, true FROM fundamentals_static WHERE NOT EXISTS (SELECT 1 FROM ({STATEMENT_LOAD_SQL}) s2)
"""

PENDING_REPORTS_SQL = """
SELECT report_id, ticker, fiscal_year, CAST(row_number() OVER (ORDER BY ticker, fiscal_year, report_id) AS INTEGER) AS rank
FROM (SELECT report_id, min(ticker) AS ticker, min(fiscal_year) AS fiscal_year FROM report_index
      GROUP BY report_id HAVING NOT bool_or(coalesce(extracted, false))) p
"""


MARK_EXTRACTED_SQL = f"""
SELECT r.report_id, r.ticker, r.fiscal_year, r.doc_type, r.quarter, r.source_url,
  CASE WHEN d.report_id IS NOT NULL THEN 'reports/' || r.ticker || '/' || r.ticker || '_' || r.fiscal_year || '_annual_ifrs.pdf'
       ELSE r.storage_path END AS storage_path,
  r.filing_date, r.language, d.report_id IS NOT NULL OR r.extracted AS extracted, r.indexed_at
FROM report_index r LEFT JOIN (SELECT DISTINCT report_id FROM ({STATEMENT_LOAD_SQL}) s) d USING (report_id)
"""

MISSING_EBITDA_SQL = f"""
WITH s AS (SELECT DISTINCT report_id, extracted_at, ticker, fiscal_year FROM ({STATEMENT_LOAD_SQL}) x
           WHERE ebitda IS NULL AND operating_profit IS NOT NULL),
p AS (SELECT report_id, max(storage_path) AS storage_path FROM report_index
      WHERE storage_path IS NOT NULL AND storage_path <> '' GROUP BY report_id)
SELECT s.report_id, s.extracted_at, s.ticker, s.fiscal_year, p.storage_path,
  CAST(row_number() OVER (ORDER BY s.ticker, s.fiscal_year, s.report_id, s.extracted_at) AS INTEGER) AS rank
FROM s JOIN p USING (report_id)
"""


def _factor(units: str) -> str:
    first = f"lower(split_part(trim({units}), ' ', 1))"
    return f"CASE {first} WHEN 'thousands' THEN 1e3 WHEN 'millions' THEN 1e6 WHEN 'billions' THEN 1e9 ELSE 1e6 END"


EBITDA_BACKFILL_SQL = f"""
WITH a AS (
  SELECT report_id, {_num('body', '$.ebitda')} AS a_ebitda, {_num('body', '$.depreciation_amortization')} AS a_da,
         json_extract_string(body, '$.units') AS a_units
  FROM ({_answers('ebitda')}) x
  QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY extracted_at DESC, extractor DESC NULLS LAST) = 1
),
j AS (
  SELECT s.report_id, s.extracted_at, s.ebitda, a.report_id IS NOT NULL AS has_answer,
    coalesce(a.a_ebitda * {_factor('a.a_units')} / {_factor('s.units')},
             s.operating_profit + a.a_da * {_factor('a.a_units')} / {_factor('s.units')}) AS new
  FROM ({STATEMENT_LOAD_SQL}) s LEFT JOIN a USING (report_id)
)
SELECT report_id, extracted_at, coalesce(ebitda, CASE WHEN has_answer THEN new END) AS ebitda,
       ebitda IS NULL AND has_answer AND new IS NOT NULL AS filled
FROM j
"""

GROWTH_VS_PROFIT_SQL = f"""
WITH e AS (
  SELECT ticker, fiscal_year, report_id, {_bn('eff_revenue', 'analytics')} AS rev, {_bn('eff_ebitda', 'analytics')} AS ebitda,
         {_bn('total_assets', 'analytics')} AS assets
  FROM ({EFFECTIVE_SQL}) x
),
l AS (SELECT *, lag(rev) OVER (PARTITION BY ticker ORDER BY fiscal_year, report_id) AS prev_rev FROM e),
last AS (SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fiscal_year DESC, report_id DESC) = 1),
o AS (
  SELECT ticker, fiscal_year, {_pct('ebitda', 'rev')} AS ebitda_margin,
    CASE WHEN rev IS NOT NULL AND rev <> 0 AND prev_rev IS NOT NULL AND prev_rev <> 0 THEN {_pct('rev - prev_rev', 'prev_rev')} END AS revenue_growth,
    coalesce(assets, 1.0) AS assets_bn
  FROM last
)
SELECT * FROM o WHERE ebitda_margin IS NOT NULL AND revenue_growth IS NOT NULL
"""

REVENUE_CAGR_SQL = f"""
WITH e AS (
  SELECT ticker, fiscal_year, report_id, coalesce({_bn('eff_revenue', 'analytics')}, 0.0) AS rev FROM ({EFFECTIVE_SQL}) x
),
f AS (SELECT ticker, fiscal_year AS from_year, rev AS first_rev FROM e
      QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fiscal_year, report_id) = 1),
l AS (SELECT ticker, fiscal_year AS to_year, rev AS last_rev FROM e
      QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fiscal_year DESC, report_id DESC) = 1),
n AS (SELECT ticker, count(*) AS n FROM e GROUP BY ticker)
SELECT ticker, from_year, to_year, to_year - from_year AS years,
  {_r('pow(last_rev / first_rev, 1.0 / (to_year - from_year)) * 100 - 100', 1)} AS cagr
FROM f JOIN l USING (ticker) JOIN n USING (ticker)
WHERE n >= 2 AND to_year - from_year > 0 AND first_rev > 0 AND last_rev > 0
"""



def _classify(label: str) -> str:
    whens = " ".join(
        f"WHEN {' OR '.join(f'contains(lower({label}), {chr(39)}{p}{chr(39)})' for p in pats)} THEN '{kind}'"
        for kind, pats in LINE_ITEM_PATTERNS)
    return f"CASE {whens} ELSE 'subtotal' END"


LINE_ITEM_CLASS_SQL = f"""
SELECT label, {_classify('label')} AS kind FROM (
  SELECT source_label AS label FROM ({FLOW_LOAD_SQL}) a UNION SELECT target_label FROM ({FLOW_LOAD_SQL}) b
) x
"""


FLOW_GRAPH_SQL = f"""
WITH f AS (
  SELECT * FROM ({FLOW_LOAD_SQL}) x
  WHERE (report_id, extracted_at) IN (SELECT (report_id, max(extracted_at)) FROM ({FLOW_LOAD_SQL}) y GROUP BY report_id)
),
g AS (
  SELECT ticker, fiscal_year,
    list({{'source': source_label, 'target': target_label, 'value': value}} ORDER BY value DESC, pos, report_id) AS links,
    list(currency ORDER BY value DESC, pos, report_id)[1] AS currency, list(units ORDER BY value DESC, pos, report_id)[1] AS units
  FROM f GROUP BY ticker, fiscal_year
)
SELECT ticker, fiscal_year, links,
  list_distinct_ordered AS nodes, currency, units
FROM (
  SELECT *, (SELECT list(n ORDER BY k) FROM (
      SELECT n, min(k) AS k FROM (SELECT unnest(flatten(list_transform(links, lambda l: [l.source, l.target]))) AS n,
                                         unnest(range(1, 2 * len(links) + 1)) AS k) u GROUP BY n)) AS list_distinct_ordered
  FROM g
) z
"""

ORACLES = {
    "statement_load": STATEMENT_LOAD_SQL,
    "latest_statements": LATEST_STATEMENTS_SQL,
    "amounts_in_billions": AMOUNTS_SQL,
    "effective_metrics": EFFECTIVE_METRICS_SQL,
    "margins": MARGINS_SQL,
    "earnings_quality": EARNINGS_QUALITY_SQL,
    "leverage_matrix": LEVERAGE_SQL,
    "metric_comparison": METRIC_COMPARISON_SQL,
    "statements_with_fallback": STATEMENTS_WITH_FALLBACK_SQL,
    "annual_summary": ANNUAL_SUMMARY_SQL,
    "balance_check": BALANCE_CHECK_SQL,
    "flow_load": FLOW_LOAD_SQL,
    "flow_year_list": FLOW_YEAR_LIST_SQL,
    "statement_ticker_list": STATEMENT_TICKER_LIST_SQL,
    "pending_reports": PENDING_REPORTS_SQL,
    "mark_extracted": MARK_EXTRACTED_SQL,
    "missing_ebitda": MISSING_EBITDA_SQL,
    "ebitda_backfill": EBITDA_BACKFILL_SQL,
    "growth_vs_profit": GROWTH_VS_PROFIT_SQL,
    "revenue_cagr": REVENUE_CAGR_SQL,
    "line_item_class": LINE_ITEM_CLASS_SQL,
    "flow_graph": FLOW_GRAPH_SQL,
}
