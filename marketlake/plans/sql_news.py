"""Reference SQL (DuckDB dialect) for tagging, language detection, the silver and gold news
loads and the news queries."""

from marketlake.plans.sql_macro import MACRO_FACTS_SQL
from marketlake.plans.sql_prices import PRICE_FACTS_SQL, PRICE_MOVE_SQL

LANDED_LINES_SQL = "SELECT DISTINCT ON (seq) * FROM news_raw ORDER BY seq"


def _tags_sql(rows: str, title: str, source: str, source_type: str) -> str:
    """Tag columns of ``rows`` (which carry ``seq``) from the lexicon table."""
    return f"""
WITH r AS ({rows}),
t AS (SELECT seq, lower(coalesce({title}, '')) AS t,
             lower(coalesce({title}, '') || ' ' || coalesce({source}, '')) AS ts,
             coalesce(nullif({source_type}, ''), 'news') = 'legal' AS is_legal
      FROM r),
lex AS (SELECT kind, lower(keyword) AS kw, label, weight FROM lexicon_terms WHERE keyword IS NOT NULL AND keyword <> ''),
hits AS (
  SELECT t.seq, lex.kind, lex.label, lex.weight FROM t JOIN lex
    ON (lex.kind = 'authority' AND contains(t.ts, lex.kw)) OR (lex.kind <> 'authority' AND contains(t.t, lex.kw))
),
agg AS (
  SELECT seq,
    string_agg(DISTINCT label, ',' ORDER BY label) FILTER (WHERE kind = 'company' AND label IS NOT NULL) AS companies,
    string_agg(DISTINCT label, ',' ORDER BY label) FILTER (WHERE kind = 'sector' AND label IS NOT NULL) AS sectors,
    string_agg(DISTINCT label, ',' ORDER BY label) FILTER (WHERE kind = 'country' AND label IS NOT NULL) AS countries,
    string_agg(DISTINCT label, ',' ORDER BY label) FILTER (WHERE kind = 'topic' AND label IS NOT NULL) AS topics,
    bool_or(kind = 'positive' AND label IS NOT NULL) AS pos, bool_or(kind = 'negative' AND label IS NOT NULL) AS neg,
    max(weight) FILTER (WHERE kind = 'authority') AS w
  FROM hits GROUP BY seq
)
SELECT t.seq, coalesce(companies, '') AS companies, coalesce(sectors, '') AS sectors, coalesce(countries, '') AS countries,
  coalesce(topics, '') AS topics,
  CASE WHEN pos AND neg THEN 'mixed' WHEN pos THEN 'positive' WHEN neg THEN 'negative' ELSE 'unknown' END AS impact,
  CAST(greatest(1, CASE WHEN t.is_legal THEN 2 ELSE 1 END, coalesce(w, 0)) AS INTEGER) AS weight,
  t.is_legal,
  CASE WHEN coalesce(companies, '') <> '' THEN 'company' WHEN coalesce(sectors, '') <> '' THEN 'sector'
       WHEN coalesce(countries, '') <> '' THEN 'country' ELSE 'general' END AS category
FROM t LEFT JOIN agg USING (seq)
"""


NEWS_TAGGING_SQL = _tags_sql(LANDED_LINES_SQL, "title", "source", "source_type")

TITLE_LANGUAGE_SQL = rf"""
SELECT seq,
  CASE WHEN title IS NULL OR length(title) = 0 THEN 'ru'
       WHEN length(regexp_replace(title, '[^\x{{0400}}-\x{{04FF}}]', '', 'g')) > 0.2 * length(title) THEN 'ru'
       ELSE 'en' END AS lang
FROM ({LANDED_LINES_SQL}) r
"""

PUB_DATE_SQL = r"""coalesce(
    try_strptime(trim(pub_date), '%Y-%m-%dT%H:%M:%S%z'),
    try_strptime(regexp_replace(trim(pub_date), '^[A-Za-z]{3},\s*', ''), '%d %b %Y %H:%M:%S %z'),
    CASE WHEN regexp_full_match(trim(pub_date), '\d{4}-\d{2}-\d{2}')
         THEN try_strptime(trim(pub_date) || 'T00:00:00+00:00', '%Y-%m-%dT%H:%M:%S%z') END,
    TIMESTAMPTZ '2027-01-01 00:00:00+00:00')"""

SILVER_NEWS_SQL = f"""
WITH base AS (
  SELECT * FROM news_raw WHERE article_id IS NOT NULL AND article_id <> '' AND title IS NOT NULL
),
tags AS ({_tags_sql("SELECT * FROM base", "title", "source", "source_type")}),
n AS (
  SELECT b.seq, b.feed, b.source AS raw_source, b.source_type AS raw_source_type, b.article_id, coalesce(b.source, b.feed) AS source,
    coalesce(b.source_type, CASE WHEN b.feed = 'zakon_portal' THEN 'legal' ELSE 'news' END) AS source_type,
    b.title, coalesce(b.url, b.link) AS url,
    CAST(timezone('UTC', {PUB_DATE_SQL}) AS TIMESTAMP) AS pub_date,
    coalesce(b.language, 'ru') AS language, substr(b.description, 1, 500) AS description,
    CAST(try_strptime(b.run_date, '%Y-%m-%d') AS DATE) AS run_date
  FROM base b
)
SELECT n.article_id, n.source, n.source_type, n.title, n.url, n.pub_date, n.language, tags.companies, tags.sectors,
  tags.countries, tags.topics, tags.impact, tags.weight, tags.is_legal, tags.category, n.description, n.run_date
FROM n JOIN tags USING (seq)
QUALIFY row_number() OVER (PARTITION BY n.article_id, n.run_date ORDER BY n.seq DESC, n.feed ASC NULLS LAST,
  n.raw_source ASC NULLS LAST, n.raw_source_type ASC NULLS LAST, n.title ASC NULLS LAST, n.url ASC NULLS LAST,
  n.pub_date ASC NULLS LAST, n.language ASC NULLS LAST, n.description ASC NULLS LAST) = 1
"""

BRONZE_HISTORY_SQL = """
SELECT 'bars_raw' AS dataset, run_date, count(*) AS rows FROM bars_raw GROUP BY run_date
UNION ALL SELECT 'news_raw', run_date, count(*) FROM news_raw GROUP BY run_date
UNION ALL SELECT 'company_snapshots', run_date, count(*) FROM company_snapshots GROUP BY run_date
UNION ALL SELECT 'macro_raw', run_date, count(*) FROM macro_raw GROUP BY run_date
"""

OWNERSHIP_ONE_HOP_SQL = """
WITH e AS (
  SELECT from_id AS entity_id, 'holds' AS direction, to_id AS other_id, stake, label, since FROM owner_stakes
  UNION ALL
  SELECT to_id, 'owned_by', from_id, stake, label, since FROM owner_stakes
)
SELECT e.entity_id, e.direction, e.other_id, o.name AS other_name, o.type AS other_type, o.ticker AS other_ticker,
       e.stake, e.label, e.since
FROM e LEFT JOIN owner_entities o ON o.id = e.other_id
"""

OWNERSHIP_EFFECTIVE_SQL = """
WITH RECURSIVE edges AS (
  SELECT from_id AS src, to_id AS dst, sum(stake) / 100.0 AS w FROM owner_stakes
  WHERE stake IS NOT NULL AND from_id <> to_id GROUP BY from_id, to_id
),
paths(owner_id, node, visited, product, hops) AS (
  SELECT src, dst, [src, dst], w, 1 FROM edges
  UNION ALL
  SELECT p.owner_id, e.dst, list_append(p.visited, e.dst), p.product * e.w, p.hops + 1
  FROM paths p JOIN edges e ON e.src = p.node
  WHERE NOT list_contains(p.visited, e.dst)
)
SELECT owner_id, node AS owned_id, sum(product) * 100 AS effective_pct, CAST(min(hops) AS INTEGER) AS min_hops
FROM paths WHERE owner_id <> node GROUP BY owner_id, node
"""


GOLD_NEWS_SQL = f"""
WITH RECURSIVE s AS (
  SELECT *, CAST(pub_date AS DATE) AS p, row_number() OVER (PARTITION BY article_id ORDER BY run_date) AS rn
  FROM ({SILVER_NEWS_SQL}) x WHERE run_date IS NOT NULL
),
fold(article_id, rn, mx, taken) AS (
  SELECT article_id, rn, p, true FROM s WHERE rn = 1
  UNION ALL
  SELECT s.article_id, s.rn,
    CASE WHEN f.mx IS NULL OR f.mx < s.run_date - 14 THEN greatest(f.mx, s.p) ELSE f.mx END,
    f.mx IS NULL OR f.mx < s.run_date - 14
  FROM fold f JOIN s ON s.article_id = f.article_id AND s.rn = f.rn + 1
)
SELECT article_id, source, source_type, title, url, pub_date, language, companies, sectors, countries, topics, impact,
       weight, is_legal, category, description, run_date
FROM s JOIN fold USING (article_id, rn) WHERE taken
"""

NEWS_SEARCH_SQL = f"""
SELECT article_id, pub_date, title, source, url, companies, topics, impact, run_date FROM ({GOLD_NEWS_SQL}) g
WHERE contains(companies, 'DLNM') AND contains(topics, 'earnings')
  AND CAST(pub_date AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2026-12-31'
QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY pub_date DESC NULLS LAST, run_date DESC NULLS LAST) = 1
"""

BRIEFING_SELECTION_SQL = f"""
SELECT CAST(row_number() OVER w AS INTEGER) AS rank, article_id, title, source, impact, url, weight, pub_date
FROM (
  SELECT * FROM ({GOLD_NEWS_SQL}) g WHERE CAST(pub_date AS DATE) >= DATE '2026-12-29'
  QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY pub_date DESC NULLS LAST, run_date DESC NULLS LAST) = 1
) d
WINDOW w AS (ORDER BY CASE WHEN impact IN ('positive', 'negative') THEN 0 ELSE 1 END, weight DESC NULLS LAST,
                      pub_date DESC NULLS LAST, article_id)
QUALIFY row_number() OVER w <= 35
"""

BRIEFING_CONTEXT_SQL = f"""
SELECT coalesce(string_agg('[' || (rank - 1) || '] [' || coalesce(source, '') || '] ' || coalesce(title, '') || ' (impact: '
         || CASE WHEN impact IS NULL OR impact = '' THEN 'neutral' ELSE impact END || ')', chr(10) ORDER BY rank), '') AS context,
       CAST(count(*) AS INTEGER) AS article_count
FROM ({BRIEFING_SELECTION_SQL}) s
"""

NEWS_AROUND_SQL = f"""
WITH facts AS ({PRICE_FACTS_SQL}),
req AS (
  SELECT t.ticker, CAST(r.d AS DATE) AS date
  FROM (SELECT DISTINCT ticker FROM facts) t
  CROSS JOIN range(TIMESTAMP '2026-12-01', TIMESTAMP '2027-01-01', INTERVAL 1 DAY) r(d)
),
g AS ({GOLD_NEWS_SQL})
SELECT r.ticker, r.date, CAST(row_number() OVER w AS INTEGER) AS rank, g.article_id, g.pub_date, g.title, g.source, g.impact
FROM req r JOIN g ON contains(g.companies, r.ticker) AND CAST(g.pub_date AS DATE) BETWEEN r.date - 3 AND r.date + 3
WINDOW w AS (PARTITION BY r.ticker, r.date ORDER BY g.pub_date DESC NULLS LAST, g.article_id, g.run_date)
QUALIFY row_number() OVER w <= 20
"""

CAUSALITY_VIEW_SQL = f"""
WITH m AS ({PRICE_MOVE_SQL}), a AS ({NEWS_AROUND_SQL}), mf AS ({MACRO_FACTS_SQL})
SELECT m.ticker, m.date, m.bar_date, m.close, m.prev_close, m.change_pct,
  coalesce((SELECT list({{'rank': a.rank, 'article_id': a.article_id, 'title': a.title, 'pub_date': a.pub_date, 'impact': a.impact}}
                        ORDER BY a.rank) FROM a WHERE a.ticker = m.ticker AND a.date = m.date), []) AS news,
  coalesce((SELECT list({{'indicator_name': mf.indicator_name, 'country_code': mf.country_code, 'value': mf.value}}
                        ORDER BY mf.indicator_name, mf.country_code) FROM mf WHERE mf.year = year(m.date)), []) AS macro
FROM m
"""

BRIEFING_RESOLVE_SQL = rf"""
WITH resp AS (
  SELECT CAST(substr(report_id, 10, 10) AS DATE) AS briefing_date,
    CASE WHEN starts_with(t, '```')
         THEN regexp_replace(regexp_replace(split_part(t, '```', 2), '^json', ''), '^\s+|\s+$', '', 'g') ELSE t END AS body
  FROM (SELECT *, regexp_replace(text, '^\s+|\s+$', '', 'g') AS t FROM model_responses
        WHERE kind = 'briefing' AND regexp_full_match(report_id, 'briefing-\d{{4}}-\d{{2}}-\d{{2}}')) x
),
r AS (SELECT *, coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false) AS ok FROM resp),
arts AS (
  SELECT * FROM ({GOLD_NEWS_SQL}) g
  QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY pub_date DESC NULLS LAST, run_date DESC NULLS LAST) = 1
),
sel AS (
  SELECT d.briefing_date, a.url, a.source,
    row_number() OVER (PARTITION BY d.briefing_date ORDER BY CASE WHEN a.impact IN ('positive', 'negative') THEN 0 ELSE 1 END,
                       a.weight DESC NULLS LAST, a.pub_date DESC NULLS LAST, a.article_id) AS rank
  FROM (SELECT DISTINCT briefing_date FROM r) d JOIN arts a ON CAST(a.pub_date AS DATE) >= d.briefing_date - 2
  QUALIFY rank <= 35
),
cnt AS (SELECT briefing_date, CAST(count(*) AS INTEGER) AS article_count FROM sel GROUP BY briefing_date),
b AS (
  SELECT r.briefing_date, json_extract_string(r.body, '$.headline') AS headline, s.section, CAST(g.i AS INTEGER) AS pos,
    json_extract(r.body, '$.' || s.section || '_bullets[' || g.i || ']') AS bullet
  FROM r CROSS JOIN (VALUES ('kz'), ('world')) s(section)
  CROSS JOIN LATERAL (SELECT unnest(range(0, CASE WHEN json_type(r.body, '$.' || s.section || '_bullets') = 'ARRAY'
                      THEN CAST(json_array_length(r.body, '$.' || s.section || '_bullets') AS BIGINT) ELSE 0 END)) AS i) g
  WHERE r.ok
),
bb AS (
  SELECT b.*, json_extract_string(bullet, '$.text') AS text,
    CASE WHEN json_type(bullet, '$.ref') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(bullet, '$.ref') AS BIGINT) END AS ref,
    coalesce(c.article_count, 0) AS article_count
  FROM b LEFT JOIN cnt c USING (briefing_date)
)
SELECT bb.briefing_date, bb.headline, bb.section, bb.pos, bb.text, bb.ref,
  CASE WHEN bb.ref >= 0 AND bb.ref < bb.article_count THEN s.url ELSE '' END AS url,
  CASE WHEN bb.ref >= 0 AND bb.ref < bb.article_count THEN s.source ELSE '' END AS source,
  bb.article_count, CAST(NULL AS VARCHAR) AS error
FROM bb LEFT JOIN sel s ON s.briefing_date = bb.briefing_date AND s.rank = bb.ref + 1
UNION ALL
SELECT r.briefing_date, '', NULL, NULL, NULL, NULL, '', '', coalesce(c.article_count, 0), 'invalid response'
FROM r LEFT JOIN cnt c USING (briefing_date) WHERE NOT r.ok
"""

CHANNEL_SQL = rf"""
WITH m AS (
  SELECT seq, run_date, json_extract_string(body, '$.channel') AS channel, json_extract_string(body, '$.id') AS id,
    try_strptime(json_extract_string(body, '$.date'), '%Y-%m-%dT%H:%M:%S%z') AS ts, json_extract_string(body, '$.message') AS message
  FROM feed_payloads WHERE source = 'channel_message' AND json_valid(body)
),
a AS (
  SELECT *, 'https://msg.example/' || channel || '/' || id AS url FROM m
  WHERE message IS NOT NULL AND regexp_replace(message, '\s', '', 'g') <> ''
)
SELECT md5(url) AS article_id, channel AS source, 'news' AS source_type, substr(message, 1, 200) AS title, url,
  strftime(timezone('UTC', ts) + INTERVAL 5 HOUR, '%Y-%m-%dT%H:%M:%S') || '+05:00' AS pub_date,
  CASE WHEN length(message) = 0 THEN 'ru'
       WHEN length(regexp_replace(message, '[^\x{{0400}}-\x{{04FF}}]', '', 'g')) > 0.2 * length(message) THEN 'ru' ELSE 'en' END AS language,
  substr(message, 1, 500) AS description, run_date
FROM a
QUALIFY row_number() OVER (PARTITION BY md5(url) ORDER BY seq DESC) = 1
"""

ORACLES = {
    "bronze_history_scan": BRONZE_HISTORY_SQL,
    "ownership_one_hop": OWNERSHIP_ONE_HOP_SQL,
    "ownership_effective_stakes": OWNERSHIP_EFFECTIVE_SQL,
}
