"""Declared schemas (DDL text) of the landed inputs and of the tables this library writes.

Every read names its schema, so no file is scanned twice for inference and a
drifting input fails loudly instead of silently changing types.
"""

from pyspark.sql.types import StructType


def struct(ddl: str) -> StructType:
    """The ``StructType`` of a DDL schema text (needs an active session)."""
    return StructType.fromDDL(ddl)

BARS_RAW = (
    "feed string, ticker string, date string, open double, high double, low double, close double, "
    "adj_close double, volume double, currency string, exchange string, run_date string, seq bigint"
)
NEWS_RAW = (
    "feed string, article_id string, source string, source_type string, ticker string, title string, "
    "link string, url string, pub_date string, description string, language string, doc_type string, "
    "is_new boolean, run_date string, seq bigint"
)
COMPANY_SNAPSHOTS = (
    "symbol string, shortName string, sector string, industry string, country string, marketCap bigint, "
    "currency string, run_date string"
)
MACRO_RAW = (
    "country string, indicator_code string, indicator_name string, date string, value double, "
    "run_date string, source string"
)
FEED_PAYLOADS = (
    "source string, url string, run_date date, seq bigint, context map<string,string>, body string"
)
REPORT_INDEX = (
    "report_id string, ticker string, fiscal_year bigint, doc_type string, quarter bigint, source_url string, "
    "storage_path string, filing_date date, language string, extracted boolean, indexed_at timestamp"
)
MODEL_RESPONSES = (
    "report_id string, kind string, text string, extracted_at timestamp, extractor string"
)
FUNDAMENTALS_STATIC = (
    "ticker string, description string, exchange string, shares_outstanding bigint, market_position string, "
    "sector_kpis map<string,double>, annual array<struct<year:int, revenue_bn:double, ebitda_bn:double, "
    "net_income_bn:double, total_assets_bn:double, total_equity_bn:double, total_debt_bn:double, cash_bn:double, "
    "capex_bn:double, eps:double, book_value_ps:double, dps:double>>"
)
MAP_LAYERS = ("layer string, body string")
OWNER_ENTITIES = (
    "id string, name string, short_name string, type string, ticker string, sector string, country string, "
    "description string, website string, founded int"
)
OWNER_STAKES = ("from_id string, to_id string, stake double, label string, since int, note string")
LEXICON_TERMS = ("kind string, keyword string, label string, weight int")

LANDED = {
    "bars_raw": BARS_RAW,
    "news_raw": NEWS_RAW,
    "company_snapshots": COMPANY_SNAPSHOTS,
    "macro_raw": MACRO_RAW,
    "feed_payloads": FEED_PAYLOADS,
    "site_payloads": FEED_PAYLOADS,
    "report_index": REPORT_INDEX,
    "model_responses": MODEL_RESPONSES,
    "fundamentals_static": FUNDAMENTALS_STATIC,
    "map_layers": MAP_LAYERS,
    "owner_entities": OWNER_ENTITIES,
    "owner_stakes": OWNER_STAKES,
    "lexicon_terms": LEXICON_TERMS,
}

# Silver tables.
SILVER_PRICES = (
    "date date, ticker string, open float, high float, low float, close float, volume bigint, currency string, run_date date"
)
SILVER_COMPANIES = (
    "ticker string, shortName string, sector string, industry string, country string, marketCap bigint, "
    "currency string, run_date date"
)
SILVER_MACRO = (
    "country string, indicator_code string, indicator_name string, date string, value float, run_date date, "
    "source string, year int"
)
NEWS_COLUMNS = [
    "article_id", "source", "source_type", "title", "url", "pub_date", "language", "companies", "sectors",
    "countries", "topics", "impact", "weight", "is_legal", "category", "description", "run_date",
]
SILVER_NEWS = (
    "article_id string, source string, source_type string, title string, url string, pub_date timestamp, "
    "language string, companies string, sectors string, countries string, topics string, impact string, "
    "weight int, is_legal boolean, category string, description string, run_date date"
)

# Gold tables.
DIM_DATE = (
    "date_key int, date date, year int, quarter int, month int, week int, day_of_week int, is_weekend boolean"
)
DIM_COUNTRY = ("country string, country_name string")
DIM_COMPANY = (
    "company_key bigint, ticker string, shortName string, sector string, industry string, country string, "
    "marketCap bigint, currency string, valid_from date, valid_to date, is_current boolean"
)
FACT_PRICES = (
    "date_key int, ticker string, open float, high float, low float, close float, volume bigint, currency string, run_date date"
)
FACT_MACRO = ("country_code string, indicator_name string, year int, value float, run_date date")

STATEMENT_METRICS = [
    "revenue", "gross_profit", "operating_profit", "ebitda", "net_income", "eps", "total_assets",
    "total_liabilities", "total_equity", "total_debt", "cash_and_equivalents", "current_assets",
    "current_liabilities", "operating_cash_flow", "investing_cash_flow", "financing_cash_flow", "capex",
    "free_cash_flow", "net_interest_income", "loan_portfolio", "deposits", "npl_ratio", "capital_adequacy_ratio",
]
FACT_STATEMENTS = (
    "report_id string, ticker string, fiscal_year bigint, quarter bigint, currency string, units string, "
    + ", ".join(f"{m} double" for m in STATEMENT_METRICS)
    + ", extracted_at timestamp, extractor string"
)
FACT_FLOWS = (
    "report_id string, ticker string, fiscal_year bigint, pos int, source_label string, target_label string, "
    "value double, currency string, units string, extracted_at timestamp"
)
