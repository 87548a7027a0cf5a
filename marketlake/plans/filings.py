"""Filing jobs: statements and flows from landed answers, catalog upkeep,
work lists and the analytics built on statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import analytics, catalog, filings, flows, prices
from marketlake.plans import layers
from marketlake.session import new_run_folder
from marketlake.sources import schemas, storage


FLOWS = ("report_id string, ticker string, fiscal_year bigint, pos int, source_label string, "
         "target_label string, value double, currency string, units string, extracted_at timestamp")


def _statements(spark: SparkSession, root: str) -> DataFrame:
    return filings.statement_rows(layers.raw(spark, root, "report_index"), layers.raw(spark, root, "model_responses"))


def _latest(spark: SparkSession, root: str) -> DataFrame:
    return filings.latest_statements(_statements(spark, root))


def _flows(spark: SparkSession, root: str) -> DataFrame:
    return filings.flow_rows(layers.raw(spark, root, "report_index"), layers.raw(spark, root, "model_responses"),
                             _statements(spark, root))


def statement_load(spark: SparkSession, root: str) -> DataFrame:
    """Parse statement answers into the statements table (clustered by ticker
    and fiscal year) and write the catalog, marked, as a new snapshot."""
    out = new_run_folder(spark, "statement_load")
    st = _statements(spark, root)
    storage.write_gold(st, f"{out}/fact_financial_statements", mode="append", cluster_by=["ticker", "fiscal_year"])
    stored = storage.read_gold(spark, f"{out}/fact_financial_statements", schemas.FACT_STATEMENTS)
    storage.write_snapshot(filings.mark_extracted(layers.raw(spark, root, "report_index"), stored), f"{out}/dim_financial_reports")
    return stored


def load_filings(spark: SparkSession, warehouse: str, candidates: DataFrame, responses: DataFrame, as_of: str) -> DataFrame:
    """Carry report candidates and landed answers through the catalog into the statements and flows under ``warehouse``.

    Each step builds on what the one before stored and adds only what isn't
    there yet, so a load that was stopped is completed by the next one, and a
    repeated one adds nothing.  Missing EBITDA is filled before a statement is
    stored.  ``balance_issues`` lists the stored statements that don't balance, and
    ``malformed_answers`` counts those that could not be read.
    """
    tables = {name: f"{warehouse}/{name}" for name in ("dim_financial_reports", "fact_financial_statements", "fact_financial_flows", "balance_issues", "malformed_answers")}
    reports = lambda: storage.read_snapshot(spark, tables["dim_financial_reports"], schemas.REPORT_INDEX)
    statements = lambda: storage.read_gold(spark, tables["fact_financial_statements"], schemas.FACT_STATEMENTS)

    storage.write_snapshot(catalog.upsert_reports(reports(), candidates, as_of), tables["dim_financial_reports"])
    found = filings.fill_ebitda(filings.statement_rows(reports(), responses), responses).drop("filled")
    new = found.join(statements().select("report_id", "extracted_at"), ["report_id", "extracted_at"], "left_anti").select(*found.columns)
    storage.write_gold(new, tables["fact_financial_statements"], mode="append", cluster_by=["ticker", "fiscal_year"])

    stored = storage.read_gold(spark, tables["fact_financial_flows"], FLOWS).select("report_id", "extracted_at", "pos")
    links = filings.flow_rows(reports(), responses, statements())
    links = links.join(stored, ["report_id", "extracted_at", "pos"], "left_anti").select(*links.columns)
    storage.write_gold(links, tables["fact_financial_flows"], mode="append", cluster_by=["ticker", "fiscal_year"])

    storage.write_snapshot(filings.mark_extracted(reports(), statements()), tables["dim_financial_reports"])
    storage.write_snapshot(filings.balance_check(statements()).where("flagged"), tables["balance_issues"])
    storage.write_snapshot(filings.malformed_answers(responses), tables["malformed_answers"])
    return statements()


def filings_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Statements of all catalogued reports, after newly listed ones have joined the stored catalog."""
    out = new_run_folder(spark, "filings_refresh")
    storage.write_snapshot(layers.raw(spark, root, "report_index"), f"{out}/dim_financial_reports")
    listed = catalog.filing_candidates(layers.raw(spark, root, "feed_payloads"))
    linked = catalog.issuer_site_reports(layers.raw(spark, root, "site_payloads"), "issuer_page")
    return load_filings(spark, out, catalog.all_candidates(listed, linked), layers.raw(spark, root, "model_responses"), "2027-01-01T00:00:00Z")


def latest_statements(spark: SparkSession, root: str) -> DataFrame:
    return _latest(spark, root).select(
        "report_id", "ticker", "fiscal_year", "quarter", "currency", "units", "revenue", "operating_profit", "ebitda",
        "net_income", "total_assets", "total_equity", "total_debt", "extracted_at",
    )


def flow_load(spark: SparkSession, root: str) -> DataFrame:
    out = new_run_folder(spark, "fact_financial_flows")
    storage.write_gold(_flows(spark, root), out, mode="append", cluster_by=["ticker", "fiscal_year"])
    return storage.read_gold(spark, out, FLOWS)


def mark_extracted(spark: SparkSession, root: str) -> DataFrame:
    out = new_run_folder(spark, "dim_financial_reports")
    storage.write_snapshot(filings.mark_extracted(layers.raw(spark, root, "report_index"), _statements(spark, root)), out)
    return storage.read_snapshot(spark, out, schemas.REPORT_INDEX)


def balance_check(spark: SparkSession, root: str) -> DataFrame:
    return filings.balance_check(_statements(spark, root))


def pending_reports(spark: SparkSession, root: str) -> DataFrame:
    return filings.pending_reports(layers.raw(spark, root, "report_index"))


def missing_ebitda(spark: SparkSession, root: str) -> DataFrame:
    return filings.missing_ebitda(_statements(spark, root), layers.raw(spark, root, "report_index"))


def ebitda_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Fill null EBITDA from landed answers and write the statements as a new snapshot."""
    out = new_run_folder(spark, "statements_ebitda")
    filled = filings.fill_ebitda(_statements(spark, root), layers.raw(spark, root, "model_responses"))
    storage.write_snapshot(filled, out, cluster_by=["ticker", "fiscal_year"])
    return storage.read_snapshot(spark, out, schemas.FACT_STATEMENTS + ", filled boolean").select(
        "report_id", "extracted_at", "ebitda", "filled")


def statement_ticker_list(spark: SparkSession, root: str) -> DataFrame:
    """Tickers with extracted statements, or the static list when there are none."""
    extracted = _statements(spark, root).select("ticker").distinct()
    static = layers.watchlist(spark, root).select("ticker").distinct()
    has_any = extracted.limit(1).count() > 0
    return (extracted if has_any else static).withColumn("from_fallback", F.lit(not has_any))


def amounts_in_billions(spark: SparkSession, root: str) -> DataFrame:
    return analytics.amounts_in_billions(_latest(spark, root))


def effective_metrics(spark: SparkSession, root: str) -> DataFrame:
    return analytics.effective_metrics(_latest(spark, root)).select(
        "report_id", "ticker", "fiscal_year", "eff_revenue", "eff_ebitda", "ebitda_fallback")


def margins(spark: SparkSession, root: str) -> DataFrame:
    return analytics.margins(_latest(spark, root))


def earnings_quality(spark: SparkSession, root: str) -> DataFrame:
    return analytics.earnings_quality(_latest(spark, root))


def leverage_matrix(spark: SparkSession, root: str) -> DataFrame:
    return analytics.leverage(_latest(spark, root))


def growth_vs_profit(spark: SparkSession, root: str) -> DataFrame:
    return analytics.growth_vs_profit(_latest(spark, root))


def revenue_cagr(spark: SparkSession, root: str) -> DataFrame:
    return analytics.revenue_cagr(_latest(spark, root))


def metric_comparison(spark: SparkSession, root: str) -> DataFrame:
    return analytics.metric_comparison(_latest(spark, root), ["revenue", "net_income", "total_debt", "eps"])


def statements_with_fallback(spark: SparkSession, root: str) -> DataFrame:
    return analytics.statements_with_fallback(_latest(spark, root), layers.raw(spark, root, "fundamentals_static"))


def annual_summary(spark: SparkSession, root: str) -> DataFrame:
    static = layers.raw(spark, root, "fundamentals_static")
    return analytics.annual_summary(analytics.statements_with_fallback(_latest(spark, root), static), static)


def valuation(spark: SparkSession, root: str) -> DataFrame:
    static = layers.raw(spark, root, "fundamentals_static")
    summary = analytics.annual_summary(analytics.statements_with_fallback(_latest(spark, root), static), static)
    return analytics.valuation(prices.latest_prices(layers.price_facts(spark, root)), summary, static)


def flow_graph(spark: SparkSession, root: str) -> DataFrame:
    return flows.flow_graph(_flows(spark, root))


def line_item_class(spark: SparkSession, root: str) -> DataFrame:
    return flows.line_item_classes(_flows(spark, root))


def minor_flow_collapse(spark: SparkSession, root: str) -> DataFrame:
    return flows.collapse_minor_flows(flows.flow_graph(_flows(spark, root)))


def flow_totals(spark: SparkSession, root: str) -> DataFrame:
    return flows.flow_totals(flows.flow_graph(_flows(spark, root)))


def flow_shares(spark: SparkSession, root: str) -> DataFrame:
    return flows.flow_shares(flows.flow_graph(_flows(spark, root)))


def flow_year_list(spark: SparkSession, root: str) -> DataFrame:
    return flows.flow_years(_flows(spark, root))
