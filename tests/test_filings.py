"""Statements, flows and analytics: parsing, thresholds and zero/null cases."""

import datetime as dt
import json

from pyspark.sql import functions as F

from marketlake.functions.lineitems import OTHER_EXPENSES_LABEL
from marketlake.operators import catalog, filings, flows
from marketlake.sources import schemas

T = dt.datetime(2026, 1, 1)


def answers(spark, rows):
    # Model answers made up for the test: (report_id, kind, text).
    return spark.createDataFrame([(r, k, t, T, "x") for r, k, t in rows], schemas.MODEL_RESPONSES)


def catalog_rows(spark, rows):
    return spark.createDataFrame(
        [(r, t, y, "annual_ifrs", None, "u", p, dt.date(2025, 1, 1), "ru", False, T) for r, t, y, p in rows], schemas.REPORT_INDEX)


def test_statement_parsing(spark):
    resp = answers(spark, [
        ("r1", "statement", "```json\n" + json.dumps({"units": "millions", "revenue": 100, "ebitda": "12"}) + "\n```"),
        ("r2", "statement", json.dumps({"units": "millions", "revenue": None})),
        ("r3", "statement", '{"revenue": 5'),
        ("r4", "statement", None),
    ])
    cat = catalog_rows(spark, [("r1", "AAAA", 2024, None), ("r2", "AAAA", 2023, None), ("r3", "BBBB", 2024, None)])
    rows = filings.statement_rows(cat, resp).collect()
    assert [(r.report_id, r.revenue, r.ebitda) for r in rows] == [("r1", 100.0, None)]


def test_flows_need_ends_and_number(spark):
    fl = {"currency": "KZT", "units": None, "flows": [
        {"source": "Revenue", "target": "Cost", "value": -5}, {"source": "", "target": "X", "value": 1},
        {"source": "A", "target": "B", "value": None}, {"source": "A", "target": "B", "value": "3"}]}
    resp = answers(spark, [("r1", "statement", '{"revenue": 1}'), ("r1", "flows", json.dumps(fl)), ("r2", "flows", json.dumps(fl))])
    cat = catalog_rows(spark, [("r1", "AAAA", 2024, None), ("r2", "AAAA", 2023, None)])
    st = filings.statement_rows(cat, resp)
    got = filings.flow_rows(cat, resp, st).collect()
    assert [(r.report_id, r.pos, r.value) for r in got] == [("r1", 0, 5.0)]


def test_balance_check_and_ebitda_fill(spark):
    df = spark.createDataFrame([("a", 1000.0, 500.0, 495.0), ("b", 1000.0, 500.0, 480.0), ("c", 1000.0, 0.0, 980.0)],
                               "report_id string, total_assets double, total_equity double, total_liabilities double")
    got = {r.report_id: r.flagged for r in filings.balance_check(df.withColumn("extracted_at", F.lit(T))).collect()}
    assert got == {"a": False, "b": True, "c": False}
    st = spark.createDataFrame([("a", "millions", 100.0, None), ("b", "millions", 1.0, 7.0)],
                               "report_id string, units string, operating_profit double, ebitda double")
    resp = answers(spark, [("a", "ebitda", json.dumps({"ebitda": None, "depreciation_amortization": 20000, "units": "thousands"})),
                           ("b", "ebitda", json.dumps({"ebitda": 99}))])
    got = {r.report_id: (r.ebitda, r.filled) for r in filings.fill_ebitda(st, resp).collect()}
    assert got == {"a": (120.0, True), "b": (7.0, False)}


def latest(spark, rows):
    cols = ["report_id", "ticker", "fiscal_year", "units", "revenue", "net_interest_income", "operating_profit", "ebitda",
            "net_income", "total_debt", "total_assets"]
    return spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == 'fiscal_year' else ('string' if c in ('report_id', 'ticker', 'units') else 'double')}" for c in cols))


def graph(spark, links):
    rows = [("r", "AAAA", 2024, i, s, t, v, "KZT", "millions", T) for i, (s, t, v) in enumerate(links)]
    return flows.flow_graph(spark.createDataFrame(rows, schemas.FACT_FLOWS))


def test_collapse_small_sink_links(spark):
    g = graph(spark, [("Revenue", "A", 90.0), ("Revenue", "B", 6.0), ("Revenue", "C", 3.0), ("Revenue", "D", 1.0),
                      ("X", "Y", 97.0), ("X", "Z", 3.0)])
    out = sorted((r.source, r.target, r.value) for r in flows.collapse_minor_flows(g).collect())
    assert out == [("Revenue", "A", 90.0), ("Revenue", "B", 6.0), ("Revenue", OTHER_EXPENSES_LABEL, 4.0), ("X", "Y", 97.0), ("X", "Z", 3.0)]


def test_flow_graph_order_and_totals(spark):
    g = graph(spark, [("Revenue", "Cost of sales", 60.0), ("Revenue", "Net profit", 40.0), ("Net profit", "Dividends", 10.0)])
    row = g.first()
    assert row.nodes == ["Revenue", "Cost of sales", "Net profit", "Dividends"]
    t = flows.flow_totals(g).first()
    assert (t.revenue, t.net_income, t.costs, t.net_margin) == (100.0, 40.0, 60.0, 40.0)


def test_fiscal_year_rule(spark):
    df = spark.createDataFrame([("отчет за 2025 год", dt.date(2025, 6, 30)), ("отчет за 2025 год", dt.date(2025, 7, 1)), ("x12025", dt.date(2025, 1, 1))],
                               "n string, d date")
    assert [r[0] for r in df.select(catalog.fiscal_year(F.col("n"), F.col("d"))).collect()] == [2024, 2025, None]
