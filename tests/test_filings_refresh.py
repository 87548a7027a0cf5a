"""The chained filings load: what is stored, what a repeated load adds, and what each candidate changes."""

import datetime as dt

from marketlake.operators import catalog
from marketlake.plans import filings
from marketlake.sources import schemas, storage

AT = dt.datetime(2026, 5, 1)

# Answers made up for the test, one of them cut off.
ANSWERS = [
    ("old", "statement", '{"units": "millions", "operating_profit": 5, "total_assets": 100, "total_equity": 10, "total_liabilities": 20}'),
    ("new", "statement", '{"units": "millions", "revenue": 7}'), ("site", "statement", '{"revenue": 8}'), ("nowhere", "statement", '{"revenue": 9}'),
    ("old", "ebitda", '{"ebitda": 6, "units": "millions"}'), ("old", "flows", '{"flows": [{"source": "a", "target": "b", "value": 3}]}'), ("new", "statement", '{"revenue": '),
]


def test_load_filings(spark, tmp_path):
    out = str(tmp_path)
    index = spark.createDataFrame([("old", "AAAA", 2024, "annual_ifrs", None, "u", None, None, "ru", False, AT)], schemas.REPORT_INDEX)
    storage.write_snapshot(index, f"{out}/dim_financial_reports")
    listed = spark.createDataFrame([(i, "BBBB", 2025, "listed", dt.date(2026, 1, 1), "en") for i in ("new", "old")], "report_id string, ticker string, fiscal_year long, source_url string, filing_date date, language string")
    linked = spark.createDataFrame([("site", "CCCC", 2023, "linked"), ("new", "ZZZZ", 2023, "linked")], "report_id string, ticker string, fiscal_year long, source_url string")
    answers = spark.createDataFrame([(*a, AT, "m") for a in ANSWERS], "report_id string, kind string, text string, extracted_at timestamp, extractor string")
    some = answers.where("report_id <> 'site'")
    load = lambda landed: {r.report_id: (r.ticker, r.fiscal_year, r.revenue, r.ebitda) for r in filings.load_filings(spark, out, catalog.all_candidates(listed, linked), landed, "2027-01-01T00:00:00Z").collect()}
    first = {"old": ("AAAA", 2024, None, 6.0), "new": ("BBBB", 2025, 7.0, None)}
    assert load(some) == first
    assert load(answers) == first | {"site": ("CCCC", 2023, 8.0, None)}
    assert load(answers) == first | {"site": ("CCCC", 2023, 8.0, None)}
    count = lambda table, schema: storage.read_gold(spark, f"{out}/{table}", schema).count()
    assert (count("fact_financial_statements", schemas.FACT_STATEMENTS), count("fact_financial_flows", filings.FLOWS)) == (3, 1)
    reports = storage.read_snapshot(spark, f"{out}/dim_financial_reports", schemas.REPORT_INDEX).collect()
    assert sorted((r.report_id, r.extracted, r.storage_path is not None) for r in reports) == [(i, True, True) for i in ("new", "old", "site")]
    issues = storage.read_snapshot(spark, f"{out}/balance_issues", "report_id string, extracted_at timestamp, diff_pct double, flagged boolean").collect()
    assert [r.report_id for r in issues] == ["old"]
    assert [tuple(r) for r in storage.read_snapshot(spark, f"{out}/malformed_answers", "kind string, answers long").collect()] == [("statement", 1)]
