"""Price studies and the archive audit on small tables with results worked out by hand."""

import statistics

import pytest

from marketlake.operators import catalog, prices, studies

BARS = [("AAAA", f"2026-01-0{d}", c, "KZT") for d, c in [(1, 100.0), (2, 110.0), (5, 99.0), (6, 99.0), (7, 0.0), (8, 50.0), (9, 132.0)]]
BARS += [("BBBB", "2026-01-01", 10.0, "KZT"), ("BBBB", "2026-01-02", 12.0, "KZT"), ("BBBB", "2026-01-05", 12.0, "USD")]


def bars(spark):
    return spark.createDataFrame(BARS, "ticker string, date string, close float, currency string").selectExpr("ticker", "cast(date as date) as date", "close", "currency")


def test_sector_index(spark):
    versions = [("AAAA", "oil", 300, "2026-01-01", "2026-01-05"), ("AAAA", "oil", None, "2026-01-05", "2026-01-06"), ("AAAA", "ore", 1, "2026-01-06", None), ("BBBB", "oil", 100, "2025-12-01", None)]
    companies = spark.createDataFrame(versions, "ticker string, sector string, marketCap long, valid_from string, valid_to string")
    companies = companies.selectExpr("ticker", "sector", "marketCap", "'KZT' as currency", "cast(valid_from as date) as valid_from", "cast(valid_to as date) as valid_to")
    got = {(str(r.date)[-1], r.sector): (r.members, r.ret, r.level) for r in studies.sector_index(bars(spark), companies).collect()}
    assert got == {
        ("2", "oil"): (2, pytest.approx(0.125), pytest.approx(112.5)),
        ("5", "oil"): (1, pytest.approx(-0.1), pytest.approx(101.25)),
        ("7", "ore"): (1, -1.0, 0.0),
        ("9", "ore"): (1, pytest.approx(1.64), 0.0),
    }


def test_price_risk(spark):
    companies = spark.createDataFrame([("AAAA", "oil", 1, "KZT"), ("BBBB", "oil", 3, "KZT")], "ticker string, sector string, marketCap long, currency string")
    companies = companies.selectExpr("*", "date'2025-01-01' as valid_from", "cast(null as date) as valid_to")
    rows = [("AAAA", "2025-12-30", 100.0), ("AAAA", "2025-12-31", 80.0), ("AAAA", "2026-01-02", 88.0), ("AAAA", "2026-01-05", 66.0), ("AAAA", "2026-01-06", 99.0),
            ("BBBB", "2026-01-02", 10.0), ("BBBB", "2026-01-05", 11.0), ("BBBB", "2026-01-06", 0.0)]
    bars = spark.createDataFrame(rows, "ticker string, date string, close double").selectExpr("ticker", "cast(date as date) as date", "close", "'KZT' as currency")
    got = {(r.ticker, r.year): r for r in studies.price_risk(bars, companies).collect()}
    assert set(got) == {("AAAA", 2025), ("AAAA", 2026), ("BBBB", 2026)}
    first, second, other = got["AAAA", 2025], got["AAAA", 2026], got["BBBB", 2026]
    assert (first.bars, first.volatility, first.max_drawdown, first.beta) == (2, None, pytest.approx(0.2), None)
    own, index = [0.1, -0.25, 0.5], [0.1, (-0.25 + 3 * 0.1) / 4, (0.5 - 3) / 4]
    assert (second.bars, second.max_drawdown) == (3, pytest.approx(0.25))
    assert second.volatility == pytest.approx(statistics.stdev(own) * 252**0.5)
    assert second.beta == pytest.approx(statistics.covariance(own, index) / statistics.variance(index))
    assert (other.bars, other.max_drawdown) == (3, None)
    assert other.beta == pytest.approx((0.1 + 1) / (index[1] - index[2]))


def test_price_gaps(spark):
    rows = [("f", "AAAA", d) for d in (1, 2, 2, 6, 8)] + [("f", "BBBB", d) for d in (1, 3, 5, 6, 7, 8, 9)] + [("g", "AAAA", 1), ("g", "AAAA", 9), ("g", "BBBB", 9)]
    bars = spark.createDataFrame(rows, "feed string, ticker string, d int").selectExpr("feed", "ticker", "make_date(2026, 1, d) as date")
    got = {(r.feed, r.ticker, r.first_day.day, r.last_day.day, r.days) for r in prices.price_gaps(bars).collect()}
    assert got == {("f", "AAAA", 3, 5, 2), ("f", "AAAA", 7, 7, 1), ("f", "BBBB", 2, 2, 1)}


def test_news_reaction(spark):
    articles = [("AAAA,BBBB", "2026-01-02 10:00:00", "positive"), ("AAAA", "2026-01-02 23:00:00", "positive"), ("AAAA", "2026-01-03 00:00:00", "positive"),
                ("AAAA", "2026-01-01 00:00:00", "negative"), ("BBBB", "2026-01-04 00:00:00", "negative"), ("", "2026-01-02 00:00:00", "neutral"), ("AAAA", "2026-01-08 00:00:00", "neutral")]
    news = spark.createDataFrame(articles, "companies string, pub_date string, impact string").selectExpr("companies", "cast(pub_date as timestamp) as pub_date", "impact")
    got = {(r.ticker, r.impact, r.horizon): (r.events, r.mean_return, r.up_share) for r in studies.news_reaction(bars(spark), news).collect()}
    assert got == {
        ("AAAA", "positive", 1): (2, pytest.approx(0.0), 0.5),
        ("AAAA", "positive", 5): (2, pytest.approx((50 / 100 - 1 + 132 / 110 - 1) / 2), 0.5),
        ("BBBB", "positive", 1): (1, pytest.approx(0.2), 1.0),
    }


def test_archive_audit(spark):
    reports = spark.createDataFrame([("r1", "a"), ("r1", "a"), ("r2", "a"), ("r3", "b"), ("r4", ""), ("r5", None), ("r6", "c")], "report_id string, storage_path string")
    files = spark.createDataFrame([("a", "%PDF-1 x"), ("d", "%PDF-1 x"), ("c", " %PDF-1"), ("e", "")], "path string, body string")
    got = {tuple(r) for r in catalog.archive_audit(reports, files).collect()}
    assert got == {("a", 2, "ok", 2), ("b", 1, "missing", 0), ("c", 1, "not_pdf", 1), ("d", 0, "orphan", 2), ("e", 0, "not_pdf", 1)}
