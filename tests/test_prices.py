"""Prices: cleaning, deduplication, calendar keys and as-of moves on hand-built rows."""

import datetime as dt

from pyspark.sql import functions as F

from marketlake.operators import prices
from marketlake.sources import schemas

D = dt.date


def bars(spark, rows):
    # Landed bar lines made up for the test: (feed, ticker, date, close, run_date, seq).
    full = [(f, t, d, c, c, c, c, None, 1000.0, None, None, r, s) for f, t, d, c, r, s in rows]
    return spark.createDataFrame(full, schemas.BARS_RAW)


def test_clean_drops_bad_rows_and_prefers_exchange(spark):
    df = bars(spark, [
        ("global", None, "2026-01-05", 10.0, "2026-01-06", 1),
        ("global", "ABCD", "2026-01-05", None, "2026-01-06", 2),
        ("global", "ABCD", "2026-01-06", float("nan"), "2026-01-07", 3),
        ("global", " abcd ", "2026-01-07 00:00:00", 11.0, "2026-01-08", 4),
        ("exchange", "ABCD", "2026-01-07", 12.0, "2026-01-08", 5),
        ("global", "ABCD", "2026-01-08", 13.0, "2026-01-09", 6),
        ("global", "ABCD", "2026-01-08", 14.0, "2026-01-09", 7),
    ])
    out = {(r.ticker, r.date): (r.close, r.currency) for r in prices.silver_prices(df).collect()}
    assert out == {("ABCD", D(2026, 1, 7)): (12.0, "KZT"), ("ABCD", D(2026, 1, 8)): (14.0, "USD")}


def test_newer_run_date_wins_over_feed(spark):
    df = bars(spark, [("exchange", "ABCD", "2026-01-07", 12.0, "2026-01-08", 5),
                      ("global", "ABCD", "2026-01-07", 15.0, "2026-02-01", 1)])
    assert [r.close for r in prices.silver_prices(df).collect()] == [15.0]


def test_volume_truncates_toward_zero(spark):
    df = spark.createDataFrame([("global", "ABCD", "2026-01-07", 1.0, 1.0, 1.0, 1.0, None, 12.9, None, None, "2026-01-08", 1)],
                               schemas.BARS_RAW)
    assert prices.silver_prices(df).first().volume == 12


def facts_of(spark, rows):
    df = spark.createDataFrame(rows, "ticker string, date date, close double")
    silver = df.select("date", "ticker", *[F.col("close").cast("float").alias(c) for c in ("open", "high", "low", "close")],
                       F.lit(1).cast("bigint").alias("volume"), F.lit("KZT").alias("currency"), F.col("date").alias("run_date"))
    return prices.fact_prices_new_rows(silver, spark.createDataFrame([], "date_key int, ticker string"), "2027-01-01")


def test_price_move_as_of_window(spark):
    # Thursday 2026-01-08 closes at 100, Friday at 110.
    facts = facts_of(spark, [("ABCD", D(2026, 1, 8), 100.0), ("ABCD", D(2026, 1, 9), 110.0)])
    req = spark.createDataFrame([("abcd", D(2026, 1, 11)), ("ABCD", D(2026, 1, 14)), ("ABCD", D(2026, 1, 15))], "ticker string, date date")
    got = {r.date: (r.bar_date, r.prev_close, r.change_pct) for r in prices.price_move(facts, req).collect()}
    assert got == {D(2026, 1, 11): (D(2026, 1, 9), 100.0, 10.0), D(2026, 1, 14): (D(2026, 1, 9), None, None)}


def test_fact_load_appends_only_new_keys(spark):
    facts = facts_of(spark, [("ABCD", D(2026, 1, 8), 100.0)])
    again = prices.fact_prices_new_rows(facts.select(prices.key_date(F.col("date_key")).alias("date"), "ticker", "open", "high", "low",
                                                     "close", "volume", "currency", "run_date"), facts, "2027-01-02")
    assert again.count() == 0
    assert facts.first().date_key == 20260108


def test_calendar(spark):
    cal = prices.dim_date(spark, "2024-12-28", "2025-01-01").collect()
    first = cal[0]
    assert (first.date_key, first.day_of_week, first.is_weekend, first.week) == (20241228, 7, True, 52)
    assert cal[-1].week == 1 and len(cal) == 5


def test_period_range_uses_close_only(spark):
    facts = facts_of(spark, [("ABCD", D(2026, 12, 30), 5.0), ("ABCD", D(2026, 1, 1), 9.0)])
    got = {r.timeframe: (r.high_close, r.low_close) for r in prices.period_range(facts, "2026-12-31").collect()}
    assert got == {"30": (5.0, 5.0), "90": (5.0, 5.0), "365": (9.0, 5.0), "all": (9.0, 5.0)}
