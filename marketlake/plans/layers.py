"""The derived layers that several jobs start from, built lazily from the
landed tables of one data folder.  Nothing here triggers a Spark job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import companies, macro, news, prices
from marketlake.sources.tables import read_table

# Fixed load parameters of the standard daily chain.
AS_OF_NEWS = "2027-01-01T00:00:00Z"
LOAD_DATE = "2027-01-01"


def raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def silver_bars(spark: SparkSession, root: str) -> DataFrame:
    """All usable landed bars, revisions included."""
    return prices.clean_bars(raw(spark, root, "bars_raw"))


def silver_prices(spark: SparkSession, root: str) -> DataFrame:
    return prices.silver_prices(raw(spark, root, "bars_raw"))


def price_facts(spark: SparkSession, root: str) -> DataFrame:
    """The price fact table after loading silver prices into an empty table."""
    return prices.keyed_prices(silver_prices(spark, root), LOAD_DATE)


def silver_news(spark: SparkSession, root: str) -> DataFrame:
    return news.silver_news(raw(spark, root, "news_raw"), raw(spark, root, "lexicon_terms"), AS_OF_NEWS)


def gold_news(spark: SparkSession, root: str) -> DataFrame:
    """The gold article table after appending every silver run date in order."""
    return news.gold_news_history(silver_news(spark, root))


def silver_companies(spark: SparkSession, root: str) -> DataFrame:
    return companies.silver_companies(raw(spark, root, "company_snapshots"))


def company_dim(spark: SparkSession, root: str) -> DataFrame:
    return companies.scd2_history(silver_companies(spark, root))


def silver_macro(spark: SparkSession, root: str) -> DataFrame:
    return macro.silver_macro(raw(spark, root, "macro_raw"))


def macro_facts(spark: SparkSession, root: str) -> DataFrame:
    return macro.fact_macro(silver_macro(spark, root), LOAD_DATE)


def watchlist(spark: SparkSession, root: str) -> DataFrame:
    return raw(spark, root, "fundamentals_static").select("ticker")


DECEMBER = ("2026-12-01", "2026-12-31")


def december_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every ticker of the price facts with every day of December 2026."""
    bars = silver_bars(spark, root)  # a ticker has a fact if any of its bars is in the calendar
    known = bars.where(F.col("date").between(F.lit(prices.CALENDAR_START).cast("date"), F.lit(prices.CALENDAR_END).cast("date")))
    return prices.month_requests(known, *DECEMBER)


def december_moves(spark: SparkSession, root: str) -> DataFrame:
    """The price move of each of these requests."""
    return prices.price_move(prices.in_reach(price_facts(spark, root), *DECEMBER), december_requests(spark, root))


def article_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Fetched bodies of both payload tables, whose kinds differ."""
    return raw(spark, root, "feed_payloads").unionByName(raw(spark, root, "site_payloads"))
