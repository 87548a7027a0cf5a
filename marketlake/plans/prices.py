"""Price jobs: the silver and gold loads and the price queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import companies, prices, studies
from marketlake.plans import layers
from marketlake.session import new_run_folder
from marketlake.sources import schemas, storage


def silver_prices_load(spark: SparkSession, root: str) -> DataFrame:
    """Clean both feeds' landed bars into the silver price table (one bar
    per ticker and day), written partitioned by run date."""
    out = new_run_folder(spark, "silver_prices")
    df = layers.silver_prices(spark, root)
    storage.write_silver(df, out)
    # The frame written is returned as is: listing every day folder back
    # would cost more than recomputing the plan.
    return df


def dim_date_build(spark: SparkSession, root: str) -> DataFrame:
    """The calendar dimension, 2000-01-01 to 2030-12-31, with the trading days that the landed bars show."""
    return prices.trading_calendar(prices.dim_date(spark), layers.silver_bars(spark, root))


def fact_prices_load(spark: SparkSession, root: str) -> DataFrame:
    """Append silver bars to the price fact, only for keys not yet stored.

    Running the load twice shows the rule: the second run finds every key
    stored and appends nothing."""
    out = new_run_folder(spark, "fact_prices")
    silver = layers.silver_prices(spark, root)
    for _ in range(2):
        stored = storage.read_gold(spark, out, schemas.FACT_PRICES)
        new = prices.fact_prices_new_rows(silver, stored, layers.LOAD_DATE)
        storage.write_gold(new, out, mode="append", cluster_by=["ticker", "date_key"])
    return storage.read_gold(spark, out, schemas.FACT_PRICES)


def latest_prices(spark: SparkSession, root: str) -> DataFrame:
    return prices.latest_prices(layers.price_facts(spark, root))


def price_history(spark: SparkSession, root: str) -> DataFrame:
    return prices.price_history(layers.price_facts(spark, root), "2026-01-01", "2026-12-31")


def price_move(spark: SparkSession, root: str) -> DataFrame:
    """Close and change of every ticker on every day of December 2026."""
    return layers.december_moves(spark, root)


def period_range(spark: SparkSession, root: str) -> DataFrame:
    return prices.period_range(layers.price_facts(spark, root), "2026-12-31")


def last_trading_day(spark: SparkSession, root: str) -> DataFrame:
    return prices.last_trading_day(layers.silver_prices(spark, root), "2026-12-31")


def _board(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    latest = prices.latest_prices(layers.price_facts(spark, root))
    names = companies.current_companies(layers.company_dim(spark, root))
    return latest, prices.quote_board(latest, layers.watchlist(spark, root), names)


def quote_board(spark: SparkSession, root: str) -> DataFrame:
    return _board(spark, root)[1]


def range_return(spark: SparkSession, root: str) -> DataFrame:
    """28-day close-to-close return per watchlist ticker ending at its latest bar."""
    latest, board = _board(spark, root)
    ranges = latest.join(layers.watchlist(spark, root), "ticker", "left_semi").select(
        "ticker", F.date_sub("date", 28).alias("start_date"), F.col("date").alias("end_date")
    )
    return prices.range_return(layers.price_facts(spark, root), ranges, board)


def daily_return_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return prices.return_quantiles(layers.silver_prices(spark, root))


def price_gap_list(spark: SparkSession, root: str) -> DataFrame:
    """Trading days missing from a feed, as the work list for a price backfill."""
    return prices.price_gaps(layers.silver_bars(spark, root))


def price_risk(spark: SparkSession, root: str) -> DataFrame:
    """Yearly volatility, largest fall and sensitivity to its sector's index of every ticker."""
    return studies.price_risk(layers.silver_prices(spark, root), layers.company_dim(spark, root))


def sector_index_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily return and index level per sector, weighted by the market cap of the trading day before."""
    return studies.sector_index(layers.silver_prices(spark, root), layers.company_dim(spark, root))
