"""Company jobs: silver snapshots, listing stubs and the type-2 dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import companies, prices
from marketlake.operators import company_pages as pages
from marketlake.plans import filings, layers
from marketlake.session import new_run_folder
from marketlake.sources import schemas, storage


def silver_company_load(spark: SparkSession, root: str) -> DataFrame:
    out = new_run_folder(spark, "silver_companies")
    df = layers.silver_companies(spark, root)
    storage.write_silver(df, out)
    # The frame written is returned as is: listing every day folder back
    # would cost more than recomputing the plan.
    return df


def listing_stub_fill(spark: SparkSession, root: str) -> DataFrame:
    return companies.add_listing_stubs(layers.silver_companies(spark, root), layers.watchlist(spark, root))


def company_history_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the dimension in one pass and write it as a new gold snapshot."""
    out = new_run_folder(spark, "dim_company")
    storage.write_snapshot(layers.company_dim(spark, root), out, cluster_by=["ticker", "valid_from"])
    return storage.read_snapshot(spark, out, schemas.DIM_COMPANY)


def merge_pending(spark: SparkSession, table: str, silver: DataFrame, dates_per_merge: int | None = None) -> DataFrame:
    """Merge every snapshot day not yet in the dimension at ``table``.

    The dimension is stored in buckets by ticker, and a merge rewrites those of
    the tickers it brings.  Restartable: the next merge starts
    after the newest run date noted beside the table, so a stopped run resumes
    where it ended and re-merging a finished day changes nothing.  ``dates_per_merge``
    bounds the days per merge (``None``: all pending days in one merge).
    """
    noted = f"{table.rstrip('/')}-merged"
    spark.createDataFrame([], "run_date date").write.mode("append").parquet(noted)
    while True:
        upto = spark.read.schema("run_date date").parquet(noted).agg(F.max("run_date")).first()[0]
        pending = silver if upto is None else silver.where(F.col("run_date") > F.lit(upto))
        if dates_per_merge is not None:
            days = [r[0] for r in pending.select("run_date").distinct().orderBy("run_date").limit(dates_per_merge + 1).collect()]
            if len(days) > dates_per_merge:
                pending = pending.where(F.col("run_date") < F.lit(days[dates_per_merge]))
        last = pending.agg(F.max("run_date")).first()[0]
        if last is None:
            return storage.read_buckets(spark, table, schemas.DIM_COMPANY)
        storage.merge_buckets(pending, table, schemas.DIM_COMPANY, "ticker", companies.merge_company_snapshots, ["ticker", "valid_from"])
        spark.createDataFrame([(last,)], "run_date date").write.mode("append").parquet(noted)


def company_dimension_merge(spark: SparkSession, root: str) -> DataFrame:
    """Daily type-2 merges of every snapshot day, in date order, into a
    dimension that starts empty."""
    out = new_run_folder(spark, "dim_company_merge")
    return merge_pending(spark, out, layers.silver_companies(spark, root))


def current_companies(spark: SparkSession, root: str) -> DataFrame:
    return companies.current_companies(layers.company_dim(spark, root))


def company_profile(spark: SparkSession, root: str) -> DataFrame:
    return companies.company_profile(layers.company_dim(spark, root))


def company_pages(spark: SparkSession, root: str) -> DataFrame:
    """The page of every company: profile, latest price, yearly range, valuation, annual figures and newest articles."""
    facts = layers.price_facts(spark, root)
    return pages.company_pages(
        prices.latest_prices(facts), company_profile(spark, root), prices.period_range(facts, "2026-12-31", {"365": 365}),
        filings.valuation(spark, root), filings.annual_summary(spark, root), layers.gold_news(spark, root),
    )
