"""Streaming jobs run over the landed tables of a data folder until caught up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.plans import layers
from marketlake.session import new_run_folder
from marketlake.sources.tables import table_path
from marketlake.streaming import jobs


def bars_stream_silver(spark: SparkSession, root: str) -> DataFrame:
    """Stream landed bars into the silver price table by keyed upsert."""
    run = new_run_folder(spark, "bars_stream")
    q = jobs.start_bars_to_silver(spark, table_path(root, "bars_raw*"), f"{run}/silver_prices", f"{run}/_checkpoint")
    q.awaitTermination()
    return jobs.read_silver_prices_state(spark, f"{run}/silver_prices")


def news_stream_first_seen(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_folder(spark, "news_first_seen")
    q = jobs.start_first_seen_articles(spark, table_path(root, "news_raw*"), f"{run}/articles", f"{run}/_checkpoint")
    q.awaitTermination()
    return jobs.read_first_seen(spark, f"{run}/articles")


def news_daily_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_folder(spark, "news_daily_counts")
    q = jobs.start_daily_counts(spark, table_path(root, "news_raw*"), f"{run}/counts", f"{run}/_checkpoint", layers.AS_OF_NEWS)
    q.awaitTermination()
    return jobs.read_daily_counts(spark, f"{run}/counts")
