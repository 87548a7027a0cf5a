"""Load checks and approximate news statistics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import quality, sketches
from marketlake.plans import layers
from marketlake.session import new_run_folder


RAW_KEYS = {
    "bars_raw": ["ticker", "date"],
    "news_raw": ["article_id"],
    "company_snapshots": ["symbol", "run_date"],
    "macro_raw": ["country", "indicator_name", "date", "run_date"],
}


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    parts = [quality.quality_report(layers.raw(spark, root, t), t, k) for t, k in RAW_KEYS.items()]
    return reduce(DataFrame.unionByName, parts)


def coverage_report(spark: SparkSession, root: str) -> DataFrame:
    p = quality.coverage(layers.silver_prices(spark, root), "prices", "currency", F.col("date"), "ticker")
    n = quality.coverage(layers.silver_news(spark, root), "news", "source", F.to_date("pub_date"), "language")
    return p.unionByName(n)


def bronze_history_scan(spark: SparkSession, root: str) -> DataFrame:
    return quality.run_date_counts({t: layers.raw(spark, root, t) for t in RAW_KEYS})


def news_history_bucketing(spark: SparkSession, root: str) -> DataFrame:
    """Bucket historical articles and write them as bronze files, one folder per bucket."""
    out = new_run_folder(spark, "bronze_history")
    b = quality.bucket_news_history(layers.raw(spark, root, "news_raw"), "2025-01-01", "2025-12-31")
    b.write.mode("errorifexists").partitionBy("bucket").json(f"{out}/news")
    return spark.read.schema("article_id string, feed string, seq bigint, bucket date").json(f"{out}/news").select(
        "article_id", "feed", "bucket", "seq")


def news_mentions_approx(spark: SparkSession, root: str) -> DataFrame:
    return sketches.monthly_distinct_mentions(layers.silver_news(spark, root))


def top_mentioned_companies_approx(spark: SparkSession, root: str) -> DataFrame:
    return sketches.weekly_heavy_hitters(layers.silver_news(spark, root))


