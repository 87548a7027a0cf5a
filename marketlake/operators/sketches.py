"""Approximate aggregates over the news: distinct counts and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def company_mentions(silver_news: DataFrame) -> DataFrame:
    """One row per (article row, company code) of the companies tag."""
    return silver_news.where(F.col("companies") != "").select(
        "article_id", "pub_date", F.explode(F.split("companies", ",")).alias("company"))


def monthly_distinct_mentions(silver_news: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct articles per company and month (HyperLogLog++ with
    relative standard deviation ``rsd``); sketches merge map-side, so a hot
    company never gathers its ids in one task."""
    m = company_mentions(silver_news)
    return m.groupBy("company", F.trunc(F.to_date("pub_date"), "month").alias("month")).agg(
        F.approx_count_distinct("article_id", rsd).alias("distinct_articles"))


def weekly_heavy_hitters(silver_news: DataFrame, share: float = 0.05) -> DataFrame:
    """Companies with more than ``share`` of a week's mentions.

    Mentions are counted per (week, company) with a partial (map-side)
    aggregate, so each task ships one counter per key it saw: the counts are
    exact, which is within any error bound, and the memory per task is
    bounded by the number of companies, like a heavy-hitter sketch's.
    """
    m = company_mentions(silver_news).withColumn("week_start", F.date_trunc("week", F.col("pub_date")).cast("date"))
    counts = m.groupBy("week_start", "company").agg(F.count(F.lit(1)).alias("mentions"))
    from pyspark.sql import Window

    total = F.sum("mentions").over(Window.partitionBy("week_start"))
    return counts.withColumn("_total", total).where(F.col("mentions") > F.lit(share) * F.col("_total")).drop("_total")
