"""The page of every company: what the library knows about it, in one row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.common import latest_per_key, top_k_per_key
from marketlake.operators.news import tagged_companies

ANNUAL = "array<struct<fiscal_year:bigint,revenue_bn:double,ebitda_bn:double,net_income_bn:double>>"
NEWS = "array<struct<article_id:string,title:string,pub_date:timestamp,source:string,impact:string>>"


def newest_articles(articles: DataFrame, tickers: DataFrame, k: int = 20) -> DataFrame:
    """(ticker, news): the ``k`` newest articles whose company tag contains the ticker, each article once."""
    tagged = articles.join(tagged_companies(articles, tickers), "companies")
    once = latest_per_key(tagged, ["ticker", "article_id"], [F.col("pub_date").desc_nulls_last(), F.col("run_date").desc_nulls_last()])
    newest = top_k_per_key(once, ["ticker"], [F.col("pub_date").desc_nulls_last(), F.col("article_id")], k)
    ranked = F.sort_array(F.collect_list(F.struct("rank", F.struct("article_id", "title", "pub_date", "source", "impact").alias("article"))))
    return newest.groupBy("ticker").agg(ranked.alias("ranked")).select("ticker", F.col("ranked.article").alias("news"))


def company_pages(latest: DataFrame, profiles: DataFrame, ranges: DataFrame, values: DataFrame, summary: DataFrame, articles: DataFrame) -> DataFrame:
    """One row per ticker that has a latest price, a profile or annual figures.

    Parts that are missing are null, lists are empty instead.  Annual figures
    come newest first.
    """
    tickers = reduce(DataFrame.union, [part.select("ticker") for part in (latest, profiles, summary)]).where("ticker is not null").distinct()
    annual = F.sort_array(F.collect_list(F.struct("fiscal_year", "revenue_bn", "ebitda_bn", "net_income_bn")), asc=False)
    parts = [
        profiles.select("ticker", F.col("shortName").alias("name"), "sector"),
        latest.select("ticker", F.col("date").alias("price_date"), "close", "currency"),
        ranges.where("timeframe = '365'").select("ticker", F.col("high_close").alias("high_365"), F.col("low_close").alias("low_365")),
        values.select("ticker", "market_cap_bn", "pe"),
        summary.groupBy("ticker").agg(annual.alias("annual")),
        newest_articles(articles, tickers),
    ]
    pages = reduce(lambda page, part: page.join(part, "ticker", "left"), parts, tickers)
    lists = {name: F.coalesce(F.col(name).cast(kind), F.array().cast(kind)) for name, kind in (("annual", ANNUAL), ("news", NEWS))}
    return pages.withColumns(lists)
