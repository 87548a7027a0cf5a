"""Load checks: data-quality and coverage summaries and landed-history scans."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.operators.common import latest_per_key


def quality_report(df: DataFrame, dataset: str, keys: list[str]) -> DataFrame:
    """Per column: the table's row count, the column's nulls (NaN is not
    null) and rows beyond the distinct key tuples (tuples with nulls count
    as values).  One aggregate over the table, then unpivoted."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_total"), F.count_distinct(F.struct(*keys)).alias("_keys")]
    aggs += [F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(cols)]
    row = df.agg(*aggs)
    per_col = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count")) for i, c in enumerate(cols)])
    return row.select(F.lit(dataset).alias("dataset"), F.inline(per_col), F.col("_total").alias("total_rows"),
                      (F.col("_total") - F.col("_keys")).alias("duplicate_keys")).select(
        "dataset", "column_name", "total_rows", "null_count", "duplicate_keys")


def coverage(df: DataFrame, dataset: str, group: str, day, entity: str) -> DataFrame:
    """Rows, first and last day and sorted distinct entities per group."""
    return df.groupBy(F.col(group).alias("grp")).agg(
        F.count(F.lit(1)).alias("rows"), F.min(day).alias("first_date"), F.max(day).alias("last_date"),
        F.sort_array(F.collect_set(entity)).alias("entities"),
    ).select(F.lit(dataset).alias("dataset"), "grp", "rows", "first_date", "last_date", "entities")


def run_date_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Landed lines per table and run date, run dates kept as stored."""
    parts = [t.groupBy("run_date").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("dataset"), "run_date", "rows")
             for n, t in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def bucket_news_history(raw: DataFrame, start: str, end: str, ranged_feeds=("birzha_news",),
                        listing_feeds=("delovoy", "stepnoy"), monthly_feeds=("zakon_portal",)) -> DataFrame:
    """File historical articles under a bucket day: their publication day,
    clipped to ``[start, end]`` for ranged feeds, one row per (id, day) for
    listing feeds (largest seq), and the first of the run month for monthly feeds."""
    base = raw.where(F.col("article_id").isNotNull() & (F.col("article_id") != "") & F.col("pub_date").rlike(r"^\d{4}-\d{2}-\d{2}"))
    day = F.try_to_date(F.substring("pub_date", 1, 10), "yyyy-MM-dd")
    base = base.select("article_id", "feed", "seq", "run_date", day.alias("pub_day")).where(F.col("pub_day").isNotNull())
    ranged = base.where(F.col("feed").isin(list(ranged_feeds)) & F.col("pub_day").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    listing = base.where(F.col("feed").isin(list(listing_feeds))).groupBy("article_id", "pub_day").agg(
        F.max(F.struct("seq", "feed")).alias("last")).select("article_id", "last.feed", "pub_day", "last.seq")
    monthly = base.where(F.col("feed").isin(list(monthly_feeds))).select(
        "article_id", "feed", F.trunc(F.try_to_date("run_date", "yyyy-MM-dd"), "month").alias("pub_day"), "seq").where(F.col("pub_day").isNotNull())
    cols = ["article_id", "feed", F.col("pub_day").alias("bucket"), "seq"]
    return ranged.select(*cols).unionByName(listing.select(*cols)).unionByName(monthly.select(*cols))


def news_history(raw: DataFrame, start: str, end: str, ranged_feeds=("birzha_news",), listing_feeds=("delovoy", "stepnoy"),
                 monthly_feeds=("zakon_portal",), daily_feeds=("rss", "channel")) -> DataFrame:
    """The landed articles under the day that a rebuilt history files them under, as ``run_date``.

    The buckets are those of :func:`bucket_news_history`; feeds that are
    fetched article by article keep their run date.  Lines of an article that
    fall into one day are settled by ``seq``, then by their values, the greatest first.
    """
    day = F.try_to_date(F.substring("pub_date", 1, 10), "yyyy-MM-dd")
    month = F.trunc(F.try_to_date("run_date", "yyyy-MM-dd"), "month")
    bucket = F.when(F.col("feed").isin(*ranged_feeds) & day.between(F.lit(start).cast("date"), F.lit(end).cast("date")), day)
    bucket = bucket.when(F.col("feed").isin(*listing_feeds), day).when(F.col("feed").isin(*monthly_feeds) & day.isNotNull(), month)
    old = raw.where((F.col("article_id") != "") & bucket.isNotNull()).withColumn("run_date", bucket.cast("string"))
    order = newest_line(raw.columns)
    listed = latest_per_key(old.where(F.col("feed").isin(*listing_feeds)), ["article_id", "run_date"], order)
    return listed.unionByName(old.where(~F.col("feed").isin(*listing_feeds))).unionByName(raw.where(F.col("feed").isin(*daily_feeds)))


def newest_line(columns: list[str]) -> list[Column]:
    """Order of landed lines: the largest ``seq`` first, then the greatest values column by column, nulls last."""
    return [F.col("seq").desc_nulls_last(), *[F.col(c).desc_nulls_last() for c in columns if c != "seq"]]
