"""Daily loads that carry fetched payloads through bronze and silver into gold.

Each load works under a warehouse folder and goes layer by layer, one building
on what the one before stored.  A log notes which run dates a layer has
finished, so a load that is stopped resumes where it ended and a repeated one
adds nothing.  Without ``run_dates`` every day that isn't finished is loaded;
with them exactly these days are loaded, again if need be.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import companies, feeds, listing_pages, macro, news, prices, quality
from marketlake.operators.common import latest_per_key
from marketlake.plans import layers
from marketlake.plans.news import append_pending_news
from marketlake.session import new_run_folder
from marketlake.sources import schemas, storage

BARS = f"{schemas.BARS_RAW}, pos int"

#: The parsers of article pages by payload kind; of an article that several find on a day, the last one's row counts.
ARTICLE_PARSERS = {
    "rss": feeds.rss_articles,
    "listing": feeds.card_articles,
    "dated_listing": listing_pages.dated_listing_articles,
    "exchange_news": listing_pages.linked_articles,
    "legal_listing": listing_pages.legal_documents,
    "channel_message": feeds.channel_articles,
}


class DailyLoad:
    """One feed's way through the layers under a warehouse folder."""

    def __init__(self, spark: SparkSession, warehouse: str, feed: str, run_dates: list[str] | None = None) -> None:
        self.spark, self.feed, self.run_dates = spark, feed, run_dates
        self.bronze, self.silver, self.gold = (f"{warehouse}/{layer}" for layer in ("bronze", "silver", "gold"))
        self.log = f"{warehouse}/progress/{feed}"

    def days(self, layer: str, *tables: DataFrame) -> list[str]:
        """Run dates of the tables that ``layer`` has to load: as many as the calendar has at most."""
        found = reduce(DataFrame.union, [t.select(F.col("run_date").cast("string")) for t in tables]).distinct()
        days = {r["run_date"] for r in found.collect()} - {None}
        return sorted(days - storage.finished_days(self.spark, self.log, layer) if self.run_dates is None else days & set(self.run_dates))

    def fetch(self, payloads: DataFrame, kinds: list[str], parse: Callable[[DataFrame], DataFrame]) -> None:
        """Store what ``parse`` makes of the payloads as bronze files, and note how many bodies were malformed."""
        own = payloads.where(F.col("source").isin(kinds))
        days = self.days("bronze", own)
        if days:
            own = own.where(F.col("run_date").cast("string").isin(days))
            storage.write_bronze(parse(own), self.bronze, self.feed)
            malformed = feeds.payload_health(own).agg(F.sum("malformed")).first()[0]
            storage.note_finished(self.spark, self.log, "bronze", days, malformed or 0)

    def fetched(self, schema: str, days: list[str] | None = None) -> DataFrame:
        return storage.read_bronze_history(self.spark, self.bronze, [self.feed], schema, days)

    def finish(self, layer: str, days: list[str]) -> None:
        storage.note_finished(self.spark, self.log, layer, days)


def _on(df: DataFrame, days: list[str]) -> DataFrame:
    return df.where(F.col("run_date").isin(days))


def load_prices(spark: SparkSession, warehouse: str, payloads: DataFrame, landed: DataFrame, run_dates: list[str] | None = None,
                load_date: str = layers.LOAD_DATE) -> DataFrame:
    """Exchange quotes and landed bars, into the price fact table, which is returned.

    A fetched bar wins over a landed one of the same feed and run date.  Silver
    holds one bar per ticker and day; a revised one leaves the day it was in.
    """
    load = DailyLoad(spark, warehouse, "exchange_bars", run_dates)

    def parse(own: DataFrame) -> DataFrame:
        bars = feeds.exchange_bars(own).withColumns({"feed": F.lit("exchange"), "adj_close": F.lit(None).cast("double")})
        return bars.withColumns({c: F.col(c).cast("string") for c in ("date", "run_date")}).select(*schemas.struct(BARS).names)

    load.fetch(payloads, ["exchange_bars"], parse)
    days = load.days("silver", load.fetched(BARS), landed)
    if days:
        good = load.fetched(BARS, days).where(F.col("close").isNotNull() & ~F.isnan("close")).withColumn("ticker", F.upper(F.trim("ticker")))
        last = latest_per_key(good, ["ticker", "date", "run_date"], [F.col("seq").desc(), F.col("pos").desc()])
        bars = last.drop("pos").withColumn("seq", F.lit(2**63 - 1)).unionByName(_on(landed, days))
        storage.replace_days(prices.silver_prices(bars), f"{load.silver}/prices", schemas.SILVER_PRICES, ["ticker", "date"])
        load.finish("silver", days)
    silver, facts = storage.read_silver(spark, f"{load.silver}/prices", schemas.SILVER_PRICES), f"{load.gold}/fact_stock_prices"
    days = load.days("gold", silver)
    if days:
        new = prices.fact_prices_new_rows(_on(silver, days), storage.read_gold(spark, facts, schemas.FACT_PRICES), load_date)
        storage.write_gold(new, facts, mode="append", cluster_by=["ticker", "date_key"])
        load.finish("gold", days)
    return storage.read_gold(spark, facts, schemas.FACT_PRICES)


def load_macro(spark: SparkSession, warehouse: str, payloads: DataFrame, landed: DataFrame, run_dates: list[str] | None = None,
               load_date: str = layers.LOAD_DATE) -> DataFrame:
    """Indicator pages, year-end policy rates and landed values, into the macro fact table, which is returned."""
    load = DailyLoad(spark, warehouse, "indicators", run_dates)

    def parse(own: DataFrame) -> DataFrame:
        pages = feeds.indicator_records(own).drop("seq", "pos").withColumn("source", F.lit("worldbank"))
        rates = feeds.year_end_rates(feeds.rate_decisions(own)).withColumn("source", F.lit("central_bank"))
        return pages.unionByName(rates).withColumn("run_date", F.col("run_date").cast("string"))

    load.fetch(payloads, ["indicator_page", "rate_table"], parse)
    days = load.days("silver", load.fetched(schemas.MACRO_RAW), landed)
    silver = f"{load.silver}/macro"
    if days:
        storage.write_silver(macro.silver_macro(load.fetched(schemas.MACRO_RAW, days).unionByName(_on(landed, days))), silver)
        load.finish("silver", days)
        facts = macro.fact_macro(storage.read_silver(spark, silver, schemas.SILVER_MACRO), load_date)
        storage.write_snapshot(facts, f"{load.gold}/fact_macro_indicators", cluster_by=["country_code", "indicator_name", "year"])
    return storage.read_snapshot(spark, f"{load.gold}/fact_macro_indicators", schemas.FACT_MACRO)


def load_companies(spark: SparkSession, warehouse: str, payloads: DataFrame, landed: DataFrame, run_dates: list[str] | None = None) -> DataFrame:
    """Fetched profiles and landed snapshots, into the type-2 company dimension, which is returned."""
    load = DailyLoad(spark, warehouse, "company_profiles", run_dates)
    load.fetch(payloads, ["company_profile"], feeds.company_profiles)
    days = load.days("silver", load.fetched(schemas.COMPANY_SNAPSHOTS), landed)
    silver, dimension = f"{load.silver}/companies", f"{load.gold}/dim_company"
    if days:
        storage.write_silver(companies.silver_companies(load.fetched(schemas.COMPANY_SNAPSHOTS, days).unionByName(_on(landed, days))), silver)
        load.finish("silver", days)
        history = companies.scd2_history(storage.read_silver(spark, silver, schemas.SILVER_COMPANIES))
        storage.write_snapshot(history, dimension, cluster_by=["ticker", "valid_from"])
    return storage.read_snapshot(spark, dimension, schemas.DIM_COMPANY)


def parsed_articles(payloads: DataFrame) -> DataFrame:
    """The articles of all pages as landed news, one row per id and run date."""
    columns = [c for c in schemas.struct(schemas.NEWS_RAW).names if c != "seq"]
    found = []
    for rank, (kind, parse) in enumerate(ARTICLE_PARSERS.items()):
        rows = parse(payloads, per_day=True).withColumns({"feed": F.lit(kind), "seq": F.lit(rank).cast("long")})
        found.append(rows.withColumn("run_date", F.col("run_date").cast("string")))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found)
    return latest_per_key(rows, ["article_id", "run_date"], [F.col("seq").desc()]).select(*columns, "seq")


def load_news(spark: SparkSession, warehouse: str, payloads: DataFrame, lexicon: DataFrame, run_dates: list[str] | None = None,
              as_of: str = layers.AS_OF_NEWS, landed: DataFrame | None = None) -> DataFrame:
    """Article pages of all feeds, and articles that ``landed`` ready, into the gold article table, which is returned.

    Days are appended in date order whether they are loaded one by one or all at once.
    """
    load = DailyLoad(spark, warehouse, "articles", run_dates)
    load.fetch(payloads, list(ARTICLE_PARSERS), parsed_articles)
    ready = landed if landed is not None else spark.createDataFrame([], schemas.NEWS_RAW)
    days, silver = load.days("silver", load.fetched(schemas.NEWS_RAW), ready), f"{load.silver}/news"
    if days:
        storage.write_silver(news.silver_news(load.fetched(schemas.NEWS_RAW, days).unionByName(_on(ready, days)), lexicon, as_of), silver)
        load.finish("silver", days)
    return append_pending_news(spark, f"{load.gold}/news_articles", storage.read_silver(spark, silver, schemas.SILVER_NEWS))


def reload_news_history(spark: SparkSession, warehouse: str, landed: DataFrame, lexicon: DataFrame, start: str, end: str,
                        as_of: str = layers.AS_OF_NEWS) -> DataFrame:
    """Store the landed articles as a history by feed and day, and rebuild the silver news table from all its days.

    Old articles are filed under the day that they were published on.  The
    stored history is what counts, so days that were stored earlier are kept.
    """
    history, silver = f"{warehouse}/history", f"{warehouse}/silver/news"
    storage.write_bronze_sources(quality.news_history(landed, start, end), history, "feed")
    stored = storage.read_bronze_history(spark, history, storage.list_dirs(spark, history), schemas.NEWS_RAW)
    named = stored.where(F.col("title").isNotNull()).withColumn("_day", F.try_to_date("run_date", "yyyy-MM-dd"))
    lines = latest_per_key(named, ["article_id", "_day"], quality.newest_line(stored.columns)).drop("_day")
    storage.write_silver(news.tagged_news(news.normalize_news(lines, as_of), lexicon), silver)  # one line per article and day is left
    return storage.read_silver(spark, silver, schemas.SILVER_NEWS)


def price_feed_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The price fact table from fetched exchange quotes and landed bars."""
    return load_prices(spark, new_run_folder(spark, "price_feed"), layers.raw(spark, root, "feed_payloads"), layers.raw(spark, root, "bars_raw"))


def macro_feed_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The macro fact table from fetched indicator pages, policy rates and landed values."""
    return load_macro(spark, new_run_folder(spark, "macro_feed"), layers.raw(spark, root, "feed_payloads"), layers.raw(spark, root, "macro_raw"))


def company_profile_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The company dimension from fetched profiles and landed snapshots."""
    return load_companies(spark, new_run_folder(spark, "company_profiles"), layers.raw(spark, root, "site_payloads"), layers.raw(spark, root, "company_snapshots"))


def news_feed_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The gold article table from every day's fetched pages."""
    return load_news(spark, new_run_folder(spark, "news_feed"), layers.article_payloads(spark, root), layers.raw(spark, root, "lexicon_terms"))


def news_history_reload(spark: SparkSession, root: str) -> DataFrame:
    """The silver news table from the stored history, old articles under their publication day."""
    return reload_news_history(spark, new_run_folder(spark, "news_history"), layers.raw(spark, root, "news_raw"), layers.raw(spark, root, "lexicon_terms"),
                               "2025-01-01", "2025-12-31")
