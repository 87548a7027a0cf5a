"""News: normalisation into silver, the gold article table and news queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.dates import parse_pub_date
from marketlake.operators.common import latest_per_key, top_k_per_key
from marketlake.operators.tagging import Lexicon, tag_articles
from marketlake.sources.schemas import NEWS_COLUMNS

LEGAL_FEED = "zakon_portal"

# Landed lines may share a ``seq`` yet differ; these columns settle such ties
# so every deduplication has a total order.
LANDED_TIE_COLUMNS = ("feed", "raw_source", "raw_source_type", "title", "url", "pub_date", "language", "description")
RAW_TIE_COLUMNS = ("feed", "source", "source_type", "ticker", "title", "link", "url", "pub_date", "description", "language",
                   "doc_type", "is_new", "run_date")


def tie_break(columns) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in columns]


def normalize_news(raw: DataFrame, as_of: str) -> DataFrame:
    """Landed articles -> the untagged silver shape.

    Rows without an id or title are dropped.  ``url`` falls back to ``link``;
    a null source becomes the feed name, a null type ``legal`` for the legal
    feed and ``news`` otherwise, a null language ``ru``.  The description is
    cut to 500 characters; ``pub_date`` takes the first form that parses and
    otherwise ``as_of``; an unparseable run date (``ALL``) becomes null.
    """
    fallback = F.to_timestamp(F.lit(as_of))
    return (
        raw.where(F.col("article_id").isNotNull() & (F.col("article_id") != "") & F.col("title").isNotNull())
        .select(
            "article_id",
            "seq",
            "feed",
            F.col("source").alias("raw_source"),
            F.col("source_type").alias("raw_source_type"),
            F.coalesce("source", "feed").alias("source"),
            F.coalesce("source_type", F.when(F.col("feed") == LEGAL_FEED, "legal").otherwise("news")).alias("source_type"),
            "title",
            F.coalesce("url", "link").alias("url"),
            parse_pub_date(F.col("pub_date"), fallback).alias("pub_date"),
            F.coalesce("language", F.lit("ru")).alias("language"),
            F.substring("description", 1, 500).alias("description"),
            F.try_to_date("run_date", "yyyy-MM-dd").alias("run_date"),
        )
    )


def landed_articles(raw: DataFrame, as_of: str) -> DataFrame:
    """Normalised articles, one row per ``(article_id, run_date)``, the largest ``seq`` winning."""
    return latest_per_key(normalize_news(raw, as_of), ["article_id", "run_date"], [F.col("seq").desc()] + tie_break(LANDED_TIE_COLUMNS))


def silver_news(raw: DataFrame, lexicon: DataFrame | Lexicon, as_of: str) -> DataFrame:
    """Normalise, tag and deduplicate landed articles: one row per
    ``(article_id, run_date)``, the largest ``seq`` winning.

    Tags are computed for the rows that stay.
    """
    return tagged_news(landed_articles(raw, as_of), lexicon)


def tagged_news(articles: DataFrame, lexicon: DataFrame | Lexicon) -> DataFrame:
    """Normalised articles with their tags, which come from the title and the source and type as landed."""
    return tag_articles(articles, lexicon, title="title", source="raw_source", source_type="raw_source_type").select(*NEWS_COLUMNS)


def append_news_batch(gold: DataFrame, batch: DataFrame, run_date: str, lookback_days: int | None = 14) -> DataFrame:
    """Rows of one day's silver batch to append to the gold table.

    A row is skipped when gold already holds its id with a publication day on
    or after ``run_date - lookback_days`` (all history when ``None``).
    """
    d = F.lit(run_date).cast("date")
    recent = gold
    if lookback_days is not None:
        recent = gold.where(F.to_date("pub_date") >= F.date_sub(d, lookback_days))
    return (
        batch.join(recent.select("article_id").distinct(), "article_id", "left_anti")
        .withColumn("run_date", d)
        .select(*NEWS_COLUMNS)
    )


def gold_news_history(silver: DataFrame, existing: DataFrame | None = None, lookback_days: int = 14) -> DataFrame:
    """All daily appends of ``silver`` in run-date order, computed in one pass.

    Equivalent to applying :func:`append_news_batch` to each run date in
    ascending order.  Whether a row is appended depends only on earlier
    appends of the same id, so the work is a fold per ``article_id`` over its
    (few) landed days: a row is appended when the newest publication day
    appended before it is older than ``run_date - lookback_days``.  Rows of
    ``existing`` (the stored table) seed the fold.  Returns only new rows.
    """
    row = F.struct(*[F.col(c) for c in NEWS_COLUMNS])
    s = silver.where(F.col("run_date").isNotNull())
    events = s.select("article_id", F.struct(
        F.lit(True).alias("n"), F.col("run_date").alias("d"), F.to_date("pub_date").alias("p"), row.alias("row")).alias("e"))
    if existing is not None:
        seed = existing.groupBy("article_id").agg(F.max(F.to_date("pub_date")).alias("p"))
        events = events.unionByName(seed.select("article_id", F.struct(
            F.lit(False).alias("n"), F.lit(None).cast("date").alias("d"), F.col("p"),
            F.lit(None).cast(silver.select(row.alias("r")).schema["r"].dataType).alias("row")).alias("e")))
    # Stored rows (n = false) sort before new ones, then by run date.
    per_id = events.groupBy("article_id").agg(F.array_sort(F.collect_list("e")).alias("ev"))
    init = F.struct(F.lit(None).cast("date").alias("mx"), F.filter(F.col("ev.row"), lambda r: F.lit(False)).alias("kept"))

    def step(acc, e):
        take = e["n"] & (acc["mx"].isNull() | (acc["mx"] < F.date_sub(e["d"], lookback_days)))
        newmx = F.when(~e["n"] | take, F.greatest(acc["mx"], e["p"])).otherwise(acc["mx"])
        kept = F.when(take, F.array_append(acc["kept"], e["row"])).otherwise(acc["kept"])
        return F.struct(newmx.alias("mx"), kept.alias("kept"))

    kept = per_id.select(F.explode(F.aggregate(F.col("ev"), init, step)["kept"]).alias("r"))
    return kept.select("r.*")


def _tag_contains(tags: Column, value: Column, exact: bool = False) -> Column:
    if exact:
        return F.array_contains(F.split(tags, ","), value)
    return tags.contains(value)


def search_news(gold: DataFrame, ticker: str | None = None, topic: str | None = None, source: str | None = None,
                start: str | None = None, end: str | None = None, exact: bool = False) -> DataFrame:
    """Filtered gold news, newest stored row per article (latest pub_date, then run_date).

    Tag filters are substring tests (a short code also matches longer ones);
    ``exact=True`` matches whole codes instead.  The source compares without case.
    """
    df = gold
    if ticker:
        df = df.where(_tag_contains(F.col("companies"), F.lit(ticker.upper()), exact))
    if topic:
        df = df.where(_tag_contains(F.col("topics"), F.lit(topic), exact))
    if source:
        df = df.where(F.lower("source") == source.lower())
    day = F.to_date("pub_date")
    if start:
        df = df.where(day >= F.lit(start).cast("date"))
    if end:
        df = df.where(day <= F.lit(end).cast("date"))
    best = latest_per_key(df, ["article_id"], [F.col("pub_date").desc_nulls_last(), F.col("run_date").desc_nulls_last()])
    return best.select("article_id", "pub_date", "title", "source", "url", "companies", "topics", "impact", "run_date")


def code_substrings(codes: Column) -> Column:
    """Every substring of every comma-separated code (codes hold no comma, so
    a comma-free text occurs in the joined tag exactly when it occurs in one
    code); lets a substring test run as an equi-join."""
    return F.array_distinct(
        F.flatten(
            F.transform(
                F.split(codes, ","),
                lambda c: F.flatten(
                    F.transform(
                        F.sequence(F.lit(1), F.greatest(F.length(c), F.lit(1))),
                        lambda i: F.transform(
                            F.sequence(F.lit(1), F.greatest(F.length(c) - i + 1, F.lit(1))),
                            lambda n: F.substring(c, i, n),
                        ),
                    )
                ),
            )
        )
    )


def tagged_companies(gold: DataFrame, tickers: DataFrame) -> DataFrame:
    """(companies, ticker): which of the ``tickers`` occur in each distinct company tag.

    The substring test runs once per tag value, not per article; articles then
    find their tickers by an equi-join on ``companies``.
    """
    tags = gold.where(F.col("companies") != "").select("companies").distinct()
    return tags.select("companies", F.explode(code_substrings(F.col("companies"))).alias("ticker")).join(tickers.select("ticker").distinct(), "ticker")


def news_around(gold: DataFrame, requests: DataFrame, days: int = 3, k: int = 20) -> DataFrame:
    """For each request ``(ticker, date)``, its ``k`` newest articles tagged
    with the ticker (substring of ``companies``) within ``days`` either side.

    Band join as an equi-join: requests expand to their ``2*days+1`` days, only
    articles of these days are looked at, and they join on ``(ticker, day)``.
    Stored repeats of an article are kept.
    """
    req = (
        requests.select(F.upper("ticker").alias("ticker"), "date").distinct()
        .withColumn("day", F.explode(F.sequence(F.date_sub("date", days), F.date_add("date", days))))
    )
    arts = gold.select("article_id", "pub_date", "title", "source", "impact", "run_date", "companies").withColumn("day", F.to_date("pub_date"))
    near = arts.join(req.select("day").distinct(), "day", "left_semi")
    joined = near.join(tagged_companies(near, req), "companies").join(req, ["ticker", "day"])
    ranked = top_k_per_key(
        joined, ["ticker", "date"],
        [F.col("pub_date").desc_nulls_last(), F.col("article_id"), F.col("run_date")], k,
    )
    return ranked.select("ticker", "date", F.col("rank").cast("int"), "article_id", "pub_date", "title", "source", "impact")


def _briefing_order() -> list[Column]:
    signed = F.when(F.col("impact").isin("positive", "negative"), 0).otherwise(1)
    return [signed, F.col("weight").desc_nulls_last(), F.col("pub_date").desc_nulls_last(), F.col("article_id")]


def dedupe_latest_article(gold: DataFrame) -> DataFrame:
    return latest_per_key(gold, ["article_id"], [F.col("pub_date").desc_nulls_last(), F.col("run_date").desc_nulls_last()])


def briefing_selection(gold: DataFrame, as_of: str, days: int = 2, k: int = 35) -> DataFrame:
    """The ``k`` articles of a daily briefing: published on or after
    ``as_of - days``, one row per article, signed impact first, then
    authority weight, then recency."""
    recent = gold.where(F.to_date("pub_date") >= F.date_sub(F.lit(as_of).cast("date"), days))
    best = dedupe_latest_article(recent)
    ranked = best.withColumn("rank", F.row_number().over(_global_window())).where(F.col("rank") <= k)
    return ranked.select(F.col("rank").cast("int"), "article_id", "title", "source", "impact", "url", "weight", "pub_date")


def _global_window():
    from pyspark.sql import Window

    return Window.orderBy(*_briefing_order())


def briefing_selections(gold: DataFrame, dates: DataFrame, days: int = 2, k: int = 35) -> DataFrame:
    """:func:`briefing_selection` for every ``as_of`` in ``dates`` at once.

    The newest row of an article is in a date's window whenever any of its
    rows is (the window is open-ended), so articles are deduplicated once.
    Each day keeps only its own top ``k``; a date's selection is the top
    ``k`` of the daily lists from ``as_of - days`` up to the last day, joined
    on day rather than by a range condition.
    """
    best = dedupe_latest_article(gold).withColumn("day", F.to_date("pub_date"))
    daily = top_k_per_key(best, ["day"], _briefing_order(), k, rank_col="_drank").drop("_drank")
    last_day = best.agg(F.max("day")).scalar()
    want = dates.select(F.col("as_of").cast("date").alias("as_of")).distinct().withColumn(
        "day", F.explode(F.sequence(F.date_sub("as_of", days), F.greatest(last_day, F.date_sub("as_of", days))))
    )
    cand = want.join(daily, "day")
    ranked = top_k_per_key(cand, ["as_of"], _briefing_order(), k)
    return ranked.select("as_of", F.col("rank").cast("int"), "article_id", "title", "source", "impact", "url", "weight", "pub_date")


def briefing_context(selection: DataFrame) -> DataFrame:
    """One numbered text block, a line per selected article in rank order."""
    line = F.concat(
        F.lit("["), (F.col("rank") - 1).cast("string"), F.lit("] ["), F.coalesce("source", F.lit("")), F.lit("] "),
        F.coalesce("title", F.lit("")), F.lit(" (impact: "),
        F.when(F.col("impact").isNull() | (F.col("impact") == ""), F.lit("neutral")).otherwise(F.col("impact")),
        F.lit(")"),
    )
    lines = F.sort_array(F.collect_list(F.struct(F.col("rank"), line.alias("line"))))
    return selection.agg(
        F.coalesce(F.array_join(F.transform(lines, lambda x: x["line"]), "\n"), F.lit("")).alias("context"),
        F.count(F.lit(1)).cast("int").alias("article_count"),
    )


def causality_view(move: DataFrame, around: DataFrame, macro_facts: DataFrame) -> DataFrame:
    """Nest each request's articles and the macro values of its year under its price move.

    Articles per request are bounded by the top-k of :func:`news_around`, and
    macro values per year by the indicator list, so each nested array is small.
    """
    arts = around.groupBy("ticker", "date").agg(
        F.sort_array(F.collect_list(F.struct("rank", "article_id", "title", "pub_date", "impact"))).alias("news")
    )
    years = move.select(F.year("date").alias("year")).distinct()
    mac = macro_facts.join(years, "year", "left_semi").groupBy("year").agg(
        F.sort_array(F.collect_list(F.struct("indicator_name", "country_code", "value"))).alias("macro")
    )
    empty_news = F.array().cast("array<struct<rank:int,article_id:string,title:string,pub_date:timestamp,impact:string>>")
    empty_macro = F.array().cast("array<struct<indicator_name:string,country_code:string,value:float>>")
    out = move.join(arts, ["ticker", "date"], "left").withColumn("year", F.year("date")).join(mac, "year", "left")
    return out.select(
        "ticker", "date", "bar_date", "close", "prev_close", "change_pct",
        F.coalesce("news", empty_news).alias("news"), F.coalesce("macro", empty_macro).alias("macro"),
    )


def resolve_briefings(responses: DataFrame, gold: DataFrame, days: int = 2, k: int = 35) -> DataFrame:
    """Landed briefing answers as headline and bullets, each bullet's
    article reference resolved against that day's briefing selection.

    An answer is keyed ``briefing-<yyyy-MM-dd>``; a bullet's integer ``ref``
    in ``[0, article_count)`` gets that article's url and source, any other
    ref gets empty strings.  An answer that is not a JSON object gives one
    row with an error.  A key whose date isn't in the calendar belongs to no day
    and is left out.
    """
    from marketlake.functions import jsonvalues as J

    ans = responses.where((F.col("kind") == "briefing") & F.col("report_id").rlike(r"^briefing-\d{4}-\d{2}-\d{2}$"))
    ans = ans.select(
        F.try_to_date(F.substring("report_id", 10, 10), "yyyy-MM-dd").alias("briefing_date"), "extracted_at",
        J.parse(J.strip_code_fence(F.col("text"))).alias("v"),
    ).where(F.col("briefing_date").isNotNull()).withColumn("ok", J.is_object(F.col("v")))
    sel = briefing_selections(gold, ans.select(F.col("briefing_date").alias("as_of")), days, k)
    counts = sel.groupBy(F.col("as_of").alias("briefing_date")).agg(F.count(F.lit(1)).cast("int").alias("article_count"))

    def section(name: str, path: str) -> DataFrame:
        return ans.where("ok").select(
            "briefing_date", J.text(F.col("v"), "$.headline").alias("headline"), F.lit(name).alias("section"),
            F.posexplode(J.items(F.col("v"), path)).alias("pos", "b"),
        ).select("briefing_date", "headline", "section", F.col("pos").cast("int").alias("pos"),
                 J.text(F.col("b"), "$.text").alias("text"), J.integer(F.col("b"), "$.ref").alias("ref"))

    bullets = section("kz", "$.kz_bullets").unionByName(section("world", "$.world_bullets"))
    bullets = bullets.join(counts, "briefing_date", "left").withColumn("article_count", F.coalesce("article_count", F.lit(0)))
    arts = sel.select(F.col("as_of").alias("briefing_date"), (F.col("rank") - 1).cast("bigint").alias("ref"),
                      F.col("url").alias("a_url"), F.col("source").alias("a_source"))
    j = bullets.join(arts, ["briefing_date", "ref"], "left")
    in_range = F.col("ref").isNotNull() & (F.col("ref") >= 0) & (F.col("ref") < F.col("article_count"))
    good = j.select(
        "briefing_date", "headline", "section", "pos", "text", "ref",
        F.when(in_range, F.col("a_url")).otherwise(F.lit("")).alias("url"),
        F.when(in_range, F.col("a_source")).otherwise(F.lit("")).alias("source"),
        "article_count", F.lit(None).cast("string").alias("error"),
    )
    bad = ans.where(~F.col("ok")).join(counts, "briefing_date", "left").select(
        "briefing_date", F.lit("").alias("headline"), F.lit(None).cast("string").alias("section"),
        F.lit(None).cast("int").alias("pos"), F.lit(None).cast("string").alias("text"), F.lit(None).cast("bigint").alias("ref"),
        F.lit("").alias("url"), F.lit("").alias("source"), F.coalesce("article_count", F.lit(0)).alias("article_count"),
        F.lit("invalid response").alias("error"),
    )
    return good.unionByName(bad)
