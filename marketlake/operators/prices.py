"""Prices: cleaning landed bars, the calendar, the price fact and price queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.dates import parse_day
from marketlake.functions.numeric import nan_to_null, r2, safe_div
from marketlake.operators.common import latest_per_key, top_k_per_key

# Currency each feed's bars are quoted in; the landed label is not trusted.
FEED_CURRENCY = {"exchange": "KZT", "global": "USD"}
# Preference between feeds when both land the same bar: lower wins.
FEED_PRIORITY = {"exchange": 0, "global": 1}

CALENDAR_START = "2000-01-01"
CALENDAR_END = "2030-12-31"

PRICE_COLS = ["date", "ticker", "open", "high", "low", "close", "volume", "currency", "run_date"]


def _map_lit(d: dict, col: Column) -> Column:
    expr = None
    for k, v in d.items():
        expr = F.when(col == k, F.lit(v)) if expr is None else expr.when(col == k, F.lit(v))
    return expr


def clean_bars(raw: DataFrame) -> DataFrame:
    """Typed, filtered bars, before deduplication (``feed`` and ``seq`` kept)."""
    ticker = F.upper(F.trim("ticker"))
    return (
        raw.select(
            parse_day(F.col("date")).alias("date"),
            ticker.alias("ticker"),
            *[nan_to_null(F.col(c)).cast("float").alias(c) for c in ("open", "high", "low", "close")],
            nan_to_null(F.col("volume")).try_cast("bigint").alias("volume"),
            _map_lit(FEED_CURRENCY, F.col("feed")).alias("currency"),
            F.try_to_date("run_date", "yyyy-MM-dd").alias("run_date"),
            "feed",
            "seq",
        )
        .where(F.col("ticker").isNotNull() & (F.col("ticker") != "") & F.col("date").isNotNull() & F.col("close").isNotNull())
    )


def bar_preference() -> list[Column]:
    """Newest run date, then the exchange feed, then the latest landing."""
    return [
        F.col("run_date").desc_nulls_last(),
        _map_lit(FEED_PRIORITY, F.col("feed")).asc_nulls_last(),
        F.col("seq").desc_nulls_last(),
        # Lines with the same landing number may still differ; settle by value.
        *[F.col(c).asc_nulls_last() for c in ("close", "open", "high", "low", "volume")],
    ]


def silver_prices(raw: DataFrame) -> DataFrame:
    """One cleaned bar per ``(ticker, date)`` from both feeds."""
    return latest_per_key(clean_bars(raw), ["ticker", "date"], bar_preference()).select(*PRICE_COLS)


def dim_date(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Calendar rows from ``start`` to ``end``: ``yyyyMMdd`` key, ISO week,
    Sunday = 1, weekend on days 1 and 7."""
    n = spark.range(1).select(F.datediff(F.lit(end).cast("date"), F.lit(start).cast("date")).alias("n")).first()["n"]
    d = F.date_add(F.lit(start).cast("date"), F.col("id").cast("int"))
    return spark.range(0, n + 1, numPartitions=1).select(d.alias("date")).select(
        date_key(F.col("date")).alias("date_key"),
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        F.weekofyear("date").alias("week"),
        F.dayofweek("date").alias("day_of_week"),
        F.dayofweek("date").isin(1, 7).alias("is_weekend"),
    )


def trading_calendar(calendar: DataFrame, bars: DataFrame) -> DataFrame:
    """The calendar with ``tickers_traded``: how many tickers have a bar on the day (0 when the markets were closed)."""
    traded = bars.groupBy("date").agg(F.count_distinct("ticker").alias("tickers_traded"))
    return calendar.join(traded, "date", "left").select(*calendar.columns, F.coalesce("tickers_traded", F.lit(0)).alias("tickers_traded"))


def date_key(d: Column) -> Column:
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_date(k: Column) -> Column:
    """Calendar date of a ``yyyyMMdd`` key."""
    return F.make_date((k / 10000).cast("int"), ((k / 100) % 100).cast("int"), (k % 100).cast("int"))


def keyed_prices(silver: DataFrame, load_date: str, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Silver bars as price-fact rows keyed by calendar date, stamped with the load date.

    The calendar key is computed from the date (the calendar is a pure
    function of the date), and bars outside the calendar's range are dropped,
    exactly as an inner join to the calendar would.
    """
    return silver.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))).select(
        date_key(F.col("date")).alias("date_key"), "ticker", "open", "high", "low", "close", "volume", "currency",
        F.lit(load_date).cast("date").alias("run_date"),
    )


def fact_prices_new_rows(silver: DataFrame, stored: DataFrame, load_date: str,
                         start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Price-fact rows of the silver bars whose ``(date_key, ticker)`` is not stored yet.

    Only stored keys inside the incoming date range can collide, so the stored
    side is cut to that range (two scalar subqueries) before the anti-join
    shuffles it: a daily load moves one day's stored keys, not the history.
    """
    new = keyed_prices(silver, load_date, start, end)
    bounds = new.agg(F.min("date_key").alias("lo"), F.max("date_key").alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    existing = stored.select("date_key", "ticker").where(F.col("date_key").between(lo, hi))
    return new.join(existing, ["date_key", "ticker"], "left_anti")


def with_dates(facts: DataFrame) -> DataFrame:
    return facts.withColumn("date", key_date(F.col("date_key")))


def _double_prices(df: DataFrame) -> list[Column]:
    return [F.col(c).cast("double").alias(c) for c in ("open", "high", "low", "close")]


def latest_prices(facts: DataFrame) -> DataFrame:
    """Newest bar per ticker, prices widened to double."""
    best = latest_per_key(with_dates(facts), ["ticker"], [F.col("date_key").desc()])
    return best.select("ticker", "date", *_double_prices(best), "volume", "currency")


def price_history(facts: DataFrame, start: str, end: str, tickers: list[str] | None = None) -> DataFrame:
    """Bars with their calendar dates in ``[start, end]``; optional ticker filter."""
    lo, hi = date_key(F.lit(start).cast("date")), date_key(F.lit(end).cast("date"))
    df = facts.where(F.col("date_key").between(lo, hi))
    if tickers:
        df = df.where(F.upper("ticker").isin([t.upper() for t in tickers]))
    df = with_dates(df)
    return df.select("ticker", "date", *_double_prices(df), "volume", "currency")


def price_move(facts: DataFrame, requests: DataFrame, lookback_days: int = 5) -> DataFrame:
    """For each request ``(ticker, date)``: the last bar in
    ``[date - lookback_days, date]``, the bar before it in that window, and
    the change between their closes.

    A bounded as-of join: each request expands to its ``lookback_days + 1``
    candidate days and equi-joins the facts on ``(ticker, date)``; the two
    newest matches per request are kept.
    """
    req = requests.select(F.upper("ticker").alias("ticker"), F.col("date").cast("date").alias("date")).distinct()
    cand = req.withColumn("off", F.explode(F.sequence(F.lit(0), F.lit(lookback_days)))).withColumn(
        "date_key", date_key(F.date_sub("date", F.col("off")))
    )
    bars = facts.select("ticker", "date_key", *_double_prices(facts), "currency")
    joined = cand.join(bars, ["ticker", "date_key"])
    top2 = top_k_per_key(joined, ["ticker", "date"], [F.col("date_key").desc()], 2, rank_col="_r")
    agg = top2.groupBy("ticker", "date").agg(
        F.min_by(F.struct("date_key", "open", "high", "low", "close", "currency"), "_r").alias("b"),
        F.max_by(F.when(F.col("_r") == 2, F.col("close")), "_r").alias("prev_close"),
    )
    close = F.col("b.close")
    prev = F.col("prev_close")
    return agg.select(
        "ticker", "date", key_date(F.col("b.date_key")).alias("bar_date"),
        F.col("b.open").alias("open"), F.col("b.high").alias("high"), F.col("b.low").alias("low"), close.alias("close"),
        F.col("b.currency").alias("currency"), prev.alias("prev_close"),
        F.when(prev.isNotNull() & (prev != 0), r2(F.lit(100.0) * (close - prev) / prev)).alias("change_pct"),
    )


def month_requests(bars: DataFrame, start: str, end: str) -> DataFrame:
    """Every ticker of the bars with every calendar day of ``[start, end]``."""
    days = F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return bars.select("ticker").distinct().select("ticker", days.alias("date"))


def in_reach(facts: DataFrame, start: str, end: str, lookback_days: int = 5) -> DataFrame:
    """The facts that price moves of days in ``[start, end]`` can need.

    The bounds are on the key's date, so Spark applies them at the scan, before bars are deduplicated.
    """
    first = F.date_sub(F.lit(start).cast("date"), lookback_days)
    return facts.where(F.col("date_key").between(date_key(first), date_key(F.lit(end).cast("date"))))


TIMEFRAMES = {"30": 30, "90": 90, "365": 365, "all": None}


def period_range(facts: DataFrame, as_of: str, timeframes: dict[str, int | None] = TIMEFRAMES) -> DataFrame:
    """Highest and lowest close per ticker over each timeframe ending at ``as_of``.

    One pass: every bar is tagged with the timeframes it falls in, then a
    single grouped aggregate (partial on the map side) computes all ranges.
    """
    a = F.lit(as_of).cast("date")
    df = with_dates(facts)
    members = []
    for name, n in timeframes.items():
        if n is None:
            members.append(F.lit(name))
        else:
            members.append(F.when(F.col("date").between(F.date_sub(a, n), a), F.lit(name)))
    tagged = df.select("ticker", F.col("close").cast("double").alias("close"),
                       F.explode(F.array_compact(F.array(*members))).alias("timeframe"))
    return tagged.groupBy("ticker", "timeframe").agg(F.max("close").alias("high_close"), F.min("close").alias("low_close"))


def last_trading_day(silver: DataFrame, as_of: str, window_days: int = 10) -> DataFrame:
    """Per ticker, the latest bar date in ``[as_of - window_days, as_of - 1]``,
    else ``as_of - 1``; ``had_bar`` tells which."""
    a = F.lit(as_of).cast("date")
    inside = F.col("date").between(F.date_sub(a, window_days), F.date_sub(a, 1))
    agg = silver.groupBy("ticker").agg(F.max(F.when(inside, F.col("date"))).alias("_d"))
    return agg.select("ticker", F.coalesce("_d", F.date_sub(a, 1)).alias("last_day"), F.col("_d").isNotNull().alias("had_bar"))


def price_gaps(bars: DataFrame) -> DataFrame:
    """Runs of a feed's trading days on which a ticker has no bar in it, between two days on which it has one.

    A feed trades on the days on which any ticker has a bar there.  These days
    are numbered, and a ticker's neighbouring bars whose numbers are apart have a gap between them.
    """
    in_feed = Window.partitionBy("feed").orderBy("date")
    trading = bars.select("feed", "date").distinct().select(
        "feed", "date", F.row_number().over(in_feed).alias("n"), F.lag("date").over(in_feed).alias("day_before"), F.lead("date").over(in_feed).alias("day_after"))
    by_day = Window.partitionBy("feed", "ticker").orderBy("date")
    placed = bars.select("feed", "ticker", "date").distinct().join(trading, ["feed", "date"])
    gaps = placed.select("feed", "ticker", F.lag("day_after").over(by_day).alias("first_day"), F.col("day_before").alias("last_day"),
                         (F.col("n") - F.lag("n").over(by_day) - 1).cast("bigint").alias("days"))
    return gaps.where("days > 0")


def quote_board(latest: DataFrame, watchlist: DataFrame, names: DataFrame) -> DataFrame:
    """Per watchlist ticker: name, latest close and intraday change (%)."""
    w = watchlist.select("ticker").distinct()
    nm = names.select("ticker", F.col("shortName").alias("name"))
    lp = latest.select("ticker", "open", "close")
    return w.join(nm, "ticker", "left").join(lp, "ticker", "left").select(
        "ticker", "name", "close", (safe_div(F.col("close") - F.col("open"), F.col("open")) * 100).alias("change_pct")
    )


def range_return(facts: DataFrame, ranges: DataFrame, board: DataFrame) -> DataFrame:
    """Close-to-close % between two dates per ticker (dates put in order);
    the board's intraday change when either bar is missing."""
    r = ranges.select(
        "ticker",
        F.least("start_date", "end_date").alias("start_date"),
        F.greatest("start_date", "end_date").alias("end_date"),
    )
    bars = with_dates(facts).select("ticker", "date", F.col("close").cast("double").alias("close"))
    s = bars.select("ticker", F.col("date").alias("start_date"), F.col("close").alias("c0"))
    e = bars.select("ticker", F.col("date").alias("end_date"), F.col("close").alias("c1"))
    j = r.join(s, ["ticker", "start_date"], "left").join(e, ["ticker", "end_date"], "left").join(
        board.select("ticker", "change_pct"), "ticker", "left"
    )
    both = F.col("c0").isNotNull() & F.col("c1").isNotNull()
    return j.select(
        "ticker", "start_date", "end_date",
        F.when(both, (F.col("c1") - F.col("c0")) / F.nullif(F.col("c0"), F.lit(0)) * 100).otherwise(F.col("change_pct")).alias("return_pct"),
        (~both).alias("fallback"),
    )


def daily_returns(silver: DataFrame) -> DataFrame:
    """Close-to-close return of each bar against the ticker's previous bar.

    The window is per ticker; a ticker's history is bounded by the calendar,
    so no partition grows with the number of tickers.
    """
    w = Window.partitionBy("ticker").orderBy("date")
    prev = F.lag(F.col("close").cast("double")).over(w)
    return silver.select("ticker", "date", (F.col("close").cast("double") / F.when(prev != 0, prev) - 1).alias("ret")).where(
        F.col("ret").isNotNull()
    )


def return_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5/25/50/75/95th percentiles of daily returns per ticker,
    with the exact count; ``accuracy`` bounds the rank error at ``1/accuracy``."""
    probs = [0.05, 0.25, 0.5, 0.75, 0.95]
    r = daily_returns(silver)
    q = F.percentile_approx("ret", probs, accuracy)
    agg = r.groupBy("ticker").agg(F.count("ret").alias("n"), q.alias("q"))
    return agg.select("ticker", "n", *[F.col("q")[i].alias(f"p{int(p * 100):02d}") for i, p in enumerate(probs)])
