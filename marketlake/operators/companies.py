"""Companies: cleaned daily snapshots and the type-2 company dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.common import latest_per_key

TRACKED = ["sector", "industry", "country", "marketCap", "currency"]
OPEN_END = "9999-12-31"
SILVER_COLS = ["ticker", "shortName", "sector", "industry", "country", "marketCap", "currency", "run_date"]
DIM_COLS = ["company_key", "ticker", "shortName", "sector", "industry", "country", "marketCap", "currency",
            "valid_from", "valid_to", "is_current"]


def silver_companies(raw: DataFrame) -> DataFrame:
    """One cleaned snapshot row per ``(ticker, run_date)``.

    The ticker is the trimmed, upper-cased symbol; rows without a ticker or a
    sector, or whose run date does not parse, are dropped.  Among repeats the
    largest market cap wins, then the greatest name, then the greatest industry.
    """
    df = raw.select(
        F.upper(F.trim("symbol")).alias("ticker"), "shortName", "sector", "industry", "country", "marketCap", "currency",
        F.try_to_date("run_date", "yyyy-MM-dd").alias("run_date"),
    ).where(F.col("ticker").isNotNull() & (F.col("ticker") != "") & F.col("sector").isNotNull() & F.col("run_date").isNotNull())
    order = [F.col("marketCap").desc_nulls_last(), F.col("shortName").desc_nulls_last(), F.col("industry").desc_nulls_last(),
             *[F.col(c).asc_nulls_last() for c in ("sector", "country", "currency")]]
    return latest_per_key(df, ["ticker", "run_date"], order).select(*SILVER_COLS)


def add_listing_stubs(silver: DataFrame, listed: DataFrame, country: str = "KZ", currency: str = "KZT") -> DataFrame:
    """Add a placeholder row for every listed ticker missing from a non-empty
    snapshot day."""
    # Every listed ticker expands to the snapshot days, of which there are as many as the calendar has at most.
    days = silver.agg(F.collect_set("run_date").alias("d")).select("d").scalar()
    wanted = listed.select("ticker").where(F.col("ticker").isNotNull()).distinct().select("ticker", F.explode(days).alias("run_date"))
    missing = wanted.join(silver.select("ticker", "run_date"), ["ticker", "run_date"], "left_anti")
    stubs = missing.select(
        "ticker", F.lit(None).cast("string").alias("shortName"), F.lit(None).cast("string").alias("sector"),
        F.lit(None).cast("string").alias("industry"), F.lit(country).alias("country"),
        F.lit(None).cast("bigint").alias("marketCap"), F.lit(currency).alias("currency"), "run_date",
    )
    return silver.select(*SILVER_COLS).unionByName(stubs)


def company_key(ticker: Column, valid_from: Column) -> Column:
    """Stable 64-bit surrogate key of a version."""
    return F.xxhash64(ticker, valid_from.cast("string"))


def _changed(prev_prefix: str) -> Column:
    cond = F.lit(False)
    for c in TRACKED:
        cond = cond | ~F.col(c).eqNullSafe(F.col(f"{prev_prefix}{c}"))
    return cond


def _versions(rows: DataFrame) -> DataFrame:
    """Version starts among dated rows ordered per ticker.  ``rows`` holds
    snapshots (``_base`` false) and optionally one baseline row per ticker
    (``_base`` true, sorting first) that stands for its current version."""
    w = Window.partitionBy("ticker").orderBy(F.col("_base").desc(), F.col("run_date"))
    lagged = rows.select("*", *[F.lag(c).over(w).alias(f"_p_{c}") for c in TRACKED], F.lag("run_date").over(w).alias("_p_d"))
    return lagged.where(F.col("_p_d").isNull() | _changed("_p_"))


def scd2_history(silver: DataFrame) -> DataFrame:
    """Rebuild the type-2 company dimension from all dated snapshots in one pass.

    A version starts at a ticker's first snapshot and at every snapshot whose
    tracked values differ null-safely from the previous snapshot; it carries
    the values of that snapshot, and ends where the next version starts.
    The window is per ticker over its snapshot days, bounded by the calendar.
    """
    starts = _versions(silver.select(*SILVER_COLS).withColumn("_base", F.lit(False)))
    return _close_versions(starts)


def _close_versions(starts: DataFrame) -> DataFrame:
    w = Window.partitionBy("ticker").orderBy("run_date")
    nxt = F.lead("run_date").over(w)
    valid_to = F.coalesce(nxt, F.lit(OPEN_END).cast("date"))
    return starts.select(
        company_key(F.col("ticker"), F.col("run_date")).alias("company_key"), "ticker", "shortName", "sector",
        "industry", "country", "marketCap", "currency", F.col("run_date").alias("valid_from"),
        valid_to.alias("valid_to"), (valid_to == F.lit(OPEN_END).cast("date")).alias("is_current"),
    )


def changed_keys(dim: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Tickers whose current version differs from the snapshot in any tracked
    field, compared null-safely (a change to or from null counts)."""
    cur = dim.where("is_current").select("ticker", *[F.col(c).alias(f"_c_{c}") for c in TRACKED])
    j = snapshot.select("ticker", *TRACKED).join(cur, "ticker")
    return j.where(_changed("_c_")).select("ticker").distinct()


def merge_company_snapshots(dim: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Merge dated snapshots into a stored dimension, as if each day were
    merged in ascending order.

    Each ticker's current version acts as the baseline; a snapshot that
    differs from the one before it (or from the baseline) closes the open
    version on its run date and opens a new one.  New tickers are inserted,
    missing tickers stay current and closed versions are kept.  Snapshots
    dated on or before the dimension's newest ``valid_from`` are ignored, so
    re-merging a day already merged changes nothing.  One day is the daily
    merge; many days give the same result as merging them one by one.
    """
    merged_upto = dim.agg(F.max("valid_from")).scalar()
    snaps = snapshots.select(*SILVER_COLS).where(merged_upto.isNull() | (F.col("run_date") > merged_upto))
    current = dim.where("is_current")
    base = current.select(
        "ticker", "shortName", "sector", "industry", "country", "marketCap", "currency",
        F.col("valid_from").alias("run_date"), F.lit(True).alias("_base"),
    )
    starts = _versions(base.unionByName(snaps.withColumn("_base", F.lit(False)))).where(~F.col("_base")).drop("_base")
    first_change = starts.groupBy("ticker").agg(F.min("run_date").alias("_close"))
    # Open versions of tickers that changed are closed at their first change.
    closed_now = current.join(first_change, "ticker").select(
        *[c for c in DIM_COLS if c not in ("valid_to", "is_current")],
        F.col("_close").alias("valid_to"), F.lit(False).alias("is_current"),
    )
    untouched = dim.join(first_change, "ticker", "left_anti").unionByName(
        dim.where(~F.col("is_current")).join(first_change.select("ticker"), "ticker", "left_semi")
    )
    return untouched.unionByName(closed_now).unionByName(_close_versions(starts)).select(*DIM_COLS)


def current_companies(dim: DataFrame) -> DataFrame:
    return dim.where("is_current").select("company_key", "ticker", "shortName", "sector", "industry", "country",
                                          "marketCap", "currency", "valid_from")


def company_profile(dim: DataFrame, ticker: str | None = None) -> DataFrame:
    """Per ticker the version with the newest ``valid_from``, current or not."""
    df = dim if ticker is None else dim.where(F.upper("ticker") == ticker.upper())
    best = latest_per_key(df, ["ticker"], [F.col("valid_from").desc()])
    return best.select(*[c for c in DIM_COLS if c != "company_key"])
