"""Macro indicators: silver cleaning, the macro fact, the country dimension and queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.common import latest_per_key

# Preference between sources of the same indicator value: lower wins.
SOURCE_PRIORITY = {"central_bank": 0, "worldbank": 1}

# Display names of the country codes this library knows by default.
COUNTRY_NAMES = {"KZ": "Kazakhstan", "RU": "Russia", "CN": "China", "US": "United States", "GB": "United Kingdom"}

SILVER_COLS = ["country", "indicator_code", "indicator_name", "date", "value", "run_date", "source", "year"]


def _source_rank():
    expr = None
    for k, v in SOURCE_PRIORITY.items():
        expr = F.when(F.col("source") == k, v) if expr is None else expr.when(F.col("source") == k, v)
    return expr.otherwise(len(SOURCE_PRIORITY))


def silver_macro(raw: DataFrame) -> DataFrame:
    """One value per ``(country, indicator_name, year, run_date)``.

    ``year`` is the date text read as an integer; rows without a year,
    country or value are dropped.  The central bank wins over the world
    source, then the larger value, then the greater indicator code.
    """
    df = raw.select(
        "country", "indicator_code", "indicator_name", "date", F.col("value").cast("float").alias("value"),
        F.try_to_date("run_date", "yyyy-MM-dd").alias("run_date"), "source", F.col("date").try_cast("int").alias("year"),
    ).where(F.col("year").isNotNull() & F.col("country").isNotNull() & F.col("value").isNotNull())
    order = [_source_rank(), F.col("value").desc_nulls_last(), F.col("indicator_code").desc_nulls_last(),
             F.col("date").asc_nulls_last(), F.col("source").asc_nulls_last()]
    return latest_per_key(df, ["country", "indicator_name", "year", "run_date"], order).select(*SILVER_COLS)


def fact_macro(silver: DataFrame, load_date: str) -> DataFrame:
    """One value per ``(country_code, indicator_name, year)`` over all run
    dates: central bank first, then the newest run date, then the larger value."""
    order = [_source_rank(), F.col("run_date").desc_nulls_last(), F.col("value").desc_nulls_last()]
    best = latest_per_key(silver, ["country", "indicator_name", "year"], order)
    return best.select(
        F.col("country").alias("country_code"), "indicator_name", "year", "value", F.lit(load_date).cast("date").alias("run_date")
    )


def dim_country(silver: DataFrame, names: dict[str, str] = COUNTRY_NAMES) -> DataFrame:
    """Distinct country codes with a display name where one is known."""
    spark = silver.sparkSession
    lookup = spark.createDataFrame(sorted(names.items()), "country string, country_name string")
    return silver.select("country").distinct().join(F.broadcast(lookup), "country", "left")


def macro_series(facts: DataFrame, indicator: str | None = None, countries: list[str] | None = None,
                 start: int | None = None, end: int | None = None) -> DataFrame:
    df = facts
    if indicator:
        df = df.where(F.col("indicator_name") == indicator)
    if countries:
        df = df.where(F.col("country_code").isin([c.upper() for c in countries]))
    if start is not None:
        df = df.where(F.col("year") >= start)
    if end is not None:
        df = df.where(F.col("year") <= end)
    return df.select("country_code", "indicator_name", "year", "value")


def macro_comparison(facts: DataFrame, indicator: str, countries: list[str]) -> DataFrame:
    """Year x country table of one indicator; gaps stay null."""
    df = facts.where((F.col("indicator_name") == indicator) & F.col("country_code").isin(countries))
    wide = df.groupBy("year").pivot("country_code", countries).agg(F.first("value"))
    return wide.select("year", *[F.col(c).alias(c.lower()) for c in countries])


def macro_latest(facts: DataFrame, indicator: str, countries: list[str]) -> DataFrame:
    """Latest year and value per listed country; countries with no data kept with nulls."""
    spark = facts.sparkSession
    wanted = spark.createDataFrame([(c,) for c in countries], "country_code string")
    df = facts.where((F.col("indicator_name") == indicator) & F.col("country_code").isin(countries))
    best = df.groupBy("country_code").agg(F.max_by(F.struct("year", "value"), "year").alias("b"))
    return wanted.join(best, "country_code", "left").select("country_code", F.col("b.year").alias("year"), F.col("b.value").alias("value"))


def list_indicators(facts: DataFrame) -> DataFrame:
    return facts.select("indicator_name").distinct()
