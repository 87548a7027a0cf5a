"""Macro jobs: silver values, the macro fact, the country dimension and queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import macro
from marketlake.plans import layers
from marketlake.session import new_run_folder
from marketlake.sources import schemas, storage


def silver_macro_load(spark: SparkSession, root: str) -> DataFrame:
    out = new_run_folder(spark, "silver_macro")
    df = layers.silver_macro(spark, root)
    storage.write_silver(df, out)
    # The frame written is returned as is: listing every day folder back
    # would cost more than recomputing the plan.
    return df


def fact_macro_load(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the macro fact from every silver partition, replacing the table:
    the rebuilt table is a new snapshot, which readers switch to."""
    out = new_run_folder(spark, "fact_macro")
    storage.write_snapshot(layers.macro_facts(spark, root), out, cluster_by=["country_code", "indicator_name", "year"])
    return storage.read_snapshot(spark, out, schemas.FACT_MACRO)


def dim_country_build(spark: SparkSession, root: str) -> DataFrame:
    out = new_run_folder(spark, "dim_country")
    storage.write_snapshot(macro.dim_country(layers.silver_macro(spark, root)), out)
    return storage.read_snapshot(spark, out, schemas.DIM_COUNTRY)


def macro_series(spark: SparkSession, root: str) -> DataFrame:
    return macro.macro_series(layers.macro_facts(spark, root), "inflation_cpi", ["kz", "ru"], 2010, 2026)


def macro_comparison(spark: SparkSession, root: str) -> DataFrame:
    return macro.macro_comparison(layers.macro_facts(spark, root), "gdp_growth", ["KZ", "RU", "CN", "US"])


def macro_latest(spark: SparkSession, root: str) -> DataFrame:
    return macro.macro_latest(layers.macro_facts(spark, root), "gdp_growth", ["KZ", "RU", "CN", "US", "BR"])


def indicator_list(spark: SparkSession, root: str) -> DataFrame:
    return macro.list_indicators(layers.macro_facts(spark, root))
