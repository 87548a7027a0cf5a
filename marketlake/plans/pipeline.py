"""The whole daily chain: payloads to bronze, bronze to silver, silver to gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import macro
from marketlake.plans import layers, refresh
from marketlake.session import new_run_folder
from marketlake.sources import schemas, storage


def full_refresh(spark: SparkSession, root: str, warehouse: str | None = None, run_dates: list[str] | None = None) -> DataFrame:
    """Load prices, macro values, companies and news through all layers, and report the rows of each stored table.

    Each feed's silver is built from the bronze files just written, together
    with the landed rows, and its gold table from that silver.  ``run_dates``
    chooses the days; without it all days that aren't loaded yet are, so a
    repeated run into the same ``warehouse`` resumes and adds nothing.
    """
    wh = warehouse or new_run_folder(spark, "warehouse")
    raw = lambda name: layers.raw(spark, root, name)
    gold = {
        "fact_stock_prices": refresh.load_prices(spark, wh, raw("feed_payloads"), raw("bars_raw"), run_dates),
        "fact_macro_indicators": refresh.load_macro(spark, wh, raw("feed_payloads"), raw("macro_raw"), run_dates),
        "dim_company": refresh.load_companies(spark, wh, raw("site_payloads"), raw("company_snapshots"), run_dates),
        "news_articles": refresh.load_news(spark, wh, layers.article_payloads(spark, root), raw("lexicon_terms"), run_dates, landed=raw("news_raw")),
    }
    silver = {"prices": schemas.SILVER_PRICES, "macro": schemas.SILVER_MACRO, "companies": schemas.SILVER_COMPANIES, "news": schemas.SILVER_NEWS}
    silver = {name: storage.read_silver(spark, f"{wh}/silver/{name}", schema) for name, schema in silver.items()}
    storage.write_snapshot(macro.dim_country(silver["macro"]), f"{wh}/gold/dim_country")
    gold["dim_country"] = storage.read_snapshot(spark, f"{wh}/gold/dim_country", schemas.DIM_COUNTRY)
    bronze = {name: spark.read.schema("run_date string").json(f"{wh}/bronze/{name}") for name in storage.list_dirs(spark, f"{wh}/bronze")}
    tables = [(layer, name, df.count()) for layer, found in (("bronze", bronze), ("silver", silver), ("gold", gold)) for name, df in found.items()]
    return spark.createDataFrame(tables, "layer string, table_name string, rows long").withColumn("warehouse", F.lit(wh))
