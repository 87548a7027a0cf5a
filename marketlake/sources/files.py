"""Stored report files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.filings import storage_path
from marketlake.sources.file_heads import read_file_heads

PDF_MAGIC = b"%PDF"


def read_report_files(spark: SparkSession, path: str) -> DataFrame:
    """The reports among the files under ``path``, which has one folder per ticker.  Only signatures are read."""
    return named_reports(read_file_heads(spark, path, len(PDF_MAGIC)))


def named_reports(files: DataFrame) -> DataFrame:
    """Files (path, length, head) that start with the PDF signature, named by
    ticker and fiscal year as the catalog stores them.

    The ticker is the parent folder and the year the first ``20dd`` in the
    file name; files without a year are left out.
    """
    df = files.where(F.substring("head", 1, len(PDF_MAGIC)) == F.lit(PDF_MAGIC))
    ticker = F.regexp_extract("path", r"/([^/]+)/[^/]+$", 1)
    year = F.regexp_extract(F.regexp_extract("path", r"/([^/]+)$", 1), r"(20\d{2})", 1)
    out = df.select("path", ticker.alias("ticker"), F.when(year != "", year.cast("bigint")).alias("fiscal_year"), "length")
    return out.where(F.col("fiscal_year").isNotNull()).withColumn("storage_path", storage_path(F.col("ticker"), F.col("fiscal_year")))


def read_geojson_files(spark: SparkSession, path: str) -> DataFrame:
    """GeoJSON files under ``path`` as ``(layer, body)`` rows, the layer being
    the file name without its extension; feed the result to
    :func:`marketlake.operators.geo.read_features`."""
    df = spark.read.text(path, wholetext=True).withColumn("file", F.input_file_name())
    layer = F.regexp_extract("file", r"([^/]+?)\.(?:geo)?json$", 1)
    return df.select(layer.alias("layer"), F.col("value").alias("body"))
