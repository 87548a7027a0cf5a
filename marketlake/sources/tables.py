"""Reading the landed tables of a data folder with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketlake.sources import schemas


#: Names of the one time zone in which dates are cut from instants.
UTC_NAMES = {"UTC", "Etc/UTC", "GMT", "Etc/GMT", "Universal", "Zulu", "Z", "+00:00"}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landed table ``name`` under ``root`` with its declared schema.

    Days are UTC days, so a session whose clock has another zone is refused: its
    results would silently lie on other dates.
    """
    if (zone := spark.conf.get("spark.sql.session.timeZone")) not in UTC_NAMES:
        raise ValueError(f"set spark.sql.session.timeZone to UTC; it is {zone}")
    schema = schemas.LANDED.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))
