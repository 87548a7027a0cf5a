"""Shared relational patterns: newest row per key and top-k per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys``: the first row under ``order`` (a total order).

    ``row_number() = 1`` is planned with a partial group limit before the
    shuffle, so a heavy key sends at most one row per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def top_k_per_key(df: DataFrame, keys: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each key under ``order``; the rank is kept."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def global_rank(df: DataFrame, group: str, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Number all rows 1..n by ``group`` (null first), then ``order``, without moving them into one task.

    Rows are numbered within their group, and the sizes of the groups before
    it give its offset.  Only the table of group sizes is ordered as a whole.
    ``order`` must be total within a group for the numbers to be stable.
    """
    numbered = df.withColumn("_ln", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    before = Window.orderBy(F.col("_group").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = df.groupBy(F.col(group).alias("_group")).agg(F.count(F.lit(1)).alias("_n")).withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    out = numbered.join(offsets, F.col(group).eqNullSafe(F.col("_group")))
    return out.withColumn(rank_col, (F.col("_off") + F.col("_ln")).cast("int")).drop("_ln", "_group", "_n", "_off")


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's cores before CPU-heavy row work when the
    scan yields fewer partitions than cores (a small single-row-group file).

    Large inputs already scan as many partitions and pass through unchanged,
    so no shuffle is added where it would not pay.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
