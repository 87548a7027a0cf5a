"""Table storage on any Spark file system path.

* Bronze: compressed NDJSON files, one folder per ``run_date``.
* Silver: Parquet partitioned by ``run_date``; a write replaces only the
  partitions it contains.
* Gold: Parquet tables, overwritten or appended, sorted within files by their
  clustering columns so Parquet statistics skip row groups.
* Snapshots: tables that a job rewrites from their own content are written as
  a new numbered version and read back from it; the version being read is
  never overwritten.
* Bucketed tables: tables merged by key; a merge writes a new version of the
  buckets it touches and leaves the others.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.sources.schemas import struct


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it is absent)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


# ---------------------------------------------------------------- bronze


def _partitioned_writer(df: DataFrame, path: str, *above: str):
    """Writer by ``run_date``, below the columns ``above`` if any, that replaces only the days present in ``df``.

    A table that does not exist yet has nothing to replace, so it is written
    directly; otherwise dynamic partition overwrite stages the new days and
    swaps only those folders.  Rows are brought together by day first, so a day
    has one file, or a few of even size if it is large.
    """
    w = df.hint("rebalance", F.col("run_date")).write.partitionBy(*above, "run_date")
    if path_exists(df.sparkSession, path):
        return w.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    return w.mode("errorifexists")


def write_bronze(df: DataFrame, root: str, source: str) -> None:
    """Write records as NDJSON under ``root/source/run_date=<d>/``, replacing those days."""
    path = f"{root.rstrip('/')}/{source}"
    _partitioned_writer(df, path).json(path, compression="gzip")


def write_bronze_sources(df: DataFrame, root: str, source_col: str) -> None:
    """Write the records of several sources in one job, those of each under ``root/of=<source>/run_date=<d>/``, replacing those days.

    ``df`` is computed once, however many sources there are.  The folders ``of=<source>`` are read like any source's.
    """
    _partitioned_writer(df.withColumn("of", F.col(source_col)), root, "of").json(root, compression="gzip")


def read_bronze(spark: SparkSession, root: str, source: str, schema: str, run_date: str | None = None) -> DataFrame:
    """Read one source's bronze records with a declared schema.

    ``run_date`` selects one day (partition pruning); a day or source that has
    no files gives an empty frame with the schema, not an error.
    """
    path = f"{root.rstrip('/')}/{source}"
    schema = struct(schema)
    full = StructType([f for f in schema.fields if f.name != "run_date"] + [schema["run_date"]]) if "run_date" in schema.names else schema
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).json(path)
    if run_date is not None:
        df = df.where(F.col("run_date") == F.lit(run_date))
    return df


def bronze_run_dates(spark: SparkSession, root: str, source: str) -> list[str]:
    """Run dates present in a source's bronze folder."""
    out = []
    for name in list_dirs(spark, f"{root.rstrip('/')}/{source}"):
        m = re.fullmatch(r"run_date=(.+)", name)
        if m:
            out.append(m.group(1))
    return out


def read_bronze_history(spark: SparkSession, root: str, sources: list[str], schema: str, days: list[str] | None = None) -> DataFrame:
    """One scan over the stored days of several sources.

    ``days`` selects run dates (only their folders are read); without it every
    stored day is.  A source without files, on a day or at all, adds no rows.
    """
    stored = [read_bronze(spark, root, s, schema) for s in sources if path_exists(spark, f"{root.rstrip('/')}/{s}")]
    history = reduce(DataFrame.unionByName, stored) if stored else spark.createDataFrame([], struct(schema))
    return history if days is None else history.where(F.col("run_date").isin(days))


# ---------------------------------------------------------------- progress of chained loads

_PROGRESS = "layer string, days array<string>, malformed bigint"


def finished_days(spark: SparkSession, path: str, layer: str) -> set[str]:
    """Run dates that ``layer`` has finished, by the log at ``path``."""
    if not path_exists(spark, path):
        return set()
    rows = spark.read.schema(_PROGRESS).parquet(path).where(F.col("layer") == layer)
    return {r["day"] for r in rows.select(F.explode("days").alias("day")).distinct().collect()}  # bounded by the calendar


def note_finished(spark: SparkSession, path: str, layer: str, days: list[str], malformed: int = 0) -> None:
    """Note that ``layer`` holds the rows of ``days``, and how many fetched bodies could not be read."""
    spark.createDataFrame([(layer, days, malformed)], _PROGRESS).write.mode("append").parquet(path)


# ---------------------------------------------------------------- silver

def write_silver(df: DataFrame, path: str) -> None:
    """Write a silver table partitioned by ``run_date``, replacing only the
    partitions present in ``df``."""
    _partitioned_writer(df, path).parquet(path)


def replace_days(df: DataFrame, path: str, schema: str, keys: list[str]) -> None:
    """Replace the run dates of ``df`` in a silver table that holds each key once, whatever day it comes from.

    The row of the newest run date stays: a stored row that ``df`` revises
    leaves the day it is in, and a row of ``df`` that is older than the stored
    one isn't written.  Only the days of ``df`` and those that lose a row are
    rewritten.  A day that loses all its rows keeps one without values, which
    ``read_silver`` leaves out.
    """
    spark = df.sparkSession
    if not path_exists(spark, path):
        return write_silver(df, path)
    loaded = _days(df)
    others = spark.read.schema(schema).parquet(path).where(~_on(loaded))
    held = others.select(*keys, F.col("run_date").alias("_stored"))
    revised = held.join(df.select(*keys, "run_date"), keys).where("_stored < run_date")
    left = _days(revised.select(F.col("_stored").alias("run_date")))
    staying = others.where(_on(left)).join(revised.select(*keys), keys, "left_anti")
    current = df.join(held.where(F.col("_stored") > F.lit(min(loaded, default=None))), keys, "left").where("_stored is null or run_date > _stored")
    rows = current.select(*df.columns).unionByName(staying.select(*df.columns))
    empty = spark.createDataFrame([(d,) for d in {*loaded, *left}], "run_date date").join(rows.select("run_date"), "run_date", "left_anti")
    write_silver(rows.unionByName(empty, allowMissingColumns=True), path)


def _days(df: DataFrame) -> list:
    """The run dates of ``df``, of which there are as many as the calendar has at most."""
    return [r["run_date"] for r in df.select("run_date").where("run_date is not null").distinct().collect()]


def _on(days: list):
    return F.coalesce(F.col("run_date").isin(days), F.lit(False))


def read_silver(spark: SparkSession, path: str, schema: str, run_date: str | list[str] | None = None) -> DataFrame:
    """Read a silver table (all partitions, or some run dates); absent reads as empty."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(path)
    if run_date is not None:
        days = [run_date] if isinstance(run_date, str) else run_date
        df = df.where(F.col("run_date").isin([date.fromisoformat(d) for d in days]))
    names = struct(schema).names
    return df.select(*names).na.drop("all", subset=[c for c in names if c != "run_date"])


# ---------------------------------------------------------------- gold

def write_gold(df: DataFrame, path: str, mode: str = "errorifexists", cluster_by: list[str] | None = None,
               partition_by: list[str] | None = None) -> None:
    """Write (``errorifexists``) or append to a gold table.

    ``cluster_by`` cuts the rows into ranges of these columns, one file each, and
    sorts them, so a filter on the first column reads few files and row groups.
    Tables that are replaced as a whole use :func:`write_snapshot` instead.
    """
    if cluster_by:
        df = df.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_gold(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a gold table; an absent table reads as empty with ``schema``."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*struct(schema).names)


# ---------------------------------------------------------------- snapshots

_VERSION = re.compile(r"v=(\d+)")


def snapshot_versions(spark: SparkSession, path: str) -> list[int]:
    return sorted(int(m.group(1)) for n in list_dirs(spark, path) if (m := _VERSION.fullmatch(n)))


def latest_snapshot_path(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete snapshot (one whose write committed)."""
    for v in reversed(snapshot_versions(spark, path)):
        folder = f"{path.rstrip('/')}/v={v:08d}"
        if is_committed(spark, folder):
            return folder
    return None


def read_snapshot(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest snapshot of a table, or an empty frame when none exists."""
    latest = latest_snapshot_path(spark, path)
    if latest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(latest).select(*struct(schema).names)


def write_snapshot(df: DataFrame, path: str, cluster_by: list[str] | None = None, version: int | None = None) -> str:
    """Write ``df`` as the next snapshot of the table at ``path`` and return its folder.

    ``df`` may be computed from the current snapshot: that folder is left as
    it is, and the new one is complete before readers switch to it (readers
    pick the highest complete version; Spark's commit protocol publishes a
    folder's files only when the job succeeds).
    """
    spark = df.sparkSession
    if version is None:
        versions = snapshot_versions(spark, path)
        version = (versions[-1] + 1) if versions else 0
    target = f"{path.rstrip('/')}/v={version:08d}"
    if is_committed(spark, target):
        # An explicit version that already committed (a retried stream batch)
        # is not written twice.
        return target
    if cluster_by:
        df = df.sortWithinPartitions(*cluster_by)
    # Nothing is deleted: a failed earlier attempt left only uncommitted
    # files, which readers ignore, and the write adds the committed ones.
    df.write.mode("append").parquet(target)
    return target


# ---------------------------------------------------------------- bucketed tables

#: Buckets of a table that is merged by key, unless its writer says otherwise.
BUCKETS = 32


def bucket_of(key: str, buckets: int = BUCKETS):
    return F.pmod(F.hash(key), F.lit(buckets)).alias("bucket")


def _newest_buckets(spark: SparkSession, path: str, below: int | None = None) -> dict[str, str]:
    """Folder of each bucket's newest committed version, of those ``below`` a version if one is given."""
    found = {}
    for v in snapshot_versions(spark, path):
        folder = f"{path.rstrip('/')}/v={v:08d}"
        if (below is None or v < below) and is_committed(spark, folder):
            found |= {name: f"{folder}/{name}" for name in list_dirs(spark, folder)}
    return found


def read_buckets(spark: SparkSession, path: str, schema: str, buckets: list[int] | None = None, below: int | None = None) -> DataFrame:
    """The current rows of a bucketed table, or of some of its buckets; an absent table reads as empty."""
    found = _newest_buckets(spark, path, below)
    folders = [f for name, f in found.items() if buckets is None or int(name.removeprefix("bucket=")) in buckets]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def merge_buckets(batch: DataFrame, path: str, schema: str, key: str, merge: Callable[[DataFrame, DataFrame], DataFrame],
                  cluster_by: list[str], version: int | None = None, buckets: int = BUCKETS) -> None:
    """Bring a batch into a table that is stored in buckets by the hash of ``key``.

    Only buckets that hold keys of the batch are read and written: ``merge``
    gets their stored rows and the batch and returns their new rows, which a new
    version of these buckets holds.  All other files stay as they are.  A
    version that is committed already, as after a restart, isn't written again.
    """
    spark = batch.sparkSession
    if version is None:
        version = max(snapshot_versions(spark, path), default=-1) + 1
    target = f"{path.rstrip('/')}/v={version:08d}"
    touched = [r["bucket"] for r in batch.select(bucket_of(key, buckets)).distinct().collect()]  # at most one row a bucket
    if touched and not is_committed(spark, target):
        rows = merge(read_buckets(spark, path, schema, touched, version), batch).withColumn("bucket", bucket_of(key, buckets))
        rows.repartition("bucket").sortWithinPartitions("bucket", *cluster_by).write.partitionBy("bucket").mode("append").parquet(target)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark write to ``folder`` committed (its success marker exists)."""
    return path_exists(spark, f"{folder}/_SUCCESS")
