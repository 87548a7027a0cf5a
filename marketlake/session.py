"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.marketlake.warehouse"


def local_session(app_name: str = "marketlake", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and single-machine runs.

    The session clock is UTC because every timestamp in the data model is an
    instant in UTC; the UI is off because nothing reads it.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder.

    On a cluster the folder must be set (``spark.checkpoint.dir``) to a shared
    file system.  Only a local-mode session without one gets a fresh folder
    under the system temporary directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.removeprefix("file:")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running on a cluster")
    path = tempfile.mkdtemp(prefix="marketlake-ckpt-")
    sc.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def warehouse_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables.

    ``spark.marketlake.warehouse`` wins when set; otherwise a folder inside
    the shared checkpoint folder is used.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root
    return os.path.join(ensure_checkpoint_dir(spark).rstrip("/"), "marketlake-warehouse")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else writes there."""
    return os.path.join(warehouse_root(spark), job, uuid.uuid4().hex)
