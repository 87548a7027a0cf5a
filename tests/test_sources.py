"""Storage round trips: bronze, silver partitions, gold appends, snapshots and files."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marketlake.operators import geo
from marketlake.sources import files, schemas, storage
from marketlake.sources.tables import read_table
from tests.conftest import data_dir

D = dt.date


def test_silver_replaces_only_written_days(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="silver-"), "t")
    df = spark.createDataFrame([("a", 1.0, D(2026, 1, 1)), ("b", 2.0, D(2026, 1, 2))], "k string, v double, run_date date")
    storage.write_silver(df, path)
    storage.write_silver(spark.createDataFrame([("c", 3.0, D(2026, 1, 2))], "k string, v double, run_date date"), path)
    got = sorted(r.k for r in storage.read_silver(spark, path, "k string, v double, run_date date").collect())
    assert got == ["a", "c"]
    one = storage.read_silver(spark, path, "k string, v double, run_date date", run_date="2026-01-01").collect()
    assert [r.k for r in one] == ["a"]


def test_bronze_missing_source_reads_empty(spark):
    root = tempfile.mkdtemp(prefix="bronze-")
    assert storage.read_bronze(spark, root, "nothing", "a string, run_date string").count() == 0
    storage.write_bronze(spark.createDataFrame([("x", "2026-01-01")], "a string, run_date string"), root, "src")
    assert storage.bronze_run_dates(spark, root, "src") == ["2026-01-01"]
    assert storage.read_bronze(spark, root, "src", "a string, run_date string", run_date="2026-01-01").count() == 1


def test_snapshots_never_overwrite_the_table_read(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="snap-"), "dim")
    storage.write_snapshot(spark.createDataFrame([(1,)], "x int"), path)
    current = storage.read_snapshot(spark, path, "x int")
    storage.write_snapshot(current.withColumn("x", F.col("x") + 1), path)
    assert [r.x for r in storage.read_snapshot(spark, path, "x int").collect()] == [2]
    assert storage.snapshot_versions(spark, path) == [0, 1]


def test_geojson_files(spark):
    folder = tempfile.mkdtemp(prefix="geo-")
    # A feature collection made up for the test.
    fc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "geometry": {"type": "Point", "coordinates": [51.0, 45.0]}, "properties": {"id": "m1", "production_tpa": 5000}},
        {"type": "Feature", "geometry": {"type": "LineString", "coordinates": [[1.0, 2.0], [3.0, 4.0]]}, "properties": {"id": "m2"}}]}
    with open(os.path.join(folder, "mines.geojson"), "w") as fh:
        json.dump(fc, fh, indent=1)
    feats = {r.feature_id: r for r in geo.read_features(files.read_geojson_files(spark, folder)).collect()}
    assert (feats["m1"].layer, feats["m1"].lon, feats["m1"].size) == ("mines", 51.0, 5000.0)
    assert feats["m2"].path == [[1.0, 2.0], [3.0, 4.0]] and feats["m2"].lon is None


def test_schemas_parse(spark):
    for ddl in list(schemas.LANDED.values()) + [schemas.SILVER_NEWS, schemas.DIM_COMPANY, schemas.FACT_STATEMENTS]:
        assert schemas.struct(ddl).names


def test_merge_rewrites_only_touched_buckets(spark, tmp_path):
    path, schema = str(tmp_path / "table"), "k string, v int"
    newest = lambda stored, batch: stored.unionByName(batch).groupBy("k").agg(F.max("v").alias("v"))
    merge = lambda rows, **kw: storage.merge_buckets(spark.createDataFrame(rows, schema), path, schema, "k", newest, ["k"], **kw)
    merge([(f"k{i}", i) for i in range(500)])
    first = set((tmp_path / "table").rglob("*.parquet"))
    merge([("k1", 1000), ("new", 7)], version=5)
    merge([("k1", 2000)], version=5)  # a version that is written already stays as it is
    written = [f for f in (tmp_path / "table").rglob("*.parquet") if f not in first]
    assert len(first) > 20 and len(written) <= 2
    got = {r.k: r.v for r in storage.read_buckets(spark, path, schema).collect()}
    assert got == {f"k{i}": i for i in range(500)} | {"k1": 1000, "new": 7}
    merge([])
    assert storage.read_buckets(spark, str(tmp_path / "none"), schema).count() == 0


def test_clustered_table_has_a_range_of_keys_per_file(spark, tmp_path):
    rows = spark.range(2000).select((F.col("id") % 100).alias("k"), "id")
    storage.write_gold(rows, str(tmp_path / "gold"), cluster_by=["k", "id"])
    files = spark.read.parquet(str(tmp_path / "gold")).withColumn("file", F.input_file_name())
    assert files.where("k = 42").select("file").distinct().count() <= 2


def test_other_time_zones_are_refused(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        with pytest.raises(ValueError, match="New_York"):
            read_table(spark, data_dir("sf0.001"), "bars_raw")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
