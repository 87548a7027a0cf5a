"""Streaming jobs give the batch result whatever the batch cuts, and survive restarts."""

import os
import tempfile

from pyspark.sql import functions as F

from marketlake.operators import news, prices
from marketlake.operators.common import latest_per_key
from marketlake.plans import layers
from marketlake.streaming import jobs
from tests.conftest import data_dir


def land_in_parts(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files in seq order, one landing file each."""
    bounds = df.agg(F.min("seq"), F.max("seq")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part{i:03d}")
        df.where((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step)).coalesce(1).write.parquet(p)
        [name] = [f for f in os.listdir(p) if f.endswith(".parquet")]
        paths.append(os.path.join(p, name))
    return paths


def land(path, landing, i):
    """Move one staged file into the landing folder, as a feed would deliver it."""
    os.rename(path, os.path.join(landing, f"landed-{i:03d}.parquet"))


def test_bars_stream_equals_batch_and_restarts(spark):
    root = data_dir("sf0.01")
    raw = layers.raw(spark, root, "bars_raw")
    run = tempfile.mkdtemp(prefix="bars-stream-")
    landing = os.path.join(run, "landing")
    parts = land_in_parts(spark, raw, os.path.join(run, "staged"), 4)
    os.makedirs(landing)
    table, ckpt = os.path.join(run, "silver"), os.path.join(run, "ckpt")
    # First two files land, the stream runs and stops; then the rest land and it resumes.
    for i, p in enumerate(parts[:2]):
        land(p, landing, i)
    jobs.start_bars_to_silver(spark, landing, table, ckpt, max_files_per_trigger=1).awaitTermination()
    for i, p in enumerate(parts[2:], start=2):
        land(p, landing, i)
    jobs.start_bars_to_silver(spark, landing, table, ckpt, max_files_per_trigger=1).awaitTermination()
    got = jobs.read_silver_prices_state(spark, table)
    want = prices.silver_prices(raw)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_first_seen_and_daily_counts(spark):
    root = data_dir("sf0.01")
    raw = layers.raw(spark, root, "news_raw")
    run = tempfile.mkdtemp(prefix="news-stream-")
    landing = os.path.join(run, "landing")
    os.makedirs(landing)
    for i, p in enumerate(land_in_parts(spark, raw, os.path.join(run, "staged"), 3)):
        land(p, landing, i)
    jobs.start_first_seen_articles(spark, landing, os.path.join(run, "first"), os.path.join(run, "c1"),
                                   max_files_per_trigger=1).awaitTermination()
    got = jobs.read_first_seen(spark, os.path.join(run, "first"))
    want = latest_per_key(raw.where(F.col("article_id") != ""), ["article_id"], [F.col("seq")] + news.tie_break(news.RAW_TIE_COLUMNS))
    assert got.count() == want.count() and got.exceptAll(want).count() == 0

    jobs.start_daily_counts(spark, landing, os.path.join(run, "counts"), os.path.join(run, "c2"), layers.AS_OF_NEWS,
                            max_files_per_trigger=1).awaitTermination()
    counts = jobs.read_daily_counts(spark, os.path.join(run, "counts"))
    clean = news.normalize_news(raw, layers.AS_OF_NEWS).select("source", F.to_date("pub_date").alias("day"), "article_id")
    exact = clean.groupBy("source", "day").agg(F.count_distinct("article_id").alias("articles"), F.count(F.lit(1)).alias("rows"))
    assert counts.count() == exact.count() and counts.exceptAll(exact).count() == 0


def test_first_seen_needs_no_work_per_article_outside_spark(spark, capfd):
    """Thousands of articles a second: rows are settled by Spark's own operators, and the folder is read as one source."""
    run = tempfile.mkdtemp(prefix="first-seen-")
    landing, table = os.path.join(run, "landing"), os.path.join(run, "first")
    rows = lambda *r: spark.createDataFrame([(i, t, s, "rss", "2026-01-01") for i, t, s in r], "article_id string, title string, seq long, feed string, run_date string")
    for batch in [rows(("a", "late", 2), ("a", "first", 1), ("a", "a tie", 1), ("", "none", 0), ("b", None, 3)), rows(("a", "again", 0), ("c", "new", 5), ("c", "newer", 6))]:
        batch.coalesce(1).write.mode("append").parquet(landing)
        query = jobs.start_first_seen_articles(spark, landing, table, os.path.join(run, "ckpt"))
        query.awaitTermination()
    assert {(r.article_id, r.title, r.seq) for r in jobs.read_first_seen(spark, table).collect()} == {("a", "a tie", 1), ("b", None, 3), ("c", "new", 5)}
    assert jobs.read_first_seen(spark, table).count() == 3
    assert len(query.lastProgress.sources) == 1
    query.explain()
    plan = capfd.readouterr().out
    assert "Deduplicate" in plan and "Pandas" not in plan
