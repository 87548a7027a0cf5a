"""Streaming intake of landed bars and articles.

Every job reads a landing folder as a file stream with a declared schema,
keeps its progress in a checkpoint folder, and writes each micro-batch
idempotently: a batch retried after a failure rewrites exactly what it wrote
before, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.operators import news, prices
from marketlake.operators.common import latest_per_key
from marketlake.sources import schemas, storage


def _reader(spark: SparkSession, folder: str, schema: str, glob: str | None, max_files: int | None):
    r = spark.readStream.schema(schema)
    if glob:
        r = r.option("pathGlobFilter", glob)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(folder)


def _start(stream: DataFrame, fn, checkpoint: str, available_now: bool, output_mode: str = "append") -> StreamingQuery:
    w = stream.writeStream.outputMode(output_mode).foreachBatch(fn).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def _write_batch(df: DataFrame, folder: str) -> None:
    """Write one micro-batch's output once: a batch whose output committed
    before a restart is skipped, and nothing is deleted."""
    if not storage.is_committed(df.sparkSession, folder):
        df.write.mode("append").parquet(folder)


# ------------------------------------------------------------------ bars


def merge_bars(stored: DataFrame, batch_bars: DataFrame) -> DataFrame:
    """Upsert cleaned bars into the silver table: per ``(ticker, date)`` the
    preferred row wins (newest run date, then exchange feed, then latest
    landing).  The preference is a total order, so the outcome does not
    depend on how the stream was cut into batches."""
    cand = stored.select(*prices.PRICE_COLS, "feed", "seq").unionByName(batch_bars.select(*prices.PRICE_COLS, "feed", "seq"))
    return latest_per_key(cand, ["ticker", "date"], prices.bar_preference())


SILVER_PRICES_STATE = schemas.SILVER_PRICES + ", feed string, seq bigint"


def start_bars_to_silver(spark: SparkSession, landing: str, table: str, checkpoint: str, glob: str | None = None,
                         max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the silver price table at ``table`` current from landed bar files.

    The table is stored in buckets by ticker.  Micro-batch ``n`` merges its bars
    into the buckets of their tickers and writes these as version ``n``; a
    retried batch finds its version written.  The stored rows keep their feed
    and landing order so later merges apply the same preference.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        storage.merge_buckets(prices.clean_bars(batch), table, SILVER_PRICES_STATE, "ticker", merge_bars, ["ticker", "date"], version=batch_id)

    return _start(_reader(spark, landing, schemas.BARS_RAW, glob, max_files_per_trigger), upsert, checkpoint, available_now)


def read_silver_prices_state(spark: SparkSession, table: str) -> DataFrame:
    return storage.read_buckets(spark, table, SILVER_PRICES_STATE).select(*prices.PRICE_COLS)


# ------------------------------------------------------------------ first seen articles


def _first_rows_of_new(batch: DataFrame) -> DataFrame:
    """The smallest row of each article that a mark (``unseen``) in the batch names; marks sort before rows."""
    w = Window.partitionBy("article_id").orderBy(F.col("unseen").desc(), F.col("seq"), *news.tie_break(news.RAW_TIE_COLUMNS))
    marked = F.max("unseen").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = batch.withColumns({"_place": F.row_number().over(w), "_marked": marked})
    return placed.where((F.col("_place") == 2) & F.col("_marked")).select(*schemas.struct(schemas.NEWS_RAW).names)


def start_first_seen_articles(spark: SparkSession, landing: str, table: str, checkpoint: str, glob: str | None = None,
                              max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Emit each article id once, with its first landed row (smallest ``seq``).

    Landing files arrive in ``seq`` order.  The state store keeps every id seen
    and nothing else, so a batch looks at its own rows only, and a restart goes on
    from the ids of the last finished batch.  A batch gets its rows together
    with a mark for each id that is new.  Batch ``n`` appends its articles under
    ``batch=n``.
    """
    rows = _reader(spark, landing, schemas.NEWS_RAW, glob, max_files_per_trigger).where(F.col("article_id") != "")
    marks = rows.select("article_id").dropDuplicates(["article_id"]).withColumn("unseen", F.lit(True))
    marked = rows.withColumn("unseen", F.lit(False)).unionByName(marks, allowMissingColumns=True)

    def emit(batch: DataFrame, batch_id: int) -> None:
        _write_batch(_first_rows_of_new(batch), f"{table}/batch={batch_id}")

    return _start(marked, emit, checkpoint, available_now)


def read_first_seen(spark: SparkSession, table: str) -> DataFrame:
    if not storage.path_exists(spark, table):
        return spark.createDataFrame([], schemas.NEWS_RAW)
    return spark.read.schema(schemas.NEWS_RAW + ", batch bigint").parquet(table).drop("batch")


# ------------------------------------------------------------------ daily counts

ARTICLE_ROWS = "source string, day date, article_id string, rows bigint"


def start_daily_counts(spark: SparkSession, landing: str, table: str, checkpoint: str, as_of: str,
                       glob: str | None = None, max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Count cleaned rows per article, source and UTC publication day.

    Rows are cleaned as in the silver news load.  The state store holds one
    number per article, so the busiest day of a source is spread over all tasks, and a
    late row updates its article whenever it arrives.  Each batch appends the
    articles it changed under ``batch=n``; :func:`read_daily_counts` adds them up.
    """
    raw = _reader(spark, landing, schemas.NEWS_RAW, glob, max_files_per_trigger)
    clean = news.normalize_news(raw, as_of).select("source", F.to_date("pub_date").alias("day"), "article_id")
    counted = clean.groupBy("source", "day", "article_id").agg(F.count(F.lit(1)).alias("rows"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, f"{table}/batch={batch_id}")

    return _start(counted, emit, checkpoint, available_now, output_mode="update")


def read_daily_counts(spark: SparkSession, table: str) -> DataFrame:
    """Distinct articles and rows per source and day; an article's rows only grow, so its largest count is the newest."""
    if storage.path_exists(spark, table):
        counts = spark.read.schema(ARTICLE_ROWS + ", batch bigint").parquet(table)
    else:
        counts = spark.createDataFrame([], ARTICLE_ROWS)
    newest = counts.groupBy("source", "day", "article_id").agg(F.max("rows").alias("rows"))
    return newest.groupBy("source", "day").agg(F.count("article_id").alias("articles"), F.sum("rows").alias("rows"))
