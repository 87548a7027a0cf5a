"""Cases that only larger, repeated or unusual loads bring up."""

import datetime
import os
import random

from pyspark.sql import functions as F

from marketlake.functions.dates import rfc822_timestamp
from marketlake.operators import companies, tagging
from marketlake.operators.common import global_rank
from marketlake.plans import companies as company_jobs
from marketlake.plans import streams


def test_ranks_are_whole_over_many_partitions(spark):
    rows = spark.range(0, 50000, 1, 40).select(F.when(F.col("id") % 97 > 0, F.col("id") % 97).alias("ticker"), "id", F.repeat(F.lit("x"), 50).alias("wide"))
    found = global_rank(rows, "ticker", [F.col("id")]).agg(F.count("*"), F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()
    assert tuple(found) == (50000, 50000, 1, 50000)


def test_merge_ends_when_the_last_day_changes_nothing(spark, tmp_path):
    day = datetime.date(2026, 1, 1)
    rows = [("AAAA", "A", "s", "i", "KZ", 5, "KZT", day + datetime.timedelta(n)) for n in range(3)]
    silver = spark.createDataFrame(rows, "ticker string, shortName string, sector string, industry string, country string, marketCap bigint, currency string, run_date date")
    for _ in range(2):
        assert company_jobs.merge_pending(spark, str(tmp_path / "dim"), silver, dates_per_merge=1).count() == 1
    assert len([f for f in os.listdir(tmp_path / "dim") if f.startswith("v=")]) == 3


def test_streams_read_tables_of_several_files(spark, tmp_path):
    bars = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "bars_raw.parquet"))
    bars.repartition(5).write.parquet(str(tmp_path / "bars_raw.parquet"))
    whole = streams.bars_stream_silver(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert whole.count() > 0
    assert streams.bars_stream_silver(spark, str(tmp_path)).exceptAll(whole).count() == 0


def test_long_lexicons_give_the_tags_of_plain_search(spark):
    draw = random.Random(5)
    word = lambda least, most: "".join(draw.choices("abcdé ж", k=draw.randint(least, most)))
    kinds = [*tagging.TAG_KINDS, "positive", "negative", "authority"]
    terms = [(draw.choice(kinds), word(5, 12).upper(), f"L{draw.randint(0, 3000)}", draw.randint(1, 5)) for _ in range(100_000)]
    terms += [("company", "a", None, None), ("company", "", "none", None), (None, "a", "none", 9), ("positive", "ж", None, None), ("topic", "bc", "short", None)]
    rows = [(i, word(0, 60), word(0, 20), draw.choice(["legal", "news", None])) for i in range(60)] + [(60, None, None, None), (61, "a", "", ""), (61, "a", "", "")]
    articles = spark.createDataFrame(rows, "seq long, title string, source string, source_type string")
    lexicon = spark.createDataFrame(terms, "kind string, keyword string, label string, weight int")
    want = []
    for seq, title, source, source_type in rows:
        title = title or ""
        full = f"{title} {source or ''}"
        hits = [(k, la, w) for k, kw, la, w in terms if kw and kw.lower() in (full if k == "authority" else title)]
        labels = [",".join(sorted({la for k, la, _ in hits if k == kind and la})) for kind in ("company", "sector", "country", "topic")]
        good, bad = (any(k == kind for k, *_ in hits) for kind in ("positive", "negative"))
        weight = max([2 if source_type == "legal" else 1, *[w for k, _, w in hits if k == "authority"]])
        category = next((n for n, found in zip(("company", "sector", "country"), labels) if found), "general")
        want.append((seq, *labels, "mixed" if good and bad else "positive" if good else "negative" if bad else "unknown", weight, source_type == "legal", category))
    got = tagging.tag_articles(articles, lexicon).select("seq", *tagging.TAG_COLUMNS).collect()
    assert sorted(map(tuple, got)) == sorted(want)
    few = lexicon.where("keyword in ('a', 'ж', 'bc') or kind is null")
    assert tagging.Lexicon.from_table(few) and not tagging.Lexicon.from_table(lexicon)
    assert tagging.tag_articles(articles, few).columns == tagging.tag_articles(articles, lexicon).columns


def test_long_ticker_lists(spark):
    silver = spark.createDataFrame([], "ticker string, shortName string, sector string, industry string, country string, marketCap bigint, currency string, run_date date")
    one = silver.union(spark.createDataFrame([("A", "A", None, None, None, 1, None, datetime.date(2026, 1, 1))], silver.schema))
    listed = spark.range(11000).select(F.format_string("L%05d", "id").alias("ticker"))
    assert companies.add_listing_stubs(one, listed).count() == 11001


def test_zone_names_in_feed_dates(spark):
    row = spark.range(1).select(rfc822_timestamp(F.lit("Wed, 08 Apr 2026 20:54:23 GMT")).cast("long")).first()
    assert row[0] == int(datetime.datetime(2026, 4, 8, 20, 54, 23, tzinfo=datetime.timezone.utc).timestamp())
