"""News: dates, tagging, the gold append rule, band joins and briefings."""

import datetime as dt

from pyspark.sql import functions as F

from marketlake.functions.dates import parse_pub_date
from marketlake.operators import news, tagging
from marketlake.sources import schemas

T = dt.datetime
D = dt.date

# A tiny lexicon made up for the tests.
LEXICON = [
    ("company", "kmg", "KMGZ", None), ("company", "kmgd", "KMGD", None), ("company", "alpha", "ALPH", None),
    ("sector", "bank", "banking", None), ("sector", "банк", "banking", None), ("topic", "profit", "earnings", None),
    ("positive", "profit", "positive", None), ("negative", "ban", "negative", None),
    ("authority", "ministry", None, 2), ("authority", "president", None, 3), ("country", "uk", "GB", None),
]


def lex(spark):
    return spark.createDataFrame(LEXICON, schemas.LEXICON_TERMS)


def test_pub_date_forms(spark):
    df = spark.createDataFrame([("2026-04-09T15:30:00+05:00",), ("Wed, 08 Apr 2026 20:54:23 +0000",), ("2026-04-01",), ("junk",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_pub_date(F.col("s"), F.lit("2027-01-01T00:00:00Z").cast("timestamp"))).collect()]
    assert got == [T(2026, 4, 9, 10, 30), T(2026, 4, 8, 20, 54, 23), T(2026, 4, 1), T(2027, 1, 1), T(2027, 1, 1)]


def test_tags_substring_rules(spark):
    # Titles made up for the test.
    df = spark.createDataFrame([
        (1, "Bank profit at KMGD", "wire", None),
        (2, "Samruk news", None, "legal"),
        (3, None, None, ""),
        (4, "President visits", "Ministry wire", "news"),
    ], "seq long, title string, source string, source_type string")
    got = {r.seq: r for r in tagging.tag_articles(df, lex(spark)).collect()}
    assert (got[1].companies, got[1].sectors, got[1].impact, got[1].category) == ("KMGD,KMGZ", "banking", "mixed", "company")
    assert (got[2].countries, got[2].weight, got[2].is_legal, got[2].category) == ("GB", 2, True, "country")
    assert (got[3].companies, got[3].impact, got[3].weight, got[3].is_legal, got[3].category) == ("", "unknown", 1, False, "general")
    assert got[4].weight == 3


def silver_rows(spark, rows):
    # Silver article rows made up for the test: (article_id, pub_date, run_date, companies).
    full = [(a, "src", "news", "t", "u", p, "ru", c, "", "", "", "positive", 1, False, "general", None, r) for a, p, r, c in rows]
    return spark.createDataFrame(full, schemas.SILVER_NEWS)


def test_gold_append_lookback(spark):
    s = silver_rows(spark, [
        ("a", T(2026, 1, 1), D(2026, 1, 1), ""), ("b", T(2026, 1, 1), D(2026, 1, 1), ""),
        ("a", T(2026, 1, 1), D(2026, 1, 15), ""),   # stored pub day is 14 days before: blocked
        ("b", T(2026, 1, 1), D(2026, 1, 16), ""),   # 15 days before: appended again
        ("b", T(2026, 1, 1), D(2026, 1, 17), ""),   # stored copies are all published 16 days before: appended
        ("c", T(2026, 1, 20), D(2026, 1, 21), ""), ("c", T(2026, 1, 20), D(2026, 1, 30), ""),  # second copy blocked
    ])
    got = sorted((r.article_id, r.run_date) for r in news.gold_news_history(s).collect())
    assert got == [("a", D(2026, 1, 1)), ("b", D(2026, 1, 1)), ("b", D(2026, 1, 16)), ("b", D(2026, 1, 17)), ("c", D(2026, 1, 21))]


def test_gold_append_matches_daily_batches(spark):
    s = silver_rows(spark, [(i % 3 and "x" or "y", T(2026, 1, 1 + i % 5), D(2026, 1, 1 + 4 * i), "") for i in range(8)])
    gold = spark.createDataFrame([], schemas.SILVER_NEWS)
    for d in sorted({r.run_date for r in s.select("run_date").collect()}):
        batch = s.where(F.col("run_date") == d)
        gold = gold.unionByName(news.append_news_batch(gold, batch, d.isoformat()))
    assert sorted(gold.collect()) == sorted(news.gold_news_history(s).collect())


def test_news_around_band_and_top_k(spark):
    base = [(f"n{i:02d}", T(2026, 1, 10, i), D(2026, 1, 10), "KMGZ") for i in range(21)]
    base += [("near", T(2026, 1, 13, 1), D(2026, 1, 13), "ALPH,KMGD"), ("far", T(2026, 1, 14, 1), D(2026, 1, 14), "KMGD")]
    gold = silver_rows(spark, base)
    req = spark.createDataFrame([("KMG", D(2026, 1, 10)), ("KMGD", D(2026, 1, 10))], "ticker string, date date")
    got = news.news_around(gold, req).collect()
    kmg = [r.article_id for r in sorted((r for r in got if r.ticker == "KMG"), key=lambda r: r.rank)]
    assert len(kmg) == 20 and kmg[0] == "near" and kmg[1] == "n20"
    assert [r.article_id for r in got if r.ticker == "KMGD"] == ["near"]


def test_briefing_context_and_selections(spark):
    gold = silver_rows(spark, [(f"a{i}", T(2026, 12, 30, i), D(2026, 12, 30), "") for i in range(3)])
    sel = news.briefing_selection(gold, "2026-12-31")
    ctx = news.briefing_context(sel).first()
    assert ctx.article_count == 3 and ctx.context.split("\n")[0] == "[0] [src] t (impact: positive)"
    many = news.briefing_selections(gold, spark.createDataFrame([("2026-12-31",), ("2027-01-05",)], "as_of string"))
    assert sorted(r.article_id for r in many.where("as_of = '2026-12-31'").collect()) == ["a0", "a1", "a2"]
    assert many.where("as_of = '2027-01-05'").count() == 0
    empty = news.briefing_context(sel.limit(0)).first()
    assert (empty.context, empty.article_count) == ("", 0)


def test_local_date_styles(spark):
    from marketlake.functions.dates import local_timestamp

    df = spark.createDataFrame([("09.04.2026  · 15:37", "09.04.26 15:03", "April 9, 2026", "от 6 апреля 2026", "от 6 мартобря 2026", "вчера")],
                               "a string, b string, c string, d string, e string, f string")
    rd = F.lit("2026-05-01").cast("date")
    r = df.select(local_timestamp(F.col("a"), "dotted"), local_timestamp(F.col("b"), "short"), local_timestamp(F.col("c"), "english"),
                  local_timestamp(F.col("d"), "russian", rd), local_timestamp(F.col("e"), "russian", rd),
                  local_timestamp(F.col("f"), "russian", rd)).first()
    assert list(r) == ["2026-04-09T15:37:00+05:00", "2026-04-09T15:03:00+05:00", "2026-04-09T00:00:00+05:00",
                       "2026-04-06T00:00:00+05:00", "2026-01-06T00:00:00+05:00", "2026-05-01T00:00:00+05:00"]


def test_exact_search(spark):
    gold = silver_rows(spark, [("a", T(2026, 1, 1), D(2026, 1, 1), "KMGD"), ("b", T(2026, 1, 1), D(2026, 1, 1), "KMG,ALPH")])
    assert sorted(r.article_id for r in news.search_news(gold, ticker="kmg").collect()) == ["a", "b"]
    assert [r.article_id for r in news.search_news(gold, ticker="kmg", exact=True).collect()] == ["b"]


def test_briefing_of_an_impossible_day(spark):
    """An answer (made up for the test) whose key names no day is left out; the others are resolved."""
    answers = [(f"briefing-2026-02-{d}", "briefing", '{"headline": "h", "kz_bullets": [{"text": "t", "ref": 0}]}', T(2026, 3, 1), "x") for d in (28, 30)]
    gold = spark.createDataFrame([], schemas.SILVER_NEWS)
    rows = news.resolve_briefings(spark.createDataFrame(answers, schemas.MODEL_RESPONSES), gold).collect()
    assert [(r.briefing_date, r.url) for r in rows] == [(D(2026, 2, 28), "")]
