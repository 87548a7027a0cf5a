"""Chained daily loads: revisions, restarts and single days. All payloads are made up for the tests."""

import datetime as dt
import json

import pytest

from marketlake.plans import layers, refresh
from marketlake.plans.sql_refresh import COMPANY_PROFILE_SQL
from marketlake.sources import schemas, storage
from tests.compare import duck, rows_equal
from tests.conftest import data_dir


def day(text):
    return dt.date.fromisoformat(text)


def payloads(spark, *rows):
    """Rows of (source, run date, number, context, body)."""
    return spark.createDataFrame([(s, "https://site.example/list", day(d), n, c, b) for s, d, n, c, b in rows], schemas.FEED_PAYLOADS)


def quote(run_date, number, ticker, closes, first=1_767_225_600):
    """An exchange answer with one bar per close, from 2026-01-01 on."""
    body = {"s": "ok", "t": [first + 86_400 * i for i in range(len(closes))]} | {k: closes for k in "ohlcv"}
    return "exchange_bars", run_date, number, {"ticker": ticker}, json.dumps(body)


def landed(spark, *rows):
    """Rows of (feed, ticker, date, close, run date, number)."""
    return spark.createDataFrame([(f, t, d, c, c, c, c, c, c, None, None, r, n) for f, t, d, c, r, n in rows], schemas.BARS_RAW)


def silver(spark, warehouse):
    rows = storage.read_silver(spark, f"{warehouse}/silver/prices", schemas.SILVER_PRICES).collect()
    return sorted((r.ticker, str(r.date), r.close, str(r.run_date)) for r in rows)


def test_revised_bar_leaves_its_old_day(spark, tmp_path):
    """One row per ticker and day remains, also where a day loses all its rows or is loaded late."""
    bars = lambda *rows: landed(spark, *rows)
    no_payloads = payloads(spark)
    load = lambda rows, days=None: refresh.load_prices(spark, str(tmp_path), no_payloads, rows, days)
    first = [("exchange", "AAAA", "2026-01-02", 1.0, "2026-01-02", 1), ("exchange", "BBBB", "2026-01-02", 2.0, "2026-01-03", 2), ("exchange", "AAAA", "2026-01-03", 3.0, "2026-01-03", 3)]
    load(bars(*first))
    revised = [("exchange", "AAAA", "2026-01-02", 1.5, "2026-01-05", 4), ("global", "BBBB", "2026-01-02", 2.5, "2026-01-05", 5)]
    load(bars(*first, *revised))
    expected = [("AAAA", "2026-01-02", 1.5, "2026-01-05"), ("AAAA", "2026-01-03", 3.0, "2026-01-03"), ("BBBB", "2026-01-02", 2.5, "2026-01-05")]
    assert silver(spark, tmp_path) == expected
    late = ("exchange", "AAAA", "2026-01-02", 9.0, "2026-01-04", 6)
    load(bars(*first, *revised, late))
    assert silver(spark, tmp_path) == expected
    load(bars(*first, *revised, late), ["2026-01-02", "2026-01-05"])
    assert silver(spark, tmp_path) == expected


def test_fetched_bars_win_and_malformed_bodies_are_counted(spark, tmp_path):
    fetched = payloads(spark, quote("2026-01-05", 1, " aaaa", [5.0, 6.0]), quote("2026-01-05", 2, "AAAA", [7.0]), ("exchange_bars", "2026-01-05", 3, {}, '{"s": "ok", "t": [17'))
    own = landed(spark, ("exchange", "AAAA", "2026-01-01", 1.0, "2026-01-05", 99), ("global", "CCCC", "2026-01-01", 4.0, "2026-01-06", 1))
    rows = refresh.load_prices(spark, str(tmp_path), fetched, own).collect()
    assert {(r.ticker, r.date_key): r.close for r in rows} == {("AAAA", 20260101): 7.0, ("AAAA", 20260102): 6.0, ("CCCC", 20260101): 4.0}
    log = spark.read.parquet(f"{tmp_path}/progress/exchange_bars").where("layer = 'bronze'").collect()
    assert [(r.days, r.malformed) for r in log] == [(["2026-01-05"], 1)]


@pytest.mark.parametrize("stopped", ["note_finished", "replace_days", "write_gold"])
def test_stopped_load_resumes(spark, tmp_path, monkeypatch, stopped):
    """Whichever layer a load stops at, the next one ends with the same table and one after that adds nothing."""
    fetched = payloads(spark, quote("2026-01-05", 1, "AAAA", [5.0, 6.0]), quote("2026-01-06", 2, "BBBB", [7.0]))
    own = landed(spark, ("global", "CCCC", "2026-01-01", 4.0, "2026-01-06", 1))
    load = lambda where: sorted(map(tuple, refresh.load_prices(spark, str(where), fetched, own).collect()))
    whole = load(tmp_path / "whole")

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(storage, stopped, stop)
        load(tmp_path / "parts")
    assert load(tmp_path / "parts") == whole == load(tmp_path / "parts")
    assert len(whole) == 4


def test_policy_rate_wins_over_other_sources(spark, tmp_path):
    table = "<table><tr><th>Date</th><th>Rate</th></tr><tr><td>03.02.2025</td><td>14,5</td><td>x</td><td>y</td></tr><tr><td>01.12.2025</td><td>15,25</td></tr></table>"
    page = json.dumps([{}, [{"country": {"id": "KZ"}, "indicator": {"id": "FR"}, "date": "2025", "value": 99.0}, {"country": {"id": "KZ"}, "indicator": {"id": "FR"}, "date": "2024", "value": 12.0}, {"countryiso3code": None, "date": "2025", "value": 1}]])
    fetched = payloads(spark, ("rate_table", "2026-01-05", 1, {}, table), ("indicator_page", "2026-02-05", 2, {"indicator": "interest_rate"}, page))
    own = spark.createDataFrame([("KZ", "FR", "interest_rate", "2023", 9.0, "2026-01-01", "worldbank"), ("RU", "G", "gdp", "2023", 1.0, "2026-01-01", "worldbank")], schemas.MACRO_RAW)
    load = lambda days=None: {(r.country_code, r.indicator_name, r.year): r.value for r in refresh.load_macro(spark, str(tmp_path), fetched, own, days).collect()}
    expected = {("KZ", "interest_rate", 2025): 15.25, ("KZ", "interest_rate", 2024): 12.0, ("KZ", "interest_rate", 2023): 9.0, ("RU", "gdp", 2023): 1.0}
    assert load() == expected == load() == load(["2026-02-05"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_company_versions_match_sql(spark, folder):
    found = refresh.company_profile_refresh(spark, data_dir(folder)).drop("company_key")
    wanted = duck(data_dir(folder)).execute(f"SELECT {', '.join(found.columns)} FROM ({COMPANY_PROFILE_SQL}) v").fetchall()
    assert rows_equal(found.collect(), wanted) == (True, "")


def test_articles_day_by_day_or_at_once(spark, tmp_path):
    """Loading single days in order gives the same table as loading all, and loading one again adds nothing."""
    root = data_dir("sf0.001")
    pages, lexicon = layers.article_payloads(spark, root).where("run_date >= '2026-10-01'"), layers.raw(spark, root, "lexicon_terms")
    days = sorted({str(r.run_date) for r in pages.where(pages.source.isin(list(refresh.ARTICLE_PARSERS))).select("run_date").distinct().collect()})
    load = lambda where, days=None: sorted(map(str, refresh.load_news(spark, str(tmp_path / where), pages, lexicon, days).collect()))
    whole = load("whole")
    for d in days[:3]:
        load("parts", [d])
    assert load("parts") == whole == load("whole", days[-2:])
    assert len({r for r in whole}) == len(whole) > 0


def test_history_of_absent_days_and_feeds(spark, tmp_path):
    rows = spark.createDataFrame([("a", "2026-01-02"), ("b", "2026-01-05")], "k string, run_date string")
    storage.write_bronze(rows, str(tmp_path), "one")
    storage.write_bronze(rows.limit(1), str(tmp_path), "two")
    read = lambda days=None: sorted(map(tuple, storage.read_bronze_history(spark, str(tmp_path), ["one", "two", "none"], "k string, run_date string", days).collect()))
    assert read(["2026-01-02", "2026-01-03"]) == [("a", "2026-01-02")] * 2
    assert len(read()) == 3
    assert storage.read_bronze_history(spark, str(tmp_path), ["none"], "k string, run_date string").count() == 0


def test_history_is_computed_once_for_all_feeds(spark, tmp_path):
    """However many feeds there are, the landed articles are read in one job, and an older history keeps its other days."""
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    def reload(*rows):
        news = spark.createDataFrame([(f, i, t, d, d, n) for f, i, t, d, n in rows], "feed string, article_id string, title string, pub_date string, run_date string, seq long")
        news = spark.createDataFrame([], schemas.NEWS_RAW).unionByName(news, allowMissingColumns=True)
        stored = refresh.reload_news_history(spark, str(tmp_path), news.mapInArrow(counted, news.schema), lexicon, "2025-01-01", "2025-12-31")
        return {(r.article_id, r.title, str(r.run_date)) for r in stored.collect()}

    lexicon = spark.createDataFrame([("topic", "oil", "t", None)], "kind string, keyword string, label string, weight int")
    feeds = ["birzha_news", "delovoy", "stepnoy", "zakon_portal", "rss", "channel"]
    first = [(f, f, "old", "2025-03-01", n) for n, f in enumerate(feeds)]
    assert reload(*first) == {(f, "old", "2025-03-01") for f in feeds}
    assert read.value <= 3 * len(first)  # one for each way of filing
    assert reload(("rss", "rss", "new", "2025-03-01", 9), ("rss", "later", "x", "2025-03-02", 10)) == {(f, "new" if f == "rss" else "old", "2025-03-01") for f in feeds} | {("later", "x", "2025-03-02")}
