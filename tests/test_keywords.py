"""Lexicon audit against plain string search, and company pages on small tables."""

import datetime as dt

from marketlake.operators import company_pages as pages
from marketlake.operators import keywords

ARTICLES = [("a", "Oil price up; OIL!", "Ministry"), ("a", "oil price up", None), ("b", "Turmoil at AB", ""), ("c", None, "oil"), ("d", "нефть и нефтяник", "x"), ("e", "R\\E+D (new)", None), ("f", "", "")]
TERMS = [("company", "oil", "X"), ("company", "price", "X"), ("company", "oil", None), ("topic", "ab", "t"), ("topic", "нефть", "t"), ("topic", "нефт", "t"), ("authority", "ministry", None),
         ("authority", "oil", None), ("topic", "r\\e+d", "r"), ("topic", "(new)", "n"), ("topic", "absent", "n"), ("topic", "", "n"), ("topic", "b", "b"), ("company", "oil", "X")]


def _alone(text, word):
    places = [i for i in range(len(text)) if text.startswith(word, i)]
    return any(not (i and text[i - 1].isalnum()) and not text[i + len(word) : i + len(word) + 1].isalnum() for i in places)


def test_audit_matches_plain_search(spark):
    want = {}
    for kind, word, label in {t for t in TERMS if t[1]}:
        found = [set(), set(), set()]
        for article, title, source in ARTICLES:
            text = (title or "").lower() + (" " + (source or "").lower() if kind == "authority" else "")
            if word in text:
                found[0].add(article)
                if _alone(text, word):
                    found[1].add(article)
                if not any(k == kind and la == label and w and w != word and w in text for k, w, la in TERMS):
                    found[2].add(article)
        want[kind, word, label] = tuple(map(len, found))
    articles = spark.createDataFrame(ARTICLES, "article_id string, title string, source string")
    terms = spark.createDataFrame(TERMS, "kind string, keyword string, label string")
    got = keywords.lexicon_audit(articles.union(articles), terms).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == want and len(got) == len(want)
    assert {tuple(r)[3:] for r in keywords.lexicon_audit(articles.limit(0), terms).collect()} == {(0, 0, 0)}


def test_company_pages(spark):
    day, at = dt.date(2026, 1, 5), lambda d: dt.datetime(2026, 1, d)
    latest = spark.createDataFrame([("AAAA", day, 5.0, "KZT")], "ticker string, date date, close double, currency string")
    profiles = spark.createDataFrame([("BBBB", "Bee", "ore")], "ticker string, shortName string, sector string")
    ranges = spark.createDataFrame([("AAAA", "30", 1.0, 1.0), ("AAAA", "365", 9.0, 2.0)], "ticker string, timeframe string, high_close double, low_close double")
    values = spark.createDataFrame([("AAAA", 7.0, None)], "ticker string, market_cap_bn double, pe double")
    summary = spark.createDataFrame([("CCCC", y, r, 0.0, 0.0) for y, r in [(2024, 1.0), (2025, 2.0), (2025, 3.0)]], "ticker string, fiscal_year long, revenue_bn double, ebitda_bn double, net_income_bn double")
    news = [("x", "old", at(1), "AAAA"), ("x", "new", at(2), "BBBB,AAAAZ"), ("y", "y", at(2), "AAAA"), ("z", "z", at(3), "")]
    articles = spark.createDataFrame([(i, t, p, "s", "mixed", c, day) for i, t, p, c in news], "article_id string, title string, pub_date timestamp, source string, impact string, companies string, run_date date")
    got = {r.ticker: r for r in pages.company_pages(latest, profiles, ranges, values, summary, articles).collect()}
    assert set(got) == {"AAAA", "BBBB", "CCCC"}
    assert tuple(got["AAAA"])[1:11] == (None, None, day, 5.0, "KZT", 9.0, 2.0, 7.0, None, [])
    assert [(n.article_id, n.title) for n in got["AAAA"].news] == [("x", "new"), ("y", "y")]
    assert (got["BBBB"].name, got["BBBB"].close, [n.article_id for n in got["BBBB"].news]) == ("Bee", None, ["x"])
    assert [(a.fiscal_year, a.revenue_bn) for a in got["CCCC"].annual] == [(2025, 3.0), (2025, 2.0), (2024, 1.0)] and got["CCCC"].news == []
    newest = {r.ticker: r.news for r in pages.newest_articles(articles, latest, k=1).collect()}
    assert [n.article_id for n in newest["AAAA"]] == ["x"]
