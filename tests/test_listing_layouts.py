"""Listing-page parsers on small pages of each layout (pages made up for the test)."""

import datetime as dt

from marketlake.operators import catalog, listing_pages
from marketlake.sources import schemas


def pages(spark, source, bodies, ctx=None):
    rows = [(source, "https://site.example/list?p=1", dt.date(2026, 4, 10), i, ctx or {"source": "site"}, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.FEED_PAYLOADS)


def test_dates_carry_forward(spark):
    body = ("<main><article><h3><a href='/n/1'>Early &amp; first</a></h3></article><h2>April 9, 2026</h2><h2>Popular</h2>"
            "<article><a href='/photo'><img src='x'></a><h3><a href='/n/2'>Second</a></h3></article>"
            "<article><span class='story-date'>yesterday</span><h3>no link</h3></article>"
            "<article><h3><a href='/n/3'>Third</a></h3></article><h2><a href='/'>April 1, 2026</a></h2>"
            "<article><span class='story-date'>February 3, 2026</span><h3><a href='/n/4'>Fourth</a></h3></article>"
            "<article><h3><a href='/n/5'>Fif")
    got = {r.title: (r.url, r.pub_date) for r in listing_pages.dated_listing_articles(pages(spark, "dated_listing", [body, None])).collect()}
    assert got == {
        "Early & first": ("/n/1", "2026-04-10"),
        "Second": ("/n/2", "2026-04-09T00:00:00+05:00"),
        "Third": ("/n/3", "yesterday"),
        "Fourth": ("/n/4", "2026-02-03T00:00:00+05:00"),
        "Fif": ("/n/5", "2026-02-03T00:00:00+05:00"),
    }


def test_linked_news_date_from_parent(spark):
    body = ("<div><a href='/about'>About</a><p><span>09.04.26\n15:03</span><a href='/news/show/a'>Alpha</a><a href='/news/show/b'>Beta</a></p>"
            "<p>31.02.25 09:15 <a href='/news/show/c'>Gamma</a></p><p>09.04.2026 15:03<a href='http://x.example/news/show/d'>Delta</a></p>"
            "<p><a href='/news/show/e'></a></p><p><a href='/news/show/f'>Eta</a> <a href='/news/sho")
    rows = listing_pages.linked_articles(pages(spark, "exchange_news", [body])).collect()
    assert {r.title: r.pub_date for r in rows} == {
        "Alpha": "2026-04-09T15:03:00+05:00", "Beta": "2026-04-09T15:03:00+05:00", "Gamma": "31.02.25 09:15", "Delta": "2026-04-10", "Eta": "2026-04-10",
    }
    assert {r.url for r in rows if r.title in ("Alpha", "Delta")} == {"https://site.example/news/show/a", "http://x.example/news/show/d"}


def test_legal_acts(spark):
    body = ("<div class='act'><h4><a href='/doc/1'>Act one</a></h4><p>Приказ министра ОТ 6 Апреля 2026 года, закон</p><span class='status-new'>new</span></div>"
            "<div class='act wide'><h4><a href='/doc/2'></a></h4><p>Решение от 7 месяца 2025</p></div>"
            "<div class='act'><h4>no link</h4></div><div><h4><a href='/doc/3'>no act</a></h4></div><div class='act'><h4><a href='/doc/4'>Last</a></h4></div>")
    got = {r.url[-1]: (r.title, r.doc_type, r.is_new, r.pub_date, r.description) for r in listing_pages.legal_documents(pages(spark, "legal_listing", [body])).collect()}
    assert got == {
        "1": ("Act one", "приказ", True, "2026-04-06T00:00:00+05:00", "Приказ министра ОТ 6 Апреля 2026 года, закон"),
        "2": ("", "акт", False, "2025-01-07T00:00:00+05:00", "Решение от 7 месяца 2025"),
        "4": ("Last", "акт", False, "2026-04-10", ""),
    }


def test_issuer_pages(spark):
    body = ("<a href=\"/files/annual_2023.pdf\">Annual report 2023</a><a href=\"/files/cons_annual_2023.pdf\">Consolidated annual report 2023</a>"
            "<a href=\"/files/uncons_annual_2022.pdf\">Unconsolidated annual report 2022</a><a href=\"/files/group_2022.pdf\">Consolidated annual report 2022</a>"
            "<a href=\"/files/q1_2024.pdf\">Quarter report 2024</a><a href=\"/files/annual_2016.pdf\">Annual report 2016</a>"
            "<a href=\"/files/annual_2024.doc\">Annual report 2024</a>")
    got = catalog.issuer_site_reports(pages(spark, "issuer_page", [body], {"ticker": "AAAA"}), "issuer_page").collect()
    assert sorted((r.ticker, r.fiscal_year, r.source_url) for r in got) == [("AAAA", 2022, "https://site.example/files/group_2022.pdf"), ("AAAA", 2023, "https://site.example/files/cons_annual_2023.pdf")]


def test_broken_pages_leave_the_others(spark):
    """Markup that no parser knows, made up for the test, ends neither the job nor the page."""
    good = "<p><a href='/news/show/a'>Alpha</a></p>"
    broken = ["<![foo[x]]><a href='/news/show/b'>Beta</a>", "<![if x", "<!-- ", "<!doctype <x>", "\x00<a <b> </", "", None]
    rows = listing_pages.linked_articles(pages(spark, "exchange_news", [*broken, good])).collect()
    assert {r.title for r in rows} == {"Alpha", "Beta"}
