"""Payload parsers against plain-Python parsers over every landed payload."""

import datetime as dt
import hashlib
import json
import re
import xml.etree.ElementTree as ET
from html.parser import HTMLParser

from marketlake.operators import feeds, geo
from marketlake.plans import layers
from tests.conftest import data_dir


class FirstTableCells(HTMLParser):
    def __init__(self):
        super().__init__()
        self.depth, self.done, self.cells, self.cur = 0, False, [], None

    def handle_starttag(self, tag, attrs):
        if tag == "table" and not self.done:
            self.depth += 1
        elif tag in ("td", "th") and self.depth and not self.done:
            self.cur = []

    def handle_endtag(self, tag):
        if tag == "table" and self.depth:
            self.depth -= 1
            self.done = True
        elif tag in ("td", "th") and self.cur is not None:
            self.cells.append("".join(self.cur))
            self.cur = None

    def handle_data(self, data):
        if self.cur is not None:
            self.cur.append(data)


def python_decisions(body):
    p = FirstTableCells()
    p.feed(body)
    cells = [c.replace("\xa0", "").strip() for c in p.cells]
    cells = [c for c in cells if c]
    out, i = [], 1
    while i < len(cells):
        if re.fullmatch(r"\d{2}\.\d{2}\.\d{4}", cells[i]):
            nxt = cells[i + 1] if i + 1 < len(cells) else None
            m = re.match(r"\d+[.,]\d+", nxt or "")
            if m:
                d, mth, y = cells[i].split(".")
                out.append((f"{y}-{mth}-{d}", float(m.group(0).replace(",", "."))))
            i += 4
        else:
            i += 1
    return out


def payload_rows(spark, kind):
    return [r for r in layers.raw(spark, data_dir("sf0.01"), "feed_payloads").collect() if r.source == kind]


def test_rate_decisions(spark):
    payloads = layers.raw(spark, data_dir("sf0.01"), "feed_payloads")
    got = {}
    for r in feeds.rate_decisions(payloads).collect():
        got.setdefault(r.seq, []).append((r.pos, r.decision_date.isoformat() if r.decision_date else None, r.rate))
    rows = payload_rows(spark, "rate_table")
    assert rows
    for r in rows:
        want = [(i, d, v) for i, (d, v) in enumerate(python_decisions(r.body))]
        assert sorted(got.get(r.seq, [])) == want


def test_rss_items(spark):
    payloads = layers.raw(spark, data_dir("sf0.01"), "feed_payloads")
    want = {}
    for r in sorted(payload_rows(spark, "rss"), key=lambda r: r.seq):
        try:
            root = ET.fromstring(r.body)
        except ET.ParseError:
            continue
        for item in root.iter("item"):
            link = item.findtext("link")
            if link:
                aid = hashlib.md5(link.encode()).hexdigest()
                want.setdefault(aid, (item.findtext("title"), link, item.findtext("pubDate"), r.context.get("ticker")))
    got = {r.article_id: (r.title, r.link, r.pub_date, r.ticker) for r in feeds.rss_articles(payloads).collect()}
    assert got == want


def test_airborne_flights(spark):
    payloads = layers.raw(spark, data_dir("sf0.01"), "feed_payloads")
    want = set()
    for r in payload_rows(spark, "aircraft"):
        try:
            body = json.loads(r.body)
        except json.JSONDecodeError:
            continue
        for i, a in enumerate(body.get("ac") or []):
            alt = a.get("alt_baro")
            lat, lon = a.get("lat"), a.get("lon")
            if isinstance(alt, bool) or not isinstance(alt, (int, float)) or lat is None or lon is None:
                continue
            if 40 <= lat <= 56 and 48 <= lon <= 88:
                want.add((r.seq, i, int((alt * 0.3048 + 0.5) // 1), (a.get("flight") or "").strip() or None))
    got = {(r.seq, r.pos, r.alt_m, r.callsign) for r in geo.airborne_flights(payloads).collect()}
    assert got == want


def test_year_end_rate_is_that_of_the_last_decision(spark):
    day = lambda y, m, d: dt.date(y, m, d)
    run = day(2025, 6, 1)
    rows = [(1, 0, day(2024, 3, 1), 14.75, run), (1, 2, day(2024, 11, 29), 15.25, run), (1, 1, day(2024, 11, 29), 15.0, run), (1, 3, day(2025, 3, 7), 16.5, run),
            (1, 4, day(2026, 1, 1), 99.0, run), (1, 5, None, 98.0, run), (2, 0, day(2024, 1, 1), 9.0, run)]
    decisions = spark.createDataFrame(rows, "seq long, pos int, decision_date date, rate double, run_date date")
    got = sorted((r.date, r.value, r.country, r.indicator_name) for r in feeds.year_end_rates(decisions).collect())
    assert got == [("2024", 9.0, "KZ", "interest_rate"), ("2024", 15.25, "KZ", "interest_rate"), ("2025", 16.5, "KZ", "interest_rate")]


def test_both_forms_of_wide_quotes_stack_alike(spark):
    columns = spark.sql("SELECT date'2026-01-05' date, 1 `Open_A`, 2 `Close_A`, 3 `Open_B`, double(null) `Close_B`, 4 `Close_C`")
    nested = spark.sql("SELECT date'2026-01-05' date, map('A', named_struct('Open', 1, 'Close', 2), 'B', named_struct('Open', 3, 'Close', null), 'C', named_struct('Open', null, 'Close', 4)) quotes")
    want = {("2026-01-05", "A", 1.0, None, None, 2.0, None, None), ("2026-01-05", "C", None, None, None, 4.0, None, None)}
    one, other = feeds.stack_quotes(columns, ["A", "B", "C"]), feeds.stack_quotes(nested)
    assert one.dtypes == other.dtypes
    assert {tuple(r) for r in one.collect()} == {tuple(r) for r in other.collect()} == want
