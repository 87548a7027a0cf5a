"""Articles and legal acts from listing pages whose layout needs the page's element tree.

A page is read whole, by the standard library's HTML parser, inside the task
that holds it.  In a cut-off page the open elements end with it and an
unfinished tag is ignored.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import suppress
from datetime import datetime
from html.parser import HTMLParser
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.dates import RU_MONTHS
from marketlake.functions.text import md5_hex
from marketlake.operators.common import latest_per_key
from marketlake.operators.feeds import article_key

#: Types of legal acts, in the order in which a description is searched for them, and the type of all others.
ACT_TYPES, OTHER_ACT = ("постановление", "приказ", "закон", "кодекс"), "акт"

_CHILDLESS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


class Element:
    """An element of a page with its attributes, parent and content in page order."""

    def __init__(self, tag: str, attributes: dict[str, str | None], parent: Element | None) -> None:
        self.tag, self.attributes, self.parent = tag, attributes, parent
        self.content: list[Element | str] = []

    def walk(self) -> Iterator[Element | str]:
        """Everything inside the element, in page order."""
        waiting = self.content[::-1]
        while waiting:
            item = waiting.pop()
            yield item
            if isinstance(item, Element):
                waiting += item.content[::-1]

    def all(self, *tags: str, of_class: str | None = None) -> Iterator[Element]:
        for item in self.walk():
            if isinstance(item, Element) and item.tag in tags and (of_class is None or of_class in (item.attributes.get("class") or "").split()):
                yield item

    def first(self, tag: str, of_class: str | None = None) -> Element | None:
        return next(self.all(tag, of_class=of_class), None)

    @property
    def text(self) -> str:
        return "".join(item for item in self.walk() if isinstance(item, str)).strip()

    @property
    def href(self) -> str:
        return (self.attributes.get("href") or "").strip()


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.root = self.at = Element("", {}, None)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        element = Element(tag, dict(attrs), self.at)
        self.at.content.append(element)
        if tag not in _CHILDLESS:
            self.at = element

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.at.content.append(Element(tag, dict(attrs), self.at))

    def handle_endtag(self, tag: str) -> None:
        closed = self.at
        while closed.parent and closed.tag != tag:
            closed = closed.parent
        self.at = closed.parent or self.at

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip sections such as ``<![if ...]>`` like a comment, as browsers do."""
        end = self.rawdata.find(">", i)
        return len(self.rawdata) if end < 0 else end + 1

    def handle_data(self, data: str) -> None:
        self.at.content.append(data)


def read_page(body: str | None) -> Element:
    """The page's root element; where the parser gives up on a page, it ends."""
    body = body or ""
    if body.rfind("<") > body.rfind(">"):
        body = body[: body.rfind("<")]
    reader = _Reader()
    with suppress(AssertionError):  # how the parser reports markup that it doesn't know
        reader.feed(body)
        reader.close()
    return reader.root


def _local(text: str, style: str) -> str | None:
    try:
        return datetime.strptime(text, style).strftime("%Y-%m-%dT%H:%M:00+05:00")
    except ValueError:
        return None


def _first_link_in(element: Element, heading: str) -> Element | None:
    return next((a for h in element.all(heading) for a in h.all("a")), None)


def _absolute(href: str, page_url: str | None) -> str:
    if not href.startswith("/"):
        return href
    page = urlsplit(page_url or "")
    return f"{page.scheme}://{page.netloc}{href}" if page.netloc else href


def _stories(page: Element, url: str | None) -> Iterator[dict]:
    """Stories dated by their own span or by the headers between them."""
    date = None
    for element in page.all("h2", "article"):
        if element.tag == "h2":
            if not element.first("a") and _local(element.text, "%B %d, %Y"):
                date = element.text
            continue
        own = element.first("span", "story-date")
        date = own.text if own else date
        link = _first_link_in(element, "h3")
        if link and link.text and link.href:
            yield {"title": link.text, "url": link.href, "pub_date": date if date is None else _local(date, "%B %d, %Y") or date}


def _exchange_news(page: Element, url: str | None) -> Iterator[dict]:
    """Links to news items, dated by the text around them."""
    for link in page.all("a"):
        if "/news/show/" in link.href and link.text:
            found = re.search(r"\d{2}\.\d{2}\.\d{2}\s+\d{2}:\d{2}", link.parent.text)
            day, time = found[0].split() if found else ("", "")
            date = found and (_local(f"{day[:6]}20{day[6:]} {time}", "%d.%m.%Y %H:%M") or found[0])
            yield {"title": link.text, "url": _absolute(link.href, url), "pub_date": date}


def _acts(page: Element, url: str | None) -> Iterator[dict]:
    """Legal acts with their description, type and date."""
    for act in page.all("div", of_class="act"):
        link = _first_link_in(act, "h4")
        if link:
            summary = act.first("p")
            description = summary.text if summary else ""
            kind = next((t for t in ACT_TYPES if t in description.lower()), OTHER_ACT)
            found, date = re.search(r"от\s+(\d{1,2})\s+([^\W\d]+)\s+(\d{4})", description.lower()), None
            if found:
                month = RU_MONTHS.index(found[2]) + 1 if found[2] in RU_MONTHS else 1
                date = _local(f"{found[1]}.{month}.{found[3]}", "%d.%m.%Y")
            yield {"title": link.text, "url": _absolute(link.href, url), "pub_date": date, "description": description, "doc_type": kind, "is_new": act.first("span", "status-new") is not None}


def _articles(payloads: DataFrame, kind: str, read: Callable[[Element, str | None], Iterator[dict]], language: str, more: str = "", per_day: bool = False) -> DataFrame:
    """What ``read`` finds on all pages of a kind: one row per link (and run date, if ``per_day``), the last by ``seq`` and place on the page."""
    fields = "title string, url string, pub_date string" + more
    names = ["seq", "place", "run_date", "source", *[f.split()[0] for f in fields.split(", ")]]

    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for page in frame.itertuples(index=False):
                found = read(read_page(page.body), page.url)
                rows += [{"seq": page.seq, "place": i, "run_date": page.run_date, "source": page.source, **row} for i, row in enumerate(found)]
            yield pd.DataFrame(rows, columns=names)

    pages = payloads.where(F.col("source") == kind).select("seq", "run_date", F.col("context")["source"].alias("source"), "url", "body")
    found = pages.mapInPandas(parse, f"seq long, place long, run_date date, source string, {fields}")
    dated = found.withColumn("pub_date", F.coalesce("pub_date", F.col("run_date").cast("string"))).withColumn("article_id", md5_hex(F.col("url")))
    return latest_per_key(dated, article_key(per_day), [F.col("seq").desc(), F.col("place").desc()]).withColumn("language", F.lit(language))


def dated_listing_articles(payloads: DataFrame, per_day: bool = False) -> DataFrame:
    """Stories of listing pages; one without a date has that of the story or header before it, else the run date."""
    return _articles(payloads, "dated_listing", _stories, "en", per_day=per_day).select("article_id", "source", "title", "url", "pub_date", "language", "run_date")


def linked_articles(payloads: DataFrame, per_day: bool = False) -> DataFrame:
    """News items that an exchange's pages link to, with the time that stands beside the link, else the run date."""
    return _articles(payloads, "exchange_news", _exchange_news, "ru", per_day=per_day).select("article_id", "source", "title", "url", "pub_date", "language", "run_date")


def legal_documents(payloads: DataFrame, per_day: bool = False) -> DataFrame:
    """Acts of legal portals; the date and the type of act are read from the description."""
    acts = _articles(payloads, "legal_listing", _acts, "ru", ", description string, doc_type string, is_new boolean", per_day)
    return acts.select("article_id", "source", F.lit("legal").alias("source_type"), "title", "url", "description", "pub_date", "doc_type", "is_new", "language", "run_date")
