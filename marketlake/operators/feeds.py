"""Parsing of landed feed payloads ``(source, url, run_date, seq, context, body)``.

Each parser selects one payload kind and turns bodies into rows with native
JSON, XML and pattern functions.  A malformed body yields no rows and never
fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions import html as H
from marketlake.functions import jsonvalues as J
from marketlake.functions.dates import dotted_local_timestamp, to_local_iso
from marketlake.functions.text import detect_language, md5_hex
from marketlake.operators.common import latest_per_key

EXCHANGE_CURRENCY = "KZT"
EXCHANGE_CODE = "AQX"
POLICY_RATE = {"country": "KZ", "indicator_code": "CB.POLICY.RATE", "indicator_name": "interest_rate"}


def of_kind(payloads: DataFrame, source: str) -> DataFrame:
    """Payloads of one kind, one row per ``seq`` (rows sharing a ``seq`` are copies)."""
    return payloads.where(F.col("source") == source).dropDuplicates(["seq"])


def payload_health(payloads: DataFrame) -> DataFrame:
    """Per payload kind: payloads, and how many bodies are neither valid JSON nor markup from first to last character."""
    body = F.col("body")
    bad = J.parse(body).isNull() & ~body.rlike(r"(?s)^\s*<.*>\s*$")
    return payloads.groupBy("source").agg(F.count(F.lit(1)).alias("payloads"), F.count_if(bad).alias("malformed"))


def exchange_bars(payloads: DataFrame) -> DataFrame:
    """Parallel arrays ``t, o, h, l, c, v`` zipped into bars, for answers with
    ``s = ok`` and a non-empty ``t``; positions up to the shortest array."""
    v = J.parse(F.col("body"))
    arrays = {k: J.items(v, f"$.{k}") for k in ("t", "o", "h", "l", "c", "v")}
    df = of_kind(payloads, "exchange_bars").select("seq", "run_date", F.col("context")["ticker"].alias("ticker"),
                                                   J.text(v, "$.s").alias("s"), *[a.alias(k) for k, a in arrays.items()])
    n = F.least(*[F.coalesce(F.size(k), F.lit(0)) for k in arrays])
    df = df.where((F.col("s") == "ok") & (F.size("t") > 0)).withColumn("_n", n).where(F.col("_n") > 0)
    df = df.select("seq", "run_date", "ticker", *arrays, F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("pos"))
    at = {k: F.get(F.col(k), F.col("pos")) for k in arrays}
    return df.select(
        "seq", F.col("pos").cast("int").alias("pos"), "ticker",
        F.to_date(F.timestamp_seconds(J.number(at["t"]).cast("bigint"))).alias("date"),
        J.number(at["o"]).alias("open"), J.number(at["h"]).alias("high"), J.number(at["l"]).alias("low"),
        J.number(at["c"]).alias("close"), J.number(at["v"]).alias("volume"),
        F.lit(EXCHANGE_CURRENCY).alias("currency"), F.lit(EXCHANGE_CODE).alias("exchange"), "run_date",
    )


def indicator_records(payloads: DataFrame) -> DataFrame:
    """``[meta, records]`` pages flattened to one macro record per element of ``records``."""
    v = J.parse(F.col("body"))
    df = of_kind(payloads, "indicator_page").select("seq", "run_date", F.col("context")["indicator"].alias("indicator_name"),
                                                    J.items(v, "$[1]").alias("recs")).where(J.is_array(v))
    df = df.select("seq", "run_date", "indicator_name", F.posexplode("recs").alias("pos", "r"))
    country = F.when(J.is_object(J.field(F.col("r"), "$.country")), J.text(F.col("r"), "$.country.id")).otherwise(
        J.text(F.col("r"), "$.countryiso3code"))
    return df.select(
        "seq", F.col("pos").cast("int").alias("pos"), country.alias("country"),
        J.text(F.col("r"), "$.indicator.id").alias("indicator_code"), "indicator_name",
        J.text(F.col("r"), "$.date").alias("date"), J.number(F.col("r"), "$.value").alias("value"), "run_date",
    )


def _table_cells(body: Column) -> Column:
    table = F.regexp_extract(body, r"(?is)(<table\b.*?(?:</table\s*>|\z))", 1)
    cells = F.regexp_extract_all(table, F.lit(r"(?is)<t[dh]\b[^>]*>(.*?)</t[dh]\s*>"), 1)
    # Non-breaking spaces (the character or its entity) are removed, not kept as spaces.
    no_nbsp = F.transform(cells, lambda c: F.replace(F.replace(c, F.lit("&nbsp;"), F.lit("")), F.lit("\u00a0"), F.lit("")))
    clean = F.transform(no_nbsp, lambda c: H.inner_text(c))
    return F.filter(clean, lambda c: c != "")


def rate_decisions(payloads: DataFrame) -> DataFrame:
    """Decisions (date, decimal rate) from the first table of each rate page.

    The cell list is scanned from index 1: a ``dd.mm.yyyy`` cell followed by
    a decimal (comma or dot) is a decision; after any date the scan jumps four
    cells, otherwise one.  Whole-number rates give no decision.
    """
    df = of_kind(payloads, "rate_table").select("seq", "run_date", _table_cells(F.col("body")).alias("cells"))
    init = F.struct(F.lit(1).alias("nxt"), F.array().cast("array<struct<d:string,r:string>>").alias("out"))

    def step(acc, i):
        cell = F.get(F.col("cells"), i)
        nxt_cell = F.get(F.col("cells"), i + 1)
        here = i == acc["nxt"]
        is_date = cell.rlike(r"^\d{2}\.\d{2}\.\d{4}$")
        rate = F.regexp_extract(nxt_cell, r"^(\d+[.,]\d+)", 1)
        found = here & is_date & nxt_cell.isNotNull() & (rate != "")
        out = F.when(found, F.array_append(acc["out"], F.struct(cell.alias("d"), rate.alias("r")))).otherwise(acc["out"])
        nxt = F.when(here & is_date, i + 4).when(here, i + 1).otherwise(acc["nxt"])
        return F.struct(nxt.alias("nxt"), out.alias("out"))

    idx = F.sequence(F.lit(1), F.greatest(F.size("cells") - 1, F.lit(1)))
    scanned = df.where(F.size("cells") > 1).select("seq", "run_date", F.aggregate(idx, init, step)["out"].alias("found"))
    rows = scanned.select("seq", "run_date", F.posexplode("found").alias("pos", "x"))
    return rows.select(
        "seq", F.col("pos").cast("int").alias("pos"), F.try_to_date(F.col("x.d"), "dd.MM.yyyy").alias("decision_date"),
        F.replace(F.col("x.r"), F.lit(","), F.lit(".")).cast("double").alias("rate"), "run_date",
    )


def year_end_rates(decisions: DataFrame) -> DataFrame:
    """Per payload and year up to its run year: the rate of the year's last
    decision (ties: the later position), as policy-rate macro records."""
    d = decisions.where(F.col("decision_date").isNotNull() & (F.year("decision_date") <= F.year("run_date")))
    best = d.groupBy("seq", "run_date", F.year("decision_date").alias("year")).agg(
        F.max_by("rate", F.struct("decision_date", "pos")).alias("value"))
    return best.select(
        *[F.lit(v).alias(k) for k, v in POLICY_RATE.items()], F.col("year").cast("string").alias("date"), "value", "run_date"
    )


def article_key(per_day: bool) -> list[str]:
    """What an article stands once for: its id, or its id on each day that a page was fetched."""
    return ["article_id", "run_date"] if per_day else ["article_id"]


def rss_articles(payloads: DataFrame, per_day: bool = False) -> DataFrame:
    """Items with a link from RSS bodies; one row per link hash (and run date, if ``per_day``), first seen wins."""
    schema = "channel struct<item: array<struct<title string, link string, pubDate string, description string>>>"
    x = of_kind(payloads, "rss").select("seq", "run_date", F.col("context")["ticker"].alias("ticker"),
                                        F.from_xml("body", schema).alias("x"))
    items = x.select("seq", "run_date", "ticker", F.posexplode("x.channel.item").alias("pos", "i"))
    items = items.where(F.col("i.link").isNotNull() & (F.col("i.link") != ""))
    arts = items.select(
        md5_hex(F.col("i.link")).alias("article_id"), "ticker", F.col("i.title").alias("title"), F.col("i.link").alias("link"),
        F.col("i.pubDate").alias("pub_date"), F.col("i.description").alias("description"), "run_date", "seq", "pos",
    )
    return latest_per_key(arts, article_key(per_day), [F.col("seq"), F.col("pos")]).drop("seq", "pos")


def _cards(payloads: DataFrame, source: str, card=("div", "card")) -> DataFrame:
    df = of_kind(payloads, source).select("seq", "run_date", "url", F.col("context")["source"].alias("source"),
                                          F.posexplode(H.elements(F.col("body"), *card)).alias("cpos", "card"))
    return df


def card_articles(payloads: DataFrame, source: str = "listing", title=("a", "card-title"), date=("span", "card-date"),
                  per_day: bool = False) -> DataFrame:
    """Per article card: the first title link and date element.  Cards need a
    non-empty title and href; the id is the MD5 of the absolute link; one row
    per id (and run date, if ``per_day``), the last by page order winning."""
    c = _cards(payloads, source)
    a = H.first_element(F.col("card"), *title)
    d = H.first_element(F.col("card"), *date)
    arts = c.select(
        "seq", "cpos", "run_date", "source", H.inner_text(a).alias("title"), H.attribute(a, "href").alias("href"),
        H.inner_text(d).alias("date_text"), "url",
    ).where((F.col("title") != "") & (F.col("href") != ""))
    arts = arts.withColumn("url", H.absolute_url(F.col("href"), F.col("url")))
    arts = arts.select(md5_hex(F.col("url")).alias("article_id"), "source", "title", "url",
                       dotted_local_timestamp(F.col("date_text")).alias("pub_date_local"), "date_text", "run_date", "seq", "cpos")
    arts = arts.withColumn("pub_date", F.when(F.col("pub_date_local").rlike(r"^\d{4}-\d{2}-\d{2}T"), F.col("pub_date_local")).otherwise(F.col("date_text")))
    best = latest_per_key(arts, article_key(per_day), [F.col("seq").desc(), F.col("cpos").desc()])
    return best.select("article_id", "source", "title", "url", "pub_date", "run_date")


def channel_articles(payloads: DataFrame, base_url: str = "https://msg.example/", run_date: str | None = None,
                     per_day: bool = False) -> DataFrame:
    """Channel messages as articles: non-blank messages (of one local day when
    ``run_date`` is given, all days otherwise), first 200 characters as
    title, first 500 as description, local time at +05:00, detected
    language; one row per message link hash (and run date, if ``per_day``),
    the last by ``seq``."""
    v = J.parse(F.col("body"))
    df = of_kind(payloads, "channel_message").select(
        "seq", "run_date", J.text(v, "$.channel").alias("channel"), J.text(v, "$.id").alias("id"),
        F.try_to_timestamp(J.text(v, "$.date"), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")).alias("ts"), J.text(v, "$.message").alias("message"),
    ).where(F.col("message").isNotNull() & (F.regexp_replace("message", r"\s", "") != ""))
    if run_date is not None:
        df = df.where(F.to_date(F.from_utc_timestamp("ts", "+05:00")) == F.lit(run_date).cast("date"))
    url = F.concat(F.lit(base_url), F.col("channel"), F.lit("/"), F.col("id"))
    arts = df.select(
        md5_hex(url).alias("article_id"), F.col("channel").alias("source"), F.lit("news").alias("source_type"),
        F.substring("message", 1, 200).alias("title"), url.alias("url"), to_local_iso(F.col("ts")).alias("pub_date"),
        detect_language(F.col("message")).alias("language"), F.substring("message", 1, 500).alias("description"), "run_date", "seq",
    )
    return latest_per_key(arts, article_key(per_day), [F.col("seq").desc()]).drop("seq")


def stack_quotes(wide: DataFrame, tickers: list[str] | None = None, fields: dict[str, str] | None = None) -> DataFrame:
    """Reshape a wide quote frame into one row per ticker and date with renamed
    fields; fields absent for a ticker are null.  Rows without a close are dropped.

    Beside ``date`` the frame has a column ``quotes``, a map from each ticker to
    the struct of its fields, which holds any number of tickers.  A frame with a
    column ``<field>_<ticker>`` for each field of a few ``tickers`` can be given instead.
    """
    fields = fields or {"Open": "open", "High": "high", "Low": "low", "Close": "close", "Adj Close": "adj_close", "Volume": "volume"}
    if tickers is None:
        quotes = wide.select("date", F.explode("quotes").alias("ticker", "_quote"))
        have = set(quotes.schema["_quote"].dataType.names)
        values = [(F.col("_quote")[src] if src in have else F.lit(None)).cast("double").alias(dst) for src, dst in fields.items()]
        return quotes.select(F.col("date").cast("string").alias("date"), "ticker", *values).where(F.col("close").isNotNull())
    have = set(wide.columns)
    structs = []
    for t in tickers:
        cols = [F.lit(t).alias("ticker")]
        for src, dst in fields.items():
            name = f"{src}_{t}"
            cols.append((F.col(f"`{name}`") if name in have else F.lit(None)).cast("double").alias(dst))
        structs.append(F.struct(*cols))
    out = wide.select(F.col("date").cast("string").alias("date"), F.inline(F.array(*structs)))
    return out.where(F.col("close").isNotNull())


def company_profiles(payloads: DataFrame, source: str = "company_profile") -> DataFrame:
    """Company profile answers as snapshot rows; a field that is absent or of another type is null."""
    v = J.parse(F.col("body"))
    df = of_kind(payloads, source).where(J.is_object(v))
    texts = {c: J.string(v, f"$.{c}").alias(c) for c in ("symbol", "shortName", "sector", "industry", "country", "currency")}
    return df.select(
        *[texts[c] for c in ("symbol", "shortName", "sector", "industry", "country")], J.whole(v, "$.marketCap").alias("marketCap"),
        texts["currency"], F.col("run_date").cast("string").alias("run_date"),
    )
