"""The report catalog: annual audited reports found in landed filing lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions import jsonvalues as J
from marketlake.functions.text import collapse_whitespace
from marketlake.operators.common import latest_per_key
from marketlake.operators.feeds import of_kind

# Words a filing name must contain (one of) to be an audit report, and words
# that mark an interim report; matched on the lower-cased name.
AUDIT_WORDS = ["аудиторский отчет", "auditor"]
INTERIM_WORDS = ["квартал", "полугод", "январь-март", "январь–март", "январь-июнь", "январь–июнь",
                 "январь-сентябрь", "январь–сентябрь"]
CONSOLIDATED_WORD = "консолидированной"
AUDIT_CATEGORY = 3
DOC_TYPE = "annual_ifrs"


def _any(text: Column, words: list[str]) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | text.contains(w)
    return cond


def report_id(ticker: Column, year: Column) -> Column:
    """First 16 hex digits of SHA-256 of ``ticker:year:annual_ifrs``."""
    return F.substring(F.sha2(F.concat_ws(":", ticker, year.cast("string"), F.lit(DOC_TYPE)), 256), 1, 16)


def fiscal_year(name: Column, filed: Column) -> Column:
    """First standalone ``20dd`` in the name; one less when it equals the
    filing year and the filing month is June or earlier."""
    y = F.regexp_extract(name, r"(?U)\b(20\d{2})\b", 1)
    yi = F.when(y != "", y.cast("int"))
    return F.when((yi == F.year(filed)) & (F.month(filed) <= 6), yi - 1).otherwise(yi).cast("bigint")


def filing_items(payloads: DataFrame) -> DataFrame:
    """Items of the landed filing lists: the body when it is an array, else
    its non-empty ``results``, else ``data``."""
    v = J.parse(F.col("body"))
    results = J.items(v, "$.results")
    lst = F.when(J.is_array(v), J.items(v, "$")).when(F.size(results) > 0, results).otherwise(J.items(v, "$.data"))
    df = of_kind(payloads, "filing_list").select(
        "seq", F.col("context")["ticker"].alias("ticker"), F.posexplode(lst).alias("pos", "it"))
    return df.select(
        "seq", "pos", "ticker", J.text(F.col("it"), "$.org_code").alias("org_code"),
        J.number(F.col("it"), "$.category_id").alias("category_id"), J.text(F.col("it"), "$.link").alias("link"),
        J.text(F.col("it"), "$.name").alias("name"), F.try_to_date(J.text(F.col("it"), "$.date0"), "yyyy-MM-dd").alias("date0"),
    )


def filing_candidates(payloads: DataFrame) -> DataFrame:
    """One annual audited report per ticker and fiscal year with its id,
    inferred year and language; consolidated links are preferred, then list
    order, and the earliest payload wins per report."""
    it = filing_items(payloads).where(
        (F.col("org_code") == F.col("ticker")) & (F.col("category_id") == AUDIT_CATEGORY) & F.lower("link").endswith(".pdf")
    )
    it = latest_per_key(it, ["seq", "link"], [F.col("pos")])
    n = F.lower(collapse_whitespace(F.col("name")))
    it = it.withColumn("n", n).where(_any(F.col("n"), AUDIT_WORDS) & ~_any(F.col("n"), INTERIM_WORDS))
    it = it.withColumn("fiscal_year", fiscal_year(F.col("n"), F.col("date0"))).where(F.col("fiscal_year").isNotNull())
    it = it.withColumn("report_id", report_id(F.col("ticker"), F.col("fiscal_year")))
    consolidated = F.lower("link").contains(CONSOLIDATED_WORD)
    best = latest_per_key(it, ["report_id"], [F.col("seq"), F.when(consolidated, 0).otherwise(1), F.col("pos")])
    lang = F.when(F.col("n").contains("english") | F.col("n").contains(" en "), "en").otherwise("ru")
    return best.select("report_id", "ticker", "fiscal_year", F.col("link").alias("source_url"),
                       F.col("date0").alias("filing_date"), lang.alias("language"))


def all_candidates(filings: DataFrame, site_reports: DataFrame) -> DataFrame:
    """Candidates of both sources; the filing list's row wins where both have a report.

    Issuers' pages tell neither a report's filing date nor its language.
    """
    other = site_reports.join(filings.select("report_id"), "report_id", "left_anti")
    return filings.unionByName(other, allowMissingColumns=True)


def upsert_reports(catalog: DataFrame, candidates: DataFrame, as_of: str) -> DataFrame:
    """The catalog plus candidates whose id it lacks; existing rows are never changed."""
    new = candidates.join(catalog.select("report_id").distinct(), "report_id", "left_anti").select(
        "report_id", "ticker", "fiscal_year", F.lit(DOC_TYPE).alias("doc_type"), F.lit(None).cast("bigint").alias("quarter"),
        "source_url", F.lit(None).cast("string").alias("storage_path"), "filing_date", "language",
        F.lit(False).alias("extracted"), F.to_timestamp(F.lit(as_of)).alias("indexed_at"),
    )
    return catalog.select(*new.columns).unionByName(new)


# Parts of the text or address of a link that mark an annual report on an issuer's own site, and parts that exclude one.
ANNUAL_WORDS = [
    "годов", "annual", "финансовая отчетность", "financial statements",
    "za_god", "_god_na", "ye20", "fy20", "31_dekabrya", "year_ended", "year-ended", "financial_statements_for_20",
]
EXCLUDED_WORDS = [
    "квартал", "quarter", "полугод", "interim", "презентац", "presentation", "неконсолид",
    "kvartal", "6_mesyatsev", "9_mesyatsev", "3_mesyatsa", "3_mes", "6m_", "_6m", "9m_", "3q", "2q", "1q", "polugodie", "1_pg",
    "trading_update", "sokrashchennaya", "promezhutochnaya", "separate", "otdelnaya", "ofo_", "_ofo", "standalone",
    "unconsolidated", "4_formi", "formi_14", "formi_ofo", "formi_kfo", "balance_sheet_and_income",
]


def issuer_site_reports(payloads: DataFrame, source: str, first_year: int = 2018, last_year: int = 2025) -> DataFrame:
    """Annual reports linked from issuers' own pages: PDF links whose text or
    address has an annual keyword and no excluded one; the year is the first
    ``20dd`` in the file's name, within ``[first_year, last_year]``; per ticker and year
    the first consolidated link, else the first."""
    anchors = F.regexp_extract_all("body", F.lit(r"(?is)(<a\b[^>]*href\s*=\s*[\"'][^\"']*\.pdf[\"'][^>]*>.*?</a\s*>)"), 1)
    df = of_kind(payloads, source).select("seq", F.col("context")["ticker"].alias("ticker"), "url",
                                                           F.posexplode(anchors).alias("pos", "a"))
    href = F.regexp_extract("a", r"""(?i)href\s*=\s*["']([^"']*)["']""", 1)
    text = F.lower(F.concat_ws(" ", F.regexp_replace("a", r"<[^>]*>", " "), href))
    df = df.select("seq", "pos", "ticker", href.alias("href"), text.alias("t"), "url").where(
        _any(F.col("t"), ANNUAL_WORDS) & ~_any(F.col("t"), EXCLUDED_WORDS))
    y = F.regexp_extract("href", r"(20\d{2})[^/]*$", 1)
    df = df.withColumn("fiscal_year", F.when(y != "", y.cast("bigint"))).where(F.col("fiscal_year").between(first_year, last_year))
    from marketlake.functions.html import absolute_url

    df = df.withColumn("source_url", absolute_url(F.col("href"), F.col("url")))
    best = latest_per_key(df, ["ticker", "fiscal_year"], [F.when(F.col("t").rlike("consolidated|konsolidirovan|консолид"), 0).otherwise(1), F.col("seq"), F.col("pos")])
    return best.select(report_id(F.col("ticker"), F.col("fiscal_year")).alias("report_id"), "ticker", "fiscal_year", "source_url")


def archive_audit(reports: DataFrame, files: DataFrame) -> DataFrame:
    """One row per path that the catalog names or a stored file has: reports that name it, status and equal files.

    ``missing``: no file is stored there; ``not_pdf``: the file doesn't begin
    with the PDF signature; ``orphan``: no report names it; else ``ok``.
    """
    named = reports.where("storage_path <> ''").groupBy(F.col("storage_path").alias("path")).agg(F.count_distinct("report_id").alias("reports"))
    stored = files.select("path", F.coalesce(F.col("body").startswith("%PDF"), F.lit(False)).alias("is_pdf"), F.sha2(F.coalesce("body", F.lit("")), 256).alias("digest"))
    equal = stored.groupBy("digest").agg(F.count("*").alias("copies"))
    both = named.join(stored.join(equal, "digest"), "path", "full")
    status = F.when(F.col("digest").isNull(), "missing").when(~F.col("is_pdf"), "not_pdf").when(F.col("reports").isNull(), "orphan").otherwise("ok")
    zero = F.lit(0).cast("long")
    return both.select("path", F.coalesce("reports", zero).alias("reports"), status.alias("status"), F.coalesce("copies", zero).alias("copies"))
