"""Filings: the report catalog, extracted statements and flows, and work lists.

Model answers arrive as a table ``(report_id, kind, text, extracted_at,
extractor)``; parsing them is a projection over variants, so malformed
answers drop out row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions import jsonvalues as J
from marketlake.functions.units import convert_units
from marketlake.operators.common import global_rank, latest_per_key
from marketlake.sources.schemas import STATEMENT_METRICS


def parsed_answers(responses: DataFrame, kind: str) -> DataFrame:
    """Answers of one kind whose text is a JSON object, with the parsed ``v``."""
    v = J.parse(J.strip_code_fence(F.col("text")))
    return responses.where(F.col("kind") == kind).withColumn("v", v).where(J.is_object(F.col("v")))


def malformed_answers(responses: DataFrame) -> DataFrame:
    """(kind, answers): how many answers of each kind are not a JSON object."""
    whole = F.coalesce(J.is_object(J.parse(J.strip_code_fence(F.col("text")))), F.lit(False))
    return responses.where(~whole).groupBy("kind").agg(F.count("*").alias("answers"))


def catalog_keys(catalog: DataFrame) -> DataFrame:
    """One catalog row per report: the smallest ``(ticker, fiscal_year)``."""
    best = latest_per_key(catalog, ["report_id"], [F.col("ticker").asc_nulls_last(), F.col("fiscal_year").asc_nulls_last(),
                                                   F.col("quarter").asc_nulls_last()])
    return best.select("report_id", "ticker", "fiscal_year", "quarter")


def statement_rows(catalog: DataFrame, responses: DataFrame) -> DataFrame:
    """Statement answers joined to their report: keys, currency, units, the
    23 metrics and provenance.  An answer with every metric null gives no row."""
    ans = parsed_answers(responses, "statement").withColumn("nums", J.number_fields(F.col("v")))
    # An answer needs at least one numeric metric; tested on the map's keys
    # so the map expression is referenced once.
    ans = ans.where(F.exists(F.map_keys("nums"), lambda k: k.isin(STATEMENT_METRICS)))
    metrics = [F.col("nums")[m].alias(m) for m in STATEMENT_METRICS]
    rows = ans.select(
        "report_id", J.text(F.col("v"), "$.currency").alias("currency"), J.text(F.col("v"), "$.units").alias("units"),
        *metrics, "extracted_at", "extractor",
    )
    rows = latest_per_key(rows, ["report_id", "extracted_at"], [F.col("extractor").desc_nulls_last(), F.col("currency"), F.col("units")])
    joined = rows.join(catalog_keys(catalog), "report_id")
    return joined.select("report_id", "ticker", "fiscal_year", "quarter", "currency", "units", *STATEMENT_METRICS,
                         "extracted_at", "extractor")


def latest_statements(statements: DataFrame) -> DataFrame:
    """Newest extraction per report (ties: the greater extractor)."""
    return latest_per_key(statements, ["report_id"], [F.col("extracted_at").desc(), F.col("extractor").desc_nulls_last()])


def flow_rows(catalog: DataFrame, responses: DataFrame, statements: DataFrame) -> DataFrame:
    """One weighted link per flow of each flows answer, for reports with a
    parsed statement.  Ends must be non-empty and the value a number; the
    stored value is its absolute value."""
    ans = parsed_answers(responses, "flows").join(statements.select("report_id").distinct(), "report_id", "left_semi")
    exploded = ans.select(
        "report_id", "extracted_at", J.text(F.col("v"), "$.currency").alias("currency"),
        J.text(F.col("v"), "$.units").alias("units"),
        F.posexplode(J.items(F.col("v"), "$.flows")).alias("pos", "f"),
    )
    links = exploded.select(
        "report_id", "extracted_at", "currency", "units", F.col("pos").cast("int").alias("pos"),
        J.text(F.col("f"), "$.source").alias("source_label"), J.text(F.col("f"), "$.target").alias("target_label"),
        J.number(F.col("f"), "$.value").alias("value"),
    ).where(
        (F.col("source_label") != "") & (F.col("target_label") != "") & F.col("value").isNotNull()
    )
    links = links.dropDuplicates(["report_id", "extracted_at", "pos"])
    return links.join(catalog_keys(catalog).drop("quarter"), "report_id").select(
        "report_id", "ticker", "fiscal_year", "pos", "source_label", "target_label", F.abs("value").alias("value"),
        "currency", "units", "extracted_at",
    )


def storage_path(ticker: Column, year: Column) -> Column:
    return F.concat(F.lit("reports/"), ticker, F.lit("/"), ticker, F.lit("_"), year.cast("string"), F.lit("_annual_ifrs.pdf"))


def mark_extracted(catalog: DataFrame, statements: DataFrame) -> DataFrame:
    """Catalog rows with ``extracted`` set and the storage path filled for
    reports that have a stored statement; repeats are kept."""
    done = statements.select("report_id").distinct().withColumn("_done", F.lit(True))
    j = catalog.join(done, "report_id", "left")
    d = F.coalesce(F.col("_done"), F.lit(False))
    return j.select(
        "report_id", "ticker", "fiscal_year", "doc_type", "quarter", "source_url",
        F.when(d, storage_path(F.col("ticker"), F.col("fiscal_year"))).otherwise(F.col("storage_path")).alias("storage_path"),
        "filing_date", "language", (d | F.col("extracted")).alias("extracted"), "indexed_at",
    )


def balance_check(statements: DataFrame, tolerance_pct: float = 1.0) -> DataFrame:
    """Flag statements whose assets differ from equity plus liabilities by
    more than ``tolerance_pct`` percent (only when all three are non-zero)."""
    a, e, l = F.col("total_assets"), F.col("total_equity"), F.col("total_liabilities")
    ok = (a != 0) & (e != 0) & (l != 0)
    diff = F.when(ok, F.abs(a - (e + l)) / a * 100)
    return statements.select("report_id", "extracted_at", diff.alias("diff_pct"),
                             F.coalesce(diff > tolerance_pct, F.lit(False)).alias("flagged"))


def pending_reports(catalog: DataFrame) -> DataFrame:
    """Reports none of whose catalog rows is extracted, ranked by ticker,
    fiscal year and id; a batch of ``n`` is ``rank <= n``."""
    per = catalog.groupBy("report_id").agg(
        F.bool_or(F.coalesce("extracted", F.lit(False))).alias("_any"), F.min("ticker").alias("ticker"),
        F.min("fiscal_year").alias("fiscal_year"),
    ).where(~F.col("_any")).drop("_any")
    return global_rank(per, "ticker", [F.col("fiscal_year"), F.col("report_id")]).select(
        "report_id", "ticker", "fiscal_year", "rank"
    )


def missing_ebitda(statements: DataFrame, catalog: DataFrame) -> DataFrame:
    """Statements lacking EBITDA that have operating profit and a stored report file."""
    paths = catalog.where(F.col("storage_path").isNotNull() & (F.col("storage_path") != "")).groupBy("report_id").agg(
        F.max("storage_path").alias("storage_path")
    )
    s = statements.where(F.col("ebitda").isNull() & F.col("operating_profit").isNotNull()).select(
        "report_id", "extracted_at", "ticker", "fiscal_year"
    ).dropDuplicates(["report_id", "extracted_at"])
    j = s.join(paths, "report_id")
    return global_rank(j, "ticker", [F.col("fiscal_year"), F.col("report_id"), F.col("extracted_at")]).select(
        "report_id", "extracted_at", "ticker", "fiscal_year", "storage_path", "rank"
    )


def ebitda_answers(responses: DataFrame) -> DataFrame:
    ans = parsed_answers(responses, "ebitda")
    ans = latest_per_key(ans, ["report_id"], [F.col("extracted_at").desc(), F.col("extractor").desc_nulls_last()])
    return ans.select(
        "report_id", F.lit(True).alias("_ans"), J.number(F.col("v"), "$.ebitda").alias("a_ebitda"),
        J.number(F.col("v"), "$.depreciation_amortization").alias("a_da"), J.text(F.col("v"), "$.units").alias("a_units"),
    )


def fill_ebitda(statements: DataFrame, responses: DataFrame) -> DataFrame:
    """Statements with null EBITDA filled from EBITDA answers: the stated
    EBITDA, else operating profit plus depreciation, converted to the
    statement's units.  Existing values are untouched; ``filled`` marks changes."""
    j = statements.join(ebitda_answers(responses), "report_id", "left")
    stated = convert_units(F.col("a_ebitda"), F.col("a_units"), F.col("units"))
    derived = F.col("operating_profit") + convert_units(F.col("a_da"), F.col("a_units"), F.col("units"))
    has_answer = F.coalesce(F.col("_ans"), F.lit(False))
    new = F.when(F.col("ebitda").isNull() & has_answer, F.coalesce(stated, derived))
    out = j.withColumn("filled", new.isNotNull()).withColumn("ebitda", F.coalesce(F.col("ebitda"), new))
    return out.drop("_ans", "a_ebitda", "a_da", "a_units")
