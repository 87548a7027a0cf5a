"""Runnable jobs over a data folder: each reads its whole table and returns one result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import chosen_path, exact_dedup, jaccard, lexical_search, mixing, packing, quality, repeats, rules, secrets, url_filter
from marketlake.llm import token_alignment as token_alignment_
from marketlake.llm.texts import documents


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, from its own shape and the record of its source and language."""
    return quality.quality_scores(documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document in training sequences of 512 to 8192 words."""
    return packing.pack(documents(spark, root))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts per basic kind, a digest of the basic spans and all spans as text."""
    found = secrets.find_secrets(documents(spark, root))
    basic = ("assign", "access", "hex")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    of = lambda kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of([kind])).cast("long").alias(f"n_{kind}") for kind in basic]
    return found.select("doc_id", *counts, F.sha2(listed(of(basic)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group of equal texts of every document and the one that stays."""
    return exact_dedup.duplicate_report(documents(spark, root))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Component of near copies of every document: links from 80 percent of common five-word shingles on."""
    return jaccard.link_documents(documents(spark, root))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Component of near copies of every document, from 85 percent of common five-word shingles on, and the one that stays."""
    return chosen_path.near_copies(documents(spark, root))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the training mix takes from every document."""
    return mixing.mix_report(documents(spark, root))


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return rules.judge_quality(documents(spark, root))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What removing passages of 100 bytes that stand earlier in the corpus leaves of every document."""
    found = repeats.without_repeats(documents(spark, root))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select("doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    verdict = F.when(F.col("blocked"), "block").otherwise("allow")
    return url_filter.judge(pages).select("page_id", "host", "path", "rule", verdict.alias("verdict"))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The twenty best documents for the text of every benchmark item, to find passages that training texts share with it."""
    return lexical_search.search(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer match in every document, and how usual these matches are."""
    return token_alignment_.align_documents(documents(spark, root), digest=True).withColumnRenamed("groups", "groups_sha256")
