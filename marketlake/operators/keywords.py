"""Finding the keywords of a lexicon in texts, and what each keyword does to the stored articles.

Keywords are filed under a fragment from their start, and texts find them by a
join on their own fragments, so the work does not grow with the length of the
lexicon times the number of texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lengths of fragments; a keyword is filed under the longest that it fills.
FRAGMENTS = (1, 2, 3, 6)


def _fragments(text: Column) -> Column:
    """Every run of characters of the text that has one of the lengths."""
    runs = lambda n: F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1))), lambda i: F.substring(text, i, F.lit(n)))
    return F.array_distinct(F.concat(*[runs(n) for n in FRAGMENTS]))


def keyword_hits(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The rows of ``texts`` (title, full, ...) beside each term whose keyword they hold, which is added as ``word`` too.

    Both texts are in lower case and ``full`` starts with the title.  Terms of
    kind ``authority`` are sought in ``full``, others in the title.
    """
    filed = F.greatest(F.lit(1), *[F.when(F.length("word") >= n, n) for n in FRAGMENTS])
    terms = lexicon.where("keyword <> ''").distinct().withColumn("word", F.lower("keyword"))
    near = texts.withColumn("fragment", F.explode(_fragments(F.col("full")))).join(terms.withColumn("fragment", F.substring("word", F.lit(1), filed)), "fragment")
    return near.where(F.contains(F.when(F.col("kind") == "authority", F.col("full")).otherwise(F.col("title")), "word")).drop("fragment")


def _as_whole_word(text: Column, keyword: Column) -> Column:
    """Whether the keyword occurs with no letter or digit directly before or after it."""
    quoted = F.concat(F.lit(r"\Q"), F.replace(keyword, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    return F.regexp_like(text, F.concat(F.lit(r"(?<![\p{L}\p{Nd}])"), quoted, F.lit(r"(?![\p{L}\p{Nd}])")))


def lexicon_audit(articles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per keyword the articles it hits, hits as a whole word, and those in which its label rests on it alone.

    ``articles`` has article_id, title and source; rows of one article count
    once.  Keywords are sought in the title, those of kind ``authority`` in title and
    source.  A keyword without a hit has zeros.
    """
    terms = lexicon.where("keyword <> ''").select("kind", "keyword", "label").distinct()
    title = F.lower(F.coalesce("title", F.lit("")))
    texts = articles.select("article_id", title.alias("title"), F.concat(title, F.lit(" "), F.lower(F.coalesce("source", F.lit("")))).alias("full")).distinct()
    text = F.when(F.col("kind") == "authority", F.col("full")).otherwise(F.col("title"))
    hits = keyword_hits(texts, terms)
    hits = hits.select("article_id", "full", "title", "kind", "label", F.struct("keyword", _as_whole_word(text, F.col("word")).alias("whole")).alias("hit"))
    tags = hits.groupBy("article_id", "full", "title", "kind", "label").agg(F.collect_set("hit").alias("hits"))
    each = tags.select("article_id", "kind", "label", (F.size("hits") == 1).alias("sole"), F.inline("hits"))
    per_article = each.groupBy("article_id", "kind", "label", "keyword").agg(F.bool_or("whole").alias("whole"), F.bool_or("sole").alias("sole"))
    counts = per_article.groupBy(F.col("kind").alias("k"), F.col("label").alias("l"), F.col("keyword").alias("w")).agg(
        F.count("*").alias("articles"), F.count_if("whole").alias("whole_word"), F.count_if("sole").alias("sole"))
    same = (F.col("kind") == F.col("k")) & (F.col("keyword") == F.col("w")) & F.col("label").eqNullSafe(F.col("l"))
    zero = F.lit(0).cast("long")
    return terms.join(counts, same, "left").select("kind", "keyword", "label", *[F.coalesce(c, zero).alias(c) for c in ("articles", "whole_word", "sole")])
