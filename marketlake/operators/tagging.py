"""Keyword tagging of article titles from a lexicon table.

The lexicon is a table ``(kind, keyword, label, weight)``.  A short one is read
once and compiled into native column expressions: one ``contains`` test per
keyword, OR-ed per label, so tagging runs inside whole-stage code generation.
The keywords of a longer one are found by a join (:mod:`.keywords`), which gives
the same tags.  Matching is plain substring on lower-cased text, with no word
boundaries: several keywords are stems that depend on it.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.operators.keywords import keyword_hits

#: Terms of a lexicon that is compiled into expressions; only so many are ever read by the caller.
COMPILED_TERMS = 500

TAG_KINDS = {"company": "companies", "country": "countries", "sector": "sectors", "topic": "topics"}
TAG_COLUMNS = ["companies", "sectors", "countries", "topics", "impact", "weight", "is_legal", "category"]


class Lexicon:
    """Keyword lists grouped by kind and label, lower-cased."""

    def __init__(self, rows):
        self.labels: dict[str, dict[str, list[str]]] = defaultdict(lambda: defaultdict(list))
        self.authority: dict[int, list[str]] = defaultdict(list)
        for r in rows:
            kind, kw = r["kind"], r["keyword"]
            if kind is None or kw is None or kw == "":
                continue
            kw = kw.lower()
            if kind == "authority":
                if r["weight"] is not None:
                    self.authority[int(r["weight"])].append(kw)
            elif r["label"] is not None or kind in ("positive", "negative"):
                self.labels[kind][r["label"] or ""].append(kw)

    @classmethod
    def from_table(cls, lexicon: DataFrame) -> Lexicon | None:
        """The terms of a table, or None if there are more than ``COMPILED_TERMS``."""
        rows = lexicon.select("kind", "keyword", "label", "weight").distinct().limit(COMPILED_TERMS + 1).collect()
        return cls([r.asDict() for r in rows]) if len(rows) <= COMPILED_TERMS else None


def _hit(text: Column, keywords: list[str]) -> Column:
    """Whether any keyword occurs in ``text`` as a plain substring (OR of
    ``contains`` tests, which beat one alternation regex per label)."""
    cond = F.lit(False)
    for kw in sorted(set(keywords)):
        cond = cond | text.contains(F.lit(kw))
    return cond


def label_set(text: Column, by_label: dict[str, list[str]]) -> Column:
    """Sorted, comma-joined labels whose keywords occur in ``text``; ``""`` when none."""
    if not by_label:
        return F.lit("")
    arr = F.array(*[F.when(_hit(text, kws), F.lit(label)) for label, kws in sorted(by_label.items())])
    return F.array_join(F.array_sort(F.array_compact(arr)), ",")


def impact(positive: Column, negative: Column) -> Column:
    return F.when(positive & negative, "mixed").when(positive, "positive").when(negative, "negative").otherwise("unknown")


def _weight(*tiers: Column) -> Column:
    """The highest of the authority tiers found; at least 1, at least 2 for legal items."""
    return F.greatest(F.lit(1), F.when(F.col("is_legal"), 2).otherwise(1), *tiers).cast("int")


def _compiled_tags(texts: DataFrame, lex: Lexicon) -> DataFrame:
    """Tag columns by expressions over the lower-cased texts ``_t`` and ``_ts``."""
    found = {out: label_set(F.col("_t"), lex.labels.get(kind, {})) for kind, out in TAG_KINDS.items()}
    any_of = lambda kind: _hit(F.col("_t"), [k for kws in lex.labels.get(kind, {}).values() for k in kws])
    tiers = [F.when(_hit(F.col("_ts"), kws), F.lit(w)) for w, kws in sorted(lex.authority.items())]
    return texts.withColumns(found | {"impact": impact(any_of("positive"), any_of("negative")), "weight": _weight(*tiers)})


def _joined_tags(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The same columns for a lexicon of any length: each distinct text is joined with the keywords it holds."""
    hits = keyword_hits(texts.select(F.col("_t").alias("title"), F.col("_ts").alias("full")).distinct(), lexicon)
    of = lambda kind, value: F.when(F.col("kind") == kind, value)
    labels = {out: F.array_join(F.array_sort(F.collect_set(of(kind, F.col("label")))), ",") for kind, out in TAG_KINDS.items()}
    has = {kind: F.coalesce(F.bool_or(F.col("kind") == kind), F.lit(False)) for kind in ("positive", "negative")}
    found = hits.groupBy(F.col("title").alias("_title"), F.col("full").alias("_full")).agg(
        F.struct(*[c.alias(n) for n, c in labels.items()], impact(has["positive"], has["negative"]).alias("impact"),
                 F.max(of("authority", F.col("weight"))).alias("weight")).alias("_found"))
    joined = texts.join(found, (F.col("_t") == F.col("_title")) & (F.col("_ts") == F.col("_full")), "left")
    none = dict.fromkeys(TAG_KINDS.values(), "") | {"impact": "unknown"}
    tags = {n: F.coalesce(F.col(f"_found.{n}"), F.lit(v)) for n, v in none.items()}
    return joined.withColumns(tags | {"weight": _weight(F.col("_found.weight"))}).drop("_title", "_full", "_found")


def tag_articles(df: DataFrame, lexicon: DataFrame | Lexicon, title: str = "title", source: str = "source",
                 source_type: str = "source_type") -> DataFrame:
    """Add companies, sectors, countries, topics, impact, weight, is_legal and category.

    The lower-cased texts are computed once, the tags from them, and the
    category from the tags, each step referring to the previous one's columns.
    Authority keywords count in title and source, all others in the title.
    """
    lex = lexicon if isinstance(lexicon, Lexicon) else Lexicon.from_table(lexicon)
    st = F.coalesce(F.col(source_type), F.lit(""))
    texts = df.withColumns({
        "_t": F.lower(F.coalesce(F.col(title), F.lit(""))),
        "_ts": F.lower(F.concat(F.coalesce(F.col(title), F.lit("")), F.lit(" "), F.coalesce(F.col(source), F.lit("")))),
        "is_legal": F.when(st == "", F.lit("news")).otherwise(st) == F.lit("legal"),
    })
    tagged = _joined_tags(texts, lexicon) if lex is None else _compiled_tags(texts, lex)
    category = (
        F.when(F.col("companies") != "", "company")
        .when(F.col("sectors") != "", "sector")
        .when(F.col("countries") != "", "country")
        .otherwise("general")
    )
    return tagged.withColumn("category", category).drop("_t", "_ts")
