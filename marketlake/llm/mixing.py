"""Mixing sources to target weights with Pareto order sampling.

Each source gets a target number of words.  Where the target is k times the
source's size and a remainder, every document is taken k times whole, and one
further copy goes to a sample of the documents whose words come to the
remainder.  The sample is a Pareto order sample: documents are ranked by the
odds of a fixed random number divided by the odds of their inclusion
probability, and taken in that order until the remainder is reached.  Inclusion
odds are in proportion to a text's bytes, so long documents, which carry more
connected text, are preferred.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.texts import light, matched, saved, with_word_count

#: Weights given to the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)

#: A source is repeated this many times at most.
MOST_COPIES = 3

#: Steps into which a source's ranks are cut to find where its sample ends.
RANK_STEPS = 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``sizes`` with a column ``target``, for a table (source, source_size) of one row per source.

    Targets follow the weights and add up to the sum of all sizes.  A source
    whose share would be over ``most`` times its size stops there, and the
    rest is shared by weight among the others until none is above.  Sources
    with the smallest size per weight reach the limit first, so the final
    level follows from running sums over the sources in that order.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.row_number().over(named) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    at = sizes.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    found = at.withColumn("level", level).withColumn("turn", F.row_number().over(by_limit)).withColumn("open", F.col("limit") >= F.col("level") * F.col("weight"))
    last = F.min(F.when(F.col("open"), F.struct("turn", "level"))).over(everything)
    target = F.when(F.col("open"), last["level"] * F.col("weight")).otherwise(F.col("limit")).cast("double")
    return found.select(*sizes.columns, target.alias("target"))


def _odds_rank(key: Column, length: Column, seed: int) -> Column:
    """Random odds over inclusion odds; the random number depends on the key and seed alone.

    The source's ``odds`` are those of a byte.
    """
    draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11).cast("double") + 0.5) / float(2**53)
    return (draw / (1 - draw)) / (F.greatest(F.col("odds"), F.lit(1e-30)) * F.greatest(length, F.lit(1)))


def plan_mix(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 17) -> DataFrame:
    """(source, source_size, target, whole, odds, last_rank) per source for a table (id, source, length, size) of documents.

    A document is taken ``whole`` times, and once more if its rank is at most
    ``last_rank``.  The end of each sample is found from sums over steps of
    the rank, then from the documents of the one step in which it lies.
    """
    # bytes are summed as integers, so that a rerun finds the same odds
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), (F.sum(F.greatest("length", F.lit(1))) / F.count("*")).alias("usual"))
    totals = source_targets(totals, weights, most)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = saved(
        totals.withColumn("whole", F.floor(ratio + 1e-9))
        .withColumn("rest", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)))
        .withColumn("chance", F.when(F.col("source_size") > 0, F.least(F.col("rest") / F.col("source_size"), F.lit(1 - 1e-9))).otherwise(0.0))
        .withColumn("odds", F.col("chance") / (1 - F.col("chance")) / F.col("usual"))
    )
    ranked = _matched(sizes, light(plan.select("source", "odds", "rest"))).where("odds > 0 and size > 0").withColumn("rank", _odds_rank(F.col("id"), F.col("length"), seed))
    # the sample ends at a rank near 1; rank / (1 + rank) runs from 0 to 1
    ranked = ranked.withColumn("step", F.floor(F.col("rank") / (1 + F.col("rank")) * RANK_STEPS))
    steps = ranked.groupBy("source", "step").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
    upto = Window.partitionBy("source").orderBy("step")
    ends = steps.withColumn("sum", F.sum("words").over(upto)).where("sum >= rest").groupBy("source").agg(
        F.min(F.struct("step", (F.col("sum") - F.col("words")).alias("before"))).alias("end")
    )
    ends = saved(ends.select("source", F.col("end.step").alias("step"), F.col("end.before").alias("before")))
    inside = _matched(ranked, light(ends.withColumnRenamed("step", "end_step"))).where("step = end_step")
    taken = F.sum("size").over(Window.partitionBy("source").orderBy("rank", "id")) + F.col("before")
    # the document that crosses the end is taken if that brings the sum nearer to the target
    near = inside.withColumn("taken", taken).where(F.col("taken") - F.col("size") / 2 <= F.col("rest"))
    lasts = near.groupBy("source").agg(F.max("rank").alias("last_in"))
    lasts = _matched(ends, lasts).select("source", F.coalesce("last_in", F.col("step") / (RANK_STEPS - F.col("step")) - 1e-12).alias("last_rank"))
    return saved(_matched(plan, lasts).select("source", "source_size", "target", "whole", "odds", F.coalesce("last_rank", F.lit(-1.0)).alias("last_rank")))


def _matched(left: DataFrame, right: DataFrame) -> DataFrame:
    return matched(left, right, ["source"])


def copies(plan_row_id: Column, length: Column, seed: int = 17) -> Column:
    """Times that the mix takes a document of so many bytes, given its source's plan in the same row."""
    more = (F.col("odds") > 0) & (_odds_rank(plan_row_id, length, seed) <= F.col("last_rank"))
    return (F.col("whole") + F.when(more, 1).otherwise(0)).cast("long")


def _sizes(docs: DataFrame, id_col: str, source_col: str, text_col: str) -> DataFrame:
    """(id, source, length, size): bytes and words of every document."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.octet_length(text_col).alias("length"), F.col(text_col).alias("text"))
    return saved(with_word_count(rows, ["id", "source", "length"]))


def mix_report(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 17) -> DataFrame:
    """Per document its size in words, its source's size and target, and the words that the mix takes.

    A null source is a source of its own, last in order.  Empty texts have
    size 0 and add nothing.  Rows with the same id share one random number, and so
    do rows with a null id.  An empty table gives no rows.
    """
    sizes = _sizes(docs, id_col, source_col, text_col)
    joined = _matched(sizes, light(plan_mix(sizes, weights, most, seed)))
    return joined.select(F.col("id").alias(id_col), "size", "source_size", "target", (copies(F.col("id"), F.col("length"), seed) * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 17) -> DataFrame:
    """The mix itself: every row as often as the mix takes it, with the columns of ``docs``."""
    sizes = _sizes(docs, id_col, source_col, text_col)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.octet_length(text_col).alias("length"))
    joined = _matched(rows, light(plan_mix(sizes, weights, most, seed))).withColumn("n", copies(F.col("id"), F.col("length"), seed)).where("n > 0")
    return joined.select("row", F.explode(F.sequence(F.lit(1), F.col("n")))).select("row.*")
