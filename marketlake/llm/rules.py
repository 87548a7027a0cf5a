"""Quality rules: fixed limits, then robust outliers of text statistics.

Statistics of each text are transformed to nearly symmetric scales.  For every
language and source, a minimum-covariance-determinant estimate describes the
bulk of the documents: starting from medians, it repeatedly refits mean and
covariance to the documents that lie nearest.  Documents at a large Mahalanobis
distance from the bulk are rejected.  All steps are grouped sums over all
documents, so a source of any size is never gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from marketlake.llm.texts import light, mixed, per_text, prefix_sums, saved, slices, span_hashes, text_buffer, word_bounds

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines")

#: Transformed statistics that are compared, and a standard deviation whose square is added to each one's variance.
#: Labelled clean documents of one language and source spread by 0.03, 0, 0.035, 0.036 and 0.024; the floors lie above
#: that because repetition in clean texts has a long tail.
VECTOR = {"word_length": 0.05, "symbols": 0.05, "capitals": 0.08, "dup_lines": 0.1, "repeat_words": 0.1}

#: Share of a group that the estimate rests on, refitting steps, documents from which on a group's own estimate outweighs the wider one.
BULK, STEPS, EVEN_ROWS = 0.75, 5, 200

#: A document of the bulk's own distribution is rejected with this chance; at 1e-4 labelled clean documents get lost.
CHANCE = 1e-5


def _marks(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


_SYMBOLS, _CAPITALS, _SPACES = _marks(b"#*$%&|<>"), _marks(bytes(range(65, 91))), _marks(b" \t\n\v\f\r")


def _repeats(row: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry, whether its key stands more than once in its row, and whether it stood there before."""
    if not len(keys):
        return np.zeros(0, bool), np.zeros(0, bool)
    both = mixed(keys + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(both, kind="stable")
    same = np.concatenate(([False], both[order][1:] == both[order][:-1]))
    later, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order] = same
    shared[order] = same | np.concatenate((same[1:], [False]))
    return shared, later


def statistics(column: pa.Array) -> list[np.ndarray]:
    """``STATISTICS`` of each text.

    Words in windows of three words that are found twice or more count as
    repeated; a line counts if it has a word, and as a duplicate if an equal
    line stands before it.
    """
    data, ends = text_buffer(column)
    starts, stops, first = word_bounds(data, ends)
    words = np.diff(first)
    sums = prefix_sums(data)
    spaces, chars = _SPACES[data], (data & 0xC0) != 0x80
    row = np.repeat(np.arange(len(words)), words)
    codes = span_hashes(sums, starts, stops)
    repeated = np.zeros(len(starts), bool)
    if len(starts) > 2:
        inside = np.flatnonzero(row[2:] == row[:-2])
        windows = mixed(mixed(codes[inside]) + np.uint64(3) * codes[inside + 1]) + np.uint64(5) * codes[inside + 2]
        shared = inside[_repeats(row[inside], windows)[0]]
        for k in range(3):
            repeated[shared + k] = True
    breaks = np.flatnonzero(data == 10)
    line_starts = np.union1d(ends[:-1][words > 0], breaks + 1)
    line_starts = line_starts[line_starts < len(data)]
    line_row = np.searchsorted(ends, line_starts, "right") - 1
    line_stops = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, line_starts)], ends[line_row + 1])
    inked = np.concatenate(([0], np.cumsum(~spaces)))
    full = inked[line_stops] > inked[line_starts]
    later = _repeats(line_row[full], span_hashes(sums, line_starts[full], line_stops[full]))[1]
    return [
        words,
        per_text(chars & ~spaces, ends),
        per_text(_SYMBOLS[data], ends),
        np.bincount(line_row[full][later], minlength=len(words)),
        np.bincount(row[repeated], minlength=len(words)),
        per_text(_CAPITALS[data], ends),
        np.bincount(line_row[full], minlength=len(words)),
    ]


def with_statistics(rows: DataFrame) -> DataFrame:
    """``STATISTICS`` beside all columns but ``text``."""
    schema = StructType([*[f for f in rows.schema.fields if f.name != "text"], *[StructField(s, LongType()) for s in STATISTICS]])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            own = [c for c in part.schema.names if c != "text"]
            arrays = [*[part.column(c) for c in own], *[pa.array(x, pa.int64()) for x in statistics(part.column("text"))]]
            yield pa.RecordBatch.from_arrays(arrays, [*own, *STATISTICS])

    return rows.mapInArrow(add, schema)


def _vector(rows: DataFrame) -> DataFrame:
    """Add the transformed statistics: per word on a log or square-root scale, and the shares of repeated lines and words."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return rows.withColumns({
        "word_length": F.log1p(F.col("word_chars") / words),
        "symbols": F.sqrt(F.col("n_symbols") / words),
        "capitals": F.sqrt(F.col("n_capitals") / words),
        "dup_lines": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeat_words": F.col("n_repeat_words") / words,
    })


def _distance() -> Column:
    """Squared Mahalanobis distance to the ``center`` under the inverse covariance ``spread`` (flat)."""
    gap = [F.col(c) - F.col("center")[i] for i, c in enumerate(VECTOR)]
    return sum((F.col("spread")[i * len(gap) + j] * a * b for i, a in enumerate(gap) for j, b in enumerate(gap)), F.lit(0.0))


def _chi_square(share: float) -> float:
    """Quantile of the squared distance in as many dimensions as the vector has (Wilson and Hilferty)."""
    d = len(VECTOR)
    return d * (1 - 2 / (9 * d) + NormalDist().inv_cdf(share) * (2 / (9 * d)) ** 0.5) ** 3


@F.pandas_udf(ArrayType(DoubleType()))
def _inverse(covariance: pd.Series) -> pd.Series:
    """Inverse of each flat covariance matrix, whose variances get their floor first."""
    d = len(VECTOR)
    found = np.stack(covariance.to_numpy()).reshape(-1, d, d) + np.diag(np.square(list(VECTOR.values())))
    return pd.Series(list(np.linalg.inv(found).reshape(-1, d * d)))


def robust_estimates(rows: DataFrame) -> DataFrame:
    """(group, center, spread, scale, held) for rows that have a group and the transformed statistics.

    The small tables of a group's figures go to the rows, so a group of any size stays where it is.
    """
    names = list(VECTOR)
    medians = saved(rows.groupBy("group").agg(F.array(*[F.percentile_approx(c, 0.5, 1000) for c in names]).alias("center")))
    gaps = rows.join(light(medians), "group")
    gaps = gaps.groupBy("group", "center").agg(*[F.percentile_approx(F.abs(F.col(c) - F.col("center")[i]), 0.5, 1000).alias(c) for i, c in enumerate(names)])
    flat = F.array(*[(F.col(a) * 1.4826) ** 2 if a == b else F.lit(0.0) for a in names for b in names])
    found = saved(gaps.select("group", "center", _inverse(flat).alias("spread")))
    for _ in range(STEPS):
        near = rows.join(light(found), "group").withColumn("distance", _distance())
        limits = saved(near.groupBy("group").agg(F.percentile_approx("distance", BULK, 1000).alias("limit")))
        bulk = near.join(light(limits), "group").where("distance <= limit")
        moments = bulk.groupBy("group").agg(F.array(*[F.avg(c) for c in names]).alias("center"), F.array(*[F.covar_pop(a, b) for a in names for b in names]).alias("covariance"))
        found = saved(moments.select("group", "center", _inverse("covariance").alias("spread")))
    last = rows.join(light(found), "group").groupBy("group").agg(F.percentile_approx(_distance(), BULK, 1000).alias("reach"), F.count("*").alias("held"))
    return found.join(last, "group").select("group", "center", "spread", F.greatest(F.col("reach") / _chi_square(BULK), F.lit(1.0)).alias("scale"), "held")


def judge_quality(docs: DataFrame, id_col: str = "doc_id", lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Statistics of each text, whether it fails a fixed limit, its distance from the bulk and whether it is kept.

    Fixed limits: at least 50 words, and at most half of them in repeated
    three-word windows.  The distance is that from the bulk of the document's
    language and source, mixed with those from the bulks of its language and of
    all documents: the fewer documents a group has, the less its own estimate
    counts, without a size at which it begins to.  Nulls in either column count
    as a value of their own, and a null text has no words.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"), F.col(text_col).cast("string").alias("text"))
    stats = saved(with_statistics(rows).withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")))
    levels = {"own": F.to_json(F.struct("lang", "source", F.lit(2).alias("of"))), "wide": F.to_json(F.struct("lang", F.lit(1).alias("of"))), "all": F.lit("all")}
    judged = _vector(stats)
    each = judged.where("not base_failed").select(*VECTOR, F.explode(F.array(*levels.values())).alias("group"))
    found = light(saved(robust_estimates(saved(each))))
    distance = F.lit(0.0)
    for name in ("all", "wide", "own"):  # each narrower group takes its share of the distance
        judged = judged.withColumn("group", levels[name]).join(found, "group", "left")
        share = F.coalesce(F.col("held") / (F.col("held") + EVEN_ROWS), F.lit(0.0)) if name != "all" else F.lit(1.0)
        narrow = F.coalesce(_distance() / F.col("scale"), F.lit(0.0))
        judged = judged.withColumn(f"by_{name}", share * narrow + (1 - share) * distance).drop("group", *found.columns)
        distance = F.col(f"by_{name}")
    kept = ~F.col("base_failed") & (distance <= _chi_square(1 - CHANCE))
    return judged.select(F.col("id").alias(id_col), *STATISTICS[:5], "base_failed", kept.alias("kept"), distance.alias("distance"))
