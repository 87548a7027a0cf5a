"""Quality classifier that combines a document's own evidence with its site's record.

A logistic regression on the shape of the text gives each document a
probability of being good.  The averages of these over a host, and over a path
within the host, are shrunk toward the level above by empirical Bayes: a site
with few documents stays near the global rate, one with many speaks for
itself.  How strongly to shrink follows from the variance between sites.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from marketlake.llm.texts import light, matched, per_text, prefix_sums, saved, slices, span_hashes, text_buffer, word_bounds

#: Labelled documents that the classifier is fitted on at most.
TRAINING_ROWS = 20_000

#: A document is rejected when its probability of being good is lower.
LEAST_QUALITY = 0.5

#: Words added to every text's length, so that one odd word doesn't mark a short text.
SMOOTHING = 10

FEATURES = ("symbols", "capitals", "digits", "stops", "shouts", "lines", "echoes", "word_length", "length")
_CLASSES = {"symbols": b"#*$%&|<>{}\\^~=_@+", "digits": b"0123456789", "stops": b".,;:", "shouts": b"!?", "lines": b"\n"}


def _byte_class(members: bytes) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(members)] = True
    return found


_TABLES = {k: _byte_class(v) for k, v in _CLASSES.items()} | {"capitals": _byte_class(bytes(range(65, 91)))}


def shape(column: pa.Array) -> list[np.ndarray]:
    """``FEATURES`` of each text on a log scale: marks per word, words that repeat the one before, word and text length."""
    data, ends = text_buffer(column)
    starts, stops, first = word_bounds(data, ends)
    words = np.diff(first)
    codes = span_hashes(prefix_sums(data), starts, stops)
    found = {k: per_text(table[data], ends) for k, table in _TABLES.items()}
    found["echoes"] = per_text(np.append(codes[1:] == codes[:-1], False)[: len(codes)], first)
    found = {k: np.log1p(n / (words + SMOOTHING)) for k, n in found.items()}
    found |= {"word_length": np.log1p(np.diff(ends) / np.maximum(words, 1)), "length": np.log1p(words)}
    return [found[k] for k in FEATURES]


def with_shape(rows: DataFrame) -> DataFrame:
    """Add ``FEATURES`` to every row, computed from its whole ``text``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            arrays = [*part.columns, *[pa.array(x, pa.float64()) for x in shape(part.column("text"))]]
            yield pa.RecordBatch.from_arrays(arrays, [*part.schema.names, *FEATURES])

    return rows.mapInArrow(add, StructType([*rows.schema.fields, *[StructField(k, DoubleType()) for k in FEATURES]]))


class QualityModel:
    """Fitted classifier, site records and the weights with which these are shrunk."""

    def __init__(self, model, prior: float, sites: DataFrame, paths: DataFrame, overall: float, host_weight: float, path_weight: float) -> None:
        self.model, self.prior, self.sites, self.paths = model, prior, sites, paths
        self.overall, self.host_weight, self.path_weight = overall, host_weight, path_weight


def _own_evidence(shaped: DataFrame, model, prior: float) -> DataFrame:
    """Add ``own``: the classifier's probability, away from 0 and 1 by a thousandth."""
    if model is None:
        return shaped.withColumn("own", F.lit(prior))
    rated = model.transform(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(shaped))
    good = vector_to_array("probability")[1]
    return rated.withColumn("own", F.least(F.greatest(good, F.lit(1e-3)), F.lit(1 - 1e-3))).drop("features", "rawPrediction", "probability", "prediction")


def _shrinkage(groups: DataFrame, mean: str, within: Column) -> float:
    """Documents that the level above counts for: variance within groups over variance between them."""
    row = groups.agg(
        F.sum("n").alias("n"), F.count("*").alias("k"), F.sum(F.col("n") * (F.col("total") / F.col("n") - F.col(mean)) ** 2).alias("between"), F.sum(within).alias("within")
    ).first()
    if not row["n"]:
        return 1.0
    noise = row["within"] / row["n"]
    spread = (row["between"] - (row["k"] - 1) * noise) / row["n"]
    return float(np.clip(noise / max(spread, 1e-9), 1.0, 1e6))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", host_col: str = "source", path_col: str = "lang", text_col: str = "text", label_col: str = "quality", training_rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit the classifier on labelled rows and gather the records of all sites from all documents.

    ``training_rows`` bounds the labelled sample, drawn by a hash of the id.
    Without labels of both kinds every document gets the labels' rate (a half
    without any), and nothing but that is known of any site.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"), F.col(path_col).alias("path"), F.col(text_col).cast("string").alias("text"))
    shaped = saved(with_shape(rows).drop("text"))
    chosen = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("label_id"), F.col(label_col).cast("double").alias("label"))
    sample = shaped.join(chosen, F.col("id") == F.col("label_id")).orderBy(F.xxhash64("id"), "id").limit(training_rows).cache()
    counts = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    prior = (counts.get(1.0, 0) + 0.5) / (sum(counts.values()) + 1.0)
    model = None
    if len(counts) == 2:
        training = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(sample)
        model = LogisticRegression(labelCol="label", regParam=1e-3, maxIter=50).fit(training)
    sample.unpersist()
    rated = _own_evidence(shaped, model, prior)
    paths = saved(rated.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("own").alias("total"), F.sum(F.col("own") ** 2).alias("squares")))
    sites = paths.groupBy("host").agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")])
    whole = sites.agg(F.sum("n").alias("n"), F.sum("total").alias("total")).first()
    overall = whole["total"] / whole["n"] if whole["n"] else prior
    spread = F.col("squares") - F.col("total") ** 2 / F.col("n")
    host_weight = _shrinkage(sites.withColumn("mean", F.lit(overall)), "mean", spread)
    inner = matched(paths, sites.select("host", (F.col("total") / F.col("n")).alias("mean")), ["host"])
    return QualityModel(model, prior, sites, paths, overall, host_weight, _shrinkage(inner, "mean", spread))


def _log_odds(p: Column | float) -> Column:
    p = p if isinstance(p, Column) else F.lit(p)
    return F.log(p / (1 - p))


def rate(rows: DataFrame, fitted: QualityModel) -> DataFrame:
    """Add own, host_rate, path_rate and score to rows that have host, path and text.

    A document doesn't vouch for itself: its own probability is taken out of
    its site's sums first.  The score adds to the document's log-odds how far
    its path lies from the global rate.
    """
    rated = _own_evidence(with_shape(rows), fitted.model, fitted.prior).drop(*FEATURES)
    hosts = fitted.sites.select("host", F.col("n").alias("host_n"), F.col("total").alias("host_total"))
    paths = fitted.paths.select("host", "path", F.col("n").alias("path_n"), F.col("total").alias("path_total"))
    both = matched(matched(rated, light(hosts), ["host"]), light(paths), ["host", "path"])
    others = lambda total, n, above, weight: (F.greatest(F.coalesce(F.col(total), F.col("own")) - F.col("own"), F.lit(0.0)) + weight * above) / (F.greatest(F.coalesce(F.col(n), F.lit(1)) - 1, F.lit(0)) + weight)
    both = both.withColumn("host_rate", others("host_total", "host_n", F.lit(fitted.overall), fitted.host_weight))
    both = both.withColumn("path_rate", others("path_total", "path_n", F.col("host_rate"), fitted.path_weight))
    odds = _log_odds(F.col("own")) + _log_odds(F.col("path_rate")) - _log_odds(fitted.overall)
    return both.withColumn("score", 1 / (1 + F.exp(-odds))).drop("host_n", "host_total", "path_n", "path_total")


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", host_col: str = "source", path_col: str = "lang", text_col: str = "text", least: float = LEAST_QUALITY) -> DataFrame:
    """Per document its own, host and path probabilities, the combined score and whether it is kept.

    Null hosts form one host, and null paths one path of their host.  Empty
    and null texts are rated by their shape like any other.
    """
    fitted = fit_quality(docs, labels, id_col, host_col, path_col, text_col)
    rows = docs.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"), F.col(path_col).alias("path"), F.col(text_col).cast("string").alias("text"))
    rated = rate(rows, fitted).withColumn("kept", F.col("score") >= least)
    return rated.select(F.col("id").alias(id_col), F.col("own").alias("document_rate"), "host_rate", "path_rate", "score", "kept")


def good_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", host_col: str = "source", path_col: str = "lang", text_col: str = "text", least: float = LEAST_QUALITY) -> DataFrame:
    """The rows of ``docs`` whose score is at least ``least``, unchanged."""
    fitted = fit_quality(docs, labels, id_col, host_col, path_col, text_col)
    others = [c for c in docs.columns if c != text_col]
    rest = F.struct(*[F.col(f"`{c}`") for c in others]) if others else F.lit(None).cast("string")
    rows = docs.select(rest.alias("row"), F.col(host_col).alias("host"), F.col(path_col).alias("path"), F.col(text_col).cast("string").alias("text"))
    back = [F.col("text").cast(docs.schema[c].dataType).alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns]
    return rate(rows, fitted).where(F.col("score") >= least).select(*back)
