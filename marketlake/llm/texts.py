"""Vectorised views of Arrow text columns: bytes, words and fingerprints.

Tasks receive Arrow batches; these helpers cut them into slices of bounded
size and turn a slice's text column into numpy arrays over one shared buffer,
so that words of many documents are found and hashed without a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marketlake.session import ensure_checkpoint_dir

#: Bytes of text that one numpy pass works on; longer single texts get a slice of their own.
SLICE_BYTES = 1 << 20

#: White space between words: space, tab, newline, vertical tab, form feed, carriage return.
WHITE_SPACE = b" \t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]+"

#: A table of at most this many bytes is sent to all executors for a join.
LIGHT_BYTES = 32 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(WHITE_SPACE)] = True


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices whose ``column`` holds about ``limit`` bytes at most."""
    for batch in batches:
        ends = text_buffer(batch.column(column))[1]
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + limit, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offsets of its rows; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    held = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data is not None else np.zeros(0, np.uint8)
    return held, ends - ends[0]


def word_bounds(data: np.ndarray, ends: np.ndarray, between: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each row the index of its first word (one more entry at the end).

    ``between`` tells for each of the 256 bytes whether it separates words.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(ends), np.int64)
    inside = ~between[data]
    edge = np.zeros(len(data) + 1, bool)  # a row begins here, so a word can't run on
    edge[ends] = True
    before = np.concatenate(([False], inside[:-1])) & ~edge[:-1]
    after = np.concatenate((inside[1:], [False])) & ~edge[1:]
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, ends)


_RANDOM = np.random.default_rng(20240229)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[ord("A") : ord("Z") + 1] = _BYTE_CODES[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n, modulo 2^64."""
    if base not in _powers or len(_powers[base]) <= n:
        values = np.full(max(n, SLICE_BYTES) + 1, base, np.uint64)
        values[0] = 1
        _powers[base] = np.multiply.accumulate(values)
    return _powers[base][: n + 1]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def prefix_sums(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Running polynomial sums of the bytes, from which ``span_hashes`` reads any span's fingerprint."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED_CODES if fold_case else _BYTE_CODES)[data] * _power(_BASE, len(data))[:-1], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit fingerprints of byte spans; equal spans have equal ones wherever they stand."""
    return mixed((sums[ends] - sums[starts]) * _power(_INVERSE, len(sums) - 1)[starts])


def word_counts(column: pa.Array) -> np.ndarray:
    """Words in each text of a column."""
    data, ends = text_buffer(column)
    return np.diff(word_bounds(data, ends)[2])


def with_word_count(docs: DataFrame, keep: list[str], text_col: str = "text", out: str = "size") -> DataFrame:
    """Columns ``keep`` of every row and the number of words of its whole text (null: 0) as ``out``."""
    rows = docs.select(*[F.col(c).alias(f"k{i}") for i, c in enumerate(keep)], F.col(text_col).cast("string").alias("t"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "t"):
            arrays = [*part.columns[:-1], pa.array(word_counts(part.column("t")), pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, [*part.schema.names[:-1], "n"])

    counted = rows.mapInArrow(count, StructType([*rows.schema.fields[:-1], StructField("n", LongType())]))
    return counted.select(*[F.col(f"k{i}").alias(c) for i, c in enumerate(keep)], F.col("n").alias(out))


def saved(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and kept in the session's shared checkpoint folder.

    Later steps read files that every executor can reach, so a lost executor
    costs no more than its running tasks.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def matched(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on ``keys`` in which null matches null; the keys come from the left side."""
    named = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys]
    return left.join(named, same, "left").drop(*[f"_right_{k}" for k in keys])


def light(df: DataFrame) -> DataFrame:
    """``df``, to be broadcast in joins if its rows measure at most ``LIGHT_BYTES``.

    Rows joined with such a table stay where they are, so the texts of a
    frequent key don't meet in one task.  A larger table is joined by shuffling,
    where Spark splits skewed keys.  ``df`` is read once more, so save it first.
    """
    values = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + 16 for c in df.columns]
    size = df.agg(F.sum(sum(values, F.lit(0)))).first()[0] or 0
    return F.broadcast(df) if size <= LIGHT_BYTES else df


def per_text(mask: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each row, how many of its bytes are marked in ``mask``."""
    sums = np.zeros(len(mask) + 1, np.int64)
    np.cumsum(mask, out=sums[1:])
    return np.diff(sums[ends])


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")
