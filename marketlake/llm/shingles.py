"""Word shingles of whole texts as sorted sets of 64-bit fingerprints, and how common each is."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.texts import light, mixed, prefix_sums, saved, slices, span_hashes, text_buffer, word_bounds

#: Words in a shingle; a shorter text is one shingle as a whole.
WIDTH = 5

#: Counters of the frequency table, which all executors get: a fixed two megabytes whatever the corpus.
SLOT_BITS = 21
PART_BITS = 16  # counters are summed in parts of this size

#: Slots of the filter for wanted documents, a megabyte in all.
FILTER_BITS = 1 << 23

_PLACES = np.array([pow(0xD1342543DE82EF95, k + 1, 2**64) for k in range(WIDTH)], np.uint64)


def shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches, the sets of their texts end to end, each in ascending order, and where each begins.

    A-Z count as a-z.  A text without words has an empty set.
    """
    for part in slices(batches, "text"):
        data, ends = text_buffer(part.column("text"))
        starts, stops, first = word_bounds(data, ends)
        codes = span_hashes(prefix_sums(data, fold_case=True), starts, stops)
        runs = np.zeros(len(codes), np.uint64)
        for k in range(WIDTH):
            runs[: len(codes) - k] += codes[k:] * _PLACES[k]
        words = np.diff(first)
        sizes = np.where(words >= WIDTH, words - WIDTH + 1, np.minimum(words, 1))
        for i in np.flatnonzero((words > 0) & (words < WIDTH)):  # the whole text, whatever follows it in the buffer
            own = codes[first[i] : first[i + 1]]
            runs[first[i]] = (own * _PLACES[: len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
        runs = mixed(runs)
        used = np.zeros(len(codes), bool)
        for a, n in zip(first[:-1].tolist(), sizes.tolist(), strict=True):
            runs[a : a + n].sort()
            used[a : a + n] = True
        used[1:] &= (runs[1:] != runs[:-1]) | ~used[:-1]
        used[first[:-1][sizes > 0]] = True
        yield part, runs[used], np.concatenate(([0], np.cumsum(used)))[first]


def signatures(members: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """A signed 64-bit fingerprint of each set; 0 for empty ones."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(members ^ np.uint64(0xA24BAED4963EE407)), dtype=np.uint64)))
    sizes = np.diff(begins)
    return np.where(sizes, mixed(sums[begins[1:]] - sums[begins[:-1]] + sizes.astype(np.uint64)).view(np.int64), 0)


class Frequencies:
    """Counts of shingles by the top bits of their fingerprints."""

    def __init__(self) -> None:
        self.counts = np.zeros(1 << SLOT_BITS, np.int64)
        self.waiting: list[np.ndarray] = []

    def add(self, members: np.ndarray) -> None:
        self.waiting.append((members >> np.uint64(64 - SLOT_BITS)).astype(np.int32))
        if sum(map(len, self.waiting)) > 2 * len(self.counts):
            self._count()

    def _count(self) -> None:
        if self.waiting:
            self.counts += np.bincount(np.concatenate(self.waiting), minlength=len(self.counts))
            self.waiting = []

    def parts(self) -> Iterator[tuple[int, bytes]]:
        self._count()
        for i, part in enumerate(self.counts.astype(np.uint32).reshape(-1, 1 << PART_BITS)):
            if part.any():
                yield i, zlib.compress(part.tobytes(), 1)


def summed_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the rows (part, counts) of each part, and bring the sums to a scale of quarter powers of two."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist(), strict=True):
            sums[part] = sums.get(part, 0) + np.frombuffer(zlib.decompress(counts), np.uint32).astype(np.uint64)
    levels = [np.minimum(4 * np.log2(1.0 + s), 255).astype(np.uint8).tobytes() for s in sums.values()]
    yield pa.record_batch({"part": pa.array(list(sums), pa.int32()), "counts": pa.array(levels, pa.binary())})


def class_sets(docs: DataFrame, members: DataFrame, wanted: DataFrame, rows_of: Callable[[np.ndarray], list[tuple]], schema: str) -> DataFrame:
    """(class, n, ...) for each row that ``rows_of`` makes of a wanted class's set, from one document of the class.

    A bit table of fixed size tells the scan which documents to look at; those
    that it lets through by chance are only of no use.  A class comes twice only
    if rows share both its id and its set.
    """
    ids = saved(members.join(wanted, "class", "left_semi").groupBy("class").agg(F.min("id").alias("id")))
    slot = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS)) + 1
    bits = ids.groupBy(F.expr(f"bitmap_bucket_number(pmod(xxhash64(id), {FILTER_BITS}) + 1)").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    table = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in bits.collect():  # at most one megabyte
        table[(row["bucket"] - 1) * 4096 : row["bucket"] * 4096] = np.frombuffer(row["bits"], np.uint8)
    held = docs.sparkSession.sparkContext.broadcast(table)
    names = ["id", "class", "n", *[part.split()[0] for part in schema.split(", ")]]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chosen() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                slots = batch.column("slot").to_numpy()
                yield batch.filter(pa.array(held.value[slots >> 3] >> (slots & 7).astype(np.uint8) & 1 == 1))

        seen: set[tuple] = set()
        for part, sets, begins in shingle_sets(chosen()):
            rows = []
            for key, a, b, code in zip(part.column("id").to_pylist(), begins[:-1].tolist(), begins[1:].tolist(), signatures(sets, begins).tolist(), strict=True):
                if b > a and (key, code) not in seen:
                    seen.add((key, code))
                    rows += [(key, code, b - a, *row) for row in rows_of(sets[a:b])]
            if rows:
                keys, *columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), *[pa.array(list(column)) for column in columns]], names)

    rows = docs.select("id", "text", F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS)).alias("slot"))
    found, chosen = rows.mapInArrow(scan, f"id long, class long, n long, {schema}").alias("found"), light(ids).alias("chosen")
    same = (F.col("found.class") == F.col("chosen.class")) & F.col("found.id").eqNullSafe(F.col("chosen.id"))
    return found.join(chosen, same, "left_semi").drop("id")
