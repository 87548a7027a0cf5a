"""Removal of long repeated passages by prefix-free parsing.

A rolling hash marks trigger strings in the text, and the text between two
triggers is a phrase.  Every string of ``LENGTH`` bytes holds a trigger, and
equal strings hold the same one, so a passage that repeats is cut into the same
phrases wherever it stands.  The corpus becomes a dictionary of distinct
phrases and the parse that lists where they occur:

* a phrase that has occurred before is a repeat as a whole, and needs no look
  at its bytes;
* only phrases that share a trigger without being equal, at the edges of
  repeated passages, have their suffixes sorted, to find which strings of
  ``LENGTH`` bytes they have in common.

For text that repeats much, both are far smaller than the suffixes of the
whole corpus.  Suffixes are ordered by fingerprints of their first ``LENGTH``
bytes, which brings equal ones together as an alphabetical order would.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.texts import mixed, prefix_sums, saved, slices, span_hashes, text_buffer

#: Bytes of the strings that must not repeat, and of a trigger.
LENGTH, TRIGGER = 100, 32

#: Bytes of text parsed at once: each takes about a hundred bytes of memory.
SLICE = 2 << 20

#: Slots of the table that tells a scan which documents have undecided phrases.
FILTER_BITS = 1 << 23


def phrases(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, start, number of strings, trigger and content fingerprint of all phrases in a buffer of texts.

    A phrase is a run of string starts whose strings have the same trigger:
    the one with the least hash.  Its content reaches to the end of the last.
    """
    sums = prefix_sums(data)
    rows = np.flatnonzero(np.diff(ends) >= LENGTH)
    if not len(rows):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    at = np.arange(len(data) - TRIGGER + 1)
    grams = span_hashes(sums, at, at + TRIGGER)
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    reach, want = 1, LENGTH - TRIGGER + 1
    while reach < want:  # minimum over ``reach`` places, doubled until it spans a string
        step = min(reach, want - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.zeros(len(anchor) + 1, np.int8)
    np.add.at(inside, ends[rows], 1)
    np.add.at(inside, ends[rows + 1] - LENGTH + 1, -1)
    inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | (anchor[1:] != anchor[:-1])
    begins[ends[rows]] = True
    starts = np.flatnonzero(begins)
    counts = np.diff(np.append(np.cumsum(inside)[starts] - 1, inside.sum()))
    return np.searchsorted(ends, starts, "right") - 1, starts, counts, grams[anchor[starts]], span_hashes(sums, starts, starts + counts + LENGTH - 1)


def _packed(target: np.ndarray, groups: int, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each target, with its entries of the columns as bytes."""
    order = np.argsort(target, kind="stable")
    cuts = np.searchsorted(target[order], np.arange(groups + 1))
    full = np.flatnonzero(np.diff(cuts))
    arrays = [pa.array(full.astype(np.int32))]
    for values in columns.values():
        values = values[order]
        arrays.append(pa.array([values[cuts[i] : cuts[i + 1]].tobytes() for i in full], pa.binary()))
    return pa.RecordBatch.from_arrays(arrays, ["target", *columns])


def _unpacked(batches: Iterator[pa.RecordBatch], kinds: dict[str, type]) -> list[np.ndarray]:
    parts: dict[str, list[bytes]] = {name: [] for name in kinds}
    for batch in batches:
        for name, held in parts.items():
            held += [x for x in batch.column(name).to_pylist() if x]
    return [np.frombuffer(b"".join(held), kinds[name]) for name, held in parts.items()]


def _share(values: np.ndarray, groups: int) -> np.ndarray:
    """Deal fingerprints evenly to ``groups``."""
    return (((values >> np.uint64(32)) * np.uint64(groups)) >> np.uint64(32)).astype(np.int64)


def _by_document(ids: np.ndarray, groups: int) -> np.ndarray:
    return _share(mixed(ids.view(np.uint64)), groups)


def _firsts(groups: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by group, id and start, and which entries in that order are the first of their group.

    Of entries that are equal in all three, for rows that repeat, one is left.
    """
    order = np.lexsort((starts, ids, groups))
    if len(order):
        order = order[np.append(True, np.any([np.diff(x[order].view(np.int64) if x.itemsize == 8 else x[order]) != 0 for x in (groups, ids, starts)], axis=0))]
    first = np.ones(len(order), bool)
    first[1:] = groups[order][1:] != groups[order][:-1]
    return order, first


_PHRASES = {"trigger": np.uint32, "content": np.uint64, "id": np.int64, "start": np.int32, "count": np.uint8}
_RUNS = {"run_id": np.int64, "run_start": np.int32, "run_count": np.int32}
_OPEN = {"open_id": np.int64, "open_start": np.int32, "open_count": np.int32, "open_part": np.int32}
_binary = lambda names: ", ".join(f"{n} binary" for n in names)


def _parse(groups: int):
    """Phrases of a task's texts, dealt by trigger; copies within the task are settled before they are sent."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE):
            ids = part.column("id").to_numpy()
            row, starts, counts, triggers, contents = phrases(*(buffer := text_buffer(part.column("text"))))
            starts, owner = starts - buffer[1][row], ids[row]
            order, first = _firsts(contents, owner, starts)
            again, order = order[~first], order[first]
            runs = {"run_id": owner[again], "run_start": starts[again].astype(np.int32), "run_count": counts[again].astype(np.int32)}
            sent = {"trigger": triggers[order].astype(np.uint32), "content": contents[order], "id": owner[order], "start": starts[order].astype(np.int32), "count": counts[order].astype(np.uint8)}
            # triggers have the least hashes around them, so these crowd at the low end until they are mixed
            yield _beside(_packed(_share(mixed(triggers[order]), groups), groups, sent), list(_RUNS))
            yield _beside(_packed(_by_document(owner[again], groups), groups, runs), list(_PHRASES))

    return parse


def _beside(batch: pa.RecordBatch, others: list[str]) -> pa.RecordBatch:
    """The batch with empty columns ``others``, in the one order that all its like have."""
    held = {n: batch.column(n) for n in batch.schema.names} | {n: pa.nulls(batch.num_rows, pa.binary()) for n in others}
    names = ["target", *[n for n in (*_PHRASES, *_RUNS, *_OPEN) if n in held]]
    return pa.RecordBatch.from_arrays([held[n] for n in names], names)


def _dictionary(groups: int):
    """Settle the phrases of some triggers: repeats of a whole phrase, and phrases whose suffixes must be compared."""

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        trigger, content, ids, starts, counts, *runs = _unpacked(batches, _PHRASES | _RUNS)
        order, first = _firsts(content, ids, starts)
        again, order = order[~first], order[first]
        runs = [np.concatenate(x) for x in zip(runs, (ids[again], starts[again], counts[again].astype(np.int32)), strict=True)]
        yield _beside(_packed(_by_document(runs[0], groups), groups, dict(zip(_RUNS, runs, strict=True))), list(_OPEN))
        order = order[np.argsort(trigger[order], kind="stable")]
        same = trigger[order][1:] == trigger[order][:-1]
        order = order[np.append(same, False) | np.insert(same, 0, False)] if len(order) > 1 else order[:0]
        undecided = dict(zip(_OPEN, (ids[order], starts[order], counts[order].astype(np.int32), np.full(len(order), part, np.int32)), strict=True))
        yield _beside(_packed(_by_document(ids[order], groups), groups, undecided), list(_RUNS))

    return settle


def _per_document(names: dict[str, type]):
    """One row for each document with all its entries, in order of their starts."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, *values = _unpacked(batches, names)
        order = np.lexsort((values[0], ids))
        ids, values = ids[order], [x[order] for x in values]
        cuts = np.flatnonzero(np.append(np.diff(ids, prepend=ids[:1] - 1) != 0, True)) if len(ids) else np.zeros(1, np.int64)
        columns = [pa.array([x[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()) for x in values]
        yield pa.RecordBatch.from_arrays([pa.array(ids[cuts[:-1]]), *columns], ["run_of", "starts", "counts", "parts"][: 1 + len(columns)])

    return gather


def _suffixes(groups: int):
    """Fingerprints of the strings that start in undecided phrases, sent to where the phrases' trigger was looked at."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE):
            data, ends = text_buffer(part.column("text"))
            starts, counts, targets = ([np.frombuffer(x, np.int32) for x in part.column(c).to_pylist()] for c in ("starts", "counts", "parts"))
            row = np.repeat(np.arange(len(starts)), [len(x) for x in starts])
            starts, counts, targets = (np.concatenate(x) for x in (starts, counts, targets))
            order = np.argsort(targets, kind="stable")
            row, starts, counts, targets = row[order], starts[order], counts[order], targets[order]
            at = np.repeat(ends[row] + starts, counts) + _within(counts)
            strings = span_hashes(prefix_sums(data), at, at + LENGTH)
            held = _packed(targets, groups, {"id": part.column("id").to_numpy()[row], "start": starts, "count": counts})
            of_strings = _packed(np.repeat(targets, counts), groups, {"content": strings})
            yield pa.RecordBatch.from_arrays([*held.columns, of_strings.column("content")], [*held.schema.names, "content"])

    return cut


def _within(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... for each run of the given lengths."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _sorted_suffixes(groups: int):
    """Strings that stand earlier as well, as runs of neighbours."""

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, starts, counts, content = _unpacked(batches, {"id": np.int64, "start": np.int32, "count": np.int32, "content": np.uint64})
        ids, starts = np.repeat(ids, counts), (np.repeat(starts, counts) + _within(counts)).astype(np.int32)
        order, first = _firsts(content, ids, starts)
        again = order[~first]
        again = again[np.lexsort((starts[again], ids[again]))]
        new = np.flatnonzero(np.append(True, (np.diff(ids[again]) != 0) | (np.diff(starts[again]) != 1))) if len(again) else again
        counts = np.diff(np.append(new, len(again))).astype(np.int32)
        ids, starts = ids[again][new], starts[again][new]
        yield _packed(_by_document(ids, groups), groups, dict(zip(_RUNS, (ids, starts, counts), strict=True)))

    return settle


def repeated_runs(docs: DataFrame) -> DataFrame:
    """(run_of, starts, counts): for each document of (id, text) the strings in it that start earlier too."""
    groups = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    deal = lambda rows: rows.repartitionById(groups, F.col("target"))
    parsed = docs.mapInArrow(_parse(groups), f"target int, {_binary(_PHRASES)}, {_binary(_RUNS)}")
    settled = saved(deal(parsed).mapInArrow(_dictionary(groups), f"target int, {_binary(_RUNS)}, {_binary(_OPEN)}"))
    one_each = "run_of long, starts binary, counts binary"
    undecided = saved(deal(settled.where("open_id is not null").select("target", *_OPEN)).mapInArrow(_per_document(_OPEN), f"{one_each}, parts binary"))
    chosen = docs.where(_listed(undecided)).join(undecided, F.col("id") == F.col("run_of"))
    strings = chosen.select("id", "text", "starts", "counts", "parts").mapInArrow(_suffixes(groups), "target int, id binary, start binary, count binary, content binary")
    more = deal(strings).mapInArrow(_sorted_suffixes(groups), f"target int, {_binary(_RUNS)}")
    runs = settled.where("run_id is not null").select("target", *_RUNS).unionByName(more)
    return deal(runs).mapInArrow(_per_document(_RUNS), one_each)


def _listed(rows: DataFrame) -> Column:
    """A condition on ``id`` that holds for all ids in ``rows.run_of``, and for others only by chance.

    It reads a bit table of one megabyte, so the scan drops most other texts
    before they are shuffled.
    """
    slot = f"pmod(xxhash64(run_of), {FILTER_BITS}) + 1"
    bits = rows.groupBy(F.expr(f"bitmap_bucket_number({slot})").alias("bucket")).agg(F.expr(f"bitmap_construct_agg(bitmap_bit_position({slot}))").alias("bits"))
    table = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in bits.collect():
        table[(row["bucket"] - 1) * 4096 : row["bucket"] * 4096] = np.frombuffer(row["bits"], np.uint8)
    held = rows.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def listed(slots: pd.Series) -> pd.Series:
        slots = slots.to_numpy()
        return pd.Series(held.value[slots >> 3] >> (slots & 7).astype(np.uint8) & 1 == 1)

    return listed(F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS)))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its kept bytes, its length and the removed spans.

    Every byte goes that lies in a string of ``LENGTH`` bytes which also starts
    earlier: in a document with a smaller id, or before it in the same one.
    Result: id, ``n_bytes``, ``removed`` (array of start and stop) and ``kept``.
    An id stands for one text; rows that repeat both get the same result, and
    rows with a null id keep all their bytes.  Null counts as empty.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    runs = saved(repeated_runs(rows.where("id is not null")))
    # only texts that may have repeats are shuffled
    listed = F.coalesce(_listed(runs), F.lit(False))
    joined = rows.where(listed).join(runs, F.col("id") == F.col("run_of"), "left").select("id", "text", "starts", "counts")
    none = F.lit(None).cast("binary")
    both = joined.unionByName(rows.where(~listed).select("id", "text", none.alias("starts"), none.alias("counts")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE):
            removed, kept, sizes = [], [], []
            for text, starts, counts in zip(*(part.column(c).to_pylist() for c in ("text", "starts", "counts")), strict=True):
                data = (text or "").encode()
                spans = _merged(np.frombuffer(starts or b"", np.int32), np.frombuffer(counts or b"", np.int32))
                removed.append([{"start": a, "stop": b} for a, b in spans])
                edges = [0, *[x for span in spans for x in span], len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                sizes.append(len(data))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(sizes, pa.int64()), pa.array(removed, kind), pa.array(kept, pa.binary())], ["id", "n_bytes", "removed", "kept"])

    return both.mapInArrow(cut, "id long, n_bytes long, removed array<struct<start: long, stop: long>>, kept binary").withColumnRenamed("id", id_col)


def _merged(starts: np.ndarray, counts: np.ndarray) -> list[tuple[int, int]]:
    """Maximal byte spans that runs of strings cover; the runs are in order of their starts."""
    if not len(starts):
        return []
    stops = np.maximum.accumulate(starts.astype(np.int64) + counts + LENGTH - 1)
    new = np.append(True, starts[1:] > stops[:-1])
    return list(zip(starts[new].tolist(), stops[np.append(new[1:], True)].tolist(), strict=True))
