"""Ranked lexical search: the best documents of a whole table for each of many search texts.

A term's impact on a document grows with how often it stands there and how
rare it is elsewhere, and falls with the document's length.  Each document's
impacts are hashed into a short sketch that keeps the greatest one of every
slot, so looking a search text's terms up in it gives at least the document's
true score.  Documents are scored exactly in descending order of this bound,
until no bound reaches the worst of the best scores found.

Search texts are taken in batches of bounded size, which all executors get.
Each batch reads the documents twice: once to count in how many of them its
terms stand, once to rank.  Nothing but each task's best documents is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.texts import prefix_sums, slices, span_hashes, text_buffer, word_bounds
from marketlake.operators.common import top_k_per_key

#: Documents returned for each search text.
TOP = 20

#: Slots of a document's sketch.
SLOTS = 1024

#: Characters of search texts, and their number, in a batch.
BATCH_CHARS, BATCH_ITEMS = 1 << 20, 1024

#: Documents scored at once between two looks at the threshold.
STEP = 32

#: ASCII bytes other than letters and digits separate terms.
_BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all terms of a text column in order, A-Z as a-z, and where each row's begin."""
    data, ends = text_buffer(column)
    starts, stops, first = word_bounds(data, ends, _BETWEEN)
    return span_hashes(prefix_sums(data, fold_case=True), starts, stops), first


class SearchTexts:
    """The distinct terms of a batch of search texts and how often each text holds them."""

    def __init__(self, texts: list[str | None]) -> None:
        codes, first = _terms(pa.array(texts, pa.string()))
        self.codes = np.unique(codes)
        self.start = np.zeros(1 << 16, bool)  # first bits of the fingerprints, to rule most terms out at once
        self.start[self.codes >> np.uint64(48)] = True
        places = np.searchsorted(self.codes, codes)
        self.terms = [np.unique(places[a:b], return_counts=True) for a, b in zip(first[:-1], first[1:], strict=True)]
        self.slots = (self.codes % np.uint64(SLOTS)).astype(np.int64)
        self.lookups = np.zeros((SLOTS, len(texts)))
        for i, (held, times) in enumerate(self.terms):
            np.add.at(self.lookups[:, i], self.slots[held], times)

    def postings(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(row, term, times) for every row of a text column that holds a known term, in this order, and all rows' lengths in terms."""
        codes, first = _terms(column)
        near = np.flatnonzero(self.start[codes >> np.uint64(48)])
        places = np.minimum(np.searchsorted(self.codes, codes[near]), max(len(self.codes) - 1, 0))
        known = self.codes[places] == codes[near] if len(near) else np.zeros(0, bool)
        rows = np.searchsorted(first, near[known], "right") - 1
        pairs, times = np.unique(rows * len(self.codes) + places[known], return_counts=True)
        rows, terms = np.divmod(pairs, max(len(self.codes), 1))
        return rows, terms, times, np.diff(first)


def _statistics(docs: DataFrame, batch: SearchTexts) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms, and for each term of the batch the documents that hold it."""
    held = docs.sparkSession.sparkContext.broadcast(batch)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, filled, total = np.zeros(len(held.value.codes), np.int64), 0, 0
        for part in slices(batches, "text"):
            _, terms, _, lengths = held.value.postings(part.column("text"))
            known += np.bincount(terms, minlength=len(known))
            filled, total = filled + int((lengths > 0).sum()), total + int(lengths.sum())
        numbers = np.concatenate((np.flatnonzero(known), [-1, -2]))
        yield pa.record_batch({"term": pa.array(numbers, pa.int64()), "n": pa.array(np.concatenate((known[known > 0], [filled, total])), pa.int64())})

    sums = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = {row["term"]: row["n"] for row in sums.collect()}  # one row for each term of the batch at most
    return found.get(-1, 0), found.get(-2, 0), np.array([found.get(i, 0) for i in range(len(batch.codes))], np.int64)


def _impacts(times: np.ndarray, lengths: np.ndarray, weights: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """What a term adds to a document's score: all but its weight is whole-number arithmetic."""
    scaled = lengths.astype(object) if len(lengths) and 25 * n_docs * int(lengths.max()) >= 2**63 else lengths
    middle = (75 + 25 * scaled * n_docs // max(n_terms, 1)).astype(np.int64)
    return weights * (1_000_000_000 * times // (1000 * times + 12 * middle))


class _Best:
    """The best documents found so far for one search text."""

    def __init__(self, top: int) -> None:
        self.top, self.scores, self.ids = top, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def threshold(self) -> int:
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.threshold
        scores, ids = np.concatenate((self.scores, scores[good])), np.concatenate((self.ids, ids[good]))
        order = np.lexsort((ids, -scores))[: self.top]
        self.scores, self.ids = scores[order], ids[order]


def _rank_slice(batch: SearchTexts, best: list[_Best], ids: np.ndarray, rows: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> None:
    """Bring the postings of a slice of documents into the best of every search text."""
    held, begins = np.unique(rows, return_index=True)
    if not len(held):
        return
    place = np.repeat(np.arange(len(held)), np.diff(np.append(begins, len(rows))))
    keys = place * len(batch.codes) + terms  # ascending, as the postings are
    spots = place * SLOTS + batch.slots[terms]
    order = np.argsort(spots, kind="stable")
    cuts = np.flatnonzero(np.diff(spots[order], prepend=-1))
    sketches = np.zeros(len(held) * SLOTS)
    sketches[spots[order][cuts]] = np.maximum.reduceat(impacts[order], cuts)
    bounds = sketches.reshape(-1, SLOTS) @ batch.lookups
    for i, (wanted, times) in enumerate(batch.terms):
        chosen = np.flatnonzero(bounds[:, i] >= best[i].threshold)
        chosen = chosen[np.argsort(-bounds[chosen, i])]
        for at in range(0, len(chosen), STEP):
            some = chosen[at : at + STEP]
            if bounds[some[0], i] < best[i].threshold:
                break
            asked = some[:, None] * len(batch.codes) + wanted
            found = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
            best[i].add(np.where(keys[found] == asked, impacts[found], 0) @ times, ids[held[some]])


#: Stands for a null id: it loses every tie.
_NO_ID = np.iinfo(np.int64).max


def _search(docs: DataFrame, batch: SearchTexts, top: int) -> DataFrame:
    """(item, id, score): each task's best documents for every search text of the batch."""
    n_docs, n_terms, known = _statistics(docs, batch)
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * known + 1))).astype(np.int64)
    held = docs.sparkSession.sparkContext.broadcast((batch, weights))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch, weights = held.value
        best = [_Best(top) for _ in batch.terms]
        for part in slices(batches, "text"):
            rows, terms, times, lengths = batch.postings(part.column("text"))
            impacts = _impacts(times, lengths[rows], weights[terms], n_docs, n_terms)
            _rank_slice(batch, best, part.column("id").fill_null(_NO_ID).to_numpy(), rows, terms, impacts)
        ids, scores = (np.concatenate([getattr(b, name) for b in best] or [np.zeros(0, np.int64)]) for name in ("ids", "scores"))
        items = np.repeat(np.arange(len(best)), [len(b.ids) for b in best])
        yield pa.record_batch({"item": pa.array(items, pa.int64()), "id": pa.array(ids, pa.int64(), mask=ids == _NO_ID), "score": pa.array(scores, pa.int64())})

    return docs.mapInArrow(rank, "item long, id long, score long")


def _batches(items: DataFrame) -> Iterator[list]:
    """Rows (key, text) of the search texts, in batches of bounded size; one longer text is a batch of its own."""
    batch, chars = [], 0
    for row in items.toLocalIterator():
        size = len(row["text"] or "")
        if batch and (chars + size > BATCH_CHARS or len(batch) == BATCH_ITEMS):
            yield batch
            batch, chars = [], 0
        batch.append(row)
        chars += size
    if batch:
        yield batch


def search(docs: DataFrame, items: DataFrame, doc_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
           item_text_col: str = "text", top: int = TOP) -> DataFrame:
    """(item, rank, document, score): the ``top`` documents with the highest score above 0 for each search text.

    Terms are runs of characters other than ASCII punctuation, space and
    control characters, A-Z as a-z, of whole texts; a term that a search text
    repeats counts each time.  Equal scores rank by ascending document id, a
    null id last; rows that share an id are ranked each.  Null and empty texts
    hold no terms, so they are never found, and a search text without terms
    finds nothing.  Items that share an id are searched each.
    """
    rows = docs.select(F.col(doc_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    asked = items.select(F.col(item_col).alias("key"), F.col(item_text_col).cast("string").alias("text"))
    found = []
    for batch in _batches(asked):
        keys = docs.sparkSession.createDataFrame([(i, row["key"]) for i, row in enumerate(batch)], f"item long, key {asked.schema['key'].dataType.simpleString()}")
        best = top_k_per_key(_search(rows, SearchTexts([row["text"] for row in batch]), top), ["item"], [F.desc("score"), F.asc_nulls_last("id")], top)
        found.append(best.join(F.broadcast(keys), "item").select(F.col("key").alias(item_col), F.col("rank").cast("int"), F.col("id").alias(doc_col), "score"))
    if not found:
        return rows.limit(0).select(F.lit(None).cast(asked.schema["key"].dataType).alias(item_col), F.lit(0).alias("rank"), F.col("id").alias(doc_col), F.lit(0).cast("long").alias("score"))
    return reduce(DataFrame.unionByName, found)
