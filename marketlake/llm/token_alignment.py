"""How the tokens of two tokenizers match over a corpus.

Both tokenizers cut the same bytes, so the places where tokens of both end cut
a text into groups, and every A token is linked with the B tokens that share
bytes with it.  Links that many documents hold tell which B token stands for
an A token, for instance to carry embeddings from one vocabulary to the other.

Counting takes one record for each pair of ids and document that holds it.
Map tasks sort their records by pair, deal them to parts by the A id and keep
them as compressed runs.  The runs of a part are merged to count each pair;
since all pairs of an A id meet there in order, the most frequent ones are known
at once.  Then the runs are read again to tell each document what its links count.
A part whose runs are large is read by several tasks.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.texts import saved, slices

#: Records in a run, and compressed bytes of runs that one task reads.
RUN_RECORDS, SHARE_BYTES = 1 << 21, 64 << 20

#: Words whose alignment a task remembers.
KNOWN_WORDS = 300_000

#: Words encoded at once.
NEW_WORDS = 20_000

#: A single space between other characters: both tokenizers begin a token there, whatever surrounds it.
_WORD_END = re.compile(r"(?<=\S) (?=\S)")


def _byte_level() -> dict[str, int]:
    """The byte that each character stands for in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, characters from 256 on for the other bytes in order.
    """
    plain = [b for b in range(256) if chr(b).isprintable() and chr(b) != " "]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Aligns the tokens of a byte-level BPE vocabulary (A) and a sentence-piece one (B) word by word."""

    def __init__(self, byte_bpe: str, piece_model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        self.a = Tokenizer.from_str(byte_bpe)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=piece_model)
        code = _byte_level()
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        entries = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size(with_added_tokens=True))]
        self.a_bytes = [bytes(code[c] for c in entry) for entry in entries]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in held]) for held in (self.a_bytes, self.b_bytes))
        self.size_b = len(pieces)
        self.splits = not any("▁" in p.lstrip("▁") for p in pieces)  # no piece runs on into the next word
        self.names = {end: np.array([f"{i}{end}" for i in range(max(len(entries), len(pieces)))], object) for end in ",|;"}
        self.known: dict[str, tuple | None] = {}

    def words(self, text: str) -> list[str]:
        return _WORD_END.split(text) if self.splits else [text]

    def align(self, words: list[str]) -> dict[str, tuple | None]:
        """For each distinct word its groups as text, numbers of A tokens, B tokens and groups, and its links; None if bytes are lost."""
        distinct = dict.fromkeys(words)
        if len(self.known) > KNOWN_WORDS:
            self.known = {w: self.known[w] for w in distinct if w in self.known}
        new = [w for w in distinct if w not in self.known]
        for at in range(0, len(new), NEW_WORDS):
            self._learn(new[at : at + NEW_WORDS])
        return {w: self.known[w] for w in distinct}

    def _learn(self, words: list[str]) -> None:
        """Align words, all at once: laid end to end, their ends are places where tokens of both tokenizers end."""
        a = [e.ids for e in self.a.encode_batch_fast([f" {w}" for w in words], add_special_tokens=False)]
        b = self.b.encode(words, num_threads=1)
        good = []
        for i, word in enumerate(words):
            data = f" {word}".encode()
            if b"".join([self.a_bytes[t] for t in a[i]]) == data == b"".join([self.b_bytes[t] for t in b[i]]):
                good.append(i)
            else:
                self.known[word] = None
        n_a, n_b = ([len(x[i]) for i in good] for x in (a, b))
        a, b = (np.fromiter(chain.from_iterable(x[i] for i in good), np.int64) for x in (a, b))
        ends_a, ends_b = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        last_a, last_b = np.isin(ends_a, ends_b), np.isin(ends_b, ends_a)
        ends = np.union1d(ends_a, ends_b)  # between two of these ends, one A token and one B token share all bytes
        links = (a[np.searchsorted(ends_a, ends)] * self.size_b + b[np.searchsorted(ends_b, ends)]).tobytes()
        # the tokens as they are listed: group by group, A before B
        begins_a, begins_b = (np.concatenate(([0], np.flatnonzero(last) + 1)) for last in (last_a, last_b))
        listed = np.empty(len(a) + len(b), object)
        listed[np.arange(len(a)) + begins_b[np.cumsum(last_a) - last_a]] = np.where(last_a, self.names["|"][a], self.names[","][a])
        listed[np.arange(len(b)) + begins_a[np.cumsum(last_b) - last_b + 1]] = np.where(last_b, self.names[";"][b], self.names[","][b])
        listed, groups, at, link = listed.tolist(), np.concatenate(([0], np.cumsum(last_a))).tolist(), 0, 0
        done_a = 0
        for i, own_a, own_b in zip(good, n_a, n_b, strict=True):
            n_groups = groups[done_a + own_a] - groups[done_a]
            n_links = own_a + own_b - n_groups
            text = "".join(listed[at : at + own_a + own_b])[:-1]
            self.known[words[i]] = (text, own_a, own_b, n_groups, links[8 * link : 8 * (link + n_links)])
            at, link, done_a = at + own_a + own_b, link + n_links, done_a + own_a


@lru_cache(maxsize=1)
def _aligner(byte_bpe: str, piece_model: bytes) -> Aligner:
    """The aligner that a worker keeps from task to task."""
    return Aligner(byte_bpe, piece_model)


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers as differences, byte plane by byte plane, which compress well."""
    steps = np.diff(values.astype(np.uint64), prepend=np.uint64(0))
    return zstandard.compress(np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64).view(np.int64)


_DOCUMENT = "run long, place long, id long, n_a long, n_b long, n_groups long, n_links long, groups string"
_RUN = "part long, pairs binary, sizes binary, places binary, times binary"


class _Run:
    """Records (pair, document, times) of some documents, to be sorted by pair and dealt to parts."""

    def __init__(self, number: int) -> None:
        self.number, self.documents, self.records, self.held = number, 0, 0, []

    def add(self, pairs: np.ndarray, rows: np.ndarray, n_rows: int) -> None:
        keys, times = np.unique(pairs * max(n_rows, 1) + rows, return_counts=True)
        pairs, rows = np.divmod(keys, max(n_rows, 1))
        self.held.append((pairs, rows + self.documents, times))
        self.documents += n_rows
        self.records += len(pairs)

    def rows(self, parts: int, size_b: int) -> Iterator[tuple]:
        if not self.records:
            return
        pairs, places, times = (np.concatenate(x) for x in zip(*self.held, strict=True))
        target = pairs // size_b % parts
        order = np.lexsort((pairs, target))  # stable, so documents stay in order within a pair
        pairs, places, times, target = pairs[order], places[order], times[order], target[order]
        cuts = np.flatnonzero(np.diff(target, prepend=-1, append=parts))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            starts = np.flatnonzero(np.diff(pairs[a:b], prepend=-1))
            yield int(target[a]), *map(_packed, (pairs[a:b][starts], np.diff(starts, append=b - a), places[a:b], times[a:b]))


def _encode(docs: DataFrame, byte_bpe: str, piece_model: bytes, parts: int, digest: bool) -> DataFrame:
    """Rows of two kinds: documents with the columns of ``_DOCUMENT``, and pieces of runs with those of ``_RUN``."""
    files = docs.sparkSession.sparkContext.broadcast((byte_bpe, piece_model))
    kinds = pa.schema([(c.split()[0], {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[c.split()[1]]) for c in f"{_DOCUMENT}, {_RUN}".split(", ")])

    def rows_of(columns: dict[str, list]) -> pa.RecordBatch:
        n = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays([pa.array(columns.get(f.name, [None] * n), f.type) for f in kinds], schema=kinds)

    def finished(run: _Run, size_b: int) -> Iterator[pa.RecordBatch]:
        for part, pairs, sizes, places, times in run.rows(parts, size_b):
            yield rows_of({"run": [run.number], "part": [part], "pairs": [pairs], "sizes": [sizes], "places": [places], "times": [times]})

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        run = _Run(TaskContext.get().partitionId() << 32)
        for part in slices(batches, "text"):
            texts = [aligner.words(t) if t else [] for t in part.column("text").to_pylist()]
            known = aligner.align(list(chain.from_iterable(texts)))
            texts = [words if all(known[w] for w in words) else [] for words in texts]
            index = {w: i for i, w in enumerate(known)}
            records = [r or ("", 0, 0, 0, b"") for r in known.values()]
            words = np.fromiter((index[w] for w in chain.from_iterable(texts)), np.int64)
            owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
            numbers = np.array([(r[1], r[2], r[3], len(r[4]) // 8) for r in records], np.int64).reshape(-1, 4)
            n_links, links = numbers[:, 3], np.frombuffer(b"".join([r[4] for r in records]), np.int64)
            own = n_links[words]
            within = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
            sums = np.zeros((len(texts), 4), np.int64)
            np.add.at(sums, owner, numbers[words])
            groups = [";".join([known[w][0] for w in t]) for t in texts]
            if digest:
                groups = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
            yield rows_of({"run": [run.number] * len(texts), "place": range(run.documents, run.documents + len(texts)), "id": part.column("id"), "groups": groups}
                          | dict(zip(("n_a", "n_b", "n_groups", "n_links"), sums.T, strict=True)))
            run.add(links[np.repeat((np.cumsum(n_links) - n_links)[words], own) + within], np.repeat(owner, own), len(texts))
            if run.records > RUN_RECORDS:
                yield from finished(run, aligner.size_b)
                run = _Run(run.number + 1)
        yield from finished(run, aligner.size_b)

    return docs.mapInArrow(scan, f"{_DOCUMENT}, {_RUN}")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: column[i].as_py() for name, column in zip(batch.schema.names, batch.columns, strict=True)}


def _holders(runs: DataFrame, size_b: int) -> DataFrame:
    """(part, pairs, counts, best): how many documents hold each pair of a part, and whether it leads among those of its A id."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in groupby(_rows(batches), itemgetter("part")):
            sorted_runs = [zip(_unpacked(r["pairs"]).tolist(), _unpacked(r["sizes"]).tolist(), strict=True) for r in rows]
            counted = [(pair, sum(n for _, n in same)) for pair, same in groupby(heapq.merge(*sorted_runs), itemgetter(0))]
            pairs, counts = np.array(counted, np.int64).T
            starts = np.flatnonzero(np.diff(pairs // size_b, prepend=-1))
            most = np.repeat(np.maximum.reduceat(counts, starts), np.diff(starts, append=len(pairs)))
            yield pa.record_batch({"part": [part], "pairs": [_packed(pairs)], "counts": [_packed(counts)], "best": [_packed(counts == most)]})

    dealt = runs.select("part", "pairs", "sizes").repartition("part").sortWithinPartitions("part")
    return dealt.mapInArrow(merge, "part long, pairs binary, counts binary, best binary")


def _contributions(runs: DataFrame, holders: DataFrame) -> DataFrame:
    """(run, n_best, count_sum): what the links of one part add to each document of a run."""
    shares = runs.groupBy("part").agg(F.ceil(F.sum(F.octet_length("places") + F.octet_length("times")) / SHARE_BYTES).alias("shares"))
    shares = F.broadcast(shares)  # one row for each part
    own = runs.join(shares, "part").select("part", F.pmod(F.xxhash64("run"), "shares").alias("share"), "run", "pairs", F.col("sizes").alias("counts"), "places", "times", F.lit(None).cast("binary").alias("best"))
    first = holders.join(shares, "part").select("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("share"), "pairs", "counts", "best")
    dealt = own.unionByName(first, allowMissingColumns=True).repartition("part", "share").sortWithinPartitions("part", "share", F.asc_nulls_first("run"))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = counts = best = np.zeros(0, np.int64)
        for row in _rows(batches):
            if row["run"] is None:  # stands before the runs of its part
                pairs, counts, best = (_unpacked(row[c]) for c in ("pairs", "counts", "best"))
                continue
            sizes, places, times = (_unpacked(row[c]) for c in ("counts", "places", "times"))
            found = np.repeat(np.searchsorted(pairs, _unpacked(row["pairs"])), sizes)
            sums = np.zeros((2, int(places.max()) + 1), np.int64)
            np.add.at(sums[0], places, times * best[found])
            np.add.at(sums[1], places, times * counts[found])
            yield pa.record_batch({"run": [row["run"]], "n_best": [_packed(sums[0])], "count_sum": [_packed(sums[1])]})

    return dealt.mapInArrow(add, "run long, n_best binary, count_sum binary")


def _summed(contributions: DataFrame) -> DataFrame:
    """(run, place, n_best, count_sum) for every document that has links."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run, rows in groupby(_rows(batches), itemgetter("run")):
            sums = np.zeros((2, 0), np.int64)
            for row in rows:
                more = np.stack((_unpacked(row["n_best"]), _unpacked(row["count_sum"])))
                if more.shape[1] > sums.shape[1]:
                    sums, more = more.copy(), sums
                sums[:, : more.shape[1]] += more
            yield pa.record_batch({"run": np.full(sums.shape[1], run), "place": np.arange(sums.shape[1]), "n_best": sums[0], "count_sum": sums[1]})

    return contributions.repartition("run").sortWithinPartitions("run").mapInArrow(add, "run long, place long, n_best long, count_sum long")


def _counted(docs: DataFrame, folder: str, id_col: str, text_col: str, digest: bool) -> tuple[DataFrame, DataFrame, DataFrame, int]:
    """Documents, runs and pair counts, computed once, and the size of vocabulary B."""
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        byte_bpe, piece_model = a.read(), b.read()
    size_b = Aligner(byte_bpe, piece_model).size_b
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    encoded = saved(_encode(rows, byte_bpe, piece_model, parts, digest))
    runs = encoded.where("part is not null").select("run", "part", "pairs", "sizes", "places", "times")
    return encoded.where("part is null"), runs, saved(_holders(runs, size_b)), size_b


def align_documents(docs: DataFrame, folder: str | None = None, id_col: str = "doc_id", text_col: str = "text", digest: bool = False) -> DataFrame:
    """Per document its tokens, groups and links under both tokenizers, and how common the links are in the corpus.

    ``folder`` holds byte_bpe_50k.json (A, which encodes the text after a
    space) and piece_bpe_32k.model (B, which adds that space itself); by default
    it is the one that TOKENIZER_DIR names.  ``n_best`` counts the links that no
    other of the same A id beats in documents, ``count_sum`` sums the documents
    of all links.  ``groups`` lists the groups as ``a1,a2|b1;a3|b2,b3``, or
    with ``digest`` the SHA-256 of that text in hex.  Null and empty texts, and
    those that a tokenizer can't give back byte for byte, have no tokens.  Rows
    that share an id are counted as documents of their own.
    """
    documents, runs, holders, _ = _counted(docs, folder or os.environ["TOKENIZER_DIR"], id_col, text_col, digest)
    sums = _summed(_contributions(runs, holders))
    zero = lambda c: F.coalesce(c, F.lit(0).cast("long")).alias(c)
    return documents.join(sums, ["run", "place"], "left").select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", zero("n_best"), zero("count_sum"), "groups")


def token_pairs(docs: DataFrame, folder: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(a, b, documents, best): in how many documents each pair of token ids is linked, and whether it leads for its A id."""
    _, _, holders, size_b = _counted(docs, folder or os.environ["TOKENIZER_DIR"], id_col, text_col, True)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            pairs = _unpacked(row["pairs"])
            yield pa.record_batch({"a": pairs // size_b, "b": pairs % size_b, "documents": _unpacked(row["counts"]), "best": _unpacked(row["best"]) == 1})

    return holders.mapInArrow(unpack, "a long, b long, documents long, best boolean")
