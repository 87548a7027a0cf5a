"""URL filter lists as sorted digest arrays.

A list's rules are stored as an array of 64-bit hashes in ascending order,
followed by the rules' own strings.  Every executor maps the file into memory
once, whatever the number of its workers.  A batch of URLs asks for all the
rules that could cover them by one vectorised binary search, and a hit counts
only if the stored string is the same.
"""

from __future__ import annotations

import functools
import os
import string
import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

#: Rules of the standard filter: host and path prefix, and whether to block it.
RULES = (("com", "/", False), ("example.com", "/en/", True), ("www.example.com", "/en/", False), ("net", "/es/", True), ("net", "/fr/", True))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    lowered = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(lowered, F.lit("")), F.coalesce(path, F.lit(""))


class DigestArray:
    """The sorted array in a mapped file: count, hashes, string ends, verdicts, strings."""

    def __init__(self, path: str) -> None:
        held = np.memmap(path, np.uint8, "r")
        n = int(held[:8].view(np.int64)[0])
        self.keys = held[8 : 8 + 8 * n].view(np.uint64)
        self.ends = held[8 + 8 * n : 16 + 16 * n].view(np.int64)
        self.blocks = held[16 + 16 * n : 16 + 17 * n]
        self.strings = held[16 + 17 * n :]

    @staticmethod
    def write(path: str, rules: Iterable[tuple[str, str, bool]]) -> None:
        """Store the rules; of repeated ones the last counts."""
        verdicts = {(host + path).encode(): block for host, path, block in rules}
        order = sorted(verdicts, key=lambda s: (xxhash.xxh64_intdigest(s), s))
        with open(path, "wb") as file:
            file.write(np.int64(len(order)).tobytes())
            file.write(np.array([xxhash.xxh64_intdigest(s) for s in order], np.uint64).tobytes())
            file.write(np.cumsum([0, *map(len, order)], dtype=np.int64).tobytes())
            file.write(bytes(verdicts[s] for s in order))
            file.write(b"".join(order))

    def find(self, asked: list[bytes]) -> np.ndarray:
        """Position of each string's rule, or -1."""
        hashes = np.fromiter((xxhash.xxh64_intdigest(s) for s in asked), np.uint64, len(asked))
        at = np.searchsorted(self.keys, hashes)
        found = np.full(len(asked), -1)
        for i in np.flatnonzero((at < len(self.keys)) & (self.keys[np.minimum(at, len(self.keys) - 1)] == hashes) if len(self.keys) else []):
            k = at[i]
            while k < len(self.keys) and self.keys[k] == hashes[i]:  # strings that share a hash stand side by side
                if self.strings[self.ends[k] : self.ends[k + 1]].tobytes() == asked[i]:
                    found[i] = k
                k += 1
        return found


@functools.lru_cache(8)
def _opened(name: str) -> DigestArray:
    return DigestArray(SparkFiles.get(name))


@functools.cache
def _folder() -> tempfile.TemporaryDirectory:
    """Files to be sent to the executors; the folder goes when the program ends."""
    return tempfile.TemporaryDirectory(prefix="url-rules-")


def candidates(host: str, path: str, lengths: list[int], depth: int) -> list[bytes]:
    """Strings of all the rules that could cover a URL; ``lengths`` are those of the rules' paths, ``depth`` the most labels of their hosts."""
    labels = host.split(".")[-depth:]
    hosts = [".".join(labels[i:]) for i in range(len(labels))]
    return [(h + path[:n]).encode() for n in lengths if n <= len(path) for h in hosts if h]


def judge(urls: DataFrame, url_col: str = "url", rules: Iterable[tuple[str, str, bool]] = RULES, block_others: bool = False) -> DataFrame:
    """Add host, path, rule and blocked to every row.

    A rule (host, path, block) covers its host and all subdomains where the
    path starts with the rule's.  The longest rule string that covers a URL
    decides; ``rule`` is null where none does, and ``block_others`` then
    holds.  Input columns of the same names are replaced.
    """
    rules = list(rules)
    name = f"{uuid.uuid4().hex}.rules"
    DigestArray.write(os.path.join(_folder().name, name), rules)
    spark: SparkSession = urls.sparkSession
    spark.sparkContext.addFile(os.path.join(_folder().name, name))
    lengths = sorted({len(path) for _, path, _ in rules})
    depth = max((host.count(".") + 1 for host, *_ in rules), default=1)
    host, path = url_parts(F.col(url_col).cast("string"))
    rest = [c for c in urls.columns if c.lower() not in ("host", "path", "rule", "blocked")]
    rows = urls.select(F.struct(*[F.col(f"`{c}`") for c in rest]).alias("row"), host.alias("host"), path.alias("path"))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rule_array = _opened(name)
        for batch in batches:
            asked = [candidates(h, p, lengths, depth) for h, p in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist(), strict=True)]
            hits = rule_array.find([s for each in asked for s in each])
            found, block, start = [], [], 0
            for each in asked:
                fits = [(len(s.decode()), s, k) for s, k in zip(each, hits[start : start + len(each)], strict=True) if k >= 0]
                start += len(each)
                _, rule, k = max(fits, default=(0, None, -1))
                found.append(rule and rule.decode())
                block.append(bool(rule_array.blocks[k]) if rule else block_others)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string()), pa.array(block, pa.bool_())], [*batch.schema.names, "rule", "blocked"])

    judged = rows.mapInArrow(probe, StructType([*rows.schema.fields, StructField("rule", StringType()), StructField("blocked", BooleanType())]))
    return judged.select("row.*", "host", "path", "rule", "blocked")
