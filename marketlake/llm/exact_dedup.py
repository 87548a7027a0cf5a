"""Exact deduplication by Grace hashing.

Records go to buckets by a hash of their content: first to Spark's shuffle
partitions, then, inside a task, to spill files that are split again until a
bucket fits in memory.  There an open-addressing table finds equal records by
comparing complete contents, so no verdict rests on a hash.

Every map task first merges the copies it holds itself.  A text that makes up
a third of the corpus therefore reaches its bucket once per map task.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from marketlake.llm.texts import WHITE_SPACE

#: Bytes of content that one in-memory table may hold, and files that a larger bucket is split into.
TABLE_BYTES = 32 << 20
FANOUT = 16


class ContentTable:
    """Open-addressing hash table from contents to the merged record of all their copies.

    A record is [content, length, id, row, copies]: the original text's code
    points, the row's id, where its row is held and how many rows it stands for.
    """

    def __init__(self) -> None:
        self.records: list[list] = []
        self.slots = np.full(1 << 10, -1, np.int64)
        self.hashes: list[int] = []
        self.size = 0

    def add(self, key: int, record: list) -> bool:
        """Merge a record; whether its own row is the one to keep so far."""
        mask = len(self.slots) - 1
        at = key & mask
        while (held := self.slots[at]) >= 0:
            if self.hashes[held] == key and self.records[held][0] == record[0]:
                mine = self.records[held]
                copies, better = mine[4] + record[4], _rank(record) < _rank(mine)
                if better:
                    self.records[held] = mine = record
                mine[4] = copies
                return better
            at = (at + 1) & mask
        self.slots[at] = len(self.records)
        self.records.append(record)
        self.hashes.append(key)
        self.size += len(record[0])
        if 2 * len(self.records) > len(self.slots):
            self._grow()
        return True

    def _grow(self) -> None:
        self.slots = np.full(2 * len(self.slots), -1, np.int64)
        mask = len(self.slots) - 1
        for i, key in enumerate(self.hashes):
            at = key & mask
            while self.slots[at] >= 0:
                at = (at + 1) & mask
            self.slots[at] = i


def _rank(record: list) -> tuple:
    """The copy that stays comes first: the longest original text, then the smallest id; a null id last."""
    return (-record[1], record[2] is None, record[2] or 0)


def _content(text: str | None) -> bytes:
    return (text or "").encode().translate(None, WHITE_SPACE)


def _fill(table: ContentTable, batch: pa.RecordBatch) -> None:
    """Add a batch's rows; rows that the table keeps are copied out, so the batch can go."""
    copies, keys = batch.column("copies").to_pylist(), batch.column("id").to_pylist()
    new = []
    for i, text in enumerate(batch.column("text").to_pylist()):
        content = _content(text)
        record = [content, len(text or ""), keys[i], None, copies[i]]
        if table.add(xxhash.xxh64_intdigest(content), record):
            new.append((i, record))
    if new:
        rows = batch.take(pa.array([i for i, _ in new]))
        for i, (_, record) in enumerate(new):
            record[3] = (rows, i)


def _merged(table: ContentTable, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The table's rows with their copies and digests."""
    held: dict[int, tuple[pa.RecordBatch, list, list]] = {}
    for key, record in zip(table.hashes, table.records, strict=True):
        rows, i = record[3]
        held.setdefault(id(rows), (rows, [], []))
        held[id(rows)][1].append(i)
        held[id(rows)][2].append((key, record))
    for rows, places, records in held.values():
        rows = rows.take(pa.array(places))
        columns = {f.name: rows.column(f.name) for f in rows.schema}
        columns["copies"] = pa.array([r[4] for _, r in records], pa.int64())
        columns["digest"] = pa.array([hashlib.sha256(r[0]).hexdigest() for _, r in records])
        columns["bucket"] = pa.array([key - 2**63 for key, _ in records], pa.int64())
        yield pa.RecordBatch.from_arrays([columns[f.name].cast(f.type) for f in schema], schema=schema)


def _schema(batch: pa.RecordBatch) -> pa.Schema:
    """Output columns in the order in which Spark expects them."""
    own = {"copies": pa.int64(), "digest": pa.string(), "bucket": pa.int64()}
    return pa.schema([f for f in batch.schema if f.name not in own] + [pa.field(k, v) for k, v in own.items()])


def merge_local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the copies within a map task; the table is emptied whenever it is full."""
    table, schema = ContentTable(), None
    for batch in batches:
        schema = _schema(batch)
        _fill(table, batch)
        if table.size > TABLE_BYTES:
            yield from _merged(table, schema)
            table = ContentTable()
    if table.records:
        yield from _merged(table, schema)


def merge_bucket(batches: Iterator[pa.RecordBatch], limit: int = TABLE_BYTES, level: int = 0) -> Iterator[pa.RecordBatch]:
    """Merge all copies of a bucket, splitting it into spill files while it is over ``limit`` bytes.

    Level n deals by the n-th group of four hash bits from the top.  A bucket
    that one repeated content fills fits its table at once, for only distinct
    contents take memory.  Spill files have no name and end with the task.
    """
    table, schema, files = ContentTable(), None, None
    for batch in batches:
        schema = _schema(batch)
        if files is None:
            _fill(table, batch)
            if table.size <= limit or level > 15:
                continue
            files = _Spill(schema, level)
            for part in _merged(table, schema):
                files.write(part)
            table = ContentTable()
        else:
            files.write(batch)
    if files is None:
        if table.records:
            yield from _merged(table, schema)
        return
    for part in files.read():
        yield from merge_bucket(part, limit, level + 1)


class _Spill:
    """Unnamed temporary files, one for each value of four hash bits."""

    def __init__(self, schema: pa.Schema, level: int) -> None:
        self.shift = 60 - 4 * level
        self.files = [tempfile.TemporaryFile() for _ in range(FANOUT)]
        self.writers = [pa.ipc.new_stream(f, schema, options=pa.ipc.IpcWriteOptions(compression="lz4")) for f in self.files]
        self.schema = schema

    def write(self, batch: pa.RecordBatch) -> None:
        bucket = batch.column("bucket").to_numpy().astype(np.int64)
        part = ((bucket.view(np.uint64) ^ np.uint64(1 << 63)) >> np.uint64(self.shift)) & np.uint64(FANOUT - 1)
        rows = pa.table([batch.column(f.name).cast(f.type) for f in self.schema], self.schema)
        for i in np.unique(part):
            self.writers[int(i)].write_table(rows.filter(pa.array(part == i)))

    def read(self) -> Iterator[Iterator[pa.RecordBatch]]:
        for writer, file in zip(self.writers, self.files, strict=True):
            writer.close()
            file.seek(0)
            yield iter(pa.ipc.open_stream(file))
            file.close()


def distinct_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each distinct text: ``row`` (the whole row that stays), ``copies`` and ``digest``.

    Texts are equal when they are identical without white space; null counts
    as empty.  The row with the longest original text stays, then the smallest
    id, a null id last; among fully equal rows, which one is of no matter.
    An empty table gives none.
    """
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col(id_col).cast("long").alias("id"),
        F.col(text_col).cast("string").alias("text"),
        F.lit(1).cast("long").alias("copies"),
    )
    # the text is sent once: the row's own copy of it is put back at the end
    slim = rows.withColumn("row", F.col("row").dropFields(f"`{text_col}`") if len(docs.columns) > 1 else F.lit(None).cast("string"))
    kept = StructType([f for f in slim.schema.fields if f.name != "copies"] + [StructField("copies", LongType()), StructField("digest", StringType()), StructField("bucket", LongType())])
    local = slim.mapInArrow(merge_local, kept)
    whole = local.repartition("bucket").mapInArrow(merge_bucket, kept)
    back = [F.col("text").cast(docs.schema[text_col].dataType).alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns]
    return whole.select(F.struct(*back).alias("row"), F.col("id"), "copies", "digest")


def content_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, digest) of every row: SHA-256 of its text without white space."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hashlib.sha256(_content(t)).hexdigest() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.string())], ["id", "digest"])

    return rows.mapInArrow(digest, StructType([rows.schema["id"], StructField("digest", StringType())]))


def duplicate_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, the id that stays, the group's size, whether it stays, the digest.

    A group of any size is only counted in its bucket; its members learn the
    outcome through a join, whose hot keys Spark splits.  Rows that share both
    id and text share the verdict.
    """
    groups = distinct_documents(docs, id_col, text_col).select("digest", F.col("id").alias("keep_id"), F.col("copies").alias("group_size"))
    return content_digests(docs, id_col, text_col).join(groups, "digest").select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256")
    )
