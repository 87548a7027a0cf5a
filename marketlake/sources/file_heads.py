"""A Spark data source for the first bytes of stored files.

A signature or header tells what a file is, and a folder of large files is told
apart this way without loading them.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

#: Most tasks that one folder is dealt to.
TASKS = 256


class FileHeads(DataSource):
    """Path, length and first bytes of every file below a folder, on any file system that pyarrow can open."""

    @classmethod
    def name(cls) -> str:
        return "file_heads"

    def schema(self) -> str:
        return "path string, length bigint, head binary"

    def reader(self, schema) -> DataSourceReader:
        return _HeadReader(self.options["path"], int(self.options.get("bytes", 4)))


class _HeadReader(DataSourceReader):
    """Deals the folder's direct entries to tasks, which list what lies below them."""

    def __init__(self, folder: str, size: int) -> None:
        self.folder, self.size = folder, size

    def partitions(self) -> list[InputPartition]:
        files, top = FileSystem.from_uri(self.folder)
        entries = sorted(e.path for e in files.get_file_info(FileSelector(top)))
        tasks = max(1, min(TASKS, len(entries)))
        return [InputPartition(entries[i::tasks]) for i in range(tasks)]

    def read(self, partition: InputPartition) -> Iterator[tuple[str, int, bytes]]:
        files, _ = FileSystem.from_uri(self.folder)
        for entry in files.get_file_info(partition.value):
            for file in _below(files, entry):
                with files.open_input_file(file.path) as stream:
                    yield file.path, file.size, stream.read(self.size)


def _below(files: FileSystem, entry: FileInfo) -> Iterator[FileInfo]:
    """The entry itself if it is a file, else every file in that folder and those below."""
    found = files.get_file_info(FileSelector(entry.path, recursive=True)) if entry.type == FileType.Directory else [entry]
    return (f for f in found if f.type == FileType.File)


def read_file_heads(spark: SparkSession, folder: str, size: int = 4) -> DataFrame:
    """(path, length, head) of every file below ``folder``, head being its first ``size`` bytes."""
    spark.dataSource.register(FileHeads)
    return spark.read.format(FileHeads.name()).option("bytes", size).load(folder)
