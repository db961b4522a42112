"""A streaming source that tells when files land in a folder.

Spark's file streams skip empty files and names that start with '.' or '_', and
hand files out by folder listing order.  This source only says that the folder
has changed; what reads it lists the folder and takes what it hasn't taken yet,
in the order it needs.  The offset is a digest of names, times and sizes, so a
file that is overwritten in place, or lands late with an old time, counts too.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from lakeload.sources.files import split_uri


def folder_state(folder: str) -> dict[str, int]:
    """Number of files below a folder and a digest of them, whatever their
    order.  One subfolder's listing is held at a time."""
    fs, base = split_uri(folder)
    files, digest, todo = 0, 0, [base]
    while todo:
        for info in fs.get_file_info(pafs.FileSelector(todo.pop(), recursive=False, allow_not_found=True)):
            if info.type == pafs.FileType.Directory:
                todo.append(info.path)
            elif info.type == pafs.FileType.File:
                files += 1
                digest = (digest + crc32(f"{info.path}|{info.mtime_ns}|{info.size}".encode())) % (1 << 62)
    return {"files": files, "digest": digest}


class _Reader(DataSourceStreamReader):
    def __init__(self, folder: str):
        self.folder = folder

    def initialOffset(self) -> dict[str, int]:
        return {"files": 0, "digest": 0}

    def latestOffset(self) -> dict[str, int]:
        return folder_state(self.folder)

    def partitions(self, start: dict[str, int], end: dict[str, int]) -> list[InputPartition]:
        return [InputPartition(end["files"])]

    def read(self, partition: InputPartition) -> Iterator[tuple[int]]:
        yield (partition.value,)


class FolderChanges(DataSource):
    @classmethod
    def name(cls) -> str:
        return "folder_changes"

    def schema(self) -> str:
        return "files bigint"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _Reader(self.options["path"])


def folder_changes(spark: SparkSession, folder: str) -> DataFrame:
    """A stream with one row (files: how many there are now) for each time that
    ``folder`` is found changed."""
    spark.dataSource.register(FolderChanges)
    return spark.readStream.format("folder_changes").load(folder)
