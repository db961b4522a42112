"""File-level I/O run on executors: listing folders and writing staged files.

Spark's file sources skip names starting with '.' or '_' and empty files,
and have no writer for one file per row.  These two jobs fill that gap with
``mapInArrow`` over a DataFrame of folders or files, so the work spreads
over executors and only folder names pass through the driver.  Paths are
handled with ``pyarrow.fs``, which covers local and mounted storage as
well as object stores.
"""

from __future__ import annotations

import os
import posixpath
from typing import Sequence

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def split_uri(uri: str) -> tuple[pafs.FileSystem, str]:
    """Filesystem and path for a location such as file:/x, /x or s3://b/x."""
    if uri.startswith("file:"):
        local = uri[len("file:"):]
        while local.startswith("//"):
            local = local[1:]
        return pafs.LocalFileSystem(), local
    if "://" not in uri:
        return pafs.LocalFileSystem(), uri
    return pafs.FileSystem.from_uri(uri)


def as_uri(fs: pafs.FileSystem, path: str, template: str) -> str:
    """Render ``path`` on ``fs`` in the same scheme as ``template``."""
    if isinstance(fs, pafs.LocalFileSystem):
        return "file:" + path
    scheme = template.split("://", 1)[0]
    return f"{scheme}://{path}"


LISTING_SCHEMA = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("modification_time", T.TimestampType()),
    ]
)


def _list_folders(batches):
    for batch in batches:
        out_loc, out_len, out_time = [], [], []
        for folder, recursive in zip(batch.column("folder").to_pylist(), batch.column("recursive").to_pylist()):
            fs, base = split_uri(folder)
            sel = pafs.FileSelector(base, recursive=bool(recursive), allow_not_found=True)
            for info in fs.get_file_info(sel):
                if info.type != pafs.FileType.File:
                    continue
                out_loc.append(as_uri(fs, info.path, folder))
                out_len.append(info.size)
                out_time.append(info.mtime_ns // 1000 if info.mtime_ns is not None else None)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(out_loc, pa.string()),
                pa.array(out_len, pa.int64()),
                pa.array(out_time, pa.int64()).cast(pa.timestamp("us", tz="UTC")),
            ],
            schema=pa.schema(
                [("location", pa.string()), ("length", pa.int64()), ("modification_time", pa.timestamp("us", tz="UTC"))]
            ),
        )


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` (hidden and empty ones included).

    The driver lists only the first level; each subfolder is then listed
    recursively by an executor task."""
    fs, base = split_uri(root)
    top = fs.get_file_info(pafs.FileSelector(base, recursive=False, allow_not_found=True))
    folders = [(as_uri(fs, i.path, root), True) for i in top if i.type == pafs.FileType.Directory]
    rows = folders + [(as_uri(fs, base, root), False)]
    seed = spark.createDataFrame(rows, "folder string, recursive boolean")
    seed = seed.repartition(max(1, min(len(rows), spark.sparkContext.defaultParallelism)))
    return seed.mapInArrow(_list_folders, LISTING_SCHEMA)


def _read_files(batches):
    for batch in batches:
        for row, location in enumerate(batch.column("location").to_pylist()):
            fs, path = split_uri(location)
            with fs.open_input_file(path) as f:
                content = pa.array([f.read()], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.slice(row, 1).columns, content], names=[*batch.schema.names, "content"])


def read_files(listing: DataFrame, together: Sequence[Column] = ()) -> DataFrame:
    """The listing (any columns, with ``location``) with each file's bytes as
    ``content``, whatever its name or size.  Only the listing is dealt out over
    the cluster; tasks open the files themselves, so no shuffle moves bytes.

    Files that are equal or close in the columns ``together`` mostly share a
    task, for a writer that puts them into one folder."""
    cores = listing.sparkSession.sparkContext.defaultParallelism
    # Neighbours are often alike in size too, so they get smaller shares.
    listing = listing.repartitionByRange(4 * cores, *together) if together else listing.repartition(cores)
    return listing.mapInArrow(_read_files, T.StructType([*listing.schema.fields, T.StructField("content", T.BinaryType())]))


def _file_writer(root: str, keep_times: bool):
    def write(batches):
        fs, base = split_uri(root)
        for batch in batches:
            rels = batch.column("relative").to_pylist()
            datas = batch.column("content")
            times = batch.column("mtime_us").to_pylist() if keep_times else [None] * len(rels)
            locs = []
            for rel, data, us in zip(rels, datas, times):
                target = posixpath.join(base, rel)
                fs.create_dir(posixpath.dirname(target), recursive=True)
                tmp = f"{target}.{os.getpid()}.inprogress"
                with fs.open_output_stream(tmp) as out:
                    out.write(data.as_py() or b"")
                fs.move(tmp, target)
                if us is not None and isinstance(fs, pafs.LocalFileSystem):
                    os.utime(target, ns=(us * 1000, us * 1000))
                locs.append(as_uri(fs, target, root))
            yield pa.RecordBatch.from_arrays(
                [pa.array(rels, pa.string()), pa.array(locs, pa.string())], names=["relative", "location"]
            )

    return write


def write_files(
    df: DataFrame,
    root: str,
    relative_col: str = "relative",
    content_col: str = "content",
    time_col: str | None = None,
) -> DataFrame:
    """Write each row's bytes to ``root/<relative>`` and return
    (relative, location).  Lazy: the files are written when the result is
    evaluated.  Each file is written under a temporary name and moved into
    place, so a retried task leaves the same file."""
    cols = [F.col(relative_col).alias("relative"), F.col(content_col).alias("content")]
    keep = time_col is not None
    if keep:
        cols.append(F.unix_micros(F.col(time_col)).alias("mtime_us"))
    return df.select(*cols).mapInArrow(_file_writer(root, keep), "relative string, location string")
