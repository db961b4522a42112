"""Raw archive: an exact copy of every routed or discarded file.

The archive is a Parquet table partitioned by ``name`` (leading letters of
the file name) and ``subfolder`` (yyyy/MM/dd of the file's time), holding
each original's bytes with its SHA-256.  Writing it is an ordinary Spark
write: atomic per run and retried per task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.names import archive_name, base_name, day_folder
from lakeload.sources import warehouse

MANIFEST = "path string, name string, subfolder string, sha256 string, length long"


def archive_folder(time_col: str = "modification_time") -> tuple[Column, Column]:
    """``name`` and ``subfolder`` of a file in the archive."""
    return archive_name(base_name(F.col("path"))), day_folder(F.col(time_col))


def archive_files(
    contents: DataFrame, archive_dir: str, time_col: str = "modification_time", run_id: str | None = None
) -> DataFrame:
    """Add each original byte for byte under its name and date partition and
    return the manifest of the whole archive, read back from what was
    written.  A run replayed under its ``run_id`` adds nothing."""
    name, subfolder = archive_folder(time_col)
    data = contents.select(
        "path",
        name.alias("name"),
        subfolder.alias("subfolder"),
        F.sha2(F.col("content"), 256).alias("sha256"),
        F.length(F.col("content")).cast("long").alias("length"),
        "content",
    )
    warehouse.append_rows(data, archive_dir, run_id or uuid.uuid4().hex, partition_by=("name", "subfolder"))
    return read_archive(contents.sparkSession, archive_dir)


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Manifest of every file archived so far; a file that several runs
    archived unchanged is listed once."""
    rows = warehouse.read_rows(spark, archive_dir, MANIFEST)
    if rows is None:
        return spark.createDataFrame([], MANIFEST)
    return rows.select("path", "name", "subfolder", "sha256", "length").distinct()
