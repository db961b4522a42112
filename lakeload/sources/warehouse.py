"""Target tables stored as plain Parquet, one folder per completed load.

Layout of a table: ``<table_dir>/load-<n>/applied`` (ids of every file
loaded so far) and ``<table_dir>/load-<n>/data``.  ``applied`` is written
first and ``data`` last, so a load is complete exactly when
``data/_SUCCESS`` exists; readers take the newest complete load and a load
that stopped midway is invisible.  There is a single writer per table.

Where the session has a catalog with row-level writes (Iceberg, Delta), a
caller can merge with ``DataFrame.mergeInto`` instead; this store needs
nothing beyond Spark's Parquet source.

Append-only tables (archive, load log, run report) keep one folder per run
instead, and readers see the rows of all finished runs.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOAD_DIR = re.compile(r"^load-(\d+)$")
LEDGER = "file_id string, rows_read long"


class TableExistsError(RuntimeError):
    """Raised when creating a target that already has a complete load."""


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, p


def exists(spark: SparkSession, path: str) -> bool:
    _, fs, p = _hadoop(spark, path)
    return bool(fs.exists(p))


def complete_loads(spark: SparkSession, table_dir: str) -> list[int]:
    jvm, fs, p = _hadoop(spark, table_dir)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        m = LOAD_DIR.match(st.getPath().getName())
        if m and st.isDirectory():
            ok = jvm.org.apache.hadoop.fs.Path(st.getPath(), "data/_SUCCESS")
            if fs.exists(ok):
                out.append(int(m.group(1)))
    return sorted(out)


def _load_path(table_dir: str, n: int) -> str:
    return f"{table_dir.rstrip('/')}/load-{n:06d}"


def latest_load(spark: SparkSession, table_dir: str) -> str | None:
    loads = complete_loads(spark, table_dir)
    return _load_path(table_dir, loads[-1]) if loads else None


def read_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest complete load, or None when the table does not exist."""
    latest = latest_load(spark, table_dir)
    return spark.read.parquet(f"{latest}/data") if latest else None


def applied_files(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """Files applied up to the newest complete load: file_id, rows_read."""
    latest = latest_load(spark, table_dir)
    return spark.read.schema(LEDGER).parquet(f"{latest}/applied") if latest else None


def _next_number(spark: SparkSession, table_dir: str) -> int:
    jvm, fs, p = _hadoop(spark, table_dir)
    if not fs.exists(p):
        return 1
    nums = [int(m.group(1)) for st in fs.listStatus(p) if (m := LOAD_DIR.match(st.getPath().getName()))]
    return (max(nums) + 1) if nums else 1


def write_load(
    df: DataFrame,
    table_dir: str,
    applied: DataFrame | None = None,
    partition_by: list[str] | None = None,
) -> str:
    """Write a new complete load of the table and return its folder.

    ``applied`` lists the files of every load so far (``file_id`` and,
    where known, ``rows_read``); it is written before the data, so the
    ledger of a complete load is always complete too."""
    spark = df.sparkSession
    target = _load_path(table_dir, _next_number(spark, table_dir))
    if applied is None:
        applied = spark.createDataFrame([], LEDGER)
    if "rows_read" not in applied.columns:
        applied = applied.withColumn("rows_read", F.lit(None).cast("long"))
    ledger = applied.groupBy("file_id").agg(F.max("rows_read").alias("rows_read"))
    ledger.write.mode("errorifexists").parquet(f"{target}/applied")
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(f"{target}/data")
    return target


def create_table(df: DataFrame, table_dir: str, applied: DataFrame | None = None) -> str:
    """Create the table from its first batch; fail if it already exists."""
    spark = df.sparkSession
    if complete_loads(spark, table_dir):
        raise TableExistsError(f"table already exists: {table_dir}")
    return write_load(df, table_dir, applied)


def _finished_runs(spark: SparkSession, table_dir: str, run_id: str = "*") -> list[str]:
    jvm, fs, p = _hadoop(spark, f"{table_dir.rstrip('/')}/run_id={run_id}/attempt=*/_SUCCESS")
    return sorted(st.getPath().getParent().toString() for st in fs.globStatus(p) or [])


def append_rows(df: DataFrame, table_dir: str, run_id: str, partition_by: tuple[str, ...] = ()) -> None:
    """Add one run's rows to an append-only table.  A run that is replayed
    under its old name adds nothing, and a write that stopped midway stays
    invisible."""
    if not _finished_runs(df.sparkSession, table_dir, run_id):
        target = f"{table_dir.rstrip('/')}/run_id={run_id}/attempt=a{uuid.uuid4().hex}"
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(target)


def read_rows(spark: SparkSession, table_dir: str, schema: str | None = None) -> DataFrame | None:
    """The rows of all finished runs with their ``run_id``, or None when
    there is no such run."""
    runs = _finished_runs(spark, table_dir)
    if not runs:
        return None
    reader = spark.read.schema(f"{schema}, run_id string, attempt string") if schema else spark.read
    return reader.option("basePath", table_dir).parquet(*runs).drop("attempt")
