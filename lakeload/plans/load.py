"""Loading routed files into one target table.

A load reads all of a table's files in one scan, rejects files that repeat
a non-NULL key (the condition under which a MERGE would fail), orders the
rest by (modification_time, path), stamps the n-th with ``load_ts`` plus n
microseconds and applies them all in one pass: type 1 by keeping each key's
last row, type 2 with the window merge.  The target is then written once,
as a new complete load, together with the ledger of applied files.  Files
already in the ledger are skipped, so a rerun or a resumed load changes
nothing.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.operators import scd
from lakeload.session import cut
from lakeload.sources import warehouse
from lakeload.sources.control import TableSpec
from lakeload.sources.delimited import POS_COL, files_with_repeats, read_delimited

LOG_SCHEMA = "path string, table_id int, outcome string, rows_read bigint, error string"


class LoadError(RuntimeError):
    """A batch that must not be written (for example repeated keys)."""


def file_id(path_col: str = "path", time_col: str = "modification_time", length_col: str = "length"):
    """Identity of one landed version of a file: a file overwritten in place
    is a new file."""
    length = F.coalesce(F.col(length_col).cast("string"), F.lit(""))
    return F.concat_ws("|", F.col(path_col), F.unix_micros(F.col(time_col)).cast("string"), length)


def target_schema(spec: TableSpec) -> T.StructType:
    fields = list(spec.schema().fields)
    if spec.scd_type == 2:
        fields += [
            T.StructField("effective_date", T.TimestampType()),
            T.StructField("end_date", T.TimestampType()),
            T.StructField("is_current", T.BooleanType()),
        ]
    return T.StructType(fields)


def empty_target(spark: SparkSession, spec: TableSpec) -> DataFrame:
    return spark.createDataFrame([], target_schema(spec))


def stamp(load_ts, n_col) -> "F.Column":
    """load_ts plus n microseconds."""
    return F.timestamp_micros(F.unix_micros(F.lit(load_ts).cast("timestamp")) + n_col)


@dataclass
class Batch:
    """Rows of a table's files with per-file outcomes."""

    rows: DataFrame  # path, data columns, _pos, _order, _stamp (good files only)
    log: DataFrame  # LOG_SCHEMA
    held: DataFrame  # the cached rows behind both, to release after use


ON_DUPLICATE = ("error", "keep_last")


def read_batch(
    files: DataFrame,
    spec: TableSpec,
    load_ts,
    multi_line: bool = True,
    offset: int = 0,
    on_duplicate: str = "error",
) -> Batch:
    """Read ``files`` under ``spec``; order and stamp the loadable ones.
    The n-th loadable file (from ``offset``) is stamped load_ts + n µs.

    A file that repeats a non-NULL key fails with ``on_duplicate='error'``
    (the default: a MERGE could not apply it).  With ``'keep_last'`` it
    loads, keeping each key's last record in file order."""
    if on_duplicate not in ON_DUPLICATE:
        raise ValueError(f"on_duplicate must be one of {ON_DUPLICATE}")
    spark = files.sparkSession
    if "length" not in files.columns:
        files = files.withColumn("length", F.lit(None).cast("long"))
    rows = read_delimited(files, spec, multi_line=multi_line, extra_cols=("modification_time",))
    if on_duplicate == "keep_last":
        nonnull = F.lit(True)
        for k in spec.key_cols:
            nonnull = nonnull & F.col(k).isNotNull()
        cols = rows.columns
        last = (
            rows.where(nonnull)
            .groupBy("path", *spec.key_cols)
            .agg(F.max_by(F.struct(*cols), F.col(POS_COL)).alias("_r"))
            .select("_r.*")
        )
        rows = last.select(*cols).unionByName(rows.where(~nonnull).select(*cols))
    rows = held = rows.persist()
    counts = rows.groupBy("path").agg(F.count("*").alias("rows_read"))
    bad = files_with_repeats(rows, spec.key_cols).withColumn("_repeat", F.lit(True))
    per_file = (
        files.select("path", "modification_time")
        .distinct()
        .join(counts, "path", "left")
        .join(bad, "path", "left")
    )
    # The file list of one table is bounded (it is the scan's path list), so
    # ordering it on the driver is as cheap as the scan planning itself.
    listing = per_file.select("path", "modification_time", "_repeat").collect()
    good = sorted((r.modification_time, r.path) for r in listing if not r._repeat)
    order = spark.createDataFrame([(p, offset + i) for i, (_, p) in enumerate(good)], "path string, _order long")
    log = per_file.select(
        "path",
        F.lit(spec.table_id).cast("int").alias("table_id"),
        F.when(F.col("_repeat"), F.lit("failed")).otherwise(F.lit("loaded")).alias("outcome"),
        F.when(F.col("_repeat"), F.lit(None).cast("long")).otherwise(F.coalesce("rows_read", F.lit(0))).alias(
            "rows_read"
        ),
        F.when(F.col("_repeat"), F.lit("repeated key")).alias("error"),
    )
    staged = rows.join(F.broadcast(order), "path").withColumn("_stamp", stamp(load_ts, F.col("_order")))
    return Batch(staged, log, held)


def apply_batch(target: DataFrame, batch_rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply stamped batch rows to ``target`` by the spec's SCD type."""
    keys, data = list(spec.key_cols), spec.names
    if spec.scd_type == 1:
        rows = batch_rows.select(*data, "_order", POS_COL)
        return scd.scd1_apply_batches(target.select(*data), rows, keys, ["_order", POS_COL])
    if spec.scd_type == 2:
        rows = batch_rows.select(*data, "_stamp")
        return scd.merge_batches(target, rows, keys, list(spec.tracked_cols), "_stamp")
    raise LoadError(f"table {spec.table_id}: scd_type {spec.scd_type} cannot load")


@dataclass
class LoadResult:
    target: DataFrame | None
    log: DataFrame
    location: str | None


def load_table(
    files: DataFrame,
    spec: TableSpec,
    table_dir: str,
    load_ts,
    initial: DataFrame | None = None,
    multi_line: bool = True,
    on_duplicate: str = "error",
) -> LoadResult:
    """Load ``files`` (a listing routed to ``spec``) into the table at
    ``table_dir``: create it if missing (from ``initial`` or empty), skip
    files already applied, merge the rest, write one new load."""
    spark = files.sparkSession
    if not spec.valid:
        raise LoadError(f"table {spec.table_id}: invalid spec {spec.problems}")
    files = files.withColumn("file_id", file_id())
    existing = warehouse.read_table(spark, table_dir)
    applied = warehouse.applied_files(spark, table_dir)
    todo = files if applied is None else files.join(applied, "file_id", "left_anti")
    # An archive has an entry per member but takes one place in the order.
    landed = F.regexp_replace("file_id", r"\|[^|]*$", "")
    done = 0 if applied is None else applied.select(landed).distinct().count()
    batch = read_batch(todo, spec, load_ts, multi_line, offset=done, on_duplicate=on_duplicate)
    try:
        result = _merge(spark, spec, table_dir, batch, todo, existing, applied, initial)
        if applied is not None:
            result.log = result.log.unionByName(_skipped(files, applied, result.log, spec))
        return result
    finally:
        # Kept any longer, these rows would stand in for a file that is
        # overwritten and read again in the same session.
        batch.held.unpersist()


def _skipped(files: DataFrame, applied: DataFrame, log: DataFrame, spec: TableSpec) -> DataFrame:
    """Log rows of files that an earlier load applied, with what it read."""
    known = files.join(applied, "file_id").groupBy("path").agg(F.max("rows_read").alias("rows_read"))
    return known.join(log, "path", "left_anti").select(
        "path",
        F.lit(spec.table_id).cast("int").alias("table_id"),
        F.lit("loaded").alias("outcome"),
        "rows_read",
        F.lit(None).cast("string").alias("error"),
    )


def _merge(spark, spec, table_dir, batch, todo, existing, applied, initial) -> LoadResult:
    """Merge a batch into the table and write it as a new load."""
    log = cut(batch.log)
    start = existing if existing is not None else (initial if initial is not None else empty_target(spark, spec))
    loaded_ids = (
        todo.join(log.where(F.col("outcome") == "loaded").select("path", "rows_read"), "path")
        .select("file_id", "rows_read")
        .distinct()
    )
    if existing is not None and loaded_ids.isEmpty():
        return LoadResult(existing, log, warehouse.latest_load(spark, table_dir))
    result = apply_batch(start.select(*target_schema(spec).names), batch.rows, spec)
    ledger = loaded_ids if applied is None else applied.unionByName(loaded_ids)
    loc = warehouse.write_load(result, table_dir, ledger)
    return LoadResult(spark.read.parquet(f"{loc}/data"), log, loc)


def first_load(files: DataFrame, spec: TableSpec, table_dir: str, load_ts) -> DataFrame:
    """Create a missing target from one file: check its keys, then write its
    typed rows exactly once.  Fails on repeated keys or an existing table."""
    spark = files.sparkSession
    if warehouse.complete_loads(spark, table_dir):
        raise warehouse.TableExistsError(f"table already exists: {table_dir}")
    rows = read_delimited(files.withColumn("length", F.lit(None).cast("long")) if "length" not in files.columns else files, spec)
    rows = rows.persist()
    if files_with_repeats(rows, spec.key_cols).take(1):
        rows.unpersist()
        raise LoadError(f"table {spec.table_id}: repeated key in first batch")
    data = rows.select(*spec.names)
    if spec.scd_type == 2:
        data = scd.add_scd2_columns(data, load_ts)
    ids = files.select(file_id().alias("file_id")) if "length" in files.columns else None
    loc = warehouse.create_table(data, table_dir, ids)
    rows.unpersist()
    return spark.read.parquet(f"{loc}/data")


def back_out(files: DataFrame, spec: TableSpec, table_dir: str, load_ts, path: str, initial: DataFrame | None = None) -> DataFrame:
    """Rebuild a target as if the file ``path`` had never been loaded.

    All other files that the table has applied (all of ``files``, where it
    doesn't exist yet) are applied again to ``initial``, in the same order and
    with the stamps they had.  The new rows replace the table in one load.  Its
    ledger keeps the file, so later loads skip it, and ``backed_out`` beside the
    loads records it, so later rebuilds leave it out too.  A file that was never
    applied changes nothing."""
    spark = files.sparkSession
    files = files.withColumn("file_id", file_id())
    applied = warehouse.applied_files(spark, table_dir)
    if applied is not None:
        files = files.join(applied.select("file_id"), "file_id", "left_semi")
    batch = read_batch(files, spec, load_ts)
    try:
        loaded = cut(batch.log.where("outcome = 'loaded'").select("path", "rows_read").join(files.select("path", "file_id"), "path").distinct())
        record = f"{table_dir.rstrip('/')}/backed_out"
        # Recorded first: a rebuild that stops midway is finished by the next.
        warehouse.append_rows(loaded.where(F.col("path") == path).select("file_id"), record, f"run-{uuid.uuid4().hex}")
        gone = loaded.join(warehouse.read_rows(spark, record, "file_id string"), "file_id", "left_semi").select("path")
        start = initial if initial is not None else empty_target(spark, spec)
        rows = batch.rows.join(gone, "path", "left_anti")
        rebuilt = apply_batch(start.select(*target_schema(spec).names), rows, spec)
        ledger = loaded.select("file_id", "rows_read")
        loc = warehouse.write_load(rebuilt, table_dir, ledger if applied is None else applied.unionByName(ledger))
        return spark.read.parquet(f"{loc}/data")
    finally:
        batch.held.unpersist()
