"""Incremental ingestion of landed files as they arrive.

The stream runs a micro-batch whenever the landing folder has changed.  It
lists the folder, leaves out the files in the stream's log, and ingests the
rest in (modification_time, path) order, so the targets equal those of an ordered
batch pass.  A run takes at most ``max_files``, or a few times the files loaded
before if that is more, since every load rewrites its targets.  A run is named after its
files: when a micro-batch is replayed after a stop, finished runs are in the log
and a half-finished one adds nothing twice.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeload.plans.ingest import GROWTH, Warehouse, in_batches, ingest_files, table_summary
from lakeload.plans.lake import DEFAULT_LOAD_TS, Lake
from lakeload.session import cut
from lakeload.sources import warehouse
from lakeload.sources.files import list_files
from lakeload.sources.folder_changes import folder_changes

LOG = "path string, modification_time timestamp, table_id int, outcome string, rows_read long"


def stream_log(lake: Lake, wh: Warehouse) -> DataFrame:
    """Every file the stream has ingested, with its outcome and run."""
    log = warehouse.read_rows(lake.spark, f"{wh.root}/stream_log", LOG)
    return log if log is not None else lake.spark.createDataFrame([], f"{LOG}, run_id string")


def start_stream_ingest(
    lake: Lake,
    wh: Warehouse,
    checkpoint: str,
    physical_root: str,
    alias: str,
    load_ts=DEFAULT_LOAD_TS,
    max_files: int = 1000,
    available_now: bool = True,
) -> StreamingQuery:
    """Ingest what lands under ``physical_root``, whose files are known in the
    lake under ``alias``.  With ``available_now`` the query ends once all files
    that are there have been taken."""
    root = physical_root.rstrip("/") + "/"
    if root.startswith("/"):
        root = "file:" + root

    def next_run() -> DataFrame:
        log = stream_log(lake, wh)
        listed = list_files(lake.spark, physical_root)
        listed = listed.withColumn("path", F.concat(F.lit(alias), F.expr(f"substr(location, {len(root) + 1})")))
        todo = listed.join(log, ["path", "modification_time"], "left_anti").select("path", "modification_time", "length", "location")
        size = max(max_files, GROWTH * log.count())
        return cut(in_batches(todo, size).where("batch = 0").drop("batch"))

    def run(batch: DataFrame, epoch_id: int) -> None:
        name = F.xxhash64("path", F.unix_micros("modification_time")).cast("decimal(38,0)")
        while (names := (files := next_run()).agg(F.count("*").alias("n"), F.sum(name).alias("digest")).first()).n:
            run_id = f"stream-{names.n}-{hashlib.sha256(str(names.digest).encode()).hexdigest()}"
            result = ingest_files(lake, files, wh, load_ts, run_id=run_id)
            outcomes = result.outcomes.join(files.select("path", "modification_time"), "path")
            warehouse.append_rows(outcomes.select("path", "modification_time", "table_id", "outcome", "rows_read"), f"{wh.root}/stream_log", run_id)

    changes = folder_changes(lake.spark, physical_root)
    q = changes.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="1 minute")
    return q.start()


def stream_summary(lake: Lake, wh: Warehouse) -> DataFrame:
    """Per target table after the stream: files loaded and failed, rows."""
    latest = stream_log(lake, wh).groupBy("path").agg(F.max_by(F.struct("table_id", "outcome"), "modification_time").alias("_o"))
    tables = {}
    for spec in lake.specs.values():
        folder = wh.table(spec)
        if warehouse.complete_loads(lake.spark, folder):
            tables[spec.table_nm] = folder
    return table_summary(lake, latest.select("path", "_o.table_id", "_o.outcome"), tables)
