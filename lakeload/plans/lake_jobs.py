"""Jobs of (spark, tables_dir) over a lake's tables: queue messages, the
registry, control tables, the landing listing and type 2 histories.

Each reads the tables it needs from ``tables_dir`` and returns a
DataFrame; jobs that the process keeps a table for (dead letters, the
registry, the archive) also write it under the session's work folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.operators import registry as reg
from lakeload.operators import reports, routing, scd
from lakeload.operators.archive import archive_files
from lakeload.operators.quality import scd2_integrity
from lakeload.plans.lake import DEFAULT_JOB_ID, DEFAULT_LOAD_TS, LAKE_ROOT, Lake
from lakeload.session import cut
from lakeload.sources import control, events, warehouse

DEFAULT_NOW = "2026-06-01 00:00:00"
DEFAULT_AS_OF = "2025-06-01 00:00:00"
FILM_KEY = ["film_id"]


# -- control tables -------------------------------------------------------


def table_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = Lake(spark, tables_dir)
    return control.table_specs(lake.entity, lake.attribute)


def validate_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = Lake(spark, tables_dir)
    return control.validate_specs(lake.entity, lake.attribute)


# -- queue messages -------------------------------------------------------


def parse_file_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.parse_file_events(Lake(spark, tables_dir).messages)


def malformed_messages(spark: SparkSession, tables_dir: str, dead_letter_dir: str | None = None) -> DataFrame:
    """Flag unusable deliveries and keep them in a dead-letter table."""
    lake = Lake(spark, tables_dir)
    bad = events.malformed_messages(lake.messages, keep_body=True)
    loc = warehouse.write_load(bad, dead_letter_dir or lake.work("dead-letter"))
    return spark.read.parquet(f"{loc}/data").select("message_id", "received_at", "reason")


def file_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev = events.file_attributes(parse_file_events(spark, tables_dir))
    return ev.select("message_id", "object_key", "key_path", "file", "file_ext", "owner_acc")


def delivery_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.delivery_lag(Lake(spark, tables_dir).messages)


def hot_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hot_keys(Lake(spark, tables_dir).messages)


# -- registry -------------------------------------------------------------


def register_messages(
    spark: SparkSession, tables_dir: str, job_id: str = DEFAULT_JOB_ID, registry_dir: str | None = None
) -> DataFrame:
    """New registry rows for every distinct file event not yet registered,
    appended to the additions kept in ``registry_dir``, so a second run there
    adds nothing; malformed deliveries go to dead letters.  Both read the
    deliveries themselves: bodies kept in memory take many times their size."""
    lake = Lake(spark, tables_dir)
    folder, run_id = registry_dir or lake.work("registry-additions"), f"run-{uuid.uuid4().hex}"
    known = lake.table("file_registry").select(*reg.EVENT_KEY)
    added = warehouse.read_rows(spark, folder)
    if added is not None:
        known = known.unionByName(added.select(*reg.EVENT_KEY))
    warehouse.append_rows(reg.new_registrations(lake.messages, known, job_id), folder, run_id)
    warehouse.write_load(events.malformed_messages(lake.messages), lake.work("dead-letter"))
    return warehouse.read_rows(spark, folder).where(F.col("run_id") == run_id).select(*reg.REGISTRY_COLS)


def register_files(
    spark: SparkSession, tables_dir: str, job_id: str = DEFAULT_JOB_ID, registry_dir: str | None = None
) -> DataFrame:
    """The registry with new file events appended as Registered, written as
    a new registry load; running it again on that load adds nothing."""
    lake = Lake(spark, tables_dir)
    folder = registry_dir or lake.work("registry")
    current = warehouse.read_table(spark, folder)
    if current is None:
        current = lake.table("file_registry")
    updated = reg.register_files(current, lake.messages, job_id)
    loc = warehouse.write_load(updated, folder)
    return spark.read.parquet(f"{loc}/data").select("bucket", "key_path", "created", "state", "job_id")


def select_batch(
    spark: SparkSession,
    tables_dir: str,
    limit: int = 100,
    job_id: str = DEFAULT_JOB_ID,
    ts=DEFAULT_LOAD_TS,
    registry_dir: str | None = None,
) -> DataFrame:
    """Claim the next batch and write the claimed state back."""
    lake = Lake(spark, tables_dir)
    registry = lake.table("file_registry")
    claimed = cut(reg.select_batch(registry, limit, job_id, ts))
    updated = reg.set_file_state(registry, claimed.select("id", "state"), job_id, ts)
    warehouse.write_load(updated, registry_dir or lake.work("registry"))
    return claimed


def registry_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reg.registry_backlog(Lake(spark, tables_dir).table("file_registry"))


def duplicate_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reg.duplicate_registrations(Lake(spark, tables_dir).table("file_registry"))


def stale_running(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, max_age_hours: float = 24.0) -> DataFrame:
    return reg.stale_running(Lake(spark, tables_dir).table("file_registry"), now, max_age_hours)


def storage_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reg.storage_layout(Lake(spark, tables_dir).table("file_registry"))


def registry_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = Lake(spark, tables_dir)
    return reg.registry_reconcile(lake.landing, lake.table("file_registry"), LAKE_ROOT)


def file_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.file_size_quantiles(Lake(spark, tables_dir).table("file_registry"))


def registry_state_history(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, max_age_hours: float = 24.0) -> DataFrame:
    lake = Lake(spark, tables_dir)
    return reg.state_history(lake.table("registry_log"), lake.table("file_registry"), now, max_age_hours)


# -- landing listing ------------------------------------------------------


def route_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = Lake(spark, tables_dir)
    return lake.routed.select("path", "file_name", "table_id", "table_nm", "preproc", "n_matches")


def discard_unmatched(
    spark: SparkSession, tables_dir: str, archive_dir: str | None = None, registry_dir: str | None = None
) -> DataFrame:
    """Files no pattern routes: archived, and their registry rows marked
    Discarded (the purge then drops them)."""
    lake = Lake(spark, tables_dir)
    discarded = cut(routing.discard_unmatched(lake.landing, lake.entity))
    originals = routing.route_files(lake.contents, lake.entity).where("table_id IS NULL")
    archive_files(originals, archive_dir or lake.work("archive")).count()
    registry = lake.table("file_registry")
    keys = discarded.select(F.expr(f"substr(path, {len(LAKE_ROOT) + 1})").alias("key_path"))
    hits = registry.join(keys, "key_path", "left_semi").select("id", F.lit("Discarded").alias("state"))
    updated = reg.set_file_state(registry, hits, DEFAULT_JOB_ID, DEFAULT_LOAD_TS)
    warehouse.write_load(updated, registry_dir or lake.work("registry"))
    return discarded


def pattern_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = Lake(spark, tables_dir)
    return routing.pattern_overlaps(lake.landing, lake.entity)


def landing_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = Lake(spark, tables_dir)
    return reports.landing_volume(lake.landing, lake.entity)


def archive_landed(spark: SparkSession, tables_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Archive every landed file and return the manifest."""
    lake = Lake(spark, tables_dir)
    return archive_files(lake.contents, archive_dir or lake.work("archive"))


# -- type 2 history -------------------------------------------------------


def scd2_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scd.current_rows(Lake(spark, tables_dir).table("film_history"))


def scd2_as_of(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return scd.as_of(Lake(spark, tables_dir).table("film_history"), as_of)


def scd2_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scd2_integrity(Lake(spark, tables_dir).table("film_history"), FILM_KEY)


def pattern_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = Lake(spark, tables_dir)
    return routing.pattern_coverage(lake.landing, lake.entity)
