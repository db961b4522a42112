"""Aggregate reports over messages, the registry, landed files and load logs.

All are single ``groupBy`` aggregations with map-side partial results, so a
hot key (a feed overwritten in place, a common extension) is combined
before the shuffle instead of gathering its rows in one task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.operators.routing import route_files
from lakeload.sources.events import file_attributes, parse_file_events


def delivery_lag(messages: DataFrame) -> DataFrame:
    """Per UTC day of event time, first deliveries: events, those received
    more than an hour late, and the largest lag in seconds."""
    ev = parse_file_events(messages.where(F.col("receive_count") == 1)).where(F.col("event_time").isNotNull())
    lag_us = F.unix_micros("received_at") - F.unix_micros("event_time")
    return ev.groupBy(F.to_date("event_time").alias("day")).agg(
        F.count("*").alias("events"),
        F.count_if(lag_us > F.lit(3_600_000_000)).alias("late"),
        (F.max(lag_us) / F.lit(1e6)).alias("max_lag_seconds"),
    )


def distinct_events(messages: DataFrame) -> DataFrame:
    """Distinct (bucket, key_path, event_time): redeliveries count once."""
    ev = file_attributes(parse_file_events(messages))
    return ev.select("bucket", "key_path", "event_time").distinct()


def hot_keys(messages: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` object keys by distinct file events (ties by key_path)."""
    per_key = distinct_events(messages).groupBy("bucket", "key_path").agg(F.count("*").alias("events"))
    best = per_key.orderBy(F.desc("events"), "key_path", "bucket").limit(top)
    w = Window.orderBy(F.desc("events"), "key_path", "bucket")
    return best.select(F.row_number().over(w).alias("rank"), "bucket", "key_path", "events")


def landing_volume(files: DataFrame, entity: DataFrame) -> DataFrame:
    """Files and bytes landed per UTC day and routed table ('unrouted')."""
    routed = route_files(files, entity)
    return routed.groupBy(
        F.to_date("modification_time").alias("day"), F.when(F.col("table_id").isNull(), "unrouted").otherwise(F.col("table_nm")).alias("table_nm")
    ).agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))


def file_size_quantiles(registry: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per extension: files, approximate median and 95th percentile (rank
    error at most 1/accuracy of the group), and the exact maximum."""
    sized = registry.where(F.col("file_size").isNotNull())
    q = F.percentile_approx("file_size", [0.5, 0.95], accuracy)
    return sized.groupBy("file_ext").agg(
        F.count("*").alias("files"),
        q.alias("_q"),
        F.max("file_size").alias("max_size"),
    ).select(
        "file_ext",
        "files",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p95"),
        "max_size",
    )


def approx_key_cardinality(rows: DataFrame, keys: Sequence[str], table_nm: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL keys (HyperLogLog++) and exact rows."""
    key = F.struct(*keys) if len(keys) > 1 else F.col(keys[0])
    nonnull = F.lit(True)
    for k in keys:
        nonnull = nonnull & F.col(k).isNotNull()
    return rows.agg(
        F.approx_count_distinct(F.when(nonnull, key), rsd).cast("double").alias("approx_keys"),
        F.count("*").alias("rows"),
    ).select(F.lit(table_nm).alias("table_nm"), "approx_keys", "rows")


def load_report(outcomes: DataFrame, entity: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per (table_nm, outcome) of one run, or of each that ``by`` tells apart:
    files, landed bytes, rows read."""
    names = F.broadcast(entity.select(F.col("table_id").cast("int").alias("table_id"), "table_nm"))
    j = outcomes.join(names, "table_id", "left")
    return j.groupBy(*by, "table_nm", "outcome").agg(
        F.count("*").alias("files"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("long").alias("bytes"),
        F.coalesce(F.sum("rows_read"), F.lit(0)).cast("long").alias("rows"),
    )
