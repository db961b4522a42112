"""Checks over batches and type 2 histories."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.sources.delimited import CORRUPT_COL, repeated_keys


def duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(path, keys..., n) for keys repeated within one file; the condition
    under which a merge must refuse that file.  NULL key parts are ignored."""
    return repeated_keys(rows, keys)


def bad_record_counts(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Per file: data records and records that do not conform to the spec
    (wrong field count or an invalid value).  Files with no record give 0."""
    counts = rows.groupBy("path").agg(
        F.count("*").alias("records"), F.count(F.col(CORRUPT_COL)).alias("bad_records")
    )
    return (
        files.select("path")
        .join(counts, "path", "left")
        .select("path", F.coalesce("records", F.lit(0)).alias("records"), F.coalesce("bad_records", F.lit(0)).alias("bad_records"))
    )


def scd2_integrity(history: DataFrame, keys: Sequence[str], bucket_seconds: int = 86_400) -> DataFrame:
    """Audit a type 2 history per key over its distinct rows: versions,
    stored repeats, current rows, pairs of versions whose validity
    intervals intersect, and gaps between neighbouring versions.  Keys
    with exactly one current row and nothing else wrong give no row.

    Ordered facts (gaps, overlaps) are computed per key and time bucket of
    ``bucket_seconds``, so even a key holding most of the history spreads
    over many tasks; only one summary row per key and bucket carries state
    across buckets (the previous version's end, the count of open
    versions).  Overlapping pairs are counted with a sweep over interval
    starts and ends (how many versions are open when another starts), so
    no pairs are formed."""
    keys = list(keys)
    nonnull = F.lit(True)
    for k in keys:
        nonnull = nonnull & F.col(k).isNotNull()
    h = history.where(nonnull)
    stored = h.groupBy(*keys).agg(F.count("*").alias("_stored"))
    distinct = h.distinct()
    base = distinct.groupBy(*keys).agg(
        F.count("*").alias("versions"),
        F.count_if(F.coalesce(F.col("is_current"), F.lit(False))).alias("current_rows"),
    )
    width = F.lit(int(bucket_seconds) * 1_000_000)

    def bucket(ts):
        return F.floor(F.unix_micros(ts) / width)

    # Gaps: neighbours in (effective_date, end_date NULLS LAST) order.
    v = distinct.select(*keys, F.col("effective_date").alias("_s"), F.col("end_date").alias("_e")).withColumn(
        "_g", bucket(F.col("_s"))
    )
    within = Window.partitionBy(*keys, "_g").orderBy("_s", F.col("_e").asc_nulls_last())
    local_gaps = (
        v.select(*keys, "_s", F.lag("_e").over(within).alias("_pe"))
        .groupBy(*keys)
        .agg(F.count_if(F.col("_pe") < F.col("_s")).alias("_lg"))
    )
    last_key = F.struct(F.col("_s"), F.coalesce(F.unix_micros("_e"), F.lit(2**63 - 1)))
    per_bucket = v.groupBy(*keys, "_g").agg(
        F.min("_s").alias("_first"), F.max_by(F.col("_e"), last_key).alias("_last_e")
    )
    across = Window.partitionBy(*keys).orderBy("_g")
    edge_gaps = (
        per_bucket.select(*keys, "_first", F.lag("_last_e").over(across).alias("_pe"))
        .groupBy(*keys)
        .agg(F.count_if(F.col("_pe") < F.col("_first")).alias("_eg"))
    )
    # Overlaps: non-empty intervals [s, e) with NULL e open-ended.  Ends sort
    # before starts at the same instant, since [a, t) and [t, b) are disjoint.
    live = distinct.where(F.col("end_date").isNull() | (F.col("end_date") > F.col("effective_date")))
    events = live.select(*keys, F.col("effective_date").alias("_t"), F.lit(1).alias("_d")).unionByName(
        live.where(F.col("end_date").isNotNull()).select(*keys, F.col("end_date").alias("_t"), F.lit(-1).alias("_d"))
    ).withColumn("_g", bucket(F.col("_t")))
    before = Window.partitionBy(*keys, "_g").orderBy("_t", "_d").rowsBetween(Window.unboundedPreceding, -1)
    opened = events.select(*keys, "_g", "_d", F.coalesce(F.sum("_d").over(before), F.lit(0)).alias("_open"))
    totals = events.groupBy(*keys, "_g").agg(F.sum("_d").alias("_tot"))
    earlier = Window.partitionBy(*keys).orderBy("_g").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, "_g", F.coalesce(F.sum("_tot").over(earlier), F.lit(0)).alias("_carry"))
    overlaps = (
        opened.where(F.col("_d") == 1)
        .join(carry, [*keys, "_g"])
        .groupBy(*keys)
        .agg(F.sum(F.col("_open") + F.col("_carry")).cast("long").alias("overlaps"))
    )
    out = (
        base.join(stored, keys)
        .join(local_gaps, keys, "left")
        .join(edge_gaps, keys, "left")
        .join(overlaps, keys, "left")
        .select(
            *keys,
            F.col("versions").cast("long"),
            (F.col("_stored") - F.col("versions")).cast("long").alias("repeats"),
            F.col("current_rows").cast("long"),
            F.coalesce("overlaps", F.lit(0)).cast("long").alias("overlaps"),
            (F.coalesce("_lg", F.lit(0)) + F.coalesce("_eg", F.lit(0))).cast("long").alias("gaps"),
        )
    )
    return out.where(
        (F.col("current_rows") != 1) | (F.col("repeats") > 0) | (F.col("overlaps") > 0) | (F.col("gaps") > 0)
    )
