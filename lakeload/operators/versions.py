"""Compare two versions of a table, and look up the version of a row that was
valid at a given time."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.session import cut

#: Repeats of one row that are given out from one array.
REPEATS = 10_000


def table_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows to remove from ``before`` (op 'delete') and to add to it
    ('insert') to get ``after``, repeats counted.

    Rows are equal when all columns are, NULL equal to NULL.  Both tables are
    counted together in one aggregation, which adds repeats up before the
    shuffle, so equal rows never gather."""
    cols = before.columns
    signed = before.withColumn("_n", F.lit(-1)).unionByName(after.select(*cols).withColumn("_n", F.lit(1)))
    surplus = signed.groupBy(*cols).agg(F.sum("_n").alias("_n")).where("_n != 0")
    op = F.when(F.col("_n") < 0, "delete").otherwise("insert").alias("op")
    # A row that is missing very often comes in several arrays.
    parts = surplus.select(op, *cols, F.abs("_n").alias("_n"), F.explode(F.expr(f"sequence(0, (abs(_n) - 1) div {REPEATS})")).alias("_part"))
    repeats = F.expr(f"sequence(1, least({REPEATS}, _n - _part * {REPEATS}))")
    return parts.select("op", *cols, F.explode(repeats).alias("_n")).drop("_n")


def version_at(
    rows: DataFrame,
    at: str,
    versions: DataFrame,
    key: str,
    order: Sequence[str],
    hot_share: float = 1e-4,
    slices: int = 256,
) -> DataFrame:
    """Every row with the version of its ``key`` that was valid at its time
    ``at``, as the struct column ``version`` (``effective_date`` and ``order``).

    A version is valid over [effective_date, end_date), open-ended without an
    end.  Of several, the latest effective_date wins, then the greatest values
    of ``order``, NULL lowest.  Rows without a valid version get NULL; none is
    lost or multiplied.

    A key with over ``hot_share`` of all rows (at most 1 / hot_share keys) has
    its time span cut into ``slices``, and is joined slice by slice."""
    # Written once, so that every row keeps its number.
    rows = cut(rows).withColumn("_row", F.monotonically_increasing_id())
    keys = rows.where(F.col(at).isNotNull()).groupBy(key).agg(F.count("*").alias("n"), F.min(at).alias("_from"), F.max(at).alias("_to"))
    keys = cut(keys.where(F.col(key).isNotNull()))
    least = hot_share * (keys.agg(F.sum("n")).first()[0] or 0)
    hot = F.broadcast(keys.where(F.col("n") > least).select(key, "_from", "_to"))

    def slice_of(time: Column) -> Column:
        first, span = F.unix_micros("_from"), F.unix_micros("_to") - F.unix_micros("_from") + 1
        share = (F.unix_micros(time) - first) / span
        return F.coalesce(F.greatest(F.lit(0), F.least(F.lit(slices - 1), F.floor(share * slices))), F.lit(0)).cast("int")

    left = rows.join(hot, key, "left").withColumn("_slice", slice_of(F.col(at))).drop("_from", "_to").alias("r")
    found = versions.where(F.col("effective_date").isNotNull()).select(key, "end_date", F.struct("effective_date", *order).alias("version"))
    start, end = F.col("version.effective_date"), F.coalesce("end_date", "_to")
    found = found.join(hot, key, "left").where(F.col("_to").isNull() | (start <= F.col("_to")) & (end >= F.col("_from")))
    found = found.withColumn("_slice", F.explode(F.sequence(slice_of(start), F.greatest(slice_of(start), slice_of(end))))).drop("_from", "_to").alias("v")
    time = F.col(f"r.{at}")
    valid = (F.col("v.version.effective_date") <= time) & (F.col("v.end_date").isNull() | (time < F.col("v.end_date")))
    same = (F.col(f"r.{key}") == F.col(f"v.{key}")) & (F.col("r._slice") == F.col("v._slice"))
    joined = left.join(found, same & valid, "left").select("r.*", "v.version")
    # Most rows have one version at most; overlapping ones are settled here.
    others = [c for c in rows.columns if c != "_row"]
    best = joined.groupBy("_row").agg(F.max("version").alias("version"), F.first(F.struct(*others)).alias("_r"))
    return best.select("_r.*", "version")
