"""Slowly changing dimension merges as DataFrame operators.

Targets are DataFrames in and DataFrames out; the caller writes the result
once.  Keys compare with '=', so a NULL key part never matches and such
rows are always inserted.  Tracked columns compare NULL-safely: NULL equals
NULL and differs from every value.

Type 2 rows carry ``effective_date``, ``end_date`` and ``is_current``; a
version is valid over [effective_date, end_date), open-ended while
end_date is NULL.  Closing and inserting use one instant, so no gap opens
between versions.

Closed versions never take part in a join: they pass through untouched, so
the shuffle of a merge is bounded by the current rows and the batch, not by
the length of history.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.functions.changes import any_differs, same_values

VALIDITY = ["effective_date", "end_date", "is_current"]


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value.cast("timestamp")
    return F.lit(value).cast("timestamp")


def _all_not_null(cols: Sequence[str], prefix: str = "") -> Column:
    return reduce(lambda a, b: a & b, [F.col(prefix + k).isNotNull() for k in cols], F.lit(True))


def _keys_equal(left: str, right: str, keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(f"{left}.{k}") == F.col(f"{right}.{k}") for k in keys])


def _data_cols(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in VALIDITY]


def add_scd2_columns(rows: DataFrame, load_ts) -> DataFrame:
    """Stamp batch rows as current versions starting at ``load_ts``."""
    return rows.withColumns(
        {
            "effective_date": _ts(load_ts),
            "end_date": F.lit(None).cast("timestamp"),
            "is_current": F.lit(True),
        }
    )


def current_rows(target: DataFrame) -> DataFrame:
    """Rows flagged current, data columns only, values unchanged."""
    return target.where(F.col("is_current")).select(*_data_cols(target))


def as_of(target: DataFrame, instant) -> DataFrame:
    """Rows valid at ``instant``: effective_date <= instant < end_date, with
    a NULL end_date open-ended whatever ``is_current`` says."""
    t = _ts(instant)
    valid = (F.col("effective_date") <= t) & (F.col("end_date").isNull() | (t < F.col("end_date")))
    return target.where(valid).select(*_data_cols(target))


def detect_changes(target: DataFrame, rows: DataFrame, keys: Sequence[str], tracked: Sequence[str]) -> DataFrame:
    """Batch rows paired with each current row of an equal non-NULL key that
    differs in a tracked column; the output holds the batch row's values."""
    cur = target.where(F.col("is_current")).select(*keys, *tracked)
    b, t = rows.alias("b"), cur.alias("t")
    changed = any_differs([F.col(f"b.{c}") for c in tracked], [F.col(f"t.{c}") for c in tracked])
    return b.join(t, _keys_equal("b", "t", keys) & changed, "inner").select("b.*")


def scd1_merge(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert: every target row of a matched key is replaced whole by the
    batch row, new keys are inserted, absent keys stay.  Batch rows with a
    NULL key part are always inserted.  The batch must not repeat a key.

    Target rows take the batch row through a left outer join, whose skewed
    target side adaptive execution can split; new keys come from an anti
    join against the target's distinct keys (pre-aggregated, so a key held
    by many target rows is one row there).  Rows with a NULL key part can
    never match, so they bypass both joins."""
    cols = list(target.columns)
    nonnull = _all_not_null(keys)
    batch = rows.select(*cols).where(nonnull)
    t = target.where(nonnull).alias("t")
    b = batch.withColumn("_in_b", F.lit(True)).alias("b")
    hit = F.col("b._in_b").isNotNull()
    replaced = t.join(b, _keys_equal("t", "b", keys), "left").select(
        *[F.when(hit, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in cols]
    )
    known = target.where(nonnull).select(*keys).distinct()
    inserted = batch.alias("n").join(known.alias("k"), _keys_equal("n", "k", keys), "left_anti")
    return (
        replaced.unionByName(inserted)
        .unionByName(target.where(~nonnull).select(*cols))
        .unionByName(rows.select(*cols).where(~nonnull))
    )


def _closed_and_current(target: DataFrame) -> tuple[DataFrame, DataFrame]:
    flag = F.col("is_current")
    return target.where(~flag | flag.isNull()), target.where(flag)


def scd2_expire(target: DataFrame, rows: DataFrame, keys: Sequence[str], tracked: Sequence[str], load_ts) -> DataFrame:
    """Close current rows whose key has a batch row differing in a tracked
    column: end_date = load_ts, is_current = false.  Nothing is inserted.
    Closed rows and current rows with a NULL key part bypass the join."""
    closed, cur = _closed_and_current(target)
    nonnull = _all_not_null(keys)
    cols = target.columns
    b = rows.where(nonnull).select(*keys, *[F.col(c).alias(f"_b_{c}") for c in tracked]).withColumn("_hit", F.lit(True))
    j = cur.where(nonnull).alias("t").join(b.alias("b"), _keys_equal("t", "b", keys), "left")
    change = F.col("b._hit").isNotNull() & any_differs(
        [F.col(f"t.{c}") for c in tracked], [F.col(f"b._b_{c}") for c in tracked]
    )
    out = []
    for c in cols:
        if c == "end_date":
            out.append(F.when(change, _ts(load_ts)).otherwise(F.col("t.end_date")).alias(c))
        elif c == "is_current":
            out.append(F.when(change, F.lit(False)).otherwise(F.col("t.is_current")).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    return closed.unionByName(cur.where(~nonnull)).unionByName(j.select(*out))


def scd2_insert(target: DataFrame, rows: DataFrame, keys: Sequence[str], load_ts) -> DataFrame:
    """Append, as current, batch rows whose key is NULL or has no current row
    in ``target``."""
    nonnull = _all_not_null(keys)
    cur_keys = target.where(F.col("is_current") & nonnull).select(*keys)
    fresh = rows.where(nonnull).alias("n").join(cur_keys.alias("k"), _keys_equal("n", "k", keys), "left_anti")
    data = _data_cols(target)
    fresh = fresh.select(*data).unionByName(rows.where(~nonnull).select(*data))
    return target.unionByName(add_scd2_columns(fresh, load_ts))


def scd2_merge(target: DataFrame, rows: DataFrame, keys: Sequence[str], tracked: Sequence[str], load_ts) -> DataFrame:
    """Expire then insert, in one plan and at one instant.

    A batch row is inserted when its key is NULL or no current row of that
    key survives, i.e. no current row has the same tracked values.  This is
    the join form of the merge; :func:`merge_batches` does the same work
    with one shuffle and no join."""
    expired = scd2_expire(target, rows, keys, tracked, load_ts)
    _, cur = _closed_and_current(target)
    nonnull = _all_not_null(keys)
    survivors = cur.where(nonnull).select(*keys, *[F.col(c).alias(f"_t_{c}") for c in tracked])
    fresh = rows.where(nonnull).alias("n").join(
        survivors.alias("s"),
        _keys_equal("n", "s", keys)
        & same_values([F.col(f"n.{c}") for c in tracked], [F.col(f"s._t_{c}") for c in tracked]),
        "left_anti",
    )
    data = _data_cols(target)
    fresh = fresh.select(*data).unionByName(rows.where(~nonnull).select(*data))
    return expired.unionByName(add_scd2_columns(fresh, load_ts))


def merge_batches(
    target: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    stamp_col: str = "_stamp",
) -> DataFrame:
    """Apply many batches to a type 2 target in one pass.

    ``rows`` holds the rows of every batch with the batch's instant in
    ``stamp_col``; a batch repeats no non-NULL key.  The result equals
    applying :func:`scd2_merge` batch by batch in stamp order.

    Per key, the current rows and the batch rows form one sequence, current
    rows first and batch rows by stamp, and one window pass decides
    everything.  After the first batch row, all current rows of a key share
    its tracked values, so a later batch row opens a version exactly when
    it differs from the previous batch row (``lag``).  A current row
    survives the first batch row when their tracked values are equal; the
    first batch row opens a version when no current row survives it.  A
    current row closes at the first batch row that differs from it: the
    first one, or else the first later version.

    Current rows with equal tracked values always close together, so they
    enter the window once per (key, tracked values); each current row then
    takes its group's close time through a left join on key and tracked
    values, whose skewed side adaptive execution can split.  The window of
    a key thus holds its distinct current values plus one row per batch,
    however many duplicate current rows it has.  Closed history and NULL
    keys bypass the shuffles."""
    data = _data_cols(target)
    cols = target.columns
    closed, cur = _closed_and_current(target)
    nonnull = _all_not_null(keys)
    no_ts = F.lit(None).cast("timestamp")
    # Current rows with equal tracked values close together, so the window
    # sees one row per (key, tracked values); each current row takes its
    # group's outcome afterwards.
    groups = cur.where(nonnull).select(*keys, *tracked).distinct()
    seq = groups.select(*keys, *tracked, no_ts.alias("_s"), F.lit(False).alias("_b")).unionByName(
        rows.where(nonnull).select(
            *keys, *tracked, F.col(stamp_col).cast("timestamp").alias("_s"), F.lit(True).alias("_b"),
            F.struct(*data).alias("_row"),
        ),
        allowMissingColumns=True,
    )
    w = Window.partitionBy(*keys).orderBy("_b", "_s")
    # No frame starts at the current row and runs to the end: Spark would go
    # through the rest of a key's batches for each of them.
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    tr = F.struct(*tracked)
    seq = seq.select(
        "*",
        F.first(F.when(F.col("_b"), F.struct(F.col("_s").alias("s"), tr.alias("t"))), ignorenulls=True)
        .over(whole)
        .alias("_b1"),
        F.sum(F.col("_b").cast("int")).over(upto).alias("_bn"),
        F.lag(tr).over(w).alias("_prev"),
    )
    later_new = (
        F.col("_b")
        & (F.col("_bn") > 1)
        & any_differs([F.col(c) for c in tracked], [F.col("_prev")[c] for c in tracked])
    )
    survives = (
        ~F.col("_b")
        & F.col("_b1").isNotNull()
        & same_values([F.col(c) for c in tracked], [F.col("_b1")["t"][c] for c in tracked])
    )
    seq = seq.withColumns({"_later_new": later_new, "_surv": survives})
    seq = seq.withColumns(
        {
            "_next": F.min(F.when(F.col("_later_new"), F.col("_s"))).over(Window.partitionBy(*keys)),
            "_any_surv": F.max(F.col("_surv").cast("int")).over(Window.partitionBy(*keys)),
        }
    )
    close_at = F.when(F.col("_b1").isNull(), no_ts).when(~F.col("_surv"), F.col("_b1")["s"]).otherwise(F.col("_next"))
    opened = F.col("_b") & (((F.col("_bn") == 1) & (F.col("_any_surv") == 0)) | F.col("_later_new"))
    # A version ends where the key's next one opens.
    new_rows = seq.where(opened).withColumn("_end", F.lead("_s").over(w)).select(
        "_row.*",
        F.col("_s").alias("effective_date"),
        F.col("_end").alias("end_date"),
        F.col("_end").isNull().alias("is_current"),
    )
    # Group rows carry no batch row; testing that keeps ``_row`` in this
    # branch's input, so both branches read the same shuffle.
    shut = seq.where(~F.col("_b") & F.col("_row").isNull() & close_at.isNotNull()).select(
        *keys, *[F.col(c).alias(f"_g_{c}") for c in tracked], close_at.alias("_close")
    )
    # Left join on the key and the tracked values (NULL-safe): the current
    # rows are the preserved side, which adaptive execution can split.
    match = _keys_equal("t", "g", keys)
    for c in tracked:
        match = match & F.col(f"t.{c}").eqNullSafe(F.col(f"g._g_{c}"))
    cur_out = cur.where(nonnull).alias("t").join(shut.alias("g"), match, "left").select(
        *[F.col(f"t.{c}").alias(c) for c in data],
        F.col("t.effective_date").alias("effective_date"),
        F.coalesce(F.col("g._close"), F.col("t.end_date")).alias("end_date"),
        F.when(F.col("g._close").isNotNull(), F.lit(False)).otherwise(F.col("t.is_current")).alias("is_current"),
    )
    out = cur_out.unionByName(new_rows.select(*cols))
    null_cur = cur.where(~nonnull)
    null_rows = rows.where(~nonnull).select(
        *data,
        F.col(stamp_col).cast("timestamp").alias("effective_date"),
        no_ts.alias("end_date"),
        F.lit(True).alias("is_current"),
    )
    return (
        closed.select(*cols)
        .unionByName(null_cur.select(*cols))
        .unionByName(out.select(*cols))
        .unionByName(null_rows.select(*cols))
    )


def latest_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per non-NULL key: its last row by ``order``; rows with a
    NULL key part all pass.  An aggregate with map-side partial results,
    so a hot key does not gather its rows in one task."""
    data = [c for c in rows.columns if c not in order]
    nonnull = _all_not_null(keys)
    agg = (
        rows.where(nonnull)
        .groupBy(*keys)
        .agg(F.max_by(F.struct(*data), F.struct(*order)).alias("_last"))
        .select("_last.*")
    )
    return agg.select(*data).unionByName(rows.where(~nonnull).select(*data))


def scd1_apply_batches(
    target: DataFrame, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Apply many batches to a type 1 target; equal to applying them one by
    one in ``order``.  Each key ends with its row from the last batch that
    has it; NULL-key rows of every batch are inserted."""
    batch = latest_per_key(rows, keys, order)
    return scd1_merge(target, batch, keys)
