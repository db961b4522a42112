"""Jobs over the delimited extracts of a lake's target tables.

Each job takes a :class:`Lake` (control tables plus a landing listing whose
files Spark can read) and returns a DataFrame.  Jobs that change a target
write it once, as a new complete load, and return what they wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.functions.changes import any_differs

from lakeload.operators import scd
from lakeload.operators.quality import bad_record_counts, duplicate_keys
from lakeload.operators.reports import approx_key_cardinality
from lakeload.operators.versions import table_changes, version_at
from lakeload.plans.lake import DEFAULT_LOAD_TS, Lake
from lakeload.plans.load import back_out, first_load, load_table, read_batch
from lakeload.session import cut
from lakeload.sources import warehouse
from lakeload.sources.delimited import CORRUPT_COL, POS_COL, files_with_repeats, read_delimited

FILM = 1
CAST = 2
CREW = 3
REVIEW = 4
GENRE = 5
PERSON = 6
RATING = 7


def typed_rows(lake: Lake, table_id: int) -> DataFrame:
    """path plus the spec's typed columns for every routed file."""
    spec = lake.spec(table_id)
    return lake.rows(table_id).select("path", *spec.names)


def first_clean_file(lake: Lake, table_id: int, *order) -> DataFrame:
    """The first routed file in ``order`` that repeats no non-NULL key.  Files
    are read one after the other until one is found, mostly the first."""
    spec, files = lake.spec(table_id), lake.files_for(table_id)
    for f in files.orderBy(*order).toLocalIterator():
        one = lake.spark.createDataFrame([f], files.schema)
        if files_with_repeats(read_delimited(one, spec), spec.key_cols).isEmpty():
            return one
    return files.limit(0)


def latest_clean_batch(lake: Lake, table_id: int) -> DataFrame:
    """Rows of the newest clean file by (modification_time, path)."""
    spec = lake.spec(table_id)
    newest = first_clean_file(lake, table_id, F.desc("modification_time"), F.desc("path"))
    return read_delimited(newest, spec).select(*spec.names)


def earliest_clean_file(lake: Lake, table_id: int) -> DataFrame:
    return first_clean_file(lake, table_id, "modification_time", "path")


def history(lake: Lake, name: str = "film") -> DataFrame:
    return lake.table(f"{name}_history")


# -- reading and checking -------------------------------------------------


def read_film_files(lake: Lake, table_id: int = FILM) -> DataFrame:
    return typed_rows(lake, table_id)


def film_duplicate_keys(lake: Lake, table_id: int = FILM) -> DataFrame:
    spec = lake.spec(table_id)
    return duplicate_keys(lake.rows(table_id), spec.key_cols)


def film_quarantine(lake: Lake, quarantine_dir: str | None = None, table_id: int = FILM) -> DataFrame:
    """Per file: records and non-conforming records; the bad records are
    written with their path to a quarantine table."""
    rows = lake.rows(table_id, keep_corrupt=True)
    bad = rows.where(F.col(CORRUPT_COL).isNotNull()).select("path", POS_COL, F.col(CORRUPT_COL).alias("record"))
    target = quarantine_dir or lake.work("quarantine")
    warehouse.write_load(bad, target)
    return bad_record_counts(rows, lake.files_for(table_id))


def film_dedup_keep_last(lake: Lake, table_id: int = FILM) -> DataFrame:
    """One row per non-NULL key, the last by (file time, path, position)."""
    spec = lake.spec(table_id)
    rows = lake.rows(table_id).select(*spec.names, "modification_time", "path", POS_COL)
    return scd.latest_per_key(rows, list(spec.key_cols), ["modification_time", "path", POS_COL])


# -- one batch against the existing film history --------------------------


def film_add_scd2_columns(lake: Lake, load_ts=DEFAULT_LOAD_TS) -> DataFrame:
    return scd.add_scd2_columns(latest_clean_batch(lake, FILM), load_ts)


def film_detect_changes(lake: Lake) -> DataFrame:
    spec = lake.spec(FILM)
    return scd.detect_changes(history(lake), latest_clean_batch(lake, FILM), spec.key_cols, spec.tracked_cols)


def film_scd1_merge(lake: Lake) -> DataFrame:
    spec = lake.spec(FILM)
    target = scd.current_rows(history(lake))
    return scd.scd1_merge(target, latest_clean_batch(lake, FILM), spec.key_cols)


def film_scd2_expire(lake: Lake, load_ts=DEFAULT_LOAD_TS) -> DataFrame:
    spec = lake.spec(FILM)
    return scd.scd2_expire(history(lake), latest_clean_batch(lake, FILM), spec.key_cols, spec.tracked_cols, load_ts)


def film_scd2_insert(lake: Lake, load_ts=DEFAULT_LOAD_TS) -> DataFrame:
    spec = lake.spec(FILM)
    batch = latest_clean_batch(lake, FILM)
    expired = scd.scd2_expire(history(lake), batch, spec.key_cols, spec.tracked_cols, load_ts)
    return scd.scd2_insert(expired, batch, spec.key_cols, load_ts)


def film_scd2_merge(lake: Lake, load_ts=DEFAULT_LOAD_TS, table_dir: str | None = None) -> DataFrame:
    """Apply the newest clean film file to the history in one write."""
    spec = lake.spec(FILM)
    # The one-pass merge with a single stamp: one shuffle, no join.
    batch = latest_clean_batch(lake, FILM).withColumn("_stamp", F.lit(load_ts).cast("timestamp"))
    merged = scd.merge_batches(history(lake), batch, list(spec.key_cols), list(spec.tracked_cols), "_stamp")
    loc = warehouse.write_load(merged, table_dir or lake.work("film"))
    return lake.spark.read.parquet(f"{loc}/data")


# -- many files -----------------------------------------------------------


def film_merge_batches(lake: Lake, load_ts=DEFAULT_LOAD_TS, table_dir: str | None = None) -> DataFrame:
    """Every clean film file in order, as type 2 changes, in one pass and
    one write, starting from the existing history."""
    spec = lake.spec(FILM)
    result = load_table(
        lake.files_for(FILM), spec, table_dir or lake.work("film"), load_ts, initial=history(lake)
    )
    return result.target


def film_change_feed(lake: Lake, load_ts=DEFAULT_LOAD_TS) -> DataFrame:
    """What a copy of the film history must remove and add after a load.

    A load leaves versions that ended before it as they are, so neither side
    reads them."""
    after = film_merge_batches(lake, load_ts)
    ended = F.col("end_date")
    touched = F.col("is_current") | F.col("is_current").isNull() | ended.isNull() | (ended >= F.lit(load_ts).cast("timestamp"))
    return table_changes(history(lake).select(*after.columns).where(touched), after.where(touched))


def film_without_extract(lake: Lake, path: str | None = None, load_ts=DEFAULT_LOAD_TS, table_dir: str | None = None) -> DataFrame:
    """The film history rebuilt without one wrongly delivered file; without a
    ``path``, the first file that a load applies."""
    if path is None:
        first = earliest_clean_file(lake, FILM).first()
        path = first.path if first else ""
    return back_out(lake.files_for(FILM), lake.spec(FILM), table_dir or lake.work("film"), load_ts, path, initial=history(lake))


def reviews_at_film_version(lake: Lake, load_ts=DEFAULT_LOAD_TS) -> DataFrame:
    """Every loaded review with the film version valid when it was written."""
    reviews = type1_table_load(lake, REVIEW, load_ts).select("review_id", "film_id", "rating", "reviewed_at")
    films = history(lake).withColumn("film_id", F.col("film_id").cast("string"))
    found = version_at(reviews, "reviewed_at", films, "film_id", ["status", "original_language"])
    v = F.col("version")
    return found.select(*reviews.columns, v["effective_date"].alias("version_from"), v["status"].alias("status"), v["original_language"].alias("original_language"))


def film_change_summary(lake: Lake, load_ts=DEFAULT_LOAD_TS, log_dir: str | None = None) -> DataFrame:
    """Per applied film file: rows that were new keys, changed, unchanged or
    NULL keys, judged against the target just before that file.

    Uses the same window facts as the one-pass merge: a later row of a key
    is a change exactly when it differs from the key's previous batch row;
    the first row is new when the key has no current row, a change when no
    current row has its tracked values, else unchanged."""
    spec = lake.spec(FILM)
    keys, tracked = list(spec.key_cols), list(spec.tracked_cols)
    batch = read_batch(lake.files_for(FILM), spec, load_ts)
    rows = batch.rows.select("path", *spec.names, "_stamp")
    summary = cut(change_counts(history(lake), rows, keys, tracked, batch.log.where("outcome = 'loaded'").select("path")))
    batch.held.unpersist()
    warehouse.append_rows(summary, log_dir or lake.work("load-log"), f"run-{uuid.uuid4().hex}")
    return summary


def change_counts(target: DataFrame, rows: DataFrame, keys, tracked, files: DataFrame) -> DataFrame:
    """Kinds of change per file; ``files`` (path) may hold some without rows."""
    nonnull = F.lit(True)
    for k in keys:
        nonnull = nonnull & F.col(k).isNotNull()
    w = Window.partitionBy(*keys).orderBy("_stamp")
    kr = rows.where(nonnull).select(
        "*", F.row_number().over(w).alias("_rn"), F.lag(F.struct(*tracked)).over(w).alias("_prev")
    )
    cur = target.where(F.col("is_current"))
    cur_keys = cur.select(*keys).distinct().withColumn("_has_cur", F.lit(True))
    diff_cols = cur.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in tracked])
    first = kr.where(F.col("_rn") == 1)
    f = first.alias("f")
    d = diff_cols.alias("d")
    cond = F.lit(True)
    for k in keys:
        cond = cond & (F.col(f"f.{k}") == F.col(f"d.{k}"))
    cond = cond & any_differs([F.col(f"f.{c}") for c in tracked], [F.col(f"d._t_{c}") for c in tracked])
    first_changed = f.join(d, cond, "left_semi").select("path", *keys).withColumn("_closes", F.lit(True))
    first_cls = (
        first.join(cur_keys, keys, "left")
        .join(first_changed, ["path", *keys], "left")
        .select(
            "path",
            F.when(F.col("_has_cur").isNull(), "new").when(F.col("_closes"), "changed").otherwise("unchanged").alias("kind"),
        )
    )
    later_cls = kr.where(F.col("_rn") > 1).select(
        "path",
        F.when(any_differs([F.col(c) for c in tracked], [F.col("_prev")[c] for c in tracked]), "changed")
        .otherwise("unchanged")
        .alias("kind"),
    )
    nulls = rows.where(~nonnull).select("path", F.lit("null").alias("kind"))
    allk = first_cls.unionByName(later_cls).unionByName(nulls)
    counts = allk.groupBy("path").agg(
        F.count_if(F.col("kind") == "new").alias("new_keys"),
        F.count_if(F.col("kind") == "changed").alias("changed"),
        F.count_if(F.col("kind") == "unchanged").alias("unchanged"),
        F.count_if(F.col("kind") == "null").alias("null_keys"),
    )
    out = files.distinct().join(counts, "path", "left").na.fill(0, ["new_keys", "changed", "unchanged", "null_keys"])
    return out.select(
        "path",
        (F.col("new_keys") + F.col("changed") + F.col("unchanged") + F.col("null_keys")).alias("rows"),
        "new_keys",
        "changed",
        "unchanged",
        "null_keys",
    )


def type1_table_load(lake: Lake, table_id: int, load_ts=DEFAULT_LOAD_TS, table_dir: str | None = None) -> DataFrame:
    """All clean files of a type 1 table, in order, into an empty target."""
    spec = lake.spec(table_id)
    result = load_table(lake.files_for(table_id), spec, table_dir or lake.work(spec.table_nm or "t"), load_ts)
    return result.target.select(*spec.names)


def person_history_backfill(lake: Lake, load_ts=DEFAULT_LOAD_TS, table_dir: str | None = None) -> DataFrame:
    spec = lake.spec(PERSON)
    result = load_table(lake.files_for(PERSON), spec, table_dir or lake.work("person"), load_ts)
    return result.target


def create_first_target(lake: Lake, table_id: int, load_ts=DEFAULT_LOAD_TS, table_dir: str | None = None) -> DataFrame:
    """Create a missing target from the earliest clean file of the table;
    a second create on the same folder fails and changes nothing."""
    spec = lake.spec(table_id)
    folder = table_dir or lake.work(spec.table_nm or "t")
    created = first_load(earliest_clean_file(lake, table_id), spec, folder, load_ts)
    try:
        first_load(earliest_clean_file(lake, table_id), spec, folder, load_ts)
    except warehouse.TableExistsError:
        pass
    else:
        raise RuntimeError("creating an existing target did not fail")
    return created


def first_file_load(lake: Lake, table_id: int, load_ts=DEFAULT_LOAD_TS, table_dir: str | None = None) -> DataFrame:
    """Create a missing target from the earliest landed file of the table:
    refuse the file when a key repeats, else write its rows once."""
    spec = lake.spec(table_id)
    folder = table_dir or lake.work(spec.table_nm or "t")
    first = lake.files_for(table_id).orderBy("modification_time", "path").limit(1)
    return first_load(first, spec, folder, load_ts)


def replay_safe_load(lake: Lake, table_id: int = REVIEW, load_ts=DEFAULT_LOAD_TS, stop_after: int = 1) -> DataFrame:
    """Load part of the files, then all of them, then all again, on one
    table folder: the ledger skips applied files, so the result equals one
    uninterrupted load."""
    spec = lake.spec(table_id)
    folder = lake.work(f"{spec.table_nm}-replay")
    files = lake.files_for(table_id)
    ordered = files.orderBy("modification_time", "path")
    first = ordered.limit(stop_after)
    load_table(first, spec, folder, load_ts)
    load_table(files, spec, folder, load_ts)
    result = load_table(files, spec, folder, load_ts)
    return result.target.select(*spec.names)


def key_cardinality(lake: Lake, table_ids: list[int]) -> DataFrame:
    """Estimated distinct keys and exact rows per table, over every routed
    file (failing ones included), to size merges before loading."""
    parts = None
    for tid in table_ids:
        spec = lake.spec(tid)
        part = approx_key_cardinality(lake.rows(tid), list(spec.key_cols), spec.table_nm)
        parts = part if parts is None else parts.unionByName(part)
    return parts
