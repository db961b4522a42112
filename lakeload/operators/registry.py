"""The file registry: one row per file event in flight.

States: Registered (announced), Running (claimed by a run), Ready
(preprocessed), Failed (kept with its error) and Discarded (no pattern).
Loaded and discarded rows are purged.  Every operator maps a registry
DataFrame to a new one; the caller writes it once per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions.names import archive_name, day_folder, stamp14
from lakeload.sources.events import file_attributes, parse_file_events

REGISTRY_COLS = [
    "id",
    "owner_acc",
    "bucket",
    "region",
    "key_path",
    "file",
    "file_size",
    "file_ext",
    "created",
    "state",
    "job_id",
    "last_updated",
]
EVENT_KEY = ["bucket", "key_path", "created"]
STATES = ["Registered", "Running", "Ready", "Failed", "Discarded"]


def event_id() -> F.Column:
    """Registry id of a file event: md5 of bucket, key and event time, so a
    redelivered message maps to the id it had before."""
    return F.md5(
        F.concat_ws("|", F.col("bucket"), F.col("key_path"), F.date_format("created", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))
    )


def registered_events(registry: DataFrame) -> DataFrame:
    """Registered file events, as :func:`unregistered` looks them up: event
    times carry milliseconds or whole seconds only, while the stored time may
    have more digits, so each one is known at both precisions."""
    seconds, exact = (
        registry.select("bucket", "key_path", F.date_trunc(unit, F.col("created")).alias("created"), F.lit(unit == "second").alias("whole"))
        for unit in ("second", "millisecond")
    )
    return seconds.unionByName(exact).distinct()


def unregistered(events: DataFrame, known: DataFrame) -> DataFrame:
    """File events that are not among the ``known`` ones.  An event is known by
    a registered time in the same millisecond or, if its own time is a whole
    second, in the same second."""
    whole = F.col("created") == F.date_trunc("second", F.col("created"))
    return events.withColumn("whole", whole).join(known, [*EVENT_KEY, "whole"], "left_anti").drop("whole")


def new_registrations(messages: DataFrame, registry: DataFrame | None, job_id: str) -> DataFrame:
    """One registry row per distinct (bucket, key_path, created) announced
    by the messages and not yet in ``registry``; state Registered.
    Redeliveries collapse; owner, region and size come from one of the
    event's deliveries.  Events without bucket, key or time are left out."""
    ev = file_attributes(parse_file_events(messages)).withColumnRenamed("event_time", "created")
    ev = ev.where(F.col("bucket").isNotNull() & F.col("key_path").isNotNull() & F.col("created").isNotNull())
    grouped = ev.groupBy(*EVENT_KEY).agg(
        F.min(F.struct("owner_acc", "region", F.col("size").alias("file_size"))).alias("_any"),
    )
    if registry is not None:
        grouped = unregistered(grouped, registered_events(registry))
    return grouped.select(
        event_id().alias("id"),
        F.col("_any.owner_acc").alias("owner_acc"),
        "bucket",
        F.col("_any.region").alias("region"),
        "key_path",
        F.substring_index("key_path", "/", -1).alias("file"),
        F.col("_any.file_size").alias("file_size"),
        F.substring_index(F.substring_index("key_path", "/", -1), ".", -1).alias("file_ext"),
        "created",
        F.lit("Registered").alias("state"),
        F.lit(job_id).alias("job_id"),
        F.lit(None).cast("timestamp").alias("last_updated"),
    )


def register_files(registry: DataFrame, messages: DataFrame, job_id: str) -> DataFrame:
    """The registry plus a Registered row for each new file event.  New rows
    take integer ids above every id in use."""
    fresh = new_registrations(messages, registry, job_id)
    top = registry.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
    fresh = fresh.withColumn("id", F.lit(int(top) + 1) + F.monotonically_increasing_id())
    return registry.select(*REGISTRY_COLS).unionByName(fresh.select(*REGISTRY_COLS))


def select_batch(registry: DataFrame, limit: int, job_id: str, ts) -> DataFrame:
    """Claim up to ``limit`` Registered rows, oldest (created, id) first, as
    Running.  A top-k: each partition keeps its first ``limit`` rows."""
    claimed = registry.where(F.col("state") == "Registered").orderBy("created", "id").limit(limit)
    return claimed.withColumns(
        {"state": F.lit("Running"), "job_id": F.lit(job_id), "last_updated": F.lit(ts).cast("timestamp")}
    ).select(*REGISTRY_COLS)


def set_file_state(registry: DataFrame, updates: DataFrame, job_id: str, ts) -> DataFrame:
    """Apply (id, state) updates: the row takes the state, ``job_id`` and
    last_updated ``ts``.  Ids not in the registry add nothing."""
    u = updates.select("id", F.col("state").alias("_new")).dropDuplicates(["id"])
    j = registry.join(u, "id", "left")
    hit = F.col("_new").isNotNull()
    return j.select(
        *[
            F.when(hit, F.col("_new")).otherwise(F.col("state")).alias(c)
            if c == "state"
            else F.when(hit, F.lit(job_id)).otherwise(F.col("job_id")).alias(c)
            if c == "job_id"
            else F.when(hit, F.lit(ts).cast("timestamp")).otherwise(F.col("last_updated")).alias(c)
            if c == "last_updated"
            else F.col(c)
            for c in REGISTRY_COLS
        ]
    )


def purge_files(registry: DataFrame, done: DataFrame) -> DataFrame:
    """Drop loaded rows (ids in ``done``) and Discarded rows."""
    return registry.where(F.col("state") != "Discarded").join(done.select("id").distinct(), "id", "left_anti")


def registry_backlog(registry: DataFrame) -> DataFrame:
    """Rows per state, and whether a run is due: some Registered and none
    Running."""
    counts = registry.agg(*[F.count_if(F.col("state") == s).alias(s.lower()) for s in STATES])
    return counts.withColumn("work_due", (F.col("registered") > 0) & (F.col("running") == 0))


def duplicate_registrations(registry: DataFrame) -> DataFrame:
    """(bucket, key_path, created) held by more than one row, with the ids."""
    keyed = registry.where(F.col("bucket").isNotNull() & F.col("key_path").isNotNull() & F.col("created").isNotNull())
    return (
        keyed.groupBy(*EVENT_KEY)
        .agg(F.count("*").alias("n"), F.sort_array(F.collect_list("id")).alias("ids"))
        .where(F.col("n") > 1)
    )


def stale_running(registry: DataFrame, now, max_age_hours: float = 24.0) -> DataFrame:
    """Running rows last touched before ``now`` minus ``max_age_hours`` (or
    never), with their age in hours."""
    now_ts = F.lit(now).cast("timestamp")
    age = (F.unix_micros(now_ts) - F.unix_micros(F.col("last_updated"))) / F.lit(3.6e9)
    cutoff = F.timestamp_micros(F.unix_micros(now_ts) - F.lit(int(max_age_hours * 3600 * 1_000_000)))
    stale = (F.col("state") == "Running") & (F.col("last_updated").isNull() | (F.col("last_updated") < cutoff))
    return registry.where(stale).select("id", "key_path", "last_updated", age.alias("age_hours"))


def storage_layout(registry: DataFrame) -> DataFrame:
    """Archive folder name, date subfolder and 14-digit time of each row."""
    return registry.select(
        "id",
        stamp14(F.col("created")).alias("time"),
        archive_name(F.col("file")).alias("name"),
        day_folder(F.col("created")).alias("subfolder"),
    )


def registry_reconcile(landed: DataFrame, registry: DataFrame, root: str = "file:/lake/") -> DataFrame:
    """Keys landed but never registered ('unregistered') and registered file
    keys with nothing landed ('missing').  A landed key is its path after
    ``root``; folder keys (ending '/') are never missing."""
    lk = landed.select(F.expr(f"substr(path, {len(root) + 1})").alias("key")).where(
        F.col("path").startswith(root)
    ).distinct().withColumn("_landed", F.lit(True))
    rk = registry.groupBy(F.col("key_path").alias("key")).agg(F.count("*").alias("rows"))
    j = lk.join(rk, "key", "full")
    status = F.when(F.col("_landed") & F.col("rows").isNull(), F.lit("unregistered")).when(
        F.col("_landed").isNull() & ~F.col("key").endswith("/"), F.lit("missing")
    )
    return j.select("key", status.alias("status"), F.coalesce("rows", F.lit(0)).cast("long").alias("rows")).where(
        F.col("status").isNotNull()
    )


def state_history(log: DataFrame, registry: DataFrame, now, max_age_hours: float = 24.0) -> DataFrame:
    """Per registry id in the change log, its states and jobs in the order
    (changed_at, change_id), however the log is stored.

    ``claims`` counts the times a run took the file; more than one means that
    it flaps.  ``purged`` files are no longer in ``registry``; ``stuck`` ones
    are, and were left Running or Ready for over ``max_age_hours``.  One row
    holds all changes of its file, which is what an audit reads."""
    change = F.struct("changed_at", "change_id", "state", "job_id", "key_path")
    files = log.groupBy("registry_id").agg(F.sort_array(F.collect_list(change)).alias("c"), F.count_if(F.col("state") == "Running").alias("claims"))
    kept = registry.select(F.col("id").alias("registry_id"), F.lit(False).alias("purged")).distinct()
    last = F.element_at("c", -1)
    cutoff = F.timestamp_micros(F.unix_micros(F.lit(now).cast("timestamp")) - F.lit(int(max_age_hours * 3600 * 1_000_000)))
    waiting = last["state"].isin("Running", "Ready") & (last["changed_at"] < cutoff)
    purged = F.coalesce("purged", F.lit(True))
    return files.join(kept, "registry_id", "left").select(
        "registry_id",
        last["key_path"].alias("key_path"),
        F.col("c.state").alias("states"),
        F.col("c.job_id").alias("job_ids"),
        "claims",
        last["changed_at"].alias("last_changed"),
        purged.alias("purged"),
        F.coalesce(~purged & waiting, F.lit(False)).alias("stuck"),
    )
