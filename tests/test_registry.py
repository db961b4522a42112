"""Registry transitions and reports."""

import json
import random
from datetime import datetime, timedelta

from lakeload.operators import registry as reg
from lakeload.operators.quality import scd2_integrity
from lakeload.plans import lake_jobs

REG = "id bigint, owner_acc string, bucket string, region string, key_path string, file string, file_size bigint, file_ext string, created timestamp, state string, job_id string, last_updated timestamp"


def _registry(spark):
    d = datetime
    rows = [
        (1, "o", "b", None, "land/a.csv", "a.csv", 10, "csv", d(2026, 3, 2), "Registered", "j0", None),
        (2, "o", "b", "r", "land/b.csv", "b.csv", 20, "csv", d(2026, 3, 1), "Registered", "j0", None),
        (3, "o", "b", "r", "land/c.zip", "c.zip", 30, "zip", d(2026, 3, 1), "Running", "j0", d(2026, 5, 1)),
        (4, "o", "b", "r", "land/d.csv", "d.csv", 40, "csv", d(2026, 3, 3), "Ready", "j0", d(2026, 5, 31, 12)),
        (5, "o", "b", "r", "land/_e", "_e", 50, "_e", d(2026, 3, 4), "Discarded", "j0", d(2026, 5, 1)),
        (6, "o", "b", "r", "land/a.csv", "a.csv", 10, "csv", d(2026, 3, 2), "Registered", "j0", None),
        (7, "o", "b", "r", "land/f.csv", "f.csv", 10, "csv", d(2026, 3, 2), "Running", "j0", None),
    ]
    return spark.createDataFrame(rows, REG)


def test_select_batch_oldest_first(spark):
    claimed = reg.select_batch(_registry(spark), 2, "j1", "2026-06-01 00:00:00").collect()
    assert [(r.id, r.state, r.job_id) for r in claimed] == [(2, "Running", "j1"), (1, "Running", "j1")]


def test_state_changes_and_purge(spark):
    r = _registry(spark)
    ups = spark.createDataFrame([(3, "Ready"), (99, "Failed")], "id bigint, state string")
    out = {x.id: (x.state, x.job_id) for x in reg.set_file_state(r, ups, "j2", "2026-06-01 00:00:00").collect()}
    assert out[3] == ("Ready", "j2") and out[1] == ("Registered", "j0") and 99 not in out
    left = sorted(x.id for x in reg.purge_files(r, spark.createDataFrame([(4,)], "id bigint")).collect())
    assert left == [1, 2, 3, 6, 7]


def test_backlog_duplicates_stale_layout(spark):
    r = _registry(spark)
    b = reg.registry_backlog(r).first()
    assert (b.registered, b.running, b.ready, b.failed, b.discarded, b.work_due) == (3, 2, 1, 0, 1, False)
    dups = reg.duplicate_registrations(r).collect()
    assert [(x.key_path, x.n, x.ids) for x in dups] == [("land/a.csv", 2, [1, 6])]
    stale = sorted((x.id, x.age_hours) for x in reg.stale_running(r, "2026-06-01 00:00:00", 24).collect())
    assert stale == [(3, 744.0), (7, None)]
    lay = {x.id: (x.time, x.name, x.subfolder) for x in reg.storage_layout(r).collect()}
    assert lay[1] == ("20260302000000", "a", "2026/03/02") and lay[5][1] == "dates"


def test_integrity_counts(spark):
    d = datetime
    h = spark.createDataFrame(
        [
            (1, d(2024, 1, 1), d(2024, 2, 1), False),
            (1, d(2024, 2, 1), None, True),
            (2, d(2024, 1, 1), d(2024, 1, 15), False),
            (2, d(2024, 2, 1), None, True),
            (2, d(2024, 2, 1), None, True),
            (3, d(2024, 1, 1), None, True),
            (3, d(2024, 2, 1), None, True),
            (None, d(2024, 1, 1), None, True),
        ],
        "film_id bigint, effective_date timestamp, end_date timestamp, is_current boolean",
    )
    got = sorted(tuple(x) for x in scd2_integrity(h, ["film_id"]).collect())
    assert got == [(2, 2, 1, 1, 0, 1), (3, 2, 0, 2, 1, 0)]


def test_integrity_does_not_depend_on_buckets(spark, data_dir):
    h = spark.read.parquet(f"{data_dir}/sf0.01/film_history.parquet")
    fine = sorted(tuple(x) for x in scd2_integrity(h, ["film_id"], bucket_seconds=1).collect())
    coarse = sorted(tuple(x) for x in scd2_integrity(h, ["film_id"], bucket_seconds=10**9).collect())
    assert fine == coarse and len(fine) > 0


def _message(n, key, time):
    record = {"eventTime": time, "s3": {"bucket": {"name": "b"}, "object": {"key": key, "size": 1}}}
    return f"m{n}", datetime(2026, 3, 2), 1, json.dumps({"Records": [record]})


def test_events_match_registered_times_of_either_precision(spark, tmp_dir):
    # Made-up events: the registry stores a whole second as 7.25 s and so on.
    second = datetime(2026, 3, 2, 0, 0, 7)
    registry = [(n, "o", "b", None, key, key, 1, "", second + timedelta(microseconds=us), "Registered", "j", None) for n, key, us in
                [(1, "a", 250_000), (2, "b", 250_400), (3, "c", 0), (4, "d", 250_400)]]
    events = [("a", "07.000Z"), ("b", "07.250Z"), ("c", "07.001Z"), ("d", "07.251Z"), ("a", "08.000Z"), ("e", "07Z")]
    messages = [_message(n, key, f"2026-03-02T00:00:{time}") for n, (key, time) in enumerate(events)]
    spark.createDataFrame(registry, REG).write.parquet(f"{tmp_dir}/file_registry.parquet")
    spark.createDataFrame(messages, "message_id string, received_at timestamp, receive_count int, body string").write.parquet(
        f"{tmp_dir}/file_messages.parquet"
    )
    added = lake_jobs.register_messages(spark, tmp_dir, registry_dir=f"{tmp_dir}/additions").collect()
    assert sorted((r.key_path, r.created.second, r.created.microsecond) for r in added) == [
        ("a", 8, 0), ("c", 7, 1000), ("d", 7, 251_000), ("e", 7, 0)
    ]
    assert lake_jobs.register_messages(spark, tmp_dir, registry_dir=f"{tmp_dir}/additions").count() == 0


def test_state_history_of_shuffled_changes(spark):
    start, changes = datetime(2026, 5, 1), []
    story = {1: ["Registered", "Running", "Failed", "Registered", "Running"], 3: ["Registered", "Running"], 4: ["Ready"], 50: ["Registered"]}
    for i, states in story.items():
        # Two changes in a row share their time; the number then decides.
        changes += [(100 * i + n, i, f"land/{i}-{n}", s, f"j{n}", start + timedelta(days=n // 2)) for n, s in enumerate(states)]
    random.Random(2).shuffle(changes)
    log = spark.createDataFrame(changes, "change_id bigint, registry_id bigint, key_path string, state string, job_id string, changed_at timestamp")
    got = {r.registry_id: r for r in reg.state_history(log, _registry(spark), start + timedelta(days=2), 24).collect()}
    assert {i: r.states for i, r in got.items()} == story
    assert got[1].job_ids == ["j0", "j1", "j2", "j3", "j4"] and got[1].key_path == "land/1-4"
    assert [(got[i].claims, got[i].purged, got[i].stuck) for i in (1, 3, 4, 50)] == [(2, False, False), (1, False, True), (0, False, True), (0, True, False)]


def test_registration_keeps_no_bodies_in_memory(spark, tmp_dir, monkeypatch):
    _registry(spark).write.parquet(f"{tmp_dir}/file_registry.parquet")
    # A made-up delivery and a broken one.
    body = json.dumps({"time": "2026-03-01T00:00:00Z", "detail": {"bucket": {"name": "b"}, "object": {"key": "land/n.csv", "size": 1}}})
    rows = [("m1", datetime(2026, 3, 1), 1, body), ("m2", datetime(2026, 3, 1), 1, "{")]
    spark.createDataFrame(rows, "message_id string, received_at timestamp, receive_count int, body string").write.parquet(f"{tmp_dir}/file_messages.parquet")
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda *_: 1 / 0)
    assert [r.key_path for r in lake_jobs.register_messages(spark, tmp_dir).collect()] == ["land/n.csv"]
