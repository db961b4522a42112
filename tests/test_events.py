"""Queue messages: both envelopes, malformed bodies, key decoding."""

import json
from datetime import datetime

from lakeload.operators.registry import new_registrations
from lakeload.sources.events import file_attributes, malformed_messages, parse_file_events

MSG = "message_id string, received_at timestamp, receive_count int, body string"


def _record(key, t="2024-01-02T03:04:05.678Z", principal="AWS:X:y", size=5):
    return {
        "eventTime": t,
        "awsRegion": "r1",
        "userIdentity": {"principalId": principal},
        "s3": {"bucket": {"name": "b"}, "object": {"key": key, "size": size}},
    }


def _messages(spark):
    at = datetime(2024, 1, 2, 3, 5)
    # Message bodies made up for the test, including broken ones.
    rows = [
        ("m1", at, 1, json.dumps({"Records": [_record("land/a+b%2Bc%C3%A9.csv"), _record("land/100%.csv")]})),
        ("m2", at, 1, json.dumps({"detail-type": "Object Created", "time": "2024-01-02T03:04:06Z", "region": "r2",
                                  "detail": {"bucket": {"name": "b"}, "object": {"key": "land/x/a.tar.gz", "size": 7}, "requester": "R"}})),
        ("m3", at, 1, json.dumps({"Records": []})),
        ("m4", at, 1, json.dumps({"Service": "s", "Event": "TestEvent"})),
        ("m5", at, 1, '{"Records":[{"eventTime":'),
        ("m1", datetime(2024, 1, 2, 4, 0), 2, json.dumps({"Records": [_record("land/a+b%2Bc%C3%A9.csv"), _record("land/100%.csv")]})),
        ("m6", at, 1, json.dumps({"Records": [_record("land/README"), _record("land/d/")]})),
    ]
    return spark.createDataFrame(rows, MSG)


def test_parse_and_attributes(spark):
    ev = file_attributes(parse_file_events(_messages(spark)))
    got = sorted((r.message_id, r.key_path, r.file, r.file_ext, r.owner_acc) for r in ev.collect())
    assert got == sorted(
        [
            ("m1", "land/a b+cé.csv", "a b+cé.csv", "csv", "y"),
            ("m1", "land/100%.csv", "100%.csv", "csv", "y"),
            ("m1", "land/a b+cé.csv", "a b+cé.csv", "csv", "y"),
            ("m1", "land/100%.csv", "100%.csv", "csv", "y"),
            ("m2", "land/x/a.tar.gz", "a.tar.gz", "gz", "R"),
            ("m6", "land/README", "README", "README", "y"),
            ("m6", "land/d/", "", "", "y"),
        ]
    )
    times = {r.event_time for r in ev.where("message_id = 'm2'").collect()}
    assert times == {datetime(2024, 1, 2, 3, 4, 6)}


def test_malformed_flagged_one_by_one(spark):
    bad = sorted((r.message_id, r.reason) for r in malformed_messages(_messages(spark)).collect())
    assert bad == [("m4", "unknown_shape"), ("m5", "not_json")]


def test_registration_collapses_redeliveries(spark):
    # The registry keeps microseconds; events carry milliseconds.
    registry = spark.createDataFrame(
        [("b", "land/README", datetime(2024, 1, 2, 3, 4, 5, 678123))], "bucket string, key_path string, created timestamp"
    )
    fresh = new_registrations(_messages(spark), registry, "job-1").collect()
    keys = sorted(r.key_path for r in fresh)
    assert keys == ["land/100%.csv", "land/a b+cé.csv", "land/d/", "land/x/a.tar.gz"]
    assert {r.state for r in fresh} == {"Registered"} and {r.job_id for r in fresh} == {"job-1"}
    assert len({r.id for r in fresh}) == len(fresh)
