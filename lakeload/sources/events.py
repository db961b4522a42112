"""Queue messages announcing landed files.

Two envelopes are accepted: the object-store notification (a ``Records``
array, one event per element) and the event-bus form (one ``detail``
object).  Bodies are parsed with ``from_json`` against one schema that
covers both, with a corrupt-record field, so a malformed message is
flagged on its own row and never blocks the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions.names import base_name, decode_object_key, extension, last_part

_OBJECT = T.StructType([T.StructField("key", T.StringType()), T.StructField("size", T.LongType())])
_BUCKET = T.StructType([T.StructField("name", T.StringType())])
_RECORD = T.StructType(
    [
        T.StructField("eventTime", T.StringType()),
        T.StructField("awsRegion", T.StringType()),
        T.StructField("userIdentity", T.StructType([T.StructField("principalId", T.StringType())])),
        T.StructField("s3", T.StructType([T.StructField("bucket", _BUCKET), T.StructField("object", _OBJECT)])),
    ]
)
BODY_SCHEMA = T.StructType(
    [
        T.StructField("Records", T.ArrayType(_RECORD)),
        T.StructField("time", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField(
            "detail",
            T.StructType(
                [
                    T.StructField("bucket", _BUCKET),
                    T.StructField("object", _OBJECT),
                    T.StructField("requester", T.StringType()),
                ]
            ),
        ),
        T.StructField("_corrupt", T.StringType()),
    ]
)

EVENT_COLS = ["message_id", "received_at", "bucket", "object_key", "size", "principal", "region", "event_time"]


def parse_body(body: Column) -> Column:
    return F.from_json(body, BODY_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})


def event_instant(text: Column) -> Column:
    """ISO-8601 UTC instant text as a timestamp at millisecond precision."""
    return F.date_trunc("millisecond", F.try_to_timestamp(text))


def with_parsed_body(messages: DataFrame, body_col: str = "body") -> DataFrame:
    """Deliveries with their body parsed once into ``_b``; the parsers below
    reuse it, so a job that needs both events and dead letters parses each
    body a single time."""
    if "_b" in messages.columns:
        return messages
    return messages.select("*", parse_body(F.col(body_col)).alias("_b"))


def _parsed(messages: DataFrame, body_col: str) -> DataFrame:
    return with_parsed_body(messages, body_col)


def _is_json(b: Column) -> Column:
    return b.isNotNull() & b["_corrupt"].isNull()


def parse_file_events(messages: DataFrame, body_col: str = "body") -> DataFrame:
    """One row per file event per delivery: message_id, received_at, bucket,
    object_key (as sent), size, principal, region, event_time.  Bodies that
    are not JSON or have neither envelope yield no row."""
    p = _parsed(messages, body_col)
    # A detail object becomes an array of one record, so both envelopes take
    # one scan.
    b = F.col("_b")
    detail = F.struct(
        b["time"].alias("eventTime"),
        b["region"].alias("awsRegion"),
        F.struct(b["detail"]["requester"].alias("principalId")).alias("userIdentity"),
        F.struct(b["detail"]["bucket"].alias("bucket"), b["detail"]["object"].alias("object")).alias("s3"),
    )
    records = F.coalesce(b["Records"], F.when(b["detail"].isNotNull(), F.array(detail)))
    # As a filter, the test would be moved ahead of the parser and parse again.
    records = F.when(_is_json(b), records)
    return p.select("message_id", "received_at", F.explode(records).alias("r")).select(
        "message_id",
        "received_at",
        F.col("r.s3.bucket.name").alias("bucket"),
        F.col("r.s3.object.key").alias("object_key"),
        F.col("r.s3.object.size").alias("size"),
        F.col("r.userIdentity.principalId").alias("principal"),
        F.col("r.awsRegion").alias("region"),
        event_instant(F.col("r.eventTime")).alias("event_time"),
    )


def malformed_messages(messages: DataFrame, body_col: str = "body", keep_body: bool = False) -> DataFrame:
    """Deliveries whose body is not JSON ('not_json') or is JSON with neither
    a Records array nor a detail object ('unknown_shape'), with the body
    itself when a dead-letter table is to keep it."""
    p = _parsed(messages, body_col)
    b = F.col("_b")
    reason = F.when(~_is_json(b), F.lit("not_json")).when(
        b["Records"].isNull() & b["detail"].isNull(), F.lit("unknown_shape")
    )
    body = [F.col(body_col).alias("body")] if keep_body else []
    return p.select("message_id", "received_at", reason.alias("reason"), *body).where(F.col("reason").isNotNull())


def file_attributes(events: DataFrame, decode: bool = True, key_col: str = "object_key") -> DataFrame:
    """Add key_path (URL-decoded key), file, file_ext and owner_acc."""
    key = decode_object_key(F.col(key_col)) if decode else F.col(key_col)
    out = events.withColumn("key_path", key)
    out = out.withColumn("file", base_name(F.col("key_path")))
    return out.withColumns(
        {
            "file_ext": extension(F.col("file")),
            "owner_acc": last_part(F.col("principal"), ":"),
        }
    )
