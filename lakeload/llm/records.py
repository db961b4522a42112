"""Tokenised documents as length-delimited binary record files.

A record is: payload length (8 bytes), masked checksum of those 8 bytes (4),
payload, masked checksum of the payload (4), all little-endian.  The checksum
is CRC-32, rotated right by 15 bits plus a constant, so that a payload that
itself holds checksums stays distinguishable.  The payload is the document id
(8 bytes) and the token ids (2 or 4 bytes each).  Beside each ``.rec`` file
an ``.idx`` file holds every record's offset (8 bytes each), so a loader can
read records in shuffled order with one seek each.

Files follow ascending document id.  Null texts are empty ones and null ids
come first, written as -2**63.  Repeated ids are kept, each as its own record.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from lakeload.llm.common import table, text_of
from lakeload.llm.encoding import encoder_of
from lakeload.session import work_dir
from lakeload.sources.files import split_uri

NO_ID = -(1 << 63)
_MANIFEST = pa.schema([("shard", pa.int64()), ("records", pa.int64()), ("ids", pa.int64()), ("width", pa.int32())])


def masked(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    size = struct.pack("<Q", len(payload))
    return b"".join((size, struct.pack("<I", masked(size)), payload, struct.pack("<I", masked(payload))))


def unframe(data: memoryview, at: int) -> tuple[memoryview, int]:
    """The payload of the record at an offset, and the next record's offset."""
    size = bytes(data[at : at + 8])
    (length,) = struct.unpack("<Q", size)
    end = at + 12 + length
    if len(data) < end + 4 or struct.unpack("<I", data[at + 8 : at + 12])[0] != masked(size):
        raise ValueError(f"damaged record length at offset {at}")
    payload = data[at + 12 : end]
    if struct.unpack("<I", data[end : end + 4])[0] != masked(payload):
        raise ValueError(f"damaged record at offset {at}")
    return payload, end + 4


def _writer(folder: str, spec, end_id: int | None):
    def write(batches):
        encoder = encoder_of(spec.value)
        end = b"" if end_id is None else np.array([end_id], encoder.dtype).tobytes()
        fs, base = split_uri(folder)
        fs.create_dir(base, recursive=True)
        shard = TaskContext.get().partitionId()
        name, mark = f"{base}/{shard:06d}", f".{uuid.uuid4().hex}.inprogress"
        offsets, at, ids = [], 0, 0
        with fs.open_output_stream(name + mark) as out:
            for batch in batches:
                keys = batch.column("doc_id").to_pylist()
                for key, code in zip(keys, encoder.encode(batch.column("text").to_pylist())):
                    record = frame(struct.pack("<q", NO_ID if key is None else key) + code + end)
                    out.write(record)
                    offsets.append(at)
                    at += len(record)
                    ids += (len(code) + len(end)) // encoder.dtype.itemsize
        # Moved into place whole, so a task that runs twice leaves one file.
        with fs.open_output_stream(f"{name}.idx{mark}") as out:
            out.write(np.array(offsets, "<u8").tobytes())
        fs.move(f"{name}.idx{mark}", name + ".idx")
        fs.move(name + mark, name + ".rec")
        yield table(_MANIFEST, [shard], [len(offsets)], [ids], [encoder.dtype.itemsize])

    return write


def write_records(docs: DataFrame, spec: str, end_id: int | None = None, folder: str | None = None) -> dict:
    """Encode every text and write the record files.

    ``spec`` is the content of a tokenizers JSON file; ``end_id`` is appended
    to each document.  Texts are dealt out once, by ranges of their id.
    Returns the folder and its shards in order, one small entry per file.
    """
    spark = docs.sparkSession
    folder = folder or work_dir(spark, "records")
    ordered = text_of(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    shared = spark.sparkContext.broadcast(spec)
    rows = ordered.mapInArrow(_writer(folder, shared, end_id), "shard long, records long, ids long, width int").collect()
    shards, start = [], 0
    for r in sorted(rows):
        shards.append({"shard": r.shard, "records": r.records, "start": start, "width": r.width})
        start += r.ids
    return {"folder": folder, "shards": shards}


def read_shard(folder: str, shard: dict) -> Iterator[tuple[int, int, np.ndarray]]:
    """(document id, ids before it in the whole set, token ids) per record."""
    fs, base = split_uri(folder)
    with fs.open_input_file(f"{base}/{shard['shard']:06d}.rec") as f:
        data = memoryview(f.read())
    at, start = 0, shard["start"]
    while at < len(data):
        payload, at = unframe(data, at)
        ids = np.frombuffer(payload, f"<u{shard['width']}", offset=8)
        yield struct.unpack("<q", payload[:8])[0], start, ids
        start += len(ids)


def read_record(folder: str, shard: dict, number: int) -> tuple[int, np.ndarray]:
    """One record, found through the offset index."""
    fs, base = split_uri(folder)
    name = f"{base}/{shard['shard']:06d}"
    with fs.open_input_file(name + ".idx") as f:
        f.seek(8 * number)
        (at,) = struct.unpack("<Q", f.read(8))
    with fs.open_input_file(name + ".rec") as f:
        f.seek(at)
        head = f.read(12)
        data = memoryview(head + f.read(struct.unpack("<Q", head[:8])[0] + 4))
    payload, _ = unframe(data, 0)
    return struct.unpack("<q", payload[:8])[0], np.frombuffer(payload, f"<u{shard['width']}", offset=8)


def map_records(spark: SparkSession, written: dict, row: Callable, schema: str) -> DataFrame:
    """Read the files back, one task per file, and make a row of each record:
    ``row(doc_id, start, ids)`` gives its values."""
    folder, shards = written["folder"], written["shards"]

    def read(batches):
        for batch in batches:
            for k in batch.column("id").to_pylist():
                rows = [row(None if d == NO_ID else d, s, ids) for d, s, ids in read_shard(folder, shards[k])]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)

    names = [c.split()[0] for c in schema.split(",")]
    n = len(shards)
    return spark.range(0, n, 1, max(n, 1)).mapInArrow(read, schema)
