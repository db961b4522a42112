"""Pack tokenised documents into training sequences of a fixed capacity.

Documents longer than a sequence are cut into full pieces; every piece is then
placed by the sum-of-squares rule: among the open sequences it fits in, and a
new one, it goes where the sum over all residual gaps of (open sequences with
that gap) squared becomes smallest.  That keeps the gaps varied, so later
pieces find an exact fit.

Placement needs lengths only.  The pieces are dealt at random into groups of
bounded size that are packed side by side; what lies in poorly filled
sequences of all groups is packed once more, in fewer groups, until one is
left or nothing is gained.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.common import table, text_of
from lakeload.llm.encoding import encoder_of
from lakeload.session import cut

CAPACITY = 4096
#: Pieces packed by one task.
GROUP_PIECES = 50_000
PIECES = "doc_id long, row long, piece int, start long, length long, ids binary"


def _pieces(spec, end_id: int | None, capacity: int):
    schema = pa.schema(
        [("doc_id", pa.int64()), ("row", pa.int64()), ("piece", pa.int32()), ("start", pa.int64())]
        + [("length", pa.int64()), ("ids", pa.binary())]
    )

    def encode(batches):
        encoder = encoder_of(spec.value)
        end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            out = []
            keys = batch.column("doc_id").to_pylist()
            for key, code in zip(keys, encoder.encode(batch.column("text").to_pylist())):
                ids = np.frombuffer(code, encoder.dtype).astype("<u4").tobytes() + end
                for n, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    out.append((key, row, n, at // 4, len(part) // 4, part))
                row += 1
            if out:
                yield table(schema, *zip(*out))

    return encode


def tokenise(docs: DataFrame, spec: str, end_id: int | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Each document's token ids (little-endian 32-bit) in pieces of at most
    ``capacity``.  ``row`` tells apart documents that share an id.  A document
    without any token has no piece."""
    shared = docs.sparkSession.sparkContext.broadcast(spec)
    return text_of(docs).mapInArrow(_pieces(shared, end_id, capacity), PIECES)


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, placed in the given order."""
    count = np.zeros(capacity + 1, np.int64)  # open sequences by residual gap; full ones don't count
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    where, offset, made = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for k, size in enumerate(lengths.tolist()):
        # Change of the sum when a sequence goes from gap g to g - size.
        change = 2 * (count[: capacity + 1 - size] - count[size:] + 1)
        change[0] -= 1  # an exact fit
        change[count[size:] == 0] = 1 << 60
        change[-1] = 2 * count[capacity - size] + 1  # a new sequence
        gap = int(change.argmin()) + size
        if open_at[gap]:
            bin_ = open_at[gap].pop()
            count[gap] -= 1
        else:
            bin_, made = made, made + 1
        where[k], offset[k] = bin_, capacity - gap
        if gap > size:
            count[gap - size] += 1
            open_at[gap - size].append(bin_)
    return where, offset


def _packer(capacity: int, turn: int):
    def pack(batches):
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        rows = pa.Table.from_batches(parts)
        lengths = rows["length"].to_numpy()
        # As they come is better for many pieces, longest first for few.
        best = None
        for order in (np.arange(len(lengths)), np.argsort(-lengths, kind="stable")):
            where, offset = np.empty_like(lengths), np.empty_like(lengths)
            where[order], offset[order] = sum_of_squares(lengths[order], capacity)
            if best is None or where.max() < best[0].max():
                best = where, offset
        where, offset = best
        used = np.bincount(where, lengths).astype(np.int64)[where]
        group = (turn << 56) + (TaskContext.get().partitionId() << 32)
        columns = {"sequence_id": group + where, "offset": offset, "used": used}
        for name, values in columns.items():
            rows = rows.append_column(name, pa.array(values))
        yield from rows.to_batches()

    return pack


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Place pieces (any columns, with ``row``, ``piece`` and ``length``) into
    sequences: adds ``sequence_id`` and ``offset``.  An empty table stays so.
    """
    todo, done, turn = cut(pieces), None, 0
    names = todo.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in todo.schema)
    n = todo.count()
    while True:
        groups = max(1, -(-n // group_pieces))
        placed = cut(
            todo.repartition(groups, "row", "piece").mapInArrow(
                _packer(capacity, turn), schema + ", sequence_id long, offset long, used long"
            )
        )
        # Sequences that are almost full stay; the rest is packed again together.
        loose = placed.where(F.col("used") < capacity - capacity // 64)
        left = loose.count() if groups > 1 else 0
        settled = placed if not left or left == n else placed.where(F.col("used") >= capacity - capacity // 64)
        done = settled if done is None else done.unionByName(settled)
        if settled is placed:
            return done.drop("used")
        todo, n, turn = loose.select(*names), left, turn + 1


def assemble(pieces: DataFrame, placed: DataFrame) -> DataFrame:
    """The training sequences themselves: the ids of all pieces of a sequence
    joined in order of their offsets, with the documents they come from."""
    parts = pieces.select("row", "piece", "ids").join(placed.select("row", "piece", "doc_id", "sequence_id", "offset"), ["row", "piece"])
    whole = parts.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias("p"))
    ids = F.aggregate("p", F.lit(b""), lambda a, x: F.concat(a, x["ids"]))
    return whole.select("sequence_id", F.col("p.doc_id").alias("doc_ids"), ids.alias("ids"))
