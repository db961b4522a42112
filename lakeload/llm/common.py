"""Session settings and small text helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.session import ship_package

#: Rows handed to a Python worker at once.  Texts can be long, so batches are
#: kept short to bound a worker's memory.
ROWS_PER_BATCH = 1000


def prepare(spark: SparkSession) -> SparkSession:
    """Settings the corpus operators rely on: short Arrow batches, and this
    package importable on the executors."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    ship_package(spark)
    return spark


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_of(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key and text only; a null text is an empty one."""
    return df.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))


def id_fold(key: Column, folds: int) -> Column:
    """Fold of a row: crc32 of its id written as text, modulo ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def words(text: str) -> list[bytes]:
    """Words between ASCII white space, with A-Z (only) in lower case."""
    return text.encode("utf-8", "surrogatepass").lower().split()


_WORD_BYTES = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def bare_words(text: str) -> list[bytes]:
    """Runs of ASCII letters, digits and all non-ASCII characters, with A-Z
    (only) in lower case."""
    return text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


def table(schema: pa.Schema, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


#: Bytes of text that a worker's arrays hold at once; a longer text is alone.
SLICE_BYTES = 4 << 20


def slices(batches: Iterable[pa.RecordBatch], key: str = "doc_id", size: int = SLICE_BYTES) -> Iterator[tuple[list, list[str]]]:
    """(ids, texts) of consecutive rows with ``size`` bytes of text or so, so
    that long texts don't add up in a worker."""
    for batch in batches:
        total = pc.cumulative_sum(pc.cast(pc.binary_length(batch.column("text")), pa.int64()))
        part = np.asarray(total) // size
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        for a, b in zip(edges, edges[1:]):
            if b > a:
                yield batch.column(key)[a:b].to_pylist(), batch.column("text")[a:b].to_pylist()
