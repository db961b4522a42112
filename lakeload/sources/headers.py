"""Find landed data whose header doesn't name the declared columns in order.

Columns bind by position, so such a file would load without an error, but
wrongly.  Tasks open the files themselves and read no further than the first
record of each file, archive member or first sheet.
"""

from __future__ import annotations

import codecs
import csv
import io
import sys
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.sources.archives import unsafe_member
from lakeload.sources.control import TableSpec
from lakeload.sources.files import split_uri
from lakeload.sources.workbooks import sheet_rows

_SCHEMA = pa.schema([("path", pa.string()), ("member", pa.string()), ("table_id", pa.int32()), ("found", pa.list_(pa.string()))])


def first_record(file, delimiter: str, encoding: str) -> list[str] | None:
    """Fields of the first record that isn't a blank line, without a leading
    UTF-8 byte-order mark."""
    csv.field_size_limit(sys.maxsize)
    if file.read(len(codecs.BOM_UTF8)) != codecs.BOM_UTF8:
        file.seek(0)
    text = io.TextIOWrapper(file, encoding=encoding, newline="")
    return next(filter(None, csv.reader(text, delimiter=delimiter)), None)


def _headers(file, spec: TableSpec) -> Iterator[tuple[str | None, list[str] | None]]:
    if spec.preproc == "exceltocsv":
        _, cells = next(sheet_rows(file), (0, {}))
        yield None, [cells.get(k) or "" for k in range(max(cells) + 1)] if cells else None
    elif spec.preproc == "unzip":
        archive = zipfile.ZipFile(file)
        for info in archive.infolist():
            if not info.is_dir() and not unsafe_member(info.filename):
                with archive.open(info) as member:
                    yield info.filename, first_record(member, spec.delimiter, spec.encoding)
    else:
        yield None, first_record(file, spec.delimiter, spec.encoding)


def _read(specs: dict[int, TableSpec]):
    def read(batches):
        for batch in batches:
            rows = []
            for path, location, tid in zip(*(batch.column(c).to_pylist() for c in ("path", "location", "table_id"))):
                fs, name = split_uri(location)
                with fs.open_input_file(name) as f:
                    try:
                        rows += [(path, member, tid, found) for member, found in _headers(f, specs[tid]) if found]
                    except (zipfile.BadZipFile, KeyError, ValueError, SyntaxError, csv.Error):
                        continue  # unreadable files fail where they are loaded
            yield pa.RecordBatch.from_pylist([dict(zip(_SCHEMA.names, r)) for r in rows], schema=_SCHEMA)

    return read


def known_encoding(name: str | None) -> bool:
    try:
        return bool(name and codecs.lookup(name))
    except LookupError:
        return False


def header_drift(files: DataFrame, specs: dict[int, TableSpec]) -> DataFrame:
    """path, member, table_id, declared and found column names of every file,
    archive member or first sheet where the two differ.

    ``files`` are routed ones (path, location, table_id).  Tables without a
    header, or without a known delimiter and encoding, aren't checked."""
    steps = ("na", "unzip", "exceltocsv")
    checked = {t: s for t, s in specs.items() if s.header and s.delimiter and known_encoding(s.encoding) and s.preproc in steps}
    spark = files.sparkSession
    declared = spark.createDataFrame([(t, s.names) for t, s in checked.items()], "table_id int, declared array<string>")
    mine = files.where(F.col("table_id").isin(list(checked))).select("path", "location", F.col("table_id").cast("int").alias("table_id"))
    mine = mine.repartition(spark.sparkContext.defaultParallelism)
    found = mine.mapInArrow(_read(checked), "path string, member string, table_id int, found array<string>")
    return found.join(F.broadcast(declared), "table_id").where("found != declared").select("path", "member", "table_id", "declared", "found")
