"""Typed scan of delimited files under a table's declared spec.

The schema is declared as data, never inferred, and bound to fields by
position; header names are ignored.  Parsing is Spark's CSV reader in
PERMISSIVE mode: a value that is not valid for its type becomes NULL,
missing trailing fields are NULL and extra ones are dropped.  Quote and
escape are '"' and quoted fields may span lines, which makes each file one
task; pass ``multi_line=False`` for large files known to have no embedded
newlines so they split.

File listings carry two names per file: ``path``, the identity reported in
every output, and ``location``, where Spark reads it (the same unless the
files are staged or mounted elsewhere).  Only the list of locations of one
scan reaches the driver, which ``DataFrameReader.csv`` needs anyway.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.sources.control import TableSpec

CORRUPT_COL = "_corrupt_record"
POS_COL = "_pos"
#: What counts as a number in a ``double`` column.
DOUBLE = r"^([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Inf(inity)?)\z"
GLOB_CHARS = "\\*?[]{}"


def qualify(location: str) -> str:
    """Fully qualified form of a location, as Spark reports file paths."""
    if location.startswith("file:///"):
        return "file:/" + location[len("file:///"):]
    if location.startswith("/"):
        return "file:" + location
    return location


def _glob_escape(location: str) -> str:
    return "".join("\\" + ch if ch in GLOB_CHARS else ch for ch in location)


def decoded_file_path() -> Column:
    """The scanned file's location, decoded.  ``_metadata.file_path`` is URI
    encoded ('%' as %25, space as %20) but keeps '+' literal, so '+' is
    protected before decoding."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def with_location(files: DataFrame) -> DataFrame:
    """Listing with a ``location`` column (defaults to ``path``)."""
    if "location" in files.columns:
        return files
    return files.withColumn("location", F.col("path"))


def reader_options(spec: TableSpec, multi_line: bool = True) -> dict[str, str]:
    if spec.delimiter is None or spec.delimiter == "":
        raise ValueError(f"table {spec.table_id}: no delimiter")
    return {
        "header": "true" if spec.header else "false",
        "sep": spec.delimiter,
        "encoding": spec.encoding or "UTF-8",
        "quote": '"',
        "escape": '"',
        "multiLine": "true" if multi_line else "false",
        "mode": "PERMISSIVE",
        "dateFormat": "yyyy-M-d",
        "timestampFormat": "yyyy-MM-dd HH:mm:ss",
        "columnNameOfCorruptRecord": CORRUPT_COL,
    }


def _scan(spark: SparkSession, locations: list[str], spec: TableSpec, multi_line: bool) -> DataFrame:
    # Spark would take ' 1.5' and '1.5d' for doubles, so they come as text.
    fields = [T.StructField(f.name, T.StringType()) if f.name in _doubles(spec) else f for f in spec.schema().fields]
    schema = T.StructType(fields + [T.StructField(CORRUPT_COL, T.StringType(), True)])
    reader = spark.read.schema(schema).options(**reader_options(spec, multi_line))
    return reader.csv([_glob_escape(x) for x in locations])


def _doubles(spec: TableSpec) -> list[str]:
    return [f.name for f in spec.schema().fields if isinstance(f.dataType, T.DoubleType)]


def _checked_doubles(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Turn the text of double columns into numbers.  A record with text that
    isn't one is kept as non-conforming, put together again from its fields."""
    names = _doubles(spec)
    if not names:
        return raw
    valid = {n: F.col(n).rlike(DOUBLE) for n in names}
    wrong = F.lit(False)
    for ok in valid.values():
        wrong = wrong | F.coalesce(~ok, F.lit(False))
    text = F.concat_ws(spec.delimiter, *[F.coalesce(F.col(n).cast("string"), F.lit("")) for n in spec.names])
    numbers = {n: F.when(ok, F.col(n).try_cast("double")) for n, ok in valid.items()}
    return raw.withColumns({CORRUPT_COL: F.coalesce(CORRUPT_COL, F.when(wrong, text)), **numbers})


def read_delimited(
    files: DataFrame,
    spec: TableSpec,
    *,
    multi_line: bool = True,
    keep_corrupt: bool = False,
    extra_cols: tuple[str, ...] = ("modification_time",),
) -> DataFrame:
    """Rows of every file in ``files`` read under ``spec``.

    Output: ``path``, the spec's columns in order, ``_pos`` (increasing in
    record order within a file), any ``extra_cols`` of the listing, and the
    raw text of non-conforming records in ``_corrupt_record`` when
    ``keep_corrupt``.  The corrupt-record column is only filled when all
    columns are parsed, so the scan is cached by the caller when it is used
    with a narrower projection."""
    spark = files.sparkSession
    files = with_location(files)
    listing = files.select("path", F.col("location"), *[c for c in extra_cols if c in files.columns])
    locs = sorted({qualify(r.location) for r in listing.select("location").collect()})
    out_cols = ["path"] + spec.names
    extras = [c for c in extra_cols if c in files.columns]
    if not locs:
        empty = spark.createDataFrame([], spec.schema())
        cols = [F.lit(None).cast("string").alias("path")] + [F.col(c) for c in spec.names]
        cols += [F.lit(None).cast("long").alias(POS_COL)]
        cols += [F.lit(None).cast(files.schema[c].dataType).alias(c) for c in extras]
        if keep_corrupt:
            cols.append(F.lit(None).cast("string").alias(CORRUPT_COL))
        return empty.select(*cols)
    raw = _scan(spark, locs, spec, multi_line).select(
        "*", decoded_file_path().alias("_location"), F.monotonically_increasing_id().alias(POS_COL)
    )
    qualify_udf = F.when(F.col("location").startswith("/"), F.concat(F.lit("file:"), F.col("location"))).otherwise(
        F.regexp_replace(F.col("location"), r"^file:///", "file:/")
    )
    # The listing of one scan is already on the driver as its location list,
    # so broadcasting it is bounded by the same size.
    names = F.broadcast(listing.select(qualify_udf.alias("_location"), *[c for c in listing.columns if c != "location"]))
    joined = _checked_doubles(raw, spec).join(names, "_location")
    cols = out_cols + [POS_COL] + extras
    if keep_corrupt:
        cols.append(CORRUPT_COL)
    return joined.select(*cols)


def repeated_keys(rows: DataFrame, keys: list[str] | tuple[str, ...]) -> DataFrame:
    """(path, keys..., n) for every key with all parts non-NULL that occurs
    in more than one record of one file."""
    keys = list(keys)
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return (
        rows.where(cond)
        .groupBy("path", *keys)
        .agg(F.count("*").alias("n"))
        .where(F.col("n") > 1)
    )


def files_with_repeats(rows: DataFrame, keys: list[str] | tuple[str, ...]) -> DataFrame:
    return repeated_keys(rows, keys).select("path").distinct()
