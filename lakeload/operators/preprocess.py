"""Preprocessing dispatch: turn routed files into files the CSV reader loads.

``na`` stages the landed file itself (a copy only when its name starts with
'.' or '_', which Spark's file sources skip); ``unzip`` stages every safe
member of the archive; ``exceltocsv`` stages one delimited file converted
from the first sheet.  Any other step, an unreadable archive or workbook,
or an archive with an unsafe member marks the file Failed; one failure
never stops another file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions.names import base_name
from lakeload.session import cut
from lakeload.sources.archives import unzip_files
from lakeload.sources.control import PREPROC_STEPS, TableSpec
from lakeload.sources.files import read_files, write_files
from lakeload.sources.workbooks import excel_to_csv

STATUS_COLS = ["path", "preproc", "state", "staged", "error"]


@dataclass
class Prepared:
    status: DataFrame  # path, preproc, state, staged, error
    staged: DataFrame  # path, table_id, location, modification_time, length


def _hidden(name: F.Column) -> F.Column:
    return name.startswith(".") | name.startswith("_")


def restage_hidden(files: DataFrame, staging_root: str) -> DataFrame:
    """The listing with files whose name starts with '.' or '_' copied under
    a readable name (Spark's file sources skip such names, even by explicit
    path), and ``location`` pointing at the copy.  Other files are untouched
    and nothing is written when there are none."""
    hidden = files.where(_hidden(base_name(F.col("path")))).select("path", "location")
    if not hidden.take(1):
        return files
    relative = F.concat(F.sha2(F.col("path"), 256), F.lit("/file.txt"))
    copies = write_files(
        read_files(hidden).select(relative.alias("relative"), "content"),
        staging_root,
    )
    copied = hidden.select("path", relative.alias("relative")).join(copies, "relative").select(
        "path", F.col("location").alias("_copy")
    )
    return files.join(copied, "path", "left").withColumn("location", F.coalesce("_copy", "location")).drop("_copy")


def preprocess_files(routed: DataFrame, staging_root: str, specs: dict[int, TableSpec]) -> Prepared:
    """Stage every routed file (``routed`` has path, location,
    modification_time, length, table_id, preproc) and report its state."""
    r = routed.where(F.col("table_id").isNotNull()).select(
        "path", "location", "modification_time", "length", "table_id", "preproc"
    )
    step = F.col("preproc")
    na = r.where(step == "na")
    zips = r.where(step == "unzip")
    books = r.where(step == "exceltocsv")
    unknown = r.where(~F.coalesce(step.isin(PREPROC_STEPS), F.lit(False)))

    # Pass-through; hidden names are copied under a readable name.
    na_staged = restage_hidden(na, f"{staging_root}/copies").select(
        "path", "table_id", "location", "modification_time", "length"
    )
    na_status = na.select("path", "preproc", F.lit("Ready").alias("state"), F.lit(1).alias("staged"), F.lit(None).cast("string").alias("error"))

    # Archives: members staged by executors.
    members = cut(unzip_files(read_files(zips.select("path", "location")), f"{staging_root}/unzip"))
    per_zip = members.groupBy("path").agg(
        F.count_if(~F.col("ok")).alias("_bad"),
        F.count("*").alias("_n"),
        F.first(F.col("error"), ignorenulls=True).alias("error"),
    )
    zip_status = zips.join(per_zip, "path", "left").select(
        "path",
        "preproc",
        F.when(F.coalesce(F.col("_bad"), F.lit(0)) > 0, "Failed").otherwise("Ready").alias("state"),
        F.when(F.coalesce(F.col("_bad"), F.lit(0)) > 0, F.lit(0)).otherwise(F.coalesce("_n", F.lit(0))).cast("int").alias("staged"),
        "error",
    )
    good_zips = zip_status.where(F.col("state") == "Ready").select("path")
    zip_staged = (
        members.where(F.col("ok"))
        .join(good_zips, "path", "left_semi")
        .join(zips.select("path", "table_id", "modification_time"), "path")
        .select("path", "table_id", "location", "modification_time", F.col("size").alias("length"))
    )

    # Workbooks: converted per target table, with that table's delimiter
    # and charset (a loop over control rows, not over data).
    book_status_parts, book_staged_parts = [], []
    for tid in sorted({t for t, s in specs.items() if s.preproc == "exceltocsv"}):
        spec = specs[tid]
        mine = books.where(F.col("table_id") == tid)
        rows = excel_to_csv(
            read_files(mine.select("path", "location")),
            f"{staging_root}/excel",
            spec.delimiter or ",",
            spec.encoding or "UTF-8",
            [kind for _, kind in spec.columns],
        )
        per_book = cut(
            rows.groupBy("path").agg(
                F.first("error", ignorenulls=True).alias("error"), F.first("location", ignorenulls=True).alias("_loc")
            )
        )
        book_status_parts.append(
            mine.join(per_book, "path", "left").select(
                "path",
                "preproc",
                F.when(F.col("error").isNotNull() | F.col("_loc").isNull(), "Failed").otherwise("Ready").alias("state"),
                F.when(F.col("error").isNotNull() | F.col("_loc").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("staged"),
                "error",
            )
        )
        book_staged_parts.append(
            mine.join(per_book.where(F.col("error").isNull() & F.col("_loc").isNotNull()).select("path", "_loc"), "path").select(
                "path", "table_id", F.col("_loc").alias("location"), "modification_time", "length"
            )
        )

    unknown_status = unknown.select(
        "path", "preproc", F.lit("Failed").alias("state"), F.lit(0).alias("staged"),
        F.concat(F.lit("unknown preproc: "), F.coalesce("preproc", F.lit("NULL"))).alias("error"),
    )
    status = na_status.unionByName(zip_status).unionByName(unknown_status)
    staged = na_staged.unionByName(zip_staged)
    for s in book_status_parts:
        status = status.unionByName(s)
    for s in book_staged_parts:
        staged = staged.unionByName(s)
    return Prepared(status.select(*STATUS_COLS), staged)
