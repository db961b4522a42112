"""Control tables: per-table specs built from ``entity`` and ``attribute``.

``entity`` has one row per target table (pattern, preprocessing step, target
name, SCD type, header flag, delimiter, charset).  ``attribute`` has one row
per target column (name, declared type, key flag, tracked flag, position).
Both are tiny; the specs they yield are the only rows the driver holds.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions.patterns import POSIX_CLASS, has_posix_class

# Declared type names the reader knows; any other name reads as string.
KNOWN_TYPES = ["string", "long", "integer", "double", "date", "timestamp"]

SPARK_TYPES = {
    "string": T.StringType(),
    "long": T.LongType(),
    "integer": T.IntegerType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
}

# Header flag spellings.
HEADER_TRUE = ["true", "y", "yes", "1"]
HEADER_FALSE = ["false", "n", "no", "0"]

# Charset aliases typed in control data, and the names Java knows them by.
CHARSET_ALIASES = {"utf8": "UTF-8", "latin1": "ISO-8859-1"}

PREPROC_STEPS = ["na", "unzip", "exceltocsv"]


def spark_type_name(data_type: Column) -> Column:
    """Lower-cased declared type when known, else 'string'.  Not trimmed, so
    'string ' (trailing space) falls back to string like any unknown name."""
    t = F.lower(data_type)
    return F.when(t.isin(KNOWN_TYPES), t).otherwise(F.lit("string"))


def header_flag(raw: Column) -> Column:
    v = F.lower(F.trim(raw))
    return F.when(v.isin(HEADER_TRUE), F.lit(True)).when(v.isin(HEADER_FALSE), F.lit(False))


def charset_name(raw: Column) -> Column:
    v = F.lower(F.trim(raw))
    expr = None
    for alias, name in CHARSET_ALIASES.items():
        expr = (F.when(v == alias, F.lit(name)) if expr is None else expr.when(v == alias, F.lit(name)))
    return expr.otherwise(raw)


def _distinct_columns(attribute: DataFrame) -> DataFrame:
    # Rows equal in (table_id, col_nm) are copies of one column.
    return attribute.dropDuplicates(["table_id", "col_nm"])


def table_specs(entity: DataFrame, attribute: DataFrame) -> DataFrame:
    """One row per entity row with its ordered typed columns, key and tracked
    column names, and normalised reader options."""
    cols = (
        _distinct_columns(attribute)
        .groupBy("table_id")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        F.col("ordinal_pos").alias("pos"),
                        F.col("col_nm").alias("name"),
                        spark_type_name(F.col("data_type")).alias("type"),
                        F.coalesce(F.col("primary_key_ind"), F.lit(False)).alias("pk"),
                        F.coalesce(F.col("scd_col_ind"), F.lit(False)).alias("tracked"),
                    )
                )
            ).alias("_cols")
        )
    )
    return (
        entity.join(cols, "table_id", "left")
        .select(
            F.col("table_id").cast("int").alias("table_id"),
            "table_nm",
            F.expr("try_cast(trim(scd_type) AS INT)").alias("scd_type"),
            F.coalesce(
                F.transform("_cols", lambda c: F.struct(c["name"].alias("name"), c["type"].alias("type"))),
                F.array().cast("array<struct<name:string,type:string>>"),
            ).alias("columns"),
            F.coalesce(
                F.transform(F.filter("_cols", lambda c: c["pk"]), lambda c: c["name"]),
                F.array().cast("array<string>"),
            ).alias("key_cols"),
            F.coalesce(
                F.transform(F.filter("_cols", lambda c: c["tracked"]), lambda c: c["name"]),
                F.array().cast("array<string>"),
            ).alias("tracked_cols"),
            header_flag(F.col("header_row")).alias("header"),
            F.col("delim_cd").alias("delimiter"),
            charset_name(F.col("file_encd")).alias("encoding"),
            "preproc",
        )
    )


def validate_specs(entity: DataFrame, attribute: DataFrame) -> DataFrame:
    """One row per (table_id, problem) for specs that cannot load correctly."""
    cols = _distinct_columns(attribute)
    per_table = cols.groupBy("table_id").agg(
        F.count("*").alias("n_cols"),
        F.count_if(F.coalesce(F.col("primary_key_ind"), F.lit(False))).alias("n_keys"),
        F.count_if(F.coalesce(F.col("scd_col_ind"), F.lit(False))).alias("n_tracked"),
        (F.count("*") > F.count_distinct("ordinal_pos")).alias("dup_pos"),
    )
    e = entity.join(per_table, "table_id", "left")
    scd = F.expr("try_cast(trim(scd_type) AS INT)")
    problems = F.array(
        F.when(~F.coalesce(scd.isin(1, 2), F.lit(False)), F.lit("bad_scd_type")),
        F.when(F.coalesce(F.col("n_keys"), F.lit(0)) == 0, F.lit("no_key")),
        F.when((scd == 2) & (F.coalesce(F.col("n_tracked"), F.lit(0)) == 0), F.lit("no_tracked")),
        F.when(~F.coalesce(F.col("preproc").isin(PREPROC_STEPS), F.lit(False)), F.lit("unknown_preproc")),
        F.when(has_posix_class(F.col("file_pattern")), F.lit("posix_class")),
        F.when(F.col("n_cols").isNull(), F.lit("no_columns")),
        F.when(F.coalesce(F.col("dup_pos"), F.lit(False)), F.lit("duplicate_position")),
    )
    return (
        e.select(F.col("table_id").cast("int").alias("table_id"), F.explode(problems).alias("problem"))
        .where(F.col("problem").isNotNull())
    )


@dataclass(frozen=True)
class TableSpec:
    """Driver-side form of one ``table_specs`` row."""

    table_id: int
    table_nm: str | None
    scd_type: int | None
    columns: tuple[tuple[str, str], ...]
    key_cols: tuple[str, ...]
    tracked_cols: tuple[str, ...]
    header: bool | None
    delimiter: str | None
    encoding: str | None
    preproc: str | None
    database_nm: str | None = None
    file_pattern: str | None = None
    problems: tuple[str, ...] = field(default_factory=tuple)

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def valid(self) -> bool:
        """Loadable: SCD type 1 or 2, a key, and tracked columns for type 2."""
        return not ({"bad_scd_type", "no_key", "no_tracked", "no_columns"} & set(self.problems))

    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, SPARK_TYPES[t], True) for n, t in self.columns])


def _type_name(data_type: str | None) -> str:
    t = (data_type or "").lower()
    return t if t in KNOWN_TYPES else "string"


def _header(raw: str | None) -> bool | None:
    v = (raw or "").strip().lower()
    return True if v in HEADER_TRUE else False if v in HEADER_FALSE else None


def _charset(raw: str | None) -> str | None:
    v = (raw or "").strip().lower()
    return CHARSET_ALIASES.get(v, raw)


def _scd(raw: str | None) -> int | None:
    try:
        return int((raw or "").strip())
    except ValueError:
        return None


def load_specs(entity: DataFrame, attribute: DataFrame) -> dict[int, TableSpec]:
    """Specs for driver-side planning, built from the collected control rows
    (control tables are of fixed size) with the same rules as :func:`table_specs` and
    :func:`validate_specs`, without running a distributed job for them."""
    ents = entity.collect()
    attrs = attribute.collect()
    cols: dict[int, dict[str, object]] = {}
    for a in attrs:
        if a.table_id is None:
            continue
        cols.setdefault(int(a.table_id), {}).setdefault(a.col_nm, a)
    out = {}
    for e in ents:
        if e.table_id is None:
            continue
        tid = int(e.table_id)
        mine = sorted(cols.get(tid, {}).values(), key=lambda a: (a.ordinal_pos is None, a.ordinal_pos, a.col_nm or ""))
        scd = _scd(e.scd_type)
        keys = tuple(a.col_nm for a in mine if a.primary_key_ind)
        tracked = tuple(a.col_nm for a in mine if a.scd_col_ind)
        problems = []
        if scd not in (1, 2):
            problems.append("bad_scd_type")
        if not keys:
            problems.append("no_key")
        if scd == 2 and not tracked:
            problems.append("no_tracked")
        if e.preproc not in PREPROC_STEPS:
            problems.append("unknown_preproc")
        if e.file_pattern is not None and re.search(POSIX_CLASS, e.file_pattern):
            problems.append("posix_class")
        if not mine:
            problems.append("no_columns")
        positions = [a.ordinal_pos for a in mine if a.ordinal_pos is not None]
        if len(positions) != len(set(positions)):
            problems.append("duplicate_position")
        out[tid] = TableSpec(
            table_id=tid,
            table_nm=e.table_nm,
            scd_type=scd,
            columns=tuple((a.col_nm, _type_name(a.data_type)) for a in mine),
            key_cols=keys,
            tracked_cols=tracked,
            header=_header(e.header_row),
            delimiter=e.delim_cd,
            encoding=_charset(e.file_encd),
            preproc=e.preproc,
            database_nm=e.database_nm,
            file_pattern=e.file_pattern,
            problems=tuple(sorted(problems)),
        )
    return out
