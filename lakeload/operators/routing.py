"""Routing landed files to target tables by regular expression over the name.

The ``entity`` control table is small and fixed, so its patterns are
brought to the driver and compiled into literal expressions.  Routing then
is a narrow projection over the file listing: no join, no shuffle, and each
regular expression is compiled once per task instead of once per row.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.names import archive_name, base_name, day_folder
from lakeload.functions.patterns import ANY_POSIX_CLASS



@dataclass(frozen=True)
class Rule:
    table_id: int
    pattern: str | None
    table_nm: str | None
    preproc: str | None


def _java_regex_ok(spark: SparkSession, pattern: str) -> bool:
    try:
        spark.sparkContext._jvm.java.util.regex.Pattern.compile(pattern)
        return True
    except Exception:
        return False


def load_rules(entity: DataFrame) -> list[Rule]:
    """Entity rows as routing rules, in ascending table_id.  Control tables are
    of fixed size, so they are collected whole."""
    rows = (
        entity.select(F.col("table_id").cast("int"), "file_pattern", "table_nm", "preproc")
        .where(F.col("table_id").isNotNull())
        .collect()
    )
    return sorted((Rule(r[0], r[1], r[2], r[3]) for r in rows), key=lambda r: r.table_id)


def _live_rules(spark: SparkSession, rules: list[Rule]) -> list[Rule]:
    """Rules that can match: a pattern present, without a POSIX class, and a
    valid Java regular expression."""
    out = []
    for r in rules:
        if r.pattern is None or re.search(ANY_POSIX_CLASS, r.pattern):
            continue
        if not _java_regex_ok(spark, r.pattern):
            continue
        out.append(r)
    return out


def _match(name: Column, rule: Rule) -> Column:
    return F.coalesce(name.rlike(rule.pattern), F.lit(False))


def route_files(files: DataFrame, entity: DataFrame, path_col: str = "path") -> DataFrame:
    """Add file_name, table_id, table_nm, preproc and n_matches to a listing.

    The lowest matching table_id wins; the other columns come from that
    rule.  Unmatched files get NULLs and n_matches 0.  A zip routes by its
    own name."""
    spark = files.sparkSession
    rules = _live_rules(spark, load_rules(entity))
    name = base_name(F.col(path_col))
    out = files.withColumn("file_name", name)
    fname = F.col("file_name")
    if not rules:
        return out.select(
            "*",
            F.lit(None).cast("int").alias("table_id"),
            F.lit(None).cast("string").alias("table_nm"),
            F.lit(None).cast("string").alias("preproc"),
            F.lit(0).alias("n_matches"),
        )
    m = [_match(fname, r) for r in rules]
    n = sum((F.when(x, 1).otherwise(0) for x in m[1:]), F.when(m[0], 1).otherwise(0))

    def first(attr: str, cast: str) -> Column:
        expr = None
        for x, r in zip(m, rules):
            v = F.lit(getattr(r, attr)).cast(cast)
            expr = F.when(x, v) if expr is None else expr.when(x, v)
        return expr

    return out.select(
        "*",
        first("table_id", "int").alias("table_id"),
        first("table_nm", "string").alias("table_nm"),
        first("preproc", "string").alias("preproc"),
        n.cast("int").alias("n_matches"),
    )


def discard_unmatched(files: DataFrame, entity: DataFrame, time_col: str = "modification_time") -> DataFrame:
    """Files no pattern routes, with their archive name and date subfolder."""
    routed = route_files(files, entity)
    return routed.where(F.col("table_id").isNull()).select(
        "path",
        "file_name",
        archive_name(F.col("file_name")).alias("name"),
        day_folder(F.col(time_col)).alias("subfolder"),
    )


def pattern_overlaps(files: DataFrame, entity: DataFrame) -> DataFrame:
    """Pairs of rules (a < b) that both match at least one file, with the
    number of such files.  Pairs are formed per file over its matching
    rules, so the fan-out is bounded by the number of rules, not by data."""
    spark = files.sparkSession
    rules = _live_rules(spark, load_rules(entity))
    fname = base_name(F.col("path"))
    ids = F.array(*[F.when(_match(fname, r), F.lit(r.table_id)) for r in rules]) if rules else F.array()
    matched = files.select(F.filter(ids, lambda x: x.isNotNull()).alias("ids")).where(F.size("ids") > 1)
    a = matched.select("ids", F.posexplode("ids").alias("i", "table_id_a"))
    pairs = a.select(
        "table_id_a",
        F.explode(F.slice("ids", F.col("i") + 2, F.lit(len(rules) or 1))).alias("table_id_b"),
    )
    return pairs.groupBy("table_id_a", "table_id_b").agg(F.count("*").alias("files"))


def pattern_coverage(files: DataFrame, entity: DataFrame) -> DataFrame:
    """Per routing rule: files its pattern matches, files it wins, and files
    it loses to a lower table_id.  Rules that match nothing (including
    POSIX-class patterns) report zeros, so dead or shadowed specs stand
    out.  One pass over the listing: each file contributes one flag per
    rule, bounded by the number of rules."""
    spark = files.sparkSession
    rules = load_rules(entity)
    live = {r.table_id for r in _live_rules(spark, rules)}
    fname = base_name(F.col("path"))
    flags = []
    for r in rules:
        if r.table_id in live:
            flags.append(F.struct(F.lit(r.table_id).alias("table_id"), _match(fname, r).alias("m")))
    if not flags:
        counts = spark.createDataFrame([], "table_id int, matched bigint, routed bigint")
    else:
        per_file = files.select(F.array(*flags).alias("_f"))
        per_file = per_file.select(
            "_f", F.array_min(F.transform(F.filter("_f", lambda x: x["m"]), lambda x: x["table_id"])).alias("_win")
        )
        exploded = per_file.select(F.explode("_f").alias("x"), "_win").where(F.col("x.m"))
        counts = exploded.groupBy(F.col("x.table_id").alias("table_id")).agg(
            F.count("*").alias("matched"), F.count_if(F.col("x.table_id") == F.col("_win")).alias("routed")
        )
    names = spark.createDataFrame([(r.table_id, r.table_nm) for r in rules], "table_id int, table_nm string")
    return names.join(counts, "table_id", "left").select(
        "table_id",
        "table_nm",
        F.coalesce("matched", F.lit(0)).cast("long").alias("matched"),
        F.coalesce("routed", F.lit(0)).cast("long").alias("routed"),
        (F.coalesce("matched", F.lit(0)) - F.coalesce("routed", F.lit(0))).cast("long").alias("shadowed"),
    )
