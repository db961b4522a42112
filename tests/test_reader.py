"""Typed delimited reads: PERMISSIVE parsing, path identity, charsets."""

import os
from datetime import date, datetime

from pyspark.sql import functions as F

from lakeload.sources.control import TableSpec
from lakeload.sources.delimited import CORRUPT_COL, read_delimited, repeated_keys

SPEC = TableSpec(
    table_id=1,
    table_nm="t",
    scd_type=1,
    columns=(("id", "long"), ("s", "string"), ("d", "date")),
    key_cols=("id",),
    tracked_cols=(),
    header=True,
    delimiter=",",
    encoding="UTF-8",
    preproc="na",
)

# Odd records made up for the test: a quoted field with a comma, doubled
# quotes and a newline; a bad number; short and long rows; a blank line;
# leading spaces; the text NULL.
ODD = (
    "﻿x,y,z\r\n"
    '1,"a,""b""\nc",2024-01-05\r\n'
    "zz,bad,2024-01-05\r\n"
    "3,short\r\n"
    "4,long,2024-01-05,extra\r\n"
    "\r\n"
    '5,"",2024-1-5\r\n'
    "6,,01/02/2024\r\n"
    " 7, sp ,2024-01-05\r\n"
    "9,NULL,\r\n"
)


def _listing(spark, files):
    rows = [(f"file:/lake/{name}", f"file:{path}", datetime(2026, 1, 1 + i), os.path.getsize(path)) for i, (name, path) in enumerate(files)]
    return spark.createDataFrame(rows, "path string, location string, modification_time timestamp, length bigint")


def test_permissive_rules_and_identity(spark, tmp_dir):
    name = "odd dir/100%_x+y é.csv"
    local = os.path.join(tmp_dir, name)
    os.makedirs(os.path.dirname(local))
    with open(local, "w", encoding="utf-8", newline="") as fh:
        fh.write(ODD)
    rows = read_delimited(_listing(spark, [(name, local)]), SPEC, keep_corrupt=True).cache()
    got = {r._pos: r for r in rows.collect()}
    ordered = [got[k] for k in sorted(got)]
    assert {r.path for r in ordered} == {f"file:/lake/{name}"}
    values = [(r.id, r.s, r.d, r[CORRUPT_COL] is not None) for r in ordered]
    assert values == [
        (1, 'a,"b"\nc', date(2024, 1, 5), False),
        (None, "bad", date(2024, 1, 5), True),
        (3, "short", None, True),
        (4, "long", date(2024, 1, 5), True),
        (5, None, date(2024, 1, 5), False),
        (6, None, None, True),
        (None, " sp ", date(2024, 1, 5), True),
        (9, "NULL", None, False),
    ]


def test_latin1_headerless_and_repeats(spark, tmp_dir):
    spec = TableSpec(5, "g", 1, (("id", "integer"), ("name", "string")), ("id",), (), False, ";", "ISO-8859-1", "na")
    local = os.path.join(tmp_dir, "genre_list_1.txt")
    with open(local, "wb") as fh:
        fh.write("1;Comédie\n2;Épouvante\n2;Drame\n;Sans clé\n".encode("latin-1"))
    rows = read_delimited(_listing(spark, [("genre_list_1.txt", local)]), spec)
    assert sorted((r.id or 0, r.name) for r in rows.collect()) == [(0, "Sans clé"), (1, "Comédie"), (2, "Drame"), (2, "Épouvante")]
    rep = repeated_keys(rows, ["id"]).collect()
    assert [(r.id, r.n) for r in rep] == [(2, 2)]


def test_many_files_one_scan_keeps_paths(spark, tmp_dir):
    files = []
    for i in range(3):
        local = os.path.join(tmp_dir, f"f{i}.csv")
        with open(local, "w") as fh:
            fh.write("id,s,d\n" + "".join(f"{i * 10 + j},v,2024-01-01\n" for j in range(i + 1)))
        files.append((f"f{i}.csv", local))
    rows = read_delimited(_listing(spark, files), SPEC)
    counts = {r.path: r["count"] for r in rows.groupBy("path").count().collect()}
    assert counts == {"file:/lake/f0.csv": 1, "file:/lake/f1.csv": 2, "file:/lake/f2.csv": 3}
    assert rows.where(F.col("path").isNull()).count() == 0


def test_only_plain_numbers_and_dates_are_valid(spark, tmp_dir):
    columns = (("x", "double"), ("d", "date"), ("t", "timestamp"))
    spec = TableSpec(1, "t", 1, columns, ("x",), (), False, ",", "UTF-8", "na")
    local = os.path.join(tmp_dir, "values.csv")
    # Well-formed values, then one fault a line, made up for the test.
    lines = ["1.5,2024-1-5,2024-01-05 01:02:03", "-2e3,,", " 1.5,,", "1.5d,,", "1, 2024-01-05,", "2,2024,", "3,,2024-01-05"]
    with open(local, "w") as fh:
        fh.write("\n".join(lines))
    rows = read_delimited(_listing(spark, [("values.csv", local)]), spec, keep_corrupt=True).cache().orderBy("_pos").collect()
    assert [r.x for r in rows] == [1.5, -2000.0, None, None, 1.0, 2.0, 3.0]
    assert [r.d for r in rows] == [date(2024, 1, 5)] + [None] * 6
    assert [r.t for r in rows] == [datetime(2024, 1, 5, 1, 2, 3)] + [None] * 6
    assert [r[CORRUPT_COL] is None for r in rows] == [True, True] + [False] * 5
