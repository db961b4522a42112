"""Zip and Excel inputs built by the test, round-tripped through staging."""

import io
import os
import tracemalloc
import zipfile

import pyarrow as pa

from lakeload.sources import archives
from lakeload.sources.archives import unzip_files, unsafe_member

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members:
            z.writestr(name, data)
    return buf.getvalue()


def _xlsx(sheets, shared):
    wb = (
        '<workbook xmlns="%s" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>' % MAIN
        + "".join(f'<sheet name="S{i}" sheetId="{i}" r:id="rId{i}"/>' for i in range(1, len(sheets) + 1))
        + "</sheets></workbook>"
    )
    rels = (
        '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        + "".join(f'<Relationship Id="rId{i}" Type="ws" Target="worksheets/sheet{i}.xml"/>' for i in range(1, len(sheets) + 1))
        + "</Relationships>"
    )
    sst = f'<sst xmlns="{MAIN}">' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>"
    parts = [("xl/workbook.xml", wb), ("xl/_rels/workbook.xml.rels", rels), ("xl/sharedStrings.xml", sst)]
    parts += [(f"xl/worksheets/sheet{i}.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>') for i, body in enumerate(sheets, 1)]
    return _zip(parts)


def test_member_names():
    assert unsafe_member("../x.csv") and unsafe_member("/etc/x") and unsafe_member("a/../../b")
    assert not unsafe_member("cast_part1.csv") and not unsafe_member("dir/x..csv")


def test_unzip_good_bad_escape(spark, tmp_dir):
    rows = [
        ("file:/lake/cast_1.zip", _zip([("p1.csv", "a|b\n1|2\n"), ("dir/", ""), ("dir/p2.csv", "a|b\n3|4\n")])),
        ("file:/lake/cast_bad.zip", b"PK\x03\x04truncated"),
        ("file:/lake/cast_escape.zip", _zip([("../x.csv", "a|b\n"), ("ok.csv", "a|b\n")])),
    ]
    df = spark.createDataFrame(rows, "path string, content binary")
    out = sorted((r.path, r.member, r.size, r.ok, r.location is not None) for r in unzip_files(df, tmp_dir + "/stage").collect())
    assert out == [
        ("file:/lake/cast_1.zip", "dir/p2.csv", 8, True, True),
        ("file:/lake/cast_1.zip", "p1.csv", 8, True, True),
        ("file:/lake/cast_bad.zip", None, None, False, False),
        ("file:/lake/cast_escape.zip", "../x.csv", 4, False, False),
        ("file:/lake/cast_escape.zip", "ok.csv", 4, True, True),
    ]
    written = [os.path.join(d, f) for d, _, fs in os.walk(tmp_dir) for f in fs]
    assert all(p.startswith(tmp_dir + "/stage/") for p in written)


def test_archives_are_copied_one_at_a_time(tmp_dir):
    # Made-up archives of 1 MB each.
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("a.csv", b"x" * (1 << 20))
    batch = pa.RecordBatch.from_pydict({"path": [f"z{k}" for k in range(30)], "content": [buf.getvalue()] * 30})
    tracemalloc.start()
    try:
        assert sum(b.num_rows for b in archives._expand(tmp_dir, True)([batch])) == 30
        assert tracemalloc.get_traced_memory()[1] < 10 << 20
    finally:
        tracemalloc.stop()
