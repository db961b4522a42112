import hashlib
import random
import string

import pytest
from pyspark.sql import functions as F

from lakeload.llm.exact_dedup import CHUNKS, equal_texts

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def expected(rows):
    groups = {}
    for d, t in rows:
        groups.setdefault((t or "").translate(LOWER), []).append(d)
    out = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        sha = hashlib.sha256(text.encode()).hexdigest()
        out += [(i, keep, len(ids), i == keep, sha) for i in ids]
    return sorted(out, key=str)


def rows():
    r = random.Random(4)
    long = ["".join(r.choices("abe \né", k=9000)) for _ in range(4)]
    # Long texts that differ in one place only, so they share most chunks.
    texts = long + [t[:7000] + "#" + t[7001:] for t in long] + ["x" * 20000, "x" * 20001, "", None, "É", "é", "A b", "a B", " a b"]
    return [(n, r.choice(texts)) for n in range(150)] + [(None, "alone"), (None, ""), (3, "twice"), (3, "twice")]


@pytest.mark.parametrize("identify", [F.xxhash64, lambda c: F.length(c) % 3], ids=["hash", "colliding"])
def test_equals_grouping_by_text(spark, identify):
    df = spark.createDataFrame([(*r, "x") for r in rows()], "doc_id long, text string, recipe string")
    assert sorted(map(tuple, equal_texts(df, identify).collect()), key=str) == expected(rows())


def test_empty_table_and_whole_chunks(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert equal_texts(empty).count() == 0
    texts = spark.createDataFrame([(t or "",) for _, t in rows()], "text string")
    joined = F.concat_ws("", F.regexp_extract_all("text", F.lit(CHUNKS), F.lit(0)))
    assert texts.where(joined != F.col("text")).count() == 0


def test_plan_has_no_python(spark):
    df = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    plan = equal_texts(df)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "CartesianProduct" not in plan
