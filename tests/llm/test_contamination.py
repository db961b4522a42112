import hashlib
import random
import re

import pytest

from lakeload.llm import contamination, jobs

WORD = re.compile("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+")


def split(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return WORD.findall(lower)


def expected(docs, items, size):
    out = []
    for d, text in docs:
        ws, hit, ids = split(text), set(), set()
        for item, t in items:
            iw = split(t)
            n = min(size, len(iw))
            for at in range(len(iw) - n + 1 if iw else 0):
                for s in range(len(ws) - n + 1):
                    if ws[s : s + n] == iw[at : at + n]:
                        hit.update(range(s, s + n))
                        ids.add("" if item is None else str(item))
        sha = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
        out.append((d, len(ws), len(hit), len(ids), sha, bool(hit) and 20 * len(hit) >= len(ws)))
    return sorted(out, key=str)


@pytest.mark.parametrize("block_chars", [50, 8_000_000])
def test_equals_brute_force(spark, tmp_dir, monkeypatch, block_chars):
    monkeypatch.setattr(contamination, "BLOCK_CHARS", block_chars)
    r = random.Random(3)
    some = lambda n: " ".join(r.choice("The the É é a-b c_d x9 of [sic] 日本".split()) for _ in range(n))
    items = [(n, some(r.choice([3, 12, 13, 14, 40]))) for n in range(12)]
    items += [(3, some(20)), (100, None), (101, "--"), (None, some(15)), (102, items[0][1])]
    docs = [(n, some(200)) for n in range(20)]
    docs += [(100 + n, f"{some(5)}. {(t or '').upper()}, {some(r.choice([0, 3, 900]))}") for n, (_, t) in enumerate(items)]
    docs += [(200, None), (201, ""), (202, "?!"), (None, items[1][1]), (7, items[1][1])]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    got = sorted(map(tuple, jobs.contaminated_documents(spark, tmp_dir).collect()), key=str)
    assert got == expected(docs, items, 13)
    assert any(x[2] for x in got) and not all(x[2] for x in got)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    blocks = contamination.write_index(none)
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    found = docs.select(contamination.contamination(docs["text"], blocks).alias("f")).first().f
    assert (found.n_words, found["spans"], found["items"]) == (2, [], [])
    assert docs.where("false").select(contamination.contamination(docs["text"], blocks)).count() == 0
