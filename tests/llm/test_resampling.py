"""Weights and the draw against a direct count of every run of words."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from lakeload.llm import resampling
from lakeload.llm.common import prepare

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest=2):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    ws = WORD.findall(lower)
    runs = [" ".join(ws[i : i + n]) for n in range(1, longest + 1) for i in range(len(ws) - n + 1)]
    return len(ws), [zlib.crc32(r.encode()) % 10000 for r in runs]


def test_runs_have_the_crc_of_their_text():
    # Made-up words, one of them longer than a digit of the shift.
    texts = [[b"a", b"bc", b"x" * 70_000, "é".encode()], [], [b"d"], [b"e", b"f"]]
    owner, crcs = resampling.run_crcs(texts, 3)
    want = [(t, zlib.crc32(b" ".join(ws[i : i + n]))) for n in (1, 2, 3) for t, ws in enumerate(texts) for i in range(len(ws) - n + 1)]
    assert list(zip(owner.tolist(), crcs.tolist())) == want
    assert resampling.run_crcs([[]], 2)[1].tolist() == []


def expected(docs, target, least=20):
    s, t = Counter(), Counter()
    for rows, held in ((docs, s), (target, t)):
        for _, text in rows:
            held.update(features(text)[1])
    all_s, all_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (all_s + 10000) / ((s[b] + 1) * (all_t + 10000))))
    rows = []
    for i, text in docs:
        n, found = features(text)
        weight = math.floor(sum(map(gain, found)) / len(found)) if found else 0
        score = None
        if i is not None:
            h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([i, n, len(found), weight, score, None])
    fit = sorted((r for r in rows if r[1] >= least and r[4] is not None), key=lambda r: (-r[4], r[0]))
    for place, r in enumerate(fit[: 25 * len(fit) // 100], 1):
        r[5] = place
    return sorted(map(tuple, rows), key=str)


def test_draw_equals_direct_count(spark):
    prepare(spark)
    r = random.Random(3)
    vocabulary = ["the", "Cat", "sat", "ÉTÉ", "mat-mat", "x1", "日本", "dog\x00dog"]
    docs = [(n, " ".join(r.choices(vocabulary, k=r.randint(0, 60)))) for n in range(300)]
    docs += [(900, None), (901, ""), (None, "the cat " * 30), (902, "word " * 100_000), (902, "word " * 100_000), (5, docs[5][1])]
    target = [(1, "the cat sat"), (2, None), (3, "été été x1")]
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int")
    got = resampling.resample(frame, spark.createDataFrame(target, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == expected(docs, target)


def test_empty_tables(spark):
    prepare(spark)
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(none, none).count() == 0
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [tuple(r)[:4] for r in resampling.resample(one, none).collect()] == [(1, 2, 3, -693)]  # floor(1000 ln(10003 / 20000))
    assert np.array_equal(resampling.bucket_counts(none, 2, 10), np.zeros(10))
