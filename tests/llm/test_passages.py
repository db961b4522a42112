import random

import numpy as np

from lakeload.llm import passages
from lakeload.llm.common import prepare


def test_shared_passages_are_found_and_clean_texts_left(spark):
    prepare(spark)
    r = random.Random(6)
    some = lambda n: [f"w{r.randrange(3000)}" for _ in range(n)]
    shared = [some(r.randint(55, 80)) for _ in range(12)]
    rows, planted = [], {}
    for n in range(90):
        ws = some(r.randint(0, 300))
        if n < 60:
            at, p = r.randint(0, len(ws)), list(shared[n % 12])
            if n >= 48:
                p[r.randrange(len(p))] = "changed"
            planted[n] = (at, at + len(p))
            ws[at:at] = p
        elif n < 75:
            ws[0:0] = "all rights reserved by the made up company".split()
        rows.append((n, " ".join(ws), "x"))
    rows += [(500, None, None), (501, "", ""), (None, rows[0][1], "x"), (502, "one two", ""), (70, rows[70][1], "twice")]
    df = spark.createDataFrame(rows, "doc_id long, text string, start string")
    got = passages.repeated_passages(df, least_words=15).collect()
    hit = {g.doc_id for g in got}
    assert hit <= set(planted) and len(hit) >= 0.93 * len(planted)
    assert all(planted[g.doc_id][0] - 12 <= g.start and g.end <= planted[g.doc_id][1] + 12 for g in got)
    assert any(g.kept for g in got) and sum(not g.kept for g in got) >= 40
    assert passages.repeated_passages(df.where("false")).count() == 0


def find_copies(spark, shortest, longest, changed):
    """Made-up texts that share a passage two by two: what is found, and what
    there is, as start, end and whether it stays."""
    prepare(spark)
    r = random.Random(3)
    some = lambda n: [f"w{r.randrange(100_000)}" for _ in range(n)]
    rows, planted = [], {}
    for n in range(0, 800, 2):
        passage = some(r.randint(shortest, longest))
        for k in (n, n + 1):
            p = list(passage)
            if changed and k > n:
                p[r.randrange(15, len(p) - 15)] = "changed"
            rows.append((k, " ".join(some(60) + p + some(60))))
            planted[k] = (60, 60 + len(p), k == n)
    got = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    clusters = {g.doc_id: g.cluster_id for g in got}
    assert all(clusters.get(n) == clusters.get(n + 1) for n in range(0, 800, 2))
    return sorted((g.doc_id, g.start, g.end, g.kept) for g in got), sorted((k, *p) for k, p in planted.items())


def test_short_passages_are_found_whole(spark):
    found, planted = find_copies(spark, 25, 55, changed=False)
    assert found == planted


def test_passages_with_a_changed_word_are_found_whole(spark):
    found, planted = find_copies(spark, 51, 60, changed=True)
    assert found == planted


def test_marks_and_similarity():
    assert passages.intact_words(0.8, 25) == 24 and passages.intact_words(0.8, 15) == 15
    r = np.random.default_rng(2)
    shared = r.integers(0, 1 << 32, 24, dtype="u4")
    for _ in range(300):
        one, two = (np.concatenate([r.integers(0, 1 << 32, 40, dtype="u4"), shared, r.integers(0, 1 << 32, 40, dtype="u4")]) for _ in range(2))
        assert set(passages.marks(one, 24)[1]) & set(passages.marks(two, 24)[1])
    # 49 words with one changed have a similarity of 40 / 50, and 48 have less.
    shingles = lambda n: np.array([k for k in range(n - 4) if not 20 <= k <= 24])
    assert passages.spans(shingles(49), 0.8, 24) == [(0, 49)]
    assert len(passages.spans(shingles(48), 0.8, 24)) == 2


def test_words_from_two_documents_are_a_copy_of_neither(spark):
    prepare(spark)
    r = random.Random(4)
    some = lambda n: " ".join(f"w{r.randrange(100_000)}" for _ in range(n))
    rows = []
    for n in range(0, 90, 3):
        one, two = some(22), some(22)
        rows += [(n, f"{some(50)} {one} {some(50)}"), (n + 1, f"{some(50)} {two} {some(50)}"), (n + 2, f"{some(50)} {one} {two} {some(50)}")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert passages.repeated_passages(df).count() == 0
    assert passages.repeated_passages(df, least_words=20).count() >= 60
