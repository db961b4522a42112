import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeload.llm import toxicity
from lakeload.llm.common import prepare


def test_passages_equal_definition():
    """Repeatedly taking the best run, then the best to its left and right,
    gives the same passages."""

    def split(scores, at):
        sums = np.concatenate([[0], np.cumsum(scores)])
        best = max(((sums[j] - sums[i], -(j - i), i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0,))
        if best[0] <= 0:
            return []
        _, _, i, j = best
        return split(scores[:i], at) + [(at + i, at + j)] + split(scores[j:], at + j)

    r = np.random.default_rng(1)
    for _ in range(150):
        scores = r.normal(-0.2, 1, r.integers(0, 25))
        assert [(s, e) for s, e, _ in toxicity.passages(scores)] == split(scores, 0)


def corpus(n, seed):
    # Made-up words; "vile..." stands for abusive ones and has many endings.
    r = random.Random(seed)
    rows = []
    for k in range(n):
        bad = r.random() < 0.3
        ws = [f"w{r.randrange(400)}" for _ in range(r.randint(5, 300))]
        for _ in range(r.randint(2, 8) if bad else 0):
            ws.insert(r.randrange(len(ws)), f"Vile{r.choice('abcdefghij')}{r.randrange(9)}!")
        rows.append((k, " ".join(ws), int(bad)))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    prepare(spark)
    schema = "doc_id long, text string, label int"
    train = spark.createDataFrame(corpus(600, 1) + [(9001, None, 1), (9002, "", 0), (9003, "w1", None), (5, "twice", 0)], schema)
    model = toxicity.fit(train.drop("label"), train.select("doc_id", "label"))
    rows = corpus(300, 2) + [(None, None, 0), (9100, "", 0), (9101, "w1 " * 60_000 + "vilea1 vileb2 vilec3", 1)]
    test = spark.createDataFrame(rows, schema)
    got = test.select("label", toxicity.toxicity(F.col("text"), model).alias("t")).collect()
    right = [(r.t.score >= 0.7) == bool(r.label) for r in got]
    assert np.mean(right) > 0.97 and all(0 <= r.t.score <= 1 for r in got)
    low = min(r.t.score for r in got)
    assert got[-3].t.score == got[-2].t.score == low and got[-2].t.passages == []
    s = got[-1].t.passages
    assert len(s) == 1 and (s[0].start, s[0].end) == (60_000, 60_003)


def test_learns_from_short_texts(spark):
    # Made-up comments of three words; "vile..." stands for abusive ones.
    prepare(spark)
    rows = [(k, f"w{k % 37} {'vile' if k % 3 == 0 else 'kind'}{k % 11} w{k % 41}", int(k % 3 == 0)) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.fit(docs.drop("label"), docs.select("doc_id", "label"))
    assert model.weights[b"vile*"] > 0 > model.weights[b"kind*"]


def test_few_labels_rank_other_texts(spark):
    # Made-up texts, eight of them abusive ("vile..."); no word is in many of these.
    prepare(spark)
    r = random.Random(3)
    rows = []
    for k in range(160):
        ws = [f"w{r.randrange(3000)}" for _ in range(60)]
        bad = k % 8 == 0
        rows.append((k, " ".join(ws + r.sample([f"vile{c}" for c in "abcdef"], 4) * bad), int(bad)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.fit(docs.drop("label"), docs.where("doc_id < 64").select("doc_id", "label"))
    got = docs.where("doc_id >= 64").select("label", toxicity.toxicity(F.col("text"), model)["score"].alias("s")).collect()
    bad, good = ([x.s for x in got if x.label == y] for y in (1, 0))
    assert np.mean([b > g for b in bad for g in good]) > 0.9


def test_texts_with_a_common_footer_are_all_learned_from(spark):
    # Made-up texts that end alike, and one copied many times.
    prepare(spark)
    footer = "all rights reserved by the made up company"
    rows = [(k, " ".join(f"w{k}x{n}" for n in range(30)) + f" {footer}", k % 2) for k in range(40)]
    rows += [(100 + k, rows[0][1], 0) for k in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int").drop("label")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(7, 0)], "doc_id long, label int")
    seen = []
    keep = toxicity._without_copies
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(toxicity, "_without_copies", lambda train: seen.append(keep(train)) or seen[-1])
        models = [toxicity.fit(docs, labels) for _ in range(2)]
    assert sorted(r.doc_id for r in seen[0].select("doc_id").collect()) == list(range(40))
    assert models[0] == models[1]


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, label int")
    score = docs.select(toxicity.toxicity(F.col("text"), toxicity.fit(docs, none)).alias("t")).first().t.score
    assert 0 <= score <= 1
