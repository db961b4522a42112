"""Line labelling against all labellings, measures against plain counts, and
verdicts against labels that training has not seen."""

import itertools
import random
import re

import numpy as np
from pyspark.sql import functions as F

from lakeload.llm import jobs, line_labels
from lakeload.llm.common import id_fold, prepare


def some_field(seed):
    r = np.random.default_rng(seed)
    return line_labels.Field(r.normal(size=line_labels.WEIGHTS), r.normal(size=(2, 2)))


def log_weight(field, shapes, labels):
    score = field.weights[shapes].sum(axis=1)
    return sum(s for s, y in zip(score, labels) if y) + sum(field.follows[a, b] for a, b in zip(labels, labels[1:]))


def test_decoding_and_gradient_equal_all_labellings():
    field = some_field(1)
    r = np.random.default_rng(2)
    sizes = np.array([3, 0, 5, 1, 5])
    shapes = np.stack([r.integers(a, b, sizes.sum()) for a, b in zip(line_labels._FIRST, line_labels._FIRST[1:])], axis=1)
    given = r.integers(0, 2, sizes.sum())
    got = field.label(shapes, sizes)

    def log_chance(field):
        total, at = 0.0, 0
        for n in sizes:
            every = [log_weight(field, shapes[at : at + n], ls) for ls in itertools.product([0, 1], repeat=int(n))]
            total += log_weight(field, shapes[at : at + n], given[at : at + n]) - np.log(np.exp(every).sum())
            at += n
        return total

    at = 0
    for n in sizes:
        best = max(itertools.product([0, 1], repeat=int(n)), key=lambda ls: log_weight(field, shapes[at : at + n], ls))
        assert got[at : at + n].tolist() == list(best)
        at += n
    on_weights, on_follows = line_labels._gradient(field, shapes, sizes, given)
    for k in range(line_labels.WEIGHTS):
        moved = line_labels.Field(field.weights + 1e-5 * (np.arange(line_labels.WEIGHTS) == k), field.follows)
        assert abs((log_chance(moved) - log_chance(field)) / 1e-5 - on_weights[k]) < 1e-3
    for k in range(4):
        moved = line_labels.Field(field.weights, field.follows + 1e-5 * (np.arange(4) == k).reshape(2, 2))
        assert abs((log_chance(moved) - log_chance(field)) / 1e-5 - on_follows.ravel()[k]) < 1e-3


def plain(text):
    ws = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(ws[i : i + 8]) for i in range(len(ws) - 7)]
    hit = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(8)}
    lines = [ln for ln in (text or "").split("\n")]
    again = sum(ln in lines[:i] and bool(re.search(r"[^\x20\x09-\x0D]", ln)) for i, ln in enumerate(lines))
    failed = len(ws) < 20 or 100 * len(hit) > 30 * len(ws)
    return len(ws), sum(map(len, ws)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(hit), failed


def test_measures_equal_plain_counts(spark):
    prepare(spark)
    r = random.Random(4)
    # Made-up words and separators.
    texts = ["".join(w + s for w, s in zip(r.choices(["a", "Bé", "c|", "日本", "#1"], k=n), r.choices(" \n\t\r\x0b\x1c ", k=n))) for n in range(0, 150, 3)]
    texts += [None, "", "\n\n", " \r\n \r\n", "x y\nx y\nx y ", "one two three four five six seven eight " * 3, "w" * 50_000 + " end"]
    rows = [(n, t, 0) for n, t in enumerate(texts)] + [(None, "a b", 1), (3, texts[3], 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    got = line_labels.judge(frame, some_field(3))
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    want = [(i, *plain(t)) for i, t, _ in rows]
    assert sorted(map(tuple, got.select("doc_id", *columns).collect()), key=str) == sorted(want, key=str)
    assert not got.where("kept and base_failed").count()


def test_no_labels_keep_all_that_pass(spark):
    prepare(spark)
    docs = spark.createDataFrame([(1, " ".join(map(str, range(30)))), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, label int")
    judged = line_labels.judge(docs, line_labels.fit(docs, none)).select("doc_id", "kept").collect()
    assert sorted(map(tuple, judged)) == [(1, True), (2, False)]
    assert line_labels.judge(docs.limit(0), line_labels.fit(docs.limit(0), none)).count() == 0


def test_boilerplate_lines_are_found_in_unseen_texts(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    judged = jobs.quality_documents(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    unseen = judged.where((id_fold(F.col("doc_id"), 3) == 1) & ~F.col("base_failed"))
    right = unseen.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int")), F.count("*")).first()
    assert right[0] > 0.95 and right[1] > 80
