import math
import random
from collections import Counter

import numpy as np
import pytest

from lakeload.llm import language_model as lm
from lakeload.llm.common import prepare


def test_elias_fano():
    r = np.random.default_rng(0)
    for top, size in [(1, 1), (1, 500), (90, 4000), (1 << 40, 3000), ((1 << 63) - 1, 2000), (1 << 20, 0)]:
        values = np.sort(r.integers(0, top, size, endpoint=True))
        coded = lm.EliasFano.encode(values)
        at = r.permutation(size)
        assert (coded[at].astype(np.int64) == values[at]).all()
        asked = np.concatenate([values, r.integers(0, top, 50)]).astype(np.uint64)
        places = coded.find(asked)
        held = set(values.tolist())
        assert all((p >= 0 and values[p] == v) if v in held else p == -1 for p, v in zip(places.tolist(), asked.tolist()))


def test_packed_integers():
    r = np.random.default_rng(1)
    for bits in (0, 1, 7, 32, 33, 56):
        values = r.integers(0, 1 << bits, 1000)
        assert (lm.Packed.encode(values)[np.arange(1000)].astype(np.int64) == values).all()
    assert len(lm.Packed.encode(np.zeros(0, np.int64))[np.zeros(0, np.int64)]) == 0


def test_tally_and_sent_counts():
    r = np.random.default_rng(2)
    for top in (3, 1 << 62):
        gram, last, n = r.integers(0, top, 900), r.integers(0, 1 << 20, 900) % 4, r.integers(1, 400, 900)
        want = Counter()
        for g, l, c in zip(gram.tolist(), last.tolist(), n.tolist()):
            want[g, l] += c
        found = lm.tally(gram, last, n)
        assert [((g, l), c) for g, l, c in zip(*(x.tolist() for x in found))] == sorted(want.items())
        assert all((a == b).all() for a, b in zip(lm.unpacked(lm.packed(*found), len(found[0])), found))


def test_tally_of_single_entries():
    r = np.random.default_rng(4)
    for top in (3, 1 << 62):
        gram, last = r.integers(0, top, 900), r.integers(0, 4, 900)
        want = lm.tally(gram, last, np.ones(900, np.int64))
        assert all((a == b).all() for a, b in zip(lm.tally(gram, last), want))


def test_ranges():
    r = np.random.default_rng(5)
    for top in (40, 1 << 62):
        keys = np.append(r.integers(0, top, 500), -1)
        lows = [0, top // 4, top // 2]
        found = lm._ranges(keys, lows)
        assert [k for k, _ in found] == [0, 1, 2]
        assert np.concatenate([keys[at] for _, at in found]).tolist() == np.sort(keys)[1:].tolist()
        assert all((np.searchsorted(lows, keys[at], "right") == k + 1).all() for k, at in found)


def test_successors_of_even_and_uneven_ranges():
    r = np.random.default_rng(3)
    spread = [np.unique(r.integers(0, 1 << 20, n)) for n in (1, 2, 5, 4000, 3, 60)]
    ranges = [*spread, np.array([0]), np.arange(90), np.append(np.arange(500), 1 << 20)]
    values, edges = np.concatenate(ranges), np.cumsum([0, *map(len, ranges)])
    arrays = {"next": lm.Packed.encode(values), "steps": lm.steps(edges[:-1], edges[1:], values)}
    for low, high in zip(edges, edges[1:]):
        asked = np.concatenate([values[low:high], r.integers(0, 1 << 21, 300), [0, -1]])
        start, end = np.full(len(asked), low), np.full(len(asked), high)
        found = lm.successors(arrays["next"], *lm._near(arrays, start, end, asked), asked)
        places = {v: n for n, v in enumerate(values[low:high].tolist(), low)}
        assert found.tolist() == [places.get(v, -1) for v in asked.tolist()]


def test_look_ups_read_few_values(spark, monkeypatch):
    """Also where a word has very many successors."""
    prepare(spark)
    texts = [" ".join(f"the w{n}" for n in range(k, 40000, 40)) for k in range(40)]
    model = lm.train(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    read, get = [], lm.Packed.__getitem__
    monkeypatch.setattr(lm.Packed, "__getitem__", lambda self, at: read.append(np.size(at)) or get(self, at))
    hashes, first = lm._tokens(texts)
    count, _, _ = lm.probabilities(model, hashes, first)
    assert count.min() == 1 and count.max() == 40000
    assert sum(read) < 8 * len(hashes)


def test_large_counts(tmp_path):
    n = np.array([1, 254, 255, 256, 1 << 40, 3])
    lm.save(f"{tmp_path}/counts", lm.counts(n))
    part = lm.Part(f"{tmp_path}/counts", 0, 10, len(n))
    assert lm.counts_of((part,), np.array([14, -1, 12, 10, 11, 13, 15])).tolist() == [1 << 40, 0, 255, 1, 254, 256, 3]


def reference(texts):
    """The same model by dictionaries."""
    split = [(t or "").encode().lower().split() + [lm.END] for t in texts]
    grams = [Counter(tuple(s[i : i + k]) for s in split for i in range(len(s) - k + 1)) for k in (1, 2, 3)]
    total, size = sum(grams[0].values()), len(grams[0])

    def p(gram):
        if len(gram) == 1:
            return (grams[0][gram] + 1) / (total + size + 1)
        context = gram[:-1]
        known = grams[len(context) - 1].get(context, 0) if context[-1] != lm.END else 0
        if not known:
            return p(gram[1:])
        after = [c - lm.DISCOUNT for g, c in grams[len(context)].items() if g[:-1] == context]
        return max(grams[len(context)].get(gram, 0) - lm.DISCOUNT, 0) / known + (1 - sum(after) / known) * p(gram[1:])

    return p, grams[0], total, size


def test_scores_equal_dictionary_model(spark):
    prepare(spark)
    r = random.Random(1)
    text = lambda n: " ".join(r.choice("The a of cat É dog runs fast and far".split()) for _ in range(n))
    rows = [(n, text(r.randint(0, 30)), "x") for n in range(60)] + [(100, None, "x"), (None, text(9), "x"), (3, text(9), "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    model = lm.train(docs)
    p, counts, total, size = reference([t for _, t, _ in rows])
    assert (model.tokens, model.vocabulary) == (total, size)
    asked = [text(12), "", None, "unseen words of the cat", "the " * 3000]
    got = spark.createDataFrame([(n, t) for n, t in enumerate(asked)], "doc_id long, text string")
    got = sorted(got.select("doc_id", lm.score(got["text"], model).alias("s")).collect())
    for t, (_, s) in zip(asked, got):
        ws = (t or "").encode().lower().split() + [lm.END]
        assert (s.n_tokens, s.n_known) == (len(ws), sum(counts[w,] > 0 for w in ws))
        assert s.base_score == pytest.approx(sum(math.log10(p((w,))) for w in ws))
        want = sum(math.log10(p(tuple(ws[max(0, i - 2) : i + 1]))) for i in range(len(ws)))
        assert s.score == pytest.approx(want, rel=1e-3)
    # Probabilities of all known words and one unknown word sum to one.
    assert sum(p((b"the", b"cat", *w)) for w in [*counts, (b"?",)]) == pytest.approx(1)
    empty = lm.train(docs.where("false"))
    assert docs.select(lm.score(docs["text"], empty).alias("s")).where("s.score is null or s.n_known > 0").count() == 0
