"""Score texts for toxicity by their densest toxic passages.

Words get a log-odds weight between toxic and other labelled texts, with a
Dirichlet prior from both together, so that rare words stay near zero; only
words with a significant weight are kept.  Beginnings of words count as well,
for inflected forms that no label has shown.  Every other word costs a little.
A linear scan finds all maximal-scoring passages of a text.  How high the best
passage of a harmless text of some length may score follows an extreme-value
distribution, which turns passage scores into evidence beyond chance; a
logistic curve, fitted on the same labelled texts, turns the sum of that
evidence into a probability.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import cached_property
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.llm.common import bare_words, table
from lakeload.session import cut

#: Labelled texts that a model is fitted on, at most.
SAMPLE = 20_000
#: Lengths in bytes of the word beginnings that carry weights.
STEMS = (6, 4)
#: No word's form; counts the texts themselves.
TEXTS = b""
#: Words whose score a worker remembers.
CACHE_WORDS = 500_000


def forms(word: bytes) -> list[bytes]:
    """The word, then its beginnings, the longest first."""
    return [word, *(word[:n] + b"*" for n in STEMS if len(word) > n)]


class _Scores(dict):
    """Score of any word: the weight of its first form that has one."""

    def __init__(self, weights: dict[bytes, float], background: float):
        self.weights, self.background = weights, background

    def __missing__(self, word: bytes) -> float:
        if len(self) > CACHE_WORDS:
            self.clear()
        self[word] = score = next((self.weights[f] for f in forms(word) if f in self.weights), self.background)
        return score


@dataclass(frozen=True)
class Model:
    weights: dict[bytes, float]  # by form
    background: float  # of a word without weight; negative
    scale: float = 1.0  # lambda of the extreme-value distribution
    logk: float = -2.0  # its log K
    slope: float = 1.0
    intercept: float = 0.0

    @cached_property
    def scores(self) -> _Scores:
        return _Scores(self.weights, self.background)


def passages(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring runs (start, end, score), in one pass (Ruzzo and
    Tompa): a run that starts lower and ends lower than a later one joins it."""
    total = np.concatenate([[0.0], np.cumsum(scores)])
    runs: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum after, last lower run
    for at in np.flatnonzero(scores > 0).tolist():
        start, end, low, high = at, at + 1, total[at], total[at + 1]
        j = len(runs) - 1
        while True:
            while j >= 0 and runs[j][2] >= low:
                j = runs[j][4]
            if j < 0 or runs[j][3] >= high:
                break
            start, low = runs[j][0], runs[j][2]
            last = runs[j][4]
            del runs[j:]
            j = last
        runs.append((start, end, low, high, j))
    return [(s, e, float(high - low)) for s, e, low, high, _ in runs]


def find_passages(ws: list[bytes], model: Model) -> list[tuple[int, int, float]]:
    return passages(np.fromiter(map(model.scores.__getitem__, ws), float, len(ws))) if ws else []


def evidence(found: list[tuple[int, int, float]], n: int, model: Model) -> float:
    """Sum over passages of how far their score is beyond chance."""
    return sum(max(0.0, model.scale * s - model.logk - np.log(max(n, 1))) for _, _, s in found)


def _count_forms(batches):
    schema = pa.schema([("form", pa.binary()), ("a", pa.int64()), ("b", pa.int64())])
    for batch in batches:
        held = (Counter(), Counter())
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            held[label].update({TEXTS, *(f for w in set(bare_words(text or "")) for f in forms(w))})
        every = list(held[0] | held[1])
        yield table(schema, every, [held[1][f] for f in every], [held[0][f] for f in every])


def _weights(train: DataFrame, least_z: float) -> dict[bytes, float]:
    """Log-odds of word forms by the number of texts that hold them.

    The more texts, the further chance alone takes some word, by about the root
    of twice the logarithm.  So with few texts of one label, a weight needs less
    than ``least_z`` to be significant; none could reach it."""
    counts = train.mapInArrow(_count_forms, "form binary, a long, b long").groupBy("form").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    counts = cut(counts)
    texts = counts.where(F.col("form") == F.lit(TEXTS)).first()
    counts = counts.where(F.col("form") != F.lit(TEXTS))
    totals = counts.agg(F.sum("a"), F.sum("b")).first()
    na, nb = (float(t or 0) for t in totals)
    if not na or not nb:
        return {}
    least_z = min(least_z, max(1.96, float(np.sqrt(2 * np.log(min(texts.a, texts.b))))))
    # The prior is a tenth of all counts, spread as in all texts together.
    one, other = 1.1 * F.col("a") + 0.1 * F.col("b"), 1.1 * F.col("b") + 0.1 * F.col("a")
    odds = F.log(one / (na + 0.1 * nb)) - F.log(other / (nb + 0.1 * na))
    known = counts.select("form", odds.alias("odds"), (odds / F.sqrt(1 / one + 1 / other)).alias("z"))
    return {bytes(r.form): r.odds for r in known.where(F.abs("z") >= least_z).collect()}


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, least_z: float = 3.5) -> Model:
    """Learn from labels (doc_id, label 0 or 1) of documents (doc_id, text).

    At most ``sample`` labelled rows are used, those whose ids hash lowest.
    Null labels are ignored, and an id labelled both ways counts as 1.  Without labels of both kinds every score is the
    share of label 1, or a half.
    """
    known = labels.where("label in (0, 1) and doc_id is not null").select("doc_id", F.col("label").cast("int").alias("label"))
    chosen = known.groupBy("doc_id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    @F.arrow_udf("struct<surface:long, words:array<long>>")
    def looks(texts: pa.Array) -> pa.Array:
        held = [bare_words(t) for t in texts.to_pylist()]
        rows = [{"surface": fingerprint(ws), "words": sorted({crc32(w) for w in ws})} for ws in held]
        return pa.array(rows, pa.struct([("surface", pa.int64()), ("words", pa.list_(pa.int64()))]))

    train = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    train = cut(train.select("doc_id", "text", "label", looks("text").alias("l")).select("doc_id", "text", "label", "l.*"))
    weights = _weights(_without_copies(train), least_z)
    model = Model(weights, -0.05)

    @F.arrow_udf("struct<n:long, scores:array<double>>")
    def score(texts: pa.Array) -> pa.Array:
        rows = []
        for t in texts.to_pylist():
            ws = bare_words(t or "")
            rows.append({"n": len(ws), "scores": [s for _, _, s in find_passages(ws, model)]})
        return pa.array(rows, pa.struct([("n", pa.int64()), ("scores", pa.list_(pa.float64()))]))

    rows = train.select("label", score("text").alias("s")).collect()
    if not rows:
        return model
    labels_ = np.array([r.label for r in rows], float)
    scale, logk = _extreme_values([(max(r.s.scores, default=0.0), r.s.n) for r in rows if not r.label])
    model = Model(weights, model.background, scale, logk)
    x = np.array([evidence([(0, 0, s) for s in r.s.scores], r.s.n, model) for r in rows])
    return Model(weights, model.background, scale, logk, *_logistic(np.log1p(x), labels_))


def _without_copies(train: DataFrame) -> DataFrame:
    """Copies of a text would make its words look telling, so they count once.
    A text is a copy if it shares four fifths of its words with the first text
    that has the same five words as its surface."""
    alike = Window.partitionBy("surface").orderBy("doc_id", "text", "label")
    first = F.first("words").over(alike)
    shared = F.size(F.array_intersect("words", first)) >= 0.8 * F.size(F.array_union("words", first))
    return train.withColumn("copy", shared & (F.row_number().over(alike) > 1)).where("not copy").drop("copy")


def hash_five(*five: bytes) -> int:
    return crc32(b" ".join(five))


def fingerprint(ws: list[bytes]) -> int:
    """Least hash of five words in a row, or of all words if there are fewer."""
    return min(map(hash_five, *(ws[k:] for k in range(5)))) if len(ws) >= 5 else hash_five(*ws)


def _extreme_values(best: list[tuple[float, int]]) -> tuple[float, float]:
    """Scale and log K such that the best passage of a harmless text of n
    words exceeds a score with a chance of K n exp(-scale * score).  Where few
    harmless texts have a passage at all, only their share is fitted."""
    scores = np.array([s for s, _ in best if s > 0])
    share = (len(scores) + 0.5) / (len(best) + 1)
    scale, middle = Model.scale, np.median(scores) if len(scores) else 3.0
    if len(scores) >= 20:
        low, high = np.quantile(scores, [0.1, 0.9])
        scale = np.log(9.0) / max(high - low, 1e-6)
    n = np.mean([max(n, 1) for _, n in best]) if best else 1.0
    return float(scale), float(np.log(share / 2) + scale * middle - np.log(n))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept by Newton steps with a weak pull to zero."""
    design, beta = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + 0.01 * np.eye(2)
        beta += np.clip(np.linalg.solve(hessian, design.T @ (y - p) - 0.01 * beta), -2, 2)
    return float(max(beta[0], 0)), float(beta[1])


def toxicity(text: Column, model: Model) -> Column:
    """Probability that a text is toxic, and its toxic passages (ranges of
    words).  Null and empty texts have no passage and the lowest score."""

    @F.arrow_udf("struct<score:double, passages:array<struct<start:long, end:long, score:double>>>")
    def score(texts: pa.Array) -> pa.Array:
        rows = []
        for t in texts.to_pylist():
            ws = bare_words(t or "")
            found = find_passages(ws, model)
            x = model.slope * np.log1p(evidence(found, len(ws), model)) + model.intercept
            spans = [{"start": s, "end": e, "score": v} for s, e, v in found if evidence([(s, e, v)], len(ws), model) > 0]
            rows.append({"score": 1 / (1 + np.exp(-x)), "passages": spans})
        return pa.array(rows, kind)

    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
    kind = pa.struct([("score", pa.float64()), ("passages", pa.list_(span))])
    return score(text)
