"""Tell content from boilerplate line by line, and keep texts of content.

A linear-chain conditional random field labels the lines of a text: every line
has weights for its shape (length, capitals, signs, numbers, repetition), and
neighbouring lines pull each other to the same label.  The best labelling comes
from Viterbi decoding, for all texts of a batch at once, line by line.  A text
is kept if most of its words are in content lines.

Labels exist for whole texts only.  Training starts with every line labelled
as its text, then lets the field relabel the lines of poor texts, which often
hold good lines too.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.llm.common import slices, table, text_of

#: Labelled texts and lines that a field is fitted on, at most.
SAMPLE_TEXTS, SAMPLE_LINES = 5_000, 200_000
#: Symbols that running text hardly has.
SYMBOLS = b"#*$%&|<>"
#: Words in a row that count as repeated when a text has them twice.
WINDOW = 8

_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"
_SIGNS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
_SPACES = b" \t\n\x0b\x0c\r"
#: Upper bounds of the levels of each measure of a line, as shares of its bytes
#: or words; the last measures are yes or no.
_LEVELS = [
    np.array([2, 5, 12, 40]),  # words
    np.array([0.02, 0.1, 0.4, 0.7]),  # capitals
    np.array([0.02, 0.06, 0.12, 0.25]),  # punctuation and other signs
    np.array([0.001, 0.02, 0.06, 0.2]),  # symbols
    np.array([0.001, 0.05, 0.2, 0.5]),  # digits
    np.array([0.4, 0.7, 0.9, 0.99]),  # distinct words
    np.array([0.5]),  # ends like a sentence
    np.array([0.5]),  # equals an earlier line
]
_FIRST = np.cumsum([0, *(len(bounds) + 1 for bounds in _LEVELS)])
WEIGHTS = int(_FIRST[-1])


def shapes(lines: list[tuple[bytes, list[bytes], bool]]) -> np.ndarray:
    """One weight number per measure of each line (line, its words, whether it
    repeats an earlier one)."""
    if not lines:
        return np.zeros((0, len(_LEVELS)), np.int64)
    without = lambda line, signs: len(line) - len(line.translate(None, signs))
    measures = []
    for line, words, repeated in lines:
        size = max(len(line), 1)
        measures.append((
            len(words),
            without(line, _UPPER) / size,
            without(line, _SIGNS) / size,
            without(line, SYMBOLS) / size,
            without(line, _DIGITS) / size,
            len(set(words)) / max(len(words), 1),
            line.rstrip()[-1:] in b".!?:",
            repeated,
        ))
    columns = np.array(measures, float).T
    return np.stack([np.searchsorted(bounds, c) + first for bounds, c, first in zip(_LEVELS, columns, _FIRST)], axis=1)


class Field:
    """Weights of label 1 (boilerplate) over label 0 (content) for the lines'
    shapes, and of each label after each other one."""

    def __init__(self, weights: np.ndarray, follows: np.ndarray):
        self.weights, self.follows = weights, follows

    def label(self, shapes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Most probable labels of the lines of texts with ``sizes`` lines."""
        score = self.weights[shapes].sum(axis=1)
        order, first, going = _columns(sizes)
        labels, back = np.zeros(len(score), np.int64), np.zeros((len(score), 2), bool)
        best = np.zeros((len(order), 2))
        for step, n in enumerate(going):
            at = first[:n] + step
            if step:
                options = best[:n, :, None] + self.follows  # from, to
                back[at] = options[:, 1] > options[:, 0]
                best[:n] = options.max(axis=1)
            best[:n, 1] += score[at]
        state = (best[:, 1] > best[:, 0]).astype(np.int64)
        for step in range(len(going) - 1, -1, -1):
            at = first[: going[step]] + step
            labels[at] = state[: len(at)]
            state[: len(at)] = back[at, state[: len(at)]]
        return labels


def _columns(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts with lines by falling length, where their lines start, and how
    many of them have each further line."""
    order = np.argsort(-sizes, kind="stable")
    order = order[sizes[order] > 0]
    first = (np.cumsum(sizes) - sizes)[order]
    longest = int(sizes.max(initial=0))
    going = np.searchsorted(-sizes[order], -np.arange(longest), "left")
    return order, first, going


def _gradient(field: Field, shapes: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the labels' log-probability, by the forward-backward recursion."""
    score = field.weights[shapes].sum(axis=1)
    local = np.exp(np.stack([np.zeros(len(score)), np.clip(score, -30, 30)], axis=1))
    follows = np.exp(field.follows)
    order, first, going = _columns(sizes)
    ahead, after = np.empty((len(score), 2)), np.ones((len(score), 2))
    for step, n in enumerate(going):
        at = first[:n] + step
        now = local[at] * (ahead[at - 1] @ follows if step else 1.0)
        ahead[at] = now / now.sum(axis=1, keepdims=True)
    for step in range(len(going) - 2, -1, -1):
        at = first[: going[step + 1]] + step
        then = (local[at + 1] * after[at + 1]) @ follows.T
        after[at] = then / then.sum(axis=1, keepdims=True)
    share = ahead * after
    share /= share.sum(axis=1, keepdims=True)
    on_weights = np.bincount(shapes.ravel(), np.repeat(labels - share[:, 1], shapes.shape[1]), len(field.weights))
    later = np.setdiff1d(np.arange(len(score)), first)
    pair = ahead[later - 1][:, :, None] * follows * (local[later] * after[later])[:, None, :]
    pair /= pair.sum(axis=(1, 2), keepdims=True)
    seen = np.bincount(labels[later - 1] * 2 + labels[later], minlength=4).reshape(2, 2)
    return on_weights, seen - pair.sum(axis=0)


def fit_lines(shapes: np.ndarray, sizes: np.ndarray, labels: np.ndarray, steps: int = 150, pull: float = 1.0) -> Field:
    """The field under which known line labels are most probable, with a pull
    of all weights to zero.  Each weight has its own step size, which grows
    while its gradient keeps its sign (Rprop)."""
    x, size, last = np.zeros(WEIGHTS + 4), np.full(WEIGHTS + 4, 0.1), np.zeros(WEIGHTS + 4)
    for _ in range(steps if len(labels) else 0):
        field = Field(x[:WEIGHTS], x[WEIGHTS:].reshape(2, 2))
        up = np.concatenate([g.ravel() for g in _gradient(field, shapes, sizes, labels)]) - pull * x
        same = np.sign(up) * np.sign(last)
        size = np.clip(size * np.where(same > 0, 1.2, np.where(same < 0, 0.5, 1.0)), 1e-6, 1.0)
        last = np.where(same < 0, 0.0, up)
        x = x + np.sign(last) * size
    return Field(x[:WEIGHTS], x[WEIGHTS:].reshape(2, 2))


def fit_texts(shapes: np.ndarray, sizes: np.ndarray, poor: np.ndarray, rounds: int = 2) -> Field:
    """A field from labels of whole texts (1: poor).  A poor text in which the
    field finds no boilerplate keeps all its lines labelled as such."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    labels = poor[owner]
    field = fit_lines(shapes, sizes, labels)
    for _ in range(rounds):
        found = field.label(shapes, sizes) * poor[owner]
        some = np.bincount(owner, found, len(sizes)) > 0
        labels = np.where(some[owner], found, poor[owner])
        field = fit_lines(shapes, sizes, labels)
    return field


def repeated_words(texts: list[list[bytes]], window: int = WINDOW) -> np.ndarray:
    """Words of each text that lie in runs of ``window`` words which the text
    has twice or more.  Runs are numbered by joining the numbers of two shorter
    ones, so equal numbers mean equal words."""
    words = list(chain.from_iterable(texts))
    owner = np.repeat(np.arange(len(texts)), list(map(len, texts)))
    if len(words) < window:
        return np.zeros(len(texts), np.int64)
    number = {w: n for n, w in enumerate(dict.fromkeys(words))}
    runs, length = np.fromiter(map(number.__getitem__, words), np.int64, len(words)), 1
    while length < window:
        step = min(length, window - length)
        runs = np.unique(runs[:-step] * len(words) + runs[step:], return_inverse=True)[1]
        length += step
    inside = np.flatnonzero(owner[: len(runs)] == owner[window - 1 :])
    _, same, n = np.unique(owner[inside] * len(words) + runs[inside], return_inverse=True, return_counts=True)
    starts = inside[n[same] > 1]
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    edges[starts + window] -= 1
    return np.bincount(owner, np.cumsum(edges)[:-1] > 0, len(texts)).astype(np.int64)


def _lines(text: str) -> list[tuple[bytes, list[bytes], bool]]:
    """Lines with a word, their words, and whether an earlier line is equal."""
    found, seen = [], set()
    for line in text.encode("utf-8", "surrogatepass").split(b"\n"):
        words = line.split()
        if words:
            found.append((line, words, line in seen))
            seen.add(line)
    return found


def _describe(batches):
    schema = pa.schema([("label", pa.int64()), ("lines", pa.int64()), ("shapes", pa.binary())])
    for labels, texts in slices(batches, "label"):
        lines = list(map(_lines, texts))
        yield table(schema, labels, list(map(len, lines)), [shapes(ls).astype(np.uint8).tobytes() for ls in lines])


def fit(docs: DataFrame, labels: DataFrame, texts: int = SAMPLE_TEXTS, lines: int = SAMPLE_LINES) -> Field:
    """Learn from labels (doc_id, label; 1 for good texts, 0 for poor ones).

    At most ``texts`` labelled rows with ``lines`` lines together are used,
    those whose ids hash lowest; a text with over a hundredth of ``lines`` is
    left out.  A text labelled both ways counts as poor, and null labels are
    ignored.  Without labels of both kinds every line is content.
    """
    known = labels.where("label in (0, 1) and doc_id is not null").groupBy("doc_id").agg((1 - F.min("label")).cast("long").alias("label"))
    chosen = known.withColumn("place", F.xxhash64("doc_id")).orderBy("place", "doc_id").limit(texts)
    rows = text_of(docs).join(F.broadcast(chosen), "doc_id").select("label", "text")
    described = rows.mapInArrow(_describe, "label long, lines long, shapes binary").where(F.col("lines").between(1, max(lines // 100, 1)))
    total = F.sum("lines").over(Window.orderBy(F.xxhash64("shapes"), "shapes", "label").rowsBetween(Window.unboundedPreceding, 0))
    rows = described.limit(texts).withColumn("total", total).where(F.col("total") <= lines).collect()
    if len({r.label for r in rows}) < 2:
        return Field(np.zeros(WEIGHTS), np.zeros((2, 2)))
    held = np.frombuffer(b"".join(r.shapes for r in rows), np.uint8).reshape(-1, len(_LEVELS)).astype(np.int64)
    return fit_texts(held, np.array([r.lines for r in rows]), np.array([r.label for r in rows]))


_FIELDS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content_words"]


def _measure(field: Field):
    schema = pa.schema([("doc_id", pa.int64()), *((f, pa.int64()) for f in _FIELDS), ("content", pa.list_(pa.bool_()))])

    def measure(batches):
        for ids, texts in slices(batches):
            lines = list(map(_lines, texts))
            sizes = np.array(list(map(len, lines)), np.int64)
            every = list(chain.from_iterable(lines))
            content = field.label(shapes(every), sizes) == 0
            n = np.array([len(ws) for _, ws, _ in every], np.int64)
            owner = np.repeat(np.arange(len(texts)), sizes)
            in_lines = lambda values: np.bincount(owner, values, len(texts)).astype(np.int64)
            data = [t.encode("utf-8", "surrogatepass") for t in texts]
            count = lambda signs: [len(d) - len(d.translate(None, signs)) for d in data]
            yield table(
                schema,
                ids,
                in_lines(n),
                [len(t) - spaces for t, spaces in zip(texts, count(_SPACES))],
                count(SYMBOLS),
                in_lines([repeated for _, _, repeated in every]),
                repeated_words([list(chain.from_iterable(ws for _, ws, _ in ls)) for ls in lines]),
                in_lines(n * content),
                np.split(content, np.cumsum(sizes)[:-1]),
            )

    return measure


def judge(docs: DataFrame, field: Field, least_words: int = 20, most_repeated: int = 30, least_content: float = 0.5) -> DataFrame:
    """Measures of every text, which of its lines with words are content, and
    whether it is kept.

    A text fails outright (base_failed) with under ``least_words`` words or with
    over ``most_repeated`` percent of them in repeated runs; others are kept if
    ``least_content`` of their words are in content lines.  Null and empty texts
    fail.  Repeated rows are judged each for itself.  No shuffle.
    """
    columns = ", ".join(f"{f} long" for f in _FIELDS)
    found = text_of(docs).mapInArrow(_measure(field), f"doc_id long, {columns}, content array<boolean>")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    found = found.withColumn("base_failed", failed)
    return found.withColumn("kept", ~F.col("base_failed") & (F.col("content_words") >= least_content * F.col("n_words")))
