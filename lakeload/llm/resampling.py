"""Draw documents so that the sample resembles a target collection.

Features are runs of consecutive words, counted in buckets by their CRC-32.
A bucket's gain is the log of how much more often the target has it.  A
document's weight is the mean gain of its features, and a random term that
depends on its id alone turns the highest scores into a weighted draw.

Each text is scanned once, keeping the running CRC at every word's end.  The
CRC of any run of words follows from the values at its two ends: what comes
from the text before the run is shifted over the run's length and cancelled
(CRCs are linear in GF(2)).
"""

from __future__ import annotations

import math
from itertools import accumulate, chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.llm.common import bare_words, slices, table, text_of
from lakeload.session import cut

_POLYNOMIAL = 0xEDB88320
#: Lengths are shifted over digit by digit in base 64; six digits reach 64 GB.
_BASE, _DIGITS = 64, 6


def _apply(by: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    """A linear map of CRCs, given by what it makes of each byte value at each
    of the four places (last two axes)."""
    return by[..., 0, :][crcs & 255] ^ by[..., 1, :][crcs >> 8 & 255] ^ by[..., 2, :][crcs >> 16 & 255] ^ by[..., 3, :][crcs >> 24]


def _shifts() -> np.ndarray:
    """``[d, n]`` is the shift over n * 64**d zero bytes."""
    same = np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], np.uint32)
    one = same
    for _ in range(8):
        one = np.where(one & 1, one >> 1 ^ _POLYNOMIAL, one >> 1).astype(np.uint32)
    found = np.empty((_DIGITS, _BASE, 4, 256), np.uint32)
    for level in found:
        level[0] = same
        for n in range(1, _BASE):
            level[n] = _apply(one, level[n - 1])
        one = _apply(one, level[-1])
    return found


_SHIFTS = _shifts()


def shift(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRCs carried over ``lengths`` zero bytes."""
    for level in _SHIFTS:
        lengths, n = np.divmod(lengths, _BASE)
        crcs = level[n, 0, crcs & 255] ^ level[n, 1, crcs >> 8 & 255] ^ level[n, 2, crcs >> 16 & 255] ^ level[n, 3, crcs >> 24]
        if not lengths.any():
            break
    return crcs


def run_crcs(texts: list[list[bytes]], longest: int) -> tuple[np.ndarray, np.ndarray]:
    """(text number, CRC-32) of every run of up to ``longest`` words, joined by
    single spaces."""
    words = list(chain.from_iterable(texts))
    owner = np.repeat(np.arange(len(texts)), list(map(len, texts)))
    # One scan of all texts, with a space before every word.
    scan = accumulate(map(b" ".__add__, words), lambda crc, word: crc32(word, crc), initial=0)
    ends = np.fromiter(scan, np.uint32, len(words) + 1)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    place = np.concatenate([[0], np.cumsum(lengths + 1)])
    # CRC after the space that precedes each word: one more byte on each end.
    starts = shift(ends[:-1], np.ones(len(words), np.int64)) ^ np.uint32(crc32(b" "))
    owners, crcs = [], []
    for n in range(1, longest + 1):
        first = np.flatnonzero(owner[: len(words) - n + 1] == owner[n - 1 :])
        size = place[first + n] - place[first] - 1
        owners.append(owner[first])
        crcs.append(ends[first + n] ^ shift(starts[first], size))
    return np.concatenate(owners), np.concatenate(crcs)


def _count_buckets(longest: int, buckets: int):
    schema = pa.schema([("bucket", pa.int64()), ("n", pa.int64())])

    def count(batches):
        held = np.zeros(buckets, np.int64)
        for _, texts in slices(batches):
            held += np.bincount(run_crcs(list(map(bare_words, texts)), longest)[1] % buckets, minlength=buckets)
        found = np.flatnonzero(held)
        yield table(schema, found, held[found])

    return count


def bucket_counts(docs: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """Features of all texts in each bucket."""
    parts = text_of(docs).mapInArrow(_count_buckets(longest, buckets), "bucket long, n long")
    held = np.zeros(buckets, np.int64)
    for r in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        held[r.bucket] = r.n
    return held


def gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Whole thousandths of the log of each bucket's share in the target over
    its share in the corpus, every bucket counted once more."""
    t, s = float(target.sum() + len(target)), float(corpus.sum() + len(corpus))
    return np.array([math.floor(1000 * math.log((a + 1.0) * s / ((b + 1.0) * t))) for a, b in zip(target.tolist(), corpus.tolist())], np.int64)


def _weigher(shared, longest: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_features", pa.int64()), ("weight", pa.int64())])

    def weigh(batches):
        gain = shared.value
        for ids, texts in slices(batches):
            words = list(map(bare_words, texts))
            owner, crcs = run_crcs(words, longest)
            n = np.bincount(owner, minlength=len(texts))
            # Sums stay far below 2**53, so doubles hold them exactly.
            total = np.bincount(owner, gain[crcs % len(gain)], len(texts)).astype(np.int64)
            yield table(schema, ids, list(map(len, words)), n, total // np.maximum(n, 1))

    return weigh


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 25, longest: int = 2, buckets: int = 10_000, least_words: int = 20, seed: int = 7
) -> DataFrame:
    """doc_id, n_words, n_features, weight, score and rank of every document of
    ``docs`` (doc_id, text); ``target`` has the same columns.

    Of the documents with ``least_words`` words the given percentage with the
    highest scores is drawn and ranked from 1, ties by the smaller id; others
    have no rank.  Null and empty texts have no features and weight 0.  A row
    without an id has no score and is never drawn.  Rows that repeat an id and
    text share their score, and each takes a place of its own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(gains(bucket_counts(target, longest, buckets), bucket_counts(docs, longest, buckets)))
    weighed = text_of(docs).mapInArrow(_weigher(shared, longest), "doc_id long, n_words long, n_features long, weight long")
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256)
    uniform = (F.conv(F.substring(hashed, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))
    return _rank(cut(weighed.withColumn("score", score)), F.col("n_words") >= least_words, percent)


def _rank(scored: DataFrame, fit, percent: int) -> DataFrame:
    """Places without one global sort: the number of higher scores, then the
    order within an equal score.  Scores are whole numbers within a range that
    their logarithms bound, and the random term spreads copies over it."""
    scored = scored.withColumn("fit", fit & F.col("score").isNotNull())
    levels = scored.where("fit").groupBy("score").agg(F.count("*").alias("n"))
    above = F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")
    levels = cut(levels.select("score", "n", above.alias("above")))
    drawn = percent * (levels.agg(F.sum("n")).first()[0] or 0) // 100
    reached = levels.where(F.col("above") < drawn).select("score", "above", F.lit(True).alias("fit"))
    within = F.row_number().over(Window.partitionBy("score", "fit").orderBy("doc_id"))
    place = F.col("above") + within
    ranked = scored.join(F.broadcast(reached), ["score", "fit"], "left").withColumn("rank", F.when(place <= drawn, place))
    return ranked.select("doc_id", "n_words", "n_features", "weight", "score", "rank")
