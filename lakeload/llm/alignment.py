"""Align the tokens that two tokenizers make of the same texts.

Both give a text's bytes in order, so a token of one is linked to a token of
the other where both end at the same byte, and the text falls into groups of
tokens between those places.  All texts of a batch advance in lockstep: one
array holds each text's place in both token lists, every step moves the side
that lags behind (or both, which makes a link), and finished texts leave the
arrays.  Long texts enter as several lanes, cut at spaces where both tokenizers
are known to end a token, so that no batch waits for one text.

How often a pair of tokens is linked in the whole corpus tells true
counterparts from chance.  One token of a linked pair ends in the other, so
there are at most as many pairs as the two vocabularies have bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.llm.common import slices, table, text_of
from lakeload.llm.encoding import TextEncoder

#: Bytes between the places where a long text is cut into lanes.
LANE = 1024
#: Bytes of text that are aligned at once, and words whose ids a worker keeps
#: for each tokenizer.  Both libraries and their words share a worker's memory.
ALIGNED_BYTES, CACHE_PIECES = 1 << 20, 100_000
#: Links that a worker holds before it adds them up.
HELD_LINKS = 2_000_000
_SPACE = "▁"


class ByteTokens:
    """Ids that a byte-level tokenizers file gives for a text after a space.
    Strings of special tokens are ordinary text."""

    def __init__(self, spec: str):
        self.encoder = TextEncoder(spec)
        self.encoder.tokenizer.encode_special_tokens = True
        self.dtype = self.encoder.dtype
        symbols = {chr(b): b for b in range(256)} | {s: b for b, s in self.encoder.symbols.items()}
        vocabulary = self.encoder.tokenizer.get_vocab()
        self.bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, n in vocabulary.items():
            self.bytes[n] = bytes(symbols.get(c, 0) for c in token)

    def encode(self, text: str) -> bytes:
        pieces = self.encoder.pieces
        if self.encoder.by_piece:
            if len(pieces) > CACHE_PIECES:
                pieces.forget()
            try:
                return b"".join(map(pieces.__getitem__, text.split(" ")))
            except KeyError:
                pass
        return self.encoder.encode([" " + text])[0]


class PieceTokens:
    """Ids that a sentencepiece model gives for a text, run once per word."""

    dtype = np.dtype("<u4")

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = sp = SentencePieceProcessor(model_proto=model)
        names = [sp.id_to_piece(n) for n in range(len(sp))]
        self.bytes = [bytes([int(p[3:5], 16)]) if sp.is_byte(n) else p.replace(_SPACE, " ").encode() for n, p in enumerate(names)]
        # Words can be encoded alone if no token goes on after a word's end.
        self.by_piece = sp.normalize("a  b") == "▁a▁▁b" and not any(_SPACE in p.lstrip(_SPACE) for p in names)
        self.known = {"": np.array([sp.piece_to_id(_SPACE)], self.dtype).tobytes()}

    def _ask(self, texts: list[str]) -> list[bytes]:
        return [np.array(ids, self.dtype).tobytes() for ids in self.library.encode(texts, num_threads=1)]

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_piece:
            return self._ask(texts)
        if len(self.known) > CACHE_PIECES:
            self.known = {"": self.known[""]}
        parts = [[p[1:] for p in re.findall(" +[^ ]*", " " + t)] if "  " in t or t[:1] == " " or t[-1:] == " " else t.split(" ") for t in texts]
        new = list(set(chain.from_iterable(parts)).difference(self.known))
        self.known.update(zip(new, self._ask(new)))
        return [b"".join(map(self.known.__getitem__, p)) for p in parts]


def link(ends_a: np.ndarray, ends_b: np.ndarray, a: np.ndarray, b: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the tokens of A and B that end together.

    ``a`` and ``b`` are where each lane starts, ``stop`` where it ends in A.
    A lane's last tokens end together.
    """
    found_a, found_b = [], []
    while len(a):
        lag = ends_a[a] - ends_b[b]
        same = lag == 0
        found_a.append(a[same])
        found_b.append(b[same])
        a, b = a + (lag <= 0), b + (lag >= 0)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    empty = np.zeros(0, np.int64)
    return np.sort(np.concatenate([empty, *found_a])), np.sort(np.concatenate([empty, *found_b]))


class Aligner:
    def __init__(self, spec: str, model: bytes):
        self.a, self.b = ByteTokens(spec), PieceTokens(model)
        self.size_a, self.size_b = (np.array(list(map(len, side.bytes)), np.int64) for side in (self.a, self.b))
        n = self.size = max(len(self.size_a), len(self.size_b))
        # An id as written within a group of A or B, at its end, and at B's end.
        self.written = [b"%d%c" % (i, sign) for sign in b",|;" for i in range(n)]

    def _tokens(self, texts: list[str | None]) -> list[tuple[bytes, list[int], list[int]]]:
        """The bytes and ids of each text; none where ids don't give the bytes."""
        found = []
        for text, b in zip(texts, self.b.encode([t or "" for t in texts])):
            data = b" " + text.encode("utf-8", "surrogatepass") if text else b""
            ids_a = np.frombuffer(self.a.encode(text), self.a.dtype).tolist() if text else []
            ids_b = np.frombuffer(b, self.b.dtype).tolist() if text else []
            whole = b"".join(map(self.a.bytes.__getitem__, ids_a)) == data == b"".join(map(self.b.bytes.__getitem__, ids_b))
            found.append((data, ids_a, ids_b) if whole else (b"", [], []))
        return found

    def align(self, texts: list[str | None]) -> dict[str, list]:
        """Tokens, groups, links and the written groups of every text."""
        tokens = self._tokens(texts)
        a, b = (np.fromiter(chain.from_iterable(t[side] for t in tokens), np.int64) for side in (1, 2))
        ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        bytes_, from_a, from_b = (np.cumsum([0, *(len(t[k]) for t in tokens)]) for k in range(3))

        # Lanes start with each text, and within long ones before some spaces.
        starts = []
        for (data, _, _), at in zip(tokens, bytes_.tolist()):
            if data:
                starts.append(at)
                more = (data.find(b" ", k) for k in range(LANE, len(data), LANE))
                starts += sorted({at + k for k in more if k > 0})
        starts = np.array(starts, np.int64)
        lane_a, lane_b = np.searchsorted(ends_a, starts, "right"), np.searchsorted(ends_b, starts, "right")
        ended = lambda ends, lane: np.where(lane > 0, ends[lane - 1], 0) == starts if len(ends) else lane == 0
        clean = ended(ends_a, lane_a) & ended(ends_b, lane_b)
        lane_a, lane_b = lane_a[clean], lane_b[clean]
        link_a, link_b = link(ends_a, ends_b, lane_a, lane_b, np.append(lane_a[1:], len(a)))

        # Every group is A's tokens, then B's; links are the groups' last ones.
        last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        last_a[link_a] = last_b[link_b] = 1
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        out = np.empty(len(a) + len(b), np.int64)
        out[np.arange(len(a)) + np.append(0, link_b + 1)[group_a]] = a + last_a * self.size
        out[np.arange(len(b)) + np.append(link_a + 1, 0)[group_b]] = b + 2 * last_b * self.size
        groups = np.searchsorted(link_a, from_a)
        pairs = a[link_a] << 32 | b[link_b]
        rows = {"n_a": np.diff(from_a), "n_b": np.diff(from_b), "n_links": np.diff(groups), "groups": [], "pairs": []}
        for t in range(len(texts)):
            written = out[from_a[t] + from_b[t] : from_a[t + 1] + from_b[t + 1]].tolist()
            rows["groups"].append(b"".join(map(self.written.__getitem__, written))[:-1])
            rows["pairs"].append(pairs[groups[t] : groups[t + 1]])
        return rows


@lru_cache(maxsize=1)
def aligner_of(spec: str, model: bytes) -> Aligner:
    """The aligner of two tokenizers, kept between a Python worker's tasks."""
    return Aligner(spec, model)


def _align(spec, model):
    schema = pa.schema([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_links", pa.int64()), ("groups", pa.string()), ("pairs", pa.binary())])

    def align(batches):
        aligner = aligner_of(spec.value, model.value)
        for ids, texts in slices(batches, size=ALIGNED_BYTES):
            rows = aligner.align(texts)
            pairs = [p.astype("<i8").tobytes() for p in rows["pairs"]]
            yield table(schema, ids, rows["n_a"], rows["n_b"], rows["n_links"], rows["groups"], pairs)

    return align


def align(docs: DataFrame, spec: str, model: bytes) -> DataFrame:
    """doc_id, tokens under A and B, links, groups and linked pairs per text.

    A is the content of a byte-level tokenizers file, B that of a sentencepiece
    model; both see the text after a space.  ``groups`` reads
    ``a1,a2|b1;a3|b2,b3``.  ``pairs`` holds 8 bytes for each link: the id of A,
    then that of B.  Null and
    empty texts, and texts whose tokens don't give back their bytes, have no
    tokens.  Repeated rows are aligned each for itself.  No shuffle.
    """
    share = docs.sparkSession.sparkContext.broadcast
    return text_of(docs).mapInArrow(_align(share(spec), share(model)), "doc_id long, n_a long, n_b long, n_links long, groups string, pairs binary")


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("pair", pa.int64()), ("n", pa.int64())])
    pairs, n, held = np.zeros(0, np.int64), np.zeros(0, np.int64), []

    def add_up():
        new, new_n = np.unique(np.concatenate([np.zeros(0, np.int64), *held]), return_counts=True)
        both, at = np.unique(np.concatenate([pairs, new]), return_inverse=True)
        return both, np.bincount(at, np.concatenate([n, new_n]), len(both)).astype(np.int64)

    for batch in batches:
        held += [np.frombuffer(p, "<i8") for p in batch.column("pairs").to_pylist()]
        if sum(map(len, held)) > HELD_LINKS:
            pairs, n = add_up()
            held = []
    yield table(schema, *add_up())


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Linked tokens (pair; a, b), their links in all texts (n), and whether no
    other token of A has more links with that token of B (best)."""
    counts = aligned.select("pairs").mapInArrow(_count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = counts.select("pair", F.shiftright("pair", 32).alias("a"), F.col("pair").bitwiseAND((1 << 32) - 1).alias("b"), "n")
    return counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("b")))


def link_scores(pairs: Column, counts: DataFrame) -> Column:
    """How many links of a text are the best of their token of B (n_best), and
    the sum of the links' counts (count_sum)."""
    known = counts.select("pair", "n", "best").orderBy("pair").toArrow()
    columns = [known.column(c).to_numpy() for c in ("pair", "n", "best")]
    shared = counts.sparkSession.sparkContext.broadcast(columns)

    @F.arrow_udf("struct<n_best:long, count_sum:long>")
    def score(pairs: pa.Array) -> pa.Array:
        pair, n, best = shared.value
        links = [np.frombuffer(p, "<i8") for p in pairs.to_pylist()]
        at = np.searchsorted(pair, np.concatenate(links))
        ends = np.cumsum([0, *map(len, links)])
        total = lambda values: np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[ends])
        return pa.StructArray.from_arrays([pa.array(total(best[at])), pa.array(total(n[at]))], ["n_best", "count_sum"])

    return score(pairs)
