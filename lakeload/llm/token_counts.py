"""Count the tokens of whole texts under a sentencepiece byte-pair model.

Only the number of symbols that survive merging is needed, so texts are not
turned into ids.  A text is cut where no vocabulary entry has the two
characters next to each other, hence nothing can merge.  All new pieces of a
batch lie behind each other in flat arrays; in each round every piece applies
its own best pair (best score, then leftmost, as the library does), all at
once, until no piece has a pair left.  Counts of pieces are kept in a bounded
cache, since most pieces of a text have been met before.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakeload.llm.common import table, text_of

CACHE_PIECES = 500_000
_SPACE = "▁"
_NONE = np.int64(1) << 62


class TokenCounter:
    """Token counts of a byte-pair model with byte fallback and without text
    normalisation, given as the content of its file."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        sp = SentencePieceProcessor(model_proto=model)
        if sp.normalize("ﬁ  a") != _SPACE + "ﬁ" + 2 * _SPACE + "a":
            raise ValueError("the model changes texts before it splits them; only plain models are supported")
        special = lambda i: sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i)
        score = {sp.id_to_piece(i): sp.get_score(i) for i in range(len(sp)) if not special(i)}
        order = {s: n for n, s in enumerate(sorted(set(score.values()), reverse=True))}
        number = {p: n for n, p in enumerate(score)}
        single = sorted((ord(p), n) for p, n in number.items() if len(p) == 1)
        self.chars = np.array([c for c, _ in single], np.int64)
        self.char_ids = np.array([n for _, n in single], np.int64)
        self.size = len(number)
        # Every pair of entries that together make an entry.
        pairs = {}
        for p, n in number.items():
            for k in range(1, len(p)):
                if p[:k] in number and p[k:] in number:
                    pairs[number[p[:k]] * self.size + number[p[k:]]] = (order[score[p]], n)
        self.pairs = np.array(sorted(pairs), np.int64)
        self.rank, self.merged = np.array([pairs[k] for k in sorted(pairs)], np.int64).T
        self.touching = np.array(sorted({ord(a) << 21 | ord(b) for p in number for a, b in zip(p, p[1:])}), np.int64)
        self.known: dict[str, int] = {"": 1}

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging adjacent symbols; no rank if they don't."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        fits = (self.pairs[at] == key) & (left >= 0) & (right >= 0)
        return np.where(fits, self.rank[at], _NONE), self.merged[at]

    def merge(self, pieces: list[str]) -> np.ndarray:
        """Number of tokens of each piece."""
        chars = np.frombuffer("".join(pieces).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        owner = np.repeat(np.arange(len(pieces)), list(map(len, pieces)))
        at = np.minimum(np.searchsorted(self.chars, chars), len(self.chars) - 1)
        symbol = np.where(self.chars[at] == chars, self.char_ids[at], -1)
        # A character outside the vocabulary stays as its UTF-8 bytes.
        n_bytes = 1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF)
        counts = np.bincount(owner, np.where(symbol < 0, n_bytes, 1), len(pieces)).astype(np.int64)
        # Cut where two characters never touch inside an entry.
        pair = chars[:-1] << 21 | chars[1:]
        near = np.minimum(np.searchsorted(self.touching, pair), len(self.touching) - 1)
        run = np.concatenate([[0], np.cumsum((self.touching[near] != pair) | (owner[:-1] != owner[1:]))]) if len(chars) else owner
        rank, merged = self._look_up(symbol[:-1], symbol[1:]) if len(chars) else (owner, owner)
        rank, merged = np.append(rank, _NONE), np.append(merged, 0)
        rank[:-1][run[:-1] != run[1:]] = _NONE
        while len(symbol):
            starts = np.flatnonzero(np.concatenate([[True], run[1:] != run[:-1]]))
            place = np.arange(len(symbol))
            best = np.minimum.reduceat(np.where(rank < _NONE, rank << 32 | place, _NONE), starts)
            sizes = np.diff(np.append(starts, len(symbol)))
            active = best < _NONE
            chosen = best[active] & 0xFFFFFFFF
            counts -= np.bincount(owner[chosen], minlength=len(counts))
            symbol[chosen] = merged[chosen]
            keep = np.repeat(active, sizes)
            keep[chosen + 1] = False
            now = (np.cumsum(keep) - 1)[chosen]
            symbol, owner, run, rank, merged = (x[keep] for x in (symbol, owner, run, rank, merged))
            # Only the pairs on both sides of a merged symbol are new.
            changed = np.concatenate([now, now[now > 0] - 1])
            last = changed + 1 >= len(symbol)
            rank[changed[last]] = _NONE
            changed = changed[~last]
            new_rank, merged[changed] = self._look_up(symbol[changed], symbol[changed + 1])
            rank[changed] = np.where(run[changed] == run[changed + 1], new_rank, _NONE)
        return counts

    def count(self, texts: list[str]) -> list[int]:
        if len(self.known) > CACHE_PIECES:
            self.known = {"": 1}
        # The library puts one space before a text that isn't empty.
        cut = []
        for t in texts:
            t = t.replace(_SPACE, " ")
            loose = "  " in t or t[:1] == " " or t[-1:] == " "
            cut.append(_split_loose(t) if loose else t.split(" ") if t else [])
        new = list(set(chain.from_iterable(cut)).difference(self.known))
        self.known.update(zip(new, self.merge([_SPACE + p.replace(" ", _SPACE) for p in new]).tolist()))
        look = self.known.__getitem__
        return [sum(map(look, parts)) for parts in cut]


def _split_loose(text: str) -> list[str]:
    """Pieces of a text with runs of spaces, each without its first space."""
    return [p[1:] for p in re.findall(" +[^ ]*", " " + text)]


@lru_cache(maxsize=1)
def counter_of(model: bytes) -> TokenCounter:
    """The counter of a model, kept between the tasks of a Python worker."""
    return TokenCounter(model)


def _counter(model, limit: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64()), ("over_limit", pa.bool_())])

    def count(batches):
        counter = counter_of(model.value)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            n = counter.count(texts)
            yield table(schema, batch.column("doc_id"), [len(t.encode("utf-8", "surrogatepass")) for t in texts], n, [x > limit for x in n])

    return count


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """doc_id, UTF-8 bytes and tokens of each text, and whether the tokens
    exceed ``limit``.  A null or empty text has none.  No shuffle."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return text_of(docs).mapInArrow(_counter(shared, limit), "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
