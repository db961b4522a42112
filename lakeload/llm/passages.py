"""Passages that repeat across documents, wherever they stand in a text.

Copied passages rarely begin or end with a line, so every window of neighbouring
words counts as a paragraph.  MinHash compares windows: the minima of a few hash
functions over a window's five-word shingles make a band, and texts whose windows
agree in a band may share a passage.  A passage that is similar enough to its copy
has a whole window of unchanged words, and equal windows agree in every band.

Each candidate is then verified on the words themselves: a passage counts if the
Jaccard similarity of its shingles with those of one stretch of the other text is
high enough, which also gives both their true ends.  Verified pairs are links, and
the passages that links connect form a cluster.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.llm.common import bare_words, slices, table, text_of
from lakeload.llm.components import connected
from lakeload.session import cut

SHINGLE = 5
#: Minima in a band.
ROWS = 2
#: Words of a text that are compared at once, about.
BLOCK = 1024
#: Low bits of a hash that give way to the place of its shingle.
_PLACE = np.uint64((1 << 24) - 1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ x >> np.uint64(29)


def intact_words(similarity: float, least_words: int) -> int:
    """Words in a row that a repeated passage shares with its copy at least.

    A changed word alters five shingles, so a passage of that similarity has
    many words for each; with one change in its middle the halves are shortest.
    """
    if similarity >= 1:
        return least_words
    words = SHINGLE * (1 + similarity) / (1 - similarity) + SHINGLE - 1
    return max(SHINGLE, min(least_words, int((words - 1) / 2 + 1e-9)))


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """63-bit hashes of all runs of ``size`` words."""
    n = max(0, len(hashes) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = _mix(total + hashes[k : k + n].astype(np.uint64) + np.uint64(1))
    return (total >> np.uint64(1)).astype(np.int64)


def _least(x: np.ndarray, window: int) -> np.ndarray:
    """The least of every ``window`` neighbours."""
    size = 1
    while 2 * size <= window:
        x, size = np.minimum(x[:-size], x[size:]), 2 * size
    rest = window - size
    return np.minimum(x[: len(x) - rest], x[rest:]) if rest else x


def marks(hashes: np.ndarray, intact: int, bands: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """MinHash bands of all windows of ``intact`` words, and the place of the
    first minimum in each.  Neighbouring windows mostly have the same minima, which
    are given once."""
    found = grams(hashes, SHINGLE)
    window = intact - SHINGLE + 1
    if len(found) < window:
        return np.zeros(0, np.int64), found[:0]
    shingles, place = found.astype(np.uint64), np.arange(len(found), dtype=np.uint64) & _PLACE
    places, keys = [], []
    for band in range(bands):
        seeds = _mix(np.arange(1 + band * ROWS, 1 + (band + 1) * ROWS, dtype=np.uint64))
        minima = [_least(_mix(shingles ^ seed) & ~_PLACE | place, window) for seed in seeds]
        new = np.ones(len(minima[0]), bool)
        new[1:] = np.any([m[1:] != m[:-1] for m in minima], axis=0)
        at = np.flatnonzero(new)
        key = np.full(len(at), band, np.uint64)
        for m in minima:
            key = _mix(key + (m[at] >> np.uint64(24)))
        places.append(at + ((minima[0][at] - at.astype(np.uint64)) & _PLACE).astype(np.int64))
        keys.append((key >> np.uint64(1)).astype(np.int64))
    return np.concatenate(places), np.concatenate(keys)


def _hashed(batches):
    """(doc_id, row, words): a hash of each text, which tells apart those that
    share an id, and hashes of its words."""
    from xxhash import xxh32_intdigest, xxh64_intdigest

    for ids, texts in slices(batches):
        held = [np.fromiter(map(xxh32_intdigest, bare_words(t)), "<u4") for t in texts]
        yield ids, [xxh64_intdigest(h.tobytes()) >> 33 for h in held], held


def _words(batches):
    schema = pa.schema([("doc_id", pa.int64()), ("row", pa.int32()), ("words", pa.binary())])
    for ids, rows, held in _hashed(batches):
        yield table(schema, ids, rows, [h.tobytes() for h in held])


def _marked(intact: int, bands: int):
    schema = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("row", pa.int32()), ("at", pa.int32())])

    def find(batches):
        for ids, rows, held in _hashed(batches):
            found = [marks(h, intact, bands) for h in held]
            sizes = [len(at) for at, _ in found]
            places, keys = (np.concatenate(c) for c in zip(*found))
            yield table(schema, keys, np.repeat(np.array(ids, np.int64), sizes), np.repeat(np.array(rows, np.int32), sizes), places)

    return find


def spans(at: np.ndarray, similarity: float, widest: int) -> list[tuple[int, int]]:
    """Passages (start, end) in words, from the places of shared shingles in
    ascending order.  Gaps of up to ``widest`` shingles are bridged while the
    passage stays similar to a copy of its length."""
    if not len(at):
        return []
    breaks = np.flatnonzero(np.diff(at) > 1) + 1
    starts, ends = at[np.append(0, breaks)].tolist(), (at[np.append(breaks - 1, len(at) - 1)] + 1).tolist()
    held = np.cumsum([0, *(e - s for s, e in zip(starts, ends))]).tolist()
    share = 2 * similarity / (1 + similarity) - 1e-9
    out, i = [], 0
    while i < len(starts):
        last = i
        while last + 1 < len(starts) and starts[last + 1] - ends[last] <= widest:
            last += 1
        # A short piece behind a longer gap is a phrase met by chance.
        while last > i and (
            held[last + 1] - held[i] < share * (ends[last] - starts[i]) or ends[last] - starts[last] < starts[last] - ends[last - 1]
        ):
            last -= 1
        out.append((starts[i], ends[last] + SHINGLE - 1))
        i = last + 1
    return out


def jaccard(one: np.ndarray, two: np.ndarray) -> float:
    one, two = set(one.tolist()), set(two.tolist())
    return len(one & two) / len(one | two)


def copies(one: np.ndarray, two: np.ndarray, similarity: float, least_words: int, widest: int) -> list[tuple[int, int, int, int]]:
    """Passages of ``one`` with a copy in ``two``, as start and end in both."""
    mine, theirs = grams(one, SHINGLE), grams(two, SHINGLE)
    at = np.flatnonzero(np.isin(mine, theirs))
    out = []
    todo = [(s, e, widest) for s, e in spans(at, similarity, widest)]
    while todo:
        s, e, bridged = todo.pop()
        if e - s < least_words:
            continue
        passage = mine[s : e - SHINGLE + 1]
        s2, e2 = max(spans(np.flatnonzero(np.isin(theirs, passage)), similarity, bridged), key=lambda p: p[1] - p[0])
        if e2 - s2 >= least_words and jaccard(passage, theirs[s2 : e2 - SHINGLE + 1]) >= similarity - 1e-9:
            out.append((s, e, s2, e2))
        elif bridged:
            # Similar to no single stretch as a whole, but its unbroken parts may be.
            todo += [(a, b, 0) for a, b in spans(at[(at >= s) & (at <= e - SHINGLE)], similarity, 0)]
    return out


_SIDES = ("one", "two")


def _verified(similarity: float, least_words: int, widest: int):
    columns = [(f"{c}_{side}", pa.int64() if c == "doc" else pa.int32()) for side in _SIDES for c in ("doc", "row", "start", "end")]

    def verify(batches):
        for batch in batches:
            out = []
            for one, two in zip(*(batch.column(side).to_pylist() for side in _SIDES)):
                words = (np.frombuffer(side["words"], "<u4") for side in (one, two))
                for s, e, s2, e2 in copies(*words, similarity, least_words, widest):
                    a, b = one["lo"], two["lo"]
                    out.append((one["doc_id"], one["row"], a + s, a + e, two["doc_id"], two["row"], b + s2, b + e2))
            if out:
                yield table(pa.schema(columns), *zip(*out))

    return verify


def merged(parts: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping (start, end) as one."""
    out: list[tuple[int, int]] = []
    for s, e in sorted(parts):
        if out and s < out[-1][1]:
            out[-1] = out[-1][0], max(e, out[-1][1])
        else:
            out.append((s, e))
    return out


def without(parts: list[tuple[int, int]], gone: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """What is left of ``parts`` outside ``gone``; both are in order."""
    out = []
    for s, e in parts:
        for a, b in gone:
            if a < e and b > s:
                if a > s:
                    out.append((s, a))
                s = max(s, b)
        if s < e:
            out.append((s, e))
    return out


def _passages(least_words: int):
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("kept", pa.bool_()), ("nodes", pa.list_(pa.int64()))])

    def find(batches):
        for batch in batches:
            out = []
            for doc, places in zip(batch.column("doc_id").to_pylist(), batch.column("places").to_pylist()):
                places.sort(key=lambda p: (p["start"], p["end"]))
                i = 0
                for s, e in merged([(p["start"], p["end"]) for p in places]):
                    first = i
                    while i < len(places) and places[i]["start"] < e:
                        i += 1
                    here = places[first:i]
                    copied, own = (merged([(p["start"], p["end"]) for p in here if p["kept"] == kept]) for kept in (False, True))
                    own = [(a, b) for a, b in without(own, copied) if b - a >= least_words]
                    nodes = sorted({p["node"] for p in here})
                    found = sorted([(a, b, False) for a, b in copied] + [(a, b, True) for a, b in own])
                    # All nodes once, and one of them to name the others' cluster.
                    out += [(doc, a, b, kept, nodes if n == 0 else nodes[:1]) for n, (a, b, kept) in enumerate(found)]
            if out:
                yield table(schema, *zip(*out))

    return find


def repeated_passages(docs: DataFrame, similarity: float = 0.8, least_words: int = 25, bands: int = 1) -> DataFrame:
    """One row for each passage that also stands in another document: doc_id,
    start and end (in words), n_words, cluster_id, and whether it is the
    occurrence that stays (the smallest doc_id's).

    Shorter passages than ``least_words`` are common phrases and left alone.
    One band finds all passages that have ``similarity`` with one changed word;
    more bands also find more of those with changes closer together.  Null and
    empty texts have no passages.  Rows that share an id are one document, and
    rows without an id are left out.
    """
    intact = intact_words(similarity, least_words)
    texts = text_of(docs.where(F.col("doc_id").isNotNull()))
    marked = texts.mapInArrow(_marked(intact, bands), "key long, doc_id long, row int, at int")

    # Every occurrence of a band is compared with its first one, and those in the
    # first document with the last one: no pairs among copies.
    place = F.struct("doc_id", "row", "at")
    group = Window.partitionBy("key")
    shared = marked.select(place.alias("here"), F.min(place).over(group).alias("first"), F.max(place).over(group).alias("last"))
    shared = shared.where("first.doc_id != last.doc_id")
    in_first = F.col("here.doc_id") == F.col("first.doc_id")
    pairs = shared.select(F.when(in_first, F.col("here")).otherwise(F.col("first")).alias("one"), F.when(in_first, F.col("last")).otherwise(F.col("here")).alias("two"))

    # The words around the bands that two texts share, for each block of them.
    reach = 2 * intact + SHINGLE
    keys = [F.col(f"{side}.{c}").alias(f"{c}_{side}") for side in _SIDES for c in ("doc_id", "row")]
    keys += [F.floor(F.col(f"{side}.at") / BLOCK).alias(f"block_{side}") for side in _SIDES]
    ends = [f(f"{side}.at").alias(f"{name}_{side}") for side in _SIDES for name, f in (("lo", F.min), ("hi", F.max))]
    near = pairs.groupBy(*keys).agg(*ends)
    sides = [
        F.struct(
            F.lit(n).alias("side"), F.col(f"doc_id_{side}").alias("doc_id"), F.col(f"row_{side}").alias("row"),
            F.greatest(F.col(f"lo_{side}") - reach, F.lit(0)).alias("lo"), (F.col(f"hi_{side}") + SHINGLE + reach).alias("hi"),
        )
        for n, side in enumerate(_SIDES)
    ]
    wanted = near.select(F.xxhash64(*near.columns).alias("pair"), F.explode(F.array(*sides)).alias("s")).select("pair", "s.*")
    words = texts.mapInArrow(_words, "doc_id long, row int, words binary").groupBy("doc_id", "row").agg(F.first("words").alias("words"))
    stretch = F.struct("doc_id", "row", "lo", F.expr("substring(words, 4 * lo + 1, 4 * (hi - lo))").alias("words"))
    both = wanted.join(words, ["doc_id", "row"]).select("pair", "side", stretch.alias("stretch"))
    both = both.groupBy("pair").agg(*(F.max(F.when(F.col("side") == n, F.col("stretch"))).alias(side) for n, side in enumerate(_SIDES)))

    kind = ", ".join(f"doc_{side} long, row_{side} int, start_{side} int, end_{side} int" for side in _SIDES)
    links = both.select(*_SIDES).mapInArrow(_verified(similarity, least_words, intact), kind)
    node = lambda side: F.shiftrightunsigned(F.xxhash64(*(f"{c}_{side}" for c in ("doc", "row", "start", "end"))), 1)
    links = cut(links.withColumns({"a": node("one"), "b": node("two")}))

    ends = [
        links.select(F.col(f"doc_{side}").alias("doc_id"), F.col(f"row_{side}").alias("row"),
                     F.struct(F.col(f"start_{side}").alias("start"), F.col(f"end_{side}").alias("end"), F.lit(side == "one").alias("kept"), F.col(n).alias("node")).alias("place"))
        for side, n in zip(_SIDES, "ab")
    ]
    held = ends[0].union(ends[1]).groupBy("doc_id", "row").agg(F.collect_set("place").alias("places")).select("doc_id", "places")
    found = cut(held.mapInArrow(_passages(least_words), "doc_id long, start int, end int, kept boolean, nodes array<long>").withColumn("node", F.col("nodes")[0]))
    roots = connected(links.select("a", "b").union(found.select("node", F.explode("nodes"))))
    long = (F.col("end") - F.col("start")).alias("n_words")
    return found.join(roots, "node").select("doc_id", "start", "end", long, F.col("root").alias("cluster_id"), "kept")
