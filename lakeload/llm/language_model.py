"""An n-gram language model over a corpus, as a compact trie in shared files.

Spark counts words, then pairs, then triples, all of them.
Probabilities are interpolated with absolute discounting:

    p(w | context) = max(c - D, 0) / c(context) + rest(context) * p(w | shorter)

down to words with add-one smoothing, so they sum to one over the vocabulary
and one unknown word.

Levels are sorted arrays, cut into ranges.  Tasks count what their texts hold of
each range and send the sorted counts as one compressed array, so a level takes
one exchange of a few bytes an entry.  Each range becomes a file, which workers
map into memory; only the files' names and bounds pass through the driver:

* words: 63-bit hashes in ascending order, Elias-Fano coded; a word's id is
  its place, and its count lies beside it
* pairs: for each first word the ids of its successors
* triples: for each pair the successors of its second word, written as their
  places among that word's successors, which are small numbers

Successors of one context lie together, each in as few bits as the range needs.
Ids are in the order of hashes, so successors are spread evenly: a look-up goes to
where one should lie, corrects that by a stored step and reads two or three values,
however many successors there are.  Logarithms of probabilities and of the rest are
quantised to 16 bits.

A worker holds one range at a time: about ``RANGE`` entries, or all different
successors of one context, which the vocabulary bounds.
"""

from __future__ import annotations

import pickle
import uuid
from functools import cached_property, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.llm.common import slices, table, text_of
from lakeload.session import work_dir
from lakeload.sources.files import split_uri

DISCOUNT = 0.75
#: Steps of a quantised logarithm per power of ten.
STEPS = 4096
#: Tokens of the corpus for each range of pairs and triples, and entries that a
#: task counts before it sends them.
RANGE = 1 << 21
#: Counts from here on are kept apart.
MANY = 255


class Packed:
    """Unsigned integers in ``bits`` bits each, at most 56."""

    def __init__(self, held: np.ndarray, bits: int):
        self.held, self.bits = held, bits

    @classmethod
    def encode(cls, values: np.ndarray, bits: int | None = None) -> Packed:
        values = values.astype(np.uint64)
        bits = int(values.max(initial=0)).bit_length() if bits is None else bits
        held = np.zeros(len(values) * bits // 64 + 2, "<u8")
        if len(values):
            at = np.arange(len(values)) * bits
            word, shift = at // 64, (at % 64).astype(np.uint64)
            first = np.searchsorted(word, np.arange(word[-1] + 1))
            held[: len(first)] = np.bitwise_or.reduceat(values << shift, first)
            held[1 : len(first) + 1] |= np.bitwise_or.reduceat(values >> np.uint64(1) >> np.uint64(63) - shift, first)
        return cls(held, bits)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        at = np.asarray(at, np.int64) * self.bits
        # Much faster than division, which numpy does number by number.
        word, shift = at >> 6, (at & 63).astype(np.uint64)
        found = self.held[word] >> shift | self.held[word + 1] << np.uint64(1) << np.uint64(63) - shift
        return found & np.uint64((1 << self.bits) - 1)


def select(words: np.ndarray, left: np.ndarray) -> np.ndarray:
    """In each 64-bit word, the place of the one with that number."""
    left, place = left.astype("u1"), np.zeros(len(words), "u1")
    for step in (32, 16, 8, 4, 2, 1):
        held = np.bitwise_count(words & np.uint64((1 << step) - 1))
        skip = left >= held
        left = left - held * skip
        skip = skip * np.uint8(step)
        place += skip
        words = words >> skip
    return place.astype(np.int64)


class EliasFano:
    """A non-decreasing sequence of unsigned integers: low bits as they are,
    high bits as the positions of ones in a bit array, with the number of ones
    before every 64-bit word for random access."""

    def __init__(self, low: Packed, ones, before, size: int):
        self.low, self.ones, self.before, self.size = low, ones, before, size

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        top = int(values[-1]) if len(values) else 0
        bits = min(max((top // max(len(values), 1)).bit_length() - 1, 0), 56)
        high = (values >> np.uint64(bits)).astype(np.int64) + np.arange(len(values))
        flags = np.zeros((int(high[-1]) // 64 + 1 if len(values) else 0) * 64, bool)
        flags[high] = True
        ones = np.packbits(flags, bitorder="little").view("<u8")
        before = np.concatenate([[0], np.cumsum(np.bitwise_count(ones), dtype=np.int64)])
        return cls(Packed.encode(values & np.uint64((1 << bits) - 1), bits), ones, before, len(values))

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        """Values at places: the one with that number, found in its word."""
        at = np.asarray(at, np.int64)
        word = np.searchsorted(self.before, at, "right") - 1
        high = word * 64 + select(self.ones[word], at - self.before[word]) - at
        return high.astype(np.uint64) << np.uint64(self.low.bits) | self.low[at]

    @cached_property
    def zeros(self) -> np.ndarray:
        """Zeros before every word."""
        return np.arange(len(self.before)) * 64 - self.before

    def _up_to(self, high: np.ndarray) -> np.ndarray:
        """How many values have high bits of at most ``high``: as many as there
        are ones before the zero with that number."""
        out = np.where(high < 0, 0, self.size)
        at = np.flatnonzero((high >= 0) & (high < self.zeros[-1]))
        word = np.searchsorted(self.zeros, high[at], "right") - 1
        out[at] = word * 64 + select(~self.ones[word], high[at] - self.zeros[word]) - high[at]
        return out

    def find(self, values: np.ndarray) -> np.ndarray:
        """Places of values, or -1: a search among those with equal high bits."""
        high = (values >> np.uint64(self.low.bits)).astype(np.int64)
        return successors(self.low, self._up_to(high - 1), self._up_to(high), values & np.uint64((1 << self.low.bits) - 1))


def successors(level, start: np.ndarray, end: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted value lies in its own sorted range of a level, or -1:
    a walk up from the start, which should be near."""
    out = np.full(len(wanted), -1)
    at = np.flatnonzero(start < end)
    place, end, wanted = start[at], end[at], wanted[at].astype(np.uint64)
    while len(at):
        value = level[place]
        hit = np.flatnonzero(value == wanted)
        out[at[hit]] = place[hit]
        place += 1
        left = np.flatnonzero((value < wanted) & (place < end))
        at, place, end, wanted = at[left], place[left], end[left], wanted[left]
    return out


def slots(start: np.ndarray, end: np.ndarray, last: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where a value up to ``last``, the greatest of its range, would lie if the
    range's values had equal distances.  It never falls as the value grows."""
    return start + (wanted * ((end - start) / (last + 1.0))).astype(np.int64)


def steps(start: np.ndarray, end: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each pair of slots, how far from it the first value lies that belongs
    there or later.  The ranges are consecutive and not empty."""
    size = end - start
    at = slots(*(np.repeat(x, size) for x in (start, end, values[end - 1])), values) >> 1
    pairs = (len(values) + 1) >> 1
    step = np.cumsum(np.bincount(at + 1, minlength=pairs + 1))[:pairs] - 2 * np.arange(pairs)
    return step.astype(np.result_type(*map(np.min_scalar_type, (step.min(initial=-1), -1 - step.max(initial=0)))))


def quantise(p: np.ndarray) -> np.ndarray:
    return np.minimum(np.round(-np.log10(np.maximum(p, 1e-15)) * STEPS), 65535).astype("<u2")


_RESTORED = 10.0 ** (-np.arange(65536) / STEPS)


def restore(q: np.ndarray) -> np.ndarray:
    return _RESTORED[q]


class Part(NamedTuple):
    """A file of a level: its first context, and its first entry's number."""

    name: str
    low: int
    base: int
    size: int


class Model(NamedTuple):
    words: tuple[Part, ...] = ()
    pairs: tuple[Part, ...] = ()
    triples: tuple[Part, ...] = ()
    tokens: int = 0

    @property
    def vocabulary(self) -> int:
        return sum(p.size for p in self.words)


def _ranges(keys: np.ndarray, lows: list[int]):
    """For each range that holds some of the keys: its number, and which, in
    ascending order of the keys.  Key -1 is in no range."""
    bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + bits < 63:
        # Numbers sort several times faster than their places do.
        held = np.sort(keys + 1 << bits | np.arange(len(keys)))
        order, keys = held & (1 << bits) - 1, (held >> bits) - 1
    else:
        order = np.argsort(keys)
        keys = keys[order]
    bounds = [*np.searchsorted(keys, lows), len(keys)]
    return [(k, order[s:e]) for k, (s, e) in enumerate(zip(bounds, bounds[1:])) if s < e]


def word_ids(model: Model, hashes: np.ndarray) -> np.ndarray:
    distinct, back = np.unique(hashes, return_inverse=True)
    ids = np.full(len(distinct), -1)
    for k, at in _ranges(distinct, [p.low for p in model.words]):
        part = model.words[k]
        place = load(part.name)["next"].find((distinct[at] - part.low).astype(np.uint64))
        ids[at] = np.where(place >= 0, place + part.base, -1)
    return ids[back]


def counts_of(parts: tuple[Part, ...], entries: np.ndarray) -> np.ndarray:
    """Counts of a level's entries; 0 for -1."""
    out = np.zeros(len(entries), np.int64)
    for k, at in _ranges(entries, [p.base for p in parts]):
        arrays, local = load(parts[k].name), entries[at] - parts[k].base
        n = arrays["n"][local].astype(np.int64)
        many = np.flatnonzero(n == MANY)
        n[many] = arrays["many"][np.searchsorted(arrays["many_at"], local[many])]
        out[at] = n
    return out


def counts(n: np.ndarray) -> dict:
    """Counts as arrays of a file: one byte each, and the few large ones apart."""
    many = np.flatnonzero(n >= MANY)
    return {"n": np.minimum(n, MANY).astype("u1"), "many_at": many, "many": n[many]}


def rising(starts: np.ndarray) -> dict:
    """Starts as arrays of a file: every sixteenth, and small distances from it."""
    blocks = starts[::16]
    far = starts - np.repeat(blocks, 16)[: len(starts)]
    return {"blocks": blocks, "starts": far.astype(np.min_scalar_type(far.max()))}


def _near(arrays: dict, start: np.ndarray, end: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges of successors without most of those before the wanted ones."""
    start, end = start.copy(), end.copy()
    long = np.flatnonzero(end - start > 3)
    low, high, value = start[long], end[long], wanted[long]
    last = arrays["next"][high - 1].astype(np.int64)
    # A value beyond the last one, or -1, is nowhere.
    held = (value >= 0) & (value <= last)
    end[long[~held]] = 0
    long, low, high, value, last = (x[held] for x in (long, low, high, value, last))
    at = slots(low, high, last, value) >> 1
    start[long] = np.maximum(low, 2 * at + arrays["steps"][at])
    return start, end


def look_up(parts: tuple[Part, ...], contexts: np.ndarray, wanted: np.ndarray, shorter: np.ndarray):
    """For entries (context, wanted): their numbers or -1, their places among
    the context's successors, and their probabilities, given those after shorter
    contexts.  Context -1 has no successors."""
    entry, place, out = np.full(len(contexts), -1), np.full(len(contexts), -1), shorter.copy()
    for k, at in _ranges(contexts, [p.low for p in parts]):
        part, arrays = parts[k], load(parts[k].name)
        local = contexts[at] - part.low
        size = np.searchsorted(local, len(arrays["rest"]))
        at, local = at[:size], local[:size]
        start, end = (arrays["blocks"][local + k >> 4] + arrays["starts"][local + k] for k in (0, 1))
        value = wanted[at]
        found = successors(arrays["next"], *_near(arrays, start, end, value), value)
        hit = np.flatnonzero(found >= 0)
        found = found[hit]
        p = restore(arrays["rest"][local]) * shorter[at]
        p[hit] += restore(arrays["probability"][found])
        out[at] = p
        entry[at[hit]], place[at[hit]] = found + part.base, found - start[hit]
    return entry, place, out


def _shifted(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The value of the token before, -1 at the start of a text."""
    return np.where(first, -1, np.concatenate([[-1], values[:-1]])) if len(values) else values


def probabilities(model: Model, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count, probability by words alone, and probability of each token."""
    distinct, back = np.unique(hashes, return_inverse=True)
    ids = word_ids(model, distinct)
    count, ids = counts_of(model.words, ids)[back], ids[back]
    base = (count + 1) / (model.tokens + model.vocabulary + 1)
    pair, place, p = look_up(model.pairs, _shifted(ids, first), ids, base)
    # In a triple the word is given by its place among the middle word's successors.
    return count, base, look_up(model.triples, _shifted(pair, first), place, p)[2]


#: A text's end, as a word that no text can hold.
END = b" \xff "
#: Bytes hashed at once.
BLOCK = 1 << 20
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
#: A random number for each byte; zero for white space.
_BYTE = np.where(_SPACE, 0, np.random.default_rng(64).integers(1, 1 << 64, 256, np.uint64))
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def hashed(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """63-bit hashes of the words that start there: polynomials of their bytes,
    summed for all words at once, and mixed to spread evenly."""
    size = max(BLOCK, 1 << (len(data) - 1).bit_length())
    sums = np.add.reduceat(_BYTE[data] * _powers(_BASE, size)[: len(data)], starts)
    x = sums * _powers(pow(_BASE, -1, 1 << 64), size)[starts]
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        x = (x ^ x >> np.uint64(30)) * np.uint64(factor)
    return ((x ^ x >> np.uint64(31)) >> np.uint64(1)).astype(np.int64)


def _tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, each text with an end, and which
    tokens come first in their text.  Words stand between ASCII white space,
    and A-Z count as lower case."""
    if not texts:
        return np.zeros(0, np.int64), np.zeros(0, bool)
    data = np.frombuffer(END.join([*((t or "").encode("utf-8", "surrogatepass") for t in texts), b""]).lower(), "u1")
    space = _SPACE[data]
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    first = np.concatenate([[True], data[starts[:-1]] == 0xFF])
    # Blocks begin with a word; a longer word is a block of its own.
    edges = np.append(np.flatnonzero(np.diff(starts // BLOCK, prepend=-1)), len(starts))
    bounds = np.append(starts, len(data))
    blocks = [hashed(data[bounds[a] : bounds[b]], starts[a:b] - starts[a]) for a, b in zip(edges, edges[1:])]
    return np.concatenate(blocks), first


def tally(gram: np.ndarray, last: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (gram, last) in ascending order, with the sums of their counts,
    or how often each is there."""
    if not len(gram):
        return gram, last, gram
    size, low, bits = len(gram), int(gram.min()), int(last.max()).bit_length()
    fits = (int(gram.max()) - low).bit_length() + bits < 64
    if fits and n is None:
        # Numbers sort several times faster than their places do.
        both = np.sort(gram - low << bits | last)
        at = np.flatnonzero(np.concatenate([[True], both[1:] != both[:-1]]))
        return (both[at] >> bits) + low, both[at] & (1 << bits) - 1, np.diff(at, append=size)
    order = np.argsort(gram - low << bits | last) if fits else np.lexsort((last, gram))
    gram, last = gram[order], last[order]
    at = np.flatnonzero(np.concatenate([[True], (gram[1:] != gram[:-1]) | (last[1:] != last[:-1])]))
    return gram[at], last[at], np.diff(at, append=size) if n is None else np.add.reduceat(n[order], at)


_SENT = pa.schema([("part", pa.int64()), ("size", pa.int64()), ("entries", pa.binary())])


def packed(gram: np.ndarray, last: np.ndarray, n: np.ndarray) -> bytes:
    """Sorted counts, compressed: differences of grams, and equal bytes of all
    numbers together, as most are zero.  The first byte is the width of a number."""
    held = np.stack([np.diff(gram, prepend=0), last, n])
    width = 4 if held.max() < 1 << 32 else 8
    held = held.astype(f"<u{width}").view("u1").reshape(3, -1, width)
    return bytes([width]) + pa.compress(held.transpose(0, 2, 1).tobytes(), "zstd", asbytes=True)


def unpacked(entries: bytes, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    width = entries[0]
    held = np.frombuffer(pa.decompress(entries[1:], 3 * width * size, "zstd"), "u1").reshape(3, width, size)
    gram, last, n = np.ascontiguousarray(held.transpose(0, 2, 1)).view(f"<u{width}").reshape(3, size).astype(np.int64)
    return np.cumsum(gram), last, n


def _entries(model: Model, order: int, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Context and last word of each entry that texts have in the next level."""
    hashes, first = _tokens(texts)
    if order == 1:
        return hashes, np.zeros(len(hashes), np.int64)
    entry = last = word_ids(model, hashes)
    if order == 3:
        entry, last, _ = look_up(model.pairs, _shifted(last, first), last, np.zeros(len(last)))
    context = _shifted(entry, first)
    at = np.flatnonzero((context >= 0) & (entry >= 0))
    return context[at], last[at]


def _counter(model: Model, order: int, width: int):
    """Sends the counts of each range of ``width`` grams."""

    def send(held):
        gram, last = map(np.concatenate, zip(*held))
        gram, last, n = tally(gram, last)
        part = gram // width
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        ends = np.append(starts[1:], len(part))
        rows = [(part[s], e - s, packed(gram[s:e], last[s:e], n[s:e])) for s, e in zip(starts, ends)]
        return table(_SENT, *zip(*rows)) if rows else table(_SENT, [], [], [])

    def count(batches):
        held, size = [], 0
        for _, texts in slices(batches):
            held.append(_entries(model, order, texts))
            size += len(held[-1][0])
            if size >= RANGE:
                yield send(held)
                held, size = [], 0
        if held:
            yield send(held)

    return count


def save(name: str, arrays: dict) -> None:
    """One file: every array behind a small directory."""
    plain, kinds = {}, {}
    for key, value in arrays.items():
        if isinstance(value, Packed):
            kinds[key] = (value.bits, None)
            plain[f"{key}.low"] = value.held
        elif isinstance(value, EliasFano):
            kinds[key] = (value.low.bits, value.size)
            plain |= {f"{key}.low": value.low.held, f"{key}.ones": value.ones, f"{key}.before": value.before}
        else:
            plain[key] = value
    at, places = 0, {}
    for key, value in plain.items():
        places[key] = (at, value.dtype.str, len(value))
        at += -(-value.nbytes // 8) * 8
    head = pickle.dumps((kinds, places))
    fs, path = split_uri(name)
    fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with fs.open_output_stream(path) as out:
        out.write(len(head).to_bytes(8, "little") + head + bytes(-len(head) % 8))
        for value in plain.values():
            out.write(value.tobytes() + bytes(-value.nbytes % 8))


@lru_cache(maxsize=4096)
def load(name: str) -> dict:
    """Arrays of a file: mapped into memory where the shared folder is a
    mounted one, else read."""
    fs, path = split_uri(name)
    if fs.type_name == "local":
        data = np.memmap(path, np.uint8, "r").view(np.ndarray)
    else:
        with fs.open_input_file(path) as f:
            data = np.frombuffer(f.read_buffer(), np.uint8)
    size = int.from_bytes(data[:8].tobytes(), "little")
    kinds, places = pickle.loads(data[8 : 8 + size].tobytes())
    base = 8 + -(-size // 8) * 8
    plain = {k: data[base + at : base + at + n * np.dtype(t).itemsize].view(t) for k, (at, t, n) in places.items()}
    arrays = {k: v for k, v in plain.items() if "." not in k}
    for key, (bits, size) in kinds.items():
        low = Packed(plain[f"{key}.low"], bits)
        arrays[key] = low if size is None else EliasFano(low, plain[f"{key}.ones"], plain[f"{key}.before"], size)
    return arrays


def _writer(folder: str, model: Model, order: int):
    """Writes one range of a level as a file."""

    def write(sent: pa.Table) -> pa.Table:
        rows = zip(sent["entries"].to_pylist(), sent["size"].to_pylist())
        gram, last, n = tally(*map(np.concatenate, zip(*(unpacked(*row) for row in rows))))
        low = int(gram[0])
        if order == 1:
            arrays = {"next": EliasFano.encode(gram - low)} | counts(n)
        else:
            contexts = np.arange(low, int(gram[-1]) + 1)
            total = counts_of(model.words if order == 2 else model.pairs, contexts)
            share = (n - DISCOUNT) / total[gram - low]
            rest = 1 - np.bincount(gram - low, share, len(contexts))
            starts = np.searchsorted(gram, np.append(contexts, contexts[-1] + 1))
            held = np.flatnonzero(np.diff(starts))
            arrays = rising(starts) | {"next": Packed.encode(last), "steps": steps(starts[held], starts[held + 1], last)}
            arrays |= {"probability": quantise(share), "rest": quantise(rest)}
            if order == 2:
                arrays |= counts(n)
        name = f"{folder}/{order}-{uuid.uuid4().hex}"
        save(name, arrays)
        return pa.table({"name": [name], "low": [low], "size": [len(n)], "tokens": [int(n.sum())]})

    return write


def train(docs: DataFrame) -> Model:
    """Fit a model on the texts of documents.  Null texts are empty ones."""
    texts = text_of(docs)
    folder, model = work_dir(docs.sparkSession, "language-model"), Model()
    for order, level in enumerate(("words", "pairs", "triples"), 1):
        if order == 1:
            # Hashes are spread evenly; words are far fewer than tokens.
            grams, ranges = (1 << 63) - 2, max(1, texts.rdd.getNumPartitions())
        else:
            grams, ranges = sum(p.size for p in parts), 1 + model.tokens // RANGE
        sent = texts.mapInArrow(_counter(model, order, grams // ranges + 1), "part long, size long, entries binary")
        written = sent.groupBy("part").applyInArrow(_writer(folder, model, order), "name string, low long, size long, tokens long").collect()
        parts, base = [], 0
        for r in sorted(written, key=lambda r: r.low):
            parts.append(Part(r.name, r.low, base, r["size"]))
            base += r["size"]
        model = model._replace(**{level: tuple(parts)})
        if order == 1:
            model = model._replace(tokens=sum(r.tokens for r in written))
    return model


def score(text: Column, model: Model) -> Column:
    """Tokens of each text, how many are known, and the base-ten logarithm of
    its probability, by words alone and by the model.  An empty or null text is
    a single end."""

    @F.arrow_udf("struct<n_tokens:long, n_known:long, base_score:double, score:double>")
    def of(texts: pa.Array) -> pa.Array:
        hashes, first = _tokens(texts.to_pylist())
        if not len(hashes):
            return pa.array([], kind)
        count, base, p = probabilities(model, hashes, first)
        at = np.flatnonzero(first)
        sums = [np.add.reduceat(x, at) for x in (np.ones(len(p), np.int64), (count > 0).astype(np.int64), np.log10(base), np.log10(p))]
        return pa.StructArray.from_arrays([pa.array(s) for s in sums], fields=list(kind))

    kind = pa.struct([("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])
    return of(text)
