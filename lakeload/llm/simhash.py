"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; a bit is set when it is set in more than half of
the hashes of a text's word shingles.  Documents are linked when their
fingerprints differ in few bits, and linked documents form a component.

Candidates come from the extended Golay code, which has 4096 code words of 24
bits, any two of them at least 8 apart.  A fingerprint has four segments of 16
bits.  With three differing bits, one segment is equal in both, and of the two
24-bit halves of the rest one differs in at most a bit.  Each half is decoded
to its nearest code words (one, or six when it lies between them); two halves
that differ in at most one bit always share a code word.  So the equal segment
and a code word of a half make a key that linked fingerprints have in common.

Equal fingerprints are merged first, so a group of copies counts once.  Within
a key, fingerprints are searched outward from one another and each that is
reached leaves the search; a key gives a link less than it has fingerprints,
never all pairs.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.common import table, text_of, words
from lakeload.llm.components import connected, key_links
from lakeload.session import cut

#: Words hashed at once, so that a very long text needs no more memory.
BLOCK = 200_000


def fingerprint(tokens: list[bytes], shingle: int) -> int:
    """Unsigned 64-bit SimHash; zero for a text without words."""
    from xxhash import xxh64_intdigest

    if not tokens:
        return 0
    n = max(1, len(tokens) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        part = tokens[at : min(at + BLOCK, n) + shingle - 1]
        grams = map(b" ".join, zip(*(part[k:] for k in range(shingle)))) if len(tokens) >= shingle else [b" ".join(tokens)]
        hashes = np.fromiter((xxh64_intdigest(g, 42) for g in grams), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def _fingerprints(shingle: int):
    schema = pa.schema([("doc_id", pa.int64()), ("bits", pa.int64())])

    def make(batches):
        for batch in batches:
            bits = [fingerprint(words(t), shingle) for t in batch.column("text").to_pylist()]
            yield table(schema, batch.column("doc_id"), np.array(bits, np.uint64).view(np.int64))

    return make


@cache
def golay_errors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parity of the 4096 upper halves, and for each syndrome the number of
    nearest code words and the upper halves of their error patterns.

    Code words are (a, a B) for 12-bit a, where B comes from the quadratic
    residues modulo 11, bordered by ones."""
    squares = {k * k % 11 for k in range(11)}
    rows = [sum(((i + j) % 11 in squares) << j for j in range(11)) | 1 << 11 for i in range(11)] + [0x7FF]
    parity = np.zeros(4096, np.int64)
    for i, row in enumerate(rows):
        parity ^= np.where(np.arange(4096) >> i & 1, row, 0)
    ones = np.array([bin(k).count("1") for k in range(4096)])
    a = np.arange(4096)
    number, upper = np.zeros(4096, np.int64), np.zeros((4096, 6), np.int64)
    for syndrome in range(4096):
        # An error (e, f) has syndrome e B + f, so f follows from e.
        weight = ones[a] + ones[parity ^ syndrome]
        nearest = np.flatnonzero(weight == weight.min())
        number[syndrome] = len(nearest)
        upper[syndrome, : len(nearest)] = nearest
    return parity, number, upper


def code_words(half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For 24-bit words: the row of each nearest code word, and its index."""
    parity, number, upper = golay_errors()
    a, b = half >> 12, half & 0xFFF
    syndrome = parity[a] ^ b
    row = np.repeat(np.arange(len(half)), number[syndrome])
    nth = np.arange(len(row)) - np.repeat(np.cumsum(number[syndrome]) - number[syndrome], number[syndrome])
    return row, a[row] ^ upper[syndrome[row], nth]


def keys(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and keys of fingerprints: any two within three bits share a key."""
    bits = bits.astype(np.uint64)
    rows, found = [], []
    for k in range(4):
        turned = bits << np.uint64(16 * k) | bits >> np.uint64((64 - 16 * k) % 64) if k else bits
        equal = (turned >> np.uint64(48)).astype(np.int64)
        for side in range(2):
            half = (turned >> np.uint64(24 * side) & np.uint64(0xFFFFFF)).astype(np.int64)
            row, code = code_words(half)
            rows.append(row)
            found.append((2 * k + side) << 28 | equal[row] << 12 | code)
    return np.concatenate(rows), np.concatenate(found)


def _key_rows(batches):
    schema = pa.schema([("key", pa.int64()), ("node", pa.int64())])
    for batch in batches:
        nodes = batch.column("bits").to_numpy()
        row, key = keys(nodes.view(np.uint64))
        yield table(schema, key, nodes[row])


def _near(distance: int):
    return lambda one, others, about: np.bitwise_count((one ^ others).view(np.uint64)) <= distance


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id, the
    smallest id reachable over links of at most ``distance`` bits (3 at most).

    Null and empty texts have fingerprint zero and are linked like any other.
    Rows with a null id take part; a component of only such rows has a null
    component_id.
    """
    if not 0 <= distance <= 3:
        raise ValueError("the keys find fingerprints at most 3 bits apart")
    marked = cut(text_of(docs).mapInArrow(_fingerprints(shingle), "doc_id long, bits long"))
    nodes = marked.groupBy("bits").agg(F.min("doc_id").alias("first"))
    links = key_links(nodes.select("bits").mapInArrow(_key_rows, "key long, node long"), _near(distance))
    roots = connected(links)
    members = cut(nodes.join(roots, nodes["bits"] == roots["node"], "left").select("bits", "first", F.coalesce("root", "bits").alias("root")))
    least = members.groupBy("root").agg(F.min("first").alias("component_id"))
    of_bits = members.join(least, "root").select("bits", "component_id")
    digits = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return marked.join(of_bits, "bits").select("doc_id", digits.alias("fingerprint"), "component_id")
