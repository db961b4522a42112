import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from lakeload.llm import components, simhash


def components_of(nodes, near):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if near(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}


def brute_fingerprint(text):
    tokens = (text or "").encode().lower().split()
    grams = [tokens[i : i + 3] for i in range(max(1, len(tokens) - 2))] if tokens else []
    hashes = [xxh64_intdigest(b" ".join(g), 42) for g in grams]
    return sum((2 * sum(h >> k & 1 for h in hashes) > len(hashes)) << k for k in range(64))


def test_golay_code():
    parity, _, _ = simhash.golay_errors()
    weights = [bin(a << 12 | int(parity[a])).count("1") for a in range(4096)]
    assert {w: weights.count(w) for w in set(weights)} == {0: 1, 8: 759, 12: 2576, 16: 759, 24: 1}


def test_fingerprints_within_three_bits_share_a_key():
    r = np.random.default_rng(0)
    a = r.integers(0, 1 << 63, 3000, dtype=np.uint64) << np.uint64(1)
    b = a.copy()
    for k in range(3):
        b ^= np.uint64(1) << r.integers(0, 64, len(a), dtype=np.uint64)
    held = [dict() for _ in range(2)]
    for side, bits in zip(held, (a, b)):
        for row, key in zip(*(x.tolist() for x in simhash.keys(bits))):
            side.setdefault(row, set()).add(key)
    assert all(held[0][n] & held[1][n] for n in range(len(a)))


@pytest.mark.parametrize("block", [2, 200_000])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    r = random.Random(2)
    vocabulary = [f"W{n}é" for n in range(300)]
    base = [r.choices(vocabulary, k=r.randint(1, 250)) for _ in range(25)]
    rows = []
    for n in range(260):
        w = list(r.choice(base))
        for _ in range(r.choice([0, 0, 1, 1, 2])):
            w[r.randrange(len(w))] = r.choice(vocabulary)
        rows.append((n * 3, r.choice([" ", "\n\t"]).join(w), "x"))
    rows += [(5000, "", ""), (5001, None, None), (5002, " \n", "x"), (None, " ".join(base[0]), "x"), (3, rows[1][1], "again")]
    df = spark.createDataFrame(rows, "doc_id long, text string, bits string")
    got = simhash.near_duplicates(df).collect()
    prints = {(d, brute_fingerprint(t)) for d, t, _ in rows}
    roots = components_of(sorted({p for _, p in prints}), lambda a, b: bin(a ^ b).count("1") <= 3)
    least = {}
    for d, p in prints:
        if d is not None:
            least[roots[p]] = min(d, least.get(roots[p], d))
    want = [(d, f"{brute_fingerprint(t):016x}", least.get(roots[brute_fingerprint(t)])) for d, t, _ in rows]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert len(set(least.values())) < len(prints)


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_connected_components(spark):
    r = random.Random(7)
    links = [(r.randrange(400), r.randrange(400)) for _ in range(230)] + [(n, n + 1) for n in range(500, 620)]
    links += [(700, n) for n in range(701, 760)] + [(5, 5)]
    nodes = sorted({x for l in links if l[0] != l[1] for x in l})
    want = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if a != b and want[a] != want[b]:
                want[a] = want[b] = min(want[a], want[b])
                changed = True
    got = components.connected(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == sorted(want.items())
