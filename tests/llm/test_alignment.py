"""Aligned tokens against whole texts run through the tokenizer libraries."""

import random
from collections import Counter

from lakeload.llm import alignment
from lakeload.llm.common import prepare
from lakeload.llm.jobs import tokenizer_file

ODD = ["", " ", "  a  b ", "a ", "\n a \n", "a\n b", "x<|endoftext|> y <|endoftext|>", "é x ́y", "ΑΣ Σ", "a\t b  c", "<s> <unk> </s>"]
ODD += ["it's  's 's", "　 a", "日本語 テスト 😀", "a" * 300, " " * 40, "▁ x▁y", "===== ----\n\nb", "\x00 <0x0A>", "x " * 6000 + "unbelievable  things " * 900]


def texts():
    # Made-up character soup, to meet ends of every kind.
    r = random.Random(6)
    return ODD + ["".join(r.choices("ab e the in  \n.,é一'9", k=r.randint(1, 80))) for _ in range(200)]


def by_hand(text, lib_a, lib_b, side_a, side_b):
    """Groups of one text, from two sets of byte offsets."""
    if not text:
        return []
    a, b = lib_a.encode(" " + text, add_special_tokens=False).ids, lib_b.encode(text)
    if not b"".join(side_a[i] for i in a) == (" " + text).encode() == b"".join(side_b[i] for i in b):
        return []
    ends = []
    for ids, side in ((a, side_a), (b, side_b)):
        at, found = 0, []
        for i in ids:
            at += len(side[i])
            found.append(at)
        ends.append(found)
    groups, start = [], 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        groups.append([[i for i, e in zip(ids, es) if start < e <= end] for ids, es in zip((a, b), ends)])
        start = end
    return groups


def test_alignment_equals_whole_texts(spark):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    spec, model = tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model")
    lib_a, lib_b = Tokenizer.from_str(spec), SentencePieceProcessor(model_proto=model)
    lib_a.encode_special_tokens = True
    aligner = alignment.Aligner(spec, model)
    prepare(spark)
    rows = [*enumerate(texts()), (9000, None), (3, "a ␣"), (None, "the end")]
    frame = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, pairs string")
    aligned = alignment.align(frame, spec, model).cache()
    want, counts = [], Counter()
    for i, t in rows:
        groups = by_hand(t, lib_a, lib_b, aligner.a.bytes, aligner.b.bytes)
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        want.append((i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), written))
        counts.update((a[-1], b[-1]) for a, b in groups)
    got = aligned.drop("pairs").collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert sum(w[3] > 0 for w in want) > 150

    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    table = alignment.pair_counts(aligned)
    assert sorted((r.a, r.b, r.n, r.best) for r in table.collect()) == sorted((a, b, n, n == best[b]) for (a, b), n in counts.items())
    scored = aligned.select("doc_id", "groups", alignment.link_scores(aligned["pairs"], table).alias("s")).collect()
    for r in scored:
        links = [(int(g.split("|")[0].split(",")[-1]), int(g.split(",")[-1].split("|")[-1])) for g in r.groups.split(";") if g]
        assert tuple(r.s) == (sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links))


def test_no_texts(spark):
    spec, model = tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model")
    none = alignment.align(spark.createDataFrame([], "doc_id long, text string"), spec, model)
    assert none.count() == 0
    assert none.select(alignment.link_scores(none["pairs"], alignment.pair_counts(none))).count() == 0
