"""Token counts, record files and packing against the tokenizer libraries."""

import os
import random
import zlib

import numpy as np
import pytest

from lakeload.llm import jobs, packing, records, token_counts
from lakeload.llm.encoding import TextEncoder

ODD = ["", " ", "  a  b ", "a ", "\n a \n", "a\n b", "x<|endoftext|> y <|endoftext|>", "é x ́y", "ΑΣ Σ", "a\t b  c"]
ODD += ["it's  's 's", "　 a", "日本語 テスト 😀", "a" * 300, " " * 40, "İstanbul. Ǆ,", "▁ x▁y", "===== ----\n\nb", "\x00 <0x0A>"]


def texts():
    # Made-up character soup, to meet cut points of every kind.
    r = random.Random(5)
    return ODD + ["".join(r.choices("ab e the in  \n.,é一'9", k=r.randint(1, 80))) for _ in range(400)]


def make(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, length string")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_library(name):
    from tokenizers import Tokenizer

    spec = jobs.tokenizer_file(name).decode()
    lib = Tokenizer.from_str(spec)
    got = [np.frombuffer(x, "<u2").tolist() for x in TextEncoder(spec).encode(texts())]
    assert got == [lib.encode(t, add_special_tokens=False).ids for t in texts()]


def test_counts_equal_library(spark):
    from sentencepiece import SentencePieceProcessor

    model = jobs.tokenizer_file("piece_bpe_32k.model")
    lib = SentencePieceProcessor(model_proto=model)
    rows = [(n, t, "x") for n, t in enumerate(texts())] + [(9999, None, None), (None, "the end", None)]
    got = token_counts.count_tokens(make(spark, rows), model, limit=20).collect()
    want = [(i, len((t or "").encode()), n := len(lib.encode(t or "")), n > 20) for i, t, _ in rows]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert token_counts.count_tokens(make(spark, []), model).count() == 0


def test_record_files_round_trip(spark, tmp_dir):
    spec = jobs.tokenizer_file("byte_bpe_50k.json").decode()
    rows = [(n, t, "x") for n, t in enumerate(texts())] + [(7, "again", None), (5000, None, None)]
    random.Random(1).shuffle(rows)
    written = records.write_records(make(spark, rows), spec, end_id=0, folder=f"{tmp_dir}/records")
    back = records.map_records(
        spark, written, lambda d, s, ids: (d, s, ids.tolist()), "doc_id long, start long, ids array<long>"
    ).collect()
    encoder = TextEncoder(spec)
    want = {}
    for d, t, _ in rows:
        want.setdefault(d, []).append(np.frombuffer(encoder.encode([t or ""])[0], "<u2").tolist() + [0])
    assert [r.doc_id for r in back] == sorted(d for d, _, _ in rows)
    place = 0
    for r in back:
        assert r.start == place and r.ids in want[r.doc_id]
        place += len(r.ids)
    shard = next(s for s in written["shards"] if s["records"] > 3)
    whole = list(records.read_shard(written["folder"], shard))
    doc, ids = records.read_record(written["folder"], shard, 3)
    assert doc == whole[3][0] and ids.tolist() == whole[3][2].tolist()
    name = f"{tmp_dir}/records/{shard['shard']:06d}.rec"
    data = bytearray(open(name, "rb").read())
    data[30] ^= 1
    with open(name, "wb") as f:
        f.write(data)
    with pytest.raises(ValueError, match="damaged"):
        list(records.read_shard(written["folder"], shard))
    assert records.map_records(spark, records.write_records(make(spark, []), spec), lambda *r: r, "d long, s long, i long").count() == 0


def check_packing(rows, capacity):
    bins = {}
    for r in rows:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in bins.values():
        place = 0
        for offset, length in sorted(parts):
            assert offset == place
            place += length
        assert place <= capacity
    return len(bins)


def test_packed_sequences_hold_every_token(spark):
    spec = jobs.tokenizer_file("word_bpe_49k.json").decode()
    rows = [(n, t, "x") for n, t in enumerate(texts())] + [(3, "same id", None), (None, "no id " * 90, None), (8000, None, None)]
    pieces = packing.tokenise(make(spark, rows), spec, end_id=1, capacity=64).cache()
    placed = packing.pack(pieces.drop("ids"), 64, group_pieces=100)
    out = placed.collect()
    made = check_packing(out, 64)
    total = sum(r.length for r in out)
    assert len(out) == pieces.count() and made <= 1.03 * total / 64 + 1
    sequences = packing.assemble(pieces, placed).collect()
    encoder = TextEncoder(spec)
    want = sum((np.frombuffer(encoder.encode([t or ""])[0], "<u2").tolist() + [1] for _, t, _ in rows), [])
    got = np.concatenate([np.frombuffer(r.ids, "<u4") for r in sequences]).tolist()
    assert sorted(got) == sorted(want) and len(sequences) == made
    assert packing.pack(pieces.drop("ids").where("false"), 64).count() == 0
    pieces.unpersist()


def test_sum_of_squares_rule():
    """Each piece goes where the rule says, by trying every open sequence."""
    lengths = np.random.default_rng(2).integers(1, 21, 300)
    where, offset = packing.sum_of_squares(lengths, 20)
    gaps = {}
    cost = lambda g: sum(list(g.values()).count(x) ** 2 for x in set(g.values()) if 0 < x < 20)
    for size, b, at in zip(lengths.tolist(), where.tolist(), offset.tolist()):
        options = [cost(gaps | {k: g - size}) for k, g in gaps.items() if g >= size] + [cost(gaps | {-1: 20 - size})]
        assert gaps.get(b, 20) == 20 - at
        gaps[b] = 20 - at - size
        assert cost(gaps) == min(options)


def test_jobs_on_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    from tokenizers import Tokenizer

    lib = Tokenizer.from_str(jobs.tokenizer_file("byte_bpe_50k.json").decode())
    start = 0
    for r in sorted(jobs.token_records(spark, folder).collect()):
        ids = np.array(lib.encode(docs[r.doc_id], add_special_tokens=False).ids + [0], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    packed = jobs.packed_sequences(spark, folder).collect()
    assert {r.doc_id for r in packed} == set(docs)
    assert check_packing(packed, 4096) <= 1.02 * sum(r.length for r in packed) / 4096 + 1
