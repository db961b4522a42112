"""Find passages of benchmark items inside documents.

An item is compared in windows of a fixed number of words.  A document can
hold a window only if it holds the window's rarest word, so each window is
filed under that word alone.  Where a document has such a word, the word's
place in the window gives the only place where the window can start; windows
that would stick out of the text are skipped, and the rest must be equal word
for word.

Items are indexed in blocks of bounded size in the shared work folder; a
worker holds one block at a time, so a benchmark of any size can be searched.
"""

from __future__ import annotations

import pickle
import uuid
from collections import Counter, defaultdict
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.llm.common import bare_words, text_of
from lakeload.session import work_dir
from lakeload.sources.files import split_uri

#: Characters of item text in one block of the index.
BLOCK_CHARS = 8_000_000
FOUND = "n_words long, spans array<struct<start:long, end:long>>, items array<string>"
_FOUND = pa.struct(
    [("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("items", pa.list_(pa.string()))]
)


def index_items(items: list[tuple[str, str]], size: int) -> dict:
    """{rarest word: {(its place, window length): {window: item ids}}}"""
    split = [(i, bare_words(t)) for i, t in items]
    rarity = Counter(w for _, ws in split for w in set(ws))
    found = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
    for item, ws in split:
        length = min(size, len(ws))
        for at in range(len(ws) - length + 1 if ws else 0):
            window = ws[at : at + length]
            place = min(range(length), key=lambda k: (rarity[window[k]], -len(window[k]), window[k], k))
            found[window[place]][place, length][b" ".join(window)].add(item)
    return {word: {k: dict(v) for k, v in places.items()} for word, places in found.items()}


def search(ws: list[bytes], index: dict, hit: bytearray, items: set) -> None:
    """Mark the words of ``ws`` inside any window, and note the items."""
    n = len(ws)
    for at in [k for k, w in enumerate(ws) if w in index]:
        for (place, length), windows in index[ws[at]].items():
            start = at - place
            if start >= 0 and start + length <= n and (found := windows.get(b" ".join(ws[start : start + length]))):
                hit[start : start + length] = b"\1" * length
                items |= found


def _spans(hit: bytearray) -> list[dict]:
    spans, at = [], hit.find(1)
    while at >= 0:
        end = hit.find(0, at)
        end = len(hit) if end < 0 else end
        spans.append({"start": at, "end": end})
        at = hit.find(1, end)
    return spans


@lru_cache(maxsize=1)
def _load(name: str) -> dict:
    fs, path = split_uri(name)
    with fs.open_input_file(path) as f:
        return pickle.loads(f.read())


def write_index(items: DataFrame, size: int = 13) -> list[str]:
    """Index items (item_id, text) and return the names of the block files."""
    rows = text_of(items, "item_id").select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), "text")
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    folder = work_dir(items.sparkSession, "items")

    def write(batches):
        held = [p for b in batches for p in zip(b.column("id").to_pylist(), b.column("text").to_pylist())]
        fs, base = split_uri(folder)
        fs.create_dir(base, recursive=True)
        name = f"{uuid.uuid4().hex}.items"
        with fs.open_output_stream(f"{base}/{name}") as out:
            out.write(pickle.dumps(index_items(held, size)))
        yield pa.RecordBatch.from_pydict({"name": [f"{folder}/{name}"]})

    return [r.name for r in rows.repartition(1 + chars // BLOCK_CHARS).mapInArrow(write, "name string").collect()]


def contamination(text: Column, blocks: list[str]) -> Column:
    """What each text holds of the indexed items: its number of words, the
    ranges of words inside an occurring window, and the ids of the items with
    occurring windows.  A null text has no words; neither has an empty one."""

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        split = [bare_words(t or "") for t in texts.to_pylist()]
        hits, items = [bytearray(len(ws)) for ws in split], [set() for _ in split]
        for name in blocks:
            index = _load(name)
            for ws, hit, found in zip(split, hits, items):
                search(ws, index, hit, found)
        rows = [{"n_words": len(ws), "spans": _spans(h), "items": sorted(i)} for ws, h, i in zip(split, hits, items)]
        return pa.array(rows, _FOUND)

    return find(text)


def hit_words(found: Column) -> Column:
    """Number of words inside occurring windows."""
    return F.aggregate(found["spans"], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated(found: Column, share: int = 20) -> Column:
    """Whether at least one word in ``share`` is inside an occurring window."""
    n = hit_words(found)
    return (n > 0) & (n * share >= found["n_words"])
