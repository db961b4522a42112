"""Token ids of whole texts, with the tokenizers library run once per word.

Running a byte-pair tokenizer over raw text costs about a second per
megabyte, mostly for words it has met before.  Both supported kinds of
tokenizer never join characters across a space between two other characters
(the space itself goes with the word after it, or is dropped).  A text can
therefore be cut there, and the ids of each distinct piece kept in a bounded
cache.  Other kinds of tokenizer are given the whole text.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np

#: Pieces after which a Python worker forgets those it met least recently.  It
#: holds up to twice as many (about 150 MB).
CACHE_PIECES = 300_000
_CUT = re.compile(r"(?<=\S)(?= \S)")
#: Pieces of Latin letters, ASCII signs and single line ends.  Either kind of
#: tokenizer takes each run of these as one pre-token.
_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f"
_RUNS = re.compile(f"[{_LETTERS}]+|[!-&(-/:-@[-`{{-~]+|\n(?!\n)")
_PLAIN = re.compile(f"[{_LETTERS}](?:[{_LETTERS}!-&(-/:-@[-`{{-~]|\n(?=[{_LETTERS}]))*")


def _byte_symbols() -> dict[int, str]:
    """Byte-level tokenizers write each byte as a printable character: itself
    where it is printable, else the next free one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(0x100 + n) for n, b in enumerate(others)}


def _cuts_at_spaces(spec: dict) -> bool:
    """Whether ids of a text are those of its space-separated pieces."""
    if any(t.get("lstrip") or t.get("rstrip") or " " in t["content"] for t in spec.get("added_tokens", [])):
        return False
    pre = spec.get("pre_tokenizer") or {}
    steps = pre.get("pretokenizers", [pre])
    first = steps[0]
    if spec.get("normalizer") is None and first.get("type") == "ByteLevel":
        return bool(first.get("use_regex")) and not first.get("add_prefix_space")
    pattern = first.get("pattern", {}).get("Regex", "")
    spaceless = first.get("type") == "Split" and first.get("behavior") == "Removed" and first.get("invert")
    return bool(spaceless and pattern.endswith(r"[^\s\p{L}\p{N}]+") and " " not in pattern)


class _Pieces(dict):
    """Ids of any piece that follows a space, made when first asked for.
    Pieces that touch other white space have none: their texts are cut with
    more care."""

    def __init__(self, run: Callable[[str], bytes], library: Callable[[list[str]], list[bytes]]):
        self.run, self.library = run, library
        self.inside, self.before = _Runs(run), {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.before.get(piece)
        if ids is not None:
            pass
        elif piece.isalpha() and piece.isascii():
            ids = self.run(" " + piece)
        elif _PLAIN.fullmatch(piece) and "<|" not in piece:
            first, *rest = _RUNS.findall(piece)
            ids = self[first] + b"".join(map(self.inside.__getitem__, rest)) if rest else self.run(" " + first)
        elif piece and not piece[0].isspace() and not piece[-1].isspace():
            (ids,) = self.library([" " + piece])
        else:
            raise KeyError(piece)
        self[piece] = ids
        return ids

    def forget(self) -> None:
        """Keep only what was asked for since the last call."""
        self.before = dict(self)
        self.clear()
        self.inside.clear()


class _Runs(dict):
    """Ids of any run inside a piece."""

    def __init__(self, run: Callable[[str], bytes]):
        self.run = run

    def __missing__(self, run: str) -> bytes:
        self[run] = ids = self.run(run)
        return ids


class TextEncoder:
    """Encodes texts to the ids of a tokenizers JSON file, without added
    special tokens.  Ids come as bytes of ``dtype`` (the smallest that fits)."""

    def __init__(self, spec: str):
        import os

        os.environ.setdefault("RAYON_NUM_THREADS", "1")
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.by_piece = _cuts_at_spaces(json.loads(spec))
        self.tokenize = self.tokenizer.model.tokenize
        self.symbols = _byte_symbols()
        self.code = "H" if self.dtype.itemsize == 2 else "I"
        # With a normalizer, letters are lower-cased and the space is dropped.
        self.folds = self.tokenizer.normalizer is not None
        self.pieces = _Pieces(self._run, self._library)

    def _library(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.dtype).tobytes() for e in found]

    def _run(self, run: str) -> bytes:
        """Ids of one pre-token of plain characters."""
        if self.folds:
            run = run.strip().lower()
        run = run.replace(" ", "\u0120") if run.isascii() else run.encode().decode("latin-1").translate(self.symbols)
        if run == "\n":
            run = self.symbols[10]
        return array(self.code, [t.id for t in self.tokenize(run)]).tobytes() if run else b""

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_piece:
            return self._library(texts)
        # One text at a time, so that its pieces stay in the processor's cache.
        heads = self._library([t.split(" ", 1)[0] for t in texts])
        return [self._encode(t, head) for t, head in zip(texts, heads)]

    def _encode(self, text: str, head: bytes) -> bytes:
        if len(self.pieces) > CACHE_PIECES:
            self.pieces.forget()
        first, *rest = text.split(" ")
        # A first piece that ends in white space would join the next space.
        if rest and (not first or first[-1].isspace()):
            return self._carefully(text)
        try:
            return head + b"".join(map(self.pieces.__getitem__, rest))
        except KeyError:
            return self._carefully(text)

    def _carefully(self, text: str) -> bytes:
        """Ids of a text with other white space than single spaces: pieces are
        cut only where a space stands between two other characters."""
        first, *rest = _CUT.split(text)
        return self._library([first])[0] + b"".join(self._after_space(p) for p in rest)

    def _after_space(self, piece: str) -> bytes:
        try:
            return self.pieces[piece[1:]]
        except KeyError:
            return self._library([piece])[0]


@lru_cache(maxsize=1)
def encoder_of(spec: str) -> TextEncoder:
    """The encoder of a tokenizer, kept with its cache between the tasks of a
    Python worker."""
    return TextEncoder(spec)
