"""Encoding columns of text with public tokenizer files, each distinct word once."""

from __future__ import annotations

import os
import re
import unicodedata
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Pieces whose ids a worker keeps at most; beyond it, it starts over.
MEMO_SIZE = 1 << 18

#: A word as most words are: letters, maybe after a blank, then ASCII punctuation.
PLAIN = re.compile(r"( ?[^\W\d_]+)([!-/:-@\[-`{-~]*)")

_encoders: dict[tuple[int, bool], WordEncoder] = {}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def byte_characters() -> list[str]:
    """The printable character that a byte-level tokenizer file writes for each byte: those
    printable in Latin-1 stand for themselves, the others are numbered from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return [chr(b) if b in printable else chr(0x100 + others.index(b)) for b in range(256)]


class WordEncoder:
    """Ids of single words under a BPE tokenizer, as packed little-endian 32-bit numbers.

    Plain words are cut into their letters and their punctuation here and merged by the
    tokenizer's model; all others go through the whole tokenizer. ``lower`` says that the
    tokenizer lower-cases.
    """

    def __init__(self, spec: str, lower: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merge, self.lower = self.tokenizer.model.tokenize, lower
        self.characters, self.memo = byte_characters(), {"": b""}

    def piece(self, text: str) -> bytes:
        ids = self.memo.get(text)
        if ids is None:
            written = "".join(map(self.characters.__getitem__, text.encode("utf-8")))
            ids = self.memo[text] = array("I", [t.id for t in self.merge(written)]).tobytes()
        return ids

    def __call__(self, words: list[str]) -> list[bytes]:
        if len(self.memo) > MEMO_SIZE:
            self.memo = {"": b""}
        out, others = [b""] * len(words), []
        for i, word in enumerate(words):
            if m := PLAIN.fullmatch(word):
                stem = m[1].lower() if self.lower else m[1]
                # Capital sigma lower-cases by its context in Python, and composed forms can differ.
                if stem.isascii() or stem.lstrip(" ").isalpha() and "Σ" not in word and (not self.lower or unicodedata.is_normalized("NFC", word)):
                    out[i] = self.piece(stem) + self.piece(m[2])
                    continue
            others.append(i)
        for i, e in zip(others, self.tokenizer.encode_batch_fast([words[i] for i in others], add_special_tokens=False), strict=True):
            out[i] = array("I", e.ids).tobytes()
        return out


def word_encoder(spec: str, lower: bool) -> WordEncoder:
    """This worker's encoder for a tokenizer file's text."""
    key = (hash(spec), lower)
    if key not in _encoders:
        _encoders[key] = WordEncoder(spec, lower)
    return _encoders[key]


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Stretches of ``values`` one after the other, each given by its start and size."""
    used = sizes > 0
    starts, sizes = starts[used], sizes[used]
    if not len(sizes):
        return values[:0]
    # Places go up by one inside a stretch and jump at the start of the next.
    step = np.ones(sizes.sum(), "i8")
    step[0] = starts[0]
    step[np.cumsum(sizes)[:-1]] = starts[1:] - starts[:-1] - sizes[:-1] + 1
    return values[np.cumsum(step, out=step)]


def encode_column(words: pa.ListArray, encode: Callable[[list[str]], list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of texts that are given as lists of words: where each text's ids end, led by 0, and
    the ids of all texts in a row. ``encode`` gets every distinct word once."""
    coded = words.flatten().dictionary_encode()
    ids = encode(coded.dictionary.to_pylist())
    sizes = np.array([len(i) // 4 for i in ids], "i8")
    place = coded.indices.to_numpy()
    ends = np.concatenate([[0], np.cumsum(sizes[place])])
    offsets = words.offsets.to_numpy() - words.offsets[0].as_py()
    return ends[offsets], gather(np.frombuffer(b"".join(ids), "<u4"), (np.cumsum(sizes) - sizes)[place], sizes[place])


def split_words(texts: pa.Array) -> pa.ListArray:
    """Texts cut at every blank and newline; for tokenizers that drop white space."""
    return pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")


def split_parts(texts: pa.Array) -> pa.ListArray:
    """Texts cut before each blank or newline that follows no other white space, with nothing
    dropped. No token of a byte-level tokenizer reaches across such a place."""
    texts = pc.fill_null(texts, "")
    # A mark that no text of the column holds.
    mark = next(c for c in map(chr, range(0x10FFFF, 0xFFFFF, -1)) if not pc.any(pc.match_substring(texts, c)).as_py())
    space = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
    marked = pc.replace_substring(pc.replace_substring(texts, " ", f"{mark} "), "\n", f"{mark}\n")
    runs = pc.match_substring_regex(texts, f"[{space}][{space}]")
    if pc.any(runs).as_py():
        careful = pc.replace_substring_regex(texts.filter(runs), f"([^{space}])([ \n])", rf"\1{mark}\2")
        marked = pc.replace_with_mask(marked, runs, careful)
    return pc.split_pattern(marked, mark)
