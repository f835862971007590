"""Token ids of whole texts, by a byte-level BPE tokenizer of the tokenizers library.

Byte-level BPE first cuts a text into short pieces (a word with the space before
it, a run of digits, of punctuation or of white space) and never merges across
them.  The ids of a text are therefore the ids of its pieces in a row.  A batch of
texts is split at its spaces, each different word is encoded once, and numpy puts
the ids of the words back in place; pieces stay known from batch to batch.

Added tokens, such as the end of a text, are found before that cut and have ids of their
own.  The few texts that spell one out are encoded by the library as a whole.
"""

from __future__ import annotations

import functools
import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

#: The cut that byte-level BPE makes, with Unicode classes.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same cut for texts of plain characters only, where the faster library agrees.
PLAIN_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
#: Texts that have other characters are cut by PIECES.
NOT_PLAIN = re.compile(r"[^\t-\r -~À-ÖØ-öø-ſ‐-‧]")
#: So are texts with control characters, or with white space before a space: that
#: space belongs to the run before it and starts no word.
CONTROLS = bytes([*range(9), *range(14, 32), 127])
RUNS = (b"  ", b"\n ", b"\t ", b"\r ", b"\v ", b"\f ")
#: Pieces remembered by a worker process; beyond it the memory starts afresh.
KNOWN_PIECES = 400_000
#: Characters of text that are split at a time.
BLOCK_CHARS = 8_000_000
#: Marks the first word of a text, which has no space before it.
FIRST = "\0"


def _byte_letters() -> dict[int, int]:
    """The letters that byte-level BPE writes for bytes: printable Latin-1 letters
    stand for themselves, the other bytes get the letters from U+0100 on, in order."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in shown)}


def _plain(text: str) -> bool:
    """Whether the text can be split at its spaces and cut by PLAIN_PIECES."""
    if not text.isascii() and NOT_PLAIN.search(text):
        return False
    data = text.encode()
    return len(data.translate(None, CONTROLS)) == len(data) and not any(r in data for r in RUNS)


class Encoder:
    """Encodes texts to little-endian unsigned ids of ``dtype``; without ``added_tokens``, those
    that a text spells out are plain text."""

    def __init__(self, path: str, added_tokens: bool = True):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not added_tokens
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.added = [t["content"] for t in spec.get("added_tokens") or []] if added_tokens else []
        cut = spec.get("pre_tokenizer") or {}
        self.by_piece = (
            cut.get("type") == "ByteLevel" and cut.get("use_regex", True)
            and not cut.get("add_prefix_space") and not spec.get("normalizer")
        )
        self.letters = _byte_letters()
        self.space = chr(self.letters[ord(" ")])
        self.pieces: dict[str, bytes] = {}

    def _piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            if piece.isascii() and piece.isprintable():
                letters = piece.replace(" ", self.space)
            else:
                letters = piece.encode().decode("latin-1").translate(self.letters)
            ids = np.array([t.id for t in self.tokenizer.model.tokenize(letters)], self.dtype).tobytes()
            if len(self.pieces) >= KNOWN_PIECES:
                self.pieces.clear()
            self.pieces[piece] = ids
        return ids

    def _word(self, word: str) -> bytes:
        if word.isalpha():
            return self._piece(" " + word)
        word = word[1:] if word[:1] == FIRST else " " + word
        return b"".join(map(self._piece, PLAIN_PIECES.findall(word)))

    def _by_words(self, texts: list[str]) -> list[bytes]:
        """Ids of plain texts, each different word encoded once."""
        split = pc.split_pattern(pa.array([FIRST + t for t in texts], pa.large_string()), " ")
        words = split.flatten().dictionary_encode()
        ids = [self._word(w) for w in words.dictionary.to_pylist()]
        size = np.array([len(b) // self.dtype.itemsize for b in ids], np.int32)
        known = np.frombuffer(b"".join(ids), self.dtype)
        at = words.indices.to_numpy(zero_copy_only=False)
        sizes = size[at]
        ends = np.cumsum(sizes, dtype=np.int64)
        # Where each word's ids stand in ``known``, less where they go.
        shift = (np.cumsum(size, dtype=np.int64) - size)[at] - ends + sizes
        narrow = np.int32 if max(ends[-1], len(known)) < 1 << 31 else np.int64
        flat = np.repeat(shift.astype(narrow), sizes)
        flat += np.arange(len(flat), dtype=narrow)
        flat = known[flat]
        bounds = np.concatenate([[0], ends])[split.offsets.to_numpy()].tolist()
        return [flat[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]

    def _by_library(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.dtype).tobytes() for e in encoded]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each whole text, as the bytes of a little-endian array of ``dtype``."""
        if not self.by_piece:
            return self._by_library(texts)
        out: list[bytes] = [b""] * len(texts)
        block, chars = [], 0
        for i, text in enumerate(texts):
            if any(token in text for token in self.added):
                out[i] = self._by_library([text])[0]
                continue
            if not _plain(text):
                out[i] = b"".join(map(self._piece, PIECES.findall(text)))
                continue
            block.append(i)
            chars += len(text)
            if chars >= BLOCK_CHARS:
                for j, ids in zip(block, self._by_words([texts[j] for j in block])):
                    out[j] = ids
                block, chars = [], 0
        if block:
            for j, ids in zip(block, self._by_words([texts[j] for j in block])):
                out[j] = ids
        return out


@functools.cache
def encoder(path: str) -> Encoder:
    """The process's encoder for a tokenizer file; its memory outlives a task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(path)


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_tokenizer() -> str:
    """The sentencepiece model in the same folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
