"""A compressed full-text index over words, held in numpy arrays.

The FM-index stores the Burrows-Wheeler transform of a text in a wavelet tree: one bit
vector for each bit of the word numbers, with running counts every 64 bits.  Counting a
phrase reads it backwards and narrows an interval of the sorted text at each word.  Many
phrases are counted at once.
"""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """Numbers below 2**levels with fast counts of a number before a position."""

    def __init__(self, values: np.ndarray, levels: int):
        self.levels = []
        for level in reversed(range(levels)):
            bits = (values >> level & 1).astype(bool)
            words = np.packbits(np.append(bits, np.zeros(64 - len(bits) % 64, bool)), bitorder="little").view("<u8")
            before = np.append(0, np.cumsum(np.bitwise_count(words).astype(np.int64)))
            self.levels.append((level, words, before, len(bits) - int(before[-1])))
            values = np.concatenate([values[~bits], values[bits]])

    def rank(self, values: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each of ``values`` occurs before the matching position in ``ends``."""
        starts = np.zeros_like(ends)
        for level, words, before, zeros in self.levels:
            one = (values >> level & 1).astype(bool)
            moved = []
            for at in (starts, ends):
                low = words[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
                ones = before[at >> 6] + np.bitwise_count(low)
                moved.append(np.where(one, zeros + ones, at - ones))
            starts, ends = moved
        return ends - starts


def sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` in the order of the ``depth`` numbers (or more) from there on."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    length, n = 1, len(text)
    while length < depth:
        after = np.zeros(n, np.int64)
        after[: max(n - length, 0)] = rank[length:] + 1
        rank = np.unique(rank * (n + 1) + after, return_inverse=True)[1]
        length *= 2
    return np.argsort(rank, kind="stable")


class FMIndex:
    """Counts phrases of up to ``depth`` words in ``text``, an array of word numbers that
    ends with one that is in no phrase."""

    def __init__(self, text: np.ndarray, depth: int):
        order = sorted_suffixes(text, depth)
        self.smaller = np.append(0, np.cumsum(np.bincount(text)))
        self.tree = WaveletTree(text[order - 1], max(int(text.max()).bit_length(), 1))

    def repeated(self, text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
        """Which of the phrases of ``length`` words at ``starts`` occur more than once.

        A phrase leaves the search as soon as an ending of it occurs only once."""
        found = np.zeros(len(starts), bool)
        active = np.arange(len(starts))
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(text), np.int64)
        for step in reversed(range(length)):
            word = text[starts[active] + step]
            low = self.smaller[word] + self.tree.rank(word, low)
            high = self.smaller[word] + self.tree.rank(word, high)
            more = high - low > 1
            active, low, high = active[more], low[more], high[more]
        found[active] = True
        return found
