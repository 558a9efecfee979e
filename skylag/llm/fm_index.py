"""A full-text index over a sequence of symbols, vectorised over many patterns.

The Burrows-Wheeler transform of the sequence is kept in a wavelet tree, so a
rank query costs one step per bit of the alphabet.  Patterns are matched from
their last symbol backwards; matches are located by stepping back to the
nearest sampled suffix.
"""

from __future__ import annotations

import numpy as np

_ONE = np.uint64(1)


class _Bits:
    """A bit vector with constant-time counts of the ones before a position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)))

    def rank(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((_ONE << bit) - _ONE))

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64)) & _ONE == _ONE


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in lexicographic order, by prefix doubling."""
    order = np.argsort(text, kind="stable")
    width, size = 1, len(text)
    rank = np.empty(size, np.int64)
    steps = np.concatenate(([0], np.diff(text[order]) != 0)).astype(np.int64)
    while True:
        rank[order] = np.cumsum(steps)
        if rank[order[-1]] == size - 1:
            return order
        key = (rank + 1) * (size + 1)
        key[:-width] += rank[width:] + 1
        order = np.argsort(key, kind="stable")
        steps = np.concatenate(([0], np.diff(key[order]) != 0)).astype(np.int64)
        width *= 2


class FMIndex:
    """Index of one text of positive integer symbols; a 0 is added as its end."""

    def __init__(self, text: np.ndarray, sample_every: int = 16):
        text = np.concatenate((np.asarray(text, np.int64), [0]))
        suffixes = suffix_order(text)
        column = text[suffixes - 1]
        self.size = len(text)
        self.starts = np.concatenate(([0], np.cumsum(np.bincount(text))))
        self.sampled = _Bits(suffixes % sample_every == 0)
        self.positions = suffixes[suffixes % sample_every == 0]
        self.levels = []
        for bit in reversed(range(max(1, int(text.max()).bit_length()))):
            ones = (column >> bit) & 1
            self.levels.append((bit, _Bits(ones), int(len(ones) - ones.sum())))
            column = np.concatenate((column[ones == 0], column[ones == 1]))
        self._leaf = self._descend(np.arange(len(self.starts) - 1), np.zeros(len(self.starts) - 1, np.int64))

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, ones, zeros in self.levels:
            before = ones.rank(at)
            at = np.where((symbols >> bit) & 1, zeros + before, at - before)
        return at

    def _step(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Row of the first suffix that starts with ``symbol`` and continues from row ``at`` on."""
        return self.starts[symbols] + self._descend(symbols, at) - self._leaf[symbols]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of matching rows for equally long patterns, one per row of ``patterns``."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), self.size, np.int64)
        alive = np.flatnonzero((patterns < len(self.starts) - 1).all(axis=1))
        high[np.setdiff1d(np.arange(len(patterns)), alive)] = 0
        for column in reversed(range(patterns.shape[1])):
            symbols = patterns[alive, column]
            low[alive] = self._step(symbols, low[alive])
            high[alive] = self._step(symbols, high[alive])
            alive = alive[low[alive] < high[alive]]
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each row, found by walking back to a sampled suffix."""
        found = np.empty(len(rows), np.int64)
        open_, at, walked = np.arange(len(rows)), rows.astype(np.int64), 0
        while len(open_):
            done = self.sampled.get(at)
            found[open_[done]] = self.positions[self.sampled.rank(at[done])] + walked
            open_, at = open_[~done], at[~done]
            symbols, place = np.zeros(len(at), np.int64), at.copy()
            for bit, ones, zeros in self.levels:
                is_one, before = ones.get(place), ones.rank(place)
                symbols |= is_one.astype(np.int64) << bit
                place = np.where(is_one, zeros + before, place - before)
            at = self.starts[symbols] + place - self._leaf[symbols]
            walked += 1
        return found
