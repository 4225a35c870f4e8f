"""A full-text index (FM-index) over sequences of word numbers, with NumPy.

All queries are answered for many patterns or rows at once.
"""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """Counts of a symbol before a place; one level of packed bits per bit of the alphabet.

    Each level keeps the next bit of every symbol and passes the symbols on with zeros first,
    so that a place is followed down the levels by counting ones.
    """

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.bits = range(max(1, int(alphabet - 1).bit_length()) - 1, -1, -1)
        self.levels = []
        for bit in self.bits:
            ones = (symbols >> bit) & 1 == 1
            packed = np.packbits(np.pad(ones, (0, 64 + -len(ones) % 64)), bitorder="little").view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed[:-1]), dtype=np.int64)])
            self.levels.append((packed, before, int(len(ones) - ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        self.begins = self._down(np.arange(alphabet), np.zeros(alphabet, dtype=np.int64))

    @staticmethod
    def _ones(level: tuple, at: np.ndarray) -> np.ndarray:
        packed, before, _ = level
        word, rest = at >> 6, (at & 63).astype(np.uint64)
        return before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << rest) - np.uint64(1)))

    def _down(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, level in zip(self.bits, self.levels, strict=True):
            ones = self._ones(level, at)
            at = np.where((symbols >> bit) & 1 == 1, level[2] + ones, at - ones)
        return at

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each place."""
        return self._down(symbols, at) - self.begins[symbols]

    def symbol(self, at: np.ndarray) -> np.ndarray:
        """The symbol at each place."""
        found = np.zeros(len(at), dtype=np.int64)
        for bit, level in zip(self.bits, self.levels, strict=True):
            ones = self._ones(level, at)
            one = self._ones(level, at + 1) > ones
            found |= one.astype(np.int64) << bit
            at = np.where(one, level[2] + ones, at - ones)
        return found


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order. Zeros end a sequence; each differs from all others.

    Doubles the number of symbols compared until no two suffixes are equal, which takes as
    many rounds as the longest sequence has binary digits.
    """
    n = len(symbols)
    ends = symbols == 0
    rank = np.where(ends, np.cumsum(ends) - 1, symbols + int(ends.sum()))
    step = 0
    while True:
        key = rank if not step else rank * (n + 1) + np.concatenate([rank[step:] + 1, np.zeros(min(step, n), dtype=np.int64)])
        order = np.argsort(key)
        ranked = key[order]
        places = np.concatenate([[0], np.cumsum(ranked[1:] != ranked[:-1])])
        rank = np.empty(n, dtype=np.int64)
        rank[order] = places
        if places[-1] == n - 1:
            return order
        step = max(1, 2 * step)


class FMIndex:
    """Finds every occurrence of patterns in sequences of positive symbols, each ended by a zero."""

    def __init__(self, symbols: np.ndarray, alphabet: int, sample: int = 16):
        order = suffix_order(symbols)
        self.size = len(symbols)
        self.tree = WaveletTree(symbols[order - 1], alphabet)
        self.less = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=alphabet))])
        # Positions are kept for every 16th symbol and for the first one of each sequence, so
        # that a walk to the left never has to leave the sequence that it began in.
        first = np.concatenate([[True], symbols[:-1] == 0])
        self.rows = np.flatnonzero((order % sample == 0) | first[order])
        self.positions = order[self.rows]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of rows (first, past the last) that begin with each pattern.

        A pattern is a row of symbols, filled up with zeros on its left.
        """
        low = np.zeros(len(patterns), dtype=np.int64)
        high = np.full(len(patterns), self.size, dtype=np.int64)
        for column in patterns.T[::-1]:
            live = np.flatnonzero((column > 0) & (low < high))
            symbols = column[live]
            low[live] = self.less[symbols] + self.tree.rank(symbols, low[live])
            high[live] = self.less[symbols] + self.tree.rank(symbols, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of rows: walks left to a row with a kept position."""
        found, open_, steps = np.empty(len(rows), dtype=np.int64), np.arange(len(rows)), 0
        while len(open_):
            at = np.minimum(np.searchsorted(self.rows, rows), len(self.rows) - 1)
            here = self.rows[at] == rows
            found[open_[here]] = self.positions[at[here]] + steps
            open_, rows, steps = open_[~here], rows[~here], steps + 1
            symbols = self.tree.symbol(rows)
            rows = self.less[symbols] + self.tree.rank(symbols, rows)
        return found
