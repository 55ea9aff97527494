"""FM-index over an integer sequence, queried for many patterns at once with numpy."""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Suffix array by prefix doubling; each 0 is a separator of its own, smaller than all else.

    Because separators differ from one another, no comparison runs past one and
    the number of rounds follows the longest repeat between two separators.
    """
    n = len(symbols)
    zeros = symbols == 0
    rank = np.where(zeros, np.cumsum(zeros) - 1, symbols + int(zeros.sum()))
    step = 1
    while True:
        following = np.zeros(n, dtype=np.int64)
        following[:n - step] = rank[step:] + 1
        keys = rank * (max(n, int(rank.max()) + 1) + 2) + following
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        new = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        rank = np.empty(n, dtype=np.int64)
        rank[order] = new
        if new[-1] == n - 1:
            return order
        step *= 2


class WaveletRanks:
    """Occurrences of a symbol before a position, from one bit vector per bit of the symbols."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels = []
        for bit in reversed(range(max(1, int(n_symbols - 1).bit_length()))):
            ones = (symbols >> bit) & 1
            before = np.concatenate([[0], np.cumsum(ones)]).astype(np.int32)
            self.levels.append((bit, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])
        present, first, counts = np.unique(symbols, return_index=True, return_counts=True)
        self.placed, self.counts = np.zeros(n_symbols, np.int64), np.zeros(n_symbols, np.int64)
        self.placed[present], self.counts[present] = first, counts

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its position."""
        for bit, before, zeros in self.levels:
            ones = before[position]
            position = np.where((symbol >> bit) & 1, zeros + ones, position - ones)
        return np.where(self.counts[symbol] > 0, position - self.placed[symbol], 0)


class FMIndex:
    """Index of a sequence that ends with a separator (0) and starts a new run after each one."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        order = suffix_order(symbols)
        self.last = symbols[order - 1]
        self.ranks = WaveletRanks(self.last, n_symbols)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=n_symbols))])
        starts_run = np.concatenate([[True], symbols[:-1] == 0])
        sampled = starts_run | (np.arange(len(symbols)) % SAMPLE_EVERY == 0)
        self.sample = np.where(sampled[order], order, -1)

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of equally long patterns (rows), matched from their last symbol to the first."""
        low = np.zeros(len(patterns), dtype=np.int64)
        high = np.full(len(patterns), len(self.last), dtype=np.int64)
        for symbol in patterns.T[::-1]:
            low = self.smaller[symbol] + self.ranks.rank(symbol, low)
            high = self.smaller[symbol] + self.ranks.rank(symbol, high)
        return low, np.maximum(low, high)

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Positions of suffixes: step back through the sequence until a sampled one is met."""
        found = np.empty(len(suffixes), dtype=np.int64)
        left, steps = np.arange(len(suffixes)), 0
        while len(left):
            position = self.sample[suffixes]
            known = position >= 0
            found[left[known]] = position[known] + steps
            left, suffixes, steps = left[~known], suffixes[~known], steps + 1
            symbol = self.last[suffixes]
            suffixes = self.smaller[symbol] + self.ranks.rank(symbol, suffixes)
        return found
