"""Minimal perfect hash of distinct 64-bit keys, looked up with numpy.

A level is a bitmap with room for about twice the keys that are left.  Keys that
fall on a place of their own stay there; the others go on to the next level.  A
key's number is how many taken places come before its own.
"""

from __future__ import annotations

import numpy as np

from lexitally.llm.wordscan import mix


class PerfectHash:
    """Gives each of n distinct keys a number of its own below n, and every other key -1."""

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        left, taken = keys.astype(np.uint64), 0
        while len(left):
            at = self._places(left, len(self.levels), 2 * len(left) + 1)
            alone = np.bincount(at, minlength=2 * len(left) + 1) == 1
            self.levels.append((alone, (taken + np.cumsum(alone) - alone).astype(np.int64)))
            left, taken = left[~alone[at]], taken + int(alone.sum())
        self.keys = np.zeros(len(keys), np.uint64)
        self.keys[self._numbers(keys.astype(np.uint64))] = keys

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + mix(np.array([level + 1], np.uint64))) % np.uint64(size)).astype(np.int64)

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        """Number of each key; for a key that was not among the first, any number or -1."""
        out = np.full(len(keys), -1)
        left = np.arange(len(keys))
        for level, (alone, before) in enumerate(self.levels):
            at = self._places(keys[left], level, len(alone))
            here = alone[at]
            out[left[here]] = before[at[here]]
            left = left[~here]
        return out

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Number of each key, checked against the key stored under it."""
        keys = keys.astype(np.uint64)
        number = self._numbers(keys)
        known = number >= 0
        known[known] = self.keys[number[known]] == keys[known]
        return np.where(known, number, -1)
