"""Numbers for the distinct words of a Spark task, so that each is looked at once and not at every occurrence."""

from __future__ import annotations

import numpy as np

# Words remembered before a task starts afresh.
MEMORY = 500_000


class WordMemory:
    """Numbers words from 0 in the order in which they are learned; subclasses keep what each is."""

    def __init__(self):
        self.forget()

    def forget(self) -> None:
        """Drop all that was learned."""
        self.hashes, self.order = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def learn(self, words: list[bytes]) -> None:
        """Take in words that get the next numbers."""
        raise NotImplementedError

    def numbers(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Number of each word, given by its byte span and 64-bit hash.  A later call may start afresh from 0."""
        if len(self.hashes) > MEMORY:
            self.forget()
        keys, place, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, keys)
        new = np.append(self.hashes, np.uint64(0))[at] != keys
        new |= at == len(self.hashes)
        number = np.append(self.order, 0)[at]
        if new.any():
            number[new] = len(self.hashes) + np.arange(int(new.sum()))
            raw, first = data.tobytes(), place[new]
            self.learn([raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())])
            self.hashes = np.insert(self.hashes, at[new], keys[new])
            self.order = np.insert(self.order, at[new], number[new])
        return number[inverse]
