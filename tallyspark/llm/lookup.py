"""Tables of 64-bit hashes in which many are looked up at once."""

from __future__ import annotations

import numpy as np

_MOST_BITS = 21


class HashTable:
    """Distinct hashes in ascending order, found by their first bits.

    Hashes spread evenly, so few have the same first bits and a short walk finds each.
    """

    def __init__(self, keys: np.ndarray):
        bits = min(_MOST_BITS, max(1, len(keys).bit_length()))
        self.shift, self.half = 64 - bits, 1 << (bits - 1)
        self.starts = np.searchsorted(keys, np.arange(-self.half, self.half) << self.shift)
        self.size = len(keys)
        self.keys = np.append(keys, np.iinfo(np.int64).max)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each hash in the table, and whether it is there at all."""
        at = self.starts[(hashes >> self.shift) + self.half]
        left = np.flatnonzero(self.keys[at] < hashes)
        while len(left):
            at[left] += 1
            left = left[self.keys[at[left]] < hashes[left]]
        return at, (self.keys[at] == hashes) & (at < self.size)
