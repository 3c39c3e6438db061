"""Look-up of many 64-bit hashes at once in a fixed numpy table."""

from __future__ import annotations

import numpy as np


class HashIndex:
    """Positions of distinct non-zero uint64 keys, found by open addressing.

    The table has at least four slots a key, so a look-up touches one or two.
    """

    def __init__(self, keys: np.ndarray):
        self.mask = (1 << max(4, int(len(keys) * 4).bit_length())) - 1
        self.keys = np.zeros(self.mask + 1, dtype=np.uint64)
        self.at = np.full(self.mask + 1, -1, dtype=np.int32)
        self.probes = 0
        left = np.arange(len(keys), dtype=np.int32)
        while len(left):
            slot = self._slot(keys[left], self.probes)
            free = self.at[slot] < 0
            self.at[slot[free]] = left[free]
            self.keys[slot[free]] = keys[self.at[slot[free]]]
            left = left[self.at[slot] != left]
            self.probes += 1

    def _slot(self, keys: np.ndarray, probe: int) -> np.ndarray:
        return ((keys >> np.uint64(20)).astype(np.int64) + probe) & self.mask

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key, or -1."""
        slot = self._slot(keys, 0)
        found = np.where(self.keys[slot] == keys, self.at[slot], -1)
        open_ = np.flatnonzero((found < 0) & (self.at[slot] >= 0))
        for probe in range(1, self.probes):
            if not len(open_):
                break
            slot = self._slot(keys[open_], probe)
            hit = self.keys[slot] == keys[open_]
            found[open_[hit]] = self.at[slot[hit]]
            open_ = open_[~hit & (self.at[slot] >= 0)]
        return found
