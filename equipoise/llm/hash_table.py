"""A compact hash table with vectorized lookups and inserts."""

from __future__ import annotations

import numpy as np

MISSING = -1


class HashTable:
    """Maps 64-bit hashes to non-negative integers using linear probing, with a load factor of at most 0.5."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self.keys, self.values = keys, values
        self.size = int(np.count_nonzero(values != MISSING))

    @classmethod
    def empty(cls, value_type: type = np.int64) -> HashTable:
        return cls(np.zeros(1, dtype=np.uint64), np.full(1, MISSING, dtype=value_type))

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value for each hash, or `MISSING` if it is not in the table."""
        slots = self._home(hashes)
        pending = np.flatnonzero(self.keys[slots] != hashes)
        while pending.size:
            pending = pending[self.values[slots[pending]] != MISSING]
            slots[pending] = (slots[pending] + 1) % len(self.keys)
            pending = pending[self.keys[slots[pending]] != hashes[pending]]
        return self.values[slots].astype(np.int64, copy=False)

    def insert(self, hashes: np.ndarray, values: np.ndarray) -> None:
        """Insert new entries. The hashes must be distinct and not already in the table."""
        self.size += len(hashes)
        if 2 * self.size > len(self.keys):
            is_occupied = self.values != MISSING
            hashes = np.append(self.keys[is_occupied], hashes)
            values = np.append(self.values[is_occupied], values)
            capacity = 2 << self.size.bit_length()
            self.keys, self.values = np.zeros(capacity, np.uint64), np.full(
                capacity, MISSING, self.values.dtype
            )
        slots = self._home(hashes)
        while hashes.size:
            is_free = self.values[slots] == MISSING
            self.keys[slots[is_free]] = hashes[is_free]
            is_inserted = self.keys[slots] == hashes
            self.values[slots[is_inserted]] = values[is_inserted]
            hashes = hashes[~is_inserted]
            values = values[~is_inserted]
            slots = (slots[~is_inserted] + 1) % len(self.keys)

    def _home(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes & np.uint64(len(self.keys) - 1)).view(np.int64)
