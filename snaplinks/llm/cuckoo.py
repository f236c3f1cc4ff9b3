"""A cuckoo filter: approximate membership of 64-bit keys, with deletion."""

from __future__ import annotations

import numpy as np

SLOTS = 4
MAX_MOVES = 500


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    """Sixteen bits of each key; 0 marks an empty slot."""
    return np.maximum(keys >> np.uint64(48), np.uint64(1))


def _jump(fingerprint):
    """What leads from one bucket of a fingerprint to its other one, and back."""
    return (fingerprint * 0x5BD1E995) & 0xFFFFFFFF


class CuckooFilter:
    """Holds 16-bit fingerprints in buckets of four, each in one of two buckets.

    A key that was inserted and not deleted is always found; another key is found with a
    probability of about 0.0001.  Equal keys may be inserted and deleted repeatedly, up to
    eight times at once.
    """

    def __init__(self, table: np.ndarray):
        self.table = table
        self.mask = len(table) - 1

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """A filter of these keys, with room for some more."""
        buckets = 1 << max(1, int(len(keys) / (SLOTS * 0.8)).bit_length())
        while True:
            made = cls(np.zeros((buckets, SLOTS), np.uint16))
            if all(map(made.insert, keys.tolist())):
                return made
            buckets *= 2

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def insert(self, key: int) -> bool:
        """Add a key; False if the filter is too full, which may leave another key out."""
        held = max(key >> 48, 1)
        bucket = key & self.mask
        for at in (bucket, (bucket ^ _jump(held)) & self.mask):
            free = np.flatnonzero(self.table[at] == 0)
            if len(free):
                self.table[at, free[0]] = held
                return True
        for move in range(MAX_MOVES):
            slot = (move * 7 + held) % SLOTS
            held, self.table[at, slot] = int(self.table[at, slot]), held
            at = (at ^ _jump(held)) & self.mask
            free = np.flatnonzero(self.table[at] == 0)
            if len(free):
                self.table[at, free[0]] = held
                return True
        return False

    def delete(self, key: int) -> bool:
        """Remove a key that was inserted; False if it is not there."""
        held = max(key >> 48, 1)
        bucket = key & self.mask
        for at in (bucket, (bucket ^ _jump(held)) & self.mask):
            found = np.flatnonzero(self.table[at] == held)
            if len(found):
                self.table[at, found[0]] = 0
                return True
        return False

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """For each key, whether it may have been inserted."""
        held = _fingerprints(keys)
        first = (keys & np.uint64(self.mask)).astype(np.int64)
        other = ((first.astype(np.uint64) ^ _jump(held)) & np.uint64(self.mask)).astype(np.int64)
        held = held.astype(np.uint16)[:, None]
        return (self.table[first] == held).any(axis=1) | (self.table[other] == held).any(axis=1)
