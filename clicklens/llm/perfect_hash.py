"""Minimal perfect hashes of 64-bit keys in about three bits a key.

Keys that are alone at their place in a bit array own that place; the others
go on to the next, smaller array (Limasset et al., 2017). A key's slot is the
number of owned places before its own, so n keys get the slots 0 to n - 1.
A key that was not among them may get a slot too, so users check the key that
is stored there.
"""

from __future__ import annotations

import numpy as np

from clicklens.llm.words import mix

LEVELS = 64


def places(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    seed = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    return (mix(hashes ^ seed) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Slots of distinct 64-bit hashes."""

    def __init__(self, hashes: np.ndarray):
        self.bits: list[np.ndarray] = []
        while len(hashes):
            if len(self.bits) == LEVELS:
                raise ValueError("two keys have the same hash")
            size = -(-2 * len(hashes) // 64) * 64
            at = places(hashes, len(self.bits), size)
            users = np.bincount(at, minlength=size)
            self.bits.append(np.packbits(users == 1, bitorder="little").view(np.uint64))
            hashes = hashes[users[at] > 1]
        self.count()

    def count(self) -> None:
        """Owned places before each word of bits, over all levels."""
        owned = np.cumsum([0, *(int(np.bitwise_count(bits).sum()) for bits in self.bits)])
        self.before = [
            start + np.cumsum(np.bitwise_count(bits), dtype=np.int64) - np.bitwise_count(bits)
            for start, bits in zip(owned[:-1], self.bits, strict=True)
        ]

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """The slot of every hash, -1 for one that is surely not a key."""
        found = np.full(len(hashes), -1, np.int64)
        left = np.arange(len(hashes))
        for level, (bits, before) in enumerate(zip(self.bits, self.before, strict=True)):
            at = places(hashes[left], level, 64 * len(bits))
            word, bit = at >> 6, (at & 63).astype(np.uint64)
            owned = (bits[word] >> bit) & np.uint64(1) == 1
            below = bits[word] & ((np.uint64(1) << bit) - np.uint64(1))
            found[left[owned]] = (before[word] + np.bitwise_count(below))[owned]
            left = left[~owned]
        return found
