"""Minimal perfect hashing: numbers 0 to n - 1 for n distinct keys in a few bits each.

Every key is hashed to a place in a row of bits.  Places that only one key takes are set, and
the other keys go on to a next, shorter row, until none is left.  A key's number is how many
bits are set before its own.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

PLACES_A_KEY = 2


def _places(keys: np.ndarray, row: int, size: int) -> np.ndarray:
    """Where 64-bit keys fall in a row: their bits are mixed anew for every row."""
    mixed = keys.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15 * (row + 1) % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ mixed >> np.uint64(shift)) * np.uint64(factor)
    return ((mixed ^ mixed >> np.uint64(31)) % np.uint64(size)).astype(np.int64)


@dataclass
class PerfectHash:
    sizes: list[int]  # bits of each row, whole 64-bit words
    words: np.ndarray  # the bits of all rows
    before: np.ndarray = field(init=False)  # bits set before each word

    def __post_init__(self):
        set_bits = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(set_bits) - set_bits

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """Hashes distinct 64-bit keys."""
        sizes, rows, left = [], [np.zeros(0, np.uint8)], keys
        while len(left):
            size = -(-PLACES_A_KEY * len(left) // 64) * 64
            places = _places(left, len(sizes), size)
            alone = np.bincount(places, minlength=size) == 1
            rows.append(np.packbits(alone, bitorder="little"))
            sizes.append(size)
            left = left[~alone[places]]
        return cls(sizes, np.concatenate(rows).view("<u8"))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key.  Other keys than the hashed ones get any number, or -1."""
        found = np.full(len(keys), -1, dtype=np.int64)
        left, start = np.arange(len(keys)), 0
        for row, size in enumerate(self.sizes):
            places = start + _places(keys[left], row, size)
            word, bit = self.words[places >> 6], (places & 63).astype(np.uint64)
            here = (word >> bit & np.uint64(1)).astype(bool)
            below = word & ((np.uint64(1) << bit) - np.uint64(1))
            found[left[here]] = (self.before[places >> 6] + np.bitwise_count(below))[here]
            left, start = left[~here], start + size
        return found
