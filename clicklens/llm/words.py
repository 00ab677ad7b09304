"""Words of whole texts, as numpy codes into a vocabulary.

Words are runs of anything but space, tab, line feed, vertical tab, form
feed and carriage return. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Odd multiplier of the rolling hash; powers of it are invertible modulo 2**64.
BASE = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """``codes[bounds[i]:bounds[i + 1]]`` are the words of text i, as rows of ``vocabulary``."""

    bounds: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    def text_numbers(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def parts(self, size: int) -> Iterator[Words]:
        """Runs of texts of about ``size`` words together; a longer text is a run of its own."""
        start, last = 0, len(self.bounds) - 1
        while start < last:
            reach = np.searchsorted(self.bounds, self.bounds[start] + size, side="right") - 1
            stop = max(start + 1, int(reach))
            low, high = self.bounds[start], self.bounds[stop]
            yield Words(self.bounds[start : stop + 1] - low, self.codes[low:high], self.vocabulary)
            start = stop


def split_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = lists.flatten()
    encoded = flat.dictionary_encode()
    filled = pc.binary_length(flat).to_numpy(zero_copy_only=False) > 0
    ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    before = np.concatenate([[0], np.cumsum(filled)])
    bounds = before[np.concatenate([[0], ends]).astype(np.int64)]
    return Words(bounds, encoded.indices.to_numpy(zero_copy_only=False)[filled], encoded.dictionary)


def word_hashes(vocabulary: pa.Array) -> np.ndarray:
    """A 64-bit hash of every word of a vocabulary."""
    digest = xxhash.xxh3_64_intdigest
    return np.fromiter((digest(word) for word in vocabulary.cast(pa.binary()).to_pylist()), np.uint64, len(vocabulary))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes evenly."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``width`` consecutive word hashes.

    Prefix sums of hash times BASE**position give each window in one
    subtraction; multiplying by BASE**-start makes it independent of where
    the window starts.
    """
    n = len(hashes)
    if n < width:
        return np.zeros(0, np.uint64)
    powers = np.full(n, BASE, np.uint64)
    powers[0] = 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * np.cumprod(powers), out=sums[1:])
    inverse = np.full(n - width + 1, pow(BASE, -1, 2**64), np.uint64)
    inverse[0] = 1
    return mix((sums[width:] - sums[:-width]) * np.cumprod(inverse))


def window_starts(bounds: np.ndarray, width: int) -> np.ndarray:
    """Positions at which a window of ``width`` words lies within one text."""
    total = int(bounds[-1])
    inside = np.zeros(total + 1, np.int64)
    fits = np.diff(bounds) >= width
    np.add.at(inside, bounds[:-1][fits], 1)
    np.add.at(inside, bounds[1:][fits] - width + 1, -1)
    return np.flatnonzero(np.cumsum(inside)[:total])


class Lookup:
    """A set of hashes that is asked for many others at once.

    A table of low bits rules out most of them before the exact comparison.
    """

    def __init__(self, known: np.ndarray):
        self.known = np.unique(known)
        self.mask = np.uint64(2 ** max(16, int(len(known) * 8).bit_length()) - 1)
        self.table = np.zeros(int(self.mask) + 1, bool)
        self.table[self.known & self.mask] = True

    def has(self, values: np.ndarray) -> np.ndarray:
        """Which of ``values`` are in the set."""
        found = self.table[values & self.mask]
        likely = values[found]
        if len(likely):
            places = np.searchsorted(self.known, likely)
            found[found] = self.known[np.minimum(places, len(self.known) - 1)] == likely
        return found


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which hashes of ``values`` occur in ``known``."""
    return Lookup(known).has(values) if len(known) else np.zeros(len(values), bool)
