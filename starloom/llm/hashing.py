"""Vectorised 64-bit hashing and a hash index for batch lookups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# 2^64 divided by the golden ratio, the usual multiplier of Fibonacci hashing.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Sentinel for a missing key. Used as an index, it selects the last entry of an array.
MISSING = -1


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned integers uniformly over 64 bits. Distinct inputs never collide."""
    mixed = values * _MULTIPLIER + _MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MULTIPLIER
    return mixed


def top_bits(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    """Return the leading bits of each hash as an index into ``2 ** n_bits`` buckets."""
    return (hashes >> np.uint64(64 - n_bits)).view(np.int64)


def ngram_hashes(symbols: np.ndarray, max_n: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each ``n`` up to ``max_n`` with the hashes of all n-grams along the first axis."""
    hashes = mix64(symbols)
    yield 1, hashes
    for n in range(2, max_n + 1):
        hashes = mix64(hashes[:-1] + symbols[n - 1 :])
        yield n, hashes


class SortedHashIndex:
    """Sorted index of distinct hashes. Lookups scan from the bucket given by the leading bits."""

    def __init__(self, keys: np.ndarray) -> None:
        order = np.argsort(keys)
        self._keys = np.append(keys[order], ~np.uint64(0))
        self._numbers = np.append(order, MISSING)
        self._bits = len(keys).bit_length() + 2
        bucket_starts = np.searchsorted(
            top_bits(keys[order], self._bits), np.arange(2**self._bits)
        )
        self._first_places = bucket_starts.astype(np.int32)

    def find(self, probes: np.ndarray) -> np.ndarray:
        """Return each probe's index in the original ``keys`` array, or ``MISSING`` if absent."""
        positions = self._first_places[top_bits(probes, self._bits)].astype(np.intp)
        pending = np.flatnonzero(self._keys[positions] < probes)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._keys[positions[pending]] < probes[pending]]
        return np.where(
            self._keys[positions] == probes, self._numbers[positions], MISSING
        )
