"""Vectorized, deterministic hashing of byte ranges for vocabulary-free feature hashing."""

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


class RangeHasher:
    """Polynomial rolling hash modulo 2**64, using prefix sums to hash any byte range in O(1)."""

    def __init__(self, data: np.ndarray):
        powers = np.cumprod(np.full(len(data), _BASE, np.uint64))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(powers * data + powers, out=self._sums[1:])
        self._inverses = np.cumprod(np.full(len(data) + 1, _BASE_INVERSE, np.uint64))

    def buckets(
        self, starts: np.ndarray, ends: np.ndarray, num_bits: int
    ) -> np.ndarray:
        """Hash each range to a bucket in ``[0, 2**num_bits)``. Identical bytes share a bucket."""
        hashes = (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        hashes ^= hashes >> 32
        hashes *= _BASE
        return (hashes >> (64 - num_bits)).astype(np.int32)
