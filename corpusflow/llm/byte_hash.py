"""Hashes of any stretch of a byte string in constant time, from one pass over it."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(5).integers(0, 1 << 63, 256, "u8") * np.uint64(2) + np.uint64(1)
_powers = [np.ones(1, "u8"), np.ones(1, "u8")]


def _grow(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, 1 << 16)
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, "u8")
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype="u8")
    return _powers[0], _powers[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits; one to one."""
    values = (values ^ values >> np.uint64(31)) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ values >> np.uint64(33)


class ByteHasher:
    """A polynomial hash of ``data[start:end]`` modulo 2**64 for any ``start`` and ``end``."""

    def __init__(self, data: np.ndarray):
        powers, self._inverse = _grow(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, "u8")
        np.cumsum(_CODES[data] * powers[: len(data)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])

    def every(self, width: int) -> np.ndarray:
        """Hashes of all stretches of ``width`` bytes, by their start."""
        if len(self._sums) <= width:
            return np.zeros(0, "u8")
        return mix((self._sums[width:] - self._sums[:-width]) * self._inverse[: len(self._sums) - width])
