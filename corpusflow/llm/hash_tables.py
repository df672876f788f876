"""Tables from 64-bit hashes to rows of numbers, as files that are looked up without loading them.

Hashes are sorted and cut into buckets by their first bits. Only the next 32 bits are stored, so an
unknown hash is taken for a known one about once in 300 million look-ups. Every hash has a code, and
the code is the place of its numbers in a list of the different rows, which are few.
"""

from __future__ import annotations

import numpy as np

from corpusflow.llm.shared_arrays import map_array, save_array

#: Hashes that share a bucket, on average, as a power of two.
BUCKET_BITS = 3


def _split(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each key, and the 32 bits after those that name the bucket."""
    bucket = keys >> np.uint64(64 - bits) if bits else np.zeros(len(keys), "u8")
    return bucket.astype("i8"), (keys >> np.uint64(32 - bits)).astype("u4")


def save_table(folder: str, name: str, keys: np.ndarray, codes: np.ndarray, rows: np.ndarray) -> None:
    """Write sorted distinct ``keys`` with their ``codes``, which are places in the two-dimensional ``rows``."""
    bits = min(32, max(0, len(keys).bit_length() - 1 - BUCKET_BITS))
    bucket, low = _split(keys, bits)
    starts = np.searchsorted(bucket, np.arange((1 << bits) + 1)).astype("u4")
    rows = rows.astype(np.min_scalar_type(rows.max(initial=0)))
    codes = codes.astype(np.min_scalar_type(max(0, len(rows) - 1)))
    head = np.array([len(keys), bits, *rows.shape, rows.itemsize, codes.itemsize], "i8")
    parts = [head, starts, low, codes, rows]
    save_array(folder, name, np.concatenate([np.ascontiguousarray(p).reshape(-1).view("u1") for p in parts]))


def distinct_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each entry's numbers among the different rows, and those rows."""
    table = np.stack(columns, 1)
    one = table[:, 0].copy()
    for column in columns[1:]:
        one = one * np.uint64(0x9E3779B97F4A7C15) + column
    values = np.unique(one)
    codes = np.searchsorted(values, one)
    rows = np.empty((len(values), len(columns)), "u8")
    rows[codes] = table
    return codes, rows


class HashTable:
    """A table written by ``save_table``, mapped into memory; without a file it knows nothing."""

    def __init__(self, folder: str, name: str):
        data = map_array(folder, name, "u1")
        self.size, self.rows = 0, np.zeros((0, 1), "u1")
        if not len(data):
            return
        self.size, self._bits, n_rows, width, row_bytes, code_bytes = (int(x) for x in data[:48].view("i8"))
        at = 48

        def take(count: int, item: int) -> np.ndarray:
            nonlocal at
            at += count * item
            return data[at - count * item : at].view(f"u{item}")

        self._starts, self._low = take((1 << self._bits) + 1, 4), take(self.size, 4)
        self._codes, self.rows = take(self.size, code_bytes), take(n_rows * width, row_bytes).reshape(n_rows, width)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys are known, as places in ``keys``, and their codes."""
        if not self.size:
            return np.zeros(0, "i8"), np.zeros(0, "i8")
        bucket, low = _split(keys, self._bits)
        start, end = self._starts[bucket].astype("i8"), self._starts[bucket + 1].astype("i8")
        at = start - 1  # the last place in the bucket that lies before the key
        for step in range(int((end - start).max(initial=0)).bit_length() - 1, -1, -1):
            ahead = at + (1 << step)
            before = (ahead < end) & (self._low.take(ahead, mode="clip") < low)
            at += before.astype("i8") << step
        at += 1
        known = np.flatnonzero((at < end) & (self._low.take(at, mode="clip") == low))
        return known, self._codes[at[known]].astype("i8")
