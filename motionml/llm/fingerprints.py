"""64-bit fingerprints of many substrings of one byte string, without a Python loop.

A polynomial hash over random byte values, modulo 2**64: with prefix sums, any
substring's value is one subtraction and one multiplication. Values depend on the
bytes alone, so they agree between tasks and runs.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15  # odd, so that powers have inverses
_VALUES = np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64)
_tables: list[np.ndarray] = []


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    if not _tables or len(_tables[0]) < size:
        size = max(1 << 16, 1 << (size - 1).bit_length())
        _tables[:] = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _tables.append(np.cumprod(table, dtype=np.uint64))
    return _tables[0], _tables[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of a value over the whole word (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Substrings:
    """Fingerprints of substrings of ``data`` (bytes or an array of unsigned 8-bit integers)."""

    def __init__(self, data):
        codes = np.frombuffer(data, np.uint8) if isinstance(data, bytes) else data
        up, self._down = _powers(len(codes) + 1)
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(_VALUES[codes] * up[:len(codes)], out=self._sums[1:])

    def of(self, starts, ends) -> np.ndarray:
        """Fingerprints of ``data[start:end]`` for each pair."""
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def windows(self, length: int) -> np.ndarray:
        """Fingerprints of all substrings of one length, by start."""
        count = len(self._sums) - length
        return mix((self._sums[length:] - self._sums[:count]) * self._down[:count])
