"""Words of a text as 64-bit hashes, and hashes of word windows.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, which is what bytes.split() separates on.
"""

from __future__ import annotations

import numpy as np

_A, _B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LEFT, _RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * _A
    x = (x ^ (x >> np.uint64(27))) * _B
    return x ^ (x >> np.uint64(31))


#: What separates words.
_GAP = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: A random number for each byte; a word's hash is a polynomial of them, modulo 2^64.
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C15
_known: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    if len(_known.get(base, ())) <= n:
        factors = np.full(max(n + 1, 1 << 16), base, np.uint64)
        factors[0] = 1
        _known[base] = np.cumprod(factors)
    return _known[base][:n]


class Words:
    """Where the words of a text start and stop, and their hashes."""

    def __init__(self, text: bytes | None):
        self.bytes = np.frombuffer(text or b"", np.uint8)
        gaps = np.ones(len(self.bytes) + 2, bool)
        gaps[1:-1] = _GAP[self.bytes]
        edges = np.flatnonzero(gaps[1:] != gaps[:-1])
        self.starts, self.stops = edges[::2], edges[1::2]
        self._sums = np.zeros(len(self.bytes) + 1, np.uint64)
        np.cumsum(_BYTES[self.bytes] * _powers(_BASE, len(self.bytes)), out=self._sums[1:])

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """A hash of each word, or of its first `longest` bytes."""
        stops = self.stops if longest is None else np.minimum(self.stops, self.starts + longest)
        inverse = _powers(pow(_BASE, -1, 1 << 64), len(self.bytes))
        return mix((self._sums[stops] - self._sums[self.starts]) * inverse[self.starts] + (stops - self.starts).astype(np.uint64))


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of `length` words, by its first word.

    Runs of 1, 2, 4, ... words are joined in pairs, so a window costs the
    logarithm of its length.
    """
    if length < 1 or len(words) < length:
        return np.empty(0, np.uint64)
    run, size, whole, covered = words, 1, None, 0
    while True:
        if length & size:
            if whole is None:
                whole = run
            else:
                n = len(words) - covered - size + 1
                whole = mix(whole[:n] * _LEFT + run[covered : covered + n] * _RIGHT + np.uint64(size))
            covered += size
        if covered == length:
            return whole[: len(words) - length + 1]
        run = mix(run[:-size] * _LEFT + run[size:] * _RIGHT + np.uint64(size))
        size *= 2


def sliding(reduce: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """np.minimum or np.maximum over each run of `width` values."""
    size = 1
    while size * 2 <= width:
        values = reduce(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return reduce(values[: len(values) - rest], values[rest:]) if rest else values
