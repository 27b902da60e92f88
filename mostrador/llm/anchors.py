"""Positions that equal passages choose alike, and hashes of any stretch of a text."""

from __future__ import annotations

import numpy as np

_RNG = np.random.default_rng(7)
_BYTES = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = int(_RNG.integers(1, 1 << 61)) * 8 + 5
PLACE = 24
# Texts are handled in blocks of this many bytes; positions in a block need PLACE bits.
BLOCK = 1 << 20


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, BLOCK + 1024)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), BLOCK + 1024)


class Hashes:
    """Hashes of stretches of ``data``, a block of bytes; equal stretches have equal hashes."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * _UP[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        h = (self.sums[stop] - self.sums[start]) * _DOWN[start]
        return _mixed(h + (stop - start).astype(np.uint64))

    def all(self, length: int) -> np.ndarray:
        """Hashes of every stretch of ``length`` bytes."""
        n = len(self.sums) - length
        return _mixed((self.sums[length:] - self.sums[:n]) * _DOWN[:n])


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ h >> np.uint64(29)


def anchors(hashes: Hashes, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group the stretches of ``length`` bytes by their anchor, the ``gram`` bytes with the least hash.

    Returns the first and last start of each group and the anchor's hash. Equal stretches have equal
    anchors at the same distance, whatever surrounds them.
    """
    g = hashes.all(gram)
    low = (g >> np.uint64(PLACE) << np.uint64(PLACE)) | np.arange(len(g), dtype=np.uint64)
    width, reach = length - gram + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        low = np.minimum(low[:-step], low[step:])
        reach += step
    at = low & np.uint64((1 << PLACE) - 1)
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    return first, np.append(first[1:], len(at)) - 1, g[at[first]]
