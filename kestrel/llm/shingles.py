"""Word shingles of texts as hash sets, and their MinHash signatures.

Texts are taken as UTF-8 bytes with A-Z in lower case.  A word is a run of bytes other than the six
ASCII white-space characters; a shingle is a run of ``size`` words.  A text with fewer words has one
shingle, the whole sequence; a text without words has none.
"""

from __future__ import annotations

import numpy as np

_U = np.uint64
_ODD = _U(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash per word, in order."""
    raw = np.frombuffer(text, np.uint8)
    blank = _SPACE[raw]
    edge = np.flatnonzero(np.diff(np.concatenate([[True], blank, [True]]).view(np.int8)))
    start, end = edge[::2], edge[1::2]
    if not len(start):
        return np.zeros(0, _U)
    # A word's hash adds up its mixed bytes, each keyed by its place in the word.
    kept = np.flatnonzero(~blank)
    length = end - start
    place = kept - np.repeat(start, length)
    value = mixed(_LOWER[raw[kept]].astype(_U) + place.astype(_U) * _U(256) + _U(1))
    return mixed(np.add.reduceat(value, np.cumsum(length) - length) + length.astype(_U))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The distinct shingle hashes of a text, sorted."""
    words = word_hashes((text or "").encode())
    if not len(words):
        return words
    run = min(size, len(words))
    total = words[: len(words) - run + 1].copy()
    for i in range(1, run):
        total = mixed(total * _ODD + words[i : len(words) - run + 1 + i])
    return np.unique(total + _U(run))


class MinHasher:
    """``bands`` keys per set, each from ``rows`` minima of universal hash functions."""

    def __init__(self, bands: int, rows: int, seed: int = 1):
        draws = np.random.default_rng(seed).integers(0, 1 << 63, (2, bands * rows), np.int64).astype(_U)
        self.factor, self.offset = draws[0] * _U(2) + _U(1), draws[1]
        self.bands, self.rows = bands, rows

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        found = np.full(len(self.factor), np.iinfo(_U).max, _U)
        for i in range(0, len(shingles), 512):
            part = shingles[i : i + 512]
            np.minimum(found, (self.factor[:, None] * part + self.offset[:, None]).min(axis=1), out=found)
        return found

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """One hash per band; sets that share all minima of a band share its key."""
        minima = self.minima(shingles).reshape(self.bands, self.rows)
        total = np.arange(self.bands).astype(_U)
        for column in minima.T:
            total = mixed(total * _ODD + column)
        return total
