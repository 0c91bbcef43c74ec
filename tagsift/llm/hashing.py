"""Hashes of many substrings at once, from prefix sums over a byte array.

The sum of each byte's random value times a growing power, modulo 2**64, gives
the hash of any substring by one subtraction and one multiplication.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 20), base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        _powers[base] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the differences between 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class SubstringHashes:
    """Hashes of substrings of one byte array; equal substrings have equal hashes."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _powers_of(_BASE, len(data)), out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        shift = _powers_of(_INVERSE, len(self.sums))[starts]
        return mix((self.sums[ends] - self.sums[starts]) * shift + (ends - starts).astype(np.uint64))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs without ASCII white space) and the number of words of each text."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(np.diff(np.r_[True, space]))
    starts, ends = edges[::2], edges[1::2]
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return SubstringHashes(data)(starts, ends), np.diff(np.r_[0, np.searchsorted(starts, text_ends)])


def shingles(texts: list[bytes], size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words.

    A text with fewer words has its whole run of words as its only shingle, one
    without words has none.
    """
    words, counts = word_hashes(texts)
    n = max(len(words) - size + 1, 0)
    runs = np.zeros(n, np.uint64)
    for k in range(size):
        runs = mix(runs + words[k : k + n])
    out, at = [], 0
    for count in counts.tolist():
        if count >= size:
            out.append(np.unique(runs[at : at + count - size + 1]))
        else:
            short = np.full(min(count, 1), count, np.uint64)
            for k in range(count):
                short = mix(short + words[at + k : at + k + 1])
            out.append(short)
        at += count
    return out
