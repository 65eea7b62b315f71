"""Hashes of all substrings of a given shape of a text, with numpy and in linear time."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1  # odd, so it has an inverse modulo 2**64
_CODES = np.random.default_rng(11).integers(0, 1 << 64, 256, np.uint64)
_powers = {1: np.ones(1, np.uint64), -1: np.ones(1, np.uint64)}


def _power(sign: int, n: int) -> np.ndarray:
    """The first ``n`` powers of the base (1) or of its inverse (-1)."""
    if len(_powers[sign]) < n:
        size = max(n, 2 * len(_powers[sign]), 1 << 16)
        base = np.uint64(_BASE if sign == 1 else pow(_BASE, -1, 1 << 64))
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        _powers[sign] = np.multiply.accumulate(steps)
    return _powers[sign][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread hashes evenly over all 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def substring_hashes(text: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each ``text[start:stop]``; equal substrings have equal hashes anywhere."""
    values = _CODES[np.frombuffer(text, np.uint8)] * _power(1, len(text))
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    return mixed((sums[stops] - sums[starts]) * _power(-1, len(text) + 1)[starts] + (stops - starts).astype(np.uint64))
