"""Hashes of many byte runs of a text at once."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)


#: Powers made so far, by their number.
_MADE: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64; ``size`` is a power of two, so few are ever made."""
    if size not in _MADE:
        both = []
        for factor in (BASE, pow(BASE, -1, 2**64)):
            powers = np.full(size, factor, np.uint64)
            powers[0] = 1
            both.append(np.multiply.accumulate(powers))
        _MADE[size] = both[0], both[1]
    return _MADE[size]


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of ``data[start:end]`` for each pair; equal runs have equal hashes wherever they stand."""
    up, down = _powers(1 << (len(data) + 1).bit_length())
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=total[1:])
    found = (total[ends] - total[starts]) * down[starts]
    found ^= found >> np.uint64(32)
    found *= MIX
    return found ^ (found >> np.uint64(32))
