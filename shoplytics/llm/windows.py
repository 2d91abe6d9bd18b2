"""Hashes of all windows of many sequences at once, and picks among them."""

from __future__ import annotations

import numpy as np

_BASES = {n: (b, pow(b, -1, 1 << 64)) for n, b in enumerate((0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93))}
_powers: dict[tuple[int, int], np.ndarray] = {}


def _power(which: int, inverse: int, n: int) -> np.ndarray:
    known = _powers.get((which, inverse))
    if known is None or len(known) < n:
        size = 1 << max(16, (n - 1).bit_length())
        steps = np.full(size, _BASES[which][inverse], np.uint64)
        steps[0] = 1
        known = _powers[which, inverse] = np.multiply.accumulate(steps)
    return known[:n]


def window_hashes(values: np.ndarray, size: int, which: int = 0) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` consecutive values; ``which`` picks one of two independent hashes."""
    n = len(values)
    if n < size:
        return np.zeros(0, np.uint64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _power(which, 0, n), out=sums[1:])
    found = (sums[size:] - sums[:-size]) * _power(which, 1, n - size + 1)
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xFF51AFD7ED558CCD)
    found ^= found >> np.uint64(29)
    return found


def sliding(values: np.ndarray, span: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) of each run of ``span`` consecutive values."""
    width = 1
    while 2 * width <= span:
        values = pick(values[:-width], values[width:]) if len(values) > width else values[:0]
        width *= 2
    rest = span - width
    if rest:
        values = pick(values[:-rest], values[rest:]) if len(values) > rest else values[:0]
    return values


def anchors(inner: np.ndarray, starts: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """For windows that each hold ``span`` shorter ones, the smallest hash among those, and who was picked.

    ``inner`` holds the shorter windows' hashes and ``starts`` says which longer
    windows count.  Equal windows pick equal hashes, at the same place in them,
    so looking only at picked positions misses no repeated window.
    """
    lowest = sliding(inner, span, np.minimum)[: len(starts)]
    picked = np.zeros(len(inner), bool)
    if not len(lowest):
        return lowest, picked
    counted = np.concatenate([np.zeros(span - 1, np.uint64), np.where(starts, lowest, 0), np.zeros(span - 1, np.uint64)])
    highest = sliding(counted, span, np.maximum)
    picked[: len(highest)] = (highest == inner[: len(highest)]) & (highest > 0)
    return lowest, picked


def has_bits(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash is marked in a bitmap of a power of two bits."""
    at = hashes & np.uint64(len(bitmap) * 8 - 1)
    return (bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
