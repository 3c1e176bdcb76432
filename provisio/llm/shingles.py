"""Stable 64-bit hashes of word shingles, computed on whole texts with NumPy."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BLOCK = 1 << 16
_powers: dict[int, np.ndarray] = {}


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread uint64 values evenly over 64 bits (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_table(base: int, length: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < length:
        table = np.full(max(length, 1 << 16), base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = table = np.multiply.accumulate(table)
    return table


def power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers, at least ``length``, of an odd number and of its inverse modulo 2**64."""
    return _power_table(_BASE, length), _power_table(_INVERSE, length)


def word_shingles(text: str | None, width: int = 5) -> np.ndarray:
    """A hash for every run of ``width`` words, in text order, repeats included.

    Case and the amount of white space don't count. A text of fewer words is one shingle; a text
    without words, or null, has none.
    """
    data = np.frombuffer(" ".join((text or "").lower().split()).encode("utf-8", "replace"), dtype=np.uint8)
    if not len(data):
        return np.empty(0, dtype=np.uint64)
    gaps = np.flatnonzero(data == 32)
    starts, ends = np.append(0, gaps + 1), np.append(gaps, len(data))
    width = min(width, len(starts))
    starts, ends = starts[: len(starts) - width + 1], ends[width - 1 :]
    hashes = []
    for low in range(0, len(starts), _BLOCK):
        first, last = starts[low : low + _BLOCK], ends[low : low + _BLOCK]
        part = data[first[0] : last[-1]].astype(np.uint64) + np.uint64(1)
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(part * _power_table(_BASE, len(part))[: len(part)], out=sums[1:])
        begin = first - first[0]
        hashes.append((sums[last - first[0]] - sums[begin]) * _power_table(_INVERSE, len(part) + 1)[begin])
    return mixed(np.concatenate(hashes))
