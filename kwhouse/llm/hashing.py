"""Hashes of words and of runs of words, for whole texts at a time."""

from __future__ import annotations

import numpy as np

GOLDEN = 0x9E3779B97F4A7C15
_powers = np.ones((2, 1), np.uint64)


def _powers_to(n: int) -> np.ndarray:
    """Powers of an odd number and of its inverse, modulo 2**64, up to the n-th."""
    global _powers
    if _powers.shape[1] < n:
        size = 1 << n.bit_length()
        steps = np.ones((2, size), np.uint64)
        steps[:, 1:] = np.array([[GOLDEN], [pow(GOLDEN, -1, 1 << 64)]], np.uint64)
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads each number's bits over all 64."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of bytes, wherever it lies in ``data``."""
    powers = _powers_to(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * powers[0, : len(data)])])
    return mixed((sums[ends] - sums[starts]) * powers[1, starts] + (ends - starts).astype(np.uint64))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each run of characters other than ASCII white space."""
    data = np.frombuffer(text, np.uint8)
    word = np.concatenate([[False], (data != 32) & ((data < 9) | (data > 13)), [False]])
    edges = np.flatnonzero(word[1:] != word[:-1])
    return range_hashes(data, edges[::2], edges[1::2])


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """A hash of each run of ``width`` words; of all words together if there are fewer; none without words."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(width, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        runs = mixed(runs * np.uint64(GOLDEN) + words[i : i + len(runs)])
    return runs
