"""Hashed word shingles of whole texts, computed on arrays of bytes."""

from __future__ import annotations

import functools

import numpy as np

WORDS = 5
_RANDOM = np.random.default_rng(20_240_817)
#: Random 64-bit codes of byte values and of places in a shingle.
_BYTE_CODES = _RANDOM.integers(0, 2**64, 256, dtype="uint64")
_PLACE_CODES = _RANDOM.integers(0, 2**63, WORDS, dtype="uint64") * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


@functools.lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse."""
    both = []
    for factor in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(size, factor, "uint64")
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def mixed(codes: np.ndarray) -> np.ndarray:
    """Codes spread evenly over 64 bits; equal codes stay equal, others differ."""
    codes = (codes ^ (codes >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(32))


def word_codes(text: str) -> np.ndarray:
    """A 64-bit code for each word, A-Z lower-cased; white space separates words."""
    data = np.frombuffer(text.encode("utf-8", "replace").lower(), "uint8")
    inside = np.concatenate([[False], ~_BLANK[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    powers, inverse = _powers(1 << max(16, int(len(data)).bit_length()))
    sums = np.concatenate([np.zeros(1, "uint64"), np.cumsum(_BYTE_CODES[data] * powers[:len(data)], dtype="uint64")])
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct codes of the text's word shingles; texts with fewer words are one shingle."""
    words = word_codes(text) if text else np.zeros(0, "uint64")
    if not len(words):
        return words
    count = max(1, len(words) - WORDS + 1)
    codes = np.zeros(count, "uint64")
    for place in range(min(WORDS, len(words))):
        codes += words[place:place + count] * _PLACE_CODES[place]
    return np.unique(mixed(codes))
