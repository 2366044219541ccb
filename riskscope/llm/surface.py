"""Surface features of a text: what kinds of characters follow each other, and how words repeat."""

from __future__ import annotations

import numpy as np

#: Character classes of UTF-8 bytes: lower, upper, digit, blank, line end, sentence mark, symbol, non-ASCII.
CLASSES = 8
_CLASS = np.full(256, 6, "uint8")
_CLASS[ord("a"):ord("z") + 1] = 0
_CLASS[ord("A"):ord("Z") + 1] = 1
_CLASS[ord("0"):ord("9") + 1] = 2
_CLASS[[9, 32]] = 3
_CLASS[[10, 13]] = 4
_CLASS[[ord(c) for c in ".,;:'\"!?-()"]] = 5
_CLASS[128:] = 7

#: Pair shares of the whole text, the same for its least usual window, and five word figures.
FEATURES = 2 * CLASSES * CLASSES + 5
_WINDOW = 256
_WORD_WINDOW = 200


def _least_distinct(words: list[str]) -> float:
    """Smallest share of distinct words in any ``_WORD_WINDOW`` words in a row; of all words in a shorter text."""
    count = len(words)
    if count <= _WORD_WINDOW:
        return len(set(words)) / count
    numbers: dict[str, int] = {}
    codes = np.array([numbers.setdefault(word, len(numbers)) for word in words])
    order = np.argsort(codes, kind="stable")
    again = np.full(count, count)  # where each word occurs next
    same = codes[order][1:] == codes[order][:-1]
    again[order[:-1][same]] = order[1:][same]
    # A word counts in the windows that end before it occurs again or they have moved past it.
    left = np.bincount(np.minimum(again, np.arange(count) + _WORD_WINDOW), minlength=count)[:count]
    distinct = np.arange(1, count + 1) - np.cumsum(left)
    return distinct[_WORD_WINDOW - 1:].min() / _WORD_WINDOW


def surface_features(text: str) -> np.ndarray:
    """``FEATURES`` figures between 0 and 1; all zero for an empty text."""
    out = np.zeros(FEATURES)
    if not text:
        return out
    kinds = _CLASS[np.frombuffer(text.encode("utf-8", "replace"), "uint8")]
    pairs = kinds[:-1] * np.uint8(CLASSES) + kinds[1:]
    size = CLASSES * CLASSES
    out[:size] = np.bincount(pairs, minlength=size) / max(1, len(pairs))
    # The window with the fewest lower-case runs shows junk that a long clean text would dilute.
    last = len(pairs) - _WINDOW
    if last >= 0:
        plain = np.concatenate([[0], np.cumsum((pairs == 0) | (pairs >= 7 * CLASSES))])
        starts = np.append(np.arange(0, last, _WINDOW), last)
        worst = starts[np.argmin(plain[starts + _WINDOW] - plain[starts])]
        out[size:2 * size] = np.bincount(pairs[worst:worst + _WINDOW], minlength=size) / _WINDOW
    else:
        out[size:2 * size] = out[:size]
    words = text.split()
    if words:
        count = len(words)
        out[2 * size] = len(set(words)) / count
        out[2 * size + 1] = sum(map(str.__eq__, words, words[1:])) / count
        out[2 * size + 2] = min(1.0, len(text) / count / 20)
        out[2 * size + 3] = 1 / (1 + count / 50)
        out[2 * size + 4] = _least_distinct(words)
    return out
