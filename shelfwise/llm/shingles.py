"""Hashed word shingles of whole texts, in numpy."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 16
_POWERS = np.cumprod(np.full(_BLOCK, _BASE, dtype=np.uint64))
# Space, tab, line feed, vertical tab, form feed and carriage return part words.
_GAP = np.zeros(256, dtype=bool)
_GAP[[32, 9, 10, 11, 12, 13]] = True
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per word, ASCII letters in lower case."""
    data = np.frombuffer(text.encode("utf-8", "replace").translate(_LOWER), dtype=np.uint8)
    inside = np.concatenate([[False], ~_GAP[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    data, starts, ends = data[starts[0] :], starts - starts[0], ends - starts[0]
    # Each byte counts times a power by its place in the word, summed by word.
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    terms = (data.astype(np.uint64) + np.uint64(1)) * _POWERS[place % _BLOCK] * ~_GAP[data]
    terms += (place // _BLOCK).astype(np.uint64) * ~_GAP[data]
    return mixed(np.add.reduceat(terms, starts) + (ends - starts).astype(np.uint64))


def shingle_set(text: str | None) -> np.ndarray:
    """The distinct hashes of the text's five-word shingles, in order.

    A text of fewer words is one shingle as a whole; one without words has none.
    """
    words = word_hashes(text or "")
    if not len(words):
        return words
    width = min(SHINGLE_WORDS, len(words))
    count = len(words) - width + 1
    rolled = np.full(count, width, dtype=np.uint64)
    for at in range(width):
        rolled = mixed(rolled * np.uint64(_BASE) + words[at : at + count])
    return np.unique(rolled)
