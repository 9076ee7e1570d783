"""A run-length index of a text: where does each position's content recur?

The Burrows-Wheeler transform of a repetitive text has few runs of equal
letters. Only the ends of these runs are sampled, each with its text position
and the length it shares with its neighbour in suffix order. Inside a run the
shared length falls by one from each text position to the next, so streaming
through the text from sample to sample gives every position's longest match.

Building an index takes several numbers per byte of text. They are kept at 32
bits where possible, so a text must be shorter than 1 GB.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``text`` (bytes) in order, by prefix doubling."""
    n = len(text)
    padded = np.append(text, np.zeros(8, dtype=np.uint8))
    keys = np.zeros(n, dtype=np.uint64)
    for at in range(8):
        keys <<= np.uint64(8)
        keys |= padded[at : at + n]
    order = np.argsort(keys).astype(np.int32)
    keys = keys[order]
    first = np.append(True, keys[1:] != keys[:-1])
    del keys
    ranks = np.empty(n + 1, dtype=np.int32)
    ranks[order] = np.maximum.accumulate(np.where(first, np.arange(n, dtype=np.int32), np.int32(0)))
    ranks[n] = -1
    length = 8
    while True:
        # Only suffixes that still tie are sorted again, by what follows them.
        tied = np.flatnonzero(~(first & np.append(first[1:], True)))
        if not len(tied):
            return order
        suffixes = order[tied]
        keys = ranks[suffixes].astype(np.int64) << 32
        keys += ranks[np.minimum(suffixes + length, n)] + 1
        by_key = np.argsort(keys, kind="stable")
        keys, suffixes = keys[by_key], suffixes[by_key]
        order[tied] = suffixes
        first[tied] = np.append(True, keys[1:] != keys[:-1])
        ranks[suffixes] = np.maximum.accumulate(np.where(first[tied], tied, 0))
        length *= 2


def _shared(text: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes the suffixes at ``a`` and ``b`` have in common, pair by pair."""
    shared = np.zeros(len(a), dtype=np.int32)
    going = np.arange(len(a), dtype=np.int32)
    padded = np.append(text, np.zeros(1, dtype=text.dtype))
    n = len(text)
    while len(going):
        x, y = a[going] + shared[going], b[going] + shared[going]
        going = going[(np.maximum(x, y) < n) & (padded[np.minimum(x, n)] == padded[np.minimum(y, n)])]
        shared[going] += 1
    return shared


class RunLengthIndex:
    """The samples at the ends of the transform's runs."""

    def __init__(self, text: np.ndarray):
        self.size = len(text)
        order = suffix_array(text)
        before = text[order - 1].astype(np.int16)
        before[order == 0] = -1
        # Neighbours in suffix order that do not continue a run.
        ends = np.flatnonzero(before[1:] != before[:-1])
        shared = _shared(text, order[ends], order[ends + 1])
        self.after = self._sampled(order[ends], shared, order[-1])
        self.ahead = self._sampled(order[ends + 1], shared, order[0])

    @staticmethod
    def _sampled(positions: np.ndarray, shared: np.ndarray, outermost: int) -> tuple[np.ndarray, np.ndarray]:
        """Samples by text position; the outermost suffix has no neighbour on that side."""
        positions, shared = np.append(positions, outermost), np.append(shared, np.int32(0))
        by_position = np.argsort(positions)
        return positions[by_position], shared[by_position]

    def matches(self) -> np.ndarray:
        """For each position the length of its longest match that starts elsewhere."""
        longest = np.zeros(self.size, dtype=np.int32)
        for positions, shared in (self.after, self.ahead):
            steps = np.diff(np.append(positions, self.size))
            streamed = np.repeat(shared + positions, steps)
            streamed -= np.arange(positions[0], self.size, dtype=np.int32)
            np.maximum(longest[positions[0] :], streamed, out=longest[positions[0] :])
        return longest
