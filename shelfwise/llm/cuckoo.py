"""A cuckoo filter over 64-bit keys, in numpy."""

from __future__ import annotations

import numpy as np

SLOTS = 4
ROUNDS = 200


def _mixed(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return keys ^ (keys >> np.uint64(33))


class CuckooFilter:
    """Approximate membership with deletion: no live key is ever missed.

    Each key leaves a 16-bit mark in one of two rows of four slots. Keys are
    inserted, looked up and removed in batches; a batch holds each key once.
    """

    def __init__(self, capacity: int):
        rows = 1 << max(4, int(np.ceil(np.log2(max(capacity, 1) / SLOTS / 0.9))))
        self._marks = np.zeros((rows, SLOTS), dtype=np.uint16)

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mixed = _mixed(keys.astype(np.uint64))
        marks = np.maximum(mixed >> np.uint64(48), np.uint64(1)).astype(np.uint16)
        return marks, (mixed & np.uint64(len(self._marks) - 1)).astype(np.int64)

    def _other(self, marks: np.ndarray, rows: np.ndarray) -> np.ndarray:
        jump = _mixed(marks.astype(np.uint64)) & np.uint64(len(self._marks) - 1)
        return rows ^ jump.astype(np.int64)

    def __contains__(self, key: int) -> bool:
        return bool(self.contains(np.array([key], dtype=np.uint64))[0])

    def contains(self, keys: np.ndarray) -> np.ndarray:
        marks, rows = self._places(keys)
        here = (self._marks[rows] == marks[:, None]).any(axis=1)
        return here | (self._marks[self._other(marks, rows)] == marks[:, None]).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Add ``keys``. False on overflow: the filter must then be rebuilt larger."""
        marks, rows = self._places(keys)
        generator = np.random.default_rng(len(keys))
        for _ in range(ROUNDS):
            for _ in range(2):
                waiting = self._settle(marks, rows)
                marks, rows = marks[waiting], rows[waiting]
                rows = self._other(marks, rows)
            if not len(marks):
                return True
            # Both rows are full: take a slot and send its mark to its other row.
            taken, first = np.unique(rows, return_index=True)
            slots = generator.integers(SLOTS, size=len(taken))
            evicted = self._marks[taken, slots]
            self._marks[taken, slots] = marks[first]
            marks[first] = evicted
            rows[first] = self._other(evicted, taken)
        return False

    def _settle(self, marks: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Put marks into free slots of their rows; returns which still wait."""
        waiting = np.ones(len(marks), dtype=bool)
        for slot in range(SLOTS):
            free = np.flatnonzero(waiting & (self._marks[rows, slot] == 0))
            taken, first = np.unique(rows[free], return_index=True)
            self._marks[taken, slot] = marks[free[first]]
            waiting[free[first]] = False
        return waiting

    def remove(self, keys: np.ndarray) -> None:
        """Remove ``keys``, which must all have been inserted."""
        for mark, row in zip(*self._places(keys), strict=True):
            other = int(self._other(np.array([mark]), np.array([row]))[0])
            for at in (int(row), other):
                found = np.flatnonzero(self._marks[at] == mark)
                if len(found):
                    self._marks[at, found[0]] = 0
                    break
