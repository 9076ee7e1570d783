"""Find runs of repeating words by enumerating maximal pairs.

A run is a stretch of words that repeats with some period at least four times
and cannot be extended. It shows as a maximal pair: two occurrences of the same
words whose words before differ and whose words after differ. The distance of
the two is the period, and their common length and distance together make the
run, so a pair found in the tree of common prefixes needs no extension.

Each task ranks the suffixes of the texts it reads, a few megabytes at a time,
and walks the intervals of common prefixes bottom up. An interval keeps its
positions in order and where the word before them changes, so that pairs with
equal words before are passed over. Nothing is shuffled. Memory is bounded by
the batch and the longest text.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import sliced

LEAST_REPEATS = 4
LEAST_WORDS = 6
# Texts are ranked together until they have this many bytes.
BATCH_BYTES = 2 << 20

RUN = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def suffix_ranks(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffixes in order, without those that share no four words with another, and
    per power of two the ranks of so many words from each position.

    ``words`` holds numbers that differ between texts, ``ends`` where each position's text ends.
    """
    size = len(words)
    active = np.argsort(words, kind="stable")
    groups = words[active]
    ranks = np.empty(size + 1, dtype=np.int64)
    ranks[size] = -1
    base = np.zeros(size, dtype=np.int64)  # where each active suffix's former group starts
    levels, width, ordered = [], 1, None
    while True:
        first = np.append(True, groups[1:] != groups[:-1]) if len(groups) else np.zeros(0, dtype=bool)
        starts = np.flatnonzero(first)
        ranks[active] = base + np.repeat(starts, np.diff(np.append(starts, len(active))))
        levels.append(ranks.astype(np.int32))
        alone = first & np.append(first[1:], True) if len(first) else first
        if width == 4:
            ordered = active[~alone]
        active = active[~alone]
        if width >= 4 and not len(active):
            break
        # Ranks of the next words settle the order within each group.
        after = active + width
        following = np.where(after < ends[active], ranks[np.minimum(after, size)], -1)
        order = np.lexsort((following, ranks[active]))
        active, following = active[order], following[order]
        former = ranks[active]
        groups = former * (size + 1) + following + 1
        # A group's new ranks go on from its old one.
        heads = np.flatnonzero(np.append(True, former[1:] != former[:-1])) if len(former) else np.zeros(0, dtype=np.int64)
        base = former - np.repeat(heads, np.diff(np.append(heads, len(former))))
        width *= 2
    return ordered[np.argsort(ranks[ordered], kind="stable")], levels


def common_prefixes(left: np.ndarray, right: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """How many words the suffixes at ``left`` and ``right`` have in common."""
    length = np.zeros(len(left), dtype=np.int64)
    last = len(levels[0]) - 1
    for power in range(len(levels) - 1, -1, -1):
        ranks = levels[power]
        same = ranks[np.minimum(left + length, last)] == ranks[np.minimum(right + length, last)]
        length += same * (1 << power)
    return length


@dataclass
class Interval:
    """Suffixes with a common prefix: their positions, and the first of each stretch
    of neighbours whose words before are the same."""

    depth: int
    spots: list[int] = field(default_factory=list)
    changes: list[int] = field(default_factory=list)

    def pairs(self, spot: int, before: np.ndarray, reach: int) -> Iterator[int]:
        """Positions within ``reach`` of ``spot`` with another word before them."""
        at = bisect.bisect_left(self.spots, spot - reach)
        while at < len(self.spots) and self.spots[at] <= spot + reach:
            if before[self.spots[at]] != before[spot]:
                yield self.spots[at]
                at += 1
            else:
                following = bisect.bisect_right(self.changes, self.spots[at])
                if following == len(self.changes):
                    return
                at = bisect.bisect_left(self.spots, self.changes[following])

    def add(self, spot: int, before: np.ndarray) -> None:
        at = bisect.bisect_left(self.spots, spot)
        if at == 0 or before[self.spots[at - 1]] != before[spot]:
            bisect.insort(self.changes, spot)
        if at < len(self.spots):
            behind = self.spots[at]
            change = bisect.bisect_left(self.changes, behind)
            listed = change < len(self.changes) and self.changes[change] == behind
            if before[behind] == before[spot]:
                if listed:
                    del self.changes[change]
            elif not listed:
                self.changes.insert(change, behind)
        self.spots.insert(at, spot)


def maximal_pairs(suffixes: list[int], shared: list[int], before: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(start, distance, common length) of the maximal pairs that make a run.

    ``shared`` holds the common prefixes of neighbouring ``suffixes``.
    """

    def merge(one: Interval, other: Interval, depth: int) -> Iterator[tuple[int, int, int]]:
        small, large = sorted((one, other), key=lambda x: len(x.spots))
        for spot in small.spots:
            for match in large.pairs(spot, before, depth // (LEAST_REPEATS - 1)):
                if depth + abs(match - spot) >= LEAST_WORDS:
                    yield min(spot, match), abs(match - spot), depth
        for spot in small.spots:
            large.add(spot, before)
        one.spots, one.changes = large.spots, large.changes

    open_intervals: list[Interval] = []
    for suffix, depth in zip(suffixes, [*shared, 0], strict=True):
        done = Interval(len(before), [suffix], [suffix])
        while open_intervals and open_intervals[-1].depth > depth:
            parent = open_intervals.pop()
            yield from merge(parent, done, parent.depth)
            done = parent
        if open_intervals and open_intervals[-1].depth == depth:
            yield from merge(open_intervals[-1], done, depth)
        else:
            done.depth = depth
            open_intervals.append(done)


def find_runs(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, by start and period.

    ``words`` joins the texts' words as numbers, text i taking ``sizes[i]`` from ``starts[i]``.
    """
    if not len(words):
        return []
    text = np.repeat(np.arange(len(sizes)), sizes)
    words = text * (int(words.max()) + 1) + words
    suffixes, levels = suffix_ranks(words, np.repeat(starts + sizes, sizes))
    if len(suffixes) < 2:
        return []
    # The word before; a text's first word has one of its own.
    before = np.append(-1, words[:-1])
    before[starts[sizes > 0]] = -1
    shared = common_prefixes(suffixes[:-1], suffixes[1:], levels)
    # Runs of one word have at least five words in common with themselves one further.
    trees = np.flatnonzero(np.append(True, shared < LEAST_WORDS - 1))
    tree = np.cumsum(np.append(True, shared < LEAST_WORDS - 1)) - 1
    ends = np.append(trees[1:], len(suffixes))
    # A tree holds no run if all words before are the same, or its positions are too far apart.
    varied = np.minimum.reduceat(before[suffixes], trees) < np.maximum.reduceat(before[suffixes], trees)
    deepest = np.maximum.reduceat(np.append(0, np.where(shared < LEAST_WORDS - 1, 0, shared)), trees)
    order = np.lexsort((suffixes, tree))
    gaps = np.append(len(words), np.diff(suffixes[order]))
    gaps[trees] = len(words)
    near = np.minimum.reduceat(gaps, trees) * (LEAST_REPEATS - 1) <= deepest
    found: dict[tuple[int, int], int] = {}
    for at in np.flatnonzero(varied & near):
        low, high = int(trees[at]), int(ends[at])
        for start, distance, length in maximal_pairs(suffixes[low:high].tolist(), shared[low : high - 1].tolist(), before):
            # Multiples of the smallest period make pairs of the same stretch.
            stretch = (start, distance + length)
            found[stretch] = min(found.get(stretch, distance), distance)
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda x: (x[0], x[2]))


def _collapse(texts: list[bytes | None]) -> tuple[list[list[tuple[int, int, int]]], list[bytes]]:
    """Each text's runs, and its words without the repeats in them."""
    split = [(text or b"").split() for text in texts]
    sizes = np.array([len(x) for x in split], dtype=np.int64)
    starts = np.cumsum(sizes) - sizes
    flat = np.empty(int(sizes.sum()), dtype=object)
    flat[:] = list(chain.from_iterable(split))
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    dropped: dict[int, np.ndarray] = {}
    for start, length, period in find_runs(pd.factorize(flat)[0].astype(np.int64), starts, sizes):
        text = int(np.searchsorted(starts, start, side="right")) - 1
        first = start - int(starts[text])
        runs[text].append((first, length, period))
        dropped.setdefault(text, np.zeros(sizes[text], dtype=bool))[first + period : first + length] = True
    for text, gone in dropped.items():
        split[text] = [split[text][i] for i in np.flatnonzero(~gone)]
    return runs, [b" ".join(words) for words in split]


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches, BATCH_BYTES):
        runs, kept = _collapse(batch.column(1).to_pylist())
        found = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in x] for x in runs]
        columns = [batch.column(0), pa.array(found, RUN), pa.array(kept, pa.binary()).cast(pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "runs", "collapsed"])


def word_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` with ``runs`` and ``collapsed``, one row per row of ``docs``.

    ``runs`` lists start, length and period in words, by start, then period.
    ``collapsed`` is the text without the words that repeat an earlier period,
    joined by one space. Words end at ASCII white space. A null, empty or blank
    text has no runs and collapses to an empty one. Repeated rows each get
    their result; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    runs = "array<struct<start: long, length: long, period: long>>"
    return docs.mapInArrow(_batches, f"doc_id long, runs {runs}, collapsed string")


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the longest of them and digests of all.

    Among equally long runs the first is told, then the one of the smallest
    period. Without a run ``start``, ``length``, ``period`` and
    ``exponent_milli`` (a thousand times length by period) are null.
    """
    # Starts and periods are negated here, so that the greatest entry has the smallest.
    longest = F.array_max(
        F.transform(
            "runs",
            lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")),
        )
    )
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = word_runs(docs).select("*", F.array_join(listed, "").alias("listed"), longest.alias("longest"))
    length, start, period = F.col("longest.length"), -F.col("longest.start"), -F.col("longest.period")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2("listed", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
