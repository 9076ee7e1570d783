"""Pack tokenized documents into fixed-length training sequences.

Every document becomes its token ids followed by an end id. Whole sequences
are cut off long documents; what is left over is gathered into groups of some
hundred sequences and spread over near-equal windows by Karmarkar-Karp
differencing: the two partial partitions with the largest imbalance are merged
so that the fullest windows of one meet the emptiest of the other. If a window
would exceed the capacity, the group gets one window more.

Each Spark task packs the documents it reads, group by group, so nothing is
shuffled and a task holds one group at a time. Memory is bounded by the group
and the longest document.
"""

from __future__ import annotations

import heapq
import itertools
import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import read_documents

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_ID = 1
# Sequences whose leftovers are balanced together; padding is about one
# sequence in this many.
GROUP_SEQUENCES = 256
# Leftovers are cut every this many tokens. The short ends this leaves let the
# windows even out closely enough to be full.
PIECE_TOKENS = 512
# Distinct words whose ids a worker remembers.
REMEMBERED_WORDS = 400_000

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


class WordTokenizer(dict):
    """Token ids of whole texts, encoding each distinct word once.

    Maps a word to its ids as little-endian unsigned 32-bit numbers. Only for
    byte-level tokenizers that lower the case, drop white space and keep
    letters apart from punctuation: then a text's ids are its words' ids in a
    row. Words of plain Latin letters go straight to the vocabulary; all other
    words take the tokenizer's own normalization and splitting.
    """

    PUNCTUATION = "!#$%&*+,-./:;=?@^_|~()[]{}\""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self._tokenizer = Tokenizer.from_file(path)
        self._vocabulary = self._tokenizer.model
        # The printable stand-in of each UTF-8 byte of the Latin letters.
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        latin = [chr(c) for c in range(0x41, 0x250) if chr(c).isalpha()]
        self._shown = str.maketrans({c: level.pre_tokenize_str(c)[0][0] for c in latin})

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(self.PUNCTUATION)
        # A letter that gains a mark in lower case, such as a dotted capital i, is not kept apart.
        if letters and letters != word and letters.isalpha() and letters.lower().isalpha():
            return self[letters] + self[word[len(letters) :]]
        lower = word.lower()
        plain = word.isascii() or max(lower) < "\u0250" and max(word) < "\u0250" and lower.isalpha()
        if plain and word.isalpha():
            ids = [token.id for token in self._vocabulary.tokenize(lower.translate(self._shown))]
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        if len(self) >= REMEMBERED_WORDS:
            # Forget the newer half: the words met first are the frequent ones.
            for rare in list(itertools.islice(reversed(self), REMEMBERED_WORDS // 2)):
                del self[rare]
        self[word] = coded = struct.pack(f"<{len(ids)}I", *ids)
        return coded

    def ids(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One per Python worker, so that its tasks share the words they have met."""
    return WordTokenizer(path)


def difference(lengths: list[int], windows: int) -> np.ndarray:
    """Spread ``lengths`` over ``windows`` by Karmarkar-Karp differencing.

    Returns the window of each length. Partial partitions are kept as the
    windows' sums above the smallest one, in falling order.
    """
    heap, merges = [], []
    for node, length in enumerate(lengths):
        sums = np.zeros(windows, dtype=np.int64)
        sums[0] = length
        heap.append((-length, node, sums))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, a, x = heapq.heappop(heap)
        _, b, y = heapq.heappop(heap)
        sums = x + y[::-1]
        order = np.argsort(-sums)
        sums = sums[order] - sums[order[-1]]
        merges.append((a, b, order))
        heapq.heappush(heap, (-int(sums[0]), len(lengths) + len(merges) - 1, sums))
    # Walk back down: which final window each partial window became.
    became = {len(lengths) + len(merges) - 1: np.arange(windows)}
    for node in range(len(merges) - 1, -1, -1):
        a, b, order = merges[node]
        final = np.empty(windows, dtype=np.int64)
        final[order] = became.pop(len(lengths) + node)
        became[a], became[b] = final, final[::-1]
    return np.array([became[i][0] for i in range(len(lengths))], dtype=np.int64)


def balance(lengths: list[int], capacity: int) -> tuple[np.ndarray, int]:
    """Windows for ``lengths``, as few as differencing fits into ``capacity``."""
    windows = max(1, -(-sum(lengths) // capacity))
    while True:
        chosen = difference(lengths, windows)
        if np.bincount(chosen, weights=lengths, minlength=windows).max() <= capacity:
            return chosen, windows
        windows += 1


def _pack(
    batches: Iterator[pa.RecordBatch], tokenizer: str, capacity: int, end_id: int, group: int, piece: int
) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    words = word_tokenizer(tokenizer)
    end = np.array([end_id], dtype="<u4").tobytes()
    sequence = TaskContext.get().partitionId() << 32
    rows: list[tuple] = []
    left: list[tuple] = []  # pieces that wait for their group
    waiting = 0

    def close_group() -> None:
        nonlocal sequence, waiting
        if not left:
            return
        chosen, windows = balance([x[2] for x in left], capacity)
        filled = [0] * windows
        for x, window in zip(left, chosen.tolist(), strict=True):
            rows.append((*x, sequence + window, filled[window]))
            filled[window] += x[2]
        sequence += windows
        left.clear()
        waiting = 0

    def table() -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True))
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        rows.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids = memoryview(words.ids(text.as_py() or "") + end)
            total = len(ids) // 4
            full = total - total % capacity
            cuts = [*range(0, full, capacity), *range(full, total, piece), total]
            for start, stop in zip(cuts, cuts[1:], strict=False):
                row = (doc_id, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop]), total)
                if start < full:
                    rows.append((*row, sequence, 0))
                    sequence += 1
                else:
                    left.append(row)
                    waiting += stop - start
            if waiting >= group * capacity:
                close_group()
                if rows:
                    yield table()
    close_group()
    if rows:
        yield table()


def pack(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    group: int = GROUP_SEQUENCES,
    piece: int = PIECE_TOKENS,
) -> DataFrame:
    """One row per piece: where its ids lie in the document and in a sequence.

    ``tokenizer`` is the path of a tokenizer file, readable on every executor.
    A null or empty text is its end id alone. Repeated rows are packed once
    each. Columns other than ``doc_id`` and ``text`` are ignored. An empty
    table gives no pieces. ``sequence_id`` is unique, not gapless.
    """

    def run(batches):
        return _pack(batches, tokenizer, capacity, end_id, group, piece)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def pack_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: the packed pieces of ``docs``."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents of ``folder``; TOKENIZER_DIR names the tokenizers' folder."""
    return pack_stage(spark, read_documents(spark, folder), folder)
