"""Align the tokens of two tokenizers over the same texts.

Both tokenizations cut a text's bytes into tokens. Where tokens of both end
together, the text can be cut for both. The shared cuts are found by divide and
conquer: look for one near the middle of an interval by bisection, then go on in
both halves; an interval without one is a group of tokens that belong together.
The intervals of all texts of a slice are halved at once.

Each shared cut links the two tokens that end there. How often a pair is linked
in the whole corpus tells which tokens of the two vocabularies correspond. Of two
tokens that end together the shorter is the end of the longer, so there are at
most as many pairs as the vocabularies have bytes; their counts can be broadcast
whatever the size of the corpus.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import read_documents, sliced, stored

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
SLICE_BYTES = 1 << 19

# How byte-level vocabularies split texts before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_LONG_GAP = re.compile(r"\s{50000}")


class Vocabulary:
    """A tokenizer with the bytes of each token, their number and the ids as text."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.sizes = np.array([len(x) for x in tokens], dtype=np.int64)

    def labels(self, last: str) -> np.ndarray:
        """Each id followed by a comma, then each id followed by ``last``."""
        return np.array([f"{i}{end}" for end in (",", last) for i in range(len(self.tokens))], dtype=object)

    def spells(self, ids: list[int], text: bytes) -> bool:
        return b"".join(map(self.tokens.__getitem__, ids)) == text


class ByteTokens(Vocabulary):
    """A byte-level vocabulary whose ids rise in the order of its merges; texts get a leading space."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        special = {x["content"] for x in described["added_tokens"]}
        # Printable bytes stand for themselves, the others are numbered from 256.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in shown}
        byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
        vocabulary = described["model"]["vocab"]
        merged = [vocabulary["".join(x)] for x in described["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{path}: ids do not follow the merges")
        ranks = {bytes(byte_of[c] for c in x): i for x, i in vocabulary.items() if x not in special}
        tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        super().__init__(tokens)
        self._encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

        self._path = path

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._encode_blank(text) if _LONG_GAP.search(text) else self._encoding.encode_ordinary(f" {text}") for text in texts]

    def _encode_blank(self, text: str) -> list[int]:
        """The same ids by a slower library that no stretch of white space can bring down."""
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(self._path)
        tokenizer.encode_special_tokens = True
        return tokenizer.encode(f" {text}", add_special_tokens=False).ids


class PieceTokens(Vocabulary):
    """A vocabulary of pieces with single bytes for the rest; it adds the leading space itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self._processor = model = SentencePieceProcessor(model_file=path)
        super().__init__(
            [
                bytes([int(model.id_to_piece(i)[3:-1], 16)])
                if model.is_byte(i)
                else model.id_to_piece(i).replace("▁", " ").encode()
                for i in range(model.get_piece_size())
            ]
        )

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._processor.encode(texts, num_threads=1) if texts else []


@lru_cache(maxsize=1)
def vocabularies(byte_path: str, piece_path: str) -> tuple[ByteTokens, PieceTokens, np.ndarray, np.ndarray]:
    """Loaded once per Python worker, with the ids as they stand in groups."""
    one, other = ByteTokens(byte_path), PieceTokens(piece_path)
    return one, other, one.labels("|"), other.labels(";")


def shared_cuts(ends: np.ndarray, others: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The positions in ``ends`` of all values that ``others`` has too, in order.

    Both rise. Interval i takes the positions ``first[i]`` to ``last[i]``; the value at the latter is shared.
    """
    cuts = [last]
    while len(first):
        # Look for a shared end near the middle, ever further to both sides; the last one is known.
        middle, cut = (first + last) // 2, np.full(len(first), -1)
        open_, away = np.flatnonzero(first < last), 0
        while len(open_):
            for side in (middle[open_] + away, middle[open_] - away)[: away + 1]:
                inside = (side >= first[open_]) & (side < last[open_])
                value = ends[np.where(inside, side, 0)]
                found = inside & (others[np.searchsorted(others, value)] == value)
                cut[open_[found]] = side[found]
            away += 1
            open_ = open_[(cut[open_] < 0) & (away <= np.maximum(middle[open_] - first[open_], last[open_] - middle[open_]))]
        halved = cut >= 0
        first, cut, last = first[halved], cut[halved], last[halved]
        cuts.append(cut)
        # In order, so that neighbouring searches touch the same memory.
        first, last = np.column_stack([first, cut + 1]).ravel(), np.column_stack([cut, last]).ravel()
    return np.sort(np.concatenate(cuts))


def _align(batches: Iterator[pa.RecordBatch], byte_path: str, piece_path: str) -> Iterator[pa.RecordBatch]:
    one, other, one_labels, other_labels = vocabularies(byte_path, piece_path)
    for batch in sliced(batches, SLICE_BYTES):
        texts = [text or "" for text in batch.column(1).to_pylist()]
        tokens = []
        for text, a, b in zip(texts, one.encode(texts), other.encode(texts), strict=True):
            spelled = f" {text}".encode()
            tokens.append((a, b) if text and one.spells(a, spelled) and other.spells(b, spelled) else ([], []))
        a_sizes, b_sizes = (np.array([len(x[side]) for x in tokens], dtype=np.int64) for side in (0, 1))
        a, b = (np.fromiter(chain.from_iterable(x[side] for x in tokens), dtype=np.int64) for side in (0, 1))
        a_ends, b_ends = np.cumsum(one.sizes[a]), np.cumsum(other.sizes[b])
        stops, full = np.cumsum(a_sizes), a_sizes > 0
        cuts = shared_cuts(a_ends, b_ends, (stops - a_sizes)[full], stops[full] - 1)
        matches = np.searchsorted(b_ends, a_ends[cuts])
        groups = _listed(a, b, cuts, matches, one_labels, other_labels)
        at = np.append(0, np.cumsum(a_sizes + b_sizes))
        listed = ["".join(groups[low:high])[:-1] for low, high in zip(at, at[1:], strict=False)]
        pairs = pa.StructArray.from_arrays([pa.array(x, pa.int32()) for x in (a[cuts], b[matches])], names=["a", "b"])
        links = pa.ListArray.from_arrays(np.append(0, np.searchsorted(cuts, stops)).astype(np.int32), pairs)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(a_sizes), pa.array(b_sizes), pa.array(listed, pa.string()), links],
            names=["doc_id", "n_a", "n_b", "groups", "links"],
        )


def _listed(a, b, cuts, matches, a_labels: np.ndarray, b_labels: np.ndarray) -> list[str]:
    """All tokens' ids as text, each group's first tokens before its second ones."""
    a_last, b_last = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64)
    a_last[cuts], b_last[matches] = 1, 1
    out = np.empty(len(a) + len(b), dtype=object)
    # Before a token stand those of its own kind and of the other kind's groups so far.
    a_groups, b_groups = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
    out[np.arange(len(a)) + np.append(0, matches + 1)[a_groups]] = a_labels[a + a_last * (len(a_labels) // 2)]
    out[np.arange(len(b)) + (cuts + 1)[b_groups]] = b_labels[b + b_last * (len(b_labels) // 2)]
    return out.tolist()


def align(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_a``, ``n_b``, ``groups`` and ``links``.

    The tokenizers are paths readable on every executor. ``groups`` lists the
    ids of either side as ``a1,a2|b1;a3|b2,b3``; ``links`` holds the pairs of
    tokens that end together. A null or empty text, and one that a tokenizer
    does not give back byte by byte, has no tokens. Repeated rows each get their
    result; other columns are ignored.
    """
    schema = "doc_id long, n_a long, n_b long, groups string, links array<struct<a: int, b: int>>"
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return docs.mapInArrow(lambda batches: _align(batches, byte_tokenizer, piece_tokenizer), schema)


def pair_counts(links: DataFrame) -> DataFrame:
    """``a``, ``b``, ``count`` and the highest count of each ``b`` over a column of ``links``."""
    counts = links.select(F.inline("links")).groupBy("a", "b").count()
    # At most one row per token of the other vocabulary.
    return counts.withColumn("highest", F.max("count").over(Window.partitionBy("b")))


def alignment_report(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """How each document's tokens align, and how usual its links are in the whole corpus.

    ``n_best`` counts the links that are their second token's most frequent one,
    ``count_sum`` adds up how often each link occurs. Texts without tokens have
    zeros and an empty digest.
    """
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = align(docs, byte_tokenizer, piece_tokenizer).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", digest.alias("groups_sha256"), "links"
    )
    found = stored(found, "alignment")
    counts = stored(pair_counts(found), "token-pairs")
    # Bounded by the vocabularies, see above.
    linked = found.select("row", F.inline("links")).join(F.broadcast(counts), ["a", "b"])
    best = F.count_if(F.col("count") == F.col("highest"))
    usual = linked.groupBy("row").agg(best.alias("n_best"), F.sum("count").alias("count_sum"))
    n_links = F.size("links").cast("long")
    return found.withColumn("n_links", n_links).drop("links").join(usual, "row", "left").select(
        "doc_id",
        "n_a",
        "n_b",
        F.col("n_links").alias("n_groups"),
        "n_links",
        *[F.coalesce(x, F.lit(0)).alias(x) for x in ("n_best", "count_sum")],
        "groups_sha256",
    )


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align all documents of ``folder``; TOKENIZER_DIR names the tokenizers' folder."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_TOKENIZER, PIECE_TOKENIZER))
    return alignment_report(read_documents(spark, folder), *files)
