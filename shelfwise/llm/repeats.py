"""Remove passages that occur more than once, through run-length indexes.

A byte goes if a string of ``LENGTH`` bytes covers it that also starts anywhere
else. Every such string has an anchor, the smallest hash of its short substrings.
Neighbouring strings with one anchor form a block, and every string lies in
exactly one block. Equal strings have equal anchors, so only blocks whose anchor
recurs are looked at. A block that recurs as a whole goes at once. The others
are gathered by anchor with one copy of each recurring block, and a run-length
index of their text finds which strings recur.

Equal blocks are combined before they are gathered. An anchor with more than
``INDEXED`` different blocks would not fit into one index; its strings are
counted one by one instead, which spreads them over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import read_documents, stored
from shelfwise.llm.run_index import RunLengthIndex
from shelfwise.llm.shingles import mixed

LENGTH = 200
ANCHOR = 64
INDEXED = 8000
# Bytes of text per index, and per piece in which long texts are anchored. Building
# an index takes about 50 times its text; only one anchor's blocks may exceed the size.
INDEX_BYTES = 1 << 20
PIECE_BYTES = 1 << 20
# The longest block: all strings around one anchor, and the gap after it.
BLOCK_BYTES = 2 * LENGTH - ANCHOR + 1
# Up to this many anchors or documents, a few dozen MB, are sent to all tasks;
# beyond it both sides are shuffled.
SENT_ROWS = 1_000_000

_BASE = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.full(PIECE_BYTES + LENGTH, _BASE, dtype=np.uint64))
_INVERSES = np.cumprod(np.full(PIECE_BYTES + LENGTH, pow(_BASE, -1, 1 << 64), dtype=np.uint64))


class _Rolling:
    """Hashes of any substring of ``data``, equal for equal content."""

    def __init__(self, data: np.ndarray):
        terms = (data.astype(np.uint64) + np.uint64(1)) * _POWERS[: len(data)]
        self.sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(terms)])

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        spans = (self.sums[starts + lengths] - self.sums[starts]) * _INVERSES[starts]
        return mixed(spans + np.asarray(lengths).astype(np.uint64))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :]) if reach < width else values


def blocks(data: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """``anchor``, ``content`` hash, ``start`` and ``length`` of the blocks of a text, by pieces."""
    for offset in range(0, max(0, len(data) - LENGTH + 1), PIECE_BYTES):
        piece = data[offset : offset + PIECE_BYTES + LENGTH - 1]
        rolling = _Rolling(piece)
        shorts = rolling.of(np.arange(len(piece) - ANCHOR + 1), ANCHOR)
        anchors = _sliding_min(shorts, LENGTH - ANCHOR + 1)
        # A block ends with its anchor, even if the same anchor follows again.
        left = shorts[: len(anchors) - 1] == anchors[:-1]
        starts = np.flatnonzero(np.append(True, left | (anchors[1:] != anchors[:-1])))
        lengths = np.diff(np.append(starts, len(anchors))) - 1 + LENGTH
        yield anchors[starts], rolling.of(starts, lengths), starts + offset, lengths


def _bytes(value: pa.Scalar) -> np.ndarray:
    buffer = value.as_buffer()
    return np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.zeros(0, dtype=np.uint8)


def _batch(names: str, columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(columns, names=names.split())


def _find_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, text in zip(batch.column("row").to_pylist(), batch.column("text"), strict=True):
            for anchor, content, start, length in blocks(_bytes(text)):
                rows = np.full(len(start), row, dtype=np.int64)
                columns = [rows, anchor.view(np.int64), content.view(np.int64), start, length]
                yield _batch("row anchor content start length", [pa.array(c) for c in columns])


def _runs(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches of text that strings at rising ``starts`` cover, joined where starts adjoin."""
    first = np.flatnonzero(np.append(True, np.diff(starts) != 1)) if len(starts) else np.zeros(0, dtype=np.int64)
    last = np.append(first[1:], len(starts)) - 1 if len(starts) else first
    return starts[first], starts[last] + LENGTH


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index blocks, given in order of their anchors, and yield what recurs in single ones."""

    def recurring(table: pa.Table) -> pa.RecordBatch:
        texts = [_bytes(t) for t in table["text"]]
        lengths = np.array([len(t) for t in texts])
        # Byte 255 never occurs in UTF-8, so no string matches across a gap.
        gap = np.array([255], dtype=np.uint8)
        matches = RunLengthIndex(np.concatenate([x for t in texts for x in (t, gap)])).matches()
        begins = np.cumsum(lengths + 1) - lengths - 1
        found = []
        copies = table["copies"].to_numpy()
        for at in np.flatnonzero(copies == 1):
            strings = lengths[at] - LENGTH + 1
            starts = np.flatnonzero(matches[begins[at] : begins[at] + strings] >= LENGTH)
            if len(starts):
                begin, end = _runs(starts + table["start"][int(at)].as_py())
                found.append((np.full(len(begin), table["row"][int(at)].as_py()), begin, end))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, dtype=np.int64)] * 3
        return _batch("row begin end", [pa.array(c, pa.int64()) for c in columns])

    waiting: list[pa.RecordBatch] = []
    held = 0
    for batch in batches:
        anchors, variants = (batch.column(c).to_numpy() for c in ("anchor", "variants"))
        cuts = [*np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1])).tolist(), len(anchors)] if len(anchors) else []
        for start, stop in zip(cuts, cuts[1:], strict=False):
            same = waiting and waiting[-1].column("anchor")[-1].as_py() == anchors[start]
            if not same:
                # An anchor has one row per different block, perhaps in several batches.
                size = int(variants[start]) * BLOCK_BYTES
                if waiting and held + size > INDEX_BYTES:
                    yield recurring(pa.Table.from_batches(waiting))
                    waiting, held = [], 0
                held += size
            waiting.append(batch.slice(start, stop - start))
    if waiting:
        yield recurring(pa.Table.from_batches(waiting))


def _sent_or_shuffled(table: DataFrame) -> DataFrame:
    """``table`` (stored, a few numbers per row) marked for sending to all tasks if it is small."""
    return F.broadcast(table) if table.count() <= SENT_ROWS else table


def repeated_stretches(texts: DataFrame, indexed: int = INDEXED) -> DataFrame:
    """``row``, ``begin`` and ``end`` of the stretches that recur; they may overlap.

    ``texts`` has ``row`` and ``text``. Rows that share their ``row`` must have
    the same text.
    """
    found = texts.mapInArrow(_find_blocks, "row long, anchor long, content long, start long, length long")
    found = stored(found, "blocks")
    shared = stored(found.groupBy("anchor").count().where("count > 1").select("anchor"), "anchors")
    common = stored(found.join(_sent_or_shuffled(shared), "anchor"), "common-blocks")

    one = F.struct("row", "start", "length")
    distinct = common.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(one).alias("one"))
    variants = distinct.groupBy("anchor").agg(F.count("*").alias("variants"))
    distinct = stored(distinct.join(variants, "anchor").select("anchor", "content", "copies", "variants", "one.*"), "variants")
    whole = common.join(distinct.where("copies > 1").select("anchor", "content"), ["anchor", "content"])
    whole = whole.select("row", F.col("start").alias("begin"), (F.col("start") + F.col("length")).alias("end"))

    places = distinct.where("variants > 1").groupBy("row").agg(
        F.collect_list(F.struct("anchor", "copies", "variants", "start", "length")).alias("places")
    )
    cut = texts.join(_sent_or_shuffled(stored(places, "places")), "row").dropDuplicates(["row"])
    cut = cut.mapInArrow(
        _cut_blocks, "anchor long, copies long, variants long, row long, start long, length long, text binary"
    )
    cut = stored(cut, "block-texts")
    few = cut.where(F.col("variants") <= indexed).repartition("anchor").sortWithinPartitions("anchor")
    some = few.mapInArrow(_search, "row long, begin long, end long")

    strings = cut.where(F.col("variants") > indexed).mapInArrow(_strings, "string long, copies long, row long, start long")
    counts = strings.groupBy("string").agg(F.sum("copies").alias("all")).where("all > 1").select("string")
    many = strings.join(counts, "string")
    many = many.select("row", F.col("start").alias("begin"), (F.col("start") + LENGTH).alias("end"))
    return whole.union(some).union(many)


def _cut_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = "anchor copies variants row start length text"
    for batch in batches:
        for row, text, places in zip(*(batch.column(c) for c in ("row", "text", "places")), strict=True):
            data = _bytes(text)
            found = [
                (p["anchor"], p["copies"], p["variants"], row.as_py(), p["start"], p["length"],
                 data[p["start"] : p["start"] + p["length"]].tobytes())
                for p in places.as_py()
            ]
            columns = list(zip(*found, strict=True))
            yield _batch(names, [*(pa.array(c, pa.int64()) for c in columns[:6]), pa.array(columns[6], pa.binary())])


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every string of each block, by its hash."""
    for batch in batches:
        for copies, row, start, text in zip(*(batch.column(c) for c in ("copies", "row", "start", "text")), strict=True):
            data = _bytes(text)
            starts = np.arange(len(data) - LENGTH + 1)
            hashes = _Rolling(data).of(starts, LENGTH).view(np.int64)
            same = [np.full(len(starts), x.as_py(), dtype=np.int64) for x in (copies, row)]
            yield _batch("string copies row start", [pa.array(c) for c in (hashes, *same, starts + start.as_py())])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for text, stretches in zip(batch.column("text"), batch.column("stretches"), strict=True):
            data = memoryview(_bytes(text))
            digest, at, spans, removed = hashlib.sha256(), 0, 0, 0
            for stretch in stretches.as_py() or []:
                begin, end = stretch["begin"], stretch["end"]
                if begin > at or not spans:
                    digest.update(data[at:begin])
                    spans += 1
                    at = begin
                removed += max(0, end - at)
                at = max(at, end)
            digest.update(data[at:])
            found.append((len(data), removed, spans, digest.hexdigest()))
        columns = list(zip(*found, strict=True)) if found else [()] * 4
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        values = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
        yield _batch("doc_id n_bytes n_removed n_spans kept_sha256", [batch.column("doc_id"), *values])


def remove_repeats(docs: DataFrame, indexed: int = INDEXED) -> DataFrame:
    """Per document its bytes, those removed, their number of runs, and the rest's digest.

    Texts are taken as UTF-8 bytes, a null text as empty, and matches stay
    within a document. All copies of a repeated passage go, the first one
    included. Repeated rows are documents of their own. Columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row"), F.col("doc_id").cast("long"), "text")
    stretches = repeated_stretches(texts.select("row", "text"), indexed).groupBy("row").agg(
        F.array_sort(F.collect_set(F.struct("begin", "end"))).alias("stretches")
    )
    marked = texts.join(stored(stretches, "stretches"), "row", "left").select("doc_id", "text", "stretches")
    return marked.mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document of ``folder`` without its repeated passages."""
    return remove_repeats(read_documents(spark, folder))
