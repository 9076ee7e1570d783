"""Link texts whose five-word shingles overlap by 80 % or more, and group them.

The join treats sets by their size. Small sets enumerate all subsets of the
size that a partner must share: an equal subset is a link, with nothing left to
verify. Large sets are found by scanning inverted lists, each of the sets that
agree in a few minimum hashes. The boundary between the two is where
enumerating would cost more entries than the lists.

Scanning a list compares signatures and keeps a spanning forest of what looks
alike, never all pairs. The forests' components are small clusters that hold
every link; in them, shingle sets are intersected exactly. Sets that are equal
count once throughout. Lists and clusters of more than ``BLOCK`` sets are
scanned as pairs of blocks, so none has to fit into one task.

Two sets at exactly 80 % miss each other in all lists with a chance of 4e-8.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import read_documents, stored
from shelfwise.llm.components import components
from shelfwise.llm.shingles import mixed, shingle_set

# Link when LEAST * union <= 100 * intersection.
LEAST = 80
BANDS, ROWS = 24, 3
# Signatures that agree in fewer entries cannot come from a link: at 80 % the
# expected share is 0.8 with a deviation of 0.05.
ALIKE = 0.5
BLOCK = 4096
# Up to this many clustered documents, a few dozen MB, are sent to the texts;
# beyond it the texts are shuffled to them.
SENT_ROWS = 500_000

_SEEDS = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def needed(a: int, b: int) -> int:
    """The least intersection that links sets of ``a`` and ``b`` shingles."""
    return -(-LEAST * (a + b) // (100 + LEAST))


def partner_sizes(size: int) -> range:
    """Sizes that a linked set can have."""
    return range(-(-LEAST * size // 100), 100 * size // LEAST + 1)


@lru_cache(maxsize=None)
def subsets_of(size: int) -> int:
    return sum(comb(size, needed(size, other)) for other in partner_sizes(size))


# Sets up to this size enumerate fewer subsets than they would have list entries.
SMALL = max(size for size in range(1, 30) if subsets_of(size) <= BANDS)


def subset_keys(shingles: np.ndarray) -> list[int]:
    """A key per subset that a partner of any possible small size must share.

    Keys for partners of the set's own size are odd, all others even.
    """
    size, keys = len(shingles), []
    for other in partner_sizes(size):
        if other > SMALL:
            break
        pair = np.uint64(min(size, other) * 64 + max(size, other))
        chosen = np.array(list(combinations(shingles.tolist(), needed(size, other))), dtype=np.uint64)
        key = mixed(np.add.reduce(mixed(chosen ^ pair), axis=1) + pair)
        keys.append((key << np.uint64(1)) | np.uint64(size == other))
    return np.concatenate(keys).view(np.int64).tolist()


def signature(shingles: np.ndarray) -> np.ndarray:
    """Minimum hashes of the set, one per seed."""
    out = np.full(len(_SEEDS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), 4096):
        hashed = shingles[start : start + 4096, None] * _SEEDS
        out = np.minimum(out, (hashed ^ (hashed >> np.uint64(31))).min(axis=0))
    return (mixed(out) >> np.uint64(33)).astype(np.int32)


_DESCRIBED = "row long, doc_id long, n_shingles long, node long, signature array<int>, subsets array<long>"


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column("text"):
            shingles = shingle_set(text.as_py())
            size = len(shingles)
            node = int(mixed(np.array([np.add.reduce(mixed(shingles)) + np.uint64(size)])).view(np.int64)[0])
            lists = size and max(partner_sizes(size)) > SMALL
            rows.append((
                size, node if size else None, signature(shingles) if lists else None,
                subset_keys(shingles) if 0 < size <= SMALL else None,
            ))
        sizes, nodes, signatures, subsets = zip(*rows, strict=True) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("row"), batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                pa.array(signatures, pa.list_(pa.int32())), pa.array(subsets, pa.list_(pa.int64())),
            ],
            names=["row", "doc_id", "n_shingles", "node", "signature", "subsets"],
        )


def forest(count: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """A spanning forest of 0..count-1, where ``alike(i, others)`` tells whom i is linked to."""
    edges, rest = [], np.arange(count)
    while len(rest) > 1:
        reached, rest = [int(rest[0])], rest[1:]
        while reached and len(rest):
            node = reached.pop()
            linked = alike(node, rest)
            found = rest[linked].tolist()
            edges += [(node, other) for other in found]
            reached += found
            rest = rest[~linked]
    return edges


def _signatures_alike(rows: pa.Table) -> Callable[[int, np.ndarray], np.ndarray]:
    values = rows["content"].combine_chunks().flatten().to_numpy().reshape(-1, len(_SEEDS))
    return lambda node, others: (values[others] == values[node]).mean(axis=1) >= ALIKE


def _sets_linked(rows: pa.Table) -> Callable[[int, np.ndarray], np.ndarray]:
    column = rows["content"].combine_chunks()
    _, shingles = np.unique(column.flatten().to_numpy(), return_inverse=True)
    ends = column.value_lengths().to_numpy().cumsum()
    sizes = np.diff(ends, prepend=0)
    member = np.zeros(len(shingles), dtype=bool)

    def linked(node: int, others: np.ndarray) -> np.ndarray:
        own = shingles[ends[node] - sizes[node] : ends[node]]
        possible = (100 * sizes[others] >= LEAST * sizes[node]) & (100 * sizes[node] >= LEAST * sizes[others])
        found = np.zeros(len(others), dtype=bool)
        if possible.any():
            near = others[possible]
            member[own] = True
            places = np.repeat(ends[near] - sizes[near].cumsum(), sizes[near]) + np.arange(sizes[near].sum())
            common = np.add.reduceat(member[shingles[places]].astype(np.int64), sizes[near].cumsum() - sizes[near])
            member[own] = False
            found[possible] = 100 * common >= LEAST * (sizes[near] + sizes[node] - common)
        return found

    return linked


def _scan(groups: DataFrame, compare: Callable) -> DataFrame:
    """Edges of a spanning forest of each group, by ``compare`` of the ``content``.

    ``groups`` has ``group``, ``members`` (the group's size), ``node`` and
    ``content``. A group of several blocks is scanned once per pair of blocks.
    """
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node", "group"), blocks).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1), lambda o: F.least(own, o) * blocks + F.greatest(own, o))
    dealt = groups.withColumn("pair", F.explode(pairs))
    dealt = dealt.withColumn("part", F.xxhash64("group", "pair")).select("part", "node", "content")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edges(table: pa.Table) -> pa.RecordBatch:
            parts, nodes = table["part"].to_numpy(), table["node"].to_numpy()
            starts = np.flatnonzero(np.append(True, parts[1:] != parts[:-1]))
            found = []
            for start, stop in zip(starts.tolist(), [*starts[1:].tolist(), len(parts)], strict=True):
                if stop - start > 1:
                    links = forest(stop - start, compare(table.slice(start, stop - start)))
                    found += [(nodes[start + a], nodes[start + b]) for a, b in links]
            columns = zip(*found, strict=True) if found else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["a", "b"])

        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            parts = batch.column("part").to_numpy()
            # The last part may go on in the next batch.
            last = int(np.searchsorted(parts, parts[-1])) if len(parts) else 0
            if last or waiting and len(parts) and waiting[-1].column("part")[-1].as_py() != parts[0]:
                yield edges(pa.Table.from_batches([*waiting, batch.slice(0, last)]))
                waiting = []
            waiting.append(batch.slice(last))
        if waiting:
            yield edges(pa.Table.from_batches(waiting))

    return dealt.repartition("part").sortWithinPartitions("part").mapInArrow(scan, "a long, b long")


def _row_key() -> Column:
    """Tells rows apart by id and text, since ids may repeat or be null."""
    return F.xxhash64("doc_id", "text")


def _grouped(docs: DataFrame) -> DataFrame:
    """Per document ``row``, ``doc_id``, ``n_shingles`` and ``component``, null without words."""
    texts = docs.select(_row_key().alias("row"), F.col("doc_id").cast("long"), "text")
    described = stored(texts.mapInArrow(_describe, _DESCRIBED), "shingle-sets")
    nodes = described.where("node is not null").groupBy("node").agg(
        F.min_by(F.struct("row", "n_shingles", "signature", "subsets"), "row").alias("one")
    ).select("node", "one.*")
    nodes = stored(nodes, "shingle-nodes")

    small = nodes.select("node", "n_shingles", F.explode("subsets").alias("subset"))
    # Under an even key only sets of different sizes are linked; if both sizes
    # occur, that connects all its sets.
    least = small.groupBy("subset").agg(
        F.min("node").alias("b"), F.count("*").alias("members"),
        (F.min("n_shingles") < F.max("n_shingles")).alias("sizes_differ"),
    )
    least = least.where("members > 1 and (subset % 2 <> 0 or sizes_differ)").select("subset", "b")
    equal_subsets = small.join(least, "subset").select(F.col("node").alias("a"), "b")

    bands = [F.xxhash64(F.lit(b), *[F.get("signature", F.lit(b * ROWS + r)) for r in range(ROWS)]) for b in range(BANDS)]
    entries = nodes.where("signature is not null").select("node", F.explode(F.array(*bands)).alias("group"))
    lists = entries.groupBy("group").agg(F.count("*").alias("members")).where("members > 1")
    lists = entries.join(lists, "group").join(nodes.select("node", F.col("signature").alias("content")), "node")
    clusters = components(_scan(lists, _signatures_alike))

    sizes = clusters.groupBy("component").agg(F.count("*").alias("members"))
    wanted = clusters.join(sizes, "component").join(nodes.select("node", "row"), "node")
    wanted = stored(wanted.select("row", "node", F.col("component").alias("group"), "members"), "clusters")

    if wanted.count() <= SENT_ROWS:
        wanted = F.broadcast(wanted)

    @F.pandas_udf("array<long>")
    def shingles(column):
        return column.map(lambda text: shingle_set(text).view(np.int64), na_action=None)

    sets = texts.select("row", "text").join(wanted, "row").withColumn("content", shingles("text"))
    links = components(_scan(sets.dropDuplicates(["node"]), _sets_linked).union(equal_subsets))

    grouped = described.select("row", "doc_id", "n_shingles", "node").join(links, "node", "left")
    return grouped.withColumn("component", F.coalesce("component", "node"))


def link(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that links reach, the document
    itself included. Texts without words, null ones among them, are linked with
    nothing. Null ids take part but never name a component that has another id.
    Repeated rows each give a row. Columns other than ``doc_id`` and ``text``
    are ignored.
    """
    grouped = _grouped(docs)
    named = grouped.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(named, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_duplicates_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: of each group of linked documents one row, that with the smallest id.

    Documents without words are kept.
    """
    rows = _grouped(docs).where("component is not null").groupBy("component", "row")
    rows = stored(rows.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")), "linked-rows")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    chosen = rows.groupBy("component").agg(F.min_by(F.struct("row", "copies"), order).alias("one")).select("one.*")
    chosen = stored(chosen, "chosen-rows")
    removed = rows.join(chosen, "row", "left_anti").select(F.col("row").alias("_row"))
    kept = docs.withColumn("_row", _row_key()).join(removed, "_row", "left_anti")
    repeated = chosen.where("copies > 1").select(F.col("row").alias("_row"))
    if not repeated.isEmpty():
        once = kept.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])
        kept = kept.join(repeated, "_row", "left_anti").unionByName(once)
    return kept.select(*docs.columns)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents in ``folder``."""
    return link(read_documents(spark, folder))
