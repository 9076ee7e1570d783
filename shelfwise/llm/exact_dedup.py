"""Exact deduplication of texts through a cuckoo-filter index of live digests.

The index is a table of one row per distinct text: its SHA-256 digest, the
document that stays, and how many documents have the text. Digests are dealt to
buckets by their bits. A task streams a bucket's rows through a cuckoo filter:
a miss is a new text and is inserted unseen, a hit is verified against the
bucket's stored digests. When the filter overflows it is rebuilt at twice the
size from those stored digests. Texts can be forgotten again, which deletes
their digests from filter and store.

Rows of one text are combined before the shuffle, so a text that a third of all
documents share reaches its bucket as a few rows per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import aside, read_documents, same, text_or_empty
from shelfwise.llm.cuckoo import CuckooFilter

# ``top`` counts the rows that share the largest id.
INDEX = "digest binary, keep_id long, top long, group_size long"
FIRST_CAPACITY = 4096


def digests(docs: DataFrame) -> DataFrame:
    """One index row per document, before any merging."""
    digest = F.unhex(F.sha2(text_or_empty(), 256))
    one = F.lit(1).cast("long")
    return docs.select(
        digest.alias("digest"), F.col("doc_id").cast("long").alias("keep_id"), one.alias("top"), one.alias("group_size")
    )


def _merge(rows: pd.DataFrame) -> pd.DataFrame:
    """One row per digest: the largest id, how many rows have it, and all rows."""
    rows = rows.sort_values(["digest", "keep_id"], na_position="first", kind="stable")
    largest = rows.groupby("digest", sort=False)["keep_id"].transform("last")
    at_top = (rows["keep_id"] == largest) | (rows["keep_id"].isna() & largest.isna())
    rows = rows.assign(keep_id=largest, top=rows["top"].where(at_top, 0))
    return rows.groupby("digest", sort=False, as_index=False).agg(
        {"keep_id": "last", "top": "sum", "group_size": "sum"}
    )


def _combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        rows["keep_id"] = rows["keep_id"].astype("Int64")
        yield _merge(rows)


class LiveDigests:
    """A bucket: the stored entries by digest, and the filter in front of them."""

    def __init__(self):
        self.entries: dict[bytes, tuple] = {}
        self.capacity = FIRST_CAPACITY
        self.filter = CuckooFilter(self.capacity)

    @staticmethod
    def keys(found: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(x[:8] for x in found), dtype="<u8")

    def add(self, rows: list[tuple]) -> None:
        """Add merged rows, each digest at most once."""
        hits = self.filter.contains(self.keys([row[0] for row in rows]))
        new = []
        for (digest, keep, top, size), hit in zip(rows, hits.tolist(), strict=True):
            old = self.entries.get(digest) if hit else None
            if old is None:
                new.append(digest)
                self.entries[digest] = (keep, top, size)
            elif old[0] == keep:
                self.entries[digest] = (keep, old[1] + top, old[2] + size)
            elif keep is None or (old[0] is not None and old[0] > keep):
                self.entries[digest] = (old[0], old[1], old[2] + size)
            else:
                self.entries[digest] = (keep, top, old[2] + size)
        if len(self.entries) > 0.9 * self.capacity or not self.filter.insert(self.keys(new)):
            self.resize()

    def resize(self) -> None:
        stored = self.keys(list(self.entries))
        while True:
            self.capacity *= 2
            self.filter = CuckooFilter(self.capacity)
            if len(stored) <= 0.9 * self.capacity and self.filter.insert(stored):
                return

    def forget(self, digests: list[bytes]) -> None:
        hits = self.filter.contains(self.keys(digests)).tolist()
        live = [x for x, hit in zip(digests, hits, strict=True) if hit and x in self.entries]
        self.filter.remove(self.keys(live))
        for digest in live:
            del self.entries[digest]


def _index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    live, forgotten = LiveDigests(), set()
    for rows in batches:
        rows["keep_id"] = rows["keep_id"].astype("Int64")
        gone = rows["group_size"] == 0
        forgotten.update(rows.loc[gone, "digest"])
        merged = _merge(rows[~gone])
        keep = [None if x is pd.NA else int(x) for x in merged["keep_id"]]
        live.add(list(zip(merged["digest"], keep, merged["top"], merged["group_size"], strict=True)))
    live.forget(list(forgotten))
    found = list(live.entries.items())
    for start in range(0, len(found), 50_000):
        part = [(digest, *entry) for digest, entry in found[start : start + 50_000]]
        frame = pd.DataFrame(part, columns=["digest", "keep_id", "top", "group_size"])
        yield frame.assign(keep_id=frame["keep_id"].astype("Int64"))


def build_index(docs: DataFrame, known: DataFrame | None = None, forget: DataFrame | None = None) -> DataFrame:
    """The index of ``docs``, on top of an earlier index ``known``.

    Texts of the documents in ``forget`` leave the index altogether.
    """
    rows = digests(docs).mapInPandas(_combine, INDEX)
    if known is not None:
        rows = rows.unionByName(known)
    if forget is not None:
        rows = rows.unionByName(digests(forget).withColumn("group_size", F.lit(0).cast("long")))
    return rows.repartition("digest").mapInPandas(_index, INDEX)


def resolve(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text_sha256``, ``keep_id``, ``group_size`` and ``kept``.

    Texts are equal when identical; null counts as empty. Of equal texts the
    row with the largest ``doc_id`` stays, a null id only if there is no other.
    Of rows that also share that id, exactly one stays. Input columns named
    like the added ones are replaced.
    """
    docs, original = aside(docs.drop("text_sha256", "keep_id", "group_size", "kept"), "doc_id", "text")
    index = build_index(docs)
    rows = docs.withColumn("text_sha256", F.sha2(text_or_empty(), 256)).withColumn("digest", F.unhex("text_sha256"))
    rows = rows.join(index, "digest")
    last = same(F.col("doc_id"), F.col("keep_id"))
    tied = last & (F.col("top") > 1)
    # As text, since not every type has an order.
    others = F.to_json(F.struct(F.lit(0), *[c for c in docs.columns if c not in ("doc_id", "text")]))
    pick = Window.partitionBy("digest").orderBy(others)
    single = rows.where(~tied).withColumn("kept", last)
    several = rows.where(tied).withColumn("kept", F.row_number().over(pick) == 1)
    return single.unionByName(several).select(*original, "text_sha256", "keep_id", "group_size", "kept")


def exact_dedup_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: one document of each text, a null one counting as empty, with all its columns."""
    docs, original = aside(docs, "doc_id", "text")
    return resolve(docs).where("kept").select(*original)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document which document of its text stays, and the text's digest."""
    rows = resolve(read_documents(spark, folder).select("doc_id", "text"))
    return rows.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
