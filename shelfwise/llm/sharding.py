"""Split documents into shards under a byte limit by extendible hashing.

A directory maps the leading bits of a document's hash to its shard. It starts
as one bucket; only a bucket over the limit splits on one more bit. Sizes are
added up for many bits at once, so a few passes over one small row per document
build the directory, however many shards there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import aside, read_documents, stored

SHARD_BYTES = 16 << 20
# Bits by which the directory can grow in one pass.
PASS_BITS = 16


def _prefix(bits: str) -> Column:
    """The hash's leading bits, as a number."""
    return F.expr(f"case when {bits} = 0 then 0L else shiftrightunsigned(hash, 64 - {bits}) end")


def build_directory(sizes: DataFrame, limit: int) -> list[tuple[int, DataFrame]]:
    """Per pass its number of leading bits and, for their values (``cell``), the
    ``bits`` that name the shard and the shard's ``shard_bytes``."""
    passes, known, rest = [], 0, sizes
    while True:
        reach = known + PASS_BITS
        cells = rest.groupBy(_prefix(str(reach)).alias("cell")).agg(
            F.sum("bytes").alias("bytes"), F.count("*").alias("rows"), F.first("hash").alias("hash")
        )
        levels = stored(cells, "cells").withColumn("bits", F.explode(F.sequence(F.lit(known), F.lit(reach))))
        levels = levels.withColumn("prefix", _prefix("bits"))
        buckets = levels.groupBy("bits", "prefix").agg(F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("all"))
        # A single document, or equal hashes, cannot be split any further.
        final = (F.col("shard_bytes") <= limit) | (F.col("all") == 1) | (F.col("bits") == 64)
        chosen = levels.join(buckets.where(final), ["bits", "prefix"]).groupBy("cell").agg(
            F.min(F.struct("bits", "shard_bytes")).alias("shard")
        )
        passes.append((reach, stored(chosen.select("cell", "shard.*"), "directory")))
        open_cells = levels.select("cell").distinct().join(passes[-1][1], "cell", "left_anti")
        if reach == 64 or open_cells.isEmpty():
            return passes
        rest = stored(rest.withColumn("cell", _prefix(str(reach))).join(open_cells, "cell").drop("cell"), "oversized")
        known = reach


def assign(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """``docs`` with ``bytes``, ``shard`` and ``shard_bytes``.

    ``shard`` spells the leading hash bits, 'all' if one shard holds everything.
    A null text has no bytes. A document over the limit gets a shard of its own;
    rows equal in id and text stay together. Input columns named like the added
    ones are replaced.
    """
    docs, original = aside(docs.drop("bytes", "shard", "shard_bytes"), "doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows = docs.withColumn("bytes", size).withColumn("hash", F.xxhash64("doc_id", "text"))
    found = rows.withColumn("bits", F.lit(None).cast("int")).withColumn("shard_bytes", F.lit(None).cast("long"))
    for reach, directory in build_directory(stored(rows.select("hash", "bytes"), "sizes"), limit):
        entry = directory.toDF("cell", "_bits", "_shard_bytes")
        found = found.withColumn("cell", _prefix(str(reach))).join(entry, "cell", "left")
        found = found.withColumn("shard_bytes", F.coalesce("shard_bytes", "_shard_bytes"))
        found = found.withColumn("bits", F.coalesce("bits", "_bits")).drop("cell", "_bits", "_shard_bytes")
    spelled = F.expr("case when bits = 0 then 'all' else lpad(bin(shiftrightunsigned(hash, 64 - bits)), bits, '0') end")
    return found.withColumn("shard", spelled).select(*original, "bytes", "shard", "shard_bytes")


def write_shards(docs: DataFrame, path: str, limit: int = SHARD_BYTES) -> None:
    """Write ``docs`` to ``path``, one folder per shard."""
    assign(docs, limit).drop("bytes", "shard_bytes").repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document of ``folder``."""
    return assign(read_documents(spark, folder).select("doc_id", "text")).drop("text")
