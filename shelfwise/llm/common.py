"""Helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import new_run_folder

# A word is a run of characters other than space, tab, line feed, vertical
# tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    Later steps start from the files, so a lost executor costs no recomputation
    and Spark knows the table's real size when it chooses joins.
    """
    path = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def aside(docs: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with all columns but ``used`` under names that no operator takes, and
    the columns that bring the original ones back."""
    names = [c if c in used else f"_aside{i}" for i, c in enumerate(docs.columns)]
    return docs.toDF(*names), [F.col(name).alias(c) for name, c in zip(names, docs.columns, strict=True)]


def same(left: Column, right: Column) -> Column:
    """Equality that also matches null with null."""
    return left.eqNullSafe(right)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def sliced(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``size`` bytes of the last column, a text or binary one.

    A longer text is a slice of its own with at most ``size`` bytes of others.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(batch.num_columns - 1)), 0).to_numpy(zero_copy_only=False)
        slices = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(slices)) + 1).tolist(), batch.num_rows]
        for low, high in zip(cuts, cuts[1:], strict=False):
            if high > low:
                yield batch.slice(low, high - low)
