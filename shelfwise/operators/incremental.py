"""Incremental maintenance of keyed tables: high-water mark and upsert."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def high_water_mark(target: DataFrame | None, column: str = "ingestion_timestamp"):
    """Largest ``column`` of the stored target in microseconds since 1970 (UTC);
    None when absent or empty.

    One scalar aggregate; the value comes back to the driver so the following
    filter is a literal the Parquet scan can push down. As a plain number it
    means the same instant whatever the driver's time zone is.
    """
    if target is None:
        return None
    return target.agg(F.unix_micros(F.max(column))).first()[0]


def newer_than_mark(mark, column: str = "ingestion_timestamp"):
    """Predicate for rows strictly newer than the mark; None (every row) when
    there is no mark."""
    return None if mark is None else F.col(column) > F.timestamp_micros(F.lit(mark))


def newer_than(source: DataFrame, mark, column: str = "ingestion_timestamp") -> DataFrame:
    """Rows strictly newer than the mark; every row when there is no mark."""
    cond = newer_than_mark(mark, column)
    return source if cond is None else source.where(cond)


def upsert(target: DataFrame | None, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace target rows whose key equals a delta row's key and add all delta rows.

    Plain equality: NULL keys never match, so NULL-keyed rows are kept on both
    sides (the quality checks report them). Nothing else is deleted. Column
    order follows the delta.
    """
    if target is None:
        return delta
    kept = target.join(delta.select(*keys), on=list(keys), how="left_anti")
    return kept.select(*delta.columns).unionByName(delta)
