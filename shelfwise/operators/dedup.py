"""Keep one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_first(df: DataFrame, source: str | None, keys: Sequence[str]) -> list[Column]:
    """Winner order: latest ``ingestion_timestamp``, then the greater source
    name, then the greater remaining columns in table order; NULL loses."""
    order = [F.col("ingestion_timestamp").desc_nulls_last()]
    if source:
        order.append(F.col(source).desc_nulls_last())
    skip = {"ingestion_timestamp", source, *keys}
    order += [F.col(c).desc_nulls_last() for c in df.columns if c not in skip]
    return order


def latest_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """The first row of each key group in ``order``; NULL keys form one group.

    Planned as a rank-1 window, which Spark limits to one row per key on both
    sides of the shuffle (``WindowGroupLimit``), so a hot key costs one row per
    map task rather than all of its rows in one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
