"""Order-dependent operators that stay distributed.

* ``global_running_sum``: a running total over a total order of the whole
  table without a single-partition window: rows are range-partitioned by the
  order, summed within each range, and each range is offset by the totals of
  the ranges before it (one row per range, so that side is tiny).
* ``validity_intervals`` + ``asof_join``: an as-of lookup written as an
  equi-join on the entity key plus an interval condition; each right row is
  valid from its own time until the next right row of the same entity, so at
  most one interval matches and no pairs are enumerated.
* ``runs``: maximal runs of consecutive qualifying rows per entity
  (gaps-and-islands with two row numbers).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import new_run_folder


def global_running_sum(
    df: DataFrame,
    order: Sequence[Column],
    value: str,
    out: str,
    total_out: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over this row and all rows before it in
    ``order`` (which must be a total order: ties would share a range split),
    and optionally ``total_out``, the sum over all rows."""
    n = partitions or max(df.sparkSession.sparkContext.defaultParallelism, 1)
    # Written out, so that sums and offsets see the same ranges: range bounds are
    # sampled anew whenever the rows are dealt out again.
    folder = new_run_folder(df.sparkSession, "ranges")
    df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()).write.parquet(folder)
    ranged = df.sparkSession.read.parquet(folder)
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local", F.sum(value).over(within))
    totals = ranged.groupBy("_range").agg(F.sum(value).alias("_range_total"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_range",
        F.coalesce(F.sum("_range_total").over(before), F.lit(0)).alias("_offset"),
        F.sum("_range_total").over(Window.partitionBy()).alias("_grand_total"),
    )
    # One row per range: bounded by the partition count, safe to broadcast.
    joined = local.join(F.broadcast(offsets), "_range")
    joined = joined.withColumn(out, F.col("_local") + F.col("_offset"))
    if total_out:
        joined = joined.withColumnRenamed("_grand_total", total_out)
    return joined.drop("_range", "_local", "_offset", "_grand_total")


def validity_intervals(df: DataFrame, keys: Sequence[str], time: str, until: str = "_valid_until") -> DataFrame:
    """Add ``until``: the next ``time`` of the same key (NULL for the last).

    The window is partitioned by the entity key and only spans that entity's
    own versions (snapshots, prices), which stay few per entity.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(time).asc())
    return df.withColumn(until, F.lead(time).over(w))


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    until: str = "_valid_until",
    inclusive: bool = True,
) -> DataFrame:
    """Left-join each left row to the right row of the same key that is the
    latest at or before ``left_time`` (strictly before when not ``inclusive``).

    ``right`` must already carry ``until`` from ``validity_intervals``. Keys
    are compared with plain equality (NULL never matches).
    """
    r = right.alias("_r")
    lt = F.col(f"_l.{left_time}")
    cond = [F.col(f"_l.{k}") == F.col(f"_r.{k}") for k in keys]
    start = F.col(f"_r.{right_time}") <= lt if inclusive else F.col(f"_r.{right_time}") < lt
    stop = F.col(f"_r.{until}").isNull() | (lt < F.col(f"_r.{until}") if inclusive else lt <= F.col(f"_r.{until}"))
    cond += [start, stop]
    joined = left.alias("_l").join(r, cond, "left")
    return joined


def runs(df: DataFrame, keys: Sequence[str], order: str, qualifies: Column) -> DataFrame:
    """Maximal runs of consecutive rows (in ``order`` per key) that qualify.

    Returns one row per run with ``run_start``, ``run_end`` (first and last
    ``order`` value) and ``run_length``.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    wq = Window.partitionBy(*keys, "_q").orderBy(F.col(order).asc())
    marked = df.withColumn("_q", F.coalesce(qualifies, F.lit(False)))
    marked = marked.withColumn("_island", F.row_number().over(w) - F.row_number().over(wq))
    return (
        marked.where("_q")
        .groupBy(*keys, "_island")
        .agg(
            F.min(order).alias("run_start"),
            F.max(order).alias("run_end"),
            F.count(F.lit(1)).alias("run_length"),
        )
        .drop("_island")
    )
