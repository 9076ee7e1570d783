"""The days on which marts changed when new data arrived."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans.layer_jobs import new_store
from shelfwise.plans.marts import MARTS
from shelfwise.plans.refresh import Refresh
from shelfwise.session import configure
from shelfwise.sources.landed import RawInput, raw_inputs
from shelfwise.sources.store import TableStore

SECOND_RUN_FROM = datetime(2026, 3, 27, tzinfo=timezone.utc)


def changed_days(before: DataFrame, after: DataFrame, day: str) -> DataFrame:
    """Rows removed and added per day. Repeats count, NULL equals NULL, and a changed row is one of each.

    Rows are told apart by two 64-bit hashes of all their values, so that no whole row is shuffled.
    """
    values = [x for c in before.columns for x in (F.col(c), F.col(c).isNull())]
    hashes = F.xxhash64(*values).alias("_hash"), F.xxhash64(F.lit(1), *values).alias("_other_hash")
    sides = [df.select(F.col(day).alias("day"), *hashes, F.lit(side).alias("_side")) for df, side in ((before, -1), (after, 1))]
    surplus = sides[0].union(sides[1]).groupBy("day", "_hash", "_other_hash").agg(F.sum("_side").alias("_more"))
    return (
        surplus.where("_more != 0")
        .groupBy("day")
        .agg(
            F.sum(F.greatest(-F.col("_more"), F.lit(0))).alias("removed_rows"),
            F.sum(F.greatest(F.col("_more"), F.lit(0))).alias("added_rows"),
        )
    )


def refresh_and_compare(spark: SparkSession, store: TableStore, raw: dict) -> DataFrame:
    """Bring silver tables and marts up to date with ``raw``; the days on which each mart then differs.

    Only the parts that the refresh rewrote are compared.
    """
    before = {mart.name: store.current_path("gold", mart.name) for mart in MARTS}
    run = Refresh(spark, store, raw)
    run.refresh_silver()
    run.refresh_gold()
    found = []
    for mart in MARTS:
        versions = store.changed_rows(before[mart.name], store.current_path("gold", mart.name))
        found.append(changed_days(*versions, mart.day).select(F.lit(mart.name).alias("mart"), "day", "removed_rows", "added_rows"))
    return reduce(DataFrame.union, found)


def two_compared_runs(spark: SparkSession, store: TableStore, raw: dict[str, RawInput], cutoff: datetime) -> DataFrame:
    """Build the marts from the rows landed before ``cutoff``, then update them with the others."""
    early = {n: RawInput(r.landed.where(F.col("ingestion_timestamp") < F.lit(cutoff)), n, r.typed) for n, r in raw.items()}
    first = Refresh(spark, store, early)
    first.refresh_silver()
    first.refresh_gold()
    return refresh_and_compare(spark, store, raw)


def changed_marts_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Days whose reports must follow after the marts took in the last days' deliveries."""
    configure(spark)
    return two_compared_runs(spark, new_store(spark, "changed-marts"), raw_inputs(spark, folder), SECOND_RUN_FROM)
