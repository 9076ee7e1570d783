"""Incremental refresh runs.

Second runs read the stored table's high-water mark and upsert only newer raw
rows; replaying landing runs applies each run as its own refresh, persisting
the table after every batch so a stopped replay resumes from the stored mark.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans.layer_jobs import new_store
from shelfwise.plans.load_jobs import landed_inputs
from shelfwise.plans.pipeline import load_and_publish
from shelfwise.plans.quality import every_check
from shelfwise.plans.refresh import Refresh, upsert_silver
from shelfwise.operators.incremental import high_water_mark, newer_than_mark
from shelfwise.plans.bronze import bronze
from shelfwise.plans.silver import SILVER_MODELS, silver
from shelfwise.session import configure
from shelfwise.sources.landed import RawInput, as_raw_input, raw_input, raw_inputs
from shelfwise.sources.store import TableStore

FIRST_RUN_CUTOFF = datetime(2026, 3, 1, tzinfo=timezone.utc)
AUDIT_COLUMNS = ("bronze_ingested_at", "_transformed_at")


def two_run_refresh(
    spark: SparkSession, store: TableStore, raw: RawInput | DataFrame, name: str, cutoff: datetime
) -> DataFrame:
    """First build over rows landed before ``cutoff``, then one incremental run
    over all rows; returns the stored table after the second run."""
    model = SILVER_MODELS[name]
    raw = as_raw_input(raw, model.raw)
    early = RawInput(raw.landed.where(F.col("ingestion_timestamp") < F.lit(cutoff)), model.raw, raw.typed)
    first = Refresh(spark, store, {model.raw: early})
    first.refresh_silver_table(name)
    second = Refresh(spark, store, {model.raw: raw})
    second.refresh_silver_table(name)
    return store.read("silver", name)


def _incremental(spark: SparkSession, folder: str, name: str) -> DataFrame:
    configure(spark)
    raw = raw_input(spark, folder, SILVER_MODELS[name].raw)
    return two_run_refresh(spark, new_store(spark, "incremental"), raw, name, FIRST_RUN_CUTOFF)


def silver_sales_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """silver_sales after a first build (landed before March) and one incremental run."""
    return _incremental(spark, folder, "silver_sales")


def silver_inventories_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """silver_inventories after a first build and one incremental run (recounts replace)."""
    return _incremental(spark, folder, "silver_inventories")


def silver_shipments_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """silver_shipments after a first build and one incremental run (deliveries replace)."""
    return _incremental(spark, folder, "silver_shipments")


def silver_products_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """silver_products after a first build and one incremental run (price changes replace)."""
    return _incremental(spark, folder, "silver_products")


def replay_batches(spark: SparkSession, store: TableStore, raw: RawInput | DataFrame, name: str) -> DataFrame:
    """Apply each landing run (distinct ``ingestion_timestamp``) in ascending
    order as its own incremental refresh, persisting after every batch.

    Each batch's delta is its rows ranked within (key, landing run). All
    pending deltas are computed in one distributed pass and staged partitioned
    by batch number. A table kept in parts takes each batch's partition as changes,
    which readers see at once, and works them into its parts with the last batch:
    each row is rewritten once, however many batches there are. Batches
    already covered by the stored mark are skipped, so calling this again
    after a stop resumes where the stored table ends. The list of landing
    instants has one entry per landing run, not per row.
    """
    model = SILVER_MODELS[name]
    raw = as_raw_input(raw, model.raw)
    current = store.read("silver", name)
    mark = high_water_mark(current)
    pending = raw.landed.select("ingestion_timestamp").distinct()
    if mark is not None:
        pending = pending.where(newer_than_mark(mark))
    instants = [r[0] for r in pending.orderBy("ingestion_timestamp").collect()]
    if not instants:
        return current
    numbered = spark.createDataFrame(
        [(t, i) for i, t in enumerate(instants)], "ingestion_timestamp timestamp, _batch int"
    )
    rows = raw.rows(newer_than_mark(mark))
    # Ranking within (key, landing run) is each batch's own deduplication.
    staged_model = replace(model, group_keys=(*model.group_keys, "ingestion_timestamp"))
    deltas = silver(staged_model, bronze(rows, model.raw, keep_source=True))
    # One row per landing run: bounded by the number of runs.
    # The hint gives a batch few files; Spark splits large ones.
    batched = deltas.join(F.broadcast(numbered), "ingestion_timestamp").select(*deltas.columns, "_batch")
    staged = store.write(batched.hint("rebalance", "_batch"), "staging", f"{name}_replay", ["_batch"])
    folder = store.current_path("staging", f"{name}_replay")
    for i in range(len(instants)):
        if model.divided_by:
            store.apply_changes(
                f"{folder}/_batch={i}", deltas.schema, "silver", name, model.upsert_keys, "ingestion_timestamp",
                model.divided_by if i == len(instants) - 1 else None,
            )
        else:
            upsert_silver(store, staged.where(F.col("_batch") == i).select(*deltas.columns), model)
    if model.divided_by:
        store.drop_replaced_parts("silver", name)
    return store.read("silver", name)


def batch_replay_sales(spark: SparkSession, folder: str) -> DataFrame:
    """silver_sales after replaying every sales landing run in order."""
    configure(spark)
    raw = raw_input(spark, folder, "sales")
    return replay_batches(spark, new_store(spark, "replay"), raw, "silver_sales")


def rerun_refresh_idempotent(spark: SparkSession, folder: str) -> DataFrame:
    """Build the seven silver tables, refresh them again with no new raw rows,
    and count rows that differ between the two runs (always 0)."""
    configure(spark)
    store = new_store(spark, "rerun")
    raw = raw_inputs(spark, folder)
    Refresh(spark, store, raw).refresh_silver()
    first = {name: store.current_path("silver", name) for name in SILVER_MODELS}
    Refresh(spark, store, raw).refresh_silver()
    parts = []
    for name in SILVER_MODELS:
        after = store.read("silver", name)
        # The same version is the same files; only a new one needs comparing.
        changed = F.lit(0)
        if store.current_path("silver", name) != first[name]:
            before, now = store.read_version(first[name]).drop(*AUDIT_COLUMNS), after.drop(*AUDIT_COLUMNS)
            changed = F.lit(before.exceptAll(now).count() + now.exceptAll(before).count())
        parts.append(
            after.agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("rows_after"),
                changed.cast("bigint").alias("changed_rows"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def publish_layers(spark: SparkSession, folder: str) -> DataFrame:
    """One load and full refresh (checks reported, none blocking) published as bronze
    views and silver and gold tables in their layer namespaces."""
    configure(spark)
    return load_and_publish(spark, new_store(spark, "publish"), landed_inputs(spark, folder), every_check())[1]
