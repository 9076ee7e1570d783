"""Stockout alerts over the inventory feed.

An alert is a clean snapshot with zero stock whose pair (warehouse, product)
had no earlier snapshot or whose latest earlier snapshot was not zero (NULL
counts as not zero); consecutive zero snapshots alert once. A recount can
change an earlier snapshot, so each micro-batch re-derives the alerts of the
pairs it touched from the stored clean snapshots and replaces those pairs'
alerts, retracting or correcting earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.text import clean_id
from shelfwise.session import configure, new_run_folder
from shelfwise.sources.landed import read_landed_stream
from shelfwise.sources.store import TableStore
from shelfwise.streaming.merge import merge_greatest

PAIR = ["warehouse_id", "product_id"]
ALERTS_DDL = "warehouse_id string, product_id string, snapshot_date date, previous_snapshot_date date"


def snapshot_rows(inventories: DataFrame) -> DataFrame:
    return inventories.select(
        clean_id("warehouse_id").alias("warehouse_id"),
        clean_id("product_id").alias("product_id"),
        "snapshot_date",
        "quantity_available",
        "reorder_threshold",
        "source_file",
        "ingestion_timestamp",
    ).where(F.col("warehouse_id").isNotNull() & F.col("product_id").isNotNull() & F.col("snapshot_date").isNotNull())


def snapshot_order():
    cols = ("ingestion_timestamp", "source_file", "quantity_available", "reorder_threshold")
    return [F.col(c).desc_nulls_last() for c in cols]


def alerts(snapshots: DataFrame) -> DataFrame:
    """Alerts of the given clean snapshots (whole pairs must be present)."""
    w = Window.partitionBy(*PAIR).orderBy("snapshot_date")
    prev = snapshots.select(
        *PAIR,
        "snapshot_date",
        "quantity_available",
        F.lag("snapshot_date").over(w).alias("previous_snapshot_date"),
        F.lag("quantity_available").over(w).alias("_prev_q"),
    )
    had_stock = F.col("previous_snapshot_date").isNull() | F.col("_prev_q").isNull() | (F.col("_prev_q") != 0)
    return prev.where((F.col("quantity_available") == 0) & had_stock).select(
        *PAIR, "snapshot_date", "previous_snapshot_date"
    )


def run_stockout_alerts(spark: SparkSession, stream: DataFrame, store: TableStore, checkpoint: str) -> DataFrame:
    def fold(batch: DataFrame, batch_id: int) -> None:
        rows = snapshot_rows(batch).persist()
        keys = [*PAIR, "snapshot_date"]
        snaps = merge_greatest(store, "clean_snapshots", rows, keys, snapshot_order(), "snapshot_date")
        touched = rows.select(*PAIR).distinct()
        fresh = alerts(snaps.join(touched, PAIR, "left_semi"))
        previous = store.read("stream", "stockout_alerts")
        if previous is not None:
            fresh = previous.join(touched, PAIR, "left_anti").unionByName(fresh)
        store.write(fresh, "stream", "stockout_alerts")
        rows.unpersist()

    query = (
        stream.writeStream.foreachBatch(fold)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    out = store.read("stream", "stockout_alerts")
    return out if out is not None else spark.createDataFrame([], ALERTS_DDL)


def stockout_alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stockout alerts kept current from the inventory feed."""
    configure(spark)
    run = new_run_folder(spark, "stream-stockouts")
    return run_stockout_alerts(
        spark, read_landed_stream(spark, folder, "inventories"), TableStore(spark, run), f"{run}/checkpoint"
    )


# Expected-result SQL (DuckDB dialect) over clean snapshots given as ``clean_snapshots``.
STOCKOUT_ALERTS_SQL = """
SELECT warehouse_id, product_id, snapshot_date, prev_d AS previous_snapshot_date
FROM (SELECT *, lag(snapshot_date) OVER w AS prev_d, lag(quantity_available) OVER w AS prev_q
      FROM clean_snapshots WINDOW w AS (PARTITION BY warehouse_id, product_id ORDER BY snapshot_date))
WHERE quantity_available = 0 AND (prev_d IS NULL OR prev_q IS NULL OR prev_q <> 0)
"""
