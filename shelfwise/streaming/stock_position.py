"""Present stock of every warehouse, from its last count and what it shipped since.

Counts and shipments arrive as two streams. Each keeps its current rows in a
stored table: the latest count per warehouse and product, and the last word on
every shipment. Positions follow from these two, so neither the order nor the
grouping in which rows arrive matters, and a recount or a shipment sent again
corrects a stored position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.labels import stock_status
from shelfwise.plans.silver import week_of
from shelfwise.session import configure, new_run_folder
from shelfwise.sources.landed import read_landed_stream
from shelfwise.sources.store import TableStore
from shelfwise.streaming.merge import merge_greatest
from shelfwise.streaming.shipment_status import rank_order, state_rows
from shelfwise.streaming.stockout_alerts import PAIR, snapshot_order, snapshot_rows


def positions(counts: DataFrame, shipments: DataFrame) -> DataFrame:
    """Estimated units per warehouse and product; a count precedes its own day's shipments."""
    daily = shipments.groupBy(*PAIR, "shipment_date").agg(F.sum("quantity_shipped").alias("_units"))
    counted = counts.select(
        *PAIR, F.col("snapshot_date").alias("counted_on"), F.col("quantity_available").alias("counted_units"), "reorder_threshold"
    )
    since = (
        daily.join(counted.select(*PAIR, "counted_on"), PAIR)
        .where("shipment_date >= counted_on")
        .groupBy(*PAIR)
        .agg(F.sum("_units").alias("_since"))
    )
    estimate = F.col("counted_units") - F.col("shipped_since")
    on_hand = F.when(estimate < 0, 0).otherwise(estimate)
    return (
        counted.join(since, PAIR, "left")
        .withColumn("shipped_since", F.coalesce("_since", F.lit(0)).cast("bigint"))
        .select(*PAIR, "counted_on", "counted_units", "shipped_since", estimate.alias("estimated_units"),
                stock_status(on_hand, "reorder_threshold").alias("stock_status"))
    )


def run_stock_position(
    spark: SparkSession, inventories: DataFrame, shipments: DataFrame, store: TableStore, checkpoint: str
) -> DataFrame:
    """Take in what both streams have new and return the stored positions."""
    changed = []

    def fold_counts(batch: DataFrame, batch_id: int) -> None:
        latest = [F.col("snapshot_date").desc(), *snapshot_order()]
        merge_greatest(store, "last_counts", snapshot_rows(batch), PAIR, latest, "snapshot_date")
        changed.append("last_counts")

    def fold_shipments(batch: DataFrame, batch_id: int) -> None:
        merge_greatest(store, "sent_shipments", state_rows(batch), ["shipment_id"], rank_order(), week_of("shipment_date"))
        changed.append("sent_shipments")

    for name, stream, fold in (("counts", inventories, fold_counts), ("shipments", shipments, fold_shipments)):
        query = stream.writeStream.foreachBatch(fold).option("checkpointLocation", f"{checkpoint}/{name}")
        query.trigger(availableNow=True).start().awaitTermination()
    stored = store.read("stream", "stock_position")
    if stored is not None and not changed:
        return stored
    counts, sent = store.read("stream", "last_counts"), store.read("stream", "sent_shipments")
    # A feed may have brought nothing yet.
    none = spark.createDataFrame([], "warehouse_id string, product_id string, snapshot_date date, quantity_available bigint, "
                                     "reorder_threshold bigint, shipment_date date, quantity_shipped bigint")
    return store.write(positions(none if counts is None else counts, none if sent is None else sent), "stream", "stock_position")


def live_stock_position(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated stock between weekly counts, from the inventory and shipment feeds."""
    configure(spark)
    run = new_run_folder(spark, "stream-stock")
    feeds = [read_landed_stream(spark, folder, name) for name in ("inventories", "shipments")]
    return run_stock_position(spark, *feeds, TableStore(spark, run), f"{run}/checkpoint")


# Expected-result SQL (DuckDB dialect) over clean snapshots and current shipments.
STOCK_POSITION_SQL = """
WITH c AS (SELECT * FROM clean_snapshots
           QUALIFY row_number() OVER (PARTITION BY warehouse_id, product_id ORDER BY snapshot_date DESC) = 1),
p AS (SELECT c.warehouse_id, c.product_id, c.snapshot_date AS counted_on, c.quantity_available AS counted_units,
             CAST(coalesce(sum(s.quantity_shipped), 0) AS BIGINT) AS shipped_since, c.reorder_threshold AS threshold
      FROM c LEFT JOIN current_shipments s ON s.warehouse_id = c.warehouse_id AND s.product_id = c.product_id
           AND s.shipment_date >= c.snapshot_date GROUP BY ALL)
SELECT warehouse_id, product_id, counted_on, counted_units, shipped_since, counted_units - shipped_since AS estimated_units,
       CASE WHEN counted_units - shipped_since <= 0 THEN 'OUT_OF_STOCK'
            WHEN counted_units - shipped_since <= threshold THEN 'LOW_STOCK' ELSE 'HEALTHY' END AS stock_status
FROM p
"""
