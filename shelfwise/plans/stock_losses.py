"""Stock that went missing between two counts of a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.operators.dedup import latest_per_key
from shelfwise.plans.inventory import PAIR, clean_snapshots
from shelfwise.session import configure
from shelfwise.sources.landed import read_landed
from shelfwise.streaming.shipment_status import rank_order, state_rows


def shipped_by_day(shipments: DataFrame) -> DataFrame:
    """Units that left each warehouse per product and day; a shipment sent again counts once."""
    current = latest_per_key(state_rows(shipments), ["shipment_id"], rank_order())
    return current.groupBy(*PAIR, "shipment_date").agg(F.sum("quantity_shipped").cast("bigint").alias("units"))


def missing_stock(snapshots: DataFrame, shipped: DataFrame) -> DataFrame:
    """Snapshots that count less than the one before minus what was shipped in between.

    Counts and daily shipments form one series per warehouse and product, a
    count before its own day's shipments, so a running total gives what left
    between two counts. A series has few rows a day, however many shipments.
    """
    counts = snapshots.select(*PAIR, F.col("snapshot_date").alias("day"), F.lit(0).alias("turn"), "quantity_available")
    sent = shipped.where(F.col("shipment_date").isNotNull()).select(
        *PAIR, F.col("shipment_date").alias("day"), F.lit(1).alias("turn"), "units"
    )
    series = Window.partitionBy(*PAIR).orderBy("day", "turn")
    total = F.coalesce(F.sum("units").over(series), F.lit(0))
    counted = counts.unionByName(sent, allowMissingColumns=True).withColumn("shipped", total).where("turn = 0")
    between = counted.select(
        *PAIR,
        F.col("day").alias("snapshot_date"),
        F.lag("day").over(series).alias("previous_snapshot_date"),
        F.lag("quantity_available").over(series).alias("previous_units"),
        (F.col("shipped") - F.lag("shipped").over(series)).alias("shipped_units"),
        F.col("quantity_available").alias("counted_units"),
    )
    missing = F.col("previous_units") - F.col("shipped_units") - F.col("counted_units")
    return between.withColumn("missing_units", missing).where("missing_units > 0")


def stock_shrinkage(spark: SparkSession, folder: str) -> DataFrame:
    """The least that went missing before each count, since deliveries into warehouses are not recorded."""
    configure(spark)
    snapshots = clean_snapshots(read_landed(spark, folder, "inventories"))
    return missing_stock(snapshots, shipped_by_day(read_landed(spark, folder, "shipments")))


# Expected-result SQL (DuckDB dialect): the current row of each shipment, and the
# losses over it and clean snapshots.
CURRENT_SHIPMENTS_SQL = """
SELECT * FROM (SELECT upper(trim(shipment_id)) AS shipment_id, upper(trim(warehouse_id)) AS warehouse_id,
    upper(trim(product_id)) AS product_id, quantity_shipped, shipment_date,
    row_number() OVER (PARTITION BY upper(trim(shipment_id)) ORDER BY ingestion_timestamp DESC NULLS LAST,
      source_file DESC NULLS LAST, upper(trim(warehouse_id)) DESC NULLS LAST, upper(trim(store_id)) DESC NULLS LAST,
      upper(trim(product_id)) DESC NULLS LAST, quantity_shipped DESC NULLS LAST, shipment_date DESC NULLS LAST) AS rn
  FROM shipments WHERE shipment_id IS NOT NULL) WHERE rn = 1
"""
STOCK_SHRINKAGE_SQL = """
WITH pairs AS (
  SELECT *, lag(snapshot_date) OVER w AS previous_snapshot_date, lag(quantity_available) OVER w AS previous_units
  FROM clean_snapshots WINDOW w AS (PARTITION BY warehouse_id, product_id ORDER BY snapshot_date)),
compared AS (
  SELECT p.warehouse_id, p.product_id, p.snapshot_date, p.previous_snapshot_date, p.previous_units,
         CAST(coalesce(sum(s.quantity_shipped), 0) AS BIGINT) AS shipped_units, p.quantity_available AS counted_units
  FROM pairs p LEFT JOIN current_shipments s ON s.warehouse_id = p.warehouse_id AND s.product_id = p.product_id
       AND s.shipment_date >= p.previous_snapshot_date AND s.shipment_date < p.snapshot_date
  GROUP BY ALL)
SELECT *, previous_units - shipped_units - counted_units AS missing_units
FROM compared WHERE previous_units - shipped_units - counted_units > 0
"""
