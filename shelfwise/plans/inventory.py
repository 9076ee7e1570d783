"""Inventory analytics over cleaned snapshots.

Clean snapshots clean ids first and then keep one current row per
(warehouse, product, snapshot date), so a recount landed later replaces the
earlier count. Per-pair windows only span a pair's own snapshots (weekly), so
they stay small however many rows the table holds.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.labels import stock_status
from shelfwise.functions.text import clean_id
from shelfwise.operators.dedup import latest_per_key
from shelfwise.operators.ordered import asof_join, runs, validity_intervals
from shelfwise.plans.layer_jobs import lazy_gold, lazy_silver
from shelfwise.plans.pricing import price_history
from shelfwise.session import configure
from shelfwise.sources.landed import read_landed

PAIR = ("warehouse_id", "product_id")


def clean_snapshots(inventories: DataFrame) -> DataFrame:
    """One current row per cleaned (warehouse, product, snapshot date)."""
    cleaned = inventories.select(
        clean_id("warehouse_id").alias("warehouse_id"),
        clean_id("product_id").alias("product_id"),
        F.col("snapshot_date"),
        F.col("quantity_available"),
        F.col("reorder_threshold"),
        F.col("source_file"),
        F.col("ingestion_timestamp"),
    ).where(F.col("warehouse_id").isNotNull() & F.col("product_id").isNotNull() & F.col("snapshot_date").isNotNull())
    order = [
        F.col("ingestion_timestamp").desc_nulls_last(),
        F.col("source_file").desc_nulls_last(),
        F.col("quantity_available").desc_nulls_last(),
        F.col("reorder_threshold").desc_nulls_last(),
    ]
    kept = latest_per_key(cleaned, [*PAIR, "snapshot_date"], order)
    return kept.select(
        *PAIR,
        "snapshot_date",
        "quantity_available",
        "reorder_threshold",
        stock_status("quantity_available", "reorder_threshold").alias("stock_status"),
    )


def change_between_snapshots(snapshots: DataFrame) -> DataFrame:
    w = Window.partitionBy(*PAIR).orderBy("snapshot_date")
    prev = snapshots.select(
        *PAIR,
        "snapshot_date",
        "quantity_available",
        F.lag("snapshot_date").over(w).alias("previous_snapshot_date"),
        F.lag("quantity_available").over(w).alias("previous_quantity"),
    )
    return prev.withColumn("change", F.col("quantity_available") - F.col("previous_quantity"))


def stockout_streaks(snapshots: DataFrame) -> DataFrame:
    r = runs(snapshots, PAIR, "snapshot_date", F.col("quantity_available") == 0)
    return r.select(
        *PAIR,
        F.col("run_start").alias("streak_start"),
        F.col("run_end").alias("streak_end"),
        F.col("run_length").cast("bigint").alias("snapshots"),
    )


def units_on_day(snapshots: DataFrame, day: date) -> DataFrame:
    """Units per product summed over warehouses on one snapshot day."""
    return (
        snapshots.where(F.col("snapshot_date") == F.lit(day))
        .groupBy("product_id")
        .agg(F.sum("quantity_available").alias("units_on_hand"))
    )


def days_of_cover(snapshots: DataFrame, sales: DataFrame, day: date, window_start: date, window_days: int) -> DataFrame:
    on_hand = units_on_day(snapshots, day)
    sold = (
        sales.where(F.col("transaction_date").between(F.lit(window_start), F.lit(day)))
        .groupBy("product_id")
        .agg(F.sum("quantity_sold").alias("_units"))
    )
    j = on_hand.join(sold, "product_id", "left")
    rate = (F.coalesce(F.col("_units"), F.lit(0)).cast("double") / F.lit(float(window_days))).alias("avg_daily_units")
    out = j.select("product_id", F.col("units_on_hand").cast("bigint").alias("units_on_hand"), rate)
    return out.withColumn(
        "days_of_cover",
        F.when(F.col("avg_daily_units") != 0, F.col("units_on_hand").cast("double") / F.col("avg_daily_units")),
    )


def slow_moving(snapshots: DataFrame, sales: DataFrame, day: date, quiet_from: date, quiet_to: date) -> DataFrame:
    on_hand = units_on_day(snapshots, day).where(F.col("units_on_hand") > 0)
    sold = sales.where(F.col("quantity_sold") > 0).groupBy("product_id").agg(
        F.max("transaction_date").alias("last_sale_date"),
        F.count(F.when(F.col("transaction_date").between(F.lit(quiet_from), F.lit(quiet_to)), 1)).alias("_quiet"),
    )
    j = on_hand.join(sold, "product_id", "left")
    return j.where(F.coalesce(F.col("_quiet"), F.lit(0)) == 0).select(
        "product_id", F.col("units_on_hand").cast("bigint").alias("units_on_hand"), "last_sale_date"
    )


def shipment_stock_asof(shipments: DataFrame, snapshots: DataFrame) -> DataFrame:
    snaps = validity_intervals(
        snapshots.select(*PAIR, "snapshot_date", "quantity_available"), PAIR, "snapshot_date"
    )
    j = asof_join(
        shipments.select("shipment_id", *PAIR, "shipment_date"), snaps, PAIR, "shipment_date", "snapshot_date"
    )
    return j.select(
        F.col("_l.shipment_id").alias("shipment_id"),
        F.col("_l.warehouse_id").alias("warehouse_id"),
        F.col("_l.product_id").alias("product_id"),
        F.col("_l.shipment_date").alias("shipment_date"),
        F.col("_r.snapshot_date").alias("stock_snapshot_date"),
        F.col("_r.quantity_available").alias("stock_on_hand"),
    )


def stockout_rate(stockouts: DataFrame) -> DataFrame:
    agg = stockouts.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.count(F.when(F.col("stock_status") == "OUT_OF_STOCK", 1)).alias("out_of_stock_snapshots"),
    )
    return agg.withColumn(
        "stockout_rate", F.col("out_of_stock_snapshots").cast("double") / F.col("snapshots").cast("double")
    )


def stock_value(snapshots: DataFrame, history: DataFrame) -> DataFrame:
    """Units on hand and their value at each product's current catalogue
    price, per warehouse and snapshot day.

    The current price is the open version of the price history (one per
    product), so the lookup cannot repeat a snapshot.
    """
    current = history.where(F.col("is_current")).select("product_id", F.col("unit_price").alias("_price"))
    j = snapshots.join(current, "product_id", "left")
    return j.groupBy("warehouse_id", "snapshot_date").agg(
        F.sum("quantity_available").cast("bigint").alias("units_on_hand"),
        F.sum(F.col("quantity_available") * F.col("_price")).cast("decimal(25,2)").alias("stock_value"),
        F.count(F.when(F.col("_price").isNull(), 1)).alias("unpriced_snapshots"),
    )


# -- jobs over a folder of landed tables

LAST_SNAPSHOT = date(2026, 3, 30)


def _snapshots(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return clean_snapshots(read_landed(spark, folder, "inventories"))


def clean_inventory_snapshots_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current row per cleaned warehouse, product and snapshot day."""
    return _snapshots(spark, folder)


def inventory_change_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stock change of each pair since its previous snapshot."""
    return change_between_snapshots(_snapshots(spark, folder))


def stockout_streaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive out-of-stock snapshots per pair."""
    return stockout_streaks(_snapshots(spark, folder))


def days_of_cover_job(spark: SparkSession, folder: str) -> DataFrame:
    """Days the last snapshot's stock lasts at the trailing 28-day sales rate."""
    sales = lazy_silver(spark, folder)["silver_sales"]
    return days_of_cover(_snapshots(spark, folder), sales, LAST_SNAPSHOT, date(2026, 3, 3), 28)


def slow_moving_stock_job(spark: SparkSession, folder: str) -> DataFrame:
    """Products with stock on the last snapshot and no sale in March 2026."""
    sales = lazy_silver(spark, folder)["silver_sales"]
    return slow_moving(_snapshots(spark, folder), sales, LAST_SNAPSHOT, date(2026, 3, 1), date(2026, 3, 31))


def shipment_stock_asof_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stock of each shipment's product and warehouse as of its shipment day."""
    shipments = lazy_silver(spark, folder)["silver_shipments"]
    return shipment_stock_asof(shipments, _snapshots(spark, folder))


def warehouse_stock_value_job(spark: SparkSession, folder: str) -> DataFrame:
    """Units on hand and their value at current catalogue prices, per
    warehouse and snapshot day."""
    return stock_value(_snapshots(spark, folder), price_history(read_landed(spark, folder, "products")))


def product_stockout_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each product's snapshots that are out of stock."""
    configure(spark)
    return stockout_rate(lazy_gold(lazy_silver(spark, folder))["gold_product_stockouts"])


# Expected-result SQL (DuckDB dialect) over the landed tables registered as views.
CLEAN_SNAPSHOTS_SQL = """
SELECT warehouse_id, product_id, snapshot_date, quantity_available, reorder_threshold,
       CASE WHEN quantity_available = 0 THEN 'OUT_OF_STOCK'
            WHEN quantity_available <= reorder_threshold THEN 'LOW_STOCK' ELSE 'HEALTHY' END AS stock_status
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY warehouse_id, product_id, snapshot_date
           ORDER BY ingestion_timestamp DESC NULLS LAST, source_file DESC NULLS LAST,
                    quantity_available DESC NULLS LAST, reorder_threshold DESC NULLS LAST) AS rn
  FROM (SELECT upper(trim(warehouse_id)) AS warehouse_id, upper(trim(product_id)) AS product_id, snapshot_date,
               quantity_available, reorder_threshold, source_file, ingestion_timestamp FROM inventories) c
  WHERE warehouse_id IS NOT NULL AND product_id IS NOT NULL AND snapshot_date IS NOT NULL)
WHERE rn = 1
"""

INVENTORY_CHANGE_SQL = """
SELECT warehouse_id, product_id, snapshot_date, quantity_available,
       lag(snapshot_date) OVER w AS previous_snapshot_date,
       lag(quantity_available) OVER w AS previous_quantity,
       quantity_available - lag(quantity_available) OVER w AS change
FROM clean_snapshots
WINDOW w AS (PARTITION BY warehouse_id, product_id ORDER BY snapshot_date)
"""

STOCKOUT_STREAKS_SQL = """
WITH m AS (SELECT *, coalesce(quantity_available = 0, false) AS z FROM clean_snapshots),
s AS (SELECT *, CASE WHEN z AND NOT coalesce(lag(z) OVER w, false) THEN 1 ELSE 0 END AS start
      FROM m WINDOW w AS (PARTITION BY warehouse_id, product_id ORDER BY snapshot_date)),
g AS (SELECT *, sum(start) OVER (PARTITION BY warehouse_id, product_id ORDER BY snapshot_date
                                 ROWS UNBOUNDED PRECEDING) AS grp FROM s)
SELECT warehouse_id, product_id, min(snapshot_date) AS streak_start, max(snapshot_date) AS streak_end,
       count(*) AS snapshots
FROM g WHERE z GROUP BY warehouse_id, product_id, grp
"""

_ON_HAND_SQL = """
SELECT product_id, sum(quantity_available) AS units_on_hand
FROM clean_snapshots WHERE snapshot_date = DATE '2026-03-30' GROUP BY product_id
"""

DAYS_OF_COVER_SQL = f"""
WITH oh AS ({_ON_HAND_SQL}),
sold AS (SELECT product_id, sum(quantity_sold) AS u FROM silver_sales
         WHERE transaction_date BETWEEN DATE '2026-03-03' AND DATE '2026-03-30' GROUP BY product_id)
SELECT oh.product_id, CAST(oh.units_on_hand AS BIGINT) AS units_on_hand,
       CAST(coalesce(sold.u, 0) AS DOUBLE) / 28 AS avg_daily_units,
       CASE WHEN oh.units_on_hand IS NULL OR coalesce(sold.u, 0) = 0 THEN NULL
            ELSE oh.units_on_hand / (CAST(coalesce(sold.u, 0) AS DOUBLE) / 28) END AS days_of_cover
FROM oh LEFT JOIN sold ON oh.product_id = sold.product_id
"""

SLOW_MOVING_SQL = f"""
WITH oh AS ({_ON_HAND_SQL})
SELECT oh.product_id, CAST(oh.units_on_hand AS BIGINT) AS units_on_hand,
       (SELECT max(s.transaction_date) FROM silver_sales s
        WHERE s.product_id = oh.product_id AND s.quantity_sold > 0) AS last_sale_date
FROM oh
WHERE oh.units_on_hand > 0 AND NOT EXISTS (
  SELECT 1 FROM silver_sales s WHERE s.product_id = oh.product_id AND s.quantity_sold > 0
     AND s.transaction_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31')
"""

SHIPMENT_STOCK_ASOF_SQL = """
WITH a AS (
  SELECT s.shipment_id, s.warehouse_id, s.product_id, s.shipment_date,
         (SELECT max(c.snapshot_date) FROM clean_snapshots c
          WHERE c.warehouse_id = s.warehouse_id AND c.product_id = s.product_id
            AND c.snapshot_date <= s.shipment_date) AS d
  FROM silver_shipments s)
SELECT a.shipment_id, a.warehouse_id, a.product_id, a.shipment_date, a.d AS stock_snapshot_date,
       c.quantity_available AS stock_on_hand
FROM a LEFT JOIN clean_snapshots c
  ON c.warehouse_id = a.warehouse_id AND c.product_id = a.product_id AND c.snapshot_date = a.d
"""

PRODUCT_STOCKOUT_RATE_SQL = """
SELECT product_id, count(*) AS snapshots,
       count(*) FILTER (WHERE stock_status = 'OUT_OF_STOCK') AS out_of_stock_snapshots,
       CAST(count(*) FILTER (WHERE stock_status = 'OUT_OF_STOCK') AS DOUBLE) / count(*) AS stockout_rate
FROM gold_product_stockouts GROUP BY product_id
"""

WAREHOUSE_STOCK_VALUE_SQL = """
WITH cur AS (SELECT product_id, unit_price FROM product_price_history WHERE is_current)
SELECT c.warehouse_id, c.snapshot_date, CAST(sum(c.quantity_available) AS BIGINT) AS units_on_hand,
       CAST(sum(c.quantity_available * cur.unit_price) AS DECIMAL(25,2)) AS stock_value,
       count(*) FILTER (WHERE cur.unit_price IS NULL) AS unpriced_snapshots
FROM clean_snapshots c LEFT JOIN cur ON c.product_id = cur.product_id
GROUP BY 1, 2
"""
