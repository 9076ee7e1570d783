"""Gold marts over the silver tables.

All joins are left outer equi-joins on cleaned ids (NULL never matches, several
matches repeat the fact row). No broadcast is forced: products and stores grow
with the data, so the planner's size check and adaptive execution choose
between broadcast and shuffle joins; skewed keys are split by AQE.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.labels import flag, replenishment_priority
from shelfwise.plans.silver import SILVER_SQL, with_relations_sql

GOLD_MODELS = (
    "gold_product_stockouts",
    "gold_supplier_performance",
    "gold_regional_demand",
    "gold_warehouse_efficiency",
)


def product_stockouts(inventories: DataFrame, products: DataFrame) -> DataFrame:
    """Every inventory snapshot with its product's attributes and a
    replenishment priority. ``product_id`` comes from the product side, so it
    is NULL for snapshots of unknown products."""
    i = inventories.alias("i")
    p = products.select("product_id", "product_name", "category", "brand", "price_segment").alias("p")
    j = i.join(p, F.col("i.product_id") == F.col("p.product_id"), "left")
    return j.select(
        F.col("i.inventory_pk"),
        F.col("i.snapshot_date"),
        F.col("p.product_id"),
        F.col("p.product_name"),
        F.col("p.category"),
        F.col("p.brand"),
        F.col("p.price_segment"),
        F.col("i.warehouse_id"),
        F.col("i.quantity_available"),
        F.col("i.reorder_threshold"),
        F.col("i.stock_status"),
        replenishment_priority(F.col("i.stock_status"), F.col("p.price_segment")).alias("replenishment_priority"),
    )


def supplier_performance(shipments: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Every shipment credited to its product's current supplier, with late and
    on-time flags. ``supplier_id`` is NULL when either lookup misses."""
    s = shipments.alias("s")
    p = products.select("product_id", "supplier_id", "product_name").alias("p")
    u = suppliers.select("supplier_id", "supplier_name", "category").alias("u")
    j = s.join(p, F.col("s.product_id") == F.col("p.product_id"), "left").join(
        u, F.col("p.supplier_id") == F.col("u.supplier_id"), "left"
    )
    return j.select(
        F.col("s.shipment_id"),
        F.col("s.shipment_date"),
        F.col("u.supplier_id"),
        F.col("u.supplier_name"),
        F.col("u.category").alias("supplier_category"),
        F.col("p.product_name"),
        F.col("s.carrier"),
        F.col("s.delivery_status"),
        F.col("s.delivery_delay_days"),
        flag(F.col("s.delivery_status") == "LATE").alias("is_late_flag"),
        flag(F.col("s.delivery_status") == "ON_TIME").alias("is_on_time_flag"),
    )


def regional_demand(sales: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Units and gross and net revenue by region, state, city, store name, day,
    product category and brand.

    Sales meet their store and product as they are and are summed once, first where the
    joins put them; a sum per store, product and day before that would be one more
    shuffle of nearly all sales. NULL keys are group values.
    """
    t = stores.select("store_id", "region", "state", "city", "store_name").alias("t")
    p = products.select("product_id", "category", "brand").alias("p")
    j = sales.alias("s").join(t, F.col("s.store_id") == F.col("t.store_id"), "left").join(
        p, F.col("s.product_id") == F.col("p.product_id"), "left"
    )
    return j.groupBy(
        F.col("t.region").alias("region"),
        F.col("t.state").alias("state"),
        F.col("t.city").alias("city"),
        F.col("t.store_name").alias("store_name"),
        F.col("s.transaction_date").alias("transaction_date"),
        F.col("p.category").alias("product_category"),
        F.col("p.brand").alias("brand"),
    ).agg(
        F.sum("s.quantity_sold").cast("bigint").alias("total_qty_sold"),
        F.sum("s.gross_sale_amount").cast("decimal(25,2)").alias("total_gross_revenue"),
        F.sum("s.net_sale_amount").cast("decimal(25,2)").alias("total_net_revenue"),
    )


def warehouse_efficiency(warehouses: DataFrame, inventories: DataFrame, others: DataFrame | None = None) -> DataFrame:
    """Per warehouse and snapshot day: distinct products, units on hand and mean
    reorder point, keeping warehouses without stock as one row (NULL day, 0,
    NULL, NULL).

    Inventory is aggregated per (warehouse, day) before the join, so the
    preserved warehouse side meets a few rows per warehouse instead of the
    whole fact table. Warehouse rows that are exact duplicates would each have
    repeated every inventory row, so the unit sum is scaled by their number;
    the distinct count and the mean are unaffected by repetition.

    With ``others``, this table's rows of days that ``inventories`` leaves out,
    a warehouse listed there counts as one with stock.
    """
    inv = inventories.groupBy("warehouse_id", "snapshot_date").agg(
        F.count_distinct("product_id").alias("products"),
        F.sum("quantity_available").alias("units"),
        F.sum("reorder_threshold").alias("threshold_sum"),
        F.count("reorder_threshold").alias("threshold_count"),
        F.lit(True).alias("stocked"),
    ).alias("i")
    w = warehouses.groupBy("warehouse_id", "city", "state").agg(F.count(F.lit(1)).alias("copies")).alias("w")
    j = w.join(inv, F.col("w.warehouse_id") == F.col("i.warehouse_id"), "left")
    if others is not None:
        elsewhere = others.select(F.col("warehouse_id").alias("elsewhere")).distinct()
        j = j.join(elsewhere, F.col("w.warehouse_id") == F.col("elsewhere"), "left")
        j = j.where(F.col("stocked") | F.col("elsewhere").isNull())
    return j.select(
        F.col("w.warehouse_id"),
        F.col("w.city"),
        F.col("w.state"),
        F.col("i.snapshot_date"),
        F.coalesce(F.col("i.products"), F.lit(0)).cast("bigint").alias("unique_products_stored"),
        (F.col("i.units") * F.col("w.copies")).cast("bigint").alias("total_units_on_hand"),
        F.try_divide(F.col("i.threshold_sum").cast("double"), F.col("i.threshold_count").cast("double")).alias("avg_reorder_point"),
    )


# Expected-result SQL (DuckDB dialect) for the marts, over the silver models given as
# common table expressions (see ``silver.with_silver_sql``).
PRODUCT_STOCKOUTS_SQL = """
SELECT i.inventory_pk, i.snapshot_date, p.product_id, p.product_name, p.category, p.brand, p.price_segment,
       i.warehouse_id, i.quantity_available, i.reorder_threshold, i.stock_status,
       CASE WHEN i.stock_status = 'OUT_OF_STOCK' AND p.price_segment = 'HIGH_VALUE' THEN 'CRITICAL'
            WHEN i.stock_status = 'OUT_OF_STOCK' THEN 'URGENT'
            WHEN i.stock_status = 'LOW_STOCK' THEN 'WARNING' ELSE 'STABLE' END AS replenishment_priority
FROM silver_inventories i LEFT JOIN silver_products p ON i.product_id = p.product_id
"""

SUPPLIER_PERFORMANCE_SQL = """
SELECT s.shipment_id, s.shipment_date, u.supplier_id, u.supplier_name, u.category AS supplier_category,
       p.product_name, s.carrier, s.delivery_status, s.delivery_delay_days,
       CAST(CASE WHEN s.delivery_status = 'LATE' THEN 1 ELSE 0 END AS INTEGER) AS is_late_flag,
       CAST(CASE WHEN s.delivery_status = 'ON_TIME' THEN 1 ELSE 0 END AS INTEGER) AS is_on_time_flag
FROM silver_shipments s
LEFT JOIN silver_products p ON s.product_id = p.product_id
LEFT JOIN silver_suppliers u ON p.supplier_id = u.supplier_id
"""

REGIONAL_DEMAND_SQL = """
SELECT t.region, t.state, t.city, t.store_name, s.transaction_date, p.category AS product_category, p.brand,
       CAST(sum(s.quantity_sold) AS BIGINT) AS total_qty_sold,
       CAST(sum(s.gross_sale_amount) AS DECIMAL(25,2)) AS total_gross_revenue,
       CAST(sum(s.net_sale_amount) AS DECIMAL(25,2)) AS total_net_revenue
FROM silver_sales s
LEFT JOIN silver_store_locations t ON s.store_id = t.store_id
LEFT JOIN silver_products p ON s.product_id = p.product_id
GROUP BY ALL
"""

WAREHOUSE_EFFICIENCY_SQL = """
SELECT w.warehouse_id, w.city, w.state, i.snapshot_date,
       count(DISTINCT i.product_id) AS unique_products_stored,
       CAST(sum(i.quantity_available) AS BIGINT) AS total_units_on_hand,
       sum(CAST(i.reorder_threshold AS DOUBLE)) / count(i.reorder_threshold) AS avg_reorder_point
FROM silver_warehouses w LEFT JOIN silver_inventories i ON w.warehouse_id = i.warehouse_id
GROUP BY ALL
"""

GOLD_SQL = {
    "gold_product_stockouts": PRODUCT_STOCKOUTS_SQL,
    "gold_supplier_performance": SUPPLIER_PERFORMANCE_SQL,
    "gold_regional_demand": REGIONAL_DEMAND_SQL,
    "gold_warehouse_efficiency": WAREHOUSE_EFFICIENCY_SQL,
}


def with_gold_sql(body: str) -> str:
    """Prefix a query with the silver models and the marts as common table
    expressions."""
    return with_relations_sql({**SILVER_SQL, **GOLD_SQL}, body)
