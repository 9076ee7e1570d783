"""Delivery performance analytics over silver shipments and the supplier mart."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans.layer_jobs import lazy_gold, lazy_silver
from shelfwise.plans.sales import store_attribute
from shelfwise.session import configure



def delivered():
    """A delivered shipment: on time or late."""
    return F.col("delivery_status").isin("ON_TIME", "LATE")

END_OF_QUARTER = date(2026, 3, 31)


def _ratio(num: str, den: str):
    return F.when(F.col(den) != 0, F.col(num).cast("double") / F.col(den).cast("double"))


def _zero_if_null(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


def overdue_in_transit(shipments: DataFrame, as_of: date) -> DataFrame:
    return shipments.where(
        (F.col("delivery_status") == "IN_TRANSIT") & (F.col("expected_delivery_date") < F.lit(as_of))
    ).select(
        "shipment_id",
        "warehouse_id",
        "store_id",
        "carrier",
        "expected_delivery_date",
        F.datediff(F.lit(as_of), F.col("expected_delivery_date")).cast("int").alias("days_overdue"),
    )


def supplier_on_time(performance: DataFrame) -> DataFrame:
    agg = performance.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count(F.when(F.col("is_on_time_flag") == 1, 1)).alias("on_time"),
        F.count(F.when(F.col("is_late_flag") == 1, 1)).alias("late"),
    )
    agg = agg.withColumn("in_transit", F.col("shipments") - F.col("on_time") - F.col("late"))
    return agg.withColumn("_delivered", F.col("on_time") + F.col("late")).select(
        "supplier_id", "shipments", "on_time", "late", "in_transit", _ratio("on_time", "_delivered").alias("on_time_rate")
    )


def warehouse_delays(shipments: DataFrame) -> DataFrame:
    agg = shipments.groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count(F.when(F.col("delivery_status") != "IN_TRANSIT", 1)).alias("delivered"),
        F.count(F.when(F.col("delivery_status") == "LATE", 1)).alias("late"),
        F.avg(F.col("delivery_delay_days").cast("double")).alias("avg_delay_days"),
    )
    return agg.select(
        "warehouse_id", "shipments", "delivered", "late", _ratio("late", "delivered").alias("late_share"), "avg_delay_days"
    )


def carrier_on_time(shipments: DataFrame) -> DataFrame:
    agg = shipments.groupBy("carrier").agg(
        F.count(F.when(delivered(), 1)).alias("delivered"),
        F.count(F.when(F.col("delivery_status") == "ON_TIME", 1)).alias("on_time"),
        F.count(F.when(F.col("delivery_status") == "LATE", 1)).alias("late"),
        F.avg(F.col("delivery_delay_days").cast("double")).alias("avg_delay_days"),
    )
    return agg.select(
        "carrier", "delivered", "on_time", "late", _ratio("on_time", "delivered").alias("on_time_rate"), "avg_delay_days"
    )


def supplier_scorecard(suppliers: DataFrame, products: DataFrame, performance: DataFrame) -> DataFrame:
    ids = suppliers.where(F.col("supplier_id").isNotNull()).select("supplier_id").distinct()
    catalogue = products.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("products"))
    perf = performance.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count(F.when(F.col("is_late_flag") == 1, 1)).alias("late"),
        F.count(F.when(F.col("is_on_time_flag") == 1, 1)).alias("on_time"),
        F.avg(F.col("delivery_delay_days").cast("double")).alias("avg_delay_days"),
    )
    j = ids.join(catalogue, "supplier_id", "left").join(perf, "supplier_id", "left")
    return j.select(
        "supplier_id", *[_zero_if_null(c) for c in ("products", "shipments", "late", "on_time")], "avg_delay_days"
    )


def lane_performance(shipments: DataFrame, stores: DataFrame) -> DataFrame:
    state = store_attribute(stores, "state", "store_state")
    s = shipments.alias("s").join(state.alias("t"), F.col("s.store_id") == F.col("t.store_id"), "left")
    agg = s.groupBy(F.col("s.warehouse_id").alias("warehouse_id"), F.col("t.store_state").alias("store_state"), F.col("s.carrier").alias("carrier")).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count(F.when(delivered(), 1)).alias("delivered"),
        F.count(F.when(F.col("delivery_status") == "LATE", 1)).alias("late"),
    )
    rate = F.when(
        F.col("delivered") != 0, (F.col("delivered") - F.col("late")).cast("double") / F.col("delivered").cast("double")
    )
    return agg.select("warehouse_id", "store_state", "carrier", "shipments", "delivered", "late", rate.alias("on_time_rate"))


def weekly_late_share(shipments: DataFrame) -> DataFrame:
    """Late share and mean delay per carrier and shipment week (Monday start),
    over delivered shipments, to show whether lateness is trending."""
    delivered_rows = shipments.where(delivered() & F.col("shipment_date").isNotNull())
    agg = delivered_rows.groupBy(
        "carrier", F.date_trunc("week", F.col("shipment_date")).cast("date").alias("week_start")
    ).agg(
        F.count(F.lit(1)).alias("delivered"),
        F.count(F.when(F.col("delivery_status") == "LATE", 1)).alias("late"),
        F.avg(F.col("delivery_delay_days").cast("double")).alias("avg_delay_days"),
    )
    return agg.select(
        "carrier", "week_start", "delivered", "late", _ratio("late", "delivered").alias("late_share"), "avg_delay_days"
    )


# -- jobs over a folder of landed tables


def _silver(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    configure(spark)
    return lazy_silver(spark, folder)


def overdue_in_transit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Shipments still in transit past their expected day at quarter end."""
    return overdue_in_transit(_silver(spark, folder)["silver_shipments"], END_OF_QUARTER)


def supplier_on_time_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    """On-time rate per supplier over delivered shipments."""
    return supplier_on_time(lazy_gold(_silver(spark, folder))["gold_supplier_performance"])


def warehouse_delay_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Late share and mean delay per shipping warehouse."""
    return warehouse_delays(_silver(spark, folder)["silver_shipments"])


def carrier_on_time_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    """On-time rate and mean delay per carrier."""
    return carrier_on_time(_silver(spark, folder)["silver_shipments"])


def supplier_scorecard_job(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue size and delivery record per supplier."""
    s = _silver(spark, folder)
    return supplier_scorecard(s["silver_suppliers"], s["silver_products"], lazy_gold(s)["gold_supplier_performance"])


def carrier_weekly_late_share_job(spark: SparkSession, folder: str) -> DataFrame:
    """Late share and mean delay per carrier and shipment week."""
    return weekly_late_share(_silver(spark, folder)["silver_shipments"])


def carrier_lane_performance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery performance per warehouse, destination state and carrier."""
    s = _silver(spark, folder)
    return lane_performance(s["silver_shipments"], s["silver_store_locations"])


# Expected-result SQL (DuckDB dialect) over the silver models and marts.
OVERDUE_IN_TRANSIT_SQL = """
SELECT shipment_id, warehouse_id, store_id, carrier, expected_delivery_date,
       CAST(date_diff('day', expected_delivery_date, DATE '2026-03-31') AS INTEGER) AS days_overdue
FROM silver_shipments
WHERE delivery_status = 'IN_TRANSIT' AND expected_delivery_date < DATE '2026-03-31'
"""

SUPPLIER_ON_TIME_RATE_SQL = """
SELECT supplier_id, count(*) AS shipments, count(*) FILTER (WHERE is_on_time_flag = 1) AS on_time,
       count(*) FILTER (WHERE is_late_flag = 1) AS late,
       count(*) - count(*) FILTER (WHERE is_on_time_flag = 1) - count(*) FILTER (WHERE is_late_flag = 1) AS in_transit,
       CASE WHEN count(*) FILTER (WHERE is_on_time_flag = 1 OR is_late_flag = 1) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE is_on_time_flag = 1) AS DOUBLE)
                 / count(*) FILTER (WHERE is_on_time_flag = 1 OR is_late_flag = 1) END AS on_time_rate
FROM gold_supplier_performance GROUP BY supplier_id
"""

WAREHOUSE_DELAY_SUMMARY_SQL = """
SELECT warehouse_id, count(*) AS shipments,
       count(*) FILTER (WHERE delivery_status <> 'IN_TRANSIT') AS delivered,
       count(*) FILTER (WHERE delivery_status = 'LATE') AS late,
       CASE WHEN count(*) FILTER (WHERE delivery_status <> 'IN_TRANSIT') = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE delivery_status = 'LATE') AS DOUBLE)
                 / count(*) FILTER (WHERE delivery_status <> 'IN_TRANSIT') END AS late_share,
       avg(CAST(delivery_delay_days AS DOUBLE)) AS avg_delay_days
FROM silver_shipments GROUP BY warehouse_id
"""

CARRIER_ON_TIME_RATE_SQL = """
SELECT carrier, count(*) FILTER (WHERE delivery_status IN ('ON_TIME', 'LATE')) AS delivered,
       count(*) FILTER (WHERE delivery_status = 'ON_TIME') AS on_time,
       count(*) FILTER (WHERE delivery_status = 'LATE') AS late,
       CASE WHEN count(*) FILTER (WHERE delivery_status IN ('ON_TIME', 'LATE')) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE delivery_status = 'ON_TIME') AS DOUBLE)
                 / count(*) FILTER (WHERE delivery_status IN ('ON_TIME', 'LATE')) END AS on_time_rate,
       avg(CAST(delivery_delay_days AS DOUBLE)) AS avg_delay_days
FROM silver_shipments GROUP BY carrier
"""

SUPPLIER_SCORECARD_SQL = """
WITH ids AS (SELECT DISTINCT supplier_id FROM silver_suppliers WHERE supplier_id IS NOT NULL)
SELECT ids.supplier_id,
       (SELECT count(*) FROM silver_products p WHERE p.supplier_id = ids.supplier_id) AS products,
       (SELECT count(*) FROM gold_supplier_performance g WHERE g.supplier_id = ids.supplier_id) AS shipments,
       (SELECT count(*) FROM gold_supplier_performance g WHERE g.supplier_id = ids.supplier_id AND is_late_flag = 1) AS late,
       (SELECT count(*) FROM gold_supplier_performance g WHERE g.supplier_id = ids.supplier_id AND is_on_time_flag = 1) AS on_time,
       (SELECT avg(CAST(delivery_delay_days AS DOUBLE)) FROM gold_supplier_performance g
        WHERE g.supplier_id = ids.supplier_id) AS avg_delay_days
FROM ids
"""

CARRIER_LANE_PERFORMANCE_SQL = """
WITH st AS (SELECT store_id, max(state) AS store_state FROM silver_store_locations GROUP BY store_id)
SELECT s.warehouse_id, st.store_state, s.carrier, count(*) AS shipments,
       count(*) FILTER (WHERE s.delivery_status IN ('ON_TIME', 'LATE')) AS delivered,
       count(*) FILTER (WHERE s.delivery_status = 'LATE') AS late,
       CASE WHEN count(*) FILTER (WHERE s.delivery_status IN ('ON_TIME', 'LATE')) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE s.delivery_status IN ('ON_TIME', 'LATE'))
                      - count(*) FILTER (WHERE s.delivery_status = 'LATE') AS DOUBLE)
                 / count(*) FILTER (WHERE s.delivery_status IN ('ON_TIME', 'LATE')) END AS on_time_rate
FROM silver_shipments s LEFT JOIN st ON s.store_id = st.store_id
GROUP BY 1, 2, 3
"""

CARRIER_WEEKLY_LATE_SHARE_SQL = """
SELECT carrier, CAST(date_trunc('week', shipment_date) AS DATE) AS week_start, count(*) AS delivered,
       count(*) FILTER (WHERE delivery_status = 'LATE') AS late,
       CAST(count(*) FILTER (WHERE delivery_status = 'LATE') AS DOUBLE) / count(*) AS late_share,
       avg(CAST(delivery_delay_days AS DOUBLE)) AS avg_delay_days
FROM silver_shipments
WHERE delivery_status IN ('ON_TIME', 'LATE') AND shipment_date IS NOT NULL
GROUP BY 1, 2
"""
