"""Supplier records by who supplied a product when it was shipped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.text import clean_id
from shelfwise.operators.ordered import asof_join
from shelfwise.plans.layer_jobs import lazy_silver
from shelfwise.plans.pricing import catalogue_deliveries
from shelfwise.session import configure
from shelfwise.sources.landed import read_landed


def supplied_products(products: DataFrame) -> DataFrame:
    """Who supplied each product from ``since`` to ``until`` (NULL: to this day), and who does ``now``.

    A product's first supplier also counts for the time before its first
    catalogue. The window spans one product's catalogue deliveries.
    """
    rows = catalogue_deliveries(products.withColumn("supplier_id", clean_id("supplier_id")))
    in_time = Window.partitionBy("product_id").orderBy("ingestion_timestamp")
    first = F.row_number().over(in_time) == 1
    return rows.select(
        "product_id",
        F.col("supplier_id").alias("then"),
        F.last("supplier_id").over(in_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("now"),
        F.when(first, F.lit("0001-01-01").cast("timestamp")).otherwise(F.col("ingestion_timestamp")).alias("since"),
        F.lead("ingestion_timestamp").over(in_time).alias("until"),
    )


def record_when_sent(shipments: DataFrame, supplied: DataFrame) -> DataFrame:
    """Deliveries per supplier at the time, and those that today's catalogue credits to another one.

    Shipments are counted per pair of suppliers first, so a supplier with a
    large share of them is no hot key.
    """
    sent = shipments.where(F.col("shipment_date").isNotNull()).select(
        "product_id", "delivery_status", F.date_add("shipment_date", 1).cast("timestamp").alias("day_end")
    )
    found = asof_join(sent, supplied, ["product_id"], "day_end", "since", until="until", inclusive=False)
    pairs = found.where(F.col("_r.product_id").isNotNull()).groupBy("_r.then", "_r.now").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(F.col("delivery_status") == "ON_TIME").alias("on_time"),
        F.count_if(F.col("delivery_status") == "LATE").alias("late"),
    )
    moved = F.when(F.col("then").eqNullSafe(F.col("now")), 0).otherwise(F.col("shipments"))
    none = F.lit(0)
    # Each pair counts once for either supplier.
    sides = F.array(
        F.struct(F.col("then").alias("supplier_id"), F.col("shipments").alias("shipments"), F.col("on_time").alias("on_time"),
                 F.col("late").alias("late"), none.cast("bigint").alias("wrongly_credited"), moved.alias("wrongly_missing")),
        F.struct(F.col("now").alias("supplier_id"), none.cast("bigint").alias("shipments"), none.cast("bigint").alias("on_time"),
                 none.cast("bigint").alias("late"), moved.alias("wrongly_credited"), none.cast("bigint").alias("wrongly_missing")),
    )
    counts = ("shipments", "on_time", "late", "wrongly_credited", "wrongly_missing")
    suppliers = pairs.select(F.inline(sides)).groupBy("supplier_id").agg(*[F.sum(c).alias(c) for c in counts])
    rate = F.try_divide(F.col("on_time").cast("double"), (F.col("on_time") + F.col("late")).cast("double"))
    return suppliers.select("supplier_id", *counts[:3], rate.alias("on_time_rate"), *counts[3:])


def supplier_record_when_sent(spark: SparkSession, folder: str) -> DataFrame:
    """Each supplier's deliveries while it supplied the product, beside what a supplier switch moves to another one."""
    configure(spark)
    supplied = supplied_products(read_landed(spark, folder, "products"))
    return record_when_sent(lazy_silver(spark, folder)["silver_shipments"], supplied)


# Expected-result SQL (DuckDB dialect) over silver_shipments and the landed products.
SUPPLIER_RECORD_SQL = """
WITH p AS (
  SELECT upper(trim(product_id)) AS product_id, upper(trim(supplier_id)) AS supplier_id, ingestion_timestamp AS t,
         row_number() OVER (PARTITION BY upper(trim(product_id)), ingestion_timestamp ORDER BY source_file DESC NULLS LAST,
           product_name DESC NULLS LAST, category DESC NULLS LAST, brand DESC NULLS LAST,
           upper(trim(supplier_id)) DESC NULLS LAST, unit_price DESC NULLS LAST) AS rn
  FROM products WHERE product_id IS NOT NULL),
v AS (SELECT * FROM p WHERE rn = 1),
s AS (SELECT row_number() OVER () AS n, * FROM silver_shipments
      WHERE shipment_date IS NOT NULL AND product_id IN (SELECT product_id FROM v)),
r AS (SELECT s.n, s.delivery_status, v.supplier_id,
        row_number() OVER (PARTITION BY s.n ORDER BY v.t DESC) AS latest,
        row_number() OVER (PARTITION BY s.n ORDER BY v.t < CAST(s.shipment_date + 1 AS TIMESTAMP) DESC,
          CASE WHEN v.t < CAST(s.shipment_date + 1 AS TIMESTAMP) THEN -epoch_us(v.t) ELSE epoch_us(v.t) END) AS at_the_time
      FROM s JOIN v USING (product_id)),
b AS (SELECT a.delivery_status AS status, a.supplier_id AS sent_by, l.supplier_id AS now_by
      FROM r a JOIN r l ON a.n = l.n AND a.at_the_time = 1 AND l.latest = 1),
u AS (SELECT sent_by AS supplier_id, 1 AS shipments, status, 0 AS credited, (sent_by IS DISTINCT FROM now_by)::INT AS gone FROM b
      UNION ALL SELECT now_by, 0, NULL, (sent_by IS DISTINCT FROM now_by)::INT, 0 FROM b)
SELECT supplier_id, CAST(sum(shipments) AS BIGINT) AS shipments, count(*) FILTER (status = 'ON_TIME') AS on_time,
       count(*) FILTER (status = 'LATE') AS late,
       count(*) FILTER (status = 'ON_TIME') / nullif(count(*) FILTER (status IN ('ON_TIME', 'LATE')), 0)::DOUBLE AS on_time_rate,
       CAST(sum(credited) AS BIGINT) AS wrongly_credited, CAST(sum(gone) AS BIGINT) AS wrongly_missing
FROM u GROUP BY supplier_id
"""
