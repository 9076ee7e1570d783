"""Catalogue price history and the price each sale paid against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.text import clean_id
from shelfwise.operators.dedup import latest_per_key
from shelfwise.operators.ordered import asof_join
from shelfwise.plans.layer_jobs import lazy_silver, new_store
from shelfwise.session import configure
from shelfwise.sources.landed import read_landed


def catalogue_deliveries(products: DataFrame) -> DataFrame:
    """One row per clean product id and instant at which a catalogue with it landed."""
    cleaned = products.withColumn("product_id", clean_id("product_id")).where(F.col("product_id").isNotNull())
    others = [c for c in cleaned.columns if c not in ("product_id", "ingestion_timestamp", "source_file")]
    order = [F.col("source_file").desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in others]
    return latest_per_key(cleaned, ["product_id", "ingestion_timestamp"], order)


def price_history(products: DataFrame) -> DataFrame:
    """Versions of each product's price: consecutive catalogue deliveries with
    an equal price (NULL equal to NULL) form one version, valid from its first
    delivery until the next version's.

    Windows are per product and span only that product's deliveries.
    """
    per_delivery = catalogue_deliveries(products).select("product_id", "ingestion_timestamp", "unit_price")
    w = Window.partitionBy("product_id").orderBy("ingestion_timestamp")
    changed = ~F.lag("unit_price").over(w).eqNullSafe(F.col("unit_price")) | F.lag("ingestion_timestamp").over(w).isNull()
    marked = per_delivery.withColumn("_new", F.when(changed, 1).otherwise(0))
    marked = marked.withColumn("_version", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = marked.groupBy("product_id", "_version").agg(
        F.min("ingestion_timestamp").alias("valid_from"), F.first("unit_price").alias("unit_price")
    )
    wv = Window.partitionBy("product_id").orderBy("valid_from")
    out = versions.withColumn("valid_to", F.lead("valid_from").over(wv))
    return out.select(
        "product_id",
        F.col("unit_price").cast("decimal(12,2)").alias("unit_price"),
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def price_deviation(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Each dated sale against the catalogue price current at its (UTC) time."""
    s = sales.where(F.col("product_id").isNotNull() & F.col("transaction_at").isNotNull()).select(
        "transaction_id",
        "product_id",
        "transaction_at",
        "unit_price",
        # Wall-clock sale time read as UTC (the session runs in UTC).
        F.col("transaction_at").cast("timestamp").alias("_at"),
    )
    h = history.select("product_id", "valid_from", F.col("valid_to").alias("_valid_until"), F.col("unit_price").alias("catalog_price"))
    j = asof_join(s, h, ["product_id"], "_at", "valid_from")
    return j.select(
        F.col("_l.transaction_id").alias("transaction_id"),
        F.col("_l.product_id").alias("product_id"),
        F.col("_l.transaction_at").alias("transaction_at"),
        F.col("_l.unit_price").alias("unit_price"),
        F.col("_r.catalog_price").alias("catalog_price"),
        (F.col("_l.unit_price") - F.col("_r.catalog_price")).cast("decimal(13,2)").alias("price_gap"),
    )


def supplier_price_changes(history: DataFrame, products: DataFrame) -> DataFrame:
    """Catalogue price changes per supplier and month: every price version
    after a product's first is a change, credited to the product's supplier
    (the greatest non-NULL supplier among its silver rows) in the month the
    new price took effect. The per-product window spans only that product's
    versions."""
    w = Window.partitionBy("product_id").orderBy("valid_from")
    changes = history.select(
        "product_id",
        "valid_from",
        "unit_price",
        F.lag("unit_price").over(w).alias("_previous"),
        F.lag("valid_from").over(w).alias("_previous_from"),
    ).where(F.col("_previous_from").isNotNull())
    supplier = products.groupBy("product_id").agg(F.max("supplier_id").alias("supplier_id"))
    j = changes.join(supplier, "product_id", "left")
    relative = F.try_divide(
        (F.col("unit_price") - F.col("_previous")).cast("double"), F.col("_previous").cast("double")
    )
    return j.groupBy(
        "supplier_id", F.trunc(F.to_date("valid_from"), "month").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("price_changes"),
        F.count(F.when(F.col("unit_price") > F.col("_previous"), 1)).alias("increases"),
        F.count(F.when(F.col("unit_price") < F.col("_previous"), 1)).alias("decreases"),
        F.avg(relative).alias("mean_relative_change"),
    )


def supplier_price_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue price changes per supplier and month, with increases,
    decreases and the mean relative change."""
    configure(spark)
    history = price_history(read_landed(spark, folder, "products"))
    return supplier_price_changes(history, lazy_silver(spark, folder)["silver_products"])


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalogue price a product has had with its validity interval,
    stored as a history table partitioned by nothing and keyed by product and
    valid_from."""
    configure(spark)
    history = price_history(read_landed(spark, folder, "products"))
    return new_store(spark, "history").write(history, "history", "product_price_history")


def sales_price_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Sale unit price against the catalogue price current when sold."""
    configure(spark)
    history = price_history(read_landed(spark, folder, "products"))
    return price_deviation(lazy_silver(spark, folder)["silver_sales"], history)


# Expected-result SQL (DuckDB dialect) over the landed tables and silver models.
PRICE_HISTORY_SQL = """
WITH c AS (SELECT upper(trim(product_id)) AS pid, * EXCLUDE (product_id) FROM products
           WHERE upper(trim(product_id)) IS NOT NULL),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pid, ingestion_timestamp
                     ORDER BY source_file DESC NULLS LAST, product_name DESC NULLS LAST, category DESC NULLS LAST,
                              brand DESC NULLS LAST, supplier_id DESC NULLS LAST, unit_price DESC NULLS LAST) AS rn
                     FROM c) WHERE rn = 1),
m AS (SELECT *, CASE WHEN lag(ingestion_timestamp) OVER w IS NULL
                       OR lag(unit_price) OVER w IS DISTINCT FROM unit_price THEN 1 ELSE 0 END AS new
      FROM d WINDOW w AS (PARTITION BY pid ORDER BY ingestion_timestamp)),
g AS (SELECT *, sum(new) OVER (PARTITION BY pid ORDER BY ingestion_timestamp ROWS UNBOUNDED PRECEDING) AS v FROM m),
vv AS (SELECT pid, v, min(ingestion_timestamp) AS valid_from, any_value(unit_price) AS unit_price FROM g GROUP BY pid, v)
SELECT pid AS product_id, unit_price, valid_from,
       lead(valid_from) OVER (PARTITION BY pid ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY pid ORDER BY valid_from) IS NULL AS is_current
FROM vv
"""

PRICE_DEVIATION_SQL = """
SELECT s.transaction_id, s.product_id, s.transaction_at, s.unit_price, h.unit_price AS catalog_price,
       CAST(s.unit_price - h.unit_price AS DECIMAL(13,2)) AS price_gap
FROM silver_sales s
LEFT JOIN product_price_history h
  ON h.product_id = s.product_id AND h.valid_from <= CAST(s.transaction_at AS TIMESTAMPTZ)
 AND (h.valid_to IS NULL OR CAST(s.transaction_at AS TIMESTAMPTZ) < h.valid_to)
WHERE s.product_id IS NOT NULL AND s.transaction_at IS NOT NULL
"""

SUPPLIER_PRICE_CHANGES_SQL = """
WITH c AS (SELECT product_id, valid_from, unit_price,
                  lag(unit_price) OVER w AS prev, lag(valid_from) OVER w AS prev_from
           FROM product_price_history WINDOW w AS (PARTITION BY product_id ORDER BY valid_from)),
s AS (SELECT product_id, max(supplier_id) AS supplier_id FROM silver_products GROUP BY product_id)
SELECT s.supplier_id, CAST(date_trunc('month', CAST(c.valid_from AS DATE)) AS DATE) AS month,
       count(*) AS price_changes,
       count(*) FILTER (WHERE c.unit_price > c.prev) AS increases,
       count(*) FILTER (WHERE c.unit_price < c.prev) AS decreases,
       avg(CASE WHEN c.prev IS NULL OR c.prev = 0 THEN NULL
                ELSE CAST(c.unit_price - c.prev AS DOUBLE) / CAST(c.prev AS DOUBLE) END) AS mean_relative_change
FROM c LEFT JOIN s ON c.product_id = s.product_id
WHERE c.prev_from IS NOT NULL
GROUP BY 1, 2
"""
