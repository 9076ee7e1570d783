"""Cheap estimates and samples over silver sales and shipments.

* distinct products per store: HyperLogLog++ sketches, merged map-side, so a
  hot store costs one sketch per task rather than its rows;
* delay quantiles per carrier: Greenwald-Khanna summaries
  (``percentile_approx``), returning values that occur in the data;
* most frequently sold products: per-product counts are combined map-side
  before the shuffle, which already bounds it by the number of products, so
  the counts are exact and the top twenty come from a bounded top-k
  (``TakeOrderedAndProject``), not a full sort;
* audit sample: a keyed hash decides each row independently, so the same
  seed selects the same rows however the table is partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans.layer_jobs import lazy_silver
from shelfwise.session import configure

SAMPLE_BUCKETS = 1_000_000


def distinct_products_per_store(sales: DataFrame, rsd: float = 0.02) -> DataFrame:
    return sales.where(F.col("store_id").isNotNull()).groupBy("store_id").agg(
        F.approx_count_distinct("product_id", rsd).cast("bigint").alias("distinct_products")
    )


def delay_quantiles(shipments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    delivered = shipments.where(F.col("delivery_status").isin("ON_TIME", "LATE"))
    q = F.percentile_approx("delivery_delay_days", [0.5, 0.9, 0.99], accuracy)
    agg = delivered.groupBy("carrier").agg(F.count("delivery_delay_days").alias("delivered"), q.alias("_q"))
    return agg.select(
        "carrier",
        "delivered",
        *[F.col("_q")[i].cast("bigint").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def top_products(sales: DataFrame, k: int = 20) -> DataFrame:
    counts = sales.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("estimated_rows")
    )
    return counts.orderBy(F.col("estimated_rows").desc(), F.col("product_id").asc()).limit(k)


def audit_sample(sales: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Each row kept independently with probability ``fraction``, decided by a
    seeded hash of the row's identifying values."""
    h = F.xxhash64(
        F.lit(seed), "transaction_id", "store_id", "product_id", "transaction_at", "ingestion_timestamp",
        "net_sale_amount",
    )
    keep = F.pmod(h, F.lit(SAMPLE_BUCKETS)) < F.lit(int(fraction * SAMPLE_BUCKETS))
    return sales.where(keep).select("transaction_id", "store_id", "product_id", "transaction_date", "net_sale_amount")


def _silver(spark: SparkSession, folder: str):
    configure(spark)
    return lazy_silver(spark, folder)


def approx_distinct_products_per_store(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct products sold per store (HLL++, 2% relative error)."""
    return distinct_products_per_store(_silver(spark, folder)["silver_sales"])


def approx_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, p90 and p99 delivery delay per carrier."""
    return delay_quantiles(_silver(spark, folder)["silver_shipments"])


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty products with the most sale rows."""
    return top_products(_silver(spark, folder)["silver_sales"])


def sales_audit_sample(spark: SparkSession, folder: str, seed: int = 2026) -> DataFrame:
    """A reproducible one-percent sample of current sales for manual audit."""
    return audit_sample(_silver(spark, folder)["silver_sales"], 0.01, seed)
