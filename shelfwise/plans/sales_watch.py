"""Watching the point-of-sale feed: contradictory amounts, broken deliveries of
shards, and how far reported daily revenue moves afterwards."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.plans.bronze import bronze
from shelfwise.plans.data_health import shard_day
from shelfwise.plans.layer_jobs import lazy_silver
from shelfwise.plans.silver import SILVER_MODELS, SilverModel, silver
from shelfwise.session import configure
from shelfwise.sources.landed import raw_table, read_landed

# The days, counted back, whose shards say how large a day's shard should be.
COMPARED_DAYS = (7, 14, 21, 28)


def contradictory_sales(sales: DataFrame) -> DataFrame:
    """Current sales whose amount is not quantity times price, or whose discount,
    a fraction, lies outside 0 to 1. An unknown amount contradicts nothing."""
    expected = F.col("quantity_sold").cast("decimal(20,0)") * F.col("unit_price")
    differs = F.coalesce(F.col("gross_sale_amount") != F.col("expected_amount"), F.lit(False))
    invalid = F.coalesce(~F.col("discount_pct").between(0, 1), F.lit(False))
    return (
        sales.withColumn("expected_amount", expected)
        .select(
            "transaction_id",
            "store_id",
            "product_id",
            "expected_amount",
            "gross_sale_amount",
            "discount_pct",
            "net_sale_amount",
            differs.alias("amount_differs"),
            invalid.alias("discount_invalid"),
        )
        .where(F.col("amount_differs") | F.col("discount_invalid"))
    )


def feed_status(shards: DataFrame) -> DataFrame:
    """Each day's shard size beside the median of the same weekday's last four shards.

    Rows are counted per day first; everything after that handles one row per day.
    """
    sizes = (
        shards.groupBy("shard_name").agg(F.count(F.lit(1)).alias("rows"))
        .select(shard_day("shard_name").alias("shard_day"), "rows")
        .where(F.col("shard_day").isNotNull())
    )
    span = sizes.agg(F.min("shard_day").alias("first"), F.max("shard_day").alias("last"))
    days = span.where(F.col("first").isNotNull()).select(F.explode(F.sequence("first", "last")).alias("shard_day"))
    typical = (
        sizes.select(F.explode(F.array(*[F.date_add("shard_day", n) for n in COMPARED_DAYS])).alias("shard_day"), "rows")
        .groupBy("shard_day")
        .agg(F.median("rows").alias("typical_rows"))
    )
    j = days.join(sizes, "shard_day", "left").join(typical, "shard_day", "left")
    status = (
        F.when(F.col("rows").isNull(), "MISSING")
        .when(F.col("typical_rows").isNull(), "NEW")
        .when(F.col("rows") < F.col("typical_rows") / 2, "LOW")
        .when(F.col("rows") > F.col("typical_rows") * 2, "HIGH")
        .otherwise("NORMAL")
    )
    return j.select("shard_day", F.coalesce("rows", F.lit(0)).alias("rows"), "typical_rows", status.alias("status"))


def sale_versions(raw_sales: DataFrame) -> DataFrame:
    """Every version that a sale has had: its silver row after each landing run that
    delivered it, with the landing instant that replaced it (NULL for the current one)."""
    model = SILVER_MODELS["silver_sales"]
    per_landing = SilverModel(
        model.raw,
        (*model.group_keys, "ingestion_timestamp"),
        model.upsert_keys,
        lambda b: [*model.project(b), F.col("transaction_id").alias("delivered_id")],
    )
    versions = silver(per_landing, bronze(raw_sales, model.raw, datetime.now(timezone.utc), keep_source=True))
    later = Window.partitionBy("delivered_id").orderBy("ingestion_timestamp")
    return versions.withColumn("replaced_at", F.lead("ingestion_timestamp").over(later))


def restated_revenue(shards: DataFrame, raw_sales: DataFrame) -> DataFrame:
    """Net revenue per day as first reported, when the day's own shard had landed, and now."""
    closes = (
        shards.select(shard_day("shard_name").alias("transaction_date"), "ingestion_timestamp")
        .groupBy("transaction_date")
        .agg(F.max("ingestion_timestamp").alias("closed_at"))
        .where(F.col("transaction_date").isNotNull())
    )
    dated = sale_versions(raw_sales).where(F.col("transaction_date").isNotNull())
    # One row per calendar day.
    j = dated.join(F.broadcast(closes), "transaction_date", "left")
    landed_by_close = F.col("ingestion_timestamp") <= F.col("closed_at")
    first = landed_by_close & (F.col("replaced_at").isNull() | (F.col("replaced_at") > F.col("closed_at")))
    current = F.col("replaced_at").isNull()
    net = F.coalesce(F.col("net_sale_amount"), F.lit(0))

    def total(rows):
        return F.sum(F.when(rows, net).otherwise(0)).cast("decimal(25,2)")

    days = j.groupBy("transaction_date", "closed_at").agg(
        F.count(F.when(first, 1)).alias("first_sales"),
        total(first).alias("first_net"),
        F.count(F.when(current, 1)).alias("current_sales"),
        total(current).alias("current_net"),
    )
    reported = F.col("closed_at").isNotNull()
    return days.where((F.col("first_sales") > 0) | (F.col("current_sales") > 0)).select(
        "transaction_date",
        F.when(reported, F.col("first_sales")).alias("first_sales"),
        F.when(reported, F.col("first_net")).alias("first_net"),
        "current_sales",
        "current_net",
        F.when(reported, F.col("current_net") - F.col("first_net")).cast("decimal(26,2)").alias("restated"),
    )


def sales_amount_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Current sales with a contradictory amount or an impossible discount."""
    configure(spark)
    return contradictory_sales(lazy_silver(spark, folder)["silver_sales"])


def sales_feed_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Days whose sales shard is missing or unusually small or large."""
    configure(spark)
    return feed_status(read_landed(spark, folder, "sales_shards"))


def daily_revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """How far each day's net revenue has moved since it was first reported."""
    configure(spark)
    return restated_revenue(read_landed(spark, folder, "sales_shards"), raw_table(spark, folder, "sales"))
