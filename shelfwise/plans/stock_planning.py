"""Stock decisions: what to move or buy to cover shortages, and what stockouts cost."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.plans.inventory import clean_snapshots
from shelfwise.plans.layer_jobs import lazy_silver
from shelfwise.session import configure
from shelfwise.sources.landed import read_landed

PLAN_DAY = date(2026, 3, 30)


def cover_shortages(snapshots: DataFrame, products: DataFrame, day: date) -> DataFrame:
    """Units to bring to each warehouse below its threshold on ``day``, from other
    warehouses' spare units first, the rest from the product's supplier.

    Needs and spare units of a product are each laid end to end on one line, largest
    first. Every stretch between two neighbouring ends then belongs to one needing and
    at most one giving warehouse, so one pass over a product's warehouses finds all
    transfers without pairing them.
    """
    threshold = F.greatest(F.col("reorder_threshold").cast("bigint"), F.lit(0))
    balance = F.col("quantity_available").cast("bigint") - threshold - 1
    stock = (
        snapshots.where(F.col("snapshot_date") == F.lit(day))
        .where(F.col("quantity_available").isNotNull() & F.col("reorder_threshold").isNotNull())
        .select("product_id", "warehouse_id", balance.alias("balance"))
        .where(F.col("balance") != 0)
        .select("product_id", "warehouse_id", F.abs("balance").alias("units"), (F.col("balance") < 0).alias("lacks"))
    )
    largest_first = Window.partitionBy("product_id", "lacks").orderBy(F.col("units").desc(), "warehouse_id")
    ends = stock.withColumn("end", F.sum("units").over(largest_first.rowsBetween(Window.unboundedPreceding, 0)))
    along = Window.partitionBy("product_id").orderBy("end", "lacks")
    onwards = along.rowsBetween(0, Window.unboundedFollowing)
    stretches = ends.select(
        "product_id",
        F.first(F.when(F.col("lacks"), F.col("warehouse_id")), ignorenulls=True).over(onwards).alias("to_warehouse"),
        F.first(F.when(~F.col("lacks"), F.col("warehouse_id")), ignorenulls=True).over(onwards).alias("giver"),
        (F.col("end") - F.lag("end", 1, 0).over(along)).alias("units"),
    ).where(F.col("to_warehouse").isNotNull() & (F.col("units") > 0))
    suppliers = products.groupBy("product_id").agg(
        F.max(F.struct("ingestion_timestamp", "supplier_id"))["supplier_id"].alias("supplier_id")
    )
    bought = F.col("giver").isNull()
    return stretches.join(suppliers, "product_id", "left").select(
        "product_id",
        "to_warehouse",
        F.when(bought, "PURCHASE").otherwise("TRANSFER").alias("source_type"),
        F.when(bought, F.col("supplier_id")).otherwise(F.col("giver")).alias("source_id"),
        "units",
    )


def stockout_impact(snapshots: DataFrame, sales: DataFrame) -> DataFrame:
    """Units and revenue lost per product in weeks when every warehouse was out of it,
    against its mean sales in weeks with stock. Only whole weeks of sales count."""
    first, last = sales.agg(F.min("transaction_date"), F.max("transaction_date")).first()
    first, last = first or date(1970, 1, 1), last or date(1970, 1, 1)
    monday = first + timedelta(days=-first.weekday() % 7)
    sunday = last - timedelta(days=(last.weekday() + 1) % 7)

    def weekly(df: DataFrame, day: str) -> DataFrame:
        whole = df.where((F.col(day) >= F.lit(monday)) & (F.col(day) <= F.lit(sunday)))
        return whole.groupBy("product_id", F.date_trunc("week", F.col(day)).cast("date").alias("week_start"))

    quantity = F.col("quantity_available")
    weeks = weekly(snapshots, "snapshot_date").agg(
        F.max(F.coalesce(quantity > 0, F.lit(False))).alias("stocked"),
        F.max(quantity.isNull()).alias("unknown"),
    ).where(F.col("stocked") | ~F.col("unknown"))
    sold = weekly(sales.where(F.col("product_id").isNotNull()), "transaction_date").agg(
        F.sum("quantity_sold").alias("units"), F.sum("net_sale_amount").alias("revenue")
    )
    j = weeks.join(sold, ["product_id", "week_start"], "left").fillna({"units": 0})
    totals = j.groupBy("product_id").agg(
        F.count(F.when(~F.col("stocked"), 1)).alias("out_weeks"),
        F.count(F.when(F.col("stocked"), 1)).alias("stocked_weeks"),
        F.avg(F.when(~F.col("stocked"), F.col("units"))).alias("avg_units_out"),
        F.avg(F.when(F.col("stocked"), F.col("units"))).alias("avg_units_stocked"),
        F.sum(F.when(F.col("stocked"), F.col("units"))).alias("units"),
        F.coalesce(F.sum(F.when(F.col("stocked"), F.col("revenue"))), F.lit(0)).cast("double").alias("revenue"),
    ).where(F.col("out_weeks") > 0)
    missed = F.col("out_weeks") * (F.col("avg_units_stocked") - F.col("avg_units_out"))
    lost = F.when(F.col("stocked_weeks") > 0, F.greatest(missed, F.lit(0.0)))
    price = F.when(F.col("units") > 0, F.col("revenue") / F.col("units"))
    return totals.select(
        "product_id",
        "out_weeks",
        "stocked_weeks",
        "avg_units_out",
        "avg_units_stocked",
        lost.alias("lost_units"),
        (lost * price).alias("lost_revenue"),
    )


def replenishment_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Transfers and purchases that cover every warehouse shortage on the plan day."""
    configure(spark)
    snapshots = clean_snapshots(read_landed(spark, folder, "inventories"))
    return cover_shortages(snapshots, lazy_silver(spark, folder)["silver_products"], PLAN_DAY)


def stockout_sales_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated units and revenue lost to stockouts per product."""
    configure(spark)
    snapshots = clean_snapshots(read_landed(spark, folder, "inventories"))
    return stockout_impact(snapshots, lazy_silver(spark, folder)["silver_sales"])
