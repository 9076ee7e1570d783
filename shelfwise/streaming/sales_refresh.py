"""Continuous current-state sales from the landed point-of-sale stream."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.text import clean_id
from shelfwise.plans.bronze import run_time
from shelfwise.plans.silver import net_sale_amount, week_of
from shelfwise.session import configure, new_run_folder
from shelfwise.sources.landed import read_landed_stream, type_sales
from shelfwise.sources.store import TableStore
from shelfwise.streaming.merge import merge_greatest

# Stored state: typed rows with cleaned ids, one per transaction.
STATE_DDL = (
    "transaction_id string, store_id string, product_id string, quantity_sold bigint, "
    "unit_price decimal(12,2), discount_pct decimal(5,2), sale_amount decimal(15,2), "
    "transaction_timestamp timestamp_ntz, shard_name string, ingestion_timestamp timestamp"
)

# Ranking of rows of one transaction: latest landing, then greater shard, then
# the greater remaining values; NULL loses.
RANK_COLUMNS = (
    "ingestion_timestamp",
    "shard_name",
    "store_id",
    "product_id",
    "quantity_sold",
    "unit_price",
    "discount_pct",
    "sale_amount",
    "transaction_timestamp",
)


def state_rows(typed: DataFrame) -> DataFrame:
    """Typed sales rows with cleaned ids; rows without a transaction id are left out."""
    return typed.select(
        clean_id("transaction_id").alias("transaction_id"),
        clean_id("store_id").alias("store_id"),
        clean_id("product_id").alias("product_id"),
        "quantity_sold",
        "unit_price",
        "discount_pct",
        "sale_amount",
        "transaction_timestamp",
        "shard_name",
        "ingestion_timestamp",
    ).where(F.col("transaction_id").isNotNull())


def rank_order():
    return [F.col(c).desc_nulls_last() for c in RANK_COLUMNS]


def as_silver_sales(state: DataFrame, run_ts: datetime) -> DataFrame:
    """The stored state in the silver sales shape."""
    return state.select(
        "transaction_id",
        "store_id",
        "product_id",
        "quantity_sold",
        "unit_price",
        F.coalesce(F.col("discount_pct"), F.lit(0).cast("decimal(5,2)")).cast("decimal(5,2)").alias("discount_pct"),
        F.col("sale_amount").alias("gross_sale_amount"),
        net_sale_amount(F.col("sale_amount"), F.col("discount_pct")).alias("net_sale_amount"),
        F.col("transaction_timestamp").alias("transaction_at"),
        F.to_date("transaction_timestamp").alias("transaction_date"),
        "ingestion_timestamp",
        run_time(run_ts).alias("bronze_ingested_at"),
        run_time(run_ts).alias("_transformed_at"),
    )


def run_sales_refresh(spark: SparkSession, stream: DataFrame, store: TableStore, checkpoint: str) -> DataFrame:
    """Drain the available landed sales into the stored current-state table and
    return it in the silver sales shape."""

    def fold(batch: DataFrame, batch_id: int) -> None:
        rows = state_rows(type_sales(batch))
        merge_greatest(store, "current_sales", rows, ["transaction_id"], rank_order(), week_of("transaction_timestamp"))

    query = (
        stream.writeStream.foreachBatch(fold)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    state = store.read("stream", "current_sales")
    if state is None:
        state = spark.createDataFrame([], STATE_DDL)
    return as_silver_sales(state, datetime.now(timezone.utc))


def continuous_sales_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Current-state sales kept up to date from the landed sales stream."""
    configure(spark)
    run = new_run_folder(spark, "stream-sales")
    return run_sales_refresh(
        spark, read_landed_stream(spark, folder, "sales_shards"), TableStore(spark, run), f"{run}/checkpoint"
    )


# Expected-result SQL (DuckDB dialect) over typed sales given as ``typed_sales``;
# run-time audit columns are left out.
CURRENT_SALES_SQL = """
WITH t AS (SELECT upper(trim(transaction_id)) AS transaction_id, upper(trim(store_id)) AS store_id,
                  upper(trim(product_id)) AS product_id, quantity_sold, unit_price, discount_pct, sale_amount,
                  transaction_timestamp, shard_name, ingestion_timestamp FROM typed_sales),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY
        ingestion_timestamp DESC NULLS LAST, shard_name DESC NULLS LAST, store_id DESC NULLS LAST,
        product_id DESC NULLS LAST, quantity_sold DESC NULLS LAST, unit_price DESC NULLS LAST,
        discount_pct DESC NULLS LAST, sale_amount DESC NULLS LAST, transaction_timestamp DESC NULLS LAST) AS rn
      FROM t WHERE transaction_id IS NOT NULL) WHERE rn = 1)
SELECT transaction_id, store_id, product_id, quantity_sold, unit_price,
       CAST(coalesce(discount_pct, 0) AS DECIMAL(5,2)) AS discount_pct, sale_amount AS gross_sale_amount,
       CAST(sale_amount * (1 - coalesce(discount_pct, 0)) AS DECIMAL(15,2)) AS net_sale_amount,
       transaction_timestamp AS transaction_at, CAST(transaction_timestamp AS DATE) AS transaction_date,
       ingestion_timestamp
FROM w
"""
