"""Current delivery status of every shipment from the shipment feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.labels import delivery_delay_days, delivery_status
from shelfwise.functions.text import clean_id, trim_text
from shelfwise.plans.silver import week_of
from shelfwise.session import configure, new_run_folder
from shelfwise.sources.landed import read_landed_stream
from shelfwise.sources.store import TableStore
from shelfwise.streaming.merge import merge_greatest

STATE_COLUMNS = (
    "shipment_id",
    "warehouse_id",
    "store_id",
    "product_id",
    "quantity_shipped",
    "shipment_date",
    "expected_delivery_date",
    "actual_delivery_date",
    "carrier",
)
STATE_DDL = (
    "shipment_id string, warehouse_id string, store_id string, product_id string, quantity_shipped bigint, "
    "shipment_date date, expected_delivery_date date, actual_delivery_date date, carrier string, "
    "source_file string, ingestion_timestamp timestamp"
)


def state_rows(shipments: DataFrame) -> DataFrame:
    """Shipment rows with cleaned ids; rows without a shipment id are left out."""
    return shipments.select(
        clean_id("shipment_id").alias("shipment_id"),
        clean_id("warehouse_id").alias("warehouse_id"),
        clean_id("store_id").alias("store_id"),
        clean_id("product_id").alias("product_id"),
        "quantity_shipped",
        "shipment_date",
        "expected_delivery_date",
        "actual_delivery_date",
        "carrier",
        "source_file",
        "ingestion_timestamp",
    ).where(F.col("shipment_id").isNotNull())


def rank_order():
    cols = ["ingestion_timestamp", "source_file", *STATE_COLUMNS[1:]]
    return [F.col(c).desc_nulls_last() for c in cols]


def as_status(state: DataFrame) -> DataFrame:
    return state.select(
        "shipment_id",
        trim_text("carrier").alias("carrier"),
        "expected_delivery_date",
        "actual_delivery_date",
        delivery_delay_days("actual_delivery_date", "expected_delivery_date").alias("delivery_delay_days"),
        delivery_status("actual_delivery_date", "expected_delivery_date").alias("delivery_status"),
        F.col("ingestion_timestamp").alias("last_update"),
    )


def run_shipment_status(spark: SparkSession, stream: DataFrame, store: TableStore, checkpoint: str) -> DataFrame:
    def fold(batch: DataFrame, batch_id: int) -> None:
        merge_greatest(store, "shipment_status", state_rows(batch), ["shipment_id"], rank_order(), week_of("shipment_date"))

    query = (
        stream.writeStream.foreachBatch(fold)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    state = store.read("stream", "shipment_status")
    return as_status(state if state is not None else spark.createDataFrame([], STATE_DDL))


def continuous_shipment_status(spark: SparkSession, folder: str) -> DataFrame:
    """Current delivery status per shipment, updated in place from the feed."""
    configure(spark)
    run = new_run_folder(spark, "stream-shipments")
    return run_shipment_status(
        spark, read_landed_stream(spark, folder, "shipments"), TableStore(spark, run), f"{run}/checkpoint"
    )


# Expected-result SQL (DuckDB dialect) over the landed shipments.
SHIPMENT_STATUS_SQL = """
WITH t AS (SELECT upper(trim(shipment_id)) AS shipment_id, upper(trim(warehouse_id)) AS warehouse_id,
                  upper(trim(store_id)) AS store_id, upper(trim(product_id)) AS product_id, quantity_shipped,
                  shipment_date, expected_delivery_date, actual_delivery_date, carrier, source_file,
                  ingestion_timestamp FROM shipments),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY
        ingestion_timestamp DESC NULLS LAST, source_file DESC NULLS LAST, warehouse_id DESC NULLS LAST,
        store_id DESC NULLS LAST, product_id DESC NULLS LAST, quantity_shipped DESC NULLS LAST,
        shipment_date DESC NULLS LAST, expected_delivery_date DESC NULLS LAST,
        actual_delivery_date DESC NULLS LAST, carrier DESC NULLS LAST) AS rn
      FROM t WHERE shipment_id IS NOT NULL) WHERE rn = 1)
SELECT shipment_id, trim(carrier) AS carrier, expected_delivery_date, actual_delivery_date,
       CAST(date_diff('day', expected_delivery_date, actual_delivery_date) AS BIGINT) AS delivery_delay_days,
       CASE WHEN actual_delivery_date IS NULL THEN 'IN_TRANSIT'
            WHEN actual_delivery_date <= expected_delivery_date THEN 'ON_TIME' ELSE 'LATE' END AS delivery_status,
       ingestion_timestamp AS last_update
FROM w
"""
