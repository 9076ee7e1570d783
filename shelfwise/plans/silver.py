"""Silver layer: the latest cleaned row per key of each bronze model.

Each model ranks the rows of a key group (the key as delivered, untrimmed;
NULL keys form one group) by latest ``ingestion_timestamp``, then greater
source name, then greater remaining columns with NULL losing, keeps the first,
then cleans ids (upper case after trimming spaces) and trims text. Because
ranking precedes cleaning, two spellings of one key stay two rows, which the
quality checks report. Every model ends with ``ingestion_timestamp`` (the
winner's), ``bronze_ingested_at`` and ``_transformed_at``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.keys import surrogate_key
from shelfwise.functions.labels import (
    delivery_delay_days,
    delivery_status,
    price_segment,
    stock_status,
)
from shelfwise.functions.text import clean_id, trim_text
from shelfwise.operators.dedup import latest_first, latest_per_key
from shelfwise.plans.bronze import bronze, run_time
from shelfwise.sources.landed import RAW_TABLES, raw_table
from shelfwise.sources.landed import RAW_TABLES_SQL as _RAW


def _project_suppliers(b: DataFrame) -> list[Column]:
    return [
        clean_id("supplier_id").alias("supplier_id"),
        trim_text("supplier_name").alias("supplier_name"),
        trim_text("category").alias("category"),
        trim_text("country").alias("country"),
    ]


def _project_warehouses(b: DataFrame) -> list[Column]:
    return [
        clean_id("warehouse_id").alias("warehouse_id"),
        trim_text("city").alias("city"),
        trim_text("state").alias("state"),
    ]


def _project_store_locations(b: DataFrame) -> list[Column]:
    return [
        clean_id("store_id").alias("store_id"),
        trim_text("store_name").alias("store_name"),
        trim_text("city").alias("city"),
        trim_text("state").alias("state"),
        trim_text("region").alias("region"),
        F.col("store_open_date").cast("date").alias("store_open_date"),
    ]


def _project_products(b: DataFrame) -> list[Column]:
    return [
        clean_id("product_id").alias("product_id"),
        clean_id("supplier_id").alias("supplier_id"),
        trim_text("product_name").alias("product_name"),
        trim_text("category").alias("category"),
        trim_text("brand").alias("brand"),
        F.col("unit_price").cast("decimal(12,2)").alias("unit_price"),
        price_segment("unit_price").alias("price_segment"),
    ]


def _project_inventories(b: DataFrame) -> list[Column]:
    return [
        surrogate_key("warehouse_id", "product_id", "snapshot_date").alias("inventory_pk"),
        clean_id("warehouse_id").alias("warehouse_id"),
        clean_id("product_id").alias("product_id"),
        F.col("quantity_available").cast("bigint").alias("quantity_available"),
        F.col("reorder_threshold").cast("bigint").alias("reorder_threshold"),
        F.col("snapshot_date").cast("date").alias("snapshot_date"),
        stock_status("quantity_available", "reorder_threshold").alias("stock_status"),
    ]


def net_sale_amount(amount: Column, discount: Column) -> Column:
    """``amount * (1 - discount)`` with a NULL discount as 0, rounded per row to
    cents half away from zero. No clamp and no percent scaling. An amount too large for
    the column becomes NULL instead of stopping the job."""
    factor = F.lit(Decimal(1)) - F.coalesce(discount, F.lit(Decimal("0.00")))
    return (amount * factor).try_cast("decimal(15,2)")


def _project_sales(b: DataFrame) -> list[Column]:
    return [
        clean_id("transaction_id").alias("transaction_id"),
        clean_id("store_id").alias("store_id"),
        clean_id("product_id").alias("product_id"),
        F.col("quantity_sold").cast("bigint").alias("quantity_sold"),
        F.col("unit_price").cast("decimal(12,2)").alias("unit_price"),
        F.coalesce(F.col("discount_pct"), F.lit(Decimal("0.00"))).cast("decimal(5,2)").alias("discount_pct"),
        F.col("sale_amount").cast("decimal(15,2)").alias("gross_sale_amount"),
        net_sale_amount(F.col("sale_amount"), F.col("discount_pct")).alias("net_sale_amount"),
        F.col("transaction_timestamp").cast("timestamp_ntz").alias("transaction_at"),
        F.to_date(F.col("transaction_timestamp")).alias("transaction_date"),
    ]


def _project_shipments(b: DataFrame) -> list[Column]:
    return [
        clean_id("shipment_id").alias("shipment_id"),
        clean_id("warehouse_id").alias("warehouse_id"),
        clean_id("store_id").alias("store_id"),
        clean_id("product_id").alias("product_id"),
        F.col("quantity_shipped").cast("bigint").alias("quantity_shipped"),
        trim_text("carrier").alias("carrier"),
        F.col("shipment_date").cast("date").alias("shipment_date"),
        F.col("expected_delivery_date").cast("date").alias("expected_delivery_date"),
        F.col("actual_delivery_date").cast("date").alias("actual_delivery_date"),
        delivery_delay_days("actual_delivery_date", "expected_delivery_date").alias("delivery_delay_days"),
        delivery_status("actual_delivery_date", "expected_delivery_date").alias("delivery_status"),
    ]


def week_of(day: str) -> str:
    """SQL for the Monday of a day's week. A landing run brings rows of few weeks."""
    return f"date(date_trunc('week', {day}))"


@dataclass(frozen=True)
class SilverModel:
    """How one raw table becomes its silver table."""

    raw: str
    group_keys: tuple[str, ...]  # raw columns a row is ranked within
    upsert_keys: tuple[str, ...]  # silver columns an incremental run upserts by
    project: Callable[[DataFrame], list[Column]]
    divided_by: str | None = None  # what the table is stored apart by; None: small, stored whole

    @property
    def name(self) -> str:
        return f"silver_{self.raw}"


SILVER_MODELS = {
    m.name: m
    for m in (
        SilverModel("suppliers", ("supplier_id",), ("supplier_id",), _project_suppliers),
        SilverModel("warehouses", ("warehouse_id",), ("warehouse_id",), _project_warehouses),
        SilverModel("store_locations", ("store_id",), ("store_id",), _project_store_locations),
        SilverModel("products", ("product_id",), ("product_id",), _project_products),
        SilverModel(
            "inventories",
            ("warehouse_id", "product_id", "snapshot_date"),
            ("inventory_pk",),
            _project_inventories,
            "snapshot_date",
        ),
        SilverModel("sales", ("transaction_id",), ("transaction_id",), _project_sales, week_of("transaction_date")),
        SilverModel("shipments", ("shipment_id",), ("shipment_id",), _project_shipments, week_of("shipment_date")),
    )
}


def silver(
    model: SilverModel, bronze_with_source: DataFrame, run_ts: datetime | None = None, normalize_first: bool = False
) -> DataFrame:
    """Silver rows of one model from its bronze rows (source column kept).

    By default rows are ranked within the key as delivered, so untidy
    spellings of one key stay separate rows; ``normalize_first`` ranks within
    the cleaned key instead (text keys upper-cased after trimming).
    """
    source = RAW_TABLES[model.raw][1]
    ranked_on = [c for c in bronze_with_source.columns if c not in ("_ingested_at", "_source_file_path")]
    order = latest_first(bronze_with_source.select(*ranked_on), source, model.group_keys)
    dtypes = dict(bronze_with_source.dtypes)
    keys = [
        clean_id(k) if normalize_first and dtypes[k] == "string" else F.col(k) for k in model.group_keys
    ]
    winners = latest_per_key(bronze_with_source, keys, order)
    return winners.select(
        *model.project(winners),
        F.col("ingestion_timestamp"),
        F.col("_ingested_at").alias("bronze_ingested_at"),
        run_time(run_ts).cast("timestamp").alias("_transformed_at"),
    )


def silver_from_raw(model: SilverModel, raw: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    run_ts = run_ts or datetime.now(timezone.utc)
    return silver(model, bronze(raw, model.raw, run_ts, keep_source=True), run_ts)


def silver_model(spark: SparkSession, folder: str, name: str, run_ts: datetime | None = None) -> DataFrame:
    """Silver table ``name`` computed lazily from a folder of landed tables."""
    model = SILVER_MODELS[name]
    return silver_from_raw(model, raw_table(spark, folder, model.raw), run_ts)


# Expected-result SQL (DuckDB dialect) for the silver models over the landed tables
# registered as views. Run-time audit columns are left out: they are the run's
# clock, not a function of the data.
def _latest_sql(relation: str, keys: str, order: str) -> str:
    return (
        f"SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order}) AS _rn "
        f"FROM ({relation})) WHERE _rn = 1"
    )


def _desc(*cols: str) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)


SILVER_SQL = {
    "silver_suppliers": f"""
SELECT upper(trim(supplier_id)) AS supplier_id, trim(supplier_name) AS supplier_name,
       trim(category) AS category, trim(country) AS country, ingestion_timestamp
FROM ({_latest_sql(_RAW['suppliers'], 'supplier_id',
                   _desc('ingestion_timestamp', 'source_file', 'supplier_name', 'category', 'country'))})""",
    "silver_warehouses": f"""
SELECT upper(trim(warehouse_id)) AS warehouse_id, trim(city) AS city, trim(state) AS state, ingestion_timestamp
FROM ({_latest_sql(_RAW['warehouses'], 'warehouse_id',
                   _desc('ingestion_timestamp', 'source_file', 'city', 'state'))})""",
    "silver_store_locations": f"""
SELECT upper(trim(store_id)) AS store_id, trim(store_name) AS store_name, trim(city) AS city,
       trim(state) AS state, trim(region) AS region, store_open_date, ingestion_timestamp
FROM ({_latest_sql(_RAW['store_locations'], 'store_id',
                   _desc('ingestion_timestamp', 'store_name', 'city', 'state', 'region', 'store_open_date'))})""",
    "silver_products": f"""
SELECT upper(trim(product_id)) AS product_id, upper(trim(supplier_id)) AS supplier_id,
       trim(product_name) AS product_name, trim(category) AS category, trim(brand) AS brand, unit_price,
       CASE WHEN unit_price > 500 THEN 'HIGH_VALUE' WHEN unit_price > 100 THEN 'MEDIUM_VALUE'
            ELSE 'STANDARD_VALUE' END AS price_segment,
       ingestion_timestamp
FROM ({_latest_sql(_RAW['products'], 'product_id',
                   _desc('ingestion_timestamp', 'source_file', 'product_name', 'category', 'brand',
                         'supplier_id', 'unit_price'))})""",
    "silver_inventories": f"""
SELECT md5(concat_ws('-', coalesce(trim(upper(CAST(warehouse_id AS VARCHAR))), '__NULL__'),
                          coalesce(trim(upper(CAST(product_id AS VARCHAR))), '__NULL__'),
                          coalesce(trim(upper(CAST(snapshot_date AS VARCHAR))), '__NULL__'))) AS inventory_pk,
       upper(trim(warehouse_id)) AS warehouse_id, upper(trim(product_id)) AS product_id,
       quantity_available, reorder_threshold, snapshot_date,
       CASE WHEN quantity_available = 0 THEN 'OUT_OF_STOCK'
            WHEN quantity_available <= reorder_threshold THEN 'LOW_STOCK' ELSE 'HEALTHY' END AS stock_status,
       ingestion_timestamp
FROM ({_latest_sql(_RAW['inventories'], 'warehouse_id, product_id, snapshot_date',
                   _desc('ingestion_timestamp', 'source_file', 'quantity_available', 'reorder_threshold'))})""",
    "silver_sales": f"""
SELECT upper(trim(transaction_id)) AS transaction_id, upper(trim(store_id)) AS store_id,
       upper(trim(product_id)) AS product_id, quantity_sold, unit_price,
       CAST(coalesce(discount_pct, 0) AS DECIMAL(5,2)) AS discount_pct,
       sale_amount AS gross_sale_amount,
       CAST(sale_amount * (1 - coalesce(discount_pct, 0)) AS DECIMAL(15,2)) AS net_sale_amount,
       transaction_timestamp AS transaction_at, CAST(transaction_timestamp AS DATE) AS transaction_date,
       ingestion_timestamp
FROM ({_latest_sql(_RAW['sales'], 'transaction_id',
                   _desc('ingestion_timestamp', 'shard_name', 'store_id', 'product_id', 'quantity_sold',
                         'unit_price', 'discount_pct', 'sale_amount', 'transaction_timestamp'))})""",
    "silver_shipments": f"""
SELECT upper(trim(shipment_id)) AS shipment_id, upper(trim(warehouse_id)) AS warehouse_id,
       upper(trim(store_id)) AS store_id, upper(trim(product_id)) AS product_id, quantity_shipped,
       trim(carrier) AS carrier, shipment_date, expected_delivery_date, actual_delivery_date,
       CAST(date_diff('day', expected_delivery_date, actual_delivery_date) AS BIGINT) AS delivery_delay_days,
       CASE WHEN actual_delivery_date IS NULL THEN 'IN_TRANSIT'
            WHEN actual_delivery_date <= expected_delivery_date THEN 'ON_TIME' ELSE 'LATE' END AS delivery_status,
       ingestion_timestamp
FROM ({_latest_sql(_RAW['shipments'], 'shipment_id',
                   _desc('ingestion_timestamp', 'source_file', 'warehouse_id', 'store_id', 'product_id',
                         'quantity_shipped', 'shipment_date', 'expected_delivery_date', 'actual_delivery_date',
                         'carrier'))})""",
}


def with_relations_sql(relations: dict[str, str], body: str) -> str:
    """``body`` (which may have its own WITH) over named relations given as
    common table expressions."""
    ctes = ",\n".join(f"{name} AS ({sql})" for name, sql in relations.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def with_silver_sql(body: str) -> str:
    """``body`` over the silver models."""
    return with_relations_sql(SILVER_SQL, body)
