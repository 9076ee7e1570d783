"""Bronze layer: the raw tables as lazy projections plus two audit columns.

No row is filtered and no value changed. ``_ingested_at`` is the run's time,
one value for all rows, and ``_source_file_path`` names the raw table (it is a
constant, not a path).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.landed import RAW_COLUMNS, RAW_TABLES, raw_table

BRONZE_MODELS = tuple(f"bronze_{name}" for name in RAW_TABLES)


def run_time(run_ts: datetime | None = None):
    """The run's instant as a timestamp literal (now when not given).

    Fixed when the plan is built, so every action over it sees one value.
    """
    return F.lit(run_ts if run_ts is not None else datetime.now(timezone.utc))


def bronze(raw: DataFrame, name: str, run_ts: datetime | None = None, keep_source: bool = False) -> DataFrame:
    """Bronze projection of raw table ``name``.

    ``keep_source`` carries the raw table's source-name column (file or shard)
    after the audit columns, for the silver models' tie-breaking.
    """
    cols = [F.col(c) for c in RAW_COLUMNS[name]] + [F.col("ingestion_timestamp")]
    cols += [
        run_time(run_ts).cast("timestamp").alias("_ingested_at"),
        F.lit(f"raw.{name}").alias("_source_file_path"),
    ]
    source = RAW_TABLES[name][1]
    if keep_source and source:
        cols.append(F.col(source))
    return raw.select(*cols)


def bronze_model(spark: SparkSession, folder: str, name: str, run_ts: datetime | None = None) -> DataFrame:
    return bronze(raw_table(spark, folder, name), name, run_ts)


def bronze_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Raw suppliers as the bronze view."""
    return bronze_model(spark, folder, "suppliers")


def bronze_warehouses(spark: SparkSession, folder: str) -> DataFrame:
    """Raw warehouses as the bronze view."""
    return bronze_model(spark, folder, "warehouses")


def bronze_store_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Raw store sheet (opening dates parsed day first) as the bronze view."""
    return bronze_model(spark, folder, "store_locations")


def bronze_products(spark: SparkSession, folder: str) -> DataFrame:
    """Raw products as the bronze view."""
    return bronze_model(spark, folder, "products")


def bronze_inventories(spark: SparkSession, folder: str) -> DataFrame:
    """Raw inventory snapshots as the bronze view."""
    return bronze_model(spark, folder, "inventories")


def bronze_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Typed raw sales (unconvertible rows rejected) as the bronze view."""
    return bronze_model(spark, folder, "sales")


def bronze_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Raw shipments as the bronze view."""
    return bronze_model(spark, folder, "shipments")
