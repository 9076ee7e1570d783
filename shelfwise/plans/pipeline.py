"""The whole run: land sources, load typed raw tables, refresh and publish the layers.

Landing, loading and the silver refresh each skip what an earlier run already
did (landed sources, loaded sources, rows at or below the silver mark), so the
run is safe to repeat after a stop and a repeat over unchanged sources writes
nothing new.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans.publishing import publish, published_rows
from shelfwise.plans.quality import every_check
from shelfwise.plans.refresh import LayerOutcome, Refresh, outcomes_frame
from shelfwise.session import configure, new_run_folder
from shelfwise.sources.landed import RAW_SCHEMAS, RAW_TABLES, parse_sheet_dates, read_landed
from shelfwise.sources.landing import FILE_DATASETS, LandingRun, ShardSource, read_landing
from shelfwise.sources.rawload import SOURCE, RawLoad
from shelfwise.sources.store import TableStore

# Landing folder of each raw table (inventories arrive in folder 'inventory').
LANDING_DATASETS = {
    "suppliers": "suppliers",
    "warehouses": "warehouses",
    "store_locations": "store_locations",
    "products": "products",
    "inventories": "inventory",
    "sales": "sales",
    "shipments": "shipments",
}


@dataclass
class Sources:
    """Where a run finds its inputs."""

    file_root: str  # folder holding one sub-folder per file-fed dataset
    shards: ShardSource  # the daily point-of-sale tables
    sheet_csv: str  # the exported store worksheet
    sheet_name: str = "Store Locations"


def landed_for_load(spark: SparkSession, landing_root: str) -> dict:
    out = {}
    for table, dataset in LANDING_DATASETS.items():
        out[table] = (read_landing(spark, landing_root, dataset), RAW_TABLES[table][1])
    return out


def raw_for_refresh(load: RawLoad) -> dict[str, DataFrame]:
    """Typed raw tables with their source name under the landed column name."""
    out = {}
    for table, (_, source) in RAW_TABLES.items():
        raw = load.raw(table)
        if raw is None:
            raw = load.spark.createDataFrame([], _empty_raw_schema(table))
        out[table] = raw.withColumnRenamed(SOURCE, source) if source else raw.drop(SOURCE)
    return out


def _empty_raw_schema(table: str) -> str:
    return f"{RAW_SCHEMAS[table]}, {SOURCE} string, ingestion_timestamp timestamp"


def load_and_publish(
    spark: SparkSession, store: TableStore, landed: dict, warn: frozenset = frozenset()
) -> tuple[list[LayerOutcome], DataFrame]:
    """Load the landed sources that are new, refresh every layer and publish what is
    stored; returns the layers' outcomes and the published relations."""
    load = RawLoad(spark, store)
    load.load_all(landed)
    refresh = Refresh(spark, store, raw_for_refresh(load), warn=warn)
    outcomes = refresh.run()
    return outcomes, publish(spark, store, refresh.run_ts)


def land_all(spark: SparkSession, sources: Sources, root: str) -> LandingRun:
    """Land every source that no earlier run completed."""
    # The checks look for missing values, which CSV can only write as blanks.
    landing = LandingRun(spark, f"{root.rstrip('/')}/landing", preserve_empty=False)
    landing.land_files(sources.file_root, FILE_DATASETS)
    landing.land_shards(sources.shards)
    landing.land_sheet(sources.sheet_csv, sources.sheet_name)
    return landing


def run_all(spark: SparkSession, sources: Sources, root: str, warn: frozenset = frozenset()) -> DataFrame:
    """Land, load, refresh and publish from ``root``; one row per layer with its checks."""
    landing = land_all(spark, sources, root)
    store = TableStore(spark, f"{root.rstrip('/')}/warehouse")
    outcomes, _ = load_and_publish(spark, store, landed_for_load(spark, landing.landing_root), warn)
    return outcomes_frame(spark, outcomes)


FIRST_RUN_BEFORE = datetime(2026, 3, 1, tzinfo=timezone.utc)


def two_published_runs(spark: SparkSession, folder: str, store: TableStore, cutoff: datetime) -> DataFrame:
    """Run on the rows landed before ``cutoff``, then on the others as new sources;
    the rows that readers of each published relation find after each run."""
    found = []
    for run, arrived in ((1, F.col("ingestion_timestamp") < F.lit(cutoff)), (2, F.col("ingestion_timestamp") >= F.lit(cutoff))):
        landed = {}
        for table, (name, source) in RAW_TABLES.items():
            # A sheet has one name; each export of it is a source of its own.
            export = F.concat_ws(" ", F.lit(table), F.col("ingestion_timestamp").cast("string"))
            rows = read_landed(spark, folder, name).where(arrived)
            if source is None:
                rows, source = parse_sheet_dates(rows).withColumn("sheet_export", export), "sheet_export"
            landed[table] = (rows, source)
        _, relations = load_and_publish(spark, store, landed, every_check())
        found += [(run, *row) for row in published_rows(spark, relations)]
    return spark.createDataFrame(found, "run int, namespace string, name string, kind string, rows bigint")


def refresh_and_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Two recurring runs, each loading what is new, refreshing and publishing every layer."""
    configure(spark)
    return two_published_runs(spark, folder, TableStore(spark, new_run_folder(spark, "recurring")), FIRST_RUN_BEFORE)
