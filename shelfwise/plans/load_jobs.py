"""Raw-load jobs over a folder of landed tables.

The landed tables already carry their source name (``source_file``,
``shard_name``; the store sheet is one source) and landing instant, so they are
the input of the typed raw load as they are.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans.layer_jobs import new_store
from shelfwise.session import configure
from shelfwise.sources.landed import RAW_TABLES, parse_sheet_dates, read_landed
from shelfwise.sources.rawload import RawLoad

RELOAD_STOP_AT = datetime(2026, 2, 1, tzinfo=timezone.utc)


def landed_inputs(spark: SparkSession, folder: str) -> dict:
    """Each raw table's landed rows and source-name column; the store sheet is
    landed with its date columns parsed day first."""
    out = {}
    for table, (landed, source) in RAW_TABLES.items():
        df = read_landed(spark, folder, landed)
        out[table] = (parse_sheet_dates(df) if table == "store_locations" else df, source)
    return out


def load_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create the seven typed raw tables in a fresh store and load every
    landed source once; loaded and rejected rows per table."""
    configure(spark)
    return RawLoad(spark, new_store(spark, "raw-load")).load_all(landed_inputs(spark, folder))


def reload_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """A load stopped after the sources landed before 2026-02-01, then run
    again over everything, then a third time: rows per raw table."""
    configure(spark)
    load = RawLoad(spark, new_store(spark, "raw-reload"))
    inputs = landed_inputs(spark, folder)
    early = {
        t: (df.where(F.col("ingestion_timestamp") < F.lit(RELOAD_STOP_AT)), src) for t, (df, src) in inputs.items()
    }
    load.load_all(early)
    load.load_all(inputs)
    summary = load.load_all(inputs)
    return summary.select("table_name", F.col("loaded_rows").alias("rows"))
