"""Registering the stored layers under names that readers use.

Nothing is copied and no name is ever absent: a published table points at the
files of the stored version, and a later run only points it elsewhere. Tables
kept in parts and the raw load batches are partitions at their own locations, so
a run registers the parts and batches that it added. A reader may meet some parts
of a table before and others after such a change.
"""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfwise.plans.marts import MARTS
from shelfwise.plans.silver import SILVER_MODELS
from shelfwise.sources.landed import RAW_COLUMNS, RAW_TABLES
from shelfwise.sources.store import PART, TableStore

BATCH = "load_batch"


def publish(
    spark: SparkSession, store: TableStore, run_ts: datetime, namespaces: dict[str, str] | None = None
) -> DataFrame:
    """Register the layers in the session catalog: raw, silver and gold as external
    tables, bronze as views over the accepted raw rows. ``namespaces`` maps a layer
    to an explicitly configured namespace (trimmed); otherwise the layer name is the
    namespace. Returns one row per published relation: namespace, name, kind.

    ``run_ts`` becomes the ingestion time of a bronze view whose rows changed.
    """
    ns = {layer: (namespaces or {}).get(layer, layer).strip() for layer in ("raw", "bronze", "silver", "gold")}
    for layer, name in ns.items():
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{name}` LOCATION '{store.root}/{layer}.db'")
    rows = []
    for name in RAW_TABLES:
        root, batches = store.full_path(store.table_folder("raw", name)), store.committed_paths("raw", name)
        table, view = f"`{ns['raw']}`.`{name}`", f"`{ns['bronze']}`.`bronze_{name}`"
        places = {batch: f"{root}/{batch}" for batch in (path.rsplit("/", 1)[1] for path in batches)}
        schema = spark.read.parquet(batches[0]).schema
        changed = _point_parts(spark, table, schema, BATCH, root, places, _shown_batches(spark, table))
        if changed or not spark.catalog.tableExists(view):
            _define_view(spark, view, name, table, int(run_ts.timestamp() * 1_000_000))
        rows.append((ns["bronze"], f"bronze_{name}", "view"))
    for layer, names in (("silver", list(SILVER_MODELS)), ("gold", [mart.name for mart in MARTS])):
        for name in names:
            path = store.current_path(layer, name)
            if path is None:
                continue
            _point_table(spark, store, f"`{ns[layer]}`.`{name}`", store.full_path(path))
            rows.append((ns[layer], name, "table"))
    return spark.createDataFrame(rows, "namespace string, name string, kind string")


def _define_view(spark: SparkSession, view: str, name: str, table: str, run_micros: int) -> None:
    columns = ", ".join(f"`{c}`" for c in RAW_COLUMNS[name])
    # Replacing a view would drop it first; altering it does not.
    verb = "ALTER VIEW" if spark.catalog.tableExists(view) else "CREATE VIEW"
    spark.sql(
        f"{verb} {view} AS SELECT {columns}, ingestion_timestamp, timestamp_micros({run_micros}) AS _ingested_at, "
        f"'raw.{name}' AS _source_file_path FROM {table} WHERE _reject_reason IS NULL"
    )


def _point_table(spark: SparkSession, store: TableStore, table: str, path: str) -> None:
    """Make ``table`` show the stored version at ``path``."""
    listing = store.listing(path)
    if listing is None:
        schema = spark.read.parquet(path).schema
        if not _has_columns(spark, table, schema.names):
            _create(spark, table, schema, f"LOCATION '{path}'")
        _point(spark, table, path)
        return
    schema, shown = StructType.fromJson(json.loads(listing.row_schema)), None
    if _has_columns(spark, table, [*schema.names, PART]):
        before = _location(spark, table)
        if before == path:
            return
        # A table left by a store that is gone is defined anew.
        shown = store.listing(before).folders if store.exists_path(before) else None
    _point_parts(spark, table, schema, PART, path, listing.folders, shown)


def _point_parts(
    spark: SparkSession, table: str, schema: StructType, part: str, path: str, places: dict[str, str], shown: dict | None
) -> bool:
    """Make the partitions of ``table`` lie at ``places``; returns whether one changed.

    ``shown`` are the places it has now, None for a table that is absent or has other columns.
    """
    if shown is None:
        _create(spark, table, schema, f"PARTITIONED BY ({part}) LOCATION '{path}'", f", {part} string")
        shown = {}
    moved = {x: place for x, place in places.items() if shown.get(x) != place}
    if moved:
        added = " ".join(f"PARTITION ({part}='{x}') LOCATION '{place}'" for x, place in moved.items())
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {added}")
    for x in moved.keys() & shown.keys():
        spark.sql(f"ALTER TABLE {table} PARTITION ({part}='{x}') SET LOCATION '{moved[x]}'")
    gone = ", ".join(f"PARTITION ({part}='{x}')" for x in shown.keys() - places.keys())
    if gone:
        # The table is external: its files stay.
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {gone}")
    # Last, since the next run compares with the version named here.
    _point(spark, table, path)
    return bool(moved or gone)


def _point(spark: SparkSession, table: str, path: str) -> None:
    if _location(spark, table) != path:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")


def _create(spark: SparkSession, table: str, schema: StructType, place: str, more: str = "") -> None:
    """A new table, or one whose columns changed."""
    columns = ", ".join(f"`{c.name}` {c.dataType.simpleString()}" for c in schema)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({columns}{more}) USING parquet {place}")


def _has_columns(spark: SparkSession, table: str, names: list[str]) -> bool:
    return spark.catalog.tableExists(table) and spark.table(table).columns == names


def _location(spark: SparkSession, table: str) -> str:
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]


def _shown_batches(spark: SparkSession, table: str) -> dict[str, str] | None:
    """The load batches that ``table`` shows and their places, which never change below its root."""
    if not spark.catalog.tableExists(table):
        return None
    root, shown = _location(spark, table), spark.sql(f"SHOW PARTITIONS {table}").collect()
    return {batch: f"{root}/{batch}" for batch in (row[0].split("=", 1)[1] for row in shown)}


def published_rows(spark: SparkSession, relations: DataFrame) -> list[tuple[str, str, str, int]]:
    """(namespace, name, kind, rows) of each published relation, counted as a reader would."""
    return [(*r, spark.table(f"`{r.namespace}`.`{r.name}`").count()) for r in relations.collect()]
