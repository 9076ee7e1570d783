"""Runnable layer jobs over a folder of landed tables.

Each job takes ``(spark, folder)``: the folder holds the landed tables as
``<name>.parquet``. Jobs that store tables write them below a fresh run folder
inside the cluster's shared checkpoint folder and return the stored result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators.checks import run_suite
from shelfwise.plans import gold as gold_marts
from shelfwise.plans.bronze import bronze
from shelfwise.plans.quality import SUITES
from shelfwise.plans.refresh import Refresh, outcomes_frame
from shelfwise.plans.silver import SILVER_MODELS, silver_from_raw
from shelfwise.session import configure, new_run_folder
from shelfwise.sources.landed import raw_inputs, raw_table, raw_tables
from shelfwise.sources.store import TableStore


def new_store(spark: SparkSession, purpose: str) -> TableStore:
    return TableStore(spark, new_run_folder(spark, purpose))


class LazyModels(Mapping):
    """Named DataFrame plans built on first access and then reused, so a job
    only pays for planning the models it reads."""

    def __init__(self, builders: dict[str, Callable[[], DataFrame]]):
        self._builders = builders
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._builders[name]()
        return self._built[name]

    def __iter__(self):
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)


def lazy_silver(spark: SparkSession, folder: str, run_ts: datetime | None = None) -> Mapping[str, DataFrame]:
    """The seven silver tables as first-build plans (nothing stored)."""
    run_ts = run_ts or datetime.now(timezone.utc)

    def builder(m):
        return lambda: silver_from_raw(m, raw_table(spark, folder, m.raw), run_ts)

    return LazyModels({name: builder(m) for name, m in SILVER_MODELS.items()})


def lazy_gold(silver: Mapping[str, DataFrame]) -> Mapping[str, DataFrame]:
    """The four marts as plans over the given silver tables."""
    s = silver
    return LazyModels({
        "gold_product_stockouts": lambda: gold_marts.product_stockouts(s["silver_inventories"], s["silver_products"]),
        "gold_supplier_performance": lambda: gold_marts.supplier_performance(
            s["silver_shipments"], s["silver_products"], s["silver_suppliers"]
        ),
        "gold_regional_demand": lambda: gold_marts.regional_demand(
            s["silver_sales"], s["silver_store_locations"], s["silver_products"]
        ),
        "gold_warehouse_efficiency": lambda: gold_marts.warehouse_efficiency(
            s["silver_warehouses"], s["silver_inventories"]
        ),
    })


def _stored_silver(spark: SparkSession, folder: str, name: str) -> DataFrame:
    configure(spark)
    model = SILVER_MODELS[name]
    df = silver_from_raw(model, raw_table(spark, folder, model.raw))
    return new_store(spark, "silver").write(df, "silver", name)


def silver_suppliers_job(spark: SparkSession, folder: str) -> DataFrame:
    """First build of the silver supplier dimension, stored."""
    return _stored_silver(spark, folder, "silver_suppliers")


def silver_warehouses_job(spark: SparkSession, folder: str) -> DataFrame:
    """First build of the silver warehouse dimension, stored."""
    return _stored_silver(spark, folder, "silver_warehouses")


def silver_store_locations_job(spark: SparkSession, folder: str) -> DataFrame:
    """First build of the silver store dimension, stored."""
    return _stored_silver(spark, folder, "silver_store_locations")


def silver_products_job(spark: SparkSession, folder: str) -> DataFrame:
    """First build of the silver product dimension with price segments, stored."""
    return _stored_silver(spark, folder, "silver_products")


def silver_inventories_job(spark: SparkSession, folder: str) -> DataFrame:
    """First build of silver inventory snapshots with surrogate keys, stored."""
    return _stored_silver(spark, folder, "silver_inventories")


def silver_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    """First build of the silver sales fact with net amounts, stored."""
    return _stored_silver(spark, folder, "silver_sales")


def silver_shipments_job(spark: SparkSession, folder: str) -> DataFrame:
    """First build of the silver shipment fact with delay and status, stored."""
    return _stored_silver(spark, folder, "silver_shipments")


def _stored_gold(spark: SparkSession, folder: str, name: str) -> DataFrame:
    configure(spark)
    df = lazy_gold(lazy_silver(spark, folder))[name]
    return new_store(spark, "gold").write(df, "gold", name)


def gold_product_stockouts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory snapshots with product attributes and replenishment priority."""
    return _stored_gold(spark, folder, "gold_product_stockouts")


def gold_supplier_performance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Shipments credited to their product's current supplier, with flags."""
    return _stored_gold(spark, folder, "gold_supplier_performance")


def gold_regional_demand_job(spark: SparkSession, folder: str) -> DataFrame:
    """Units and revenue by region, state, city, store name, day, category, brand."""
    return _stored_gold(spark, folder, "gold_regional_demand")


def gold_warehouse_efficiency_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per warehouse and snapshot day: distinct products, units, mean reorder point."""
    return _stored_gold(spark, folder, "gold_warehouse_efficiency")


def _bronze_frames(spark: SparkSession, folder: str, run_ts: datetime) -> dict[str, DataFrame]:
    return {f"bronze_{n}": bronze(df, n, run_ts) for n, df in raw_tables(spark, folder).items()}


def quality_report_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 bronze checks (keys unique and present, foreign keys resolvable)."""
    configure(spark)
    return run_suite(SUITES["bronze"](), _bronze_frames(spark, folder, datetime.now(timezone.utc)))


def quality_report_silver(spark: SparkSession, folder: str) -> DataFrame:
    """The 17 silver checks on first-build silver tables."""
    configure(spark)
    return run_suite(SUITES["silver"](), lazy_silver(spark, folder))


def quality_report_gold(spark: SparkSession, folder: str) -> DataFrame:
    """The 9 gold checks on the four marts."""
    configure(spark)
    return run_suite(SUITES["gold"](), lazy_gold(lazy_silver(spark, folder)))


def gated_refresh(spark: SparkSession, folder: str, warn: frozenset = frozenset()) -> DataFrame:
    """Build and check bronze, silver and gold in turn into a fresh store;
    a layer with a failing blocking check stops the run before the next."""
    configure(spark)
    refresh = Refresh(spark, new_store(spark, "refresh"), raw_inputs(spark, folder), warn=warn)
    return outcomes_frame(spark, refresh.run())
