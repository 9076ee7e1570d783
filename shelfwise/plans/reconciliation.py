"""Comparing each mart's totals with the facts behind it."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans.layer_jobs import new_store
from shelfwise.plans.refresh import Refresh
from shelfwise.session import configure
from shelfwise.sources.landed import raw_inputs

AMOUNT = "decimal(38,2)"
# Mart, its fact table, the mart column that names the owner, and per measure the
# column summed in the facts and in the mart (None counts rows).
MEASURES = (
    ("gold_product_stockouts", "silver_inventories", "product_id", {"rows": None}),
    ("gold_supplier_performance", "silver_shipments", "supplier_id", {"rows": None}),
    (
        "gold_regional_demand",
        "silver_sales",
        "region",
        {
            "total_qty_sold": "quantity_sold",
            "total_gross_revenue": "gross_sale_amount",
            "total_net_revenue": "net_sale_amount",
        },
    ),
    ("gold_warehouse_efficiency", "silver_inventories", "warehouse_id", {"total_units_on_hand": "quantity_available"}),
)


def _totals(df: DataFrame, mart: str, columns: dict[str, str | None], kinds: dict[str, Column]) -> DataFrame:
    """One row per measure with its total over the rows of each kind."""
    def total(column, rows):
        value = F.lit(1) if column is None else F.col(column)
        return F.coalesce(F.sum(F.when(rows, value.cast(AMOUNT))), F.lit(0)).cast(AMOUNT)

    measures = [
        F.struct(F.lit(measure).alias("measure"), *[total(column, rows).alias(kind) for kind, rows in kinds.items()])
        for measure, column in columns.items()
    ]
    return df.agg(F.array(*measures).alias("m")).select(F.lit(mart).alias("mart"), F.inline("m"))


def compare_with_facts(silver: Mapping[str, DataFrame], marts: Mapping[str, DataFrame]) -> DataFrame:
    """What each mart's joins lose, repeat or leave without an owner.

    Only the warehouse mart can lose facts: it starts from the warehouses, the
    others keep every fact row.
    """
    every = F.lit(True)
    parts = []
    for mart, facts, owner, measures in MEASURES:
        in_mart = {measure: None if column is None else measure for measure, column in measures.items()}
        parts.append(_totals(silver[facts], mart, measures, {"fact_total": every}))
        parts.append(_totals(marts[mart], mart, in_mart, {"mart_total": every, "unattributed": F.col(owner).isNull()}))
        if mart == "gold_warehouse_efficiency":
            unknown = silver[facts].join(silver["silver_warehouses"].select("warehouse_id"), "warehouse_id", "left_anti")
            parts.append(_totals(unknown, mart, measures, {"lost": every}))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    sums = rows.groupBy("mart", "measure").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(AMOUNT).alias(c) for c in ("fact_total", "mart_total", "lost", "unattributed")]
    )
    repeated = (F.col("mart_total") - F.col("fact_total") + F.col("lost")).cast(AMOUNT)
    return sums.select("mart", "measure", "fact_total", "mart_total", "lost", repeated.alias("repeated"), "unattributed")


def reconcile_marts_with_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the silver tables and marts, then compare their totals."""
    configure(spark)
    refresh = Refresh(spark, new_store(spark, "reconcile"), raw_inputs(spark, folder))
    refresh.refresh_silver()
    refresh.refresh_gold()
    return compare_with_facts(refresh.silver_models(), refresh.gold_models())
