"""The declared data checks of each layer: 20 bronze, 17 silver, 9 gold."""

from __future__ import annotations

from dataclasses import replace

from shelfwise.functions.labels import (
    DELIVERY_STATUSES,
    PRICE_SEGMENTS,
    REPLENISHMENT_PRIORITIES,
    STOCK_STATUSES,
)
from shelfwise.operators.checks import Check, Suite, suite_sql
from shelfwise.plans.gold import with_gold_sql
from shelfwise.plans.silver import with_silver_sql
from shelfwise.sources.landed import RAW_TABLES_SQL

# Declared unique keys of the bronze models that have one.
BRONZE_KEYS = (
    ("bronze_suppliers", "supplier_id"),
    ("bronze_warehouses", "warehouse_id"),
    ("bronze_store_locations", "store_id"),
    ("bronze_products", "product_id"),
    ("bronze_sales", "transaction_id"),
    ("bronze_shipments", "shipment_id"),
)

# Declared foreign keys of the bronze models: (child, column, parent, parent column).
BRONZE_RELATIONSHIPS = (
    ("bronze_products", "supplier_id", "bronze_suppliers", "supplier_id"),
    ("bronze_inventories", "warehouse_id", "bronze_warehouses", "warehouse_id"),
    ("bronze_inventories", "product_id", "bronze_products", "product_id"),
    ("bronze_sales", "store_id", "bronze_store_locations", "store_id"),
    ("bronze_sales", "product_id", "bronze_products", "product_id"),
    ("bronze_shipments", "warehouse_id", "bronze_warehouses", "warehouse_id"),
    ("bronze_shipments", "store_id", "bronze_store_locations", "store_id"),
    ("bronze_shipments", "product_id", "bronze_products", "product_id"),
)

SILVER_KEYS = (
    ("silver_suppliers", "supplier_id"),
    ("silver_warehouses", "warehouse_id"),
    ("silver_store_locations", "store_id"),
    ("silver_products", "product_id"),
    ("silver_inventories", "inventory_pk"),
    ("silver_sales", "transaction_id"),
    ("silver_shipments", "shipment_id"),
)


def _order(checks: list[Check]) -> list[Check]:
    """Checks grouped by model in declaration order."""
    models: list[str] = []
    for c in checks:
        if c.model not in models:
            models.append(c.model)
    return [c for m in models for c in checks if c.model == m]


def bronze_suite(warn: frozenset[tuple[str, str, str]] = frozenset()) -> Suite:
    checks = []
    for model, col in BRONZE_KEYS:
        checks += [Check(model, col, "unique"), Check(model, col, "not_null")]
    for child, col, parent, pcol in BRONZE_RELATIONSHIPS:
        checks.append(Check(child, col, "relationships", parent_model=parent, parent_column=pcol))
    return Suite("bronze", _with_severity(_order(checks), warn))


def silver_suite(warn: frozenset[tuple[str, str, str]] = frozenset()) -> Suite:
    checks = []
    for model, col in SILVER_KEYS:
        checks += [Check(model, col, "unique"), Check(model, col, "not_null")]
    checks += [
        Check("silver_products", "price_segment", "accepted_values", PRICE_SEGMENTS),
        Check("silver_inventories", "stock_status", "accepted_values", STOCK_STATUSES),
        Check("silver_shipments", "delivery_status", "accepted_values", DELIVERY_STATUSES),
    ]
    return Suite("silver", _with_severity(_order(checks), warn))


def gold_suite(warn: frozenset[tuple[str, str, str]] = frozenset()) -> Suite:
    checks = [
        Check("gold_product_stockouts", "inventory_pk", "unique"),
        Check("gold_product_stockouts", "inventory_pk", "not_null"),
        Check("gold_product_stockouts", "stock_status", "accepted_values", STOCK_STATUSES),
        Check("gold_product_stockouts", "replenishment_priority", "accepted_values", REPLENISHMENT_PRIORITIES),
        Check("gold_supplier_performance", "shipment_id", "unique"),
        Check("gold_supplier_performance", "shipment_id", "not_null"),
        Check("gold_supplier_performance", "delivery_status", "accepted_values", DELIVERY_STATUSES),
        Check("gold_regional_demand", "region", "not_null"),
        Check("gold_warehouse_efficiency", "warehouse_id", "not_null"),
    ]
    return Suite("gold", _with_severity(checks, warn))


def _with_severity(checks: list[Check], warn: frozenset[tuple[str, str, str]]) -> list[Check]:
    """Mark the (model, column, check) triples in ``warn`` as non-blocking."""
    return [replace(c, severity="warn") if (c.model, c.column, c.kind) in warn else c for c in checks]


SUITES = {"bronze": bronze_suite, "silver": silver_suite, "gold": gold_suite}


def every_check() -> frozenset[tuple[str, str, str]]:
    """All declared checks, to be passed as the ones that only warn."""
    return frozenset((c.model, c.column, c.kind) for suite in SUITES.values() for c in suite().checks)


def _bronze_relations_sql() -> str:
    return ",\n".join(f"bronze_{name} AS ({sql})" for name, sql in RAW_TABLES_SQL.items())


def quality_report_sql(layer: str) -> str:
    """Expected-result SQL (DuckDB dialect) for a layer's report over the landed tables."""
    body = suite_sql(SUITES[layer]())
    if layer == "bronze":
        return f"WITH {_bronze_relations_sql()}\n{body}"
    if layer == "silver":
        return with_silver_sql(body)
    return with_gold_sql(body)
