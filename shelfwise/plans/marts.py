"""Keeping the gold marts current by recomputing only what changed.

A mart is stored in parts by the day of its facts and notes the silver
versions it was built from. A refresh compares those versions with the current
ones: days whose facts changed are recomputed, and so are days with facts of a
changed product, store, supplier or warehouse. All other parts keep their files.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.changes import changed_groups
from shelfwise.plans import gold
from shelfwise.sources.store import NO_PART, TableStore

BUILT_FROM = "built_from"  # the note each mart version carries


@dataclass(frozen=True)
class Lookup:
    """A smaller table whose rows reach the facts by ``key``, held by the facts or by ``through``."""

    table: str
    key: str
    columns: tuple[str, ...]  # those that the mart shows
    through: "Lookup | None" = None


@dataclass(frozen=True)
class Mart:
    """``build`` gets the silver tables and, when only some parts are recomputed, the mart's other rows."""

    name: str
    facts: str
    columns: tuple[str, ...]  # of the facts, those that the mart depends on
    day: str  # a column of both facts and mart
    lookups: tuple[Lookup, ...]
    build: Callable[[Mapping[str, DataFrame], DataFrame | None], DataFrame]
    facts_optional: bool = False  # has rows without facts, in the part without a day

    @property
    def part(self) -> Column:
        return F.coalesce(F.col(self.day).cast("string"), F.lit(NO_PART))

    @property
    def tables(self) -> tuple[str, ...]:
        return (self.facts, *(x.table for x in self.lookups))

    def within(self, parts: set[str]) -> Column:
        """Rows of ``parts``, with bounds on the day that let scans skip files."""
        days = sorted(date.fromisoformat(x) for x in parts - {NO_PART})
        undated = F.col(self.day).isNull() & F.lit(NO_PART in parts)
        if not days:
            return undated
        return (F.col(self.day).between(F.lit(days[0]), F.lit(days[-1])) | undated) & self.part.isin(*parts)


_PRODUCTS = Lookup("silver_products", "product_id", ("category", "brand"))
_SUPPLIED = Lookup("silver_products", "product_id", ("supplier_id", "product_name"))

MARTS = (
    Mart(
        "gold_product_stockouts",
        "silver_inventories",
        ("inventory_pk", "product_id", "warehouse_id", "quantity_available", "reorder_threshold", "stock_status"),
        "snapshot_date",
        (Lookup("silver_products", "product_id", ("product_name", "category", "brand", "price_segment")),),
        lambda s, _: gold.product_stockouts(s["silver_inventories"], s["silver_products"]),
    ),
    Mart(
        "gold_supplier_performance",
        "silver_shipments",
        ("shipment_id", "product_id", "shipment_date", "carrier", "delivery_status", "delivery_delay_days"),
        "shipment_date",
        (_SUPPLIED, Lookup("silver_suppliers", "supplier_id", ("supplier_name", "category"), _SUPPLIED)),
        lambda s, _: gold.supplier_performance(s["silver_shipments"], s["silver_products"], s["silver_suppliers"]),
    ),
    Mart(
        "gold_regional_demand",
        "silver_sales",
        ("store_id", "product_id", "quantity_sold", "gross_sale_amount", "net_sale_amount"),
        "transaction_date",
        (_PRODUCTS, Lookup("silver_store_locations", "store_id", ("region", "state", "city", "store_name"))),
        lambda s, _: gold.regional_demand(s["silver_sales"], s["silver_store_locations"], s["silver_products"]),
    ),
    Mart(
        "gold_warehouse_efficiency",
        "silver_inventories",
        ("warehouse_id", "product_id", "quantity_available", "reorder_threshold"),
        "snapshot_date",
        (Lookup("silver_warehouses", "warehouse_id", ("city", "state")),),
        lambda s, others: gold.warehouse_efficiency(s["silver_warehouses"], s["silver_inventories"], others),
        facts_optional=True,
    ),
)


def touched_parts(store: TableStore, mart: Mart, before: dict[str, str], after: dict[str, str]) -> set[str] | None:
    """Parts of the mart that may differ between two sets of silver versions; None if an old one is gone.

    What reaches the driver is at most one entry per day that the mart covers.
    """
    versions = {}
    for table in mart.tables:
        versions[table] = store.changed_rows(before[table], after[table])
        if versions[table] is None:
            return None
    found = [changed_groups(*versions[mart.facts], mart.part, mart.columns)]
    facts = store.read_version(after[mart.facts])
    for lookup in mart.lookups:
        if before[lookup.table] == after[lookup.table]:
            continue
        ids = changed_groups(*versions[lookup.table], F.col(lookup.key), lookup.columns)
        key = lookup.key
        if lookup.through:
            holders = store.read_version(after[lookup.through.table])
            ids = holders.join(ids, F.col(key) == F.col("group"), "left_semi").select(F.col(lookup.through.key).alias("group"))
            key = lookup.through.key
        found.append(facts.join(ids, F.col(key) == F.col("group"), "left_semi").select(mart.part.alias("group")))
    touched = {row[0] for row in reduce(DataFrame.union, found).distinct().collect()}
    return touched | {NO_PART} if mart.facts_optional else touched


def refresh_mart(store: TableStore, mart: Mart) -> bool:
    """Bring one mart up to the current silver versions; returns whether it had other ones before."""
    current = {table: store.current_path("silver", table) for table in mart.tables}
    stored = store.current_path("gold", mart.name)
    noted = stored and store.noted(stored, BUILT_FROM)
    before = json.loads(noted) if noted else None
    if before == current:
        return False
    touched = touched_parts(store, mart, before, current) if before else None
    silver = {table: store.read_version(path) for table, path in current.items()}
    if touched is None:
        store.write_parts(mart.build(silver, None), "gold", mart.name, mart.day)
    elif touched:
        silver[mart.facts] = silver[mart.facts].where(mart.within(touched))
        others = store.read_version(stored).where(~mart.part.isin(*touched))
        store.write_parts(mart.build(silver, others), "gold", mart.name, mart.day, touched)
    # Noted last: after a stop in between the mart is built anew.
    store.note(store.current_path("gold", mart.name), BUILT_FROM, json.dumps(current))
    return True
