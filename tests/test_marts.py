"""Marts after changes equal marts built anew, and keep the files of what did not change."""

import pytest
from pyspark.sql import functions as F

from shelfwise.operators.changes import changed_groups
from shelfwise.plans.marts import MARTS, refresh_mart
from shelfwise.plans.refresh import Refresh, upsert_silver, write_silver
from shelfwise.plans.silver import SILVER_MODELS
from shelfwise.session import new_run_folder
from shelfwise.sources.landed import raw_inputs
from shelfwise.sources.store import NO_PART, TableStore

BY_NAME = {mart.name: mart for mart in MARTS}


@pytest.fixture(scope="module")
def built(spark, odd):
    store = TableStore(spark, new_run_folder(spark, "marts"))
    run = Refresh(spark, store, raw_inputs(spark, odd))
    run.refresh_silver()
    assert run.refresh_gold() and not run.refresh_gold()
    return store


@pytest.fixture
def store(built):
    """All marts current, whatever the test before changed."""
    for mart in MARTS:
        refresh_mart(built, mart)
    return built


def anew(store, mart):
    """The mart built from all silver rows at once."""
    return mart.build({table: store.read("silver", table) for table in mart.tables}, None)


def refreshed(store, name):
    """The parts that a refresh rewrites; checks the mart against a full build."""
    mart = BY_NAME[name]
    before = store.parts("gold", name).folders
    refresh_mart(store, mart)
    stored, full = store.read("gold", name), anew(store, mart)
    assert stored.columns == full.columns
    assert stored.exceptAll(full).count() == full.exceptAll(stored).count() == 0
    after = store.parts("gold", name).folders
    assert not refresh_mart(store, mart)
    return {part for part in before.keys() | after.keys() if before.get(part) != after.get(part)}


def upsert_rows(store, name, rows):
    upsert_silver(store, store.write(rows, "staging", name), SILVER_MODELS[name])


def test_one_late_sale_rewrites_one_day(store):
    sale = store.read("silver", "silver_sales").where("transaction_date is not null and quantity_sold > 0").limit(1)
    day = str(sale.first().transaction_date)
    upsert_rows(store, "silver_sales", sale.withColumn("transaction_id", F.lit("T-LATE")))
    assert refreshed(store, "gold_regional_demand") == {day}
    # The other marts do not read sales.
    assert not any(refresh_mart(store, mart) for mart in MARTS)


def test_a_corrected_date_rewrites_both_days(store):
    sale = store.read("silver", "silver_sales").where("transaction_date = date'2026-02-03' and transaction_id is not null").limit(1)
    upsert_rows(store, "silver_sales", sale.withColumn("transaction_date", F.lit("2026-03-04").cast("date")))
    assert refreshed(store, "gold_regional_demand") == {"2026-02-03", "2026-03-04"}


def test_a_recount_rewrites_its_snapshot(store):
    count = store.read("silver", "silver_inventories").where("snapshot_date = date'2026-02-02' and inventory_pk is not null").limit(1)
    upsert_rows(store, "silver_inventories", count.withColumn("quantity_available", F.lit(123456).cast("long")))
    assert refreshed(store, "gold_product_stockouts") == {"2026-02-02"}
    assert refreshed(store, "gold_warehouse_efficiency") <= {"2026-02-02", NO_PART}


def test_a_renamed_supplier_changes_only_its_rows(store):
    mart = store.read("gold", "gold_supplier_performance").where("supplier_id is not null")
    supplier = mart.groupBy("supplier_id").count().orderBy("count", "supplier_id").first().supplier_id
    days = {str(r[0] or NO_PART) for r in mart.where(F.col("supplier_id") == supplier).select("shipment_date").distinct().collect()}
    row = store.read("silver", "silver_suppliers").where(F.col("supplier_id") == supplier)
    before = store.read("gold", "gold_supplier_performance")
    upsert_rows(store, "silver_suppliers", row.limit(1).withColumn("supplier_name", F.lit("Renamed")))
    assert refreshed(store, "gold_supplier_performance") == days
    changed = store.read("gold", "gold_supplier_performance").exceptAll(before)
    assert {r.supplier_id for r in changed.collect()} == {supplier}


def test_only_columns_that_a_mart_shows_matter(store):
    product = store.read("silver", "silver_inventories").where("product_id is not null").join(
        store.read("silver", "silver_products"), "product_id", "left_semi").first().product_id
    row = store.read("silver", "silver_products").where(F.col("product_id") == product).limit(1)
    upsert_rows(store, "silver_products", row.withColumn("unit_price", F.lit(1).cast("decimal(12,2)")))
    assert refreshed(store, "gold_product_stockouts") == refreshed(store, "gold_regional_demand") == set()
    upsert_rows(store, "silver_products", row.withColumn("brand", F.lit("Another")))
    days = {str(r[0] or NO_PART) for r in store.read("silver", "silver_inventories").where(F.col("product_id") == product).select("snapshot_date").distinct().collect()}
    assert refreshed(store, "gold_product_stockouts") == days


def test_warehouses_without_stock(store):
    rows = store.read("silver", "silver_warehouses")
    empty = rows.limit(1).withColumn("warehouse_id", F.lit("WH-NEW")).withColumn("city", F.lit("Lyon"))
    upsert_rows(store, "silver_warehouses", empty)
    assert refreshed(store, "gold_warehouse_efficiency") == {NO_PART}
    # Its first stock takes the place of the row without any.
    stock = store.read("silver", "silver_inventories").where("snapshot_date = date'2026-02-02'").limit(1)
    upsert_rows(store, "silver_inventories", stock.withColumn("warehouse_id", F.lit("WH-NEW")).withColumn("inventory_pk", F.lit("new")))
    assert "2026-02-02" in refreshed(store, "gold_warehouse_efficiency")
    found = store.read("gold", "gold_warehouse_efficiency").where("warehouse_id = 'WH-NEW'").collect()
    assert [str(r.snapshot_date) for r in found] == ["2026-02-02"]


def test_lost_versions_lead_to_a_full_build(spark, store):
    model = SILVER_MODELS["silver_sales"]
    write_silver(store, store.read("silver", "silver_sales").limit(50), model)
    store.drop_replaced_parts("silver", "silver_sales")
    refreshed(store, "gold_regional_demand")


def test_changed_groups_tell_moved_values_and_repeats(spark):
    schema = "k string, a string, b string"
    before = spark.createDataFrame([("x", "1", None), ("y", "1", "1"), ("z", "1", "1"), (None, "1", "1"), ("same", "1", "2")], schema)
    after = spark.createDataFrame([("x", None, "1"), ("y", "1", "1"), ("y", "1", "1"), ("new", "1", "1"), ("same", "1", "2")], schema)
    assert {r.group for r in changed_groups(before, after, F.col("k"), ["a", "b"]).collect()} == {"x", "y", "z", None, "new"}
    assert changed_groups(before, before, F.col("k"), ["a", "b"]).count() == 0
