"""Hand-worked cases of stock losses, supplier records, completeness and changed mart days."""

from datetime import date, datetime

from pyspark.sql import functions as F

from shelfwise.plans.completeness import fill_rates
from shelfwise.plans.mart_changes import SECOND_RUN_FROM, changed_days, refresh_and_compare, two_compared_runs
from shelfwise.plans.marts import MARTS
from shelfwise.plans.stock_losses import missing_stock
from shelfwise.plans.supplier_history import record_when_sent, supplied_products
from shelfwise.session import new_run_folder
from shelfwise.sources.landed import raw_inputs
from shelfwise.sources.store import TableStore


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def jan(day, hour=0):
    return datetime(2026, 1, day, hour)


def test_stock_is_missing_beyond_what_was_shipped_between_two_counts(spark):
    days = {n: date(2026, 1, n) for n in range(1, 30)}
    counts = [("P", days[5], 100), ("P", days[12], 60), ("P", days[19], None), ("P", days[26], 10), ("Q", days[5], 9), ("Q", days[12], 9)]
    snapshots = spark.createDataFrame([("W", *c) for c in counts], "warehouse_id string, product_id string, snapshot_date date, quantity_available bigint")
    # The first day's shipments left after its count, the last day's after the next one.
    sent = [("P", days[4], 1000), ("P", days[5], 20), ("P", days[11], 5), ("P", days[12], 1000), ("P", None, 7), ("Q", days[6], None)]
    shipped = spark.createDataFrame([("W", *s) for s in sent], "warehouse_id string, product_id string, shipment_date date, units bigint")
    assert rows(missing_stock(snapshots, shipped)) == [("W", "P", days[12], days[5], 100, 25, 60, 15)]


def test_shipments_count_for_the_supplier_of_their_day(spark):
    catalogue = [("p", "s1", jan(5, 9)), ("P", "S2", jan(12, 9)), ("P", None, jan(19, 9)), ("Q", "S1", jan(5))]
    products = spark.createDataFrame(
        [(p, "n", "c", "b", s, None, "f", t) for p, s, t in catalogue],
        "product_id string, product_name string, category string, brand string, supplier_id string, unit_price decimal(12,2), "
        "source_file string, ingestion_timestamp timestamp",
    )
    sent = [("P", 1, "LATE"), ("P", 11, "ON_TIME"), ("P", 12, "ON_TIME"), ("P", 19, "IN_TRANSIT"), ("Q", 20, "LATE"), ("X", 20, "LATE")]
    shipments = spark.createDataFrame([(p, date(2026, 1, d), s) for p, d, s in sent], "product_id string, shipment_date date, delivery_status string")
    assert rows(record_when_sent(shipments, supplied_products(products))) == [
        ("S1", 3, 1, 2, 1 / 3, 0, 2), ("S2", 1, 1, 0, 1.0, 0, 1), (None, 1, 0, 0, None, 3, 0),
    ]


def test_completeness_compares_with_strictly_earlier_deliveries(spark):
    values = [("a", "x", 1, jan(1)), ("a", " None ", None, jan(1)), ("b", "none", 1, jan(2)), ("c", "", 1, jan(2)), ("d", "NaT", 1, jan(3))]
    table = spark.createDataFrame(values, "source_file string, name string, number int, ingestion_timestamp timestamp")
    assert rows(fill_rates(table, "t", "source_file")) == [
        ("t", "a", "name", 2, 1, 0.5, None), ("t", "a", "number", 2, 1, 0.5, None),
        ("t", "b", "name", 1, 0, 0.0, 0.5), ("t", "b", "number", 1, 0, 0.0, 0.5),
        ("t", "c", "name", 1, 1, 1.0, 0.5), ("t", "c", "number", 1, 0, 0.0, 0.5),
        ("t", "d", "name", 1, 1, 1.0, 0.5), ("t", "d", "number", 1, 0, 0.0, 0.25),
    ]


def test_changed_rows_count_as_removed_and_added(spark):
    before = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (None, "x")], "day int, value string")
    after = spark.createDataFrame([(1, "a"), (2, None), (2, "b"), (None, "y")], "day int, value string")
    assert rows(changed_days(before, after, "day")) == [(1, 1, 0), (2, 0, 1), (None, 1, 1)]


def test_comparing_days_shuffles_no_whole_rows(spark):
    rows = spark.createDataFrame([(1, "a")], "day int, wide_text string")
    plan = changed_days(rows, rows, "day")._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "hashpartitioning(" in line]
    assert exchanges and not any("wide_text" in line for line in exchanges)


def test_marts_list_the_days_that_new_deliveries_changed(spark, odd):
    store, raw = TableStore(spark, new_run_folder(spark, "compared")), raw_inputs(spark, odd)
    found = {(mart, day): counts for mart, day, *counts in two_compared_runs(spark, store, raw, SECOND_RUN_FROM).collect()}
    for mart in MARTS:
        assert any(name == mart.name for name, _ in found)
        stored = store.read("gold", mart.name)
        full = mart.build({table: store.read("silver", table) for table in mart.tables}, None)
        assert stored.exceptAll(full).isEmpty() and full.exceptAll(stored).isEmpty()
    assert all(removed + added > 0 for removed, added in found.values())
    versions = [store.version_count("gold", mart.name) for mart in MARTS]
    assert refresh_and_compare(spark, store, raw).isEmpty()
    assert versions == [store.version_count("gold", mart.name) for mart in MARTS]
