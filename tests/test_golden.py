"""Hand-built edge cases for every rule branch, NULL path and orphan key.

All rows below are made up for the tests.
"""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.parsing import parse_day_first_date
from shelfwise.operators.checks import run_suite
from shelfwise.plans import gold
from shelfwise.plans.bronze import bronze
from shelfwise.plans.quality import bronze_suite
from shelfwise.plans.silver import SILVER_MODELS, silver_from_raw
from shelfwise.plans.silver import silver as silver_rows
from shelfwise.sources.landed import sales_rejects, type_sales
from shelfwise.sources.rawload import RawLoad
from shelfwise.sources.store import TableStore

T0 = datetime(2026, 3, 14, tzinfo=timezone.utc)
DAY = date(2026, 3, 10)


@pytest.fixture(scope="module")
def raw(spark):
    d = {}
    d["suppliers"] = spark.createDataFrame(
        [("S1", " Acme ", "Tools", "US", "suppliers/a.csv", T0)],
        "supplier_id string, supplier_name string, category string, country string, source_file string, ingestion_timestamp timestamp",
    )
    d["warehouses"] = spark.createDataFrame(
        [("WH-1", "Dallas", "TX", "w.csv", T0), ("WH-2", "Reno", "NV", "w.csv", T0)],
        "warehouse_id string, city string, state string, source_file string, ingestion_timestamp timestamp",
    )
    d["store_locations"] = spark.createDataFrame(
        [("ST-1", "Main St", "Austin", "TX", "South", date(2020, 4, 3), T0),
         ("ST-2", "Main St", "Austin", "TX", "South", date(2020, 4, 3), T0)],
        "store_id string, store_name string, city string, state string, region string, store_open_date date, ingestion_timestamp timestamp",
    )
    d["products"] = spark.createDataFrame(
        [("P-1", "Drill", "Tools", "Bolt", "S1", Decimal("500.01"), "p.csv", T0),
         (" p-2 ", "Saw", "Tools", "Bolt", "s1", Decimal("500.00"), "p.csv", T0),
         ("P-3", "Tape", "Office", "Stik", "S9", Decimal("100.00"), "p.csv", T0),
         ("P-4", "Glue", "Office", "Stik", None, None, "p.csv", T0)],
        "product_id string, product_name string, category string, brand string, supplier_id string, unit_price decimal(12,2), source_file string, ingestion_timestamp timestamp",
    )
    d["inventories"] = spark.createDataFrame(
        [("WH-1", "P-1", 0, 10, DAY, "i.parquet", T0), ("WH-1", "P-2", 0, 10, DAY, "i.parquet", T0),
         ("WH-1", "P-3", 10, 10, DAY, "i.parquet", T0), ("WH-1", "P-4", None, 5, DAY, "i.parquet", T0),
         ("WH-1", "P-9", -1, 5, DAY, "i.parquet", T0)],
        "warehouse_id string, product_id string, quantity_available bigint, reorder_threshold bigint, snapshot_date date, source_file string, ingestion_timestamp timestamp",
    )
    ts = datetime(2026, 3, 10, 12, 0, 0)
    d["sales"] = spark.createDataFrame(
        [("TX-1", "ST-1", "P-1", 1, Decimal("10.05"), Decimal("0.50"), Decimal("10.05"), ts, "sales_2026_03_10", T0),
         ("TX-2", "ST-2", "P-2", 2, Decimal("50.00"), None, Decimal("100.00"), ts, "sales_2026_03_10", T0),
         ("TX-3", "ST-9", "P-3", 1, Decimal("20.00"), Decimal("10.00"), Decimal("20.00"), ts, "sales_2026_03_10", T0)],
        "transaction_id string, store_id string, product_id string, quantity_sold bigint, unit_price decimal(12,2), discount_pct decimal(5,2), sale_amount decimal(15,2), transaction_timestamp timestamp_ntz, shard_name string, ingestion_timestamp timestamp",
    )
    exp = date(2026, 3, 12)
    d["shipments"] = spark.createDataFrame(
        [(f"SH-{i}", "WH-1", "ST-1", p, 1, DAY, e, a, "Swift", "s.csv", T0)
         for i, (p, e, a) in enumerate(
            [("P-1", exp, date(2026, 3, 12)), ("P-1", exp, date(2026, 3, 11)), ("P-1", exp, date(2026, 3, 14)),
             ("P-3", exp, None), ("P-1", None, date(2026, 3, 12))], start=1)],
        "shipment_id string, warehouse_id string, store_id string, product_id string, quantity_shipped bigint, shipment_date date, expected_delivery_date date, actual_delivery_date date, carrier string, source_file string, ingestion_timestamp timestamp",
    )
    return d


@pytest.fixture(scope="module")
def silver(raw):
    return {n: silver_from_raw(m, raw[m.raw]) for n, m in SILVER_MODELS.items()}


def test_price_segments_at_the_boundaries(silver):
    got = {r.product_id: r.price_segment for r in silver["silver_products"].collect()}
    assert got == {"P-1": "HIGH_VALUE", "P-2": "MEDIUM_VALUE", "P-3": "STANDARD_VALUE", "P-4": "STANDARD_VALUE"}


def test_stock_status_priority_and_orphans(silver):
    inv = {r.product_id: r for r in silver["silver_inventories"].collect()}
    assert inv["P-1"].inventory_pk == "4191567960bfa871d82db23fdc014eb0"
    assert {p: r.stock_status for p, r in inv.items()} == {
        "P-1": "OUT_OF_STOCK", "P-2": "OUT_OF_STOCK", "P-3": "LOW_STOCK", "P-4": "HEALTHY", "P-9": "LOW_STOCK"}
    g1 = gold.product_stockouts(silver["silver_inventories"], silver["silver_products"]).collect()
    by_qty = {(r.quantity_available, r.replenishment_priority, r.product_id) for r in g1}
    assert by_qty == {(0, "CRITICAL", "P-1"), (0, "URGENT", "P-2"), (10, "WARNING", "P-3"),
                      (None, "STABLE", "P-4"), (-1, "WARNING", None)}


def test_warehouse_efficiency_keeps_empty_warehouse(silver):
    rows = {r.warehouse_id: tuple(r) for r in gold.warehouse_efficiency(
        silver["silver_warehouses"], silver["silver_inventories"]).collect()}
    assert rows["WH-1"] == ("WH-1", "Dallas", "TX", DAY, 5, 9, 8.0)
    assert rows["WH-2"] == ("WH-2", "Reno", "NV", None, 0, None, None)


def test_net_amounts_and_regional_demand(silver):
    net = {r.transaction_id: r.net_sale_amount for r in silver["silver_sales"].collect()}
    assert net == {"TX-1": Decimal("5.03"), "TX-2": Decimal("100.00"), "TX-3": Decimal("-180.00")}
    g3 = {tuple(r) for r in gold.regional_demand(
        silver["silver_sales"], silver["silver_store_locations"], silver["silver_products"]).collect()}
    assert g3 == {
        ("South", "TX", "Austin", "Main St", DAY, "Tools", "Bolt", 3, Decimal("110.05"), Decimal("105.03")),
        (None, None, None, None, DAY, "Office", "Stik", 1, Decimal("20.00"), Decimal("-180.00")),
    }


def test_delivery_status_delay_flags_and_supplier(silver):
    g2 = {r.shipment_id: (r.delivery_delay_days, r.delivery_status, r.is_late_flag, r.is_on_time_flag, r.supplier_id)
          for r in gold.supplier_performance(
              silver["silver_shipments"], silver["silver_products"], silver["silver_suppliers"]).collect()}
    assert g2 == {
        "SH-1": (0, "ON_TIME", 0, 1, "S1"), "SH-2": (-1, "ON_TIME", 0, 1, "S1"), "SH-3": (2, "LATE", 1, 0, "S1"),
        "SH-4": (None, "IN_TRANSIT", 0, 0, None), "SH-5": (None, "LATE", 1, 0, "S1")}


def test_bronze_report_counts_exactly_the_planted_faults(raw):
    models = {f"bronze_{n}": bronze(df, n) for n, df in raw.items()}
    failing = {(r.model, r.column_name, r.check_name): r.failures
               for r in run_suite(bronze_suite(), models).collect() if r.status == "fail"}
    assert failing == {
        ("bronze_products", "supplier_id", "relationships"): 2,
        ("bronze_inventories", "product_id", "relationships"): 2,
        ("bronze_sales", "store_id", "relationships"): 1,
        ("bronze_sales", "product_id", "relationships"): 1,
    }


def test_dedup_before_cleaning_keeps_two_spellings(spark, raw):
    # Two spellings of one key in one delivery (made up for the test).
    extra = spark.createDataFrame(
        [("p-1 ", "Drill 2", "Tools", "Bolt", "S1", Decimal("9.00"), "p.csv", T0)], raw["products"].schema
    )
    rows = silver_from_raw(SILVER_MODELS["silver_products"], raw["products"].unionByName(extra))
    assert rows.where(F.col("product_id") == "P-1").count() == 2


def test_latest_landing_then_greater_source_wins(spark, raw):
    t1 = datetime(2026, 3, 15, tzinfo=timezone.utc)
    rows = spark.createDataFrame(
        [("S1", "Old", "Tools", "US", "a.csv", T0), ("S1", "New", "Tools", "US", "a.csv", t1),
         ("S2", "From a", "Tools", "US", "a.csv", T0), ("S2", "From b", "Tools", "US", "b.csv", T0),
         ("S3", None, "Tools", "US", "a.csv", T0), ("S3", "Named", "Tools", "US", "a.csv", T0)],
        raw["suppliers"].schema,
    )
    got = {r.supplier_id: r.supplier_name for r in silver_from_raw(SILVER_MODELS["silver_suppliers"], rows).collect()}
    assert got == {"S1": "New", "S2": "From b", "S3": "Named"}


def test_sales_text_conversion_and_reasons(spark):
    # Point-of-sale text rows made up for the test, covering each rule.
    cols = "transaction_id string, store_id string, product_id string, quantity_sold string, unit_price string, discount_pct string, sale_amount string, transaction_timestamp string, shard_name string, ingestion_timestamp timestamp"
    rows = [
        ("A", "s", "p", "3.0", "10", "0.125", "30", "2026-01-02T03:04:05", "sales_2026_01_02", T0),
        ("B", "s", "p", " None ", "nan", "NaN", "", "NaT", "sales_2026_01_02", T0),
        ("C", "s", "p", "3.5", "10", "0", "30", "2026-01-02 03:04:05.123456", "sales_2026_01_02", T0),
        ("D", "s", "p", "1", "oops", "0", "30", "2026-01-02 03:04:05", "sales_2026_01_02", T0),
        ("E", "s", "p", "1", "10", "0", "30", "2026-02-30 03:04:05", "sales_2026_01_02", T0),
        ("F", "s", "p", "-1", "10", "10", "-12.345", "2026-01-02 03:04:05.1234567", "sales_2026_01_02", T0),
        ("G", "s", "p", "1", "10", "1000", "30", "2026-01-02 03:04:05", "sales_2026_01_02", T0),
    ]
    df = spark.createDataFrame(rows, cols)
    typed = {r.transaction_id: r for r in type_sales(df).collect()}
    assert set(typed) == {"A", "B"}
    a = typed["A"]
    assert (a.quantity_sold, a.unit_price, a.discount_pct, a.sale_amount) == (3, Decimal("10.00"), Decimal("0.13"), Decimal("30.00"))
    assert a.transaction_timestamp == datetime(2026, 1, 2, 3, 4, 5)
    b = typed["B"]
    assert (b.quantity_sold, b.unit_price, b.discount_pct, b.sale_amount, b.transaction_timestamp) == (None,) * 5
    reasons = {r.transaction_id: r.reason for r in sales_rejects(df).collect()}
    assert reasons == {"C": "quantity_sold", "D": "unit_price", "E": "transaction_timestamp",
                       "F": "transaction_timestamp", "G": "discount_pct"}


@pytest.mark.parametrize(
    "text,expected",
    [("03/04/2012", date(2012, 4, 3)), ("4/7/2011", date(2011, 7, 4)), ("19-5-2009", date(2009, 5, 19)),
     ("14.02.2006", date(2006, 2, 14)), ("2011-05-22", date(2011, 5, 22)), ("31/02/2020", None), ("TBD", None),
     ("n/a", None), ("", None), (None, None), (" 03/04/2012", None), ("03/04/12", None)],
)
def test_day_first_dates(spark, text, expected):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(parse_day_first_date(F.col("v"))).first()[0] == expected


def test_normalize_first_merges_spellings(spark, raw):
    # Two spellings of one key, the later one tidy (made up for the test).
    t1 = datetime(2026, 3, 15, tzinfo=timezone.utc)
    extra = spark.createDataFrame(
        [("p-1 ", "Drill 2", "Tools", "Bolt", "S1", Decimal("9.00"), "p.csv", t1)], raw["products"].schema
    )
    b = bronze(raw["products"].unionByName(extra), "products", keep_source=True)
    rows = silver_rows(SILVER_MODELS["silver_products"], b, normalize_first=True).where(F.col("product_id") == "P-1")
    assert [r.product_name for r in rows.collect()] == ["Drill 2"]


@pytest.mark.parametrize("policy,loaded,rejected", [("continue", 1, 1), ("skip_file", 0, 2)])
def test_load_error_policies(spark, tmp_path, policy, loaded, rejected):
    # Two landed rows of one file, one unconvertible (made up for the test).
    landed = spark.createDataFrame(
        [("WH-1", "P-1", "5", "2", "2026-03-09", "inventory/a.csv", T0),
         ("WH-1", "P-2", "oops", "2", "2026-03-09", "inventory/a.csv", T0)],
        "WAREHOUSE_ID string, product_id string, quantity_available string, reorder_threshold string, snapshot_date string, source_file string, ingestion_timestamp timestamp",
    )
    load = RawLoad(spark, TableStore(spark, str(tmp_path)), on_error=policy)
    load.create_tables()
    load.load_table("inventories", landed, "source_file")
    assert load.raw("inventories").count() == loaded
    assert load.rejects("inventories").count() == rejected
    assert not load.load_table("inventories", landed, "source_file")


def test_load_abort_policy_raises(spark, tmp_path):
    landed = spark.createDataFrame(
        [("WH-1", "P-2", "oops", "2", "2026-03-09", "inventory/a.csv", T0)],
        "warehouse_id string, product_id string, quantity_available string, reorder_threshold string, snapshot_date string, source_file string, ingestion_timestamp timestamp",
    )
    with pytest.raises(ValueError):
        RawLoad(spark, TableStore(spark, str(tmp_path)), on_error="abort").load_table("inventories", landed, "source_file")
