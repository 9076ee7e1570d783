"""Hand-worked cases of the planning, feed and reconciliation jobs, and the recurring run."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from shelfwise.plans.forecasting import backtest_forecast, forecast_errors
from shelfwise.plans.pipeline import FIRST_RUN_BEFORE, load_and_publish, two_published_runs
from shelfwise.plans.quality import every_check
from shelfwise.plans.reconciliation import compare_with_facts
from shelfwise.plans.sales_watch import contradictory_sales, feed_status, restated_revenue
from shelfwise.plans.stock_planning import cover_shortages, stockout_impact
from shelfwise.session import new_run_folder
from shelfwise.sources.store import TableStore

DAY = date(2026, 3, 30)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_shortages_take_spare_stock_before_buying(spark):
    stock = [
        ("W1", "P", DAY, 0, 9),  # lacks 10
        ("W2", "P", DAY, 5, 9),  # lacks 5
        ("W3", "P", DAY, 20, 11),  # spares 8
        ("W4", "P", DAY, 3, -4),  # spares 2: a negative threshold counts as 0
        ("W5", "P", DAY, 10, 9),  # neither
        ("W6", "P", DAY, None, 9),
        ("W1", "Q", DAY, 0, 0),  # lacks 1, has no supplier
        ("W1", "P", date(2026, 3, 23), 0, 99),
    ]
    snapshots = spark.createDataFrame(
        stock, "warehouse_id string, product_id string, snapshot_date date, quantity_available int, reorder_threshold int"
    )
    t1, t2 = datetime(2026, 1, 1), datetime(2026, 1, 2)
    products = spark.createDataFrame(
        [("P", "S9", t1), ("P", "S1", t2), ("P", "S2", t2), ("P", None, t2)],
        "product_id string, supplier_id string, ingestion_timestamp timestamp",
    )
    assert rows(cover_shortages(snapshots, products, DAY)) == [
        ("P", "W1", "TRANSFER", "W3", 8),
        ("P", "W1", "TRANSFER", "W4", 2),
        ("P", "W2", "PURCHASE", "S2", 5),
        ("Q", "W1", "PURCHASE", None, 1),
    ]
    assert rows(cover_shortages(snapshots.limit(0), products, DAY)) == []


def test_stockouts_cost_the_sales_of_weeks_with_stock(spark):
    sales = spark.createDataFrame(
        [("P", date(2026, 1, 5), 4, Decimal(40)), ("P", date(2026, 1, 13), 1, Decimal(10)), ("Q", date(2026, 1, 18), 1, None)],
        "product_id string, transaction_date date, quantity_sold bigint, net_sale_amount decimal(15,2)",
    )
    snapshots = spark.createDataFrame(
        [("P", date(2026, 1, 6), 3), ("P", date(2026, 1, 6), 0), ("P", date(2026, 1, 12), 0),
         ("Q", date(2026, 1, 5), 0), ("Q", date(2026, 1, 12), None), ("Q", date(2026, 1, 19), 5)],
        "product_id string, snapshot_date date, quantity_available int",
    )
    assert rows(stockout_impact(snapshots, sales)) == [
        ("P", 1, 1, 1.0, 4.0, 3.0, 30.0),
        ("Q", 1, 0, 0.0, None, None, None),
    ]
    assert rows(stockout_impact(snapshots, sales.limit(0))) == []


def test_contradictory_amounts_and_discounts(spark):
    cases = [("right", 2, "5.00", "0.50", "10.00"), ("differs", 2, "5.00", "0.00", "10.01"), ("percent", 2, "5.00", "10.00", "10.00"),
             ("return", -2, "5.00", "1.00", "-10.00"), ("unknown", None, "5.00", "0.00", "7.00")]
    sales = spark.createDataFrame(cases, "transaction_id string, quantity_sold bigint, unit_price string, discount_pct string, gross_sale_amount string")
    typed = sales.withColumns({
        "unit_price": F.col("unit_price").cast("decimal(12,2)"),
        "discount_pct": F.col("discount_pct").cast("decimal(5,2)"),
        "gross_sale_amount": F.col("gross_sale_amount").cast("decimal(15,2)"),
        "net_sale_amount": F.lit(None).cast("decimal(15,2)"),
        "store_id": F.lit("S"),
        "product_id": F.lit("P"),
    })
    found = contradictory_sales(typed).select("transaction_id", "amount_differs", "discount_invalid")
    assert rows(found) == [("differs", True, False), ("percent", False, True)]


def test_feed_days_against_the_same_weekday(spark):
    sizes = {"sales_2026_01_01": 10, "sales_2026_01_08": 4, "sales_2026_01_15": 15, "sales_backup": 3}
    shards = spark.createDataFrame([(name,) for name, n in sizes.items() for _ in range(n)], "shard_name string")
    status = {r.shard_day.day: (r.rows, r.typical_rows, r.status) for r in feed_status(shards).collect()}
    assert len(status) == 15
    assert status[1] == (10, None, "NEW")
    assert status[2] == (0, None, "MISSING")
    assert status[8] == (4, 10.0, "LOW")
    assert status[15] == (15, 7.0, "HIGH")
    assert rows(feed_status(shards.limit(0))) == []


def test_restated_revenue_counts_late_and_corrected_sales(spark):
    first, later = datetime(2026, 1, 2), datetime(2026, 1, 3)
    sales = [("T1", "10", "2026-01-01", "sales_2026_01_01", first), ("T1", "12", "2026-01-01", "sales_2026_01_02", later),
             ("T2", "5", "2026-01-01", "sales_2026_01_02", later), ("T3", "7", "2025-12-31", "sales_2026_01_01", first)]
    raw = spark.createDataFrame(sales, "transaction_id string, amount string, day string, shard_name string, ingestion_timestamp timestamp").select(
        "transaction_id", F.lit("S").alias("store_id"), F.lit("P").alias("product_id"), F.lit(1).cast("bigint").alias("quantity_sold"),
        F.lit(None).cast("decimal(12,2)").alias("unit_price"), F.lit(None).cast("decimal(5,2)").alias("discount_pct"),
        F.col("amount").cast("decimal(15,2)").alias("sale_amount"), F.col("day").cast("timestamp_ntz").alias("transaction_timestamp"),
        "shard_name", "ingestion_timestamp",
    )
    assert rows(restated_revenue(raw, raw)) == [
        (date(2025, 12, 31), None, None, 1, Decimal(7), None),
        (date(2026, 1, 1), 1, Decimal(10), 2, Decimal(17), Decimal(7)),
    ]


def test_backtest_never_sees_the_forecast_weeks(spark):
    # Two units a week from Monday 5 January for six weeks, then ten a week.
    days = [(date.fromordinal(date(2026, 1, 5).toordinal() + 7 * w), 2 if w < 6 else 10) for w in range(10)]
    sales = spark.createDataFrame(
        [("S", "P", d, n) for d, n in days] + [("S", "P", date(2026, 3, 15), 0), ("S", "new", date(2026, 3, 9), 1)],
        "store_id string, product_id string, transaction_date date, quantity_sold bigint",
    )
    stores = spark.createDataFrame([("S", "West")], "store_id string, region string")
    out = backtest_forecast(sales, stores)
    known = out.where("product_id = 'P'").orderBy("week_start").collect()
    assert [(r.week_start, r.actual_units, r.baseline_units, round(r.forecast_units, 9)) for r in known] == [
        (d, 10, 2.0, 2.0) for d, _ in days[6:]
    ]
    assert out.where("product_id = 'new'").agg(F.sum("actual_units"), F.sum("forecast_units")).first()[:] == (1, 0.0)
    assert forecast_errors(out).count() == 4
    assert rows(backtest_forecast(sales.limit(0), stores)) == []


def test_marts_against_facts(spark):
    stock = spark.createDataFrame([("W1", 5), ("W2", 7), (None, 1)], "warehouse_id string, quantity_available bigint")
    shipments = spark.createDataFrame([("A",)], "shipment_id string")
    sales = spark.createDataFrame([(3, 9, None)], "quantity_sold bigint, gross_sale_amount int, net_sale_amount int")
    silver = {"silver_inventories": stock, "silver_shipments": shipments, "silver_sales": sales,
              "silver_warehouses": spark.createDataFrame([("W1",), ("W1",)], "warehouse_id string")}
    marts = {
        "gold_product_stockouts": spark.createDataFrame([("P",), (None,), (None,)], "product_id string"),
        "gold_supplier_performance": spark.createDataFrame([("S",), ("S",)], "supplier_id string"),
        "gold_regional_demand": spark.createDataFrame(
            [(None, 3, 9, None)], "region string, total_qty_sold bigint, total_gross_revenue int, total_net_revenue int"
        ),
        "gold_warehouse_efficiency": spark.createDataFrame([("W1", 10)], "warehouse_id string, total_units_on_hand bigint"),
    }
    found = {(r.mart[5:], r.measure): tuple(map(int, r[2:])) for r in compare_with_facts(silver, marts).collect()}
    assert found == {
        ("product_stockouts", "rows"): (3, 3, 0, 0, 2),
        ("supplier_performance", "rows"): (1, 2, 0, 1, 0),
        ("regional_demand", "total_qty_sold"): (3, 3, 0, 0, 3),
        ("regional_demand", "total_gross_revenue"): (9, 9, 0, 0, 9),
        ("regional_demand", "total_net_revenue"): (0, 0, 0, 0, 0),
        ("warehouse_efficiency", "total_units_on_hand"): (13, 10, 8, 5, 0),
    }


def test_recurring_runs_publish_all_that_was_loaded(spark, tiny):
    store = TableStore(spark, new_run_folder(spark, "recurring"))
    found = {(r.run, r.name): r.rows for r in two_published_runs(spark, tiny, store, FIRST_RUN_BEFORE).collect()}
    assert len(found) == 36
    for table in ("suppliers", "store_locations", "products", "inventories", "shipments"):
        assert found[2, f"bronze_{table}"] == spark.read.parquet(f"{tiny}/{table}.parquet").count()
    versions = {n: store.current_path("silver", n) for n in ("silver_sales", "silver_products")}
    load_and_publish(spark, store, {}, every_check())
    assert versions == {n: store.current_path("silver", n) for n in versions}
    assert spark.table("gold.gold_supplier_performance").count() == found[2, "gold_supplier_performance"]
