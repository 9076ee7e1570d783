"""Estimates against exact answers, samples against their promises, and
models against brute force or held-out quality."""

import math

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from shelfwise.plans import estimates, forecasting
from shelfwise.plans.layer_jobs import lazy_silver


@pytest.fixture(scope="module")
def silver(spark, sf001):
    return lazy_silver(spark, sf001)


def test_distinct_products_within_bounds(silver):
    sales = silver["silver_sales"]
    est = {r.store_id: r.distinct_products for r in estimates.distinct_products_per_store(sales).collect()}
    exact = {
        r.store_id: r.n
        for r in sales.where(F.col("store_id").isNotNull()).groupBy("store_id")
        .agg(F.count_distinct("product_id").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= (2 if n < 20 else 0.1 * n), (k, est[k], n)


def test_delay_quantiles_within_rank_error(silver):
    ship = silver["silver_shipments"]
    got = {r.carrier: r for r in estimates.delay_quantiles(ship).collect()}
    delivered = ship.where(F.col("delivery_status").isin("ON_TIME", "LATE"))
    values = {}
    for r in delivered.select("carrier", "delivery_delay_days").collect():
        if r.delivery_delay_days is not None:
            values.setdefault(r.carrier, []).append(r.delivery_delay_days)
    for carrier, row in got.items():
        v = sorted(values.get(carrier, []))
        assert row.delivered == len(v)
        n = len(v)
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            if n == 0:
                assert est is None
                continue
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(v) if x == est]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1


def test_top_products_exact_enough(silver):
    sales = silver["silver_sales"]
    counts = sorted(
        ((r["count"], r.product_id) for r in sales.where(F.col("product_id").isNotNull()).groupBy("product_id").count().collect()),
        key=lambda t: (-t[0], t[1]),
    )
    n = sum(c for c, _ in counts)
    got = {r.product_id: r.estimated_rows for r in estimates.top_products(sales).collect()}
    assert len(got) == min(20, len(counts))
    true = {p: c for c, p in counts}
    for p, est in got.items():
        assert abs(est - true[p]) <= 0.001 * n
    twentieth = counts[min(20, len(counts)) - 1][0]
    for c, p in counts:
        if c > twentieth + 0.002 * n:
            assert p in got


def test_audit_sample_reproducible_and_sized(silver):
    sales = silver["silver_sales"]
    n = sales.count()
    a = estimates.audit_sample(sales, 0.01, 7)
    b = estimates.audit_sample(sales.repartition(3), 0.01, 7)
    rows_a = sorted(map(tuple, a.collect()), key=repr)
    assert rows_a == sorted(map(tuple, b.collect()), key=repr)
    assert abs(len(rows_a) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)
    big = {r.store_id for r in sales.groupBy("store_id").count().where("count >= 2000").collect()}
    assert big <= set(sampled_stores(a))
    other = estimates.audit_sample(sales, 0.01, 8).collect()
    assert sorted(map(tuple, other), key=repr) != rows_a


def sampled_stores(df):
    return [r.store_id for r in df.select("store_id").distinct().collect()]


def test_forecast_level_matches_recursion(spark, odd):
    s = lazy_silver(spark, odd)
    got = {
        (r.product_id, r.region): r.forecast_units
        for r in forecasting.weekly_demand_forecast(s["silver_sales"], s["silver_store_locations"]).collect()
    }
    region = {r.store_id: r.region for r in s["silver_store_locations"].groupBy("store_id").agg(F.max("region").alias("region")).collect()}
    sales = s["silver_sales"].where("product_id is not null and transaction_date is not null")
    rows = sales.select("store_id", "product_id", "transaction_date", "quantity_sold").collect()
    last = max(r.transaction_date for r in rows)
    weeks = 1 + max((last - r.transaction_date).days // 7 for r in rows)
    weekly = {}
    for r in rows:
        week = weeks - 1 - (last - r.transaction_date).days // 7
        weekly.setdefault((r.product_id, region.get(r.store_id)), [0] * weeks)[week] += r.quantity_sold or 0
    assert got.keys() == weekly.keys()
    for key, xs in weekly.items():
        level = xs[0]
        for x in xs[1:]:
            level = forecasting.SMOOTHING * x + (1 - forecasting.SMOOTHING) * level
        assert math.isclose(got[key], level, rel_tol=1e-9, abs_tol=1e-9)


def test_late_risk_quality_on_held_out_month(silver):
    ship, stores = silver["silver_shipments"], silver["silver_store_locations"]
    scores, auc = forecasting.late_risk(ship, stores)
    assert auc is not None and auc >= 0.60
    scored = scores.join(ship.where(F.col("delivery_status").isin("ON_TIME", "LATE")), "shipment_id")
    row = scored.agg(
        F.avg("late_probability").alias("p"),
        F.avg(F.when(F.col("delivery_status") == "LATE", 1.0).otherwise(0.0)).alias("share"),
    ).first()
    assert abs(row.p - row.share) <= 0.05
    expected = ship.where(F.col("shipment_date") >= F.lit(forecasting.TRAIN_BEFORE)).count()
    assert scores.count() == expected
    assert scores.where((F.col("late_probability") < 0) | (F.col("late_probability") > 1)).count() == 0


def test_late_risk_in_a_session_with_observed_metrics(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3
    ship = spark.range(80).selectExpr(
        "cast(id as string) shipment_id", "if(id < 40, date'2026-02-02', date'2026-03-02') shipment_date",
        "if(id % 2 = 0, 'LATE', 'ON_TIME') delivery_status", "if(id % 2 = 0, 'slow', 'fast') carrier", "'w' warehouse_id",
        "'s' store_id", "shipment_date + 3 expected_delivery_date", "5L quantity_shipped",
    )
    stores = spark.createDataFrame([("s", "TX")], "store_id string, state string")
    scores, auc = forecasting.late_risk(ship, stores)
    assert auc == 1.0 and scores.count() == 40


def test_forecast_counts_sales_of_any_date(spark):
    sales = [("s", "p", "2025-11-03", 4), ("s", "p", "2026-02-01", 2), ("s", "q", "2026-05-20", 8)]
    sales = spark.createDataFrame(sales, "store_id string, product_id string, day string, quantity_sold long")
    sales = sales.withColumn("transaction_date", F.to_date("day"))
    stores = spark.createDataFrame([("s", "North")], "store_id string, region string")
    got = forecasting.weekly_demand_forecast(sales, stores).collect()
    assert {(r.product_id, r.history_units) for r in got} == {("p", 6), ("q", 8)}
    assert min(r.week_start for r in got).isoformat() == "2026-05-21"
    assert next(r.forecast_units for r in got if r.product_id == "q") == 8 * forecasting.SMOOTHING
