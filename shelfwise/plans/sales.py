"""Sales and revenue analytics over silver sales and the regional demand mart.

Sales are summed to the grain an analysis needs (store, product, day) before
any join with a dimension, so joins and shuffles see aggregates, not every
sale, and a hot store or product is pre-combined on the map side.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.operators.ordered import global_running_sum
from shelfwise.plans.layer_jobs import lazy_gold, lazy_silver
from shelfwise.session import configure

QUARTER_START = date(2026, 1, 1)
QUARTER_END = date(2026, 3, 31)


def month_of(c: Column | str) -> Column:
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def store_attribute(stores: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """A store's attribute: the greatest non-NULL value among its rows."""
    return stores.groupBy("store_id").agg(F.max(column).alias(alias or column))


def abc_classes(sales: DataFrame) -> DataFrame:
    """A, B or C by the cumulative share of total net revenue (80% / 95%)."""
    per_product = sales.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.coalesce(F.sum("net_sale_amount"), F.lit(0)).cast("decimal(25,2)").alias("net_revenue")
    )
    order = [F.col("net_revenue").desc(), F.col("product_id").asc()]
    j = global_running_sum(per_product, order, "net_revenue", "_running", total_out="_total")
    positive = F.col("_total") > 0
    share = F.when(positive, F.col("_running").cast("double") / F.col("_total").cast("double"))
    before = F.when(
        positive, (F.col("_running") - F.col("net_revenue")).cast("double") / F.col("_total").cast("double")
    )
    cls = F.when(~positive | F.col("_total").isNull(), "C").when(before < 0.8, "A").when(before < 0.95, "B").otherwise("C")
    return j.select("product_id", "net_revenue", share.alias("cumulative_share"), cls.alias("abc_class"))


def revenue_rank_in_state(sales: DataFrame, stores: DataFrame) -> DataFrame:
    per_store = sales.where(F.col("store_id").isNotNull()).groupBy("store_id").agg(
        F.sum("net_sale_amount").cast("decimal(25,2)").alias("net_revenue")
    )
    j = per_store.join(store_attribute(stores, "state"), "store_id", "left")
    w = Window.partitionBy("state").orderBy(F.col("net_revenue").desc_nulls_last())
    return j.select("store_id", "state", "net_revenue", F.dense_rank().over(w).cast("int").alias("state_rank"))


def running_revenue(sales: DataFrame) -> DataFrame:
    daily = (
        sales.where(F.col("store_id").isNotNull() & F.col("transaction_date").isNotNull())
        .groupBy("store_id", "transaction_date")
        .agg(F.sum("net_sale_amount").cast("decimal(25,2)").alias("daily_net"))
    )
    w = Window.partitionBy("store_id").orderBy("transaction_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("running_net", F.sum("daily_net").over(w).cast("decimal(25,2)"))


def weekly_growth(demand: DataFrame) -> DataFrame:
    weekly = (
        demand.where(F.col("transaction_date").isNotNull())
        .withColumn("week_start", F.date_trunc("week", F.col("transaction_date")).cast("date"))
        .groupBy("region", "week_start")
        .agg(F.sum("total_net_revenue").cast("decimal(25,2)").alias("net_revenue"))
    )
    prev = weekly.select(
        F.col("region").alias("_region"),
        F.date_add("week_start", 7).alias("_week"),
        F.col("net_revenue").alias("previous_net"),
    )
    j = weekly.join(
        prev, weekly["region"].eqNullSafe(prev["_region"]) & (weekly["week_start"] == prev["_week"]), "left"
    )
    growth = F.when(
        F.col("previous_net").isNotNull() & (F.col("previous_net") != 0),
        (F.col("net_revenue") - F.col("previous_net")).cast("double") / F.col("previous_net").cast("double"),
    )
    return j.select("region", "week_start", "net_revenue", "previous_net", growth.alias("growth"))


def revenue_rollup(demand: DataFrame) -> DataFrame:
    d = demand.withColumn("month", month_of("transaction_date"))
    g = d.rollup("month", "region", "state", "city").agg(
        F.sum("total_qty_sold").cast("bigint").alias("total_qty_sold"),
        F.sum("total_net_revenue").cast("decimal(25,2)").alias("total_net_revenue"),
        (F.grouping("month") + F.grouping("region") + F.grouping("state") + F.grouping("city"))
        .cast("int")
        .alias("grouping_level"),
    )
    return g.select("month", "region", "state", "city", "grouping_level", "total_qty_sold", "total_net_revenue")


def demand_cube(demand: DataFrame) -> DataFrame:
    d = demand.withColumn("month", month_of("transaction_date"))
    g = d.cube("region", "product_category", "month").agg(
        F.grouping_id("region", "product_category", "month").cast("int").alias("grouping_id"),
        F.sum("total_qty_sold").cast("bigint").alias("total_qty_sold"),
        F.sum("total_net_revenue").cast("decimal(25,2)").alias("total_net_revenue"),
    )
    return g.select("region", "product_category", "month", "grouping_id", "total_qty_sold", "total_net_revenue")


def category_month_pivot(sales: DataFrame, products: DataFrame) -> DataFrame:
    in_quarter = sales.where(F.col("transaction_date").between(F.lit(QUARTER_START), F.lit(QUARTER_END)))
    per_product = in_quarter.groupBy("product_id", F.month("transaction_date").alias("m")).agg(
        F.sum("quantity_sold").alias("units")
    )
    p = products.select("product_id", "category").alias("p")
    j = per_product.alias("s").join(p, F.col("s.product_id") == F.col("p.product_id"), "left")
    return j.groupBy(F.col("p.category").alias("category")).agg(
        *[
            F.sum(F.when(F.col("m") == m, F.col("units"))).cast("bigint").alias(f"units_2026_{m:02d}")
            for m in (1, 2, 3)
        ]
    )


def discount_band(d: Column) -> Column:
    return (
        F.when(d < 0, "negative")
        .when(d == 0, "none")
        .when(d <= 0.10, "to_10")
        .when(d <= 0.20, "to_20")
        .when(d <= 0.30, "to_30")
        .otherwise("over_30")
    )


def discount_band_revenue(sales: DataFrame) -> DataFrame:
    return sales.groupBy(discount_band(F.col("discount_pct")).alias("discount_band")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("quantity_sold").cast("bigint").alias("units"),
        F.sum("gross_sale_amount").cast("decimal(25,2)").alias("gross"),
        F.sum("net_sale_amount").cast("decimal(25,2)").alias("net"),
    )


def cohort_revenue(sales: DataFrame, stores: DataFrame) -> DataFrame:
    per_store = sales.where(F.col("store_id").isNotNull()).groupBy("store_id").agg(
        F.sum("net_sale_amount").alias("net")
    )
    opened = store_attribute(stores, "store_open_date")
    j = per_store.join(opened, "store_id", "left")
    return j.groupBy(F.year("store_open_date").cast("int").alias("open_year")).agg(
        F.count_distinct("store_id").alias("stores"),
        F.sum("net").cast("decimal(25,2)").alias("net_revenue"),
    )


def top_products_per_region(sales: DataFrame, stores: DataFrame, k: int = 5) -> DataFrame:
    per_pair = sales.where(F.col("product_id").isNotNull()).groupBy("store_id", "product_id").agg(
        F.sum("net_sale_amount").alias("net")
    )
    region = store_attribute(stores, "region")
    j = per_pair.join(region, per_pair["store_id"] == region["store_id"], "left").drop(region["store_id"])
    per_region = j.groupBy("region", "product_id").agg(F.sum("net").cast("decimal(25,2)").alias("net_revenue"))
    w = Window.partitionBy("region").orderBy(F.col("net_revenue").desc_nulls_last(), F.col("product_id").asc())
    ranked = per_region.withColumn("product_rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("product_rank") <= k).select("region", "product_rank", "product_id", "net_revenue")


def weekly_variability(sales: DataFrame, first_monday: date, weeks: int) -> DataFrame:
    """Mean, population spread and CV of weekly units over a fixed set of weeks.

    Weeks without sales count as 0; they add nothing to the sums, so only
    weeks with sales are materialised.
    """
    products = sales.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    week = F.floor(F.datediff(F.col("transaction_date"), F.lit(first_monday)) / 7)
    weekly = (
        sales.where(F.col("product_id").isNotNull())
        .where((week >= 0) & (week < weeks))
        .groupBy("product_id", week.alias("w"))
        .agg(F.coalesce(F.sum("quantity_sold"), F.lit(0)).cast("double").alias("u"))
        .groupBy("product_id")
        .agg(F.sum("u").alias("s1"), F.sum(F.col("u") * F.col("u")).alias("s2"))
    )
    j = products.join(weekly, "product_id", "left")
    s1, s2 = F.coalesce(F.col("s1"), F.lit(0.0)), F.coalesce(F.col("s2"), F.lit(0.0))
    mean = s1 / weeks
    # n*sum(x^2) - sum(x)^2 is exact for whole-unit weeks, so equal weeks give 0.
    var = F.greatest((s2 * weeks - s1 * s1) / (weeks * weeks), F.lit(0.0))
    out = j.select("product_id", mean.alias("mean_weekly_units"), F.sqrt(var).alias("stddev_weekly_units"))
    return out.withColumn(
        "cv", F.when(F.col("mean_weekly_units") != 0, F.col("stddev_weekly_units") / F.col("mean_weekly_units"))
    )


def smoothed_level(sales: DataFrame, first_day: date, last_day: date, alpha: float) -> DataFrame:
    """Exponential smoothing of daily units, evaluated in closed form.

    With s_1 = x_1 and s_t = alpha x_t + (1 - alpha) s_(t-1), the final level
    is a fixed weighted sum of the daily values: (1 - alpha)^(T-1) x_1 +
    sum over t >= 2 of alpha (1 - alpha)^(T-t) x_t. Each sale contributes its
    units times its day's weight, so one aggregate replaces a day-by-day scan
    and days without sales need no rows.
    """
    horizon = (last_day - first_day).days  # T - 1
    age = F.datediff(F.lit(last_day), F.col("transaction_date"))  # T - t
    weight = F.when(age == horizon, F.pow(F.lit(1 - alpha), F.lit(horizon))).otherwise(
        F.lit(alpha) * F.pow(F.lit(1 - alpha), age.cast("double"))
    )
    products = sales.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    in_range = sales.where(
        F.col("product_id").isNotNull() & F.col("transaction_date").between(F.lit(first_day), F.lit(last_day))
    )
    agg = in_range.groupBy("product_id").agg(
        F.sum(F.coalesce(F.col("quantity_sold"), F.lit(0)).cast("double") * weight).alias("level"),
        F.sum("quantity_sold").alias("units"),
    )
    j = products.join(agg, "product_id", "left")
    return j.select(
        "product_id",
        F.coalesce(F.col("level"), F.lit(0.0)).alias("level"),
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"),
    )


def sales_vs_shipments(sales: DataFrame, shipments: DataFrame) -> DataFrame:
    sold = (
        sales.where(F.col("store_id").isNotNull() & F.col("transaction_date").isNotNull())
        .groupBy("store_id", month_of("transaction_date").alias("month"))
        .agg(F.sum("quantity_sold").alias("units_sold"))
    )
    received = (
        shipments.where(F.col("store_id").isNotNull() & F.col("actual_delivery_date").isNotNull())
        .groupBy("store_id", month_of("actual_delivery_date").alias("month"))
        .agg(F.sum("quantity_shipped").alias("units_received"))
    )
    j = sold.join(received, ["store_id", "month"], "full")
    us = F.coalesce(F.col("units_sold"), F.lit(0)).cast("bigint")
    ur = F.coalesce(F.col("units_received"), F.lit(0)).cast("bigint")
    return j.select("store_id", "month", us.alias("units_sold"), ur.alias("units_received"), (ur - us).alias("gap"))


def price_segment_mix(products: DataFrame) -> DataFrame:
    return products.groupBy("category", "price_segment").agg(F.count(F.lit(1)).alias("products"))


# -- jobs over a folder of landed tables


def _silver(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    configure(spark)
    return lazy_silver(spark, folder)


def _demand(spark: SparkSession, folder: str) -> DataFrame:
    return lazy_gold(_silver(spark, folder))["gold_regional_demand"]


def abc_product_classes_job(spark: SparkSession, folder: str) -> DataFrame:
    """A/B/C product classes by cumulative share of net revenue."""
    return abc_classes(_silver(spark, folder)["silver_sales"])


def store_revenue_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stores ranked by net revenue within their state."""
    s = _silver(spark, folder)
    return revenue_rank_in_state(s["silver_sales"], s["silver_store_locations"])


def store_running_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily net revenue per store with its running total."""
    return running_revenue(_silver(spark, folder)["silver_sales"])


def weekly_region_growth_job(spark: SparkSession, folder: str) -> DataFrame:
    """Week-over-week net revenue growth per region."""
    return weekly_growth(_demand(spark, folder))


def regional_revenue_rollup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue rolled up from city to state, region and overall."""
    return revenue_rollup(_demand(spark, folder))


def demand_cube_job(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and units over every subtotal of region, category and month."""
    return demand_cube(_demand(spark, folder))


def monthly_category_pivot_job(spark: SparkSession, folder: str) -> DataFrame:
    """Units per product category, one column per month of 2026 Q1."""
    s = _silver(spark, folder)
    return category_month_pivot(s["silver_sales"], s["silver_products"])


def discount_band_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, units and revenue by discount band."""
    return discount_band_revenue(_silver(spark, folder)["silver_sales"])


def store_cohort_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    """Net revenue and active stores by store opening year."""
    s = _silver(spark, folder)
    return cohort_revenue(s["silver_sales"], s["silver_store_locations"])


def top_products_per_region_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest-revenue products of each region."""
    s = _silver(spark, folder)
    return top_products_per_region(s["silver_sales"], s["silver_store_locations"])


def demand_variability_job(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly unit mean, spread and CV per product over 12 weeks from 2026-01-05."""
    return weekly_variability(_silver(spark, folder)["silver_sales"], date(2026, 1, 5), 12)


def exponential_demand_smoothing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Smoothed daily demand level per product at the end of 2026 Q1 (alpha 0.3)."""
    return smoothed_level(_silver(spark, folder)["silver_sales"], QUARTER_START, QUARTER_END, 0.3)


def sales_vs_shipments_job(spark: SparkSession, folder: str) -> DataFrame:
    """Units received versus units sold per store and month."""
    s = _silver(spark, folder)
    return sales_vs_shipments(s["silver_sales"], s["silver_shipments"])


def price_segment_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Products per category and price segment."""
    return price_segment_mix(_silver(spark, folder)["silver_products"])


# Expected-result SQL (DuckDB dialect) over the silver models and marts.
ABC_CLASSES_SQL = """
WITH p AS (SELECT product_id, CAST(coalesce(sum(net_sale_amount), 0) AS DECIMAL(25,2)) AS net_revenue
           FROM silver_sales WHERE product_id IS NOT NULL GROUP BY product_id),
r AS (SELECT *, sum(net_revenue) OVER (ORDER BY net_revenue DESC, product_id ASC
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
             sum(net_revenue) OVER () AS total FROM p)
SELECT product_id, net_revenue,
       CASE WHEN total > 0 THEN CAST(run AS DOUBLE) / CAST(total AS DOUBLE) END AS cumulative_share,
       CASE WHEN total IS NULL OR total <= 0 THEN 'C'
            WHEN CAST(run - net_revenue AS DOUBLE) / CAST(total AS DOUBLE) < 0.8 THEN 'A'
            WHEN CAST(run - net_revenue AS DOUBLE) / CAST(total AS DOUBLE) < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM r
"""

STORE_REVENUE_RANK_SQL = """
WITH r AS (SELECT store_id, CAST(sum(net_sale_amount) AS DECIMAL(25,2)) AS net_revenue
           FROM silver_sales WHERE store_id IS NOT NULL GROUP BY store_id),
st AS (SELECT store_id, max(state) AS state FROM silver_store_locations GROUP BY store_id)
SELECT r.store_id, st.state, r.net_revenue,
       CAST(dense_rank() OVER (PARTITION BY st.state ORDER BY r.net_revenue DESC NULLS LAST) AS INTEGER) AS state_rank
FROM r LEFT JOIN st ON r.store_id = st.store_id
"""

STORE_RUNNING_REVENUE_SQL = """
WITH d AS (SELECT store_id, transaction_date, CAST(sum(net_sale_amount) AS DECIMAL(25,2)) AS daily_net
           FROM silver_sales WHERE store_id IS NOT NULL AND transaction_date IS NOT NULL
           GROUP BY store_id, transaction_date)
SELECT store_id, transaction_date, daily_net,
       CAST(sum(daily_net) OVER (PARTITION BY store_id ORDER BY transaction_date ROWS UNBOUNDED PRECEDING)
            AS DECIMAL(25,2)) AS running_net
FROM d
"""

WEEKLY_REGION_GROWTH_SQL = """
WITH w AS (SELECT region, CAST(date_trunc('week', transaction_date) AS DATE) AS week_start,
                  CAST(sum(total_net_revenue) AS DECIMAL(25,2)) AS net_revenue
           FROM gold_regional_demand WHERE transaction_date IS NOT NULL GROUP BY 1, 2)
SELECT a.region, a.week_start, a.net_revenue, b.net_revenue AS previous_net,
       CASE WHEN b.net_revenue IS NULL OR b.net_revenue = 0 THEN NULL
            ELSE CAST(a.net_revenue - b.net_revenue AS DOUBLE) / CAST(b.net_revenue AS DOUBLE) END AS growth
FROM w a LEFT JOIN w b ON a.region IS NOT DISTINCT FROM b.region AND b.week_start = a.week_start - 7
"""

REGIONAL_REVENUE_ROLLUP_SQL = """
SELECT month, region, state, city,
       CAST(grouping(month) + grouping(region) + grouping(state) + grouping(city) AS INTEGER) AS grouping_level,
       CAST(sum(total_qty_sold) AS BIGINT) AS total_qty_sold,
       CAST(sum(total_net_revenue) AS DECIMAL(25,2)) AS total_net_revenue
FROM (SELECT *, CAST(date_trunc('month', transaction_date) AS DATE) AS month FROM gold_regional_demand)
GROUP BY ROLLUP (month, region, state, city)
"""

DEMAND_CUBE_SQL = """
SELECT region, product_category, month,
       CAST(grouping(region, product_category, month) AS INTEGER) AS grouping_id,
       CAST(sum(total_qty_sold) AS BIGINT) AS total_qty_sold,
       CAST(sum(total_net_revenue) AS DECIMAL(25,2)) AS total_net_revenue
FROM (SELECT *, CAST(date_trunc('month', transaction_date) AS DATE) AS month FROM gold_regional_demand)
GROUP BY CUBE (region, product_category, month)
"""

MONTHLY_CATEGORY_PIVOT_SQL = """
SELECT p.category,
       CAST(sum(s.quantity_sold) FILTER (WHERE month(s.transaction_date) = 1) AS BIGINT) AS units_2026_01,
       CAST(sum(s.quantity_sold) FILTER (WHERE month(s.transaction_date) = 2) AS BIGINT) AS units_2026_02,
       CAST(sum(s.quantity_sold) FILTER (WHERE month(s.transaction_date) = 3) AS BIGINT) AS units_2026_03
FROM silver_sales s LEFT JOIN silver_products p ON s.product_id = p.product_id
WHERE s.transaction_date BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'
GROUP BY p.category
"""

DISCOUNT_BAND_REVENUE_SQL = """
SELECT CASE WHEN discount_pct < 0 THEN 'negative' WHEN discount_pct = 0 THEN 'none'
            WHEN discount_pct <= 0.10 THEN 'to_10' WHEN discount_pct <= 0.20 THEN 'to_20'
            WHEN discount_pct <= 0.30 THEN 'to_30' ELSE 'over_30' END AS discount_band,
       count(*) AS sales, CAST(sum(quantity_sold) AS BIGINT) AS units,
       CAST(sum(gross_sale_amount) AS DECIMAL(25,2)) AS gross, CAST(sum(net_sale_amount) AS DECIMAL(25,2)) AS net
FROM silver_sales GROUP BY 1
"""

STORE_COHORT_REVENUE_SQL = """
WITH st AS (SELECT store_id, max(store_open_date) AS d FROM silver_store_locations GROUP BY store_id)
SELECT CAST(year(st.d) AS INTEGER) AS open_year, count(DISTINCT s.store_id) AS stores,
       CAST(sum(s.net_sale_amount) AS DECIMAL(25,2)) AS net_revenue
FROM silver_sales s LEFT JOIN st ON s.store_id = st.store_id
WHERE s.store_id IS NOT NULL GROUP BY 1
"""

TOP_PRODUCTS_PER_REGION_SQL = """
WITH rg AS (SELECT store_id, max(region) AS region FROM silver_store_locations GROUP BY store_id),
pr AS (SELECT rg.region, s.product_id, CAST(sum(s.net_sale_amount) AS DECIMAL(25,2)) AS net_revenue
       FROM silver_sales s LEFT JOIN rg ON s.store_id = rg.store_id
       WHERE s.product_id IS NOT NULL GROUP BY 1, 2),
rk AS (SELECT *, row_number() OVER (PARTITION BY region ORDER BY net_revenue DESC NULLS LAST, product_id)
                 AS product_rank FROM pr)
SELECT region, CAST(product_rank AS INTEGER) AS product_rank, product_id, net_revenue FROM rk WHERE product_rank <= 5
"""

DEMAND_VARIABILITY_SQL = """
WITH prods AS (SELECT DISTINCT product_id FROM silver_sales WHERE product_id IS NOT NULL),
weeks AS (SELECT range AS w FROM range(0, 12)),
wk AS (SELECT product_id, CAST(floor(date_diff('day', DATE '2026-01-05', transaction_date) / 7) AS BIGINT) AS w,
              coalesce(sum(quantity_sold), 0) AS u
       FROM silver_sales WHERE product_id IS NOT NULL
        AND transaction_date BETWEEN DATE '2026-01-05' AND DATE '2026-03-29' GROUP BY 1, 2),
f AS (SELECT p.product_id, weeks.w, CAST(coalesce(wk.u, 0) AS DOUBLE) AS u
      FROM prods p CROSS JOIN weeks LEFT JOIN wk ON wk.product_id = p.product_id AND wk.w = weeks.w)
SELECT product_id, avg(u) AS mean_weekly_units, stddev_pop(u) AS stddev_weekly_units,
       CASE WHEN avg(u) = 0 THEN NULL ELSE stddev_pop(u) / avg(u) END AS cv
FROM f GROUP BY product_id
"""

EXPONENTIAL_SMOOTHING_SQL = """
WITH RECURSIVE days AS (
  SELECT CAST(range AS DATE) AS d, row_number() OVER (ORDER BY range) AS t
  FROM range(DATE '2026-01-01', DATE '2026-04-01', INTERVAL 1 DAY)),
prods AS (SELECT DISTINCT product_id FROM silver_sales WHERE product_id IS NOT NULL),
daily AS (SELECT product_id, transaction_date AS d, sum(quantity_sold) AS q FROM silver_sales GROUP BY 1, 2),
x AS (SELECT p.product_id, days.t, CAST(coalesce(daily.q, 0) AS DOUBLE) AS x
      FROM prods p CROSS JOIN days LEFT JOIN daily ON daily.product_id = p.product_id AND daily.d = days.d),
sm AS (SELECT product_id, t, x AS s FROM x WHERE t = 1
       UNION ALL
       SELECT x.product_id, x.t, 0.3 * x.x + 0.7 * sm.s FROM sm JOIN x ON x.product_id = sm.product_id AND x.t = sm.t + 1)
SELECT sm.product_id, sm.s AS level, CAST(u.units AS BIGINT) AS units
FROM sm JOIN (SELECT product_id, sum(x) AS units FROM x GROUP BY product_id) u ON u.product_id = sm.product_id
WHERE sm.t = 90
"""

SALES_VS_SHIPMENTS_SQL = """
WITH a AS (SELECT store_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month, sum(quantity_sold) AS us
           FROM silver_sales WHERE store_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1, 2),
b AS (SELECT store_id, CAST(date_trunc('month', actual_delivery_date) AS DATE) AS month, sum(quantity_shipped) AS ur
      FROM silver_shipments WHERE store_id IS NOT NULL AND actual_delivery_date IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(a.store_id, b.store_id) AS store_id, coalesce(a.month, b.month) AS month,
       CAST(coalesce(a.us, 0) AS BIGINT) AS units_sold, CAST(coalesce(b.ur, 0) AS BIGINT) AS units_received,
       CAST(coalesce(b.ur, 0) - coalesce(a.us, 0) AS BIGINT) AS gap
FROM a FULL JOIN b ON a.store_id = b.store_id AND a.month = b.month
"""

PRICE_SEGMENT_MIX_SQL = """
SELECT category, price_segment, count(*) AS products FROM silver_products GROUP BY 1, 2
"""
