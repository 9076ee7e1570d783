"""Complete expected-result SQL (DuckDB dialect) per query, over the landed tables
registered as views under their names.

Each statement lives beside the code it describes; this module only wraps a
statement with the relations it reads (silver models, marts, clean snapshots,
bronze models) as common table expressions. Queries whose output carries the
run's clock (bronze and silver audit columns) are compared without those
columns in the tests and are not listed here.
"""

from __future__ import annotations

from shelfwise.plans import data_health, deliveries, inventory, pricing, sales, stock_losses, supplier_history
from shelfwise.plans.gold import GOLD_SQL
from shelfwise.plans.quality import quality_report_sql
from shelfwise.plans.silver import SILVER_SQL, with_relations_sql
from shelfwise.sources.landed import RAW_TABLES_SQL, REJECTED_SALES_SQL, TYPED_SALES_SQL
from shelfwise.sources.sheet import SHEET_DATES_SQL
from shelfwise.streaming.hourly import HOURLY_WATERMARK_SQL
from shelfwise.streaming.shipment_status import SHIPMENT_STATUS_SQL
from shelfwise.streaming.stock_position import STOCK_POSITION_SQL
from shelfwise.streaming.stockout_alerts import STOCKOUT_ALERTS_SQL


def expected_queries() -> dict[str, str]:
    bronze = {f"bronze_{n}": sql for n, sql in RAW_TABLES_SQL.items()}
    silver = dict(SILVER_SQL)
    gold = {**silver, **GOLD_SQL}
    snaps = {**silver, "clean_snapshots": inventory.CLEAN_SNAPSHOTS_SQL}
    stock = {"clean_snapshots": inventory.CLEAN_SNAPSHOTS_SQL, "current_shipments": stock_losses.CURRENT_SHIPMENTS_SQL}
    history = {**silver, "product_price_history": pricing.PRICE_HISTORY_SQL}
    return {
        **{name: with_relations_sql(gold, f"SELECT * FROM {name}") for name in GOLD_SQL},
        "quality_report_bronze": quality_report_sql("bronze"),
        "quality_report_silver": quality_report_sql("silver"),
        "quality_report_gold": quality_report_sql("gold"),
        "duplicate_key_report": with_relations_sql(bronze, data_health.DUPLICATE_KEYS_SQL),
        "orphan_key_report": with_relations_sql(bronze, data_health.ORPHAN_KEYS_SQL),
        "exact_repeat_report": data_health.EXACT_REPEATS_SQL,
        "untidy_key_collisions": data_health.UNTIDY_KEYS_SQL,
        "surrogate_key_collisions": data_health.SURROGATE_COLLISIONS_SQL,
        "late_arrival_report": data_health.LATE_ARRIVALS_SQL,
        "reject_unparseable_sales": REJECTED_SALES_SQL,
        "discover_sales_shards": data_health.DISCOVER_SHARDS_SQL,
        "pending_sales_shards": data_health.PENDING_SHARDS_SQL,
        "normalize_sheet_dates": SHEET_DATES_SQL,
        "clean_inventory_snapshots": inventory.CLEAN_SNAPSHOTS_SQL,
        "inventory_change_between_snapshots": with_relations_sql(snaps, inventory.INVENTORY_CHANGE_SQL),
        "stockout_streaks": with_relations_sql(snaps, inventory.STOCKOUT_STREAKS_SQL),
        "days_of_cover": with_relations_sql(snaps, inventory.DAYS_OF_COVER_SQL),
        "slow_moving_stock": with_relations_sql(snaps, inventory.SLOW_MOVING_SQL),
        "shipment_stock_asof": with_relations_sql(snaps, inventory.SHIPMENT_STOCK_ASOF_SQL),
        "product_stockout_rate": with_relations_sql(gold, inventory.PRODUCT_STOCKOUT_RATE_SQL),
        "warehouse_stock_value": with_relations_sql(
            {"clean_snapshots": inventory.CLEAN_SNAPSHOTS_SQL, "product_price_history": pricing.PRICE_HISTORY_SQL},
            inventory.WAREHOUSE_STOCK_VALUE_SQL,
        ),
        "stock_shrinkage": with_relations_sql(stock, stock_losses.STOCK_SHRINKAGE_SQL),
        "live_stock_position": with_relations_sql(stock, STOCK_POSITION_SQL),
        "supplier_record_when_sent": with_relations_sql(silver, supplier_history.SUPPLIER_RECORD_SQL),
        "abc_product_classes": with_relations_sql(silver, sales.ABC_CLASSES_SQL),
        "store_revenue_rank_in_state": with_relations_sql(silver, sales.STORE_REVENUE_RANK_SQL),
        "store_running_revenue": with_relations_sql(silver, sales.STORE_RUNNING_REVENUE_SQL),
        "weekly_region_growth": with_relations_sql(gold, sales.WEEKLY_REGION_GROWTH_SQL),
        "regional_revenue_rollup": with_relations_sql(gold, sales.REGIONAL_REVENUE_ROLLUP_SQL),
        "demand_cube": with_relations_sql(gold, sales.DEMAND_CUBE_SQL),
        "monthly_category_pivot": with_relations_sql(silver, sales.MONTHLY_CATEGORY_PIVOT_SQL),
        "discount_band_revenue": with_relations_sql(silver, sales.DISCOUNT_BAND_REVENUE_SQL),
        "store_cohort_revenue": with_relations_sql(silver, sales.STORE_COHORT_REVENUE_SQL),
        "top_products_per_region": with_relations_sql(silver, sales.TOP_PRODUCTS_PER_REGION_SQL),
        "demand_variability": with_relations_sql(silver, sales.DEMAND_VARIABILITY_SQL),
        "exponential_demand_smoothing": with_relations_sql(silver, sales.EXPONENTIAL_SMOOTHING_SQL),
        "sales_vs_shipments_by_store_month": with_relations_sql(silver, sales.SALES_VS_SHIPMENTS_SQL),
        "price_segment_mix": with_relations_sql(silver, sales.PRICE_SEGMENT_MIX_SQL),
        "overdue_in_transit": with_relations_sql(silver, deliveries.OVERDUE_IN_TRANSIT_SQL),
        "supplier_on_time_rate": with_relations_sql(gold, deliveries.SUPPLIER_ON_TIME_RATE_SQL),
        "warehouse_delay_summary": with_relations_sql(silver, deliveries.WAREHOUSE_DELAY_SUMMARY_SQL),
        "carrier_on_time_rate": with_relations_sql(silver, deliveries.CARRIER_ON_TIME_RATE_SQL),
        "supplier_scorecard": with_relations_sql(gold, deliveries.SUPPLIER_SCORECARD_SQL),
        "carrier_lane_performance": with_relations_sql(silver, deliveries.CARRIER_LANE_PERFORMANCE_SQL),
        "carrier_weekly_late_share": with_relations_sql(silver, deliveries.CARRIER_WEEKLY_LATE_SHARE_SQL),
        "product_price_history": pricing.PRICE_HISTORY_SQL,
        "sales_price_deviation": with_relations_sql(history, pricing.PRICE_DEVIATION_SQL),
        "supplier_price_changes": with_relations_sql(history, pricing.SUPPLIER_PRICE_CHANGES_SQL),
        "continuous_shipment_status": SHIPMENT_STATUS_SQL,
        "stockout_alert_stream": with_relations_sql(snaps, STOCKOUT_ALERTS_SQL),
        "hourly_sales_watermark": with_relations_sql({"typed_sales": TYPED_SALES_SQL}, HOURLY_WATERMARK_SQL),
    }
