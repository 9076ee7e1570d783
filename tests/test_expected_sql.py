"""Every query with expected-result SQL returns the same multiset of rows as DuckDB
running that SQL, on clean scale data and on the odd-rows folder."""

import pytest

from shelfwise.plans.expected_sql import expected_queries
from tests.frames import assert_same, duck

EXPECTED = expected_queries()


def _job(name):
    from shelfwise.plans import (
        data_health,
        deliveries,
        inventory,
        layer_jobs,
        pricing,
        sales,
        stock_losses,
        supplier_history,
    )
    from shelfwise.sources import sheet
    from shelfwise.streaming import hourly, shipment_status, stock_position, stockout_alerts

    jobs = {
        "gold_product_stockouts": lambda s, f: layer_jobs.lazy_gold(layer_jobs.lazy_silver(s, f))["gold_product_stockouts"],
        "gold_supplier_performance": lambda s, f: layer_jobs.lazy_gold(layer_jobs.lazy_silver(s, f))["gold_supplier_performance"],
        "gold_regional_demand": lambda s, f: layer_jobs.lazy_gold(layer_jobs.lazy_silver(s, f))["gold_regional_demand"],
        "gold_warehouse_efficiency": lambda s, f: layer_jobs.lazy_gold(layer_jobs.lazy_silver(s, f))["gold_warehouse_efficiency"],
        "quality_report_bronze": layer_jobs.quality_report_bronze,
        "quality_report_silver": layer_jobs.quality_report_silver,
        "quality_report_gold": layer_jobs.quality_report_gold,
        "duplicate_key_report": data_health.duplicate_key_report,
        "orphan_key_report": data_health.orphan_key_report,
        "exact_repeat_report": data_health.exact_repeat_report,
        "untidy_key_collisions": data_health.untidy_key_collisions,
        "surrogate_key_collisions": data_health.surrogate_key_collisions,
        "late_arrival_report": data_health.late_arrival_report,
        "reject_unparseable_sales": data_health.reject_unparseable_sales,
        "discover_sales_shards": data_health.discover_sales_shards,
        "pending_sales_shards": data_health.pending_sales_shards,
        "normalize_sheet_dates": sheet.normalize_sheet_dates,
        "clean_inventory_snapshots": inventory.clean_inventory_snapshots_job,
        "inventory_change_between_snapshots": inventory.inventory_change_job,
        "stockout_streaks": inventory.stockout_streaks_job,
        "days_of_cover": inventory.days_of_cover_job,
        "slow_moving_stock": inventory.slow_moving_stock_job,
        "shipment_stock_asof": inventory.shipment_stock_asof_job,
        "product_stockout_rate": inventory.product_stockout_rate_job,
        "warehouse_stock_value": inventory.warehouse_stock_value_job,
        "stock_shrinkage": stock_losses.stock_shrinkage,
        "supplier_record_when_sent": supplier_history.supplier_record_when_sent,
        "abc_product_classes": sales.abc_product_classes_job,
        "store_revenue_rank_in_state": sales.store_revenue_rank_job,
        "store_running_revenue": sales.store_running_revenue_job,
        "weekly_region_growth": sales.weekly_region_growth_job,
        "regional_revenue_rollup": sales.regional_revenue_rollup_job,
        "demand_cube": sales.demand_cube_job,
        "monthly_category_pivot": sales.monthly_category_pivot_job,
        "discount_band_revenue": sales.discount_band_revenue_job,
        "store_cohort_revenue": sales.store_cohort_revenue_job,
        "top_products_per_region": sales.top_products_per_region_job,
        "demand_variability": sales.demand_variability_job,
        "exponential_demand_smoothing": sales.exponential_demand_smoothing_job,
        "sales_vs_shipments_by_store_month": sales.sales_vs_shipments_job,
        "price_segment_mix": sales.price_segment_mix_job,
        "overdue_in_transit": deliveries.overdue_in_transit_job,
        "supplier_on_time_rate": deliveries.supplier_on_time_rate_job,
        "warehouse_delay_summary": deliveries.warehouse_delay_summary_job,
        "carrier_on_time_rate": deliveries.carrier_on_time_rate_job,
        "supplier_scorecard": deliveries.supplier_scorecard_job,
        "carrier_lane_performance": deliveries.carrier_lane_performance_job,
        "carrier_weekly_late_share": deliveries.carrier_weekly_late_share_job,
        "product_price_history": lambda s, f: pricing.price_history(s.read.parquet(f"{f}/products.parquet")),
        "sales_price_deviation": pricing.sales_price_deviation,
        "supplier_price_changes": pricing.supplier_price_changes_job,
        "continuous_shipment_status": shipment_status.continuous_shipment_status,
        "stockout_alert_stream": stockout_alerts.stockout_alert_stream,
        "live_stock_position": stock_position.live_stock_position,
        "hourly_sales_watermark": hourly.hourly_sales_watermark,
    }
    return jobs[name]


@pytest.mark.parametrize("name", sorted(EXPECTED))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_matches_expected_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    assert_same(_job(name)(spark, folder), duck(folder), EXPECTED[name])
