"""Each warehouse job equals its reference SQL (DuckDB) on the small and the odd tables."""

from __future__ import annotations

import pytest

from conftest import data_dir
from martforge.plans import builds, maintenance, metric_jobs, quality_jobs
from martforge.plans import reference_sql as R
from oracle import compare

JOBS = [
    (builds.stg_customers, R.STG_CUSTOMERS),
    (builds.stg_orders, R.STG_ORDERS),
    (builds.stg_line_items, R.STG_LINE_ITEMS),
    (builds.stg_parts, R.STG_PARTS),
    (builds.stg_suppliers, R.STG_SUPPLIERS),
    (builds.stg_part_suppliers, R.STG_PART_SUPPLIERS),
    (builds.stg_nations, R.STG_NATIONS),
    (builds.stg_regions, R.STG_REGIONS),
    (builds.order_items_build, R.ORDER_ITEMS_BUILD),
    (builds.order_item_facts_build, R.ORDER_ITEM_FACTS_BUILD),
    (builds.order_facts_build, R.ORDER_FACTS_BUILD),
    (builds.customer_dimension_build, R.CUSTOMER_DIMENSION_BUILD),
    (builds.supplier_dimension_build, R.SUPPLIER_DIMENSION_BUILD),
    (builds.part_dimension_build, R.PART_DIMENSION_BUILD),
    (builds.part_supplier_bridge_build, R.PART_SUPPLIER_BRIDGE_BUILD),
    (builds.revenue_by_market_segment, R.REVENUE_BY_MARKET_SEGMENT),
    (builds.gross_revenue, R.GROSS_REVENUE),
    (builds.monthly_gross_revenue, R.MONTHLY_GROSS_REVENUE),
    (builds.monthly_revenue_growth, R.MONTHLY_REVENUE_GROWTH),
    (builds.agg_suppliers, R.AGG_SUPPLIERS),
    (builds.customer_tier, R.CUSTOMER_TIER),
    (builds.customer_tier_by_segment, R.CUSTOMER_TIER_BY_SEGMENT),
    (builds.customer_orders, R.CUSTOMER_ORDERS),
    (builds.ship_modes_static_pivot, R.SHIP_MODES_STATIC_PIVOT),
    (builds.filter_start_date, R.FILTER_START_DATE),
    (builds.limit_recent, R.LIMIT_RECENT),
    (builds.standard_account_fields, R.STANDARD_ACCOUNT_FIELDS),
    (builds.return_rate_by_month, R.RETURN_RATE_BY_MONTH),
    (builds.late_arrival_profile, R.LATE_ARRIVAL_PROFILE),
    (builds.order_calendar, R.ORDER_CALENDAR),
    (builds.supplier_nation_revenue, R.SUPPLIER_NATION_REVENUE),
    (builds.fact_totals_reconcile, R.FACT_TOTALS_RECONCILE),
    (builds.area_of_circle, R.AREA_OF_CIRCLE),
    (builds.string_reverse_nulls, R.STRING_REVERSE_NULLS),
    (builds.rate_card_seed_load, R.RATE_CARD_SEED_LOAD),
    (quality_jobs.check_unique_order_item_key, R.CHECK_UNIQUE_ORDER_ITEM_KEY),
    (quality_jobs.check_not_null_order_customer, R.CHECK_NOT_NULL_ORDER_CUSTOMER),
    (quality_jobs.check_accepted_return_flag, R.CHECK_ACCEPTED_RETURN_FLAG),
    (quality_jobs.check_accepted_line_status, R.CHECK_ACCEPTED_LINE_STATUS),
    (quality_jobs.check_relationships_lines_orders, R.CHECK_RELATIONSHIPS_LINES_ORDERS),
    (quality_jobs.check_relationships_orders_customers, R.CHECK_RELATIONSHIPS_ORDERS_CUSTOMERS),
    (quality_jobs.check_non_negative_order_price, R.CHECK_NON_NEGATIVE_ORDER_PRICE),
    (quality_jobs.check_non_negative_supplier_balance, R.CHECK_NON_NEGATIVE_SUPPLIER_BALANCE),
    (quality_jobs.check_monthly_revenue_range, R.CHECK_MONTHLY_REVENUE_RANGE),
    (quality_jobs.check_accepted_region, R.CHECK_ACCEPTED_REGION),
    (quality_jobs.check_unique_part_supplier_key, R.CHECK_UNIQUE_PART_SUPPLIER_KEY),
    (quality_jobs.quality_suite_run, R.QUALITY_SUITE_RUN),
    (quality_jobs.marts_quality_suite, R.MARTS_QUALITY_SUITE),
    (quality_jobs.quality_gate_build, R.QUALITY_GATE_BUILD),
    (quality_jobs.source_freshness, R.SOURCE_FRESHNESS),
    (quality_jobs.segment_revenue_equality, R.SEGMENT_REVENUE_EQUALITY),
    (metric_jobs.metric_simple_by_status, R.METRIC_SIMPLE_BY_STATUS),
    (metric_jobs.metric_unique_customers, R.METRIC_UNIQUE_CUSTOMERS),
    (metric_jobs.metric_avg_order_value, R.METRIC_AVG_ORDER_VALUE),
    (metric_jobs.metric_by_customer_region, R.METRIC_BY_CUSTOMER_REGION),
    (metric_jobs.metric_by_time_grain, R.METRIC_BY_TIME_GRAIN),
    (metric_jobs.metric_saved_query_segment, R.METRIC_SAVED_QUERY_SEGMENT),
    (metric_jobs.revenue_by_region_month, R.REVENUE_BY_REGION_MONTH),
    (maintenance.order_changes_incremental_load, R.ORDER_CHANGES_INCREMENTAL_LOAD),
    (maintenance.order_changes_snapshot, R.ORDER_CHANGES_SNAPSHOT),
    (maintenance.snapshot_current_state, R.SNAPSHOT_CURRENT_STATE),
    (maintenance.orders_snapshot_as_of, R.ORDERS_SNAPSHOT_AS_OF),
    (maintenance.orders_microbatch_backfill, R.ORDERS_MICROBATCH_BACKFILL),
    (maintenance.order_items_stream_build, R.ORDER_ITEMS_STREAM_BUILD),
    (maintenance.order_changes_stream_upsert, R.ORDER_CHANGES_STREAM_UPSERT),
    (maintenance.order_changes_stream_snapshot, R.ORDER_CHANGES_STREAM_SNAPSHOT),
    (maintenance.orders_stream_daily_totals, R.ORDERS_STREAM_DAILY_TOTALS),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_reference_sql(spark, scale, job, sql):
    source = data_dir(scale)
    compare(job(spark, source), sql, source, job.__name__)
