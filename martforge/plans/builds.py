"""Jobs that build the warehouse tables and reports from one source folder.

Every job takes ``(spark, source_dir)`` and returns a DataFrame. Jobs that build a
table replace it in the catalog (see ``martforge.sources.catalog``) and
return the written table; report jobs return the plan over the models they read.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions import calendars, columns, sql_functions
from martforge.operators import reports
from martforge.plans.warehouse import Warehouse
from martforge.session import warehouse_root
from martforge.session import shared_dir
from martforge.sources import files
from martforge.sources.catalog import Tables


def store_for(spark: SparkSession, source_dir: str) -> Tables:
    """The tables of one source environment: a folder per source folder."""
    source = source_dir.rstrip("/")
    env = re.sub(r"[^0-9A-Za-z._-]+", "_", source.rsplit("/", 1)[-1]) + "-" + hashlib.md5(source.encode()).hexdigest()[:8]
    return Tables(spark, f"{warehouse_root(spark)}/{env}")


def warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse(spark, source_dir, store_for(spark, source_dir))


# -- staging ---------------------------------------------------------------------------
def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw customers under warehouse names, one row per delivered row."""
    return warehouse(spark, source_dir)["stg_customers"]


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw orders under warehouse names, copies included."""
    return warehouse(spark, source_dir)["stg_orders"]


def stg_line_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order lines with the hashed line key and recoded flags."""
    return warehouse(spark, source_dir)["stg_line_items"]


def stg_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir)["stg_parts"]


def stg_suppliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir)["stg_suppliers"]


def stg_part_suppliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir)["stg_part_suppliers"]


def stg_nations(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir)["stg_nations"]


def stg_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir)["stg_regions"]


# -- table builds ----------------------------------------------------------------------
def order_items_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the priced order-items table in full, as a new version."""
    return warehouse(spark, source_dir).publish("order_items")


def order_item_facts_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the line-level sales fact in full."""
    return warehouse(spark, source_dir).publish("fct_order_items")


def order_facts_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the order-level fact in full."""
    return warehouse(spark, source_dir).publish("fct_orders")


def customer_dimension_build(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).publish("dim_customers")


def supplier_dimension_build(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).publish("dim_suppliers")


def part_dimension_build(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).publish("dim_parts")


def part_supplier_bridge_build(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).publish("part_suppliers")


# -- reports ---------------------------------------------------------------------------
def revenue_by_market_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagship: revenue and average order value of fulfilled orders per market segment."""
    wh = warehouse(spark, source_dir)
    fulfilled = wh.restricted(F.col("status_code") == "F")
    return reports.revenue_by_market_segment(fulfilled["fct_orders"], wh["dim_customers"])


def gross_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.gross_revenue(warehouse(spark, source_dir)["fct_order_items"])


def monthly_gross_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the monthly revenue report table."""
    return warehouse(spark, source_dir).publish("monthly_gross_revenue")


def monthly_revenue_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_revenue_growth(warehouse(spark, source_dir)["monthly_gross_revenue"])


def agg_suppliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.agg_suppliers(warehouse(spark, source_dir)["dim_suppliers"])


def customer_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir)["customer_tier"]


def customer_tier_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return reports.customer_tier_by_segment(wh["customer_tier"], wh["dim_customers"])


def customer_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return reports.customer_orders(wh["fct_orders"], wh["dim_customers"])


def ship_modes_static_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.ship_modes_static_pivot(warehouse(spark, source_dir)["fct_order_items"])


def ship_modes_dynamic_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.ship_modes_dynamic_pivot(warehouse(spark, source_dir)["fct_order_items"])


FILTER_START_DATE_COLUMNS = (
    "order_item_key", "order_key", "order_date", "customer_key", "part_key", "supplier_key",
    "line_number", "ship_mode", "gross_item_sales_amount", "net_item_sales_amount",
)


def filter_start_date(spark: SparkSession, source_dir: str,
                      start_date: str = "2024-01-01") -> DataFrame:
    """Line-level fact rows on or after ``start_date``."""
    wh = warehouse(spark, source_dir)
    since = wh.restricted(F.col("order_date") >= F.lit(start_date).cast("date"))
    fct = since["fct_order_items"]
    return columns.filter_start_date(fct, start_date).select(*FILTER_START_DATE_COLUMNS)


def limit_recent(spark: SparkSession, source_dir: str, as_of: str = "2025-06-30",
                 lookback_days: int = 7, enabled: bool = True) -> DataFrame:
    """Order items of the last ``lookback_days`` days before ``as_of``, when enabled."""
    wh = warehouse(spark, source_dir)
    if enabled:
        wh = wh.restricted(F.col("order_date") >= F.date_sub(F.lit(as_of).cast("date"), lookback_days))
    items = wh["order_items"]
    return (columns.limit_recent(items, "order_date", as_of, lookback_days, enabled)
            .select("order_item_key", "order_key", "order_date", "line_number",
                    "net_item_sales_amount"))


def standard_account_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    return columns.standard_account_fields(warehouse(spark, source_dir)["order_items"])


def order_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every day from the first to the last order date, with orders placed and revenue per day.

    Orders are summed per day once; that small stored table also gives the range of days.
    """
    wh = warehouse(spark, source_dir)
    shared_dir(spark)
    per_day = reports.orders_per_day(wh["stg_orders"], wh["fct_orders"]).checkpoint()
    first, last = per_day.agg(F.min("date_day"), F.max("date_day")).first()
    if first is None:
        return reports.order_calendar(calendars.day_spine(spark, "2000-01-01", "2000-01-01"), per_day)
    return reports.order_calendar(calendars.day_spine(spark, first, last + dt.timedelta(days=1)), per_day)


def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late orders reach the warehouse: orders per order day and load-delay bucket."""
    return reports.late_arrival_profile(warehouse(spark, source_dir)["stg_orders_loaded"])


def return_rate_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.return_rate_by_month(warehouse(spark, source_dir)["fct_orders"])


def supplier_nation_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return reports.supplier_nation_revenue(wh["fct_order_items"], wh["stg_nations"])


def unique_customers_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.unique_customers_approx(warehouse(spark, source_dir)["fct_orders"])


def fact_totals_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return reports.order_fact_line_reconciliation(wh["fct_order_items"], wh["fct_orders"])


def cents_to_dollars(cents: DataFrame, cents_col: str = "supply_cost_cents") -> DataFrame:
    """Dollars at the default precision 2 and at precision 0 from integer cents."""
    return cents.withColumns({
        "dollars": columns.cents_to_dollars(cents_col),
        "dollars_p0": columns.cents_to_dollars(cents_col, precision=0),
    })


# -- functions and seeds -----------------------------------------------------------------
def area_of_circle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Part sizes through the registered ``area_of_circle`` SQL function."""
    sql_functions.register_functions(spark)
    parts = warehouse(spark, source_dir).sources["src_parts"]
    return parts.select(F.col("p_partkey").alias("part_key"),
                        F.call_function("area_of_circle", F.col("p_size")).alias("area"))


def string_reverse_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer comments through the registered ``string_reverse_nulls`` SQL function."""
    sql_functions.register_functions(spark)
    customers = warehouse(spark, source_dir).sources["src_customers"]
    return customers.select(F.col("c_custkey").alias("customer_key"),
                            F.call_function("string_reverse_nulls", F.col("c_comment"))
                            .alias("reversed"))


def rate_card_seed_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The checked-in contract rates with their declared column types."""
    rates = warehouse(spark, source_dir).sources["contract_rates"]
    return files.apply_column_types(rates, files.CONTRACT_RATE_TYPES)
