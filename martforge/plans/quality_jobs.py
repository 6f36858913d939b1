"""Quality jobs: the declared checks of the warehouse, their summaries, gate and failure log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators import quality as q
from martforge.operators import reports
from martforge.plans.builds import store_for, warehouse
from martforge.plans.metric_jobs import saved_query_segment
from martforge.plans.warehouse import Warehouse

# Accepted values declared for the warehouse's coded columns.
RAW_RETURN_FLAGS = ("R", "A")
LINE_STATUSES = ("P", "F", "O")
STAGED_RETURN_FLAGS = ("normal", "returned", "awaiting return")
REGIONS = ("AFRICA", "MIDDLE EAST", "ASIA", "EUROPE", "AMERICA")

MONTHLY_REVENUE_LOW = 1_000_000
MONTHLY_REVENUE_HIGH = 1_000_000_000

# Contract declared for the monthly revenue report (not enforced).
MONTHLY_REVENUE_CONTRACT = {"order_month": "int", "gross_revenue": "int"}

DEFAULT_RUN_TS = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def source_checks(wh: Warehouse) -> list[q.Check]:
    """The declared checks on the raw sources, in order."""
    s = wh.sources
    orders, lines = s["src_orders"], s["src_lineitems"]
    return [
        q.unique(orders, "o_orderkey", "src_orders"),
        q.not_null(orders, "o_orderkey", "src_orders"),
        q.relationships(orders, "o_custkey", s["src_customers"], "c_custkey", "src_orders"),
        q.relationships(lines, "l_orderkey", orders, "o_orderkey", "src_lineitems"),
        q.relationships(lines, "l_partkey", s["src_parts"], "p_partkey", "src_lineitems"),
        q.relationships(lines, "l_suppkey", s["src_suppliers"], "s_suppkey", "src_lineitems"),
        q.accepted_values(lines, "l_returnflag", RAW_RETURN_FLAGS, "src_lineitems", severity="warn"),
        q.accepted_values(lines, "l_linestatus", LINE_STATUSES, "src_lineitems"),
        q.unique(s["src_customers"], "c_custkey", "src_customers", severity="warn"),
        q.non_negative(orders, "o_totalprice", "src_orders"),
        q.non_negative(s["src_suppliers"], "s_acctbal", "src_suppliers", severity="warn"),
    ]


#: Models that ``mart_checks`` looks at, each after those it is built from.
CHECKED_MODELS = ("order_items", "part_suppliers", "dim_customers", "dim_suppliers", "dim_parts",
                  "fct_order_items", "fct_orders", "monthly_gross_revenue", "customer_tier")


def mart_checks(wh: Warehouse) -> list[q.Check]:
    """The declared checks on the built dimensions, facts and reports, in order."""
    monthly = wh["monthly_gross_revenue"]
    return [
        q.unique(wh["order_items"], "order_item_key", "order_items_build"),
        q.unique(wh["part_suppliers"], "part_supplier_key", "part_supplier_bridge_build"),
        q.unique(wh["dim_customers"], "customer_key", "customer_dimension_build"),
        q.unique(wh["dim_parts"], "part_key", "part_dimension_build"),
        q.unique(wh["dim_suppliers"], "supplier_key", "supplier_dimension_build"),
        q.unique(wh["fct_orders"], "order_key", "order_facts_build"),
        q.unique(wh["fct_order_items"], "order_item_key", "order_item_facts_build",
                 severity="warn"),
        q.not_null(wh["fct_order_items"], "nation_key", "order_item_facts_build"),
        q.accepted_values(wh["dim_customers"], "region", REGIONS, "customer_dimension_build",
                          severity="warn"),
        q.relationships(wh["fct_orders"], "customer_key", wh["dim_customers"], "customer_key",
                        "order_facts_build"),
        q.unique(monthly, "order_month", "monthly_gross_revenue"),
        q.between(monthly, "gross_revenue", MONTHLY_REVENUE_LOW, MONTHLY_REVENUE_HIGH,
                  "monthly_gross_revenue"),
        q.unique(wh["customer_tier"], "customer_key", "customer_tier"),
    ]


# -- single checks -----------------------------------------------------------------------
def check_unique_order_item_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.check_unique(warehouse(spark, source_dir)["stg_line_items"], "order_item_key")


def check_not_null_order_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    orders = warehouse(spark, source_dir)["stg_orders"]
    return q.check_not_null(orders, "customer_key").select("order_key", "customer_key", "order_date")


def check_accepted_return_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged return flags outside the declared list (warn above 1000 values, error above 10000)."""
    lines = warehouse(spark, source_dir)["stg_line_items"]
    return q.check_accepted_values(lines, "return_flag", STAGED_RETURN_FLAGS)


def check_accepted_line_status(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = warehouse(spark, source_dir).sources["src_lineitems"]
    return q.check_accepted_values(lines, "l_linestatus", LINE_STATUSES)


def check_relationships_lines_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    s = warehouse(spark, source_dir).sources
    return q.check_relationships(s["src_lineitems"], "l_orderkey", s["src_orders"], "o_orderkey")


def check_relationships_orders_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    s = warehouse(spark, source_dir).sources
    return q.check_relationships(s["src_orders"], "o_custkey", s["src_customers"], "c_custkey")


def check_non_negative_order_price(spark: SparkSession, source_dir: str) -> DataFrame:
    orders = warehouse(spark, source_dir)["stg_orders"]
    return q.check_non_negative(orders, "total_price").select("order_key", "total_price")


def check_non_negative_supplier_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    suppliers = warehouse(spark, source_dir)["stg_suppliers"]
    return (q.check_non_negative(suppliers, "account_balance")
            .select("supplier_key", "account_balance"))


def check_monthly_revenue_range(spark: SparkSession, source_dir: str) -> DataFrame:
    monthly = warehouse(spark, source_dir)["monthly_gross_revenue"]
    return q.check_between(monthly, "gross_revenue", MONTHLY_REVENUE_LOW, MONTHLY_REVENUE_HIGH)


def check_accepted_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.check_accepted_values(warehouse(spark, source_dir)["dim_customers"], "region", REGIONS)


def check_unique_part_supplier_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.check_unique(warehouse(spark, source_dir)["stg_part_suppliers"], "part_supplier_key")


# -- suites, gate and failure log ------------------------------------------------------------
def quality_suite_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """One summary row per source check."""
    return q.check_suite(source_checks(warehouse(spark, source_dir)))


def marts_quality_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """One summary row per check on the built models, each written once and then read by its checks."""
    wh = warehouse(spark, source_dir)
    for model in CHECKED_MODELS:
        wh.publish(model)
    return q.check_suite(mart_checks(wh))


def quality_gate_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gate the order fact load on the error-severity source checks.

    When every check passes the order fact table is written; when one fails nothing is
    written and the failing check is named.
    """
    wh = warehouse(spark, source_dir)
    result = q.quality_gate(source_checks(wh))
    if result.passed():
        wh.publish("fct_orders")
    return q.gate_frame(spark, result)


def failure_log_centralize(spark: SparkSession, source_dir: str,
                           run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Replace the central failure table with the failing rows of the source checks."""
    wh = warehouse(spark, source_dir)
    central = q.centralize_failures(spark, source_checks(wh), run_ts)
    return wh.store.write("test_failures_central", central)


def failure_history_append(spark: SparkSession, source_dir: str,
                           run_times: tuple[dt.datetime, ...] = (
                               DEFAULT_RUN_TS, dt.datetime(2025, 7, 2, tzinfo=dt.timezone.utc)),
                           target: str = "prod") -> DataFrame:
    """Two logged runs, each appended to a history table created on first use.

    The history is a fresh table for this job, so it holds exactly the appended runs.
    On the ``default`` (development) target nothing is appended.
    """
    store = store_for(spark, source_dir)
    history_name = f"test_failures_history_{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}"
    for ts in run_times:
        central = failure_log_centralize(spark, source_dir, ts)
        if target != "default":
            store.append(history_name, q.history_rows(central))
    if not store.exists(history_name):
        return spark.createDataFrame([], q.HISTORY_SCHEMA)
    return store.read(history_name)


def contract_enforce(spark: SparkSession, source_dir: str, enforced: bool = False) -> DataFrame:
    """Compare the monthly revenue report with its contract, then write it unless an enforced contract fails."""
    wh = warehouse(spark, source_dir)
    monthly = wh["monthly_gross_revenue"]
    result = q.check_contract(spark, monthly, MONTHLY_REVENUE_CONTRACT, enforced)
    wh.publish("monthly_gross_revenue")
    return result


def source_freshness(spark: SparkSession, source_dir: str,
                     as_of: str = "2025-07-12 00:00:00") -> DataFrame:
    orders = warehouse(spark, source_dir).sources["src_orders"]
    return q.source_freshness(orders, "_loaded_at", as_of, "src_orders", warn_after_hours=12)


def segment_revenue_equality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the flagship segment report and the saved metric query that the other lacks."""
    wh = warehouse(spark, source_dir)
    wh.publish("fct_orders")  # both sides read the written fact
    flagship = reports.revenue_by_market_segment(wh["fct_orders"], wh["dim_customers"])
    saved = saved_query_segment(wh)

    def shape(df: DataFrame) -> DataFrame:
        return df.select(F.col("customer__market_segment").alias("segment"), "revenue",
                         F.round("avg_order_value", 6).alias("avg_order_value"))

    return q.check_equality(shape(flagship), shape(saved))
