"""Refresh jobs: reports from facts that are written once, and facts from accepted rows only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators import quality as q
from martforge.operators import reports
from martforge.plans.builds import warehouse
from martforge.plans.quality_jobs import LINE_STATUSES, source_checks
from martforge.plans.warehouse import Warehouse

#: The sales reports and the columns whose sum is the control total of each.
SALES_REPORTS = {
    "gross_revenue": ["gross_revenues"],
    "monthly_gross_revenue": ["gross_revenue"],
    "monthly_revenue_growth": ["gross_revenue"],
    "revenue_by_market_segment": ["revenue"],
    "customer_orders": ["total_gross_sales"],
    "agg_suppliers": ["total_account_balance"],
    "ship_modes_static_pivot": [reports.pivot_column_name(mode) for mode in reports.SHIP_MODES],
}


def write_report_inputs(wh: Warehouse) -> None:
    """Write the facts, ordered by order date, and the dimensions that the sales reports read."""
    for fact in ("fct_order_items", "fct_orders"):
        wh.publish(fact, sort_by=["order_date"])
    for dimension in ("dim_customers", "dim_suppliers"):
        wh.publish(dimension)


def sales_reports_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write facts and dimensions once, then every sales report from them; returns a control total per report."""
    wh = warehouse(spark, source_dir)
    write_report_inputs(wh)
    totals = []
    for name, summed in SALES_REPORTS.items():
        written = wh.publish(name)
        total = reduce(Column.__add__, map(F.col, summed))
        totals.append(written.agg(F.count("*").alias("row_count"), F.sum(total).cast("decimal(38,5)").alias("control_total")).select(
            F.lit(name).alias("report_name"), "row_count", "control_total"))
    return reduce(DataFrame.unionByName, totals)


def order_sources_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split orders and lines into accepted and set-aside rows and build the order fact from the accepted ones.

    Each source is written once, its rows going to ``accepted_...`` or ``quarantined_...``. A line
    goes with its order. The fact is written only if the accepted tables pass every
    error-severity source check. Returns the set-aside rows by key and reason.
    """
    wh = warehouse(spark, source_dir)
    s = wh.sources

    def split(table: str, checked: DataFrame) -> tuple[DataFrame, DataFrame]:
        return wh.store.write_split(checked.withColumn("accepted", F.col("failed_checks") == ""), "accepted",
                                    f"accepted_{table}", f"quarantined_{table}")

    orders, bad_orders = split("src_orders", q.failed_checks(
        s["src_orders"].dropDuplicates(["o_orderkey"]), {"o_custkey": s["src_customers"].select("c_custkey")},
        {"o_totalprice": F.col("o_totalprice") < 0}, ["o_custkey", "o_totalprice"]))
    lines, bad_lines = split("src_lineitems", q.failed_checks(
        s["src_lineitems"], {"l_orderkey": orders.select("o_orderkey"), "l_partkey": s["src_parts"].select("p_partkey"),
                             "l_suppkey": s["src_suppliers"].select("s_suppkey")},
        {"l_linestatus": ~F.col("l_linestatus").isin(*LINE_STATUSES)}, ["l_orderkey", "l_partkey", "l_suppkey", "l_linestatus"]))

    accepted = Warehouse(spark, source_dir, wh.store, s.replaced(
        src_orders=orders.drop("failed_checks"), src_lineitems=lines.drop("failed_checks")))
    if q.quality_gate(source_checks(accepted)).passed():
        accepted.publish("fct_orders", sort_by=["order_date"])

    def reasons(table: str, rows: DataFrame, key: str, line) -> DataFrame:
        return rows.groupBy(F.lit(table).alias("source_table"), F.col(key).alias("order_key"), line.cast("int").alias("line_number"),
                            "failed_checks").agg(F.count("*").alias("row_count"))

    return reasons("src_orders", bad_orders, "o_orderkey", F.lit(None)).unionByName(
        reasons("src_lineitems", bad_lines, "l_orderkey", F.col("l_linenumber")))
