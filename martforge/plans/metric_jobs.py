"""Metric queries over the order semantic model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators import metrics as m
from martforge.plans.builds import warehouse
from martforge.plans.warehouse import Warehouse


def orders_model(wh: Warehouse) -> m.SemanticModel:
    return m.orders_model(wh["fct_orders"], wh["dim_customers"])


def metric_simple_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.query_metrics(
        orders_model(warehouse(spark, source_dir)),
        ["order_count", "return_count", "gross_item_sales_amount", "item_discount_amount",
         "item_tax_amount", "revenue", "count_order"],
        ["status_code"])


def metric_unique_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.query_metrics(orders_model(warehouse(spark, source_dir)), ["unique_customers"],
                           ["priority_code"])


def metric_avg_order_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.query_metrics(orders_model(warehouse(spark, source_dir)), ["avg_order_value"],
                           ["priority_code"])


def metric_by_customer_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.query_metrics(orders_model(warehouse(spark, source_dir)),
                           ["revenue", "count_order"], ["customer__region"])


def metric_by_time_grain(spark: SparkSession, source_dir: str, grain: str = "week") -> DataFrame:
    return m.query_metrics(orders_model(warehouse(spark, source_dir)),
                           ["revenue", "count_order"], [f"metric_time__{grain}"])


def saved_query_segment(wh: Warehouse) -> DataFrame:
    """The saved query: revenue and average order value by market segment, fulfilled orders."""
    return m.query_metrics(orders_model(wh), ["revenue", "avg_order_value"],
                           ["customer__market_segment"], where=F.col("status_code") == "F")


def metric_saved_query_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    return saved_query_segment(warehouse(spark, source_dir))


def revenue_by_region_month(spark: SparkSession, source_dir: str) -> DataFrame:
    df = m.query_metrics(orders_model(warehouse(spark, source_dir)),
                         ["revenue", "count_order", "unique_customers"],
                         ["customer__region", "metric_time__month"])
    return df.select("customer__region", F.col("metric_time__month").alias("order_month"),
                     "revenue", "count_order", "unique_customers")
