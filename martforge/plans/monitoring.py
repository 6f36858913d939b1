"""Jobs that watch the order feeds and the business over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.calendars import day_spine
from martforge.operators import activity
from martforge.operators import incremental as inc
from martforge.operators import quality as q
from martforge.plans import maintenance
from martforge.plans.builds import warehouse
from martforge.session import shared_dir
from martforge.sources.files import TRADING_BAR_COLUMNS, apply_column_types

#: The foreign keys that the raw tables declare.
SOURCE_KEYS = (
    q.ForeignKey("src_orders", "o_custkey", "src_customers", "c_custkey"),
    q.ForeignKey("src_lineitems", "l_orderkey", "src_orders", "o_orderkey"),
    q.ForeignKey("src_lineitems", "l_partkey", "src_parts", "p_partkey"),
    q.ForeignKey("src_lineitems", "l_suppkey", "src_suppliers", "s_suppkey"),
    q.ForeignKey("src_partsupp", "ps_partkey", "src_parts", "p_partkey"),
    q.ForeignKey("src_partsupp", "ps_suppkey", "src_suppliers", "s_suppkey"),
    q.ForeignKey("src_suppliers", "s_nationkey", "src_nations", "n_nationkey"),
    q.ForeignKey("src_nations", "n_regionkey", "src_regions", "r_regionkey"),
)


def _spine(per_day: DataFrame, day: str, name: str) -> DataFrame:
    """Every day from the first to the last one of ``per_day``, as column ``name``."""
    first, last = per_day.agg(F.min(day), F.max(day)).first()
    end = last + dt.timedelta(days=1) if last else dt.date(2000, 1, 1)
    return day_spine(per_day.sparkSession, first or end, end, name)


def active_customers_trailing(spark: SparkSession, source_dir: str, days: int = 28) -> DataFrame:
    """Distinct active customers, orders and revenue in the 28 days up to each day."""
    shared_dir(spark)
    per_day = warehouse(spark, source_dir)["fct_orders"].groupBy("order_date", "customer_key").agg(
        F.count("*").alias("order_count"), F.sum("net_item_sales_amount").alias("revenue")).checkpoint()
    return activity.trailing_activity(_spine(per_day, "order_date", "date_day"), per_day, days)


def order_load_volume_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which unusually many or few order rows were loaded, against the two weeks before."""
    shared_dir(spark)
    orders = warehouse(spark, source_dir).sources["src_orders"]
    per_day = orders.groupBy(F.to_date("_loaded_at").alias("load_day")).agg(F.count("*").alias("row_count")).checkpoint()
    return activity.volume_anomalies(_spine(per_day, "load_day", "load_day"), per_day)


def order_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """How orders move from status to status, from their full version history."""
    return activity.status_transitions(maintenance.order_changes_stream_snapshot(spark, source_dir))


def orders_incremental_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders that the incrementally kept table lacks or holds in an old state, against a full rebuild."""
    kept = maintenance.order_changes_incremental_load(spark, source_dir)
    feed = maintenance.change_feed(spark, source_dir).select(*maintenance.CHANGE_COLUMNS)
    rebuilt = inc.latest_per_key(feed, maintenance.KEY, maintenance.CHANGE_ORDER)
    return q.changed_rows(kept, rebuilt, maintenance.KEY, [c for c in maintenance.CHANGE_COLUMNS if c != maintenance.KEY]).select(
        "order_id", "drift", "changed_columns", F.col("kept.modified_at").alias("kept_modified_at"),
        F.col("rebuilt.modified_at").alias("latest_modified_at"))


def source_relationships_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every declared foreign key of the raw tables with its rows and keys that have no parent."""
    sources = warehouse(spark, source_dir).sources
    return q.relationship_audit({name: sources[name] for key in SOURCE_KEYS for name in (key.child, key.parent)}, SOURCE_KEYS)


def trading_bars_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One daily price bar per security; a bar that several files deliver counts once."""
    bars = warehouse(spark, source_dir).sources["trading_bars"].drop("source_file").distinct()
    return activity.daily_bars(apply_column_types(bars, dict(TRADING_BAR_COLUMNS)))
