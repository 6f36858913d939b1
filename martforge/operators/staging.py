"""Staging models: one row per raw row, renamed to warehouse names, with light recoding.

Every function is a projection (plus a hash or a CASE), so it stays inside the scan's
whole-stage codegen and never shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions.columns import surrogate_key


def stg_customers(customers: DataFrame) -> DataFrame:
    return customers.select(
        F.col("c_custkey").alias("customer_key"),
        F.col("c_name").alias("name"),
        F.col("c_address").alias("address"),
        F.col("c_nationkey").alias("nation_key"),
        F.col("c_phone").alias("phone_number"),
        F.col("c_acctbal").alias("account_balance"),
        F.col("c_mktsegment").alias("market_segment"),
        F.col("c_comment").alias("comment"),
    )


def stg_orders(orders: DataFrame, with_load_time: bool = False) -> DataFrame:
    """Raw orders under warehouse names; ``with_load_time`` also keeps ``_loaded_at``."""
    extra = [F.col("_loaded_at")] if with_load_time else []
    return orders.select(
        F.col("o_orderkey").alias("order_key"),
        F.col("o_custkey").alias("customer_key"),
        F.col("o_orderstatus").alias("status_code"),
        F.col("o_totalprice").alias("total_price"),
        F.col("o_orderdate").alias("order_date"),
        F.col("o_ordertime").alias("order_time"),
        F.col("o_orderpriority").alias("priority_code"),
        F.col("o_clerk").alias("clerk_name"),
        F.col("o_shippriority").alias("ship_priority"),
        F.col("o_comment").alias("comment"),
        *extra,
    )


def recode_return_flag(flag: str = "l_returnflag"):
    """R is returned, A accepted, anything else (null included) unknown; case matters."""
    c = F.col(flag)
    return (F.when(c == "R", "returned").when(c == "A", "accepted").otherwise("unknown"))


def recode_line_status(status: str = "l_linestatus"):
    """P is returned, F billed, O shipped, anything else null."""
    c = F.col(status)
    return (F.when(c == "P", "returned").when(c == "F", "billed").when(c == "O", "shipped"))


def stg_line_items(lineitems: DataFrame) -> DataFrame:
    return_flag = recode_return_flag()
    return lineitems.select(
        surrogate_key("l_orderkey", "l_linenumber").alias("order_item_key"),
        F.col("l_orderkey").alias("order_key"),
        F.col("l_partkey").alias("part_key"),
        F.col("l_suppkey").alias("supplier_key"),
        F.col("l_linenumber").alias("line_number"),
        F.col("l_quantity").alias("quantity"),
        F.col("l_extendedprice").alias("extended_price"),
        F.col("l_discount").alias("discount_percentage"),
        F.col("l_tax").alias("tax_rate"),
        return_flag.alias("return_flag"),
        (return_flag != F.lit("accepted")).alias("is_return"),
        recode_line_status().alias("status_code"),
        F.col("l_shipdate").alias("ship_date"),
        F.col("l_commitdate").alias("commit_date"),
        F.col("l_receiptdate").alias("receipt_date"),
        F.col("l_shipinstruct").alias("ship_instructions"),
        F.col("l_shipmode").alias("ship_mode"),
        F.col("l_comment").alias("comment"),
    )


def stg_parts(parts: DataFrame) -> DataFrame:
    return parts.select(
        F.col("p_partkey").alias("part_key"),
        F.col("p_name").alias("name"),
        F.col("p_mfgr").alias("manufacturer"),
        F.col("p_brand").alias("brand"),
        F.col("p_type").alias("type"),
        F.col("p_size").alias("size"),
        F.col("p_container").alias("container"),
        F.col("p_retailprice").alias("retail_price"),
        F.col("p_comment").alias("comment"),
    )


def stg_suppliers(suppliers: DataFrame) -> DataFrame:
    return suppliers.select(
        F.col("s_suppkey").alias("supplier_key"),
        F.col("s_name").alias("supplier_name"),
        F.col("s_address").alias("supplier_address"),
        F.col("s_nationkey").alias("nation_key"),
        F.col("s_phone").alias("phone_number"),
        F.col("s_acctbal").alias("account_balance"),
        F.col("s_comment").alias("comment"),
    )


def stg_part_suppliers(partsupp: DataFrame) -> DataFrame:
    return partsupp.select(
        surrogate_key("ps_partkey", "ps_suppkey").alias("part_supplier_key"),
        F.col("ps_partkey").alias("part_key"),
        F.col("ps_suppkey").alias("supplier_key"),
        F.col("ps_availqty").alias("available_quantity"),
        F.col("ps_supplycost").alias("cost"),
        F.col("ps_comment").alias("comment"),
    )


def stg_nations(nations: DataFrame) -> DataFrame:
    return nations.select(
        F.col("n_nationkey").alias("nation_key"),
        F.col("n_name").alias("name"),
        F.col("n_regionkey").alias("region_key"),
        F.col("n_comment").alias("comment"),
    )


def stg_regions(regions: DataFrame) -> DataFrame:
    return regions.select(
        F.col("r_regionkey").alias("region_key"),
        F.col("r_name").alias("name"),
        F.col("r_comment").alias("comment"),
    )
