"""Intermediate models, dimensions and facts.

Money is exact decimal. Each step of the line money chain rounds half away from zero
to three places, and later steps read the rounded earlier ones.

Plan shape, which holds at any scale:

* Orders are deduplicated on ``order_key`` (copies are identical), which hash-partitions
  them on the key; every later join or aggregate on ``order_key`` reuses that partitioning.
* The order fact aggregates priced lines per order *before* joining the order attributes,
  so the line side is pre-aggregated map-side and the join sees one row per order.
* Nations and regions are tiny; Spark broadcasts them by its own size check
  (``spark.sql.autoBroadcastJoinThreshold``). No side whose size grows with the data is
  hinted; adaptive execution re-plans from runtime sizes and splits skewed join keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.functions.columns import money, surrogate_key

SUM_TYPE = "decimal(38,3)"

ORDER_ITEM_COLUMNS = (
    "order_item_key", "order_key", "customer_key", "part_key", "supplier_key", "order_date",
    "order_status_code", "return_flag", "line_number", "order_item_status_code", "ship_date",
    "commit_date", "receipt_date", "ship_mode", "extended_price", "quantity", "base_price",
    "discount_percentage", "discounted_price", "gross_item_sales_amount",
    "discounted_item_sales_amount", "item_discount_amount", "tax_rate", "item_tax_amount",
    "net_item_sales_amount",
)

ORDER_ITEM_FACT_COLUMNS = (
    "order_item_key", "order_key", "order_date", "customer_key", "part_key", "supplier_key",
    "order_item_status_code", "return_flag", "line_number", "ship_date", "commit_date",
    "receipt_date", "ship_mode", "supplier_cost", "base_price", "discount_percentage",
    "discounted_price", "tax_rate", "nation_key", "order_item_count", "quantity",
    "gross_item_sales_amount", "discounted_item_sales_amount", "item_discount_amount",
    "item_tax_amount", "net_item_sales_amount",
)

#: What the amounts and the return count of an order are computed from.
PRICED_COLUMNS = ("order_key", "extended_price", "quantity", "discount_percentage", "tax_rate", "return_flag")

ORDER_FACT_MEASURES = (
    "gross_item_sales_amount", "item_discount_amount", "item_tax_amount", "net_item_sales_amount",
)


def distinct_orders(orders: DataFrame) -> DataFrame:
    """One row per staged order key; rows sharing a key are identical copies."""
    return orders.dropDuplicates(["order_key"])


def price_lines(line_items: DataFrame) -> DataFrame:
    """Add the money chain to staged lines. A null operand gives null; zero quantity gives a null base price."""
    ext, qty = F.col("extended_price"), F.col("quantity")
    disc, tax = F.col("discount_percentage"), F.col("tax_rate")
    return (
        line_items
        .withColumns({
            "base_price": money(ext / F.nullif(qty, F.lit(0))),
            "gross_item_sales_amount": ext,
            "discounted_item_sales_amount": money(ext * (F.lit(1) - disc)),
            "item_discount_amount": money(-ext * disc),
        })
        .withColumns({
            "discounted_price": money(F.col("base_price") * (F.lit(1) - disc)),
            "item_tax_amount": money((ext + F.col("item_discount_amount")) * tax),
        })
        .withColumn(
            "net_item_sales_amount",
            money(ext + F.col("item_discount_amount") + F.col("item_tax_amount")),
        )
    )


def _with_amounts(items: DataFrame) -> DataFrame:
    """Joined lines with their key and money chain, which joins needn't carry: both follow from the line's own columns."""
    return price_lines(items).withColumn("order_item_key", surrogate_key("order_key", "line_number"))


def order_items(orders: DataFrame, line_items: DataFrame) -> DataFrame:
    """Each staged line joined to its order (lines without an order drop out), priced."""
    o = distinct_orders(orders).select(
        "order_key", "customer_key", "order_date",
        F.col("status_code").alias("order_status_code"),
    )
    lines = line_items.withColumnRenamed("status_code", "order_item_status_code")
    return _with_amounts(lines.join(o, "order_key", "inner")).select(*ORDER_ITEM_COLUMNS)


def distinct_part_suppliers(part_suppliers: DataFrame) -> DataFrame:
    """One row per offer; repeated offers are identical copies."""
    return part_suppliers.dropDuplicates(["part_key", "supplier_key"])


def part_suppliers(parts: DataFrame, part_suppliers_: DataFrame, suppliers: DataFrame) -> DataFrame:
    """The part-supplier bridge: each distinct offer with its part and supplier attributes.

    Offers are hash-partitioned on ``part_key`` once; that partitioning already groups
    every (part, supplier) pair, so the deduplication and the part join reuse it.
    """
    ps = distinct_part_suppliers(part_suppliers_.repartition("part_key")).select(
        "part_key", "supplier_key", "available_quantity", "cost")
    p = parts.select(
        "part_key", F.col("name").alias("part_name"), "manufacturer", "brand",
        F.col("type").alias("part_type"), F.col("size").alias("part_size"), "container",
        "retail_price")
    s = suppliers.select("supplier_key", "supplier_name", "supplier_address", "phone_number",
                         "account_balance", "nation_key")
    return (
        ps.join(p, "part_key", "inner")
        .join(s, "supplier_key", "inner")
        .select(
            surrogate_key("part_key", "supplier_key").alias("part_supplier_key"),
            "part_key", "part_name", "manufacturer", "brand", "part_type", "part_size",
            "container", "retail_price", "supplier_key", "supplier_name", "supplier_address",
            "phone_number", "account_balance", "nation_key", "available_quantity", "cost",
        )
    )


def _nation_names(nations: DataFrame, regions: DataFrame) -> DataFrame:
    """Nation key with nation and region names; nations without a region drop out."""
    r = regions.select("region_key", F.col("name").alias("region"))
    return (nations.select("nation_key", F.col("name").alias("nation"), "region_key")
            .join(r, "region_key", "inner")
            .select("nation_key", "nation", "region"))


def dim_customers(customers: DataFrame, nations: DataFrame, regions: DataFrame) -> DataFrame:
    return (
        customers.join(_nation_names(nations, regions), "nation_key", "inner")
        .select("customer_key", "name", "address", "nation", "region", "phone_number",
                "account_balance", "market_segment")
    )


def dim_suppliers(suppliers: DataFrame, nations: DataFrame, regions: DataFrame) -> DataFrame:
    return (
        suppliers.join(_nation_names(nations, regions), "nation_key", "inner")
        .select("supplier_key", "supplier_name", "supplier_address", "nation", "region",
                "phone_number", "account_balance")
    )


def dim_parts(parts: DataFrame) -> DataFrame:
    return parts.select("part_key", "manufacturer", "name", "brand", "type", "size",
                        "container", "retail_price")


def fct_order_items(order_items_: DataFrame, part_suppliers_: DataFrame, sort_by: list[str] | None = None) -> DataFrame:
    """Priced lines that match an offer, with the supplier's cost and nation.

    With ``sort_by`` the rows are split by range and sorted before they get their key and
    amounts, so that shuffle carries the line's own columns only.
    """
    offers = part_suppliers_.select(
        "part_key", "supplier_key", F.col("cost").alias("supplier_cost"), "nation_key")
    items = order_items_.join(offers, ["part_key", "supplier_key"], "inner")
    if sort_by:
        items = items.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
    return (
        _with_amounts(items)
        .withColumn("order_item_count", F.lit(1).cast("int"))
        .select(*ORDER_ITEM_FACT_COLUMNS)
    )


def order_line_totals(priced_lines: DataFrame) -> DataFrame:
    """Per order key: exact sums of the line amounts and the count of returned lines."""
    return priced_lines.groupBy("order_key").agg(
        *[F.sum(m).cast(SUM_TYPE).alias(m) for m in ORDER_FACT_MEASURES],
        F.count_if(F.col("return_flag") == "returned").alias("return_count"),
    )


def fct_orders(orders: DataFrame, line_items: DataFrame) -> DataFrame:
    """The order fact: one row per order with lines, from staged orders and staged lines.

    Lines are priced and summed per order first; only then are the (deduplicated) order
    attributes joined, so orders without lines and lines without orders both drop out.
    """
    totals = order_line_totals(price_lines(line_items))
    o = distinct_orders(orders).select(
        "order_key", "order_date", "customer_key", "status_code", "priority_code",
        "clerk_name", "ship_priority")
    return (
        o.join(totals, "order_key", "inner")
        .withColumn("order_count", F.lit(1).cast("int"))
        .select("order_key", "order_date", "customer_key", "status_code", "priority_code",
                "clerk_name", "ship_priority", "order_count", "return_count",
                *ORDER_FACT_MEASURES)
    )


MICROBATCH_COLUMNS = (
    "order_key", "order_date", "order_time", "customer_key", "status_code", "priority_code",
    "clerk_name", "ship_priority", "order_count", "return_count", "item_discount_amount",
    "item_tax_amount", "net_item_sales_amount", "gross_item_sales_amount",
)


def fct_orders_microbatch(orders: DataFrame, line_items: DataFrame,
                          masked_date: str | dt.date | None = None) -> DataFrame:
    """The order fact plus order time, gross amount last and blanked on ``masked_date``.

    ``orders`` should already be limited to the batch window; lines follow through the join.
    """
    totals = order_line_totals(price_lines(line_items))
    o = distinct_orders(orders).select(
        "order_key", "order_date", "order_time", "customer_key", "status_code",
        "priority_code", "clerk_name", "ship_priority")
    gross: Column = F.col("gross_item_sales_amount")
    if masked_date is not None:
        gross = F.when(F.col("order_date") == F.lit(masked_date).cast("date"),
                       F.lit(None).cast(SUM_TYPE)).otherwise(gross)
    return (
        o.join(totals, "order_key", "inner")
        .withColumns({"order_count": F.lit(1).cast("int"), "gross_item_sales_amount": gross})
        .select(*MICROBATCH_COLUMNS)
    )
