"""Aggregate reports over the facts and dimensions.

All money sums are exact decimals. Grouped aggregates run as partial (map-side) plus
final hash aggregation, so a hot group key is combined before the shuffle; distinct
counts are planned by Spark as a two-level aggregate keyed on (group, value), which
spreads a hot group over its distinct values.
"""

from __future__ import annotations

import re
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.session import shared_dir

SUM3 = "decimal(38,3)"
SUM2 = "decimal(38,2)"

# Ship modes of the static pivot, in column order.
SHIP_MODES = ("AIR", "FOB", "MAIL", "RAIL", "REG AIR", "SHIP", "TRUCK")


def _month(col: str = "order_date"):
    return F.trunc(F.col(col), "month")


def gross_revenue(fct_order_items: DataFrame, factor: Decimal = Decimal("1.5")) -> DataFrame:
    """Per order: net line sales summed and scaled by ``factor`` (named gross, built from net)."""
    return fct_order_items.groupBy("order_key").agg(
        (F.sum("net_item_sales_amount") * F.lit(factor)).cast("decimal(38,4)")
        .alias("gross_revenues"))


def monthly_gross_revenue(fct_order_items: DataFrame) -> DataFrame:
    """Per calendar month of order date: net line sales summed."""
    return (fct_order_items.groupBy(_month().alias("order_month"))
            .agg(F.sum("net_item_sales_amount").cast(SUM3).alias("gross_revenue")))


def monthly_revenue_growth(monthly: DataFrame) -> DataFrame:
    """Each month against the previous *row* (missing months are skipped, not filled).

    The window has no partition key, so it runs in one task; its input is the monthly
    report, one row per calendar month, which is bounded by the time span and not by
    the data volume.
    """
    prev = F.lag("gross_revenue").over(Window.orderBy("order_month"))
    return (
        monthly.select("order_month", "gross_revenue", prev.alias("previous_month_revenue"))
        .withColumn(
            "growth_rate",
            F.when(F.col("previous_month_revenue") != 0,
                   (F.col("gross_revenue") - F.col("previous_month_revenue")).cast("double")
                   / F.col("previous_month_revenue").cast("double")))
    )


def revenue_by_market_segment(fct_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Fulfilled orders (status ``F``) per customer market segment: revenue and average order value.

    An order pairs with every dimension row of its customer; orders without a customer drop out.
    The average divides by the distinct orders of the segment.
    """
    orders = fct_orders.filter(F.col("status_code") == "F").select(
        "order_key", "customer_key", "net_item_sales_amount")
    customers = dim_customers.select("customer_key", "market_segment")
    return (
        orders.join(customers, "customer_key", "inner")
        .groupBy(F.col("market_segment").alias("customer__market_segment"))
        .agg(F.sum("net_item_sales_amount").cast(SUM3).alias("revenue"),
             F.count_distinct("order_key").alias("_orders"))
        .select("customer__market_segment", "revenue",
                (F.col("revenue").cast("double") / F.col("_orders")).alias("avg_order_value"))
    )


def agg_suppliers(dim_suppliers: DataFrame) -> DataFrame:
    """Per region and nation: distinct suppliers and their total account balance."""
    return dim_suppliers.groupBy("region", "nation").agg(
        F.count_distinct("supplier_key").alias("supplier_count"),
        F.sum("account_balance").cast(SUM2).alias("total_account_balance"))


def tier_name(value):
    """Tier by fixed thresholds, first match wins; the gaps (999999, 1000000) and
    (1999999, 2000000] deliberately get no tier."""
    v = F.col(value) if isinstance(value, str) else value
    return (F.when(v <= 200000, "tier1")
            .when(v > 2000000, "tier2")
            .when(v.between(1000000, 1999999), "tier3")
            .when(v.between(0, 999999), "tier4"))


def customer_tier(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Lifetime value (sum of order totals, each order once) and tier, for known customers with orders."""
    distinct = orders.dropDuplicates(["order_key"]).select("customer_key", "total_price")
    known = customers.select("customer_key")
    return (
        distinct.groupBy("customer_key")
        .agg(F.sum("total_price").cast(SUM2).alias("lifetime_value"))
        .join(known, "customer_key", "left_semi")
        .withColumn("tier_name", tier_name("lifetime_value"))
    )


def customer_tier_by_segment(tiers: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Customers and their lifetime value per market segment and tier (each key once per group)."""
    pairs = (tiers.join(dim_customers.select("customer_key", "market_segment"), "customer_key")
             .select("market_segment", "tier_name", "customer_key", "lifetime_value")
             .distinct())
    return pairs.groupBy("market_segment", "tier_name").agg(
        F.count("customer_key").alias("customer_count"),
        F.sum("lifetime_value").cast(SUM2).alias("lifetime_value"))


def customer_orders(fct_orders: DataFrame, dim_customers: DataFrame,
                    uplift: Decimal = Decimal("1.09"), mask_key: bool = False) -> DataFrame:
    """Per customer: order count, uplifted gross, discounts, taxes, net, returns, first and last order.

    Orders are summed per customer before they meet the customers, so one who places very
    many is combined where the orders are read. With ``mask_key`` the customer key is blanked (a typed null) in the output, for
    reports shared without identifiers.
    """
    customers = dim_customers.select("customer_key", "name", "region", "nation", "phone_number")
    totals = fct_orders.groupBy("customer_key").agg(
        F.count("order_key").alias("orders"),
        *(F.sum(c).alias(c) for c in ("gross_item_sales_amount", "item_discount_amount", "item_tax_amount",
                                      "net_item_sales_amount", "return_count")),
        F.min("order_date").alias("first_date"), F.max("order_date").alias("last_date"))
    report = (
        totals.join(customers, "customer_key", "inner")
        .groupBy("customer_key", "name", "region", "nation", "phone_number")
        .agg(
            F.sum("orders").alias("total_order_count"),
            (F.sum("gross_item_sales_amount") * F.lit(uplift)).cast("decimal(38,5)")
            .alias("total_gross_sales"),
            F.sum("item_discount_amount").cast(SUM3).alias("total_discount_amount"),
            F.sum("item_tax_amount").cast(SUM3).alias("total_tax_amount"),
            F.sum("net_item_sales_amount").cast(SUM3).alias("total_net_sales"),
            F.sum("return_count").cast("bigint").alias("total_return_count"),
            F.min("first_date").alias("first_order_date"),
            F.max("last_date").alias("last_order_date"),
        )
        .orderBy(F.col("total_gross_sales").desc_nulls_first())
    )
    if mask_key:
        report = report.withColumn("customer_key", F.lit(None).cast("bigint"))
    return report


def pivot_column_name(value: str | None) -> str:
    """Column name for a pivoted value: lower case, runs of other characters as ``_``."""
    if value is None:
        return "null"
    name = re.sub(r"[^0-9a-z]+", "_", value.lower()).strip("_")
    return name or "blank"


def ship_modes_static_pivot(fct_order_items: DataFrame,
                            modes: tuple[str, ...] = SHIP_MODES) -> DataFrame:
    """Gross line sales per order year, one column per listed ship mode (exact match), 0 when none."""
    pivoted = (fct_order_items
               .groupBy(F.year("order_date").cast("int").alias("order_year"))
               .pivot("ship_mode", list(modes))
               .agg(F.sum("gross_item_sales_amount")))
    return pivoted.select(
        "order_year",
        *[F.coalesce(F.col(f"`{m}`"), F.lit(0)).cast(SUM2).alias(pivot_column_name(m))
          for m in modes])


def pivot_column_names(values: list[str | None], taken: str) -> dict[str | None, str]:
    """A column name of its own for each value; none equals ``taken`` or another one.

    Each value is named by ``pivot_column_name``. On a clash the clean value (upper case,
    single spaces between words) keeps the plain name and the others get the next free
    of ``_2``, ``_3``... in value order.
    """
    ordered = sorted(values, key=lambda v: (v is not None, v is not None and v != " ".join(v.split()).upper(), v or ""))
    names: dict[str | None, str] = {}
    used = {taken}
    for value in ordered:
        name = base = pivot_column_name(value)
        number = 1
        while name in used:
            number += 1
            name = f"{base}_{number}"
        used.add(name)
        names[value] = name
    return names


def ship_modes_dynamic_pivot(fct_order_items: DataFrame) -> DataFrame:
    """Gross line sales per order year, one column per ship mode value present in the data.

    The fact is read once: sales per year and exact value are summed and stored, and that
    small table gives both the columns (see ``pivot_column_names``) and the result. A
    column is 0 where a year has no line with that exact value.
    """
    shared_dir(fct_order_items.sparkSession)
    sales = (fct_order_items.groupBy(F.year("order_date").cast("int").alias("order_year"), "ship_mode")
             .agg(F.sum("gross_item_sales_amount").alias("sales")).checkpoint())
    names = pivot_column_names([r.ship_mode for r in sales.select("ship_mode").distinct().collect()], "order_year")
    return sales.groupBy("order_year").agg(*(
        F.coalesce(F.sum(F.when(F.col("ship_mode").eqNullSafe(F.lit(value)), F.col("sales"))), F.lit(0)).cast(SUM2).alias(name)
        for value, name in names.items()))


def return_rate_by_month(fct_orders: DataFrame) -> DataFrame:
    """Returned lines per order by calendar month of order date."""
    return (fct_orders.groupBy(_month().alias("order_month"))
            .agg(F.sum("return_count").cast("bigint").alias("return_count"),
                 F.sum("order_count").cast("bigint").alias("order_count"))
            .withColumn("returns_per_order",
                        F.col("return_count").cast("double") / F.col("order_count")))


def supplier_nation_revenue(fct_order_items: DataFrame, nations: DataFrame) -> DataFrame:
    """Net revenue, supplier cost (cost times quantity) and line count per supplier nation and order year."""
    n = nations.select("nation_key", F.col("name").alias("nation"))
    return (
        fct_order_items.join(n, "nation_key", "inner")
        .groupBy("nation", F.year("order_date").cast("int").alias("order_year"))
        .agg(F.sum("net_item_sales_amount").cast(SUM3).alias("revenue"),
             F.sum(F.col("supplier_cost") * F.col("quantity")).cast("decimal(38,4)")
             .alias("supplier_cost"),
             F.count(F.lit(1)).alias("line_count"))
    )


def unique_customers_approx(fct_orders: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Monthly orders (exact) and distinct customers (HyperLogLog++ estimate).

    The sketches merge map-side, so the estimate costs one small shuffle however many
    orders a month holds; at ``relative_error=0.01`` the estimate stays well inside 5%.
    """
    return (fct_orders.groupBy(_month().alias("order_month"))
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.approx_count_distinct("customer_key", relative_error).cast("double")
                 .alias("unique_customers_estimate")))


def order_fact_line_reconciliation(fct_order_items: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """Per measure, the line-level total, the order-level total and their difference."""
    measures = ("gross_item_sales_amount", "item_discount_amount", "item_tax_amount",
                "net_item_sales_amount")
    line = fct_order_items.agg(
        *[F.sum(m).cast(SUM3).alias(m) for m in measures],
        F.count_if(F.col("return_flag") == "returned").cast(SUM3).alias("returned_lines"))
    order = fct_orders.agg(
        *[F.sum(m).cast(SUM3).alias(m) for m in measures],
        F.sum("return_count").cast(SUM3).alias("returned_lines"))
    names = [*measures, "returned_lines"]
    long_line = line.unpivot([], names, "measure", "line_total")
    long_order = order.unpivot([], names, "measure", "order_total")
    return (long_line.join(long_order, "measure", "inner")
            .withColumn("difference", (F.col("line_total") - F.col("order_total")).cast(SUM3))
            .select("measure", "line_total", "order_total", "difference"))


def orders_per_day(orders: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """Orders placed per order date, with or without lines, and the revenue of their lines."""
    placed = orders.dropDuplicates(["order_key"]).groupBy(F.col("order_date").alias("date_day")).agg(
        F.count(F.lit(1)).alias("order_count"))
    revenue = fct_orders.groupBy(F.col("order_date").alias("date_day")).agg(
        F.sum("net_item_sales_amount").cast(SUM3).alias("revenue"))
    return placed.join(revenue, "date_day", "left")


def order_calendar(spine: DataFrame, per_day: DataFrame) -> DataFrame:
    """Every day of a day spine with its quarter start, orders placed and revenue (0 when none)."""
    return (spine.join(per_day, "date_day", "left")
            .select("date_day", F.trunc("date_day", "quarter").alias("quarter_start"),
                    F.coalesce("order_count", F.lit(0)).alias("order_count"),
                    F.coalesce("revenue", F.lit(0).cast(SUM3)).alias("revenue")))


# Load-delay buckets of the late-arrival profile: upper bound in seconds (exclusive), name.
DELAY_BUCKETS = ((0, "negative"), (3600, "under_1h"), (86400, "1h_to_1d"),
                 (3 * 86400, "1d_to_3d"), (7 * 86400, "3d_to_7d"))


def late_arrival_profile(orders: DataFrame) -> DataFrame:
    """Orders per UTC order day and load-delay bucket, with their value and longest delay.

    ``orders`` are staged orders with ``order_time`` and ``_loaded_at``; copies of an order
    count once. Delays are whole seconds, rounded down; beyond the last bucket is
    ``over_7d``.
    """
    distinct = orders.dropDuplicates(["order_key"])
    delay = F.floor(F.timestamp_diff("MICROSECOND", F.col("order_time"), F.col("_loaded_at"))
                    / F.lit(1_000_000)).cast("bigint")
    bucket = F.lit("over_7d")
    for bound, name in reversed(DELAY_BUCKETS):
        bucket = F.when(F.col("delay_seconds") < bound, name).otherwise(bucket)
    return (distinct.select(F.to_date("order_time").alias("order_day"), "total_price",
                            delay.alias("delay_seconds"))
            .withColumn("delay_bucket", bucket)
            .groupBy("order_day", "delay_bucket")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.sum("total_price").cast(SUM2).alias("total_price"),
                 F.max("delay_seconds").alias("max_delay_seconds")))
