"""Measures over time: trailing windows, unusual days, status changes and daily price bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.operators.incremental import next_in_key


def trailing_activity(spine: DataFrame, per_day: DataFrame, days: int = 28) -> DataFrame:
    """Active customers, orders and revenue in the ``days`` days up to each day of ``spine``.

    ``per_day`` has one row for each ``order_date`` and ``customer_key`` (null: no customer) with
    ``order_count`` and ``revenue``. An order keeps its customer active until the window has left it
    or the next order takes over, so a customer's run of active days is two events,
    one where it begins and one after its end; their running sum counts every customer once.
    Only tables with a row per day are summed without a partition.
    """
    in_order = Window.partitionBy("customer_key").orderBy("order_date")
    orders = per_day.where("customer_key is not null").select(
        "customer_key", "order_date", F.lag("order_date").over(in_order).alias("before"), F.lead("order_date").over(in_order).alias("after"))
    ends = F.date_add("order_date", days)
    starts_run = F.col("before").isNull() | (F.date_add("before", days) < F.col("order_date"))
    ends_run = F.col("after").isNull() | (ends < F.col("after"))
    events = orders.select(F.explode(F.array(
        F.when(starts_run, F.struct(F.col("order_date").alias("date_day"), F.lit(1).alias("change"))),
        F.when(ends_run, F.struct(ends.alias("date_day"), F.lit(-1).alias("change"))))).alias("event")).where(
        "event is not null").groupBy("event.date_day").agg(F.sum("event.change").alias("change"))
    totals = per_day.groupBy(F.col("order_date").alias("date_day")).agg(
        F.sum("order_count").alias("order_count"), F.sum("revenue").alias("revenue"))
    so_far = Window.orderBy("date_day")
    window = so_far.rowsBetween(1 - days, 0)
    return spine.join(events, "date_day", "left").join(totals, "date_day", "left").select(
        "date_day", F.coalesce(F.sum("change").over(so_far), F.lit(0)).cast("bigint").alias("active_customers"),
        F.coalesce(F.sum("order_count").over(window), F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce(F.sum("revenue").over(window), F.lit(0)).cast("decimal(38,3)").alias("revenue"))


def volume_anomalies(spine: DataFrame, per_day: DataFrame, days: int = 14, limit: int = 3) -> DataFrame:
    """Days whose ``row_count`` lies more than ``limit`` deviations from the average of the ``days`` days before.

    ``spine`` has every ``load_day``; days missing in ``per_day`` count 0. Without a full baseline
    nothing is unusual. The comparison is made in whole numbers, so a count at exactly the limit isn't.
    """
    before = Window.orderBy("load_day").rowsBetween(-days, -1)
    count = F.col("row_count").cast("decimal(18,0)")
    counted = spine.join(per_day, "load_day", "left").withColumn("row_count", F.coalesce("row_count", F.lit(0)).cast("bigint"))
    full = counted.withColumns({
        "total": F.when(F.count("*").over(before) == days, F.sum(count).over(before)).cast("decimal(20,0)"),
        "squares": F.sum(count * count).over(before).cast("decimal(38,0)"),
        "average": F.avg("row_count").over(before), "deviation": F.stddev_samp("row_count").over(before)})
    # |count - total/n| > limit * sqrt((squares - total^2/n) / (n-1)), squared and freed of fractions
    beyond = F.expr(f"""cast({days - 1} as decimal(4,0)) * cast((row_count * {days} - total) as decimal(17,0)) * cast((row_count * {days} - total) as decimal(17,0))
        > {limit * limit * days} * ({days} * squares - total * total)""")
    has_baseline = F.col("total").isNotNull()
    return full.select("load_day", "row_count", *(F.when(has_baseline, F.col(c)).alias(c) for c in ("average", "deviation")),
                       F.coalesce(beyond, F.lit(False)).alias("is_anomalous"))


def status_transitions(history: DataFrame, key: str = "order_id") -> DataFrame:
    """How often, for how many keys and after how many hours on average one status follows another.

    ``history`` has ``status``, ``valid_from`` and ``valid_to`` of each version. Statuses compare in lower
    case; a null one is a status of its own. Versions meet their successors in range partitions, so a key
    with very many versions is spread over tasks.
    """
    pairs = next_in_key(history.select(key, "valid_from", "valid_to", F.lower("status").alias("from_status")),
                        key, "valid_from", "to_status", value="from_status").where("valid_to is not null")
    hours = F.timestamp_diff("MICROSECOND", F.col("valid_from"), F.col("valid_to")) / F.lit(3_600_000_000)
    return pairs.groupBy("from_status", "to_status").agg(
        F.count("*").alias("transition_count"), F.count_distinct(key).alias("order_count"), F.avg(hours).alias("average_hours"))


def daily_bars(bars: DataFrame) -> DataFrame:
    """Minute bars rolled up to one bar per security, currency and day.

    The first and last price of a day are the least and greatest pair of time and price,
    which partial aggregates combine before the shuffle.
    """
    def priced(price: str, sign: int):
        return F.when(F.col(price).isNotNull(), F.struct("trade_time", (F.col(price) * sign).cast("decimal(18,4)").alias("price")))

    return bars.groupBy("isin", "security_id", "currency", "trade_date").agg(
        F.min(priced("start_price", -1)).alias("first"), F.max(priced("end_price", 1)).alias("last"),
        F.max("max_price").alias("high_price"), F.min("min_price").alias("low_price"),
        F.sum("number_of_contracts").cast("bigint").alias("number_of_contracts"),
        F.sum("number_of_trades").cast("bigint").alias("number_of_trades"), F.count("*").alias("bar_count")).select(
        "isin", "security_id", "currency", "trade_date", (-F.col("first.price")).cast("decimal(18,4)").alias("open_price"),
        "high_price", "low_price", F.col("last.price").alias("close_price"), "number_of_contracts", "number_of_trades", "bar_count")
