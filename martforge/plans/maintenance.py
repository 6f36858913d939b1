"""Table-maintenance jobs: change-feed increments and snapshots, day batches and streams."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators import incremental as inc
from martforge.operators import marts
from martforge.plans.builds import warehouse
from martforge.session import run_root
from martforge.sources.catalog import MARK, Tables
from martforge.streaming import jobs as streams

KEY = "order_id"
CURSOR = "modified_at"
ARRIVAL = "ingested_at"
# Latest-version order of the change feed: time, then status, platform, customer (nulls lowest).
CHANGE_ORDER = ("modified_at", "status", "platform", "customer_id")
CHANGE_COLUMNS = ("order_id", "customer_id", "status", "order_date", "modified_at", "platform")
SCD_OUTPUT = (*CHANGE_COLUMNS, "scd_id", "updated_at", "valid_from", "valid_to")

BATCH_COLUMN = "batch_day"


def _fresh_store(spark: SparkSession, job: str) -> Tables:
    return Tables(spark, run_root(spark, job))


def change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).sources["order_changes"]


def arrived_before(changes: DataFrame, day: dt.date) -> DataFrame:
    """What of the feed a run at the start of ``day`` can see."""
    return changes.filter(F.col(ARRIVAL) < F.lit(day.isoformat()).cast("timestamp_ntz"))


def last_days(changes: DataFrame, runs: int) -> list[dt.date]:
    """The last ``runs`` arrival days of the feed, in order."""
    days = changes.select(inc.arrival_day(ARRIVAL).alias("day")).where("day is not null").distinct()
    return sorted(row.day for row in days.orderBy(F.desc("day")).limit(runs).collect())


def load_backlog(store: Tables, name: str, changes: DataFrame, since: dt.date | None = None) -> None:
    """Bring a keyed orders table up to date with all missed daily runs, from ``since`` on, by one commit."""
    order = [c for c in CHANGE_ORDER if c in changes.columns]
    taken = inc.catch_up_increments(changes, KEY, CURSOR, order, ARRIVAL, since)
    store.add_run(name, taken.select(*(c for c in CHANGE_COLUMNS if c in changes.columns)), [KEY], CURSOR)


def run_day(store: Tables, name: str, changes: DataFrame, day: dt.date) -> int | None:
    """The high-water-mark run at the end of ``day``; returns its number."""
    seen = arrived_before(changes, day + dt.timedelta(days=1)).select(*CHANGE_COLUMNS)
    return inc.incremental_run(store, name, seen, KEY, CURSOR, list(CHANGE_ORDER))


def run_days(store: Tables, name: str, changes: DataFrame, days: list[dt.date]) -> DataFrame:
    """One high-water-mark run at the end of each of ``days``; returns the table."""
    for day in days:
        run_day(store, name, changes, day)
    return store.read(name).select(*CHANGE_COLUMNS)


def order_changes_incremental_load(spark: SparkSession, source_dir: str, runs: int = 5) -> DataFrame:
    """Orders kept current from the change feed by daily high-water-mark upserts on order_id.

    The backlog of a new table is one commit; each of the last ``runs`` days is a run of its own.
    """
    store = _fresh_store(spark, "order_changes_incremental_load")
    changes = change_feed(spark, source_dir)
    days = last_days(changes, runs)
    load_backlog(store, "orders_current", arrived_before(changes, days[0]) if days else changes)
    return run_days(store, "orders_current", changes, days)


def orders_current_run(store: Tables, name: str, changes: DataFrame, day: dt.date) -> DataFrame:
    """The production run at the end of ``day`` on the orders table that earlier runs left.

    Returns the table with ``run_action``: ``inserted`` and ``updated`` by this run, or ``kept``. A repeated run
    takes no rows, commits nothing and shows every order as kept.
    """
    run = run_day(store, name, changes, day)
    return inc.with_run_action(store, name, [KEY], run, "inserted", "updated").select(*CHANGE_COLUMNS, "run_action")


def order_history_run(store: Tables, name: str, changes: DataFrame, day: dt.date) -> DataFrame:
    """The production snapshot run at the end of ``day`` on the order history that earlier runs left.

    Returns the history with ``run_action``: ``opened`` and ``closed`` by this run, or ``kept``. It reads only what
    arrived since the last run that changed something; a repeated run adds no version.
    """
    run = snapshot_day(store, name, changes, day)
    return inc.with_run_action(store, name, [KEY, "valid_from"], run, "opened", "closed").select(*SCD_OUTPUT, "run_action")


def load_snapshot_backlog(store: Tables, name: str, changes: DataFrame) -> None:
    """Start an order history with all daily snapshot runs over ``changes``, by one commit."""
    history = inc.catch_up_snapshot(changes, KEY, CURSOR, list(CHANGE_ORDER), ARRIVAL).select(*SCD_OUTPUT)
    read_to = changes.select(F.max(ARRIVAL).cast("string")).scalar()
    inc.add_versions(store, name, history.withColumn(MARK, read_to), KEY)


def snapshot_day(store: Tables, name: str, changes: DataFrame, day: dt.date) -> int | None:
    """The snapshot run at the end of ``day``, over what arrived since the last one; returns its number."""
    seen = arrived_before(changes, day + dt.timedelta(days=1)).select(*CHANGE_COLUMNS, ARRIVAL)
    return inc.snapshot_run(store, name, seen, KEY, CURSOR, list(CHANGE_ORDER), ARRIVAL)


def order_changes_snapshot(spark: SparkSession, source_dir: str, runs: int = 5) -> DataFrame:
    """Type 2 history of every order after the daily snapshot runs of the change feed.

    The backlog of a new history is one commit; each of the last ``runs`` days is a run of its own.
    """
    store = _fresh_store(spark, "order_changes_snapshot")
    changes = change_feed(spark, source_dir)
    days = last_days(changes, runs)
    load_snapshot_backlog(store, "orders_snapshot", arrived_before(changes, days[0]) if days else changes)
    for day in days:
        snapshot_day(store, "orders_snapshot", changes, day)
    return store.read("orders_snapshot").select(*SCD_OUTPUT)


def snapshot_current_state(spark: SparkSession, source_dir: str) -> DataFrame:
    history = order_changes_snapshot(spark, source_dir)
    return inc.current_versions(history).select(*CHANGE_COLUMNS, "valid_from")


def orders_snapshot_as_of(spark: SparkSession, source_dir: str,
                          instant: str = "2024-06-30 23:59:59") -> DataFrame:
    history = order_changes_snapshot(spark, source_dir)
    return inc.versions_as_of(history, instant).select(*CHANGE_COLUMNS, "valid_from", "valid_to")


# -- day batches of the order fact ----------------------------------------------------------
def lines_by_order_day(store: Tables, name: str, orders: DataFrame, line_items: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Lines of the orders placed in ``[start, end)``, written in partitions of the order's day; returns the table.

    Lines carry no time of their own, so a batch that starts from all lines has to shuffle them all to find
    those of its orders. From this table it reads the days of its window only.
    """
    placed = orders.where(inc.in_day_window("order_time", start, end)).select(
        "order_key", F.to_date("order_time").alias(BATCH_COLUMN)).distinct()
    lines = line_items.select(*marts.PRICED_COLUMNS).join(placed, "order_key").hint("rebalance", BATCH_COLUMN)
    store.write_window(name, lines, BATCH_COLUMN, start, end)
    return store.read(name)


def microbatch_builder(orders: DataFrame, line_items: DataFrame, masked_date: dt.date | None):
    """Build function of the order-fact day batches: orders in the window, their lines, priced.

    ``line_items`` are all staged lines, or a table of ``lines_by_order_day``.
    """
    def build(start: dt.date, end: dt.date) -> DataFrame:
        window_orders = orders.filter(inc.in_day_window("order_time", start, end))
        lines, placed = line_items, window_orders.select("order_key")
        if BATCH_COLUMN in line_items.columns:
            lines = lines.where((F.col(BATCH_COLUMN) >= F.lit(start)) & (F.col(BATCH_COLUMN) < F.lit(end)))
            placed = marts.distinct_orders(window_orders).select("order_key", F.to_date("order_time").alias(BATCH_COLUMN))
        lines = lines.join(placed, placed.columns, "left_semi")
        return (marts.fct_orders_microbatch(window_orders, lines, masked_date)
                .withColumn(BATCH_COLUMN, F.to_date("order_time")))
    return build


def microbatch_table(store: Tables, name: str) -> DataFrame:
    return store.read(name).select(*marts.MICROBATCH_COLUMNS)


def orders_microbatch_backfill(spark: SparkSession, source_dir: str,
                               start: str = "2024-09-15", end: str = "2024-09-28",
                               masked_date: str = "2024-09-21") -> DataFrame:
    """Backfill an explicit inclusive range of day batches into an empty table."""
    wh = warehouse(spark, source_dir)
    store = _fresh_store(spark, "orders_microbatch_backfill")
    build = microbatch_builder(wh["stg_orders"], wh["stg_line_items"],
                               dt.date.fromisoformat(masked_date))
    first, last = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    inc.microbatch_run(store, "fct_orders_microbatch", build, BATCH_COLUMN,
                       first, last + dt.timedelta(days=1))
    return microbatch_table(store, "fct_orders_microbatch")


def copy_window(upstream: Tables, up_name: str, downstream: Tables, down_name: str,
                start: dt.date, end: dt.date):
    """Replace a window of day partitions downstream with the same days read from upstream."""
    def build(lo: dt.date, hi: dt.date) -> DataFrame:
        return upstream.read(up_name).where((F.col(BATCH_COLUMN) >= F.lit(lo)) & (F.col(BATCH_COLUMN) < F.lit(hi)))
    return inc.microbatch_run(downstream, down_name, build, BATCH_COLUMN, start, end)


def missed_late_rows(fct_orders: DataFrame, orders: DataFrame, loaded: DataFrame,
                     first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Orders with lines in the given order days that a loaded table lacks, per order day.

    ``orders`` are staged orders with ``order_time`` and ``_loaded_at``; ``loaded`` is the
    day-batched table. Delay is ``_loaded_at - order_time`` in whole seconds, rounded down.
    """
    window = inc.in_day_window("order_time", first_day, last_day + dt.timedelta(days=1))
    placed = (marts.distinct_orders(orders).filter(window)
              .select("order_key", "order_time", "_loaded_at"))
    missing = (fct_orders.select("order_key", "net_item_sales_amount")
               .join(placed, "order_key", "inner")
               .join(loaded.select("order_key"), "order_key", "left_anti"))
    delay = F.floor(F.timestamp_diff("MICROSECOND", F.col("order_time"), F.col("_loaded_at"))
                    / F.lit(1_000_000)).cast("bigint")
    return (missing.groupBy(F.to_date("order_time").alias("order_day"))
            .agg(F.count_distinct("order_key").alias("missed_orders"),
                 F.sum("net_item_sales_amount").cast("decimal(38,3)").alias("missed_net"),
                 F.max(delay).alias("max_delay_seconds")))


# -- streams ------------------------------------------------------------------------------
def order_items_stream_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Priced order items appended by a stream of order lines joined to the orders table."""
    root = run_root(spark, "order_items_stream_build")
    return streams.run_order_items_stream(spark, source_dir, f"{root}/order_items",
                                          f"{root}/_checkpoint")


def order_changes_stream_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    root = run_root(spark, "order_changes_stream_upsert")
    store = Tables(spark, root)
    return streams.run_change_stream_upsert(spark, source_dir, store, "orders_latest",
                                            f"{root}/_checkpoint")


def order_changes_stream_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    root = run_root(spark, "order_changes_stream_snapshot")
    store = Tables(spark, root)
    return streams.run_change_stream_snapshot(spark, source_dir, store, "order_versions",
                                              f"{root}/_checkpoint")


def orders_stream_daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    root = run_root(spark, "orders_stream_daily_totals")
    store = Tables(spark, root)
    return streams.run_daily_order_totals(spark, source_dir, store, "daily_order_totals",
                                          f"{root}/_checkpoint")

