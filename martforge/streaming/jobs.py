"""Structured Streaming jobs over the raw tables.

Each job reads a raw table as a file stream under its declared schema, keeps its
progress in a checkpoint folder, and writes to a table that survives a restart:

* priced order items go to a file sink, whose commit log makes every micro-batch
  appear exactly once;
* keyed tables (latest order version, version history) get each micro-batch as a partition of
  its own by ``foreachBatch``, and daily totals count the touched months anew. Reading takes the
  greatest row per key, so a micro-batch replayed after a failure changes nothing.

``trigger(availableNow=True)`` processes everything present and stops, so the same code
runs as a scheduled job or (with a processing-time trigger) continuously.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators import incremental, marts, staging
from martforge.sources.raw import conform, ddl, table_path
from martforge.sources.catalog import Tables

#: Input files that a job takes into one micro-batch, so that a first run over a large table is cut up.
FILES_PER_BATCH = 1000
CHANGE_ORDER = ("modified_at", "status", "platform", "customer_id")
CHANGE_COLUMNS = ("order_id", "customer_id", "status", "order_date", "modified_at", "platform")


def read_stream(spark: SparkSession, source_dir: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table as a file stream under its declared schema.

    The glob matches the table's file, or every file of the table's folder.
    """
    path = table_path(source_dir, table)
    reader = spark.readStream.schema(ddl(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform(reader.parquet(path[:-1] + f"[{path[-1]}]"), table)


def _run(writer, available_now: bool = True) -> None:
    query = (writer.trigger(availableNow=True) if available_now
             else writer.trigger(processingTime="1 minute")).start()
    query.awaitTermination()


ORDER_ITEM_STREAM_COLUMNS = (
    "order_item_key", "order_key", "customer_key", "part_key", "supplier_key", "order_date",
    "line_number", "return_flag", "extended_price", "item_discount_amount", "item_tax_amount",
    "net_item_sales_amount",
)


def order_items_stream(lines_stream: DataFrame, orders: DataFrame) -> DataFrame:
    """Priced order items from streamed raw lines joined to a static raw orders table."""
    priced = marts.price_lines(staging.stg_line_items(lines_stream))
    o = marts.distinct_orders(staging.stg_orders(orders)).select(
        "order_key", "customer_key", "order_date")
    return priced.join(o, "order_key", "inner").select(*ORDER_ITEM_STREAM_COLUMNS)


def run_order_items_stream(spark: SparkSession, source_dir: str, sink_dir: str,
                           checkpoint_dir: str, available_now: bool = True,
                           max_files: int | None = FILES_PER_BATCH) -> DataFrame:
    """Append priced order items to a parquet table as lines arrive; returns the table."""
    orders = conform(spark.read.parquet(table_path(source_dir, "src_orders")), "src_orders")
    items = order_items_stream(read_stream(spark, source_dir, "src_lineitems", max_files), orders)
    _run(items.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint_dir).option("path", sink_dir), available_now)
    return spark.read.parquet(sink_dir)


def _changes(df: DataFrame) -> DataFrame:
    return df.select(*CHANGE_COLUMNS)


def upsert_latest(store: Tables, name: str, batch: DataFrame, key: str = "order_id",
                  order_cols: Sequence[str] = CHANGE_ORDER) -> None:
    """Add a micro-batch to a keyed table that shows the latest version of each key."""
    store.add_run(name, incremental.latest_per_key(_changes(batch), key, order_cols), [key], newest=list(order_cols))


def run_change_stream_upsert(spark: SparkSession, source_dir: str, store: Tables,
                             name: str, checkpoint_dir: str, available_now: bool = True,
                           max_files: int | None = FILES_PER_BATCH) -> DataFrame:
    changes = read_stream(spark, source_dir, "order_changes", max_files)
    _run(changes.writeStream.option("checkpointLocation", checkpoint_dir)
         .foreachBatch(lambda batch, _id: upsert_latest(store, name, batch)), available_now)
    return store.read(name)


def run_change_stream_snapshot(spark: SparkSession, source_dir: str, store: Tables,
                               name: str, checkpoint_dir: str, available_now: bool = True,
                           max_files: int | None = FILES_PER_BATCH) -> DataFrame:
    """Collect the versions of every order as they arrive; returns their history.

    Validity intervals follow from all versions when the history is read, so a late
    version between two others splits their interval.
    """
    changes = read_stream(spark, source_dir, "order_changes", max_files)
    _run(changes.writeStream.option("checkpointLocation", checkpoint_dir)
         .foreachBatch(lambda batch, _id: store.add_run(name, _changes(batch).distinct(), list(CHANGE_COLUMNS))), available_now)
    return incremental.version_history(store.read(name), "order_id", "modified_at", CHANGE_ORDER)


def update_daily_totals(store: Tables, name: str, batch: DataFrame, late_after_hours: int = 24) -> None:
    """Add a micro-batch of raw orders to the order count, order value and late arrivals of each day.

    The orders seen are kept in a table of their own by order month, not in the stream's
    state. Only the months in the micro-batch are read, freed of copies by order key, and
    counted anew, so rows that arrive late still count and a replay changes nothing.
    """
    late = (F.timestamp_diff("MICROSECOND", F.col("o_ordertime"), F.col("_loaded_at"))
            > F.lit(late_after_hours * 3600 * 1_000_000))
    new = batch.select("o_orderkey", "o_totalprice", late.alias("late"), F.to_date("o_ordertime").alias("order_day"),
                       F.trunc("o_ordertime", "month").alias("order_month"))
    months = [row[0] for row in new.where("order_month is not null").select("order_month").distinct().collect()]
    if not months:
        return
    seen = f"{name}_orders"
    if store.exists(seen):
        new = store.read(seen).where(F.col("order_month").isin(months)).unionByName(new)
    kept = new.dropDuplicates(["order_day", "o_orderkey"]).hint("rebalance", "order_month")
    store.write_partitions(seen, kept, "order_month", replaced=lambda month: False)
    totals = store.read(seen).where(F.col("order_month").isin(months)).groupBy("order_day").agg(
        F.count("o_orderkey").alias("order_count"),
        F.sum("o_totalprice").cast("decimal(38,2)").alias("total_price"),
        F.count_if("late").alias("late_count"))
    if store.exists(name):
        totals = incremental.incremental_merge(store.read(name), totals, "order_day")
    store.write(name, totals)


def run_daily_order_totals(spark: SparkSession, source_dir: str, store: Tables, name: str,
                           checkpoint_dir: str, available_now: bool = True,
                           max_files: int | None = FILES_PER_BATCH) -> DataFrame:
    orders = read_stream(spark, source_dir, "src_orders", max_files)
    _run(orders.writeStream.option("checkpointLocation", checkpoint_dir)
         .foreachBatch(lambda batch, _id: update_daily_totals(store, name, batch)), available_now)
    return store.read(name)
