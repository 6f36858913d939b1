"""Streams resume from their checkpoint after a stop with no row lost or applied twice."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from martforge.sources.raw import ddl
from martforge.sources.catalog import Tables
from martforge.streaming import jobs

CHANGES = "order_changes"


def write_delivery(spark, folder: str, table: str, rows, name: str) -> None:
    """Add one file of rows to a table folder, as a delivery would."""
    df = spark.createDataFrame(rows, ddl(table))
    tmp = os.path.join(folder, f"_tmp_{name}")
    df.coalesce(1).write.parquet(tmp)
    part = next(f for f in os.listdir(tmp) if f.endswith(".parquet"))
    os.makedirs(os.path.join(folder, f"{table}.parquet"), exist_ok=True)
    os.rename(os.path.join(tmp, part), os.path.join(folder, f"{table}.parquet", f"{name}.parquet"))


def change(oid, status, minute, arrive_minute, platform="web", customer=1):
    t = dt.datetime(2024, 3, 1, 12) + dt.timedelta(minutes=minute)
    return (oid, customer, status, t.date(), t, platform,
            dt.datetime(2024, 3, 1, 12) + dt.timedelta(minutes=arrive_minute))


def test_change_stream_upsert_resumes_after_restart(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    ckpt = os.path.join(scratch_dir, "ckpt")
    store = Tables(spark, os.path.join(scratch_dir, "wh"))
    write_delivery(spark, src, CHANGES, [change(1, "pending", 0, 1), change(2, "pending", 0, 1),
                                         change(2, "shipped", 10, 11)], "a")
    first = jobs.run_change_stream_upsert(spark, src, store, "latest", ckpt)
    assert sorted((r.order_id, r.status) for r in first.collect()) == [(1, "pending"), (2, "shipped")]
    runs = len(store.runs("latest"))
    # stopped; a late older version, a copy and a newer version arrive; the stream restarts
    write_delivery(spark, src, CHANGES, [change(2, "pending", 0, 30), change(1, "completed", 20, 31),
                                         change(1, "completed", 20, 32)], "b")
    store = Tables(spark, os.path.join(scratch_dir, "wh"))
    second = jobs.run_change_stream_upsert(spark, src, store, "latest", ckpt)
    assert sorted((r.order_id, r.status) for r in second.collect()) == [(1, "completed"), (2, "shipped")]
    assert len(store.runs("latest")) == runs + 1   # only the new file was processed
    # nothing new: a restart commits nothing
    jobs.run_change_stream_upsert(spark, src, store, "latest", ckpt)
    assert len(store.runs("latest")) == runs + 1


def test_change_stream_history_splits_intervals_for_late_rows(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    ckpt = os.path.join(scratch_dir, "ckpt")
    store = Tables(spark, os.path.join(scratch_dir, "wh"))
    write_delivery(spark, src, CHANGES, [change(1, "pending", 0, 1), change(1, "completed", 60, 61)], "a")
    jobs.run_change_stream_snapshot(spark, src, store, "versions", ckpt)
    write_delivery(spark, src, CHANGES, [change(1, "shipped", 30, 90), change(1, "completed", 60, 91)], "b")
    history = jobs.run_change_stream_snapshot(spark, src, store, "versions", ckpt)
    got = sorted((r.status, r.valid_from.minute, r.valid_to.minute if r.valid_to else None)
                 for r in history.collect())
    assert got == [("completed", 0, None), ("pending", 0, 30), ("shipped", 30, 0)]


def test_order_items_stream_emits_each_line_once(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    order = (7, 3, "F", Decimal("10.00"), dt.date(2024, 1, 1), dt.datetime(2024, 1, 1, 5),
             "1-URGENT", "Clerk#1", 0, None, dt.datetime(2024, 1, 1, 6))
    write_delivery(spark, src, "src_orders", [order, order], "o")

    def line(n):
        return (7, 1, 1, n, Decimal("2.00"), Decimal("10.00"), Decimal("0.05"), Decimal("0.01"),
                "R", "F", dt.date(2024, 1, 2), dt.date(2024, 1, 2), None, "NONE", "AIR", None)
    orphan = (8, *line(1)[1:])
    write_delivery(spark, src, "src_lineitems", [line(1), line(2), orphan], "a")
    sink, ckpt = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "ckpt")
    assert jobs.run_order_items_stream(spark, src, sink, ckpt).count() == 2
    write_delivery(spark, src, "src_lineitems", [line(3), line(3)], "b")
    out = jobs.run_order_items_stream(spark, src, sink, ckpt)
    assert sorted(r.line_number for r in out.collect()) == [1, 2, 3, 3]
    assert {r.net_item_sales_amount for r in out.collect()} == {Decimal("9.595")}


def test_daily_totals_count_late_rows_once(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")

    def order(key, hour, load_delay_hours, price):
        t = dt.datetime(2024, 5, 1, hour)
        return (key, 1, "F", Decimal(price), t.date(), t, "1-URGENT", "Clerk#1", 0, None,
                t + dt.timedelta(hours=load_delay_hours))
    write_delivery(spark, src, "src_orders", [order(1, 1, 1, "10.00"), order(2, 2, 1, "-3.00")], "a")
    store = Tables(spark, os.path.join(scratch_dir, "wh"))
    ckpt = os.path.join(scratch_dir, "ckpt")
    jobs.run_daily_order_totals(spark, src, store, "daily", ckpt)
    late = order(3, 3, 49, "5.00")
    write_delivery(spark, src, "src_orders", [late, late, order(1, 1, 1, "10.00")], "b")
    out = jobs.run_daily_order_totals(spark, src, store, "daily", ckpt).collect()
    assert [(r.order_day, r.order_count, r.total_price, r.late_count) for r in out] == [
        (dt.date(2024, 5, 1), 3, Decimal("12.00"), 1)]
