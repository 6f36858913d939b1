"""Tables after many commits: one scan, and columns that follow the source."""

from __future__ import annotations

import datetime as dt
import os

from martforge.operators import incremental as inc
from martforge.operators import reports
from martforge.sources.catalog import Tables
from martforge.streaming import jobs
from test_streaming import CHANGES, change, write_delivery


def test_many_daily_windows_are_read_by_one_scan(spark, scratch_dir):
    store, first = Tables(spark, scratch_dir), dt.date(2025, 3, 1)
    for run in range(6):
        days = [first + dt.timedelta(days=run + back) for back in range(3)]
        rows = spark.createDataFrame([(run, day) for day in days], "run int, day date")
        store.write_window("t", rows, "day", days[0], days[-1] + dt.timedelta(days=1))
    store.write_window("t", rows.limit(0), "day", first, first + dt.timedelta(days=2))
    table = store.read("t")
    assert sorted((r.day.day, r.run) for r in table.collect()) == [(3, 2), (4, 3), (5, 4), (6, 5), (7, 5), (8, 5)]
    plan = table._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 1
    assert len(store.partitions("t")) == 6 and all(part["day"] >= "2025-03-03" for part in store.partitions("t"))  # replaced days are gone


def test_incremental_runs_follow_removed_and_retyped_columns(spark, scratch_dir):
    store = Tables(spark, scratch_dir)
    inc.incremental_run(store, "t", spark.createDataFrame([(1, 1, 7, "x"), (2, 1, 8, "y")], "k bigint, at int, n int, gone string"),
                        "k", "at", ["at"])
    inc.incremental_run(store, "t", spark.createDataFrame([(2, 2, "9")], "k bigint, at int, n string"), "k", "at", ["at"])
    table = store.read("t")
    assert table.columns == ["k", "at", "n"]
    assert sorted(map(tuple, table.collect())) == [(1, 1, "7"), (2, 2, "9")]


def test_one_file_at_a_time_gives_the_same_history(spark, scratch_dir):
    source = os.path.join(scratch_dir, "src")
    for name, rows in (("a", [change(1, "pending", 0, 1)]), ("b", [change(1, "completed", 60, 61), change(2, "pending", 5, 6)]),
                       ("c", [change(1, "shipped", 30, 90)])):
        write_delivery(spark, source, CHANGES, rows, name)
    found = []
    for files in (1, None):
        store = Tables(spark, os.path.join(scratch_dir, f"wh{files}"))
        history = jobs.run_change_stream_snapshot(spark, source, store, "h", os.path.join(scratch_dir, f"c{files}"), max_files=files)
        found.append((sorted((r.order_id, r.status, str(r.valid_to)) for r in history.collect()), len(store.runs("h"))))
    assert found[0][0] == found[1][0] and [count for _, count in found] == [3, 1]


def test_customer_totals_repeat_for_customers_delivered_twice(spark):
    orders = spark.sql("""select 1L customer_key, id order_key, 2.000bd gross_item_sales_amount, 0.500bd item_discount_amount,
        0.100bd item_tax_amount, 1.600bd net_item_sales_amount, 1 return_count, date'2024-05-01' order_date from range(3)""")
    customers = spark.sql("""select 1L customer_key, name, 'ASIA' region, 'INDIA' nation, '1' phone_number
        from values ('a'), ('b'), ('b') as t(name)""")
    got = {r.name: (r.total_order_count, str(r.total_net_sales)) for r in reports.customer_orders(orders, customers).collect()}
    assert got == {"a": (3, "4.800"), "b": (6, "9.600")}
