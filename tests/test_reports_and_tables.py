"""Report columns, the order calendar and partitioned tables, worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from martforge.functions import calendars
from martforge.operators import reports
from martforge.sources.catalog import Tables


def test_pivot_column_names_are_unique():
    names = reports.pivot_column_names(["AIR", "air", "AIR 2", "ORDER YEAR", None, " AIR"], "order_year")
    assert len(set(names.values())) == 6 and "order_year" not in names.values()
    assert names["AIR"] == "air" and names["AIR 2"] == "air_2" and names[None] == "null"


def test_order_calendar_counts_orders_without_lines(spark):
    day = dt.date(2024, 2, 28)
    orders = spark.createDataFrame([(1, day), (1, day), (2, day), (3, dt.date(2024, 3, 1))], "order_key bigint, order_date date")
    facts = spark.createDataFrame([(1, day, Decimal("5.000"))], "order_key bigint, order_date date, net_item_sales_amount decimal(12,3)")
    spine = calendars.day_spine(spark, "2024-02-28", "2024-03-02")
    found = reports.order_calendar(spine, reports.orders_per_day(orders, facts)).orderBy("date_day").collect()
    assert [(r.date_day.day, r.order_count, r.revenue) for r in found] == [(28, 2, 5), (29, 0, 0), (1, 1, 0)]


def test_number_partitions_are_replaced_by_number(spark, scratch_dir):
    store = Tables(spark, scratch_dir)
    rows = spark.createDataFrame([(9, "a"), (10, "b")], "part int, name string")
    store.write_partitions("t", rows, "part", lambda part: 9 <= int(part) < 11)
    assert sorted(r.name for r in store.read("t").where("part >= 9 and part < 11").collect()) == ["a", "b"]
    store.write_partitions("t", rows.where("part = 10"), "part", lambda part: 9 <= int(part) < 11)
    assert [r.name for r in store.read("t").collect()] == ["b"]
