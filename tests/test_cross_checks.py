"""Cross-checks between jobs that must agree."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from conftest import data_dir
from martforge.operators import incremental as inc
from martforge.operators import metrics, reports
from martforge.plans import builds, maintenance
from martforge.sources.catalog import Tables


def test_dynamic_pivot_agrees_with_static_pivot_on_listed_modes(spark):
    source = data_dir("sf0.01")
    static = {r.order_year: r.asDict() for r in builds.ship_modes_static_pivot(spark, source).collect()}
    dynamic = {r.order_year: r.asDict() for r in builds.ship_modes_dynamic_pivot(spark, source).collect()}
    assert static.keys() == dynamic.keys()
    for year, row in static.items():
        for mode in reports.SHIP_MODES:
            name = reports.pivot_column_name(mode)
            assert dynamic[year][name] == row[name]


def test_daily_batches_equal_one_backfill(spark, scratch_dir):
    wh = builds.warehouse(spark, data_dir("sf0.01"))
    build = maintenance.microbatch_builder(wh["stg_orders"], wh["stg_line_items"], None)
    store = Tables(spark, scratch_dir)
    first, last = dt.date(2024, 9, 1), dt.date(2024, 9, 20)
    inc.microbatch_run(store, "one", build, maintenance.BATCH_COLUMN, first, last)
    day = first
    while day < last:
        start, end = inc.batch_window(day, 3)
        inc.microbatch_run(store, "daily", build, maintenance.BATCH_COLUMN, max(start, first), end)
        day += dt.timedelta(days=1)
    one = sorted(tuple(r) for r in store.read("one").collect())
    daily = sorted(tuple(r) for r in store.read("daily").collect())
    assert one == daily and len(one) > 0


def test_batches_read_only_the_lines_of_their_days(spark, scratch_dir):
    placed = [(1, dt.datetime(2025, 6, 1, 9)), (2, dt.datetime(2025, 6, 2, 9)), (2, dt.datetime(2025, 6, 2, 9)), (3, dt.datetime(2025, 6, 3, 9))]
    orders = spark.createDataFrame(placed, "order_key bigint, order_time timestamp_ntz").withColumns({
        "order_date": F.to_date("order_time"), **{c: F.lit(1) for c in ("customer_key", "ship_priority")},
        **{c: F.lit("x") for c in ("status_code", "priority_code", "clerk_name")}})
    amounts = {c: F.lit(v).cast("decimal(12,2)") for c, v in (("quantity", 2), ("extended_price", 10), ("discount_percentage", 0), ("tax_rate", 0))}
    lines = spark.createDataFrame([(1,), (2,), (2,), (3,), (9,)], "order_key bigint").withColumns({**amounts, "return_flag": F.lit("returned")})
    store = Tables(spark, scratch_dir)
    first, end = dt.date(2025, 6, 1), dt.date(2025, 6, 4)
    by_day = maintenance.lines_by_order_day(store, "lines", orders, lines, first, end)
    window = (dt.date(2025, 6, 2), dt.date(2025, 6, 3))
    got = maintenance.microbatch_builder(orders, by_day, None)(*window)
    assert {f.rsplit("/", 2)[1] for f in got.inputFiles()} == {"batch_day=2025-06-02"}
    want = maintenance.microbatch_builder(orders, lines, None)(*window)
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in want.collect()]
    assert [(r.order_key, r.return_count, r.gross_item_sales_amount) for r in got.collect()] == [(2, 2, Decimal(20))]


def test_saved_query_equals_flagship_when_keys_are_unique_and_customers_exist(spark):
    facts = spark.createDataFrame([
        (1, 10, "F", Decimal("100.000")), (2, 10, "F", Decimal("50.500")),
        (3, 11, "F", Decimal("20.000")), (4, 12, "O", Decimal("999.000")),
    ], "order_key bigint, customer_key bigint, status_code string, net_item_sales_amount decimal(38,3)"
    ).withColumns({"order_date": F.lit("2024-01-01").cast("date"), "order_count": F.lit(1),
                   "return_count": F.lit(0).cast("bigint")})
    customers = spark.createDataFrame(
        [(10, "AUTOMOBILE", "ASIA"), (11, "BUILDING", "EUROPE"), (12, "BUILDING", "ASIA")],
        "customer_key bigint, market_segment string, region string")
    flagship = sorted(tuple(r) for r in reports.revenue_by_market_segment(facts, customers).collect())
    model = metrics.SemanticModel(
        facts, metrics.order_measures(), metrics.order_metrics(), ("status_code",), "order_date",
        {"customer": metrics.Entity("customer", "customer_key", customers,
                                    ("market_segment", "region"))})
    saved = sorted(tuple(r) for r in metrics.query_metrics(
        model, ["revenue", "avg_order_value"], ["customer__market_segment"],
        where=F.col("status_code") == "F").collect())
    assert flagship == saved == [("AUTOMOBILE", Decimal("150.500"), 75.25),
                                 ("BUILDING", Decimal("20.000"), 20.0)]


def test_line_and_order_facts_differ_only_by_lines_without_offers(spark):
    source = data_dir("sf0.01")
    wh = builds.warehouse(spark, source)
    recon = {r.measure: r for r in builds.fact_totals_reconcile(spark, source).collect()}
    no_offer = wh["order_items"].join(wh["part_suppliers"].select("part_key", "supplier_key"),
                                      ["part_key", "supplier_key"], "left_anti")
    missing = no_offer.agg(F.sum("net_item_sales_amount")).first()[0] or Decimal(0)
    assert recon["net_item_sales_amount"].difference == -missing
