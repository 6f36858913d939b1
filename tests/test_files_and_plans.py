"""Delivered files, seeds, calendars, SQL functions and the shape of the physical plans."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from conftest import data_dir
from martforge.functions import calendars, sql_functions
from martforge.plans import builds, metric_jobs
from martforge.plans.warehouse import Warehouse
from martforge.sources.catalog import Tables


def bar(end_price: str, isin: str = "QZ0000000001", trades: str = "7") -> str:
    # one price bar made up for the test
    return (f"{isin},XEUR,ABC,,EUR,CS,,,,,,100001,2024-01-02,09:30,"
            f"10.0000,10.5000,9.9000,{end_price},100,{trades}")


def test_calendars(spark):
    spine = calendars.time_spine(spark, "2025-06-30", 3650)
    assert spine.count() == 3651
    row = spine.filter("date_day = DATE'2025-05-17'").collect()[0]
    assert row.almost_fiscal_quarter == dt.date(2025, 4, 1)
    days = calendars.all_days(spark, "2024-02-29", start="2024-01-01")
    assert days.count() == (dt.date(2025, 2, 28) - dt.date(2024, 1, 1)).days


def test_sql_functions_are_callable_from_sql(spark):
    sql_functions.register_functions(spark)
    row = spark.sql("SELECT area_of_circle(2) AS a, string_reverse_nulls(NULL) AS n, "
                    "string_reverse_nulls('') AS e").collect()[0]
    assert abs(row.a - 12.566370614359172) < 1e-12
    assert (row.n, row.e) == ("string was null", None)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_push_filters_prune_columns_and_stay_in_the_jvm(spark):
    source = data_dir("sf0.001")
    flagship = plan_of(builds.revenue_by_market_segment(spark, source))
    assert "PushedFilters: [IsNotNull(o_orderstatus), EqualTo(o_orderstatus,F)" in flagship
    recent = plan_of(builds.filter_start_date(spark, source))
    assert "GreaterThanOrEqual(o_orderdate,2024-01-01)" in recent
    amounts = plan_of(builds.standard_account_fields(spark, source))
    line_scan = [s for s in amounts.split("\n") if "src_lineitems" in s and "ReadSchema" in s][0]
    assert "l_comment" not in line_scan and "l_shipmode" not in line_scan
    for df in (builds.order_item_facts_build(spark, source), metric_jobs.revenue_by_region_month(spark, source),
               builds.customer_orders(spark, source)):
        plan = plan_of(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_joins_of_the_line_fact_carry_no_derived_columns(spark):
    fact = builds.warehouse(spark, data_dir("sf0.001"))["fct_order_items"]
    derived, joined = fact._jdf.queryExecution().optimizedPlan().toString().split("Join", 1)
    assert "md5(" in derived and "md5(" not in joined
    assert "decimal(16,3)" in derived and "decimal(16,3)" not in joined


def test_splitting_the_line_fact_by_date_carries_no_derived_columns(spark, scratch_dir):
    class Written(Tables):
        def write(self, name, df, sort_by=None):
            self.plan = (df.repartitionByRange(*sort_by) if sort_by else df)._jdf.queryExecution().optimizedPlan().toString()
            return super().write(name, df, sort_by)

    store = Written(spark, scratch_dir)
    fact = Warehouse(spark, data_dir("sf0.001"), store).publish("fct_order_items", sort_by=["order_date"])
    derived, split = store.plan.split("RepartitionByExpression", 1)
    assert "md5(" in derived and "md5(" not in split
    assert fact.count() == builds.warehouse(spark, data_dir("sf0.001"))["fct_order_items"].count() > 0


def test_dynamic_pivot_keeps_case_variants_apart(spark):
    from pyspark.sql import functions as F
    from martforge.operators import reports
    fct = spark.createDataFrame(
        [("AIR", Decimal("1.00")), ("air", Decimal("2.00")), (None, Decimal("4.00")), ("AIR", Decimal("8.00"))],
        "ship_mode string, gross_item_sales_amount decimal(12,2)").withColumn(
            "order_date", F.lit("2024-03-01").cast("date"))
    row = reports.ship_modes_dynamic_pivot(fct).collect()[0].asDict()
    assert row == {"order_year": 2024, "null": Decimal("4.00"), "air": Decimal("9.00"),
                   "air_2": Decimal("2.00")}


def test_unique_customers_estimate_within_five_percent(spark):
    from pyspark.sql import functions as F
    source = data_dir("sf0.01")
    estimate = builds.unique_customers_approx(spark, source)
    exact = (builds.warehouse(spark, source)["fct_orders"]
             .groupBy(F.trunc("order_date", "month").alias("order_month"))
             .agg(F.count_distinct("customer_key").alias("exact"), F.count(F.lit(1)).alias("n")))
    rows = estimate.join(exact, "order_month").collect()
    assert len(rows) == exact.count() > 0
    for r in rows:
        assert r.order_count == r.n
        assert abs(r.unique_customers_estimate - r.exact) <= 0.05 * r.exact
