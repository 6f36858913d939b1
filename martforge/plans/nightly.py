"""The gated nightly build of the whole warehouse.

Layers run in order: sources, staging, marts, reports. Each layer first writes its
tables (as new versions), then runs its declared checks: their failing rows are written
once, and the summary and the failure log both read them. A check whose status is
``error`` stops the build: later layers are neither built nor checked. The failing rows
of every check run so far replace the central failure table and are appended to the
failure history.

Known defects of the delivered data would block every night, so the build downgrades
named checks to ``warn``; each downgrade carries its reason and shows in the build log.
It holds only while the failures stay within a tolerated share of the table's rows.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators import quality as q
from martforge.plans.builds import warehouse
from martforge.plans.quality_jobs import STAGED_RETURN_FLAGS, mart_checks, source_checks
from martforge.plans.warehouse import Warehouse

# Checks downgraded to warnings, with the reason each is expected to fail on delivered data.
KNOWN_DEFECTS = {
    "src_orders.o_orderkey:unique": "orders arrive as identical copies; staging keeps one per key",
    "src_orders.o_custkey:relationships": "some orders name unknown customers; dimension joins drop them",
    "src_lineitems.l_orderkey:relationships": "some lines name unknown orders; the order join drops them",
    "src_lineitems.l_partkey:relationships": "some lines name unknown parts; the offer join drops them",
    "src_lineitems.l_suppkey:relationships": "some lines name unknown suppliers; the offer join drops them",
    "src_orders.o_totalprice:non_negative": "a few orders carry negative totals (credits)",
    "stg_orders.order_key:unique": "identical order copies are staged as delivered",
    "stg_orders.customer_key:not_null": "a few orders have no customer",
    "stg_orders.total_price:non_negative": "a few orders carry negative totals (credits)",
    "stg_part_suppliers.part_supplier_key:unique": "identical offer copies are staged as delivered",
    "order_items_build.order_item_key:unique": "line numbers repeat within an order",
    "customer_dimension_build.customer_key:unique": "some customers are delivered twice",
    "order_facts_build.customer_key:relationships": "orders of unknown customers stay in the fact",
    "monthly_gross_revenue.gross_revenue:between": "small environments have months below the floor",
}

#: Share of a table's rows up to which a known defect is let through.
TOLERATED_SHARE = 0.1
#: Known defects that say nothing about the share of bad rows.
ANY_SHARE = ("monthly_gross_revenue.gross_revenue:between",)
#: Models whose checks go by another name.
CHECKED_AS = {"order_items_build": "order_items", "customer_dimension_build": "dim_customers",
              "order_facts_build": "fct_orders"}

LOG_SCHEMA = ("step int, layer string, item string, kind string, severity string, "
              "failures bigint, status string, note string")


def staging_checks(wh: Warehouse) -> list[q.Check]:
    orders, lines = wh["stg_orders"], wh["stg_line_items"]
    checks: list[q.Check] = []
    for model, key in (("stg_nations", "nation_key"), ("stg_orders", "order_key"),
                       ("stg_part_suppliers", "part_supplier_key"), ("stg_parts", "part_key"),
                       ("stg_regions", "region_key"), ("stg_suppliers", "supplier_key")):
        checks += [q.unique(wh[model], key, model), q.not_null(wh[model], key, model)]
    checks += [
        q.unique(lines, "order_item_key", "stg_line_items", severity="warn"),
        q.not_null(lines, "order_item_key", "stg_line_items", severity="warn"),
        q.not_null(orders, "customer_key", "stg_orders"),
        q.accepted_values(lines, "return_flag", STAGED_RETURN_FLAGS, "stg_line_items",
                          warn_after=1000, error_after=10000),
        q.accepted_values(lines, "status_code", ("returned", "billed", "shipped"), "stg_line_items"),
        q.non_negative(orders, "total_price", "stg_orders"),
        q.non_negative(wh["stg_suppliers"], "account_balance", "stg_suppliers", severity="warn"),
    ]
    return checks


@dataclasses.dataclass
class Layer:
    name: str
    models: tuple[str, ...]
    checks: Callable[[Warehouse], list[q.Check]]
    views: tuple[str, ...] = ()


def layers() -> list[Layer]:
    return [
        Layer("sources", (), source_checks),
        Layer("staging", (), staging_checks, views=(
            "stg_customers", "stg_orders", "stg_line_items", "stg_parts", "stg_suppliers", "stg_part_suppliers", "stg_nations", "stg_regions")),
        Layer("marts", ("order_items", "part_suppliers", "dim_customers", "dim_suppliers",
                        "dim_parts", "fct_order_items", "fct_orders"),
              lambda wh: mart_checks(wh)[:10]),
        Layer("reports", ("monthly_gross_revenue", "customer_tier", "monthly_revenue_growth", "gross_revenue",
                          "revenue_by_market_segment", "customer_orders", "agg_suppliers", "ship_modes_static_pivot"),
              lambda wh: mart_checks(wh)[10:]),
    ]


def _downgrade(checks: list[q.Check], known: dict[str, str]) -> list[q.Check]:
    return [dataclasses.replace(c, severity="warn") if c.name in known and c.severity == "error"
            else c for c in checks]


def _beyond_share(wh: Warehouse, table: str, failures: int, tolerated: float) -> bool:
    rows = wh.sources[table] if table.startswith("src_") else wh[CHECKED_AS.get(table, table)]
    return failures > tolerated * rows.count()


def run_nightly(spark: SparkSession, wh: Warehouse, run_ts: dt.datetime,
                known_defects: dict[str, str] | None = None, tolerated: float = TOLERATED_SHARE) -> DataFrame:
    """Build, check and gate every layer; returns the build log."""
    known = KNOWN_DEFECTS if known_defects is None else known_defects
    log: list[tuple] = []
    found: list[DataFrame] = []
    blocked = False
    step = 0
    for layer in layers():
        if blocked:
            for m in layer.models:
                step += 1
                log.append((step, layer.name, m, "model", None, None, "skipped", "gate closed"))
            continue
        for m in layer.models:
            step += 1
            wh.publish(m, sort_by=["order_date"] if m.startswith("fct_") else None)
            log.append((step, layer.name, m, "model", None, None, "built", None))
        for view in layer.views:
            step += 1
            wh.show(view)
            log.append((step, layer.name, view, "view", None, None, "built", None))
        declared = layer.checks(wh)
        strict = {c.name for c in declared if c.severity == "error" and c.name in known and c.name not in ANY_SHARE}
        checks = _downgrade(declared, known)
        failures = wh.store.write(f"test_failures_{layer.name}", q.centralize_failures(spark, checks, run_ts))
        found.append(failures)
        summary = q.check_suite([dataclasses.replace(c, failures=failures.where(F.col("test_name") == c.name)) for c in checks]).collect()
        errors = []
        for row in summary:
            step += 1
            status = row.status
            if status == "warn" and row.check_name in strict and _beyond_share(wh, row.table_name, row.failures, tolerated):
                status = "error"
            if status == "error":
                errors.append(row.check_name)
            note = known.get(row.check_name) if row.status != "pass" else None
            log.append((step, layer.name, row.check_name, "check", row.severity, row.failures,
                        status, note))
        step += 1
        if errors:
            blocked = True
            log.append((step, layer.name, "gate", "gate", "error", len(errors), "blocked",
                        errors[0]))
        else:
            log.append((step, layer.name, "gate", "gate", None, 0, "passed", None))
    central = wh.store.write("test_failures_central", reduce(DataFrame.unionByName, found))
    wh.store.append("test_failures_history", q.history_rows(central))
    return spark.createDataFrame(log, LOG_SCHEMA)


def warehouse_nightly_build(spark: SparkSession, source_dir: str,
                            run_ts: dt.datetime = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
                            ) -> DataFrame:
    """The full ordered, checked and gated build of one source folder; returns its log."""
    log = run_nightly(spark, warehouse(spark, source_dir), run_ts)
    return log.orderBy(F.col("step"))
