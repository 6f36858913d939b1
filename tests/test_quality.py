"""Data-quality checks with planted faults, suites, the gate and the failure log."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from decimal import Decimal

import pytest

from martforge.operators import quality as q

ROWS = "id bigint, parent bigint, code string, amount decimal(12,2)"


@pytest.fixture()
def table(spark):
    return spark.createDataFrame([
        (1, 10, "A", Decimal("5.00")), (2, 10, "B", Decimal("0.00")), (2, 11, "a", Decimal("-1.00")),
        (None, None, None, None), (None, 99, "A ", Decimal("2000.00")), (3, 10, "A", None),
    ], ROWS)


@pytest.fixture()
def parents(spark):
    return spark.createDataFrame([(10,), (11,), (11,)], "pid bigint")


def test_unique_counts_repeated_non_null_values(table):
    assert [tuple(r) for r in q.check_unique(table, "id").collect()] == [(2, 2)]


def test_not_null_returns_rows(table):
    assert q.check_not_null(table, "id").count() == 2


def test_accepted_values_exact_and_nulls_pass(table):
    got = sorted(tuple(r) for r in q.check_accepted_values(table, "code", ["A", "B"]).collect())
    assert got == [("A ", 1), ("a", 1)]


def test_relationships_null_keys_pass(table, parents):
    assert [r.from_field for r in q.check_relationships(table, "parent", parents, "pid").collect()] == [99]


def test_non_negative_and_between(table):
    assert [r.id for r in q.check_non_negative(table, "amount").collect()] == [2]
    assert sorted(r.amount for r in q.check_between(table, "amount", 0, 1000).collect()) == [
        Decimal("-1.00"), Decimal("2000.00")]


def test_equality_lists_both_sides(spark):
    a = spark.createDataFrame([("x", 1), (None, 2)], "s string, v int")
    b = spark.createDataFrame([("x", 1), (None, 3)], "s string, v int")
    got = sorted(tuple(r) for r in q.check_equality(a, b).collect())
    assert got == [("left", None, 2), ("right", None, 3)]


def test_suite_statuses_thresholds_and_shared_scan(table, parents):
    checks = [
        q.unique(table, "id", "t"),
        q.not_null(table, "id", "t", severity="warn"),
        q.accepted_values(table, "code", ["A", "B"], "t", warn_after=1, error_after=5),
        q.relationships(table, "parent", parents, "pid", "t"),
        q.non_negative(table, "amount", "t"),
        q.between(table, "amount", 0, 10_000, "t"),
        q.unique(table, "code", "t", enabled=False),
    ]
    got = [(r.check_order, r.check_name, r.failures, r.status) for r in q.check_suite(checks).collect()]
    assert got == [
        (1, "t.id:unique", 1, "error"),
        (2, "t.id:not_null", 2, "warn"),
        (3, "t.code:accepted_values", 2, "warn"),
        (4, "t.parent:relationships", 1, "error"),
        (5, "t.amount:non_negative", 1, "error"),
        (6, "t.amount:between", 1, "error"),
    ]


def test_gate_stops_at_first_failing_error_check(table, parents):
    checks = [
        q.between(table, "amount", -10, 10_000, "t"),
        q.not_null(table, "id", "t", severity="warn"),
        q.relationships(table, "parent", parents, "pid", "t"),
        q.unique(table, "id", "t"),
    ]
    result = q.quality_gate(checks)
    assert (result.gate_status, result.failed_check, result.checks_evaluated) == (
        "blocked", "t.parent:relationships", 2)
    assert q.quality_gate(checks[:2]).passed()


def test_failure_log_keeps_null_fields_and_history_hash(spark, table):
    run = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
    central = q.centralize_failures(spark, [q.not_null(table, "id", "t")], run)
    rows = central.collect()
    assert len(rows) == 2
    parsed = [json.loads(r.test_failures_json) for r in rows]
    assert all(set(p) == {"id", "parent", "code", "amount"} for p in parsed)
    assert any(p["parent"] is None and p["code"] is None for p in parsed)
    history = q.history_rows(central).collect()
    for h in history:
        text = f"{h.test_name}-{h.test_failures_json}-2025-07-01 00:00:00"
        assert h.sk_id == hashlib.md5(text.encode()).hexdigest()
    empty = q.centralize_failures(spark, [], run)
    assert empty.count() == 0 and empty.columns == [f.name for f in q.FAILURE_LOG_SCHEMA]


def test_contract_compare_and_enforce(spark):
    df = spark.createDataFrame([], "order_month date, gross_revenue decimal(38,3), extra int")
    got = {r.column_name: (r.declared_type, r.actual_type, r.status)
           for r in q.check_contract(spark, df, {"ORDER_MONTH": "date", "gross_revenue": "int",
                                                  "missing_col": "string"}).collect()}
    assert got == {"ORDER_MONTH": ("date", "date", "match"),
                   "gross_revenue": ("int", "decimal(38,3)", "type_mismatch"),
                   "missing_col": ("string", None, "missing"),
                   "extra": (None, "int", "extra")}
    with pytest.raises(q.ContractError):
        q.check_contract(spark, df, {"order_month": "int"}, enforced=True)


def test_source_freshness_rounds_down_and_warns(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 7, 11, 11, 59, 59, 500000),)], "t timestamp_ntz")
    row = q.source_freshness(df, "t", "2025-07-12 00:00:00", "src").collect()[0]
    assert (row.age_seconds, row.status) == (43200, "pass")
    row = q.source_freshness(df, "t", "2025-07-12 00:00:01", "src").collect()[0]
    assert (row.age_seconds, row.status) == (43201, "warn")
