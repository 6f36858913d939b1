"""The jobs that log failures and enforce contracts, on the odd tables."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from martforge.operators import quality as q
from martforge.plans import builds, quality_jobs

RUN = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def table(name: str) -> list[dict]:
    return pq.read_table(f"{data_dir('odd')}/{name}.parquet").to_pylist()


def expected_failures() -> Counter:
    """Failing rows of four of the checks, worked out in plain Python."""
    orders, lines = table("src_orders"), table("src_lineitems")
    known = {r["o_orderkey"] for r in orders}
    found = Counter()
    for key, n in Counter(r["o_orderkey"] for r in orders).items():
        if n > 1:
            found["src_orders.o_orderkey:unique", json.dumps({"unique_field": key, "n_records": n})] += 1
    for value, n in Counter(r["l_linestatus"] for r in lines).items():
        if value not in (None, "P", "F", "O"):
            found["src_lineitems.l_linestatus:accepted_values", json.dumps({"value_field": value, "n_records": n})] += 1
    for r in lines:
        if r["l_orderkey"] not in known:
            found["src_lineitems.l_orderkey:relationships", json.dumps({"from_field": r["l_orderkey"]})] += 1
    return found


def test_the_central_log_holds_every_failing_row(spark):
    rows = quality_jobs.failure_log_centralize(spark, data_dir("odd")).collect()
    expected = expected_failures()
    names = {name for name, _ in expected}
    assert names and Counter((r.test_name, json.dumps(json.loads(r.test_failures_json))) for r in rows if r.test_name in names) == expected
    assert all(r.model_name == r.test_name.split(".")[0] for r in rows)
    negative = [json.loads(r.test_failures_json) for r in rows if r.test_name == "src_orders.o_totalprice:non_negative"]
    assert Counter(r["o_orderkey"] for r in negative) == Counter(r["o_orderkey"] for r in table("src_orders") if (r["o_totalprice"] or 0) < 0)
    assert all(set(r) == set(table("src_orders")[0]) for r in negative)


def test_the_history_gets_each_run_with_a_hashed_id(spark):
    central = quality_jobs.failure_log_centralize(spark, data_dir("odd")).count()
    rows = quality_jobs.failure_history_append(spark, data_dir("odd")).collect()
    assert len(rows) == 2 * central
    for r in rows[:50]:
        day = r._timestamp.strftime("%Y-%m-%d %H:%M:%S")
        assert r.sk_id == hashlib.md5(f"{r.test_name}-{r.test_failures_json}-{day}".encode()).hexdigest()
    assert quality_jobs.failure_history_append(spark, data_dir("odd"), target="default").isEmpty()


def test_an_enforced_contract_raises_and_writes_nothing(spark, monkeypatch, scratch_dir):
    monkeypatch.setattr(builds, "warehouse_root", lambda spark: scratch_dir)
    store = builds.store_for(spark, data_dir("odd"))
    with pytest.raises(q.ContractError):
        quality_jobs.contract_enforce(spark, data_dir("odd"), enforced=True)
    assert not store.exists("monthly_gross_revenue")
    statuses = {r.column_name: (r.actual_type, r.status) for r in quality_jobs.contract_enforce(spark, data_dir("odd")).collect()}
    assert statuses == {"order_month": ("date", "type_mismatch"), "gross_revenue": ("decimal(38,3)", "type_mismatch")}
    assert store.exists("monthly_gross_revenue")
