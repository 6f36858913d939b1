"""The nightly build stops when a known defect grows beyond its tolerated share."""

from __future__ import annotations

import datetime as dt
import os

from martforge.plans import nightly
from martforge.plans.warehouse import Warehouse
from martforge.sources.catalog import Tables


def test_a_defect_beyond_its_share_closes_the_gate(spark, scratch_dir):
    store = Tables(spark, scratch_dir)
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    night = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
    log = nightly.run_nightly(spark, Warehouse(spark, source, store), night, tolerated=0.0).collect()
    assert [(r.layer, r.status) for r in log if r.kind == "gate"] == [("sources", "blocked")]
    assert {r.status for r in log if r.kind == "model"} == {"skipped"}
    assert not store.exists("fct_orders") and store.exists("test_failures_central")


def test_summary_and_failure_log_read_the_same_written_rows(spark, scratch_dir):
    store = Tables(spark, scratch_dir)
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    night = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
    log = nightly.run_nightly(spark, Warehouse(spark, source, store), night, tolerated=0.0).collect()
    written = {r.test_name: r["count"] for r in store.read("test_failures_sources").groupBy("test_name").count().collect()}
    assert written and written == {r.item: r.failures for r in log if r.kind == "check" and r.failures}
    assert store.read("test_failures_central").count() == sum(written.values())
