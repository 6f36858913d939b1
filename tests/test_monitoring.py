"""Monitoring and refresh jobs against plain Python over the same tables, odd ones among them."""

from __future__ import annotations

import datetime as dt
import statistics
from collections import Counter, defaultdict
from decimal import Decimal, InvalidOperation
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from martforge.operators import activity
from martforge.operators import incremental as inc
from martforge.plans import builds, maintenance, monitoring, refresh
from martforge.sources.catalog import Tables

SCALES = pytest.mark.parametrize("scale", ["sf0.001", "odd"])
DAY = dt.timedelta(days=1)


def table(scale: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir(scale)}/{name}.parquet").to_pylist()


def rows(df) -> list[dict]:
    return [row.asDict() for row in df.collect()]


def days_between(days) -> list[dt.date]:
    ordered = sorted(days)
    first, last = ordered[0], ordered[-1]
    return [first + DAY * n for n in range((last - first).days + 1)]


@SCALES
def test_trailing_activity_counts_each_customer_once(spark, scale):
    facts = rows(builds.warehouse(spark, data_dir(scale))["fct_orders"].select("order_date", "customer_key", "net_item_sales_amount"))
    expected = {}
    for day in days_between(r["order_date"] for r in facts):
        window = [r for r in facts if day - 27 * DAY <= r["order_date"] <= day]
        expected[day] = (len({r["customer_key"] for r in window} - {None}), len(window), sum(r["net_item_sales_amount"] or 0 for r in window))
    found = rows(monitoring.active_customers_trailing(spark, data_dir(scale)))
    assert {r["date_day"]: (r["active_customers"], r["order_count"], r["revenue"]) for r in found} == expected
    assert len(found) == len(expected)


@SCALES
def test_load_volumes_are_compared_with_two_weeks_before(spark, scale):
    loaded = Counter(r["_loaded_at"].date() for r in table(scale, "src_orders"))
    days = days_between(loaded)
    found = {r["load_day"]: r for r in rows(monitoring.order_load_volume_anomalies(spark, data_dir(scale)))}
    assert list(found) and sorted(found) == days
    for at, day in enumerate(days):
        before = [loaded[d] for d in days[max(0, at - 14):at]]
        row = found[day]
        assert row["row_count"] == loaded[day]
        if len(before) < 14:
            assert (row["average"], row["deviation"], row["is_anomalous"]) == (None, None, False)
        else:
            variance = statistics.variance(map(Fraction, before))
            assert row["is_anomalous"] == ((loaded[day] - Fraction(sum(before), 14)) ** 2 > 9 * variance)
            assert row["average"] == pytest.approx(sum(before) / 14) and row["deviation"] == pytest.approx(float(variance) ** 0.5)


def test_a_count_at_the_limit_is_usual_and_any_change_of_a_constant_is_not(spark):
    start = dt.date(2024, 1, 1)

    def last_day(counts: list[int]) -> bool:
        spine = spark.createDataFrame([(start + DAY * n,) for n in range(15)], "load_day date")
        per_day = spark.createDataFrame([(start + DAY * n, c) for n, c in enumerate(counts) if c], "load_day date, row_count long")
        return rows(activity.volume_anomalies(spine, per_day))[-1]["is_anomalous"]

    spread = [-13, 13, *[0] * 12]                     # sample variance 26, so use a square one
    assert last_day([20] * 14 + [20]) is False and last_day([20] * 14 + [21]) is True and last_day([0] * 14 + [1]) is True
    even = [100 + 13 * d // 13 for d in spread]
    assert last_day(even + [100]) is False
    square = [93, 107, 93, 107, 100, 100, 100, 100, 100, 100, 100, 100, 94, 106]   # 4*49 + 2*36 = 268
    assert last_day(square + [113]) is False and last_day(square + [114]) is True


@SCALES
def test_transitions_pair_consecutive_versions(spark, scale):
    versions: dict = defaultdict(dict)
    for r in table(scale, "order_changes"):
        rank = tuple((v is not None, v) for v in (r["status"], r["platform"], r["customer_id"]))
        versions[r["order_id"]][r["modified_at"]] = max(versions[r["order_id"]].get(r["modified_at"], ()), rank)
    found: dict = defaultdict(list)
    for order, own in versions.items():
        times = sorted(own)
        for a, b in zip(times, times[1:]):
            status = [(own[t][0][1].lower() if own[t][0][1] is not None else None) for t in (a, b)]
            found[tuple(status)].append((order, (b - a).total_seconds() / 3600))
    got = {(r["from_status"], r["to_status"]): r for r in rows(monitoring.order_status_transitions(spark, data_dir(scale)))}
    assert got.keys() == found.keys()
    for pair, moves in found.items():
        assert (got[pair]["transition_count"], got[pair]["order_count"]) == (len(moves), len({o for o, _ in moves}))
        assert got[pair]["average_hours"] == pytest.approx(sum(h for _, h in moves) / len(moves))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_drift_names_what_the_incremental_table_missed(spark, scale):
    source = data_dir(scale)
    kept = {r["order_id"]: r for r in rows(maintenance.order_changes_incremental_load(spark, source))}
    columns = ["customer_id", "status", "order_date", "modified_at", "platform"]
    latest: dict = {}
    for r in table(scale, "order_changes"):
        rank = tuple((v is not None, v) for v in (r["modified_at"], r["status"], r["platform"], r["customer_id"]))
        if r["order_id"] not in latest or rank > latest[r["order_id"]][0]:
            latest[r["order_id"]] = (rank, r)
    expected = set()
    for order, (_, r) in latest.items():
        old = kept.get(order)
        changed = [c for c in columns if old and old[c] != r[c]]
        if old is None or changed:
            expected.add((order, "stale" if old else "missing", ",".join(changed) if old else None, old and old["modified_at"], r["modified_at"]))
    assert {tuple(r.values()) for r in rows(monitoring.orders_incremental_drift(spark, source))} == expected
    assert expected or scale == "sf0.001"


@SCALES
def test_every_declared_key_is_audited(spark, scale):
    expected = set()
    for key in monitoring.SOURCE_KEYS:
        values = [r[key.column] for r in table(scale, key.child) if r[key.column] is not None]
        parents = {r[key.parent_column] for r in table(scale, key.parent)}
        orphans = [v for v in values if v not in parents]
        expected.add((f"{key.child}.{key.column}", f"{key.parent}.{key.parent_column}", len(values), len(orphans), len(set(orphans)),
                      "error" if orphans else "pass"))
    audit = monitoring.source_relationships_audit(spark, data_dir(scale))
    assert {tuple(r.values()) for r in rows(audit)} == expected and len(expected) == 8


@SCALES
def test_daily_bars_take_first_and_last_prices(spark, scale):
    def number(text, kind):
        try:
            return kind(text.strip()) if text else None
        except (ValueError, InvalidOperation):
            return None

    bars = {tuple(v for k, v in r.items() if k != "source_file"): r for r in table(scale, "trading_bars")}
    groups: dict = defaultdict(list)
    for r in bars.values():
        groups[r["isin"], r["security_id"], r["currency"], dt.date.fromisoformat(r["trade_date"])].append(r)
    expected = set()
    for key, own in groups.items():
        price = {c: [(r["trade_time"], v) for r in own if (v := number(r[c], Decimal)) is not None]
                 for c in ("start_price", "end_price", "max_price", "min_price")}
        first = min((t for t, _ in price["start_price"]), default=None)
        sums = [[v for r in own if (v := number(r[c], int)) is not None] for c in ("number_of_contracts", "number_of_trades")]
        expected.add((*key, max((v for t, v in price["start_price"] if t == first), default=None),
                      max((v for _, v in price["max_price"]), default=None), min((v for _, v in price["min_price"]), default=None),
                      max(price["end_price"], default=(None, None))[1], *(sum(s) if s else None for s in sums), len(own)))
    assert {tuple(r.values()) for r in rows(monitoring.trading_bars_daily_summary(spark, data_dir(scale)))} == expected


@SCALES
def test_quarantine_keeps_whole_orders_and_opens_the_gate(spark, scale):
    source = data_dir(scale)
    key = {name: {r[column] for r in table(scale, name)} for name, column in (
        ("src_customers", "c_custkey"), ("src_parts", "p_partkey"), ("src_suppliers", "s_suppkey"))}
    expected: Counter = Counter()
    accepted = set()
    for order in {r["o_orderkey"]: r for r in table(scale, "src_orders")}.values():
        failed = [name for name, bad in (
            ("o_custkey", order["o_custkey"] is not None and order["o_custkey"] not in key["src_customers"]),
            ("o_totalprice", (order["o_totalprice"] or 0) < 0)) if bad]
        if failed:
            expected["src_orders", order["o_orderkey"], None, ",".join(failed)] += 1
        else:
            accepted.add(order["o_orderkey"])
    good_lines = 0
    for line in table(scale, "src_lineitems"):
        failed = [name for name, bad in (
            ("l_orderkey", line["l_orderkey"] not in accepted), ("l_partkey", line["l_partkey"] not in key["src_parts"]),
            ("l_suppkey", line["l_suppkey"] not in key["src_suppliers"]), ("l_linestatus", line["l_linestatus"] not in ("P", "F", "O"))) if bad]
        good_lines += not failed
        if failed:
            expected["src_lineitems", line["l_orderkey"], line["l_linenumber"], ",".join(failed)] += 1
    found = {tuple(r.values())[:4]: r["row_count"] for r in rows(refresh.order_sources_quarantine(spark, source))}
    assert found == dict(expected)
    store = builds.store_for(spark, source)
    assert store.read("accepted_src_lineitems").count() == good_lines
    assert store.read("quarantined_src_lineitems").count() == sum(n for k, n in expected.items() if k[0] == "src_lineitems")
    facts = {r.order_key for r in store.read("fct_orders").select("order_key").collect()}
    assert facts and facts <= accepted


@SCALES
def test_sales_reports_come_from_written_facts(spark, scale):
    source = data_dir(scale)
    found = {r["report_name"]: r for r in rows(refresh.sales_reports_refresh(spark, source))}
    assert found.keys() == refresh.SALES_REPORTS.keys()
    for name, summed in refresh.SALES_REPORTS.items():
        report = rows(getattr(builds, name)(spark, source))
        values = [r[c] for r in report for c in summed if r[c] is not None]
        assert (found[name]["row_count"], found[name]["control_total"]) == (len(report), sum(values) if values else None)
    assert found["gross_revenue"]["control_total"] == Decimal("1.5") * found["monthly_gross_revenue"]["control_total"]


def test_no_sales_report_reads_a_raw_table_and_facts_are_in_date_order(spark):
    wh = builds.warehouse(spark, data_dir("sf0.001"))
    refresh.write_report_inputs(wh)
    wh.publish("monthly_gross_revenue")
    for name in refresh.SALES_REPORTS:
        assert all(wh.store.root in path for path in wh[name].inputFiles())
    spans = []
    for path in wh["fct_orders"].inputFiles():
        days = [r.order_date for r in spark.read.parquet(path).select("order_date").collect()]
        assert days == sorted(days)
        spans += [(days[0], days[-1])] if days else []
    assert all(a[1] <= b[0] for a, b in zip(sorted(spans), sorted(spans)[1:]))


@SCALES
def test_production_runs_continue_from_the_table_that_is_there(spark, scale, scratch_dir):
    store, changes = Tables(spark, scratch_dir), maintenance.change_feed(spark, data_dir(scale))
    today = maintenance.last_days(changes, 1)[0]
    maintenance.load_backlog(store, "orders", maintenance.arrived_before(changes, today))
    maintenance.load_snapshot_backlog(store, "history", maintenance.arrived_before(changes, today))
    before = {r["order_id"]: r for r in rows(store.read("orders"))}
    old = {(r["order_id"], r["valid_from"]): r for r in rows(store.read("history"))}

    orders = rows(maintenance.orders_current_run(store, "orders", changes, today))
    for r in orders:
        action = r.pop("run_action")
        assert action == ("inserted" if r["order_id"] not in before else "kept" if before[r["order_id"]] == r else "updated")
    history = rows(maintenance.order_history_run(store, "history", changes, today))
    for r in history:
        action, known = r.pop("run_action"), old.get((r["order_id"], r["valid_from"]))
        assert action == ("opened" if known is None else "kept" if known == r else "closed")
    everything = inc.catch_up_snapshot(changes, "order_id", "modified_at", maintenance.CHANGE_ORDER, "ingested_at")
    assert {tuple(r.values()) for r in history} == {tuple(r) for r in everything.select(*maintenance.SCD_OUTPUT).collect()}

    runs = store.runs("orders"), store.runs("history")
    again = maintenance.orders_current_run(store, "orders", changes, today), maintenance.order_history_run(store, "history", changes, today)
    assert [{r["run_action"] for r in rows(df)} for df in again] == [{"kept"}, {"kept"}]
    assert (store.runs("orders"), store.runs("history")) == runs
