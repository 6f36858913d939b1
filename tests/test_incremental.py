"""Incremental loads, snapshots and day batches, checked against run-by-run brute force."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

from pyspark.sql import functions as F

from martforge.operators import incremental as inc
from martforge.sources.catalog import Tables

ORDER = ["modified_at", "status", "platform", "customer_id"]
FEED = ("order_id bigint, customer_id bigint, status string, order_date date, "
        "modified_at timestamp_ntz, platform string, ingested_at timestamp_ntz")
COLS = ["order_id", "customer_id", "status", "order_date", "modified_at", "platform"]


def ts(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=day, hours=hour, minutes=minute)


def made_up_feed(seed: int = 3, orders: int = 40):
    """A change feed made up for the test: versions, late arrivals, equal times and copies."""
    rng = random.Random(seed)
    rows = []
    for oid in range(1, orders + 1):
        t = ts(rng.randint(0, 6), rng.randint(0, 23))
        statuses = ["pending", "shipped", "completed", "returned", "cancelled"]
        for v in range(rng.randint(1, 4)):
            status = statuses[min(v, 4)] if rng.random() > 0.1 else None
            platform = rng.choice(["web", "mobile", None])
            arrive = t + dt.timedelta(minutes=rng.randint(0, 90))
            if rng.random() < 0.2:
                arrive += dt.timedelta(days=rng.randint(1, 4))   # late
            rows.append((oid, rng.choice([oid % 7, None]), status, t.date(), t, platform, arrive))
            if rng.random() < 0.1:                                # same time, other status
                rows.append((oid, oid % 7, "zzz", t.date(), t, platform, arrive))
            if rng.random() < 0.1:                                # identical copy, resent
                rows.append((oid, rows[-1][1], rows[-1][2], t.date(), t, rows[-1][5],
                             arrive + dt.timedelta(hours=5)))
            t += dt.timedelta(hours=rng.randint(1, 40))
    return rows


def ntz(value: dt.datetime):
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def run_days(rows):
    return sorted({r[6].date() for r in rows})


def null_first(row):
    return tuple((v is not None, v) for v in row)


def rows_of(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=null_first)


def test_catch_up_increments_equals_daily_runs(spark, scratch_dir):
    rows = made_up_feed()
    feed = spark.createDataFrame(rows, FEED)
    store = Tables(spark, scratch_dir)
    for day in run_days(rows):
        end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        visible = feed.filter(F.col("ingested_at") < ntz(end)).select(*COLS)
        inc.incremental_run(store, "orders", visible, "order_id", "modified_at", ORDER)
    looped = rows_of(store.read("orders"), COLS)
    caught_up = inc.catch_up_increments(feed, "order_id", "modified_at", ORDER, "ingested_at")
    assert rows_of(caught_up, COLS) == looped
    runs = store.runs("orders")
    # a run repeated after the last one changes nothing and commits nothing
    inc.incremental_run(store, "orders", feed.select(*COLS), "order_id", "modified_at", ORDER)
    assert rows_of(store.read("orders"), COLS) == looped
    assert store.runs("orders") == runs
    # folding the runs into one keeps every row and the mark
    store.fold("orders")
    assert store.runs("orders") == runs[-1:] and rows_of(store.read("orders"), COLS) == looped
    assert inc.incremental_run(store, "orders", feed.select(*COLS), "order_id", "modified_at", ORDER) is None


def test_schema_change_adds_column_null_for_old_rows(spark, scratch_dir):
    rows = made_up_feed(seed=11)
    feed = spark.createDataFrame(rows, FEED)
    days = run_days(rows)
    change_day = days[len(days) // 2]
    store = Tables(spark, scratch_dir)
    for day in days:
        end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        visible = feed.filter(F.col("ingested_at") < ntz(end)).select(*COLS)
        if day < change_day:
            visible = visible.drop("platform")
        inc.incremental_run(store, "orders", visible, "order_id", "modified_at",
                            [c for c in ORDER if c in visible.columns])
    looped = store.read("orders")
    assert looped.columns == COLS
    masked = feed.withColumn("platform", F.when(F.to_date("ingested_at") < F.lit(change_day),
                                                F.lit(None).cast("string")).otherwise(F.col("platform")))
    caught_up = inc.catch_up_increments(masked, "order_id", "modified_at", ORDER, "ingested_at")
    assert rows_of(caught_up, COLS) == rows_of(looped, COLS)


def test_catch_up_snapshot_equals_daily_runs_and_never_overlaps(spark, scratch_dir):
    rows = made_up_feed(seed=5)
    feed = spark.createDataFrame(rows, FEED)
    store = Tables(spark, scratch_dir)
    for day in run_days(rows):
        end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        visible = feed.filter(F.col("ingested_at") < ntz(end)).select(*COLS)
        inc.snapshot_run(store, "snap", visible, "order_id", "modified_at", ORDER)
    cols = [*COLS, *inc.SCD_COLUMNS]
    looped = rows_of(store.read("snap"), cols)
    caught_up = inc.catch_up_snapshot(feed, "order_id", "modified_at", ORDER, "ingested_at")
    assert rows_of(caught_up, cols) == looped
    # a repeated run adds no version
    inc.snapshot_run(store, "snap", feed.select(*COLS), "order_id", "modified_at", ORDER)
    assert rows_of(store.read("snap"), cols) == looped
    by_order: dict[int, list] = {}
    for r in looped:
        by_order.setdefault(r[0], []).append((r[8], r[9]))
    for versions in by_order.values():
        versions.sort()
        assert sum(1 for _, end in versions if end is None) == 1
        for (a_from, a_to), (b_from, _) in zip(versions, versions[1:]):
            assert a_to == b_from and a_from < a_to


def test_increments_skip_equal_cursors_and_snapshots_do_not(spark, scratch_dir):
    """A late row at the high-water mark is passed over by the increment, while the snapshot sees it."""
    schema = ("order_id bigint, customer_id bigint, status string, order_date date, "
              "modified_at timestamp_ntz, platform string")

    def version(order: int, status: str, hour: int) -> tuple:
        return order, 40 + order, status, dt.date(2023, 5, 9), dt.datetime(2023, 5, 9, hour), "web"

    store = Tables(spark, scratch_dir)
    feed = [version(11, "pending", 6), version(15, "pending", 9)]
    seen = []
    for more in ([], [version(12, "shipped", 9)], [version(15, "returned", 17)]):
        feed += more
        source = spark.createDataFrame(feed, schema)
        inc.incremental_run(store, "inc", source, "order_id", "modified_at", ORDER)
        inc.snapshot_run(store, "snap", source, "order_id", "modified_at", ORDER)
        seen.append(tuple(sorted(r.order_id for r in store.read(name).collect()) for name in ("inc", "snap")))
    assert seen == [([11, 15], [11, 15]), ([11, 15], [11, 12, 15]), ([11, 15], [11, 12, 15, 15])]
    assert {r.order_id: r.status for r in store.read("inc").collect()} == {11: "pending", 15: "returned"}
    history = store.read("snap").filter("order_id = 15").orderBy("valid_from").collect()
    assert [(r.status, r.valid_to) for r in history] == [("pending", dt.datetime(2023, 5, 9, 17)), ("returned", None)]



def test_empty_target_counts_as_first_run(spark, scratch_dir):
    schema = "order_id bigint, modified_at timestamp_ntz, status string"
    store = Tables(spark, scratch_dir)
    assert inc.incremental_run(store, "t", spark.createDataFrame([], schema), "order_id", "modified_at", ["modified_at", "status"]) is None
    assert store.read("t").count() == 0
    src = spark.createDataFrame([(1, dt.datetime(2020, 1, 1), "a")], schema)
    inc.incremental_run(store, "t", src, "order_id", "modified_at", ["modified_at", "status"])
    assert store.read("t").count() == 1


def test_latest_per_key_breaks_ties_with_nulls_lowest(spark):
    df = spark.createDataFrame([
        (1, dt.datetime(2020, 1, 1), "b", None), (1, dt.datetime(2020, 1, 1), "b", "web"),
        (1, dt.datetime(2019, 1, 1), "z", "web"), (2, dt.datetime(2020, 1, 1), None, "web"),
        (2, dt.datetime(2020, 1, 1), "a", None)], "k bigint, t timestamp_ntz, s string, p string")
    got = rows_of(inc.latest_per_key(df, "k", ["t", "s", "p"]), ["k", "s", "p"])
    assert got == [(1, "b", "web"), (2, "a", None)]


def test_microbatch_window_replaces_days_and_clears_empty_ones(spark, scratch_dir):
    schema = "order_key bigint, batch_day date, amount decimal(12,2)"
    store = Tables(spark, scratch_dir)
    d = dt.date
    first = spark.createDataFrame([(1, d(2025, 6, 1), Decimal("1")), (2, d(2025, 6, 2), Decimal("2")),
                                   (3, d(2025, 6, 3), Decimal("3"))], schema)
    store.write_window("mb", first, "batch_day", d(2025, 6, 1), d(2025, 6, 4))
    rerun = spark.createDataFrame([(22, d(2025, 6, 2), Decimal("9"))], schema)
    for _ in range(2):   # a repeated run leaves the same table
        store.write_window("mb", rerun, "batch_day", d(2025, 6, 2), d(2025, 6, 4))
        assert rows_of(store.read("mb"), ["order_key"]) == [(1,), (22,)]
    day = store.read("mb").where(F.col("batch_day") == F.lit(d(2025, 6, 2)))
    assert rows_of(day, ["order_key"]) == [(22,)] and len(day.inputFiles()) == 1


def test_batch_window():
    d = dt.date
    assert inc.batch_window(d(2025, 6, 10), 3, d(2025, 6, 1), first_run=True) == (d(2025, 6, 1), d(2025, 6, 11))
    assert inc.batch_window(d(2025, 6, 12), 3) == (d(2025, 6, 9), d(2025, 6, 13))


def test_versions_as_of(spark):
    h = spark.createDataFrame([
        (1, dt.datetime(2024, 1, 1), dt.datetime(2024, 7, 1)), (1, dt.datetime(2024, 7, 1), None),
        (2, dt.datetime(2024, 8, 1), None)], "order_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz")
    got = rows_of(inc.versions_as_of(h, "2024-06-30 23:59:59"), ["order_id", "valid_from"])
    assert got == [(1, dt.datetime(2024, 1, 1))]
    assert rows_of(inc.current_versions(h), ["order_id"]) == [(1,), (2,)]


def test_batches_replace_only_the_partitions_they_name(spark, scratch_dir):
    schema = "k bigint, b int, v string"
    store = Tables(spark, scratch_dir)
    store.write_partitions("t", spark.createDataFrame([(1, 0, "a"), (2, 1, "b"), (3, 2, "c"), (9, None, "n")], schema), "b", lambda b: True)
    store.write_partitions("t", spark.createDataFrame([(20, 1, "B")], schema), "b", lambda b: b in ("1", "2"))
    assert sorted(r.k for r in store.read("t").collect()) == [1, 9, 20]
    before = store.read("t")
    store.write_partitions("t", before.where("b = 1").withColumn("k", F.lit(4)), "b", lambda b: False)   # reads what it replaces
    assert sorted((r.k, r.v) for r in store.read("t").collect()) == [(1, "a"), (4, "B"), (9, "n")]


def test_a_table_can_be_replaced_by_rows_read_from_it(spark, scratch_dir):
    store = Tables(spark, scratch_dir)
    store.write("t", spark.range(5))
    assert store.write("t", store.read("t").where("id > 2"), sort_by=["id"]).count() == 2
    assert store.write("t", store.read("t").selectExpr("cast(id as string) name")).columns == ["name"]
    store.append("t", spark.sql("select 'x' name"))
    assert sorted(r.name for r in store.read("t").collect()) == ["3", "4", "x"]
    assert sorted(r.name for r in Tables(spark, scratch_dir).read("t").collect()) == ["3", "4", "x"]


def test_written_tables_pack_hashed_keys(spark, scratch_dir):
    keys = spark.range(0, 20000, 1, 1).select(F.md5(F.col("id").cast("string")).alias("key"))
    [file] = Tables(spark, scratch_dir).write("t", keys).inputFiles()
    assert os.path.getsize(file.removeprefix("file:")) < 20000 * 24   # 32 hexadecimal digits hold 16 bytes


def test_next_in_key_spreads_a_hot_key_over_partitions(spark):
    rng = random.Random(1)
    rows = [(0, ts(0, minute=m)) for m in range(0, 3000, 3)]          # one hot key
    rows += [(k, ts(rng.randint(0, 9), rng.randint(0, 23))) for k in range(1, 200)]
    rows = list({r: None for r in rows})
    df = spark.createDataFrame(rows, "k bigint, t timestamp_ntz")
    got = {(r.k, r.t): r.nt for r in inc.next_in_key(df, "k", "t", "nt", partitions=7).collect()}
    by_key: dict[int, list] = {}
    for k, t in rows:
        by_key.setdefault(k, []).append(t)
    expected = {}
    for k, times in by_key.items():
        times.sort()
        for a, b in zip(times, [*times[1:], None]):
            expected[(k, a)] = b
    assert got == expected


def test_high_water_mark_is_stored_and_pushed_to_the_scan(spark, scratch_dir):
    schema = "order_id bigint, modified_at timestamp_ntz, status string"
    src_dir = f"{scratch_dir}/src"
    rows = [(1, dt.datetime(2020, 1, 1, 5), "a"), (2, dt.datetime(2020, 1, 2, 6), "b")]
    spark.createDataFrame(rows, schema).write.parquet(src_dir)
    store = Tables(spark, f"{scratch_dir}/wh")
    source = spark.read.parquet(src_dir)
    inc.incremental_run(store, "t", source, "order_id", "modified_at", ["modified_at", "status"])
    assert store.runs("t") == [(1, "2020-01-02 06:00:00")]
    delta_plan = source.filter(F.col("modified_at") > F.lit(store.runs("t")[-1][1])
                               .cast("timestamp_ntz"))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(modified_at,2020-01-02T06:00)" in delta_plan
    inc.incremental_run(store, "t", source, "order_id", "modified_at", ["modified_at", "status"])
    assert len(store.runs("t")) == 1
