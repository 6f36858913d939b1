"""Incremental and stateful table maintenance.

The target table is the only state. Every operator is a function from DataFrames to a
DataFrame; the ``*_run`` helpers read the target from the catalog, compute what changes and
add it by one statement, so a run repeated after a stop changes nothing and a run that
dies leaves the target as it was.

Keyed reduction ("the latest row per key") is a ``max`` over a struct of the ordering
columns followed by the other columns. That is an ordinary partial aggregate: rows of a
hot key are combined map-side before the shuffle, and no group is ever materialised in
one task. Struct ordering compares fields in turn with nulls lowest, which is exactly
the tie-break order (greatest time, then greatest status, ...).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.functions.columns import surrogate_key
from martforge.session import shared_dir
from martforge.sources.catalog import MARK, RUN, Tables

SCD_COLUMNS = ("scd_id", "updated_at", "valid_from", "valid_to")


def latest_per_key(df: DataFrame, key: str | Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order_cols`` (in turn, nulls lowest).

    The remaining columns break any further tie, so identical copies collapse to one row
    and the result is deterministic.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order_cols]
    packed = F.struct(*[F.col(f"`{c}`") for c in [*order_cols, *rest]])
    reduced = df.groupBy(*keys).agg(F.max(packed).alias("_latest"))
    return reduced.select(*keys, *[F.col(f"_latest.`{c}`").alias(c) for c in [*order_cols, *rest]]) \
        .select(*df.columns)


def high_water_mark(target: DataFrame, cursor: str) -> Column:
    """The target's greatest cursor as a scalar subquery (null for an empty target)."""
    return target.select(F.max(cursor)).scalar()


def incremental_delta(source: DataFrame, target: DataFrame | None, cursor: str) -> DataFrame:
    """Source rows strictly above the target's greatest cursor; everything on a first run.

    A missing or empty target counts as a first run. Rows equal to the mark, or late
    rows below it, are not taken: that is the contract of a high-water mark.
    """
    if target is None:
        return source
    mark = high_water_mark(target, cursor)
    return source.filter(mark.isNull() | (F.col(cursor) > mark))


def schema_sync(target: DataFrame, source_schema: T.StructType,
                on_schema_change: str = "append_new_columns") -> DataFrame:
    """Align an existing target with a changed source schema.

    ``append_new_columns`` adds source columns the target lacks (null for old rows);
    ``sync_all_columns`` also drops columns the source no longer has and follows type
    changes. ``ignore`` keeps the target as it is.
    """
    if on_schema_change == "ignore":
        return target
    have = {f.name: f for f in target.schema.fields}
    cols: list[Column] = []
    if on_schema_change == "sync_all_columns":
        for f in source_schema.fields:
            if f.name in have:
                cols.append(F.col(f"`{f.name}`").cast(f.dataType).alias(f.name))
            else:
                cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        return target.select(*cols)
    if on_schema_change != "append_new_columns":
        raise ValueError(f"unknown on_schema_change {on_schema_change!r}")
    cols = [F.col(f"`{n}`") for n in target.columns]
    cols += [F.lit(None).cast(f.dataType).alias(f.name)
             for f in source_schema.fields if f.name not in have]
    return target.select(*cols)


def incremental_merge(target: DataFrame, delta: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Upsert: delta rows replace target rows with their key, others are added; nothing is deleted.

    ``delta`` must hold one row per key (see ``latest_per_key``).
    """
    keys = [key] if isinstance(key, str) else list(key)
    kept = target.join(delta.select(*keys), keys, "left_anti")
    return kept.unionByName(delta, allowMissingColumns=True)


def incremental_run(tables: Tables, name: str, source: DataFrame, key: str, cursor: str, order_cols: Sequence[str],
                    on_schema_change: str = "sync_all_columns") -> int | None:
    """One incremental run: take new rows by high-water mark, reduce per key, upsert, commit.

    Returns the run's number; a run without new rows commits nothing and returns None. The
    target follows the source's columns: new ones are added (null in old rows), removed
    ones go and changed types are taken over, unless ``on_schema_change`` says otherwise.

    The mark is stored with each run, so it reaches the source's scan as a literal. Rows
    and mark are committed together, by one statement; earlier rows are neither read nor
    rewritten.
    """
    runs = tables.runs(name)
    if runs and runs[-1][1] is not None:
        source = source.where(F.col(cursor) > F.lit(runs[-1][1]).cast(source.schema[cursor].dataType))
    if runs:
        wanted = schema_sync(tables.read(name), source.schema, on_schema_change).schema
        source = source.select(*(F.col(f.name) if f.name in source.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in wanted))
    return tables.add_run(name, latest_per_key(source, key, order_cols), [key], cursor)


def with_run_action(tables: Tables, name: str, keys: list[str], run: int | None, first: str, again: str) -> DataFrame:
    """The rows of a table that runs keep up to date, with ``run_action``: what one run did to each.

    ``first`` for rows that it brought, ``again`` for those that it replaced, else ``kept``. Row and action
    come from one aggregate over the runs.
    """
    number = F.lit(run).cast("int")
    columns = tables.read(name).columns
    action = F.when(F.min(RUN) == number, first).when(F.max(RUN) == number, again).otherwise("kept")
    return tables.read(tables.changes_of(name)).groupBy(*keys).agg(
        F.max_by(F.struct(*(c for c in columns if c not in keys)), RUN).alias("row"), action.alias("run_action")).select(
        *(c if c in keys else F.col(f"row.{c}") for c in columns), "run_action")


def arrival_day(col: str) -> Column:
    """UTC day of a timestamp without time zone."""
    return F.to_date(F.col(col))


def catch_up_increments(source: DataFrame, key: str, cursor: str, order_cols: Sequence[str],
                        arrival_col: str, since: dt.date | None = None) -> DataFrame:
    """The target after one incremental run at the end of every day of ``arrival_col``.

    With ``since``, only what the runs from that day on take: the delta for a target that
    has the days before.

    Each run sees the rows that arrived by its end and takes those strictly above the
    target's mark, which after run *k* is the greatest cursor among rows arrived by
    day *k*. So a row is taken exactly when its cursor exceeds the greatest cursor of the
    rows that arrived on earlier days, and the final target is the latest taken row per
    key -- computed here in one pass instead of one job per day. It is what a job that
    missed those runs must load to catch up, starting from an empty target.

    The per-day marks have one row per arrival day, bounded by the time span rather than
    the data volume, so they are broadcast.
    """
    day = arrival_day(arrival_col)
    per_day = source.groupBy(day.alias("_run_day")).agg(F.max(cursor).alias("_day_max"))
    earlier = Window.orderBy("_run_day").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_day.select("_run_day", F.max("_day_max").over(earlier).alias("_mark"))
    runs = source.withColumn("_run_day", day)
    if since is not None:
        runs = runs.filter(F.col("_run_day") >= F.lit(since))
    taken = (runs.join(F.broadcast(marks), "_run_day", "inner")
             .filter(F.col("_mark").isNull() | (F.col(cursor) > F.col("_mark")))
             .select(*source.columns))
    return latest_per_key(taken, key, order_cols)


# -- type 2 snapshots --------------------------------------------------------------------
def _scd_columns(df: DataFrame, key: str, updated_at: str) -> DataFrame:
    return df.select(
        "*",
        surrogate_key(key, F.col(updated_at)).alias("scd_id"),
        F.col(updated_at).alias("updated_at"),
        F.col(updated_at).alias("valid_from"),
        F.lit(None).cast(df.schema[updated_at].dataType).alias("valid_to"),
    )


def _snapshot_changes(history: DataFrame | None, source: DataFrame, key: str, updated_at: str,
                      order_cols: Sequence[str]) -> tuple[DataFrame, DataFrame | None]:
    """New versions to open, and (key, close time) of the open versions they replace."""
    latest = latest_per_key(source, key, order_cols)
    if history is None:
        return _scd_columns(latest, key, updated_at), None
    open_ = history.filter(F.col("valid_to").isNull()).select(
        key, F.col("updated_at").alias("_open_at"))
    cand = latest.join(open_, key, "left")
    opened = cand.filter(F.col("_open_at").isNull() | (F.col(updated_at) > F.col("_open_at")))
    closes = (opened.filter(F.col("_open_at").isNotNull())
              .select(key, F.col(updated_at).alias("_close_at")))
    return _scd_columns(opened.select(*source.columns), key, updated_at), closes


def _apply_closes(history: DataFrame, closes: DataFrame, key: str) -> DataFrame:
    return (history.join(closes, key, "left")
            .withColumn("valid_to", F.when(F.col("valid_to").isNull() & F.col("_close_at").isNotNull(),
                                           F.col("_close_at")).otherwise(F.col("valid_to")))
            .select(*history.columns))


def snapshot_scd2(history: DataFrame | None, source: DataFrame, key: str, updated_at: str,
                  order_cols: Sequence[str]) -> DataFrame:
    """Next snapshot history (timestamp strategy).

    The source is reduced to its latest row per key. A new key opens a version; a row
    newer than the open version closes it at the row's time and opens another. Equal or
    older rows, and keys missing from the source, change nothing.
    """
    new_versions, closes = _snapshot_changes(history, source, key, updated_at, order_cols)
    if history is None:
        return new_versions
    return _apply_closes(history, closes, key).unionByName(new_versions.select(*history.columns))


def snapshot_run(tables: Tables, name: str, source: DataFrame, key: str, updated_at: str, order_cols: Sequence[str],
                 arrival_col: str | None = None) -> int | None:
    """One snapshot run: open and close versions, then commit; a repeated run adds no version.

    Returns the run's number, None if nothing changed. With ``arrival_col`` the run reads only
    source rows that arrived since the last one: what arrived before is no newer than the open versions.
    Only versions that the run opens or closes are written.
    """
    runs = tables.runs(name)
    columns = [c for c in source.columns if c != arrival_col]
    if runs and arrival_col and runs[-1][1] is not None:
        source = source.where(F.col(arrival_col) >= F.lit(runs[-1][1]).cast(source.schema[arrival_col].dataType))
    history = tables.read(name) if runs else None
    opened, closes = _snapshot_changes(history, source.select(columns), key, updated_at, order_cols)
    if history is not None:
        replaced = history.where("valid_to is null").join(closes, key).withColumn("valid_to", F.col("_close_at"))
        opened = opened.unionByName(replaced.select(opened.columns))
    if arrival_col:
        opened = opened.withColumn(MARK, source.select(F.max(arrival_col).cast("string")).scalar())
    return add_versions(tables, name, opened, key)


def add_versions(tables: Tables, name: str, versions: DataFrame, key: str) -> int | None:
    """Add opened and closed versions to a history; a column ``_mark`` tells how far the source was read."""
    return tables.add_run(name, versions, [key, "valid_from"], MARK if MARK in versions.columns else None)


def catch_up_snapshot(source: DataFrame, key: str, updated_at: str, order_cols: Sequence[str],
                      arrival_col: str) -> DataFrame:
    """The snapshot history after one run at the end of every day of ``arrival_col``.

    At run *k* a key's latest row has the greatest ``updated_at`` among its rows arrived
    by day *k*; a version opens whenever that greatest value rises, and holds the best
    row (by ``order_cols``) with that value among the rows that arrived that day. The
    per-key window sees one row per key and arrival day, so its size is bounded by the
    number of days; validity intervals come from ``next_in_key``.
    """
    day = arrival_day(arrival_col)
    rows = source.withColumn("_run_day", day)
    per_day = rows.groupBy(key, "_run_day").agg(F.max(updated_at).alias("_day_max"))
    before = (Window.partitionBy(key).orderBy("_run_day")
              .rowsBetween(Window.unboundedPreceding, -1))
    openings = (per_day.withColumn("_prev", F.max("_day_max").over(before))
                .filter(F.col("_prev").isNull() | (F.col("_day_max") > F.col("_prev")))
                .select(key, "_run_day", F.col("_day_max").alias(updated_at)))
    candidates = rows.join(openings, [key, "_run_day", updated_at], "left_semi").select(*source.columns)
    versions = _scd_columns(
        latest_per_key(candidates, [key, updated_at], [c for c in order_cols if c != updated_at]),
        key, updated_at)
    return (next_in_key(versions.drop("valid_to"), key, "valid_from", "valid_to")
            .select(*source.columns, *SCD_COLUMNS))


def next_in_key(df: DataFrame, key: str, ts: str, out: str,
                partitions: int | None = None, value: str | None = None) -> DataFrame:
    """Add ``out``: the next greater ``ts`` of the same key (null for a key's last row), or the ``value`` beside it.

    Rows must be distinct on (key, ts). They are range-partitioned on (key, ts), so a key
    with a great many rows spreads over several balanced partitions instead of one
    task. Within a partition a window finds the next row; the last row of a partition
    looks at the first row of the next non-empty partition, from a table with one row
    per partition -- at most ``partitions`` rows, so it is broadcast. The range-partitioned
    rows are checkpointed, which also cuts the lineage of long version histories.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Both branches below must see the same range partitions, so the partition id is
    # stored by a checkpoint in the shared checkpoint folder (a re-run shuffle could
    # sample other range bounds).
    shared_dir(spark)
    ranged = (df.repartitionByRange(n, key, ts)
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint())
    value = value or ts
    within = Window.partitionBy("_pid").orderBy(key, ts)
    rows = ranged.withColumns({"_next_key": F.lead(key).over(within),
                               "_next_ts": F.lead(value).over(within)})
    firsts = ranged.groupBy("_pid").agg(
        F.min(F.struct(F.col(key).alias("k"), F.col(ts).alias("at"), F.col(value).alias("t"))).alias("_first"))
    following = firsts.select("_pid", F.lead("_first").over(Window.orderBy("_pid"))
                              .alias("_following"))
    nxt = (F.when(F.col("_next_key") == F.col(key), F.col("_next_ts"))
           .when(F.col("_next_key").isNull() & (F.col("_following.k") == F.col(key)),
                 F.col("_following.t")))
    return (rows.join(F.broadcast(following), "_pid", "left")
            .withColumn(out, nxt)
            .drop("_pid", "_next_key", "_next_ts", "_following"))


def current_versions(history: DataFrame) -> DataFrame:
    """The open version of every key."""
    return history.filter(F.col("valid_to").isNull())


def versions_as_of(history: DataFrame, instant: str | dt.datetime) -> DataFrame:
    """The version of every key valid at ``instant``: ``valid_from <= t < valid_to``."""
    text = instant.isoformat(sep=" ") if isinstance(instant, dt.datetime) else instant
    t = F.lit(text).cast(history.schema["valid_from"].dataType)
    return history.filter((F.col("valid_from") <= t)
                          & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))


def version_history(changes: DataFrame, key: str, updated_at: str,
                    order_cols: Sequence[str]) -> DataFrame:
    """Every version of every key, one per distinct ``updated_at``, with validity intervals.

    Unlike a snapshot, a late row that falls between two versions splits the interval;
    identical copies add nothing. The result does not depend on arrival order.
    """
    versions = latest_per_key(changes, [key, updated_at], [c for c in order_cols if c != updated_at])
    dated = versions.withColumn("valid_from", F.col(updated_at))
    return next_in_key(dated, key, "valid_from", "valid_to").select(
        *changes.columns, "valid_from", "valid_to")


# -- event-time day batches ------------------------------------------------------------------
def batch_window(run_day: dt.date, lookback: int = 3, begin: dt.date | None = None,
                 first_run: bool = False) -> tuple[dt.date, dt.date]:
    """Half-open day window ``[start, end)`` of a daily run.

    A first run covers ``begin`` through its own day; later runs cover their own day and
    the ``lookback`` days before it.
    """
    end = run_day + dt.timedelta(days=1)
    if first_run and begin is not None:
        return begin, end
    return run_day - dt.timedelta(days=lookback), end


def in_day_window(ts_col: str, start: dt.date, end: dt.date) -> Column:
    """``start <= ts < end`` on a timestamp without time zone; pushed into the parquet scan."""
    lo = F.lit(dt.datetime.combine(start, dt.time()).isoformat(sep=" ")).cast("timestamp_ntz")
    hi = F.lit(dt.datetime.combine(end, dt.time()).isoformat(sep=" ")).cast("timestamp_ntz")
    return (F.col(ts_col) >= lo) & (F.col(ts_col) < hi)


def microbatch_run(tables: Tables, name: str, build: Callable[[dt.date, dt.date], DataFrame],
                   partition_col: str, start: dt.date, end: dt.date) -> None:
    """Build the rows of the window ``[start, end)`` and replace those day partitions whole.

    Days of the window that get no rows become empty; days outside it are untouched.
    The whole window is one job, not one job per day.
    """
    tables.write_window(name, build(start, end), partition_col, start, end)
