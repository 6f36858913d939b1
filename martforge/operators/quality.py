"""Data-quality checks with severities, a summary suite, a build gate and a failure log.

A check is a DataFrame of failing rows: an empty one passes. ``check_suite`` turns
many checks into one summary DataFrame, computed in a single Spark job; row-level
checks on the same table are folded into one aggregate, so that table is scanned once.
Only counts (and, for the gate, whether a failure exists) ever reach the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.functions.columns import surrogate_key

SUMMARY_SCHEMA = T.StructType([
    T.StructField("check_order", T.IntegerType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("status", T.StringType()),
])

FAILURE_LOG_SCHEMA = T.StructType([
    T.StructField("test_name", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("test_failures_json", T.StringType()),
    T.StructField("_timestamp", T.TimestampType()),
])

# Failure rows as JSON: null fields kept, timestamps with their full microseconds.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

HISTORY_SCHEMA = T.StructType([T.StructField("sk_id", T.StringType()), *FAILURE_LOG_SCHEMA.fields])


# -- failure rows ------------------------------------------------------------------------
def check_unique(df: DataFrame, col: str) -> DataFrame:
    """One row per non-null value that occurs more than once, with its row count."""
    return (df.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("unique_field"))
            .agg(F.count(F.lit(1)).alias("n_records"))
            .filter(F.col("n_records") > 1))


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose column is null."""
    return df.filter(F.col(col).isNull())


def check_accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """One row per distinct non-null value outside ``values`` (exact match), with its row count."""
    c = F.col(col)
    return (df.filter(c.isNotNull() & ~c.isin(list(values)))
            .groupBy(c.cast("string").alias("value_field"))
            .agg(F.count(F.lit(1)).alias("n_records")))


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field_: str) -> DataFrame:
    """Child rows whose non-null key matches no parent key, as ``from_field``."""
    keys = parent.select(F.col(field_).alias("_parent_key"))
    return (child.filter(F.col(col).isNotNull())
            .join(keys, F.col(col) == F.col("_parent_key"), "left_anti")
            .select(F.col(col).alias("from_field")))


def check_non_negative(df: DataFrame, col: str) -> DataFrame:
    """Rows with a negative value; zero and null pass."""
    return df.filter(F.col(col) < 0)


def check_between(df: DataFrame, col: str, low, high) -> DataFrame:
    """Rows outside the inclusive bounds; null passes."""
    c = F.col(col)
    return df.filter((c < F.lit(low)) | (c > F.lit(high)))


def check_equality(left: DataFrame, right: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows present in one relation but not the other, with ``side`` 'left' or 'right'.

    Whole rows compare as values (a null equals a null), as in ``EXCEPT``.
    """
    cols = list(cols or left.columns)
    a, b = left.select(*cols), right.select(*cols)
    return (a.subtract(b).select(F.lit("left").alias("side"), *cols)
            .unionByName(b.subtract(a).select(F.lit("right").alias("side"), *cols)))


def changed_rows(kept: DataFrame, rebuilt: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Rows of ``rebuilt`` that ``kept`` lacks or holds with other values, one per key.

    ``drift`` is ``missing``, ``stale`` or ``surplus`` (in ``kept`` only); ``changed_columns`` names those of a
    stale row that differ (a null equals a null). ``kept`` and ``rebuilt`` are the rows as structs. Both
    sides need one row per key; each is shuffled once, by the key.
    """
    pair = (kept.select(key, F.struct(*columns).alias("kept")).alias("k")
            .join(rebuilt.select(key, F.struct(*columns).alias("rebuilt")).alias("r"), key, "full_outer"))
    differing = F.concat_ws(",", *(F.when(~F.col(f"kept.{c}").eqNullSafe(F.col(f"rebuilt.{c}")), c) for c in columns))
    drift = (F.when(F.col("kept").isNull(), "missing").when(F.col("rebuilt").isNull(), "surplus")
             .when(differing != "", "stale"))
    return pair.withColumns({"drift": drift, "changed_columns": F.when(drift == "stale", differing)}).where(
        F.col("drift").isNotNull()).select(key, "drift", "changed_columns", "kept", "rebuilt")


@dataclass(frozen=True)
class ForeignKey:
    """A declared reference from a column of one table to a column of another."""

    child: str
    column: str
    parent: str
    parent_column: str


def relationship_audit(tables: Mapping[str, DataFrame], keys: Sequence[ForeignKey]) -> DataFrame:
    """One row per foreign key: rows with a key, rows and distinct keys without a parent, and the status.

    Each child table is read once, whatever the number of its keys, and its rows are counted
    per key value before anything is joined, so a value on very many rows is a single one.
    """
    def name(table: str, column: str) -> str:
        return f"{table}.{column}"

    values = []
    for child in dict.fromkeys(key.child for key in keys):
        own = [key for key in keys if key.child == child]
        pairs = F.explode(F.array(*(F.struct(F.lit(name(child, k.column)).alias("child_column"),
                                             F.col(k.column).cast("string").alias("value")) for k in own)))
        values.append(tables[child].select(pairs.alias("pair")).select("pair.*").where("value is not null"))
    counted = reduce(DataFrame.unionByName, values).groupBy("child_column", "value").agg(F.count("*").alias("n"))
    parents = reduce(DataFrame.unionByName, (
        tables[k.parent].select(F.lit(name(k.child, k.column)).alias("child_column"), F.col(k.parent_column).cast("string").alias("value"))
        for k in keys)).distinct().withColumn("known", F.lit(True))
    orphan = F.col("known").isNull()
    found = counted.join(parents, ["child_column", "value"], "left").groupBy("child_column").agg(
        F.sum("n").alias("checked"), F.sum(F.when(orphan, F.col("n"))).alias("orphans"), F.count_if(orphan).alias("orphan_keys"))
    spark = found.sparkSession
    declared = spark.createDataFrame([(name(k.child, k.column), name(k.parent, k.parent_column)) for k in keys],
                                     "child_column string, parent_column string")
    rows = {"checked_rows": "checked", "orphan_rows": "orphans", "orphan_keys": "orphan_keys"}
    return declared.join(found, "child_column", "left").select(
        "child_column", "parent_column", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(n) for n, c in rows.items()),
        F.when(F.col("orphans") > 0, "error").otherwise("pass").alias("status"))


def failed_checks(df: DataFrame, keys: Mapping[str, DataFrame], rules: Mapping[str, Column], order: Sequence[str]) -> DataFrame:
    """``df`` with ``failed_checks``, the names of the columns that fail, in ``order`` and joined by commas.

    A column in ``keys`` fails if its value isn't among the rows of that one-column frame, one
    in ``rules`` if its condition holds. Null values pass.
    """
    own = df.columns
    for column, parent in keys.items():
        known = parent.select(F.col(parent.columns[0]).alias(f"_{column}")).distinct()
        df = df.join(known, F.col(column) == F.col(f"_{column}"), "left")
    failed = {column: F.col(column).isNotNull() & F.col(f"_{column}").isNull() for column in keys} | dict(rules)
    return df.select(*own, F.concat_ws(",", *(F.when(failed[column], column) for column in order)).alias("failed_checks"))


# -- checks with severities ----------------------------------------------------------------
@dataclass
class Check:
    """A named check over one table.

    ``failures`` holds the failing rows. ``count`` is, when the check is row-level, an
    aggregate over ``source`` that counts the same failures, so several such checks on
    one table can share a scan. A check warns when its failures exceed ``warn_after`` and
    errors when they exceed ``error_after``; severity ``warn`` never errors.
    """

    name: str
    table_name: str
    kind: str
    failures: DataFrame
    severity: str = "error"
    warn_after: int = 0
    error_after: int = 0
    enabled: bool = True
    tags: tuple[str, ...] = ()
    source: DataFrame | None = None
    count: Column | None = None
    meta: dict = field(default_factory=dict)

    def status(self, failures: Column) -> Column:
        error = F.lit(self.severity == "error") & (failures > F.lit(self.error_after))
        return (F.when(error, "error")
                .when(failures > F.lit(self.warn_after), "warn")
                .otherwise("pass"))


def _name(table: str, col: str, kind: str) -> str:
    return f"{table}.{col}:{kind}"


def unique(df: DataFrame, col: str, table: str, **kw) -> Check:
    return Check(_name(table, col, "unique"), table, "unique", check_unique(df, col), **kw)


def not_null(df: DataFrame, col: str, table: str, **kw) -> Check:
    return Check(_name(table, col, "not_null"), table, "not_null", check_not_null(df, col),
                 source=df, count=F.count_if(F.col(col).isNull()), **kw)


def accepted_values(df: DataFrame, col: str, values: Sequence, table: str, **kw) -> Check:
    c = F.col(col)
    bad = F.when(c.isNotNull() & ~c.isin(list(values)), c)
    return Check(_name(table, col, "accepted_values"), table, "accepted_values",
                 check_accepted_values(df, col, values), source=df,
                 count=F.count_distinct(bad), **kw)


def relationships(child: DataFrame, col: str, parent: DataFrame, field_: str, table: str,
                  **kw) -> Check:
    return Check(_name(table, col, "relationships"), table, "relationships",
                 check_relationships(child, col, parent, field_), **kw)


def non_negative(df: DataFrame, col: str, table: str, **kw) -> Check:
    return Check(_name(table, col, "non_negative"), table, "non_negative",
                 check_non_negative(df, col), source=df, count=F.count_if(F.col(col) < 0), **kw)


def between(df: DataFrame, col: str, low, high, table: str, **kw) -> Check:
    c = F.col(col)
    return Check(_name(table, col, "between"), table, "between",
                 check_between(df, col, low, high), source=df,
                 count=F.count_if((c < F.lit(low)) | (c > F.lit(high))), **kw)


def check_suite(checks: Sequence[Check]) -> DataFrame:
    """One summary row per enabled check: order, name, table, severity, failures, status.

    Row-level checks over the same DataFrame become one aggregate (one scan of that
    table); the others count their failure rows. All branches run as one union.
    """
    enabled = [(i + 1, c) for i, c in enumerate(checks) if c.enabled]
    if not enabled:
        spark = SparkSession.getActiveSession()
        return spark.createDataFrame([], SUMMARY_SCHEMA)

    def summary(order: int, c: Check, failures: Column) -> list[Column]:
        return [F.lit(order).cast("int").alias("check_order"), F.lit(c.name).alias("check_name"),
                F.lit(c.table_name).alias("table_name"), F.lit(c.severity).alias("severity"),
                failures.cast("bigint").alias("failures"), c.status(failures).alias("status")]

    parts: list[DataFrame] = []
    shared: dict[int, list[tuple[int, Check]]] = {}
    for order, c in enabled:
        if c.source is not None and c.count is not None:
            shared.setdefault(id(c.source), []).append((order, c))
        else:
            counted = c.failures.agg(F.count(F.lit(1)).alias("_n"))
            parts.append(counted.select(*summary(order, c, F.col("_n"))))
    for group in shared.values():
        source = group[0][1].source
        counts = source.agg(*[c.count.alias(f"_c{order}") for order, c in group])
        rows = F.explode(F.array(*[
            F.struct(*summary(order, c, F.col(f"_c{order}"))) for order, c in group]))
        parts.append(counts.select(rows.alias("_s")).select("_s.*"))
    return reduce(DataFrame.unionByName, parts).orderBy("check_order")


@dataclass
class GateResult:
    gate_status: str
    failed_check: str | None
    checks_evaluated: int

    def passed(self) -> bool:
        return self.gate_status == "passed"


def quality_gate(checks: Iterable[Check]) -> GateResult:
    """Evaluate error-severity checks in order and stop at the first that has any failure row.

    Each evaluation is an ``isEmpty`` probe, which stops at the first failing row found.
    """
    evaluated = 0
    for c in checks:
        if not c.enabled or c.severity != "error":
            continue
        evaluated += 1
        if not c.failures.isEmpty():
            return GateResult("blocked", c.name, evaluated)
    return GateResult("passed", None, evaluated)


def gate_frame(spark: SparkSession, result: GateResult) -> DataFrame:
    return spark.createDataFrame(
        [(result.gate_status, result.failed_check, result.checks_evaluated)],
        "gate_status string, failed_check string, checks_evaluated int")


def _utc_literal(ts: dt.datetime | str) -> Column:
    if isinstance(ts, str):
        ts = dt.datetime.fromisoformat(ts)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return F.lit(ts).cast("timestamp")


def centralize_failures(spark: SparkSession, checks: Sequence[Check],
                        run_ts: dt.datetime | str) -> DataFrame:
    """The failing rows of every enabled check, one JSON object per row, with null fields kept."""
    parts = [
        c.failures.select(
            F.lit(c.name).alias("test_name"), F.lit(c.table_name).alias("model_name"),
            F.to_json(F.struct(*[F.col(f"`{n}`") for n in c.failures.columns]),
                      JSON_OPTIONS).alias("test_failures_json"),
            _utc_literal(run_ts).alias("_timestamp"))
        for c in checks if c.enabled
    ]
    if not parts:
        return spark.createDataFrame([], FAILURE_LOG_SCHEMA)
    return reduce(DataFrame.unionByName, parts)


def utc_text(ts: Column) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, whatever the session time zone."""
    session_tz = F.current_timezone()
    return F.date_format(F.to_utc_timestamp(ts, session_tz), "yyyy-MM-dd HH:mm:ss")


def history_rows(central: DataFrame) -> DataFrame:
    """Central failure rows with the history's leading ``sk_id``."""
    return central.select(
        surrogate_key("test_name", "test_failures_json", utc_text(F.col("_timestamp")))
        .alias("sk_id"),
        "test_name", "model_name", "test_failures_json", "_timestamp")


class ContractError(ValueError):
    """A table's columns or types differ from its enforced contract."""


def _type_name(t: T.DataType) -> str:
    return t.simpleString().lower()


def check_contract(spark: SparkSession, df: DataFrame, declared: dict[str, str],
                   enforced: bool = False) -> DataFrame:
    """Compare a table's columns and types with a declared contract.

    One row per column name in either list, with status match, type_mismatch, missing
    or extra; names compare case-insensitively. Raises ``ContractError`` when enforced
    and any column does not match. Only the schema is inspected.
    """
    actual = {f.name.lower(): (f.name, _type_name(f.dataType)) for f in df.schema.fields}
    wanted = {k.lower(): (k, v.lower()) for k, v in declared.items()}
    rows = []
    for key in [*wanted, *[k for k in actual if k not in wanted]]:
        d = wanted.get(key)
        a = actual.get(key)
        if d and a:
            status = "match" if d[1] == a[1] else "type_mismatch"
        elif d:
            status = "missing"
        else:
            status = "extra"
        rows.append(((d or a)[0], d[1] if d else None, a[1] if a else None, status))
    result = spark.createDataFrame(
        rows, "column_name string, declared_type string, actual_type string, status string")
    bad = [r for r in rows if r[3] != "match"]
    if enforced and bad:
        raise ContractError(f"contract not met: {bad}")
    return result


def source_freshness(df: DataFrame, loaded_at: str, as_of: dt.datetime | str,
                     source_name: str, warn_after_hours: float = 12,
                     error_after_hours: float | None = None) -> DataFrame:
    """Age of the newest loaded row against warning (and optional error) limits.

    ``loaded_at`` is a UTC timestamp without time zone; the age is in whole seconds,
    rounded down.
    """
    as_of_text = as_of.isoformat(sep=" ") if isinstance(as_of, dt.datetime) else as_of
    as_of_col = F.lit(as_of_text).cast("timestamp_ntz")
    newest = df.agg(F.max(loaded_at).alias("max_loaded_at"))
    micros = F.timestamp_diff("MICROSECOND", F.col("max_loaded_at"), as_of_col)
    age = F.floor(micros / F.lit(1_000_000)).cast("bigint")
    status = F.when(F.col("age_seconds") > F.lit(int(warn_after_hours * 3600)), "warn")
    if error_after_hours is not None:
        status = (F.when(F.col("age_seconds") > F.lit(int(error_after_hours * 3600)), "error")
                  .when(F.col("age_seconds") > F.lit(int(warn_after_hours * 3600)), "warn"))
    return (newest.select(F.lit(source_name).alias("source_name"), "max_loaded_at",
                          age.alias("age_seconds"))
            .withColumn("status", status.otherwise("pass")))
