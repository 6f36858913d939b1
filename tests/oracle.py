"""Compare a Spark result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame


def duckdb_over(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every parquet table of ``source_dir`` as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(source_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, Decimal):
        return ("n", value.normalize() if value != 0 else Decimal(0))
    if isinstance(value, float):
        if math.isnan(value):
            return ("f", "nan")
        return ("f", float(f"{value:.10g}"))
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, int):
        return ("n", Decimal(value))
    if isinstance(value, dt.datetime):
        return ("t", value.replace(tzinfo=None))
    return ("v", value)


def rows_of(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_rows: list[tuple], sql_rows: list[tuple], what: str = "") -> None:
    """Equal as multisets after normalising numbers (exact decimals, 10 significant digits for doubles)."""
    left = Counter(tuple(_norm(v) for v in r) for r in spark_rows)
    right = Counter(tuple(_norm(v) for v in r) for r in sql_rows)
    if left != right:
        only_left = list((left - right).elements())[:5]
        only_right = list((right - left).elements())[:5]
        raise AssertionError(
            f"{what}: {sum(left.values())} spark rows vs {sum(right.values())} sql rows; "
            f"spark only {only_left}; sql only {only_right}")


def compare(df: DataFrame, sql: str, source_dir: str, what: str = "") -> int:
    con = duckdb_over(source_dir)
    sql_rows = con.execute(sql).fetchall()
    spark_rows = rows_of(df)
    assert_same_rows(spark_rows, sql_rows, what)
    return len(spark_rows)
