"""Tables of the warehouse in Spark's catalog.

Every write puts its files into a new folder; then one catalog statement points the table,
or a partition of it, at that folder. Readers therefore see the old rows or the new ones,
a job that dies before the statement changes nothing, and a plan may read the table it
replaces. Files of earlier writes stay where they are until storage rules clear them.

Three kinds of tables are written:

* whole tables (dimensions, facts, reports), replaced by each build;
* tables partitioned by day or month, whose batches replace the partitions they cover;
* change tables, to which each run adds its rows as a partition of its own. A view gives
  the newest row of every key, so a run writes what changed and not the table.

The catalog of the session keeps the tables: a metastore makes them last beyond it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.session import warehouse_root

#: Partition columns of a change table: the number of the run, and how far it had read its source.
RUN, MARK = "_run", "_mark"
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _literal(value) -> str:
    if value is None:
        return "null"
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Tables:
    """The tables of one database, whose files lie under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or warehouse_root(spark)).rstrip("/")
        self.database = f"martforge_{hashlib.md5(self.root.encode()).hexdigest()[:12]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")

    def full_name(self, name: str) -> str:
        return f"{self.database}.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.full_name(name))

    def read(self, name: str) -> DataFrame:
        """A table or view as it is now; later writes don't change the result."""
        return self.spark.table(self.full_name(name))

    def _write_files(self, name: str, df: DataFrame, partition_by: str | None = None) -> str:
        folder = f"{self.root}/{name}/{uuid.uuid4().hex}"
        # Hashed keys are hexadecimal text, which zstd halves and Spark's default codec leaves as it is.
        writer = df.write.option("compression", "zstd")
        (writer.partitionBy(partition_by) if partition_by else writer).parquet(folder)
        return folder

    def _create(self, name: str, schema: T.StructType, partition_by: list[str], folder: str | None = None) -> None:
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        parts = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        place = folder or f"{self.root}/{name}"
        self.spark.sql(f"CREATE TABLE {self.full_name(name)} ({fields}) USING parquet {parts} LOCATION '{place}'")

    # -- whole tables ------------------------------------------------------------------------
    def write(self, name: str, df: DataFrame, sort_by: list[str] | None = None) -> DataFrame:
        """Replace a whole table; returns the written table.

        With ``sort_by`` the rows are split by range and sorted within files, so a filter on
        those columns skips files and row groups by their statistics.
        """
        if sort_by:
            df = df.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
        return self._point(name, df.schema, self._write_files(name, df))

    def _point(self, name: str, schema: T.StructType, folder: str) -> DataFrame:
        """Make a table show the files of ``folder``."""
        if self.exists(name):
            if self.read(name).schema.simpleString() == schema.simpleString():
                self.spark.sql(f"ALTER TABLE {self.full_name(name)} SET LOCATION '{folder}'")
                return self.read(name)
            self.spark.sql(f"DROP TABLE {self.full_name(name)}")
        self._create(name, schema, [], folder)
        return self.read(name)

    def write_split(self, df: DataFrame, column: str, matching: str, others: str) -> tuple[DataFrame, DataFrame]:
        """Write the rows where the boolean ``column`` is true to one table and the others to another, in one pass."""
        folder = self._write_files(matching, df, partition_by=column)
        schema = T.StructType([f for f in df.schema if f.name != column])
        return (self._point(matching, schema, f"{folder}/{column}=true"), self._point(others, schema, f"{folder}/{column}=false"))

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to a table; the first call creates it."""
        if self.exists(name):
            df.select(self.read(name).columns).write.insertInto(self.full_name(name))
        else:
            self.write(name, df)

    # -- tables in day or month partitions -------------------------------------------------------
    def partitions(self, name: str) -> list[dict[str, str | None]]:
        """The values of the partition columns of every partition, as text."""
        found = self.spark.sql(f"SHOW PARTITIONS {self.full_name(name)}").collect()
        split = [dict(part.split("=", 1) for part in row[0].split("/")) for row in found]
        return [{column: None if text == NO_VALUE else unquote(text) for column, text in part.items()} for part in split]

    def write_partitions(self, name: str, df: DataFrame, column: str, replaced) -> None:
        """Replace partitions by the rows of ``df``; those that ``replaced(value)`` names and that get no rows go.

        Values are compared as text. Each partition is replaced at once, and a run that is
        repeated after a stop replaces them all again.
        """
        folder = self._write_files(name, df, partition_by=column)
        if not self.exists(name):
            ordered = T.StructType([f for f in df.schema if f.name != column] + [df.schema[column]])
            self._create(name, ordered, [column])
        schema = T.StructType([f for f in df.schema if f.name != column] + [T.StructField(column, T.StringType())])
        files = self.spark.read.schema(schema).parquet(folder)
        written = {row[0] for row in files.select(column).distinct().collect()}
        table = f"ALTER TABLE {self.full_name(name)}"
        known = {part[column] for part in self.partitions(name)}
        for value in written:
            spec = f"PARTITION ({column}={_literal(value)})"
            place = f"LOCATION '{folder}/{column}={NO_VALUE if value is None else value}'"
            self.spark.sql(f"{table} {spec} SET {place}" if value in known else f"{table} ADD {spec} {place}")
        for value in known - written:
            if replaced(value):
                self.spark.sql(f"{table} DROP PARTITION ({column}={_literal(value)})")

    def write_window(self, name: str, df: DataFrame, column: str, start: dt.date, end: dt.date) -> None:
        """Replace every day partition with ``start <= day < end``; days without rows become empty."""
        days = df.where((F.col(column) >= F.lit(start)) & (F.col(column) < F.lit(end)))
        self.write_partitions(name, days, column, lambda day: day is not None and start.isoformat() <= day < end.isoformat())

    # -- change tables ----------------------------------------------------------------------------
    @staticmethod
    def changes_of(name: str) -> str:
        """The table that holds the runs behind a view."""
        return f"{name}_changes"

    def runs(self, name: str) -> list[tuple[int, str | None]]:
        """Number and mark of every run of a change table, in order."""
        table = self.changes_of(name)
        return sorted((int(part[RUN]), part[MARK]) for part in self.partitions(table)) if self.exists(table) else []

    def add_run(self, name: str, df: DataFrame, keys: list[str], mark_col: str | None = None, newest: list[str] | None = None) -> int | None:
        """Add the rows of one run to a change table and return the run's number; None if there are none.

        The run counts from the statement that adds its partition on, together with its mark,
        the greatest ``mark_col`` of its rows. The view ``name`` shows the row of the latest run
        for each of ``keys``, or the greatest by the columns ``newest``, if given. It has
        the columns of ``df``: new ones are null in earlier runs, missing ones are hidden.
        """
        table = self.changes_of(name)
        shown = [f for f in df.schema if f.name != MARK]
        folder = self._write_files(table, df)
        if not self.exists(table):
            self._create(table, T.StructType([*shown, T.StructField(RUN, T.IntegerType()), T.StructField(MARK, T.StringType())]), [RUN, MARK])
        else:
            self._follow(name, T.StructType(shown))
        self._show_newest(name, shown, keys, newest)
        mark = self.spark.read.parquet(folder).agg(F.count("*"), F.max(mark_col or keys[0]).cast("string")).first()
        if not mark[0]:
            return None
        run = max((number for number, _ in self.runs(name)), default=0) + 1
        self.spark.sql(f"ALTER TABLE {self.full_name(table)} ADD PARTITION ({RUN}={run}, {MARK}={_literal(mark[1] if mark_col else None)}) "
                       f"LOCATION '{folder}'")
        return run

    def _follow(self, name: str, schema: T.StructType) -> None:
        """Give a change table the columns of ``schema``. If a type changed, its rows are written anew."""
        table = self.changes_of(name)
        have = {f.name: f.dataType for f in self.read(table).schema}
        if any(f.name in have and have[f.name] != f.dataType for f in schema):
            rows, runs = self.read(name), self.runs(name)
            kept = rows.select(*(F.col(f.name).cast(f.dataType) for f in schema if f.name in rows.columns))
            folder = self._write_files(table, kept)
            self.spark.sql(f"DROP VIEW {self.full_name(name)}")
            self.spark.sql(f"DROP TABLE {self.full_name(table)}")
            self._create(table, T.StructType([*schema, T.StructField(RUN, T.IntegerType()), T.StructField(MARK, T.StringType())]), [RUN, MARK])
            self.spark.sql(f"ALTER TABLE {self.full_name(table)} ADD PARTITION ({RUN}={runs[-1][0]}, {MARK}={_literal(runs[-1][1])}) "
                           f"LOCATION '{folder}'")
        elif new := [f"`{f.name}` {f.dataType.simpleString()}" for f in schema if f.name not in have]:
            self.spark.sql(f"ALTER TABLE {self.full_name(table)} ADD COLUMNS ({', '.join(new)})")

    def _show_newest(self, name: str, fields: list[T.StructField], keys: list[str], newest: list[str] | None) -> None:
        if self.exists(name) and [(f.name, f.dataType) for f in self.read(name).schema] == [(f.name, f.dataType) for f in fields]:
            return
        shown = [f.name for f in fields]
        rest = [c for c in shown if c not in keys] or keys[:1]
        best = [*(newest or []), *(c for c in rest if c not in (newest or []))]
        packed = f"struct({', '.join(f'`{c}`' for c in best)})"
        pick = f"max({packed})" if newest else f"max_by({packed}, {RUN})"
        by = ", ".join(f"`{k}`" for k in keys)
        columns = ", ".join(f"`{c}`" if c in keys else f"row.`{c}`" for c in shown)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.full_name(name)} AS SELECT {columns} FROM "
                       f"(SELECT {by}, {pick} AS row FROM {self.full_name(self.changes_of(name))} GROUP BY {by})")

    def fold(self, name: str) -> None:
        """Write the rows that the view shows as the last run and drop the earlier ones.

        The view shows the same rows at every moment, so a fold that stops midway may be
        repeated or left.
        """
        table, runs = self.changes_of(name), self.runs(name)
        if len(runs) < 2:
            return
        folder = self._write_files(table, self.read(name))
        change = f"ALTER TABLE {self.full_name(table)}"
        specs = [f"PARTITION ({RUN}={run}, {MARK}={_literal(mark)})" for run, mark in runs]
        self.spark.sql(f"{change} {specs[-1]} SET LOCATION '{folder}'")
        for spec in specs[:-1]:
            self.spark.sql(f"{change} DROP {spec}")
