"""Calendar tables: a day spine and a time spine with quarter starts.

Both are generated with ``spark.range`` (one row per day, split over partitions), so
they never pass through the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def day_spine(spark: SparkSession, start: str | dt.date, end: str | dt.date,
              col: str = "date_day") -> DataFrame:
    """One row per day from ``start`` (inclusive) to ``end`` (exclusive)."""
    s, e = _date(start), _date(end)
    n = max((e - s).days, 0)
    return spark.range(n).select(F.date_add(F.lit(s), F.col("id").cast("int")).alias(col))


def all_days(spark: SparkSession, as_of: str | dt.date, start: str | dt.date = "1992-01-01") -> DataFrame:
    """Every day from ``start`` up to one year after ``as_of`` (end exclusive)."""
    a = _date(as_of)
    try:
        end = a.replace(year=a.year + 1)
    except ValueError:
        end = a.replace(year=a.year + 1, day=28)
    return day_spine(spark, start, end)


def time_spine(spark: SparkSession, as_of: str | dt.date, n_days: int = 3650) -> DataFrame:
    """Days from ``as_of - n_days`` to ``as_of`` inclusive, with the calendar quarter start."""
    a = _date(as_of)
    days = day_spine(spark, a - dt.timedelta(days=n_days), a + dt.timedelta(days=1))
    return days.withColumn("almost_fiscal_quarter", F.trunc("date_day", "quarter"))
