"""Scalar functions registered for SQL, and their DataFrame counterparts.

Both are SQL-bodied temporary functions: Spark inlines them into the plan, so they run
inside whole-stage codegen with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Message returned for a null input by string_reverse_nulls.
NULL_MESSAGE = "string was null"

FUNCTION_DDL = {
    "area_of_circle": (
        "CREATE OR REPLACE TEMPORARY FUNCTION area_of_circle(radius DOUBLE) "
        "RETURNS DOUBLE RETURN pi() * radius * radius"),
    "string_reverse_nulls": (
        "CREATE OR REPLACE TEMPORARY FUNCTION string_reverse_nulls(s STRING) "
        f"RETURNS STRING RETURN CASE WHEN s IS NULL THEN '{NULL_MESSAGE}' END"),
}


def register_functions(spark: SparkSession) -> list[str]:
    """Register the warehouse's scalar functions in the session; returns their names."""
    for ddl in FUNCTION_DDL.values():
        spark.sql(ddl)
    return list(FUNCTION_DDL)


def area_of_circle(radius: str | Column) -> Column:
    r = (F.col(radius) if isinstance(radius, str) else radius).cast("double")
    return F.pi() * r * r


def string_reverse_nulls(s: str | Column) -> Column:
    """Reverses nullness, not text: null gives a fixed message, anything else null."""
    c = F.col(s) if isinstance(s, str) else s
    return F.when(c.isNull(), F.lit(NULL_MESSAGE))
