"""Column helpers shared by the models: keys, money rounding and row filters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Decimal type every money step rounds to: three places, half away from zero.
MONEY_TYPE = "decimal(16,3)"

# The four standard accounting amounts of an order item, in output order.
STANDARD_ACCOUNT_FIELDS = (
    "gross_item_sales_amount",
    "item_discount_amount",
    "item_tax_amount",
    "net_item_sales_amount",
)


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols: str | Column, nulls_as_empty: bool = True) -> Column:
    """Lower-case hex MD5 of the values as text joined by ``-``.

    A null part counts as empty text, so ``(1, null)`` hashes ``"1-"``. With
    ``nulls_as_empty=False`` null parts are skipped instead.
    """
    parts = [_as_col(c).cast("string") for c in cols]
    if nulls_as_empty:
        parts = [F.coalesce(p, F.lit("")) for p in parts]
    return F.md5(F.concat_ws("-", *parts))


def money(c: str | Column) -> Column:
    """Round an exact decimal to three places, half away from zero."""
    return _as_col(c).cast(MONEY_TYPE)


def cents_to_dollars(c: str | Column, precision: int = 2) -> Column:
    """Integer cents to dollars as an exact decimal rounded to ``precision`` places."""
    return (_as_col(c).cast("decimal(38,0)") / F.lit(100)).cast(f"decimal(16,{precision})")


def standard_account_fields(df: DataFrame) -> DataFrame:
    """Keep only the four standard accounting amounts of each order item."""
    return df.select(*STANDARD_ACCOUNT_FIELDS)


def filter_start_date(df: DataFrame, start_date: str | dt.date = "1999-01-01",
                      date_col: str = "order_date") -> DataFrame:
    """Rows whose ``date_col`` is on or after ``start_date``."""
    return df.filter(F.col(date_col) >= F.lit(start_date).cast("date"))


def limit_recent(df: DataFrame, date_col: str, as_of: str | dt.date,
                 lookback_days: int = 7, enabled: bool = True) -> DataFrame:
    """Development-run filter: rows of the last ``lookback_days`` days before ``as_of``.

    When ``enabled`` is false every row passes, as in a production run.
    """
    if not enabled:
        return df
    since = F.date_sub(F.lit(as_of).cast("date"), lookback_days)
    return df.filter(F.col(date_col) >= since)
