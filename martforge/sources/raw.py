"""Raw source tables with declared column types.

Each raw table is read from ``<source_dir>/<name>.parquet`` and projected onto its
declared schema: every declared column is cast to its declared type, and a column the
delivery lacks is filled with a typed null, so downstream code always sees the same
schema. Casting to the type already stored is free; Catalyst drops it and still prunes
columns and pushes filters into the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MONEY = "decimal(12,2)"

# Declared schemas of the raw tables, column name -> Spark SQL type, in table order.
DECLARED: dict[str, dict[str, str]] = {
    "src_orders": {
        "o_orderkey": "bigint",
        "o_custkey": "bigint",
        "o_orderstatus": "string",
        "o_totalprice": MONEY,
        "o_orderdate": "date",
        "o_ordertime": "timestamp_ntz",
        "o_orderpriority": "string",
        "o_clerk": "string",
        "o_shippriority": "int",
        "o_comment": "string",
        "_loaded_at": "timestamp_ntz",
    },
    "src_lineitems": {
        "l_orderkey": "bigint",
        "l_partkey": "bigint",
        "l_suppkey": "bigint",
        "l_linenumber": "int",
        "l_quantity": MONEY,
        "l_extendedprice": MONEY,
        "l_discount": MONEY,
        "l_tax": MONEY,
        "l_returnflag": "string",
        "l_linestatus": "string",
        "l_shipdate": "date",
        "l_commitdate": "date",
        "l_receiptdate": "date",
        "l_shipinstruct": "string",
        "l_shipmode": "string",
        "l_comment": "string",
    },
    "src_customers": {
        "c_custkey": "bigint",
        "c_name": "string",
        "c_address": "string",
        "c_nationkey": "int",
        "c_phone": "string",
        "c_acctbal": MONEY,
        "c_mktsegment": "string",
        "c_comment": "string",
    },
    "src_parts": {
        "p_partkey": "bigint",
        "p_name": "string",
        "p_mfgr": "string",
        "p_brand": "string",
        "p_type": "string",
        "p_size": "int",
        "p_container": "string",
        "p_retailprice": MONEY,
        "p_comment": "string",
    },
    "src_suppliers": {
        "s_suppkey": "bigint",
        "s_name": "string",
        "s_address": "string",
        "s_nationkey": "int",
        "s_phone": "string",
        "s_acctbal": MONEY,
        "s_comment": "string",
    },
    "src_partsupp": {
        "ps_partkey": "bigint",
        "ps_suppkey": "bigint",
        "ps_availqty": "int",
        "ps_supplycost": MONEY,
        "ps_comment": "string",
    },
    "src_nations": {
        "n_nationkey": "int",
        "n_name": "string",
        "n_regionkey": "int",
        "n_comment": "string",
    },
    "src_regions": {
        "r_regionkey": "int",
        "r_name": "string",
        "r_comment": "string",
    },
    "order_changes": {
        "order_id": "bigint",
        "customer_id": "bigint",
        "status": "string",
        "order_date": "date",
        "modified_at": "timestamp_ntz",
        "platform": "string",
        "ingested_at": "timestamp_ntz",
    },
    "trading_bars": {
        name: "string"
        for name in (
            "isin", "market_segment", "underlying_symbol", "underlying_isin", "currency",
            "security_type", "maturity_date", "strike_price", "put_or_call", "mleg",
            "contract_generation_number", "security_id", "trade_date", "trade_time",
            "start_price", "max_price", "min_price", "end_price", "number_of_contracts",
            "number_of_trades", "source_file",
        )
    },
    "contract_rates": {
        "effective_date": "string",
        "rate": "string",
    },
}


def ddl(table: str) -> str:
    """The declared schema of a raw table as a DDL string, usable by readers and streams."""
    return ", ".join(f"`{c}` {t}" for c, t in DECLARED[table].items())


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def conform(df: DataFrame, table: str) -> DataFrame:
    """Project a delivered frame onto the declared schema of ``table``.

    Present columns are cast to their declared type; absent ones become typed nulls.
    Extra delivered columns are not carried.
    """
    present = {c.lower(): c for c in df.columns}
    cols: list[Column] = []
    for name, sql_type in DECLARED[table].items():
        if name.lower() in present:
            cols.append(F.col(f"`{present[name.lower()]}`").cast(sql_type).alias(name))
        else:
            cols.append(F.lit(None).cast(sql_type).alias(name))
    return df.select(*cols)


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one raw table from ``source_dir`` under its declared schema."""
    return conform(spark.read.parquet(table_path(source_dir, table)), table)


class Sources:
    """Lazy access to the raw tables of one source folder, each read at most once per plan."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._cache: dict[str, DataFrame] = {}

    def replaced(self, **tables: DataFrame) -> Sources:
        """The same sources with some tables replaced, such as by their accepted rows."""
        other = Sources(self.spark, self.source_dir)
        other._cache = self._cache | tables
        return other

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._cache:
            self._cache[table] = read_source(self.spark, self.source_dir, table)
        return self._cache[table]
