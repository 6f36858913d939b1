"""The model graph of the warehouse over one source folder.

``Warehouse`` resolves each model from the ones it depends on, lazily, so composed
models form one logical plan that Catalyst optimises end to end (unused columns, such
as an MD5 key no report reads, are pruned away). ``publish`` writes a model to the
catalog and swaps the lazy plan for the written table, so later models read the
table instead of recomputing it, and the lineage stays short.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from martforge.operators import marts, reports, staging
from martforge.sources.raw import Sources
from martforge.sources.catalog import Tables


class Warehouse:
    """Models of one source folder, built on demand and optionally written to a table store."""

    def __init__(self, spark: SparkSession, source_dir: str, store: Tables | None = None,
                 sources: Sources | None = None):
        self.spark = spark
        self.sources = sources or Sources(spark, source_dir)
        self._store = store
        self._models: dict[str, DataFrame] = {}
        s = self.sources
        self._builders: dict[str, Callable[[], DataFrame]] = {
            "stg_customers": lambda: staging.stg_customers(s["src_customers"]),
            "stg_orders": lambda: staging.stg_orders(s["src_orders"]),
            "stg_orders_loaded": lambda: staging.stg_orders(s["src_orders"], with_load_time=True),
            "stg_line_items": lambda: staging.stg_line_items(s["src_lineitems"]),
            "stg_parts": lambda: staging.stg_parts(s["src_parts"]),
            "stg_suppliers": lambda: staging.stg_suppliers(s["src_suppliers"]),
            "stg_part_suppliers": lambda: staging.stg_part_suppliers(s["src_partsupp"]),
            "stg_nations": lambda: staging.stg_nations(s["src_nations"]),
            "stg_regions": lambda: staging.stg_regions(s["src_regions"]),
            "order_items": lambda: marts.order_items(self["stg_orders"], self["stg_line_items"]),
            "part_suppliers": lambda: marts.part_suppliers(
                self["stg_parts"], self["stg_part_suppliers"], self["stg_suppliers"]),
            "dim_customers": lambda: marts.dim_customers(
                self["stg_customers"], self["stg_nations"], self["stg_regions"]),
            "dim_suppliers": lambda: marts.dim_suppliers(
                self["stg_suppliers"], self["stg_nations"], self["stg_regions"]),
            "dim_parts": lambda: marts.dim_parts(self["stg_parts"]),
            "fct_order_items": lambda: marts.fct_order_items(
                self["order_items"], self["part_suppliers"]),
            "fct_orders": lambda: marts.fct_orders(self["stg_orders"], self["stg_line_items"]),
            "monthly_gross_revenue": lambda: reports.monthly_gross_revenue(
                self["fct_order_items"]),
            "monthly_revenue_growth": lambda: reports.monthly_revenue_growth(self["monthly_gross_revenue"]),
            "gross_revenue": lambda: reports.gross_revenue(self["fct_order_items"]),
            "ship_modes_static_pivot": lambda: reports.ship_modes_static_pivot(self["fct_order_items"]),
            "revenue_by_market_segment": lambda: reports.revenue_by_market_segment(self["fct_orders"], self["dim_customers"]),
            "customer_orders": lambda: reports.customer_orders(self["fct_orders"], self["dim_customers"]),
            "agg_suppliers": lambda: reports.agg_suppliers(self["dim_suppliers"]),
            "customer_tier": lambda: reports.customer_tier(
                self["stg_customers"], self["stg_orders"]),
        }

    @property
    def store(self) -> Tables:
        if self._store is None:
            self._store = Tables(self.spark)
        return self._store

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._models:
            self._models[name] = self._builders[name]()
        return self._models[name]

    def restricted(self, order_condition: Column) -> Warehouse:
        """The same models over the orders that satisfy ``order_condition`` only.

        Copies of an order are identical, so filtering staged orders before they are
        deduplicated gives the same rows as filtering the built models afterwards -- but
        the predicate now reaches the orders' parquet scan instead of stopping above the
        deduplicating aggregate.
        """
        view = Warehouse(self.spark, self.sources.source_dir, self._store, self.sources)
        view._models["stg_orders"] = self["stg_orders"].filter(order_condition)
        return view

    def show(self, name: str) -> DataFrame:
        """Publish a model as a view of the session, so that SQL can read it by name."""
        self[name].createOrReplaceTempView(name)
        return self[name]

    def publish(self, name: str, df: DataFrame | None = None,
                sort_by: list[str] | None = None) -> DataFrame:
        """Write a model (or ``df`` under its name) to the catalog, replacing its table, and use the written table."""
        if name == "fct_order_items" and df is None and sort_by and name not in self._models:
            df, sort_by = marts.fct_order_items(self["order_items"], self["part_suppliers"], sort_by), None
        written = self.store.write(name, self[name] if df is None else df, sort_by=sort_by)
        self._models[name] = written
        return written
