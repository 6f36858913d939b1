"""Declared metrics over the order fact, sliced by dimensions, entities and time grains.

A ``SemanticModel`` names the measures of a fact table, its dimensions, its time
dimension and the foreign entities it can follow. ``query_metrics`` turns a request
(metrics, group-by names, an optional filter) into one DataFrame plan: a left join to
each entity that is needed (orders with no match keep null attributes), one grouped
aggregate, and ratio metrics divided after aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIME_GRAINS = ("day", "week", "month", "quarter", "year")
SUM3 = "decimal(38,3)"


@dataclass(frozen=True)
class Measure:
    """An aggregate of the fact; ``additive`` if sums of its partial results give the whole."""

    name: str
    agg: Callable[[], Column]
    additive: bool = True


@dataclass(frozen=True)
class Metric:
    """A simple metric aggregates one measure; a ratio divides two, after aggregation."""

    name: str
    measure: str | None = None
    numerator: str | None = None
    denominator: str | None = None

    @property
    def is_ratio(self) -> bool:
        return self.numerator is not None


@dataclass
class Entity:
    """A foreign entity: the key joining it and the attributes it offers."""

    name: str
    key: str
    table: DataFrame
    attributes: Sequence[str]


@dataclass
class SemanticModel:
    fact: DataFrame
    measures: dict[str, Measure]
    metrics: dict[str, Metric]
    dimensions: Sequence[str]
    time_dimension: str
    entities: dict[str, Entity] = field(default_factory=dict)


def order_measures() -> dict[str, Measure]:
    """Measures of the order fact. Sums are exact decimals; counts are bigint."""
    def total(col: str, cast: str | None = None) -> Callable[[], Column]:
        return lambda: F.sum(col).cast(cast) if cast else F.sum(col)

    return {
        "order_count": Measure("order_count", total("order_count", "bigint")),
        "return_count": Measure("return_count", total("return_count", "bigint")),
        "gross_item_sales_amount": Measure("gross_item_sales_amount",
                                           total("gross_item_sales_amount", SUM3)),
        "item_discount_amount": Measure("item_discount_amount",
                                        total("item_discount_amount", SUM3)),
        "item_tax_amount": Measure("item_tax_amount", total("item_tax_amount", SUM3)),
        "revenue": Measure("revenue", total("net_item_sales_amount", SUM3)),
        "count_order": Measure("count_order", lambda: F.count("order_key")),
        "unique_customers": Measure("unique_customers",
                                    lambda: F.count_distinct("customer_key"), additive=False),
    }


def order_metrics() -> dict[str, Metric]:
    simple = {name: Metric(name, measure=name) for name in order_measures()}
    simple["avg_order_value"] = Metric("avg_order_value", numerator="revenue",
                                       denominator="count_order")
    return simple


CUSTOMER_ATTRIBUTES = ("name", "address", "nation", "region", "phone_number", "market_segment")


def orders_model(fct_orders: DataFrame, dim_customers: DataFrame) -> SemanticModel:
    """The order semantic model: order fact with the customer entity."""
    return SemanticModel(
        fact=fct_orders,
        measures=order_measures(),
        metrics=order_metrics(),
        dimensions=("status_code", "priority_code", "clerk_name", "ship_priority", "order_date"),
        time_dimension="order_date",
        entities={"customer": Entity("customer", "customer_key", dim_customers,
                                     CUSTOMER_ATTRIBUTES)},
    )


def time_bucket(col: str, grain: str) -> Column:
    """First day of the period holding ``col``; weeks start on Monday (ISO weeks)."""
    if grain not in TIME_GRAINS:
        raise ValueError(f"unknown time grain {grain!r}; use one of {TIME_GRAINS}")
    if grain == "day":
        return F.col(col).cast("date")
    return F.date_trunc(grain, F.col(col)).cast("date")


def query_metrics(model: SemanticModel, metrics: Sequence[str], group_by: Sequence[str] = (),
                  where: Column | None = None) -> DataFrame:
    """Aggregate ``metrics`` grouped by dimension names.

    Group-by names are a fact dimension (``status_code``), an entity attribute
    (``customer__region``) or a time grain (``metric_time__week``).

    Additive measures are summed per entity key before its attributes are joined, so an
    entity with a great share of the facts is combined before any shuffle.
    """
    fact = model.fact if where is None else model.fact.filter(where)
    keys: list[Column] = []
    own: list[str] = []
    times: list[Column] = []
    needed: dict[str, list[str]] = {}
    for g in group_by:
        if g.startswith("metric_time__"):
            own.append(g)
            times.append(time_bucket(model.time_dimension, g.split("__", 1)[1]).alias(g))
            keys.append(F.col(g))
        elif "__" in g:
            entity, attr = g.split("__", 1)
            ent = model.entities[entity]
            if attr not in ent.attributes:
                raise ValueError(f"{entity} has no attribute {attr!r}")
            needed.setdefault(entity, []).append(attr)
            keys.append(F.col(f"_{entity}_{attr}").alias(g))
        elif g in model.dimensions:
            own.append(g)
            keys.append(F.col(g))
        else:
            raise ValueError(f"unknown dimension {g!r}")
    wanted = [model.metrics[m] for m in metrics]
    measure_names: list[str] = []
    for m in wanted:
        for name in ([m.numerator, m.denominator] if m.is_ratio else [m.measure]):
            if name not in measure_names:
                measure_names.append(name)
    aggs = [model.measures[n].agg().alias(f"_m_{n}") for n in measure_names]
    if needed and all(model.measures[n].additive for n in measure_names):
        joined = fact.select("*", *times).groupBy(*{model.entities[e].key: None for e in needed}, *own).agg(*aggs)
        aggs = [F.sum(f"_m_{n}").cast(joined.schema[f"_m_{n}"].dataType).alias(f"_m_{n}") for n in measure_names]
    else:
        joined = fact.select("*", *times)
    for entity, attrs in needed.items():
        ent = model.entities[entity]
        side = ent.table.select(F.col(ent.key).alias(f"_{entity}_key"),
                                *[F.col(a).alias(f"_{entity}_{a}") for a in attrs])
        joined = joined.join(side, F.col(ent.key) == F.col(f"_{entity}_key"), "left")
    grouped = joined.groupBy(*keys).agg(*aggs) if keys else joined.agg(*aggs)

    out = [F.col(f"`{g}`") for g in group_by]
    for m in wanted:
        if m.is_ratio:
            num = F.col(f"_m_{m.numerator}").cast("double")
            den = F.col(f"_m_{m.denominator}").cast("double")
            out.append(F.when(den != 0, num / den).alias(m.name))
        else:
            out.append(F.col(f"_m_{m.measure}").alias(m.name))
    return grouped.select(*out)
