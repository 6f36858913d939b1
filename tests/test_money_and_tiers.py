"""Money chain rounding and customer tiers on small rows built here."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from martforge.functions.columns import cents_to_dollars, money, surrogate_key
from martforge.operators import marts, reports

LINE_SCHEMA = ("extended_price decimal(12,2), quantity decimal(12,2), "
               "discount_percentage decimal(12,2), tax_rate decimal(12,2)")


def r3(x: Decimal | None) -> Decimal | None:
    return None if x is None else x.quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)


def expected_chain(e, q, d, t):
    """The money chain computed with Python decimals, rounding half away from zero."""
    base = None if q is None or e is None or q == 0 else r3(e / q)
    disc_price = None if base is None or d is None else r3(base * (1 - d))
    discounted = None if e is None or d is None else r3(e * (1 - d))
    discount = None if e is None or d is None else r3(-e * d)
    tax = None if discount is None or t is None else r3((e + discount) * t)
    net = None if tax is None else r3(e + discount + tax)
    return base, disc_price, discounted, discount, tax, net


def test_money_chain_matches_decimal_brute_force(spark):
    rng = random.Random(7)
    rows = [
        (Decimal("1.00"), Decimal("16.00"), Decimal("0.05"), Decimal("0.08")),   # 0.0625 tie
        (Decimal("-1.00"), Decimal("16.00"), Decimal("0.05"), Decimal("0.08")),  # negative tie
        (Decimal("10.05"), Decimal("1.00"), Decimal("0.05"), Decimal("0.00")),   # -0.5025
        (Decimal("100.00"), Decimal("0.00"), Decimal("0.10"), Decimal("0.02")),  # zero quantity
        (Decimal("100.00"), Decimal("3.00"), None, Decimal("0.02")),             # null discount
        (Decimal("100.00"), None, Decimal("0.04"), None),                        # null quantity, tax
    ]
    for _ in range(300):
        rows.append((Decimal(rng.randint(1, 10_000_000)) / 100, Decimal(rng.randint(1, 5000)) / 100,
                     Decimal(rng.randint(0, 10)) / 100, Decimal(rng.randint(0, 8)) / 100))
    df = marts.price_lines(spark.createDataFrame(rows, LINE_SCHEMA))
    got = df.select("extended_price", "quantity", "discount_percentage", "tax_rate", "base_price",
                    "discounted_price", "discounted_item_sales_amount", "item_discount_amount",
                    "item_tax_amount", "net_item_sales_amount").collect()
    assert len(got) == len(rows)
    for r in got:
        assert tuple(r[4:]) == expected_chain(*r[:4]), r
    assert dict(df.dtypes)["base_price"] == "decimal(16,3)"
    assert dict(df.dtypes)["gross_item_sales_amount"] == "decimal(12,2)"


def test_money_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("0.0625"),), (Decimal("-0.0625"),), (Decimal("2.0004"),)],
                               "x decimal(10,4)")
    assert [r[0] for r in df.select(money("x")).collect()] == [
        Decimal("0.063"), Decimal("-0.063"), Decimal("2.000")]


def test_cents_to_dollars_precision(spark):
    df = spark.createDataFrame([(12345,), (-250,), (None,), (50,)], "c bigint")
    got = df.select(cents_to_dollars("c").alias("d2"), cents_to_dollars("c", 0).alias("d0")).collect()
    assert [(r.d2, r.d0) for r in got] == [
        (Decimal("123.45"), Decimal("123")), (Decimal("-2.50"), Decimal("-3")),
        (None, None), (Decimal("0.50"), Decimal("1"))]


def test_surrogate_key_treats_null_as_empty(spark):
    df = spark.createDataFrame([(1, 2), (1, None)], "a bigint, b int")
    got = [r[0] for r in df.select(surrogate_key("a", "b")).collect()]
    import hashlib
    assert got == [hashlib.md5(b"1-2").hexdigest(), hashlib.md5(b"1-").hexdigest()]


def test_customer_tiers_and_gaps(spark):
    totals = {  # key: (order total, tier) at and just beyond each limit
        70: ("200000.00", "tier1"), 71: ("-5.00", "tier1"), 74: ("200000.01", "tier4"), 75: ("999999.00", "tier4"),
        72: ("999999.50", None), 76: ("1000000.00", "tier3"), 77: ("1999999.00", "tier3"),
        73: ("2000000.00", None), 78: ("2000000.01", "tier2")}
    customers = spark.createDataFrame([(key,) for key in [*totals, 70, 90]], "customer_key bigint")
    rows = [(order, key, Decimal(total)) for order, (key, (total, _)) in enumerate(totals.items())]
    orders = spark.createDataFrame(
        [*rows, rows[0], (50, 99, Decimal("1"))],  # a copy that counts once; an order of an unknown customer
        "order_key bigint, customer_key bigint, total_price decimal(12,2)")
    got = {r.customer_key: (r.lifetime_value, r.tier_name)
           for r in reports.customer_tier(customers, orders).collect()}
    assert got == {key: (Decimal(total), tier) for key, (total, tier) in totals.items()}


def test_order_fact_totals_agree_with_lines(spark):
    orders = spark.createDataFrame(
        [(1, 10, "F"), (1, 10, "F"), (2, 11, "O"), (3, 12, "F")],
        "order_key bigint, customer_key bigint, status_code string").withColumns({
            "order_date": F.lit("2024-01-05").cast("date"), "priority_code": F.lit("1-URGENT"),
            "clerk_name": F.lit("Clerk#1"), "ship_priority": F.lit(0)})
    lines = spark.createDataFrame([
        (1, Decimal("10.00"), Decimal("2.00"), Decimal("0.05"), Decimal("0.01"), "returned"),
        (1, Decimal("10.00"), Decimal("2.00"), Decimal("0.05"), Decimal("0.01"), "returned"),
        (2, Decimal("7.77"), Decimal("3.00"), None, Decimal("0.01"), "accepted"),
        (9, Decimal("5.00"), Decimal("1.00"), Decimal("0.00"), Decimal("0.00"), "unknown"),
    ], "order_key bigint, extended_price decimal(12,2), quantity decimal(12,2), "
       "discount_percentage decimal(12,2), tax_rate decimal(12,2), return_flag string")
    fact = {r.order_key: r for r in marts.fct_orders(orders, lines).collect()}
    assert set(fact) == {1, 2}                      # no lines for 3; no order for 9
    assert fact[1].return_count == 2 and fact[1].gross_item_sales_amount == Decimal("20.000")
    assert fact[2].net_item_sales_amount is None    # a sum of nulls only is null
    assert fact[2].return_count == 0
