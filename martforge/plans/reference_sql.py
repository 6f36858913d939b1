"""Reference SQL (DuckDB dialect) stating what the warehouse jobs return.

Each constant is one self-contained statement over the raw tables registered as views
under their own names (``src_orders``, ``src_lineitems``, ...). Tests run the statement
in DuckDB and compare it with the Spark job of the same name. DuckDB divides decimals
as doubles, so the one division of the money chain (base price) is written with
integer arithmetic on hundredths, rounding half away from zero.
"""

from __future__ import annotations

STAGED = """
stg_orders AS (
  SELECT o_orderkey AS order_key, o_custkey AS customer_key, o_orderstatus AS status_code,
         o_totalprice AS total_price, o_orderdate AS order_date, o_ordertime AS order_time,
         o_orderpriority AS priority_code, o_clerk AS clerk_name,
         o_shippriority AS ship_priority, o_comment AS comment, _loaded_at
  FROM src_orders),
distinct_orders AS (SELECT DISTINCT * FROM stg_orders),
stg_line_items AS (
  SELECT md5(coalesce(CAST(l_orderkey AS VARCHAR), '') || '-' ||
             coalesce(CAST(l_linenumber AS VARCHAR), '')) AS order_item_key,
         l_orderkey AS order_key, l_partkey AS part_key, l_suppkey AS supplier_key,
         l_linenumber AS line_number, l_quantity AS quantity, l_extendedprice AS extended_price,
         l_discount AS discount_percentage, l_tax AS tax_rate,
         CASE WHEN l_returnflag = 'R' THEN 'returned' WHEN l_returnflag = 'A' THEN 'accepted'
              ELSE 'unknown' END AS return_flag,
         NOT (l_returnflag IS NOT DISTINCT FROM 'A') AS is_return,
         CASE WHEN l_linestatus = 'P' THEN 'returned' WHEN l_linestatus = 'F' THEN 'billed'
              WHEN l_linestatus = 'O' THEN 'shipped' END AS status_code,
         l_shipdate AS ship_date, l_commitdate AS commit_date, l_receiptdate AS receipt_date,
         l_shipinstruct AS ship_instructions, l_shipmode AS ship_mode, l_comment AS comment
  FROM src_lineitems),
priced_1 AS (
  SELECT *,
         CASE WHEN quantity = 0 THEN NULL ELSE CAST(
           sign(extended_price) * sign(quantity) *
           ((2000 * abs(CAST(extended_price * 100 AS BIGINT)) + abs(CAST(quantity * 100 AS BIGINT)))
            // (2 * abs(CAST(quantity * 100 AS BIGINT)))) * 0.001 AS DECIMAL(16,3)) END AS base_price,
         extended_price AS gross_item_sales_amount,
         CAST(extended_price * (1 - discount_percentage) AS DECIMAL(16,3)) AS discounted_item_sales_amount,
         CAST(-1 * extended_price * discount_percentage AS DECIMAL(16,3)) AS item_discount_amount
  FROM stg_line_items),
priced_2 AS (
  SELECT *,
         CAST(base_price * (1 - discount_percentage) AS DECIMAL(16,3)) AS discounted_price,
         CAST((extended_price + item_discount_amount) * tax_rate AS DECIMAL(16,3)) AS item_tax_amount
  FROM priced_1),
priced AS (
  SELECT *,
         CAST(extended_price + item_discount_amount + item_tax_amount AS DECIMAL(16,3))
           AS net_item_sales_amount
  FROM priced_2),
order_items AS (
  SELECT p.order_item_key, o.order_key, o.customer_key, p.part_key, p.supplier_key, o.order_date,
         o.status_code AS order_status_code, p.return_flag, p.line_number,
         p.status_code AS order_item_status_code, p.ship_date, p.commit_date, p.receipt_date,
         p.ship_mode, p.extended_price, p.quantity, p.base_price, p.discount_percentage,
         p.discounted_price, p.gross_item_sales_amount, p.discounted_item_sales_amount,
         p.item_discount_amount, p.tax_rate, p.item_tax_amount, p.net_item_sales_amount
  FROM priced p JOIN distinct_orders o ON p.order_key = o.order_key),
stg_customers AS (
  SELECT c_custkey AS customer_key, c_name AS name, c_address AS address,
         c_nationkey AS nation_key, c_phone AS phone_number, c_acctbal AS account_balance,
         c_mktsegment AS market_segment, c_comment AS comment
  FROM src_customers),
stg_parts AS (
  SELECT p_partkey AS part_key, p_name AS name, p_mfgr AS manufacturer, p_brand AS brand,
         p_type AS type, p_size AS size, p_container AS container,
         p_retailprice AS retail_price, p_comment AS comment
  FROM src_parts),
stg_suppliers AS (
  SELECT s_suppkey AS supplier_key, s_name AS supplier_name, s_address AS supplier_address,
         s_nationkey AS nation_key, s_phone AS phone_number, s_acctbal AS account_balance,
         s_comment AS comment
  FROM src_suppliers),
stg_part_suppliers AS (
  SELECT md5(coalesce(CAST(ps_partkey AS VARCHAR), '') || '-' ||
             coalesce(CAST(ps_suppkey AS VARCHAR), '')) AS part_supplier_key,
         ps_partkey AS part_key, ps_suppkey AS supplier_key, ps_availqty AS available_quantity,
         ps_supplycost AS cost, ps_comment AS comment
  FROM src_partsupp),
stg_nations AS (
  SELECT n_nationkey AS nation_key, n_name AS name, n_regionkey AS region_key, n_comment AS comment
  FROM src_nations),
stg_regions AS (
  SELECT r_regionkey AS region_key, r_name AS name, r_comment AS comment FROM src_regions),
nation_names AS (
  SELECT n.nation_key, n.name AS nation, r.name AS region
  FROM stg_nations n JOIN stg_regions r ON n.region_key = r.region_key),
dim_customers AS (
  SELECT c.customer_key, c.name, c.address, nn.nation, nn.region, c.phone_number,
         c.account_balance, c.market_segment
  FROM stg_customers c JOIN nation_names nn ON c.nation_key = nn.nation_key),
dim_suppliers AS (
  SELECT s.supplier_key, s.supplier_name, s.supplier_address, nn.nation, nn.region,
         s.phone_number, s.account_balance
  FROM stg_suppliers s JOIN nation_names nn ON s.nation_key = nn.nation_key),
dim_parts AS (
  SELECT part_key, manufacturer, name, brand, type, size, container, retail_price FROM stg_parts),
part_suppliers AS (
  SELECT ps.part_supplier_key, ps.part_key, p.name AS part_name, p.manufacturer, p.brand,
         p.type AS part_type, p.size AS part_size, p.container, p.retail_price, ps.supplier_key,
         s.supplier_name, s.supplier_address, s.phone_number, s.account_balance, s.nation_key,
         ps.available_quantity, ps.cost
  FROM (SELECT DISTINCT * FROM stg_part_suppliers) ps
  JOIN stg_parts p ON ps.part_key = p.part_key
  JOIN stg_suppliers s ON ps.supplier_key = s.supplier_key),
fct_order_items AS (
  SELECT oi.order_item_key, oi.order_key, oi.order_date, oi.customer_key, oi.part_key,
         oi.supplier_key, oi.order_item_status_code, oi.return_flag, oi.line_number, oi.ship_date,
         oi.commit_date, oi.receipt_date, oi.ship_mode, ps.cost AS supplier_cost, oi.base_price,
         oi.discount_percentage, oi.discounted_price, oi.tax_rate, ps.nation_key,
         CAST(1 AS INTEGER) AS order_item_count, oi.quantity, oi.gross_item_sales_amount,
         oi.discounted_item_sales_amount, oi.item_discount_amount, oi.item_tax_amount,
         oi.net_item_sales_amount
  FROM order_items oi JOIN part_suppliers ps
    ON oi.part_key = ps.part_key AND oi.supplier_key = ps.supplier_key),
fct_orders AS (
  SELECT o.order_key, o.order_date, o.customer_key, o.status_code, o.priority_code,
         o.clerk_name, o.ship_priority, CAST(1 AS INTEGER) AS order_count,
         CAST(t.return_count AS BIGINT) AS return_count,
         CAST(t.gross AS DECIMAL(38,3)) AS gross_item_sales_amount,
         CAST(t.disc AS DECIMAL(38,3)) AS item_discount_amount,
         CAST(t.tax AS DECIMAL(38,3)) AS item_tax_amount,
         CAST(t.net AS DECIMAL(38,3)) AS net_item_sales_amount
  FROM distinct_orders o JOIN (
    SELECT order_key, sum(gross_item_sales_amount) AS gross, sum(item_discount_amount) AS disc,
           sum(item_tax_amount) AS tax, sum(net_item_sales_amount) AS net,
           count(*) FILTER (WHERE return_flag = 'returned') AS return_count
    FROM order_items GROUP BY order_key) t ON o.order_key = t.order_key),
monthly_gross_revenue AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
         CAST(sum(net_item_sales_amount) AS DECIMAL(38,3)) AS gross_revenue
  FROM fct_order_items GROUP BY 1),
customer_tier AS (
  SELECT customer_key, lifetime_value,
         CASE WHEN lifetime_value <= 200000 THEN 'tier1'
              WHEN lifetime_value > 2000000 THEN 'tier2'
              WHEN lifetime_value BETWEEN 1000000 AND 1999999 THEN 'tier3'
              WHEN lifetime_value BETWEEN 0 AND 999999 THEN 'tier4' END AS tier_name
  FROM (SELECT customer_key, CAST(sum(total_price) AS DECIMAL(38,2)) AS lifetime_value
        FROM distinct_orders
        WHERE customer_key IN (SELECT customer_key FROM stg_customers)
        GROUP BY customer_key))
"""


def _with(body: str) -> str:
    return f"WITH {STAGED.strip()}\n{body.strip()}\n"


STG_CUSTOMERS = _with("SELECT * FROM stg_customers")
STG_ORDERS = _with(
    "SELECT order_key, customer_key, status_code, total_price, order_date, order_time, "
    "priority_code, clerk_name, ship_priority, comment FROM stg_orders")
STG_LINE_ITEMS = _with("SELECT * FROM stg_line_items")
STG_PARTS = _with("SELECT * FROM stg_parts")
STG_SUPPLIERS = _with("SELECT * FROM stg_suppliers")
STG_PART_SUPPLIERS = _with("SELECT * FROM stg_part_suppliers")
STG_NATIONS = _with("SELECT * FROM stg_nations")
STG_REGIONS = _with("SELECT * FROM stg_regions")

ORDER_ITEMS_BUILD = _with("SELECT * FROM order_items")
ORDER_ITEM_FACTS_BUILD = _with("SELECT * FROM fct_order_items")
ORDER_FACTS_BUILD = _with("SELECT * FROM fct_orders")
CUSTOMER_DIMENSION_BUILD = _with("SELECT * FROM dim_customers")
SUPPLIER_DIMENSION_BUILD = _with("SELECT * FROM dim_suppliers")
PART_DIMENSION_BUILD = _with("SELECT * FROM dim_parts")
PART_SUPPLIER_BRIDGE_BUILD = _with("SELECT * FROM part_suppliers")

REVENUE_BY_MARKET_SEGMENT = _with("""
SELECT c.market_segment AS customer__market_segment,
       CAST(sum(f.net_item_sales_amount) AS DECIMAL(38,3)) AS revenue,
       CAST(sum(f.net_item_sales_amount) AS DOUBLE) / count(DISTINCT f.order_key) AS avg_order_value
FROM fct_orders f JOIN dim_customers c ON f.customer_key = c.customer_key
WHERE f.status_code = 'F'
GROUP BY c.market_segment
""")

GROSS_REVENUE = _with("""
SELECT order_key, CAST(sum(net_item_sales_amount) * 1.5 AS DECIMAL(38,4)) AS gross_revenues
FROM fct_order_items GROUP BY order_key
""")

MONTHLY_GROSS_REVENUE = _with("SELECT * FROM monthly_gross_revenue")

MONTHLY_REVENUE_GROWTH = _with("""
SELECT order_month, gross_revenue, previous_month_revenue,
       CASE WHEN previous_month_revenue <> 0
            THEN CAST(gross_revenue - previous_month_revenue AS DOUBLE)
                 / CAST(previous_month_revenue AS DOUBLE) END AS growth_rate
FROM (SELECT order_month, gross_revenue,
             lag(gross_revenue) OVER (ORDER BY order_month) AS previous_month_revenue
      FROM monthly_gross_revenue)
""")

AGG_SUPPLIERS = _with("""
SELECT region, nation, CAST(count(DISTINCT supplier_key) AS BIGINT) AS supplier_count,
       CAST(sum(account_balance) AS DECIMAL(38,2)) AS total_account_balance
FROM dim_suppliers GROUP BY region, nation
""")

CUSTOMER_TIER = _with("SELECT * FROM customer_tier")

CUSTOMER_TIER_BY_SEGMENT = _with("""
SELECT market_segment, tier_name, CAST(count(*) AS BIGINT) AS customer_count,
       CAST(sum(lifetime_value) AS DECIMAL(38,2)) AS lifetime_value
FROM (SELECT DISTINCT d.market_segment, t.tier_name, t.customer_key, t.lifetime_value
      FROM customer_tier t JOIN dim_customers d ON t.customer_key = d.customer_key)
GROUP BY market_segment, tier_name
""")

CUSTOMER_ORDERS = _with("""
SELECT f.customer_key, c.name, c.region, c.nation, c.phone_number,
       CAST(count(f.order_key) AS BIGINT) AS total_order_count,
       CAST(sum(f.gross_item_sales_amount) * 1.09 AS DECIMAL(38,5)) AS total_gross_sales,
       CAST(sum(f.item_discount_amount) AS DECIMAL(38,3)) AS total_discount_amount,
       CAST(sum(f.item_tax_amount) AS DECIMAL(38,3)) AS total_tax_amount,
       CAST(sum(f.net_item_sales_amount) AS DECIMAL(38,3)) AS total_net_sales,
       CAST(sum(f.return_count) AS BIGINT) AS total_return_count,
       min(f.order_date) AS first_order_date, max(f.order_date) AS last_order_date
FROM fct_orders f JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY f.customer_key, c.name, c.region, c.nation, c.phone_number
ORDER BY total_gross_sales DESC NULLS FIRST
""")

SHIP_MODES_STATIC_PIVOT = _with("""
SELECT CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(coalesce(sum(gross_item_sales_amount) FILTER (WHERE ship_mode = 'AIR'), 0) AS DECIMAL(38,2)) AS air,
       CAST(coalesce(sum(gross_item_sales_amount) FILTER (WHERE ship_mode = 'FOB'), 0) AS DECIMAL(38,2)) AS fob,
       CAST(coalesce(sum(gross_item_sales_amount) FILTER (WHERE ship_mode = 'MAIL'), 0) AS DECIMAL(38,2)) AS mail,
       CAST(coalesce(sum(gross_item_sales_amount) FILTER (WHERE ship_mode = 'RAIL'), 0) AS DECIMAL(38,2)) AS rail,
       CAST(coalesce(sum(gross_item_sales_amount) FILTER (WHERE ship_mode = 'REG AIR'), 0) AS DECIMAL(38,2)) AS reg_air,
       CAST(coalesce(sum(gross_item_sales_amount) FILTER (WHERE ship_mode = 'SHIP'), 0) AS DECIMAL(38,2)) AS ship,
       CAST(coalesce(sum(gross_item_sales_amount) FILTER (WHERE ship_mode = 'TRUCK'), 0) AS DECIMAL(38,2)) AS truck
FROM fct_order_items GROUP BY 1
""")

FILTER_START_DATE = _with("""
SELECT order_item_key, order_key, order_date, customer_key, part_key, supplier_key, line_number,
       ship_mode, gross_item_sales_amount, net_item_sales_amount
FROM fct_order_items WHERE order_date >= DATE '2024-01-01'
""")

LIMIT_RECENT = _with("""
SELECT order_item_key, order_key, order_date, line_number, net_item_sales_amount
FROM order_items WHERE order_date >= DATE '2025-06-23'
""")

STANDARD_ACCOUNT_FIELDS = _with("""
SELECT gross_item_sales_amount, item_discount_amount, item_tax_amount, net_item_sales_amount
FROM order_items
""")

RETURN_RATE_BY_MONTH = _with("""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       CAST(sum(return_count) AS BIGINT) AS return_count,
       CAST(sum(order_count) AS BIGINT) AS order_count,
       CAST(sum(return_count) AS DOUBLE) / sum(order_count) AS returns_per_order
FROM fct_orders GROUP BY 1
""")

SUPPLIER_NATION_REVENUE = _with("""
SELECT n.name AS nation, CAST(year(f.order_date) AS INTEGER) AS order_year,
       CAST(sum(f.net_item_sales_amount) AS DECIMAL(38,3)) AS revenue,
       CAST(sum(f.supplier_cost * f.quantity) AS DECIMAL(38,4)) AS supplier_cost,
       CAST(count(*) AS BIGINT) AS line_count
FROM fct_order_items f JOIN stg_nations n ON f.nation_key = n.nation_key
GROUP BY 1, 2
""")

FACT_TOTALS_RECONCILE = _with("""
SELECT l.measure, l.total AS line_total, o.total AS order_total,
       CAST(l.total - o.total AS DECIMAL(38,3)) AS difference
FROM (
  SELECT 'gross_item_sales_amount' AS measure, CAST(sum(gross_item_sales_amount) AS DECIMAL(38,3)) AS total FROM fct_order_items
  UNION ALL SELECT 'item_discount_amount', CAST(sum(item_discount_amount) AS DECIMAL(38,3)) FROM fct_order_items
  UNION ALL SELECT 'item_tax_amount', CAST(sum(item_tax_amount) AS DECIMAL(38,3)) FROM fct_order_items
  UNION ALL SELECT 'net_item_sales_amount', CAST(sum(net_item_sales_amount) AS DECIMAL(38,3)) FROM fct_order_items
  UNION ALL SELECT 'returned_lines', CAST(count(*) FILTER (WHERE return_flag = 'returned') AS DECIMAL(38,3)) FROM fct_order_items
) l JOIN (
  SELECT 'gross_item_sales_amount' AS measure, CAST(sum(gross_item_sales_amount) AS DECIMAL(38,3)) AS total FROM fct_orders
  UNION ALL SELECT 'item_discount_amount', CAST(sum(item_discount_amount) AS DECIMAL(38,3)) FROM fct_orders
  UNION ALL SELECT 'item_tax_amount', CAST(sum(item_tax_amount) AS DECIMAL(38,3)) FROM fct_orders
  UNION ALL SELECT 'net_item_sales_amount', CAST(sum(net_item_sales_amount) AS DECIMAL(38,3)) FROM fct_orders
  UNION ALL SELECT 'returned_lines', CAST(sum(return_count) AS DECIMAL(38,3)) FROM fct_orders
) o ON l.measure = o.measure
""")

AREA_OF_CIRCLE = "SELECT p_partkey AS part_key, pi() * p_size * p_size AS area FROM src_parts"

STRING_REVERSE_NULLS = """
SELECT c_custkey AS customer_key,
       CASE WHEN c_comment IS NULL THEN 'string was null' END AS reversed
FROM src_customers
"""

CENTS_TO_DOLLARS_FROM_SUPPLY_COST = """
SELECT ps_partkey AS part_key, ps_suppkey AS supplier_key,
       CAST(ps_supplycost * 100 AS BIGINT) AS supply_cost_cents,
       CAST(ps_supplycost AS DECIMAL(16,2)) AS dollars,
       CAST(ps_supplycost AS DECIMAL(16,0)) AS dollars_p0
FROM src_partsupp
"""

RATE_CARD_SEED_LOAD = """
SELECT CAST(effective_date AS DATE) AS effective_date, CAST(trim(rate) AS DECIMAL(10,2)) AS rate
FROM contract_rates
"""

# -- metrics ---------------------------------------------------------------------------------
METRIC_SIMPLE_BY_STATUS = _with("""
SELECT status_code, CAST(sum(order_count) AS BIGINT) AS order_count,
       CAST(sum(return_count) AS BIGINT) AS return_count,
       CAST(sum(gross_item_sales_amount) AS DECIMAL(38,3)) AS gross_item_sales_amount,
       CAST(sum(item_discount_amount) AS DECIMAL(38,3)) AS item_discount_amount,
       CAST(sum(item_tax_amount) AS DECIMAL(38,3)) AS item_tax_amount,
       CAST(sum(net_item_sales_amount) AS DECIMAL(38,3)) AS revenue,
       CAST(count(order_key) AS BIGINT) AS count_order
FROM fct_orders GROUP BY status_code
""")

METRIC_UNIQUE_CUSTOMERS = _with("""
SELECT priority_code, CAST(count(DISTINCT customer_key) AS BIGINT) AS unique_customers
FROM fct_orders GROUP BY priority_code
""")

METRIC_AVG_ORDER_VALUE = _with("""
SELECT priority_code,
       CASE WHEN count(order_key) <> 0
            THEN CAST(sum(net_item_sales_amount) AS DOUBLE) / count(order_key) END AS avg_order_value
FROM fct_orders GROUP BY priority_code
""")

METRIC_BY_CUSTOMER_REGION = _with("""
SELECT c.region AS customer__region,
       CAST(sum(f.net_item_sales_amount) AS DECIMAL(38,3)) AS revenue,
       CAST(count(f.order_key) AS BIGINT) AS count_order
FROM fct_orders f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY c.region
""")

METRIC_BY_TIME_GRAIN = _with("""
SELECT CAST(date_trunc('week', order_date) AS DATE) AS metric_time__week,
       CAST(sum(net_item_sales_amount) AS DECIMAL(38,3)) AS revenue,
       CAST(count(order_key) AS BIGINT) AS count_order
FROM fct_orders GROUP BY 1
""")

SAVED_QUERY_SEGMENT = """
saved_query AS (
  SELECT c.market_segment AS customer__market_segment,
         CAST(sum(f.net_item_sales_amount) AS DECIMAL(38,3)) AS revenue,
         CASE WHEN count(f.order_key) <> 0
              THEN CAST(sum(f.net_item_sales_amount) AS DOUBLE) / count(f.order_key) END AS avg_order_value
  FROM fct_orders f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
  WHERE f.status_code = 'F'
  GROUP BY c.market_segment),
flagship AS (
  SELECT c.market_segment AS customer__market_segment,
         CAST(sum(f.net_item_sales_amount) AS DECIMAL(38,3)) AS revenue,
         CAST(sum(f.net_item_sales_amount) AS DOUBLE) / count(DISTINCT f.order_key) AS avg_order_value
  FROM fct_orders f JOIN dim_customers c ON f.customer_key = c.customer_key
  WHERE f.status_code = 'F'
  GROUP BY c.market_segment)
"""


def _with_more(extra: str, body: str) -> str:
    return f"WITH {STAGED.strip()},\n{extra.strip()}\n{body.strip()}\n"


METRIC_SAVED_QUERY_SEGMENT = _with_more(SAVED_QUERY_SEGMENT, "SELECT * FROM saved_query")

SEGMENT_REVENUE_EQUALITY = _with_more(SAVED_QUERY_SEGMENT, """
SELECT 'left' AS side, * FROM (
  SELECT customer__market_segment AS segment, revenue, round(avg_order_value, 6) AS avg_order_value FROM flagship
  EXCEPT
  SELECT customer__market_segment, revenue, round(avg_order_value, 6) FROM saved_query)
UNION ALL
SELECT 'right' AS side, * FROM (
  SELECT customer__market_segment AS segment, revenue, round(avg_order_value, 6) AS avg_order_value FROM saved_query
  EXCEPT
  SELECT customer__market_segment, revenue, round(avg_order_value, 6) FROM flagship)
""")

REVENUE_BY_REGION_MONTH = _with("""
SELECT c.region AS customer__region, CAST(date_trunc('month', f.order_date) AS DATE) AS order_month,
       CAST(sum(f.net_item_sales_amount) AS DECIMAL(38,3)) AS revenue,
       CAST(count(f.order_key) AS BIGINT) AS count_order,
       CAST(count(DISTINCT f.customer_key) AS BIGINT) AS unique_customers
FROM fct_orders f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY 1, 2
""")

# -- single checks ----------------------------------------------------------------------------
CHECK_UNIQUE_ORDER_ITEM_KEY = _with("""
SELECT order_item_key AS unique_field, CAST(count(*) AS BIGINT) AS n_records
FROM stg_line_items WHERE order_item_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1
""")

CHECK_NOT_NULL_ORDER_CUSTOMER = _with(
    "SELECT order_key, customer_key, order_date FROM stg_orders WHERE customer_key IS NULL")

CHECK_ACCEPTED_RETURN_FLAG = _with("""
SELECT return_flag AS value_field, CAST(count(*) AS BIGINT) AS n_records FROM stg_line_items
WHERE return_flag IS NOT NULL AND return_flag NOT IN ('normal', 'returned', 'awaiting return')
GROUP BY 1
""")

CHECK_ACCEPTED_LINE_STATUS = """
SELECT l_linestatus AS value_field, CAST(count(*) AS BIGINT) AS n_records FROM src_lineitems
WHERE l_linestatus IS NOT NULL AND l_linestatus NOT IN ('P', 'F', 'O') GROUP BY 1
"""

CHECK_RELATIONSHIPS_LINES_ORDERS = """
SELECT l.l_orderkey AS from_field FROM src_lineitems l
WHERE l.l_orderkey IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM src_orders o WHERE o.o_orderkey = l.l_orderkey)
"""

CHECK_RELATIONSHIPS_ORDERS_CUSTOMERS = """
SELECT o.o_custkey AS from_field FROM src_orders o
WHERE o.o_custkey IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM src_customers c WHERE c.c_custkey = o.o_custkey)
"""

CHECK_NON_NEGATIVE_ORDER_PRICE = _with(
    "SELECT order_key, total_price FROM stg_orders WHERE total_price < 0")

CHECK_NON_NEGATIVE_SUPPLIER_BALANCE = _with(
    "SELECT supplier_key, account_balance FROM stg_suppliers WHERE account_balance < 0")

CHECK_MONTHLY_REVENUE_RANGE = _with("""
SELECT * FROM monthly_gross_revenue
WHERE gross_revenue < 1000000 OR gross_revenue > 1000000000
""")

CHECK_ACCEPTED_REGION = _with("""
SELECT region AS value_field, CAST(count(*) AS BIGINT) AS n_records FROM dim_customers
WHERE region IS NOT NULL AND region NOT IN ('AFRICA', 'MIDDLE EAST', 'ASIA', 'EUROPE', 'AMERICA')
GROUP BY 1
""")

CHECK_UNIQUE_PART_SUPPLIER_KEY = _with("""
SELECT part_supplier_key AS unique_field, CAST(count(*) AS BIGINT) AS n_records
FROM stg_part_suppliers WHERE part_supplier_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1
""")

# -- suites -----------------------------------------------------------------------------------
SOURCE_SUITE = """
source_suite_counts AS (
  SELECT 1 AS check_order, 'src_orders.o_orderkey:unique' AS check_name, 'src_orders' AS table_name, 'error' AS severity,
         (SELECT count(*) FROM (SELECT o_orderkey FROM src_orders WHERE o_orderkey IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 2, 'src_orders.o_orderkey:not_null', 'src_orders', 'error',
         (SELECT count(*) FROM src_orders WHERE o_orderkey IS NULL)
  UNION ALL SELECT 3, 'src_orders.o_custkey:relationships', 'src_orders', 'error',
         (SELECT count(*) FROM src_orders o WHERE o_custkey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM src_customers c WHERE c.c_custkey = o.o_custkey))
  UNION ALL SELECT 4, 'src_lineitems.l_orderkey:relationships', 'src_lineitems', 'error',
         (SELECT count(*) FROM src_lineitems l WHERE l_orderkey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM src_orders o WHERE o.o_orderkey = l.l_orderkey))
  UNION ALL SELECT 5, 'src_lineitems.l_partkey:relationships', 'src_lineitems', 'error',
         (SELECT count(*) FROM src_lineitems l WHERE l_partkey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM src_parts p WHERE p.p_partkey = l.l_partkey))
  UNION ALL SELECT 6, 'src_lineitems.l_suppkey:relationships', 'src_lineitems', 'error',
         (SELECT count(*) FROM src_lineitems l WHERE l_suppkey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM src_suppliers s WHERE s.s_suppkey = l.l_suppkey))
  UNION ALL SELECT 7, 'src_lineitems.l_returnflag:accepted_values', 'src_lineitems', 'warn',
         (SELECT count(DISTINCT l_returnflag) FROM src_lineitems WHERE l_returnflag IS NOT NULL AND l_returnflag NOT IN ('R', 'A'))
  UNION ALL SELECT 8, 'src_lineitems.l_linestatus:accepted_values', 'src_lineitems', 'error',
         (SELECT count(DISTINCT l_linestatus) FROM src_lineitems WHERE l_linestatus IS NOT NULL AND l_linestatus NOT IN ('P', 'F', 'O'))
  UNION ALL SELECT 9, 'src_customers.c_custkey:unique', 'src_customers', 'warn',
         (SELECT count(*) FROM (SELECT c_custkey FROM src_customers WHERE c_custkey IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 10, 'src_orders.o_totalprice:non_negative', 'src_orders', 'error',
         (SELECT count(*) FROM src_orders WHERE o_totalprice < 0)
  UNION ALL SELECT 11, 'src_suppliers.s_acctbal:non_negative', 'src_suppliers', 'warn',
         (SELECT count(*) FROM src_suppliers WHERE s_acctbal < 0)),
source_suite AS (
  SELECT CAST(check_order AS INTEGER) AS check_order, check_name, table_name, severity,
         CAST(failures AS BIGINT) AS failures,
         CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
  FROM source_suite_counts)
"""

QUALITY_SUITE_RUN = _with_more(SOURCE_SUITE, "SELECT * FROM source_suite ORDER BY check_order")

QUALITY_GATE_BUILD = _with_more(SOURCE_SUITE, """
SELECT CASE WHEN min(check_order) FILTER (WHERE failures > 0) IS NULL THEN 'passed' ELSE 'blocked' END AS gate_status,
       arg_min(check_name, check_order) FILTER (WHERE failures > 0) AS failed_check,
       CAST(coalesce(
         count(*) FILTER (WHERE check_order <= (SELECT min(check_order) FROM source_suite WHERE severity = 'error' AND failures > 0)),
         count(*)) AS INTEGER) AS checks_evaluated
FROM source_suite WHERE severity = 'error'
""")

MARTS_SUITE = """
marts_suite_counts AS (
  SELECT 1 AS check_order, 'order_items_build.order_item_key:unique' AS check_name, 'order_items_build' AS table_name, 'error' AS severity,
         (SELECT count(*) FROM (SELECT order_item_key FROM order_items WHERE order_item_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 2, 'part_supplier_bridge_build.part_supplier_key:unique', 'part_supplier_bridge_build', 'error',
         (SELECT count(*) FROM (SELECT part_supplier_key FROM part_suppliers WHERE part_supplier_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 3, 'customer_dimension_build.customer_key:unique', 'customer_dimension_build', 'error',
         (SELECT count(*) FROM (SELECT customer_key FROM dim_customers WHERE customer_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 4, 'part_dimension_build.part_key:unique', 'part_dimension_build', 'error',
         (SELECT count(*) FROM (SELECT part_key FROM dim_parts WHERE part_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 5, 'supplier_dimension_build.supplier_key:unique', 'supplier_dimension_build', 'error',
         (SELECT count(*) FROM (SELECT supplier_key FROM dim_suppliers WHERE supplier_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 6, 'order_facts_build.order_key:unique', 'order_facts_build', 'error',
         (SELECT count(*) FROM (SELECT order_key FROM fct_orders WHERE order_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 7, 'order_item_facts_build.order_item_key:unique', 'order_item_facts_build', 'warn',
         (SELECT count(*) FROM (SELECT order_item_key FROM fct_order_items WHERE order_item_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 8, 'order_item_facts_build.nation_key:not_null', 'order_item_facts_build', 'error',
         (SELECT count(*) FROM fct_order_items WHERE nation_key IS NULL)
  UNION ALL SELECT 9, 'customer_dimension_build.region:accepted_values', 'customer_dimension_build', 'warn',
         (SELECT count(DISTINCT region) FROM dim_customers WHERE region IS NOT NULL AND region NOT IN ('AFRICA', 'MIDDLE EAST', 'ASIA', 'EUROPE', 'AMERICA'))
  UNION ALL SELECT 10, 'order_facts_build.customer_key:relationships', 'order_facts_build', 'error',
         (SELECT count(*) FROM fct_orders f WHERE f.customer_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_key = f.customer_key))
  UNION ALL SELECT 11, 'monthly_gross_revenue.order_month:unique', 'monthly_gross_revenue', 'error',
         (SELECT count(*) FROM (SELECT order_month FROM monthly_gross_revenue WHERE order_month IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 12, 'monthly_gross_revenue.gross_revenue:between', 'monthly_gross_revenue', 'error',
         (SELECT count(*) FROM monthly_gross_revenue WHERE gross_revenue < 1000000 OR gross_revenue > 1000000000)
  UNION ALL SELECT 13, 'customer_tier.customer_key:unique', 'customer_tier', 'error',
         (SELECT count(*) FROM (SELECT customer_key FROM customer_tier WHERE customer_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)))
"""

MARTS_QUALITY_SUITE = _with_more(MARTS_SUITE, """
SELECT CAST(check_order AS INTEGER) AS check_order, check_name, table_name, severity,
       CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM marts_suite_counts ORDER BY check_order
""")

SOURCE_FRESHNESS = """
SELECT 'src_orders' AS source_name, max(_loaded_at) AS max_loaded_at,
       CAST(floor((epoch_us(TIMESTAMP '2025-07-12 00:00:00') - epoch_us(max(_loaded_at))) / 1000000.0) AS BIGINT) AS age_seconds,
       CASE WHEN floor((epoch_us(TIMESTAMP '2025-07-12 00:00:00') - epoch_us(max(_loaded_at))) / 1000000.0) > 43200
            THEN 'warn' ELSE 'pass' END AS status
FROM src_orders
"""

# -- change feed: increments and snapshots ------------------------------------------------------
def _increments(source: str) -> str:
    return f"""
WITH ch AS (SELECT *, CAST(ingested_at AS DATE) AS run_day FROM ({source})),
per_day AS (SELECT run_day, max(modified_at) AS day_max FROM ch GROUP BY run_day),
marks AS (SELECT run_day, max(day_max) OVER (ORDER BY run_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
          FROM per_day),
taken AS (SELECT ch.* FROM ch JOIN marks USING (run_day) WHERE mark IS NULL OR modified_at > mark),
ranked AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC,
                  status DESC NULLS LAST, platform DESC NULLS LAST, customer_id DESC NULLS LAST,
                  order_date DESC NULLS LAST) AS rn
           FROM taken)
SELECT order_id, customer_id, status, order_date, modified_at, platform FROM ranked WHERE rn = 1
"""


ORDER_CHANGES_INCREMENTAL_LOAD = _increments("SELECT * FROM order_changes")

ORDER_CHANGES_SCHEMA_SYNC = _increments("""
SELECT order_id, customer_id, status, order_date, modified_at,
       CASE WHEN CAST(ingested_at AS DATE) < DATE '2023-07-01' THEN NULL ELSE platform END AS platform,
       ingested_at
FROM order_changes""")

SNAPSHOT_HISTORY = """
WITH ch AS (SELECT *, CAST(ingested_at AS DATE) AS run_day FROM order_changes),
per_day AS (SELECT order_id, run_day, max(modified_at) AS day_max FROM ch GROUP BY 1, 2),
opens AS (
  SELECT order_id, run_day, day_max FROM (
    SELECT *, max(day_max) OVER (PARTITION BY order_id ORDER BY run_day
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM per_day)
  WHERE prev IS NULL OR day_max > prev),
cand AS (SELECT ch.* FROM ch JOIN opens o
           ON ch.order_id = o.order_id AND ch.run_day = o.run_day AND ch.modified_at = o.day_max),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, modified_at ORDER BY
                status DESC NULLS LAST, platform DESC NULLS LAST, customer_id DESC NULLS LAST,
                order_date DESC NULLS LAST) AS rn
    FROM cand)
  WHERE rn = 1),
history AS (
  SELECT order_id, customer_id, status, order_date, modified_at, platform,
         md5(CAST(order_id AS VARCHAR) || '-' || CAST(modified_at AS VARCHAR)) AS scd_id,
         modified_at AS updated_at, modified_at AS valid_from,
         lead(modified_at) OVER (PARTITION BY order_id ORDER BY modified_at) AS valid_to
  FROM best)
"""

ORDER_CHANGES_SNAPSHOT = SNAPSHOT_HISTORY + "SELECT * FROM history"

SNAPSHOT_CURRENT_STATE = SNAPSHOT_HISTORY + """
SELECT order_id, customer_id, status, order_date, modified_at, platform, valid_from
FROM history WHERE valid_to IS NULL
"""

ORDERS_SNAPSHOT_AS_OF = SNAPSHOT_HISTORY + """
SELECT order_id, customer_id, status, order_date, modified_at, platform, valid_from, valid_to
FROM history
WHERE valid_from <= TIMESTAMP '2024-06-30 23:59:59'
  AND (valid_to IS NULL OR valid_to > TIMESTAMP '2024-06-30 23:59:59')
"""

ORDER_CHANGES_STREAM_UPSERT = """
SELECT order_id, customer_id, status, order_date, modified_at, platform FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC,
              status DESC NULLS LAST, platform DESC NULLS LAST, customer_id DESC NULLS LAST,
              order_date DESC NULLS LAST) AS rn
  FROM order_changes)
WHERE rn = 1
"""

ORDER_CHANGES_STREAM_SNAPSHOT = """
SELECT order_id, customer_id, status, order_date, modified_at, platform, modified_at AS valid_from,
       lead(modified_at) OVER (PARTITION BY order_id ORDER BY modified_at) AS valid_to
FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id, modified_at ORDER BY
              status DESC NULLS LAST, platform DESC NULLS LAST, customer_id DESC NULLS LAST,
              order_date DESC NULLS LAST) AS rn
  FROM order_changes)
WHERE rn = 1
"""

# -- order streams and day batches ------------------------------------------------------------
ORDERS_STREAM_DAILY_TOTALS = """
SELECT CAST(o_ordertime AS DATE) AS order_day, CAST(count(*) AS BIGINT) AS order_count,
       CAST(sum(o_totalprice) AS DECIMAL(38,2)) AS total_price,
       CAST(count(*) FILTER (WHERE epoch_us(_loaded_at) - epoch_us(o_ordertime) > 86400000000) AS BIGINT) AS late_count
FROM (SELECT DISTINCT * FROM src_orders)
GROUP BY 1
"""

ORDER_ITEMS_STREAM_BUILD = _with("""
SELECT order_item_key, order_key, customer_key, part_key, supplier_key, order_date, line_number,
       return_flag, extended_price, item_discount_amount, item_tax_amount, net_item_sales_amount
FROM order_items
""")

MICROBATCH_ROWS = """
microbatch_rows AS (
  SELECT f.order_key, f.order_date, o.order_time, f.customer_key, f.status_code, f.priority_code,
         f.clerk_name, f.ship_priority, f.order_count, f.return_count, f.item_discount_amount,
         f.item_tax_amount, f.net_item_sales_amount, f.gross_item_sales_amount,
         o._loaded_at, CAST(o.order_time AS DATE) AS order_day
  FROM fct_orders f JOIN distinct_orders o ON f.order_key = o.order_key),
last_covering_run AS (
  SELECT *, CAST(greatest(DATE '2025-06-10', least(order_day + 3, DATE '2025-06-30')) AS TIMESTAMP)
              + INTERVAL 6 HOUR AS run_time
  FROM microbatch_rows
  WHERE order_day BETWEEN DATE '2025-06-01' AND DATE '2025-06-30')
"""

_MICROBATCH_SELECT = """
SELECT order_key, order_date, order_time, customer_key, status_code, priority_code, clerk_name,
       ship_priority, order_count, return_count, item_discount_amount, item_tax_amount,
       net_item_sales_amount,
       CASE WHEN order_date = DATE '{masked}' THEN NULL ELSE gross_item_sales_amount END
         AS gross_item_sales_amount
"""

ORDERS_MICROBATCH_LOAD = _with_more(MICROBATCH_ROWS, _MICROBATCH_SELECT.format(masked="2025-06-15")
                                    + "FROM last_covering_run WHERE _loaded_at <= run_time")

DOWNSTREAM_MICROBATCH_COPY = ORDERS_MICROBATCH_LOAD

MICROBATCH_MISSED_LATE_ROWS = _with_more(MICROBATCH_ROWS, """
SELECT order_day, CAST(count(DISTINCT order_key) AS BIGINT) AS missed_orders,
       CAST(sum(net_item_sales_amount) AS DECIMAL(38,3)) AS missed_net,
       CAST(max(floor((epoch_us(_loaded_at) - epoch_us(order_time)) / 1000000.0)) AS BIGINT) AS max_delay_seconds
FROM last_covering_run WHERE _loaded_at > run_time
GROUP BY order_day
""")

ORDERS_MICROBATCH_BACKFILL = _with_more(MICROBATCH_ROWS, _MICROBATCH_SELECT.format(masked="2024-09-21")
                                        + """FROM microbatch_rows
WHERE order_time >= TIMESTAMP '2024-09-15 00:00:00' AND order_time < TIMESTAMP '2024-09-29 00:00:00'""")

# -- delivered files --------------------------------------------------------------------------
TRADING_BARS_INGEST = """
SELECT nullif(isin, '') AS isin, nullif(market_segment, '') AS market_segment,
       nullif(underlying_symbol, '') AS underlying_symbol, nullif(underlying_isin, '') AS underlying_isin,
       nullif(currency, '') AS currency, nullif(security_type, '') AS security_type,
       nullif(maturity_date, '') AS maturity_date,
       TRY_CAST(trim(strike_price) AS DECIMAL(18,4)) AS strike_price,
       nullif(put_or_call, '') AS put_or_call, nullif(mleg, '') AS mleg,
       nullif(contract_generation_number, '') AS contract_generation_number,
       nullif(security_id, '') AS security_id,
       CAST(try_strptime(trim(trade_date), '%Y-%m-%d') AS DATE) AS trade_date,
       nullif(trade_time, '') AS trade_time,
       TRY_CAST(trim(start_price) AS DECIMAL(18,4)) AS start_price,
       TRY_CAST(trim(max_price) AS DECIMAL(18,4)) AS max_price,
       TRY_CAST(trim(min_price) AS DECIMAL(18,4)) AS min_price,
       TRY_CAST(trim(end_price) AS DECIMAL(18,4)) AS end_price,
       TRY_CAST(trim(number_of_contracts) AS INTEGER) AS number_of_contracts,
       TRY_CAST(trim(number_of_trades) AS INTEGER) AS number_of_trades,
       source_file AS source_file_name
FROM trading_bars
"""

ORDER_CALENDAR = _with("""
SELECT CAST(s.d AS DATE) AS date_day,
       CAST(date_trunc('quarter', CAST(s.d AS DATE)) AS DATE) AS quarter_start,
       CAST(coalesce(p.n, 0) AS BIGINT) AS order_count,
       CAST(coalesce(p.r, 0) AS DECIMAL(38,3)) AS revenue
FROM generate_series(CAST((SELECT min(order_date) FROM stg_orders) AS TIMESTAMP),
                     CAST((SELECT max(order_date) FROM stg_orders) AS TIMESTAMP),
                     INTERVAL 1 DAY) AS s(d)
LEFT JOIN (SELECT o.order_date, count(*) AS n, sum(f.net_item_sales_amount) AS r
           FROM distinct_orders o LEFT JOIN fct_orders f USING (order_key)
           GROUP BY o.order_date) p ON p.order_date = CAST(s.d AS DATE)
""")

LATE_ARRIVAL_PROFILE = """
SELECT order_day, delay_bucket, CAST(count(*) AS BIGINT) AS order_count,
       CAST(sum(o_totalprice) AS DECIMAL(38,2)) AS total_price,
       CAST(max(delay_seconds) AS BIGINT) AS max_delay_seconds
FROM (
  SELECT CAST(o_ordertime AS DATE) AS order_day, o_totalprice, delay_seconds,
         CASE WHEN delay_seconds < 0 THEN 'negative'
              WHEN delay_seconds < 3600 THEN 'under_1h'
              WHEN delay_seconds < 86400 THEN '1h_to_1d'
              WHEN delay_seconds < 259200 THEN '1d_to_3d'
              WHEN delay_seconds < 604800 THEN '3d_to_7d'
              ELSE 'over_7d' END AS delay_bucket
  FROM (SELECT DISTINCT o_orderkey, o_ordertime, o_totalprice,
               CAST(floor((epoch_us(_loaded_at) - epoch_us(o_ordertime)) / 1000000.0) AS BIGINT) AS delay_seconds
        FROM src_orders))
GROUP BY order_day, delay_bucket
"""
