"""Sales reports over a folder of shop tables.

Each function takes a session and the folder holding ``customers``,
``products``, ``shop_orders`` and ``order_items`` as Parquet, and returns the
report as a lazy DataFrame.  The ``*_SQL`` constants state the same reports
in plain SQL over views of those tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.operators import sales
from martlet.sources.tables import load_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return load_table(spark, root, name)


# --- scans and filters ---------------------------------------------------------------------

TABLE_SCAN_SQL = "SELECT * FROM customers"


def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every row and column of the customers table, as stored."""
    return _t(spark, root, "customers")


CUSTOMER_CONTACT_LIST_SQL = "SELECT first_name, last_name, city FROM customers"


def customer_contact_list(spark: SparkSession, root: str) -> DataFrame:
    return sales.project(_t(spark, root, "customers"), ["first_name", "last_name", "city"])


DISTINCT_CATEGORIES_SQL = "SELECT DISTINCT category FROM products"


def distinct_categories(spark: SparkSession, root: str) -> DataFrame:
    return sales.distinct_values(_t(spark, root, "products"), ["category"])


ORDERS_WITH_STATUS_SQL = "SELECT * FROM shop_orders WHERE status = 'Delivered'"


def orders_with_status(spark: SparkSession, root: str, status: str = "Delivered") -> DataFrame:
    return sales.orders_with_status(_t(spark, root, "shop_orders"), status)


PRODUCTS_IN_CATEGORY_ABOVE_PRICE_SQL = (
    "SELECT * FROM products WHERE category = 'Electronics' AND unit_price > 2000"
)


def products_in_category_above_price(
    spark: SparkSession, root: str, category: str = "Electronics", price: float = 2000
) -> DataFrame:
    return sales.products_above(_t(spark, root, "products"), category, price)


CUSTOMERS_JOINED_IN_STATE_SQL = """
WITH top_state AS (
    SELECT state FROM customers WHERE state IS NOT NULL
    GROUP BY state ORDER BY count(*) DESC, state LIMIT 1
)
SELECT c.* FROM customers c
WHERE c.state = (SELECT state FROM top_state)
  AND c.join_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
"""


def most_common_state(customers: DataFrame) -> str | None:
    """The state with the most customer rows (ties by name), for a default report."""
    row = (
        customers.where(F.col("state").isNotNull())
        .groupBy("state")
        .count()
        .orderBy(F.col("count").desc(), F.col("state"))
        .first()
    )
    return row["state"] if row else None


def customers_joined_in_state(
    spark: SparkSession, root: str, state: str | None = None, start: str = "2024-01-01", end: str = "2024-12-31"
) -> DataFrame:
    """Customers of ``state`` who joined in ``[start, end]``; by default the largest state."""
    customers = _t(spark, root, "customers")
    chosen = state if state is not None else most_common_state(customers)
    return sales.customers_joined(customers, chosen, start, end)


ORDERS_IN_PERIOD_EXCLUDING_SQL = """
SELECT * FROM shop_orders
WHERE order_date BETWEEN DATE '2024-08-10' AND DATE '2024-08-25'
  AND status IS NOT NULL AND status <> 'Cancelled'
"""


def orders_in_period_excluding(
    spark: SparkSession, root: str, start: str = "2024-08-10", end: str = "2024-08-25", exclude: str = "Cancelled"
) -> DataFrame:
    return sales.orders_in_period(_t(spark, root, "shop_orders"), start, end, exclude)


ORDERS_ON_DATE_SQL = "SELECT * FROM shop_orders WHERE order_date = DATE '2024-08-15'"


def orders_on_date(spark: SparkSession, root: str, day: str = "2024-08-15") -> DataFrame:
    return sales.orders_on(_t(spark, root, "shop_orders"), day)


CUSTOMERS_JOINED_IN_YEAR_SQL = (
    "SELECT * FROM customers WHERE join_date >= DATE '2024-01-01' AND join_date < DATE '2025-01-01'"
)


def customers_joined_in_year(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    return sales.joined_in_year(_t(spark, root, "customers"), year)


# --- aggregates -----------------------------------------------------------------------------

ORDER_COUNT_SQL = "SELECT count(*) AS total_orders FROM shop_orders"


def order_count(spark: SparkSession, root: str) -> DataFrame:
    return sales.order_count(_t(spark, root, "shop_orders"))


DELIVERED_REVENUE_SQL = """
SELECT CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue
FROM shop_orders WHERE status = 'Delivered'
"""


def delivered_revenue(spark: SparkSession, root: str, status: str = "Delivered") -> DataFrame:
    return sales.revenue(_t(spark, root, "shop_orders"), status)


# Exact mean in integer cents, rounded half away from zero.
_ROUNDED_MEAN_CENTS = """
CAST(CASE WHEN count(unit_price) = 0 THEN NULL ELSE
  CAST(sign(sum(CAST(unit_price * 100 AS BIGINT)))
       * ((2 * abs(sum(CAST(unit_price * 100 AS BIGINT))) + count(unit_price)) // (2 * count(unit_price)))
       AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2))
END AS DECIMAL(14,2))"""

AVERAGE_PRICE_BY_CATEGORY_SQL = f"""
SELECT category, {_ROUNDED_MEAN_CENTS} AS average_price
FROM products GROUP BY category
"""


def average_price_by_category(spark: SparkSession, root: str) -> DataFrame:
    return sales.average_price(_t(spark, root, "products"))


CATEGORIES_ABOVE_AVERAGE_PRICE_SQL = f"""
SELECT category, {_ROUNDED_MEAN_CENTS} AS average_price
FROM products GROUP BY category
HAVING count(unit_price) > 0 AND sum(unit_price) > 2000 * count(unit_price)
"""


def categories_above_average_price(spark: SparkSession, root: str, bound: float = 2000) -> DataFrame:
    return sales.average_price(_t(spark, root, "products"), above=bound)


PRICE_RANGE_BY_CATEGORY_SQL = """
SELECT category, max(unit_price) AS most_expensive, min(unit_price) AS cheapest
FROM products GROUP BY category
"""


def price_range_by_category(spark: SparkSession, root: str) -> DataFrame:
    return sales.price_range(_t(spark, root, "products"))


REVENUE_BY_STATUS_SQL = """
SELECT status, count(*) AS total_orders, CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue
FROM shop_orders GROUP BY status
ORDER BY total_revenue DESC NULLS LAST, status ASC NULLS LAST
"""


def revenue_by_status(spark: SparkSession, root: str) -> DataFrame:
    return sales.revenue_by_status(_t(spark, root, "shop_orders"))


DELIVERY_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE status = 'Delivered') AS delivered,
       count(*) FILTER (WHERE status <> 'Delivered') AS not_delivered
FROM shop_orders
"""


def delivery_counts(spark: SparkSession, root: str) -> DataFrame:
    return sales.delivery_counts(_t(spark, root, "shop_orders"))


PRODUCT_PRICE_TIERS_SQL = """
SELECT product_name, unit_price,
       CASE WHEN unit_price < 1000 THEN 'Budget'
            WHEN unit_price BETWEEN 1000 AND 3000 THEN 'Mid-Range'
            ELSE 'Premium' END AS price_tier
FROM products
"""


def product_price_tiers(spark: SparkSession, root: str, low: float = 1000, high: float = 3000) -> DataFrame:
    return sales.product_price_tiers(_t(spark, root, "products"), low, high)


# --- joins ----------------------------------------------------------------------------------

ORDERS_WITH_CUSTOMERS_SQL = """
SELECT o.order_id, o.order_date, c.first_name, c.last_name, o.total_amount
FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
"""


def orders_with_customers(spark: SparkSession, root: str) -> DataFrame:
    return sales.orders_with_customers(_t(spark, root, "shop_orders"), _t(spark, root, "customers"))


CUSTOMER_ORDERS_LEFT_SQL = """
SELECT c.customer_id, c.first_name, c.last_name, o.order_id, o.order_date, o.status
FROM customers c LEFT JOIN shop_orders o ON c.customer_id = o.customer_id
ORDER BY c.customer_id
"""


def customer_orders_left(spark: SparkSession, root: str) -> DataFrame:
    return sales.customer_orders_left(_t(spark, root, "customers"), _t(spark, root, "shop_orders"))


_CUSTOMER_ORDER_COLUMNS = """
c.customer_id, c.first_name, c.last_name, c.email, c.city, c.state, c.join_date, c.is_premium,
o.order_id, o.customer_id AS order_customer_id, o.order_date, o.status, o.total_amount, o.ingested_at"""

ORDERS_WITH_OPTIONAL_CUSTOMER_SQL = f"""
SELECT {_CUSTOMER_ORDER_COLUMNS}
FROM customers c RIGHT JOIN shop_orders o ON c.customer_id = o.customer_id
"""


def orders_with_optional_customer(spark: SparkSession, root: str) -> DataFrame:
    return sales.customer_orders(_t(spark, root, "customers"), _t(spark, root, "shop_orders"), "right")


CUSTOMER_ORDERS_FULL_SQL = f"""
SELECT {_CUSTOMER_ORDER_COLUMNS}
FROM customers c FULL JOIN shop_orders o ON c.customer_id = o.customer_id
"""


def customer_orders_full(spark: SparkSession, root: str) -> DataFrame:
    return sales.customer_orders(_t(spark, root, "customers"), _t(spark, root, "shop_orders"), "full")


UNMATCHED_CUSTOMERS_AND_ORDERS_SQL = """
SELECT 'customer' AS side, c.customer_id, CAST(NULL AS BIGINT) AS order_id
FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = c.customer_id)
UNION ALL
SELECT 'order' AS side, o.customer_id, o.order_id
FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
"""


def unmatched_customers_and_orders(spark: SparkSession, root: str) -> DataFrame:
    return sales.unmatched(_t(spark, root, "customers"), _t(spark, root, "shop_orders"))


ORDER_LINES_DETAIL_SQL = """
SELECT o.order_id, p.product_name, i.quantity, i.unit_price, i.discount_pct
FROM order_items i
JOIN shop_orders o ON i.order_id = o.order_id
JOIN products p ON i.product_id = p.product_id
ORDER BY o.order_id
"""


def order_lines_detail(spark: SparkSession, root: str) -> DataFrame:
    return sales.order_lines(
        _t(spark, root, "shop_orders"), _t(spark, root, "order_items"), _t(spark, root, "products")
    )


# --- summaries ------------------------------------------------------------------------------

CUSTOMER_SALES_SUMMARY_SQL = """
WITH ids AS (SELECT DISTINCT customer_id FROM customers),
per AS (
    SELECT customer_id, count(*) AS n,
           sum(CASE WHEN status = 'Delivered' THEN total_amount END) AS d,
           min(order_date) AS f, max(order_date) AS l
    FROM shop_orders GROUP BY customer_id
)
SELECT ids.customer_id,
       CAST(coalesce(per.n, 0) AS BIGINT) AS orders,
       CAST(coalesce(per.d, 0) AS DECIMAL(22,2)) AS delivered_revenue,
       per.f AS first_order_date, per.l AS last_order_date
FROM ids LEFT JOIN per ON ids.customer_id = per.customer_id
"""


def customer_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    return sales.customer_sales_summary(_t(spark, root, "customers"), _t(spark, root, "shop_orders"))


CATEGORY_SALES_SQL = """
WITH p AS (SELECT DISTINCT * FROM products)
SELECT p.category,
       count(*) AS lines,
       CAST(sum(i.quantity) AS BIGINT) AS units,
       CAST(round(sum(i.quantity * i.unit_price), 2) AS DECIMAL(24,2)) AS gross_revenue,
       CAST(round(sum(i.quantity * i.unit_price * (100 - coalesce(i.discount_pct, 0)))
                  * CAST(0.01 AS DECIMAL(3,2)), 2) AS DECIMAL(24,2)) AS net_revenue
FROM order_items i JOIN p ON i.product_id = p.product_id
GROUP BY p.category
"""


def category_sales(spark: SparkSession, root: str) -> DataFrame:
    return sales.category_sales(_t(spark, root, "order_items"), _t(spark, root, "products"))


DELIVERED_REVENUE_BY_STATE_SQL = """
WITH c AS (SELECT DISTINCT * FROM customers)
SELECT c.state, count(*) AS orders, CAST(sum(o.total_amount) AS DECIMAL(22,2)) AS revenue
FROM shop_orders o JOIN c ON o.customer_id = c.customer_id
WHERE o.status = 'Delivered'
GROUP BY c.state
"""


def delivered_revenue_by_state(spark: SparkSession, root: str) -> DataFrame:
    return sales.delivered_revenue_by_state(_t(spark, root, "shop_orders"), _t(spark, root, "customers"))


MONTHLY_REVENUE_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
       count(*) AS orders,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue,
       CAST(coalesce(sum(CASE WHEN status = 'Delivered' THEN total_amount END), 0) AS DECIMAL(22,2))
           AS delivered_revenue
FROM shop_orders WHERE order_date IS NOT NULL
GROUP BY 1 ORDER BY 1
"""


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return sales.monthly_revenue(_t(spark, root, "shop_orders"))


PRICE_TIER_SALES_SQL = """
WITH p AS (SELECT DISTINCT * FROM products)
SELECT CASE WHEN p.unit_price < 1000 THEN 'Budget'
            WHEN p.unit_price BETWEEN 1000 AND 3000 THEN 'Mid-Range'
            ELSE 'Premium' END AS price_tier,
       count(*) AS lines,
       CAST(sum(i.quantity) AS BIGINT) AS units,
       CAST(sum(i.quantity * i.unit_price) AS DECIMAL(24,2)) AS gross_revenue
FROM order_items i JOIN p ON i.product_id = p.product_id
GROUP BY 1
"""


def price_tier_sales(spark: SparkSession, root: str) -> DataFrame:
    return sales.price_tier_sales(_t(spark, root, "order_items"), _t(spark, root, "products"))


TOP_CUSTOMERS_BY_REVENUE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_id) AS INTEGER) AS rank,
       customer_id, revenue, orders
FROM (
    SELECT customer_id, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue, count(*) AS orders
    FROM shop_orders WHERE status = 'Delivered' GROUP BY customer_id
)
ORDER BY revenue DESC, customer_id LIMIT 10
"""


def top_customers_by_revenue(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return sales.top_customers_by_revenue(_t(spark, root, "shop_orders"), k)


PREMIUM_ORDER_SHARE_SQL = """
WITH c AS (SELECT DISTINCT * FROM customers)
SELECT c.is_premium, count(*) AS orders, CAST(sum(o.total_amount) AS DECIMAL(22,2)) AS revenue
FROM shop_orders o JOIN c ON o.customer_id = c.customer_id
GROUP BY c.is_premium
"""


def premium_order_share(spark: SparkSession, root: str) -> DataFrame:
    return sales.premium_order_share(_t(spark, root, "shop_orders"), _t(spark, root, "customers"))


ORDER_TOTAL_MISMATCHES_SQL = """
WITH t AS (SELECT DISTINCT order_id, total_amount FROM shop_orders),
l AS (
    SELECT order_id,
           CAST(round(sum(quantity * unit_price), 2) AS DECIMAL(24,2)) AS gross_total,
           CAST(round(sum(quantity * unit_price * (100 - coalesce(discount_pct, 0))) * CAST(0.01 AS DECIMAL(3,2)), 2)
                AS DECIMAL(24,2)) AS net_total
    FROM order_items GROUP BY order_id
)
SELECT t.order_id, t.total_amount, l.gross_total, l.net_total
FROM t JOIN l ON t.order_id = l.order_id
WHERE NOT coalesce(t.total_amount = l.gross_total, false) AND NOT coalesce(t.total_amount = l.net_total, false)
"""


def order_total_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose stored total matches neither the gross nor the net sum of their lines."""
    return sales.order_total_mismatches(_t(spark, root, "shop_orders"), _t(spark, root, "order_items"))


REPEAT_CUSTOMER_RATE_SQL = """
WITH ids AS (SELECT customer_id, min(join_date) AS joined FROM customers GROUP BY customer_id),
d AS (SELECT customer_id, count(*) AS n FROM shop_orders WHERE status = 'Delivered' GROUP BY customer_id),
per AS (
    SELECT CAST(date_trunc('month', ids.joined) AS DATE) AS join_month, coalesce(d.n, 0) >= 2 AS rep
    FROM ids LEFT JOIN d ON ids.customer_id = d.customer_id
)
SELECT join_month, count(*) AS customers, count(*) FILTER (WHERE rep) AS repeat_customers,
       CAST(count(*) FILTER (WHERE rep) AS DOUBLE) / count(*) AS repeat_share
FROM per GROUP BY join_month
"""


def repeat_customer_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of customers with two or more delivered orders, per month of joining."""
    return sales.repeat_customer_rate(_t(spark, root, "customers"), _t(spark, root, "shop_orders"))


PRODUCT_SALES_RANKING_SQL = """
WITH l AS (
    SELECT product_id, sum(quantity) AS units, sum(quantity * unit_price * (100 - coalesce(discount_pct, 0))) AS net
    FROM order_items GROUP BY product_id
),
t AS (
    SELECT p.category, p.product_id, CAST(coalesce(l.units, 0) AS BIGINT) AS units,
           CAST(round(coalesce(l.net, 0) * CAST(0.01 AS DECIMAL(3,2)), 2) AS DECIMAL(24,2)) AS net_revenue
    FROM (SELECT DISTINCT product_id, category FROM products) p LEFT JOIN l ON p.product_id = l.product_id
)
SELECT category, rank() OVER (PARTITION BY category ORDER BY net_revenue DESC) AS rank, product_id, units, net_revenue
FROM t
"""


def product_sales_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Every product's units and net revenue, ranked by revenue within its category."""
    return sales.product_sales_ranking(_t(spark, root, "products"), _t(spark, root, "order_items"))


PRODUCTS_ORDERED_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS orders FROM h GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
       any_value(na.orders) AS orders_a, any_value(nb.orders) AS orders_b
FROM h a JOIN h b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN n na ON na.product_id = a.product_id JOIN n nb ON nb.product_id = b.product_id
GROUP BY a.product_id, b.product_id
"""


def products_ordered_together(spark: SparkSession, root: str) -> DataFrame:
    """How often each two products are in one order, next to how often each is ordered."""
    return sales.products_ordered_together(_t(spark, root, "order_items"))
