"""Sales operators: filters, joins and aggregates over the shop's tables.

All comparisons on text are exact (case and spaces matter), nulls never
match a filter, and sums of decimals stay exact decimals.  Aggregations over
order lines are pre-aggregated per product before any join, so the best
seller's lines collapse map-side instead of landing in one task.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.functions.dates import as_date, between_dates, in_year, month_start, year_of
from martlet.functions.pricing import price_tier, round_money, rounded_mean
from martlet.operators import joins
from martlet.operators.ordering import rank_within

ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "status", "total_amount", "ingested_at"]
CUSTOMER_COLUMNS = [
    "customer_id", "first_name", "last_name", "email", "city", "state", "join_date", "is_premium",
]
DELIVERED = "Delivered"
MONEY = T.DecimalType(22, 2)


def _dec(x: float | int | Decimal | str) -> Decimal:
    return x if isinstance(x, Decimal) else Decimal(str(x))


# --- projections and filters -------------------------------------------------------------


def project(df: DataFrame, cols: list[str]) -> DataFrame:
    """An ordered subset of columns."""
    return df.select(*cols)


def orders_with_status(orders: DataFrame, status: str = DELIVERED) -> DataFrame:
    return orders.where(F.col("status") == F.lit(status))


def products_above(products: DataFrame, category: str = "Electronics", price: float = 2000) -> DataFrame:
    """Products of one category priced strictly above ``price``."""
    return products.where((F.col("category") == F.lit(category)) & (F.col("unit_price") > F.lit(_dec(price))))


def customers_joined(
    customers: DataFrame, state: str, start: str | dt.date = "2024-01-01", end: str | dt.date = "2024-12-31"
) -> DataFrame:
    """Customers of ``state`` who joined from ``start`` to ``end`` inclusive."""
    return customers.where((F.col("state") == F.lit(state)) & between_dates(F.col("join_date"), start, end))


def orders_in_period(
    orders: DataFrame,
    start: str | dt.date = "2024-08-10",
    end: str | dt.date = "2024-08-25",
    exclude: str = "Cancelled",
) -> DataFrame:
    """Orders dated in ``[start, end]`` whose status is present and not ``exclude``."""
    return orders.where(
        between_dates(F.col("order_date"), start, end)
        & F.col("status").isNotNull()
        & (F.col("status") != F.lit(exclude))
    )


def orders_on(orders: DataFrame, day: str | dt.date = "2024-08-15") -> DataFrame:
    return orders.where(F.col("order_date") == F.lit(as_date(day)))


def joined_in_year(customers: DataFrame, year: int = 2024, as_range: bool = True) -> DataFrame:
    """Customers who joined in ``year``.

    ``as_range`` states the year as bounds on the bare column, which the
    Parquet scan can use; the other form applies ``year()`` to every row.
    """
    cond = in_year(F.col("join_date"), year) if as_range else (year_of(F.col("join_date")) == year)
    return customers.where(cond)


# --- scalar classification ----------------------------------------------------------------


def product_price_tiers(products: DataFrame, low: float = 1000, high: float = 3000) -> DataFrame:
    return products.select(
        "product_name", "unit_price", price_tier(F.col("unit_price"), low, high).alias("price_tier")
    )


# --- joins --------------------------------------------------------------------------------


def orders_with_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each order with its customer's name; orders of unknown customers drop out."""
    c = customers.select("customer_id", "first_name", "last_name")
    return orders.join(c, "customer_id", "inner").select(
        "order_id", "order_date", "first_name", "last_name", "total_amount"
    )


def _orders_renamed(orders: DataFrame) -> DataFrame:
    return orders.withColumnRenamed("customer_id", "order_customer_id")


def customer_orders(customers: DataFrame, orders: DataFrame, how: str = "left") -> DataFrame:
    """Customers beside their orders: ``left``, ``right``, ``inner`` or ``full``.

    The order's ``customer_id`` is kept as ``order_customer_id`` so both
    sides' keys survive.  Every pair of matching rows gives a row.
    """
    o = _orders_renamed(orders)
    if how == "inner":
        out = customers.join(o, customers["customer_id"] == o["order_customer_id"], "inner")
    elif how == "left":
        out = joins.left_outer(customers, o, "customer_id", "order_customer_id")
    elif how == "right":
        out = joins.right_outer(customers, o, "customer_id", "order_customer_id")
    elif how == "full":
        out = joins.full_outer(customers, o, "customer_id", "order_customer_id")
    else:
        raise ValueError(f"unknown join type {how!r}")
    order_cols = ["order_id", "order_customer_id", "order_date", "status", "total_amount", "ingested_at"]
    return out.select(*customers.columns, *[c for c in order_cols if c in out.columns])


def customer_orders_left(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every customer with each order, customers without orders once, by customer id."""
    return (
        customer_orders(customers, orders, "left")
        .select("customer_id", "first_name", "last_name", "order_id", "order_date", "status")
        .orderBy(F.col("customer_id").asc_nulls_last(), "order_id")
    )


def unmatched(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers without any order and orders without a known customer, tagged by side."""
    lonely = joins.without_match(customers, "customer_id", orders, "customer_id").select(
        F.lit("customer").alias("side"), "customer_id", F.lit(None).cast("bigint").alias("order_id")
    )
    orphans = joins.without_match(orders, "customer_id", customers, "customer_id").select(
        F.lit("order").alias("side"), "customer_id", "order_id"
    )
    return lonely.unionByName(orphans)


def order_lines(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Each line with its order id, product name, quantity, the line's price and discount."""
    o = orders.select("order_id")
    p = products.select("product_id", "product_name")
    return (
        items.join(o, "order_id", "inner")
        .join(p, "product_id", "inner")
        .select("order_id", "product_name", "quantity", "unit_price", "discount_pct")
        .orderBy(F.col("order_id").asc_nulls_last())
    )


# --- aggregates ---------------------------------------------------------------------------


def distinct_values(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*cols).distinct()


def order_count(orders: DataFrame) -> DataFrame:
    return orders.agg(F.count(F.lit(1)).alias("total_orders"))


def revenue(orders: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Exact sum of totals of orders with ``status``; null when none match."""
    return orders.where(F.col("status") == F.lit(status)).agg(
        F.sum("total_amount").cast(MONEY).alias("total_revenue")
    )


def average_price(products: DataFrame, above: float | None = None) -> DataFrame:
    """Mean list price per category, rounded once to two decimals.

    With ``above``, keep categories whose exact, unrounded mean is strictly
    greater than it; the comparison is ``sum > above * count`` so no rounded
    value decides it.
    """
    g = products.groupBy("category").agg(
        F.sum("unit_price").alias("_sum"), F.count("unit_price").alias("_n")
    )
    if above is not None:
        g = g.where((F.col("_n") > 0) & (F.col("_sum") > F.lit(_dec(above)) * F.col("_n")))
    return g.select("category", rounded_mean(F.col("_sum"), F.col("_n")).alias("average_price"))


def price_range(products: DataFrame) -> DataFrame:
    return products.groupBy("category").agg(
        F.max("unit_price").alias("most_expensive"), F.min("unit_price").alias("cheapest")
    )


def revenue_by_status(orders: DataFrame) -> DataFrame:
    """Orders and summed totals per exact status, highest revenue first."""
    return (
        orders.groupBy("status")
        .agg(F.count(F.lit(1)).alias("total_orders"), F.sum("total_amount").cast(MONEY).alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("status").asc_nulls_last())
    )


def delivery_counts(orders: DataFrame) -> DataFrame:
    """Delivered and not-delivered counts in one scan; null statuses are in neither."""
    s = F.col("status")
    return orders.agg(
        F.count_if(s == F.lit(DELIVERED)).alias("delivered"),
        F.count_if(s != F.lit(DELIVERED)).alias("not_delivered"),
    )


def _order_totals_by_customer(orders: DataFrame) -> DataFrame:
    """Per customer: order rows, their summed totals, delivered totals, first and last date."""
    delivered = F.when(F.col("status") == F.lit(DELIVERED), F.col("total_amount"))
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").alias("revenue"),
        F.sum(delivered).alias("delivered_revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def customer_sales_summary(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders, delivered revenue and first/last order date per customer, customers without orders included."""
    ids = customers.select("customer_id").distinct()
    per = _order_totals_by_customer(orders)
    return ids.join(per, "customer_id", "left").select(
        "customer_id",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("delivered_revenue"), F.lit(Decimal("0.00"))).cast(MONEY).alias("delivered_revenue"),
        "first_order_date",
        "last_order_date",
    )


def _distinct_attribute(table: DataFrame, key: str, attribute: str) -> DataFrame:
    """``(key, attribute)`` of each distinct row, so exact repeats match once and differing rows each match."""
    return table.distinct().select(key, attribute)


def delivered_revenue_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    per = (
        orders.where(F.col("status") == F.lit(DELIVERED))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("s"))
    )
    return (
        per.join(_distinct_attribute(customers, "customer_id", "state"), "customer_id", "inner")
        .groupBy("state")
        .agg(F.sum("n").cast("bigint").alias("orders"), F.sum("s").cast(MONEY).alias("revenue"))
    )


def premium_order_share(orders: DataFrame, customers: DataFrame) -> DataFrame:
    per = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("s"))
    return (
        per.join(_distinct_attribute(customers, "customer_id", "is_premium"), "customer_id", "inner")
        .groupBy("is_premium")
        .agg(F.sum("n").cast("bigint").alias("orders"), F.sum("s").cast(MONEY).alias("revenue"))
    )


def monthly_revenue(orders: DataFrame) -> DataFrame:
    delivered = F.when(F.col("status") == F.lit(DELIVERED), F.col("total_amount"))
    return (
        orders.where(F.col("order_date").isNotNull())
        .groupBy(month_start(F.col("order_date")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("total_amount").cast(MONEY).alias("revenue"),
            F.coalesce(F.sum(delivered), F.lit(Decimal("0.00"))).cast(MONEY).alias("delivered_revenue"),
        )
        .orderBy("month")
    )


def _net_x100() -> Column:
    """A line's exact ``quantity * unit_price * (100 - discount_pct)``; a missing discount is 0."""
    discount = F.coalesce(F.col("discount_pct"), F.lit(Decimal("0.00")))
    return F.col("quantity") * F.col("unit_price") * (F.lit(Decimal("100")) - discount)


def _money_from_x100(value: Column) -> Column:
    return round_money(value * F.lit(Decimal("0.01"))).cast(T.DecimalType(24, 2))


def net_amount() -> Column:
    """What an order line comes to after its discount, rounded once; null without quantity or price."""
    return _money_from_x100(_net_x100())


def product_sales_ranking(products: DataFrame, items: DataFrame) -> DataFrame:
    """Units and net revenue of each product and category, with the rank by revenue in the category.

    Lines are summed per product before the join, so the ranking only sees the product list, and a
    category with most of the products is ranked by many tasks.
    """
    sold = items.groupBy("product_id").agg(F.sum("quantity").alias("_units"), F.sum(_net_x100()).alias("_net"))
    listed = products.select("product_id", "category").distinct().join(sold, "product_id", "left")
    totals = listed.select("category", "product_id", F.coalesce("_units", F.lit(0)).cast("bigint").alias("units"),
                           F.coalesce(_money_from_x100(F.col("_net")), F.lit(Decimal("0.00"))).cast("decimal(24,2)").alias("net_revenue"))
    return rank_within(totals, "category", "net_revenue").select("category", "rank", "product_id", "units", "net_revenue")


def products_ordered_together(items: DataFrame) -> DataFrame:
    """For each two products with a common order: the orders that hold both, and those that hold each.

    Every order counts a product once; lines without order or product are left out.  The self-join is on the order, so it only makes pairs that
    are in the result, and they are counted before they are shuffled.
    """
    held = items.select("order_id", "product_id").dropna().distinct()
    orders = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    a, b = (held.select("order_id", F.col("product_id").alias(f"product_{side}")) for side in "ab")
    pairs = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("orders_together"))
    for side in "ab":
        pairs = pairs.join(orders.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}")),
                           f"product_{side}")
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b")


def _line_totals_by_product(items: DataFrame) -> DataFrame:
    """Per product: lines, units, exact gross and exact gross * (100 - discount)."""
    gross = F.col("quantity") * F.col("unit_price")
    discount = F.coalesce(F.col("discount_pct"), F.lit(Decimal("0.00")))
    return items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum(gross).alias("gross"),
        F.sum(gross * (F.lit(Decimal("100")) - discount)).alias("net_x100"),
    )


def category_sales(items: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, units, gross and net revenue of order lines per product category."""
    revenue_type = T.DecimalType(24, 2)
    per = _line_totals_by_product(items)
    return (
        per.join(_distinct_attribute(products, "product_id", "category"), "product_id", "inner")
        .groupBy("category")
        .agg(
            F.sum("lines").cast("bigint").alias("lines"),
            F.sum("units").cast("bigint").alias("units"),
            F.sum("gross").alias("g"),
            F.sum("net_x100").alias("n"),
        )
        .select(
            "category",
            "lines",
            "units",
            round_money(F.col("g")).cast(revenue_type).alias("gross_revenue"),
            round_money(F.col("n") * F.lit(Decimal("0.01"))).cast(revenue_type).alias("net_revenue"),
        )
    )


def price_tier_sales(items: DataFrame, products: DataFrame, low: float = 1000, high: float = 3000) -> DataFrame:
    """Lines, units and gross revenue per price tier of the product's list price."""
    per = _line_totals_by_product(items)
    tiers = _distinct_attribute(products, "product_id", "unit_price").select(
        "product_id", price_tier(F.col("unit_price"), low, high).alias("price_tier")
    )
    return (
        per.join(tiers, "product_id", "inner")
        .groupBy("price_tier")
        .agg(
            F.sum("lines").cast("bigint").alias("lines"),
            F.sum("units").cast("bigint").alias("units"),
            F.sum("gross").cast(T.DecimalType(24, 2)).alias("gross_revenue"),
        )
    )


def top_customers_by_revenue(orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customer ids with the highest delivered revenue, ties by id."""
    order = [F.col("revenue").desc_nulls_last(), F.col("customer_id").asc_nulls_last()]
    top = (
        orders.where(F.col("status") == F.lit(DELIVERED))
        .groupBy("customer_id")
        .agg(F.sum("total_amount").cast(MONEY).alias("revenue"), F.count(F.lit(1)).alias("orders"))
        .orderBy(*order)
        .limit(k)
    )
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "customer_id", "revenue", "orders"
    )


def order_total_mismatches(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose stored total equals neither the gross nor the net sum of their lines.

    Totals are recorded by the order service and are not derived from lines;
    this report finds the orders where the two disagree either way.  Lines
    are summed per order before the join; each distinct ``(order_id,
    total_amount)`` of the orders is checked once.
    """
    money = T.DecimalType(24, 2)
    gross = F.col("quantity") * F.col("unit_price")
    discount = F.coalesce(F.col("discount_pct"), F.lit(Decimal("0.00")))
    per_order = items.groupBy("order_id").agg(
        F.sum(gross).alias("_g"), F.sum(gross * (F.lit(Decimal("100")) - discount)).alias("_n")
    ).select(
        "order_id",
        round_money(F.col("_g")).cast(money).alias("gross_total"),
        round_money(F.col("_n") * F.lit(Decimal("0.01"))).cast(money).alias("net_total"),
    )
    totals = orders.select("order_id", "total_amount").distinct()
    j = totals.join(per_order, "order_id", "inner")
    matches_gross = F.coalesce(F.col("total_amount") == F.col("gross_total"), F.lit(False))
    matches_net = F.coalesce(F.col("total_amount") == F.col("net_total"), F.lit(False))
    return j.where(~matches_gross & ~matches_net).select("order_id", "total_amount", "gross_total", "net_total")


def repeat_customer_rate(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per month of joining: customers, those with two or more delivered orders, and their share.

    Each distinct customer id counts once, in the month of its earliest
    known join date (ids without one form a null month).  Delivered orders
    are counted per id before the join, so a customer with many orders is
    one row on the join.
    """
    ids = customers.groupBy("customer_id").agg(F.min("join_date").alias("_joined"))
    delivered = (
        orders.where(F.col("status") == F.lit(DELIVERED))
        .groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    )
    per = ids.join(delivered, "customer_id", "left").select(
        month_start(F.col("_joined")).alias("join_month"),
        (F.coalesce(F.col("_n"), F.lit(0)) >= 2).alias("_repeat"),
    )
    return per.groupBy("join_month").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("_repeat")).alias("repeat_customers")
    ).select("join_month", "customers", "repeat_customers",
             (F.col("repeat_customers") / F.col("customers")).cast("double").alias("repeat_share"))
