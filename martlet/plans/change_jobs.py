"""Jobs that change the shop's tables and publish them as new snapshot versions.

Each ``*_report`` style function takes a session and a folder of tables,
runs the change into a fresh snapshot folder under the session's shared
folder, and returns the changed table read back from what was written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.operators import changes
from martlet.operators.cleaning import drop_duplicates
from martlet.operators.batches import rule_names
from martlet.session import scratch_path
from martlet.sources import snapshots
from martlet.sources.curves import write_along_curve
from martlet.sources.layouts import read_layout, write_layout
from martlet.sources.tables import load_table
from martlet.specs import CUSTOMERS, INCOMING_ORDER_ITEMS, ORDER_STATUSES, PRODUCTS, SHOP_ORDERS


def _base(root: str, name: str) -> dict[str, list[str]]:
    return {name: [f"{root.rstrip('/')}/{name}.parquet"]}


# --- bulk stock update ----------------------------------------------------------------------

UPDATE_STOCK_SQL = """
WITH d AS (SELECT product_id, sum(quantity) AS q FROM incoming_order_items GROUP BY product_id)
SELECT p.product_id, p.product_name, p.category, p.brand, p.unit_price,
       CAST(p.stock_qty - coalesce(d.q, 0) AS INTEGER) AS stock_qty
FROM products p LEFT JOIN d ON p.product_id = d.product_id
"""


def update_stock(spark: SparkSession, root: str) -> DataFrame:
    """Every product row with stock lowered by the summed quantity of all incoming lines for it."""
    products = load_table(spark, root, "products")
    lines = load_table(spark, root, "incoming_order_items")
    return changes.apply_deltas(products, lines, "product_id", "stock_qty", "quantity")


# --- positional append of incoming headers --------------------------------------------------

APPEND_INCOMING_ORDERS_SQL = """
SELECT * FROM shop_orders
UNION ALL
SELECT order_id, customer_id, order_date, status, total_amount, CAST(NULL AS TIMESTAMP) AS ingested_at
FROM incoming_orders
"""


def append_orders(spark: SparkSession, orders_root: str, incoming: DataFrame,
                  base: dict[str, list[str]] | None = None) -> DataFrame:
    """Append ``incoming`` (fields after ``batch_id`` taken by position) to the orders table.

    Only the new rows are written; the new version lists the earlier data
    folders plus the new one, and becomes visible once the write is done.
    """
    rows = changes.positional(incoming, SHOP_ORDERS, skip=1)
    version = snapshots.commit(spark, orders_root, appends={"shop_orders": rows}, base=base)
    return snapshots.read_table(spark, orders_root, "shop_orders", version)


def append_incoming_orders(spark: SparkSession, root: str) -> DataFrame:
    return append_orders(spark, scratch_path(spark, "orders"), load_table(spark, root, "incoming_orders"),
                         base=_base(root, "shop_orders"))


# --- order date of a run --------------------------------------------------------------------

STAMP_ORDER_DATE_SQL = """
SELECT batch_id, order_id, customer_id, CURRENT_DATE AS order_date, status, total_amount FROM incoming_orders
"""


def stamp_order_date(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    return changes.with_order_date(load_table(spark, root, "incoming_orders"), as_of)


# --- declared defaults for omitted fields ---------------------------------------------------

APPLY_DEFAULTS_SQL = """
SELECT batch_id, item_id, order_id, product_id, quantity, unit_price,
       CASE WHEN item_id % 2 = 0 THEN CAST(0 AS DECIMAL(5,2)) ELSE discount_pct END AS discount_pct
FROM incoming_order_items
"""


def order_line_feed(feed: DataFrame, text: str = "value") -> DataFrame:
    """Typed incoming order lines from JSON records; omitted fields take declared defaults."""
    return changes.apply_defaults(feed, INCOMING_ORDER_ITEMS, text)


# --- latest change per customer -------------------------------------------------------------

_CUSTOMER_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in CUSTOMERS.names[1:])

UPSERT_CUSTOMERS_SQL = f"""
WITH a AS (
    SELECT customer_id, first_name, last_name, email, city, state, join_date, is_premium, updated_at, 1 AS src
    FROM customer_updates
    UNION ALL
    SELECT *, CAST(NULL AS TIMESTAMP) AS updated_at, 0 AS src FROM customers
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id
        ORDER BY src DESC, updated_at DESC NULLS LAST, {_CUSTOMER_ORDER}) AS rn
    FROM a
)
SELECT customer_id, first_name, last_name, email, city, state, join_date, is_premium, updated_at
FROM r WHERE rn = 1
"""


def merge_customers(spark: SparkSession, customers_root: str, customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` into ``customers`` (latest ``updated_at`` wins) and publish the result."""
    merged = changes.upsert_latest(customers.select(*CUSTOMERS.names), updates, "customer_id", "updated_at")
    version = snapshots.commit(spark, customers_root, {"customers": merged})
    return snapshots.read_table(spark, customers_root, "customers", version)


def upsert_customers(spark: SparkSession, root: str) -> DataFrame:
    return merge_customers(spark, scratch_path(spark, "customers"), load_table(spark, root, "customers"),
                           load_table(spark, root, "customer_updates"))


# --- product update batches -----------------------------------------------------------------

_PRODUCT_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in PRODUCTS.names[1:])

APPLY_PRODUCT_UPDATES_SQL = f"""
WITH bad AS (
    SELECT DISTINCT batch_id FROM product_updates
    WHERE product_name IS NULL OR unit_price IS NULL OR stock_qty IS NULL
       OR unit_price <= 0 OR stock_qty < 0
       OR length(product_name) > 100 OR length(category) > 50 OR length(brand) > 50
),
ok AS (SELECT * FROM product_updates WHERE batch_id NOT IN (SELECT batch_id FROM bad)),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product_id
        ORDER BY batch_id DESC, updated_at DESC, {_PRODUCT_ORDER}) AS rn
    FROM ok
),
win AS (SELECT product_id, product_name, category, brand, unit_price, stock_qty FROM ranked WHERE rn = 1)
SELECT * FROM (SELECT DISTINCT * FROM products) p WHERE p.product_id NOT IN (SELECT product_id FROM win)
UNION ALL
SELECT * FROM win
"""


def product_batch_rules(updates: DataFrame) -> DataFrame:
    """Per batch, the sorted names of the rules its rows break (empty when it passes)."""
    rules = F.array_compact(F.array(
        F.when(F.col("product_name").isNull() | F.col("unit_price").isNull() | F.col("stock_qty").isNull(),
               F.lit("not_null")),
        F.when(F.col("unit_price") <= 0, F.lit("positive_price")),
        F.when(F.col("stock_qty") < 0, F.lit("stock")),
        F.when((F.length("product_name") > 100) | (F.length("category") > 50) | (F.length("brand") > 50),
               F.lit("length")),
    ))
    broken = rule_names(updates.select("batch_id", rules.alias("_rules")), "batch_id", "_rules")
    batches = updates.select("batch_id").distinct()
    return batches.join(broken, "batch_id", "left").select(
        "batch_id",
        F.coalesce(F.col("failed_rules"), F.array().cast("array<string>")).alias("failed_rules"),
    ).select("batch_id", (F.size("failed_rules") == 0).alias("applied"), "failed_rules")


def apply_product_batches(spark: SparkSession, products_root: str, products: DataFrame,
                          updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply product update batches in order, all or nothing per batch.

    Every rule concerns a single row, so a batch's verdict does not depend on
    earlier batches; the result of applying them in order is, per product,
    the latest row (by ``updated_at``) of the last passing batch holding it.
    Publishes the products table and the per-batch report together.
    """
    report = product_batch_rules(updates)
    passing = updates.join(report.where("applied").select("batch_id"), "batch_id", "left_semi")
    winners = changes.latest_per_key(passing, "product_id", ["batch_id", "updated_at"]).select(*PRODUCTS.names)
    state = drop_duplicates(products.select(*PRODUCTS.names))
    kept = state.join(winners.select("product_id"), "product_id", "left_anti")
    final = kept.unionByName(winners)
    version = snapshots.commit(spark, products_root, {"products": final, "batch_report": report})
    return (snapshots.read_table(spark, products_root, "products", version),
            snapshots.read_table(spark, products_root, "batch_report", version))


def apply_product_updates(spark: SparkSession, root: str) -> DataFrame:
    final, _ = apply_product_batches(spark, scratch_path(spark, "products"), load_table(spark, root, "products"),
                                     load_table(spark, root, "product_updates"))
    return final


# --- chosen rows ----------------------------------------------------------------------------

UPDATE_CHOSEN_STOCK_SQL = """
SELECT product_id, product_name, category, brand, unit_price,
       CAST(CASE WHEN product_id IN (500001, 500002)
                  AND NOT EXISTS (SELECT 1 FROM products WHERE product_id IN (500001, 500002) AND stock_qty < 1)
                 THEN stock_qty - 1 ELSE stock_qty END AS INTEGER) AS stock_qty
FROM products
"""


def lower_chosen_stock(spark: SparkSession, products_root: str, products: DataFrame, product_ids: Sequence[int],
                       amount: int = 1) -> tuple[DataFrame, DataFrame]:
    """Lower the stock of the chosen products by ``amount``, or of none if one would fall below 0.

    Publishes the products and a one-row report together and returns both.  The report says whether
    the update was ``applied``, and counts the ``chosen_rows`` and the ``short_rows`` that refused it.
    """
    chosen = F.col("product_id").isin(*product_ids)
    lowered = F.col("stock_qty").cast("bigint") - amount
    short = (lowered < 0) & (lowered < F.col("stock_qty"))
    rows, refusing = products.where(chosen).agg(F.count(F.lit(1)), F.count_if(short)).first()
    report = spark.createDataFrame([(refusing == 0, rows, refusing)], "applied boolean, chosen_rows bigint, short_rows bigint")
    changed = products if refusing else changes.update_where(products, chosen, {"stock_qty": lowered})
    version = snapshots.commit(spark, products_root, {"products": changed, "stock_update": report})
    return (snapshots.read_table(spark, products_root, "products", version),
            snapshots.read_table(spark, products_root, "stock_update", version))


def update_chosen_stock(spark: SparkSession, root: str, product_ids: Sequence[int] = (500001, 500002),
                        amount: int = 1) -> DataFrame:
    """The products after the stock of the chosen ones was lowered, all or none."""
    return lower_chosen_stock(spark, scratch_path(spark, "products"), load_table(spark, root, "products"), product_ids, amount)[0]


REPAIR_ORDER_STATUS_SQL = """
SELECT order_id, customer_id, order_date,
       CASE lower(trim(status, ' ')) WHEN 'pending' THEN 'Pending' WHEN 'shipped' THEN 'Shipped'
           WHEN 'delivered' THEN 'Delivered' WHEN 'cancelled' THEN 'Cancelled' ELSE status END AS status,
       total_amount, ingested_at
FROM shop_orders
"""


def repaired_orders(orders: DataFrame) -> DataFrame:
    """``orders`` with each status that is a declared one but for case and surrounding spaces written as declared."""
    plain = F.lower(F.trim("status"))
    declared = F.coalesce(*[F.when(plain == s.lower(), s) for s in ORDER_STATUSES])
    return changes.update_where(orders, declared.isNotNull(), {"status": declared})


def repair_order_status(spark: SparkSession, root: str) -> DataFrame:
    """Publish the orders with their statuses repaired and read them back."""
    target = scratch_path(spark, "orders")
    version = snapshots.commit(spark, target, {"shop_orders": repaired_orders(load_table(spark, root, "shop_orders"))})
    return snapshots.read_table(spark, target, "shop_orders", version)


# --- history of customers -------------------------------------------------------------------

CUSTOMER_HISTORY_SQL = f"""
WITH v AS (
    SELECT DISTINCT *, CAST(NULL AS TIMESTAMP) AS valid_from FROM customers
    UNION ALL
    SELECT DISTINCT {", ".join(CUSTOMERS.names)}, updated_at FROM customer_updates
)
SELECT v.*, (SELECT min(u.updated_at) FROM customer_updates u WHERE u.customer_id = v.customer_id
             AND (v.valid_from IS NULL OR u.updated_at > v.valid_from)) AS valid_to
FROM v
"""


def customer_versions(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of each customer's details with ``valid_from`` and ``valid_to``.

    A version ends at the customer's next later change.  That change is looked up within the day
    first and then among the customer's days, so a customer with very many changes is not one task's work.
    """
    key, day = "customer_id", F.to_date("valid_from").alias("_day")
    changed = updates.select(*CUSTOMERS.names, F.col("updated_at").alias("valid_from")).distinct()
    times = changed.select(key, "valid_from", day).distinct()
    days = times.groupBy(key, "_day").agg(F.min("valid_from").alias("_first"))
    next_day = days.select(key, "_day", F.lead("_first").over(Window.partitionBy(key).orderBy("_day")).alias("_later"))
    in_day = F.lead("valid_from").over(Window.partitionBy(key, "_day").orderBy("valid_from"))
    spans = times.withColumn("_next", in_day).join(next_day, [key, "_day"]).select(
        key, "valid_from", F.coalesce("_next", "_later").alias("valid_to"))
    first = days.groupBy(key).agg(F.min("_first").alias("valid_to"))
    stored = customers.select(*CUSTOMERS.names).distinct().join(first, key, "left").select(
        *CUSTOMERS.names, F.lit(None).cast("timestamp_ntz").alias("valid_from"), "valid_to")
    return stored.unionByName(changed.join(spans, [key, "valid_from"], "left"))


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Publish the history of all customers and read it back."""
    target = scratch_path(spark, "customer-history")
    history = customer_versions(load_table(spark, root, "customers"), load_table(spark, root, "customer_updates"))
    version = snapshots.commit(spark, target, {"customer_history": history})
    return snapshots.read_table(spark, target, "customer_history", version)


# --- laid-out tables ------------------------------------------------------------------------

PARTITIONED_ORDER_LAYOUT_SQL = "SELECT * FROM shop_orders"
PARTITIONED_CUSTOMER_LAYOUT_SQL = "SELECT * FROM customers"
PARTITIONED_PRODUCT_LAYOUT_SQL = "SELECT * FROM products"


def write_order_layout(spark: SparkSession, orders: DataFrame, target_root: str, files: int | None = None) -> str:
    """Publish ``orders`` in folders by status, sorted by date; a busy day is split by order id."""
    return write_layout(spark, orders, SHOP_ORDERS, target_root, "status", ["order_date", "order_id"], files)


def read_order_layout(spark: SparkSession, target_root: str, version: str | None = None) -> DataFrame:
    return read_layout(spark, SHOP_ORDERS, target_root, "status", version)


def partitioned_order_layout(spark: SparkSession, root: str) -> DataFrame:
    """Orders laid out by status and date."""
    target = scratch_path(spark, "orders-layout")
    version = write_order_layout(spark, load_table(spark, root, "shop_orders"), target)
    return read_order_layout(spark, target, version)


def partitioned_customer_layout(spark: SparkSession, root: str) -> DataFrame:
    """Customers laid out so that a filter on state and one on city each read few files."""
    target = scratch_path(spark, "customers-layout")
    version = write_along_curve(spark, load_table(spark, root, "customers"), CUSTOMERS.name, target, ["state", "city"], ["customer_id"])
    return snapshots.read_table(spark, target, CUSTOMERS.name, version, schema=CUSTOMERS.schema)


def partitioned_product_layout(spark: SparkSession, root: str) -> DataFrame:
    """Products in folders by category."""
    target = scratch_path(spark, "products-layout")
    version = write_layout(spark, load_table(spark, root, "products"), PRODUCTS, target, "category", ["product_id"])
    return read_layout(spark, PRODUCTS, target, "category", version)
