"""The text export of a branch shop: which values don't fit their types, and one typed sales table.

The four text tables hold the columns of the sales tables as strings, next to ``row_id``, the row's
place in its file.  Numbers and dates are read by ``functions.text_values.typed``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.text_values import typed
from martlet.operators.sales import net_amount
from martlet.session import scratch_path
from martlet.sources import snapshots
from martlet.sources.tables import load_table
from martlet.specs import SALES_TABLES, TableSpec

TEXT_TABLES = {
    "text_customers": "customers", "text_products": "products",
    "text_orders": "shop_orders", "text_order_items": "order_items",
}
SPEC_OF = {text: next(s for s in SALES_TABLES if s.name == name) for text, name in TEXT_TABLES.items()}

TYPE_VIOLATIONS_SQL = """
WITH v AS (
    SELECT 'text_customers' AS table_name, row_id, unnest([
        {'c': 'customer_id', 'v': customer_id, 't': 'bigint'}, {'c': 'join_date', 'v': join_date, 't': 'date'}]) AS f
    FROM text_customers
    UNION ALL
    SELECT 'text_products', row_id, unnest([
        {'c': 'product_id', 'v': product_id, 't': 'bigint'}, {'c': 'unit_price', 'v': unit_price, 't': 'decimal(10,2)'},
        {'c': 'stock_qty', 'v': stock_qty, 't': 'int'}])
    FROM text_products
    UNION ALL
    SELECT 'text_orders', row_id, unnest([
        {'c': 'order_id', 'v': order_id, 't': 'bigint'}, {'c': 'customer_id', 'v': customer_id, 't': 'bigint'},
        {'c': 'order_date', 'v': order_date, 't': 'date'}, {'c': 'total_amount', 'v': total_amount, 't': 'decimal(12,2)'}])
    FROM text_orders
    UNION ALL
    SELECT 'text_order_items', row_id, unnest([
        {'c': 'item_id', 'v': item_id, 't': 'bigint'}, {'c': 'order_id', 'v': order_id, 't': 'bigint'},
        {'c': 'product_id', 'v': product_id, 't': 'bigint'}, {'c': 'quantity', 'v': quantity, 't': 'int'},
        {'c': 'unit_price', 'v': unit_price, 't': 'decimal(10,2)'}, {'c': 'discount_pct', 'v': discount_pct, 't': 'decimal(5,2)'}])
    FROM text_order_items
),
t AS (SELECT *, trim(f.v, ' ' || chr(9) || chr(10) || chr(13)) AS x FROM v)
SELECT table_name, row_id, f.c AS column_name, f.v AS value, f.t AS expected_type
FROM t
WHERE f.v IS NOT NULL AND NOT coalesce(CASE
    WHEN f.t = 'bigint' THEN regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL
    WHEN f.t = 'int' THEN regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS INTEGER) IS NOT NULL
    WHEN f.t = 'date' THEN regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND x >= '0001' AND TRY_CAST(x AS DATE) IS NOT NULL
    ELSE regexp_full_match(x, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
        AND abs(round(TRY_CAST(x AS DECIMAL(38,10)), 2)) < CASE f.t WHEN 'decimal(10,2)' THEN 100000000
            WHEN 'decimal(12,2)' THEN 10000000000 ELSE 1000 END
    END, false)
"""

SALES_LEDGER_FROM_TEXT_SQL = f"""
WITH unfit AS ({TYPE_VIOLATIONS_SQL}),
c AS (SELECT DISTINCT CAST(customer_id AS BIGINT) AS customer_id, first_name, last_name, email, city, state,
             CAST(trim(join_date, ' ' || chr(9) || chr(10) || chr(13)) AS DATE) AS join_date, is_premium
      FROM (SELECT * FROM text_customers WHERE row_id NOT IN (SELECT row_id FROM unfit WHERE table_name = 'text_customers'))),
p AS (SELECT DISTINCT CAST(product_id AS BIGINT) AS product_id, product_name, category, brand,
             CAST(unit_price AS DECIMAL(10,2)) AS unit_price, CAST(stock_qty AS INTEGER) AS stock_qty
      FROM (SELECT * FROM text_products WHERE row_id NOT IN (SELECT row_id FROM unfit WHERE table_name = 'text_products'))),
o AS (SELECT DISTINCT CAST(order_id AS BIGINT) AS order_id, CAST(customer_id AS BIGINT) AS customer_id,
             CAST(trim(order_date, ' ' || chr(9) || chr(10) || chr(13)) AS DATE) AS order_date, status,
             CAST(total_amount AS DECIMAL(12,2)) AS total_amount
      FROM (SELECT * FROM text_orders WHERE row_id NOT IN (SELECT row_id FROM unfit WHERE table_name = 'text_orders'))),
i AS (SELECT DISTINCT CAST(item_id AS BIGINT) AS item_id, CAST(order_id AS BIGINT) AS order_id,
             CAST(product_id AS BIGINT) AS product_id, CAST(quantity AS INTEGER) AS quantity,
             CAST(unit_price AS DECIMAL(10,2)) AS unit_price, CAST(discount_pct AS DECIMAL(5,2)) AS discount_pct
      FROM (SELECT * FROM text_order_items WHERE row_id NOT IN (SELECT row_id FROM unfit WHERE table_name = 'text_order_items')))
SELECT i.item_id, i.order_id, o.order_date, o.status, o.customer_id, c.state, i.product_id, p.category, i.quantity,
       i.unit_price, i.discount_pct,
       CAST(round(i.quantity * i.unit_price * (100 - coalesce(i.discount_pct, 0)) * CAST(0.01 AS DECIMAL(3,2)), 2)
            AS DECIMAL(24,2)) AS net_amount
FROM i JOIN o ON i.order_id = o.order_id JOIN c ON o.customer_id = c.customer_id JOIN p ON i.product_id = p.product_id
"""


def typed_columns(spec: TableSpec, table: DataFrame) -> dict[str, str]:
    """The columns of ``table`` whose text stands for a number or date, with their declared types."""
    return {c.name: c.type for c in spec.columns if c.name in table.columns and c.type not in ("string", "boolean")}


def _misfit(column: str, type_name: str) -> Column:
    return F.col(column).isNotNull() & typed(F.col(column), type_name).isNull()


def misfits(table: DataFrame, spec: TableSpec, name: str) -> DataFrame:
    """``table_name, row_id, column_name, value, expected_type`` of every value that doesn't fit, in one scan."""
    found = [F.when(_misfit(c, t), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), F.lit(t).alias("expected_type")))
             for c, t in typed_columns(spec, table).items()]
    return table.select(F.lit(name).alias("table_name"), "row_id", F.inline(F.array_compact(F.array(*found))))


def type_violations(spark: SparkSession, root: str) -> DataFrame:
    """Values of the text tables that don't fit the integer, decimal or date type of their column."""
    return reduce(DataFrame.unionByName, [misfits(load_table(spark, root, t), spec, t) for t, spec in SPEC_OF.items()])


def fitting_rows(table: DataFrame, spec: TableSpec) -> DataFrame:
    """The distinct typed rows of ``table`` (``row_id`` apart) in which every value fits."""
    types = typed_columns(spec, table)
    fits = reduce(lambda a, b: a & b, [~_misfit(c, t) for c, t in types.items()])
    return table.where(fits).select(*[typed(F.col(c), types[c]).alias(c) if c in types else F.col(c)
                                      for c in table.columns if c != "row_id"]).distinct()


def sales_ledger(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per order line with its order, customer and product, from typed tables named as the text tables."""
    customers = tables["text_customers"].select("customer_id", "state")
    products = tables["text_products"].select("product_id", "category")
    orders = tables["text_orders"].select("order_id", "order_date", "status", "customer_id")
    lines = tables["text_order_items"].join(products, "product_id").join(orders.join(customers, "customer_id"), "order_id")
    return lines.select("item_id", "order_id", "order_date", "status", "customer_id", "state", "product_id", "category",
                        "quantity", "unit_price", "discount_pct", net_amount().alias("net_amount"))


def publish_sales_ledger(spark: SparkSession, text: dict[str, DataFrame], target_root: str) -> str:
    """Publish ``sales_ledger`` and ``unfit_rows`` (``table_name, row_id, columns``) together; returns the version."""
    ledger = sales_ledger({t: fitting_rows(text[t], spec) for t, spec in SPEC_OF.items()})
    unfit = [text[t].select(F.lit(t).alias("table_name"), "row_id", F.array_compact(F.array(
        *[F.when(_misfit(c, k), F.lit(c)) for c, k in typed_columns(spec, text[t]).items()])).alias("columns"))
        .where(F.size("columns") > 0) for t, spec in SPEC_OF.items()]
    return snapshots.commit(spark, target_root, {"sales_ledger": ledger, "unfit_rows": reduce(DataFrame.unionByName, unfit)})


def sales_ledger_from_text(spark: SparkSession, root: str) -> DataFrame:
    """Turn the text export in ``root`` into one typed sales table, leaving out rows with unfit values."""
    target = scratch_path(spark, "sales-ledger")
    version = publish_sales_ledger(spark, {t: load_table(spark, root, t) for t in TEXT_TABLES}, target)
    return snapshots.read_table(spark, target, "sales_ledger", version)
