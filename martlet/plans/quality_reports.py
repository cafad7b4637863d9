"""Data-quality reports over the four raw sales tables.

Each function takes a session and the folder of raw tables; each ``*_SQL``
constant is generated from the same table specs and states the report in
plain SQL over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlet.operators import quality
from martlet.sources.tables import load_table
from martlet.specs import ORDER_ITEMS, SALES_TABLES, SHOP_ORDERS, TableSpec


def sales_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t.name: load_table(spark, root, t.name) for t in SALES_TABLES}


# --- primary keys ---------------------------------------------------------------------------

CHECK_PRIMARY_KEY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t.name}' AS table_name, {t.key} AS key_value, count(*) AS occurrences FROM {t.name} "
    f"GROUP BY {t.key} HAVING count(*) > 1 OR {t.key} IS NULL"
    for t in SALES_TABLES
)


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    tables = sales_tables(spark, root)
    return quality.union_all([quality.primary_key_violations(tables[t.name], t) for t in SALES_TABLES])


# --- not null -------------------------------------------------------------------------------

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t.name}' AS table_name, '{c}' AS column_name, {t.key} AS key_value, count(*) AS rows "
    f"FROM {t.name} WHERE {c} IS NULL GROUP BY {t.key}"
    for t in SALES_TABLES
    for c in t.required
)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    tables = sales_tables(spark, root)
    return quality.union_all([quality.not_null_violations(tables[t.name], t) for t in SALES_TABLES])


# --- value rules ----------------------------------------------------------------------------

_VALUE_RULES = ["positive_price", "stock", "total", "quantity", "discount"]

CHECK_VALUE_RULES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t.name}' AS table_name, '{r.name}' AS rule, {t.key} AS key_value, count(*) AS rows "
    f"FROM {t.name} WHERE {r.column} IS NOT NULL AND NOT ({r.sql.format(c=r.column)}) GROUP BY {t.key}"
    for t in SALES_TABLES
    for r in t.rules
    if r.name in _VALUE_RULES
)


def check_value_rules(spark: SparkSession, root: str) -> DataFrame:
    tables = sales_tables(spark, root)
    parts = [quality.value_rule_violations(tables[t.name], t, _VALUE_RULES) for t in SALES_TABLES]
    return quality.union_all([p for p in parts if p is not None])


CHECK_STATUS_DOMAIN_SQL = """
SELECT * FROM shop_orders
WHERE status IS NOT NULL AND status NOT IN ('Pending', 'Shipped', 'Delivered', 'Cancelled')
"""


def check_status_domain(spark: SparkSession, root: str) -> DataFrame:
    return quality.domain_violations(load_table(spark, root, "shop_orders"))


# --- references -----------------------------------------------------------------------------

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t.name}.{r.column}' AS reference, ch.{t.key} AS child_key, ch.{r.column} AS missing_value "
    f"FROM {t.name} ch WHERE ch.{r.column} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {r.parent} p WHERE p.{r.parent_column} = ch.{r.column})"
    for t in SALES_TABLES
    for r in t.references
)


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    tables = sales_tables(spark, root)
    parts = quality.foreign_key_violations(tables, SHOP_ORDERS) + quality.foreign_key_violations(tables, ORDER_ITEMS)
    return quality.union_all(parts)


# --- text limits ----------------------------------------------------------------------------

CHECK_TYPE_BOUNDS_SQL = "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{t.name}' AS table_name, {t.key} AS key_value, '{c}' AS column_name, {c} AS value, "
    f"CAST(length({c}) AS INTEGER) AS length FROM {t.name} WHERE length({c}) > {n}"
    for t in SALES_TABLES
    for c, n in t.text_limits
)


def check_type_bounds(spark: SparkSession, root: str) -> DataFrame:
    tables = sales_tables(spark, root)
    parts = [quality.type_bound_violations(tables[t.name], t) for t in SALES_TABLES]
    return quality.union_all([p for p in parts if p is not None])


# --- unique email of incoming account changes -----------------------------------------------

CHECK_UNIQUE_EMAIL_SQL = """
WITH u AS (SELECT DISTINCT batch_id, customer_id, email FROM customer_updates WHERE email IS NOT NULL),
stored AS (
    SELECT DISTINCT u.batch_id, u.customer_id, u.email FROM u
    JOIN customers c ON c.email = u.email AND c.customer_id <> u.customer_id
),
batch AS (
    SELECT DISTINCT u.batch_id, u.customer_id, u.email FROM u
    JOIN u v ON v.batch_id = u.batch_id AND v.email = u.email AND v.customer_id <> u.customer_id
)
SELECT u.batch_id, u.customer_id, u.email,
       CASE WHEN s.email IS NOT NULL AND b.email IS NOT NULL THEN 'both'
            WHEN s.email IS NOT NULL THEN 'stored' ELSE 'batch' END AS clash
FROM u
LEFT JOIN stored s ON s.batch_id = u.batch_id AND s.customer_id = u.customer_id AND s.email = u.email
LEFT JOIN batch b ON b.batch_id = u.batch_id AND b.customer_id = u.customer_id AND b.email = u.email
WHERE s.email IS NOT NULL OR b.email IS NOT NULL
"""


def check_unique_email(spark: SparkSession, root: str) -> DataFrame:
    return quality.unique_violations(load_table(spark, root, "customer_updates"), load_table(spark, root, "customers"))


# --- consistency report ---------------------------------------------------------------------


def _validate_sql(t: TableSpec) -> list[str]:
    parts = [
        f"SELECT '{t.name}' AS table_name, 'primary_key' AS rule, CAST(coalesce(sum(n), 0) AS BIGINT) AS violations "
        f"FROM (SELECT count(*) AS n FROM {t.name} WHERE {t.key} IS NOT NULL GROUP BY {t.key} HAVING count(*) > 1)",
        f"SELECT '{t.name}', 'not_null', count(*) FROM {t.name} WHERE "
        + " OR ".join(f"{c} IS NULL" for c in t.required),
    ]
    if t.text_limits:
        parts.append(f"SELECT '{t.name}', 'length', count(*) FROM {t.name} WHERE "
                     + " OR ".join(f"length({c}) > {n}" for c, n in t.text_limits))
    for r in t.rules:
        parts.append(f"SELECT '{t.name}', '{r.name}', count(*) FROM {t.name} "
                     f"WHERE {r.column} IS NOT NULL AND NOT ({r.sql.format(c=r.column)})")
    for u in t.unique:
        parts.append(
            f"SELECT '{t.name}', 'unique_{u}', CAST(coalesce(sum(n), 0) AS BIGINT) FROM "
            f"(SELECT count(*) AS n FROM {t.name} WHERE {u} IS NOT NULL GROUP BY {u} "
            f"HAVING count(DISTINCT {t.key}) > 1)"
        )
    for r in t.references:
        parts.append(
            f"SELECT '{t.name}', '{r.name}', count(*) FROM {t.name} ch WHERE ch.{r.column} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {r.parent} p WHERE p.{r.parent_column} = ch.{r.column})"
        )
    return parts


VALIDATE_SALES_TABLES_SQL = "\nUNION ALL\n".join(p for t in SALES_TABLES for p in _validate_sql(t))


def validate_sales_tables(spark: SparkSession, root: str) -> DataFrame:
    """Violations of every schema rule in each raw sales table, zero counts included."""
    tables = sales_tables(spark, root)
    return quality.union_all([quality.rule_counts(tables, t) for t in SALES_TABLES])

