"""Comparing a DataFrame with the rows of a SQL statement run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

SHOP_TABLES = [
    "customers", "products", "shop_orders", "order_items", "product_catalog",
    "customer_updates", "product_updates", "incoming_orders", "incoming_order_items",
    "text_customers", "text_products", "text_orders", "text_order_items",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SHOP_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), x if x is not None else 0) for x in row)


def normalize_rows(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def sql_rows(root: str, sql: str):
    con = duck(root)
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def assert_matches_sql(df, root: str, sql: str, ordered: bool = False):
    cols, expected = sql_rows(root, sql)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in expected]
    else:
        assert normalize_rows(got) == normalize_rows(expected)
    return got
