"""Approximate aggregates stay within their stated error of the exact answers."""

from __future__ import annotations

import os

import duckdb

from martlet.plans import catalog_reports


def _con(root):
    con = duckdb.connect()
    for t in ["customers", "order_items", "shop_orders", "product_catalog"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con


def _rank_ok(sorted_values, value, p, tolerance):
    n = len(sorted_values)
    lo = sum(1 for v in sorted_values if v < value)
    hi = sum(1 for v in sorted_values if v <= value)
    target = p * n
    return lo - tolerance <= target <= hi + tolerance


def test_catalog_quartiles_rank_error(spark, sf001):
    rows = catalog_reports.approx_catalog_quartiles(spark, sf001).collect()
    assert [r.column_name for r in rows] == ["initial_price", "discount", "rating"]
    con = _con(sf001)
    for r in rows:
        c = r.column_name
        values = sorted(v for (v,) in con.execute(
            f"SELECT {c} FROM product_catalog WHERE {c} IS NOT NULL AND NOT isnan({c})").fetchall())
        assert r["count"] == len(values)
        for p, q in [(0.25, r.q25), (0.5, r.q50), (0.75, r.q75)]:
            assert _rank_ok(values, q, p, 0.01 * len(values) + 1)
