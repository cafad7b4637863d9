"""Order batch placement and checked order inserts, against one-at-a-time reference runs."""

from __future__ import annotations

import os

import pandas as pd
import pytest

import sequential
from martlet.plans import order_batches
from martlet.sources.tables import load_table


def _pd(root, name):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_place_order_batches_matches_sequential(spark, which, request):
    root = request.getfixturevalue(which)
    got = order_batches.place_order_batches_report(spark, root)
    got_rows = sorted((r.batch_id, r.accepted, r.orders, r.lines, r.units, list(r.failed_rules))
                      for r in got.collect())
    expected = sequential.place_orders(
        _pd(root, "incoming_orders"), _pd(root, "incoming_order_items"), _pd(root, "shop_orders"),
        _pd(root, "order_items"), _pd(root, "products"), _pd(root, "customers"),
    )
    assert got.columns == ["batch_id", "accepted", "orders", "lines", "units", "failed_rules"]
    assert got_rows == sorted(expected)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_checked_order_insert_matches_sequential(spark, which, request):
    root = request.getfixturevalue(which)
    got = order_batches.checked_order_insert_report(spark, root)
    assert got.columns == ["batch_id", "accepted", "orders", "failed_rules"]
    got_rows = sorted((r.batch_id, r.accepted, r.orders, list(r.failed_rules)) for r in got.collect())
    expected = sequential.insert_orders(_pd(root, "incoming_orders"), _pd(root, "shop_orders"), _pd(root, "customers"))
    assert got_rows == sorted(expected)


def test_stock_removed_equals_units_placed(spark, sf001, tmp_root):
    from pyspark.sql import functions as F

    from martlet.sources import snapshots

    t = {n: load_table(spark, sf001, n) for n in (
        "incoming_orders", "incoming_order_items", "shop_orders", "order_items", "products", "customers")}
    run = order_batches.place_order_batches(
        spark, t["incoming_orders"], t["incoming_order_items"], t["shop_orders"], t["order_items"],
        t["products"], t["customers"], f"{tmp_root}/tables", f"{tmp_root}/work",
        base={"shop_orders": [os.path.join(sf001, "shop_orders.parquet")],
              "order_items": [os.path.join(sf001, "order_items.parquet")]},
    )
    after = snapshots.read_table(spark, f"{tmp_root}/tables", "products")
    known = t["products"].select("product_id").distinct()
    accepted = run.verdicts.where("accepted").select("batch_id")
    placed = (t["incoming_order_items"].join(accepted, "batch_id", "left_semi")
              .join(known, "product_id", "left_semi"))
    # every stored row of a product loses the product's placed quantity
    rows_per_product = t["products"].groupBy("product_id").count()
    expected = placed.groupBy("product_id").agg(F.sum("quantity").alias("q")).join(rows_per_product, "product_id")
    want = expected.agg(F.sum(F.col("q") * F.col("count"))).first()[0]
    before_total = t["products"].agg(F.sum("stock_qty")).first()[0]
    after_total = after.agg(F.sum("stock_qty")).first()[0]
    assert before_total - after_total == want
    assert after.where(F.col("stock_qty") < 0).join(
        t["products"].where(F.col("stock_qty") >= 0).select("product_id"), "product_id", "left_semi").count() == 0
    orders_after = snapshots.read_table(spark, f"{tmp_root}/tables", "shop_orders").count()
    added = t["incoming_orders"].join(accepted, "batch_id", "left_semi").count()
    assert orders_after == t["shop_orders"].count() + added


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stock_after_placement_matches_sequential(spark, which, request):
    root = request.getfixturevalue(which)
    got = order_batches.stock_after_placement_report(spark, root)
    assert got.columns == ["product_id", "stock_before", "placed_quantity", "stock_after"]
    products, lines = _pd(root, "products"), _pd(root, "incoming_order_items")
    verdicts = sequential.place_orders(
        _pd(root, "incoming_orders"), lines, _pd(root, "shop_orders"),
        _pd(root, "order_items"), products, _pd(root, "customers"),
    )
    accepted = {b for b, ok, *_ in verdicts if ok}
    taken: dict = {}
    for r in lines.itertuples(index=False):
        if r.batch_id in accepted and not sequential._null(r.product_id):
            taken[r.product_id] = taken.get(r.product_id, 0) + int(r.quantity)

    def _num(v):
        return None if sequential._null(v) else int(v)

    expected = []
    for r in products.itertuples(index=False):
        q = taken.get(r.product_id, 0) if not sequential._null(r.product_id) else 0
        before = _num(r.stock_qty)
        expected.append((_num(r.product_id), before, q, None if before is None else before - q))
    got_rows = [(r.product_id, r.stock_before, r.placed_quantity, r.stock_after) for r in got.collect()]
    key = lambda t: tuple((x is None, x or 0) for x in t)  # nulls sort last
    assert sorted(got_rows, key=key) == sorted(expected, key=key)
