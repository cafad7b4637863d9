"""Jobs that publish tables: commit, rollback, resume and reruns."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from martlet.plans import catalog_job, change_jobs, order_batches
from martlet.sources import snapshots
from martlet.sources.csv import write_csv
from martlet.specs import CATALOG_SCHEMA, CUSTOMERS, ORDER_ITEMS, PRODUCTS, SHOP_ORDERS

D = dt.date(2025, 2, 1)


def _state(spark, stock):
    customers = spark.createDataFrame([(10, "a", "b", "e", "c", "s", dt.date(2024, 1, 1), None)], CUSTOMERS.schema)
    products = spark.createDataFrame([(1, "p", "c", "b", Decimal("5.00"), stock)], PRODUCTS.schema)
    orders = spark.createDataFrame([(500, 10, dt.date(2024, 1, 1), "Delivered", Decimal("1.00"), None)],
                                   SHOP_ORDERS.schema)
    items = spark.createDataFrame([(9000, 500, 1, 1, Decimal("5.00"), None)], ORDER_ITEMS.schema)
    return customers, products, orders, items


def _batch(spark, quantities):
    headers = spark.createDataFrame([(1, 600, 10, D, "Pending", Decimal("10.00"))],
                                    "batch_id bigint, order_id bigint, customer_id bigint, order_date date, "
                                    "status string, total_amount decimal(12,2)")
    lines = spark.createDataFrame(
        [(1, 9100 + i, 600, 1, q, Decimal("5.00"), None) for i, q in enumerate(quantities)],
        "batch_id bigint, item_id bigint, order_id bigint, product_id bigint, quantity int, "
        "unit_price decimal(10,2), discount_pct decimal(5,2)")
    return headers, lines


def _place(spark, root, stock, quantities, work=None):
    customers, products, orders, items = _state(spark, stock)
    headers, lines = _batch(spark, quantities)
    run = order_batches.place_order_batches(spark, headers, lines, orders, items, products, customers,
                                            f"{root}/tables", work or f"{root}/work")
    return run


def test_batch_that_empties_stock_is_placed(spark, tmp_root):
    run = _place(spark, tmp_root, stock=5, quantities=[2, 3])
    assert [tuple(r) for r in run.verdicts.collect()] == [(1, True, 1, 2, 5, [])]
    stock = snapshots.read_table(spark, f"{tmp_root}/tables", "products").first().stock_qty
    assert stock == 0
    assert snapshots.read_table(spark, f"{tmp_root}/tables", "shop_orders").count() == 2
    assert snapshots.read_table(spark, f"{tmp_root}/tables", "order_items").count() == 3


def test_lines_that_oversell_together_change_nothing(spark, tmp_root):
    run = _place(spark, tmp_root, stock=4, quantities=[2, 3])
    assert [tuple(r) for r in run.verdicts.collect()] == [(1, False, 1, 2, 5, ["stock"])]
    root = f"{tmp_root}/tables"
    assert snapshots.read_table(spark, root, "products").first().stock_qty == 4
    assert [r.order_id for r in snapshots.read_table(spark, root, "shop_orders").collect()] == [500]
    assert [r.item_id for r in snapshots.read_table(spark, root, "order_items").collect()] == [9000]


def test_rerun_with_the_same_work_folder_publishes_once(spark, tmp_root):
    first = _place(spark, tmp_root, stock=5, quantities=[1])
    again = _place(spark, tmp_root, stock=5, quantities=[1])
    assert first.version == again.version
    assert len(snapshots.committed_versions(spark, f"{tmp_root}/tables")) == 1
    assert snapshots.read_table(spark, f"{tmp_root}/tables", "products").first().stock_qty == 4


def test_cleaning_job_reruns_to_the_same_rows(spark, tmp_root):
    names = [f.name for f in CATALOG_SCHEMA.fields]
    rows = [{"product_id": 1, "title": "a", "discount": None, "initial_price": 10.0},
            {"product_id": 1, "title": "a", "discount": 0.0, "initial_price": 10.0},
            {"product_id": 2, "title": 'b, "c"\nd', "rating": float("nan"), "seller_name": "NA"}]
    df = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], CATALOG_SCHEMA)
    write_csv(df, f"{tmp_root}/source")
    one = catalog_job.run_clean_catalog(spark, f"{tmp_root}/source", f"{tmp_root}/out", seed=3)
    two = catalog_job.run_clean_catalog(spark, f"{tmp_root}/source", f"{tmp_root}/out", seed=3)
    assert one.version != two.version
    a, b = sorted(map(repr, one.cleaned.collect())), sorted(map(repr, two.cleaned.collect()))
    assert a == b and len(a) == 2
    cleaned = {r.product_id: r for r in two.cleaned.collect()}
    assert cleaned[2].seller_name == "NA" and cleaned[2].what_customers_said == "Not Available"
    assert cleaned[1].total_amount == 10.0 * cleaned[1].quantity
    dup = {r.stage: (r.row_count, r.duplicate_rows) for r in two.duplicate_counts.collect()}
    assert dup == {"before": (3, 1), "after": (2, 0)}
    miss = {(r.stage, r.column_name): r.missing for r in two.missing_counts.collect()}
    assert miss[("before", "discount")] == 2 and miss[("after", "discount")] == 0
    assert miss[("before", "rating")] == 3 and miss[("after", "rating")] == 3


def test_product_batches_all_or_nothing(spark, tmp_root):
    t = dt.datetime
    products = spark.createDataFrame([(1, "p", "c", "b", Decimal("5.00"), 3), (1, "p", "c", "b", Decimal("5.00"), 3),
                                      (2, "q", "c", "b", Decimal("1.00"), 1)], PRODUCTS.schema)
    updates = spark.createDataFrame(
        [(1, 1, "p2", "c", "b", Decimal("6.00"), 4, t(2024, 1, 2)),
         (1, 1, "p1", "c", "b", Decimal("7.00"), 4, t(2024, 1, 1)),
         (2, 2, "q2", "c", "b", Decimal("-1.00"), 1, t(2024, 1, 3)),
         (2, 3, "new", "c", "b", Decimal("2.00"), 9, t(2024, 1, 3)),
         (3, 800001, "fresh", None, None, Decimal("2.00"), 0, t(2024, 1, 4))],
        "batch_id bigint, product_id bigint, product_name string, category string, brand string, "
        "unit_price decimal(10,2), stock_qty int, updated_at timestamp_ntz")
    final, report = change_jobs.apply_product_batches(spark, f"{tmp_root}/p", products, updates)
    assert sorted((r.product_id, r.product_name) for r in final.collect()) == [(1, "p2"), (2, "q"), (800001, "fresh")]
    assert {r.batch_id: (r.applied, list(r.failed_rules)) for r in report.collect()} == {
        1: (True, []), 2: (False, ["positive_price"]), 3: (True, [])}
