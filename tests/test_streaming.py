"""Streaming jobs: exactly-once results across a stop and restart, equal to one uninterrupted run."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from martlet.specs import CATALOG_SCHEMA, CUSTOMERS, ORDER_ITEMS, PRODUCTS, SHOP_ORDERS
from martlet.streaming import catalog, customers, lines, order_batches, orders, runtime

T = dt.datetime


def _orders(spark, rows):
    return spark.createDataFrame(rows, SHOP_ORDERS.schema)


def _write(df, path):
    df.coalesce(1).write.parquet(path)


ORDER_FILE_A = [
    (1, 10, dt.date(2024, 1, 1), "Delivered", Decimal("5.00"), T(2024, 1, 1, 9)),
    (2, 11, dt.date(2024, 1, 2), "Shipped", Decimal("7.00"), T(2024, 1, 1, 10)),
    (4, 12, dt.date(2024, 1, 2), "Pending", Decimal("1.00"), T(2024, 1, 1, 11)),
    (4, 12, dt.date(2024, 1, 2), "Pending", Decimal("1.00"), T(2024, 1, 1, 11)),
]
ORDER_FILE_B = [
    (1, 10, dt.date(2024, 1, 1), "Cancelled", Decimal("5.00"), T(2024, 1, 3, 9)),  # re-sent, later
    (3, 13, None, "Delivered", Decimal("2.00"), T(2024, 1, 3, 10)),
    (5, 14, dt.date(2023, 12, 1), "Delivered", Decimal("3.00"), T(2024, 1, 4, 8)),  # arrives a month late
]


def _two_phase(spark, root, run):
    """Run ``run(source)`` on the first file, then again after the second arrives; also one-shot."""
    src, once = f"{root}/src", f"{root}/once"
    _write(_orders(spark, ORDER_FILE_A), f"{src}/a")
    run(f"{src}/*", f"{root}/state", f"{root}/cp")
    _write(_orders(spark, ORDER_FILE_B), f"{src}/b")
    resumed = run(f"{src}/*", f"{root}/state", f"{root}/cp")
    _write(_orders(spark, ORDER_FILE_A), f"{once}/a")
    _write(_orders(spark, ORDER_FILE_B), f"{once}/b")
    single = run(f"{once}/*", f"{root}/state1", f"{root}/cp1")
    return resumed, single


def test_ingest_keeps_first_arrival_once(spark, tmp_root):
    resumed, single = _two_phase(
        spark, tmp_root, lambda s, st, cp: orders.ingest_orders(spark, s, st, cp, max_files=1))
    got = sorted((r.order_id, r.status) for r in resumed.collect())
    assert got == [(1, "Delivered"), (2, "Shipped"), (3, "Delivered"), (4, "Pending"), (5, "Delivered")]
    assert sorted(map(tuple, single.collect())) == sorted(map(tuple, resumed.collect()))


def test_status_totals_count_each_order_once(spark, tmp_root):
    resumed, single = _two_phase(
        spark, tmp_root, lambda s, st, cp: orders.revenue_by_status(spark, s, st, cp, max_files=1))
    got = {r.status: (r.total_orders, r.total_revenue) for r in resumed.collect()}
    assert got == {"Delivered": (3, Decimal("10.00")), "Shipped": (1, Decimal("7.00")), "Pending": (1, Decimal("1.00"))}
    assert sorted(map(tuple, single.collect())) == sorted(map(tuple, resumed.collect()))


def test_daily_totals_update_the_late_day(spark, tmp_root):
    resumed, single = _two_phase(
        spark, tmp_root, lambda s, st, cp: orders.daily_orders(spark, s, st, cp, max_files=1))
    got = {r.order_date: (r.orders, r.revenue) for r in resumed.collect()}
    assert got == {dt.date(2024, 1, 1): (1, Decimal("5.00")), dt.date(2024, 1, 2): (2, Decimal("8.00")),
                   dt.date(2023, 12, 1): (1, Decimal("3.00"))}
    assert sorted(map(tuple, single.collect())) == sorted(map(tuple, resumed.collect()))


def test_line_validation_splits_every_line_once(spark, tmp_root):
    products = spark.createDataFrame([(1, "p", "c", "b", Decimal("1"), 5)], PRODUCTS.schema)
    known_orders = _orders(spark, ORDER_FILE_A)
    rows_a = [(100, 1, 1, 2, Decimal("3.00"), None), (101, 1, 9, 1, Decimal("3.00"), Decimal("5"))]
    rows_b = [(102, 77, 1, 0, Decimal("-1.00"), Decimal("101")), (100, 1, 1, 2, Decimal("3.00"), None)]
    src = f"{tmp_root}/src"
    _write(spark.createDataFrame(rows_a, ORDER_ITEMS.schema), f"{src}/a")
    lines.validate_lines(spark, f"{src}/*", products, known_orders, f"{tmp_root}/st", f"{tmp_root}/cp")
    _write(spark.createDataFrame(rows_b, ORDER_ITEMS.schema), f"{src}/b")
    good = lines.validate_lines(spark, f"{src}/*", products, known_orders, f"{tmp_root}/st", f"{tmp_root}/cp")
    assert sorted(r.item_id for r in good.collect()) == [100, 100]
    from martlet.streaming.runtime import current

    bad = {r.item_id: sorted(r.rules) for r in current(spark, f"{tmp_root}/st", "quarantine").collect()}
    assert bad == {101: ["product_ref"], 102: ["discount", "order_ref", "positive_price", "quantity"]}


def test_catalog_stream_drops_rows_seen_before(spark, tmp_root):
    names = [f.name for f in CATALOG_SCHEMA.fields]

    def rows(*items):
        return spark.createDataFrame([tuple(d.get(n) for n in names) for d in items], CATALOG_SCHEMA)

    a = rows({"product_id": 1, "title": "t", "discount": None}, {"product_id": 2, "title": "u", "rating": float("nan")})
    b = rows({"product_id": 1, "title": "t", "discount": 0.0}, {"product_id": 2, "title": "u"},
             {"product_id": 3, "title": "v", "initial_price": 2.0})
    src = f"{tmp_root}/src"
    _write(a, f"{src}/a")
    catalog.clean_catalog_stream(spark, f"{src}/*", f"{tmp_root}/out", f"{tmp_root}/cp", max_files=1)
    _write(b, f"{src}/b")
    out = catalog.clean_catalog_stream(spark, f"{src}/*", f"{tmp_root}/out", f"{tmp_root}/cp", max_files=1)
    got = sorted((r.product_id, r.discount, r.total_amount is None) for r in out.collect())
    assert got == [(1, 0.0, True), (2, 0.0, True), (3, 0.0, False)]
    assert all(1 <= r.quantity <= 5 for r in out.collect())


def test_customer_stream_ignores_late_corrections(spark, tmp_root):
    base = spark.createDataFrame([(1, "old", "l", "e", "c", "s", dt.date(2024, 1, 1), None)], CUSTOMERS.schema)
    schema = customers.UPDATE_SCHEMA
    a = spark.createDataFrame([(1, 1, "new", "l", "e", "c", "s", dt.date(2024, 1, 1), True, T(2024, 5, 1))], schema)
    b = spark.createDataFrame([(2, 1, "stale", "l", "e", "c", "s", dt.date(2024, 1, 1), True, T(2024, 3, 1)),
                               (2, 2, "added", "l", "e", "c", "s", dt.date(2024, 1, 1), None, T(2024, 3, 2))], schema)
    src = f"{tmp_root}/src"
    _write(a, f"{src}/a")
    customers.upsert_stream(spark, base, f"{src}/*", f"{tmp_root}/st", f"{tmp_root}/cp", max_files=1)
    _write(b, f"{src}/b")
    out = customers.upsert_stream(spark, base, f"{src}/*", f"{tmp_root}/st", f"{tmp_root}/cp", max_files=1)
    assert sorted((r.customer_id, r.first_name) for r in out.collect()) == [(1, "new"), (2, "added")]


def waiting_batches(spark, state_root):
    return {r.batch_id for name in order_batches.WAITING for r in runtime.current(spark, state_root, name).collect()}


def test_order_batch_stream_equals_one_run(spark, tmp_root):
    from martlet.plans import order_batches as placing

    customers_df = spark.createDataFrame([(10, "a", "b", "e", "c", "s", dt.date(2024, 1, 1), None)], CUSTOMERS.schema)
    products = spark.createDataFrame([(1, "p", "c", "b", Decimal("2"), 3), (2, "q", "c", "b", Decimal("2"), 100)],
                                     PRODUCTS.schema)
    stored_orders = _orders(spark, [(500, 10, dt.date(2024, 1, 1), "Delivered", Decimal("1.00"), None)])
    stored_items = spark.createDataFrame([(9000, 500, 2, 1, Decimal("2.00"), None)], ORDER_ITEMS.schema)
    hdr = order_batches.HEADER_SCHEMA
    lin = order_batches.LINE_SCHEMA
    d = dt.date(2025, 1, 5)
    headers = [(1, 600, 10, d, "Pending", Decimal("4.00")), (2, 601, 10, d, "Pending", Decimal("4.00")),
               (3, 602, 99, d, "Pending", Decimal("4.00")), (4, 603, 10, d, "Shipped", Decimal("4.00"))]
    items = [(1, 9100, 600, 1, 2, Decimal("2.00"), None), (2, 9101, 601, 1, 2, Decimal("2.00"), None),
             (3, 9102, 602, 2, 1, Decimal("2.00"), None), (4, 9103, 603, 1, 1, Decimal("2.00"), Decimal("0")),
             (4, 9104, 600, 2, 1, Decimal("2.00"), None)]
    root = tmp_root
    for path, df in [(f"{root}/o.parquet", stored_orders), (f"{root}/i.parquet", stored_items),
                     (f"{root}/p.parquet", products)]:
        df.write.parquet(path)
    start = {"shop_orders": [f"{root}/o.parquet"], "order_items": [f"{root}/i.parquet"],
             "products": [f"{root}/p.parquet"]}
    h, li = spark.createDataFrame(headers, hdr), spark.createDataFrame(items, lin)
    _write(h.where("batch_id <= 2"), f"{root}/h/a")
    _write(li.where("batch_id <= 2"), f"{root}/l/a")
    order_batches.place_order_stream(spark, f"{root}/h/*", f"{root}/l/*", start, customers_df,
                                     f"{root}/st", f"{root}/cp", max_files=1, input_ended=False)
    # Batch 1 is decided; only rows of batch 2, which may still grow, wait.
    assert waiting_batches(spark, f"{root}/st") == {2}
    _write(h.where("batch_id > 2"), f"{root}/h/b")
    _write(li.where("batch_id > 2"), f"{root}/l/b")
    streamed = order_batches.place_order_stream(spark, f"{root}/h/*", f"{root}/l/*", start, customers_df,
                                                f"{root}/st", f"{root}/cp", max_files=1)
    assert waiting_batches(spark, f"{root}/st") == set()
    one_run = placing.place_order_batches(
        spark, h, li, spark.read.parquet(f"{root}/o.parquet"), spark.read.parquet(f"{root}/i.parquet"),
        spark.read.parquet(f"{root}/p.parquet"), customers_df, f"{root}/placed", f"{root}/work",
    ).verdicts
    def key(r):
        return (r.batch_id, r.accepted, r.orders, r.lines, r.units, list(r.failed_rules))

    assert sorted(map(key, streamed.collect())) == sorted(map(key, one_run.collect()))
    accepted = {r.batch_id: r.accepted for r in streamed.collect()}
    # batch 2 would take stock of product 1 below zero after batch 1; 3 names an unknown customer;
    # 4 references batch 1's order and takes the last unit of product 1
    assert accepted == {1: True, 2: False, 3: False, 4: True}
