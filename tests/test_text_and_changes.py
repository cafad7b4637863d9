"""Typed text, chosen stock, histories and layouts on small made-up rows with their expected results written out."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martlet.functions.text_values import typed
from martlet.operators import sales
from martlet.plans import change_jobs, text_export
from martlet.sources.layouts import read_layout, write_layout
from martlet.specs import CUSTOMERS, PRODUCTS


@pytest.mark.parametrize("kind,expected", [
    ("int", {"7": 7, " +007\n": 7, "-2147483648": -2147483648, "2147483648": None, "1.0": None, "": None, "٣": None, "1 2": None}),
    ("bigint", {"9223372036854775807": 9223372036854775807, "9223372036854775808": None, "0" * 50 + "5": 5, "12 ": None}),
    ("decimal(10,2)", {"1.005": Decimal("1.01"), "-1.005": Decimal("-1.01"), "1.5e3": Decimal(1500), "1E-2": Decimal("0.01"), ".5": Decimal("0.5"),
                       "5.": Decimal(5), "99999999.994": Decimal("99999999.99"), "99999999.995": None, "1,000": None, ".": None,
                       "0e99": Decimal(0), "7e-99999999999": Decimal(0), "1.00" + "4" * 60: Decimal(1), "1e999": None, "NaN": None}),
    ("date", {"2024-02-29": dt.date(2024, 2, 29), "\t0001-01-01 ": dt.date(1, 1, 1), "2023-02-29": None, "0000-01-01": None,
              "2024-2-9": None, "2024-02-09T00": None, "09.02.2024": None}),
])
def test_typed_text(spark, kind, expected):
    rows = spark.createDataFrame([(k,) for k in [*expected, None]], "v string")
    assert {r.v: r.t for r in rows.select("v", typed(F.col("v"), kind).alias("t")).collect()} == expected | {None: None}


def text_tables(spark, lines):
    return {
        "text_customers": spark.createDataFrame(
            [(1, "7", "A", "B", None, "X", "S", "2020-01-01", "TRUE"), (2, " 007", "A", "B", None, "X", "S", "2020-01-01 ", "TRUE")],
            "row_id bigint, customer_id string, first_name string, last_name string, email string, city string, state string, "
            "join_date string, is_premium string"),
        "text_products": spark.createDataFrame(
            [(1, "5", "P", "C", "B", "2.00", "1")],
            "row_id bigint, product_id string, product_name string, category string, brand string, unit_price string, stock_qty string"),
        "text_orders": spark.createDataFrame(
            [(1, "3", "7", None, "Shipped ", "9")],
            "row_id bigint, order_id string, customer_id string, order_date string, status string, total_amount string"),
        "text_order_items": spark.createDataFrame(
            lines, "row_id bigint, item_id string, order_id string, product_id string, quantity string, unit_price string, discount_pct string"),
    }


def test_ledger_counts_equal_rows_once_and_keeps_unfit_rows_apart(spark, tmp_root):
    from martlet.sources import snapshots

    lines = [(1, "1", "3", "5", "3", "0.99", "50"), (2, "01", "3", "5", "3", "0.990", "5e1"), (3, "2", "3", "5", "two", "1 EUR", None),
             (4, "3", None, "5", "1", "1", None), (5, "4", "3", "5", None, "1", None)]
    version = text_export.publish_sales_ledger(spark, text_tables(spark, lines), tmp_root)
    ledger = snapshots.read_table(spark, tmp_root, "sales_ledger", version).orderBy("item_id").collect()
    assert [(r.item_id, r.customer_id, r.status, r.net_amount) for r in ledger] == [(1, 7, "Shipped ", Decimal("1.49")), (4, 7, "Shipped ", None)]
    unfit = snapshots.read_table(spark, tmp_root, "unfit_rows", version).collect()
    assert [tuple(r) for r in unfit] == [("text_order_items", 3, ["quantity", "unit_price"])]


def test_ledger_of_no_lines_is_empty(spark, tmp_root):
    from martlet.sources import snapshots

    text_export.publish_sales_ledger(spark, text_tables(spark, []), tmp_root)
    assert snapshots.read_table(spark, tmp_root, "sales_ledger").count() == 0


def test_chosen_stock_is_lowered_for_all_or_none(spark, tmp_root):
    rows = spark.createDataFrame([(1, "a", "c", None, None, 1), (1, "a", "c", None, None, 1), (2, "b", "c", None, None, 0),
                                  (3, "d", "c", None, None, None)], PRODUCTS.schema)

    def stock(ids):
        products, report = change_jobs.lower_chosen_stock(spark, tmp_root, rows, ids)
        return sorted((r.product_id, r.stock_qty) for r in products.collect()), tuple(report.first())

    assert stock([1, 1, 3, 99]) == ([(1, 0), (1, 0), (2, 0), (3, None)], (True, 3, 0))
    assert stock([1, 2]) == ([(1, 1), (1, 1), (2, 0), (3, None)], (False, 3, 1))


def test_statuses_are_repaired_only_to_declared_ones(spark):
    # Statuses made up for the test.
    given = {"delivered": "Delivered", " SHIPPED ": "Shipped", "Returned ": "Returned ", "": "", None: None, "Pending\t": "Pending\t"}
    orders = spark.createDataFrame([(s, s) for s in given], "was string, status string")
    once = change_jobs.repaired_orders(orders)
    assert {r.was: r.status for r in once.collect()} == given
    assert {r.was: r.status for r in change_jobs.repaired_orders(once).collect()} == given


def test_history_orders_changes_by_time(spark):
    day = dt.datetime(2024, 1, 1)
    late, same_day, next_day = day, day + dt.timedelta(hours=5), day + dt.timedelta(days=40)

    def row(key, city):
        return key, "A", "B", None, city, None, None, None

    customers = spark.createDataFrame([row(1, "old"), row(1, "old"), row(2, "only")], CUSTOMERS.schema)
    updates = spark.createDataFrame(
        [(1, *row(1, "c"), next_day), (2, *row(1, "a"), late), (3, *row(1, "b"), same_day), (3, *row(1, "b2"), same_day),
         (4, *row(1, "c"), next_day), (4, *row(3, "new"), late)],
        "batch_id bigint, " + ", ".join(f"{c.name} {c.type}" for c in CUSTOMERS.columns) + ", updated_at timestamp_ntz")
    got = {(r.customer_id, r.city, r.valid_from, r.valid_to) for r in change_jobs.customer_versions(customers, updates).collect()}
    assert got == {(1, "old", None, late), (1, "a", late, same_day), (1, "b", same_day, next_day), (1, "b2", same_day, next_day),
                   (1, "c", next_day, None), (2, "only", None, None), (3, "new", late, None)}


def test_layout_keeps_odd_folder_values_apart_and_prunes(spark, tmp_root):
    states = [None, "", " ", "north", "North", "North ", "a/b=c%", "North"]
    rows = spark.createDataFrame([(i, "A", "B", None, f"city{i}", s, None, None) for i, s in enumerate(states)], CUSTOMERS.schema)
    write_layout(spark, rows, CUSTOMERS, tmp_root, "state", ["city"], files=3)
    laid = read_layout(spark, CUSTOMERS, tmp_root, "state")
    assert [r.state for r in laid.orderBy("customer_id").collect()] == states
    plan = laid.where("state = 'North' and city = 'city4'")._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(state" in plan and "EqualTo(city,city4)" in plan


def test_lines_without_order_or_product_join_nothing(spark):
    lines = spark.createDataFrame([(1, 10), (1, 11), (1, 11), (2, 10), (None, 10), (None, 11), (3, None)], "order_id bigint, product_id bigint")
    assert [tuple(r) for r in sales.products_ordered_together(lines).collect()] == [(10, 11, 1, 2, 1)]
