"""Order placement on written-out rows: every broken rule is named, and a stopped run can go on."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from martlet.plans import change_jobs, order_batches
from martlet.sources import snapshots
from martlet.specs import ORDER_ITEMS, PRODUCTS, SHOP_ORDERS

DAY, PRICE = dt.date(2025, 1, 1), Decimal("5.00")


def shop(spark):
    """Stock 10; batch 1 takes 8, batch 2 has a bad status and wants 5, batch 3 wants 1."""
    orders = [(1, 101, 1, DAY, "Pending", PRICE), (2, 102, 1, DAY, "Lost", PRICE), (3, 103, 1, DAY, "Pending", PRICE)]
    items = [(1, 11, 101, 7, 8, PRICE, None), (2, 12, 102, 7, 5, PRICE, None), (3, 13, 103, 7, 1, PRICE, None)]
    return {
        "orders": spark.createDataFrame(orders, "batch_id bigint, order_id bigint, customer_id bigint, order_date date, status string, total_amount decimal(12,2)"),
        "items": spark.createDataFrame(items, "batch_id bigint, item_id bigint, order_id bigint, product_id bigint, quantity int, unit_price decimal(10,2), discount_pct decimal(5,2)"),
        "state_orders": spark.createDataFrame([], SHOP_ORDERS.schema), "state_items": spark.createDataFrame([], ORDER_ITEMS.schema),
        "products": spark.createDataFrame([(7, "Lamp", "Home", None, PRICE, 10)], PRODUCTS.schema),
        "customers": spark.createDataFrame([(1,)], "customer_id bigint"),
    }


def rows(verdicts):
    return {r["batch_id"]: (r["accepted"], r["failed_rules"]) for r in verdicts.collect()}


EXPECTED = {1: (True, []), 2: (False, ["status", "stock"]), 3: (True, [])}


def test_a_rejected_batch_names_every_broken_rule_also_after_a_restart(spark, tmp_root):
    data = shop(spark)
    for _ in range(2):
        assert rows(order_batches.decide(spark, **data, work_root=f"{tmp_root}/work")) == EXPECTED


@pytest.mark.parametrize("stop_before", ["products", "batch_verdicts", "order_items"])
def test_a_run_stopped_between_table_writes_finishes_once(spark, tmp_root, monkeypatch, stop_before):
    data, whole = shop(spark), snapshots.parquet_writer

    def stopping(df, *args):
        def write(path):
            if path.endswith(stop_before):
                raise InterruptedError(stop_before)
            whole(df, *args)(path)
        return write

    places = {"target_root": f"{tmp_root}/tables", "work_root": f"{tmp_root}/work"}
    monkeypatch.setattr(snapshots, "parquet_writer", stopping)
    with pytest.raises(InterruptedError):
        order_batches.place_order_batches(spark, **data, **places)
    monkeypatch.undo()
    for _ in range(2):
        assert rows(order_batches.place_order_batches(spark, **data, **places).verdicts) == EXPECTED
    assert snapshots.read_table(spark, places["target_root"], "products").first()["stock_qty"] == 1
    assert snapshots.read_table(spark, places["target_root"], "shop_orders").count() == 2


def test_layout_keeps_empty_and_null_status_apart(spark, tmp_root):
    orders = spark.createDataFrame([(k, 1, DAY, status, PRICE, None) for k, status in enumerate(["", None, "Pending"])], SHOP_ORDERS.schema)
    version = change_jobs.write_order_layout(spark, orders, tmp_root)
    laid = change_jobs.read_order_layout(spark, tmp_root, version)
    assert {r["order_id"]: r["status"] for r in laid.collect()} == {0: "", 1: None, 2: "Pending"}


def chain(spark, length):
    """Each batch takes the last piece of its own product and of the next batch's, so every second one is rejected."""
    orders = [(b, 100 + b, 1, DAY, "Pending", PRICE) for b in range(1, length + 1)]
    items = [(b, 1000 + 2 * b + k, 100 + b, b + k, 1, PRICE, None) for b in range(1, length + 1) for k in (0, 1)]
    data = shop(spark)
    return data | {
        "orders": spark.createDataFrame(orders, data["orders"].schema), "items": spark.createDataFrame(items, data["items"].schema),
        "products": spark.createDataFrame([(p, "Lamp", "Home", None, PRICE, 1) for p in range(1, length + 2)], PRODUCTS.schema),
    }


def test_a_chain_of_batches_that_wait_for_each_other_takes_few_rounds(spark, tmp_root):
    found = rows(order_batches.decide(spark, **chain(spark, 12), work_root=f"{tmp_root}/work"))
    assert found == {b: (True, []) if b % 2 else (False, ["stock"]) for b in range(1, 13)}
    assert len(snapshots.committed_versions(spark, f"{tmp_root}/work")) <= 3


def test_verdicts_do_not_depend_on_how_many_claims_are_decided_in_turn(spark, tmp_root, monkeypatch):
    monkeypatch.setattr(order_batches, "IN_TURN", 6)
    data = chain(spark, 8)
    # Batch 9 repeats the order id of accepted batch 1; 10 adds to the order of rejected batch 2, 11 to that of batch 3.
    more = [(9, 101, 1, DAY, "Pending", PRICE)]
    added = [(10, 2001, 102, 20, 1, PRICE, None), (11, 2002, 103, 20, 1, PRICE, None)]
    data["orders"] = data["orders"].unionByName(spark.createDataFrame(more, data["orders"].schema))
    data["items"] = data["items"].unionByName(spark.createDataFrame(added, data["items"].schema))
    data["products"] = data["products"].unionByName(spark.createDataFrame([(20, "Desk", "Home", None, PRICE, 5)], PRODUCTS.schema))
    expected = {b: (True, []) if b % 2 else (False, ["stock"]) for b in range(1, 9)}
    expected |= {9: (False, ["order_id"]), 10: (False, ["order_ref"]), 11: (True, [])}
    for _ in range(2):
        assert rows(order_batches.decide(spark, **data, work_root=f"{tmp_root}/work")) == expected


def test_stock_after_a_chain_of_waiting_batches(spark, tmp_root):
    data, work = chain(spark, 12), f"{tmp_root}/work"
    run = order_batches.place_order_batches(spark, **data, target_root=f"{tmp_root}/tables", work_root=work)
    stock = order_batches.stock_after_placement(data["products"], data["items"], run.verdicts)
    # Batches 1, 3, ... 11 take the only piece of products 1 to 12; nobody gets that of product 13.
    assert {r.product_id: (r.placed_quantity, r.stock_after) for r in stock.collect()} == {p: (1, 0) if p < 13 else (0, 1) for p in range(1, 14)}
    assert len(snapshots.committed_versions(spark, work)) <= 3


def test_placement_sends_no_growing_table_whole_to_every_machine(spark, tmp_root, capsys):
    data = chain(spark, 6)
    decided = order_batches.decide(spark, **data, work_root=f"{tmp_root}/work")
    stock = order_batches.stock_after_placement(data["products"], data["items"], decided)
    for df in (decided, stock, order_batches.line_static_rules(*(data[k] for k in ("items", "orders", "state_orders", "state_items", "products")))):
        df.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
