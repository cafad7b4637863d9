"""Edge cases of the operators on small rows built by each test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martlet.functions.pricing import price_tier
from martlet.operators import cleaning, ordering, profile, quality, sales
from martlet.operators.changes import apply_defaults, apply_deltas, latest_per_key, positional, upsert_latest
from martlet.specs import CATALOG_SCHEMA, CUSTOMERS, INCOMING_ORDER_ITEMS, ORDER_ITEMS, PRODUCTS, SHOP_ORDERS

NAN = float("nan")


def catalog_rows(spark, rows):
    """Catalog rows from partial dicts; unnamed columns are null."""
    names = [f.name for f in CATALOG_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], CATALOG_SCHEMA)


def test_nan_counts_as_missing(spark):
    df = catalog_rows(spark, [{"product_id": i, "rating": r} for i, r in enumerate([NAN, None, 4.0, 3.0])])
    missing = {r.column_name: r.missing for r in profile.null_counts(df).collect()}
    assert missing["rating"] == 2
    assert df.where(cleaning.nan_as_null(df, "rating") >= 4.0).count() == 1
    assert cleaning.cleaned_for_reports(df).agg(F.avg("rating")).first()[0] == 3.5


def test_quartiles_interpolate_linearly(spark):
    df = catalog_rows(spark, [{"product_id": 1, "rating": v} for v in [1.0, 2.0, 3.0, 10.0, None]])
    row = {r.column_name: r for r in profile.describe(df, ["rating"]).collect()}["rating"]
    assert row["count"] == 4
    assert (row.q25, row.q50, row.q75) == (1.75, 2.5, 4.75)
    assert row["min"] == 1.0 and row["max"] == 10.0


def test_describe_without_values(spark):
    df = catalog_rows(spark, [{"product_id": 1}])
    row = {r.column_name: r for r in profile.describe(df, ["rating"]).collect()}["rating"]
    assert row["count"] == 0 and row.mean is None and row.std is None and row.q50 is None


def test_three_equal_rows_with_a_null_are_two_duplicates(spark):
    df = catalog_rows(spark, [{"product_id": 7, "title": "x", "rating": None}] * 3)
    counts = profile.duplicate_count(df).first()
    assert (counts.row_count, counts.duplicate_rows) == (3, 2)
    assert cleaning.drop_duplicates(df).count() == 1


def test_filling_before_deduplication(spark):
    df = catalog_rows(spark, [{"product_id": 1, "title": "a", "discount": None},
                              {"product_id": 1, "title": "a", "discount": 0.0}])
    assert cleaning.drop_duplicates(df).count() == 2
    assert cleaning.clean_catalog(df).count() == 1


def test_fill_keeps_literal_text_and_is_idempotent(spark):
    df = catalog_rows(spark, [{"product_id": 1, "seller_name": "NA"}, {"product_id": 2, "seller_name": ""},
                              {"product_id": 3, "seller_name": None, "discount": NAN}])
    once = cleaning.fill_catalog(df)
    assert sorted(r.seller_name for r in once.collect()) == ["", "NA", "Not Available"]
    assert once.where(F.col("product_id") == 3).first().discount == 0.0
    assert sorted(map(tuple, cleaning.fill_catalog(once).collect())) == sorted(map(tuple, once.collect()))


def test_fill_rejects_text_for_numbers(spark):
    df = catalog_rows(spark, [{"product_id": 1}])
    with pytest.raises(TypeError):
        cleaning.fill_missing(df, {"discount": "none"})


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_random_quantity_ignores_partitioning(spark, parts):
    df = catalog_rows(spark, [{"product_id": k} for k in range(8)]).repartition(parts)
    got = {r.product_id: r.quantity for r in cleaning.with_quantity(df, 42).collect()}
    assert [got[k] for k in range(8)] == [1, 4, 1, 2, 3, 4, 4, 3]


def test_random_quantity_is_uniform(spark):
    df = spark.range(20000).select(F.col("id").alias("product_id"))
    shares = {r.quantity: r["count"] / 20000 for r in cleaning.with_quantity(df, 7).groupBy("quantity").count().collect()}
    assert sorted(shares) == [1, 2, 3, 4, 5]
    assert all(0.18 <= s <= 0.22 for s in shares.values())


def products(spark, rows):
    return spark.createDataFrame(rows, PRODUCTS.schema)


def test_mean_is_rounded_once(spark):
    rows = [(i, "p", "c", "b", Decimal("0.01"), 1) for i in range(10000)]
    rows += [(20000 + i, "p", "c", "b", Decimal("0.00"), 1) for i in range(10001)]
    out = sales.average_price(products(spark, rows)).first()
    assert out.average_price == Decimal("0.00")


def test_having_uses_the_unrounded_mean(spark):
    rows = [(1, "p", "c", "b", Decimal("2000.00"), 1), (2, "p", "c", "b", Decimal("2000.00"), 1),
            (3, "p", "c", "b", Decimal("2000.01"), 1), (4, "p", "d", "b", Decimal("2000.00"), 1)]
    out = sales.average_price(products(spark, rows), above=2000).collect()
    assert [(r.category, r.average_price) for r in out] == [("c", Decimal("2000.00"))]


def test_price_tiers_at_the_bounds(spark):
    prices = [Decimal("999.99"), Decimal("1000"), Decimal("3000"), Decimal("3000.01"), None]
    df = spark.createDataFrame([(p,) for p in prices], "unit_price decimal(10,2)")
    got = [r.t for r in df.select(price_tier(F.col("unit_price")).alias("t")).collect()]
    assert got == ["Budget", "Mid-Range", "Mid-Range", "Premium", "Premium"]


def test_top_k_breaks_ties_by_key_and_puts_null_last(spark):
    df = catalog_rows(spark, [{"product_id": 3, "title": "c", "initial_price": 5.0},
                              {"product_id": 1, "title": "a", "initial_price": 5.0},
                              {"product_id": 2, "title": "b", "initial_price": None},
                              {"product_id": 4, "title": "d", "initial_price": NAN}])
    out = ordering.top_k(df, "initial_price", 3, tie_break=["product_id", "title"],
                         cols=["product_id", "title", "initial_price"]).collect()
    assert [r.product_id for r in out] == [1, 3, 2]
    assert [r.rank for r in out] == [1, 2, 3]


def orders(spark, rows):
    return spark.createDataFrame(rows, SHOP_ORDERS.schema)


def customers(spark, rows):
    return spark.createDataFrame(rows, CUSTOMERS.schema)


def test_empty_input(spark):
    empty = orders(spark, [])
    assert sales.order_count(empty).first().total_orders == 0
    assert sales.revenue(empty).first().total_revenue is None
    assert sales.delivery_counts(empty).first().asDict() == {"delivered": 0, "not_delivered": 0}
    assert sales.average_price(products(spark, [])).count() == 0


def _customer(cid):
    return (cid, "f", "l", f"{cid}@x", "city", "state", dt.date(2024, 1, 1), None)


def _order(oid, cid, status="Delivered"):
    return (oid, cid, dt.date(2024, 8, 1), status, Decimal("10.00"), None)


def _sorted(rows):
    return sorted(rows, key=repr)


def test_outer_joins_pad_the_right_side(spark):
    c = customers(spark, [_customer(1), _customer(2), _customer(None)])
    o = orders(spark, [_order(10, 1), _order(11, 9), _order(12, None)])
    full = sales.customer_orders(c, o, "full").collect()
    pairs = _sorted((r.customer_id, r.order_id) for r in full)
    assert pairs == _sorted([(1, 10), (2, None), (None, None), (None, 11), (None, 12)])
    left = sales.customer_orders(c, o, "left").collect()
    assert _sorted((r.customer_id, r.order_id) for r in left) == _sorted([(1, 10), (2, None), (None, None)])
    right = sales.customer_orders(c, o, "right").collect()
    assert _sorted((r.order_id, r.customer_id) for r in right) == _sorted([(10, 1), (11, None), (12, None)])
    lonely = _sorted((r.side, r.customer_id, r.order_id) for r in sales.unmatched(c, o).collect())
    assert ("customer", 2, None) in lonely and ("order", 9, 11) in lonely and ("order", None, 12) in lonely


def test_discount_check_passes_null_and_bounds(spark):
    rows = [(i, 1, 1, 1, Decimal("1.00"), d) for i, d in
            enumerate([None, Decimal("0"), Decimal("100"), Decimal("100.01")])]
    df = spark.createDataFrame(rows, ORDER_ITEMS.schema)
    bad = quality.value_rule_violations(df, ORDER_ITEMS).collect()
    assert [(r.rule, r.key_value) for r in bad] == [("discount", 3)]


def test_defaults_fill_omitted_fields_only(spark):
    # made-up feed records: one omits discount_pct, one sends it as null, one sends a value
    feed = spark.createDataFrame(
        [('{"batch_id": 1, "item_id": 2, "order_id": 3, "product_id": 4, "quantity": 1, "unit_price": 9.5}',),
         ('{"batch_id": 1, "item_id": 3, "order_id": 3, "product_id": 4, "quantity": 1, "unit_price": 9.5,'
          ' "discount_pct": null}',),
         ('{"batch_id": 1, "item_id": 5, "order_id": 3, "product_id": 4, "quantity": 1, "unit_price": 9.5,'
          ' "discount_pct": 12.5}',)],
        "value string")
    got = {r.item_id: r.discount_pct for r in apply_defaults(feed, INCOMING_ORDER_ITEMS).collect()}
    assert got == {2: Decimal("0.00"), 3: None, 5: Decimal("12.50")}
    orders_feed = spark.createDataFrame([('{"order_id": 1}',), ('{"order_id": 2, "status": null}',)], "value string")
    got = {r.order_id: r.status for r in apply_defaults(orders_feed, SHOP_ORDERS).collect()}
    assert got == {1: "Pending", 2: None}
    with_null = apply_defaults(orders_feed, SHOP_ORDERS)
    assert quality.not_null_violations(with_null, SHOP_ORDERS).where(F.col("column_name") == "status").count() == 1


def test_unique_email_in_batch_and_stored(spark):
    stored = customers(spark, [(1, "a", "b", "taken@x", "c", "s", dt.date(2024, 1, 1), None)])
    updates = spark.createDataFrame(
        [(7, 2, "taken@x"), (7, 3, "twice@x"), (7, 4, "twice@x"), (7, 1, "taken@x"), (8, 5, None)],
        "batch_id bigint, customer_id bigint, email string",
    )
    got = sorted(tuple(r) for r in quality.unique_violations(updates, stored).collect())
    # id 1 shares taken@x with id 2 inside the batch; id 2 also clashes with the stored id 1
    assert got == [(7, 1, "taken@x", "batch"), (7, 2, "taken@x", "both"),
                   (7, 3, "twice@x", "batch"), (7, 4, "twice@x", "batch")]
    only_stored = spark.createDataFrame([(9, 2, "taken@x")], "batch_id bigint, customer_id bigint, email string")
    assert [tuple(r) for r in quality.unique_violations(only_stored, stored).collect()] == [(9, 2, "taken@x", "stored")]


def test_type_bounds_report_without_raising(spark):
    raw = spark.createDataFrame([(1, "n" * 51, "123456789.00"), (2, "ok", "12.50")],
                                "product_id bigint, product_name string, unit_price string")
    got = sorted(tuple(r) for r in quality.type_violations(raw, PRODUCTS).collect())
    assert got == [("unit_price", "123456789.00", "type")]
    customers_raw = spark.createDataFrame([(1, "n" * 51)], "customer_id bigint, first_name string")
    assert quality.type_violations(customers_raw, CUSTOMERS).first().problem == "length"


def test_stock_update_sums_deltas(spark):
    p = products(spark, [(1, "a", "c", "b", Decimal("1"), 10), (1, "a", "c", "b", Decimal("1"), 10),
                         (2, "b", "c", "b", Decimal("1"), None), (3, "c", "c", "b", Decimal("1"), 5)])
    lines = spark.createDataFrame([(1, 3), (1, 4), (2, 1), (9, 100)], "product_id bigint, quantity int")
    got = sorted((r.product_id, r.stock_qty) for r in apply_deltas(p, lines, "product_id", "stock_qty", "quantity").collect())
    assert got == [(1, 3), (1, 3), (2, None), (3, 5)]


def test_positional_append_casts_by_position(spark):
    incoming = spark.createDataFrame([(1, 10, 5, dt.date(2025, 1, 2), "Pending", Decimal("3.50"))],
                                     "batch_id long, a long, b long, c date, d string, e decimal(12,2)")
    row = positional(incoming, SHOP_ORDERS, skip=1).first()
    assert (row.order_id, row.customer_id, row.status, row.ingested_at) == (10, 5, "Pending", None)


def test_latest_change_wins_whatever_the_order(spark):
    base = customers(spark, [_customer(1), _customer(2)])
    t = dt.datetime
    upd = spark.createDataFrame(
        [(1, "new", "l", "e", "c", "s", dt.date(2024, 1, 1), True, t(2024, 5, 1)),
         (1, "late", "l", "e", "c", "s", dt.date(2024, 1, 1), True, t(2024, 3, 1)),
         (3, "fresh", "l", "e", "c", "s", dt.date(2024, 1, 1), None, t(2024, 1, 1))],
        CUSTOMERS.schema.add("updated_at", "timestamp_ntz"),
    )
    got = {r.customer_id: r.first_name for r in upsert_latest(base, upd, "customer_id", "updated_at").collect()}
    assert got == {1: "new", 2: "f", 3: "fresh"}
    tie = spark.createDataFrame([(1, 5, "a"), (1, 5, "b")], "k long, t long, v string")
    assert latest_per_key(tie, "k", ["t"]).first().v == "b"


def test_create_table_coerces_or_reports(spark, tmp_root):
    from martlet.sources import snapshots
    from martlet.sources.tables import create_table

    raw = spark.createDataFrame([("1", "a", "b", "a@x", "c", "s", "2024-02-29")],
                                "customer_id string, first_name string, last_name string, email string, "
                                "city string, state string, join_date string")
    version, bad = create_table(spark, raw, CUSTOMERS, tmp_root)
    row = snapshots.read_table(spark, tmp_root, "customers", version).first()
    assert bad.count() == 0 and row.join_date == dt.date(2024, 2, 29) and row.is_premium is False
    broken = raw.withColumn("join_date", F.lit("2024-02-30"))
    version, bad = create_table(spark, broken, CUSTOMERS, f"{tmp_root}/b")
    assert version == "" and [r.column_name for r in bad.collect()] == ["join_date"]


def test_deduplication_is_idempotent_and_keeps_every_distinct_row(spark):
    df = catalog_rows(spark, [{"product_id": 1, "rating": NAN}, {"product_id": 1, "rating": NAN},
                              {"product_id": 1, "rating": None}, {"product_id": 2, "title": "a"},
                              {"product_id": 2, "title": "A"}, {"product_id": 2, "title": "a "}])
    once = cleaning.drop_duplicates(df)
    assert once.count() == 5
    assert sorted(map(repr, cleaning.drop_duplicates(once).collect())) == sorted(map(repr, once.collect()))
    cleaned = cleaning.clean_catalog(df)
    assert cleaning.clean_catalog(cleaned.drop("quantity", "total_amount")).count() == cleaned.count()
