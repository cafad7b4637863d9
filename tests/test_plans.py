"""Physical plans: filters reach the scan, columns are pruned, top-k stays a top-k, no Python in the hot path."""

from __future__ import annotations

import pytest

from martlet.plans import catalog_reports as C
from martlet.plans import change_jobs as J
from martlet.plans import quality_reports as Q
from martlet.plans import sales_reports as S
from martlet.sources.tables import load_table


def plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_year_range_pushes_both_bounds(spark, sf001):
    p = plan(S.customers_joined_in_year(spark, sf001))
    assert "GreaterThanOrEqual(join_date" in p and "LessThan(join_date" in p


def test_date_point_and_status_filters_are_pushed(spark, sf001):
    assert "EqualTo(order_date" in plan(S.orders_on_date(spark, sf001))
    assert "EqualTo(status,Delivered)" in plan(S.orders_with_status(spark, sf001))
    p = plan(S.products_in_category_above_price(spark, sf001))
    assert "EqualTo(category,Electronics)" in p and "GreaterThan(unit_price" in p


def test_projection_reads_only_needed_columns(spark, sf001):
    p = plan(S.customer_contact_list(spark, sf001))
    assert "ReadSchema: struct<first_name:string,last_name:string,city:string>" in p


@pytest.mark.parametrize("fn", [S.top_customers_by_revenue, C.top_priced_products, C.top_categories,
                                C.head_rows, C.tail_rows])
def test_top_k_is_planned_as_top_k(spark, sf001, fn):
    p = plan(fn(spark, sf001))
    assert "TakeOrderedAndProject" in p


@pytest.mark.parametrize("fn", [
    S.revenue_by_status, S.category_sales, S.customer_orders_full, S.order_lines_detail, C.profile_info,
    C.profile_null_counts, C.fill_text, C.random_quantity, Q.check_not_null, Q.validate_sales_tables,
    J.update_stock, J.upsert_customers,
])
def test_no_python_in_plans(spark, sf001, fn):
    p = plan(fn(spark, sf001))
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in p


def test_aggregates_combine_before_the_shuffle(spark, sf001):
    p = plan(S.revenue_by_status(spark, sf001))
    assert "partial_sum" in p and "partial_count" in p


def test_line_totals_aggregate_per_product_before_joining(spark, sf001):
    df = S.category_sales(spark, sf001)
    text = df._jdf.queryExecution().optimizedPlan().toString()
    # the product join sits above the per-product aggregate of order lines
    assert text.index("Join") < text.rindex("Aggregate [product_id")


def test_order_layout_prunes_partitions(spark, sf001, tmp_root):
    orders = load_table(spark, sf001, "shop_orders")
    version = J.write_order_layout(spark, orders, tmp_root)
    laid = J.read_order_layout(spark, tmp_root, version)
    p = plan(laid.where("status = 'Delivered' AND order_date >= DATE'2024-06-01'"))
    assert "PartitionFilters: [isnotnull(status" in p and "Delivered" in p
    assert "GreaterThanOrEqual(order_date" in p
    assert laid.count() == orders.count()


def test_small_batches_do_not_shuffle_stored_emails(spark, sf001):
    from martlet.operators.quality import unique_violations
    from martlet.sources.tables import load_table

    stored = load_table(spark, sf001, "customers")
    batch = load_table(spark, sf001, "customer_updates").where("batch_id = 1")
    plan = unique_violations(batch, stored)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
