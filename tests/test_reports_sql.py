"""Each report equals its SQL statement run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from martlet.plans import catalog_reports as C
from martlet.plans import change_jobs as J
from martlet.plans import loading as L
from martlet.plans import quality_reports as Q
from martlet.plans import sales_reports as S
from martlet.plans import text_export as X
from oracle import assert_matches_sql


def _pairs(module, names):
    return [(f"{module.__name__.rsplit('.', 1)[-1]}.{n}", getattr(module, n), getattr(module, n.upper() + "_SQL"))
            for n in names]


CASES = (
    _pairs(S, [
        "table_scan", "customer_contact_list", "distinct_categories", "orders_with_status",
        "products_in_category_above_price", "customers_joined_in_state", "orders_in_period_excluding",
        "orders_on_date", "customers_joined_in_year", "order_count", "delivered_revenue",
        "average_price_by_category", "categories_above_average_price", "price_range_by_category",
        "revenue_by_status", "delivery_counts", "product_price_tiers", "orders_with_customers",
        "customer_orders_left", "orders_with_optional_customer", "customer_orders_full",
        "unmatched_customers_and_orders", "order_lines_detail", "customer_sales_summary", "category_sales",
        "delivered_revenue_by_state", "monthly_revenue", "price_tier_sales", "top_customers_by_revenue",
        "premium_order_share", "order_total_mismatches", "repeat_customer_rate", "product_sales_ranking",
        "products_ordered_together",
    ])
    + _pairs(C, [
        "profile_shape", "profile_info", "profile_describe", "profile_null_counts", "profile_duplicate_count",
        "catalog_profile", "fill_numeric", "fill_text", "drop_duplicates", "random_quantity", "select_columns",
        "filter_high_rated", "filter_discounted", "mean_rating", "top_categories", "top_priced_products",
        "head_rows", "tail_rows", "sort_products_by_price", "csv_round_trip",
    ])
    + _pairs(Q, [
        "check_primary_key", "check_unique_email", "check_not_null", "check_value_rules", "check_status_domain",
        "check_foreign_keys", "check_type_bounds", "validate_sales_tables",
    ])
    + _pairs(J, [
        "update_stock", "append_incoming_orders", "stamp_order_date", "upsert_customers", "apply_product_updates",
        "partitioned_order_layout", "partitioned_customer_layout", "partitioned_product_layout",
        "update_chosen_stock", "repair_order_status", "customer_history",
    ])
    + _pairs(X, ["type_violations", "sales_ledger_from_text"])
    + [("loading.load_sales_tables", L.load_sales_tables_report, L.LOAD_SALES_TABLES_SQL)]
)

ORDERED = {"sales_reports.revenue_by_status", "sales_reports.monthly_revenue", "catalog_reports.head_rows",
           "catalog_reports.tail_rows", "catalog_reports.top_categories", "catalog_reports.top_priced_products",
           "catalog_reports.sort_products_by_price", "sales_reports.top_customers_by_revenue"}


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf001, name, fn, sql):
    assert_matches_sql(fn(spark, sf001), sf001, sql, ordered=name in ORDERED)


@pytest.mark.parametrize("name,fn,sql", [c for c in CASES if c[0].startswith(("quality", "loading", "change", "text"))],
                         ids=[c[0] for c in CASES if c[0].startswith(("quality", "loading", "change", "text"))])
def test_report_matches_sql_on_odd_rows(spark, odd, name, fn, sql):
    assert_matches_sql(fn(spark, odd), odd, sql)


def test_customer_orders_left_is_ordered_by_customer(spark, sf001):
    ids = [r.customer_id for r in S.customer_orders_left(spark, sf001).collect()]
    assert ids == sorted(ids)


def test_order_lines_are_ordered_by_order(spark, sf001):
    ids = [r.order_id for r in S.order_lines_detail(spark, sf001).collect()]
    assert ids == sorted(ids)


def test_year_as_range_equals_year_function(spark, sf001):
    from martlet.operators.sales import joined_in_year
    from martlet.sources.tables import load_table

    customers = load_table(spark, sf001, "customers")
    a = sorted(map(repr, joined_in_year(customers, 2024, as_range=True).collect()))
    b = sorted(map(repr, joined_in_year(customers, 2024, as_range=False).collect()))
    assert a == b and a
