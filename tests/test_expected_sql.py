"""Each batch query against its DuckDB statement over the same landing tables."""

from __future__ import annotations

import pytest

from compare import compare
from strata import expected_sql, jobs

BATCH_QUERIES = (
    "bronze_customers", "bronze_products", "bronze_orders", "bronze_order_items",
    "products_standardized", "silver_customers", "silver_products", "silver_products_versioned",
    "silver_orders", "silver_order_items", "quarantine_customers", "quarantine_products",
    "quarantine_orders", "dim_customer", "dim_product", "dim_product_versioned", "fact_orders",
    "fact_order_items", "gold_daily_sales", "gold_customer_metrics", "gold_product_performance",
    "daily_sales_by_region", "category_daily_revenue", "top_products_per_category",
    "customer_history_scd2", "product_price_changes", "late_data_restatement",
    "malformed_landing_lines", "source_file_audit", "rescued_field_profile", "active_flag_values",
    "duplicate_key_groups", "order_validity", "line_total_check", "duplicate_order_events",
    "order_status_conflicts", "late_arrivals", "quarantine_summary", "dangling_references",
    "order_header_line_reconciliation", "expectation_metrics", "layer_row_balance",
    "scan_secret_patterns", "payment_method_mix", "customer_region_moves",
)
ORDERED = {"report_daily_sales": "order_date", "report_products": "revenue", "report_customers": "lifetime_value"}
ODD_QUERIES = (
    "bronze_orders", "silver_customers", "silver_orders", "silver_order_items", "quarantine_orders",
    "fact_order_items", "gold_daily_sales", "gold_customer_metrics", "gold_product_performance",
    "layer_row_balance", "source_file_audit",
)


def sql_for(name: str) -> str:
    return getattr(expected_sql, f"{name.upper()}_SQL")


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_query_matches_sql(spark, sf0001, name):
    compare(getattr(jobs, name)(spark, sf0001), sf0001, sql_for(name))


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_reports_are_ordered(spark, sf0001, name):
    compare(getattr(jobs, name)(spark, sf0001), sf0001, sql_for(name), ordered=ORDERED[name])


@pytest.mark.parametrize("name", ODD_QUERIES)
def test_query_matches_sql_on_odd_rows(spark, odd_dir, name):
    compare(getattr(jobs, name)(spark, odd_dir), odd_dir, sql_for(name))
