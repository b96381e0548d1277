"""Invariants between layers on the smallest landing tables."""

from __future__ import annotations

from strata import jobs
from strata.plans.model import LakehouseModel


def test_layer_balance_laws(spark, sf0001):
    for r in jobs.layer_row_balance(spark, sf0001).collect():
        assert r["bronze_rows"] == r["landing_lines"] - r["blank_lines"], r
        assert r["valid_rows"] + r["rejected_rows"] == r["bronze_rows"], r
        assert r["duplicates_dropped"] == r["valid_rows"] - r["silver_rows"] >= 0, r


def test_facts_keep_their_input_rows_and_kpis_add_up(spark, sf0001):
    m = LakehouseModel.from_source(spark, sf0001)
    assert m.fact_orders.count() == m.silver_orders.count()
    assert m.fact_order_items.count() == m.silver_order_items.count()
    by_region = jobs.daily_sales_by_region(spark, sf0001).groupBy("order_date").sum("order_count", "revenue")
    daily = {r["order_date"]: (r["order_count"], r["revenue"]) for r in m.gold_daily_sales.collect()}
    assert {r[0]: (r[1], r[2]) for r in by_region.collect()} == daily
    per_category = jobs.category_daily_revenue(spark, sf0001).groupBy("category").sum("units_sold", "revenue")
    perf = m.gold_product_performance.groupBy("category").sum("units_sold", "revenue")
    assert {r[0]: tuple(r[1:]) for r in per_category.collect()} == {r[0]: tuple(r[1:]) for r in perf.collect()}


def test_quarantine_and_silver_partition_the_valid_and_rejected_rows(spark, sf0001):
    m = LakehouseModel.from_source(spark, sf0001)
    for entity, quarantine in (("customers", m.quarantine_customers), ("orders", m.quarantine_orders)):
        labelled = m.labelled(entity)
        assert labelled.count() == labelled.filter("_validation_error IS NULL").count() + quarantine.count()
