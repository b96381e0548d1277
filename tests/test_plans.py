"""Plan shape: no Python in the batch plans, no cartesian products, pushed-down
filters, and windows always partitioned."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata import jobs
from strata.plans import audit, history
from strata.plans.model import LakehouseModel

QUERIES = (
    "silver_orders", "fact_order_items", "gold_daily_sales", "gold_customer_metrics",
    "gold_product_performance", "customer_history_scd2", "top_products_per_category",
    "late_data_restatement", "layer_row_balance", "dangling_references", "fact_orders_as_of",
    "products_bought_together", "sales_dashboard", "order_lifecycle", "customer_cohorts", "recover_rescued_fields",
)


def planned(spark, source_dir, name):
    """The query, or for a stored table the transformations that a refresh runs to fill it."""
    model = LakehouseModel.from_source(spark, source_dir)
    if name == "customer_history_scd2":
        return history.customer_history_scd2(model.silver_customers)
    return getattr(model, name) if hasattr(LakehouseModel, name) else getattr(jobs, name)(spark, source_dir)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_plan_has_no_python_or_cartesian_product(spark, sf0001, name):
    plan = plan_text(planned(spark, sf0001, name))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plan contains {bad}"


def test_cutoff_filter_reaches_the_scan(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")  # else filters are cut off in the plan's text
    plan = plan_text(jobs.late_data_restatement(spark, sf0001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert any("<= 2026-07-01 00:00:00" in line and "landed_at" in line for line in scans)


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = plan_text(jobs.malformed_landing_lines(spark, sf0001))
    assert "ReadSchema: struct<file_path:string,line_no:int,landed_at:timestamp,raw_line:string>" in plan


def test_windows_are_always_partitioned(spark, sf0001):
    import re

    for name in ("customer_history_scd2", "product_price_changes", "top_products_per_category",
                 "customer_region_moves", "payment_method_mix"):
        plan = plan_text(planned(spark, sf0001, name))
        assert "Window [" in plan or "WindowGroupLimit" in plan
        assert not re.search(r"Window \[.*\], \[\], \[", plan), f"{name} has a window without partition key"


def test_duplicate_events_hold_each_record_once(spark):
    """A plan that expands rows for distinct counts keeps every record several times in memory."""
    rows = [("A", "f1", "shipped", 1), ("A", "f2", " SHIPPED", 2), ("A", "f2", None, 3), ("B", "f1", "shipped", 1)]
    bronze = spark.createDataFrame(rows, "order_id string, _source_file string, status string, at int").select(
        "order_id", "_source_file", "status", F.struct(F.timestamp_seconds("at").alias("landed_at")).alias("_arrival")
    )
    found = audit.duplicate_order_events(bronze)
    assert [r[:4] for r in found.collect()] == [("A", 3, 2, 1)]
    assert "Expand" not in found._jdf.queryExecution().toString()
