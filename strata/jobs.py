"""Entry points: one function per published table, report or job.

Every function takes a SparkSession and the folder holding the landing
tables (``landing_customers.parquet`` and its siblings, plus
``repo_files.parquet`` for the secret scan) and returns a DataFrame. Tables are
read from a stored lakehouse under the session's ``spark.checkpoint.dir`` (see
:mod:`strata.streaming.workspace`), which each call first refreshes with files
that have landed since; audits of raw lines read the landing tables.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import checks, scan
from strata.plans import analytics, audit, forecast, gold, history, insights, privacy, silver
from strata.plans.model import LakehouseModel
from strata.session import ensure_utc
from strata.sources import files
from strata.sources.landing import ARRIVAL, read_table
from strata.sources.schemas import ENTITIES
from strata.streaming import runs, tables
from strata.streaming.workspace import Workspace


def stored(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A stored table of the lakehouse that this session keeps for ``source_dir``,
    after a refresh with the files that landed since the last call."""
    return runs.refreshed_lakehouse(spark, source_dir).read(name)


def stored_labelled(spark: SparkSession, source_dir: str, entity: str) -> DataFrame:
    """Stored bronze rows of a feed, standardized, with the first rule each fails."""
    lake = runs.refreshed_lakehouse(spark, source_dir)
    return silver.STANDARDIZERS[entity](lake.stored(f"bronze_{entity}"))


def model(spark: SparkSession, source_dir: str, cutoff: str | None = None) -> LakehouseModel:
    ensure_utc(spark)
    return LakehouseModel.from_source(spark, source_dir, cutoff)


# --- bronze ------------------------------------------------------------------

def bronze_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored(spark, source_dir, "bronze_customers")


def bronze_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored(spark, source_dir, "bronze_products")


def bronze_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored(spark, source_dir, "bronze_orders")


def bronze_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored(spark, source_dir, "bronze_order_items")


# --- silver and quarantine ---------------------------------------------------

def products_standardized(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.products_standardized(stored(spark, source_dir, "bronze_products"))


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored(spark, source_dir, "silver_customers")


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored(spark, source_dir, "silver_products")


def silver_products_versioned(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored(spark, source_dir, "silver_products_versioned")


def silver_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored(spark, source_dir, "silver_orders")


def silver_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored(spark, source_dir, "silver_order_items")


def quarantine_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored(spark, source_dir, "quarantine_customers")


def quarantine_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored(spark, source_dir, "quarantine_products")


def quarantine_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored(spark, source_dir, "quarantine_orders")


# --- gold --------------------------------------------------------------------

def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored(spark, source_dir, "dim_customer")


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored(spark, source_dir, "dim_product")


def dim_product_versioned(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored(spark, source_dir, "dim_product_versioned")


def fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored(spark, source_dir, "fact_orders")


def fact_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored(spark, source_dir, "fact_order_items")


def gold_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored(spark, source_dir, "gold_daily_sales")


def gold_customer_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored(spark, source_dir, "gold_customer_metrics")


def gold_product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored(spark, source_dir, "gold_product_performance")


def report_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.report_daily_sales(stored(spark, source_dir, "gold_daily_sales"))


def report_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.report_products(stored(spark, source_dir, "gold_product_performance"))


def report_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.report_customers(stored(spark, source_dir, "gold_customer_metrics"))


# --- analytics ---------------------------------------------------------------

def daily_sales_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.daily_sales_by_region(stored(spark, source_dir, "fact_orders"))


def category_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.category_daily_revenue(stored(spark, source_dir, "fact_order_items"))


def top_products_per_category(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    return analytics.top_products_per_category(stored(spark, source_dir, "gold_product_performance"), k)


def approx_daily_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_daily_customers(stored(spark, source_dir, "fact_orders"))


def approx_product_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_product_buyers(stored(spark, source_dir, "fact_order_items"))


# Files landed up to this instant form the "before" state of a restatement.
DEFAULT_RESTATEMENT_CUTOFF = "2026-07-01T00:00:00Z"


def late_data_restatement(
    spark: SparkSession, source_dir: str, cutoff: str = DEFAULT_RESTATEMENT_CUTOFF
) -> DataFrame:
    """Silver keeps the first record of an order, so its rows of files that landed by
    the cutoff are just those that it held then."""
    orders = runs.refreshed_lakehouse(spark, source_dir).stored("silver_orders")
    before = orders.where(F.col(f"{ARRIVAL}.landed_at") <= F.lit(cutoff).cast("timestamp"))
    return analytics.late_data_restatement(gold.gold_daily_sales(before), gold.gold_daily_sales(orders))


def customer_history_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored(spark, source_dir, "customer_history_scd2")


def product_price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.product_price_changes(stored(spark, source_dir, "silver_products_versioned"))


def mask_customer_pii(spark: SparkSession, source_dir: str, salt: str | None = None) -> DataFrame:
    """Masked customers. Give a secret ``salt`` to compare hashes between runs; else each run has its own."""
    return privacy.mask_customer_pii(stored(spark, source_dir, "dim_customer"), salt or secrets.token_hex(32))


# --- audits ------------------------------------------------------------------

def malformed_landing_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.malformed_landing_lines(model(spark, source_dir).landing)


def source_file_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.source_file_audit(model(spark, source_dir).landing)


def rescued_field_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    m = model(spark, source_dir)
    return audit.rescued_field_profile({e: m.bronze_full(e) for e in ENTITIES})


def active_flag_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.active_flag_values(model(spark, source_dir).landing["products"])


def duplicate_key_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = runs.refreshed_lakehouse(spark, source_dir)
    return audit.duplicate_key_groups({e: lake.read(f"bronze_{e}") for e in ENTITIES})


def order_validity(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.order_validity(stored(spark, source_dir, "bronze_orders"))


def line_total_check(spark: SparkSession, source_dir: str, strict: bool = False) -> DataFrame:
    return audit.line_total_check(stored(spark, source_dir, "bronze_order_items"), strict)


def duplicate_order_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.duplicate_order_events(model(spark, source_dir).bronze_full("orders"))


def order_status_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.order_status_conflicts(stored_labelled(spark, source_dir, "orders"))


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.late_arrivals(stored_labelled(spark, source_dir, "orders"))


def quarantine_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = runs.refreshed_lakehouse(spark, source_dir)
    return audit.quarantine_summary({e: lake.read(f"quarantine_{e}") for e in ("customers", "products", "orders")})


def dangling_references(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = runs.refreshed_lakehouse(spark, source_dir)
    return audit.dangling_references(
        *map(lake.read, ("silver_orders", "silver_order_items", "dim_customer", "dim_product"))
    )


def order_header_line_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = runs.refreshed_lakehouse(spark, source_dir)
    return audit.order_header_line_reconciliation(lake.read("silver_orders"), lake.read("silver_order_items"))


def expectation_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed and rule, the rows that reached it and failed it first, as the refreshes logged them."""
    return audit.logged_expectations(runs.refreshed_lakehouse(spark, source_dir).refresh_log())


def layer_row_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = runs.refreshed_lakehouse(spark, source_dir)
    return audit.layer_row_balance(
        runs.landing_tables(spark, source_dir),
        {e: silver.STANDARDIZERS[e](lake.stored(f"bronze_{e}")) for e in ENTITIES},
        {e: lake.read(f"silver_{e}") for e in ENTITIES},
    )


def event_log_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per refresh, table and rule: rows read, written, rejected by the rule and dropped as repeats."""
    return audit.refresh_metrics(runs.refreshed_lakehouse(spark, source_dir).refresh_log())


def refresh_event_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per streaming table and landing date, the rows read and written and the time taken, from the stored log."""
    return runs.log_by_date(runs.refreshed_lakehouse(spark, source_dir).refresh_log())


def scan_secret_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    return scan.scan_secret_patterns(read_table(spark, source_dir, "repo_files"))


# --- landing files and the stored lakehouse ----------------------------------

def land_json_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land every landing file as JSON lines in a new landing folder under the
    session's shared checkpoint folder; one row per file."""
    ws = Workspace.create(spark)
    return files.land_json_batches(runs.landing_tables(spark, source_dir), ws.landing_root)


def incremental_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return runs.incremental_refresh(spark, source_dir)


def restart_after_stop(spark: SparkSession, source_dir: str) -> DataFrame:
    return runs.restart_after_stop(spark, source_dir)


def full_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    return runs.full_rebuild(spark, source_dir)


def compact_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rewrite the small files of the stored bronze, silver and quarantine tables; their row and file counts."""
    counts = runs.refreshed_lakehouse(spark, source_dir).compact()
    return counts.where(F.col("table_name").isin(*tables.TABLE_NAMES))


def reprocess_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected orders and products that pass once an amount sent as text is read as a number."""
    lake = runs.refreshed_lakehouse(spark, source_dir)
    read = lambda layer: {e: lake.read(f"{layer}_{e}") for e in silver.REPAIRED_AMOUNTS}
    return silver.repaired_amounts(read("repaired"), read("silver"))


def dim_customer_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    return runs.dim_customer_merge(spark, source_dir)


def lakehouse_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return runs.lakehouse_job(spark, source_dir)


def validate_lakehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    return runs.validate(runs.refreshed_lakehouse(spark, source_dir))


def check_required_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = runs.refreshed_lakehouse(spark, source_dir)
    return checks.check_required_tables(spark, lake.ws.database)


def check_non_empty(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = runs.refreshed_lakehouse(spark, source_dir)
    return checks.check_non_empty(spark, lake.ws.database)


def check_quarantine_count(spark: SparkSession, source_dir: str, minimum: int = 1) -> DataFrame:
    lake = runs.refreshed_lakehouse(spark, source_dir)
    return checks.check_quarantine_count(spark, lake.ws.database, minimum)


def check_unique_key(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = runs.refreshed_lakehouse(spark, source_dir)
    return checks.check_unique_key(spark, lake.ws.database)


def table_properties(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = runs.refreshed_lakehouse(spark, source_dir)
    return tables.table_properties(spark, lake.ws.database)


def payment_method_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.payment_method_mix(stored(spark, source_dir, "fact_orders"))


def customer_region_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.customer_region_moves(stored(spark, source_dir, "silver_customers"))


# --- insights ------------------------------------------------------------------

def fact_orders_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = runs.refreshed_lakehouse(spark, source_dir)
    return insights.fact_orders_as_of(lake.read("silver_orders"), lake.read("customer_history_scd2"))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.products_bought_together(stored(spark, source_dir, "fact_order_items"))


def sales_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = runs.refreshed_lakehouse(spark, source_dir)
    return insights.sales_dashboard(lake.read("fact_order_items"), lake.read("fact_orders"))


def order_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.order_lifecycle(stored_labelled(spark, source_dir, "orders"))


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.customer_cohorts(stored(spark, source_dir, "fact_orders"))


def recover_rescued_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = runs.refreshed_lakehouse(spark, source_dir)
    return insights.recover_rescued_fields(lake.stored("silver_orders"), lake.stored("bronze_orders"))


def product_discounts(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = runs.refreshed_lakehouse(spark, source_dir)
    return insights.product_discounts(
        *map(lake.read, ("fact_order_items", "silver_orders", "silver_products_versioned"))
    )


def order_completion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order whose header and lines have all arrived, as the refreshes stored it."""
    return stored(spark, source_dir, "completed_orders")


# Changes after this instant are delivered unless another is given.
DEFAULT_DELIVERY = "2026-07-01T00:00:00Z"


def change_feed(spark: SparkSession, source_dir: str, since: str = DEFAULT_DELIVERY) -> DataFrame:
    """Customers, products and orders that are new or changed since the last delivery."""
    return runs.refreshed_lakehouse(spark, source_dir).publish_changes(since)


# The first of the days forecast unless another is given.
DEFAULT_FORECAST_DAY = dt.date(2026, 12, 4)


def demand_forecast(spark: SparkSession, source_dir: str, first_day: dt.date = DEFAULT_FORECAST_DAY) -> DataFrame:
    """Units that each product will sell on each of the next 28 days, beside those really sold."""
    return forecast.demand_forecast(stored(spark, source_dir, "fact_order_items"), first_day)
