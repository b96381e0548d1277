"""Rows of published tables that are new or changed since an earlier state.

Silver tables keep the first record of each key, so their rows that had landed by
then are just what they held then. The earlier state is computed from these.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.plans import gold
from strata.sources.landing import ARRIVAL

#: The key of each table whose changes are delivered.
DELIVERED_KEYS = {"dim_customer": "customer_id", "dim_product_versioned": "product_id", "fact_orders": "order_id"}


def had_landed(since: str) -> Column:
    return F.col(f"{ARRIVAL}.landed_at") <= F.lit(since).cast("timestamp")


def _changed(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows that differ from their ``_before`` struct or have none, with ``change`` and ``changed_columns``.

    Two nulls are equal.
    """
    new = F.col("_before").isNull()
    differing = [F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in columns]
    names = F.when(~new, F.concat_ws(",", *differing))
    found = rows.select(
        *columns, F.when(new, "insert").otherwise("update").alias("change"), names.alias("changed_columns")
    )
    return found.where((F.col("change") == "insert") | (F.col("changed_columns") != ""))


def _with_before(after: DataFrame, before: DataFrame, key: str) -> DataFrame:
    before = before.select(F.col(key).alias("_key"), F.struct(*before.columns).alias("_before"))
    return after.join(before, after[key] == before["_key"], "left").drop("_key")


def dim_customer_changes(silver_customers: DataFrame, since: str) -> DataFrame:
    """New and changed rows of the customer dimension."""
    before = gold.dim_customer(silver_customers.where(had_landed(since)))
    return _changed(_with_before(gold.dim_customer(silver_customers), before, "customer_id"), gold.DIM_CUSTOMER_COLUMNS)


def dim_product_changes(silver_products_versioned: DataFrame, since: str) -> DataFrame:
    """New and changed rows of the product dimension with the latest price."""
    before = gold.dim_product(silver_products_versioned.where(had_landed(since)))
    after = gold.dim_product(silver_products_versioned)
    return _changed(_with_before(after, before, "product_id"), gold.DIM_PRODUCT_COLUMNS)


def fact_orders_changes(silver_orders: DataFrame, silver_customers: DataFrame, since: str) -> DataFrame:
    """New orders, and earlier ones whose customer's name or region changed.

    An order itself never changes, so orders are read and joined once, with
    customers that carry both states.
    """
    attributes = ["customer_id", F.col("full_name").alias("customer_name"), F.col("region").alias("customer_region")]
    before = gold.dim_customer(silver_customers.where(had_landed(since))).select(*attributes)
    after = gold.dim_customer(silver_customers).select(*attributes)
    customers = _with_before(after, before, "customer_id").withColumnRenamed("_before", "_then")
    own = [c for c in gold.FACT_ORDER_COLUMNS if not c.startswith("customer_") or c == "customer_id"]
    then = F.struct(*own, F.col("_then.customer_name"), F.col("_then.customer_region"))
    orders = silver_orders.join(customers, "customer_id", "left")
    return _changed(orders.withColumn("_before", F.when(had_landed(since), then)), gold.FACT_ORDER_COLUMNS)
