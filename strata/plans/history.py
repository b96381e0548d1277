"""Version history: a type 2 customer dimension and product price changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.values import full_name


def customer_history_scd2(silver_customers: DataFrame) -> DataFrame:
    """Every timed customer version with its validity interval.

    ``valid_to`` is the customer's next update time (silver holds one row per
    customer and update time), NULL for the current version.
    """
    timed = silver_customers.filter(F.col("updated_at").isNotNull())
    w = Window.partitionBy("customer_id").orderBy("updated_at")
    return timed.select(
        "customer_id",
        full_name("first_name", "last_name").alias("full_name"),
        "email",
        "city",
        "state",
        "region",
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(w).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def product_price_changes(silver_products_versioned: DataFrame) -> DataFrame:
    """Consecutive timed versions of a product whose list price differs."""
    timed = silver_products_versioned.filter(F.col("updated_at").isNotNull())
    w = Window.partitionBy("product_id").orderBy("updated_at")
    paired = timed.select(
        "product_id",
        F.col("updated_at").alias("changed_at"),
        F.lag("unit_price").over(w).alias("old_price"),
        F.col("unit_price").alias("new_price"),
        (F.row_number().over(w) > 1).alias("has_previous"),
    )
    return paired.filter(
        F.col("has_previous") & ~F.col("old_price").eqNullSafe(F.col("new_price"))
    ).select("product_id", "changed_at", "old_price", "new_price")


def customer_region_moves(silver_customers: DataFrame) -> DataFrame:
    """Timed customer versions whose region differs from the previous version's."""
    timed = silver_customers.filter(F.col("updated_at").isNotNull())
    w = Window.partitionBy("customer_id").orderBy("updated_at")
    paired = timed.select(
        "customer_id",
        F.col("updated_at").alias("moved_at"),
        F.lag("region").over(w).alias("old_region"),
        F.col("region").alias("new_region"),
        (F.row_number().over(w) > 1).alias("has_previous"),
    )
    return paired.filter(
        F.col("has_previous") & ~F.col("old_region").eqNullSafe(F.col("new_region"))
    ).select("customer_id", "moved_at", "old_region", "new_region")
