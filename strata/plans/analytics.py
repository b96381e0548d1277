"""Sales breakdowns, rankings, sketches and restatement analysis over gold facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.plans.gold import SUM_TYPE, exact_sum, kept_lines, not_cancelled

# Relative standard deviation of the distinct-count sketches. At 2% about 95%
# of estimates fall within 4% and practically all within 10% of the truth;
# each group's sketch holds 2^12 registers, so memory stays bounded per group.
SKETCH_RSD = 0.02


def daily_sales_by_region(fact_orders: DataFrame) -> DataFrame:
    """Daily orders, customers and revenue per customer's current region."""
    return not_cancelled(fact_orders).groupBy("order_date", "customer_region").agg(
        F.count("order_id").alias("order_count"),
        F.countDistinct("customer_id").alias("customer_count"),
        exact_sum("order_total").alias("revenue"),
    )


def category_daily_revenue(fact_order_items: DataFrame) -> DataFrame:
    """Daily units, orders and line revenue per product category."""
    return kept_lines(fact_order_items).groupBy("order_date", "category").agg(
        F.sum("quantity").cast("bigint").alias("units_sold"),
        F.countDistinct("order_id").alias("order_count"),
        exact_sum("line_total").alias("revenue"),
    )


def top_products_per_category(performance: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best products by revenue in each category (ties by product id).

    The filter on the rank lets Spark keep only the top ``k`` rows per category
    in each task before the shuffle.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    ranked = performance.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select(
        "category", "rank", "product_id", "product_name", "revenue"
    )


def _estimate(column: str) -> F.Column:
    return F.greatest(F.approx_count_distinct(column, SKETCH_RSD), F.lit(1)).cast("bigint")


def approx_daily_customers(fact_orders: DataFrame) -> DataFrame:
    """Daily exact order count and a HyperLogLog estimate of distinct customers."""
    return not_cancelled(fact_orders).groupBy("order_date").agg(
        F.count("order_id").alias("order_count"),
        _estimate("customer_id").alias("approx_customer_count"),
    )


def approx_product_buyers(fact_order_items: DataFrame) -> DataFrame:
    """Per product: exact line count and an estimate of distinct buyers."""
    return kept_lines(fact_order_items).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        _estimate("customer_id").alias("approx_buyers"),
    )


def late_data_restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Order days whose daily sales differ between two versions of the table.

    ``before`` and ``after`` are daily sales tables; a NULL day is matched to
    the NULL day. A day present on one side only appears with NULL measures on
    the other.
    """
    b = before.select(
        F.col("order_date").alias("b_date"),
        F.col("order_count").alias("order_count_before"),
        F.col("customer_count").alias("b_customers"),
        F.col("revenue").alias("revenue_before"),
        F.col("average_order_value").alias("b_aov"),
        F.lit(True).alias("b_present"),
    )
    a = after.select(
        F.col("order_date").alias("a_date"),
        F.col("order_count").alias("order_count_after"),
        F.col("customer_count").alias("a_customers"),
        F.col("revenue").alias("revenue_after"),
        F.col("average_order_value").alias("a_aov"),
        F.lit(True).alias("a_present"),
    )
    joined = b.join(a, b["b_date"].eqNullSafe(a["a_date"]), "full_outer")
    same = (
        F.col("b_present").isNotNull()
        & F.col("a_present").isNotNull()
        & F.col("order_count_before").eqNullSafe(F.col("order_count_after"))
        & F.col("b_customers").eqNullSafe(F.col("a_customers"))
        & F.col("revenue_before").eqNullSafe(F.col("revenue_after"))
        & F.col("b_aov").eqNullSafe(F.col("a_aov"))
    )
    return joined.filter(~same).select(
        F.when(F.col("b_present").isNotNull(), F.col("b_date")).otherwise(F.col("a_date")).alias("order_date"),
        "order_count_before",
        "order_count_after",
        F.col("revenue_before").cast(SUM_TYPE),
        F.col("revenue_after").cast(SUM_TYPE),
    )


def payment_method_mix(fact_orders: DataFrame) -> DataFrame:
    """Per order day and payment method: orders, revenue and share of the day's
    revenue, cancelled orders excluded. The day total is a window over the
    (small) per-method aggregate, not over the orders."""
    per_method = not_cancelled(fact_orders).groupBy("order_date", "payment_method").agg(
        F.count("order_id").alias("order_count"),
        exact_sum("order_total").alias("revenue"),
    )
    day_total = F.sum("revenue").over(Window.partitionBy("order_date"))
    # The narrower type leaves the quotient enough places to be rounded only once.
    narrow = lambda amount: amount.try_cast("decimal(20,2)")
    share = F.when(day_total != 0, F.round(narrow(F.col("revenue")) / narrow(day_total), 4))
    return per_method.select(
        "order_date", "payment_method", "order_count", "revenue",
        share.cast("decimal(5,4)").alias("revenue_share"),
    )
