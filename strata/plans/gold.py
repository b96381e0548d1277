"""Gold layer: current-state dimensions, order facts, KPI tables and reports.

Gold tables are batch results recomputed from silver on every refresh, so a
late record restates its day without any incremental bookkeeping.

Scale notes: the fact joins are left outer equi-joins without hints. Spark
broadcasts a dimension only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise sort-merges, and
adaptive execution splits a hot key (a corporate customer, a best-selling
product) across tasks. KPI aggregates combine map-side before shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.values import full_name
from strata.operators.dedup import latest_per_key
from strata.operators.joins import left_join_fill

CANCELLED = "CANCELLED"
SUM_TYPE = "decimal(38,2)"

DIM_CUSTOMER_COLUMNS = (
    "customer_id", "full_name", "email", "city", "state", "region", "created_at", "updated_at",
)
DIM_PRODUCT_COLUMNS = ("product_id", "product_name", "category", "unit_price", "active", "updated_at")
FACT_ORDER_COLUMNS = (
    "order_id", "customer_id", "customer_name", "customer_region", "order_timestamp",
    "order_date", "status", "payment_method", "order_total",
)
FACT_ORDER_ITEM_COLUMNS = (
    "order_item_id", "order_id", "customer_id", "order_date", "status", "product_id",
    "product_name", "category", "quantity", "sale_unit_price", "line_total",
)


def not_cancelled(df: DataFrame) -> DataFrame:
    """Rows whose status is known and not CANCELLED (a NULL status drops out)."""
    return df.filter(F.col("status") != F.lit(CANCELLED))


def exact_sum(column: str) -> F.Column:
    return F.sum(column).cast(SUM_TYPE)


# --- dimensions --------------------------------------------------------------

def dim_customer(silver_customers: DataFrame) -> DataFrame:
    """Current customer (latest updated_at; NULL is oldest) with a full name."""
    current = latest_per_key(silver_customers, ["customer_id"], "updated_at")
    return current.select(
        "customer_id",
        full_name("first_name", "last_name").alias("full_name"),
        "email", "city", "state", "region", "created_at", "updated_at",
    )


def dim_product(silver_products: DataFrame) -> DataFrame:
    """Current product (latest updated_at; NULL is oldest), inactive included."""
    current = latest_per_key(silver_products, ["product_id"], "updated_at")
    return current.select(*DIM_PRODUCT_COLUMNS)


# --- facts -------------------------------------------------------------------

def fact_orders(silver_orders: DataFrame, dim_customer_df: DataFrame) -> DataFrame:
    """Every valid order with its customer's current name and region."""
    customers = dim_customer_df.select(
        "customer_id",
        F.col("full_name").alias("customer_name"),
        F.col("region").alias("customer_region"),
    )
    return silver_orders.join(customers, "customer_id", "left").select(*FACT_ORDER_COLUMNS)


def fact_order_items(
    silver_order_items: DataFrame, dim_product_df: DataFrame, silver_orders: DataFrame
) -> DataFrame:
    """Every valid order line with product attributes and its order's customer,
    date and status; the sale price is the line's own price."""
    products = dim_product_df.select("product_id", "product_name", "category")
    orders = silver_orders.select("order_id", "customer_id", "order_date", "status")
    lines = silver_order_items.select(
        "order_item_id", "order_id", "product_id", "quantity",
        F.col("unit_price").alias("sale_unit_price"), "line_total",
    )
    return (
        lines.join(products, "product_id", "left")
        .join(orders, "order_id", "left")
        .select(*FACT_ORDER_ITEM_COLUMNS)
    )


# --- KPI tables --------------------------------------------------------------

def gold_daily_sales(fact_orders_df: DataFrame) -> DataFrame:
    """Per order day, cancelled orders excluded: orders, distinct customers,
    header revenue and average order value (half up to cents).

    ``fact_orders`` holds one row per order id, so counting order ids equals
    counting them distinctly and avoids a second distinct aggregate (which
    would make Spark expand every row).
    """
    daily = not_cancelled(fact_orders_df).groupBy("order_date").agg(
        F.count("order_id").alias("order_count"),
        F.countDistinct("customer_id").alias("customer_count"),
        exact_sum("order_total").alias("revenue"),
    )
    return daily.select(
        "order_date",
        "order_count",
        "customer_count",
        "revenue",
        F.round(F.col("revenue") / F.col("order_count"), 2).cast(SUM_TYPE).alias("average_order_value"),
    )


def gold_customer_metrics(fact_orders_df: DataFrame, dim_customer_df: DataFrame) -> DataFrame:
    """Per dimension customer: orders, lifetime value and latest order day,
    cancelled orders excluded; customers without orders get 0 and 0.00.

    Orders are aggregated per customer before the join, so a customer with a
    huge share of orders reaches the join as one row.
    """
    metrics = not_cancelled(fact_orders_df).groupBy("customer_id").agg(
        F.count("order_id").alias("order_count"),
        exact_sum("order_total").alias("lifetime_value"),
        F.max("order_date").alias("most_recent_order_date"),
    )
    joined = left_join_fill(
        dim_customer_df.select("customer_id", "full_name", "region"),
        metrics,
        ["customer_id"],
        {"order_count": 0, "lifetime_value": 0},
    )
    return joined.select(
        "customer_id", "full_name", "region", "order_count", "lifetime_value", "most_recent_order_date"
    )


def kept_lines(fact_order_items_df: DataFrame) -> DataFrame:
    """Order lines that count toward sales: a known, non-cancelled order."""
    return not_cancelled(fact_order_items_df)


def gold_product_performance(fact_order_items_df: DataFrame) -> DataFrame:
    """Per (product_id, product_name, category): units, distinct orders and
    line revenue, cancelled and orphan lines excluded."""
    return kept_lines(fact_order_items_df).groupBy("product_id", "product_name", "category").agg(
        F.sum("quantity").cast("bigint").alias("units_sold"),
        F.countDistinct("order_id").alias("order_count"),
        exact_sum("line_total").alias("revenue"),
    )


# --- reports -----------------------------------------------------------------

def report_daily_sales(daily: DataFrame, newest_first: bool = True) -> DataFrame:
    order = F.col("order_date").desc_nulls_last() if newest_first else F.col("order_date").asc_nulls_last()
    return daily.orderBy(order)


def report_products(performance: DataFrame) -> DataFrame:
    return performance.select("product_name", "category", "units_sold", "revenue").orderBy(
        F.col("revenue").desc()
    )


def report_customers(metrics: DataFrame) -> DataFrame:
    return metrics.select("customer_id", "full_name", "order_count", "lifetime_value").orderBy(
        F.col("lifetime_value").desc()
    )
