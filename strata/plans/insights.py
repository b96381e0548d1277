"""Questions that sales, marketing and purchasing ask of the stored lakehouse.

Every query first reduces its rows to what it counts and only then joins or
regroups them, so that a customer or product with a large share of all rows
costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.records import json_object_map, json_texts
from strata.operators.rules import valid_rows
from strata.plans.gold import exact_sum, not_cancelled
from strata.plans.silver import ORDER_STATUSES
from strata.sources.landing import ARRIVAL


def month_of(date: str):
    return F.trunc(date, "month")


def in_each_month(versions: DataFrame, orders: DataFrame) -> DataFrame:
    """Versions of a record, listed in each month (``in_month``) that they were valid in and that has orders.

    Orders then meet them by record and month, so that the orders of a customer or
    product with a large share of them are spread over many join keys.
    """
    first, last = orders.agg(F.min("order_timestamp"), F.max("order_timestamp")).first()
    start = F.greatest("valid_from", F.lit(first).cast("timestamp"))
    end = F.least("valid_to", F.lit(last).cast("timestamp"))
    months = F.sequence(month_of(start), month_of(end), F.expr("INTERVAL 1 MONTH"))
    return versions.where(start <= end).withColumn("in_month", F.explode(months))


def fact_orders_as_of(silver_orders: DataFrame, customer_history: DataFrame) -> DataFrame:
    """Every valid order with its customer as of the order's time; NULLs where the
    customer had no version then."""
    versions = in_each_month(customer_history, silver_orders).select(
        F.col("customer_id").alias("of_customer"),
        "in_month",
        F.col("full_name").alias("customer_name"),
        F.col("city").alias("customer_city"),
        F.col("state").alias("customer_state"),
        F.col("region").alias("customer_region"),
        F.col("valid_from").alias("customer_valid_from"),
        "valid_to",
    )
    at = F.col("order_timestamp")
    same = (
        (F.col("customer_id") == F.col("of_customer"))
        & (month_of("order_timestamp") == F.col("in_month"))
        & (F.col("customer_valid_from") <= at)
        & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
    )
    return silver_orders.join(versions, same, "left").select(
        "order_id", "customer_id", "order_timestamp", "status", "order_total",
        "customer_name", "customer_city", "customer_state", "customer_region", "customer_valid_from",
    )


def products_bought_together(fact_order_items: DataFrame) -> DataFrame:
    """Pairs of products that share an order, and how much more often than chance.

    Lines are dealt by order once; making them distinct and pairing them both
    use that, and pairs are counted in each task before they are shuffled.
    """
    lines = not_cancelled(fact_order_items).select("order_id", "product_id")
    baskets = lines.repartition("order_id").distinct()
    n_baskets = lines.select("order_id").distinct().count()
    one = baskets.select("order_id", F.col("product_id").alias("product_a"))
    other = baskets.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (
        one.join(other, "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )
    orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    for side in ("a", "b"):
        counted = orders.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))
        pairs = pairs.join(counted, f"product_{side}")
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    lift = F.col("order_count").cast("double") * F.lit(float(n_baskets)) / chance
    return pairs.select("product_a", "product_b", "order_count", "orders_a", "orders_b", lift.alias("lift"))


def sales_dashboard(fact_order_items: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Orders, customers, units and revenue by month, region and category, with every subtotal.

    Lines are first summed per order and category, and per order, and then per
    customer and month. From there on an order counts once, so only these few
    rows are copied for the subtotals over months and regions.
    """
    regions = fact_orders.select("order_id", "customer_region")
    lines = not_cancelled(fact_order_items).join(regions, "order_id", "left")
    sums = [F.sum("units_sold").alias("units_sold"), exact_sum("revenue").alias("revenue")]
    order = ["order_id", "customer_id", "order_month", "customer_region"]
    by_category = (
        lines.select(*order[:2], month_of("order_date").alias("order_month"), "customer_region", "category",
                     F.col("quantity").cast("bigint").alias("units_sold"), F.col("line_total").alias("revenue"))
        .groupBy(*order, "category")
        .agg(*sums)
        .withColumn("all_categories", F.lit(False))
    )
    in_total = (
        by_category.groupBy(*order).agg(*sums).select(*order, F.lit(None).cast("string").alias("category"), "units_sold", "revenue", F.lit(True).alias("all_categories"))
    )
    fixed = ["customer_id", "category", "all_categories"]
    per_customer = by_category.unionByName(in_total).groupBy(*fixed, "order_month", "customer_region").agg(
        F.count(F.lit(1)).alias("order_count"), *sums
    )
    split = [["order_month", "customer_region"], ["order_month"], ["customer_region"], []]
    every = per_customer.groupingSets(
        [[*map(F.col, fixed + extra)] for extra in split], *map(F.col, fixed), F.col("order_month"), F.col("customer_region")
    ).agg(
        (F.grouping("order_month") == 1).alias("all_months"),
        (F.grouping("customer_region") == 1).alias("all_regions"),
        F.sum("order_count").alias("order_count"),
        *sums,
    )
    flags = ["all_months", "all_regions", "all_categories"]
    return every.groupBy("order_month", "customer_region", "category", *flags).agg(
        F.sum("order_count").alias("order_count"), F.count("customer_id").alias("customer_count"), *sums
    )


def order_lifecycle(labelled_orders: DataFrame) -> DataFrame:
    """Each valid order's statuses with the time each was first reported, and the one that came last.

    One aggregate of smallest arrival positions, which tasks combine before the shuffle.
    """
    firsts = [F.min(F.when(F.col("status") == status, F.col(ARRIVAL))).alias(status) for status in ORDER_STATUSES]
    orders = valid_rows(labelled_orders).groupBy("order_id").agg(
        F.min(F.struct(ARRIVAL, "order_date")).alias("first"), *firsts
    )
    reported = F.array_compact(
        F.array(*[F.when(F.col(s).isNotNull(), F.struct(F.col(s).alias("at"), F.lit(s).alias("status"))) for s in ORDER_STATUSES])
    )
    return orders.select(
        "order_id",
        F.col("first.order_date").alias("order_date"),
        F.array_max(reported)["status"].alias("current_status"),
        *[F.col(f"{s}.landed_at").alias(f"{s.lower()}_at") for s in ORDER_STATUSES],
    )


def order_completion(silver_orders: DataFrame, silver_order_items: DataFrame) -> DataFrame:
    """Orders that were complete at some time, with the earliest such time.

    An order is complete when it has landed and its lines so far, at least one, sum
    up to its total. Lines that land together count together. Later ones change nothing.
    """
    landed = F.col(f"{ARRIVAL}.landed_at")
    orders = silver_orders.select("order_id", "order_total", landed.alias("order_at"))
    lines = silver_order_items.groupBy("order_id", landed.alias("lines_at")).agg(
        exact_sum("line_total").alias("amount"), F.count(F.lit(1)).alias("lines")
    )
    by_time = Window.partitionBy("order_id").orderBy("lines_at")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, 0)
    states = lines.select(
        "order_id",
        "lines_at",
        F.lead("lines_at").over(by_time).alias("until"),
        F.sum("amount").over(so_far).alias("amount"),
        F.sum("lines").over(so_far).alias("line_count"),
        F.min("lines_at").over(so_far).alias("first_lines_at"),
    )
    complete = (F.col("amount") == F.col("order_total")) & (F.col("until").isNull() | (F.col("order_at") < F.col("until")))
    first = F.min(F.struct(F.greatest("lines_at", "order_at").alias("at"), "line_count", F.least("first_lines_at", "order_at").alias("seen")))
    return states.join(orders, "order_id").where(complete).groupBy("order_id").agg(first.alias("first")).select(
        "order_id",
        F.col("first.seen").alias("first_seen_at"),
        F.col("first.at").alias("completed_at"),
        F.col("first.line_count").alias("line_count"),
    )


def customer_cohorts(fact_orders: DataFrame) -> DataFrame:
    """Per month of first order and months since: customers who ordered, and their revenue."""
    kept = not_cancelled(fact_orders).where(F.col("order_date").isNotNull())
    monthly = kept.groupBy("customer_id", month_of("order_date").alias("month")).agg(exact_sum("order_total").alias("revenue"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.months_between("month", "cohort_month").cast("int")
    cohorts = monthly.withColumn("cohort_month", first).groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), exact_sum("revenue").alias("revenue")
    )
    # All of a cohort's customers, and only they, order in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.select("cohort_month", "months_since", size.alias("cohort_customers"), "active_customers", "revenue")


def recover_rescued_fields(silver_orders: DataFrame, bronze_orders: DataFrame) -> DataFrame:
    """Undeclared order fields, from the bronze record that each silver row was kept from.

    Both tables hold their rows' arrival position, which names one record; other
    records of the same order are never looked at.
    """
    record = [F.col(f"{ARRIVAL}.{part}").alias(part) for part in ("file", "offset", "line")]
    rescued = bronze_orders.where(F.col("_rescued_data").isNotNull()).select(*record, "_rescued_data")
    joined = silver_orders.select("order_id", *record).join(rescued, ["file", "offset", "line"], "left")

    texts, values = json_texts(F.col("_rescued_data")), json_object_map(F.col("_rescued_data"))
    kind = F.schema_of_variant(F.try_element_at(F.col("values"), F.lit("shipping")))
    shipping = F.when(kind.startswith("OBJECT"), json_texts(F.try_element_at(F.col("texts"), F.lit("shipping"))))
    found = joined.select("order_id", texts.alias("texts"), values.alias("values"))
    found = found.select("order_id", "texts", "values", shipping.alias("shipping"))

    def text(fields: str, name: str, column: str):
        return F.try_element_at(F.col(fields), F.lit(name)).alias(column)

    return found.select(
        "order_id",
        text("texts", "channel", "channel"),
        text("texts", "coupon_code", "coupon_code"),
        text("shipping", "city", "shipping_city"),
        text("shipping", "zip", "shipping_zip"),
    )


def product_discounts(
    fact_order_items: DataFrame, silver_orders: DataFrame, silver_products_versioned: DataFrame
) -> DataFrame:
    """Units, list value, sale value and discount per product and month, cancelled orders excluded.

    A line's list price is that of its product's version at the order's time.
    Lines without one count as unpriced units and are left out of the values.
    """
    of_product = Window.partitionBy("product_id").orderBy("updated_at")
    prices = silver_products_versioned.where(F.col("updated_at").isNotNull()).select(
        F.col("product_id").alias("of_product"),
        F.col("unit_price").alias("list_price"),
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(of_product).alias("valid_to"),
    )
    lines = not_cancelled(fact_order_items).select("order_id", "product_id", "order_date", "quantity", "sale_unit_price")
    lines = lines.join(silver_orders.select("order_id", "order_timestamp"), "order_id", "left")
    at = F.col("order_timestamp")
    same = (
        (F.col("product_id") == F.col("of_product"))
        & (month_of("order_timestamp") == F.col("in_month"))
        & (F.col("valid_from") <= at)
        & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
    )
    priced = F.col("list_price").isNotNull()
    units = F.col("quantity").cast("bigint")

    def value(price: str):
        total = F.sum(F.when(priced, F.col("quantity").cast("decimal(10,0)") * F.col(price)))
        return F.coalesce(total, F.lit(0)).cast("decimal(38,2)")

    sums = lines.join(in_each_month(prices, silver_orders), same, "left").groupBy(
        "product_id", month_of("order_date").alias("order_month")
    ).agg(
        F.sum(units).alias("units_sold"),
        F.sum(F.when(priced, 0).otherwise(units)).alias("unpriced_units"),
        value("list_price").alias("list_value"),
        value("sale_unit_price").alias("sale_value"),
    )
    return sums.withColumn("discount", (F.col("list_value") - F.col("sale_value")).cast("decimal(38,2)"))
