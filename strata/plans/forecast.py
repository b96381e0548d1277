"""Daily demand per product for the weeks ahead, from past sales.

Single products sell too seldom to show a level or a weekly pattern of their own.
So the level of all sales comes from the last days, the pattern from all days, and
each product takes its share of the whole, in which old sales count less and less.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.plans.gold import kept_lines

#: Days after which a day's sales count half: for the level of all sales, and for products' shares.
LEVEL_HALF_LIFE = 5
SHARE_HALF_LIFE = 90


def _weight(date: str, first_day: Column, half_life: int) -> Column:
    return F.pow(F.lit(0.5), F.datediff(first_day, F.col(date)) / half_life)


def _expected_by_weekday(past: DataFrame, first_day: Column) -> tuple[list[float], float]:
    """Units of all products to expect on each weekday, Sunday first, and the sum of their weighted past sales.

    Only seven rows of sums reach the caller, however long the history is.
    """
    totals = past.groupBy("sales_date").agg(F.sum("units").alias("units"))
    calendar = past.agg(F.explode(F.sequence(F.min("sales_date"), F.date_sub(first_day, 1))).alias("sales_date"))
    days = calendar.join(totals, "sales_date", "left").na.fill(0, ["units"])
    level, share = _weight("sales_date", first_day, LEVEL_HALF_LIFE), _weight("sales_date", first_day, SHARE_HALF_LIFE)
    sums = days.groupBy(F.dayofweek("sales_date").alias("weekday")).agg(
        F.avg("units").alias("usual"),
        F.sum(level).alias("weight"),
        F.sum(F.col("units") * level).alias("recent"),
        F.sum(F.col("units") * share).alias("shared"),
    ).collect()
    mean = sum(r["usual"] for r in sums) / max(1, len(sums))
    usual = {r["weekday"]: r["usual"] for r in sums}
    weighted = sum(r["usual"] * r["weight"] for r in sums)
    level_now = sum(r["recent"] for r in sums) / weighted if weighted else 0.0
    return [level_now * usual.get(day, mean) for day in range(1, 8)], sum(r["shared"] for r in sums)


def demand_forecast(fact_order_items: DataFrame, first_day: dt.date, days: int = 28) -> DataFrame:
    """Units that each product sold before ``first_day`` will sell on each of the ``days`` from then on,
    beside those really sold; cancelled orders and lines without a date are left out.

    Forecasts use sales before ``first_day`` only. Without any, the result is empty.
    """
    start = F.lit(first_day)
    sold = kept_lines(fact_order_items).where(F.col("order_date") < F.date_add(start, days))
    sold = sold.groupBy("product_id", F.col("order_date").alias("sales_date")).agg(
        F.sum("quantity").cast("bigint").alias("units")
    )
    past = sold.where(F.col("sales_date") < start)
    expected, whole = _expected_by_weekday(past, start)
    products = past.groupBy("product_id").agg(
        F.sum(F.col("units") * _weight("sales_date", start, SHARE_HALF_LIFE)).alias("part")
    )
    ahead = products.select(
        "product_id", "part", F.explode(F.sequence(start, F.date_add(start, days - 1))).alias("sales_date")
    )
    share = F.col("part") / F.lit(whole or 1.0)
    of_day = F.element_at(F.array(*map(F.lit, expected)), F.dayofweek("sales_date"))
    actual = sold.where(F.col("sales_date") >= start)
    return ahead.join(actual, ["product_id", "sales_date"], "left").select(
        "product_id",
        "sales_date",
        F.coalesce("units", F.lit(0)).cast("bigint").alias("actual_units"),
        (share * of_day).alias("forecast_units"),
    )
