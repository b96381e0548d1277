"""Insight queries against DuckDB SQL over the landing tables, and on cases made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

import seed
from compare import compare
from strata import expected_sql, jobs
from strata.functions.records import decode_json_lines
from strata.plans import forecast, insights
from strata.plans.model import LakehouseModel

NAMES = (
    "fact_orders_as_of", "products_bought_together", "sales_dashboard", "order_lifecycle", "customer_cohorts",
    "recover_rescued_fields", "reprocess_quarantine", "product_discounts", "order_completion", "change_feed",
)


@pytest.mark.parametrize("name", NAMES)
def test_insight_matches_sql(spark, odd_dir, name):
    assert compare(getattr(jobs, name)(spark, odd_dir), odd_dir, getattr(expected_sql, f"{name.upper()}_SQL")) > 0


def test_orders_keep_the_customer_of_their_time(spark):
    day = lambda month, d=1: dt.datetime(2026, month, d, tzinfo=dt.timezone.utc)
    orders = spark.createDataFrame(
        [(f"O{i}", c, t, "SHIPPED", Decimal("1.00")) for i, (c, t) in enumerate(
            [("A", day(1)), ("A", day(2)), ("A", day(2, 2)), ("A", day(9)), ("a", day(9)), ("A", None)])],
        "order_id string, customer_id string, order_timestamp timestamp, status string, order_total decimal(18,2)",
    )
    history = spark.createDataFrame(
        [("A", "Ann", "X", "XX", "West", day(1, 2), day(2, 2)), ("A", "Ann", "Y", "YY", "South", day(2, 2), None)],
        "customer_id string, full_name string, city string, state string, region string, valid_from timestamp, valid_to timestamp",
    )
    found = {r["order_id"]: r["customer_city"] for r in insights.fact_orders_as_of(orders, history).collect()}
    assert found == {"O0": None, "O1": "X", "O2": "Y", "O3": "Y", "O4": None, "O5": None}
    assert insights.fact_orders_as_of(orders.limit(0), history).count() == 0


def test_repricing_changes_no_earlier_discount(spark):
    day = lambda month, d=1: dt.datetime(2026, month, d, tzinfo=dt.timezone.utc)
    placed = [("1", day(1)), ("2", day(2, 2)), ("3", day(2, 3)), ("4", None), ("5", day(2, 4))]
    orders = spark.createDataFrame(placed, "order_id string, order_timestamp timestamp")
    status = {"5": "CANCELLED"}
    lines = spark.createDataFrame(
        [(o, "A", at and at.date(), 2, Decimal("9.00"), status.get(o, "SHIPPED")) for o, at in placed],
        "order_id string, product_id string, order_date date, quantity int, sale_unit_price decimal(18,2), status string",
    )
    prices = [("A", Decimal("10.00"), day(1, 2)), ("A", Decimal("8.00"), day(2, 3)), ("A", Decimal("1.00"), None)]
    versions = spark.createDataFrame(prices, "product_id string, unit_price decimal(19,2), updated_at timestamp")
    found = {r["order_month"]: tuple(r)[2:] for r in insights.product_discounts(lines, orders, versions).collect()}
    none = (2, 2, Decimal("0.00"), Decimal("0.00"), Decimal("0.00"))
    assert found == {
        None: none,
        dt.date(2026, 1, 1): none,
        dt.date(2026, 2, 1): (4, 0, Decimal("36.00"), Decimal("36.00"), Decimal("0.00")),
    }
    assert insights.product_discounts(lines.limit(0), orders.limit(0), versions).count() == 0


def test_order_is_complete_when_its_lines_first_sum_up(spark):
    at = lambda day: (dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc), "f", 0, day)
    arrival = "_arrival struct<landed_at: timestamp, file: string, offset: bigint, line: bigint>"
    # A waits for a line, B for its header, C's sum passes its total before its header lands, D has no lines.
    orders = [("A", 30, 1), ("B", 5, 4), ("C", 5, 3), ("D", 0, 1), ("E", 7, 1)]
    lines = [("A", 10, 1), ("A", 20, 3), ("A", 1, 5), ("B", 2, 2), ("B", 3, 2), ("C", 5, 1), ("C", 1, 2), ("E", 7, 2), ("E", 1, 2), ("X", 1, 1)]
    table = lambda rows, amount: spark.createDataFrame(
        [(i, Decimal(n), at(day)) for i, n, day in rows], f"order_id string, {amount} decimal(18,2), {arrival}"
    )
    orders, lines = table(orders, "order_total"), table(lines, "line_total")
    found = sorted(
        (r["order_id"], r["first_seen_at"].astimezone(dt.timezone.utc).day, r["completed_at"].astimezone(dt.timezone.utc).day, r["line_count"])
        for r in insights.order_completion(orders, lines).collect()
    )
    assert found == [("A", 1, 3, 2), ("B", 2, 4, 2)]
    assert insights.order_completion(orders, lines.limit(0)).count() == 0


def test_forecast_is_closer_than_repeating_the_last_week(spark, sf001):
    lines, first = jobs.stored(spark, sf001, "fact_order_items").cache(), jobs.DEFAULT_FORECAST_DAY
    rows = forecast.demand_forecast(lines, first).collect()
    sold = {}
    for r in lines.where("status != 'CANCELLED'").groupBy("product_id", "order_date").sum("quantity").collect():
        sold[r[0], r[1]] = r[2]
    products = {p for p, day in sold if day and day < first}
    days = [first + dt.timedelta(n) for n in range(28)]
    assert {(r["product_id"], r["sales_date"]) for r in rows} == {(p, d) for p in products for d in days} and len(rows) == 28 * len(products)
    assert all(r["actual_units"] == sold.get((r[0], r[1]), 0) and r["forecast_units"] >= 0 for r in rows)

    def errors(forecast_of):
        by = {}
        for r in rows:
            for key in r["product_id"], r["sales_date"]:
                by[key] = by.get(key, 0) + forecast_of(r) - r["actual_units"]
        return [sum(abs(e) for key, e in by.items() if isinstance(key, kind)) for kind in (str, dt.date)]

    last_week = lambda r: sold.get((r[0], first - dt.timedelta(7 - (r[1] - first).days % 7)), 0)
    ours, repeated = errors(lambda r: r["forecast_units"]), errors(last_week)
    assert ours[0] < 0.6 * repeated[0] and ours[1] < repeated[1]


def test_forecast_reads_no_sales_from_its_first_day_on(spark):
    first = dt.date(2026, 3, 2)
    sales = [("A", first - dt.timedelta(n), 2 + n % 7) for n in range(1, 30)] + [("B", first - dt.timedelta(3), 4), ("C", first, 9), ("A", None, 9)]
    table = lambda rows: spark.createDataFrame(
        [(*row, "SHIPPED") for row in rows], "product_id string, order_date date, quantity int, status string"
    )
    found = lambda rows: {(r[0], r[1]): r[3] for r in forecast.demand_forecast(table(rows), first, days=7).collect()}
    before = found(sales)
    assert len(before) == 14 and before == found([*sales, ("A", first, 500)])
    assert found(sales[-2:]) == {}


def test_pairs_count_baskets_not_lines(spark):
    lines = [("1", "A"), ("1", "B"), ("1", "B"), ("2", "A"), ("2", "B"), ("3", "A"), ("4", "C"), ("5", "B")]
    table = spark.createDataFrame([(*line, "SHIPPED") for line in lines] + [("6", "A", None), ("6", "C", "CANCELLED")],
                                  "order_id string, product_id string, status string")
    assert [tuple(r) for r in insights.products_bought_together(table).collect()] == [("A", "B", 2, 3, 3, 2 * 5 / 9)]


def test_dashboard_total_equals_product_revenue(spark):
    model = LakehouseModel(seed.landing_tables(spark))
    board = insights.sales_dashboard(model.fact_order_items, model.fact_orders)
    total = board.where("all_months and all_regions and all_categories").collect()
    assert [(r["order_count"], r["customer_count"], r["revenue"]) for r in total] == [(4, 3, Decimal("255.35"))]


def test_values_keep_the_text_they_were_sent_with(spark):
    rescued = '{"big":123456789012345678901234567890123456789012345,"e":1e3,"d":12.50,"o":{"b":1,"a":2.0,"s":"x 1.50 \\" 7"},"l":[1.0,"2.0"],"n":null,"amount":"12.50"}'
    line = '{"name": 12.50, ' + rescued[1:-1].replace('"amount"', '"amount" ') + ', "ok": 1.50, "count": 2.0}'
    fields = (("name", "string"), ("amount", "double"), ("ok", "double"), ("count", "int"))
    row = decode_json_lines(spark.createDataFrame([(line,)], "raw_line string"), fields).first()
    assert (row["name"], row["amount"], row["ok"], row["count"]) == ("12.50", None, 1.5, None)
    assert row["_rescued_data"] == rescued[:-1] + ',"count":2.0}'
