"""The seed scenario end to end, against hand-derived results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import seed
from strata.plans.model import LakehouseModel

D = Decimal


def daily(model):
    return {r["order_date"]: tuple(r)[1:] for r in model.gold_daily_sales.collect()}


def customers(model):
    rows = model.gold_customer_metrics.collect()
    return {r["customer_id"]: (r["order_count"], r["lifetime_value"], r["most_recent_order_date"]) for r in rows}


def products(model):
    rows = model.gold_product_performance.collect()
    return {r["product_id"]: (r["units_sold"], r["order_count"], r["revenue"]) for r in rows}


def test_batches_one_and_two(spark):
    m = LakehouseModel(seed.landing_tables(spark, batches=(1, 2)))
    assert (m.bronze("customers").count(), m.silver_customers.count(), m.quarantine_customers.count()) == (5, 4, 1)
    assert (m.bronze("orders").count(), m.silver_orders.count(), m.silver_order_items.count()) == (6, 4, 5)
    assert [r[0] for r in m.quarantine_orders.select("_validation_error").collect()] == ["missing_customer_id"]
    assert {r["customer_id"]: r["city"] for r in m.dim_customer.collect()} == {"K-1": "Reno", "K-2": "Macon", "K-3": "Akron"}
    assert daily(m) == {
        dt.date(2026, 3, 2): (2, 1, D("130.00"), D("65.00")),
        dt.date(2026, 4, 5): (1, 1, D("45.10"), D("45.10")),
    }
    assert customers(m) == {
        "K-1": (2, D("130.00"), dt.date(2026, 3, 2)),
        "K-2": (0, D("0.00"), None),
        "K-3": (1, D("45.10"), dt.date(2026, 4, 5)),
    }
    assert products(m) == {"T-1": (2, 2, D("49.75")), "T-2": (1, 1, D("80.25")), "T-3": (1, 1, D("45.10"))}


def test_third_batch_adds_a_day(spark):
    m = LakehouseModel(seed.landing_tables(spark, batches=(1, 2, 3)))
    assert daily(m)[dt.date(2026, 5, 1)] == (1, 1, D("80.25"), D("80.25"))
    assert customers(m)["K-2"] == (1, D("80.25"), dt.date(2026, 5, 1))
    assert products(m)["T-2"] == (2, 2, D("160.50"))
