"""Edge cases the seed lacks, one check each. All records are made up."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import seed
from strata.plans.model import LakehouseModel


def product(pid, name="Thing", price=10.0, active=True, **extra):
    rec = {"product_id": pid, "product_name": name, "category": " cAMPing ", "subcategory": "x",
           "unit_price": price, "active": active, "updated_at": "2026-01-01T00:00:00Z"}
    rec.update(extra)
    return rec


def model_with(spark, **feeds):
    data = {e: {1: [], 2: [], 3: []} for e in seed.SEED}
    for entity, batches in feeds.items():
        data[entity] = {1: [], 2: [], 3: [], **batches}
    return LakehouseModel(seed.landing_tables(spark, data=data))


def test_product_rules_in_priority_order(spark):
    no_active = product("P7")
    del no_active["active"]
    m = model_with(
        spark,
        products={
            1: [
                product("  ", price=-5.0),
                product("P1", name="  "),
                product("P2", price=None),
                product("P3", price=1e17),
                product("P4", price=-0.01),
                product("P5", price=0),
                product("P6", price=-0.004),
                no_active,
                product("P8", active="yes"),
                product("P9", price="$12.99"),
            ]
        },
    )
    errors = {r["product_id"]: r["_validation_error"] for r in m.products_standardized.collect()}
    assert errors == {
        "": "missing_product_id",
        "P1": "missing_product_name",
        "P2": "missing_or_invalid_unit_price",
        "P3": "missing_or_invalid_unit_price",
        "P4": "negative_unit_price",
        "P5": None,
        "P6": None,
        "P7": "invalid_active_value",
        "P8": "invalid_active_value",
        "P9": "missing_or_invalid_unit_price",
    }
    prices = {r["product_id"]: r["unit_price"] for r in m.silver_products.collect()}
    assert prices == {"P5": Decimal("0.00"), "P6": Decimal("0.00")}
    cats = {r["category"] for r in m.silver_products.collect()}
    assert cats == {"Camping"}


def test_invalid_then_valid_record_of_one_product_split_both_ways(spark):
    m = model_with(spark, products={1: [product("P1", price=None)], 2: [product("P1", price=3.0)]})
    assert [r["product_id"] for r in m.quarantine_products.collect()] == ["P1"]
    assert [(r["product_id"], r["unit_price"]) for r in m.silver_products.collect()] == [("P1", Decimal("3.00"))]


def test_repricing_reaches_only_the_versioned_dimension(spark):
    later = product("P1", price=4.0, updated_at="2026-02-01T00:00:00Z")
    m = model_with(spark, products={1: [product("P1", price=3.0)], 2: [later]})
    assert [r["unit_price"] for r in m.dim_product.collect()] == [Decimal("3.00")]
    assert [r["unit_price"] for r in m.dim_product_versioned.collect()] == [Decimal("4.00")]


def test_undeclared_field_and_bad_quantity_are_rescued(spark):
    item = {"order_item_id": "I1", "order_id": "O1", "product_id": "P1", "quantity": "two", "unit_price": 2.0, "gift": True}
    m = model_with(spark, order_items={1: [item]}, products={1: [product("P1", gift_wrap="yes")]})
    bronze = m.bronze("order_items").first()
    assert bronze["quantity"] is None and bronze["unit_price"] == 2.0
    assert json.loads(bronze["_rescued_data"]) == {"quantity": "two", "gift": True}
    assert m.silver_order_items.count() == 0
    assert m.silver_products.count() == 1


def test_malformed_order_line_is_quarantined_as_missing_id(spark):
    m = model_with(spark, orders={1: ['{"order_id":"O1","cust']})
    row = m.quarantine_orders.first()
    assert row["_validation_error"] == "missing_order_id"
    assert row["_rescued_data"] == '{"order_id":"O1","cust'


def order(oid, cid, day, status="SHIPPED", total=10.0):
    return {"order_id": oid, "customer_id": cid, "order_timestamp": f"2026-{day}T10:00:00Z",
            "status": status, "payment_method": "card", "order_total": total}


def test_order_semantics(spark):
    customers = {1: [seed._customer("C1", "A", "CO", "West", "01-01")]}
    orders = {
        1: [
            order("O1", "C1", "01-05"),
            order("O2", "C1", "01-05"),
            order("O3", "C1", "01-06", status=" cancelled "),
            order("O4", "C9", "01-05", total=5.0),
        ],
        2: [order("O1", "C1", "01-05", status="DELIVERED"), order("O0", "C1", "01-02", total=1.0)],
    }
    items = {1: [
        {"order_item_id": "I1", "order_id": "O1", "product_id": "P1", "quantity": 2, "unit_price": 1.5},
        {"order_item_id": "I2", "order_id": "O404", "product_id": "P1", "quantity": 1, "unit_price": 1.0, "line_total": 1.0},
        {"order_item_id": "I3", "order_id": "O2", "product_id": "P404", "quantity": 1, "unit_price": 7.0, "line_total": 7.0},
    ]}
    m = model_with(spark, customers=customers, orders=orders, order_items=items, products={1: [product("P1")]})
    silver = {r["order_id"]: r for r in m.silver_orders.collect()}
    assert silver["O1"]["status"] == "SHIPPED"  # the replay with a new status does not replace it
    assert silver["O3"]["status"] == "CANCELLED"
    day = {r["order_date"]: r for r in m.gold_daily_sales.collect()}
    assert (day[dt.date(2026, 1, 5)]["order_count"], day[dt.date(2026, 1, 5)]["customer_count"]) == (3, 2)
    assert dt.date(2026, 1, 6) not in day
    assert day[dt.date(2026, 1, 2)]["revenue"] == Decimal("1.00")  # an older order arriving late restates its day
    metrics = {r["customer_id"]: r for r in m.gold_customer_metrics.collect()}
    assert set(metrics) == {"C1"} and metrics["C1"]["order_count"] == 3
    facts = {r["order_item_id"]: r for r in m.fact_order_items.collect()}
    assert facts["I1"]["line_total"] == Decimal("3.00")  # filled from quantity and price
    assert facts["I2"]["status"] is None
    perf = {r["product_id"]: r for r in m.gold_product_performance.collect()}
    assert set(perf) == {"P1", "P404"}
    assert perf["P404"]["product_name"] is None and perf["P404"]["category"] is None


def test_customer_versions_null_and_tied_update_times(spark):
    v1 = seed._customer("C1", "Old", "CO", "West", "01-01")
    v_null = dict(seed._customer("C1", "Nulltown", "CO", "West", "01-01"), updated_at=None)
    v2 = seed._customer("C1", "New", "CO", "West", "02-01")
    v2_tie = seed._customer("C1", "Tie", "CO", "West", "02-01")
    m = model_with(spark, customers={1: [v1, v_null], 2: [v2], 3: [v2_tie]})
    assert m.silver_customers.count() == 3
    assert [r["city"] for r in m.dim_customer.collect()] == ["New"]
