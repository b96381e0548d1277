"""A small retail scenario in three landing batches, built as landing tables.

All records are made up for the tests: a customer who moves, an order sent twice,
a late one, a cancelled one, and records without an id.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

BATCH_LANDED = {
    1: dt.datetime(2026, 3, 4, 2, 0, tzinfo=dt.timezone.utc),
    2: dt.datetime(2026, 4, 7, 2, 0, tzinfo=dt.timezone.utc),
    3: dt.datetime(2026, 5, 3, 2, 0, tzinfo=dt.timezone.utc),
}


def _customer(cid, city, state, region, updated, email=None):
    return {
        "customer_id": cid, "first_name": "First", "last_name": f"Last{cid}",
        "email": email or f"{(cid or 'x').lower()}@example.com", "city": city, "state": state,
        "region": region, "created_at": "2025-12-01T00:00:00Z", "updated_at": f"2026-{updated}T09:00:00Z",
    }


def _product(pid, category, price):
    return {
        "product_id": pid, "product_name": f"Item {pid}", "category": category, "subcategory": "Gear",
        "unit_price": price, "active": True, "created_at": "2025-12-01T00:00:00Z",
        "updated_at": "2025-12-31T00:00:00Z",
    }


def _order(oid, cid, day, status, total):
    return {
        "order_id": oid, "customer_id": cid, "order_timestamp": f"2026-{day}T12:00:00Z",
        "status": status, "payment_method": "card", "order_total": total,
    }


def _item(iid, oid, pid, price):
    return {"order_item_id": iid, "order_id": oid, "product_id": pid, "quantity": 1, "unit_price": price, "line_total": price}


SEED = {
    # K-1 moves from Tucson to Reno; one record has no id.
    "customers": {
        1: [
            _customer("K-1", "Tucson", "AZ", "West", "02-20"),
            _customer("K-2", "Macon", "GA", "South", "02-21"),
            _customer(None, "Nowhere", "XX", "South", "02-22"),
        ],
        2: [_customer("K-1", "Reno", "NV", "West", "04-01"), _customer("K-3", "Akron", "OH", "Midwest", "04-02")],
        3: [],
    },
    "products": {
        1: [_product("T-1", "Lighting", 12.00), _product("T-2", "Furniture", 80.25)],
        2: [_product("T-3", "Furniture", 45.10)],
        3: [],
    },
    # N-2 is cancelled, N-3 is sent twice, N-4 arrives a month late, N-9 has no customer.
    "orders": {
        1: [
            _order("N-1", "K-1", "03-02", "DELIVERED", 104.25),
            _order("N-2", "K-2", "03-02", "CANCELLED", 12.00),
            _order("N-9", None, "03-03", "SHIPPED", 5.00),
        ],
        2: [
            _order("N-3", "K-3", "04-05", "SHIPPED", 45.10),
            _order("N-3", "K-3", "04-05", "SHIPPED", 45.10),
            _order("N-4", "K-1", "03-02", "PROCESSING", 25.75),
        ],
        3: [_order("N-5", "K-2", "05-01", "SHIPPED", 80.25)],
    },
    "order_items": {
        1: [
            _item("L-1", "N-1", "T-1", 24.00),
            _item("L-2", "N-1", "T-2", 80.25),
            _item("L-3", "N-2", "T-1", 12.00),
        ],
        2: [_item("L-4", "N-3", "T-3", 45.10), _item("L-5", "N-4", "T-1", 25.75)],
        3: [_item("L-6", "N-5", "T-2", 80.25)],
    },
}


def landing_rows(entity: str, records_by_batch: dict[int, list], batches=(1, 2, 3)) -> list[tuple]:
    rows = []
    for b in batches:
        landed = BATCH_LANDED[b]
        path = f"landing/{entity}/dt={(landed - dt.timedelta(days=1)).date()}/{entity}_000.json"
        for n, rec in enumerate(records_by_batch.get(b, []), start=1):
            line = rec if isinstance(rec, str) else json.dumps(rec)
            rows.append((path, n, landed, line))
    return rows


def landing_tables(spark: SparkSession, batches=(1, 2, 3), data: dict | None = None) -> dict[str, DataFrame]:
    data = data or SEED
    schema = "file_path string, line_no int, landed_at timestamp, raw_line string"
    return {e: spark.createDataFrame(landing_rows(e, data[e], batches), schema) for e in data}
