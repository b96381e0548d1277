"""Declared schemas of the four landing feeds.

Each feed is a folder of JSON-lines files. Its schema is fixed: declared
fields are typed as below, and everything else a record carries is kept in
``_rescued_data`` rather than dropped or allowed to change the schema.
"""

from __future__ import annotations

from dataclasses import dataclass

# Entities in the order the lakehouse refreshes them.
ENTITIES = ("customers", "products", "orders", "order_items")


@dataclass(frozen=True)
class Feed:
    """One landing feed: its entity name, natural key and declared fields."""

    entity: str
    key: str
    fields: tuple[tuple[str, str], ...]

    @property
    def names(self) -> list[str]:
        return [name for name, _ in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {kind}" for name, kind in self.fields)

    @property
    def landing_table(self) -> str:
        return f"landing_{self.entity}"

    @property
    def bronze_table(self) -> str:
        return f"bronze_{self.entity}"


# Declared fields per feed, as name and Spark SQL type.
CUSTOMERS = Feed(
    "customers",
    "customer_id",
    (
        ("customer_id", "string"),
        ("first_name", "string"),
        ("last_name", "string"),
        ("email", "string"),
        ("city", "string"),
        ("state", "string"),
        ("region", "string"),
        ("created_at", "timestamp"),
        ("updated_at", "timestamp"),
    ),
)

PRODUCTS = Feed(
    "products",
    "product_id",
    (
        ("product_id", "string"),
        ("product_name", "string"),
        ("category", "string"),
        ("subcategory", "string"),
        ("unit_price", "double"),
        ("active", "boolean"),
        ("created_at", "timestamp"),
        ("updated_at", "timestamp"),
    ),
)

ORDERS = Feed(
    "orders",
    "order_id",
    (
        ("order_id", "string"),
        ("customer_id", "string"),
        ("order_timestamp", "timestamp"),
        ("status", "string"),
        ("payment_method", "string"),
        ("order_total", "double"),
    ),
)

ORDER_ITEMS = Feed(
    "order_items",
    "order_item_id",
    (
        ("order_item_id", "string"),
        ("order_id", "string"),
        ("product_id", "string"),
        ("quantity", "int"),
        ("unit_price", "double"),
        ("line_total", "double"),
    ),
)

FEEDS = {feed.entity: feed for feed in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)}

# Columns every bronze table adds after the declared fields.
BRONZE_METADATA = ("_rescued_data", "_source_file", "_ingested_at")

# Columns of a landing table: one row per line of a landing file.
LANDING_COLUMNS = ("file_path", "line_no", "landed_at", "raw_line")


def feed(entity: str) -> Feed:
    try:
        return FEEDS[entity]
    except KeyError:
        raise ValueError(f"unknown entity {entity!r}; expected one of {ENTITIES}") from None
