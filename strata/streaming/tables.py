"""The lakehouse tables: names, quality layers, comments and catalog registration.

Every table is a Parquet table in one database. Streaming tables (bronze,
quarantine, silver) gain a folder per micro-batch. Gold tables are rebuilt on
each refresh into a new version folder, and the catalog entry is then pointed
at it, so readers switch from one complete version to the next.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from strata.sources.hadoop import remove_folder
from strata.streaming.workspace import Workspace


@dataclass(frozen=True)
class TableSpec:
    name: str
    quality: str
    comment: str


LAKEHOUSE_TABLES: tuple[TableSpec, ...] = (
    TableSpec("bronze_customers", "bronze", "Raw customer records from the landing feed, with rescued values and lineage."),
    TableSpec("bronze_products", "bronze", "Raw product records from the landing feed, with rescued values and lineage."),
    TableSpec("bronze_orders", "bronze", "Raw order records from the landing feed, with rescued values and lineage."),
    TableSpec("bronze_order_items", "bronze", "Raw order line records from the landing feed, with rescued values and lineage."),
    TableSpec("silver_customers", "silver", "Valid, standardized customer versions, one per customer and update time."),
    TableSpec("silver_products", "silver", "Valid, standardized products, the first record per product id."),
    TableSpec("silver_orders", "silver", "Valid, standardized orders with their order date, the first record per order id."),
    TableSpec("silver_order_items", "silver", "Valid, standardized order lines, the first record per line id."),
    TableSpec("quarantine_customers", "quarantine", "Customer records rejected by validation, with reason and payload."),
    TableSpec("quarantine_products", "quarantine", "Product records rejected by validation, with reason and payload."),
    TableSpec("quarantine_orders", "quarantine", "Order records rejected by validation, with reason and payload."),
    TableSpec("dim_customer", "gold", "Current customer dimension: the latest version per customer."),
    TableSpec("dim_product", "gold", "Current product dimension, inactive products included."),
    TableSpec("fact_orders", "gold", "Order fact with the customer's current name and region."),
    TableSpec("fact_order_items", "gold", "Order line fact with product attributes and order context."),
    TableSpec("gold_daily_sales", "gold", "Daily orders, customers, revenue and average order value, cancelled excluded."),
    TableSpec("gold_customer_metrics", "gold", "Orders, lifetime value and latest order date per customer."),
    TableSpec("gold_product_performance", "gold", "Units, orders and revenue per product, cancelled excluded."),
)
# Stored beside the lakehouse tables: every version of a record, and repaired ones.
HISTORY_TABLES: tuple[TableSpec, ...] = (
    TableSpec("silver_products_versioned", "silver", "Valid, standardized products, one per product id and update time."),
    TableSpec("dim_product_versioned", "gold", "Current product dimension from versioned products, so the latest price wins."),
    TableSpec("customer_history_scd2", "gold", "Every customer version with its validity interval."),
    TableSpec("repaired_orders", "silver", "Rejected orders that pass once a total sent as text is read as a number."),
    TableSpec("repaired_products", "silver", "Rejected products that pass once a price sent as text is read as a number."),
    TableSpec("completed_orders", "silver", "Orders whose lines have all arrived, with the time of completion."),
)
# Written on request for downstream systems.
CHANGE_TABLES: tuple[TableSpec, ...] = (
    TableSpec("changed_dim_customer", "delivery", "Customer dimension rows that are new or changed since the last delivery."),
    TableSpec("changed_dim_product_versioned", "delivery", "Product dimension rows that are new or changed since the last delivery."),
    TableSpec("changed_fact_orders", "delivery", "Order facts that are new or changed since the last delivery."),
)
TABLE_NAMES = tuple(t.name for t in LAKEHOUSE_TABLES)
SPECS = {t.name: t for t in LAKEHOUSE_TABLES + HISTORY_TABLES + CHANGE_TABLES}
GOLD_TABLES = tuple(t.name for t in SPECS.values() if t.quality == "gold")


@dataclass
class Versions:
    """The version folders that this process wrote, of which the newest ``keep`` of each table stay.

    A reader that still holds an older version than that must read the table again.
    """

    keep: int
    folders: dict[str, list[str]] = field(default_factory=dict)
    lock: threading.Lock = field(default_factory=threading.Lock)

    def added(self, spark: SparkSession, name: str, folder: str) -> None:
        with self.lock:
            mine = self.folders.setdefault(name, [])
            mine.append(folder)
            old = mine[: -max(1, self.keep)]
            del mine[: len(old)]
        for one in old:
            remove_folder(spark, one)


def _sql_text(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def register_table(spark: SparkSession, ws: Workspace, df: DataFrame, name: str, location: str) -> None:
    """Register (or re-point) a Parquet table with its comment and quality."""
    spec = SPECS[name]
    qualified = f"`{ws.database}`.`{name}`"
    if spark.catalog.tableExists(f"{ws.database}.{name}"):
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{_sql_text(location)}'")
        spark.catalog.refreshTable(f"{ws.database}.{name}")
        return
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    spark.sql(
        f"CREATE TABLE {qualified} ({columns}) USING parquet "
        f"OPTIONS (recursiveFileLookup 'true') LOCATION '{_sql_text(location)}' "
        f"COMMENT '{_sql_text(spec.comment)}' "
        f"TBLPROPERTIES ('quality' = '{spec.quality}', 'layer' = '{spec.quality}')"
    )


def version_dir(ws: Workspace, name: str) -> str:
    """A new, sortable version folder for a rebuilt table."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{ws.table_dir(name)}/v{stamp}-{uuid.uuid4().hex[:8]}"


def publish_version(spark: SparkSession, ws: Workspace, df: DataFrame, name: str, versions: Versions) -> str:
    """Write ``df`` as a new version of table ``name`` and point the catalog at it."""
    location = version_dir(ws, name)
    df.write.mode("errorifexists").parquet(location)
    register_table(spark, ws, df, name, location)
    versions.added(spark, name, location)
    return location


def table_properties(spark: SparkSession, database: str) -> DataFrame:
    """Name, quality property and comment of every lakehouse table present."""
    rows = []
    for spec in LAKEHOUSE_TABLES:
        if not spark.catalog.tableExists(f"{database}.{spec.name}"):
            continue
        props = {
            r["key"]: r["value"]
            for r in spark.sql(f"SHOW TBLPROPERTIES `{database}`.`{spec.name}`").collect()
        }
        comment = spark.catalog.getTable(f"{database}.{spec.name}").description
        rows.append((spec.name, props.get("quality"), comment))
    return spark.createDataFrame(rows, "table_name string, quality string, comment string")
