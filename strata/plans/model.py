"""The whole lakehouse as lazy DataFrames over the landing tables.

:class:`LakehouseModel` wires bronze, silver, quarantine, dimensions, facts
and KPI tables together from the four landing feeds. Nothing is computed
until a result is written or collected; Catalyst prunes whatever a query
does not need and reuses exchanges shared by several branches of one plan.

The streaming refresh stores the same tables incrementally; a model built
over all landing data is the full-rebuild answer it must agree with.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from strata.plans import bronze as bronze_plan
from strata.operators.dedup import first_per_key
from strata.plans import gold
from strata.sources.landing import landed_until, read_landing
from strata.sources.schemas import ENTITIES, feed


class LakehouseModel:
    """Lakehouse tables derived in batch from landing tables."""

    def __init__(self, landing: dict[str, DataFrame]):
        missing = set(ENTITIES) - set(landing)
        if missing:
            raise ValueError(f"landing tables missing for {sorted(missing)}")
        self.landing = landing
        self._bronze: dict[str, DataFrame] = {}
        self._labelled: dict[str, DataFrame] = {}

    @classmethod
    def from_source(
        cls, spark: SparkSession, source_dir: str, cutoff: str | None = None
    ) -> LakehouseModel:
        """Model over the landing tables in ``source_dir``; with ``cutoff``,
        only files landed at or before it."""
        return cls({e: landed_until(read_landing(spark, source_dir, e), cutoff) for e in ENTITIES})

    # bronze ------------------------------------------------------------------
    def bronze_full(self, entity: str) -> DataFrame:
        """Bronze rows with arrival and decoding audit columns."""
        if entity not in self._bronze:
            self._bronze[entity] = bronze_plan.bronze_from_landing(self.landing[entity], feed(entity))
        return self._bronze[entity]

    def bronze(self, entity: str) -> DataFrame:
        return bronze_plan.publish_bronze(self.bronze_full(entity), feed(entity))

    # silver ------------------------------------------------------------------
    def labelled(self, entity: str) -> DataFrame:
        """Standardized bronze rows with their first failing rule."""
        if entity not in self._labelled:
            self._labelled[entity] = silver.STANDARDIZERS[entity](self.bronze_full(entity))
        return self._labelled[entity]

    @cached_property
    def silver_customers(self) -> DataFrame:
        return silver.silver_customers(self.bronze_full("customers"))

    @cached_property
    def silver_products(self) -> DataFrame:
        return silver.silver_products(self.bronze_full("products"))

    @cached_property
    def silver_products_versioned(self) -> DataFrame:
        return silver.silver_products_versioned(self.bronze_full("products"))

    @cached_property
    def silver_orders(self) -> DataFrame:
        return silver.silver_orders(self.bronze_full("orders"))

    @cached_property
    def silver_order_items(self) -> DataFrame:
        return silver.silver_order_items(self.bronze_full("order_items"))

    def silver(self, entity: str) -> DataFrame:
        return getattr(self, f"silver_{entity}")

    def winners(self, entity: str) -> DataFrame:
        """Silver rows of an entity before projection, with ``_arrival``."""
        kept = silver.valid_for_silver(entity, self.labelled(entity))
        return first_per_key(kept, silver.SILVER_KEYS[entity])

    @cached_property
    def quarantine_customers(self) -> DataFrame:
        return silver.quarantine_customers(self.bronze_full("customers"))

    @cached_property
    def quarantine_products(self) -> DataFrame:
        return silver.quarantine_products(self.bronze_full("products"))

    @cached_property
    def quarantine_orders(self) -> DataFrame:
        return silver.quarantine_orders(self.bronze_full("orders"))

    @cached_property
    def products_standardized(self) -> DataFrame:
        return silver.products_standardized(self.bronze_full("products"))

    # gold --------------------------------------------------------------------
    @cached_property
    def dim_customer(self) -> DataFrame:
        return gold.dim_customer(self.silver_customers)

    @cached_property
    def dim_product(self) -> DataFrame:
        return gold.dim_product(self.silver_products)

    @cached_property
    def dim_product_versioned(self) -> DataFrame:
        return gold.dim_product(self.silver_products_versioned)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return gold.fact_orders(self.silver_orders, self.dim_customer)

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return gold.fact_order_items(self.silver_order_items, self.dim_product, self.silver_orders)

    @cached_property
    def gold_daily_sales(self) -> DataFrame:
        return gold.gold_daily_sales(self.fact_orders)

    @cached_property
    def gold_customer_metrics(self) -> DataFrame:
        return gold.gold_customer_metrics(self.fact_orders, self.dim_customer)

    @cached_property
    def gold_product_performance(self) -> DataFrame:
        return gold.gold_product_performance(self.fact_order_items)

    def table(self, name: str) -> DataFrame:
        """A lakehouse table by its published name."""
        if name.startswith("bronze_"):
            return self.bronze(name[len("bronze_"):])
        return getattr(self, name)
