"""strata: a layered retail lakehouse (bronze, silver, gold) on Apache Spark."""

__version__ = "0.1.0"
