"""Stored lakehouse: workspace layout, table registration, incremental refresh and runs."""
