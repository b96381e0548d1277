"""Runs of the lakehouse: daily refreshes, restarts, rebuilds and the scheduled job
(land, refresh, validate).

The list of landing days is a small driver-side value (one entry per calendar
day); all data moves in Spark.
"""

from __future__ import annotations

import logging
import threading
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.values import utc_date
from strata.operators import checks
from strata.sources.files import land_files
from strata.sources.hadoop import write_text_once
from strata.sources.landing import read_table
from strata.sources.schemas import ENTITIES, feed
from strata.streaming.refresh import Lakehouse, RefreshStopped, refresh_lock
from strata.streaming.tables import TABLE_NAMES
from strata.streaming.workspace import Workspace

log = logging.getLogger(__name__)

# Landing days that a new lakehouse takes one by one, each with its own refresh,
# after one refresh for all days before them.
DAILY_REFRESHES = 5


def landing_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {e: read_table(spark, source_dir, feed(e).landing_table) for e in ENTITIES}


def landing_days(landing: dict[str, DataFrame]) -> list:
    """Distinct UTC landing days of all feeds, oldest first."""
    days = None
    for df in landing.values():
        d = df.select(utc_date(F.col("landed_at")).alias("day")).distinct()
        days = d if days is None else days.union(d)
    return [r["day"] for r in days.distinct().orderBy("day").collect()]


def land_until(landing: dict[str, DataFrame], ws: Workspace, day) -> int:
    """Land all files up to the end of a UTC day that haven't landed yet.

    The range is a plain comparison on ``landed_at``, so it reaches the
    Parquet scan as a pushed filter.
    """
    end = F.lit(f"{day}T00:00:00Z").cast("timestamp") + F.expr("INTERVAL 1 DAY")
    return land_files({e: df.filter(F.col("landed_at") < end) for e, df in landing.items()}, ws.landing_root)


def refresh_daily(lake: Lakehouse, landing: dict[str, DataFrame], daily: int | None = DAILY_REFRESHES) -> None:
    """Land the last ``daily`` landing days one at a time with a refresh after
    each, and all earlier days before them in one refresh; None takes every day alone."""
    days = landing_days(landing)
    first = 0 if daily is None else max(0, len(days) - daily - 1)
    for day in days[first:]:
        land_until(landing, lake.ws, day)
        lake.refresh()


def incremental_refresh(
    spark: SparkSession, source_dir: str, daily: int | None = DAILY_REFRESHES, workspace: Workspace | None = None
) -> DataFrame:
    """Bring a new lakehouse up to date, then refresh it day by day; row
    counts of its 18 tables after the last refresh."""
    with refresh_lock():
        lake = Lakehouse(spark, workspace or Workspace.create(spark))
        refresh_daily(lake, landing_tables(spark, source_dir), daily)
        return lake.row_counts()


def stop_part_way(lake: Lakehouse, seconds: float) -> bool:
    """Start a refresh and stop it after some time; whether it was stopped before its end."""
    timer = threading.Timer(seconds, lake.stop)
    timer.start()
    try:
        lake.refresh()
    except RefreshStopped:
        return True
    finally:
        timer.cancel()
    return False


def restart_after_stop(spark: SparkSession, source_dir: str, daily: int | None = DAILY_REFRESHES) -> DataFrame:
    """As :func:`incremental_refresh`, with the first refresh stopped several times,
    each time a little later, and resumed from its saved progress."""
    with refresh_lock():
        ws = Workspace.create(spark)
        landing = landing_tables(spark, source_dir)
        days = landing_days(landing)
        if days:
            land_until(landing, ws, days[max(0, len(days) - (daily or 0) - 1)])
        for seconds in (2.0, 4.0, 6.0):
            started = time.monotonic()
            if not stop_part_way(Lakehouse(spark, ws), seconds):
                break
            log.info("refresh stopped after %.1f s", time.monotonic() - started)
        lake = Lakehouse(spark, ws)
        refresh_daily(lake, landing, daily)
        return lake.row_counts()


def dim_customer_merge(spark: SparkSession, source_dir: str, daily: int | None = DAILY_REFRESHES) -> DataFrame:
    """Refresh a new lakehouse day by day, merging each refresh's new customer
    versions into the stored dimension; the dimension after the last refresh."""
    with refresh_lock():
        lake = Lakehouse(spark, Workspace.create(spark), merge_customer_dimension=True)
        refresh_daily(lake, {"customers": landing_tables(spark, source_dir)["customers"]}, daily)
        return lake.read("dim_customer_merged")


def log_by_date(refresh_log: DataFrame) -> DataFrame:
    """One row per streaming table and landing date, numbered in the order in which
    the table took them.

    Dates that landed together were refreshed together: each has its own counts,
    and a share of the time that goes by its rows.
    """
    logged = refresh_log.where(F.col("table_name").isin(*TABLE_NAMES)).select("table_name", "duration_ms", "batch_id", F.size("dates").alias("n"), F.col("input_rows").alias("all_rows"), F.inline("dates"))
    share = (F.col("input_rows") + 1) / (F.col("all_rows") + F.col("n"))
    by_date = logged.groupBy("table_name", "landing_date").agg(
        F.min("batch_id").alias("first_batch"),
        F.sum("input_rows").alias("input_rows"),
        F.sum("rows_written").alias("rows_written"),
        F.sum(F.col("duration_ms") * share).cast("bigint").alias("duration_ms"),
    )
    order = Window.partitionBy("table_name").orderBy("first_batch", "landing_date")
    return by_date.select(
        "table_name",
        "landing_date",
        (F.row_number().over(order) - 1).cast("bigint").alias("batch_id"),
        "input_rows",
        "rows_written",
        "duration_ms",
    )


_SHARED: dict[tuple[str, str], Lakehouse] = {}


def refreshed_lakehouse(spark: SparkSession, source_dir: str) -> Lakehouse:
    """The lakehouse of ``source_dir``, kept for this session: files not landed
    before are landed and refreshed on each call."""
    key = (spark.sparkContext.applicationId, source_dir)
    with refresh_lock():
        lake = _SHARED.get(key) or Lakehouse(spark, Workspace.create(spark))
        if land_files(landing_tables(spark, source_dir), lake.ws.landing_root) or key not in _SHARED:
            lake.refresh()
        _SHARED[key] = lake
        return lake


def full_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace every table of the lakehouse of ``source_dir`` by one computed from
    all its landing data at once. Stored tables and progress are set aside; the
    new progress covers all landed files."""
    key = (spark.sparkContext.applicationId, source_dir)
    with refresh_lock():
        old = _SHARED.get(key)
        ws = old.ws.next_generation() if old else Workspace.create(spark)
        land_files(landing_tables(spark, source_dir), ws.landing_root)
        lake = Lakehouse(spark, ws)
        lake.refresh()
        write_text_once(spark, ws.marker, "")
        _SHARED[key] = lake
        return lake.row_counts()


def lakehouse_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land files not landed yet, refresh, validate; fail when a check fails.

    Returns the validation rows; raises :class:`checks.ChecksFailed` (after
    logging them) when any check did not pass.
    """
    return validate(refreshed_lakehouse(spark, source_dir))


def validate(lake: Lakehouse) -> DataFrame:
    """The rows of all checks, or an error that names every failed one."""
    result = checks.validate_lakehouse(lake.spark, lake.ws.database)
    rows = result.collect()
    checks.raise_if_failed(rows)
    return lake.spark.createDataFrame(rows, result.schema)
