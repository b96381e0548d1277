"""Readers for landing data kept as tables: one row per line of a landing file.

A landing table has ``file_path``, ``line_no``, ``landed_at`` and
``raw_line``. Arrival order is ``(landed_at, file_path, line_no)``; it is
carried downstream as the ``_arrival`` struct so that "first record wins"
rules give the same answer in batch and in streaming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.schemas import ENTITIES

ARRIVAL = "_arrival"
ARRIVAL_TYPE = "struct<landed_at: timestamp, file: string, offset: bigint, line: bigint>"


def table_path(source_dir: str, name: str) -> str:
    """Location of a Parquet table named ``name`` under ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def read_landing(spark: SparkSession, source_dir: str, entity: str) -> DataFrame:
    """The landing table of one feed, spread over the cluster's cores.

    Decoding JSON costs far more per row than moving it, so a landing table
    stored in fewer splits than the session has task slots is dealt out
    round-robin first; a large table already has enough splits and is read
    as it is, with no extra shuffle.
    """
    if entity not in ENTITIES:
        raise ValueError(f"unknown entity {entity!r}")
    return spread(read_table(spark, source_dir, f"landing_{entity}"))


def spread(df: DataFrame) -> DataFrame:
    """Deal rows round-robin over all task slots when there are fewer splits."""
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def arrival_of_landing_row() -> Column:
    """Arrival position of a landing-table row: landing time, file, line."""
    return F.struct(
        F.col("landed_at").alias("landed_at"),
        F.col("file_path").alias("file"),
        F.lit(0).cast("bigint").alias("offset"),
        F.col("line_no").cast("bigint").alias("line"),
    )


def landed_until(df: DataFrame, cutoff: str | None) -> DataFrame:
    """Landing rows whose file landed at or before ``cutoff`` (all when None)."""
    if cutoff is None:
        return df
    return df.filter(F.col("landed_at") <= F.lit(cutoff).cast("timestamp"))
