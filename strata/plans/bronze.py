"""Bronze layer: raw feed records under a fixed schema, with lineage.

Bronze keeps every non-blank landing line, repeats included. Declared fields
are typed; undeclared and ill-typed values go to ``_rescued_data``;
``_source_file`` names the landing file and ``_ingested_at`` is the
processing time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.records import decode_json_lines, is_blank_line
from strata.sources.landing import ARRIVAL, arrival_of_landing_row
from strata.sources.schemas import BRONZE_METADATA, Feed


def bronze_columns(feed: Feed) -> list[str]:
    """Published bronze columns of a feed, in order."""
    return [*feed.names, *BRONZE_METADATA]


def decode_feed_lines(
    lines: DataFrame,
    feed: Feed,
    *,
    source_file: Column,
    arrival: Column,
    ingested_at: Column | None = None,
) -> DataFrame:
    """Bronze rows from raw lines: drop blank lines, decode the rest.

    The result holds the published bronze columns, ``_arrival`` (arrival
    position, for first-wins rules downstream) and the decoding audit columns
    added by :func:`decode_json_lines`.
    """
    kept = lines.filter(~is_blank_line(F.col("raw_line"))).select(
        "raw_line",
        source_file.alias("_source_file"),
        arrival.alias(ARRIVAL),
    )
    decoded = decode_json_lines(kept, feed.fields)
    stamp = ingested_at if ingested_at is not None else F.current_timestamp()
    return decoded.select(
        *feed.names,
        "_rescued_data",
        "_source_file",
        stamp.alias("_ingested_at"),
        ARRIVAL,
        *[c for c in decoded.columns if c.startswith("_is_json") or c == "_rescued_keys"],
        "raw_line",
    )


def bronze_from_landing(landing: DataFrame, feed: Feed) -> DataFrame:
    """Bronze rows of a landing table (with ``_arrival`` and audit columns)."""
    return decode_feed_lines(
        landing,
        feed,
        source_file=F.col("file_path"),
        arrival=arrival_of_landing_row(),
    )


def publish_bronze(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Only the published bronze columns."""
    return bronze.select(*bronze_columns(feed))
