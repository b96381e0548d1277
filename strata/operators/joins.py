"""Join helpers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_fill(
    dimension: DataFrame, metrics: DataFrame, keys: Sequence[str], defaults: Mapping[str, object]
) -> DataFrame:
    """Every dimension row with its metrics, defaults where it has none.

    ``metrics`` should already be aggregated to one row per key, so a key
    with a huge share of the facts reaches the join as a single row.
    """
    joined = dimension.join(metrics, list(keys), "left")
    filled = [
        F.coalesce(F.col(c), F.lit(defaults[c]).cast(metrics.schema[c].dataType)).alias(c)
        if c in defaults
        else F.col(c)
        for c in joined.columns
    ]
    return joined.select(*filled)
