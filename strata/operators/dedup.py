"""Keep one row per key: the first to arrive, or the latest version.

Both are aggregations (``min_by``/``max_by`` over a struct of the row), not
windows: Spark combines them map-side before the shuffle, so a hot key costs
one partial row per task instead of a sort of all its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], chooser, order: Column) -> DataFrame:
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*keys).distinct()
    picked = df.groupBy(*keys).agg(chooser(F.struct(*[F.col(c) for c in others]), order).alias("_row"))
    return picked.select(*[F.col(k) for k in keys], *[F.col(f"_row.{c}").alias(c) for c in others])


def first_per_key(df: DataFrame, keys: Sequence[str], order: str = "_arrival") -> DataFrame:
    """The first row per key by ``order`` (NULL keys group together).

    ``order`` must be unique per row for the winner to be defined; the arrival
    position ``(landed_at, file, offset, line)`` is.
    """
    return _pick(df, keys, F.min_by, F.col(order))


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str, tie_break: Sequence[str] = ()) -> DataFrame:
    """The row with the latest ``version`` per key; a NULL version is older than
    any other. ``tie_break`` columns decide equal versions (largest wins)."""
    order = F.struct(
        F.col(version).isNotNull().alias("_has_version"),
        F.col(version).alias("_version"),
        *[F.col(c).alias(f"_tie{i}") for i, c in enumerate(tie_break)],
    )
    return _pick(df, keys, F.max_by, order)
