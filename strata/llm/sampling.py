"""Bounded samples of labelled rows, on which small classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def sample_per_label(rows: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of every label, all rows of rarer ones.

    Which rows are taken depends only on the hash of ``key``. Rows whose label
    is null are left out. The labels must be few: their counts go to the driver.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    kept = F.lit(False)
    for value, count in counts.items():
        share = min(1.0, per_label / count)
        kept = kept | ((F.col(label) == value) & (F.pmod(F.xxhash64(key), F.lit(_STEPS)) < int(share * _STEPS)))
    return rows.where(kept)
