"""Validation rules, quarantine splits and expectations.

A rule is a name and a boolean Column that is true when a row *fails* it.
Rules are checked in order and a row is labelled with its first failure, so
one bad record gets exactly one reason.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VALIDATION_ERROR = "_validation_error"
QUARANTINED_AT = "_quarantined_at"


@dataclass(frozen=True)
class Rule:
    """A named failure condition. A NULL condition counts as passing, so write
    conditions that are never NULL (see :func:`strata.functions.is_blank`)."""

    name: str
    fails: Column


def first_failed_rule(rules: Sequence[Rule]) -> Column:
    """Name of the first rule the row fails, or NULL when it passes all."""
    label: Column | None = None
    for rule in rules:
        cond = F.coalesce(rule.fails, F.lit(False))
        label = F.when(cond, F.lit(rule.name)) if label is None else label.when(cond, F.lit(rule.name))
    if label is None:
        return F.lit(None).cast("string")
    return label.otherwise(F.lit(None).cast("string"))


def label_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``_validation_error`` with the first failing rule."""
    return df.withColumn(VALIDATION_ERROR, first_failed_rule(rules))


def valid_rows(labelled: DataFrame) -> DataFrame:
    return labelled.filter(F.col(VALIDATION_ERROR).isNull())


def rejected_rows(labelled: DataFrame, quarantined_at: Column | None = None) -> DataFrame:
    """Rejected rows stamped with the time they were quarantined."""
    stamp = quarantined_at if quarantined_at is not None else F.current_timestamp()
    return labelled.filter(F.col(VALIDATION_ERROR).isNotNull()).withColumn(QUARANTINED_AT, stamp)


@dataclass(frozen=True)
class Expectation:
    """A named condition rows must satisfy; a NULL result is a failure."""

    name: str
    condition: Callable[[], Column]

    def holds(self) -> Column:
        return F.coalesce(self.condition(), F.lit(False))


def expect_or_drop(df: DataFrame, expectation: Expectation) -> DataFrame:
    """Keep rows that satisfy ``expectation``."""
    return df.filter(expectation.holds())


def rule_counts(labelled: DataFrame, rule_names: Sequence[str], entity: str) -> DataFrame:
    """Per rule: rows that reached it (failed no earlier rule) and rows that
    failed it first, from one pass of conditional counts."""
    err = F.col(VALIDATION_ERROR)
    failed = [F.count_if(err == F.lit(name)).alias(f"f{i}") for i, name in enumerate(rule_names)]
    totals = labelled.agg(F.count(F.lit(1)).alias("total"), *failed)
    rows = []
    for i, name in enumerate(rule_names):
        earlier = sum((F.col(f"f{j}") for j in range(i)), F.lit(0).cast("bigint"))
        rows.append(
            F.struct(
                F.lit(entity).alias("entity"),
                F.lit(name).alias("rule"),
                (F.col("total") - earlier).cast("bigint").alias("evaluated"),
                F.col(f"f{i}").cast("bigint").alias("failed"),
            )
        )
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
