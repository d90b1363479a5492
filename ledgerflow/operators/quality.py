"""Data-quality rule counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """One row per rule, ``(rule, violations)``: how many rows of ``df`` the rule's predicate
    flags. All rules are counted in one pass; every rule is present, even with 0."""
    sums = [F.coalesce(F.sum(F.when(pred, 1).otherwise(0)), F.lit(0)).cast("bigint").alias(name) for name, pred in rules.items()]
    counted = df.agg(*sums)
    return rules_to_rows(counted, list(rules))


def rules_to_rows(counted: DataFrame, names: Sequence[str]) -> DataFrame:
    """Turn a one-row frame of rule counts into ``(rule, violations)`` rows."""
    return counted.unpivot([], list(names), "rule", "violations").select(
        "rule", F.col("violations").cast("bigint").alias("violations")
    )


def repeated_row_count(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row, ``repeated``: rows minus distinct rows over ``columns`` (NULLs equal)."""
    cols = list(columns or df.columns)
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("repeated"))
    )
