"""Joins, newest-row selection and duplicate detection."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of buckets over which fact rows with a NULL join key are spread. Such rows can never
# match, but without spreading they would all hash to one shuffle partition.
NULL_KEY_SPREAD = 64


def join_dimension(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Left equi-join of a fact with a dimension on ``key``.

    Orphan facts get NULL dimension columns and a key listed twice in the dimension
    multiplies its facts, as a SQL left join does. Spark broadcasts the dimension if its measured
    size allows. Otherwise both sides are shuffled: NULL fact keys are spread over
    ``NULL_KEY_SPREAD`` partitions and adaptive execution splits partitions skewed by a hot key.
    """
    spread = "__null_key_spread"
    salted_fact = fact.withColumn(
        spread,
        F.when(F.col(key).isNull(), F.pmod(F.xxhash64(*fact.columns), F.lit(NULL_KEY_SPREAD))).otherwise(
            F.lit(0).cast("bigint")
        ),
    )
    # Written as an expression of the key (always 0 for a non-NULL key) rather than a literal,
    # so the optimizer keeps it as a join key instead of folding it into a filter.
    salted_dim = dim.withColumn(spread, F.when(F.col(key).isNull(), F.lit(-1)).otherwise(F.lit(0)).cast("bigint"))
    return salted_fact.join(salted_dim, on=[key, spread], how="left").drop(spread)


def newest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    extra_aggs: Iterable[Column] = (),
) -> DataFrame:
    """Exactly one row per ``keys``: the row with the greatest ``order`` tuple.

    NULL order values lose to any value. Implemented as a grouped ``max_by`` so Spark combines
    map-side before the shuffle: a key holding a large share of the rows costs one partial
    aggregate per task, never a whole group in one task.
    """
    others = [c for c in df.columns if c not in keys]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    best = F.max_by(F.struct(*[F.col(c) for c in others]), F.struct(*order_cols)).alias("__best")
    out = df.groupBy(*keys).agg(best, *extra_aggs)
    extra = [c for c in out.columns if c not in keys and c != "__best"]
    return out.select(*keys, *[F.col("__best")[c].alias(c) for c in others], *extra).select(
        *df.columns, *extra
    )


def repeated_keys(df: DataFrame, keys: Sequence[str], min_rows: int = 2) -> DataFrame:
    """Key values held by at least ``min_rows`` rows, with ``copies`` (rows) and ``versions``
    (distinct full rows, NULLs equal)."""
    row = F.struct(*[F.col(c) for c in df.columns])
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(row).alias("versions"))
        .where(F.col("copies") >= min_rows)
    )


def join_per_key(rows: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str = "left", copies: int = 16) -> DataFrame:
    """Join ``rows`` with a table that has one row per ``keys``.

    A key held by very many rows is met by ``copies`` tasks: its single row is repeated and the rows
    are dealt over the copies."""
    dealt = rows.withColumn("__copy", F.pmod(F.xxhash64(*rows.columns), F.lit(copies)).cast("int"))
    repeated = per_key.withColumn("__copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    return dealt.join(repeated, [*keys, "__copy"], how).drop("__copy")
