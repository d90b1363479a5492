"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.sinks import stage


def exact_medians(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``keys`` and ``median``: the exact median of the non-NULL ``value`` of each group, the mean of
    the middle two for an even number.

    Equal values are counted first. The counts are range partitioned by group and value, so a large
    group lies in several partitions; their totals tell in which one the middle lies, and only that
    one's part of the group is read on. No task gathers a group. NULL keys form groups too."""
    counted = rows.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("n"))
    spread = stage(counted.repartitionByRange(*keys, value).withColumn("part", F.spark_partition_id()), "median-counts")
    # One row per group and partition.
    parts = spread.groupBy(*keys, "part").agg(F.sum("n").alias("in_part"))
    group = Window.partitionBy(*keys)
    before = F.sum("in_part").over(group.orderBy("part")) - F.col("in_part")
    total = F.sum("in_part").over(group)
    low, high = F.floor((total + 1) / 2), F.floor((total + 2) / 2)  # places of the middle two, from 1
    places = parts.select(*[F.col(c).alias(f"of_{c}") for c in [*keys, "part"]], "in_part", before.alias("before"), low.alias("low"), high.alias("high"))
    places = places.where("before < high and before + in_part >= low")
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in [*keys, "part"]]
    near = spread.join(places, same).select(*keys, "part", value, "n", "before", "low", "high")
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("part", *keys).orderBy(value))
    middle = near.withColumn("upto", upto).where("upto >= low and upto - n < high")
    # A value that covers both places counts twice.
    covered = F.least("upto", "high") - F.greatest(F.col("upto") - F.col("n") + 1, "low") + 1
    return middle.groupBy(*keys).agg((F.sum(F.col(value) * covered) / F.sum(covered)).alias("median"))
