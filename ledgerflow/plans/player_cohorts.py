"""Player retention: who comes back in the months after their first."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def retention_cohorts(facts: DataFrame) -> DataFrame:
    """One row per cohort (players by their first active month) and month in which any of them is
    active: cohort size, active players, their share, and the euro revenue of that month.

    Facts are first summed per player and month, which leaves a player at most one row per month."""
    month = F.trunc("shard_date", "month").alias("month")
    months = facts.where("player_id is not null").groupBy("player_id", month).agg(F.sum("ggr_eur").alias("ggr_eur"))
    cohort = F.min("month").over(Window.partitionBy("player_id")).alias("cohort_month")
    active = months.select("*", cohort).groupBy("cohort_month", "month").agg(F.count("*").alias("active_players"), F.sum("ggr_eur").alias("ggr_eur"))
    # All of a cohort is active in its first month.
    size = F.first("active_players").over(Window.partitionBy("cohort_month").orderBy("month"))
    return active.withColumn("cohort_players", size).select(
        "cohort_month", "month", "cohort_players", "active_players",
        (F.col("active_players") / F.col("cohort_players")).alias("retention"),
        F.col("ggr_eur").cast("decimal(28,2)").alias("ggr_eur"),
    )
