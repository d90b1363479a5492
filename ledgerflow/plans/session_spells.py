"""Spells of play: a session cut wherever nobody played for a while."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BREAK_MINUTES = 30


def play_spells(rounds: DataFrame, break_minutes: int = BREAK_MINUTES) -> DataFrame:
    """One row per spell of a session: its number, first and last round, rounds, stakes and wins.

    A new spell begins after a break of more than ``break_minutes``. Rounds without a session or time
    are left out.

    Rounds are first summed per session and slot of the clock as long as the break. Two rounds of one
    slot are never a break apart, so only whole slots need ordering: however many rounds a session
    has, its window sees at most one row per slot."""
    micros = F.expr("timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01 00:00:00', created_at)")
    slot = micros - F.pmod(micros, F.lit(break_minutes * 60_000_000))
    slots = rounds.where("session_id is not null and created_at is not null").groupBy("session_id", slot.alias("slot")).agg(
        F.min("created_at").alias("started_at"), F.max("created_at").alias("ended_at"), F.count("*").alias("rounds"),
        F.sum("total_bet").alias("total_bet"), F.sum("win").alias("win"),
    )
    in_time = Window.partitionBy("session_id").orderBy("slot")
    resumed = F.col("started_at") > F.lag("ended_at").over(in_time) + F.make_dt_interval(mins=F.lit(break_minutes))
    numbered = slots.withColumn("begins", F.coalesce(resumed, F.lit(True)).cast("bigint")).withColumn("spell", F.sum("begins").over(in_time))
    return numbered.groupBy("session_id", "spell").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("rounds").alias("rounds"),
        F.sum("total_bet").cast("decimal(38,2)").alias("total_bet"), F.sum("win").cast("decimal(38,2)").alias("win"),
    )
