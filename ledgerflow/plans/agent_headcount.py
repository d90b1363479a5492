"""Sales agents by region and status at the end of each month."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import ts_lit
from .agent_history import parse_agent_log

STATE = ["country", "area", "status"]


def states_at(changes: DataFrame, key: str, ts: str, tiebreak: Sequence[str], state: Sequence[str], days: Sequence[dt.date]) -> DataFrame:
    """``key, day, state, before``: each key's ``state`` (a struct) at the end of each of the ascending
    ``days``, and its state at the end of the day listed before, NULL if it had none.

    A state lasts until the next change, so days without changes carry it forward. Each key's newest
    change is kept per stretch between two days first, so at most one row per listed day is gathered
    for a key, however many changes it has."""
    ends = [ts_lit(dt.datetime.combine(d, dt.time()) + dt.timedelta(days=1)) for d in days]
    passed = sum(((F.col(ts) >= end).cast("int") for end in ends), F.lit(0))
    timed = changes.where(F.col(key).isNotNull() & (F.col(ts) < ends[-1])).withColumn("since", passed)
    newest = F.max_by(F.struct(*state), F.struct(ts, *tiebreak)).alias("state")
    stretches = timed.groupBy(key, "since").agg(newest).groupBy(key).agg(F.collect_list(F.struct("since", "state")).alias("found"))

    def state_on(i: int) -> Column:
        return F.array_max(F.filter("found", lambda s: s["since"] <= i))["state"]

    spine = F.array(*[F.struct(F.lit(d).alias("day"), state_on(i).alias("state"), state_on(i - 1).alias("before")) for i, d in enumerate(days)])
    return stretches.select(key, F.inline(spine)).where("state is not null")


def monthly_headcount(log: DataFrame, month_ends: Sequence[dt.date]) -> DataFrame:
    """Agents per month end, country, area and status, and how many of them weren't there at the month
    end before: new agents, and those that came from another country, area or status."""
    first = month_ends[0].replace(day=1) - dt.timedelta(days=1)
    states = states_at(parse_agent_log(log), "id", "k_timestamp", ["k_partition", "kafka_offset", "kafka_topic"], STATE, [first, *month_ends])
    states = states.where(F.col("day") > F.lit(first))
    arrived = F.count_if(~F.col("state").eqNullSafe(F.col("before"))).alias("arrived")
    return states.groupBy(F.col("day").alias("month_end"), *[F.col("state")[c].alias(c) for c in STATE]).agg(F.count("*").alias("agents"), arrived)
