"""Bot-likeness scores of game sessions from their round rhythm and stakes.

Features are built from two bounded pre-aggregations rather than a per-session sort, because
a single bot session can hold a large share of all rounds:

* rounds per (session, minute): the session's active minutes, its mean rate and the
  coefficient of variation of the per-minute rate (a script plays at an even pace), and how
  many hours of the day it was active in;
* rounds per (session, stake): the share of rounds at the session's most used stake and the
  number of distinct stakes (a script repeats one bet).

Map-side partial aggregation spreads a hot session over its minutes and stakes. Each feature
is standardised across sessions (mean and deviation are one small aggregate) and oriented so
that higher means more bot-like; the score is their average.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Feature -> +1 if larger values look more like a script, -1 if smaller values do.
FEATURE_DIRECTIONS = {
    "rounds": 1.0,
    "active_minutes": 1.0,
    "rounds_per_minute": 1.0,
    "rate_variation": -1.0,
    "active_hours_of_day": 1.0,
    "top_stake_share": 1.0,
    "distinct_stakes": -1.0,
}


def session_features(rounds: DataFrame) -> DataFrame:
    valid = rounds.where(F.col("session_id").isNotNull() & F.col("created_at").isNotNull())
    minute = F.date_format("created_at", "yyyy-MM-dd HH:mm").alias("minute")
    per_minute = valid.groupBy("session_id", minute).agg(
        F.count(F.lit(1)).alias("n"), F.first(F.hour("created_at")).alias("hour")
    )
    rhythm = per_minute.groupBy("session_id").agg(
        F.sum("n").alias("rounds"),
        F.count(F.lit(1)).alias("active_minutes"),
        F.avg("n").alias("rounds_per_minute"),
        F.coalesce(F.stddev_pop("n") / F.avg("n"), F.lit(0.0)).alias("rate_variation"),
        F.count_distinct("hour").alias("active_hours_of_day"),
    )
    per_stake = valid.groupBy("session_id", "total_bet").agg(F.count(F.lit(1)).alias("n"))
    stakes = per_stake.groupBy("session_id").agg(
        (F.max("n") / F.sum("n")).alias("top_stake_share"),
        F.count("total_bet").alias("distinct_stakes"),
    )
    return rhythm.join(stakes, "session_id", "left")


def anomaly_scores(rounds: DataFrame) -> DataFrame:
    """One row per session: its features and ``bot_score`` (higher is more bot-like)."""
    feats = session_features(rounds)
    stats = feats.agg(
        *[F.avg(c).alias(f"{c}_mean") for c in FEATURE_DIRECTIONS],
        *[F.stddev_pop(c).alias(f"{c}_sd") for c in FEATURE_DIRECTIONS],
    ).first()
    parts = []
    for c, sign in FEATURE_DIRECTIONS.items():
        mean, sd = stats[f"{c}_mean"], stats[f"{c}_sd"]
        if mean is None or not sd:
            parts.append(F.lit(0.0))
        else:
            parts.append(F.coalesce((F.col(c) - F.lit(mean)) / F.lit(sd) * F.lit(sign), F.lit(0.0)))
    score = sum(parts[1:], parts[0]) / F.lit(float(len(parts)))
    return feats.withColumn("bot_score", score)
