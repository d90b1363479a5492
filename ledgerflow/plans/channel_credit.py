"""Which contact channels lead to qualified leads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.relational import join_per_key

UNKNOWN_CHANNEL = "unknown"
NO_TOUCH = "none"


def channel_credit(events: DataFrame, touches: DataFrame) -> DataFrame:
    """Per month of qualification and channel: the leads it touched before they qualified, and its credit
    for first touches, last touches, and in proportion to all touches.

    A lead's first 'QUALIFIED' event with a time decides. Copies of a touch count once, channels are
    compared trimmed and in lower case, and a lead without an earlier touch credits ``NO_TOUCH``.

    Touches are summed per lead and channel before leads are looked at as a whole, so a lead with very
    many touches costs its last steps only a row per channel."""
    decided = events.where("status = 'QUALIFIED' and lead_id is not null and kafka_created is not null")
    qualified = decided.groupBy("lead_id").agg(F.min("kafka_created").alias("qualified_at"))
    channel = F.coalesce(F.lower(F.trim("channel")), F.lit(UNKNOWN_CHANNEL)).alias("channel")
    single = touches.where("lead_id is not null and touched_at is not null").select("touch_id", "lead_id", "touched_at", channel).dropDuplicates(["touch_id"])
    earlier = join_per_key(single, qualified, ["lead_id"], "inner").where("touched_at < qualified_at")
    moment = F.struct("touched_at", "touch_id")
    per_channel = earlier.groupBy("lead_id", "channel").agg(F.count("*").alias("touches"), F.min(moment).alias("first"), F.max(moment).alias("last"))
    lead = Window.partitionBy("lead_id")
    credited = per_channel.select(
        "lead_id", "channel",
        (F.col("first") == F.min("first").over(lead)).cast("bigint").alias("first_credit"),
        (F.col("last") == F.max("last").over(lead)).cast("bigint").alias("last_credit"),
        (F.col("touches") / F.sum("touches").over(lead)).alias("shared_credit"),
    )
    credits = ["first_credit", "last_credit", "shared_credit"]
    whole = qualified.join(credited, "lead_id", "left").select(
        F.trunc(F.to_date("qualified_at"), "month").alias("month"), F.coalesce("channel", F.lit(NO_TOUCH)).alias("channel"),
        *[F.coalesce(c, F.lit(1)).alias(c) for c in credits],
    )
    return whole.groupBy("month", "channel").agg(F.count("*").alias("leads"), *[F.sum(c).alias(c) for c in credits])
