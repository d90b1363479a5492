"""How long leads wait: from opening to first contact, and to the decision."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.medians import exact_medians
from ..operators.relational import join_per_key
from ..sources.sinks import stage

MICROS_PER_HOUR = 3_600_000_000
STEPS = {"contact": ["CONTACTED"], "decision": ["QUALIFIED", "UNQUALIFIED"]}


def lead_waits(events: DataFrame) -> DataFrame:
    """One row per opened lead: ``month``, ``acquisitionId`` and the microseconds from its first opening
    to its first later contact and decision, NULL if there is none.

    The campaign is that of the opening event; of several at that time, the greatest one."""
    timed = events.where("lead_id is not null and kafka_created is not null").select("lead_id", "status", "kafka_created", "acquisitionId")
    opened = timed.where("status = 'OPEN'").groupBy("lead_id").agg(F.min("kafka_created").alias("opened"))
    later = join_per_key(timed, opened, ["lead_id"], "inner").where("kafka_created >= opened")
    campaign = F.max(F.when((F.col("status") == "OPEN") & (F.col("kafka_created") == F.col("opened")), F.col("acquisitionId")))
    wait = F.expr("timestampdiff(MICROSECOND, opened, kafka_created)")
    waits = [F.min(F.when(F.col("status").isin(statuses), wait)).alias(step) for step, statuses in STEPS.items()]
    per_lead = later.groupBy("lead_id", "opened").agg(campaign.alias("acquisitionId"), *waits)
    return per_lead.select(F.trunc(F.to_date("opened"), "month").alias("month"), "acquisitionId", *STEPS)


def response_times(events: DataFrame) -> DataFrame:
    """Leads per month of opening and campaign, how many were contacted and decided, and the exact
    median hours until then."""
    waits = stage(lead_waits(events), "lead-waits")
    keys = ["month", "acquisitionId"]
    counts = waits.groupBy(*keys).agg(F.count("*").alias("leads"), F.count("contact").alias("contacted"), F.count("decision").alias("decided"))
    medians = exact_medians(waits.unpivot(keys, list(STEPS), "step", "wait"), [*keys, "step"], "wait")
    hours = [F.max(F.when(F.col("step") == step, F.col("median") / MICROS_PER_HOUR)).alias(f"median_hours_to_{step}") for step in STEPS]
    wide = medians.groupBy(*[F.col(c).alias(f"of_{c}") for c in keys]).agg(*hours)
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in keys]
    return counts.join(wide, same, "left").drop(*[f"of_{c}" for c in keys])
