"""Sales agents recorded under several ids: groups of agents that share an identifying value.

Two agents are linked if they ever had the same tax id, licence, e-mail address or phone number, and
links chain without limit. A value shared by many agents links each of them to the smallest id that
has it, a star instead of all pairs, so a common value costs one link per agent. Groups are the
connected components of these links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..operators.relational import join_per_key
from .agent_history import parse_agent_log

IDENTIFYING = ["taxId", "licenseNum", "email", "mobileNum", "landlineNum"]
# The fields of a master record, besides its group.
MASTER_FIELDS = [
    "name", "email", "mobileNum", "landlineNum", "taxId", "licenseNum", "street", "number", "post_Code",
    "city", "area", "country", "status",
]


def shared_value_links(log: DataFrame) -> DataFrame:
    """``id, smallest``: agents that have a value in common with a smaller id, per value.

    Values are compared in lower case without outer spaces, within one column; null and empty ones
    link nothing."""
    values = log.where(F.col("id").isNotNull()).select("id", *[F.lower(F.trim(c)).alias(c) for c in IDENTIFYING])
    held = values.unpivot(["id"], IDENTIFYING, "field", "value").where("value <> ''").distinct()
    shared = held.groupBy("field", "value").agg(F.min("id").alias("smallest"), F.max("id").alias("largest")).where("smallest < largest")
    return join_per_key(held, shared.drop("largest"), ["field", "value"], "inner").where("id > smallest").select("id", "smallest").distinct()


def identity_groups(log: DataFrame) -> DataFrame:
    """``id, group_id, agents`` of every agent: the smallest id of its group and how many ids that has."""
    linked = connected_components(shared_value_links(log), "id", "smallest")
    ids = log.where(F.col("id").isNotNull()).select("id").distinct()
    grouped = ids.join(linked, "id", "left").select("id", F.coalesce("component", "id").alias("group_id"))
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("agents"))
    return join_per_key(grouped, sizes, ["group_id"]).select("id", "group_id", "agents")


def master_records(log: DataFrame, groups: DataFrame) -> DataFrame:
    """One record per identity group with the newest known value of every field.

    A value is known if it isn't null, empty or only spaces. Rows without a readable time come last;
    equal times go to the greatest partition, offset and topic. Values stay as stored, and each field
    is chosen by itself."""
    rows = join_per_key(parse_agent_log(log).where(F.col("id").isNotNull()), groups, ["id"], "inner")
    order = F.struct("k_timestamp", "k_partition", "kafka_offset", "kafka_topic")
    newest = [F.max_by(c, F.when(F.trim(c) != "", order)).alias(c) for c in MASTER_FIELDS]
    return rows.groupBy("group_id").agg(F.first("agents").alias("agents"), F.max("k_timestamp").alias("last_change"), *newest)
