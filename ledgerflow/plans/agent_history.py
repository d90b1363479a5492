"""Sales-agent daily history from the change log landed from a message topic.

A history row is an agent's last change per topic partition and day (ties kept), valid from
its date until the next row's date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import parse_change_time
from ..operators.history import latest_per_group, validity_dates
from ..sources.schemas import AGENT_COLUMNS, RAW_SALES_AGENT
from ..session import small_frame
from ..sources.sinks import overwrite_partitions, stage, write_full_refresh

MESSAGE_KEY = ["kafka_topic", "k_partition", "kafka_offset"]
GROUP_KEY = ["id", "k_partition", "date_start"]
# Total order of history rows after the start date, for the validity dates.
GLOBAL_TIEBREAK = ["id", "k_partition", "kafka_offset", "kafka_topic"]
AGENT_TIEBREAK = ["k_partition", "kafka_offset", "kafka_topic"]
HISTORY_SCHEMA = T.StructType(
    [T.StructField(f.name, T.TimestampNTZType() if f.name == "k_timestamp" else f.dataType) for f in RAW_SALES_AGENT.fields]
    + [T.StructField("date_start", T.DateType()), T.StructField("date_end", T.DateType())]
)
HISTORY_COLUMNS = HISTORY_SCHEMA.fieldNames()
NEXT_DATES = T.StructType([T.StructField("date_start", T.DateType()), T.StructField("__next", T.DateType())])


def parse_agent_log(raw: DataFrame) -> DataFrame:
    """The 24 change-log columns with ``k_timestamp`` parsed (NULL when malformed)."""
    return raw.select(*[parse_change_time(c).alias(c) if c == "k_timestamp" else F.col(c) for c in AGENT_COLUMNS])


def with_start_date(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("date_start", F.to_date("k_timestamp"))


def latest_per_day(raw: DataFrame) -> DataFrame:
    """Each agent's newest change per topic partition and day, ties and copies kept; rows
    with a NULL id, partition or time are dropped. Columns: the 24, then ``date_start``."""
    return latest_per_group(with_start_date(parse_agent_log(raw)), GROUP_KEY, "k_timestamp")


def history_from_latest(latest: DataFrame, per_agent: bool = False) -> DataFrame:
    """Add ``date_end`` to newest-per-day rows, across the whole table or per agent."""
    if per_agent:
        return validity_dates(latest, "date_start", AGENT_TIEBREAK, by=["id"])
    return validity_dates(latest, "date_start", GLOBAL_TIEBREAK)


def agent_history(raw: DataFrame, per_agent: bool = False) -> DataFrame:
    """The 26-column daily history of sales agents.

    The newest-per-day rows are staged once: the validity step reads them twice (for the
    per-date last row and for the join back), and the staged copy spares a second parse of
    the whole change log."""
    return history_from_latest(stage(latest_per_day(raw), "agent-latest"), per_agent)


def fold_latest(current: DataFrame, batch_raw: DataFrame) -> DataFrame:
    """Newest-per-day rows after adding ``batch_raw`` to the log behind ``current``.

    Only groups (agent, partition, day) that the batch touches are recomputed, from their
    current rows and the batch rows. Current rows carrying a message of the batch are replaced
    by the batch's copies, so folding the same batch twice changes nothing.
    """
    batch = latest_input(batch_raw)
    touched = batch.select(*GROUP_KEY).distinct()
    kept_current = current.join(touched, on=GROUP_KEY, how="left_anti")
    contested = current.join(touched, on=GROUP_KEY, how="left_semi").join(
        batch.select(*MESSAGE_KEY).distinct(), on=MESSAGE_KEY, how="left_anti"
    )
    recomputed = latest_per_group(contested.unionByName(batch), GROUP_KEY, "k_timestamp")
    return kept_current.unionByName(recomputed)


def latest_input(raw: DataFrame) -> DataFrame:
    """Parsed change-log rows with a start date and non-NULL group keys and time."""
    parsed = with_start_date(parse_agent_log(raw))
    return parsed.where(
        F.col("id").isNotNull() & F.col("k_partition").isNotNull() & F.col("k_timestamp").isNotNull()
    )


def upsert_history(history: DataFrame, batch_raw: DataFrame) -> DataFrame:
    """Fold a batch of raw changes into a history built by :func:`agent_history`; the result
    equals the history rebuilt from the whole log. Validity dates are recomputed over the
    history rows (far fewer than the log), so rows whose next date moved are updated."""
    latest = stage(fold_latest(history.drop("date_end"), batch_raw), "agent-history-latest")
    return history_from_latest(latest)


def write_history(history: DataFrame, path: str) -> DataFrame:
    """Store a history table partitioned by ``date_start`` and return it as stored."""
    write_full_refresh(history, path, ["date_start"])
    return read_history(history.sparkSession, path)


def read_history(spark, path: str) -> DataFrame:
    return spark.read.schema(HISTORY_SCHEMA).parquet(path).select(*HISTORY_COLUMNS)


def upsert_history_partitions(spark, path: str, batch_raw: DataFrame) -> list:
    """Fold a batch into the stored history at ``path``, rewriting only the days whose rows
    can change: the batch's days, and the day before each day the batch adds (its last row
    now ends on the new day). Returns the rewritten days; rerunning changes nothing."""
    batch = stage(batch_raw.select(*AGENT_COLUMNS), "agent-upsert-batch")
    batch_days = {r[0] for r in latest_input(batch).select("date_start").distinct().collect()}
    if not batch_days:
        return []
    history = read_history(spark, path)
    known = {r[0] for r in history.select("date_start").distinct().collect()}
    days = sorted(known | batch_days)
    previous = {d: p for p, d in zip(days, days[1:])}
    affected = sorted(batch_days | {previous[d] for d in batch_days - known if d in previous})
    successor = dict(zip(days, days[1:]))
    next_dates = small_frame(spark, [(d, successor.get(d)) for d in affected], NEXT_DATES)
    current = history.where(F.col("date_start").isin(affected)).drop("date_end")
    latest = stage(fold_latest(current, batch), "agent-upsert-latest")
    rows = validity_dates(latest, "date_start", GLOBAL_TIEBREAK, next_dates=next_dates)
    overwrite_partitions(stage(rows.select(*HISTORY_COLUMNS), "agent-upsert-rows"), path, ["date_start"])
    return affected


def ingest_changelog(raw: DataFrame) -> DataFrame:
    """One row per message (redelivered copies collapse) with ``reject_reason``:
    'missing_id', else 'bad_timestamp', else NULL for an accepted message."""
    parsed = parse_agent_log(raw).dropDuplicates(MESSAGE_KEY)
    reason = (
        F.when(F.col("id").isNull(), F.lit("missing_id"))
        .when(F.col("k_timestamp").isNull(), F.lit("bad_timestamp"))
        .otherwise(F.lit(None).cast("string"))
    )
    return parsed.withColumn("reject_reason", reason)
