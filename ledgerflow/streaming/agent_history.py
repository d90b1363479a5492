"""Agents' newest change per partition and day, maintained while the change log streams in.

Each micro-batch of raw messages is folded into the per-day table: only the days it touches
are read, recomputed from their current rows and the batch (see ``fold_latest``), staged and
written back with a dynamic partition overwrite. Every row keeps the number of the batch that
brought it: a batch replayed after a restart replaces its own rows, while a message delivered
again in a later batch adds a copy, as in the batch job. Messages that arrive days late simply
touch an older day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators.history import latest_per_group
from ..plans import agent_history as ah
from ..session import small_frame
from ..sources.schemas import RAW_SALES_AGENT
from ..sources.sinks import overwrite_partitions, stage
from ..sources.tables import read_if_exists

LATEST_SCHEMA = T.StructType(
    [T.StructField(f.name, T.TimestampNTZType() if f.name == "k_timestamp" else f.dataType) for f in RAW_SALES_AGENT.fields]
    + [T.StructField("date_start", T.DateType())]
)

STORED_SCHEMA = T.StructType([*LATEST_SCHEMA.fields, T.StructField("batch_id", T.LongType())])


def fold_batch(batch_raw: DataFrame, table_path: str, batch_id: int) -> None:
    """Fold batch number ``batch_id`` of raw change-log rows into the per-day table at ``table_path``."""
    spark = batch_raw.sparkSession
    batch = stage(batch_raw.select(*RAW_SALES_AGENT.fieldNames()), "agent-stream-batch")
    days = [r.date_start for r in ah.latest_input(batch).select("date_start").distinct().collect()]
    if not days:
        return
    current = read_if_exists(spark, table_path, STORED_SCHEMA)
    if current is None:
        current = small_frame(spark, [], STORED_SCHEMA)
    earlier = current.where(F.col("date_start").isin(days) & (F.col("batch_id") != batch_id))
    arrived = ah.latest_input(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    newest = latest_per_group(earlier.unionByName(arrived), ah.GROUP_KEY, "k_timestamp")
    new_days = stage(newest.select(*STORED_SCHEMA.fieldNames()), "agent-stream-days")
    overwrite_partitions(new_days, table_path, ["date_start"])


def start_agent_latest_stream(raw_stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start maintaining the per-day table at ``table_path`` from a stream of raw messages."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        fold_batch(batch, table_path, batch_id)

    writer = raw_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_latest_table(spark, table_path: str) -> DataFrame:
    return spark.read.schema(LATEST_SCHEMA).parquet(table_path).select(*LATEST_SCHEMA.fieldNames())
