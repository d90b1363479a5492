"""Game rounds of all tenants appended to the day-partitioned target as they arrive.

Source rows are joined to the (static, broadcast) tenant list, mapped to the target's shape
and appended through Spark's file sink, which records each committed batch in the target's
metadata log: a restart neither loses nor duplicates rows. Rows whose own setup differs from
their tenant's go to a quarantine table by a second query on the same source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans import round_load as rl
from ..sources.schemas import ROUND_TARGET, ROUND_TARGET_COLUMNS


def start_round_streams(
    rounds_stream: DataFrame,
    tenants: Sequence[rl.Tenant],
    target_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the append into ``target_path`` and the quarantine of mismatched rows."""
    spark = rounds_stream.sparkSession
    tagged = rl.tenant_sources(rounds_stream, rl.tenant_frame(spark, tenants)).where(F.col("created_at").isNotNull())
    matches = F.coalesce(F.col("setup") == F.col("tenant_setup"), F.lit(True))
    accepted = rl.to_target_rows(tagged.where(matches)).select(*ROUND_TARGET_COLUMNS)
    rejected = tagged.where(~matches).drop("tenant_setup")

    def sink(df: DataFrame, path: str, name: str, partition: Sequence[str]):
        writer = (
            df.writeStream.format("parquet")
            .option("path", path)
            .option("checkpointLocation", f"{checkpoint}/{name}")
            .partitionBy(*partition)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    return [sink(accepted, target_path, "target", ["date"]), sink(rejected, quarantine_path, "quarantine", [])]


def read_streamed_target(spark, target_path: str) -> DataFrame:
    return spark.read.schema(ROUND_TARGET).parquet(target_path).select(*ROUND_TARGET_COLUMNS)
