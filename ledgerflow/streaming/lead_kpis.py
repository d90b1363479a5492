"""The lead KPI table kept current while lead events arrive as a stream.

Events are joined to the static person table and fanned out to their (period, KPI) pairs as
in the batch job; a stateful aggregation keeps each group's count. In update mode every
micro-batch emits the new absolute count of the groups it changed, and those rows are
upserted into the KPI table partition by partition, so a replayed batch rewrites the same
values. Late events (any time) still land in their own period: there is no watermark, and the
state holds one count per KPI row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ..plans import lead_kpis as kpi
from ..sources.sinks import upsert_partitions

KPI_KEY = ["kpiName", "aggregationLevel", "periodType", "date", *kpi.LEAD_DIMENSIONS]


def start_lead_kpis_stream(
    events: DataFrame,
    persons: DataFrame,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from ``events`` (a streaming DataFrame of lead events) into the KPI
    table at ``table_path``, partitioned by period type and date."""
    rows = kpi.lead_kpis(events, persons)
    schema = kpi.kpi_table_schema()

    def upsert(batch: DataFrame, _batch_id: int) -> None:
        upsert_partitions(batch, table_path, KPI_KEY, ["periodType", "date"], schema)

    writer = rows.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(upsert)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_kpi_table(spark, table_path: str) -> DataFrame:
    return kpi.read_kpi_table(spark, table_path)
