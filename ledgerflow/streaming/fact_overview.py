"""Monthly overview extracts maintained while daily shards arrive as files.

Each shard's rows are relabelled and appended to their month's extract through the file sink;
only months that receive rows get new files, a late shard lands in its own month, and the
sink's metadata log makes a restart neither lose nor repeat a shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.dates import yyyymm
from ..plans import fact_export as fx
from ..sources.schemas import FACT_OVERVIEW_LABELS


def extract_stream_rows(shards: DataFrame, day_col: str = "shard_date") -> DataFrame:
    return shards.select(
        *[F.col(c).alias(fx.extract_label(c)) for c in FACT_OVERVIEW_LABELS],
        yyyymm(day_col).alias(fx.EXTRACT_PARTITION),
    )


def start_extract_stream(shards: DataFrame, target_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = (
        extract_stream_rows(shards)
        .writeStream.format("parquet")
        .option("path", target_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy(fx.EXTRACT_PARTITION)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
