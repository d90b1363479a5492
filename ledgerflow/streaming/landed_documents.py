"""Calculation documents landed once, parsed and stored by modification day.

A load reads a window of modification times, which lies inside the JSON text of a document, so over
raw files it must look into every document ever received. Landed documents are parsed when their file
arrives, and a load then reads only the days of its window.

Source files are taken as a stream, whose checkpoint records each file once. A batch adds only texts
that aren't landed yet, so a batch that is repeated after a stop, or a document that comes in several
files, adds nothing twice."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..plans import calculation_inputs as ci
from ..sources.sinks import stage
from ..sources.tables import read_if_exists

DAY = "modified_day"
LANDED = T.StructType(
    [
        T.StructField(ci.KEY, T.StringType()),
        T.StructField("created_date", T.TimestampNTZType()),
        T.StructField("last_modified_date", T.TimestampNTZType()),
        T.StructField("inputs", T.ArrayType(ci.INPUT_ITEM)),
        T.StructField("json_string", T.StringType()),
        T.StructField("text_md5", T.StringType()),
        T.StructField(DAY, T.DateType()),
    ]
)
QUARANTINE = T.StructType([T.StructField(c, T.StringType()) for c in ("json_string", "reject_reason", "text_md5")])


def not_stored(rows: DataFrame, path: str, schema: T.StructType, days: list[dt.date] | None = None) -> DataFrame:
    """Rows whose text isn't in the table at ``path`` yet; only the given days are read there."""
    stored = read_if_exists(rows.sparkSession, path, schema)
    if stored is None:
        return rows
    if days is not None:
        stored = stored.where(F.col(DAY).isin(days))
    return rows.join(stored.select("text_md5"), "text_md5", "left_anti")


def land_batch(raw: DataFrame, landed_path: str, quarantine_path: str) -> None:
    """Add a batch's new documents to the landed table, and rejected ones with their reason to quarantine."""
    parsed = ci.parse_documents(raw.select("json_string").distinct())
    parsed = stage(parsed.select("*", F.md5("json_string").alias("text_md5"), F.to_date("last_modified_date").alias(DAY)), "landing-batch")
    accepted, rejected = parsed.where("reject_reason IS NULL"), parsed.where("reject_reason IS NOT NULL")
    days = [r[0] for r in accepted.select(DAY).distinct().collect()]
    if days:
        fresh = not_stored(accepted, landed_path, LANDED, days).select(*LANDED.fieldNames())
        fresh.hint("rebalance", DAY).write.mode("append").partitionBy(DAY).parquet(landed_path)
    not_stored(rejected, quarantine_path, QUARANTINE).select(*QUARANTINE.fieldNames()).write.mode("append").parquet(quarantine_path)


def start_landing(documents: DataFrame, landed_path: str, quarantine_path: str, checkpoint: str) -> StreamingQuery:
    """Land all files that have arrived since the last run, then stop."""

    def apply(batch: DataFrame, _batch_id: int) -> None:
        land_batch(batch, landed_path, quarantine_path)

    return documents.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply).trigger(availableNow=True).start()


def read_landed(spark: SparkSession, landed_path: str) -> DataFrame:
    return spark.read.schema(LANDED).parquet(landed_path)


def landed_between(spark: SparkSession, landed_path: str, start: dt.date, end: dt.date) -> DataFrame:
    """Landed documents modified in [start, end), from the partitions of those days only."""
    landed = read_landed(spark, landed_path).where((F.col(DAY) >= F.lit(start)) & (F.col(DAY) < F.lit(end)))
    return landed.drop("text_md5", DAY)


def load_landed_inputs(spark: SparkSession, target_path: str, landed_path: str, mode: str, start, end=None, as_of=None) -> DataFrame:
    """One load of the wide calculation table from landed documents instead of raw ones."""
    return ci.load_documents(spark, target_path, lambda lo, hi: landed_between(spark, landed_path, lo, hi), mode, start, end, as_of)
