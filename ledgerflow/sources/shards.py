"""Daily shards: tables split into one part per day, named ``<table>_<yyyyMMdd>``.

Shards can arrive stacked in one table with a ``shard_date`` column, or as one folder per day.
Either way a missing day is skipped, not an error.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import days_between, yyyymmdd
from ..session import small_frame
from .tables import check_stored_schema


def shard_inventory(stacked: DataFrame, table: str, start: dt.date, end: dt.date, day_col: str = "shard_date") -> DataFrame:
    """One row per day of [start, end]: ``shard_name``, whether the shard exists and its rows.

    The per-day counts are one aggregation over the range (pushed down to the scan); the day
    list is built on the driver from the two dates, so it is bounded by the range."""
    spark = stacked.sparkSession
    days = small_frame(spark, [(d,) for d in days_between(start, end)], T.StructType([T.StructField("day", T.DateType())]))
    counts = (
        stacked.where(F.col(day_col).between(F.lit(start), F.lit(end)))
        .groupBy(F.col(day_col).alias("day"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return (
        days.join(F.broadcast(counts), "day", "left")
        .select(
            "day",
            F.concat(F.lit(f"{table}_"), yyyymmdd("day")).alias("shard_name"),
            F.col("rows").isNotNull().alias("present"),
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        )
    )


def read_shard_folders(
    spark: SparkSession,
    root: str,
    table: str,
    months: Sequence[tuple[dt.date, dt.date]],
    schema: T.StructType,
    day_col: str = "shard_date",
) -> DataFrame | None:
    """Read every existing ``<root>/<table>_<yyyyMMdd>`` shard of the given months.

    A day without a shard is skipped. A shard that lacks a column, or stores one with another type,
    raises: read with the declared schema, it would silently give NULLs. That check reads one file
    footer per day. The shard's day is taken from its folder name. Returns None when no month has a
    shard."""
    frames = []
    data_schema = T.StructType([f for f in schema.fields if f.name != day_col])
    for first, last in months:
        present = []
        for day in days_between(first, last):
            path = f"{root.rstrip('/')}/{table}_{day:%Y%m%d}"
            try:
                check_stored_schema(spark, path, data_schema)
            except AnalysisException as err:
                if "PATH_NOT_FOUND" in str(err.getCondition() or err):
                    continue
                raise
            present.append(path)
        if present:
            suffix = F.regexp_extract(F.col("_metadata.file_path"), rf"{table}_(\d{{8}})/", 1)
            frames.append(spark.read.schema(data_schema).parquet(*present).withColumn(day_col, F.to_date(suffix, "yyyyMMdd")))
    if not frames:
        return None
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
