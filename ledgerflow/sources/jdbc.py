"""Daily shards pulled from an external database over JDBC.

Each day is one table ``<schema>.<table>_<yyyyMMdd>``. A day is read in parallel by splitting
a numeric key column into ranges (one connection per range); days are unioned, so a month is
read by many executors at once instead of row by row through one client. Which days have a table
is asked of the database's catalog, so every error while reading one is a real error.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def existing_tables(spark: SparkSession, url: str, schema: str, properties: Mapping[str, str]) -> set[str]:
    """Names of the tables in ``schema``, in lower case, from the database's information schema."""
    named = schema.replace("'", "''")
    query = f"(SELECT table_name AS name FROM information_schema.tables WHERE lower(table_schema) = lower('{named}')) AS existing"
    return {r[0].lower() for r in spark.read.jdbc(url, query, properties=dict(properties)).collect()}


def read_jdbc_day(
    spark: SparkSession,
    url: str,
    table: str,
    columns: Sequence[str],
    split_column: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: Mapping[str, str],
) -> DataFrame:
    """Read chosen ``columns`` of one table, split into ``partitions`` key ranges."""
    query = f"(SELECT {', '.join(columns)} FROM {table}) AS shard"
    return spark.read.jdbc(
        url, query, column=split_column, lowerBound=lower, upperBound=upper,
        numPartitions=partitions, properties=dict(properties),
    )


def read_jdbc_days(
    spark: SparkSession,
    url: str,
    schema: str,
    table: str,
    days: Sequence[dt.date],
    columns: Sequence[str],
    split_column: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: Mapping[str, str],
    day_col: str = "shard_date",
) -> DataFrame | None:
    """Union of the existing daily shard tables of ``days``, each tagged with its day."""
    existing = existing_tables(spark, url, schema, properties)
    frames = []
    for day in days:
        name = f"{table}_{day:%Y%m%d}"
        if name.lower() in existing:
            df = read_jdbc_day(spark, url, f"{schema}.{name}", columns, split_column, lower, upper, partitions, properties)
            frames.append(df.withColumn(day_col, F.lit(day)))
    if not frames:
        return None
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
