"""Monthly extracts of the daily overview fact shards, with business column labels.

A run rebuilds whole months: every row whose shard lies in the month, relabelled. The
extracts are one table partitioned by ``year_month``; dynamic partition overwrite replaces
exactly the months that receive rows, so a month without any shard keeps its old extract.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import refresh_months, yyyymm, yyyymmdd
from ..sources.schemas import FACT_OVERVIEW, FACT_OVERVIEW_LABELS
from ..sources.shards import read_shard_folders
from ..sources.sinks import overwrite_partitions
from ..sources.tables import read_if_exists

EXTRACT_PARTITION = "year_month"


def extract_label(column: str) -> str:
    """Column name of ``column`` in the extract: its business label, spaces as underscores."""
    return FACT_OVERVIEW_LABELS[column].replace(" ", "_")


def extract_schema() -> T.StructType:
    """Schema of the stored extracts: the 28 labelled columns, then ``year_month``."""
    types = {f.name: f.dataType for f in FACT_OVERVIEW.fields}
    return T.StructType(
        [T.StructField(extract_label(c), types[c]) for c in FACT_OVERVIEW_LABELS]
        + [T.StructField(EXTRACT_PARTITION, T.StringType())]
    )


def read_extracts(spark, target: str) -> DataFrame:
    return spark.read.schema(extract_schema()).parquet(target)


def relabel(fact: DataFrame) -> DataFrame:
    """The 28 overview columns renamed to their labels in one projection (so no chain of
    renames can collide under case-insensitive resolution); ``shard_date`` is dropped."""
    return fact.select(*[F.col(c).alias(extract_label(c)) for c in FACT_OVERVIEW_LABELS])


def extract_rows(fact: DataFrame, months: Sequence[tuple[dt.date, dt.date]], day_col: str = "shard_date") -> DataFrame:
    """Relabelled rows of the given months, with ``year_month`` (yyyyMM)."""
    if not months:
        return relabel(fact).withColumn(EXTRACT_PARTITION, F.lit(None).cast("string")).limit(0)
    first, last = min(m[0] for m in months), max(m[1] for m in months)
    in_range = F.col(day_col).between(F.lit(first), F.lit(last))
    in_months = F.lit(False)
    for m_first, m_last in months:
        in_months = in_months | F.col(day_col).between(F.lit(m_first), F.lit(m_last))
    picked = fact.where(in_range & in_months)
    return picked.select(
        *[F.col(c).alias(extract_label(c)) for c in FACT_OVERVIEW_LABELS],
        yyyymm(day_col).alias(EXTRACT_PARTITION),
    )


MANIFEST_FOLDER = "_shards"


def export_months(fact: DataFrame, target: str, months: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """Write one extract per month with rows, replacing those months only, and return the
    rebuilt months as stored.

    The existing shards of the months (days with rows, and their row counts) are listed first
    and written beside the extracts as a manifest, one folder per month, so each extract
    states which days it was built from; days without a shard are simply absent."""
    rows = extract_rows(fact, months)
    if months:
        first, last = min(m[0] for m in months), max(m[1] for m in months)
        manifest = (
            fact.where(F.col("shard_date").between(F.lit(first), F.lit(last)))
            .groupBy("shard_date")
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn(EXTRACT_PARTITION, yyyymm("shard_date"))
        )
        keys = [f"{m[0]:%Y%m}" for m in months]
        manifest = manifest.where(F.col(EXTRACT_PARTITION).isin(keys))
        overwrite_partitions(manifest.coalesce(1), f"{target.rstrip('/')}/{MANIFEST_FOLDER}", [EXTRACT_PARTITION])
    overwrite_partitions(rows, target, [EXTRACT_PARTITION])
    spark = fact.sparkSession
    keys = [f"{m[0]:%Y%m}" for m in months]
    stored = read_if_exists(spark, target, rows.schema)
    if stored is None:  # nothing written yet: no month had a shard
        return rows.limit(0)
    return stored.where(F.col(EXTRACT_PARTITION).isin(keys)).select(*rows.columns)


def monthly_figures(fact: DataFrame, day_col: str = "shard_date") -> DataFrame:
    """Per month with a shard: rows, shard days, local and euro bet totals and rows missing
    the euro amount."""
    return fact.groupBy(yyyymm(day_col).alias("year_month")).agg(
        F.count(F.lit(1)).alias("shard_rows"),
        F.count_distinct(day_col).alias("days"),
        F.sum("bets").alias("bets_local"),
        F.sum("bets_eur").alias("bets_eur"),
        F.count_if(F.col("bets_eur").isNull()).alias("null_eur_rows"),
    )


def extract_figures(extracts: DataFrame) -> DataFrame:
    """The same figures computed from written extracts (shard days are not stored in an
    extract, so ``days`` is omitted)."""
    return extracts.groupBy(EXTRACT_PARTITION).agg(
        F.count(F.lit(1)).alias("shard_rows"),
        F.sum("Bets_Local").alias("bets_local"),
        F.sum("Bets").alias("bets_eur"),
        F.count_if(F.col("Bets").isNull()).alias("null_eur_rows"),
    )


def reconcile_extracts(fact: DataFrame, extracts: DataFrame) -> DataFrame:
    """Check stored monthly extracts against their daily shards: rows, euro and local bet totals
    and rows without a euro amount. Raises if any month differs or is missing on either side, and
    returns the figures of every month."""
    expected = monthly_figures(fact.where(F.col("shard_date").isNotNull()))
    shared = ["year_month", "shard_rows", "bets_local", "bets_eur", "null_eur_rows"]
    stated = expected.select(*shared, F.lit(1).alias("side"))
    stored = extract_figures(extracts).select(*shared, F.lit(-1).alias("side"))
    differing = stated.union(stored).groupBy(*shared).agg(F.sum("side").alias("side")).where("side <> 0").limit(5).collect()
    if differing:
        raise ValueError(f"monthly extracts differ from their shards: {differing}")
    return expected


def site_totals(fact: DataFrame, day_col: str = "shard_date") -> DataFrame:
    """Monthly totals per site and tenant, with rows whose round date is not the shard day."""
    late = F.col("rounds_date_id") != yyyymmdd(day_col).cast("bigint")
    return fact.groupBy(yyyymm(day_col).alias("year_month"), "site_id", "setup").agg(
        F.sum("played_sessions").alias("played_sessions"),
        F.sum("rounds").alias("rounds"),
        F.sum("ggr_eur").alias("ggr_eur"),
        F.count_if(late).alias("late"),
    )


def export_shard_folders(
    spark,
    root: str,
    table: str,
    target: str,
    mode: str,
    start=None,
    end=None,
    as_of=None,
) -> DataFrame | None:
    """The export run over daily shards stored as folders ``<root>/<table>_<yyyyMMdd>``.

    Only existing shards of the refreshed months are read (one glob per month; a missing day
    matches nothing, any other read error propagates), tagged with their day from the folder
    name, and exported as :func:`export_months` does. Returns the rebuilt months, or None if
    no month has a shard (then no extract is touched)."""
    months = refresh_months(mode, start, end, as_of)
    shards = read_shard_folders(spark, root, table, months, FACT_OVERVIEW)
    if shards is None:
        return None
    return export_months(shards.select(*FACT_OVERVIEW.fieldNames()), target, months)
