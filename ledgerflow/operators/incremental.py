"""Table maintenance: create or widen a table, high-water marks and load journals."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import ts_lit
from ..session import small_frame
from ..sources.sinks import replace_table
from ..sources.tables import read_if_exists

def evolve_schema(df: DataFrame, columns: Sequence[tuple[str, T.DataType, Column | None]]) -> DataFrame:
    """Add each missing ``(name, type, default)`` column, filling existing rows with the
    default (NULL when None); existing columns are never dropped or retyped."""
    present = {c.lower() for c in df.columns}
    additions = {
        name: (default if default is not None else F.lit(None)).cast(dtype)
        for name, dtype, default in columns
        if name.lower() not in present
    }
    return df.withColumns(additions) if additions else df


def ensure_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    defaults: Mapping[str, Column] | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Create the table at ``path`` with ``schema`` if it is absent; add columns of ``schema``
    that an older table lacks, filling old rows with their default. Returns the table."""
    defaults = defaults or {}
    existing = read_if_exists(spark, path)
    if existing is None:
        # Appending no rows creates the table and leaves whatever the folder already holds.
        small_frame(spark, [], schema).write.mode("append").partitionBy(*partition_by).parquet(path)
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    missing = [f for f in schema.fields if f.name.lower() not in {c.lower() for c in existing.columns}]
    if not missing:
        return existing
    widened = evolve_schema(existing, [(f.name, f.dataType, defaults.get(f.name)) for f in missing])
    ordered = widened.select(*[c for c in schema.fieldNames() if c in widened.columns],
                             *[c for c in widened.columns if c not in schema.fieldNames()])
    return replace_table(ordered, path, partition_by)


def high_water_mark(target: DataFrame | None, ts: str, fallback: dt.date) -> dt.date:
    """Day of the newest ``ts`` in ``target``, or ``fallback`` when it has no rows (or does
    not exist). One small aggregate; only the single date reaches the driver."""
    if target is None:
        return fallback
    newest = target.agg(F.max(F.to_date(F.col(ts)))).first()[0]
    return newest if newest is not None else fallback


def new_run_id() -> str:
    return f"{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def record_journal(spark: SparkSession, journal: str, run_id: str, status: str, entries: DataFrame) -> None:
    """Append ``entries`` to the load journal at ``journal`` with the run id and status.

    The journal is written before a load touches its target ('planned') and after it
    finishes ('done'), so an interrupted run can be found and its exact ranges replayed."""
    (
        entries.withColumn("run_id", F.lit(run_id))
        .withColumn("status", F.lit(status))
        .withColumn("recorded_at", ts_lit(dt.datetime.now(dt.UTC).replace(tzinfo=None)))
        .coalesce(1)
        .write.mode("append")
        .parquet(journal)
    )
