"""Writers: full refresh, partition replacement and table replacement.

Parquet has no in-place update. A job that rewrites data it also reads first materialises the
new contents in a staging folder, then overwrites the target from that copy; a failure during
the overwrite can be repaired by repeating it from the staged copy.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder, small_frame
from .tables import read_if_exists


def write_full_refresh(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the whole table at ``path`` with ``df`` (which must not read ``path``) and
    return the table as stored."""
    writer = (df.hint("rebalance", *partition_by) if partition_by else df).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


# Folders that ``stage`` has filled inside ``temporary_copies``.
_COPIES: ContextVar[list[str] | None] = ContextVar("copies", default=None)


@contextmanager
def temporary_copies(spark: SparkSession) -> Iterator[None]:
    """Empty the copies that ``stage`` makes inside this block when it ends.

    For jobs whose result is a stored table of its own: nothing that reads a copy may leave the block."""
    copies: list[str] = []
    token = _COPIES.set(copies)
    try:
        yield
    finally:
        _COPIES.reset(token)
        for path in copies:
            discard_copy(spark, path)


def discard_copy(spark: SparkSession, path: str) -> None:
    """Remove the data files of a staged copy made by this run; its empty folder stays."""
    spark.range(0).selectExpr("id", "id AS part").write.mode("overwrite").partitionBy("part").parquet(path)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read it back.

    Used where an intermediate is read more than once, or where the lineage reads a table
    that is about to be overwritten."""
    spark = df.sparkSession
    path = run_folder(spark, name)
    if (copies := _COPIES.get()) is not None:
        copies.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the table at ``path`` with ``df``, which may read ``path`` itself.

    The new contents are staged first, so the overwrite never reads the files it deletes."""
    staged = stage(df, "replace-table")
    return write_full_refresh(staged, path, partition_by)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace exactly the partitions of ``path`` that receive rows from ``df``; every other
    partition is left as it is. Rows are brought together by partition first: a small partition
    becomes one file, a large one is split over several tasks."""
    (
        df.hint("rebalance", *partition_by).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace the whole partitioned table at ``path`` with ``df``, keeping the old rows until all new
    ones are written.

    A full overwrite deletes the old files first, so a failed write would lose them. Here new files only
    take their partitions' places once all are complete, and partitions that ended are emptied last."""
    spark = df.sparkSession
    staged = stage(df, "replace-partitions")
    stored = read_if_exists(spark, path, df.schema)
    overwrite_partitions(staged, path, partition_by)
    if stored is None:
        return
    present = read_if_exists(spark, path, df.schema).select(*partition_by).distinct()
    *outer, last = partition_by
    for row in present.exceptAll(staged.select(*partition_by).distinct()).collect():
        folder = "/".join([path.rstrip("/"), *[f"{c}={row[c]}" for c in outer]])
        empty_partitions(spark, df.schema, folder, last, [row[last]])


def empty_partitions(spark: SparkSession, df_schema, path: str, column: str, values: Sequence[str]) -> None:
    """Overwrite the partitions ``column=value`` of ``path`` with nothing, so they are no longer listed.

    Dynamic partition overwrite cannot empty a partition (it only touches partitions that
    receive rows), so each one is overwritten directly. Writing no rows partitioned by some column
    leaves no data file behind, and a partition without files doesn't exist for Spark. None stands
    for the partition of missing values."""
    data_schema = type(df_schema)([f for f in df_schema.fields if f.name != column])
    empty = small_frame(spark, [], data_schema)
    for value in values:
        name = "__HIVE_DEFAULT_PARTITION__" if value is None else value
        empty.write.mode("overwrite").partitionBy(data_schema[0].name).parquet(f"{path.rstrip('/')}/{column}={name}")


def upsert_partitions(
    updates: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_by: Sequence[str],
    schema,
) -> None:
    """Upsert ``updates`` into the partitioned table at ``path`` by ``keys`` (NULLs equal).

    Only partitions that receive updates are read and rewritten: their current rows minus the
    updated keys, plus the updates, are staged and then overwrite those partitions. Applying
    the same updates twice gives the same table."""
    spark = updates.sparkSession
    staged_updates = stage(updates.select(*schema.fieldNames()), "upsert-updates")
    existing = read_if_exists(spark, path, schema)
    if existing is None:
        new_rows = staged_updates
    else:
        # The touched partitions as literals, so the scan lists and reads only those.
        touched = staged_updates.select(*partition_by).distinct().collect()
        matches = [[existing[c].eqNullSafe(F.lit(row[c]).cast(schema[c].dataType)) for c in partition_by] for row in touched]
        current = existing.where(reduce(or_, (reduce(and_, m) for m in matches), F.lit(False)))
        key_match = [current[c].eqNullSafe(staged_updates[c]) for c in keys]
        new_rows = current.join(staged_updates, key_match, "left_anti").unionByName(staged_updates)
    overwrite_partitions(stage(new_rows, "upsert-partitions"), path, partition_by)
