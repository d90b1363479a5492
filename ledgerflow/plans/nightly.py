"""A night's run of several jobs that each keep one table, with what each of them changed."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import small_frame
from ..sources.sinks import stage, temporary_copies, write_full_refresh

log = logging.getLogger(__name__)

COUNTS = ["rows_before", "rows_after", "added", "removed"]
RUN_LOG = T.StructType(
    [T.StructField("job", T.StringType()), T.StructField("state", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in COUNTS]
    + [T.StructField("error", T.StringType())]
)


@dataclass(frozen=True)
class TableJob:
    """A job and its table: ``read`` gives the rows to compare, or None while there is no table, and
    ``run`` brings the table up to date. A run that raises must leave the table as it was."""

    name: str
    read: Callable[[], DataFrame | None]
    run: Callable[[], object]


def row_counts(spark: SparkSession, table: DataFrame | None) -> DataFrame:
    """How often each row occurs, by a digest of fixed size instead of the row itself."""
    if table is None:
        return small_frame(spark, [], T.StructType([T.StructField("digest", T.StringType()), T.StructField("n", T.LongType())]))
    row = F.to_json(F.struct(*sorted(table.columns)), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"})
    return table.groupBy(F.sha2(row, 256).alias("digest")).agg(F.count("*").alias("n"))


def changes(before: DataFrame, after: DataFrame) -> tuple[int, ...]:
    """Rows before and after, and rows that only one side holds, each repeat counted."""
    sides = before.select("digest", F.col("n").alias("old"), F.lit(0).alias("new")).union(after.select("digest", F.lit(0), "n"))
    rows = sides.groupBy("digest").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    total = rows.agg(F.sum("old"), F.sum("new"), F.sum(F.greatest(F.expr("new - old"), F.lit(0))), F.sum(F.greatest(F.expr("old - new"), F.lit(0)))).first()
    return tuple(n or 0 for n in total)


def run_job(spark: SparkSession, job: TableJob) -> tuple:
    """Run one job and return its row of the run log. An error is recorded, not raised."""
    with temporary_copies(spark):
        before = stage(row_counts(spark, job.read()), "rows-before")
        error = None
        try:
            job.run()
        except Exception as raised:
            log.exception("job %s failed", job.name)
            error = f"{type(raised).__name__}: {raised}"
        return job.name, "failed" if error else "done", *changes(before, row_counts(spark, job.read())), error


def run_jobs(spark: SparkSession, jobs: Sequence[TableJob], log_path: str) -> DataFrame:
    """Run all jobs in turn, whether or not earlier ones fail, and return the run log as stored: per job
    its state, rows before and after, rows added and removed, and the error if it failed."""
    return write_full_refresh(small_frame(spark, [run_job(spark, job) for job in jobs], RUN_LOG), log_path)
