"""Repair of the round target: find the tenants and days that differ from the source and reload only those.

The automatic load looks back a few days, so rows that arrive later, or are corrected later, never
reach the target. Here every tenant's day is compared as a bag of rows: both sides are reduced to a
row count and two sums of row hashes, which depend on repeats but not on order. So the whole history
is compared in one pass with one small aggregation, and only differing days are read again."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import ts_lit
from ..functions.dates import END_OF_DAY
from ..operators.incremental import new_run_id, record_journal
from ..session import run_folder
from ..sources.schemas import ROUND_TARGET_COLUMNS
from ..sources.sinks import discard_copy
from . import round_load as rl

COMPARED = [c for c in ROUND_TARGET_COLUMNS if c != "valid"]


def source_days(rounds: DataFrame, tenants: Sequence[rl.Tenant]) -> DataFrame:
    """The tenants' source rows in the target's shape, with their tenant's number where they have none.

    Rows without a time belong to no day and are left out. ``__foreign`` marks rows of another tenant."""
    sources = rl.tenant_sources(rounds, rl.tenant_frame(rounds.sparkSession, tenants)).where(F.col("created_at").isNotNull())
    foreign = F.coalesce(F.col("setup") != F.col("tenant_setup"), F.lit(False))
    marked = sources.withColumn("__foreign", foreign).withColumn("setup", F.coalesce("setup", "tenant_setup"))
    return rl.to_target_rows(marked, extra=["__foreign"])


def target_days(target: DataFrame, tenants: Sequence[rl.Tenant]) -> DataFrame:
    """The tenants' target rows that lie in a day."""
    return target.where(F.col("setup").isin([t.setup for t in tenants]) & F.col("date").isNotNull())


def row_hash(seed: int) -> Column:
    """A hash of the compared columns. Hashing skips NULLs, so which columns are NULL is hashed too."""
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in COMPARED])
    return F.xxhash64(F.lit(seed), nulls, *COMPARED).cast("decimal(20,0)")


def differing_days(target: DataFrame, rounds: DataFrame, tenants: Sequence[rl.Tenant]) -> list[tuple[int, dt.date]]:
    """Tenant numbers and days whose source and target rows differ, in order.

    Raises if a source row carries another tenant's number. The result is bounded by tenants x days."""
    source = source_days(rounds, tenants).select(*COMPARED, "__foreign", F.lit(1).alias("sign"))
    loaded = target_days(target, tenants).select(*COMPARED, F.lit(False).alias("__foreign"), F.lit(-1).alias("sign"))
    balances = [F.sum("sign").alias("rows"), *[F.sum(row_hash(seed) * F.col("sign")).alias(f"hash_{seed}") for seed in (1, 2)]]
    days = source.unionByName(loaded).groupBy("setup", "date").agg(*balances, F.count_if("__foreign").alias("foreign"))
    found = days.where("foreign > 0 or rows <> 0 or hash_1 <> 0 or hash_2 <> 0").orderBy("setup", "date").collect()
    foreign = [r for r in found if r.foreign]
    if foreign:
        raise rl.SetupMismatch("source rows whose setup differs from their tenant's: " + ", ".join(f"setup {r.setup} on {r.date}" for r in foreign[:5]))
    return [(r.setup, r.date) for r in found]


def repair_rounds(spark: SparkSession, target_path: str, rounds: DataFrame, tenants: Sequence[rl.Tenant]) -> list[tuple[int, dt.date]]:
    """Make every tenant's days in the target equal its source; returns the tenants and days reloaded.

    Differing days take the source's rows as valid ones. Days that agree keep their rows, and so do
    other tenants and rows without a tenant or day. Only day partitions holding a difference are
    rewritten, from a staged copy; a day left without rows is removed. The journal lists the reloaded
    days. A repair that stops before its copy is complete changed nothing, and one that stops later is
    finished from its copy by the next load or repair."""
    rl.ensure_round_target(spark, target_path)
    rl.resume_loads(spark, target_path, rounds)
    target = rl.read_target(spark, target_path)
    differing = differing_days(target, rounds, tenants)
    if not differing:
        return []
    schemas = {t.setup: t.schema for t in tenants}
    plan = [
        (f"_{day:%Y%m%d}", day, day + dt.timedelta(days=1), schemas[setup], setup, dt.datetime.combine(day, dt.time()), dt.datetime.combine(day, dt.time()) + END_OF_DAY)
        for setup, day in differing
    ]
    entries = rl.plan_frame(spark, plan)
    reloaded = F.broadcast(entries.select("setup", F.col("partition_start").alias("date")))
    days = sorted({day for _, day in differing})
    kept = target.where(F.col("date").isin(days)).join(reloaded, ["setup", "date"], "left_anti")
    first, last = dt.datetime.combine(days[0], dt.time()), dt.datetime.combine(days[-1], dt.time()) + dt.timedelta(days=1)
    source = source_days(rounds.where((F.col("created_at") >= ts_lit(first)) & (F.col("created_at") < ts_lit(last))), tenants)
    staged_path = f"{run_folder(spark, 'round-repair')}/days"
    kept.select(*ROUND_TARGET_COLUMNS).unionByName(source.join(reloaded, ["setup", "date"], "left_semi").select(*ROUND_TARGET_COLUMNS)).write.parquet(staged_path)
    # 'staged' comes first: a run is only resumed once it is 'planned', and then from its copy.
    journal, run_id = rl.journal_path(target_path), new_run_id()
    entries = entries.withColumn("staged_path", F.lit(staged_path))
    record_journal(spark, journal, run_id, "staged", entries)
    record_journal(spark, journal, run_id, "planned", entries)
    rl.publish_staged(spark, target_path, staged_path, plan)
    record_journal(spark, journal, run_id, "done", entries)
    discard_copy(spark, staged_path)
    return differing
