"""Multi-tenant incremental load of game rounds into a day-partitioned target.

Every tenant keeps the same ``round`` table in its own schema. A load builds a small plan, one
row per tenant and day with that tenant's time range, then replaces, for each planned day, the
target rows of that tenant inside the range by the tenant's source rows inside the range.

* Automatic mode reloads the last three days up to ``as_of``, from each tenant's high-water
  mark minus a five-minute overlap (rows can arrive a little late).
* Explicit mode reloads the days from ``start`` to ``end`` over the whole of each day.

The plan is bounded (tenants x days) and is the only thing collected to the driver. The data
work is two scans pruned to the planned days and ranges, one broadcast semi/anti join with the
plan, a staged copy of the new day contents, and a dynamic overwrite of exactly those days.
The plan is journalled before the target is touched. An interrupted load is finished from its
staged copy before any later load plans its own ranges, so it can't undo newer rows.

Source rows without a setup are copied as they are. No tenant's range replaces them, so every
reload of their day adds them again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import ts_lit
from ..functions.dates import END_OF_DAY, as_date, days_between
from ..operators.incremental import ensure_table, new_run_id, read_if_exists, record_journal
from ..session import run_folder, small_frame
from ..sources.schemas import ROUND_LOAD_PLAN, ROUND_TARGET, ROUND_TARGET_COLUMNS
from ..sources.sinks import discard_copy, empty_partitions, overwrite_partitions

# Overlap re-read before a tenant's newest loaded row in automatic mode.
AUTO_OVERLAP = dt.timedelta(minutes=5)
# Days reloaded in automatic mode: as_of and the two days before it.
AUTO_RELOAD_DAYS = 3
# Days after as_of that a target keeps ready as (empty) partitions; they count as candidate days.
DAYS_AHEAD = 3
TENANTS = T.StructType([T.StructField("setup_list", T.StringType()), T.StructField("tenant_setup", T.ShortType())])


@dataclass(frozen=True)
class Tenant:
    schema: str
    setup: int


class SetupMismatch(ValueError):
    """Source rows belong to another tenant than the one they are loaded for."""


def tenants_from_registry(setups: DataFrame) -> list[Tenant]:
    """Active tenants of the registry, schema names trimmed. Raises on a tenant listed twice."""
    rows = setups.where(F.col("is_active")).select(F.trim("schema_name").alias("s"), "setup").collect()
    return _checked([Tenant(r.s, int(r.setup)) for r in rows])


def tenants_from_lists(schema_list: str, setup_list: str) -> list[Tenant]:
    """Tenants from comma-separated schema and setup lists, paired by position after trimming.
    Raises on lists of unequal length and on a repeated tenant."""
    schemas = [s.strip() for s in schema_list.split(",")]
    setups = [s.strip() for s in setup_list.split(",")]
    if len(schemas) != len(setups):
        raise ValueError(f"{len(schemas)} tenant schemas but {len(setups)} setups")
    return _checked([Tenant(s, int(n)) for s, n in zip(schemas, setups)])


def _checked(tenants: list[Tenant]) -> list[Tenant]:
    for attr in ("schema", "setup"):
        values = [getattr(t, attr) for t in tenants]
        repeated = sorted({v for v in values if values.count(v) > 1}, key=str)
        if repeated:
            raise ValueError(f"tenant {attr} listed more than once: {repeated}")
    return tenants


def tenant_frame(spark: SparkSession, tenants: Sequence[Tenant]) -> DataFrame:
    return small_frame(spark, [(t.schema, t.setup) for t in tenants], TENANTS)


def tenant_sources(rounds: DataFrame, tenants: DataFrame) -> DataFrame:
    """Source rows of the given tenants: the stacked ``round`` tables whose trimmed schema
    is a tenant's, tagged with the tenant (``setup_list``, ``tenant_setup``)."""
    return rounds.withColumn("setup_list", F.trim("tenant_schema")).join(F.broadcast(tenants), "setup_list", "inner")


def reload_days(
    spark: SparkSession,
    target: DataFrame | None,
    mode: str,
    start: dt.date,
    end: dt.date | None,
    as_of: dt.date,
) -> list[dt.date]:
    """Days a run reloads: candidates (the target's days plus every day from ``start`` to
    ``as_of`` + 3) inside the run's window, [as_of - 2, as_of] or [start, end]."""
    if mode == "a":
        lo, hi = as_of - dt.timedelta(days=AUTO_RELOAD_DAYS - 1), as_of
    else:
        lo, hi = start, end
    days = set(days_between(max(lo, start), min(hi, as_of + dt.timedelta(days=DAYS_AHEAD))))
    if target is not None:
        outside_spine = [d for d in days_between(lo, hi) if d not in days]
        if outside_spine:
            present = target.where(F.col("date").isin(outside_spine)).select("date").distinct().collect()
            days |= {r.date for r in present}
    return sorted(days)


def load_plan(
    spark: SparkSession,
    target: DataFrame | None,
    tenants: Sequence[Tenant],
    mode: str,
    start,
    end=None,
    as_of=None,
) -> list[tuple]:
    """The load plan rows (see ``ROUND_LOAD_PLAN``): one per tenant and day to reload."""
    start = as_date(start)
    end = as_date(end) if end is not None else None
    as_of = as_date(as_of) if as_of is not None else dt.date.today()
    days = reload_days(spark, target, mode, start, end, as_of)
    if not days or not tenants:
        return []
    plan = []
    if mode == "a":
        newest = {}
        if target is not None:
            setups = [t.setup for t in tenants]
            rows = (
                target.where(F.col("date").isin(days) & F.col("setup").isin(setups))
                .groupBy("setup", "date")
                .agg(F.max("created_at").alias("newest"))
                .collect()
            )
            newest = {(int(r.setup), r.date): r.newest for r in rows if r.newest is not None}
        fallback = dt.datetime.combine(start, dt.time())
        range_end = dt.datetime.combine(as_of, dt.time()) + END_OF_DAY
        for t in tenants:
            lows = [newest[(t.setup, d)] - AUTO_OVERLAP if (t.setup, d) in newest else fallback for d in days]
            low = max(lows)
            plan += [_plan_row(t, d, low, range_end) for d in days if d >= low.date()]
    else:
        low = dt.datetime.combine(start, dt.time())
        high = dt.datetime.combine(end, dt.time()) + END_OF_DAY
        plan = [_plan_row(t, d, low, high) for t in tenants for d in days]
    return plan


def _plan_row(t: Tenant, day: dt.date, low: dt.datetime, high: dt.datetime) -> tuple:
    return (f"_{day:%Y%m%d}", day, day + dt.timedelta(days=1), t.schema, t.setup, low, high)


def plan_frame(spark: SparkSession, plan: Sequence[tuple]) -> DataFrame:
    return small_frame(spark, list(plan), ROUND_LOAD_PLAN)


def to_target_rows(sources: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Source rounds in the target's shape: ``total_bet`` -> ``total_credit``, ``win`` ->
    ``debit``, ``date`` = day of ``created_at``, ``valid`` = true."""
    return sources.select(
        "id", "type", "bonus", "round", F.col("total_bet").alias("total_credit"), "lines",
        F.col("win").alias("debit"), "session_id", "created_at", "setup",
        F.to_date("created_at").alias("date"), F.lit(True).alias("valid"), *extra,
    )


def new_day_contents(target: DataFrame, sources: DataFrame, plan: DataFrame, plan_rows: Sequence[tuple]) -> DataFrame:
    """New contents of every planned day: the target rows outside their tenant's range, plus
    the tenant's source rows inside it (repeats kept). ``__setup_mismatch`` flags added rows
    whose own setup differs from their tenant's."""
    days = sorted({r[1] for r in plan_rows})
    low = min(r[5] for r in plan_rows)
    high = max(r[6] for r in plan_rows)
    p = F.broadcast(plan.alias("p"))
    current = target.where(F.col("date").isin(days)).alias("t")
    replaced = (
        (F.col("t.setup") == F.col("p.setup"))
        & (F.col("t.date") == F.col("p.partition_start"))
        & F.col("t.created_at").between(F.col("p.start_created_at"), F.col("p.end_created_at"))
    )
    kept = current.join(p, replaced, "left_anti").select(*ROUND_TARGET_COLUMNS).withColumn(
        "__setup_mismatch", F.lit(False)
    )
    src = sources.where(F.col("created_at").between(ts_lit(low), ts_lit(high))).alias("s")
    loaded = (
        (F.col("s.setup_list") == F.col("p.setup_list"))
        & (F.to_date("s.created_at") == F.col("p.partition_start"))
        & F.col("s.created_at").between(F.col("p.start_created_at"), F.col("p.end_created_at"))
    )
    added = src.join(p, loaded, "left_semi")
    mismatch = F.coalesce(F.col("setup") != F.col("tenant_setup"), F.lit(False))
    added = to_target_rows(added.withColumn("__setup_mismatch", mismatch), extra=["__setup_mismatch"])
    return kept.unionByName(added)


def stage_plan(
    spark: SparkSession,
    target_path: str,
    sources: DataFrame,
    plan_rows: Sequence[tuple],
    staged_path: str,
    target: DataFrame | None = None,
) -> None:
    """Write the new contents of every planned day to ``staged_path``; the target is not
    touched. Raises if an added row's setup differs from its tenant's (counted while the
    staged copy is written, so the check costs no extra pass). ``target`` may pass the
    target as already read, to save listing its partitions again."""
    target = target if target is not None else read_target(spark, target_path)
    contents = new_day_contents(target, sources, plan_frame(spark, plan_rows), plan_rows)
    checks = Observation()
    contents.observe(checks, F.count_if(F.col("__setup_mismatch")).alias("mismatches")).write.parquet(staged_path)
    if checks.get["mismatches"]:
        bad = spark.read.parquet(staged_path).where(F.col("__setup_mismatch")).limit(5).collect()
        raise SetupMismatch(
            f"{checks.get['mismatches']} source rows whose setup differs from their tenant's, e.g. "
            + ", ".join(f"setup {r.setup} on {r.date}" for r in bad)
        )


def publish_staged(spark: SparkSession, target_path: str, staged_path: str, plan_rows: Sequence[tuple]) -> None:
    """Overwrite exactly the planned days of the target from the staged copy; planned days
    that end up without rows are emptied. Repeating it gives the same target."""
    staged = spark.read.parquet(staged_path).select(*ROUND_TARGET_COLUMNS)
    overwrite_partitions(staged, target_path, ["date"])
    planned = {r[1] for r in plan_rows}
    filled = {r.date for r in staged.select("date").distinct().collect()}
    empty_partitions(spark, ROUND_TARGET, target_path, "date", [d.isoformat() for d in sorted(planned - filled)])


def load_rounds(
    spark: SparkSession,
    target_path: str,
    rounds: DataFrame,
    tenants: Sequence[Tenant],
    mode: str,
    start,
    end=None,
    as_of=None,
) -> list[tuple]:
    """Run one load of ``tenants`` into the target at ``target_path`` and return its plan.

    ``rounds`` are the stacked tenant source tables (with ``tenant_schema``). The target is
    created if absent and widened with ``valid`` if it predates that column. Loads that were
    interrupted earlier are finished first."""
    ensure_round_target(spark, target_path)
    resume_loads(spark, target_path, rounds)
    target = read_target(spark, target_path)
    plan = load_plan(spark, target, tenants, mode, start, end, as_of)
    run_plan(spark, target_path, rounds, tenants, plan, target)
    return plan


def journal_path(target_path: str) -> str:
    """The load journal lies beside the target, so rewriting the target leaves it alone."""
    return f"{target_path.rstrip('/')}_load_journal"


def run_plan(
    spark: SparkSession,
    target_path: str,
    rounds: DataFrame,
    tenants: Sequence[Tenant],
    plan: Sequence[tuple],
    target: DataFrame | None = None,
) -> None:
    """Load ``plan`` crash-consistently.

    The journal records the plan and its staging folder ('planned'), then that the new day
    contents are staged ('staged'), then that the target was overwritten ('done'). A run
    stopped before 'staged' left the target untouched; one stopped after it is finished from
    its staged copy (see :func:`resume_loads`). A plan whose source rows are refused ends as
    'failed' and isn't tried again."""
    if not plan:
        return
    journal = journal_path(target_path)
    run_id = new_run_id()
    staged_path = f"{run_folder(spark, 'round-load')}/days"
    entries = plan_frame(spark, plan).withColumn("staged_path", F.lit(staged_path))
    record_journal(spark, journal, run_id, "planned", entries)
    stage_or_fail(spark, target_path, rounds, tenants, plan, staged_path, run_id, target)
    record_journal(spark, journal, run_id, "staged", entries)
    publish_staged(spark, target_path, staged_path, plan)
    record_journal(spark, journal, run_id, "done", entries)
    discard_copy(spark, staged_path)


def stage_or_fail(
    spark: SparkSession,
    target_path: str,
    rounds: DataFrame,
    tenants: Sequence[Tenant],
    plan: Sequence[tuple],
    staged_path: str,
    run_id: str,
    target: DataFrame | None = None,
) -> None:
    """Stage a plan; if its source rows are refused, record the run as 'failed' and raise."""
    try:
        stage_plan(spark, target_path, tenant_sources(rounds, tenant_frame(spark, tenants)), plan, staged_path, target)
    except SetupMismatch:
        entries = plan_frame(spark, plan).withColumn("staged_path", F.lit(staged_path))
        record_journal(spark, journal_path(target_path), run_id, "failed", entries)
        discard_copy(spark, staged_path)
        raise


def resume_loads(spark: SparkSession, target_path: str, rounds: DataFrame) -> int:
    """Finish every journalled load that is neither 'done' nor 'failed', oldest first, with exactly
    its recorded ranges: from its staged copy when that was complete, else by staging it again
    (the target was not touched yet). Only unfinished runs reach the driver. Returns the number of
    runs finished."""
    journal = journal_path(target_path)
    log = read_if_exists(spark, journal)
    if log is None:
        return 0
    statuses = {}
    plans = {}
    ended = log.where(F.col("status").isin("done", "failed")).select("run_id").distinct()
    for r in log.join(ended, "run_id", "left_anti").orderBy("recorded_at", "run_id").collect():
        statuses.setdefault(r.run_id, set()).add(r.status)
        if r.status == "planned":
            plans.setdefault(r.run_id, []).append((tuple(r[c] for c in ROUND_LOAD_PLAN.fieldNames()), r.staged_path))
    finished = 0
    for run_id, entries in plans.items():
        plan = [p for p, _ in entries]
        staged_path = entries[0][1]
        if "staged" not in statuses[run_id]:
            tenants = sorted({Tenant(p[3], int(p[4])) for p in plan}, key=lambda t: t.setup)
            staged_path = f"{run_folder(spark, 'round-load')}/days"
            try:
                stage_or_fail(spark, target_path, rounds, tenants, plan, staged_path, run_id)
            except SetupMismatch:
                continue  # recorded as failed; later loads go on
        publish_staged(spark, target_path, staged_path, plan)
        done = plan_frame(spark, plan).withColumn("staged_path", F.lit(staged_path))
        record_journal(spark, journal, run_id, "done", done)
        finished += 1
    return finished


def read_journal(spark: SparkSession, target_path: str) -> DataFrame | None:
    """The load journal of the target: one row per plan row and status ('planned',
    'staged', 'done' or 'failed') with its run id, staging folder and time."""
    return read_if_exists(spark, journal_path(target_path))


def ensure_round_target(spark: SparkSession, target_path: str) -> DataFrame:
    """Create the day-partitioned round target if absent; add ``valid`` (true for old rows)
    to an older target that lacks it. Never drops a column."""
    return ensure_table(spark, target_path, ROUND_TARGET, {"valid": F.lit(True)}, partition_by=["date"])


def read_target(spark: SparkSession, target_path: str) -> DataFrame:
    return spark.read.schema(ROUND_TARGET).parquet(target_path).select(*ROUND_TARGET_COLUMNS)
