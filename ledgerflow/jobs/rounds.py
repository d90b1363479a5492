"""Game-round jobs over ``tenant_setups``, ``game_rounds`` (the tenants' ``round`` tables
stacked, with ``tenant_schema``) and ``staged_rounds`` (the day-partitioned load target)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import ts_lit
from ..functions.dates import days_between
from ..plans import round_load as rl
from ..plans.round_repair import repair_rounds
from ..plans.session_anomalies import anomaly_scores
from ..plans.session_spells import play_spells
from ..session import run_folder
from ..sources.schemas import ROUND_TARGET_COLUMNS
from ..sources.tables import read_named

AUTO_START = dt.date(2024, 6, 1)
AUTO_AS_OF = dt.date(2024, 6, 30)
BACKFILL = dict(start=dt.date(2024, 6, 10), end=dt.date(2024, 6, 20), as_of=dt.date(2024, 6, 30))
# Type names longer than this do not fit the target's varchar(30).
TYPE_MAX_LENGTH = 30


def working_target(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A working copy of the round target, partitioned by day, in a fresh run folder."""
    path = f"{run_folder(spark, name)}/round"
    staged = read_named(spark, tables_dir, "staged_rounds").select(*ROUND_TARGET_COLUMNS)
    # Spread the copy over tasks by day, so each task writes whole days in parallel.
    staged.repartition("date").write.partitionBy("date").parquet(path)
    return path


def _registry_tenants(spark: SparkSession, tables_dir: str) -> list[rl.Tenant]:
    return rl.tenants_from_registry(read_named(spark, tables_dir, "tenant_setups"))


def _load(spark, tables_dir, name, tenants, mode, **params) -> DataFrame:
    target = working_target(spark, tables_dir, name)
    rl.load_rounds(spark, target, read_named(spark, tables_dir, "game_rounds"), tenants, mode, **params)
    return rl.read_target(spark, target)


def load_rounds_auto(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Automatic load on 2024-06-30 for all active tenants; returns the whole new target."""
    return _load(spark, tables_dir, "load_rounds_auto", _registry_tenants(spark, tables_dir), "a",
                 start=AUTO_START, as_of=AUTO_AS_OF)


def load_rounds_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explicit reload of 2024-06-10 .. 2024-06-20 for all active tenants."""
    return _load(spark, tables_dir, "load_rounds_backfill", _registry_tenants(spark, tables_dir), "m", **BACKFILL)


def load_rounds_for_tenants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Automatic load called with comma-separated schema and setup lists."""
    tenants = rl.tenants_from_lists(" stg_orbit, stg_lumen", "1 ,3")
    return _load(spark, tables_dir, "load_rounds_for_tenants", tenants, "a", start=AUTO_START, as_of=AUTO_AS_OF)


def replay_round_loads_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch up a stalled target: one automatic load per day from 2024-06-22 to 2024-06-30,
    each reading the target the previous run left."""
    target = working_target(spark, tables_dir, "replay_round_loads_daily")
    rounds = read_named(spark, tables_dir, "game_rounds")
    tenants = _registry_tenants(spark, tables_dir)
    for day in days_between(dt.date(2024, 6, 22), AUTO_AS_OF):
        rl.load_rounds(spark, target, rounds, tenants, "a", start=AUTO_START, as_of=day)
    return rl.read_target(spark, target)


def round_load_journal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the automatic load of 2024-06-30 and then the backfill of 2024-06-10 .. 2024-06-20
    on one copy of the target, and return the journal both left: per run, tenant and day,
    when it was planned, staged and finished."""
    target = working_target(spark, tables_dir, "round_load_journal")
    rounds = read_named(spark, tables_dir, "game_rounds")
    tenants = _registry_tenants(spark, tables_dir)
    rl.load_rounds(spark, target, rounds, tenants, "a", start=AUTO_START, as_of=AUTO_AS_OF)
    rl.load_rounds(spark, target, rounds, tenants, "m", **BACKFILL)
    journal = rl.read_journal(spark, target)
    keys = ["run_id", "setup", "partition_start"]
    return journal.groupBy(*keys).agg(
        F.first("setup_list").alias("setup_list"),
        F.first("start_created_at").alias("start_created_at"),
        F.first("end_created_at").alias("end_created_at"),
        *[F.max(F.when(F.col("status") == s, F.col("recorded_at"))).alias(f"{s}_at") for s in ("planned", "staged", "done")],
    )


def round_load_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry run of the automatic load: the plan rows, nothing written."""
    target = read_named(spark, tables_dir, "staged_rounds")
    plan = rl.load_plan(spark, target, _registry_tenants(spark, tables_dir), "a", AUTO_START, as_of=AUTO_AS_OF)
    return rl.plan_frame(spark, plan)


def round_partition_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day partitions of the target with bounds, row counts and invalid rows."""
    staged = read_named(spark, tables_dir, "staged_rounds").where(F.col("date").isNotNull())
    return staged.groupBy(F.col("date").alias("partition_start")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("valid")).alias("invalid_rows")
    ).select(
        F.concat(F.lit("_"), F.date_format("partition_start", "yyyyMMdd")).alias("partition_extension"),
        "partition_start",
        F.date_add("partition_start", 1).alias("partition_end"),
        "rows",
        "invalid_rows",
    )


def validate_round_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tenant source: rows with a wrong setup, an overlong type, no time, or a repeated id."""
    registry = read_named(spark, tables_dir, "tenant_setups").select(
        F.trim("schema_name").alias("tenant_schema"), F.col("setup").alias("registered_setup")
    )
    rounds = read_named(spark, tables_dir, "game_rounds").withColumn("tenant_schema", F.trim("tenant_schema"))
    tagged = rounds.join(F.broadcast(registry), "tenant_schema", "left")
    per_id = tagged.where(F.col("id").isNotNull()).groupBy("tenant_schema", "id").agg(F.count(F.lit(1)).alias("n"))
    repeated = per_id.groupBy("tenant_schema").agg(F.sum(F.col("n") - 1).alias("repeated_id"))
    counts = tagged.groupBy("tenant_schema").agg(
        F.count_if(F.col("registered_setup").isNull() | (F.col("setup") != F.col("registered_setup"))).alias("setup_mismatch"),
        F.count_if(F.length("type") > TYPE_MAX_LENGTH).alias("type_too_long"),
        F.count_if(F.col("created_at").isNull()).alias("null_created_at"),
    )
    rules = ["setup_mismatch", "type_too_long", "null_created_at", "repeated_id"]
    wide = counts.join(repeated, "tenant_schema", "left").fillna(0, ["repeated_id"])
    return wide.unpivot(["tenant_schema"], rules, "rule", "violations").select(
        "tenant_schema", "rule", F.col("violations").cast("bigint")
    )


def _active_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    tenants = rl.tenant_frame(spark, _registry_tenants(spark, tables_dir))
    return rl.tenant_sources(read_named(spark, tables_dir, "game_rounds"), tenants)


def round_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounds, stakes, wins and distinct sessions per active tenant and day."""
    src = _active_sources(spark, tables_dir).where(F.col("created_at").isNotNull())
    return src.groupBy(F.col("tenant_setup").alias("setup"), F.to_date("created_at").alias("date")).agg(
        F.count(F.lit(1)).alias("rounds"),
        F.sum("total_bet").cast("decimal(38,2)").alias("total_bet"),
        F.sum("win").cast("decimal(38,2)").alias("win"),
        F.count_distinct("session_id").alias("sessions"),
    )


def reconcile_round_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per active tenant and day of June 2024: source and target rows, and distinct round ids
    missing from or left over in the target."""
    first, last = dt.date(2024, 6, 1), dt.date(2024, 6, 30)
    tenants = _registry_tenants(spark, tables_dir)
    src = (
        _active_sources(spark, tables_dir)
        .where(F.col("created_at").between(ts_lit(dt.datetime.combine(first, dt.time())),
                                           ts_lit(dt.datetime.combine(last, dt.time.max))))
        .select(F.col("tenant_setup").alias("setup"), F.to_date("created_at").alias("date"), "id")
    )
    tgt = (
        read_named(spark, tables_dir, "staged_rounds")
        .where(F.col("date").between(F.lit(first), F.lit(last)) & F.col("setup").isin([t.setup for t in tenants]))
        .select("setup", "date", "id")
    )
    keys = ["setup", "date"]
    src_ids = src.where(F.col("id").isNotNull()).distinct()
    tgt_ids = tgt.where(F.col("id").isNotNull()).distinct()
    missing = src_ids.join(tgt_ids, [*keys, "id"], "left_anti").groupBy(*keys).agg(F.count(F.lit(1)).alias("missing"))
    extra = tgt_ids.join(src_ids, [*keys, "id"], "left_anti").groupBy(*keys).agg(F.count(F.lit(1)).alias("extra"))
    src_n = src.groupBy(*keys).agg(F.count(F.lit(1)).alias("source_rows"))
    tgt_n = tgt.groupBy(*keys).agg(F.count(F.lit(1)).alias("target_rows"))
    out = src_n.join(tgt_n, keys, "full").join(missing, keys, "left").join(extra, keys, "left")
    return out.select(
        "setup", "date",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["source_rows", "target_rows", "missing", "extra"]],
    )


def session_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounds, first and last round time and tenants per game session and day."""
    rounds = read_named(spark, tables_dir, "game_rounds").where(
        F.col("session_id").isNotNull() & F.col("created_at").isNotNull()
    )
    return rounds.groupBy("session_id", F.to_date("created_at").alias("date")).agg(
        F.count(F.lit(1)).alias("rounds"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        F.count_distinct("setup").alias("setups"),
    )


def round_bet_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate stake quantiles per tenant and round type (Greenwald-Khanna sketches with
    rank error below 1/10,000, merged across partitions)."""
    rounds = read_named(spark, tables_dir, "game_rounds").where(F.col("total_bet").isNotNull())
    q = F.percentile_approx("total_bet", [0.5, 0.9, 0.99], 10000)
    return rounds.groupBy("setup", "type").agg(q.alias("q")).select(
        "setup", "type", *[F.col("q")[i].cast("decimal(38,2)").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]
    )


def tenant_load_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each active tenant's loaded rounds trail its source: newest source and target
    times, the gap in seconds, and source rows newer than the target's newest row (what the
    next automatic load must at least pick up)."""
    tenants = _registry_tenants(spark, tables_dir)
    src = _active_sources(spark, tables_dir).where(F.col("created_at").isNotNull())
    tgt = (
        read_named(spark, tables_dir, "staged_rounds")
        .where(F.col("setup").isin([t.setup for t in tenants]))
        .groupBy("setup")
        .agg(F.max("created_at").alias("target_newest"))
    )
    per_tenant = src.join(F.broadcast(tgt), src["tenant_setup"] == tgt["setup"], "left").groupBy(
        F.col("setup_list").alias("tenant_schema"), F.col("tenant_setup").alias("setup")
    ).agg(
        F.max("created_at").alias("source_newest"),
        F.max("target_newest").alias("target_newest"),
        F.count_if(F.col("target_newest").isNull() | (F.col("created_at") > F.col("target_newest"))).alias("unloaded_rows"),
    )
    gap = F.expr("CAST(floor(timestampdiff(MICROSECOND, target_newest, source_newest) / 1000000) AS BIGINT)")
    return per_tenant.select("tenant_schema", "setup", "source_newest", "target_newest",
                             gap.alias("lag_seconds"), "unloaded_rows")


def round_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bot-likeness score of every game session from its round rhythm and stakes."""
    return anomaly_scores(read_named(spark, tables_dir, "game_rounds"))


def _round_load_sql(tenants_sql: str, days_lo: str, days_hi: str, start: str, as_of: str, auto: bool,
                    range_end: str) -> str:
    if auto:
        lows = f"""coalesce((SELECT max(s.created_at) FROM staged_rounds s WHERE s.setup = t.setup AND s.date = d.day)
                   - INTERVAL 5 MINUTE, TIMESTAMP '{start} 00:00:00')"""
    else:
        lows = f"TIMESTAMP '{start} 00:00:00'"
    return f"""
WITH tenants AS ({tenants_sql}),
cand AS (SELECT DISTINCT date AS day FROM staged_rounds
         UNION SELECT CAST(g.d AS DATE) FROM generate_series(DATE '{start}', DATE '{as_of}' + INTERVAL 3 DAY, INTERVAL 1 DAY) g(d)),
days AS (SELECT day FROM cand WHERE day BETWEEN DATE '{days_lo}' AND DATE '{days_hi}'),
lows AS (SELECT t.setup_list, t.setup, d.day, {lows} AS low FROM tenants t CROSS JOIN days d),
ranges AS (SELECT setup_list, setup, max(low) AS lo FROM lows GROUP BY ALL),
plan AS (SELECT '_' || strftime(l.day, '%Y%m%d') AS partition_extension, l.day AS partition_start,
                CAST(l.day + INTERVAL 1 DAY AS DATE) AS partition_end, l.setup_list, l.setup,
                r.lo AS start_created_at, TIMESTAMP '{range_end} 23:59:59.999' AS end_created_at
         FROM lows l JOIN ranges r USING (setup_list, setup) WHERE l.day >= CAST(r.lo AS DATE))"""


def _round_load_result_sql(plan_sql: str) -> str:
    return plan_sql + """
SELECT t.* FROM staged_rounds t
WHERE NOT EXISTS (SELECT 1 FROM plan p WHERE t.setup = p.setup AND t.date = p.partition_start
                  AND t.created_at BETWEEN p.start_created_at AND p.end_created_at)
UNION ALL
SELECT g.id, g.type, g.bonus, g.round, g.total_bet, g.lines, g.win, g.session_id, g.created_at, g.setup,
       CAST(g.created_at AS DATE), true
FROM game_rounds g JOIN plan p ON trim(g.tenant_schema) = p.setup_list
  AND CAST(g.created_at AS DATE) = p.partition_start
  AND g.created_at BETWEEN p.start_created_at AND p.end_created_at
"""


_ACTIVE_TENANTS_SQL = "SELECT trim(schema_name) AS setup_list, setup FROM tenant_setups WHERE is_active"
_AUTO_PLAN_SQL = _round_load_sql(_ACTIVE_TENANTS_SQL, "2024-06-28", "2024-06-30", "2024-06-01", "2024-06-30", True, "2024-06-30")

# Reference SQL (DuckDB): the plan of the automatic load on 2024-06-30.
ROUND_LOAD_PLAN_SQL = _AUTO_PLAN_SQL + "\nSELECT * FROM plan"

# Reference SQL (DuckDB): the target after the automatic load on 2024-06-30.
LOAD_ROUNDS_AUTO_SQL = _round_load_result_sql(_AUTO_PLAN_SQL)

# Reference SQL (DuckDB): the target after reloading 2024-06-10 .. 2024-06-20.
LOAD_ROUNDS_BACKFILL_SQL = _round_load_result_sql(
    _round_load_sql(_ACTIVE_TENANTS_SQL, "2024-06-10", "2024-06-20", "2024-06-10", "2024-06-30", False, "2024-06-20")
)

# Reference SQL (DuckDB): the automatic load for the tenants stg_orbit (1) and stg_lumen (3).
LOAD_ROUNDS_FOR_TENANTS_SQL = _round_load_result_sql(
    _round_load_sql("SELECT * FROM (VALUES ('stg_orbit', 1::SMALLINT), ('stg_lumen', 3::SMALLINT)) v(setup_list, setup)",
                    "2024-06-28", "2024-06-30", "2024-06-01", "2024-06-30", True, "2024-06-30")
)

# Reference SQL (DuckDB): day partitions of the target.
ROUND_PARTITION_INVENTORY_SQL = """
SELECT '_' || strftime(date, '%Y%m%d') AS partition_extension, date AS partition_start,
       CAST(date + INTERVAL 1 DAY AS DATE) AS partition_end, count(*) AS rows,
       count(*) FILTER (WHERE NOT valid) AS invalid_rows
FROM staged_rounds WHERE date IS NOT NULL GROUP BY date
"""

# Reference SQL (DuckDB): source checks per tenant schema and rule.
VALIDATE_ROUND_SOURCES_SQL = """
WITH g AS (SELECT r.*, trim(r.tenant_schema) AS ts, s.setup AS reg FROM game_rounds r
           LEFT JOIN tenant_setups s ON trim(r.tenant_schema) = trim(s.schema_name)),
c AS (SELECT ts AS tenant_schema,
        count(*) FILTER (WHERE reg IS NULL OR setup <> reg) AS setup_mismatch,
        count(*) FILTER (WHERE length(type) > 30) AS type_too_long,
        count(*) FILTER (WHERE created_at IS NULL) AS null_created_at,
        count(id) - count(DISTINCT id) AS repeated_id
      FROM g GROUP BY ts)
UNPIVOT c ON setup_mismatch, type_too_long, null_created_at, repeated_id INTO NAME rule VALUE violations
"""

# Reference SQL (DuckDB): daily totals per active tenant.
ROUND_DAILY_TOTALS_SQL = f"""
SELECT t.setup, CAST(g.created_at AS DATE) AS date, count(*) AS rounds, sum(g.total_bet) AS total_bet,
       sum(g.win) AS win, count(DISTINCT g.session_id) AS sessions
FROM game_rounds g JOIN ({_ACTIVE_TENANTS_SQL}) t ON trim(g.tenant_schema) = t.setup_list
WHERE g.created_at IS NOT NULL GROUP BY ALL
"""

# Reference SQL (DuckDB): source against target per active tenant and day of June 2024.
RECONCILE_ROUND_LOAD_SQL = f"""
WITH s AS (SELECT t.setup, CAST(g.created_at AS DATE) AS date, g.id FROM game_rounds g
           JOIN ({_ACTIVE_TENANTS_SQL}) t ON trim(g.tenant_schema) = t.setup_list
           WHERE CAST(g.created_at AS DATE) BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'),
tg AS (SELECT setup, date, id FROM staged_rounds
       WHERE date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
         AND setup IN (SELECT setup FROM ({_ACTIVE_TENANTS_SQL}))),
k AS (SELECT setup, date FROM s UNION SELECT setup, date FROM tg)
SELECT k.setup, k.date,
  (SELECT count(*) FROM s WHERE s.setup = k.setup AND s.date = k.date) AS source_rows,
  (SELECT count(*) FROM tg WHERE tg.setup = k.setup AND tg.date = k.date) AS target_rows,
  (SELECT count(DISTINCT id) FROM s WHERE s.setup = k.setup AND s.date = k.date AND s.id IS NOT NULL
     AND s.id NOT IN (SELECT id FROM tg WHERE tg.setup = k.setup AND tg.date = k.date AND id IS NOT NULL)) AS missing,
  (SELECT count(DISTINCT id) FROM tg WHERE tg.setup = k.setup AND tg.date = k.date AND tg.id IS NOT NULL
     AND tg.id NOT IN (SELECT id FROM s WHERE s.setup = k.setup AND s.date = k.date AND id IS NOT NULL)) AS extra
FROM k
"""

# Reference SQL (DuckDB): load lag per active tenant.
TENANT_LOAD_LAG_SQL = f"""
WITH t AS ({_ACTIVE_TENANTS_SQL}),
tg AS (SELECT setup, max(created_at) AS target_newest FROM staged_rounds GROUP BY setup),
s AS (SELECT t.setup_list AS tenant_schema, t.setup, g.created_at FROM game_rounds g
      JOIN t ON trim(g.tenant_schema) = t.setup_list WHERE g.created_at IS NOT NULL)
SELECT s.tenant_schema, s.setup, max(s.created_at) AS source_newest, max(tg.target_newest) AS target_newest,
       (epoch_us(max(s.created_at)) - epoch_us(max(tg.target_newest))) // 1000000 AS lag_seconds,
       count(*) FILTER (WHERE tg.target_newest IS NULL OR s.created_at > tg.target_newest) AS unloaded_rows
FROM s LEFT JOIN tg ON s.setup = tg.setup
GROUP BY s.tenant_schema, s.setup
"""

# Reference SQL (DuckDB): activity per game session and day.
SESSION_DAILY_ACTIVITY_SQL = """
SELECT session_id, CAST(created_at AS DATE) AS date, count(*) AS rounds, min(created_at) AS first_at,
       max(created_at) AS last_at, count(DISTINCT setup) AS setups
FROM game_rounds WHERE session_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
"""


def repair_round_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload exactly the tenants' days that differ from the source; returns the whole new target."""
    target = working_target(spark, tables_dir, "repair_round_target")
    repair_rounds(spark, target, read_named(spark, tables_dir, "game_rounds"), _registry_tenants(spark, tables_dir))
    return rl.read_target(spark, target)


REPAIR_ROUND_TARGET_SQL = """
WITH tenants AS (SELECT trim(schema_name) AS tenant_schema, setup FROM tenant_setups WHERE is_active),
source AS (
  SELECT id, type, bonus, round, total_bet AS total_credit, lines, win AS debit, session_id, created_at,
    coalesce(r.setup, t.setup) AS setup, CAST(created_at AS DATE) AS date
  FROM game_rounds r JOIN tenants t ON trim(r.tenant_schema) = t.tenant_schema WHERE created_at IS NOT NULL
),
loaded AS (SELECT * EXCLUDE (valid) FROM staged_rounds WHERE setup IN (SELECT setup FROM tenants) AND date IS NOT NULL),
differing AS (
  SELECT DISTINCT setup, date FROM (
    (SELECT * FROM source EXCEPT ALL SELECT * FROM loaded) UNION ALL (SELECT * FROM loaded EXCEPT ALL SELECT * FROM source)
  )
)
SELECT *, true AS valid FROM source SEMI JOIN differing USING (setup, date)
UNION ALL BY NAME
SELECT * FROM staged_rounds s
WHERE NOT EXISTS (SELECT 1 FROM differing d WHERE d.setup = s.setup AND d.date = s.date)
"""


def session_play_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spells of play of every session, cut at breaks of more than 30 minutes."""
    return play_spells(read_named(spark, tables_dir, "game_rounds"))


SESSION_PLAY_SPELLS_SQL = """
WITH ordered AS (
  SELECT *, lag(created_at) OVER (PARTITION BY session_id ORDER BY created_at) AS previous
  FROM game_rounds WHERE session_id IS NOT NULL AND created_at IS NOT NULL
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE previous IS NULL OR created_at > previous + INTERVAL 30 MINUTE)
    OVER (PARTITION BY session_id ORDER BY created_at) AS spell
  FROM ordered
)
SELECT session_id, spell, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS rounds,
  CAST(sum(total_bet) AS DECIMAL(38, 2)) AS total_bet, CAST(sum(win) AS DECIMAL(38, 2)) AS win
FROM numbered GROUP BY 1, 2
"""
