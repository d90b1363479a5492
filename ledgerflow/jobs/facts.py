"""Overview fact export jobs over ``fact_overview`` (daily shards stacked with ``shard_date``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import refresh_months
from ..plans import fact_export as fx
from ..plans.game_affinity import game_affinity as shared_players
from ..plans.player_cohorts import retention_cohorts
from ..session import run_folder, small_frame
from ..sources.shards import shard_inventory
from ..sources.tables import read_named

SHARD_TABLE = "fact_overview"
RUN_MONTHS = T.StructType(
    [T.StructField("run", T.StringType()), T.StructField("month_start", T.DateType()), T.StructField("month_end", T.DateType())]
)


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, SHARD_TABLE)


def export_monthly_facts(
    spark: SparkSession, tables_dir: str, mode: str, start=None, end=None, as_of=None, target: str | None = None
) -> DataFrame:
    """Rebuild the months of one export run (automatic or explicit) into ``target``."""
    months = refresh_months(mode, start, end, as_of)
    target = target or f"{run_folder(spark, 'fact_overview_extracts')}/extracts"
    return fx.export_months(_fact(spark, tables_dir), target, months)


def export_monthly_facts_auto(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Automatic run on 2024-06-03: rebuilds May (within five days) and June 2024."""
    return export_monthly_facts(spark, tables_dir, "a", as_of=dt.date(2024, 6, 3))


def export_monthly_facts_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explicit run from 2024-02-10 to 2024-04-05: rebuilds February to April 2024."""
    return export_monthly_facts(spark, tables_dir, "m", start=dt.date(2024, 2, 10), end=dt.date(2024, 4, 5))


def relabel_fact_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every overview row with business column labels."""
    return fx.relabel(_fact(spark, tables_dir))


def fact_shard_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which daily shards of the first half of 2024 exist, with their sizes."""
    return shard_inventory(_fact(spark, tables_dir), SHARD_TABLE, dt.date(2024, 1, 1), dt.date(2024, 6, 30))


def refresh_month_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months rebuilt by two automatic runs and one explicit run, with their shard counts."""
    runs = {
        "auto_20240303": refresh_months("a", as_of=dt.date(2024, 3, 3)),
        "auto_20240306": refresh_months("a", as_of=dt.date(2024, 3, 6)),
        "manual": refresh_months("m", start=dt.date(2024, 1, 20), end=dt.date(2024, 3, 2)),
    }
    windows = small_frame(
        spark,
        [(run, first, last) for run, months in runs.items() for first, last in months],
        RUN_MONTHS,
    )
    shards = (
        _fact(spark, tables_dir)
        .groupBy(F.trunc("shard_date", "month").alias("month_start"))
        .agg(F.count_distinct("shard_date").alias("shards"))
    )
    return windows.join(shards, "month_start", "left").select(
        "run", "month_start", "month_end", F.coalesce("shards", F.lit(0)).cast("bigint").alias("shards")
    )


def fact_distinct_players_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct players per month and site (HyperLogLog++, 1% relative error)."""
    return (
        _fact(spark, tables_dir)
        .groupBy(F.date_format("shard_date", "yyyyMM").alias("year_month"), "site_id")
        .agg(F.approx_count_distinct("player_id", rsd=0.01).cast("double").alias("players_estimate"))
    )


def fact_monthly_site_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sessions, rounds and euro revenue per site and tenant."""
    return fx.site_totals(_fact(spark, tables_dir))


_RELABEL_SELECT = """site_id, game_id, player_id, country_id, currency_id, sessions_date_id, rounds_date_id,
  is_cash AS Is_Cash, is_demo AS Is_Demo, new_active_players AS New_Active_Players,
  active_players AS Active_Players, bounce_players AS Bounce_Players, played_sessions AS Played_Sessions,
  bounce_sessions AS Bounce_Sessions, sessions_duration AS Sessions_Duration, rounds AS Rounds_Local,
  credits AS Credits_Local, debits AS Debits_Local, bets AS Bets_Local, wins AS Wins_Local, ggr AS GGR_Local,
  credits_eur AS Credits, debits_eur AS Debits, bets_eur AS Bets, wins_eur AS Wins, ggr_eur AS GGR,
  setup AS Setup, source AS Source"""

# Reference SQL (DuckDB): every overview row relabelled.
RELABEL_FACT_OVERVIEW_SQL = f"SELECT {_RELABEL_SELECT} FROM fact_overview"

# Reference SQL (DuckDB): the automatic run of 2024-06-03 (May and June).
EXPORT_MONTHLY_FACTS_AUTO_SQL = f"""
SELECT {_RELABEL_SELECT}, strftime(shard_date, '%Y%m') AS year_month FROM fact_overview
WHERE shard_date BETWEEN DATE '2024-05-01' AND DATE '2024-06-30'
"""

# Reference SQL (DuckDB): the explicit run from 2024-02-10 to 2024-04-05 (February to April).
EXPORT_MONTHLY_FACTS_RANGE_SQL = f"""
SELECT {_RELABEL_SELECT}, strftime(shard_date, '%Y%m') AS year_month FROM fact_overview
WHERE shard_date BETWEEN DATE '2024-02-01' AND DATE '2024-04-30'
"""

# Reference SQL (DuckDB): shard presence per day of the first half of 2024.
FACT_SHARD_INVENTORY_SQL = """
SELECT d.day::DATE AS day, 'fact_overview_' || strftime(d.day, '%Y%m%d') AS shard_name,
       count(f.shard_date) > 0 AS present, count(f.shard_date) AS rows
FROM generate_series(DATE '2024-01-01', DATE '2024-06-30', INTERVAL 1 DAY) AS d(day)
LEFT JOIN fact_overview f ON f.shard_date = d.day::DATE
GROUP BY d.day
"""

# Reference SQL (DuckDB): refreshed months of three runs with their shard counts.
REFRESH_MONTH_WINDOW_SQL = """
WITH runs(run, month_start) AS (VALUES
  ('auto_20240303', DATE '2024-02-01'), ('auto_20240303', DATE '2024-03-01'),
  ('auto_20240306', DATE '2024-03-01'),
  ('manual', DATE '2024-01-01'), ('manual', DATE '2024-02-01'), ('manual', DATE '2024-03-01'))
SELECT run, month_start, last_day(month_start) AS month_end,
       (SELECT count(DISTINCT shard_date) FROM fact_overview
        WHERE date_trunc('month', shard_date) = month_start) AS shards
FROM runs
"""

# Reference SQL (DuckDB): monthly site totals.
FACT_MONTHLY_SITE_TOTALS_SQL = """
SELECT strftime(shard_date, '%Y%m') AS year_month, site_id, setup, sum(played_sessions) AS played_sessions,
       sum(rounds) AS rounds, sum(ggr_eur) AS ggr_eur,
       count(*) FILTER (WHERE rounds_date_id <> CAST(strftime(shard_date, '%Y%m%d') AS BIGINT)) AS late
FROM fact_overview GROUP BY ALL
"""

# Reference SQL (DuckDB): extracts of every month from January to June 2024.
EXPORT_MONTHLY_FACTS_FIRST_HALF_SQL = f"""
SELECT {_RELABEL_SELECT}, strftime(shard_date, '%Y%m') AS year_month FROM fact_overview
WHERE shard_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
"""


def player_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many players of each monthly cohort are active in later months, and their euro revenue."""
    return retention_cohorts(read_named(spark, tables_dir, "fact_overview"))


PLAYER_RETENTION_COHORTS_SQL = """
WITH months AS (
  SELECT player_id, CAST(date_trunc('month', shard_date) AS DATE) AS month, sum(ggr_eur) AS ggr_eur
  FROM fact_overview WHERE player_id IS NOT NULL GROUP BY 1, 2
),
cohorts AS (SELECT player_id, min(month) AS cohort_month FROM months GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_players FROM cohorts GROUP BY 1)
SELECT cohort_month, month, any_value(cohort_players) AS cohort_players, count(*) AS active_players,
  count(*) / any_value(cohort_players) AS retention, CAST(sum(ggr_eur) AS DECIMAL(28, 2)) AS ggr_eur
FROM months JOIN cohorts USING (player_id) JOIN sizes USING (cohort_month) GROUP BY 1, 2
"""


def game_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of games with common players, as a basis for recommendations."""
    return shared_players(read_named(spark, tables_dir, "fact_overview"))


GAME_AFFINITY_SQL = """
WITH played AS (SELECT DISTINCT player_id, game_id FROM fact_overview WHERE player_id IS NOT NULL AND game_id IS NOT NULL),
players AS (SELECT game_id, count(*) AS n FROM played GROUP BY 1),
pairs AS (
  SELECT a.game_id AS game_a, b.game_id AS game_b, count(*) AS shared_players
  FROM played a JOIN played b ON a.player_id = b.player_id AND a.game_id < b.game_id GROUP BY 1, 2
)
SELECT game_a, game_b, shared_players, a.n AS players_a, b.n AS players_b, shared_players / (a.n + b.n - shared_players) AS similarity
FROM pairs JOIN players a ON a.game_id = game_a JOIN players b ON b.game_id = game_b
"""
