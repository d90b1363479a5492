"""Streaming jobs. Each reads its source table as a file stream (every Parquet file of the
table is a unit of arrival), runs until all available data is processed, and returns the
maintained table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans import fact_export as fx
from ..plans import round_load as rl
from ..session import run_folder
from ..sources import schemas
from ..sources.tables import read_named, read_stream_table, table_path
from ..streaming import agent_history as agent_stream
from ..streaming import calculation_inputs as calc_stream
from ..streaming import fact_overview as fact_stream
from ..streaming import lead_kpis as kpi_stream
from ..streaming import rounds as round_stream
from .calculations import working_target


def _stream(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    # As a pattern, the path may be one file as well as a folder of part files; a plain path must
    # be a folder.
    return read_stream_table(spark, table_path(tables_dir, name).removesuffix("t") + "[t]", schema)


def lead_kpis_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lead events streamed against the static person table into the KPI table."""
    folder = run_folder(spark, "lead_kpis_stream")
    events = _stream(spark, tables_dir, "fact_leads", schemas.FACT_LEADS)
    persons = read_named(spark, tables_dir, "dim_persons")
    kpi_stream.start_lead_kpis_stream(events, persons, f"{folder}/leads", f"{folder}/checkpoint").awaitTermination()
    return kpi_stream.read_kpi_table(spark, f"{folder}/leads")


def agent_history_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest change per agent, partition and day, maintained from the streamed log."""
    folder = run_folder(spark, "agent_history_stream")
    raw = _stream(spark, tables_dir, "raw_sales_agent", schemas.RAW_SALES_AGENT)
    agent_stream.start_agent_latest_stream(raw, f"{folder}/latest", f"{folder}/checkpoint").awaitTermination()
    return agent_stream.read_latest_table(spark, f"{folder}/latest")


def load_rounds_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active tenants' rounds appended to an initially empty day-partitioned target."""
    folder = run_folder(spark, "load_rounds_stream")
    tenants = rl.tenants_from_registry(read_named(spark, tables_dir, "tenant_setups"))
    rounds = _stream(spark, tables_dir, "game_rounds", schemas.GAME_ROUNDS)
    for q in round_stream.start_round_streams(rounds, tenants, f"{folder}/round", f"{folder}/quarantine", f"{folder}/checkpoint"):
        q.awaitTermination()
    return round_stream.read_streamed_target(spark, f"{folder}/round")


def fact_overview_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly extracts maintained from the streamed daily shards."""
    folder = run_folder(spark, "fact_overview_stream")
    shards = _stream(spark, tables_dir, "fact_overview", schemas.FACT_OVERVIEW)
    fact_stream.start_extract_stream(shards, f"{folder}/extracts", f"{folder}/checkpoint").awaitTermination()
    return fx.read_extracts(spark, f"{folder}/extracts")


def calculation_inputs_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calculation documents streamed into a copy of the wide table."""
    target = working_target(spark, tables_dir, "calculation_inputs_stream")
    docs = _stream(spark, tables_dir, "calculations", schemas.CALCULATIONS)
    calc_stream.start_calculation_stream(docs, target, f"{target}_checkpoint").awaitTermination()
    return calc_stream.ci.read_target(spark, target)


# Reference SQL (DuckDB): every active tenant's row with a time, in the target's shape.
LOAD_ROUNDS_STREAM_SQL = """
SELECT g.id, g.type, g.bonus, g.round, g.total_bet AS total_credit, g.lines, g.win AS debit, g.session_id,
       g.created_at, g.setup, CAST(g.created_at AS DATE) AS date, true AS valid
FROM game_rounds g JOIN tenant_setups t ON trim(g.tenant_schema) = trim(t.schema_name) AND t.is_active
WHERE g.created_at IS NOT NULL AND (g.setup IS NULL OR g.setup = t.setup)
"""
