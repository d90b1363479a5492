"""The nightly run of all five automatic jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..functions.dates import refresh_months
from ..plans import agent_history as ah
from ..plans import calculation_inputs as ci
from ..plans import fact_export as fx
from ..plans import lead_kpis as kpi
from ..plans import round_load as rl
from ..plans.nightly import TableJob, run_jobs
from ..session import run_folder
from ..sources.sinks import replace_partitions
from ..sources.tables import read_if_exists, read_named
from . import calculations, rounds

AS_OF = dt.date(2024, 6, 30)


def nightly_jobs(spark: SparkSession, tables_dir: str, folder: str, round_target: str, calculation_target: str, as_of: dt.date) -> list[TableJob]:
    """The five jobs over the sources in ``tables_dir``. KPI table, agent history and monthly extracts
    lie in ``folder``; the two incremental loads keep the targets given."""
    kpis, history, extracts = (f"{folder}/{name}" for name in ("lead_kpis", "agent_history", "extracts"))

    def source(name: str) -> DataFrame:
        return read_named(spark, tables_dir, name)

    def refresh_kpis():
        table = kpi.lead_kpis(source("fact_leads"), source("dim_persons"))
        replace_partitions(table.select(*kpi.kpi_table_schema().fieldNames()), kpis, kpi.KPI_PARTITIONS)

    def load_rounds():
        tenants = rl.tenants_from_registry(source("tenant_setups"))
        rl.load_rounds(spark, round_target, source("game_rounds"), tenants, "a", start=rounds.AUTO_START, as_of=as_of)

    def load_calculations():
        ci.load_calculation_inputs(spark, calculation_target, source("calculations"), "a", calculations.AUTO_START, as_of=as_of)

    def known_cells():
        table = ci.read_target(spark, calculation_target)
        return None if table is None else ci.known_cells(table)

    return [
        TableJob("lead_kpis", lambda: read_if_exists(spark, kpis, kpi.kpi_table_schema()), refresh_kpis),
        TableJob(
            "agent_history",
            lambda: read_if_exists(spark, history, ah.HISTORY_SCHEMA),
            lambda: replace_partitions(ah.agent_history(source("raw_sales_agent")), history, ["date_start"]),
        ),
        TableJob("load_rounds_auto", lambda: read_if_exists(spark, round_target, rl.ROUND_TARGET), load_rounds),
        TableJob("load_calculation_inputs_auto", known_cells, load_calculations),
        TableJob(
            "export_monthly_facts_auto",
            lambda: read_if_exists(spark, extracts),
            lambda: fx.export_months(source("fact_overview"), extracts, refresh_months("a", as_of=as_of)),
        ),
    ]


def nightly_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all five automatic jobs for 2024-06-30, on copies of the two load targets, and report what each
    changed. Errors are kept in the run log beside the tables."""
    folder = run_folder(spark, "nightly_refresh")
    targets = rounds.working_target(spark, tables_dir, "nightly_rounds"), calculations.working_target(spark, tables_dir, "nightly_calculations")
    return run_jobs(spark, nightly_jobs(spark, tables_dir, folder, *targets, AS_OF), f"{folder}/run_log").drop("error")
