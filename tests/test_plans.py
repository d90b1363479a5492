"""Physical-plan checks: no Python evaluation, no single-partition exchange over fact rows,
pruned and pushed-down scans on incremental reads, one shuffle for the KPI table."""

import contextlib
import datetime as dt
import io

from ledgerflow.jobs import agents, rounds
from ledgerflow.plans import agent_history as ah
from ledgerflow.plans import lead_kpis as kpi
from ledgerflow.plans import round_load as rl
from ledgerflow.sources.tables import read_named


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _no_python(plan: str) -> None:
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def test_kpi_table_is_one_shuffle_without_python(spark, sf001):
    df = kpi.lead_kpis(read_named(spark, sf001, "fact_leads"), read_named(spark, sf001, "dim_persons"))
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    _no_python(plan)
    assert plan.count("+- Exchange (") == 1 and "SinglePartition" not in plan


def test_history_has_no_single_partition_over_rows(spark, sf001):
    for df in (ah.agent_history(read_named(spark, sf001, "raw_sales_agent")),
               ah.agent_history(read_named(spark, sf001, "raw_sales_agent"), per_agent=True)):
        plan = _plan(df)
        _no_python(plan)
        assert "SinglePartition" not in plan


def test_round_load_scans_are_pruned(spark, sf001):
    target = rounds.working_target(spark, sf001, "plan-check")
    tenants = rl.tenants_from_registry(read_named(spark, sf001, "tenant_setups"))
    current = rl.read_target(spark, target)
    plan_rows = rl.load_plan(spark, current, tenants, "a", dt.date(2024, 6, 1), as_of=dt.date(2024, 6, 30))
    sources = rl.tenant_sources(read_named(spark, sf001, "game_rounds"), rl.tenant_frame(spark, tenants))
    contents = rl.new_day_contents(current, sources, rl.plan_frame(spark, plan_rows), plan_rows)
    plan = _plan(contents)
    _no_python(plan)
    assert "PartitionFilters: [date" in plan or "PartitionFilters: [isnotnull(date" in plan
    assert "GreaterThanOrEqual(created_at" in plan and "LessThanOrEqual(created_at" in plan
    assert "+- Exchange (" not in plan
