import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerflow.jobs import agents, facts, streams
from ledgerflow.plans import agent_history as ah
from ledgerflow.plans import lead_kpis as kpi
from ledgerflow.sources import schemas
from ledgerflow.sources.tables import read_named, read_stream_table
from ledgerflow.streaming import agent_history as agent_stream
from ledgerflow.streaming import lead_kpis as kpi_stream

from .compare import assert_same_rows, duck, rows_of_spark


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize(
    "job, sql",
    [
        (streams.agent_history_stream, agents.AGENT_LATEST_PER_DAY_SQL),
        (streams.load_rounds_stream, streams.LOAD_ROUNDS_STREAM_SQL),
        (streams.fact_overview_stream, facts.EXPORT_MONTHLY_FACTS_FIRST_HALF_SQL),
    ],
)
def test_streams_match_reference_sql(spark, sf001, con, job, sql):
    assert_same_rows(job(spark, sf001), con, sql)


def _land(df, folder, parts, order_col, which=None):
    """Write ``df`` as ``parts`` files in ``order_col`` order, one file per arrival; ``which``
    picks the arrivals to land now (all by default)."""
    bounded = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in which or range(1, parts + 1):
        bounded.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(os.path.join(folder, f"part{i:03d}"))


def test_kpi_stream_restart_equals_batch(spark, sf001, tmp_path):
    leads_df = read_named(spark, sf001, "fact_leads")
    persons = read_named(spark, sf001, "dim_persons")
    landing, table, ckpt = (str(tmp_path / n) for n in ("landing", "table", "ckpt"))
    order = F.col("kafka_created").desc_nulls_last()
    _land(leads_df, landing, 4, order, which=[1, 2])
    # First run sees two arrivals, then stops; the restart picks up the rest from its checkpoint.
    first = read_stream_table(spark, landing, schemas.FACT_LEADS, file_glob="*.parquet", max_files_per_trigger=1, recursive=True)
    kpi_stream.start_lead_kpis_stream(first, persons, table, ckpt).awaitTermination()
    _land(leads_df, landing, 4, order, which=[3, 4])
    again = read_stream_table(spark, landing, schemas.FACT_LEADS, file_glob="*.parquet", max_files_per_trigger=1, recursive=True)
    kpi_stream.start_lead_kpis_stream(again, persons, table, ckpt).awaitTermination()
    want = rows_of_spark(kpi.lead_kpis(leads_df, persons))
    assert rows_of_spark(kpi_stream.read_kpi_table(spark, table), kpi.KPI_COLUMNS) == want


def test_agent_stream_late_messages_and_replay(spark, sf001, tmp_path):
    raw = read_named(spark, sf001, "raw_sales_agent")
    landing, table, ckpt = (str(tmp_path / n) for n in ("landing", "table", "ckpt"))
    # Arrival in offset order: late messages (older times, higher offsets) come in later files.
    _land(raw, landing, 5, F.col("kafka_offset"))
    stream = read_stream_table(spark, landing, schemas.RAW_SALES_AGENT, file_glob="*.parquet", max_files_per_trigger=1, recursive=True)
    agent_stream.start_agent_latest_stream(stream, table, ckpt).awaitTermination()
    got = agent_stream.read_latest_table(spark, table)
    want = ah.latest_per_day(raw)
    assert rows_of_spark(got) == rows_of_spark(want, got.columns)
    # Folding a batch that was already applied changes nothing.
    agent_stream.fold_batch(spark.read.parquet(os.path.join(landing, "part005")), table, 4)
    assert rows_of_spark(agent_stream.read_latest_table(spark, table)) == rows_of_spark(want, got.columns)


def test_round_stream_restart_and_quarantine(spark, sf001, tmp_path):
    from ledgerflow.plans import round_load as rl
    from ledgerflow.streaming import rounds as round_stream

    rounds_df = read_named(spark, sf001, "game_rounds")
    tenants = rl.tenants_from_registry(read_named(spark, sf001, "tenant_setups"))
    landing, target, quarantine, ckpt = (str(tmp_path / n) for n in ("landing", "round", "quarantine", "ckpt"))
    order = F.col("created_at").asc_nulls_first()
    # Made-up rows for the test: a copy of one source row that claims another tenant's setup.
    wrong = rounds_df.where(F.col("tenant_schema").contains("orbit")).limit(1).withColumn("setup", F.lit(2).cast("smallint"))
    rounds_df.unionByName(wrong).write.parquet(str(tmp_path / "source"))
    source = spark.read.parquet(str(tmp_path / "source"))
    _land(source, landing, 3, order, which=[1, 2])
    for q in round_stream.start_round_streams(
        read_stream_table(spark, landing, schemas.GAME_ROUNDS, max_files_per_trigger=1, recursive=True),
        tenants, target, quarantine, ckpt,
    ):
        q.awaitTermination()
    _land(source, landing, 3, order, which=[3])
    for q in round_stream.start_round_streams(
        read_stream_table(spark, landing, schemas.GAME_ROUNDS, max_files_per_trigger=1, recursive=True),
        tenants, target, quarantine, ckpt,
    ):
        q.awaitTermination()
    assert_same_rows(round_stream.read_streamed_target(spark, target), duck(sf001), streams.LOAD_ROUNDS_STREAM_SQL)
    assert spark.read.parquet(quarantine).count() == 1


def test_extract_stream_restart_with_late_shards(spark, sf001, tmp_path):
    from ledgerflow.plans import fact_export as fx
    from ledgerflow.streaming import fact_overview as fact_stream

    fact = read_named(spark, sf001, "fact_overview")
    landing, target, ckpt = (str(tmp_path / n) for n in ("landing", "extracts", "ckpt"))
    # Shards arrive out of order: newest first, the oldest (late) ones after a restart.
    order = F.col("shard_date").desc()
    _land(fact, landing, 4, order, which=[1, 2])
    stream = read_stream_table(spark, landing, schemas.FACT_OVERVIEW, max_files_per_trigger=1, recursive=True)
    fact_stream.start_extract_stream(stream, target, ckpt).awaitTermination()
    _land(fact, landing, 4, order, which=[3, 4])
    stream = read_stream_table(spark, landing, schemas.FACT_OVERVIEW, max_files_per_trigger=1, recursive=True)
    fact_stream.start_extract_stream(stream, target, ckpt).awaitTermination()
    assert_same_rows(fx.read_extracts(spark, target), duck(sf001), facts.EXPORT_MONTHLY_FACTS_FIRST_HALF_SQL)


def test_calculation_batch_replay_changes_nothing(spark, sf001, tmp_path):
    from ledgerflow.jobs import calculations as calc_jobs
    from ledgerflow.plans import calculation_inputs as ci
    from ledgerflow.streaming import calculation_inputs as calc_stream

    target = calc_jobs.working_target(spark, sf001, "replay-test")
    batch = read_named(spark, sf001, "calculations").where(F.col("json_string").contains('"$oid":"0'))
    calc_stream.merge_document_batch(batch, target)
    once = rows_of_spark(ci.read_target(spark, target))
    calc_stream.merge_document_batch(batch, target)
    assert rows_of_spark(ci.read_target(spark, target)) == once
