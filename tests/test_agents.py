import datetime as dt

import pytest

from ledgerflow.jobs import agents
from ledgerflow.plans import agent_history as ah
from ledgerflow.sources.schemas import RAW_SALES_AGENT

from .compare import assert_same_rows, duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize(
    "job, sql",
    [
        (agents.agent_latest_per_day, agents.AGENT_LATEST_PER_DAY_SQL),
        (agents.agent_history, agents.AGENT_HISTORY_SQL),
        (agents.agent_history_by_agent, agents.AGENT_HISTORY_BY_AGENT_SQL),
        (agents.agent_current_snapshot, agents.AGENT_CURRENT_SNAPSHOT_SQL),
        (agents.agent_changelog_ingest, agents.AGENT_CHANGELOG_INGEST_SQL),
        (agents.agent_redelivered_messages, agents.AGENT_REDELIVERED_MESSAGES_SQL),
        (agents.agent_partition_spread, agents.AGENT_PARTITION_SPREAD_SQL),
        (agents.agent_history_key_check, agents.AGENT_HISTORY_KEY_CHECK_SQL),
    ],
)
def test_agent_jobs_match_reference_sql(spark, sf001, con, job, sql):
    assert_same_rows(job(spark, sf001), con, sql)


def test_agent_history_on_odd_tables(spark, odd):
    con = duck(odd)
    assert_same_rows(agents.agent_history(spark, odd), con, agents.AGENT_HISTORY_SQL)


def _raw(spark, rows):
    # Made-up change-log rows for the test: only the keys and the time are filled in.
    full = []
    for id_, part, offset, ts in rows:
        r = {c: None for c in RAW_SALES_AGENT.fieldNames()}
        r.update(id=id_, k_partition=part, kafka_offset=offset, k_timestamp=ts, kafka_topic="t")
        full.append(tuple(r[c] for c in RAW_SALES_AGENT.fieldNames()))
    return spark.createDataFrame(full, RAW_SALES_AGENT)


def test_ties_kept_and_null_ids_dropped(spark):
    raw = _raw(
        spark,
        [(1, 0, 1, "2024-01-01 09:00:00"), (1, 0, 2, "2024-01-01 17:00:00"), (1, 0, 3, "2024-01-01T17:00:00Z"),
         (None, 0, 4, "2024-01-01 18:00:00"), (2, 0, 5, "n/a"), (2, 0, 6, "0000-00-00 00:00:00")],
    )
    got = sorted(r.kafka_offset for r in ah.latest_per_day(raw).collect())
    assert got == [2, 3]


def test_validity_dates_global_and_per_agent(spark):
    raw = _raw(spark, [(1, 0, 1, "2024-01-01 10:00:00"), (2, 0, 2, "2024-01-01 11:00:00"), (1, 0, 3, "2024-01-03 10:00:00")])
    glob = {r.kafka_offset: r.date_end for r in ah.agent_history(raw).collect()}
    per = {r.kafka_offset: r.date_end for r in ah.agent_history(raw, per_agent=True).collect()}
    assert glob == {1: dt.date(2024, 1, 1), 2: dt.date(2024, 1, 3), 3: None}
    assert per == {1: dt.date(2024, 1, 3), 2: None, 3: None}


def test_repeated_last_message_gives_next_date_once(spark):
    raw = _raw(spark, [(1, 0, 1, "2024-01-01 10:00:00"), (1, 0, 1, "2024-01-01 10:00:00"), (1, 0, 2, "2024-01-02 10:00:00")])
    ends = sorted((r.kafka_offset, str(r.date_end)) for r in ah.agent_history(raw).collect())
    assert ends == [(1, "2024-01-01"), (1, "2024-01-02"), (2, "None")]


def test_upsert_equals_rebuild_and_is_idempotent(spark, sf001):
    from pyspark.sql import functions as F

    from ledgerflow.functions.columns import parse_change_time
    from ledgerflow.sources.tables import read_named

    raw = read_named(spark, sf001, "raw_sales_agent")
    t = parse_change_time("k_timestamp")
    old = raw.where(t < F.lit(dt.datetime(2024, 6, 1)))
    batch = raw.where(~(t < F.lit(dt.datetime(2024, 6, 1))) | t.isNull())
    from ledgerflow.sources.sinks import stage

    once = stage(ah.upsert_history(stage(ah.agent_history(old), "h0"), batch), "h1")
    twice = ah.upsert_history(once, batch)
    full = ah.agent_history(raw)
    cols = full.columns
    assert sorted(map(tuple, once.select(*cols).collect()), key=repr) == sorted(map(tuple, full.collect()), key=repr)
    assert sorted(map(tuple, twice.select(*cols).collect()), key=repr) == sorted(map(tuple, full.collect()), key=repr)


def test_partition_upsert_equals_rebuild_and_is_idempotent(spark, sf001, tmp_path):
    import os

    from pyspark.sql import functions as F

    from ledgerflow.functions.columns import parse_change_time, ts_lit
    from ledgerflow.sources.tables import read_named

    raw = read_named(spark, sf001, "raw_sales_agent")
    before = F.coalesce(parse_change_time("k_timestamp") < ts_lit(dt.datetime(2024, 6, 1)), F.lit(False))
    path = str(tmp_path / "history")
    ah.write_history(ah.agent_history(raw.where(before)), path)
    untouched = sorted(os.listdir(os.path.join(path, "date_start=2024-03-01")))
    days = ah.upsert_history_partitions(spark, path, raw.where(~before))
    assert min(days) >= dt.date(2024, 5, 1)
    assert sorted(os.listdir(os.path.join(path, "date_start=2024-03-01"))) == untouched
    full = sorted(map(tuple, ah.agent_history(raw).collect()), key=repr)
    assert sorted(map(tuple, ah.read_history(spark, path).collect()), key=repr) == full
    ah.upsert_history_partitions(spark, path, raw.where(~before))
    assert sorted(map(tuple, ah.read_history(spark, path).collect()), key=repr) == full
