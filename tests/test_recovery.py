"""Loads that stop half way, reload emptied days, or meet rows they must refuse."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.incremental import new_run_id, record_journal
from ledgerflow.plans import agent_history as ah
from ledgerflow.plans import calculation_inputs as ci
from ledgerflow.plans import round_load as rl
from ledgerflow.session import run_folder
from ledgerflow.sources import jdbc, schemas
from ledgerflow.sources.tables import read_named, read_stream_table
from ledgerflow.streaming import agent_history as agent_stream
from ledgerflow.streaming import calculation_inputs as calc_stream

TENANT = rl.Tenant("one", 1)
DAY = dt.date(2024, 3, 1)


def made_up_rounds(spark, hours, setup=1, day=DAY):
    """Made-up source rounds of one tenant, one for each hour given."""
    rows = [(bytes([h]) * 16, h, dt.datetime.combine(day, dt.time(h)), setup, "one") for h in hours]
    found = spark.createDataFrame(rows, "id binary, round int, created_at timestamp_ntz, setup smallint, tenant_schema string")
    known = set(found.columns)
    return found.select(*[F.col(f.name) if f.name in known else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.GAME_ROUNDS.fields])


def stop_after_planning(spark, target, plan):
    entries = rl.plan_frame(spark, plan).withColumn("staged_path", F.lit("never written"))
    record_journal(spark, rl.journal_path(target), new_run_id(), "planned", entries)


def test_a_stopped_load_never_undoes_a_newer_one(spark):
    target = f"{run_folder(spark, 'stopped')}/round"
    rl.ensure_round_target(spark, target)
    old = made_up_rounds(spark, [1, 2])
    plan = rl.load_plan(spark, rl.read_target(spark, target), [TENANT], "m", DAY, DAY)
    staged = f"{run_folder(spark, 'stopped-staged')}/days"
    entries = rl.plan_frame(spark, plan).withColumn("staged_path", F.lit(staged))
    run_id = new_run_id()
    record_journal(spark, rl.journal_path(target), run_id, "planned", entries)
    rl.stage_plan(spark, target, rl.tenant_sources(old, rl.tenant_frame(spark, [TENANT])), plan, staged)
    record_journal(spark, rl.journal_path(target), run_id, "staged", entries)
    rl.load_rounds(spark, target, made_up_rounds(spark, range(1, 6)), [TENANT], "m", DAY, DAY)
    assert rl.read_target(spark, target).count() == 5
    assert rl.resume_loads(spark, target, old) == 0
    assert rl.read_target(spark, target).count() == 5


def test_an_empty_target_keeps_its_pending_load(spark):
    target = f"{run_folder(spark, 'pending')}/round"
    rl.ensure_round_target(spark, target)
    stop_after_planning(spark, target, rl.load_plan(spark, None, [TENANT], "m", DAY, DAY))
    rl.ensure_round_target(spark, target)
    assert rl.resume_loads(spark, target, made_up_rounds(spark, [3])) == 1
    assert rl.read_target(spark, target).count() == 1


def test_an_emptied_day_is_no_longer_a_partition(spark):
    target = f"{run_folder(spark, 'emptied')}/round"
    later = DAY + dt.timedelta(days=1)
    both = made_up_rounds(spark, [1]).union(made_up_rounds(spark, [2], day=later))
    rl.load_rounds(spark, target, both, [TENANT], "m", DAY, later)
    rl.load_rounds(spark, target, made_up_rounds(spark, [2], day=later), [TENANT], "m", DAY, DAY)
    days = {f.split("date=")[1][:10] for f in rl.read_target(spark, target).inputFiles()}
    assert days == {later.isoformat()}


def test_a_refused_load_is_not_tried_again(spark):
    target = f"{run_folder(spark, 'refused')}/round"
    wrong = made_up_rounds(spark, [1], setup=2)
    with pytest.raises(rl.SetupMismatch):
        rl.load_rounds(spark, target, wrong, [TENANT], "m", DAY, DAY)
    assert rl.resume_loads(spark, target, wrong) == 0
    assert {r.status for r in rl.read_journal(spark, target).collect()} == {"planned", "failed"}


def document(oid, modified, created=0, **inputs):
    """A made-up calculation document."""
    fields = {"_id": {"$oid": oid}, "last_modified_date": {"$date": modified}, "inputs": [{"name": k, "value": v} for k, v in inputs.items()]}
    return json.dumps(fields | ({"created_date": {"$date": created}} if created is not None else {}))


def documents(spark, *texts):
    return spark.createDataFrame([(t,) for t in texts], "json_string string")


def test_only_whole_valid_json_is_accepted(spark):
    good = document("a", 0, x="1")
    # Deliberately corrupted texts, made up for the test.
    texts = [good, good + " x", good + "," + good, good.replace('"', "'"), good.replace('"1"', "NaN"), good[:-1], "", document("b", 10**17)]
    reasons = [r.reject_reason for r in ci.parse_documents(documents(spark, *texts)).collect()]
    assert reasons == [None, *["malformed_json"] * 6, "bad_modified_date"]
    repeated = good[:-1] + ', "note": 1, "note": 2}'
    assert ci.accepted_documents(documents(spark, repeated)).count() == 1


def test_an_id_stays_unique_when_its_creation_date_appears(spark):
    path = f"{run_folder(spark, 'created')}/wide"
    day = 86_400_000
    for text in (document("a", 0, created=None, x="1"), document("a", day, created=5, x="2")):
        calc_stream.merge_document_batch(documents(spark, text), path)
    assert [(r.calculation_oid, r.x) for r in ci.read_target(spark, path).collect()] == [("a", "2")]


def test_a_late_document_does_not_bring_back_an_old_value(spark):
    path = f"{run_folder(spark, 'late')}/wide"
    day = 86_400_000
    for text in (document("a", 9 * day, x="new"), document("a", day, x="old")):
        calc_stream.merge_document_batch(documents(spark, text), path)
    assert [r.x for r in ci.read_target(spark, path).collect()] == ["new"]


def test_stored_empty_cells_stay_empty(spark):
    path = f"{run_folder(spark, 'cells')}/wide"
    table = ci.pivot_long(ci.long_inputs(ci.accepted_documents(documents(spark, document("a", 0, x="1", y="2"))), dt.date(1970, 1, 1), dt.date(1970, 1, 2)))
    stored = ci.write_target(table.withColumn("x", F.lit("")), path)
    assert [(r.x, r.y) for r in stored.collect()] == [("", "2")]


def test_more_names_than_a_pivot_allows(spark):
    names = {f"n{i:05d}": str(i) for i in range(10_050)}
    docs = ci.accepted_documents(documents(spark, document("a", 0, **names)))
    wide = ci.pivot_long(ci.long_inputs(docs, dt.date(1970, 1, 1), dt.date(1970, 1, 2)))
    path = f"{run_folder(spark, 'many-names')}/wide"
    wide.write.parquet(path)
    assert spark.read.parquet(path).select("n00007", "n10049").first() == ("7", "10049")


def test_a_message_delivered_again_in_a_later_batch_counts_twice(spark, sf001):
    raw = read_named(spark, sf001, "raw_sales_agent").where("id is not null and k_timestamp like '2024-%'").limit(1)
    path = f"{run_folder(spark, 'redelivered')}/latest"
    agent_stream.fold_batch(raw, path, 0)
    agent_stream.fold_batch(raw, path, 1)
    agent_stream.fold_batch(raw, path, 1)
    assert agent_stream.read_latest_table(spark, path).count() == ah.latest_per_day(raw.union(raw)).count() == 2


def test_a_stream_reads_a_table_of_several_files(spark, sf001, tmp_path):
    raw = read_named(spark, sf001, "raw_sales_agent")
    folder = str(tmp_path / "raw_sales_agent.parquet")
    raw.repartition(3).write.parquet(folder)
    stream = read_stream_table(spark, folder, schemas.RAW_SALES_AGENT, max_files_per_trigger=1)
    agent_stream.start_agent_latest_stream(stream, str(tmp_path / "latest"), str(tmp_path / "checkpoint")).awaitTermination()
    assert agent_stream.read_latest_table(spark, str(tmp_path / "latest")).count() == ah.latest_per_day(raw).count()


def test_only_a_missing_shard_table_is_skipped(spark, monkeypatch):
    monkeypatch.setattr(jdbc, "existing_tables", lambda *_: {"shard_20240101"})

    def read(_spark, _url, table, *_):
        assert table == "s.shard_20240101"
        raise ValueError("column bets does not exist")

    monkeypatch.setattr(jdbc, "read_jdbc_day", read)
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
    with pytest.raises(ValueError, match="bets"):
        jdbc.read_jdbc_days(spark, "", "s", "shard", days, ["bets"], "id", 0, 1, 1, {})
    assert jdbc.read_jdbc_days(spark, "", "s", "shard", days[1:], ["bets"], "id", 0, 1, 1, {}) is None


def test_a_large_partition_is_written_by_several_tasks(spark):
    path = f"{run_folder(spark, 'large-day')}/t"
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "200k")
    try:
        from ledgerflow.sources.sinks import overwrite_partitions

        rows = spark.range(0, 200_000, 1, 8).select("id", F.sha2(F.col("id").cast("string"), 256).alias("v"), F.lit("x").alias("day"))
        overwrite_partitions(rows, path, ["day"])
    finally:
        spark.conf.set(size, before)
    assert len([f for f in spark.read.parquet(path).inputFiles() if "part-" in os.path.basename(f)]) > 1
