import datetime as dt

import pytest

from ledgerflow.jobs import rounds
from ledgerflow.plans import round_load as rl

from .compare import assert_same_rows, duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize(
    "job, sql",
    [
        (rounds.round_load_plan, rounds.ROUND_LOAD_PLAN_SQL),
        (rounds.load_rounds_auto, rounds.LOAD_ROUNDS_AUTO_SQL),
        (rounds.load_rounds_backfill, rounds.LOAD_ROUNDS_BACKFILL_SQL),
        (rounds.load_rounds_for_tenants, rounds.LOAD_ROUNDS_FOR_TENANTS_SQL),
        (rounds.round_partition_inventory, rounds.ROUND_PARTITION_INVENTORY_SQL),
        (rounds.validate_round_sources, rounds.VALIDATE_ROUND_SOURCES_SQL),
        (rounds.round_daily_totals, rounds.ROUND_DAILY_TOTALS_SQL),
        (rounds.reconcile_round_load, rounds.RECONCILE_ROUND_LOAD_SQL),
        (rounds.session_daily_activity, rounds.SESSION_DAILY_ACTIVITY_SQL),
    ],
)
def test_round_jobs_match_reference_sql(spark, sf001, con, job, sql):
    assert_same_rows(job(spark, sf001), con, sql)


def test_tenant_lists_are_checked():
    assert rl.tenants_from_lists(" a, b", "1 ,3") == [rl.Tenant("a", 1), rl.Tenant("b", 3)]
    with pytest.raises(ValueError):
        rl.tenants_from_lists("a,b", "1")
    with pytest.raises(ValueError):
        rl.tenants_from_lists("a,b", "1,1")


def test_auto_plan_windows(spark):
    # Target ends Jan 4; auto run on Jan 10 from Jan 1 reloads Jan 8-10 only.
    # Made-up target rows for the test.
    target = spark.createDataFrame(
        [(1, dt.date(2024, 1, 4), dt.datetime(2024, 1, 4, 12))], "setup smallint, date date, created_at timestamp_ntz"
    )
    plan = rl.load_plan(spark, target, [rl.Tenant("a", 1)], "a", dt.date(2024, 1, 1), as_of=dt.date(2024, 1, 10))
    assert [p[1] for p in plan] == [dt.date(2024, 1, 8), dt.date(2024, 1, 9), dt.date(2024, 1, 10)]
    assert plan[0][5] == dt.datetime(2024, 1, 1)
    # Newest loaded row Jan 9 00:02 -> reload from Jan 8 23:57, days from Jan 8.
    target = spark.createDataFrame(
        [(1, dt.date(2024, 1, 9), dt.datetime(2024, 1, 9, 0, 2))], "setup smallint, date date, created_at timestamp_ntz"
    )
    plan = rl.load_plan(spark, target, [rl.Tenant("a", 1)], "a", dt.date(2024, 1, 1), as_of=dt.date(2024, 1, 10))
    assert {p[5] for p in plan} == {dt.datetime(2024, 1, 8, 23, 57)}
    assert [p[1] for p in plan] == [dt.date(2024, 1, 8), dt.date(2024, 1, 9), dt.date(2024, 1, 10)]
    plan = rl.load_plan(spark, target, [rl.Tenant("a", 1)], "a", dt.date(2024, 1, 10), as_of=dt.date(2024, 1, 10))
    assert {p[5] for p in plan} == {dt.datetime(2024, 1, 10)} and [p[1] for p in plan] == [dt.date(2024, 1, 10)]


def _source(spark, rows):
    # Made-up tenant rounds for the test.
    return spark.createDataFrame(
        [(bytes([i]), "spin", False, 1, None, 1, None, b"s", ts, setup, schema) for i, (ts, setup, schema) in enumerate(rows)],
        "id binary, type string, bonus boolean, round int, total_bet decimal(38,2), lines smallint, win decimal(38,2), "
        "session_id binary, created_at timestamp_ntz, setup smallint, tenant_schema string",
    )


def test_backfill_replaces_range_and_empties_days(spark, tmp_path):
    day = dt.date(2024, 1, 10)
    target = str(tmp_path / "round")
    old = spark.createDataFrame(
        [(b"\x01", "spin", None, 1, None, 1, None, b"s", dt.datetime(2024, 1, 10, 5), 1, day, False),
         (b"\x02", "spin", None, 1, None, 1, None, b"s", dt.datetime(2024, 1, 10, 6), 2, day, True),
         (b"\x03", "spin", None, 1, None, 1, None, b"s", dt.datetime(2024, 1, 11, 6), 1, dt.date(2024, 1, 11), True)],
        rl.ROUND_TARGET,
    )
    old.write.partitionBy("date").parquet(target)
    # Tenant 1's source: one row on Jan 10 at 23:59:59.999 (inside) and one at .9995 (outside);
    # nothing left on Jan 11, so that day is emptied for tenant 1.
    src = _source(spark, [(dt.datetime(2024, 1, 10, 23, 59, 59, 999000), 1, "a"),
                          (dt.datetime(2024, 1, 11, 23, 59, 59, 999500), 1, "a")])
    rl.load_rounds(spark, target, src, [rl.Tenant("a", 1)], "m", dt.date(2024, 1, 10), dt.date(2024, 1, 11), dt.date(2024, 1, 12))
    got = sorted((r.setup, str(r.created_at), r.valid) for r in rl.read_target(spark, target).collect())
    assert got == [(1, "2024-01-10 23:59:59.999000", True), (2, "2024-01-10 06:00:00", True)]
    # A rerun of the same explicit range changes nothing.
    rl.load_rounds(spark, target, src, [rl.Tenant("a", 1)], "m", dt.date(2024, 1, 10), dt.date(2024, 1, 11), dt.date(2024, 1, 12))
    assert sorted((r.setup, str(r.created_at), r.valid) for r in rl.read_target(spark, target).collect()) == got


def test_setup_mismatch_raises_before_writing(spark, tmp_path):
    target = str(tmp_path / "round")
    src = _source(spark, [(dt.datetime(2024, 1, 10, 8), 2, "a")])
    with pytest.raises(ValueError, match="setup"):
        rl.load_rounds(spark, target, src, [rl.Tenant("a", 1)], "m", dt.date(2024, 1, 10), dt.date(2024, 1, 10), dt.date(2024, 1, 10))
    assert rl.read_target(spark, target).count() == 0


def test_tenant_load_lag_matches_sql(spark, sf001, con):
    assert_same_rows(rounds.tenant_load_lag(spark, sf001), con, rounds.TENANT_LOAD_LAG_SQL)


def test_ensure_target_creates_missing_and_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "round")
    first = rl.ensure_round_target(spark, path)
    assert first.columns == rl.ROUND_TARGET_COLUMNS and first.count() == 0
    again = rl.ensure_round_target(spark, path)
    assert again.count() == 0 and rl.read_target(spark, path).columns == rl.ROUND_TARGET_COLUMNS


def test_daily_replay_equals_chained_reference_sql(spark, sf001):
    import duckdb

    con = duckdb.connect()
    for t in ("tenant_setups", "game_rounds"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    con.execute(f"CREATE TABLE staged_rounds AS SELECT * FROM read_parquet('{sf001}/staged_rounds.parquet')")
    active = "SELECT trim(schema_name) AS setup_list, setup FROM tenant_setups WHERE is_active"
    for day in range(22, 31):
        as_of = dt.date(2024, 6, day)
        sql = rounds._round_load_result_sql(rounds._round_load_sql(
            active, str(as_of - dt.timedelta(days=2)), str(as_of), "2024-06-01", str(as_of), True, str(as_of)))
        con.execute(f"CREATE TABLE next_target AS {sql}")
        con.execute("DROP TABLE staged_rounds")
        con.execute("ALTER TABLE next_target RENAME TO staged_rounds")
    assert_same_rows(rounds.replay_round_loads_daily(spark, sf001), con, "SELECT * FROM staged_rounds")


def test_round_load_journal_records_every_step(spark, sf001):
    journal = rounds.round_load_journal(spark, sf001).collect()
    runs = {r.run_id for r in journal}
    assert len(runs) == 2
    assert all(r.planned_at <= r.staged_at <= r.done_at for r in journal)
    auto_plan = rounds.round_load_plan(spark, sf001).count()
    tenants = len(rl.tenants_from_registry(rounds.read_named(spark, sf001, "tenant_setups")))
    assert len(journal) == auto_plan + tenants * 11
