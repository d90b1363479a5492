"""Reports and repairs: against reference SQL, and on small made-up tables for their corner cases."""

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from ledgerflow.jobs import agents, calculations, facts, rounds
from ledgerflow.operators.components import connected_components
from ledgerflow.operators.medians import exact_medians
from ledgerflow.plans import agent_identity, round_load, round_repair
from ledgerflow.plans.game_affinity import shared_counts
from ledgerflow.plans.calculation_inputs import accepted_documents
from ledgerflow.plans.calculation_reconcile import reconcile_documents
from ledgerflow.plans.session_spells import play_spells
from ledgerflow.sources.tables import read_named

from .compare import assert_same_rows, duck

WITH_SQL = [
    (rounds.repair_round_target, rounds.REPAIR_ROUND_TARGET_SQL),
    (agents.agent_monthly_headcount, agents.AGENT_MONTHLY_HEADCOUNT_SQL),
    (facts.player_retention_cohorts, facts.PLAYER_RETENTION_COHORTS_SQL),
    (facts.game_affinity, facts.GAME_AFFINITY_SQL),
    (rounds.session_play_spells, rounds.SESSION_PLAY_SPELLS_SQL),
]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", WITH_SQL, ids=lambda v: getattr(v, "__name__", ""))
def test_equals_sql(spark, request, tables, job, sql):
    folder = request.getfixturevalue(tables)
    assert_same_rows(job(spark, folder), duck(folder), sql)


def test_repair_lists_differing_days_once(spark, sf001, monkeypatch):
    target = rounds.working_target(spark, sf001, "repair-twice")
    source, tenants = read_named(spark, sf001, "game_rounds"), rounds._registry_tenants(spark, sf001)
    written = []
    overwrite = round_load.overwrite_partitions
    monkeypatch.setattr(round_load, "overwrite_partitions", lambda df, *a: (written.append({r.date for r in df.select("date").distinct().collect()}), overwrite(df, *a)))
    differing = round_repair.repair_rounds(spark, target, source, tenants)
    assert differing and written[0] <= {day for _, day in differing}
    assert round_repair.repair_rounds(spark, target, source, tenants) == []
    assert len(written) == 1


def test_repair_refuses_rows_of_another_tenant(spark, sf001):
    target = rounds.working_target(spark, sf001, "repair-foreign")
    before = round_load.read_target(spark, target).count()
    foreign = read_named(spark, sf001, "game_rounds").withColumn("setup", F.lit(99).cast("smallint"))
    with pytest.raises(round_load.SetupMismatch):
        round_repair.repair_rounds(spark, target, foreign, rounds._registry_tenants(spark, sf001))
    assert round_load.read_target(spark, target).count() == before


def groups_by_union(rows):
    """Smallest linked id of each id, by merging sets."""
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for row in rows:
        if row["id"] is None:
            continue
        for field in agent_identity.IDENTIFYING:
            value = (row[field] or "").strip(" ").lower()
            if value:
                parent[root((1, field, value))] = root((0, row["id"]))
    found = {}
    for i in {r["id"] for r in rows} - {None}:
        found.setdefault(root((0, i)), []).append(i)
    return {i: (min(g), len(g)) for g in found.values() for i in g}


def test_identity_groups_of_chains_and_common_values(spark):
    fields = agent_identity.IDENTIFYING
    # Made-up agents: a long chain, one value that very many share, empty values, and agents of their own.
    rows = [dict.fromkeys(fields) | {"id": i, "email": f"e{i // 2}", "taxId": f" T{(i + 1) // 2} "} for i in range(300)]
    rows += [dict.fromkeys(fields, "") | {"id": i, "mobileNum": "+10"} for i in range(1000, 3000)]
    rows += [dict.fromkeys(fields, " ") | {"id": i} for i in range(5000, 5010)] + [dict.fromkeys(fields, "e1") | {"id": None}]
    random.Random(4).shuffle(rows)
    log = spark.createDataFrame([tuple(r[c] for c in ["id", *fields]) for r in rows], f"id long, {', '.join(f'{c} string' for c in fields)}")
    got = {r.id: (r.group_id, r.agents) for r in agent_identity.identity_groups(log).collect()}
    assert got == groups_by_union(rows)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_identity_groups_and_master_records(spark, request, tables):
    folder = request.getfixturevalue(tables)
    log = read_named(spark, folder, "raw_sales_agent")
    expected = groups_by_union([r.asDict() for r in log.collect()])
    assert {r.id: (r.group_id, r.agents) for r in agents.agent_identity_groups(spark, folder).collect()} == expected
    records = agents.agent_master_records(spark, folder).collect()
    assert {(r.group_id, r.agents) for r in records} == set(expected.values()) and len(records) == len(set(expected.values()))
    rows = {}
    order = "k_timestamp", "k_partition", "kafka_offset", "kafka_topic"
    for r in agents.ah.parse_agent_log(log).where("id is not null").collect():
        rows.setdefault(expected[r.id][0], []).append(r)
    for record in records:
        own = rows[record.group_id]
        assert record.last_change == max((r.k_timestamp for r in own if r.k_timestamp), default=None)
        for field in agent_identity.MASTER_FIELDS:
            known = [r for r in own if (r[field] or "").strip(" ")]
            newest = max(known, key=lambda r: (r.k_timestamp is not None, *(r[c] or dt.datetime.min if c == "k_timestamp" else r[c] for c in order)), default=None)
            assert record[field] == (newest and newest[field]), (record.group_id, field)


def test_components_of_links_without_ids(spark):
    links = spark.createDataFrame([(2, 1), (3, None), (5, 5)], "id long, other long")
    assert {tuple(r) for r in connected_components(links, "id", "other").collect()} == {(1, 1), (2, 1), (5, 5)}


def test_exact_medians_of_odd_even_and_empty_groups(spark):
    rng = random.Random(6)
    groups = {"one": [7], "two": [1, 4], "same": [3] * 9 + [5] * 9, "none": [], None: [2, 9, 10], "large": [rng.randrange(400) for _ in range(5000)]}
    rows = [(g, v) for g, values in groups.items() for v in [*values, None]]
    got = {r.g: r.median for r in exact_medians(spark.createDataFrame(rows, "g string, v long").repartition(7), ["g"], "v").collect()}
    assert got == {g: statistics.median(v) for g, v in groups.items() if v}


def test_reconcile_finds_all_states(spark):
    """Made-up documents and table rows, with a thousand attributes."""
    day = dt.datetime(2024, 5, 1)
    millis = lambda t: int((t - dt.datetime(1970, 1, 1)).total_seconds() * 1000)

    def document(oid, inputs, days=0):
        items = ",".join(f'{{"name":"{n}","value":"{v}"}}' for n, v in inputs)
        at = millis(day + dt.timedelta(days=days))
        return (f'{{"_id":{{"$oid":"{oid}"}},"created_date":{{"$date":1}},"last_modified_date":{{"$date":{at}}},"inputs":[{items}]}}',)

    many = [(f"a{i}", f"v{i}") for i in range(1000)]
    docs = [document("same", many), document("other", [*many[:998], ("a998", "x"), ("new", "y")]), document("late", many, 1), document("early", many, -1), document("gone", []), document("empty", [("e", "")])]
    names = [n for n, _ in many]
    row = lambda oid: (oid, day, day, *[v for _, v in many])
    table = [row("same"), row("same"), row("other"), row("late"), row("early"), row("orphan"), ("empty", day, day, *["not applicable"] * 1000)]
    schema = "calculation_oid string, created_date timestamp_ntz, last_modified_date timestamp_ntz, " + ", ".join(f"{n} string" for n in names)
    found = reconcile_documents(accepted_documents(spark.createDataFrame(docs, "json_string string")), spark.createDataFrame(table, schema))
    states = sorted(((r.calculation_oid, r.differing, r.state) for r in found.collect()), key=str)
    assert states == sorted([
        ("same", 0, "current"), ("same", 0, "current"), ("other", 3, "differs"), ("late", 0, "stale"), ("early", 0, "ahead"),
        ("orphan", None, "orphan"), ("gone", None, "missing"), ("empty", 0, "current"),
    ], key=str)


def test_reconcile_after_a_whole_load(spark, sf001):
    counts = {r.state: r["count"] for r in calculations.reconcile_calculation_inputs(spark, sf001).groupBy("state").count().collect()}
    assert counts["missing"] > 0 and counts["stale"] > 0


def test_shared_players_across_blocks(spark):
    """Made-up players, one of them of every game, with sets cut into blocks of three games."""
    rng = random.Random(8)
    played = {p: set(rng.sample(range(20), rng.randrange(1, 9))) for p in range(40)} | {99: set(range(20))}
    rows = [(p, g) for p, games in played.items() for g in games] * 2 + [(None, 1), (5, None)]
    facts_rows = spark.createDataFrame(rows, "player_id long, game_id long").repartition(5)
    got = {(r.game_a, r.game_b): r.shared_players for r in shared_counts(facts_rows, block_games=3).collect()}
    assert got == {(a, b): sum({a, b} <= games for games in played.values()) for a in range(20) for b in range(a, 20)}


def test_spells_end_after_more_than_the_break(spark):
    start = dt.datetime(1969, 12, 31, 23, 10)  # times before 1970 count backwards
    offsets = [0, 30, 30, 60, 90.0001, 91, 200]
    rows = [(b"s", start + dt.timedelta(minutes=m), 1) for m in offsets] + [(None, start, 1), (b"t", None, 1)]
    table = spark.createDataFrame(rows, "session_id binary, created_at timestamp_ntz, bet int")
    found = play_spells(table.selectExpr("session_id", "created_at", "cast(bet as decimal(38,2)) total_bet", "cast(null as decimal(38,2)) win"))
    assert [(r.spell, r.rounds, int(r.total_bet), r.win) for r in found.orderBy("spell").collect()] == [(1, 4, 4, None), (2, 2, 2, None), (3, 1, 1, None)]
