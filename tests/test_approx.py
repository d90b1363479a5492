"""Approximate queries against exact DuckDB answers: same groups, estimates within bounds."""

import pytest

from ledgerflow.jobs import facts, rounds

from .compare import duck


def _by_key(counter, nkeys):
    out = {}
    for row, n in counter.items():
        out[row[:nkeys]] = row[nkeys:]
    return out


@pytest.mark.parametrize(
    "job, sql, keys",
    [
        (facts.fact_distinct_players_approx,
         "SELECT strftime(shard_date, '%Y%m') AS year_month, site_id, count(DISTINCT player_id)::DOUBLE AS exact "
         "FROM fact_overview GROUP BY ALL", ["year_month", "site_id"]),
    ],
)
def test_distinct_estimates_within_five_percent(spark, sf001, job, sql, keys):
    got = {tuple(r[k] for k in keys): r for r in job(spark, sf001).collect()}
    rel = duck(sf001).sql(sql)
    want = {tuple(row[:len(keys)]): row[len(keys)] for row in rel.fetchall()}
    assert set(got) == set(want)
    for k, exact in want.items():
        est = list(got[k].asDict().values())[-1]
        assert abs(est - exact) <= 0.05 * exact + 1e-9, (k, est, exact)


def test_bet_quantiles_within_one_percent_of_rank(spark, sf001):
    con = duck(sf001)
    values = {}
    for setup, type_, bet in con.sql("SELECT setup, type, total_bet FROM game_rounds WHERE total_bet IS NOT NULL").fetchall():
        values.setdefault((setup, type_), []).append(bet)
    got = {(r.setup, r.type): r for r in rounds.round_bet_quantiles_approx(spark, sf001).collect()}
    assert set(got) == set(values)
    for key, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = getattr(got[key], name)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks, (key, name, v)
            exact_rank = q * n
            assert min(abs(r - exact_rank) for r in ranks) <= max(0.01 * n, 1), (key, name)
