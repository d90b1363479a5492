"""Nearest vectors against plain comparison of all vectors, on made-up vectors."""

import numpy as np
import pytest

from ledgerflow.llm import nearest_vectors as nearest

VECTOR = "vec_id long, embedding array<float>, id string, score string"


def made_up_vectors(spark, rows):
    return spark.createDataFrame([(i, v, "x", "y") for i, v in rows], VECTOR)


def plain_nearest(rows, queries, k):
    """The k nearest ids of each query with their cosines, ties to the smaller id."""
    ids = np.array([i for i, _ in rows])
    points = np.array([np.float32(v) for _, v in rows], dtype=np.float64)
    found = {}
    for q in queries:
        own = points[ids == q][0]
        cosine = (points * own).sum(axis=1) / np.sqrt((points**2).sum(axis=1) * (own**2).sum())
        order = [i for i in np.lexsort((ids, -cosine.round(12))) if ids[i] != q][:k]
        found[q] = [(int(ids[i]), cosine[i]) for i in order]
    return found


@pytest.mark.parametrize("cell", [1 << 20, 16_000])
def test_most_of_the_nearest_are_found(spark, monkeypatch, cell):
    monkeypatch.setattr(nearest, "CELL_COMPONENTS", cell)
    rng = np.random.default_rng(2)
    points = rng.standard_normal((3000, 32))
    points[:400] = points[0] + 0.1 * rng.standard_normal((400, 32))  # one dense group
    points[500:900] = points[500]  # copies
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    df = made_up_vectors(spark, rows)
    expected = plain_nearest(rows, range(0, 3000, 50), 5)
    got = {}
    for r in nearest.nearest_vectors(df, df.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    assert got.keys() == expected.keys() and all(len(v) == 5 for v in got.values())
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in expected[q]}) for q in expected)
    assert hits >= 0.95 * 5 * len(expected)
    assert [i for i, _ in got[500]] == [501, 502, 503, 504, 505]
    known = {(q, i): s for q, found in expected.items() for i, s in found}
    assert all(abs(s - known.get((q, i), s)) < 1e-12 for q, found in got.items() for i, s in found)


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [-1.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [inf, 1.0]),
        (7, [None, 1.0]), (8, []), (9, [1.0, 0.0, 0.0]), (None, [1.0, 0.0]), (10, [2.0, 0.0]), (11, [1e-30, 1e30]),
    ]
    df = made_up_vectors(spark, rows)
    got = [(r.query_id, r.rank, r.vec_id, round(r.score, 6)) for r in nearest.nearest_vectors(df, df).orderBy("query_id", "rank").collect()]
    assert [g for g in got if g[0] == 0] == [(0, 1, 10, 1.0), (0, 2, 1, 0.707107), (0, 3, 11, 0.0), (0, 4, 2, -1.0)]
    assert {g[0] for g in got} == {0, 1, 2, 10, 11}
    assert nearest.nearest_vectors(df.where("false"), df).count() == nearest.nearest_vectors(df, df.where("false")).count() == 0
