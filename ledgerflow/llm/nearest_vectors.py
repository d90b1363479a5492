"""Nearest vectors by collision counting on single projections.

Vectors are dealt into cells. Each cell keeps, for every random direction, its vectors sorted by
their projection on it. A query looks at a window around its own projection in each sorted array and
counts in how many windows a vector lies. Vectors that lie in enough of them are compared exactly.
The windows widen (virtual rehashing: nothing is hashed again) until they are so wide for the
farthest of the nearest vectors found that a nearer one would have been counted too, but for a
chance of ``MISS``. Where a cell holds few vectors the windows grow over all of it, which makes the
answer exact.

Vectors that are null, empty or zero, or hold a null or a component that isn't finite, and rows
without an id take no part. Only vectors of equal length are compared. Ids are taken to be unique:
rows with the same id count as one vector, whose nearness is that of its nearest row, and are never
neighbours of each other. Other columns aren't read, whatever their names."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .vectors import is_comparable, unit

DIRECTIONS = 64
# Half the window's width over the distance it must cover: wider windows hold near vectors more surely.
REACH = 1.5
# The chance that a vector as near as the farthest one returned lies in too few windows to be compared.
MISS = 0.02
FIRST_WINDOW, WIDENING = 0.5, 1.8
# Components of the vectors of one cell, and of the queries that meet it in one task, and most vectors of a cell.
CELL_COMPONENTS = 1 << 20
CELL_VECTORS = 1 << 15
STRIP = 2048


def least_collisions(directions: int = DIRECTIONS, reach: float = REACH, miss: float = MISS) -> int:
    """In how many windows a vector lies at least, but for a chance of ``miss``.

    The projection of a difference on a random direction is normal, so it lies in each window with
    the same chance, and the number of windows is binomial."""
    inside = math.erf(reach / math.sqrt(2))
    below = 0.0
    for n in range(directions + 1):
        below += math.comb(directions, n) * inside**n * (1 - inside) ** (directions - n)
        if below > miss:
            return n
    return directions


class Cell:
    """Vectors with their sorted projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.norms = norms(vectors)
        self.directions = np.random.default_rng(7).standard_normal((vectors.shape[1], DIRECTIONS))
        projected = (unit(vectors) @ self.directions).T
        order = np.argsort(projected, axis=1)
        self.sorted = np.take_along_axis(projected, order, axis=1)
        # Where each vector stands in each sorted array.
        self.places = np.empty(order.shape, dtype=np.uint16)
        np.put_along_axis(self.places, order, np.arange(len(ids), dtype=np.uint16)[None], axis=1)

    def collisions(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """In how many of the windows, from place ``low`` up to ``high``, each vector lies."""
        counts = np.empty(len(self.ids), dtype=np.uint8)
        first, wide = low.astype(np.uint16)[:, None], (high - low).astype(np.uint16)[:, None]
        for at in range(0, len(counts), STRIP):  # strips stay in the processor's cache
            # Places before the window wrap round to large numbers.
            inside = self.places[:, at : at + STRIP] - first < wide
            np.add.reduce(inside.view(np.uint8), axis=0, dtype=np.uint8, out=counts[at : at + STRIP])
        return counts

    def cosines(self, members: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Cosine of each member to the query. Summed row by row, so equal vectors get equal results."""
        found = np.empty(len(members))
        for at in range(0, len(members), STRIP // 4):
            rows = members[at : at + STRIP // 4]
            found[at : at + STRIP // 4] = np.einsum("ij,j->i", self.vectors[rows], query) / self.norms[rows]
        return found / norms(query[None])[0]

    def nearest(self, query_id, query: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the ``k`` nearest vectors found, nearest first, ties by id."""
        at = unit(query[None])[0] @ self.directions
        known = np.zeros(len(self.ids), dtype=bool)
        ids, scores = self.ids[:0], np.zeros(0)
        width = FIRST_WINDOW
        while True:
            low, high = np.array([s.searchsorted(w) for s, w in zip(self.sorted, np.stack([at - width, at + width], axis=1))]).T
            fresh = np.flatnonzero((self.collisions(low, high) >= least) & ~known)
            known[fresh] = True
            fresh = fresh[self.ids[fresh] != query_id]
            ids = np.concatenate([ids, self.ids[fresh]])
            scores = np.concatenate([scores, self.cosines(fresh, query)])
            near = np.flatnonzero(scores >= np.partition(scores, -k)[-k]) if len(ids) > k else np.arange(len(ids))
            best = near[np.lexsort((ids[near], -scores[near]))[:k]]
            ids, scores = ids[best], scores[best]
            if (high - low).min() == len(self.ids):
                return ids, scores
            needed = REACH * math.sqrt(max(0.0, 2.0 - 2.0 * scores[-1])) if len(ids) == k else math.inf
            if width >= needed:
                return ids, scores
            width = min(width * WIDENING, needed)


def norms(vectors: np.ndarray) -> np.ndarray:
    """Lengths of vectors, also of very long and very short ones."""
    largest = np.abs(vectors).max(axis=1)
    return largest * np.sqrt(((vectors / largest[:, None]) ** 2).sum(axis=1))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows of ``vectors`` with the largest cosine to each
    row of ``queries``, other than the query's own; all of them where there are fewer.

    One task holds one cell of vectors and a bounded part of the queries, so all queries meet all
    vectors without one side being broadcast; only the ``k`` best of each cell are shuffled after."""

    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        return rows.where(F.col("id").isNotNull() & is_comparable(F.col("vector"))).withColumn("size", F.size("vector"))

    all_rows, asked = usable(vectors), usable(queries)

    def parts(df: DataFrame) -> int:
        total = df.agg(F.sum("size").alias("components"), F.count("*").alias("rows")).first()
        return max(1, math.ceil((total.components or 0) / CELL_COMPONENTS), math.ceil(total.rows / CELL_VECTORS))

    cells, groups = parts(all_rows), parts(asked)
    dealt = F.xxhash64("id", F.lit("deal"))
    held = all_rows.withColumn("cell", F.pmod(dealt, F.lit(cells))).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    sent = asked.withColumn("part", F.pmod(dealt, F.lit(groups)).cast("int")).withColumn("cell", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(cells - 1))))
    least = least_collisions()

    def search(members: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(members) and len(wanted):
            cell = Cell(members["id"].to_numpy(), np.stack(members["vector"]))
            for query_id, query in zip(wanted["id"], wanted["vector"]):
                found += [(query_id, i, s) for i, s in zip(*cell.nearest(query_id, query, k, least))]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    id_type = all_rows.schema["id"].dataType.simpleString()
    keys = ["size", "cell", "part"]
    best = held.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInPandas(search, f"query_id {id_type}, vec_id {id_type}, score double")
    merged = best.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
