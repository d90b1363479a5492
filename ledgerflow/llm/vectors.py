"""Near-duplicate embeddings by dual traversal of cover trees.

Equal vectors are collapsed first. The distinct ones are dealt into blocks around pivots; each
block becomes a cover tree, whose levels have halving radii, and two trees are compared level by
level: a pair of nodes is dropped as soon as their distance minus both covering radii exceeds the
distance that the cosine threshold allows. What remains are exactly the pairs at or above it.

Vectors that are null, empty or zero, or hold a null or a component that isn't finite, link with
nothing. Vectors of different lengths don't link. Repeated vectors link with each other."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import stage
from ..operators.components import connected_components

LEVELS = (1.0, 0.5, 0.25, 0.125)
LEAF = 32
TILE = 1024
# A node is split no further if, of its first members, more than this share would be centres of their own.
TRIED, MOST_CENTRES = 512, 0.75
# Blocks whose trees one task builds together, on either side of a comparison.
GROUP_BLOCKS = 4


def is_comparable(vector: Column) -> Column:
    """Whether a vector has a direction: no null, only finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one, in double precision; scaled first, so extreme ones keep their direction."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def distance(cosine: np.ndarray) -> np.ndarray:
    """Distance of unit vectors from their cosine."""
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * cosine))


class Node:
    """A centre, the members it covers, how far the farthest is, and the nodes of the next level."""

    __slots__ = ("centre", "members", "radius", "children")

    def __init__(self, points: np.ndarray, centre: int, members: np.ndarray, level: int = 0):
        self.centre, self.members = centre, members
        self.radius = float(distance(points[members] @ points[centre]).max())
        self.children = cover(points, members, centre, level) if len(members) > LEAF and level < len(LEVELS) and self.radius > 0 else []


def cover(points: np.ndarray, members: np.ndarray, first: int, level: int) -> list[Node]:
    """Nodes of one level: centres that lie farther apart than its radius, each member with the
    nearest centre before it. The parent's centre comes first, which nests the levels.

    None are made if they would hardly group the members, as with vectors in random directions: there,
    comparing members at once is cheaper than comparing as many centres first."""
    order = np.concatenate([[first], members[members != first]])
    centres = np.array([first])
    nearest = np.zeros(len(order), dtype=np.int64)
    least = math.cos(2 * math.asin(LEVELS[level] / 2))
    for at in range(0, len(order), 256):
        if at >= TRIED and len(centres) > MOST_CENTRES * at:
            return []
        block = order[at : at + 256]
        close = points[block] @ points[centres].T
        best, owner = close.max(axis=1), close.argmax(axis=1)
        among = points[block] @ points[block].T
        fresh: list[int] = []
        for k in range(len(block)):
            if fresh and among[k, fresh].max() > best[k]:
                best[k], owner[k] = among[k, fresh].max(), len(centres) + int(among[k, fresh].argmax())
            if best[k] < least:
                owner[k] = len(centres) + len(fresh)
                fresh.append(k)
        nearest[at : at + 256] = owner
        centres = np.concatenate([centres, block[fresh]])
    groups = np.split(order[np.argsort(nearest, kind="stable")], np.cumsum(np.bincount(nearest, minlength=len(centres)))[:-1])
    return [Node(points, int(c), g, level + 1) for c, g in zip(centres, groups)]


def near_pairs(a: np.ndarray, b: np.ndarray, left: list[Node], right: list[Node], least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of points of ``a`` and ``b`` whose cosine is at least ``least``, by dual traversal."""
    reach = math.sqrt(2.0 - 2.0 * least) + 1e-9
    for i in range(0, len(left), TILE):
        rows = left[i : i + TILE]
        row_points, row_radius = a[[n.centre for n in rows]], np.array([n.radius for n in rows])
        for j in range(0, len(right), TILE):
            columns = right[j : j + TILE]
            cosine = row_points @ b[[n.centre for n in columns]].T
            # Node pairs within reach: first those that even the widest nodes allow, then each pair by its own radii.
            radius = np.array([n.radius for n in columns])
            widest = min(2.0, reach + row_radius.max() + radius.max())
            x, y = np.nonzero(cosine >= 1.0 - widest**2 / 2.0)
            close = distance(cosine[x, y]) <= reach + row_radius[x] + radius[y]
            for p, q in zip(x[close], y[close]):
                n, m = rows[p], columns[q]
                if n.children or m.children:
                    yield from near_pairs(a, b, n.children or [n], m.children or [m], least)
                else:
                    yield from member_pairs(a, b, n.members, m.members, least)


def member_pairs(a: np.ndarray, b: np.ndarray, left: np.ndarray, right: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of members of two leaves, a tile at a time."""
    others = b[right].T
    for i in range(0, len(left), TILE):
        members = left[i : i + TILE]
        u, v = np.nonzero(a[members] @ others >= least)
        if len(u):
            yield members[u], right[v]


class Links:
    """Links between numbered points: how many copies each is linked to, and who is connected."""

    def __init__(self, copies: np.ndarray):
        self.copies, self.linked = copies, np.zeros(len(copies), dtype=np.int64)
        self.parent = np.arange(len(copies))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def add(self, a: np.ndarray, b: np.ndarray, both_ways: bool) -> None:
        np.add.at(self.linked, a, self.copies[b])
        if both_ways:
            np.add.at(self.linked, b, self.copies[a])
        for i, j in zip(a.tolist(), b.tolist()):
            x, y = self.root(i), self.root(j)
            if x != y:
                self.parent[max(x, y)] = min(x, y)


def compare_blocks(blocks: list[tuple[np.ndarray, np.ndarray, np.ndarray]], pairs: list[tuple[int, int]], least: float) -> pd.DataFrame:
    """Links within and between blocks: ``id``, linked copies, and a connected id (``to``).

    A block is its vectors, ids and numbers of copies, sorted by id; ``pairs`` says which blocks to
    compare, a block with itself included. Each block's tree is built once."""
    points = [unit(v) for v, _, _ in blocks]
    trees = [[Node(p, 0, np.arange(len(p)))] for p in points]
    ids, copies = np.concatenate([b[1] for b in blocks]), np.concatenate([b[2] for b in blocks])
    links, shift = Links(copies), np.concatenate([[0], np.cumsum([len(p) for p in points])])
    for i, j in pairs:
        for a, b in near_pairs(points[i], points[j], trees[i], trees[j], least):
            if i == j:
                a, b = a[a != b], b[a != b]  # both orders occur, so each adds one side
            links.add(a + shift[i], b + shift[j], both_ways=i != j)
    roots = np.array([links.root(i) for i in range(len(ids))])
    found = np.flatnonzero(links.linked > 0)
    return pd.DataFrame({"id": ids[found], "linked": links.linked[found], "to": ids[roots[found]]})


def near_duplicate_vectors(
    vectors: DataFrame,
    least_cosine: float = 0.95,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_vectors: int = 4096,
    most_blocks: int = 8192,
) -> DataFrame:
    """``id_col``, ``n_links`` (other vectors at ``least_cosine`` or above) and ``component_id`` (the
    smallest id reachable by links) of every vector.

    Blocks hold about ``block_vectors`` distinct vectors, more where there would otherwise be over
    ``most_blocks`` blocks; their centres and radii are all the driver sees. Block pairs are compared unless their
    covering radii rule out any link. A task compares a few blocks with a few others, so a dense
    group of vectors spreads over many tasks."""
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = rows.where(is_comparable(F.col("vector")))
    distinct = stage(usable.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    per_block = max(block_vectors, math.ceil(distinct.count() / most_blocks))
    blocks = stage(into_blocks(distinct, per_block), "vector-blocks")
    pairs = close_blocks(blocks, least_cosine)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("block").reset_index(drop=True)
        opened = []
        for packed, ids, copies in zip(group["packed"], group["ids"], group["copies"]):
            opened.append((np.frombuffer(packed).reshape(len(ids), -1), np.array(ids), np.array(copies)))
        centres, radii, side = np.stack(group["centre"]), group["radius"].to_numpy(), group["part"].to_numpy()
        close = within_reach(centres, radii, centres, radii, least_cosine)
        across = side[0] != side[-1]  # blocks of one part are compared with each other in that part's own task
        chosen = [(i, j) for i in range(len(group)) for j in range(i, len(group)) if close[i, j] and (side[i] != side[j]) == across]
        return compare_blocks(opened, chosen, least_cosine)

    id_type = rows.schema["id"].dataType.simpleString()
    links = stage(blocks.join(pairs, "block").groupBy("pair").applyInPandas(compare, f"id {id_type}, linked long, to {id_type}"), "vector-links")
    components = connected_components(links, "id", "to")
    linked = links.groupBy("id").agg(F.sum("linked").alias("linked"))
    found = distinct.join(linked, "id", "left").join(components, "id", "left")
    classes = found.select("vector", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "id").alias("component"))
    known = usable.join(classes, "vector").select("id", "n", "component")
    rest = rows.where(~is_comparable(F.col("vector"))).select("id", F.lit(0).cast("long").alias("n"), F.col("id").alias("component"))
    return known.union(rest).select(F.col("id").alias(id_col), F.col("n").alias("n_links"), F.col("component").alias("component_id"))


def into_blocks(distinct: DataFrame, per_block: int) -> DataFrame:
    """Blocks of at most about ``per_block`` vectors of one length: those nearest to the same pivot.

    Returns ``block, ids, copies, packed`` (the vectors as bytes), ``centre`` and ``radius``."""
    sizes = {r.size: r["count"] for r in distinct.groupBy(F.size("vector").alias("size")).count().collect()}
    pivots = {}
    for size, n in sizes.items():
        drawn = distinct.where(F.size("vector") == size).orderBy(F.xxhash64("vector")).limit(min(1024, math.ceil(n / per_block)))
        pivots[size] = unit(np.array([r.vector for r in drawn.select("vector").collect()]))

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cells = np.zeros(len(batch), dtype=np.int64)
            lengths = batch["vector"].map(len).to_numpy()
            for size in np.unique(lengths):
                at = np.flatnonzero(lengths == size)
                cells[at] = (unit(np.stack(batch["vector"].iloc[at])) @ pivots[size].T).argmax(axis=1)
            yield batch.assign(size=lengths, cell=cells)

    celled = distinct.mapInPandas(nearest, f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in distinct.schema)}, size int, cell long")
    celled = stage(celled, "vector-cells")
    parts = celled.groupBy("size", "cell").agg(F.ceil(F.count("*") / per_block).alias("parts"))
    dealt = celled.join(parts, ["size", "cell"]).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id")
        points = np.stack(group["vector"])
        units = unit(points)
        centre = unit(units.mean(axis=0, keepdims=True) + 1e-12)[0]
        first = group.iloc[0]
        return pd.DataFrame(
            {
                "block": [f"{first['size']}-{first['cell']}-{first['part']}"],
                "size": [first["size"]],
                "ids": [group["id"].to_numpy()],
                "copies": [group["copies"].to_numpy()],
                "packed": [points.tobytes()],
                "centre": [centre],
                "radius": [float(distance(units @ centre).max())],
            }
        )

    id_type = distinct.schema["id"].dataType.simpleString()
    schema = f"block string, size int, ids array<{id_type}>, copies array<long>, packed binary, centre array<double>, radius double"
    return dealt.groupBy("size", "cell", "part").applyInPandas(pack, schema)


def within_reach(centres: np.ndarray, radii: np.ndarray, others: np.ndarray, other_radii: np.ndarray, least: float) -> np.ndarray:
    """Which blocks' covering radii allow a link to which others."""
    reach = math.sqrt(2.0 - 2.0 * least) + 1e-9
    return distance(centres @ others.T) - radii[:, None] - other_radii[None] <= reach


def close_blocks(blocks: DataFrame, least: float) -> DataFrame:
    """``block, part, pair``: blocks are put in parts of a few; a part takes part in each ``pair`` of
    parts in which some block may be linked to one of the other part."""
    nodes = blocks.select("block", "size", "centre", "radius").orderBy("size", "block").toPandas()
    nodes["part"] = nodes.groupby("size").cumcount() // GROUP_BLOCKS

    def partners(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for block, size in batch.itertuples(index=False):
                same = nodes[nodes["size"] == size]
                part = same.loc[same["block"] == block, "part"].iloc[0]
                own = same[same["part"] == part]
                close = within_reach(np.stack(own["centre"]), own["radius"].to_numpy(), np.stack(same["centre"]), same["radius"].to_numpy(), least)
                for other in sorted({part, *same["part"][close.any(axis=0)]}):
                    found.append((block, part, f"{size}-{min(part, other)}-{max(part, other)}"))
            yield pd.DataFrame(found, columns=["block", "part", "pair"])

    return blocks.select("block", "size").mapInPandas(partners, "block string, part long, pair string")
