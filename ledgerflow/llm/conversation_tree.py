"""Tree of shared conversation beginnings, to see what processing each beginning once would save.

Conversations are sorted by their turns and cut into shards. Each shard writes its tree as balanced
parentheses, one pair for each node in preorder. Finding a node's closing parenthesis delimits its
subtree: blocks with the least excess of opening over closing ones are skipped as a whole until one
reaches the excess sought. Counting "()" pairs up to both ends gives the subtree's leaves, and
cumulative arrays give its conversations and savings.

Neighbouring shards share the nodes that the last path of one and the first path of the next have in
common, their spine. Such nodes are added up over the shards, less what both sides counted.

Turns are ordered by ``turn``, nulls first, then by role and a digest; repeated rows stay. Null roles
and texts count as empty. A turn is told by a 128-bit digest of role and text, so texts aren't
shuffled. Conversations without turns belong to the root only. Rows without a conversation id are
left out. Other columns aren't read, whatever their names."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.sinks import stage

# A turn in a path: a digest of 16 bytes and the length of its text in 8 bytes. Paths sort by turns.
TURN_BYTES, DIGEST_BYTES = 24, 16
BLOCK = 64
# Turns that the paths of one shard have together, unless a single path has more.
SHARD_TURNS = 40_000
# Ids of one path that are gathered in a row lie in a range of this many numbers, as a power of 2.
ID_RANGE_BITS = 10
# Copies of a spine node, so that the many children of a node are joined by several tasks.
SPINE_COPIES = 64

NODE = """node binary, parent binary, depth long, first_id long, parent_first_id long, n_convs long, n_children long,
    n_leaves long, saved_bytes long, ends_sha256 string, spine boolean, first_path binary, last_path binary"""
ROOT = bytes(16)


def child_key(parent: bytes, turn: bytes) -> bytes:
    """Key of the node that ``turn`` leads to; it depends on all turns from the root."""
    return hashlib.blake2b(parent + turn, digest_size=16).digest()


def split_turns(path: bytes) -> list[bytes]:
    return [path[at : at + TURN_BYTES] for at in range(0, len(path), TURN_BYTES)]


def text_bytes(turn: bytes) -> int:
    return int.from_bytes(turn[DIGEST_BYTES:], "big")


def common_turns(a: list[bytes], b: list[bytes]) -> int:
    """With how many equal turns two paths begin."""
    return next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def find_close(excess: np.ndarray, opened: np.ndarray) -> np.ndarray:
    """Position of the closing parenthesis of each opening one.

    ``excess`` counts opening less closing ones up to each position, so the closing one is the next
    position where it is one less than at the opening one."""
    padded = np.full(-(-len(excess) // BLOCK) * BLOCK, np.iinfo(np.int64).max)
    padded[: len(excess)] = excess
    blocks = padded.reshape(-1, BLOCK)
    lowest, wanted = blocks.min(axis=1), excess[opened] - 1

    def in_block(block: np.ndarray, since: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        hit = (blocks[block] == wanted[:, None]) & (np.arange(BLOCK) >= (since - block * BLOCK)[:, None])
        return np.where(hit.any(axis=1), block * BLOCK + hit.argmax(axis=1), -1)

    closed = in_block((opened + 1) // BLOCK, opened + 1, wanted)
    far = np.flatnonzero(closed < 0)
    block = (opened[far] + 1) // BLOCK + 1
    moving = np.arange(len(far))
    while len(moving):  # blocks that stay above the excess sought are skipped as a whole
        moving = moving[lowest[block[moving]] > wanted[far[moving]]]
        block[moving] += 1
    closed[far] = in_block(block, block * BLOCK, wanted[far])
    return closed


def shard_nodes(paths: list[list[bytes]], first_ids: list[int], counts: list[int], digests: list[str]) -> pd.DataFrame:
    """The nodes of the tree that distinct, sorted paths make, with what this shard adds to each."""
    signs, keys, parents, depths, sizes, begins = [1], [ROOT], [-1], [0], [0], [0]
    ends: list[str | None] = [None]
    open_nodes, before, spine = [0], [], set()
    for i, path in enumerate(paths):
        shared = common_turns(before, path)
        signs += [-1] * (len(open_nodes) - 1 - shared)
        del open_nodes[shared + 1 :]
        for turn in path[shared:]:
            signs.append(1)
            keys.append(child_key(keys[open_nodes[-1]], turn))
            parents.append(open_nodes[-1])
            depths.append(len(open_nodes))
            sizes.append(text_bytes(turn))
            begins.append(i)
            ends.append(None)
            open_nodes.append(len(keys) - 1)
        ends[open_nodes[-1]] = digests[i]
        if i in (0, len(paths) - 1):
            spine.update(open_nodes)
        before = path
    signs += [-1] * len(open_nodes)

    sign = np.array(signs)
    opened = np.flatnonzero(sign == 1)
    closed = find_close(np.cumsum(sign), opened)
    leaves_before = np.concatenate([[0], np.cumsum((sign[:-1] == 1) & (sign[1:] == -1)), [0]])
    nodes = np.arange(len(keys))
    after = nodes + (closed - opened + 1) // 2  # the first node behind the subtree
    begin = np.array(begins)
    end = np.append(begin, len(paths))[after]  # each path but the first opens a node, so subtrees hold runs of paths
    members = np.concatenate([[0], np.cumsum(counts)])
    n_convs = members[end] - members[begin]
    saved = np.concatenate([[0], np.cumsum((n_convs - 1) * np.array(sizes))])
    lowest = np.minimum.reduceat(np.append(first_ids, np.iinfo(np.int64).max), np.stack([begin, end], axis=1).ravel())[::2]
    found = pd.DataFrame(
        {
            "node": keys,
            "parent": [None if p < 0 else keys[p] for p in parents],
            "depth": depths,
            "first_id": lowest,
            "parent_first_id": pd.array([None if p < 0 else lowest[p] for p in parents], dtype="Int64"),
            "n_convs": n_convs,
            "n_children": np.bincount(np.array(parents[1:], dtype=np.int64), minlength=len(keys)),
            "n_leaves": leaves_before[closed] - leaves_before[opened],
            "saved_bytes": saved[after] - saved[nodes],
            "ends_sha256": ends,
            "spine": np.isin(nodes, list(spine)),
            "first_path": None,
            "last_path": None,
        }
    )
    found.loc[0, "first_path"], found.loc[0, "last_path"] = b"".join(paths[0]), b"".join(paths[-1])
    return found


def encode_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Nodes of all shards from a sorted stream of paths. A path's ids may be spread over rows; their
    digest is taken as they pass."""
    paths: list[list[bytes]] = []
    first_ids, counts, digests, turns, current = [], [], [], 0, None
    for batch in batches:
        for path, ids, n, first in zip(batch["path"], batch["ids"], batch["n"], batch["first_id"]):
            if path == current:
                digests[-1].update(b"," + ids.encode())
                counts[-1] += n
                continue
            if turns >= SHARD_TURNS:
                yield shard_nodes(paths, first_ids, counts, [d.hexdigest() for d in digests])
                paths, first_ids, counts, digests, turns = [], [], [], [], 0
            current = path
            paths.append(split_turns(path))
            first_ids.append(first)
            counts.append(n)
            digests.append(hashlib.sha256(ids.encode()))
            turns += len(paths[-1])
    if paths:
        yield shard_nodes(paths, first_ids, counts, [d.hexdigest() for d in digests])


def correct_spines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What neighbouring shards counted twice, for each node that the last path of one (``before``)
    shares with the first path of the next: children, leaves and bytes said to be needed once."""
    for batch in batches:
        rows = []
        for before, path in zip(batch["before"], batch["first_path"]):
            last = split_turns(before)
            shared = last[: common_turns(last, split_turns(path))]
            sizes = [text_bytes(turn) for turn in shared]
            key, parent, needed = ROOT, None, sum(sizes)  # the root has no text of its own
            for depth in range(len(shared) + 1):
                if depth > 0:
                    key, parent = child_key(key, shared[depth - 1]), key
                if depth > 1:
                    needed -= sizes[depth - 2]
                rows.append((key, parent, depth, 0, -int(depth < len(shared)), -int(len(shared) == len(last)), needed))
        yield pd.DataFrame(rows, columns=["node", "parent", "depth", "n_convs", "n_children", "n_leaves", "saved_bytes"])


def sorted_paths(turns: DataFrame, conversations: DataFrame | None, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """``path, ids, n, first_id``: the distinct paths in order, with the conversations that take each
    whole path. The ids of a common path are spread over rows, in order."""
    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    piece = F.concat(digest, F.lpad(F.hex(F.octet_length(text).cast("long")), 16, "0"))
    rows = turns.select(F.col(id_col).cast("long").alias("id"), F.struct(F.col(turn_col).alias("turn"), role.alias("role"), piece.alias("piece")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(id_col).cast("long").alias("id"), F.lit(None).alias("t")))
    taken = rows.where("id is not null").groupBy("id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    taken = taken.select("id", F.unhex(F.array_join("turns.piece", "")).alias("path"), F.shiftright("id", ID_RANGE_BITS).alias("range"))
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("id")), lambda i: i.cast("string")), ",")
    grouped = taken.groupBy("path", "range").agg(ids.alias("ids"), F.count("*").alias("n"), F.min("id").alias("first_id"))
    return grouped.repartitionByRange("path").sortWithinPartitions("path", "range").select("path", "ids", "n", "first_id")


def shared_beginnings(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``id_col`` is the smallest conversation that begins so, ``depth`` the number of turns,
    ``parent_...`` the same id for the sequence without its last turn, ``n_convs`` how many conversations
    begin so, ``n_children`` and ``n_leaves`` the sequences one turn longer and those that nothing
    continues, ``saved_bytes`` the UTF-8 bytes of text that needn't be read again from here on if each
    sequence is read once, and ``ends_sha256`` the digest of the comma-joined ids of conversations that
    end here. ``conversations`` may list further ids, which have no turns. Without any conversation
    there is no row."""
    parts = stage(sorted_paths(turns, conversations, id_col, turn_col, role_col, text_col).mapInPandas(encode_shards, NODE), "tree-shards")
    # One row for each shard: few, so they may be put in order by one task.
    seams = parts.where("first_path is not null").select("first_path", F.lag("last_path").over(Window.orderBy("first_path")).alias("before"))
    twice = seams.where("before is not null").mapInPandas(
        correct_spines, "node binary, parent binary, depth long, n_convs long, n_children long, n_leaves long, saved_bytes long"
    )
    totals = ["n_convs", "n_children", "n_leaves", "saved_bytes"]
    spine = stage(
        parts.where("spine").unionByName(twice, allowMissingColumns=True).groupBy("node").agg(
            *[F.max(c).alias(c) for c in ("parent", "depth", "ends_sha256")],
            F.min("first_id").alias("first_id"),
            *[F.sum(c).alias(c) for c in totals],
        ),
        "tree-spine",
    )
    columns = ["node", "parent", "depth", "first_id", "parent_first_id", *totals, "ends_sha256"]
    nodes = parts.where("not spine").select(columns).unionByName(spine.withColumn("parent_first_id", F.lit(None).cast("long")).select(columns))
    # A parent's smallest id is final within its shard unless it is a spine node.
    parents = spine.select(F.col("node").alias("parent"), F.col("first_id").alias("whole_first_id"), F.explode(F.sequence(F.lit(0), F.lit(SPINE_COPIES - 1))).alias("copy"))
    copied = nodes.withColumn("copy", F.pmod(F.xxhash64("node"), F.lit(SPINE_COPIES)).cast("int"))
    return copied.join(parents, ["parent", "copy"], "left").select(
        F.col("first_id").alias(id_col),
        "depth",
        F.coalesce("whole_first_id", "parent_first_id").alias(f"parent_{id_col}"),
        *totals,
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
