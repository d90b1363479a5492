"""Repair of conversations whose turns are missing, empty, repeated or out of order.

A repaired conversation alternates between user and assistant, ends with the assistant and may start
with one system turn. The cheapest way there is a shortest path through a lattice: a node says how
many turns have been read and which role comes next, an arc is an edit with its cost.

The path is found by an auction. Every node has a price, at first a lower bound, that never exceeds
what its best arc leads to. A path grows from its start: its last node extends it along its best arc if its
price equals that arc's cost plus the next node's price; otherwise the node raises its price to that
and the path contracts by one node. Starts are taken from the end of the conversation backwards, so
a path may stop as soon as it meets a node whose price is final, and the work grows with the number
of turns. In the end every price is the cost of what remains, and the arcs without slack are exactly
those of cheapest repairs; among these the repair with the least edit letters is traced.

Only one character for each turn takes part in this, so a long conversation takes little memory
in its task; texts stay distributed until the repaired turns fetch them.

Turns are ordered by ``turn``, nulls first, then by role and a digest of role and text; repeated
rows stay. Null roles and texts count as empty. Rows without a conversation id are left out. Other
columns aren't read, whatever their names."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.sinks import stage
from .ordered_digests import ordered_digests

DELETE, INSERT, KEEP, REROLE = "DIKR"
REROLE_COST, DELETE_COST, INSERT_COST, CUT_COST = 2, 3, 2, 1

# Where a repaired conversation can stand: nothing yet, or after a turn of this role.
START, SYSTEM, USER, ASSISTANT = range(4)
# The turn that may be made there, and where a kept turn leads by the first letter of its role.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}

# One character for each turn: the first letter of its role (x for others), a capital if it is cut
# off, or a dash if it must go.
MUST_GO = "-"


def arcs(codes: str, read: int, state: int) -> Iterator[tuple[str, int, int, int]]:
    """Edits possible at a node, by letter: ``(letter, cost, turns read after it, state after it)``."""
    if read < len(codes):
        code = codes[read]
        yield DELETE, DELETE_COST, read + 1, state
    yield INSERT, INSERT_COST, read, NEXT[state]
    if read < len(codes) and code != MUST_GO:
        cut = CUT_COST if code.isupper() else 0
        if (state, code.lower()) in KEPT:
            yield KEEP, cut, read + 1, KEPT[state, code.lower()]
        yield REROLE, REROLE_COST + cut, read + 1, NEXT[state]


def auction_prices(codes: str) -> list[int]:
    """What each node's cheapest completion costs, at ``4 * turns read + state``."""
    prices = [0] * (4 * len(codes) + 4)
    final = bytearray(len(prices))
    final[4 * len(codes) + START] = final[4 * len(codes) + ASSISTANT] = 1  # a repaired conversation may end here
    for start in range(len(prices) - 1, -1, -1):
        if start % 4 == 3 and start + 4 < len(prices):
            # No completion from here costs less than the cheapest one after the next turn.
            prices[start - 3 : start + 1] = [min(prices[start + 1 : start + 5])] * 4
        path = [start]
        while not final[path[-1]]:
            node = path[-1]
            least, best = min((cost + prices[4 * read + state], 4 * read + state) for _, cost, read, state in arcs(codes, *divmod(node, 4)))
            if prices[node] == least:
                path.append(best)
                continue
            prices[node] = least
            if len(path) > 1:
                path.pop()
        for node in path:
            final[node] = 1
    return prices


@lru_cache(maxsize=1 << 14)
def cheapest_repair(codes: str) -> tuple[int, str, list[int], list[str | None]]:
    """Cost, edit letters, and per repaired turn its source (0 if inserted) and its new role, if any.

    Of several cheapest repairs it is the one whose letters come first in ASCII order."""
    prices = auction_prices(codes)
    letters, sources, roles = [], [], []
    read, state = 0, START
    while not (read == len(codes) and state in (START, ASSISTANT)):
        price = prices[4 * read + state]
        letter, _, after, made = next(a for a in arcs(codes, read, state) if a[1] + prices[4 * a[2] + a[3]] == price)
        if letter != DELETE:
            sources.append(0 if letter == INSERT else after)
            roles.append(None if letter == KEEP else ROLES[made])
        letters.append(letter)
        read, state = after, made
    return prices[START], "".join(letters), sources, roles


def mark_turns(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """``id, turn, place, role, digest, fault, illegal, later``: each turn's place in its conversation
    (from 1), its first fault if any, whether its role can't follow the one before it, and whether
    its number is larger than the one before it. Texts are replaced by digests."""
    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    content = text.rlike(r"[^\x20\x09-\x0D]")
    whole = text.rlike(r"[.!?][\x20\x09-\x0D]*\z")
    rows = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"),
        F.col(turn_col).alias("turn"),
        role.alias("role"),
        turn_digest(role, text).alias("digest"),
        F.when(~content, "blank").alias("blank"),
        F.when(~whole, "truncated").alias("truncated"),
    )
    order = Window.partitionBy("id").orderBy(F.col("turn").asc_nulls_first(), "role", "digest")
    same = Window.partitionBy("id", "digest").orderBy("place")
    initials = F.concat(F.lag(F.left("role", F.lit(1))).over(order), F.left("role", F.lit(1)))
    placed = rows.select(
        "*",
        F.row_number().over(order).alias("place"),
        F.coalesce(~initials.isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))).alias("later"),
    )
    repeated = F.when(F.row_number().over(same) > 1, "duplicate")
    return placed.withColumn("fault", F.coalesce("blank", repeated, "truncated")).drop("blank", "truncated")


def turn_digest(role, text):
    """A digest that tells turns of different role or text apart."""
    return F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))


def plan_repairs(marked: DataFrame) -> DataFrame:
    """``id, cost, audit, sources, roles``: the cheapest repair of each conversation."""
    initial = F.left("role", F.lit(1))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    code = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(F.col("fault").isNotNull(), F.upper(known)).otherwise(known)
    codes = marked.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("place", code.alias("code")))).alias("turns"))
    codes = codes.select("id", F.array_join("turns.code", "").alias("codes"))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            plans = pd.DataFrame([cheapest_repair(c) for c in batch["codes"]], columns=["cost", "audit", "sources", "roles"])
            yield pd.concat([batch[["id"]], plans], axis=1)

    id_type = marked.schema["id"].dataType.simpleString()
    return codes.mapInPandas(solve, f"id {id_type}, cost long, audit string, sources array<int>, roles array<string>")


def repaired_turns(turns: DataFrame, marked: DataFrame, plans: DataFrame, id_col: str, role_col: str, text_col: str) -> DataFrame:
    """``id, place, role, text`` of every turn of the repaired conversations."""
    made = plans.select("id", F.posexplode(F.arrays_zip("sources", "roles")).alias("place", "edit"))
    made = made.select("id", (F.col("place") + 1).alias("place"), F.col("edit.sources").alias("source"), F.col("edit.roles").alias("role"))
    kept = made.where("source > 0").join(marked.select("id", F.col("place").alias("source"), F.col("role").alias("old"), "digest"), ["id", "source"])
    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    texts = turns.select(F.col(id_col).alias("id"), turn_digest(role, text).alias("digest"), text.alias("text"))
    # A kept turn is never a repetition, so it takes its text from any row with its digest.
    texts = texts.groupBy("id", "digest").agg(F.first("text").alias("text"))
    filled = kept.join(texts, ["id", "digest"]).select("id", "place", F.coalesce("role", "old").alias("role"), "text")
    return filled.unionByName(made.where("source = 0").select("id", "place", "role", F.lit("").alias("text")))


def repair_conversations(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """The repaired turns (``id_col, place, role, text``) and a report with one row per conversation.

    The report counts missing turn numbers (``gaps``), turns by their first fault (``blank``,
    ``duplicate``, ``truncated``) and roles that can't follow the one before (``illegal``), and gives
    the repair's ``cost``, its edits (``audit``) and ``repaired_sha256``, the digest of its
    ``role:text`` lines. ``conversations`` may list further ids in ``id_col``: those without any turn
    are reported with zeros, no edits and the digest of an empty text."""
    marked = stage(mark_turns(turns, id_col, turn_col, role_col, text_col), "marked-turns")
    plans = stage(plan_repairs(marked), "repair-plans")
    repaired = repaired_turns(turns, marked, plans, id_col, role_col, text_col)
    digests = ordered_digests(repaired.withColumn("line", F.concat_ws(":", "role", "text")), "id", ["place"], "line")
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("later"), F.lit(0))
    faults = [F.count_if(F.col("fault").eqNullSafe(f)).alias(f) for f in ("blank", "duplicate", "truncated")]
    counts = marked.groupBy("id").agg(gaps.cast("long").alias("gaps"), *faults, F.count_if("illegal").alias("illegal"))
    report = counts.join(plans.select("id", "cost", "audit"), "id").join(digests.withColumnRenamed("sha256", "repaired_sha256"), "id", "left")
    if conversations is not None:
        listed = conversations.select(F.col(id_col).alias("id")).where("id is not null").distinct()
        report = listed.join(report, "id", "full")
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    report = report.select(
        F.col("id").alias(id_col),
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in numbers],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
    return repaired.withColumnRenamed("id", id_col), report
