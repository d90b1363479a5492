"""Conversation operators against plain versions of their rules. All conversations are made up for the tests."""

import hashlib
import heapq
import itertools
import random

import pytest

from ledgerflow.llm import conversation_tree as tree
from ledgerflow.llm.conversation_repair import cheapest_repair, repair_conversations

TURN = "conv_id long, turn long, role string, text string, place string, id string, digest string, node string"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def made_up_turns(spark, rows):
    """Turns with further columns whose names the operators use inside."""
    return spark.createDataFrame([(*r, "x", "y", "z", "n") for r in rows], TURN)


def plain_repair(codes):
    """Cheapest edits by searching all edit sequences in order of cost, then of letters."""
    queue = [(0, "", 0, "")]
    seen = set()
    while queue:
        cost, letters, read, last = heapq.heappop(queue)
        if read == len(codes) and last in ("", "a"):
            return cost, letters
        if (read, last) in seen:
            continue
        seen.add((read, last))
        heapq.heappush(queue, (cost + 2, letters + "I", read, NEXT[last]))
        if read < len(codes):
            code, cut = codes[read], int(codes[read].isupper())
            heapq.heappush(queue, (cost + 3, letters + "D", read + 1, last))
            if code != "-":
                heapq.heappush(queue, (cost + 2 + cut, letters + "R", read + 1, NEXT[last]))
                if code.lower() == NEXT[last] or (code.lower() == "s" and last == ""):
                    heapq.heappush(queue, (cost + cut, letters + "K", read + 1, code.lower()))


def test_repairs_are_the_cheapest_and_first_by_letters():
    for n in range(5):
        for codes in map("".join, itertools.product("suaxUA-", repeat=n)):
            assert cheapest_repair(codes)[:2] == plain_repair(codes), codes


def test_long_conversations_take_time_in_proportion():
    codes = "".join(random.Random(1).choices("suaxSUA-", k=20_000))
    cost, letters, sources, roles = cheapest_repair(codes)
    assert cost > 0 and len(sources) == len(roles) == sum(letter != "D" for letter in letters)


def test_repaired_turns_and_report(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
        (2, 0, "user", "Hi."), (2, 1, "user", "Hi."), (2, 4, "assistant", "So"), (2, None, "assistant", None),
        (3, 5, "user", " \t"), (4, None, None, "What?"), (None, 1, "user", "Lost."),
    ]
    ids = spark.createDataFrame([(1,), (9,), (None,), (9,)], "conv_id long")
    repaired, report = repair_conversations(made_up_turns(spark, rows), ids)
    texts = {1: ["system:Be kind.", "user:Hi.", "assistant:Hello!"], 2: ["user:Hi.", "assistant:So"], 3: [], 4: [], 9: []}
    found = {i: [] for i in texts}
    for r in sorted(repaired.collect(), key=lambda r: (r.conv_id, r.place)):
        found[r.conv_id].append(f"{r.role}:{r.text}")
    assert found == texts
    digest = lambda lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    expected = {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 1, 1, 1, 7, "DKDK"), 3: (0, 1, 0, 0, 0, 3, "D"),
        4: (0, 0, 0, 0, 0, 3, "D"), 9: (0, 0, 0, 0, 0, 0, ""),
    }
    assert {r.conv_id: tuple(r)[1:] for r in report.collect()} == {i: (*e, digest(texts[i])) for i, e in expected.items()}


def plain_tree(conversations):
    nodes = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(conv)
    found = []
    for path, members in nodes.items():
        below = [p for p in nodes if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[: len(p)] == p and q != p for q in nodes)]
        saved = sum((len(nodes[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = sorted(c for c in members if len(conversations[c]) == len(path))
        digest = hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()
        parent = min(nodes[path[:-1]]) if path else None
        found.append((min(members), len(path), parent, len(members), len(children), len(leaves), saved, digest))
    return sorted(found, key=str)


@pytest.mark.parametrize("shard_turns, id_range_bits", [(40_000, 10), (1, 1), (6, 0)])
def test_shared_beginnings_equal_plain_tree(spark, monkeypatch, shard_turns, id_range_bits):
    monkeypatch.setattr(tree, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(tree, "ID_RANGE_BITS", id_range_bits)
    rng = random.Random(shard_turns)
    turns = [("user", "Hé"), ("assistant", "Yes."), ("user", ""), ("", "Yes.")]
    conversations = {c: [("system", "Same.")] * (c % 3 > 0) + [rng.choice(turns) for _ in range(rng.randrange(5))] for c in range(150)}
    conversations |= {c: [turns[0], turns[1]] for c in range(1000, 1100)} | {7: [], 8: [turns[0]] * 300}
    rows = [(c, None if t == 0 else t, role or None, text or None) for c, made in conversations.items() for t, (role, text) in enumerate(made)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = tree.shared_beginnings(made_up_turns(spark, [*rows, (None, 1, "user", "Lost.")]), ids).collect()
    assert sorted(map(tuple, got), key=str) == plain_tree(conversations)


def test_tables_without_rows(spark):
    none = made_up_turns(spark, []).where("false")
    assert tree.shared_beginnings(none).count() == 0
    assert [df.count() for df in repair_conversations(none)] == [0, 0]
