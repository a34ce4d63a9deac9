"""The trie of conversation beginnings against one that is built turn by turn."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from merchrank.llm import conversation_trie
from merchrank.llm.conversation_trie import in_order, prefix_trie, subtree_totals

SCHEMA = "text string, conv_id long, role string, turn long, depth string"


def made_turns() -> list[tuple]:
    """Invented chat turns: shared beginnings, copies, a long conversation, NULL
    in each column, repeated rows and equal turn numbers."""
    rng = random.Random(3)
    rows = []
    for conv in range(-20, 60):
        start = rng.randrange(4)
        for turn in range(rng.randint(1, 7)):
            text = f"greeting {start}" if turn < 3 else rng.choice(["yes", "no", "çà", ""])
            rows.append((text, conv, "user" if turn % 2 else "assistant", turn, "x"))
    rows += [(f"line {i // 150}", 70, "user", i, None) for i in range(300)]
    rows += [(f"line {i // 150}", 71, "user", i, None) for i in range(250)]
    rows += [("same", conv, "user", 0, None) for conv in range(1000, 1700)]
    rows += [(None, 80, None, None, None), ("after", 80, "user", 0, None), ("after", 80, "user", 0, None),
             ("b", 81, "user", 4, None), ("a", 81, "user", 4, None), ("lost", None, "user", 0, None)]
    return rows


def by_hand(rows: list[tuple], more: list[int]) -> set[tuple]:
    turns = defaultdict(list)
    for text, conv, role, turn, _ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, kids = defaultdict(list), defaultdict(set)
    for conv in sorted({*turns, *more}):
        path = tuple(t[2:] for t in sorted(turns.get(conv, [])))
        for d in range(len(path) + 1):
            members[path[:d]].append((conv, d == len(path)))
            if d:
                kids[path[:d - 1]].add(path[:d])
    saved, leaves, out = defaultdict(int), defaultdict(int), set()
    for node in sorted(members, key=len, reverse=True):
        saved[node] += (len(members[node]) - 1) * len(node[-1][1] if node else "")
        leaves[node] += not kids[node]
        if node:
            saved[node[:-1]] += saved[node]
            leaves[node[:-1]] += leaves[node]
        ends = ",".join(str(c) for c, end in members[node] if end)
        out.add((members[node][0][0], len(node), members[node[:-1]][0][0] if node else None,
                 len(members[node]), len(kids[node]), leaves[node], saved[node],
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("block", [4_096, 7])
def test_trie(spark, monkeypatch, block):
    monkeypatch.setattr(conversation_trie, "BLOCK_TURNS", block)
    rows = made_turns()
    turns = in_order(spark.createDataFrame(rows, SCHEMA))
    silent = spark.createDataFrame([(5,), (300,), (301,)], "conv_id long")
    got = prefix_trie(turns, silent)
    assert got.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                           "saved_tokens", "ends_sha256"]
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found))
    assert set(found) == by_hand(rows, [5, 300, 301])


def test_no_conversations(spark):
    assert prefix_trie(in_order(spark.createDataFrame([], SCHEMA))).collect() == []


def test_totals_of_any_tree(spark):
    """Chains, stars and random trees, several roots, negative ids and values."""
    rng = random.Random(8)
    up = {(0, 0): None, (1, 0): None, (-7, 0): None}
    for i in range(40):
        up[(i, i + 1)] = (i - 1, i) if i else (0, 0)
    up |= {(100 + i, 1): (1, 0) for i in range(50)}
    for i in range(200):
        parent = rng.choice(list(up))
        up[(1000 - 7 * i, parent[1] + 1)] = parent
    value = {node: rng.randint(-5, 9) for node in up}
    total, leaves, kids = dict(value), defaultdict(int), defaultdict(int)
    for node in sorted(up, key=lambda n: -n[1]):
        leaves[node] += not kids[node]
        if up[node]:
            kids[up[node]] += 1
            total[up[node]] += total[node]
            leaves[up[node]] += leaves[node]
    tree = spark.createDataFrame(
        [(node, parent, value[node]) for node, parent in up.items()],
        "node struct<id:long,depth:long>, up struct<id:long,depth:long>, cost long")
    got = subtree_totals(tree, ["cost"]).select(F.col("node.*"), "n_children", "n_leaves", "cost").collect()
    assert {((r.id, r.depth), r.n_children, r.n_leaves, r.cost) for r in got} == {
        (n, kids[n], leaves[n], total[n]) for n in up}
    assert len(got) == len(up)
