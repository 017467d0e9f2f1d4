"""The trie of shared conversation openings against a plain computation."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from changelens.llm.prefix_trie import decompose, numbered_turns, opening_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node string"


def _conversations() -> list[tuple]:
    """Made-up conversations: shared openings, copies, one long chain and one that leaves it
    late, null and repeated turns, and columns named like the operator's own."""
    rng = np.random.default_rng(5)
    rows = [(i, t, "user" if t % 2 == 0 else "assistant", f"t{rng.integers(3)}") for i in range(60) for t in range(i % 5 + 1)]
    rows += [(i, t, "user", f"chain {t}" if t < 70 or i == 100 else "leaves") for i in (100, 101) for t in range(90)]
    rows += [(200 + i, t, "user", "copy") for i in range(40) for t in range(3)]
    rows += [(300, None, None, None), (300, None, "user", "é\U0001f600"), (300, 1, "user", "x"), (300, 1, "user", "x"),
             (-8193, 0, None, "t1"), (None, 0, "user", "x")]
    return [(*row, "x", None) for row in rows]


def _plain(rows: list[tuple], others: list[int]) -> list[tuple]:
    turns = defaultdict(list, {i: [] for i in others})
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    members, children = defaultdict(list), defaultdict(set)
    ends = defaultdict(list)
    for conv in sorted(turns):
        path = tuple(t[1:] for t in sorted(turns[conv]))
        ends[path].append(str(conv))
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
            if depth:
                children[path[:depth - 1]].add(path[:depth])
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        out.append((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]),
                    len(children[node]), leaves[node], saved[node], hashlib.sha256(",".join(ends[node]).encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("part_nodes", [8, 5000])
def test_trie_equals_plain_computation(spark, part_nodes):
    rows, silent = _conversations(), [7000, 7001]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    ids = turns.where("conv_id IS NOT NULL").select("conv_id").union(spark.createDataFrame([(i,) for i in silent], "conv_id long"))
    got = opening_trie(numbered_turns(turns), ids, part_nodes).collect()
    assert sorted((tuple(r) for r in got), key=str) == _plain(rows, silent)


def test_no_conversations_make_no_trie(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert opening_trie(numbered_turns(none), none.select("conv_id")).collect() == []


def test_decomposition_sums_every_subtree():
    rng = np.random.default_rng(2)
    parent = np.array([-1 if i < 3 else rng.integers(max(0, i - 4), i) for i in range(300)])
    depth = np.zeros(300, np.int64)
    values, weight = rng.integers(-9, 9, (300, 2)), np.ones(300, np.int64)
    total = values.copy()
    for i in range(3, 300):
        depth[i] = depth[parent[i]] + 1
    for i in range(299, 2, -1):
        total[parent[i]] += total[i]
        weight[parent[i]] += weight[i]
    assert (decompose(parent, depth, weight, values) == total).all()
