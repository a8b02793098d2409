"""The prefix trie against one built from dictionaries."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from starframe.llm import prefix_trie as trie

TURNS = "conv_id long, turn int, role string, text string, depth int"


def by_hand(conversations):
    """``conversations`` maps ids to lists of (role, text)."""
    members = defaultdict(set)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(conv)
    found = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        leaves = sum(not any(len(m) == len(n) + 1 and m[:-1] == n for m in below) for n in below)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        found.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                   sum(len(n) == len(node) + 1 for n in below), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return found


@pytest.mark.parametrize("shard_turns", [1_000_000, 60, 7])
def test_nodes_match_a_plain_trie(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(trie, "SHARD_TURNS", shard_turns)
    draw = random.Random(shard_turns)
    conversations = {draw.randrange(10_000): [(draw.choice(["user", "assistant"]), draw.choice(["", "a", "é", "b" * 50]))
                                              for _ in range(draw.choice([0, 1, 2, 3, 6]))] for _ in range(120)}
    conversations |= {20_000 + i: [("user", "hello")] * 3 for i in range(40)} | {30_000: [("user", "x")] * 90}
    rows = [(c, t, role, text, 0) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = trie.prefix_trie(spark.createDataFrame(rows, TURNS), ids).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == by_hand(conversations)


def test_odd_turns(spark):
    """Null and repeated turn numbers, null roles, texts and ids."""
    rows = [(1, 2, "user", "b", 0), (1, None, None, None, 0), (1, 2, "user", "b", 0), (None, 1, "user", "a", 0), (2, 1, "", "", 0)]
    ids = spark.createDataFrame([(1,), (2,), (2,), (None,), (3,)], "conv_id long")
    got = trie.prefix_trie(spark.createDataFrame(rows, TURNS), ids).collect()
    assert set(map(tuple, got)) == by_hand({1: [("", ""), ("user", "b"), ("user", "b")], 2: [("", "")], 3: []})
    assert trie.prefix_trie(spark.createDataFrame(rows, TURNS), ids.limit(0)).count() == 0
    assert len(trie.prefix_trie(spark.createDataFrame([], TURNS), ids).collect()) == 1


def test_closing_parentheses_of_large_trees():
    draw = np.random.default_rng(1)
    for n in (1, 2, 70, 5_000):
        depth = np.zeros(n, np.int64)
        for i in range(1, n):
            depth[i] = draw.integers(1, depth[i - 1] + 2) if draw.random() < 0.3 else depth[i - 1] + 1
        want = [next((j for j in range(i + 1, n) if depth[j] <= depth[i]), n) - i for i in range(n)]
        assert trie.subtree_sizes(depth).tolist() == want
