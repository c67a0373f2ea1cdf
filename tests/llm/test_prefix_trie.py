"""The trie of first turns against plain dictionaries; all turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from pricepanel.llm import prefix_trie
from pricepanel.llm.parentheses import Parentheses


def every_node(conversations):
    """All nodes by definition, from {conv_id: [(role, text)]}."""
    members = defaultdict(list)
    for conv in sorted(conversations):
        for depth in range(len(conversations[conv]) + 1):
            members[tuple(conversations[conv][:depth])].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in sorted(members, key=len, reverse=True):
        leaves[path] += not children[path]
        if path:
            saved[path] += (len(members[path]) - 1) * len(path[-1][1].split())
            children[path[:-1]] += 1
            leaves[path[:-1]] += leaves[path]
            saved[path[:-1]] += saved[path]
    ends = {path: ",".join(str(c) for c in m if len(conversations[c]) == len(path)) for path, m in members.items()}
    return sorted((m[0], len(p), members[p[:-1]][0] if p else None, len(m), children[p], leaves[p], saved[p], hashlib.sha256(ends[p].encode()).hexdigest())
                  for p, m in members.items())


@pytest.mark.parametrize("shards", [1, 4, 25])
def test_nodes_equal_those_found_by_definition(spark, shards):
    pick = random.Random(shards)
    conversations = {c: [("user", "hello there")] * (c % 3 > 0) + [(pick.choice(["user", "assistant"]), pick.choice(["a", "b b", ""])) for _ in range(pick.choice([0, 1, 2, 6]))]
                     for c in range(-5, 150)}
    conversations |= {c: [("user", "hello there"), ("assistant", "the same answer to many")] for c in range(200, 300)}
    rows = spark.createDataFrame([(c, t) for c, t in conversations.items()], "conv_id long, turns array<struct<role: string, text: string>>")
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", shards)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        found = sorted(tuple(r) for r in prefix_trie.nodes(prefix_trie.node_parts(rows)).collect())
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert found == every_node(conversations)


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 1, "user", None), (1, 1, "user", None), (2, 5, "x", "y")]
    turns = spark.createDataFrame([(*r, "more") for r in rows], "conv_id long, turn long, role string, text string, turns string")
    found = {r.conv_id: [tuple(t) for t in r.turns] for r in prefix_trie.gather_turns(turns).collect()}
    assert found == {1: [("", "a"), ("user", ""), ("user", ""), ("user", "c")], 2: [("x", "y")]}
    assert prefix_trie.nodes(prefix_trie.node_parts(prefix_trie.gather_turns(turns.limit(0)))).count() == 0


def test_closing_parentheses():
    for seed in range(100):
        pick, text, open_now = random.Random(seed), [], 0
        left = pick.choice([1, 5, 64, 700])
        while left or open_now:
            opens = bool(left) and (not open_now or pick.random() < 0.6)
            text.append(opens)
            left, open_now = left - opens, open_now + (1 if opens else -1)
        waiting, closes = [], {}
        for at, opens in enumerate(text):
            if opens:
                waiting.append(at)
            else:
                closes[waiting.pop()] = at
        at = np.flatnonzero(text)
        assert Parentheses(np.array(text)).find_close(at).tolist() == [closes[a] for a in at.tolist()]
