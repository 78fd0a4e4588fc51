"""The conversation trie against a plain walk over all beginnings. All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from monthwise.llm import prefix_trie as module
from monthwise.llm.prefix_trie import prefix_trie


def brute(conversations):
    members, nodes = {}, []
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    for path, found in members.items():
        subtree = [p for p in members if p[: len(path)] == path]
        children = [p for p in subtree if len(p) == len(path) + 1]
        ends = ",".join(str(c) for c in sorted(found) if len(conversations[c]) == len(path))
        nodes.append((
            min(found), len(path), min(members[path[:-1]]) if path else None, len(found), len(children),
            sum(not any(q[: len(p)] == p and len(q) > len(p) for q in subtree) for p in subtree),
            sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in subtree if p),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(nodes, key=str)


def trie(spark, conversations):
    turns = [(c, i, *turn, "x") for c, said in conversations.items() for i, turn in enumerate(said)]
    turns = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, path string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted(map(tuple, prefix_trie(turns, ids).collect()), key=str)


@pytest.mark.parametrize("limit", [module.SUBTREE_BYTES, 500, 0])
def test_nodes_equal_all_beginnings(spark, monkeypatch, limit):
    monkeypatch.setattr(module, "SUBTREE_BYTES", limit)  # 0: every level is peeled by itself
    rng = random.Random(5)
    said = [("user", "hello"), ("user", "héllo"), ("assistant", "hello"), ("", ""), ("user", "1:2")]
    conversations = {i: [rng.choice(said[: rng.choice((1, 2, 5))]) for _ in range(rng.randint(0, 6))] for i in range(120)}
    conversations |= {i: [said[0], said[2]] for i in range(200, 240)}  # a large group of copies
    conversations |= {300: [said[0]] * 20, 301: [said[0]] * 20, 302: [said[0]] * 19 + [said[1]]}
    assert trie(spark, conversations) == brute(conversations)


def test_role_and_text_do_not_run_together(spark):
    assert len(trie(spark, {1: [("ab", "c")], 2: [("a", "bc")]})) == 3


def test_order_of_turns_and_nulls(spark):
    rows = [(1, 2, "b", "2"), (1, None, None, None), (1, 1, "a", "1"), (1, 1, "a", "1"), (None, 0, "x", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = sorted(map(tuple, prefix_trie(turns).collect()), key=lambda r: r[1])
    assert found == sorted(brute({1: [("", ""), ("a", "1"), ("a", "1"), ("b", "2")]}), key=lambda r: r[1])


def test_conversations_without_turns_end_at_the_root(spark):
    assert trie(spark, {7: [], 3: []}) == brute({7: [], 3: []})
    assert prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).filter(F.lit(True)).collect() == []
