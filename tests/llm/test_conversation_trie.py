"""The trie of openings against brute force."""

import hashlib
import random

import pytest

from tillstar.llm.conversation_trie import conversation_trie


def brute_trie(conversations):
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for node, ids in members.items():
        children = [n for n in members if len(n) == len(node) + 1 and n[:-1] == node]
        subtree = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in subtree if not any(len(m) == len(n) + 1 and m[:-1] == n for m in members)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in subtree if n)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(ids), len(node), parent, len(ids), len(children), len(leaves), saved, digest))
    return sorted(rows)


def turns_of(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node string")


@pytest.mark.parametrize("height", [2, 3, 8])
def test_trie(spark, height):
    rng = random.Random(height)
    conversations, rows = {}, []
    for conv_id in range(60):  # all made up for this test
        turns = [(rng.choice(["user", ""]), rng.choice(["é", "bb", ""])) for _ in range(rng.choice([1, 2, 3, 5, 9]))]
        conversations[conv_id] = turns
    conversations[70] = conversations[71] = [("user", "again")] * 30
    conversations[72] = [("user", "again")] * 12
    for conv_id, turns in conversations.items():
        rows += [(conv_id, k or None, role or None, text or None, "x") for k, (role, text) in enumerate(turns)]
    conversations[80] = conversations[-5] = []
    rng.shuffle(rows)
    rows.append((None, 0, "user", "belongs to none", "x"))
    extra = spark.createDataFrame([(80,), (-5,), (70,)], "conv_id long")
    found = conversation_trie(turns_of(spark, rows), extra, height)
    assert sorted(tuple(r) for r in found.collect()) == brute_trie(conversations)


def test_ties_and_empty_tables(spark):
    rows = [(1, 3, "b", "y", ""), (1, 3, "a", "z", ""), (1, 3, "a", "z", ""), (2, None, "a", "z", ""), (2, 0, "a", "z", "")]
    expected = {1: [("a", "z"), ("a", "z"), ("b", "y")], 2: [("a", "z"), ("a", "z")]}
    assert sorted(tuple(r) for r in conversation_trie(turns_of(spark, rows)).collect()) == brute_trie(expected)
    assert conversation_trie(turns_of(spark, [])).collect() == []


def test_long_text_and_many_equal_conversations(spark):
    long = "long words " * 200_000
    rows = [(i, 0, "user", "hello", "") for i in range(3000)] + [(9999, 0, "user", long, "")]
    found = {(r.conv_id, r.depth): r for r in conversation_trie(turns_of(spark, rows)).collect()}
    ids = ",".join(map(str, range(3000)))
    assert found[0, 1].ends_sha256 == hashlib.sha256(ids.encode()).hexdigest()
    assert found[0, 0].saved_tokens == 2999 * 5 and found[9999, 1].n_convs == 1
