"""The prefix trie against one built from a dictionary of all beginnings. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from creditlens.llm import prefix_trie, queries

SCHEMA = "conv_id long, turn long, role string, text string, node string, path string"


def plain_trie(conversations):
    members, below = {}, {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    for node in members:
        if node:
            below.setdefault(node[:-1], []).append(node)
    rows = []

    def walk(node):
        leaves, saved = int(node not in below), (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        for child in below.get(node, []):
            leaves, saved = leaves + walk(child)[0], saved + rows[-1][6]
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below.get(node, [])),
                     leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
        return leaves, saved

    if members:
        walk(())
    return sorted(rows, key=str)


def made_up(seed, n):
    rng = random.Random(seed)
    return {c * 7: [("user", "the same"), ("assistant", "each time")] if c % 3 == 0 else
            [(rng.choice(["user", "assistant", ""]), "é" * rng.randint(0, 2)) for _ in range(rng.choice([0, 1, 2, 3, 40 if c % 50 == 0 else 5]))] for c in range(n)}


@pytest.mark.parametrize("piece_turns, piece_paths, n", [(5, 3, 900), (60, 4, 500), (1 << 14, 16, 120), (1, 16, 3)])
def test_trie_equals_the_plain_one(spark, monkeypatch, piece_turns, piece_paths, n):
    conversations = made_up(n, n)
    rows = [(c, i or None, role or None, text or None, "x", "y") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rows += [(None, 1, "user", "nobody's", "", "")]
    build = prefix_trie.prefix_trie
    monkeypatch.setattr(prefix_trie, "prefix_trie", lambda turns, all_: build(turns, all_, piece_turns, piece_paths))
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = queries.conversation_beginnings(spark.createDataFrame(rows, SCHEMA).repartition(4), everyone)
    assert sorted((tuple(row) for row in found.collect()), key=str) == plain_trie(conversations)


def test_no_conversation(spark):
    nodes, ends = prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.collect() == [] and ends.collect() == []


def test_repeated_turns_all_count(spark):
    nodes, _ = prefix_trie.prefix_trie(spark.createDataFrame([(1, 0, "user", "again", "", "")] * 3, SCHEMA))
    assert sorted((row.depth, row.n_leaves) for row in nodes.collect()) == [(0, 1), (1, 1), (2, 1), (3, 1)]


def test_closing_parentheses():
    rng = random.Random(3)
    signs, depth = [1], 1
    while depth:
        signs.append(1 if len(signs) < 3000 and rng.random() < 0.55 else -1)
        depth += signs[-1]
    open_, expected = [], {}
    for place, sign in enumerate(signs):
        if sign > 0:
            open_.append(place)
        else:
            expected[open_.pop()] = place
    opens = np.array(sorted(expected))
    assert prefix_trie.Parentheses(np.array(signs)).find_close(opens).tolist() == [expected[place] for place in opens]
