"""The trie against a plain dictionary of beginnings.  The turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from marketlens.llm.tries import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, head string"


def expected(conversations):
    members = defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(c)
    below = defaultdict(list)
    for node in members:
        for depth in range(len(node) + 1):
            below[node[:depth]].append(node)
    children = {node: [m for m in below[node] if len(m) == len(node) + 1] for node in members}
    rows = []
    for node, ids in members.items():
        ends = ",".join(str(c) for c in sorted(c for c in ids if conversations[c] == node))
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]),
                     sum(not children[m] for m in below[node]),
                     sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below[node] if m),
                     hashlib.sha256(ends.encode()).hexdigest() if ends else None))
    return rows


@pytest.mark.parametrize("container", [1, 7, 4096])
def test_trie_equals_a_plain_one(spark, container):
    choose = random.Random(container)
    words = ["", "hi", "hé", "a long answer"]
    conversations = {c * 4999: tuple((choose.choice(["user", ""]), choose.choice(words)) for _ in range(choose.randint(0, 5)))
                     for c in range(150)}
    conversations |= {c: (("user", "hi"),) * 9 for c in range(1, 90)} | {7: (("user", "hi"),) * 40}
    rows = [(c, i or None, r or None, t or None, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    choose.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_trie(spark.createDataFrame(rows + [(None, 1, "user", "lost", "")], TURNS), ids, container)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected(conversations), key=repr)


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
