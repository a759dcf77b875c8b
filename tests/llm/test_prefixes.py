"""The tree of shared beginnings against a plain dictionary of all prefixes. All turns are made up for the test."""

import random
from hashlib import sha256

import pytest

from driftwood.llm import prefixes
from driftwood.llm.prefixes import prefix_tree

SCHEMA = "conv_id long, turn int, role string, text string"


def expected(conversations):
    """Rows of all nodes, from a dictionary of ids to turns."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv)
    rows = []
    for node, convs in members.items():
        subtree = [n for n in members if n[:len(node)] == node]
        children = {n for n in subtree if len(n) == len(node) + 1}
        leaves = [n for n in subtree if not any(len(m) > len(n) and m[:len(n)] == n for m in subtree)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in subtree if n)
        ends = ",".join(map(str, sorted(c for c in convs if conversations[c] == node)))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), len(leaves),
                     saved, sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("burst, stretch", [(1, 2), (6, 65_536), (4096, 3)])
def test_random_conversations(spark, monkeypatch, burst, stretch):
    monkeypatch.setattr(prefixes, "STRETCH", stretch)
    rng = random.Random(burst)
    conversations = {c: tuple((rng.choice(["user", "bot"]), rng.choice(["", "é", "hello"])) for _ in range(rng.randint(0, 5)))
                     for c in rng.sample(range(-20, 200), 70)}
    conversations |= {1000 + c: conversations[min(conversations)] + (("user", "again"),) * 9 for c in range(8)}
    rows = [(c, 3 * i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    got = prefix_tree(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 p", "'x' conv", "2 depth"),
                      spark.createDataFrame([(c,) for c in conversations], "conv_id long"), burst=burst)
    assert sorted(map(tuple, got.collect()), key=str) == expected(conversations)


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 0, "user", "hi"), (2, 5, "", ""), (2, 7, "user", "hi"), (None, 0, "user", "lost")]
    got = prefix_tree(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == expected({1: (("", ""), ("user", "hi")), 2: (("", ""), ("user", "hi"))})


def test_empty_table(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).collect() == []
