"""The trie of conversations against a plain version, on made-up turns."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from boxscore.llm.conversation_trie import conversation_trie


def brute_force(chats: dict[int, list[tuple[str, str]]]):
    members = {}
    for conv, turns in chats.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = []
    for node, convs in members.items():
        below = [x for x in members if x[:len(node)] == node]
        parents = {x[:-1] for x in members if x}
        ends = sorted(c for c in convs if len(chats[c]) == len(node))
        rows.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), sum(len(x) == len(node) + 1 for x in below),
            sum(x not in parents for x in below), sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=str)


def test_nodes_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    chats = {i: [(str(rng.choice(["user", "assistant", ""])), str(rng.choice(["é", "b", "", "long text"]))) for _ in range(rng.integers(0, 5))] for i in range(120)}
    chats |= {i: [("user", "same")] * 3 for i in range(200, 240)}
    chats |= {300: [("user", "same")] * 3 + [("user", "x")] * 20, 301: [("user", "same")] * 12, 302: [("user", "same")] * 12, -4: [("a", "bc")], 303: [("ab", "c")]}
    rows = [(c, i or None, r or None, t or None, "x") for c, turns in chats.items() for i, (r, t) in enumerate(turns)] + [(None, 1, "user", "no id", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    assert sorted(map(tuple, conversation_trie(spark, table.orderBy(F.rand(1)), ids).collect()), key=str) == brute_force(chats)


def test_tables_without_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_trie(spark, none).count() == 0
    node = conversation_trie(spark, none, spark.createDataFrame([(10,), (9,)], "conv_id long")).collect()
    assert [tuple(x) for x in node] == brute_force({9: [], 10: []})


def test_a_very_frequent_conversation(spark, monkeypatch):
    monkeypatch.setattr("boxscore.llm.conversation_trie._IDS_BYTES", 50)
    chats = {i: [("user", "hello"), ("assistant", "hi")] for i in range(5000)} | {7000 + i: [("user", "hello"), ("user", str(i))] for i in range(1500)}
    rows = [(c, i, *turn) for c, turns in chats.items() for i, turn in enumerate(turns)]
    found = conversation_trie(spark, spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    nodes = {(r.conv_id, r.depth): r for r in found.collect()}
    assert len(nodes) == 1503 and nodes[0, 1].n_convs == 6500 and nodes[0, 1].n_children == nodes[0, 0].n_leaves == 1501
    assert nodes[0, 2].ends_sha256 == hashlib.sha256(",".join(map(str, range(5000))).encode()).hexdigest()
    assert nodes[0, 0].saved_tokens == 6499 * 5 + 4999 * 2 and all(r.parent_conv_id == 0 for r in nodes.values() if r.depth)
