import hashlib
import random
from collections import defaultdict

import pytest

from kestrel.llm import conversation_trie as ct

TURNS = "conv_id long, turn long, role string, text string"


def plain(sequences):
    """All nodes of {conversation: [(role, text), ...]}, from their definitions."""
    members = defaultdict(list)
    for conv, turns in sequences.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = defaultdict(int)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, own in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(own) - 1) * len(node[-1][1]) if node else 0
    out = []
    for node, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(sequences[c]) == len(node))
        out.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def result(df):
    return sorted([tuple(r[c] for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")) for r in df.collect()], key=str)


def made_up_conversations(n=400, seed=5):
    """Invented for the test: many conversations begin alike, a third of them are the same, one is very long."""
    pick = random.Random(seed)
    out = {i: [("user" if d % 2 == 0 else "assistant", "é" * pick.choice((1, 2, 3))) for d in range(pick.randrange(7))] for i in range(n)}
    out |= {i: [("user", "hello"), ("assistant", "hello, how can I help?")] for i in range(n, n + n // 2)}
    return out | {n * 2: [("user", "hello")] + [("assistant", "more" * (d % 3)) for d in range(500)]}


@pytest.mark.parametrize("shard_turns", [200_000, 40])
def test_nodes_equal_their_definition(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(ct, "SHARD_TURNS", shard_turns)
    convs = made_up_conversations()
    rows = [(c, d, role, text) for c, turns in convs.items() for d, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in convs], "id long")
    assert result(ct.conversation_trie(spark.createDataFrame(rows, TURNS), ids=ids)) == plain(convs)


def test_odd_rows(spark):
    rows = [(1, None, None, "b"), (1, 0, "user", None), (1, 0, "user", None), (2, 3, "", "b"), (None, 1, "user", "left out"), (3, 1, "a", "b"), (4, 1, "ab", "")]
    expected = {1: [("", "b"), ("user", ""), ("user", "")], 2: [("", "b")], 3: [("a", "b")], 4: [("ab", "")]}
    assert result(ct.conversation_trie(spark.createDataFrame(rows, TURNS))) == plain(expected)


def test_empty_table(spark):
    none = spark.createDataFrame([], TURNS)
    assert ct.conversation_trie(none).count() == 0
    assert result(ct.conversation_trie(none, ids=spark.createDataFrame([(9,), (7,), (9,)], "id long"))) == plain({7: [], 9: []})


def test_children_are_balanced():
    tree = ct.TernaryTree()
    for i in ct.middle_first(1_023):
        tree.path([i])
    deepest, level = 0, [(tree.down[0], 1)]
    while level:
        node, steps = level.pop()
        deepest = max(deepest, steps)
        level += [(n, steps + 1) for n in (tree.low[node], tree.high[node]) if n]
    assert deepest == 10
