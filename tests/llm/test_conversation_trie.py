"""The prefix tree of conversations against one made with dictionaries, on made-up conversations."""

import hashlib
import random
from collections import defaultdict

import pytest

from courtline.llm import conversation_trie as trie


@pytest.fixture(scope="module", autouse=True)
def checkpoints(spark):
    from courtline.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)


def brute_force(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
        ends[turns].append(c)
    rows = {}
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = sum(not any(m != n and m[: len(n)] == n for m in below) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        stated = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        rows[min(convs), len(node)] = (min(members[node[:-1]]) if node else None, len(convs), len(children), leaves, saved, stated)
    return rows


@pytest.mark.parametrize("block", [8, 2])
def test_tree_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(trie, "BLOCK", block)
    monkeypatch.setattr(trie, "TURNS", [f"turn_{i}" for i in range(1, block + 1)])
    draw = random.Random(block)
    turn = lambda: (draw.choice(["user", ""]), draw.choice(["a", "é", "", "long " * 9]))
    conversations = {c * 100 - 500: tuple(turn() for _ in range(draw.choice([0, 1, 2, 3, 4, 9]))) for c in range(60)}
    conversations |= {c: conversations[-400] + (("user", "x"),) * draw.choice([0, 16, 17]) for c in range(7000, 7400, 7)}
    rows = [(c, i or None, r or None, t or None, "mine") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "x", "y")], "conv_id long, turn int, role string, text string, node string").repartition(4)
    ids = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id long")
    blocks = trie.turn_blocks(turns, ids)
    ends = {r.node: r.ends_sha256 for r in trie.ends_fingerprint(trie.conversation_ends(blocks)).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    got = [((r.conv_id, r.depth), (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes, ends.get(r.node, nothing))) for r in trie.prefix_trie(blocks).collect()]
    assert len(got) == len(dict(got)) and dict(got) == brute_force(conversations)


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    blocks = trie.turn_blocks(turns)
    assert trie.prefix_trie(blocks).count() == trie.ends_fingerprint(trie.conversation_ends(blocks)).count() == 0
