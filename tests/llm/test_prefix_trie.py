"""The prefix trie against a dictionary of all prefixes. The chats are made up for the test."""

import hashlib
import random

import pytest

from storeshelf.llm import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, string string, n int"


def plain_trie(conversations):
    """One tuple per node, from a dictionary of all prefixes."""
    members, children = {}, {}
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(conv_id)
    for prefix in members:
        if prefix:
            children.setdefault(prefix[:-1], []).append(prefix)

    def below(p):
        parts = [below(c) for c in children.get(p, [])]
        own = (len(members[p]) - 1) * len(p[-1][1]) if p else 0
        return sum(x[0] for x in parts) or 1, own + sum(x[1] for x in parts)

    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(children.get(p, [])), *below(p),
                   hashlib.sha256(",".join(str(i) for i in sorted(m) if len(conversations[i]) == len(p)).encode())
                   .hexdigest()) for p, m in members.items())


def built(spark, conversations, **how):
    rows = [(i, n, role, text, "own", 1) for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id bigint")
    nodes = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), ids, **how).collect()
    return sorted(tuple(-1 if x is None else x for x in r) for r in nodes)


def chats():
    rng = random.Random(4)
    start = tuple(("system" if d == 0 else "user", f"opening {d}") for d in range(5))
    found = {}
    for i in range(400):
        turns = tuple((rng.choice(["user", "assistant"]), "é" * rng.randint(0, 3)) for _ in range(rng.randint(0, 6)))
        found[i * 40_000] = start[:rng.choice([0, 3, 5, 5])] + turns
    for i in range(1, 60):  # copies, with ids far apart
        found[i * 70_001] = start + (("user", "the same"),) * 9
    return found


@pytest.mark.parametrize("container_turns", [10_000, 100, 1])
def test_nodes_equal_all_prefixes(spark, container_turns):
    conversations = chats()
    assert built(spark, conversations, container_turns=container_turns) == plain_trie(conversations)


def test_odd_conversations(spark):
    assert built(spark, {}) == []
    assert built(spark, {7: (), 8: ()}) == plain_trie({7: (), 8: ()})
    rows = [(1, None, None, None, "", 1), (1, 0, "user", "b", "", 1), (1, 0, "user", "b", "", 1), (2, 5, "", "", "", 1)]
    nodes = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((n.depth, n.n_convs, n.conv_id) for n in nodes) == [(0, 2, 1), (1, 2, 1), (2, 1, 1), (3, 1, 1)]
