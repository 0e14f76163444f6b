"""The conversation trie, against plain Python over small made-up conversations."""

import hashlib

import pytest

from tierwright.llm.conversation_trie import build_trie


def plain_trie(conversations):
    """Nodes of {id: turns}, each found by comparing whole sequences."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = {node: [n for n in members if len(n) == len(node) + 1 and n[:-1] == node] for node in members}

    def total(node, value):
        return value(node) + sum(total(c, value) for c in children[node])

    return {(min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]),
             total(node, lambda n: int(not children[n])),
             total(node, lambda n: (len(members[n]) - 1) * len(n[-1][1].split()) if n else 0),
             hashlib.sha256(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(node)).encode()).hexdigest())
            for node, m in members.items()}


@pytest.mark.parametrize("in_task", [2, 40, 1 << 14])
def test_trie_equals_plain_search(spark, rng, in_task):
    # made-up chat turns: many share their first ones, one goes on for long, some are copies
    talks = {c: [(rng.choice(["user", ""]), rng.choice(["a b", "c", ""])) for _ in range(rng.randint(1, 6))]
             for c in range(60)}
    talks |= {c: [("user", "hello there")] * 3 + [("user", f"x {c}")] for c in (100, 70, 5000, 90_000)}
    talks[200] = [("user", f"line {i}") for i in range(40)]
    talks[201] = talks[200][:30] + [("assistant", "no")]
    rows = [(c, t if t else None, role or None, text or None, 0) for c, turns in talks.items()
            for t, (role, text) in enumerate(turns)] + [(None, 1, "user", "lost", 0)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in [*talks, 7000, 8000, 7000, None]], "conv_id long")
    got = [tuple(r) for r in build_trie(turns, ids, in_task=in_task).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_trie(talks | {7000: [], 8000: []})


def test_trie_of_nothing(spark):
    assert build_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
