"""The prefix trie against one built turn by turn."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from microsurvey.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node in members:
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
    return sorted(
        (m[0], len(n), members[n[:-1]][0] if n else -1, len(m), children[n], leaves[n], saved[n], hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest())
        for n, m in members.items()
    )


@pytest.mark.parametrize("shard_turns", [7, 100_000])
def test_trie_equals_one_built_turn_by_turn(spark, shard_turns):
    dice = random.Random(1)
    # Made-up turns, few enough that many conversations begin alike.
    conversations = {i * 3: [(dice.choice(["user", "assistant", ""]), dice.choice(["yes", "no it is", ""])) for _ in range(dice.choice([0, 1, 2, 3, 5]))] for i in range(150)}
    conversations |= {10_000 + i: [("user", "the same again")] * 40 for i in range(30)}
    conversations[20_000] = [("user", f"turn {i}") for i in range(200)]
    rows = [(c, i, role or None, text or None, "") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    dice.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), ids, shard_turns)
    assert sorted(tuple(-1 if v is None else v for v in r) for r in found.collect()) == brute_force(conversations)


def test_odd_rows(spark):
    # A conversation with repeated rows and a turn without a number, which comes first; a row without an id.
    rows = [(1, 5, "user", "b", ""), (1, 5, "user", "b", ""), (1, None, "user", "a", ""), (2, 0, "user", "a", ""), (None, 1, "user", "x", "")]
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA))
    expected = brute_force({1: [("user", "a"), ("user", "b"), ("user", "b")], 2: [("user", "a")]})
    assert sorted(tuple(-1 if v is None else v for v in r) for r in found.collect()) == expected
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
