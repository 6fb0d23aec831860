"""The prefix trie against one built with dictionaries; the chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import euler_tour, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv_id in sorted(conversations):
        turns = tuple(conversations[conv_id])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    out = set()
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m != n and m[: len(n)] == n for m in members)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(str(c) for c in own if len(conversations[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        out.add((own[0], len(node), parent, len(own), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.fixture(scope="module")
def conversations() -> dict[int, list[tuple[str, str]]]:
    """Shared beginnings, copies, a long conversation, and one without turns."""
    rng = random.Random(3)
    found = {i * 7 - 20: [("user" if n % 2 else "assistant", rng.choice(["a b", "c", "", "d e f"])) for n in range(rng.randint(1, 5))]
             for i in range(60)}
    return found | {i: [("user", "hello there")] * 3 for i in range(5000, 5020)} | {9000: [("user", "again")] * 90, 9001: [("user", "again")] * 91, 9002: []}


@pytest.mark.parametrize("bits", [16, 2])
def test_trie_of_made_up_conversations(spark, conversations, monkeypatch, bits):
    for module, name in ((prefix_trie, "CHUNK_BITS"), (prefix_trie, "ID_BITS"), (euler_tour, "CHUNK_BITS")):
        monkeypatch.setattr(module, name, bits)
    rows = [(c, n or None, role, text or None, "clash") for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 0, "user", "lost", "")], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    found = prefix_trie.prefix_summary(turns, ids).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == brute_force(conversations)


def test_no_conversations(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.prefix_summary(turns, turns.select("conv_id")).count() == 0


def test_ranks_of_a_list(spark):
    order = random.Random(2).sample(range(50), 50)
    links = spark.createDataFrame([(a, b, a + 1) for a, b in zip(order, [*order[1:], None])], "element long, following long, weight long")
    found = {r.element: r.before for r in euler_tour.ranked_list(links).collect()}
    assert found == {a: sum(x + 1 for x in order[:i]) for i, a in enumerate(order)}
