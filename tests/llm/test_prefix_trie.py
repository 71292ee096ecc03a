"""The trie of conversation beginnings against a plain one, built turn by turn."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from random import Random

import pytest

from orgweave.llm import prefix_trie


def plain_trie(conversations):
    """``conversations``: conv_id -> list of (role, text)."""
    members, children, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
        ends[tuple(turns)].append(conv_id)
    leaves, saved, want = {}, {}, Counter()
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[child] for child in below) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[child] for child in below)
        parent = members[node[:-1]][0] if node else None
        digest = hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        want[members[node][0], len(node), parent, len(members[node]), len(below), leaves[node], saved[node], digest] += 1
    return want


def trie(spark, conversations):
    rows = [(i, n, role, text, 0) for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int")
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    return Counter(map(tuple, prefix_trie.prefix_trie(turns, ids).collect()))


# Made up for the tests.
def turn(random, choices):
    return random.choice(["user", "assistant"]), f"say {random.randrange(choices)} \t please"


@pytest.mark.parametrize("choices", [1, 2, 50])
def test_branching_conversations(spark, choices):
    random = Random(choices)
    conversations = {n - 3: [turn(random, choices) for _ in range(random.randrange(7))] for n in range(120)}
    assert trie(spark, conversations) == plain_trie(conversations)


def test_long_shared_chains(spark, monkeypatch):
    """Chains of hundreds of turns, named in several chunks, with branches on the way."""
    monkeypatch.setattr(prefix_trie, "CHUNK_TURNS", 16)
    random = Random(5)
    chain = [turn(random, 9) for _ in range(150)]
    conversations = {n: chain[: 150 - n % 4 * 37] + [("user", str(n % 3))] * (n % 2) for n in range(24)}
    assert trie(spark, conversations) == plain_trie(conversations)


def test_odd_rows(spark):
    """Nulls count as empty and come first, turns without a conversation are left out, and no rows give none."""
    rows = [(1, 5, "user", None), (1, None, None, "hi"), (2, 1, "", "hi"), (2, 2, "user", ""), (None, 1, "user", "hi"), (3, 1, "user", "a"), (3, 1, "user", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    conversations = {1: [("", "hi"), ("user", "")], 2: [("", "hi"), ("user", "")], 3: [("user", "a"), ("user", "a")]}
    assert Counter(map(tuple, prefix_trie.prefix_trie(turns).collect())) == plain_trie(conversations)
    assert prefix_trie.prefix_trie(turns.limit(0)).isEmpty()
