import hashlib
import random

import pytest

from candlewright.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, ids string, shard string"


def brute_trie(conversations):
    """Walk every conversation through a dictionary of prefixes."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = set()
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        children = lambda node: sum(len(p) == len(node) + 1 and p[:len(node)] == node for p in members)
        ends = sorted(c for c in convs if len(conversations[c]) == len(path))
        rows.add((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), children(path),
                  sum(not children(p) for p in below),
                  sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
                  hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("shard_turns", [200_000, 40, 7])
def test_trie_matches_brute_force(spark, shard_turns):
    choose = random.Random(shard_turns)
    # Made-up turns from a tiny vocabulary, so that many conversations start or end alike.
    talk = {c: [(choose.choice(["user", "bot"]), choose.choice(["a", "bb", "ünï"])) for _ in range(choose.choice(
        [0, 1, 1, 2, 3, 4, 5]))] for c in range(60)}
    talk |= {c: [("user", "a"), ("bot", "bb")] for c in range(100, 130)}
    talk |= {c: [("user", "a")] * (36 + c % 2) for c in (200, 201, 202)}
    rows = [(c, t, role, text, "x", "y") for c, turns in talk.items() for t, (role, text) in enumerate(turns)]
    rows += [(c, None, None, None, None, None) for c, turns in talk.items() if not turns]
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), shard_turns).collect()
    assert len(got) == len(set(map(tuple, got))) and set(map(tuple, got)) == brute_trie(talk)


def test_odd_turns(spark):
    rows = [(1, None, None, "first"), (1, 0, "user", None), (1, 0, "user", None), (None, 1, "user", "lost"),
            (2, 5, "", "first"), (2, 6, "user", "")]
    got = {tuple(r) for r in prefix_trie(spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)).collect()}
    assert got == brute_trie({1: [("", "first"), ("user", ""), ("user", "")], 2: [("", "first"), ("user", "")]})
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    silent = prefix_trie(spark.createDataFrame([(c, None, None, None, None, None) for c in (3, 4)], SCHEMA)).collect()
    assert {tuple(r) for r in silent} == brute_trie({3: [], 4: []})
