"""The prefix trie against a plain version, on conversations made up for this test."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from marquee.llm import prefix_trie

COLUMNS = "conv_id bigint, turn bigint, role string, text string, depth string"  # the last clashes with a result


def plain(turns: list[tuple], without_turns: list[int]) -> set[tuple]:
    convs = defaultdict(list, {c: [] for c in without_turns})
    for conv, turn, role, text, _ in turns:
        if conv is not None:
            convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    for conv in sorted(convs):
        path = tuple(step[2:] for step in sorted(convs[conv]))
        convs[conv] = path
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    totals = {}
    for path in sorted(members, key=len, reverse=True):
        own = (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        below = [totals[child] for child in children[path]]
        totals[path] = (sum(b[0] for b in below) or 1, own + sum(b[1] for b in below))
    return {(found[0], len(path), members[path[:-1]][0] if path else None, len(found), len(children[path]), *totals[path],
             hashlib.sha256(",".join(str(c) for c in found if convs[c] == path).encode()).hexdigest())
            for path, found in members.items()}


@pytest.mark.parametrize("hot_share", [prefix_trie.HOT_SHARE, 3])
def test_nodes_and_totals(spark, monkeypatch, hot_share):
    monkeypatch.setattr(prefix_trie, "HOT_SHARE", hot_share)
    turns = []
    for conv in range(60):
        for turn in range((conv * 7) % 14):
            text = ["hello", "héllo 😀", "", None][(conv * turn // 9) % 4]
            turns.append((conv, turn, None if turn % 5 == 4 else "user", text, "x"))
    turns += [(70, turn, "user", f"long {turn}", "x") for turn in range(70)]
    turns += [(71, turn, "user", f"long {turn}", "x") for turn in range(64)]
    turns += [(72, None, "user", "first", "x"), (72, 0, "user", "second", "x"), (72, 0, "user", "second", "x"), (None, 0, "user", "nobody", "x")]
    ids = spark.createDataFrame([(80,), (3,), (-5,)], "conv_id bigint")
    found = prefix_trie.prefix_nodes(spark.createDataFrame(turns, COLUMNS).repartition(5), ids).collect()
    expected = plain(turns, [80, -5])
    assert len(found) == len(expected)
    assert {tuple(row) for row in found} == expected


def test_no_conversations(spark):
    assert prefix_trie.prefix_nodes(spark.createDataFrame([], COLUMNS)).count() == 0


def test_conversations_without_turns(spark):
    ids = spark.createDataFrame([(4,), (10,)], "conv_id bigint")
    row, = prefix_trie.prefix_nodes(spark.createDataFrame([], COLUMNS), ids).collect()
    assert tuple(row) == (4, 0, None, 2, 0, 1, 0, hashlib.sha256(b"4,10").hexdigest())
