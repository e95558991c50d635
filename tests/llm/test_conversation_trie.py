"""The trie of conversations against a plain walk over all beginnings. All turns are made up for the tests."""

import random
import re
from collections import defaultdict

import pytest

from siterisk.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(rows):
    """{(conv_id, depth): (parent, n_convs, n_children, n_leaves, saved_words)} and {conv_id: smallest conversation with all its turns}."""
    talks = defaultdict(list)
    for c, turn, role, text in rows:
        if c is not None:
            talks[c].append(((turn is not None, turn or 0), role or "", text or ""))
    talks = {c: tuple(t[1:] for t in sorted(v)) for c, v in talks.items()}
    members = defaultdict(list)
    for c, talk in talks.items():
        for d in range(len(talk) + 1):
            members[talk[:d]].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, found in members.items():
        words = len(re.findall(r"[^ \t-\r]+", path[-1][1])) if path else 0
        for d in range(len(path) + 1):
            leaves[path[:d]] += path not in children
            saved[path[:d]] += (len(found) - 1) * words
    nodes = {(min(m), len(p)): (min(members[p[:-1]]) if p else None, len(m), children.get(p, 0), leaves[p], saved[p]) for p, m in members.items()}
    return nodes, {c: min(members[t]) for c, t in talks.items()}


def compare(spark, rows, expected=None):
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as id", "'x' as node", "text as at", "0 as block")
    trie = conversation_trie.build(conversation_trie.placed(df))
    nodes = {(r.conv_id, r.depth): (r.parent, r.n_convs, r.n_children, r.n_leaves, r.saved_words) for r in trie.nodes.collect()}
    ends = {r.id: r.conv_id for r in trie.endings.withColumnRenamed("conv_id", "id").join(trie.nodes, ["depth", "node"]).collect()}
    assert (nodes, ends) == (expected or plain_trie(rows))
    assert trie.nodes.count() == len(nodes)


def test_random_conversations(spark, monkeypatch):
    """Few different turns, so that conversations part at every place; long ones are counted in several pieces."""
    monkeypatch.setattr(conversation_trie, "PIECE", 2)
    rng = random.Random(5)
    rows = []
    for c in range(120):
        for turn in range(rng.choice([1, 3, 4, 5, 8, 9, 30])):
            rows.append((c, turn, "user", "same words" if rng.random() < 0.8 else f"more {rng.randrange(3)}"))
    compare(spark, rows + rows[:40])


def test_odd_rows(spark):
    long = "word " * 50_000
    rows = [(1, None, None, None), (1, 0, "user", ""), (1, 0, "user", ""), (2, 0, "", ""), (2, 5, "user", None), (3, 7, "a", " \t\n"), (None, 1, "user", "lost")]
    compare(spark, rows + [(4, 1, "ab", "c"), (5, 1, "a", "bc"), (6, 1, "a", long), (7, 2, "a", long), (-8, 1, "a", long)])


def test_no_conversations(spark):
    compare(spark, [], ({}, {}))


@pytest.mark.parametrize("turns", [[], [(1, 0, "user", "hello there")]])
def test_conversations_without_turns(spark, turns):
    everyone = spark.createDataFrame([(1,), (2,), (2,), (None,)], "conv_id long")
    trie = conversation_trie.build(conversation_trie.placed(spark.createDataFrame(turns, SCHEMA)), everyone)
    found = {(r.conv_id, r.depth): (r.parent, r.n_convs, r.n_children, r.n_leaves, r.saved_words) for r in trie.nodes.collect()}
    assert found == {(1, 0): (None, 2, len(turns), 1, 0)} | ({(1, 1): (1, 1, 0, 1, 0)} if turns else {})
    assert {(r.conv_id, r.depth) for r in trie.endings.collect()} == {(1, len(turns)), (2, 0)}
