"""The conversation trie against a plain walk over all prefixes."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from starmart.llm import prefix_trie
from starmart.llm.prefix_trie import conversation_trie, ordered_turns

TURNS = "conv_id long, turn int, role string, text string, place string, head int"


def table(spark, rows):
    return spark.createDataFrame([(*row, "own", 1) for row in rows], TURNS)


def plain_trie(rows, without_turns=()):
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(own)) for c, own in turns.items()} | {c: () for c in without_turns}
    members = defaultdict(set)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].add(c)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    out = {}
    for path in sorted(members, key=len, reverse=True):
        below = [out[c] for c in children[path]]
        own = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        ends = ",".join(str(c) for c in sorted(members[path]) if paths[c] == path)
        out[path] = (min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]),
                     len(below), sum(b[5] for b in below) or 1, own + sum(b[6] for b in below),
                     hashlib.sha256(ends.encode()).hexdigest())
    return sorted(out.values(), key=str)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def conversations(rng):
    """Turns made up for the test: common openings, equal conversations, one long and one short."""
    rows = []
    for c in range(150):
        opening = ["long common opening"] * 30 if c % 3 == 0 else []
        rest = [rng.choice("abé") * rng.randint(1, 2) for _ in range(rng.randint(0, 6))]
        rows += [(c * 997, k, "user" if k % 2 else "assistant", text) for k, text in enumerate(opening + rest or ["x"])]
    rows += [(200_000 + c, k, "user", "the same") for c in range(40) for k in range(3)]
    rows += [(7, None, None, None), (8, 1, "user", None), (8, 1, "user", None), (9, 0, "", ""), (None, 0, "user", "x")]
    return rows


@pytest.mark.parametrize("most_held, most_sent", [(1, 500_000), (4, 0), (1000, 500_000)])
def test_trie_equals_a_plain_walk(spark, monkeypatch, most_held, most_sent):
    monkeypatch.setattr(prefix_trie, "MOST_HELD", most_held)
    monkeypatch.setattr(prefix_trie, "MOST_SENT", most_sent)
    rows = conversations(random.Random(11))
    assert rows_of(conversation_trie(ordered_turns(table(spark, rows)))) == plain_trie(rows)


def test_conversations_without_turns_and_empty_tables(spark):
    rows = [(5, 0, "user", "hello"), (6, 0, "user", "hello")]  # made up for the test
    turns = ordered_turns(table(spark, rows))
    ids = spark.createDataFrame([(5,), (6,), (4,), (None,), (4,)], "conv_id long")
    assert rows_of(conversation_trie(turns, ids)) == plain_trie(rows, [4])
    assert rows_of(conversation_trie(turns.limit(0), ids.where("conv_id = 4"))) == plain_trie([], [4])
    assert conversation_trie(turns.limit(0)).count() == 0
