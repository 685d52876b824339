"""The chat turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from reportcut.llm.prefixes import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, shard int"


def plain_trie(rows, others=()):
    """All nodes by listing every conversation's openings."""
    turns = {c: [] for c in others}
    for conv, turn, role, text, _ in rows:
        turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [x[2:] for x in sorted(own)] for c, own in turns.items() if c is not None}
    members, children = defaultdict(list), defaultdict(set)
    for conv, own in turns.items():
        for depth in range(len(own) + 1):
            members[tuple(own[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    below = {}
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves = sum(below[c][0] for c in children[node]) or 1
        below[node] = leaves, saved + sum(below[c][1] for c in children[node])
    out = []
    for node, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(turns[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(own), len(node), parent, len(own), len(children[node]), *below[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=lambda r: (r[1], r[0]))


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: (r[1], r[0]))


@pytest.mark.parametrize("shards", ["1", "3", "16"])
def test_equals_a_list_of_all_openings(spark, shards):
    rng = random.Random(5)
    rows = []
    for conv in range(300):
        depth = rng.choice([0, 1, 2, 3, 5, 40])
        # A third of all conversations are the same, and deep ones part late.
        said = ["same"] * 4 if conv % 3 == 0 else ["hello"] * (depth - 1) + [rng.choice("äbc")] * (depth > 0)
        rows += [(conv, k, rng.choice("ua") if k == 2 else "u", text, 7) for k, text in enumerate(said)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    try:
        got = found(prefix_trie(spark.createDataFrame(rows, SCHEMA), spark.range(310).withColumnRenamed("id", "conv_id")))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == plain_trie(rows, range(310))


def test_nulls_repeated_rows_and_no_conversations(spark):
    rows = [
        (1, None, "u", "first", 1),
        (1, 0, None, "x", 1),
        (1, 0, None, "x", 1),
        (2, 3, "u", "first", 1),
        (2, 4, "", "x", 1),
        (3, 0, "u", None, 1),
        (None, 0, "u", "lost", 1),
        (4, 0, "u", "long " * 50_000, 1),
    ]
    turns = spark.createDataFrame(rows, SCHEMA)
    assert found(prefix_trie(turns)) == plain_trie(rows)
    assert prefix_trie(turns.where("false")).collect() == []
