"""The trie of conversations against one built from the rebuilt texts."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np

from crowdtally.llm import prefix_trie


def brute(rows):
    """Nodes of the trie, from rows (conv_id, turn, role, text) without ties in turn."""
    own = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        own.setdefault(conv, []).append((role or "", text or ""))
    members, ends = {}, {}
    for conv, turns in own.items():
        n = zlib.crc32(str(conv).encode()) % 6
        path = tuple(own.get(conv - conv % 100, [])[:n] + turns[n:])
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv)
        ends.setdefault(path, []).append(conv)
    for path in sorted(members, key=len):
        below = [p for p in members if p[:len(path)] == path]
        yield (min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]),
               sum(len(p) == len(path) + 1 for p in below),
               sum(not any(q[:-1] == p for q in below if q) for p in below),
               sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
               hashlib.sha256(",".join(map(str, sorted(ends.get(path, [])))).encode()).hexdigest())


def check(spark, rows, parts=4):
    table = spark.createDataFrame([(*r, "x", n) for n, r in enumerate(rows)],
                                  "conv_id long, turn long, role string, text string, depth string, size long").repartition(parts)
    got = [tuple(r) for r in prefix_trie.prefix_trie(table).collect()]
    assert sorted(got, key=str) == sorted(brute(rows), key=str)


def test_made_up_conversations(spark):
    rng = random.Random(4)
    rows = []
    for conv in [*range(0, 60), *range(100, 130), 205, 206, 207, 300, 399]:
        # Few texts, so that conversations agree beyond their base, and some are equal.
        turns = [None, *range(rng.choice([0, 1, 3, 7]))] if conv % 3 else range(rng.choice([1, 2, 5, 9]))
        rows += [(conv, turn, rng.choice([None, "user"]), rng.choice([None, "", "one", "t\u00e9 \U0001f600"])) for turn in turns]
    # Copies of one long conversation, and one that goes on longer than a task's share.
    rows += [(conv, turn, "user", f"turn {turn}") for conv in (500, 600, 700, 800) for turn in range(40)]
    rows += [(900, turn, "user", "again" * 3) for turn in range(150)]
    rng.shuffle(rows)
    coalesced = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesced, "false")
    try:
        # Small ranges of turns would otherwise be merged into one task.
        check(spark, rows)
    finally:
        spark.conf.unset(coalesced)


def test_edges(spark):
    check(spark, [(7, None, None, None)])
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(empty).count() == 0
    tied = spark.createDataFrame([(3, 1, "a", "b")] * 3 + [(None, 1, "a", "b")], empty.schema)
    assert prefix_trie.prefix_trie(tied).filter("depth > 2").count() <= 1


def test_maps():
    rng = np.random.default_rng(0)
    draw = lambda: (rng.integers(0, 2**63, 50).astype(np.uint64) * np.uint64(2) + np.uint64(1), rng.integers(0, 2**63, 50).astype(np.uint64))
    first, second = draw(), draw()
    for got, expected in zip(prefix_trie.compose(prefix_trie.compose(first, second), prefix_trie.inverse(second)), first):
        assert (got == expected).all()
