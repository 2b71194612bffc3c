"""The trie of conversation beginnings against one built turn by turn in memory.

All conversations are made up for the tests.
"""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from vatio.llm.prefix_trie import SlotTable, prefix_trie

DDL = "conv_id bigint, turn int, role string, text string, depth string, shard string"


def trie_in_memory(rows, ids=()):
    turns = {c: [] for c in ids if c is not None}
    for conv, turn, role, text in rows:
        if conv is not None:
            turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(ts)) for c, ts in turns.items()}
    members = defaultdict(list)
    for conv in sorted(paths):
        for depth in range(len(paths[conv]) + 1):
            members[paths[conv][:depth]].append(conv)
    parents = {p[:-1] for p in members if p}
    out = []
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        saved = sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        ends = ",".join(str(c) for c in convs if paths[c] == path)
        out.append(
            (convs[0], len(path), members[path[:-1]][0] if path else None, len(convs),
             sum(p[:-1] == path for p in members if p), sum(p not in parents for p in below), saved,
             hashlib.sha256(ends.encode()).hexdigest())
        )
    return sorted(out, key=lambda r: r[:2])


def conversations(seed, count, longest):
    rnd = random.Random(seed)
    rows = []
    for conv in range(count):
        for turn in range(rnd.randrange(longest)):
            rows.append((conv, turn, rnd.choice(["user", "assistant"]), "same words" if turn < 2 else f"reply {rnd.randrange(3)}"))
    return rows


ODD = [
    (1, None, None, None), (1, None, "user", None), (1, 2, "user", "a b  c\n"), (1, 2, "user", "a b  c\n"),
    (2, 1, "", ""), (2, 2, "user", ""), (None, 1, "user", "nobody's turn"), (-5, 1, "user:", "x"), (-4, 1, "user", ":x"),
    (7, 3, "user", "word " * 50_000), (8, 3, "user", "word " * 50_000 + "end"),
]


@pytest.mark.parametrize("rows", [conversations(1, 60, 6), ODD, []], ids=["random", "odd", "empty"])
def test_equals_trie_in_memory(spark, rows):
    turns = spark.createDataFrame([(*r, "clash", None) for r in rows], DDL)
    assert sorted(map(tuple, prefix_trie(turns).collect()), key=lambda r: r[:2]) == trie_in_memory(rows)


def test_conversations_without_turns_belong_to_the_root(spark):
    rows, ids = [(3, 1, "user", "hello")], [3, 1, 9, 9, None]
    turns = spark.createDataFrame([(*r, None, None) for r in rows], DDL)
    result = prefix_trie(turns, spark.createDataFrame([(i,) for i in ids], "conv_id bigint"))
    assert sorted(map(tuple, result.collect()), key=lambda r: r[:2]) == trie_in_memory(rows, ids)


def test_conversations_cut_by_part_borders(spark):
    """Conversations that hold most turns reach over several parts, one over nearly all."""
    rows = [(c, t, "user", f"turn {t if c < 4 or t < 90 else -t}") for c in (1, 3, 4, 6) for t in range(300 if c == 3 else 120)]
    rows += [(5, t, "user", f"own {t}") for t in range(2000)]
    previous = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "17")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        turns = spark.createDataFrame([(*r, None, None) for r in rows], DDL)
        result = {(r.conv_id, r.depth): r for r in prefix_trie(turns).collect()}
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
    assert len(result) == 1 + 300 + 30 + 2000  # the root, the longest, the other two's common end, the lone one
    root = result[1, 0]
    assert (root.n_convs, root.n_children, root.n_leaves) == (5, 2, 3)
    # two words a turn: 1 and 3 share 120 turns, 4 and 6 their first 90 and each other's last 30
    assert root.saved_tokens == 2 * (90 * 3 + 30 * 1 + 30 * 1)
    assert [result[5, d].n_leaves for d in (1, 1000, 2000)] == [1, 1, 1]
    assert result[5, 2000].ends_sha256 == hashlib.sha256(b"5").hexdigest()
    assert result[1, 60].saved_tokens == 2 * (31 * 3 + 60)
    assert result[3, 121].parent_conv_id == 1


def test_slot_table_is_minimal_and_refuses_unknown_keys():
    rnd = np.random.default_rng(5)
    keys = rnd.integers(0, 2**63, (5000, 2)).astype(np.uint64)
    table = SlotTable(keys)
    assert sorted(table.find(keys)) == list(range(5000))
    assert (table.find(keys + np.uint64(1)) == -1).all()
    assert (SlotTable(keys[:0]).find(keys) == -1).all()
