"""The prefix trie against one that is built in memory from whole texts."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

from churnlens.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string, low string"


def plain(rows: list[tuple]) -> set[tuple]:
    stored = defaultdict(list)
    for conv, turn, role, text in rows:
        stored[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {conv: [t[2:] for t in sorted(found)] for conv, found in stored.items()}
    rebuilt = {}
    for conv, own in turns.items():
        head = zlib.crc32(str(conv).encode()) % 9
        rebuilt[conv] = tuple(turns.get(conv - conv % 5, [])[:head] + own[head:])
    members = defaultdict(list)
    for conv, path in rebuilt.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children = defaultdict(int)
    leaves, saved = defaultdict(int), defaultdict(int)
    for path in members:
        children[path[:-1]] += bool(path)
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(convs) - 1) * len(path[-1][1].encode()) if path else 0
    return {
        (
            min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), children[path], leaves[path],
            saved[path], hashlib.sha256(",".join(str(c) for c in sorted(convs) if rebuilt[c] == path).encode()).hexdigest(),
        )
        for path, convs in members.items()
    }


def made_up_conversations() -> list[tuple]:
    """Few different turns, so that many conversations share their start. Turns with the same
    number differ only in ways that do not matter, because their order is not defined."""
    rng = random.Random(4)
    rows = []
    for conv in [*range(0, 300), 10**12, 10**12 + 3]:
        if conv % 10 == 5 and conv > 100:
            continue  # groups whose first conversation is missing
        for turn in range(rng.choice([1, 2, 3, 8, 9, 12, 20])):
            text = rng.choice(["hi", "hi", "hi", "é", None, "", "x" * 50]) if turn < 12 else "go on"
            rows.append((conv, turn or rng.choice([0, None]), rng.choice(["user", "user", None]), text))
    return rows + [(7, 30, "user", "same")] * 3 + [(500 + i, 0, "user", "copied") for i in range(0, 200)]


def test_nodes_equal_those_of_whole_texts(spark):
    rows = made_up_conversations()
    table = spark.createDataFrame([(*r, "x", "x") for r in rows] + [(None, 0, "user", "lost", "x", "x")], SCHEMA)
    got = [tuple(r) for r in prefix_trie.prefix_trie(table.repartition(3)).collect()]
    expected = plain(rows)
    assert len(got) == len(expected)
    assert set(got) == expected


def test_equal_prints_of_different_turns_are_noticed(spark):
    turns = prefix_trie.printed_turns(spark.createDataFrame([(1, 0, "a", "b", "", ""), (2, 0, "a", "c", "", "")], SCHEMA), 0)
    assert not prefix_trie.prints_differ(turns.unionByName(turns))
    same = turns.withColumns({p: turns["conv_id"] * 0 for p in prefix_trie.PRINTS})
    assert prefix_trie.prints_differ(same)


def test_job_and_empty_table(spark, data_root):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = spark.read.parquet(f"{data_root}/sf0.001/conversations.parquet").select("conv_id", "turn", "role", "text")
    got = prefix_trie.shared_prefixes(spark, f"{data_root}/sf0.001").collect()
    assert {tuple(r) for r in got} == plain([tuple(r) for r in rows.collect()])
