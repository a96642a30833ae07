"""The prefix tree against one built directly from made-up conversations."""

import collections
import hashlib
import random

import pytest

from keyline.llm import prefixes

SCHEMA = "conv_id long, turns array<struct<turn: int, role: string, text: string>>, path string, shard int"


def direct_tree(conversations: list) -> list[tuple]:
    members, ends = collections.defaultdict(list), collections.defaultdict(list)
    for conv_id, turns in conversations:
        if conv_id is None:
            continue
        turns = tuple((role or "", text or "") for _, role, text in turns or ())
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv_id)
        ends[turns].append(conv_id)
    children, leaves, saved = collections.Counter(), collections.Counter(), collections.Counter()
    for path in members:
        children[path[:-1]] += bool(path)
    for path, ids in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += children[path] == 0
            saved[path[:d]] += (len(ids) - 1) * len(path[-1][1].encode()) if path else 0
    return sorted((min(ids), len(path), min(members[path[:-1]]) if path else -1, len(ids), children[path], leaves[path],
                   saved[path], hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest())
                  for path, ids in members.items())


def odd_conversations() -> list:
    rng = random.Random(9)
    rows = []
    for k in range(300):
        turns = [(d, rng.choice(["user", None, "assistant"]), rng.choice(["a", "bé", "", None, "c"])) for d in range(rng.randint(0, 6))]
        rows.append((k * 7 % 300, turns))
    common = [(d, "user", f"turn {d}") for d in range(4)]
    rows += [(1000 + k, common) for k in range(60)] + [(2000 + k, [*common, (4, "user", str(k))]) for k in range(60)]
    return [*rows, (5, None), (None, common), rows[0], (3000, [(d, "user", "long") for d in range(200)]), (9, [(0, "us", "er:x")]),
            (10, [(0, "user", ":x")])]


@pytest.mark.parametrize("size", [1, 7, 4096])
def test_nodes_equal_those_of_a_direct_tree(spark, size):
    rows = odd_conversations()
    full = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    got = [tuple(-1 if x is None else x for x in r) for r in prefixes.prefix_tree(full, shard_size=size).collect()]
    assert sorted(got) == direct_tree(rows)


def test_no_conversations_have_no_nodes(spark):
    assert prefixes.prefix_tree(spark.createDataFrame([], SCHEMA)).collect() == []
