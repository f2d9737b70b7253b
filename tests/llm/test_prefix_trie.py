import hashlib
import random
from collections import defaultdict

import pytest

from closeloop.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, x string"


def plain_trie(rows, silent=()):
    """The same result from a dictionary of all beginnings."""
    said = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: [t[2:] for t in sorted(turns)] for c, turns in said.items()} | {c: [] for c in silent}
    members = defaultdict(list)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        parts = [below(child) for child in children[node]]
        return own + sum(s for s, _ in parts), sum(n for _, n in parts) or 1

    result = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(paths[c]) == len(node))
        saved, leaves = below(node)
        result.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]), leaves, saved,
                       hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(result, key=str)


def rows_of(found):
    return sorted((tuple(r) for r in found.collect()), key=str)


@pytest.mark.parametrize("seed", range(3))
def test_equals_a_trie_of_all_beginnings(spark, seed):
    pick = random.Random(seed)
    rows = []
    for conv in range(60):  # made-up turns of few kinds, so that many beginnings are shared
        for turn in range(pick.choice([1, 2, 3, 5, 9, 14])):
            rows.append((conv * 997, turn, pick.choice(["user", None]), "é" * pick.choice([0, 0, 0, 1]) or None))
    assert rows_of(prefix_trie(spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA))) == plain_trie(rows)


def test_odd_rows(spark):
    rows = [(5, None, "user", "b"), (5, 1, "user", "a"), (5, 1, "user", "a"), (7, 3, "", "b"), (None, 1, "user", "a"), (-3, 2, "user", "b"), (-3, 4, None, None)]
    turns = spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA)
    silent = spark.createDataFrame([(9,), (5,), (9,), (None,)], "conv_id long")
    assert sorted((r[0], r[1], r[3], r[5]) for r in rows_of(prefix_trie(turns, silent))) == sorted((r[0], r[1], r[3], r[5]) for r in plain_trie(rows, [9]))
    assert rows_of(prefix_trie(turns.limit(0))) == []
    assert [r[:7] for r in rows_of(prefix_trie(turns.limit(0), silent))] == [(5, 0, None, 2, 0, 1, 0)]


def test_many_copies_and_a_long_conversation(spark):
    same = [(c, t, "user", "hello " * t) for c in range(9000) for t in range(3)]
    long = [(10**6 + c, t, "user", f"turn {t}" if t < 250 else f"turn {t} of {c}") for c in range(2) for t in range(300)]
    found = prefix_trie(spark.createDataFrame([(*r, "", "") for r in same + long], SCHEMA))
    by_depth = {(r["conv_id"], r["depth"]): r for r in found.collect()}
    assert len(by_depth) == 1 + 3 + 300 + 50
    assert by_depth[0, 3]["n_convs"] == 9000 and by_depth[0, 3]["ends_sha256"] == hashlib.sha256(",".join(map(str, range(9000))).encode()).hexdigest()
    assert by_depth[0, 1]["saved_bytes"] == 8999 * (6 + 12)
    assert by_depth[10**6, 250]["n_leaves"] == 2 and by_depth[10**6, 1]["saved_bytes"] == sum(len(f"turn {t}") for t in range(250))
