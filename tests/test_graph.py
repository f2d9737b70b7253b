"""Pointer-doubling walks equal a brute-force walk, loops included."""

import random

from closeloop.operators.graph import totals_below, walk_to_top


def brute(nodes: dict) -> dict:
    out = {}
    for start in nodes:
        seen, cur, depth = {start}, start, 0
        while True:
            nxt = nodes[cur]
            if nxt is None:
                out[start] = (cur, depth, False)
                break
            if nxt in seen:
                out[start] = (None, None, True)
                break
            seen.add(nxt)
            cur, depth = nxt, depth + 1
    return out


def random_forest(n: int, seed: int) -> dict:
    rnd = random.Random(seed)
    ids = [f"n{i}" for i in range(n)]
    nodes = {}
    for i, x in enumerate(ids):
        r = rnd.random()
        if r < 0.15:
            nodes[x] = None
        elif r < 0.2:
            nodes[x] = x  # points at itself: a loop
        else:
            nodes[x] = rnd.choice(ids[: max(1, i)]) if rnd.random() < 0.9 else rnd.choice(ids)
    return nodes


def test_walk_matches_brute_force(spark):
    for seed in range(3):
        nodes = random_forest(300, seed)
        # A long chain checks that depth needs several doubling rounds.
        chain = {f"c{i}": (f"c{i - 1}" if i else None) for i in range(70)}
        nodes.update(chain)
        df = spark.createDataFrame(list(nodes.items()), "id string, next string")
        got = {r["id"]: (r["top_id"], r["depth"], r["in_loop"]) for r in walk_to_top(df, "id", "next").collect()}
        assert got == brute(nodes)


def test_two_node_loop_and_lead_in(spark):
    nodes = {"a": "b", "b": "a", "c": "a", "d": None, "e": "d"}
    df = spark.createDataFrame(list(nodes.items()), "id string, next string")
    got = {r["id"]: (r["top_id"], r["depth"], r["in_loop"]) for r in walk_to_top(df, "id", "next").collect()}
    assert got == {"a": (None, None, True), "b": (None, None, True), "c": (None, None, True),
                   "d": ("d", 0, False), "e": ("d", 1, False)}


def test_manager_chain_self_managed_is_top(spark):
    from closeloop.plans.hierarchy import manager_chain

    # Made-up CRM users for the test.
    users = spark.createDataFrame(
        [("u1", "u1"), ("u2", "u1"), ("u3", "u4"), ("u4", "u3"), ("u5", "missing"), ("u6", None)],
        "sf_user_id string, manager_id string",
    )
    got = {r["sf_user_id"]: tuple(r)[1:] for r in manager_chain(users).collect()}
    assert got == {"u1": ("u1", 0, False), "u2": ("u1", 1, False), "u3": (None, None, True),
                   "u4": (None, None, True), "u5": ("u5", 0, False), "u6": ("u6", 0, False)}


def test_totals_below_match_brute_force(spark):
    cases = [random_forest(60, 1), random_forest(40, 5), {f"c{i}": f"c{i + 1}" if i < 30 else None for i in range(31)},
             {"a": "b", "b": "c", "c": "a", "d": "a", "e": "d", "f": "f", "g": None}]
    for nodes in cases:
        expected = dict.fromkeys(nodes, 0)
        for i, start in enumerate(nodes):
            reached, at = set(), start
            while at is not None and at not in reached:
                reached.add(at)
                at = nodes[at]
            for x in reached:
                expected[x] += i + 1
        rows = spark.createDataFrame([(x, up, i + 1) for i, (x, up) in enumerate(nodes.items())], "id string, next string, weight long")
        assert {r["id"]: r["weight"] for r in totals_below(rows, ["weight"]).collect()} == expected
