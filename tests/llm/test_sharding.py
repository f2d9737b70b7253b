import numpy as np

from closeloop.llm.sharding import assign_shards, greedy_cuts, minimax_cuts


def test_capacity_is_the_least_that_works():
    pick = np.random.default_rng(3)
    for _ in range(200):
        sizes = pick.integers(0, 30, pick.integers(1, 12))
        shards = int(pick.integers(1, 5))
        ends = minimax_cuts(sizes, shards)
        largest = max(sizes[a:b].sum() for a, b in zip([0, *ends], ends))
        assert ends[-1] == len(sizes)
        assert largest == 0 or greedy_cuts(sizes, int(largest) - 1, shards) is None or largest == sizes.max()


def test_copies_share_a_shard_and_slots_have_no_gaps(documents, prose):
    rows = [(i, prose(i % 700, 5 + i % 90)) for i in range(2000)] + [(i, "the same text") for i in range(500)] + [(None, None), (None, None), (7, ""), (7, "")]
    found = assign_shards(documents(rows)).collect()
    assert len(found) == len(rows)
    shards, slots, sizes = {}, {}, {}
    for row in found:
        assert row["size"] == len((row.text or "").encode()) + 1
        shards.setdefault(row.text or "", set()).add(row.shard)
        slots.setdefault(row.shard, []).append(row.slot)
        sizes[row.shard] = sizes.get(row.shard, 0) + row["size"]
    assert all(len(s) == 1 for s in shards.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(sizes) == set(range(16)) and max(sizes.values()) < 1.2 * sum(sizes.values()) / 16
    assert assign_shards(documents(rows).where("false")).count() == 0
