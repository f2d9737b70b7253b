import numpy as np
import pytest
from pyspark.sql import functions as F

from closeloop.llm import hard_negatives
from closeloop.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, anchor string, score string"


def all_pairs(rows, is_anchor, positives=5, negatives=5):
    """The same result from the scores of all pairs."""
    rows = {r for r in rows if None not in r and all(x is not None and np.isfinite(x) for x in r[2])}
    rows = [(i, label, np.floor(np.array(v, np.float32).astype(float) * 256)) for i, label, v in sorted(rows)]
    found = []
    for i, label, v in rows:
        if not is_anchor(i):
            continue
        scored = sorted((-int(v[: len(w)] @ w[: len(v)]), j, other) for j, other, w in rows)
        for p, j, _ in [s for s in scored if s[2] == label and s[1] != i][:positives]:
            fit = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:negatives]
            found += [(i, j, rank, k, -p, -n) for rank, (n, k, _) in enumerate(fit, 1)]
    return sorted(found)


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_equals_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 30)  # several blocks of anchors
    draw = np.random.default_rng(5)
    centers = draw.normal(size=(12, 8))
    rows = [(i, int(draw.integers(3)), tuple((centers[i % 12] + spread * draw.normal(size=8)).astype(np.float32).tolist())) for i in range(1500)]
    rows += [(5000 + i, i % 2, rows[0][2]) for i in range(400)]  # one vector many times
    found = mine_hard_negatives(spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA), F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == all_pairs(rows, lambda i: i % 20 == 0)


def test_odd_rows(spark):
    rows = [(0, 1, (1.0, 0.5)), (0, 1, (1.0, 0.5)), (1, 1, (1.0, 0.4)), (2, 0, (0.9, 0.4)), (3, 0, (0.9, 0.4, 7.0)), (4, None, (1.0, 0.5)), (5, 0, None), (None, 0, (1.0, 0.4)),
            (6, 0, (1.0, None)), (7, 0, (float("nan"), 1.0)), (8, 0, (float("inf"), 0.0)), (9, 0, ()), (10, 2, (-1.0, 0.0)), (20, 1, (0.0, 0.0))]
    table = spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA)
    assert sorted(map(tuple, mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect())) == all_pairs(rows, lambda i: i % 10 == 0)
    assert mine_hard_negatives(table.limit(0), F.lit(True)).collect() == []
    assert mine_hard_negatives(table, F.lit(False)).collect() == []
