"""Hard negatives against all pairs, on vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillshare.llm.hard_negatives import CoordinateLists, hard_negatives

RANDOM = np.random.default_rng(13)


def all_pairs(rows, is_anchor, positives, negatives, least):
    kept = [(i, [int(np.floor(np.float32(x) * 256.0)) for x in v], label) for i, v, label in rows if None not in (i, v, label) and v and all(x is not None and np.isfinite(x) for x in v)]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    found = set()
    for a, query, own in {r[0]: r for r in sorted(kept, key=lambda r: (r[0], r[2], r[1]), reverse=True)}.values():
        if is_anchor(a):
            ranked = sorted((-score(query, v), i, label) for i, v, label in kept if i != a)
            for p, positive, _ in [r for r in ranked if r[2] == own][:positives]:
                close = [r for r in ranked if r[2] != own and least * -p <= 100 * -r[0] <= 100 * -p]
                found |= {(a, positive, n + 1, i, -p, -s) for n, (s, i, _) in enumerate(close[:negatives])}
    return found


@pytest.mark.parametrize("bucket, block", [(8192, 65536), (40, 7)])
def test_negatives_equal_all_pairs(spark, bucket, block):
    centre = RANDOM.standard_normal((5, 12))
    rows = [(i, ((centre[i % 5] + 0.4 * RANDOM.standard_normal(12)) * RANDOM.choice([0.1, 0.5, 1])).tolist(), int(RANDOM.integers(3))) for i in range(300)]
    # Ties, vectors that cannot be used, a zero vector, a shorter one, and a repeated id.
    rows += [(300 + i, rows[i % 4][1], i % 3) for i in range(20)] + [(400, None, 0), (410, [float("nan")] * 12, 0), (420, [None] * 12, 1), (430, [], 0), (440, rows[0][1], None)]
    rows += [(None, rows[0][1], 0), (450, [0.0] * 12, 1), (460, rows[0][1][:5], 2), (470, rows[1][1], 1), (470, rows[1][1], 1)]
    table = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "vec_id long, embedding array<float>, label int, length int").repartition(3)
    found = hard_negatives(table, F.col("vec_id") % 10 == 0, positives=4, negatives=3, bucket=bucket, block=block).collect()
    expected = all_pairs(rows, lambda i: i % 10 == 0, 4, 3, 80)
    assert len(expected) > 200 and {tuple(r) for r in found} == expected


def test_no_rows_or_anchors(spark):
    table = spark.createDataFrame([(1, [1.0], "a"), (2, [1.0], "b")], "vec_id long, embedding array<double>, label string")
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    for rows, anchors in ((table.limit(0), F.lit(True)), (table, F.lit(None).cast("boolean")), (table, F.lit(True))):
        found = hard_negatives(rows, anchors)
        assert found.columns == columns and found.count() == 0


def test_coordinate_lists_keep_all_that_reach_and_drop_most_others():
    rows = RANDOM.standard_normal((3_000, 6))
    rows = np.round(1_000 * rows / np.linalg.norm(rows, axis=1)[:, None])
    lists, kept = CoordinateLists(rows), 0
    for query in rows[:50]:
        least = 0.9 * query @ query
        near = set(lists.reaching(query, least).tolist())
        assert set(np.flatnonzero(rows @ query >= least).tolist()) <= near
        kept += len(near)
    assert kept < 50 * len(rows) / 3
