"""Hard negatives against a full comparison.  All vectors are made up."""

import numpy as np
from pyspark.sql import functions as F

from lapsewise.llm import hard_negatives
from lapsewise.llm.hard_negatives import Mining, Vectors, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, rank string"


def full_comparison(rows, is_anchor, m):
    rows = {i: (label, np.floor(np.array(v) * m.steps).astype(int)) for i, v, label, _ in rows}
    found = []
    for a in filter(is_anchor, rows):
        label, vector = rows[a]
        score = {i: int(v @ vector) for i, (_, v) in rows.items()}
        best = lambda ids: sorted(ids, key=lambda i: (-score[i], i))
        for p in best(i for i in rows if rows[i][0] == label and i != a)[:m.positives]:
            hard = [i for i in rows if rows[i][0] != label and m.least_percent * score[p] <= 100 * score[i] <= m.most_percent * score[p]]
            found += [(a, p, k, n, score[p], score[n]) for k, n in enumerate(best(hard)[:m.negatives], 1)]
    return sorted(found)


def test_negatives_are_those_of_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 9)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 32))
    rows = [(i, (centres[i % 6] + rng.normal(size=32) * 0.8).round(1).tolist(), int(i % 4), "x") for i in range(300)]
    rows += [(300 + i, rows[7][1], i % 3, "x") for i in range(40)]  # one vector many times
    m = Mining(positives=3, negatives=4)
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 11 == 0, m)
    assert sorted(map(tuple, found.collect())) == full_comparison(rows, lambda i: i % 11 == 0, m)


def test_unusable_rows_take_no_part(spark):
    good = [(0, [1.0, 0.0], 1, "x"), (1, [1.0], 1, "x"), (2, [0.5, 9.0], 2, "x"), (2, [0.5, 9.0], 2, "x")]
    odd = [(3, None, 2, "x"), (4, [0.5, None], 2, "x"), (5, [float("nan"), 0.0], 2, "x"), (6, [0.5, float("inf")], 2, "x"), (7, [0.5, 0.0], None, "x"),
           (None, [0.5, 0.0], 2, "x")]
    rows = spark.createDataFrame(good + odd, SCHEMA)
    assert list(map(tuple, mine_hard_negatives(rows, F.col("vec_id") == 0).collect())) == [(0, 1, 1, 2, 65536, 32768)]
    assert mine_hard_negatives(rows.limit(0), F.col("vec_id") == 0).count() == 0


def test_segments_rule_out_pairs_and_hold_the_score():
    rng = np.random.default_rng(1)
    steps = np.repeat(rng.integers(-50, 50, size=(80, 16)), 4, axis=1) + rng.integers(-2, 3, size=(80, 64))
    a, r, seen = Vectors(steps[:20].astype(float)), Vectors(steps.astype(float)), []

    def rule(least, most, left):
        exact = steps[:20] @ steps.T
        assert (least <= exact).all() and (exact <= most).all()
        seen.append(int(left.sum()))
        return most >= 60_000

    left, _ = hard_negatives.scores_within(a, r, np.ones((20, 80), dtype=bool), rule)
    assert len(seen) == 3 and left.sum() < seen[2] <= seen[1] <= seen[0]
