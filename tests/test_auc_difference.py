"""The test of two ROC-AUC against every pair of distributors."""

import math
import random
from itertools import combinations
from statistics import mean, variance

import pytest

from lapsewise.operators.scoring import auc_difference_test


def _right(x, y):
    return 0.5 if x == y else float(x > y)


def _all_pairs(rows, a, b):
    of = {m: {d: (lab, p) for mm, d, lab, p in rows if mm == m and p is not None and p == p and lab in (0, 1)} for m in (a, b)}
    common = [d for d in of[a] if d in of[b] and of[a][d][0] == of[b][d][0]]
    pos, neg = [d for d in common if of[a][d][0]], [d for d in common if not of[a][d][0]]
    if min(len(pos), len(neg)) < 2:
        return len(common), None, None, None, None
    up = {m: {d: mean(_right(of[m][d][1], of[m][e][1]) for e in neg) for d in pos} for m in (a, b)}
    down = {m: {e: mean(_right(of[m][d][1], of[m][e][1]) for d in pos) for e in neg} for m in (a, b)}
    auc = [mean(up[m].values()) for m in (a, b)]
    error = math.sqrt(variance([up[a][d] - up[b][d] for d in pos]) / len(pos)
                      + variance([down[a][e] - down[b][e] for e in neg]) / len(neg))
    return len(common), *auc, error, None if error < 1e-12 else round(math.erfc(abs(auc[0] - auc[1]) / error / math.sqrt(2)), 6)


def test_equals_all_pairs(spark):
    draw = random.Random(3)
    labels = [draw.randrange(2) for _ in range(60)]
    rows = [(m, str(d), labels[d], draw.choice([None, float("nan"), 0.0, 1.0, draw.random(), 0.3 + 0.3 * labels[d]]))
            for m in ("one", "Two", "three") for d in range(60)]
    rows += [("twin", d, lab, p) for m, d, lab, p in rows if m == "one"]
    rows += [("few", "0", 1, 0.5), ("few", "1", 0, 0.5), ("none", "0", 1, None)]
    found = {(r[0], r[1]): tuple(r)[2:] for r in auc_difference_test(
        spark.createDataFrame(rows, "model string, distributor_id string, label int, p_churn double")).collect()}
    assert set(found) == set(combinations(sorted({r[0] for r in rows}), 2))
    for (a, b), values in found.items():
        assert values == pytest.approx(_all_pairs(rows, a, b), abs=1e-9), (a, b)
