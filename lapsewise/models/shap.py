"""Exact Shapley values for boosted trees (Lundberg et al., 2018, 2020).

For one tree, the worth of a coalition of features is the expected output when
these features follow the row and the others follow the training rows in each
branch.  A leaf then adds ``output * prod(o_j) * prod(z_j)``: over the features
of the coalition, ``o_j`` says whether the row meets the path's conditions on
``j``, and over the others, ``z_j`` is the share of training rows that do.  The
sum over all coalitions of one size is a coefficient of the polynomial
``prod(z_j + o_j t)``, so the time grows with a power of the path's length and
not with the number of coalitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.models.boosting import BoostedModel
from lapsewise.models.common import matrix, score_column
from lapsewise.models.trees import Tree, node_of
from lapsewise.session import ship_package


def branch_rows(model: BoostedModel, train: DataFrame, col: str = "features") -> list[np.ndarray]:
    """How many training rows pass each node of each tree, counted in one pass."""
    ship_package(train.sparkSession)
    shared = train.sparkSession.sparkContext.broadcast(model.trees)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [np.zeros(len(t.left), dtype=np.int64) for t in shared.value]
        for batch in batches:
            x = matrix(batch["x"])
            for tree, counts in zip(shared.value, found):
                counts += np.bincount(node_of(tree, x), minlength=len(counts)) if len(x) else 0
        for number, (tree, counts) in enumerate(zip(shared.value, found)):
            for node in range(len(counts) - 1, -1, -1):  # children come after their parent
                if tree.left[node] >= 0:
                    counts[node] = counts[tree.left[node]] + counts[tree.right[node]]
            yield pd.DataFrame({"tree": number, "node": np.arange(len(counts)), "n": counts})

    sums = train.select(F.col(col).alias("x")).mapInPandas(count, "tree int, node int, n long").groupBy("tree", "node").agg(F.sum("n").alias("n"))
    out = [np.zeros(len(t.left)) for t in model.trees]
    for r in sums.collect():
        out[r["tree"]][r["node"]] = r["n"]
    return out


def _leaves(tree: Tree, rows: np.ndarray) -> list[tuple[float, dict[int, tuple[float, float, float]]]]:
    """Each leaf's output and, for each feature on its path, the open lower and closed upper bound and the share of rows."""
    out, todo = [], [(0, {})]
    while todo:
        node, path = todo.pop()
        if tree.left[node] < 0:
            out.append((float(tree.share[node]), path))
            continue
        f, cut = int(tree.feature[node]), float(tree.threshold[node])
        low, high, share = path.get(f, (-math.inf, math.inf, 1.0))
        left, right = (rows[child] / rows[node] if rows[node] else 0.0 for child in (tree.left[node], tree.right[node]))
        todo.append((tree.left[node], path | {f: (low, min(high, cut), share * left)}))
        todo.append((tree.right[node], path | {f: (max(low, cut), high, share * right)}))
    return out


def tree_contributions(tree: Tree, rows: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Shapley value of each feature for the tree's output on each row of ``x``."""
    found = np.zeros(x.shape)
    for output, path in _leaves(tree, rows):
        meets = {f: ((x[:, f] > low) & (x[:, f] <= high)).astype(float) for f, (low, high, _) in path.items()}
        k = len(path)
        for f in path:
            sums = np.zeros((k, len(x)))  # by size of the coalition
            sums[0] = 1
            for g in path:
                if g != f:
                    sums[1:] = sums[1:] * path[g][2] + sums[:-1] * meets[g]
                    sums[0] *= path[g][2]
            weights = [math.factorial(s) * math.factorial(k - s - 1) / math.factorial(k) for s in range(k)]
            found[:, f] += output * (meets[f] - path[f][2]) * (weights @ sums)
    return found


def mean_margin(model: BoostedModel, rows: list[np.ndarray]) -> float:
    """Mean log-odds over the training rows that ``rows`` counts."""
    return model.base + sum(float(t.share[t.left < 0] @ n[t.left < 0]) / n[0] for t, n in zip(model.trees, rows) if n[0])


def contributions(train: DataFrame, model: BoostedModel, rows: list[np.ndarray], features: Column) -> Column:
    """Shapley values of all features for the row's log-odds, as an array."""
    ship_package(train.sparkSession)
    shared = train.sparkSession.sparkContext.broadcast((model.trees, rows))

    @F.pandas_udf("array<double>")
    def values(given: pd.Series) -> pd.Series:
        x = matrix(given)
        return pd.Series(list(sum((tree_contributions(t, n, x) for t, n in zip(*shared.value)), np.zeros(x.shape))), dtype=object)

    return values(features)


def shap_values(model: BoostedModel, train: DataFrame, rows: DataFrame, names: list[str], col: str = "features") -> DataFrame:
    """One row per distributor and feature: its Shapley value, the mean training log-odds and the row's log-odds."""
    counts = branch_rows(model, train, col)
    found = rows.select("distributor_id", contributions(train, model, counts, F.col(col)).alias("values"),
                        score_column(rows.sparkSession, [model.margins], F.col(col)).alias("margin"))
    found = found.select("distributor_id", "margin", F.posexplode("values").alias("at", "value"))
    return found.select("distributor_id", F.get(F.array(*map(F.lit, names)), "at").alias("feature"), "value",
                        F.lit(mean_margin(model, counts)).alias("base_value"), "margin")


def shap_importance(values: DataFrame) -> DataFrame:
    """Mean absolute contribution per feature, rank 1 for the largest."""
    agg = values.groupBy("feature").agg(F.avg(F.abs("value")).alias("mean_abs"))
    return agg.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("mean_abs"), "feature")).cast("int"))
