"""Trees and forests on small made-up rows: exact splits, limits, folds and rules."""

import numpy as np
from pyspark.sql import functions as F

from lapsewise.models import trees
from lapsewise.models.trees import Sample, TreeParams


def _sample(n=200, seed=0, noise=0.3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 4)).round(2)
    y = (x[:, 0] + noise * rng.normal(size=n) > 0).astype(int)
    return Sample(x, y, np.arange(n) % 5)


def test_leaves_that_predict_the_same_class_stay_apart():
    x = np.array([[0.0]] * 5 + [[1.0]] * 5)
    y = np.array([1] * 5 + [1, 1, 1, 0, 0])
    tree = trees.grow(Sample(x, y, y), TreeParams(min_leaf=5, min_split=10, impurity="entropy"))
    assert tree.threshold[0] == 0.5
    assert trees.churned_share(tree, np.array([[0.0], [1.0]])).tolist() == [1.0, 0.6]


def test_first_split_is_the_purest_of_all():
    s = _sample(60, seed=3)

    def gini(part):
        return 2 * len(part) * part.mean() * (1 - part.mean())

    costs = []
    for f in range(4):
        for value in np.unique(s.x[:, f])[:-1]:
            left = s.x[:, f] <= value
            if left.sum() >= 3 and (~left).sum() >= 3:
                costs.append(gini(s.y[left]) + gini(s.y[~left]))
    tree = trees.grow(s, TreeParams(depth=1, min_leaf=3))
    assert np.isclose(tree.gain[0], gini(s.y) - min(costs))


def test_leaf_and_split_minimum_and_depth_hold():
    s = _sample()
    tree = trees.grow(s, TreeParams(depth=6, min_leaf=4, min_split=15))
    rows, levels = {0: np.arange(len(s.y))}, {0: 0}
    for node in range(len(tree.left)):
        assert np.isclose(tree.share[node], s.y[rows[node]].mean())
        if tree.left[node] >= 0:
            assert len(rows[node]) >= 15 and levels[node] < 6
            left = s.x[rows[node], tree.feature[node]] <= tree.threshold[node]
            for child, part in ((tree.left[node], left), (tree.right[node], ~left)):
                rows[child], levels[child] = rows[node][part], levels[node] + 1
                assert part.sum() >= 4


def test_cut_tree_equals_shallow_tree():
    s = _sample()
    deep = trees.grow(s, TreeParams(depth=9, min_leaf=2))
    for depth in (1, 3, 5):
        shallow = trees.grow(s, TreeParams(depth=depth, min_leaf=2))
        assert np.array_equal(trees.churned_share(deep, s.x, depth), trees.churned_share(shallow, s.x))


def test_auc_counts_pairs():
    rng = np.random.default_rng(1)
    y, p = rng.integers(0, 2, 50), rng.integers(0, 6, 50) / 5
    pairs = [(a > b) + (a == b) / 2 for a in p[y == 1] for b in p[y == 0]]
    assert np.isclose(trees.auc(y, p), np.mean(pairs))
    assert trees.auc(np.ones(3, dtype=int), np.ones(3)) is None


def test_equal_rows_and_one_class_give_a_single_leaf():
    same = Sample(np.ones((6, 2)), np.array([0, 1] * 3), np.zeros(6))
    one = Sample(np.arange(6.0).reshape(6, 1), np.ones(6, dtype=int), np.zeros(6))
    assert len(trees.grow(same, TreeParams()).left) == len(trees.grow(one, TreeParams()).left) == 1


def test_cross_validation_matches_forests_fitted_alone(spark):
    s = _sample(120)
    small, large = (TreeParams(trees=n, depth=4, features=2, drawn=1.0) for n in (3, 8))
    found = {(c, f): a for c, f, a in trees.cross_validate(spark, s, [large, small])}
    assert len(found) == 10
    for number, params in enumerate([large, small]):
        fitted, held = s.where(s.fold != 2), s.where(s.fold == 2)
        p = sum(trees.churned_share(trees.grow(fitted, params, i), held.x) for i in range(params.trees)) / params.trees
        assert np.isclose(found[number, 2], trees.auc(held.y, p))


def test_folds_are_scored_over_all_rows_where_the_sample_lacks_some(spark):
    s = _sample(300)
    data = [(int(s.y[i]), int(s.fold[i]), s.x[i].tolist()) for i in range(len(s.y))]
    rows = spark.createDataFrame(data, "label int, fold int, features array<double>")
    part = s.where(np.arange(len(s.y)) % 3 == 0)
    candidates = [TreeParams(trees=n, depth=4, features=2, drawn=1.0) for n in (5, 2)]
    found = {(c, f): a for c, f, a in trees.cross_validate(spark, part, candidates, rows)}
    depths = {(d, f): a for d, f, a in trees.depth_scores(spark, part, TreeParams(min_leaf=2), [1, 3], rows)}
    assert len(found) == len(depths) == 10
    fitted, held = part.where(part.fold != 2), s.where(s.fold == 2)
    for number, params in enumerate(candidates):
        p = sum(trees.churned_share(trees.grow(fitted, params, i), held.x) for i in range(params.trees)) / params.trees
        assert np.isclose(found[number, 2], trees.auc(held.y, p))
    tree = trees.grow(fitted, TreeParams(min_leaf=2, depth=3))
    assert all(np.isclose(depths[d, 2], trees.auc(held.y, trees.churned_share(tree, held.x, d))) for d in (1, 3))


def test_forest_scores_rows_and_ranks_the_signal_first(spark):
    s = _sample(300)
    data = [(f"d{i:04d}", "train" if i % 4 else "test", int(s.y[i]), s.x[i].tolist()) for i in range(len(s.y))]
    rows = spark.createDataFrame(data, "distributor_id string, split string, label int, features array<double>")
    train = rows.where("split = 'train'")
    forest = trees.fit(spark, trees.take_sample(train), TreeParams(trees=20, features=2, drawn=1.0))
    scored = forest.transform(rows).toPandas()
    test = scored[scored["split"] == "test"]
    assert len(scored) == 300 and trees.auc(test["label"].to_numpy(), test["p_churn"].to_numpy()) > 0.85
    gains = forest.importances(4)
    assert np.isclose(sum(gains), 1) and gains.index(max(gains)) == 0

    tree = trees.fit(spark, trees.take_sample(train), TreeParams(min_leaf=5)).trees[0]
    rules = {r["node_path"]: r for r in trees.tree_rules(tree, train, ["a", "b", "c", "d"]).collect()}
    assert rules["root"]["support"] == train.count()
    assert rules["L"]["support"] + rules["R"]["support"] == rules["root"]["support"]
    fits = train.select("label", *[F.col("features")[i].alias(c) for i, c in enumerate("abcd")]).where(rules["R"]["rule"])
    assert fits.count() == rules["R"]["support"]


def test_few_splits_are_compared_in_full(monkeypatch):
    compared, impurity = [], trees._impurity
    monkeypatch.setattr(trees, "_impurity", lambda churned, n, kind: compared.append(len(n)) or impurity(churned, n, kind))
    trees.grow(_sample(2000), TreeParams(depth=1))
    assert sum(compared) < 50


def test_trees_grown_together_equal_trees_grown_alone():
    s = _sample(400)
    for params in (TreeParams(features=2, drawn=1.0), TreeParams(min_leaf=3, impurity="entropy", drawn=0.5)):
        together = trees.grow_many(s, params, [4, 0, 7])
        for number, tree in zip([4, 0, 7], together):
            assert all(np.array_equal(a, b) for a, b in zip(tree, trees.grow(s, params, number)))
    assert len({len(tree.left) for tree in together}) > 1


def test_rows_that_are_drawn_again_are_held_once(monkeypatch):
    rng = np.random.default_rng(5)
    x = rng.integers(0, 40, (300, 3)) / 4
    sample = Sample(x, (x[:, 0] + rng.normal(0, 3, 300) > 5).astype(np.int64), np.full(300, -1))
    drawn = np.random.default_rng([42, 7]).integers(0, 300, 300)
    held, split = [], trees._best_splits
    monkeypatch.setattr(trees, "_best_splits", lambda codes, rows, *rest: held.append(len(rows)) or split(codes, rows, *rest))
    tree = trees.grow(sample, TreeParams(drawn=1.0, min_leaf=2), 7)
    assert held[0] == len(set(drawn.tolist())) < 300
    again = trees.grow(sample.where(drawn), TreeParams(min_leaf=2))
    assert all(np.array_equal(a, b) for a, b in zip(tree, again))


def test_rows_find_their_leaves_in_deep_trees():
    sample = _sample(400, noise=2.0)
    tree = trees.grow(sample, TreeParams())

    def walk(row, depth):
        node = 0
        while tree.left[node] >= 0 and depth:
            node, depth = (tree.left if row[tree.feature[node]] <= tree.threshold[node] else tree.right)[node], depth - 1
        return node

    for depth in (1, trees.LEVELS_AT_ONCE, trees.LEVELS_AT_ONCE + 1, None):
        expected = [walk(row, -1 if depth is None else depth) for row in sample.x]
        assert trees.node_of(tree, sample.x, depth).tolist() == expected
    assert len(set(expected)) > 2 ** trees.LEVELS_AT_ONCE
