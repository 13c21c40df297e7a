"""Decision trees and forests, grown on the executors.

A training set here has one row per distributor.  Trees are fitted on a
sample of about ``FIT_ROWS`` of them (all, if there are fewer), which every
task receives as arrays, so that many trees, folds and candidates grow at the
same time.  Thresholds are exact midpoints between values of the sample.  All
rows are scored, in Arrow batches, also those held out in cross-validation.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import Broadcast, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.models.common import in_tasks, matrix, scored
from lapsewise.session import ensure_checkpoint_dir

#: Bound on the labelled rows that trees are fitted on.
FIT_ROWS = 20_000
#: Trees that a task grows together.
TREES_AT_ONCE = 128
#: Levels of a tree that rows pass before those in leaves are taken out.
LEVELS_AT_ONCE = 4
#: Forests that are grown and score held-out rows at the same time.
FORESTS_AT_ONCE = 6


@dataclass(frozen=True)
class TreeParams:
    """Settings of a tree or forest.

    ``features`` are tried per split (None: all), ``drawn`` is the share of
    rows drawn with replacement for each tree (None: every row once).
    """

    trees: int = 1
    depth: int | None = None
    features: int | None = None
    min_leaf: int = 1
    min_split: int = 2
    impurity: str = "gini"
    drawn: float | None = None
    seed: int = 42


class Sample(NamedTuple):
    """Labelled rows as arrays; ``fold`` is -1 where the rows have no folds."""

    x: np.ndarray
    y: np.ndarray
    fold: np.ndarray

    def where(self, keep: np.ndarray) -> Sample:
        return Sample(self.x[keep], self.y[keep], self.fold[keep])


class Training(NamedTuple):
    """A sample to grow trees on, and all training rows if the sample lacks some."""

    sample: Sample
    rows: DataFrame | None


class Tree(NamedTuple):
    """Node arrays, the root first; ``left`` is -1 at leaves and ``share`` is the churned share, or a boosted tree's output."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    share: np.ndarray
    gain: np.ndarray

    @classmethod
    def of(cls, columns: Iterable[Sequence]) -> Tree:
        """The tree with these node columns, whether they are lists or arrays."""
        return cls(*[np.asarray(c, dtype=t) for c, t in zip(columns, (np.int32, float, np.int32, np.int32, float, float))])


def take_sample(train: DataFrame, rows: int = FIT_ROWS, col: str = "features") -> Sample:
    """About ``rows`` training rows, chosen by a hash of the ID, in ID order."""
    share = rows / max(train.count(), 1)
    draw = F.pmod(F.xxhash64("distributor_id", F.lit(3)), F.lit(1_000_000)) / 1e6
    fold = F.col("fold") if "fold" in train.columns else F.lit(-1)
    found = train.where(draw < share).select("distributor_id", "label", fold.alias("fold"), F.col(col).alias("x")).toPandas()
    found = found.sort_values("distributor_id")
    x = matrix(found["x"])
    return Sample(x, found["label"].to_numpy(np.int64), found["fold"].to_numpy(np.int64))


def _impurity(churned: np.ndarray, n: np.ndarray, kind: str) -> np.ndarray:
    """Impurity of groups, times their number of rows."""
    p = churned / n
    if kind == "gini":
        return 2 * n * p * (1 - p)
    q = 1 - p
    return -n * (p * np.log2(np.where(p > 0, p, 1)) + q * np.log2(np.where(q > 0, q, 1)))


class _Nodes(NamedTuple):
    """Nodes that are split at the same time, one of each tree: their trees, first different row, end, draws, depth and number."""

    tree: np.ndarray
    start: np.ndarray
    end: np.ndarray
    drawn: np.ndarray
    depth: np.ndarray
    number: np.ndarray


class _Split(NamedTuple):
    """Purest splits: of which nodes, by which features, the places of the values below and above, and the gain.

    ``rows`` are the different rows below the split, ``drawn`` counts them as
    often as they were drawn, as ``below`` and ``above`` do with churned rows.
    """

    node: np.ndarray
    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    gain: np.ndarray
    rows: np.ndarray
    drawn: np.ndarray
    below: np.ndarray
    above: np.ndarray


class _Codes(NamedTuple):
    """Each feature's place among its sorted values and the label, above ``spare`` bits for the draws of a row after its first.

    ``bits`` are those of all three, and ``counts`` has a row's draws by its
    label and further draws, with the draws of churned rows 32 bits higher.
    """

    flat: np.ndarray
    rows: int
    spare: int
    bits: int
    counts: np.ndarray

    @classmethod
    def of(cls, places: Sequence[np.ndarray], y: np.ndarray, most: int) -> _Codes:
        """Codes for rows that are drawn ``most`` times at most."""
        coded, spare = np.stack(places) * 2 + y, (most - 1).bit_length()
        draws = np.arange(1, (1 << spare) + 1)
        bits = int(coded.max()).bit_length() + spare
        return cls((coded << spare).astype(np.int32 if bits < 32 else np.int64).ravel(), len(y), spare, bits, np.concatenate([draws, draws + (draws << 32)]))


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of each range, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def _best_splits(codes: _Codes, rows: np.ndarray, n: np.ndarray, drawn: np.ndarray, features: np.ndarray, params: TreeParams) -> _Split:
    """The purest split of each node that leaves enough rows on both sides; nodes without one are left out.

    ``rows`` are the different ones of one node after the other, above the
    ``spare`` bits for their further draws, ``n`` of each node; ``drawn`` are its
    draws, and ``features`` are tried for it.
    """
    tried, bits = features.shape[1], codes.bits
    kind = np.int32 if len(n) * tried << bits < 2 ** 31 else np.int64
    group = np.arange(len(n) * tried, dtype=kind).reshape(len(n), tried) << bits
    keys, row = np.empty((tried, len(rows)), dtype=kind), rows >> codes.spare
    again = (rows & ((1 << codes.spare) - 1)).astype(kind)
    for i in range(tried):
        np.add(codes.flat[np.repeat(features[:, i] * codes.rows, n) + row], np.repeat(group[:, i], n) + again, out=keys[i])
    keys = keys.ravel()
    keys.sort()
    # A split after a row where the next one has a larger value; rows of a node and feature are side by side.
    end = np.cumsum(np.repeat(n, tried))
    first = end - np.repeat(n, tried)
    larger = (keys[1:] ^ keys[:-1]) >= len(codes.counts)
    larger[end[:-1] - 1] = False
    at = np.flatnonzero(larger)
    place = keys[at] >> bits
    until = np.cumsum(codes.counts[keys & (len(codes.counts) - 1)])
    before = np.concatenate([[0], until[end[:-1] - 1]])
    left = until[at] - before[place]
    right = (until[end - 1] - before)[place] - left
    on_left, on_right = left & 0xFFFFFFFF, right & 0xFFFFFFFF
    if params.min_leaf > 1:
        fits = np.flatnonzero((on_left >= params.min_leaf) & (on_right >= params.min_leaf))
        at, place, on_left, on_right, left, right = (column[fits] for column in (at, place, on_left, on_right, left, right))
    if not len(at):
        return _Split(*[at] * 9)
    left, right = left >> 32, right >> 32
    begins = np.searchsorted(at, first[::tried])
    found = np.diff(begins, append=len(at))
    begins, found = begins[found > 0], found[found > 0]
    if params.impurity == "gini":  # leave out most splits by a short form of it, before it is rounded as everywhere
        purity = left * left / on_left + right * right / on_right
        near = np.flatnonzero(purity >= np.repeat(np.maximum.reduceat(purity, begins) - 1e-6, found))
        at, place, on_left, on_right, left, right = (column[near] for column in (at, place, on_left, on_right, left, right))
        begins = np.searchsorted(near, begins)
        found = np.diff(begins, append=len(near))
    rest = _impurity(left, on_left, params.impurity) + _impurity(right, on_right, params.impurity)
    purest = np.flatnonzero(rest == np.repeat(np.minimum.reduceat(rest, begins), found))
    best = purest[np.searchsorted(purest, begins)]
    at, place, mask = at[best], place[best], (1 << bits) - 1
    node = place // tried
    gain = np.maximum(_impurity(left[best] + right[best], drawn[node], params.impurity) - rest[best], 0.0)
    low, high = ((keys[k] & mask) >> codes.spare + 1 for k in (at, at + 1))
    return _Split(node, features[node, place % tried], low, high, gain, at + 1 - first[place], on_left[best], left[best], right[best])


def grow(sample: Sample, params: TreeParams, number: int = 0) -> Tree:
    """The tree with this number in the forest; it depends on nothing but the arguments."""
    return grow_many(sample, params, [number])[0]


def grow_many(sample: Sample, params: TreeParams, numbers: Sequence[int]) -> list[Tree]:
    """The trees with these numbers in the forest, each as if grown alone.

    A step splits the next node of every tree together, since most nodes have
    only a few rows.  A row that was drawn several times is held once, with the
    number of its draws.
    """
    count, width = len(sample.y), sample.x.shape[1]
    if not count:
        return [Tree.of([[-1], [0.0], [-1], [-1], [0.0], [0.0]]) for _ in numbers]
    values, places = zip(*[np.unique(column, return_inverse=True) for column in sample.x.T])
    first_value = np.cumsum([0, *map(len, values)])[:-1]
    values = np.concatenate(values)

    draws, every = [np.random.default_rng([params.seed, number]) for number in numbers], np.arange(len(numbers))
    if params.drawn is None:
        times = np.ones((len(numbers), count), dtype=np.int64)
    else:
        times = np.stack([np.bincount(rng.integers(0, count, max(1, round(params.drawn * count))), minlength=count) for rng in draws])
    codes = _Codes.of(places, sample.y, int(times.max()))
    n, drawn, churned = np.count_nonzero(times, axis=1), times.sum(axis=1), times @ sample.y
    tree, row = np.nonzero(times)
    rows = (row << codes.spare) + times[tree, row] - 1
    del times, tree, row
    some = params.features if params.features is not None and params.features < width else None
    mixed, used = np.empty((len(numbers), 0, width), dtype=np.int64), np.zeros(len(numbers), dtype=np.int64)

    feature, left = (np.full((len(numbers), 2 * n.max()), -1, dtype=np.int32) for _ in range(2))
    threshold, share, gains = (np.zeros((len(numbers), 2 * n.max())) for _ in range(3))
    share[:, 0] = churned / drawn
    made = np.ones(len(numbers), dtype=np.int64)
    waiting = np.zeros((5, len(numbers), 64), dtype=np.int64)  # a stack for each tree
    height = np.zeros(len(numbers), dtype=np.int64)

    def add(nodes: _Nodes) -> None:
        """Put those nodes on their trees' stacks that may be split."""
        nonlocal waiting
        churned = share[nodes.tree, nodes.number]
        open_ = (nodes.drawn >= max(params.min_split, 2 * params.min_leaf)) & (churned > 0) & (churned < 1)
        if params.depth is not None:
            open_ &= nodes.depth != params.depth
        tree = nodes.tree[open_]
        if len(tree) and height[tree].max() == waiting.shape[2]:
            waiting = np.concatenate([waiting, np.zeros_like(waiting)], axis=2)
        waiting[:, tree, height[tree]] = np.stack(nodes[1:])[:, open_]
        height[tree] += 1

    add(_Nodes(every, np.cumsum(n) - n, np.cumsum(n), drawn, np.zeros_like(every), np.zeros_like(every)))
    while (tree := np.flatnonzero(height)).size:
        height[tree] -= 1
        nodes = _Nodes(tree, *waiting[:, tree, height[tree]])
        size = nodes.end - nodes.start
        own = rows[_ranges(nodes.start, size)]
        if some is None:
            found = _best_splits(codes, own, size, nodes.drawn, np.tile(np.arange(width), (len(tree), 1)), params)
        else:
            if used[tree].max() == mixed.shape[1]:
                more = np.tile(np.arange(width), (256, 1))
                mixed = np.concatenate([mixed, np.stack([rng.permuted(more, axis=1) for rng in draws])], axis=1)
            order = mixed[tree, used[tree]]
            used[tree] += 1
            found = _best_splits(codes, own, size, nodes.drawn, order[:, :some], params)
            if len(found.node) < len(tree):  # the others may have a split by one of the other features
                rest = np.setdiff1d(np.arange(len(tree)), found.node)
                others = _best_splits(codes, rows[_ranges(nodes.start[rest], size[rest])], size[rest], nodes.drawn[rest], order[rest, some:], params)
                found = _Split(*[np.concatenate(pair) for pair in zip(found, (rest[others.node], *others[1:]))])
        if not len(found.node):
            continue
        if not np.array_equal(found.node, np.arange(len(tree))):
            nodes, size = _Nodes(*[column[found.node] for column in nodes]), size[found.node]
            own = rows[_ranges(nodes.start, size)]
        by = found.feature
        goes_left = codes.flat[np.repeat(by * codes.rows, size) + (own >> codes.spare)] < np.repeat((found.low + 1) * len(codes.counts), size)
        middle = nodes.start + found.rows
        rows[_ranges(nodes.start, found.rows)], rows[_ranges(middle, size - found.rows)] = own[goes_left], own[~goes_left]
        below, above = values[first_value[by] + found.low], values[first_value[by] + found.high]
        half = below / 2 + above / 2
        place, child = (nodes.tree, nodes.number), made[nodes.tree]
        feature[place], left[place], gains[place] = by, child, found.gain
        threshold[place] = np.where((below <= half) & (half < above), half, below)
        made[nodes.tree] += 2
        for start, end, name, drawn, churned in ((nodes.start, middle, child, found.drawn, found.below),
                                                 (middle, nodes.end, child + 1, nodes.drawn - found.drawn, found.above)):
            share[nodes.tree, name] = churned / drawn
            add(_Nodes(nodes.tree, start, end, drawn, nodes.depth + 1, name))
    return [Tree(feature[i, :m].copy(), threshold[i, :m].copy(), left[i, :m].copy(), np.where(left[i, :m] < 0, -1, left[i, :m] + 1).astype(np.int32),
                 share[i, :m].copy(), gains[i, :m].copy()) for i, m in enumerate(made)]


def node_of(tree: Tree, x: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Each row's leaf, or its node at ``depth``.

    Rows that have reached a leaf stay there and are taken out every few levels.
    """
    found = np.zeros(len(x), dtype=np.int64)
    if tree.left[0] < 0 or depth == 0:
        return found
    inner, own, width = tree.left >= 0, np.arange(len(tree.left)), x.shape[1]
    children = np.where(inner, [tree.right, tree.left], own).T.ravel()
    feature, flat = np.where(inner, tree.feature, 0).astype(np.int64), x.ravel()
    rows, first, node, level = np.arange(len(x)), np.arange(len(x)) * width, found, 0
    while len(rows) and level != depth:
        below = flat.take(first + feature.take(node)) <= tree.threshold.take(node)
        node = children.take(2 * node + below)
        level += 1
        if level % LEVELS_AT_ONCE == 0 or level == depth:
            found[rows] = node
            inside = np.flatnonzero(inner.take(node))
            rows, first, node = rows.take(inside), first.take(inside), node.take(inside)
    return found


def churned_share(tree: Tree, x: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Churned share of each row's leaf, or of its node at ``depth``."""
    return tree.share[node_of(tree, x, depth)]


def mean_share(grown: Sequence[Tree], x: np.ndarray) -> np.ndarray:
    """Mean churned share of each row's leaves."""
    return sum((churned_share(tree, x) for tree in grown), np.zeros(len(x))) / len(grown)


def auc(y: np.ndarray, p: np.ndarray) -> float | None:
    """Area under the ROC curve, ties counting half; None without both classes."""
    churned = int(y.sum())
    stayed = len(y) - churned
    if not churned or not stayed:
        return None
    _, place, counts = np.unique(p, return_inverse=True, return_counts=True)
    ranks = np.cumsum(counts) - (counts - 1) / 2
    return float((ranks[place][y == 1].sum() - churned * (churned + 1) / 2) / (churned * stayed))


def _shares(grown: Iterable[Tree], x: np.ndarray, points: Sequence[tuple[int, int | None]]) -> list[np.ndarray]:
    """Each row's mean churned share at every point: in the first so many trees, cut at a depth."""
    total, found = {depth: np.zeros(len(x)) for _, depth in points}, {}
    for done, tree in enumerate(grown, 1):
        for depth in total:
            total[depth] += churned_share(tree, x, depth)
        found |= {(n, depth): total[depth] / n for n, depth in points if n == done}
    return [found[point] for point in points]


def _forest(sample: Sample, params: TreeParams) -> Iterator[Tree]:
    """The trees of a forest in order, some of them in memory at a time."""
    for first in range(0, params.trees, TREES_AT_ONCE):
        yield from grow_many(sample, params, range(first, min(first + TREES_AT_ONCE, params.trees)))


def _fold_scores(spark: SparkSession, sample: Sample, jobs: Sequence[tuple[TreeParams, list[tuple]]],
                 rows: DataFrame | None) -> list[tuple[int, int, float | None]]:
    """``candidate, fold, auc`` for each fold and job.

    A job is a forest and its points: candidate, number of trees and depth.
    Held-out rows are those of ``rows``.  Without it they are the sample's,
    and each forest is grown and scored in a task.
    """
    folds = sorted(set(sample.fold.tolist()))
    tasks = [(job, fold) for job in jobs for fold in folds]
    if rows is not None:
        return _scores_of_all(spark, sample, tasks, rows)
    found = in_tasks(spark, (sample, tasks), _score_fold, len(tasks))
    return sorted(score for scores in found for score in scores)


def _score_fold(data: tuple[Sample, list], number: int) -> list[tuple[int, int, float | None]]:
    sample, tasks = data
    (params, points), fold = tasks[number]
    held = sample.where(sample.fold == fold)
    shares = _shares(_forest(sample.where(sample.fold != fold), params), held.x, [point[1:] for point in points])
    return [(point[0], fold, auc(held.y, p)) for point, p in zip(points, shares)]


def _scores_of_all(spark: SparkSession, sample: Sample, tasks: Sequence[tuple], rows: DataFrame) -> list[tuple[int, int, float | None]]:
    """``candidate, fold, auc`` of forests grown on the sample's other folds, over every row of their folds.

    Several forests are grown and score their rows at the same time.  The scores
    are written, and all areas are computed from them together.
    """
    from lapsewise.operators.scoring import roc_auc  # here, as executors import this module without the operators

    folder = f"{ensure_checkpoint_dir(spark)}/fold-scores-{uuid.uuid4().hex}"

    def write_scores(number: int) -> None:
        (params, points), fold = tasks[number]
        shared = spark.sparkContext.broadcast(fit(spark, sample.where(sample.fold != fold), params).trees)
        shares = _mean_shares(shared, [point[1:] for point in points])(F.col("features"))
        held = rows.where(F.col("fold") == fold).select("fold", "label", F.posexplode(shares).alias("point", "p_churn"))
        candidates = F.array(*[F.lit(point[0]) for point in points])
        held.select(F.get(candidates, "point").alias("candidate"), "fold", "label", "p_churn").write.parquet(f"{folder}/{number}")
        shared.destroy()

    with ThreadPoolExecutor(FORESTS_AT_ONCE) as pool:
        list(pool.map(inheritable_thread_target(spark)(write_scores), range(len(tasks))))
    held = spark.read.schema("candidate int, fold int, label int, p_churn double").parquet(*[f"{folder}/{i}" for i in range(len(tasks))])
    return sorted((r["candidate"], r["fold"], r["roc_auc"]) for r in roc_auc(held, keys=("candidate", "fold")).collect())


def cross_validate(spark: SparkSession, sample: Sample, candidates: Sequence[TreeParams],
                   rows: DataFrame | None = None) -> list[tuple[int, int, float | None]]:
    """Held-out ROC-AUC of every candidate on every fold: ``candidate, fold, auc``.

    ``rows`` are all training rows, if the sample lacks some.  Candidates that
    differ only in the number of trees share one forest: the smaller ones are
    its first trees.
    """
    forests: dict[TreeParams, list[tuple]] = {}
    for number, c in enumerate(candidates):
        forests.setdefault(replace(c, trees=0), []).append((number, c.trees, None))
    jobs = [(replace(c, trees=max(n for _, n, _ in points)), points) for c, points in forests.items()]
    return _fold_scores(spark, sample, jobs, rows)


def depth_scores(spark: SparkSession, sample: Sample, params: TreeParams, depths: Sequence[int],
                 rows: DataFrame | None = None) -> list[tuple[int, int, float | None]]:
    """``depth, fold, auc`` from one tree per fold, cut at each depth; ``rows`` as in :func:`cross_validate`."""
    return _fold_scores(spark, sample, [(replace(params, trees=1, depth=max(depths)), [(d, 1, d) for d in depths])], rows)


def _mean_shares(shared: Broadcast[list[Tree]], points: Sequence[tuple[int, int | None]]) -> Callable[[Column], Column]:
    """Function of a row's features: its mean churned share at every point."""

    @F.pandas_udf("array<double>")
    def mean_shares(rows: pd.Series) -> pd.Series:
        x = matrix(rows)
        return pd.Series(list(np.stack(_shares(shared.value, x, points), axis=1)), dtype=object)

    return mean_shares


@dataclass(frozen=True)
class Forest:
    """Fitted trees; their size is bounded by the sample's and their number."""

    spark: SparkSession
    trees: list[Tree]

    def probability(self, features: Column) -> Column:
        """Mean churned share of the row's leaves."""
        return self.probabilities(features, [(len(self.trees), None)])[0]

    def probabilities(self, features: Column, points: Sequence[tuple[int, int | None]]) -> Column:
        """The same for the first so many trees, cut at a depth: an array with a value for each point."""
        return _mean_shares(self.spark.sparkContext.broadcast(self.trees), points)(features)

    def transform(self, rows: DataFrame, col: str = "features") -> DataFrame:
        return scored(rows.withColumn("p_churn", self.probability(F.col(col))), F.col("p_churn"))

    def importances(self, n_features: int) -> list[float]:
        """Share of each feature in the trees' gains, each tree counting alike; they sum to 1."""
        gains = np.array([np.bincount(t.feature[t.left >= 0], t.gain[t.left >= 0], n_features) for t in self.trees])
        sums = gains.sum(axis=1, keepdims=True)
        mean = (gains / np.where(sums > 0, sums, 1)).mean(axis=0)
        return [float(v) for v in mean / (mean.sum() or 1)]


def fit(spark: SparkSession, sample: Sample, params: TreeParams) -> Forest:
    """Grow the trees of a forest in tasks side by side, many of them together in each."""
    parts = math.ceil(params.trees / TREES_AT_ONCE)
    grown = in_tasks(spark, (sample, params, parts), _grow_part, parts)
    return Forest(spark, [grown[number % parts][number // parts] for number in range(params.trees)])


def _grow_part(data: tuple[Sample, TreeParams, int], part: int) -> list[Tree]:
    """Every ``parts``-th tree of the forest."""
    sample, params, parts = data
    return grow_many(sample, params, range(part, params.trees, parts))


def tree_rules(tree: Tree, train: DataFrame, names: list[str], max_depth: int = 3, col: str = "features") -> DataFrame:
    """Top levels of a tree as readable rules with support and churn rate,
    all counted in one aggregate over the training rows."""
    found, todo = [], [(0, [], [])]
    while todo:
        node, turns, conditions = todo.pop()
        found.append((turns, conditions))
        if len(turns) < max_depth and tree.left[node] >= 0:
            split = int(tree.feature[node]), float(tree.threshold[node])
            todo += [(tree.left[node], [*turns, "L"], [*conditions, (*split, "<=")]),
                     (tree.right[node], [*turns, "R"], [*conditions, (*split, ">")])]
    found.sort(key=lambda rule: (len(rule[0]), rule[0]))
    counts = []
    for i, (_, conditions) in enumerate(found):
        fits = F.lit(True)
        for f, threshold, side in conditions:
            fits = fits & ((F.col(col)[f] <= threshold) if side == "<=" else (F.col(col)[f] > threshold))
        counts += [F.count_if(fits).alias(f"n{i}"), F.count_if(fits & (F.col("label") == 1)).alias(f"churned{i}")]
    row = train.agg(*counts).first()
    data = []
    for i, (turns, conditions) in enumerate(found):
        rule = " AND ".join(f"{names[f]} {side} {threshold!r}" for f, threshold, side in conditions) or "all rows"
        n = row[f"n{i}"]
        data.append((".".join(turns) or "root", len(turns), rule, n, row[f"churned{i}"] / n if n else None))
    return train.sparkSession.createDataFrame(data, "node_path string, depth int, rule string, support bigint, churn_rate double")
