"""Hard negatives for contrastive training, found behind segment summaries.

An anchor's positives are the rows of its own label that score highest with
it.  Its hard negatives are rows of other labels that score almost as high:
within a stated share of a positive's score, so that unnoticed positives stay
out.

Each vector is cut into segments, and of each segment the mean and the
deviation are kept.  The products of the means, plus or minus the products of
the deviations, bound the score of two vectors.  Pairs that these bounds rule
out are dropped, the others are bounded again with finer segments, and what is
left is scored exactly.  Anchors and rows meet in blocks, so no task holds more
than one block of each.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.llm.common import stored
from lapsewise.session import ensure_checkpoint_dir

#: Segments of a vector at each level, from coarse to fine.
SEGMENTS = (1, 4, 16)
#: Rows and anchors that meet in one group, and anchors that are scored at a time.
BLOCK_ROWS, BLOCK_ANCHORS, ANCHORS_AT_ONCE = 2048, 8192, 512


@dataclass(frozen=True)
class Mining:
    """How many positives an anchor has and negatives each of them, which
    percentage of the positive's score a negative may have, and how many steps
    a component's unit has in the whole numbers that are multiplied."""

    positives: int = 5
    negatives: int = 10
    least_percent: int = 30
    most_percent: int = 90
    steps: int = 256


class Vectors:
    """Vectors of whole numbers with their segment summaries."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.levels = [self._summary(n) for n in SEGMENTS if 4 * n <= values.shape[1] or n == 1]

    def _summary(self, segments: int) -> tuple[np.ndarray, np.ndarray]:
        parts = np.array_split(self.values, segments, axis=1)
        roots = [np.sqrt(max(part.shape[1], 1)) for part in parts]
        means = np.stack([part.sum(axis=1) / root for part, root in zip(parts, roots)], axis=1)
        rest = np.stack([np.linalg.norm(part - (mean / root)[:, None], axis=1) for part, mean, root in zip(parts, means.T, roots)], axis=1)
        return means, rest

    def rows(self, keep: np.ndarray | slice) -> Vectors:
        found = object.__new__(Vectors)
        found.values, found.levels = self.values[keep], [(means[keep], rest[keep]) for means, rest in self.levels]
        return found


def _matrix(vectors: pa.ChunkedArray, width: int, steps: int) -> np.ndarray:
    """The vectors in whole numbers, filled up with zeros."""
    lists = vectors.combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width))
    out[np.arange(width) < lengths[:, None]] = np.floor(lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * steps)
    return out


def scores_within(anchors: Vectors, rows: Vectors, allowed: np.ndarray,
                  rule: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs may matter, and the exact score of each.

    ``rule`` gets the least and greatest score that the pairs can have, and
    which pairs are left; it returns those that can still matter.
    """
    slack = 1e-9 * (1 + np.abs(anchors.values).sum(axis=1).max(initial=0) * np.abs(rows.values).max(initial=0))
    left = allowed
    for (a_means, a_rest), (r_means, r_rest) in zip(anchors.levels, rows.levels):
        middle, reach = a_means @ r_means.T, a_rest @ r_rest.T + slack
        left = left & rule(middle - reach, middle + reach, left)
    i, j = np.nonzero(left)
    scores = np.zeros(left.shape, dtype=np.int64)
    exact = slack < 1e-9 * 2**52  # sums of smaller whole numbers are exact as doubles
    a, r = (anchors.values, rows.values) if exact else (anchors.values.astype(np.int64), rows.values.astype(np.int64))
    if len(i) * 20 > left.size:
        scores[i, j] = (a @ r.T)[i, j]
    else:
        for at in range(0, len(i), 1 << 16):
            part = slice(at, at + (1 << 16))
            scores[i[part], j[part]] = np.einsum("ij,ij->i", a[i[part]], r[j[part]])
    return left, scores


def _best(scores: np.ndarray, fits: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of each line's highest scores among those that fit; of equal ones the first come first."""
    n = scores.shape[1]
    if n > count:
        held = np.where(fits, scores, np.iinfo(np.int64).min)
        fits = fits & (scores >= np.partition(held, n - count, axis=1)[:, n - count, None])
    i, j = np.nonzero(fits)
    order = np.lexsort((j, -scores[i, j], i))
    i, j = i[order], j[order]
    first = np.arange(len(i)) - np.searchsorted(i, i) < count
    return i[first], j[first]


def _positives(mining: Mining) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        for a, a_ids, a_labels, _, r, r_ids, r_labels in _blocks(anchors, rows, mining.steps):
            same = (a_labels[:, None] == r_labels) & (a_ids[:, None] != r_ids)

            def may_lead(least: np.ndarray, most: np.ndarray, left: np.ndarray) -> np.ndarray:
                n = least.shape[1]
                if n <= mining.positives:
                    return left
                sure = np.partition(np.where(left, least, -np.inf), n - mining.positives, axis=1)[:, n - mining.positives, None]
                return most >= sure

            left, scores = scores_within(a, r, same, may_lead)
            i, j = _best(scores, left, mining.positives)
            found.append(np.stack([a_ids[i], r_ids[j], scores[i, j]]))
        columns = np.concatenate([np.zeros((3, 0), dtype=np.int64), *found], axis=1)
        return pa.table(list(map(pa.array, columns)), names=["anchor_id", "positive_id", "positive_score"])

    return find


def _negatives(mining: Mining) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        for a, a_ids, a_labels, positives, r, r_ids, r_labels in _blocks(anchors, rows, mining.steps):
            other = a_labels[:, None] != r_labels
            given = positives.value_lengths().to_numpy(zero_copy_only=False)
            holds = np.arange(mining.positives) < given[:, None]
            ids, wanted = np.zeros(holds.shape, dtype=np.int64), np.zeros(holds.shape, dtype=np.int64)
            ids[holds], wanted[holds] = (positives.flatten().field(k).to_numpy(zero_copy_only=False) for k in ("id", "score"))
            least, most = mining.least_percent * wanted, mining.most_percent * wanted
            holds &= least <= most
            low = np.where(holds, least / 100, np.inf).min(axis=1)[:, None]
            high = np.where(holds, most / 100, -np.inf).max(axis=1)[:, None]
            left, scores = scores_within(a, r, other, lambda at_least, at_most, _: (at_most >= low) & (at_least <= high))
            for k in range(mining.positives):
                fits = left & holds[:, k, None] & (100 * scores >= least[:, k, None]) & (100 * scores <= most[:, k, None])
                i, j = _best(scores, fits, mining.negatives)
                found.append(np.stack([a_ids[i], ids[i, k], r_ids[j], wanted[i, k], scores[i, j]]))
        columns = np.concatenate([np.zeros((5, 0), dtype=np.int64), *found], axis=1)
        names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
        return pa.table(list(map(pa.array, columns)), names=names)

    return find


def _blocks(anchors: pa.Table, rows: pa.Table, steps: int):
    """The anchors, some at a time, each time with all rows in the order of their ids."""
    if not len(anchors) or not len(rows):
        return
    rows = rows.sort_by("id")
    width = max(max(t["vector"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False)) for t in (anchors, rows))
    r = Vectors(_matrix(rows["vector"], width, steps))
    r_ids, r_labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    for at in range(0, len(anchors), ANCHORS_AT_ONCE):
        part = anchors.slice(at, ANCHORS_AT_ONCE)
        a = Vectors(_matrix(part["vector"], width, steps))
        positives = part["positives"].combine_chunks() if "positives" in part.column_names else None
        yield a, part["id"].to_numpy(), part["label"].to_numpy(), positives, r, r_ids, r_labels


def _in_blocks(anchors: DataFrame, rows: DataFrame, find: Callable, schema: str) -> DataFrame:
    """Let every block of anchors meet every block of rows."""
    n_rows, n_anchors = (max(1, -(-df.count() // size)) for df, size in ((rows, BLOCK_ROWS), (anchors, BLOCK_ANCHORS)))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    a = anchors.withColumn("anchors", own(n_anchors)).withColumn("rows", every(n_rows))
    r = rows.withColumn("rows", own(n_rows)).withColumn("anchors", every(n_anchors))
    return a.groupBy("anchors", "rows").cogroup(r.groupBy("anchors", "rows")).applyInArrow(
        lambda left, right: find(left, right), schema)


def mine_hard_negatives(rows: DataFrame, anchor: Column, mining: Mining = Mining(), row_id: str = "vec_id",
                        vector: str = "embedding", label: str = "label") -> DataFrame:
    """For each anchor and positive its ``mining.negatives`` hardest negatives, ``rank`` 1 first.

    ``anchor`` says which rows are anchors.  Scores are inner products of the
    vectors in whole numbers and must fit into 64 bits; of equal scores the
    smaller id comes first.  Rows without an id, a label or a vector take no
    part, nor do those with a component that is null or not finite.  A vector
    shorter than others is filled up with zeros.  An id that comes more than
    once counts once, with its least label and vector.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = rows.where(F.col(row_id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & F.coalesce(finite, F.lit(False)))
    usable = usable.select(F.col(row_id).cast("long").alias("id"), F.struct(F.col(label).cast("long").alias("label"),
                           F.col(vector).alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor")).alias("row"))
    usable = stored(usable.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "vectors")
    anchors, rows = usable.where("anchor").drop("anchor"), usable.drop("anchor")

    near = _in_blocks(anchors, rows, _positives(mining), "anchor_id long, positive_id long, positive_score long")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= mining.positives)
    chosen = near.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))
    chosen = stored(anchors.join(chosen, "id"), "anchors")

    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    hard = _in_blocks(chosen, rows, _negatives(mining), schema)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    hard = hard.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= mining.negatives)
    return hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
