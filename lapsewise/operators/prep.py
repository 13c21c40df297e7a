"""Model preparation: capping, encoding, the input matrix, splits, folds, scaling.

Fitted state is small (a pair of fences per capped column, a mean and a
deviation per feature, a handful of segment names) and is the only thing
brought to the driver; every per-distributor step is a column expression.

Splits and folds are deterministic functions of a seed and the distributor
ID: rows are ordered by a seeded 64-bit hash of the ID (then the ID) and
cut by exact distributed rank, so membership never depends on row order or
partitioning, and the sizes are exact.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.functions.ranking import global_rank
from lapsewise.operators.reports import exact_quartiles
from lapsewise.schemas import CAPPED_FEATURES, MODEL_FEATURES

IQR_FACTOR = 1.5
SPLIT_SEED = 42
TEST_FRACTION = 0.2
VALIDATION_FRACTION = 0.1
FOLDS = 5


# ---------------------------------------------------------------- capping

@dataclass
class CapModel:
    """Fitted interquartile fences: column -> (q1, q3, lower, upper)."""
    bounds: dict[str, tuple[float, float, float, float]]

    def clip(self, c: str) -> Column:
        _, _, lo, hi = self.bounds[c]
        v = F.col(c).cast("double")
        return F.when(v < lo, F.lit(lo)).when(v > hi, F.lit(hi)).otherwise(v)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: self.clip(c) for c in self.bounds})

    def to_json(self) -> str:
        return json.dumps(self.bounds)

    @staticmethod
    def from_json(text: str) -> "CapModel":
        return CapModel({k: tuple(v) for k, v in json.loads(text).items()})


def fit_caps(df: DataFrame, cols: Sequence[str] = CAPPED_FEATURES, k: float = IQR_FACTOR) -> CapModel:
    """Quartiles by linear interpolation at (n - 1) p over all rows; fences
    at q1 - k iqr and q3 + k iqr."""
    rows = exact_quartiles(df, cols).collect()
    bounds = {}
    for r in rows:
        q1, q3 = float(r["q25"]), float(r["q75"])
        iqr = q3 - q1
        bounds[r["column"]] = (q1, q3, q1 - k * iqr, q3 + k * iqr)
    return CapModel({c: bounds[c] for c in cols if c in bounds})


def cap_outliers(df: DataFrame, cols: Sequence[str] = CAPPED_FEATURES,
                 model: CapModel | None = None) -> DataFrame:
    """The capped columns as doubles, one row per distributor."""
    model = model or fit_caps(df, cols)
    return df.select("distributor_id", *[model.clip(c).alias(c) for c in cols])


def capping_report(df: DataFrame, model: CapModel) -> DataFrame:
    """Each capped column's fences and its maximum before and after capping."""
    cols = list(model.bounds)
    maxima = df.agg(*[F.max(F.col(c).cast("double")).alias(c) for c in cols])
    rows = F.array(*[F.struct(
        F.lit(c).alias("column"),
        F.lit(model.bounds[c][2]).alias("lower_bound"),
        F.lit(model.bounds[c][3]).alias("upper_bound"),
        F.col(c).alias("max_before"),
        F.least(F.col(c), F.lit(model.bounds[c][3])).alias("max_after")) for c in cols])
    return maxima.select(F.inline(rows))


# ---------------------------------------------------------------- encoding

def segment_labels(store: DataFrame) -> list[str]:
    """Segments present, in code-point order (at most six values)."""
    return sorted(r[0] for r in store.select("rfm_segment").distinct().collect() if r[0] is not None)


def encode_segment(store: DataFrame, labels: Sequence[str] | None = None) -> DataFrame:
    labels = list(labels) if labels is not None else segment_labels(store)
    code = F.array_position(F.array(*[F.lit(s) for s in labels]), F.col("rfm_segment")) - 1
    return store.select("distributor_id", "rfm_segment", code.cast("int").alias("segment_code"))


# ---------------------------------------------------------------- matrix

def model_input_matrix(capped_store: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Eleven features as an array of doubles in fixed order, and the label."""
    arr = F.array(*[F.col(c).cast("double") for c in features])
    return capped_store.select("distributor_id", arr.alias("features"),
                               F.col("churned").cast("int").alias("label"))


# ---------------------------------------------------------------- splits

def seeded_hash(seed: int, salt: str, key: str = "distributor_id") -> Column:
    return F.xxhash64(F.lit(f"{seed}:{salt}"), F.col(key))


def train_test_split(df: DataFrame, test: float = TEST_FRACTION, seed: int = SPLIT_SEED) -> DataFrame:
    """Unstratified shuffled split: exactly ceil(test x n) rows are test."""
    keyed = df.select("distributor_id", seeded_hash(seed, "test").alias("_h"))
    ranked = global_rank(keyed, [F.col("_h"), F.col("distributor_id")], "_r")
    n = df.agg(F.count(F.lit(1))).scalar()
    n_test = F.ceil(n * F.lit(test) - F.lit(1e-9))
    return ranked.select("distributor_id",
                         F.when(F.col("_r") <= n_test, "test").otherwise("train").alias("split"))


def _class_ranks(df: DataFrame, seed: int, salt: str) -> DataFrame:
    keyed = df.select("distributor_id", "label", seeded_hash(seed, salt).alias("_h"))
    return global_rank(keyed, [F.col("label"), F.col("_h"), F.col("distributor_id")], "_r",
                       group_cols=["label"])


def stratified_quotas(class_counts: dict[int, int], fraction: float) -> dict[int, int]:
    """Per-class hold-out sizes: total ceil(fraction x m), each class within 1
    of fraction x its count (largest remainders get the extra rows)."""
    total = math.ceil(fraction * sum(class_counts.values()) - 1e-9)
    base = {c: math.floor(fraction * m + 1e-9) for c, m in class_counts.items()}
    extra = total - sum(base.values())
    order = sorted(class_counts, key=lambda c: (-(fraction * class_counts[c] - base[c]), c))
    for c in order[:max(extra, 0)]:
        base[c] += 1
    return base


def validation_split(train: DataFrame, fraction: float = VALIDATION_FRACTION,
                     seed: int = SPLIT_SEED) -> DataFrame:
    """Stratified hold-out of the training rows (``part`` = validation or fit)."""
    counts = {int(r["label"]): int(r["n"]) for r in
              train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = stratified_quotas(counts, fraction)
    ranked = _class_ranks(train, seed, "validation")
    quota = F.element_at(F.create_map(*[x for c, q in quotas.items() for x in (F.lit(c), F.lit(q))]),
                         F.col("label"))
    return ranked.select("distributor_id", "label",
                         F.when(F.col("_r") <= quota, "validation").otherwise("fit").alias("part"))


def stratified_folds(train: DataFrame, k: int = FOLDS, seed: int = SPLIT_SEED) -> DataFrame:
    """Class-balanced folds 0..k-1: rows are dealt round-robin in hash order,
    class after class, so every class and every fold is balanced."""
    counts = {int(r["label"]): int(r["n"]) for r in
              train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, run = {}, 0
    for c in sorted(counts):
        offsets[c] = run
        run += counts[c]
    off = F.element_at(F.create_map(*[x for c, o in offsets.items() for x in (F.lit(c), F.lit(o))]),
                       F.col("label"))
    ranked = _class_ranks(train, seed, "folds")
    return ranked.select("distributor_id", "label",
                         F.pmod(off + F.col("_r") - 1, F.lit(k)).cast("int").alias("fold"))


# ---------------------------------------------------------------- scaling

@dataclass
class ScalerModel:
    """Per-position mean and population deviation (0 replaced by 1)."""
    means: list[float]
    stds: list[float] = field(default_factory=list)

    def transform_array(self, arr: Column) -> Column:
        return F.array(*[(arr[i] - F.lit(m)) / F.lit(s)
                         for i, (m, s) in enumerate(zip(self.means, self.stds))])

    def to_json(self) -> str:
        return json.dumps({"means": self.means, "stds": self.stds})

    @staticmethod
    def from_json(text: str) -> "ScalerModel":
        d = json.loads(text)
        return ScalerModel(d["means"], d["stds"])


def fit_scaler(train: DataFrame, width: int = len(MODEL_FEATURES), col: str = "features") -> ScalerModel:
    row = train.agg(*[F.avg(F.col(col)[i]).alias(f"m{i}") for i in range(width)],
                    *[F.stddev_pop(F.col(col)[i]).alias(f"s{i}") for i in range(width)]).first()
    means = [float(row[f"m{i}"] or 0.0) for i in range(width)]
    stds = [float(row[f"s{i}"] or 0.0) for i in range(width)]
    stds = [s if s > 0 else 1.0 for s in stds]
    return ScalerModel(means, stds)


def split_report(labelled: DataFrame) -> DataFrame:
    """Rows, churned count and churn rate per split."""
    return labelled.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("label").cast("long").alias("churned")).withColumn(
        "churn_rate", F.col("churned") / F.col("rows"))


def spark_json(spark: SparkSession, text: str) -> DataFrame:
    return spark.createDataFrame([(text,)], "state string")
