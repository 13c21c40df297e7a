"""Shared pieces of the churn classifiers.

Prepared rows carry ``distributor_id, split, label, features, scaled``
(``features`` are the capped, unscaled doubles; ``scaled`` the standardised
ones).  Every classifier scores every row and returns
``distributor_id, split, label, p_churn, prediction``.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.schemas import MODEL_FEATURES
from lapsewise.session import ship_package

SCORED_COLUMNS = ["distributor_id", "split", "label", "p_churn", "prediction"]
N_FEATURES = len(MODEL_FEATURES)


def with_vector(df: DataFrame, source: str = "features", target: str = "fv") -> DataFrame:
    return df.withColumn(target, array_to_vector(F.col(source)))


def positive_probability(col: str = "probability") -> Column:
    return vector_to_array(F.col(col))[1]


def scored(df: DataFrame, p: Column, prediction: Column | None = None) -> DataFrame:
    """The standard scored-row layout; prediction defaults to p > 0.5."""
    pred = prediction if prediction is not None else (p > 0.5).cast("int")
    return df.select("distributor_id", "split", "label", p.cast("double").alias("p_churn"),
                     pred.cast("int").alias("prediction"))


def train_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("split") == "train")


def matrix(rows: pd.Series) -> np.ndarray:
    """A column of equally long arrays as a matrix, also where there are no rows."""
    return np.array(rows.tolist(), dtype=np.float64).reshape(len(rows), -1 if len(rows) else 0)


def in_tasks(spark: SparkSession, data: Any, work: Callable[[Any, int], Any], count: int) -> list[Any]:
    """``work(data, i)`` for each ``i`` below ``count``, side by side in tasks of their own."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(data)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in batch["id"]:
                yield pd.DataFrame({"id": [i], "found": [pickle.dumps(work(shared.value, int(i)))]})

    rows = spark.range(0, count, 1, max(count, 1)).mapInPandas(run, "id long, found binary").collect()
    return [pickle.loads(r["found"]) for r in sorted(rows, key=lambda r: r["id"])]


def score_column(spark: SparkSession, models: Sequence[Callable[[np.ndarray], np.ndarray]], features: Column,
                 number: Column | None = None) -> Column:
    """The score that a model gives each row's features; ``number`` says which model (the first by default)."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(list(models))

    @F.pandas_udf("double")
    def score(given: pd.Series, numbers: pd.Series) -> pd.Series:
        x, out = matrix(given), np.empty(len(given))
        for i in np.unique(numbers):
            rows = numbers.to_numpy() == i
            out[rows] = shared.value[i](x[rows])
        return pd.Series(out)

    return score(features, F.lit(0) if number is None else number.cast("int"))
