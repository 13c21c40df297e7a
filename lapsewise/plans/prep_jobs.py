"""Model-preparation jobs: capping, encoding, matrix, splits, folds, scaling.

``prepare`` runs the whole preparation once and materialises the prepared
rows as a table in the shared warehouse folder, so the model jobs that
follow read a short plan instead of recomputing the feature pipeline.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.operators import prep
from lapsewise.plans import common
from lapsewise.plans.reference_sql import STORE, with_ctes
from lapsewise.schemas import CAPPED_FEATURES, MODEL_FEATURES
from lapsewise.sources.ledger import Ledger
from lapsewise.sources.tables import replace_table

RAW_PREFIX = "raw_"


@dataclass
class Prepared:
    """Prepared rows (``distributor_id, split, label, features, scaled``) and
    the fitted state that produced them."""
    rows: DataFrame
    caps: prep.CapModel
    scaler: prep.ScalerModel
    segments: list[str]
    store: DataFrame


def _capped_store(spark: SparkSession, data_dir: str):
    store = common.feature_store(spark, data_dir)
    caps = prep.fit_caps(store)
    return store, caps, caps.transform(store)


def prepare(spark: SparkSession, data_dir: str, out_dir: str | None = None,
            seed: int = prep.SPLIT_SEED) -> Prepared:
    """Cap on all rows, encode, build the matrix, split, scale on train only;
    write the prepared rows and return them read back."""
    out_dir = out_dir or common.warehouse_dir(spark, data_dir)
    store = replace_table(common.feature_store(spark, data_dir),
                          os.path.join(out_dir, "feature_store_snapshot"))
    caps = prep.fit_caps(store)
    capped = caps.transform(store)
    labels = prep.segment_labels(store)
    matrix = prep.model_input_matrix(capped)
    split = prep.train_test_split(matrix, seed=seed)
    rows = matrix.join(split, "distributor_id")
    rows = replace_table(rows, os.path.join(out_dir, "prepared_unscaled"))
    scaler = prep.fit_scaler(rows.filter(F.col("split") == "train"))
    scaled = rows.withColumn("scaled", scaler.transform_array(F.col("features")))
    return Prepared(scaled, caps, scaler, labels, store)


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    store, caps, _ = _capped_store(spark, data_dir)
    return prep.cap_outliers(store, CAPPED_FEATURES, caps)


def _quartiles_cte() -> str:
    parts = ",\n".join(
        f"quantile_cont(CAST({c} AS DOUBLE), 0.25) AS {c}_q1, quantile_cont(CAST({c} AS DOUBLE), 0.75) AS {c}_q3"
        for c in CAPPED_FEATURES)
    return f"qs AS (SELECT {parts} FROM store)"


def _clip(c: str) -> str:
    lo = f"({c}_q1 - 1.5 * ({c}_q3 - {c}_q1))"
    hi = f"({c}_q3 + 1.5 * ({c}_q3 - {c}_q1))"
    v = f"CAST(s.{c} AS DOUBLE)"
    return f"CASE WHEN {v} < {lo} THEN {lo} WHEN {v} > {hi} THEN {hi} ELSE {v} END"


CAP_OUTLIERS_SQL = with_ctes(*STORE, _quartiles_cte(), body="SELECT s.distributor_id, " + ", ".join(
    f"{_clip(c)} AS {c}" for c in CAPPED_FEATURES) + " FROM store s, qs")


def capping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    store, caps, _ = _capped_store(spark, data_dir)
    return prep.capping_report(store, caps)


CAPPING_REPORT_SQL = with_ctes(*STORE, _quartiles_cte(), body="\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", {c}_q1 - 1.5 * ({c}_q3 - {c}_q1) AS lower_bound,
  {c}_q3 + 1.5 * ({c}_q3 - {c}_q1) AS upper_bound,
  (SELECT max(CAST({c} AS DOUBLE)) FROM store) AS max_before,
  least((SELECT max(CAST({c} AS DOUBLE)) FROM store), {c}_q3 + 1.5 * ({c}_q3 - {c}_q1)) AS max_after
FROM qs""" for c in CAPPED_FEATURES))


def encode_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.encode_segment(common.feature_store(spark, data_dir))


ENCODE_SEGMENT_SQL = with_ctes(*STORE, """codes AS (
  SELECT rfm_segment, CAST(row_number() OVER (ORDER BY rfm_segment) - 1 AS INTEGER) AS segment_code
  FROM (SELECT DISTINCT rfm_segment FROM store)
)""", body="SELECT distributor_id, rfm_segment, segment_code FROM store JOIN codes USING (rfm_segment)")


def model_input_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, capped = _capped_store(spark, data_dir)
    return prep.model_input_matrix(capped)


def _matrix_expr() -> str:
    items = []
    for c in MODEL_FEATURES:
        items.append(_clip(c) if c in CAPPED_FEATURES else f"CAST(s.{c} AS DOUBLE)")
    return "[" + ", ".join(items) + "]"


MODEL_INPUT_MATRIX_SQL = with_ctes(*STORE, _quartiles_cte(), body=(
    f"SELECT s.distributor_id, {_matrix_expr()} AS features, s.churned AS label FROM store s, qs"))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.train_test_split(model_input_matrix(spark, data_dir))


def _train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prepare(spark, data_dir)
    return p.rows.filter(F.col("split") == "train")


def validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.validation_split(_train_rows(spark, data_dir).select("distributor_id", "label"))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.stratified_folds(_train_rows(spark, data_dir).select("distributor_id", "label"))


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare(spark, data_dir).rows.select("distributor_id", "split", "scaled")


def split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.split_report(prepare(spark, data_dir).rows)


def save_preparation(p: Prepared, path: str) -> None:
    """Save raw and scaled splits together with the fitted state: capping fences,
    scaler, segment codes and the feature list.  Earlier saves stay readable."""
    spark = p.rows.sparkSession
    saved = Ledger(spark, path)
    state = {"caps": json.loads(p.caps.to_json()), "scaler": json.loads(p.scaler.to_json()),
             "segments": p.segments, "features": MODEL_FEATURES}
    saved.commit(splits=[saved.write("splits", _flatten(p.rows))],
                 state=[saved.write("state", prep.spark_json(spark, json.dumps(state)).coalesce(1))])


def load_preparation(spark: SparkSession, path: str) -> tuple[DataFrame, prep.CapModel, prep.ScalerModel,
                                                              list[str], list[str]]:
    """Read back the splits and fitted state that were saved last."""
    saved = Ledger(spark, path)
    state = json.loads(saved.read("state").first()["state"])
    caps = prep.CapModel({k: tuple(v) for k, v in state["caps"].items()})
    scaler = prep.ScalerModel(state["scaler"]["means"], state["scaler"]["stds"])
    return saved.read("splits"), caps, scaler, state["segments"], state["features"]


def _flatten(rows: DataFrame) -> DataFrame:
    raw = [F.col("features")[i].alias(f"{RAW_PREFIX}{c}") for i, c in enumerate(MODEL_FEATURES)]
    return rows.select("distributor_id", "split", "label", *raw, "scaled")


def model_data_preparation(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           report: bool = True) -> DataFrame:
    """Prepare, save with the fitted state, and check that the saved state
    reproduces the scaled rows."""
    out_dir = out_dir or common.warehouse_dir(spark, data_dir)
    p = prepare(spark, data_dir, out_dir)
    path = os.path.join(out_dir, "model_inputs")
    save_preparation(p, path)
    splits, _, scaler, _, _ = load_preparation(spark, path)
    if report:
        prep.split_report(splits).show()
    raw = F.array(*[F.col(f"{RAW_PREFIX}{c}") for c in MODEL_FEATURES])
    return splits.select("distributor_id", "split", "label",
                         *[f"{RAW_PREFIX}{c}" for c in MODEL_FEATURES],
                         scaler.transform_array(raw).alias("scaled"))
