"""Jobs over held-out model scores and cross-validation logs.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.operators import scoring, searchlog
from lapsewise.plans import common
from lapsewise.plans.reference_sql import ratio
from lapsewise.sources.tables import export_csv

# Models left out of the ROC chart: bagging has no separate curve and the
# cascade has no probability.
ROC_EXCLUDED = ("bagging", "cascade")


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.read_named(spark, data_dir, "model_scores")


def _trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.read_named(spark, data_dir, "search_trials")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.confusion_matrix(_scores(spark, data_dir))


CONFUSION_MATRIX_SQL = """SELECT model,
  count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
  count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
  count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
  count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn
FROM model_scores GROUP BY model"""

# Twice the Mann-Whitney statistic per model, from per-score class counts.
AUC_CTE = """WITH sc AS (
  SELECT model, p_churn, count(*) FILTER (WHERE label = 1) AS pos,
         count(*) FILTER (WHERE label = 0) AS neg
  FROM model_scores WHERE p_churn IS NOT NULL GROUP BY model, p_churn
),
run AS (
  SELECT *, sum(neg) OVER (PARTITION BY model ORDER BY p_churn
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below
  FROM sc
),
parts AS (
  SELECT model, sum(pos) AS positives, sum(neg) AS negatives,
         sum(pos * (2 * coalesce(below, 0) + neg)) AS u2
  FROM run GROUP BY model
),
models AS (SELECT DISTINCT model FROM model_scores)
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.roc_auc(_scores(spark, data_dir))


ROC_AUC_SQL = AUC_CTE + """SELECT m.model, CAST(coalesce(positives, 0) AS BIGINT) AS positives,
  CAST(coalesce(negatives, 0) AS BIGINT) AS negatives,
  CASE WHEN positives > 0 AND negatives > 0
       THEN CAST(u2 AS DOUBLE) / (2.0 * positives * negatives) END AS roc_auc
FROM models m LEFT JOIN parts USING (model)"""


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.classification_metrics(_scores(spark, data_dir))


def _r4(n: str, d: str) -> str:
    return f"CAST(coalesce({ratio(n, d, 4)}, 0) AS DOUBLE)"


CLASSIFICATION_METRICS_SQL = AUC_CTE + f""", cm AS (
  SELECT model,
    count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn
  FROM model_scores GROUP BY model
)
SELECT model, {_r4('tp + tn', 'tp + fp + fn + tn')} AS accuracy,
  {_r4('tp', 'tp + fp')} AS precision, {_r4('tp', 'tp + fn')} AS recall,
  {_r4('2 * tp', '2 * tp + fp + fn')} AS f1,
  CASE WHEN positives > 0 AND negatives > 0
       THEN CAST({ratio('u2', '2 * positives * negatives', 4)} AS DOUBLE) END AS roc_auc
FROM cm LEFT JOIN parts USING (model)"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.classification_report(_scores(spark, data_dir))


CLASSIFICATION_REPORT_SQL = """WITH c AS (
  SELECT model,
    count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tp0,
    count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp1,
    count(*) FILTER (WHERE prediction = 0) AS pr0, count(*) FILTER (WHERE prediction = 1) AS pr1,
    count(*) FILTER (WHERE label = 0) AS sup0, count(*) FILTER (WHERE label = 1) AS sup1
  FROM model_scores GROUP BY model
),
k AS (
  SELECT model, sup0, sup1,
    CASE WHEN pr0 > 0 THEN tp0 / pr0 ELSE 0.0 END AS p0,
    CASE WHEN sup0 > 0 THEN tp0 / sup0 ELSE 0.0 END AS r0,
    CASE WHEN pr0 + sup0 > 0 THEN 2.0 * tp0 / (pr0 + sup0) ELSE 0.0 END AS f0,
    CASE WHEN pr1 > 0 THEN tp1 / pr1 ELSE 0.0 END AS p1,
    CASE WHEN sup1 > 0 THEN tp1 / sup1 ELSE 0.0 END AS r1,
    CASE WHEN pr1 + sup1 > 0 THEN 2.0 * tp1 / (pr1 + sup1) ELSE 0.0 END AS f1
  FROM c
)
SELECT model, '0' AS "row", p0 AS precision, r0 AS recall, f0 AS f1, sup0 AS support FROM k
UNION ALL SELECT model, '1', p1, r1, f1, sup1 FROM k
UNION ALL SELECT model, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, sup0 + sup1 FROM k
UNION ALL SELECT model, 'weighted avg',
  CASE WHEN sup0 + sup1 > 0 THEN (p0 * sup0 + p1 * sup1) / (sup0 + sup1) ELSE 0.0 END,
  CASE WHEN sup0 + sup1 > 0 THEN (r0 * sup0 + r1 * sup1) / (sup0 + sup1) ELSE 0.0 END,
  CASE WHEN sup0 + sup1 > 0 THEN (f0 * sup0 + f1 * sup1) / (sup0 + sup1) ELSE 0.0 END,
  sup0 + sup1 FROM k"""


def roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _scores(spark, data_dir).filter(~F.col("model").isin(*ROC_EXCLUDED))
    return scoring.roc_curves(scored)


ROC_CURVES_SQL = """WITH sc AS (
  SELECT model, p_churn, count(*) FILTER (WHERE label = 1) AS pos,
         count(*) FILTER (WHERE label = 0) AS neg
  FROM model_scores WHERE p_churn IS NOT NULL AND model NOT IN ('bagging', 'cascade')
  GROUP BY model, p_churn
),
run AS (
  SELECT *, sum(neg) OVER w AS neg_ge, sum(pos) OVER w AS pos_ge,
         sum(neg) OVER (PARTITION BY model) AS n_neg, sum(pos) OVER (PARTITION BY model) AS n_pos
  FROM sc WINDOW w AS (PARTITION BY model ORDER BY p_churn DESC
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT model, p_churn AS threshold,
  CASE WHEN n_neg > 0 THEN neg_ge / n_neg END AS fpr,
  CASE WHEN n_pos > 0 THEN pos_ge / n_pos END AS tpr
FROM run"""


def model_leaderboard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Leaderboard by ROC-AUC, also written as a CSV file with a header."""
    out_dir = out_dir or common.warehouse_dir(spark, data_dir)
    board = scoring.leaderboard(scoring.classification_metrics(_scores(spark, data_dir)))
    path = export_csv(board.orderBy("rank"), os.path.join(out_dir, "model_comparison_csv"))
    schema = board.schema
    return spark.read.schema(schema).option("header", True).csv(path)


MODEL_LEADERBOARD_SQL = ("SELECT CAST(row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, model) "
                         "AS INTEGER) AS rank, * FROM (" + CLASSIFICATION_METRICS_SQL + ")")


def cascade_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.cascade_routing(_scores(spark, data_dir))


CASCADE_ROUTING_SQL = """SELECT route, count(*) AS n,
  count(*) / sum(count(*)) OVER () AS share
FROM (SELECT CASE WHEN p_churn <= 0.2 OR p_churn >= 0.8 THEN 'confident' ELSE 'uncertain' END AS route
      FROM model_scores WHERE model = 'naive_bayes') GROUP BY route"""


def best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    return searchlog.best_candidate(_trials(spark, data_dir))


SEARCH_CTE = """WITH c AS (
  SELECT search, candidate_no, min(params) AS params, count(*) AS folds,
         CASE WHEN count(score) = count(*) THEN CAST(sum(CAST(score AS DECIMAL(20,17))) / count(*) AS DOUBLE) END
           AS mean_score,
         CASE WHEN count(score) = count(*) THEN stddev_pop(score) END AS std_score,
         CASE WHEN count(score) = count(*) THEN sum(CAST(score AS DECIMAL(20,17))) / count(*) END AS mean_exact
  FROM search_trials GROUP BY search, candidate_no
)
"""

BEST_CANDIDATE_SQL = SEARCH_CTE + """SELECT search, candidate_no, params, mean_score FROM (
  SELECT *, row_number() OVER (PARTITION BY search ORDER BY mean_exact DESC, candidate_no) AS r
  FROM c WHERE mean_exact IS NOT NULL) WHERE r = 1"""


def search_fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return searchlog.search_fold_summary(_trials(spark, data_dir))


SEARCH_FOLD_SUMMARY_SQL = SEARCH_CTE + """SELECT search, candidate_no, params, folds, mean_score,
  std_score, CAST(rank() OVER (PARTITION BY search ORDER BY mean_exact DESC NULLS LAST) AS INTEGER) AS rank
FROM c"""


def auc_difference_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether one model really ranks distributors better than another."""
    return scoring.auc_difference_test(_scores(spark, data_dir))
