"""Report jobs over the feature table and the feature store.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsewise.operators import reports
from lapsewise.plans import common
from lapsewise.plans.reference_sql import FEATURES, STORE, ratio, with_ctes


def churn_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.churn_distribution(common.distributor_features(spark, data_dir))


CHURN_DISTRIBUTION_SQL = with_ctes(*FEATURES, body=f"""SELECT churned,
  CASE churned WHEN 1 THEN 'Churned' WHEN 0 THEN 'Active' END AS status,
  count(*) AS distributor_count,
  {ratio('100 * count(*)', '(SELECT count(*) FROM features)', 2, 0, 'DECIMAL(10,2)')} AS pct
FROM features GROUP BY churned""")


def feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.feature_means(common.distributor_features(spark, data_dir))


def _mean(c: str, places: int, out: str) -> str:
    return ratio(f"sum(CAST({c} AS DECIMAL(38,4)))", "count(*)", places, 4, out)


FEATURE_MEANS_SQL = with_ctes(*FEATURES, body=f"""SELECT
  {_mean('recency_days', 1, 'DECIMAL(20,1)')} AS avg_recency,
  {_mean('frequency', 1, 'DECIMAL(20,1)')} AS avg_frequency,
  {_mean('monetary', 2, 'DECIMAL(22,2)')} AS avg_monetary,
  {_mean('order_gap_std', 2, 'DECIMAL(20,2)')} AS avg_gap_std,
  {_mean('unique_skus', 1, 'DECIMAL(20,1)')} AS avg_skus,
  {_mean('spend_trend_pct', 4, 'DECIMAL(20,4)')} AS avg_spend_trend
FROM features""")


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.null_audit(common.distributor_features(spark, data_dir))


NULL_AUDIT_SQL = with_ctes(*FEATURES, body="""SELECT
  count(*) FILTER (WHERE recency_days IS NULL) AS null_recency,
  count(*) FILTER (WHERE frequency IS NULL) AS null_frequency,
  count(*) FILTER (WHERE monetary IS NULL) AS null_monetary,
  count(*) FILTER (WHERE churned IS NULL) AS null_label
FROM features""")


def rfm_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rfm_histograms(common.feature_store(spark, data_dir))


def behavior_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.behavior_histograms(common.feature_store(spark, data_dir))


def _histogram_sql(values: str) -> str:
    return with_ctes(*STORE, f"""hv AS ({values}),
bounds AS (
  SELECT feature, churned, count(*) AS n,
         CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
         CASE WHEN min(value) = max(value) THEN min(value) + 0.5 ELSE max(value) END AS hi
  FROM hv GROUP BY feature, churned
),
b2 AS (SELECT *, (hi - lo) / 40 AS w FROM bounds),
binned AS (
  SELECT h.feature, h.churned, h.value, b.lo, b.w,
         CAST(least(floor((h.value - b.lo) / b.w), 39) AS INTEGER) AS b0
  FROM hv h JOIN b2 b USING (feature, churned)
),
fixed AS (
  SELECT feature, churned,
         greatest(least(CASE WHEN value < lo + b0 * w THEN b0 - 1
                             WHEN value >= lo + (b0 + 1) * w AND b0 < 39 THEN b0 + 1
                             ELSE b0 END, 39), 0) AS bin
  FROM binned
),
counts AS (SELECT feature, churned, bin, count(*) AS c FROM fixed GROUP BY ALL),
grid AS (SELECT b2.*, g.bin FROM b2, (SELECT CAST(range AS INTEGER) AS bin FROM range(40)) g)""",
                     body="""SELECT g.feature, g.churned, g.bin, g.lo + g.bin * g.w AS bin_start,
  CASE WHEN g.bin = 39 THEN g.hi ELSE g.lo + (g.bin + 1) * g.w END AS bin_end,
  CAST(coalesce(c.c, 0) AS BIGINT) AS count,
  coalesce(c.c, 0) / (g.n * g.w) AS density
FROM grid g LEFT JOIN counts c USING (feature, churned, bin)""")


RFM_HISTOGRAMS_SQL = _histogram_sql("""
  SELECT 'recency_days' AS feature, churned, CAST(recency_days AS DOUBLE) AS value FROM store
  UNION ALL SELECT 'frequency', churned, CAST(frequency AS DOUBLE) FROM store
  UNION ALL SELECT 'monetary', churned, CAST(monetary AS DOUBLE) FROM store""")

BEHAVIOR_HISTOGRAMS_SQL = _histogram_sql("""
  SELECT 'order_gap_std' AS feature, churned, CAST(order_gap_std AS DOUBLE) AS value FROM store
  UNION ALL SELECT 'spend_trend_pct', churned,
    least(greatest(CAST(spend_trend_pct AS DOUBLE), -2.0), 5.0) FROM store""")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.correlation_matrix(common.feature_store(spark, data_dir))


def _corr_sql() -> str:
    cols = reports.STORE_NUMERIC
    vals = "\n  UNION ALL ".join(
        f"SELECT distributor_id, '{c}' AS col, {i} AS pos, CAST({c} AS DOUBLE) AS v FROM store"
        for i, c in enumerate(cols))
    return with_ctes(*STORE, f"""long AS ({vals}),
pairs AS (
  SELECT a.col AS col_a, b.col AS col_b, a.pos AS pa, b.pos AS pb,
         covar_pop(a.v, b.v) AS cv, stddev_pop(a.v) AS sa, stddev_pop(b.v) AS sb
  FROM long a JOIN long b USING (distributor_id)
  GROUP BY a.col, b.col, a.pos, b.pos
)""", body="""SELECT col_a, col_b,
  CASE WHEN sa > 0 AND sb > 0 THEN (CASE WHEN col_a = col_b THEN 1.0
       ELSE least(greatest(cv / (sa * sb), -1.0), 1.0) END) END AS corr
FROM pairs ORDER BY pa, pb""")


CORRELATION_MATRIX_SQL = _corr_sql()


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.target_correlations(correlation_matrix(spark, data_dir))


TARGET_CORRELATIONS_SQL = (
    "SELECT feature, corr, CAST(row_number() OVER (ORDER BY corr ASC NULLS LAST, feature) AS INTEGER)"
    " AS rank FROM (SELECT col_a AS feature, corr FROM ("
    + CORRELATION_MATRIX_SQL + ") m WHERE col_b = 'churned' AND col_a <> 'churned')")


def class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.class_profile(common.distributor_features(spark, data_dir))


def _class_profile_sql() -> str:
    vals = "\n  UNION ALL ".join(
        f"SELECT churned, '{c}' AS feature, CAST({c} AS DECIMAL(38,4)) AS value FROM features"
        for c in reports.HEADLINE)
    return with_ctes(*FEATURES, f"""long AS ({vals}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY churned, feature ORDER BY value) AS rk,
                  count(*) OVER (PARTITION BY churned, feature) AS n FROM long)""",
                     body=f"""SELECT churned, feature,
  CAST({ratio('sum(value)', 'count(*)', 2, 4)} AS DOUBLE) AS mean,
  CAST({ratio('sum(value) FILTER (WHERE rk = (n + 1) // 2 OR rk = (n + 2) // 2)',
              'count(*) FILTER (WHERE rk = (n + 1) // 2 OR rk = (n + 2) // 2)', 2, 4)} AS DOUBLE) AS median
FROM ranked GROUP BY churned, feature""")


CLASS_PROFILE_SQL = _class_profile_sql()


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quartiles and fences of the six capped features."""
    return reports.approx_quartiles(common.feature_store(spark, data_dir))
