"""Feature jobs: order summary, RFM and behaviour features, scores, segments.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lapsewise.operators import features, reports, segments
from lapsewise.plans import common
from lapsewise.plans.reference_sql import (
    FEATURES, RAW_CTE, RAW_WITH_LATE_CTE, CLEAN_CTE, STORE, features_cte, ratio, with_ctes,
)
from lapsewise.plans.store_view import publish_feature_store
from lapsewise.schemas import FEATURE_COLUMNS, FEATURE_STORE_COLUMNS
from lapsewise.session import checkpoint_once
from lapsewise.sources.live import write_load
from lapsewise.sources.sheets import read_late_lines
from lapsewise.sources.tables import latest_load, replace_table

FEATURE_COLS = ", ".join(FEATURE_COLUMNS)
STORE_COLS = ", ".join(FEATURE_STORE_COLUMNS)


def snapshot_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.snapshot_date(common.order_lines(spark, data_dir))


SNAPSHOT_DATE_SQL = with_ctes(*FEATURES, body="SELECT s AS snapshot_date FROM snap")


def order_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The order summary, written as a table (replacing earlier contents)."""
    out_dir = out_dir or common.warehouse_dir(spark, data_dir)
    summary = features.order_summary(common.order_lines(spark, data_dir))
    return replace_table(summary, os.path.join(out_dir, "order_summary"))


ORDER_SUMMARY_SQL = with_ctes(*FEATURES, body="SELECT * FROM summary")


def order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.order_gaps(features.order_summary(common.order_lines(spark, data_dir)))


ORDER_GAPS_SQL = with_ctes(*FEATURES, body="SELECT * FROM gaps")


def order_gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.order_gap_stats(features.order_summary(common.order_lines(spark, data_dir)))


ORDER_GAP_STATS_SQL = with_ctes(*FEATURES, body="""SELECT s.distributor_id,
  coalesce(g.order_gap_std, 0.0) AS order_gap_std,
  coalesce(g.avg_order_gap_days, 0.0) AS avg_order_gap_days
FROM (SELECT DISTINCT distributor_id FROM summary) s LEFT JOIN gap_stats g USING (distributor_id)""")


def recency_frequency_monetary(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = common.order_lines(spark, data_dir)
    return features.recency_frequency_monetary(features.order_summary(lines),
                                               features.snapshot_column(lines))


RECENCY_FREQUENCY_MONETARY_SQL = with_ctes(*FEATURES, body="""SELECT distributor_id, recency_days,
  frequency, monetary, avg_order_value, first_order_date, last_order_date FROM rfm""")


def product_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.product_diversity(common.order_lines(spark, data_dir))


PRODUCT_DIVERSITY_SQL = with_ctes(*FEATURES, body="SELECT * FROM diversity")


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash-based estimates of distinct products and categories for very large line tables."""
    return features.approx_product_diversity(common.order_lines(spark, data_dir))


def spend_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = common.order_lines(spark, data_dir)
    return features.spend_windows(features.order_summary(lines), features.snapshot_column(lines))


SPEND_WINDOWS_SQL = with_ctes(*FEATURES, body="""SELECT distributor_id, spend_last_90d,
  spend_prev_90d, spend_trend_pct FROM features""")

AS_OF = "2011-06-01"


def distributor_features_as_of(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Point-in-time features: only lines before ``as_of``, snapshot ``as_of``."""
    return features.distributor_features(common.purchase_history(common.raw_lines(spark, data_dir)), as_of=as_of)


DISTRIBUTOR_FEATURES_AS_OF_SQL = with_ctes(RAW_CTE, CLEAN_CTE, features_cte(as_of=AS_OF),
                                           body=f"SELECT {FEATURE_COLS} FROM features")


def rfm_feature_build(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      report: bool = True) -> DataFrame:
    """Write the order summary and the distributor features; print the checks."""
    out_dir = out_dir or common.warehouse_dir(spark, data_dir)
    summary = order_summary(spark, data_dir, out_dir)
    known = features.History(summary, common.first_purchases(common.raw_lines(spark, data_dir)))
    feats = write_load(features.distributor_features(known),
                       os.path.join(out_dir, "distributor_features"))
    if report:
        reports.churn_distribution(feats).show()
        reports.feature_means(feats).show()
        reports.null_audit(feats).show()
    return feats


RFM_FEATURE_BUILD_SQL = with_ctes(*FEATURES, body=f"SELECT {FEATURE_COLS} FROM features")


def refresh_features_with_late_lines(spark: SparkSession, data_dir: str,
                                     out_dir: str | None = None) -> DataFrame:
    """Rebuild features from the sheets plus every late-delivered line."""
    out_dir = out_dir or common.warehouse_dir(spark, data_dir)
    raw = common.raw_lines(spark, data_dir).unionByName(read_late_lines(spark, data_dir))
    feats = features.distributor_features(common.purchase_history(raw))
    return write_load(feats, os.path.join(out_dir, "distributor_features"))


REFRESH_FEATURES_WITH_LATE_LINES_SQL = with_ctes(RAW_WITH_LATE_CTE, CLEAN_CTE, features_cte(),
                                                 body=f"SELECT {FEATURE_COLS} FROM features")


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.rfm_scores(common.distributor_features(spark, data_dir))


RFM_SCORES_SQL = with_ctes(*STORE, body="SELECT distributor_id, r_score, f_score, m_score FROM scores")


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.rfm_segments(rfm_scores(spark, data_dir))


RFM_SEGMENTS_SQL = with_ctes(*STORE, body="SELECT * FROM segments")

FEATURE_STORE_VIEW = "feature_store"


def feature_store_publish(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          report: bool = True) -> DataFrame:
    """Publish the feature store as a view for SQL users; print its checks.

    The view reads the stored features and scores them on each read, so it shows
    what :func:`refresh_features_with_late_lines` stores later.
    """
    out_dir = out_dir or common.warehouse_dir(spark, data_dir)
    rfm_feature_build(spark, data_dir, out_dir, report=False)
    view = publish_feature_store(spark, os.path.join(out_dir, "distributor_features"), FEATURE_STORE_VIEW)
    if report:
        reports.table_counts(latest_load(spark, os.path.join(out_dir, "order_summary")), view).show()
        reports.segment_report(view).show(truncate=False)
        segments.store_preview(view).show()
    return view


FEATURE_STORE_PUBLISH_SQL = with_ctes(*STORE, body=f"SELECT {STORE_COLS} FROM store")


def store_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.store_preview(common.feature_store(spark, data_dir))


STORE_PREVIEW_SQL = with_ctes(*STORE, body="""SELECT distributor_id, r_score, f_score, m_score,
  rfm_total_score, rfm_segment, churned FROM store ORDER BY distributor_id LIMIT 5""")


def segment_churn_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which RFM segments churn most, from the raw sheets in one plan."""
    return reports.segment_report(common.feature_store(spark, data_dir))


SEGMENT_REPORT_BODY = """SELECT rfm_segment, count(*) AS count,
  CAST(({pct}) AS DECIMAL(10,2)) AS pct,
  {avg_money} AS avg_monetary,
  CAST(sum(churned) AS BIGINT) AS churned_count,
  CAST(({rate}) AS DECIMAL(10,2)) AS churn_rate_pct
FROM store GROUP BY rfm_segment ORDER BY churn_rate_pct DESC, rfm_segment"""


def _segment_report_sql() -> str:
    body = SEGMENT_REPORT_BODY.format(
        pct=ratio("100 * count(*)", "(SELECT count(*) FROM store)", 2, 0, "DECIMAL(10,2)"),
        avg_money=ratio("sum(monetary)", "count(*)", 2, 2, "DECIMAL(22,2)"),
        rate=ratio("100 * sum(churned)", "count(*)", 2, 0, "DECIMAL(10,2)"))
    return with_ctes(*STORE, body=body)


SEGMENT_CHURN_FROM_RAW_SQL = _segment_report_sql()


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    known = common.purchase_history(common.raw_lines(spark, data_dir))
    feats = checkpoint_once(features.distributor_features(known))
    return reports.table_counts(known.orders, segments.feature_store(feats))


TABLE_COUNTS_SQL = with_ctes(*STORE, body="""SELECT 'order_summary' AS table_name,
  count(*) AS row_count, 7 AS column_count FROM summary
UNION ALL SELECT 'feature_store', count(*), 19 FROM store""")


def churn_forecast_label(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Training rows of a churn forecast: what was known before ``as_of``, and who then stayed away."""
    return features.churn_forecast_label(common.purchase_history(common.raw_lines(spark, data_dir)), as_of)


CHURN_FORECAST_LABEL_SQL = with_ctes(RAW_CTE, CLEAN_CTE, features_cte(as_of=AS_OF), body=f"""SELECT
  * EXCLUDE (churned), CAST(distributor_id NOT IN (
    SELECT distributor_id FROM order_lines WHERE distributor_id IS NOT NULL
      AND CAST(invoice_date AS DATE) BETWEEN DATE '{AS_OF}' AND DATE '{AS_OF}' + 89) AS INTEGER) AS churned_next_90d
FROM (SELECT {FEATURE_COLS} FROM features)""")


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many distributors of each first-order month still order later."""
    return features.cohort_retention(common.order_lines(spark, data_dir))


COHORT_RETENTION_SQL = with_ctes(RAW_CTE, CLEAN_CTE, """visits AS (
  SELECT DISTINCT distributor_id, date_trunc('month', invoice_date) AS m
  FROM order_lines WHERE invoice_date IS NOT NULL
),
firsts AS (SELECT distributor_id, min(m) AS c FROM visits GROUP BY distributor_id),
sizes AS (SELECT c, count(*) AS n FROM firsts GROUP BY c),
grid AS (SELECT c, n, unnest(generate_series(c, (SELECT max(m) FROM visits), INTERVAL 1 MONTH)) AS m FROM sizes),
counted AS (
  SELECT grid.c, grid.m, grid.n, count(v.distributor_id) AS a
  FROM grid LEFT JOIN (SELECT f.c, v.m, v.distributor_id FROM visits v JOIN firsts f USING (distributor_id)) v
    ON v.c = grid.c AND v.m = grid.m
  GROUP BY ALL
)""", body=f"""SELECT CAST(c AS DATE) AS cohort_month, CAST(date_diff('month', c, m) AS INTEGER) AS months_since,
  n AS cohort_size, a AS active, {ratio('100 * a', 'n', 2, 0, 'DECIMAL(10,2)')} AS retention_pct FROM counted""")


MIGRATION_DATES = ("2010-06-01", "2010-09-01", "2010-12-01", "2011-03-01", "2011-06-01", "2011-09-01", "2011-12-01")


def segment_migration(spark: SparkSession, data_dir: str, dates: tuple[str, ...] = MIGRATION_DATES) -> DataFrame:
    """How distributors move between RFM segments from one date to the next."""
    measures = checkpoint_once(features.rfm_at_dates(common.order_lines(spark, data_dir), dates))
    return segments.segment_migration(measures, dates)


SEGMENT_MIGRATION_SQL = with_ctes(RAW_CTE, CLEAN_CTE, f"""dates AS (
  SELECT d, lag(d) OVER (ORDER BY d) AS previous
  FROM (SELECT unnest([{', '.join(f"DATE '{d}'" for d in MIGRATION_DATES)}]) AS d)
),
measures AS (
  SELECT d, previous, distributor_id, date_diff('day', CAST(max(invoice_date) AS DATE), d) AS recency,
         count(DISTINCT invoice_no) AS frequency, sum(line_revenue) AS monetary
  FROM order_lines JOIN dates ON invoice_date < CAST(d AS TIMESTAMP) GROUP BY d, previous, distributor_id
),
scores AS (
  SELECT d, previous, distributor_id,
         ntile(5) OVER (PARTITION BY d ORDER BY recency DESC, distributor_id) AS r,
         ntile(5) OVER (PARTITION BY d ORDER BY frequency, distributor_id) AS f,
         ntile(5) OVER (PARTITION BY d ORDER BY monetary, distributor_id) AS m
  FROM measures
),
named AS (
  SELECT d, previous, distributor_id,
         CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champions' WHEN r >= 3 AND f >= 3 THEN 'Loyal'
              WHEN r >= 4 AND f <= 2 THEN 'New Distributor' WHEN r <= 2 AND f >= 3 THEN 'At Risk'
              WHEN r <= 2 AND f <= 2 AND m <= 2 THEN 'Lost' ELSE 'Needs Attention' END AS segment
  FROM scores
),
moves AS (
  SELECT b.previous AS from_date, b.d AS to_date, coalesce(a.segment, 'No orders yet') AS from_segment,
         b.segment AS to_segment, count(*) AS distributors
  FROM named b LEFT JOIN named a ON a.d = b.previous AND a.distributor_id = b.distributor_id
  WHERE b.previous IS NOT NULL GROUP BY ALL
),
origins AS (SELECT from_date, from_segment, sum(distributors) AS everyone FROM moves GROUP BY ALL)""",
    body=f"""SELECT from_date, to_date, from_segment, to_segment, distributors,
  {ratio('100 * distributors', 'everyone', 2, 0, 'DECIMAL(10,2)')} AS pct_of_from
FROM moves JOIN origins USING (from_date, from_segment)""")
