"""Jobs that question the study's own figures: spend after returns, and the fixed churn rule.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsewise.operators import features, lapse, returns
from lapsewise.plans import common
from lapsewise.plans.reference_sql import BASE, FEATURES, ratio, with_ctes


def net_order_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each order was really worth once later cancellations are taken off."""
    return returns.net_order_values(common.raw_lines(spark, data_dir))


def return_after_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often distributors called churned after a silence order again soon."""
    return lapse.return_after_silence(common.order_lines(spark, data_dir))


RETURN_AFTER_SILENCE_SQL = with_ctes(*BASE, """days AS (
  SELECT DISTINCT distributor_id, CAST(invoice_date AS DATE) AS d FROM order_lines WHERE invoice_date IS NOT NULL
),
calls AS (
  SELECT g, distributor_id, d FROM days, (SELECT unnest(generate_series(30, 360, 30)) AS g)
  WHERE d + CAST(g AS INTEGER) + 90 < (SELECT max(d) + 1 FROM days)
    AND NOT EXISTS (FROM days o WHERE o.distributor_id = days.distributor_id AND o.d > days.d AND o.d <= days.d + CAST(g AS INTEGER))
),
counted AS (
  SELECT s.g, count(c.d) AS n, count(c.d) FILTER (WHERE EXISTS (
    FROM days o WHERE o.distributor_id = c.distributor_id
      AND o.d BETWEEN c.d + CAST(s.g AS INTEGER) + 1 AND c.d + CAST(s.g AS INTEGER) + 90)) AS back
  FROM (SELECT unnest(generate_series(30, 360, 30)) AS g) s LEFT JOIN calls c USING (g) GROUP BY s.g
)""", body=f"""SELECT CAST(g AS INTEGER) AS silent_days, n AS churn_calls, back AS came_back,
  {ratio('100 * back', 'n', 2, 0, 'DECIMAL(10,2)')} AS came_back_pct FROM counted""")


def spend_before_last_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether spend falls before distributors stop ordering."""
    lines = common.order_lines(spark, data_dir)
    return lapse.spend_before_last_order(features.order_summary(lines), features.snapshot_column(lines))


SPEND_BEFORE_LAST_ORDER_SQL = with_ctes(*FEATURES, """known AS (
  SELECT distributor_id, churned, last_order_date AS last FROM features WHERE customer_lifespan_days >= 180
),
spent AS (
  SELECT k.churned, p.period, k.distributor_id, sum(s.order_value) AS spend
  FROM known k CROSS JOIN (SELECT unnest([1, 2, 3, 4, 5, 6]) AS period) p LEFT JOIN summary s
    ON s.distributor_id = k.distributor_id AND s.order_date BETWEEN k.last - 30 * p.period AND k.last - 30 * (p.period - 1) - 1
  GROUP BY ALL
)""", body=f"""SELECT churned, period, count(*) AS distributors,
  {ratio('100 * count(spend)', 'count(*)', 2, 0, 'DECIMAL(10,2)')} AS ordering_pct,
  {ratio('coalesce(sum(spend), 0)', 'count(*)', 2, 2, 'DECIMAL(22,2)')} AS mean_spend
FROM spent GROUP BY churned, period""")
