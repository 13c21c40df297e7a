"""Streaming jobs over the late-line feed.

Each public function takes ``(spark, data_dir)``, runs its stream over the
feed stored in ``data_dir`` until everything delivered is processed, and
returns the resulting table.  Sinks and checkpoints live under the shared
warehouse folder, so calling a job again resumes from its checkpoint and
finds nothing new: the result stays the same.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lapsewise.plans import common
from lapsewise.plans.reference_sql import CLEAN_CTE, LATE_RAW_CTE, with_ctes
from lapsewise.sources.sheets import table_path
from lapsewise.streaming import late_lines


def feed_source(data_dir: str) -> str:
    """Stream path of the stored feed.

    The file stream source wants a folder or a glob; a glob matching exactly
    the stored table works whether it is a single file or a folder of files.
    """
    path = table_path(data_dir, "late_lines")
    return path[:-len("s.parquet")] + "[s].parquet"


ORDER_LINE_COLS = ("invoice_no, distributor_id, stock_code, description, quantity, invoice_date, "
                   "unit_price, country, line_revenue")


def stream_late_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the feed into the late order-line table, exactly once."""
    out_dir = out_dir or common.warehouse_dir(spark, data_dir)
    base = os.path.join(out_dir, "streams", "late_order_lines")
    sink, checkpoint = os.path.join(base, "table"), os.path.join(base, "checkpoint")
    query = late_lines.ingest_late_lines(spark, feed_source(data_dir), sink, checkpoint)
    query.awaitTermination()
    return late_lines.late_order_lines(spark, sink)


STREAM_LATE_LINES_SQL = with_ctes(LATE_RAW_CTE, CLEAN_CTE, body=f"SELECT {ORDER_LINE_COLS} FROM order_lines")


def stream_distributor_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the feed into a versioned copy of the distributor registry."""
    out_dir = out_dir or common.warehouse_dir(spark, data_dir)
    work = os.path.join(out_dir, "streams", "distributor_upsert")
    registry = common.read_named(spark, data_dir, "distributor_registry")
    query = late_lines.start_registry_upsert(spark, feed_source(data_dir), registry, work)
    query.awaitTermination()
    return late_lines.current_registry(spark, work)


# The upserted registry without ``created_at``, which is open for new rows.
STREAM_DISTRIBUTOR_UPSERT_SQL = with_ctes(LATE_RAW_CTE, CLEAN_CTE, """agg AS (
  SELECT c.distributor_id, CAST(min(c.invoice_date) AS DATE) AS feed_first,
         CAST(max(c.invoice_date) AS DATE) AS feed_last,
         count(DISTINCT c.invoice_no) AS feed_orders,
         sum(c.quantity * CAST(CAST(c.unit_price AS VARCHAR) AS DECIMAL(24,8))) AS feed_revenue,
         (SELECT country FROM clean c2 WHERE c2.distributor_id = c.distributor_id AND country IS NOT NULL
          GROUP BY country ORDER BY count(*) DESC, country LIMIT 1) AS feed_country
  FROM clean c GROUP BY c.distributor_id
)""", body="""SELECT coalesce(r.distributor_id, a.distributor_id) AS distributor_id,
  CASE WHEN a.distributor_id IS NOT NULL AND r.country IS NULL THEN a.feed_country ELSE r.country END AS country,
  CASE WHEN a.distributor_id IS NOT NULL THEN least(r.first_seen_date, a.feed_first) ELSE r.first_seen_date END
    AS first_seen_date,
  CASE WHEN a.distributor_id IS NOT NULL THEN greatest(r.last_seen_date, a.feed_last) ELSE r.last_seen_date END
    AS last_seen_date,
  CAST(CASE WHEN a.distributor_id IS NOT NULL THEN coalesce(r.total_orders, 0) + a.feed_orders
       ELSE r.total_orders END AS INTEGER) AS total_orders,
  CAST(CASE WHEN a.distributor_id IS NOT NULL
       THEN round(coalesce(r.total_revenue, 0) + a.feed_revenue, 2) ELSE r.total_revenue END AS DECIMAL(12,2))
    AS total_revenue
FROM distributor_registry r FULL OUTER JOIN agg a ON r.distributor_id = a.distributor_id""")
