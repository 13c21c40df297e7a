"""DuckDB SQL that states what the jobs compute, used as their tests.

Each query constant is a full statement over the stored tables registered as
views under their own names (``sheet_2009_2010``, ``sheet_2010_2011``,
``late_lines``, ``distributor_registry``, ``model_scores``,
``search_trials``).  The shared CTE chains below are the SQL form of the
cleaning and feature rules; exact means use integer arithmetic so the
rounding is half away from zero on the true ratio.
"""

# Unicode white space, as a regular-expression character class.
_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _raw_select(table: str) -> str:
    return (f"SELECT invoice AS invoice_no, stock_code, description, quantity, invoice_date, "
            f"price AS unit_price, customer_id AS distributor_id, country FROM {table}")


RAW_CTE = f"""raw AS (
  {_raw_select('sheet_2009_2010')}
  UNION ALL
  {_raw_select('sheet_2010_2011')}
)"""

RAW_WITH_LATE_CTE = f"""raw AS (
  {_raw_select('sheet_2009_2010')}
  UNION ALL
  {_raw_select('sheet_2010_2011')}
  UNION ALL
  {_raw_select('late_lines')}
)"""

LATE_RAW_CTE = f"""raw AS (
  {_raw_select('late_lines')}
)"""

CLEAN_CTE = f"""kept AS (
  SELECT DISTINCT * FROM raw
  WHERE distributor_id IS NOT NULL
    AND NOT coalesce(starts_with(invoice_no, 'C'), false)
    AND coalesce(quantity > 0, false)
    AND coalesce(unit_price > 0 AND NOT isnan(unit_price), false)
),
clean AS (
  SELECT invoice_no, stock_code,
         substring({_strip("coalesce(description, 'UNKNOWN')")}, 1, 255) AS description,
         CAST(trunc(quantity) AS INTEGER) AS quantity,
         invoice_date, unit_price,
         {_strip('distributor_id')} AS distributor_id,
         country
  FROM kept
),
lines AS (
  SELECT invoice_no, distributor_id, stock_code, description, quantity, invoice_date,
         CAST(CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(24,8)) AS DECIMAL(10,2)) AS unit_price,
         country
  FROM clean
),
order_lines AS (
  SELECT invoice_no, distributor_id, stock_code, description, quantity, invoice_date,
         unit_price, country, CAST(quantity * unit_price AS DECIMAL(12,2)) AS line_revenue
  FROM lines
)"""

# Half-away-from-zero rounding of an exact ratio n / d of integers, where n is
# already scaled by 10^places.
def _hround(n: str, d: str) -> str:
    return (f"(CASE WHEN ({n}) < 0 THEN -1 ELSE 1 END) * "
            f"((2 * abs(CAST({n} AS HUGEINT)) + CAST({d} AS HUGEINT)) // (2 * CAST({d} AS HUGEINT)))")


def ratio(n: str, d: str, places: int, num_scale: int = 0, out: str | None = None) -> str:
    """SQL for n / d rounded half away from zero; n has ``num_scale`` decimals."""
    out = out or f"DECIMAL(38,{places})"
    sn = f"CAST(({n}) * {10 ** num_scale} AS HUGEINT) * {10 ** places}"
    sd = f"CAST(({d}) * {10 ** num_scale} AS HUGEINT)"
    return (f"CASE WHEN ({d}) = 0 OR ({d}) IS NULL THEN NULL ELSE "
            f"CAST(CAST({_hround(sn, sd)} AS DECIMAL(38,0)) / {10 ** places} AS {out}) END")


def features_cte(snapshot_sql: str | None = None, as_of: str | None = None) -> str:
    """Order summary and distributor features over ``order_lines``."""
    src = "order_lines"
    pre = ""
    if as_of is not None:
        pre = (f"fl AS (SELECT * FROM order_lines WHERE invoice_date < "
               f"CAST(DATE '{as_of}' AS TIMESTAMP)),\n")
        src = "fl"
        snapshot_sql = f"DATE '{as_of}'"
    snap = snapshot_sql or f"(SELECT CAST(max(invoice_date) AS DATE) + 1 FROM {src})"
    return pre + f"""snap AS (SELECT {snap} AS s),
summary AS (
  SELECT distributor_id, invoice_no, CAST(invoice_date AS DATE) AS order_date,
         count(*) AS line_items,
         CAST(sum(quantity) AS BIGINT) AS total_qty,
         CAST(sum(line_revenue) AS DECIMAL(22,2)) AS order_value,
         count(DISTINCT upper(stock_code)) AS unique_products
  FROM {src} GROUP BY distributor_id, invoice_no, CAST(invoice_date AS DATE)
),
gaps AS (
  SELECT distributor_id, invoice_no, order_date,
         CAST(date_diff('day', lag(order_date) OVER (PARTITION BY distributor_id
              ORDER BY order_date NULLS FIRST, invoice_no NULLS FIRST), order_date) AS INTEGER) AS gap_days
  FROM summary
),
gap_stats AS (
  SELECT distributor_id,
         round(sqrt(CAST(count(gap_days) AS DOUBLE) * sum(CAST(gap_days AS BIGINT) * gap_days)
                    - CAST(sum(gap_days) AS DOUBLE) * sum(gap_days)) / count(gap_days), 2)
           AS order_gap_std,
         CAST({ratio('sum(gap_days)', 'count(gap_days)', 2)} AS DOUBLE) AS avg_order_gap_days
  FROM gaps WHERE gap_days IS NOT NULL GROUP BY distributor_id
),
rfm AS (
  SELECT distributor_id,
         CAST(date_diff('day', max(order_date), (SELECT s FROM snap)) AS INTEGER) AS recency_days,
         count(DISTINCT invoice_no) AS frequency,
         CAST(sum(order_value) AS DECIMAL(22,2)) AS monetary,
         {ratio('sum(order_value)', 'count(*)', 2, 2, 'DECIMAL(22,2)')} AS avg_order_value,
         min(order_date) AS first_order_date,
         max(order_date) AS last_order_date,
         CAST(sum(CASE WHEN order_date >= (SELECT s FROM snap) - 90 THEN order_value ELSE 0 END)
              AS DECIMAL(22,2)) AS spend_last_90d,
         CAST(sum(CASE WHEN order_date BETWEEN (SELECT s FROM snap) - 180 AND (SELECT s FROM snap) - 91
                  THEN order_value ELSE 0 END) AS DECIMAL(22,2)) AS spend_prev_90d
  FROM summary GROUP BY distributor_id
),
diversity AS (
  SELECT distributor_id, count(DISTINCT upper(stock_code)) AS unique_skus,
         count(DISTINCT upper(substring(stock_code, 1, 2))) AS product_categories
  FROM {src} GROUP BY distributor_id
),
features AS (
  SELECT r.distributor_id, r.recency_days, r.frequency, r.monetary, r.avg_order_value,
         coalesce(g.order_gap_std, 0.0) AS order_gap_std,
         coalesce(g.avg_order_gap_days, 0.0) AS avg_order_gap_days,
         d.unique_skus, d.product_categories, r.spend_last_90d, r.spend_prev_90d,
         CASE WHEN r.spend_prev_90d = 0 THEN CAST(0 AS DECIMAL(22,4))
              ELSE {ratio('r.spend_last_90d - r.spend_prev_90d', 'r.spend_prev_90d', 4, 2, 'DECIMAL(22,4)')}
         END AS spend_trend_pct,
         r.first_order_date, r.last_order_date,
         CAST(date_diff('day', r.first_order_date, r.last_order_date) AS INTEGER) AS customer_lifespan_days,
         CAST(r.recency_days > 90 AS INTEGER) AS churned
  FROM rfm r LEFT JOIN gap_stats g USING (distributor_id) LEFT JOIN diversity d USING (distributor_id)
)"""


STORE_CTE = """scores AS (
  SELECT distributor_id,
         CAST(ntile(5) OVER (ORDER BY recency_days DESC, distributor_id) AS INTEGER) AS r_score,
         CAST(ntile(5) OVER (ORDER BY frequency, distributor_id) AS INTEGER) AS f_score,
         CAST(ntile(5) OVER (ORDER BY monetary, distributor_id) AS INTEGER) AS m_score
  FROM features
),
segments AS (
  SELECT distributor_id, r_score, f_score, m_score,
         CAST(r_score + f_score + m_score AS INTEGER) AS rfm_total_score,
         CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
              WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal'
              WHEN r_score >= 4 AND f_score <= 2 THEN 'New Distributor'
              WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
              WHEN r_score <= 2 AND f_score <= 2 AND m_score <= 2 THEN 'Lost'
              ELSE 'Needs Attention' END AS rfm_segment
  FROM scores
),
store AS (
  SELECT f.distributor_id, f.recency_days, f.frequency, f.monetary, f.avg_order_value,
         f.order_gap_std, f.avg_order_gap_days, f.unique_skus, f.product_categories,
         f.spend_last_90d, f.spend_prev_90d, f.spend_trend_pct, f.customer_lifespan_days,
         s.r_score, s.f_score, s.m_score, s.rfm_total_score, s.rfm_segment, f.churned
  FROM features f JOIN segments s USING (distributor_id)
)"""


def with_ctes(*ctes: str, body: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n" + body


BASE = (RAW_CTE, CLEAN_CTE)
FEATURES = (RAW_CTE, CLEAN_CTE, features_cte())
STORE = (RAW_CTE, CLEAN_CTE, features_cte(), STORE_CTE)
