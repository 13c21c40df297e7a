"""The feature store as an SQL view that scores all distributors on each read.

A quintile score depends on every other distributor, so stored scores are out
of date with the next load.  The view holds only SQL text over the live feature
table.  It needs no window over the whole table: a distributor's score is the
number of score boundaries at or below it, and a measure has four boundaries,
the rows where a new fifth begins.  They are found exactly:

1. Approximate percentiles cut each measure into cells of about a fiftieth of
   the rows.  A value that many distributors share is a cell of its own, which
   percentiles of their IDs cut further.
2. Counting the cells tells which ones the boundaries lie in.
3. Only those cells are sorted, each in a task of its own.

Equal values are ordered by distributor ID; a missing recency comes first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsewise.operators.segments import RFM_BUCKETS
from lapsewise.schemas import FEATURE_STORE_COLUMNS
from lapsewise.sources.live import newest_load

CELLS = 50

#: The first seven bytes of an ID as a number, in the order of the IDs.
_ID_NUMBER = "CAST(conv(rpad(hex(substr(encode(distributor_id, 'UTF-8'), 1, 7)), 14, '0'), 16, 10) AS BIGINT)"

_MEASURES = {"r": "-recency_days", "f": "frequency", "m": "monetary"}

_NAMED = {
    "rfm_total_score": "r_score + f_score + m_score AS rfm_total_score",
    "rfm_segment": """CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
       WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal'
       WHEN r_score >= 4 AND f_score <= 2 THEN 'New Distributor'
       WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
       WHEN r_score <= 2 AND f_score <= 2 AND m_score <= 2 THEN 'Lost'
       ELSE 'Needs Attention' END AS rfm_segment""",
}


def _key(measure: str) -> str:
    return f"CAST({_MEASURES[measure]} AS DECIMAL(24, 2))"


def feature_store_sql(path: str, buckets: int = RFM_BUCKETS) -> str:
    """The view's query over the live feature table at ``path``."""
    cuts = ", ".join(f"{i / CELLS}D" for i in range(1, CELLS))
    keys = ", ".join(f"'{m}', {_key(m)}" for m in _MEASURES)
    scores = ",\n    ".join(
        f"1 + greatest(0, size(filter(begins['{m}'],"
        f" b -> b <= struct({_key(m)} AS key, distributor_id)))) AS {m}_score" for m in _MEASURES)
    columns = ", ".join(_NAMED.get(c, c) for c in FEATURE_STORE_COLUMNS)
    return f"""WITH features AS ({newest_load(path)}),
measured AS (
  SELECT distributor_id, {_ID_NUMBER} AS id_number, stack({len(_MEASURES)}, {keys}) AS (measure, key)
  FROM features
),
cuts AS (
  SELECT measure, coalesce(array_distinct(percentile_approx(key, array({cuts}))), array()) AS key_cuts,
         array_distinct(percentile_approx(id_number, array({cuts}))) AS id_cuts
  FROM measured GROUP BY measure
),
celled AS (
  SELECT /*+ BROADCAST(cuts) */ measure, key, distributor_id,
         2 * size(filter(key_cuts, c -> c < key)) + int(coalesce(array_contains(key_cuts, key), false)) AS key_cell,
         CASE WHEN array_contains(key_cuts, key) THEN size(filter(id_cuts, c -> c < id_number)) ELSE 0 END AS id_cell
  FROM measured JOIN cuts USING (measure)
),
cells AS (SELECT measure, key_cell, id_cell, count(*) AS held FROM celled GROUP BY measure, key_cell, id_cell),
placed AS (
  SELECT measure, key_cell, id_cell, held, sum(held) OVER (PARTITION BY measure) AS everyone,
         sum(held) OVER (PARTITION BY measure ORDER BY key_cell, id_cell) - held AS before
  FROM cells
),
starts AS (
  SELECT measure, key_cell, id_cell, before, collect_set(start) AS at_ranks
  FROM (SELECT *, explode(transform(sequence(1, {buckets - 1}),
                 t -> t * (everyone DIV {buckets}) + least(t, everyone % {buckets}) + 1)) AS start FROM placed)
  WHERE start > before AND start <= before + held
  GROUP BY measure, key_cell, id_cell, before
),
ranked AS (
  SELECT /*+ BROADCAST(starts) */ measure, key, distributor_id, at_ranks,
         before + row_number() OVER (PARTITION BY measure, key_cell, id_cell ORDER BY key, distributor_id) AS rank
  FROM celled JOIN starts USING (measure, key_cell, id_cell)
),
boundaries AS (
  SELECT measure, collect_list(struct(key, distributor_id)) AS rows_at
  FROM ranked WHERE array_contains(at_ranks, rank) GROUP BY measure
),
scored AS (
  SELECT *, {scores}
  FROM (SELECT *, (SELECT map_from_entries(collect_list(struct(measure, rows_at))) FROM boundaries) AS begins FROM features)
)
SELECT {columns} FROM scored"""



def publish_feature_store(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Create the view ``name`` over the live feature table at ``path`` and return it as it reads now."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {feature_store_sql(path)}")
    return spark.table(name)
