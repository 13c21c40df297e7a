"""RFM quintile scores, named segments and the published feature store.

Scores cut all distributors into five tiles per measure, exactly as SQL
``NTILE(5)`` would, with equal values ordered by the distributor ID so the
result is deterministic.  The three rankings are computed in one distributed
pass: the measures are unpivoted into (measure, key, id) rows and ranked per
measure with the range-partitioned prefix sum, never in a single partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions.exact import ratio_round
from lapsewise.functions.ranking import global_rank, ntile_of_rank
from lapsewise.schemas import FEATURE_STORE_COLUMNS

RFM_BUCKETS = 5

# Segment rules, first match wins; scores run 1 (worst) to 5 (best).
SEGMENT_LABELS = ("Champions", "Loyal", "New Distributor", "At Risk", "Lost", "Needs Attention")

#: Where a distributor comes from that had no order at the earlier date.
NO_ORDERS = "No orders yet"


def rfm_scores(features: DataFrame, buckets: int = RFM_BUCKETS, by: Sequence[str] = ()) -> DataFrame:
    """r_score (recency descending), f_score and m_score (ascending); 5 is best.

    With ``by``, the distributors of each group are scored among themselves.
    """
    keyed = features.select(
        *by, "distributor_id",
        F.array(
            F.struct(F.lit("r").alias("measure"),
                     (-F.col("recency_days")).cast("decimal(38,2)").alias("key")),
            F.struct(F.lit("f").alias("measure"), F.col("frequency").cast("decimal(38,2)").alias("key")),
            F.struct(F.lit("m").alias("measure"), F.col("monetary").cast("decimal(38,2)").alias("key")),
        ).alias("_k"))
    long = keyed.select(*by, "distributor_id", F.inline("_k"))
    ranked = global_rank(long, [*map(F.col, by), F.col("measure"), F.col("key"), F.col("distributor_id")],
                         "rank", group_cols=[*by, "measure"])
    if by:
        ranked, n = ranked.join(features.groupBy(*by).agg(F.count(F.lit(1)).alias("n")), list(by)), F.col("n")
    else:
        n = features.agg(F.count(F.lit(1))).scalar()
    tiles = ranked.withColumn("tile", ntile_of_rank(F.col("rank"), n, buckets))
    return (tiles.groupBy(*by, "distributor_id").agg(
        F.max(F.when(F.col("measure") == "r", F.col("tile"))).alias("r_score"),
        F.max(F.when(F.col("measure") == "f", F.col("tile"))).alias("f_score"),
        F.max(F.when(F.col("measure") == "m", F.col("tile"))).alias("m_score")))


def segment_of(r: Column, f: Column, m: Column) -> Column:
    """Name of the first segment rule the three scores satisfy."""
    return (F.when((r >= 4) & (f >= 4) & (m >= 4), F.lit("Champions"))
            .when((r >= 3) & (f >= 3), F.lit("Loyal"))
            .when((r >= 4) & (f <= 2), F.lit("New Distributor"))
            .when((r <= 2) & (f >= 3), F.lit("At Risk"))
            .when((r <= 2) & (f <= 2) & (m <= 2), F.lit("Lost"))
            .otherwise(F.lit("Needs Attention")))


def rfm_segments(scores: DataFrame) -> DataFrame:
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    return scores.select("distributor_id", "r_score", "f_score", "m_score",
                         (r + f + m).cast("int").alias("rfm_total_score"),
                         segment_of(r, f, m).alias("rfm_segment"))


def segment_migration(measures: DataFrame, dates: Sequence[str]) -> DataFrame:
    """How many distributors go from one segment to another between two of the sorted ``dates``.

    ``measures`` are those of ``features.rfm_at_dates``: a distributor has a row
    for each date from its first order on, so the row in front of another is
    that of the date before.
    """
    marks = F.array(*[F.lit(d).cast("date") for d in dates])
    scores = rfm_scores(measures, by=["as_of"])
    scores = scores.withColumn("previous", F.get(marks, F.array_position(marks, F.col("as_of")).cast("int") - 2))
    named = scores.withColumn("to_segment", segment_of(F.col("r_score"), F.col("f_score"), F.col("m_score")))
    earlier = F.lag("to_segment").over(Window.partitionBy("distributor_id").orderBy("as_of"))
    moves = named.withColumn("from_segment", F.coalesce(earlier, F.lit(NO_ORDERS))).where("previous IS NOT NULL")
    pair = [F.col("previous").alias("from_date"), F.col("as_of").alias("to_date"), "from_segment"]
    counts = moves.groupBy(*pair, "to_segment").agg(F.count(F.lit(1)).alias("distributors"))
    everyone = F.sum("distributors").over(Window.partitionBy("from_date", "to_date", "from_segment"))
    return counts.withColumn("pct_of_from", ratio_round(100 * F.col("distributors"), everyone, 2, out_type="decimal(10,2)"))


def feature_store(features: DataFrame) -> DataFrame:
    """Features (without the two order dates) with scores and segment, label last.

    Scores depend on the whole population, so the store is recomputed from
    all distributors each time it is built.
    """
    segs = rfm_segments(rfm_scores(features))
    return features.join(segs, "distributor_id").select(*FEATURE_STORE_COLUMNS)


def store_preview(store: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest distributor IDs (a top-k, not a scan)."""
    return (store.select("distributor_id", "r_score", "f_score", "m_score",
                         "rfm_total_score", "rfm_segment", "churned")
            .orderBy("distributor_id").limit(n))
