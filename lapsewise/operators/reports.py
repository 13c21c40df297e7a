"""Quality checks and exploratory reports over the feature table and store.

Every chart of the exploratory analysis is produced as the table behind it.
Means and percentages are exact ratios rounded half away from zero; medians
and quartiles come from exact distributed ranks, so no group of rows is ever
gathered into one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions.exact import ratio_round
from lapsewise.functions.ranking import global_rank
from lapsewise.schemas import CAPPED_FEATURES

# Numeric columns of the feature store, in store order, label last.
STORE_NUMERIC = [
    "recency_days", "frequency", "monetary", "avg_order_value", "order_gap_std",
    "avg_order_gap_days", "unique_skus", "product_categories", "spend_last_90d",
    "spend_prev_90d", "spend_trend_pct", "customer_lifespan_days", "r_score", "f_score",
    "m_score", "rfm_total_score", "churned",
]

# Headline features of the sanity checks and the class profile.
HEADLINE = ["recency_days", "frequency", "monetary", "order_gap_std", "unique_skus",
            "spend_trend_pct"]

HIST_BINS = 40
EXACT4 = "decimal(38,4)"


def _count() -> Column:
    return F.count(F.lit(1))


def churn_distribution(features: DataFrame) -> DataFrame:
    """Count and share of active and churned distributors, 2 places."""
    per = features.groupBy("churned").agg(_count().alias("distributor_count"))
    total = F.sum("distributor_count").over(Window.partitionBy())
    return per.select(
        "churned",
        F.when(F.col("churned") == 1, "Churned").when(F.col("churned") == 0, "Active").alias("status"),
        "distributor_count",
        ratio_round(F.col("distributor_count") * 100, total, 2, out_type="decimal(10,2)").alias("pct"))


def _exact(c: str) -> Column:
    """A feature as an exact decimal; doubles here carry at most 2 decimals."""
    return F.col(c).cast(EXACT4)


def feature_means(features: DataFrame) -> DataFrame:
    """Exact population means of the headline features."""
    n = F.count(F.lit(1))

    def mean(c: str, places: int, out: str) -> Column:
        return ratio_round(F.sum(_exact(c)), n, places, num_scale=4, out_type=out)

    return features.agg(
        mean("recency_days", 1, "decimal(20,1)").alias("avg_recency"),
        mean("frequency", 1, "decimal(20,1)").alias("avg_frequency"),
        mean("monetary", 2, "decimal(22,2)").alias("avg_monetary"),
        mean("order_gap_std", 2, "decimal(20,2)").alias("avg_gap_std"),
        mean("unique_skus", 1, "decimal(20,1)").alias("avg_skus"),
        mean("spend_trend_pct", 4, "decimal(20,4)").alias("avg_spend_trend"))


def null_audit(features: DataFrame) -> DataFrame:
    """Nulls in recency, frequency, money and label; a correct build gives zeros."""
    return features.agg(*[F.count_if(F.col(c).isNull()).alias(name) for c, name in [
        ("recency_days", "null_recency"), ("frequency", "null_frequency"),
        ("monetary", "null_monetary"), ("churned", "null_label")]])


def segment_report(store: DataFrame) -> DataFrame:
    """Per segment: size, share, mean money, churned count and churn rate,
    highest churn rate first."""
    per = store.groupBy("rfm_segment").agg(
        _count().alias("count"),
        F.sum("monetary").alias("_money"),
        F.sum("churned").cast("long").alias("churned_count"))
    total = F.sum("count").over(Window.partitionBy())
    out = per.select(
        "rfm_segment", "count",
        ratio_round(F.col("count") * 100, total, 2, out_type="decimal(10,2)").alias("pct"),
        ratio_round(F.col("_money"), F.col("count"), 2, num_scale=2,
                    out_type="decimal(22,2)").alias("avg_monetary"),
        "churned_count",
        ratio_round(F.col("churned_count") * 100, F.col("count"), 2,
                    out_type="decimal(10,2)").alias("churn_rate_pct"))
    return out.orderBy(F.desc("churn_rate_pct"), "rfm_segment")


def table_counts(summary: DataFrame, store: DataFrame) -> DataFrame:
    """Row and column counts of the order summary and the feature store."""
    def one(df: DataFrame, name: str) -> DataFrame:
        return df.agg(_count().alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.lit(len(df.columns)).cast("int").alias("column_count"))
    return one(summary, "order_summary").unionByName(one(store, "feature_store"))


def _unpivot(df: DataFrame, cols: Sequence[str], keep: Sequence[str], value_type: str = "double",
             exprs: dict[str, Column] | None = None) -> DataFrame:
    exprs = exprs or {}
    arr = F.array(*[F.struct(F.lit(c).alias("feature"),
                             exprs.get(c, F.col(c)).cast(value_type).alias("value")) for c in cols])
    return df.select(*keep, F.inline(arr))


def density_histograms(store: DataFrame, cols: Sequence[str], bins: int = HIST_BINS,
                       clip: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """Per feature and class: ``bins`` equal bins over the class's own range.

    A constant column uses [v - 0.5, v + 0.5]; the last bin is closed; empty
    bins are emitted with count 0; density = count / (class rows x width).
    The per-(feature, class) range table has one row per feature and class, so
    broadcasting it is bounded by the column count.
    """
    clip = clip or {}
    exprs = {c: F.least(F.greatest(F.col(c).cast("double"), F.lit(float(lo))), F.lit(float(hi)))
             for c, (lo, hi) in clip.items()}
    long = _unpivot(store, cols, ["churned"], exprs=exprs)
    bounds = (long.groupBy("feature", "churned")
              .agg(F.min("value").alias("vmin"), F.max("value").alias("vmax"), _count().alias("n"))
              .select("feature", "churned", "n",
                      F.when(F.col("vmin") == F.col("vmax"), F.col("vmin") - 0.5)
                      .otherwise(F.col("vmin")).alias("lo"),
                      F.when(F.col("vmin") == F.col("vmax"), F.col("vmin") + 0.5)
                      .otherwise(F.col("vmax")).alias("hi"))
              .withColumn("w", (F.col("hi") - F.col("lo")) / bins))
    def start(b: Column) -> Column:
        return F.col("lo") + b * F.col("w")

    raw_bin = F.least(F.floor((F.col("value") - F.col("lo")) / F.col("w")), F.lit(bins - 1)).cast("int")
    binned = long.join(F.broadcast(bounds), ["feature", "churned"]).withColumn("b0", raw_bin)
    fixed = (F.when(F.col("value") < start(F.col("b0")), F.col("b0") - 1)
             .when((F.col("value") >= start(F.col("b0") + 1)) & (F.col("b0") < bins - 1), F.col("b0") + 1)
             .otherwise(F.col("b0")))
    counts = (binned.withColumn("bin", F.greatest(F.least(fixed, F.lit(bins - 1)), F.lit(0)))
              .groupBy("feature", "churned", "bin").agg(_count().alias("count")))
    grid = bounds.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    out = grid.join(counts, ["feature", "churned", "bin"], "left").fillna(0, ["count"])
    return out.select(
        "feature", "churned", "bin",
        start(F.col("bin")).alias("bin_start"),
        F.when(F.col("bin") == bins - 1, F.col("hi")).otherwise(start(F.col("bin") + 1)).alias("bin_end"),
        F.col("count").cast("long").alias("count"),
        (F.col("count") / (F.col("n") * F.col("w"))).alias("density"))


def rfm_histograms(store: DataFrame, bins: int = HIST_BINS) -> DataFrame:
    return density_histograms(store, ["recency_days", "frequency", "monetary"], bins)


def behavior_histograms(store: DataFrame, bins: int = HIST_BINS) -> DataFrame:
    return density_histograms(store, ["order_gap_std", "spend_trend_pct"], bins,
                              clip={"spend_trend_pct": (-2.0, 5.0)})


def correlation_matrix(store: DataFrame, cols: Sequence[str] = STORE_NUMERIC) -> DataFrame:
    """Pearson correlation of every ordered pair, in one aggregate pass.

    Null (never an error or NaN) when either column is constant; the diagonal
    is exactly 1 otherwise, and corr(a, b) = corr(b, a) by construction.
    """
    d = store.select(*[F.col(c).cast("double").alias(c) for c in cols])
    aggs = [F.stddev_pop(c).alias(f"sd_{i}") for i, c in enumerate(cols)]
    for i, a in enumerate(cols):
        for j in range(i + 1, len(cols)):
            aggs.append(F.covar_pop(a, cols[j]).alias(f"cv_{i}_{j}"))
    stats = d.agg(*aggs)
    cells = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            sa, sb = F.col(f"sd_{i}"), F.col(f"sd_{j}")
            ok = (sa > 0) & (sb > 0)
            if i == j:
                val = F.when(ok, F.lit(1.0))
            else:
                cv = F.col(f"cv_{min(i, j)}_{max(i, j)}")
                val = F.when(ok, F.least(F.greatest(cv / (sa * sb), F.lit(-1.0)), F.lit(1.0)))
            cells.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                  val.cast("double").alias("corr")))
    return stats.select(F.inline(F.array(*cells)))


def target_correlations(corr: DataFrame, label: str = "churned") -> DataFrame:
    """Correlations with the label, most negative first (a 16-row table)."""
    w = Window.orderBy(F.asc_nulls_last("corr"), "feature")
    return (corr.filter((F.col("col_b") == label) & (F.col("col_a") != label))
            .select(F.col("col_a").alias("feature"), "corr")
            .withColumn("rank", F.row_number().over(w).cast("int")))


def _ranked_values(df: DataFrame, cols: Sequence[str], keep: Sequence[str],
                   value_type: str = EXACT4) -> DataFrame:
    """Unpivot ``cols`` and rank values within each (keep..., feature) group."""
    long = _unpivot(df, cols, ["distributor_id", *keep], value_type)
    groups = [*keep, "feature"]
    order = [F.col(g) for g in groups] + [F.col("value"), F.col("distributor_id")]
    ranked = global_rank(long, order, "rank", group_cols=groups)
    sizes = long.groupBy(*groups).agg(_count().alias("n"))
    return ranked.join(F.broadcast(sizes), groups)


def class_profile(features: DataFrame, cols: Sequence[str] = HEADLINE) -> DataFrame:
    """Mean and median of each headline feature per class, 2 places.

    The median of an even count is the mean of the two middle values; both are
    picked by exact rank, then averaged as exact decimals.
    """
    long = _unpivot(features, cols, ["churned"], EXACT4)
    means = long.groupBy("churned", "feature").agg(
        ratio_round(F.sum("value"), _count(), 2, num_scale=4).cast("double").alias("mean"))
    ranked = _ranked_values(features, cols, ["churned"])
    lo = F.floor((F.col("n") + 1) / 2)
    hi = F.ceil((F.col("n") + 1) / 2)
    mids = (ranked.filter((F.col("rank") == lo) | (F.col("rank") == hi))
            .groupBy("churned", "feature")
            .agg(F.sum("value").alias("s"), _count().alias("k")))
    med = mids.select("churned", "feature",
                      ratio_round(F.col("s"), F.col("k"), 2, num_scale=4).cast("double").alias("median"))
    return means.join(med, ["churned", "feature"]).select("churned", "feature", "mean", "median")


def exact_quartiles(df: DataFrame, cols: Sequence[str] = CAPPED_FEATURES,
                    probs: Sequence[float] = (0.25, 0.75)) -> DataFrame:
    """Exact percentiles with linear interpolation at position (n - 1) p.

    One row per column with ``q<p>`` columns (``q25``, ``q75``); order
    statistics are found by distributed rank, never in one task.
    """
    ranked = _ranked_values(df, cols, [], value_type="double")
    picks = []
    for p in probs:
        pos = (F.col("n") - 1) * p
        k = F.floor(pos)
        tag = f"q{int(round(p * 100))}"
        sel = (ranked.filter((F.col("rank") == k + 1) | (F.col("rank") == k + 2))
               .groupBy("feature").agg(
                   F.max(F.when(F.col("rank") == k + 1, F.col("value"))).alias("v_lo"),
                   F.max(F.when(F.col("rank") == k + 2, F.col("value"))).alias("v_hi"),
                   F.max(pos - k).alias("frac")))
        picks.append(sel.select("feature", (F.col("v_lo") + F.col("frac") * (
            F.coalesce("v_hi", "v_lo") - F.col("v_lo"))).alias(tag)))
    out = picks[0]
    for p in picks[1:]:
        out = out.join(p, "feature")
    return out.withColumnRenamed("feature", "column")


def approx_quartiles(df: DataFrame, cols: Sequence[str] = CAPPED_FEATURES, k: float = 1.5,
                     accuracy: int = 100000) -> DataFrame:
    """Approximate quartiles and fences from mergeable quantile sketches.

    ``percentile_approx`` keeps a bounded sketch per partition, so it scales to
    any table size; its rank error is at most n / ``accuracy``.  As in
    :func:`exact_quartiles`, a quartile lies between its two neighbouring ranks.
    """
    counts = df.agg(*[F.count(c).alias(c) for c in cols]).first()

    def quartile(c: str, p: float) -> Column:
        n = max(counts[c], 1)
        rank = math.floor((n - 1) * p)
        values = F.percentile_approx(F.col(c).cast("double"), [(rank + 0.5) / n, min((rank + 1.5) / n, 1.0)], accuracy)
        return values[0] + ((n - 1) * p - rank) * (values[1] - values[0])

    found = df.agg(*[F.struct(quartile(c, 0.25).alias("q1"), quartile(c, 0.75).alias("q3")).alias(c) for c in cols])
    found = found.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c)["q1"].alias("q1"), F.col(c)["q3"].alias("q3")) for c in cols])))
    reach = k * (F.col("q3") - F.col("q1"))
    return found.select("column", "q1", "q3", (F.col("q1") - reach).alias("lower"), (F.col("q3") + reach).alias("upper"))
