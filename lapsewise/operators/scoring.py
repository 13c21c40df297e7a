"""Evaluation of scored rows: confusion counts, metrics, exact ROC-AUC, curves.

Scored rows carry ``model, distributor_id, label, p_churn, prediction``.
ROC-AUC is exact, with ties counted half: scores are aggregated to one row
per model and distinct score, the running count of negatives below each
score comes from the distributed prefix sum, and the Mann-Whitney sum is
formed from whole numbers (twice the statistic) before one division.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsewise.functions.exact import ratio_round
from lapsewise.functions.ranking import prefix_sums


def _n(cond: Column) -> Column:
    return F.count_if(cond)


def confusion_matrix(scored: DataFrame, keys: Sequence[str] = ("model",)) -> DataFrame:
    lab, pred = F.col("label"), F.col("prediction")
    return scored.groupBy(*keys).agg(
        _n((lab == 1) & (pred == 1)).alias("tp"), _n((lab == 0) & (pred == 1)).alias("fp"),
        _n((lab == 1) & (pred == 0)).alias("fn"), _n((lab == 0) & (pred == 0)).alias("tn"))


def _score_counts(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key and distinct non-null score: positives and negatives."""
    return (scored.filter(F.col("p_churn").isNotNull())
            .groupBy(*keys, "p_churn")
            .agg(_n(F.col("label") == 1).alias("pos"), _n(F.col("label") == 0).alias("neg")))


def _with_running_negatives(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    order = [F.col(k) for k in keys] + [F.col("p_churn")]
    return prefix_sums(counts, order, {"cum_neg": F.col("neg"), "cum_pos": F.col("pos")},
                       group_cols=list(keys))


def auc_parts(scored: DataFrame, keys: Sequence[str] = ("model",)) -> DataFrame:
    """Per key: positives, negatives and twice the Mann-Whitney statistic."""
    run = _with_running_negatives(_score_counts(scored, keys), keys)
    below = F.col("cum_neg") - F.col("neg")
    return run.groupBy(*keys).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
        F.sum(F.col("pos") * (below * 2 + F.col("neg"))).cast("decimal(38,0)").alias("u2"))


def roc_auc(scored: DataFrame, keys: Sequence[str] = ("model",)) -> DataFrame:
    """Exact ROC-AUC per key (null without both classes), unrounded."""
    parts = auc_parts(scored, keys)
    models = scored.select(*keys).distinct()
    den = F.col("positives").cast("decimal(38,0)") * F.col("negatives") * 2
    auc = F.when(den > 0, F.col("u2").cast("double") / den.cast("double"))
    return models.join(parts, list(keys), "left").select(
        *keys, F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("long").alias("negatives"), auc.alias("roc_auc"))


def classification_metrics(scored: DataFrame, keys: Sequence[str] = ("model",),
                           places: int = 4) -> DataFrame:
    """Accuracy, precision, recall, F1 (0 on a zero denominator) and ROC-AUC,
    all rounded half away from zero from exact ratios."""
    cm = confusion_matrix(scored, keys)
    parts = auc_parts(scored, keys)
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))

    def r(num: Column, den: Column) -> Column:
        return F.coalesce(ratio_round(num, den, places), F.lit(0)).cast("double")

    den = F.col("positives").cast("decimal(38,0)") * F.col("negatives") * 2
    auc = F.when(den > 0, ratio_round(F.col("u2"), den, places)).cast("double")
    return cm.join(parts, list(keys), "left").select(
        *keys,
        r(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        r(tp, tp + fp).alias("precision"),
        r(tp, tp + fn).alias("recall"),
        r(tp * 2, tp * 2 + fp + fn).alias("f1"),
        auc.alias("roc_auc"))


def classification_report(scored: DataFrame, keys: Sequence[str] = ("model",)) -> DataFrame:
    """Per class precision, recall, F1 and support, then macro and weighted means."""
    lab, pred = F.col("label"), F.col("prediction")
    counts = scored.groupBy(*keys).agg(
        *[_n((lab == c) & (pred == c)).alias(f"tp{c}") for c in (0, 1)],
        *[_n(pred == c).alias(f"pr{c}") for c in (0, 1)],
        *[_n(lab == c).alias(f"sup{c}") for c in (0, 1)])

    def div(a: Column, b: Column) -> Column:
        return F.when(b > 0, a.cast("double") / b.cast("double")).otherwise(F.lit(0.0))

    per = {}
    for c in (0, 1):
        tp, pr, sup = F.col(f"tp{c}"), F.col(f"pr{c}"), F.col(f"sup{c}")
        per[c] = (div(tp, pr), div(tp, sup), div(tp * 2, pr + sup), sup)
    total = F.col("sup0") + F.col("sup1")

    def row(name: str, p: Column, rc: Column, f1: Column, sup: Column) -> Column:
        return F.struct(F.lit(name).alias("row"), p.alias("precision"), rc.alias("recall"),
                        f1.alias("f1"), sup.cast("long").alias("support"))

    macro = [(per[0][i] + per[1][i]) / 2 for i in range(3)]
    weighted = [F.when(total > 0, (per[0][i] * per[0][3] + per[1][i] * per[1][3]) / total)
                .otherwise(F.lit(0.0)) for i in range(3)]
    rows = F.array(row("0", *per[0]), row("1", *per[1]),
                   row("macro avg", *macro, total), row("weighted avg", *weighted, total))
    return counts.select(*keys, F.inline(rows))


def roc_curves(scored: DataFrame, keys: Sequence[str] = ("model",)) -> DataFrame:
    """One point per key and distinct score t: rates of rows scoring >= t."""
    run = _with_running_negatives(_score_counts(scored, keys), keys)
    totals = run.groupBy(*keys).agg(F.sum("neg").alias("N"), F.sum("pos").alias("P"))
    out = run.join(totals, list(keys))
    neg_ge = F.col("N") - (F.col("cum_neg") - F.col("neg"))
    pos_ge = F.col("P") - (F.col("cum_pos") - F.col("pos"))
    return out.select(
        *keys, F.col("p_churn").alias("threshold"),
        F.when(F.col("N") > 0, neg_ge / F.col("N")).alias("fpr"),
        F.when(F.col("P") > 0, pos_ge / F.col("P")).alias("tpr"))


def leaderboard(metrics: DataFrame) -> DataFrame:
    """Models ranked by ROC-AUC descending, nulls last, ties by name (a
    one-row-per-model table, so the global window is bounded)."""
    w = Window.orderBy(F.desc_nulls_last("roc_auc"), "model")
    return metrics.select(F.row_number().over(w).cast("int").alias("rank"), *metrics.columns)


def cascade_routing(scored: DataFrame, first_stage: str = "naive_bayes",
                    low: float = 0.2, high: float = 0.8) -> DataFrame:
    """How many rows the first stage decides confidently and how many it passes on."""
    p = F.col("p_churn")
    rows = scored.filter(F.col("model") == first_stage).withColumn(
        "route", F.when((p <= low) | (p >= high), "confident").otherwise("uncertain"))
    per = rows.groupBy("route").agg(F.count(F.lit(1)).alias("n"))
    return per.select("route", "n", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))


@F.pandas_udf(T.DoubleType())
def _two_sided_p(z: pd.Series) -> pd.Series:
    return z.map(lambda v: math.erfc(abs(v) / math.sqrt(2)))


def auc_difference_test(scored: DataFrame) -> DataFrame:
    """For each pair of models, whether their ROC-AUC differ by more than chance (DeLong's test).

    Both models are judged on the distributors that both have scored.  The share
    of the other class that a distributor is ranked right against is found from
    running counts at each distinct score; a pair with fewer than two
    distributors of a class has no figures.
    """
    pair = ["model_a", "model_b"]
    names = scored.agg(F.sort_array(F.collect_set("model")).alias("names"))  # as many as there are models
    pairs = names.select("names", F.explode("names").alias("model_a")).select(
        "model_a", F.explode(F.filter("names", lambda m: m > F.col("model_a"))).alias("model_b"))
    used = scored.where("p_churn IS NOT NULL AND NOT isnan(p_churn) AND label IN (0, 1)")
    one, other = [used.select("distributor_id", "label", F.col("model").alias(f"model_{s}"), F.col("p_churn").alias(s)) for s in "ab"]
    both = one.join(other, ["distributor_id", "label"]).where("model_a < model_b")
    sides = both.select(*pair, "distributor_id", "label", F.inline(F.array(
        *[F.struct(F.lit(s).alias("side"), F.col(s).alias("p_churn")) for s in "ab"])))
    keys = [*pair, "side"]
    running = _with_running_negatives(_score_counts(sides, keys), keys)
    # Twice the number ranked right against, for label 0 less twice all of label 1, which cancels between the models.
    right = F.when(F.col("label") == 1, 2 * F.col("cum_neg") - F.col("neg")).otherwise(F.col("pos") - 2 * F.col("cum_pos"))
    ranked = sides.join(running, [*keys, "p_churn"]).groupBy(*pair, "distributor_id", "label").agg(
        *[F.sum(F.when(F.col("side") == s, right)).alias(s) for s in "ab"])
    churned, gap = F.col("label") == 1, (F.col("a") - F.col("b")).cast("double")
    sums = ranked.groupBy(*pair).agg(
        F.count(F.lit(1)).alias("distributors"), F.count_if(churned).alias("p"), F.count_if(~churned).alias("n"),
        *[F.sum(F.when(churned, F.col(s))).alias(s) for s in "ab"],
        F.var_samp(F.when(churned, gap)).alias("var_p"), F.var_samp(F.when(~churned, gap)).alias("var_n"))
    p, n = F.col("p").cast("double"), F.col("n").cast("double")
    enough = (F.col("p") > 1) & (F.col("n") > 1)
    figures = sums.select(
        *pair, "distributors", *[F.when(enough, F.col(s) / (2 * p * n)).alias(f"auc_{s}") for s in "ab"],
        F.when(enough, F.sqrt(F.col("var_p") / (4 * n * n * p) + F.col("var_n") / (4 * p * p * n))).alias("std_error"))
    z = F.when(F.col("std_error") >= 1e-12, (F.col("auc_a") - F.col("auc_b")) / F.col("std_error"))
    tested = figures.where(z.isNotNull()).select(*pair, F.round(_two_sided_p(z), 6).alias("p_value"))
    return pairs.join(figures, pair, "left").join(tested, pair, "left").select(
        *pair, F.coalesce("distributors", F.lit(0)).alias("distributors"), "auc_a", "auc_b", "std_error", "p_value")
