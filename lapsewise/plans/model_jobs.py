"""Classifier jobs: fit on the training split, score every distributor.

Each public function takes ``(spark, data_dir)``.  The work of a classifier is
a function of a :class:`Study`: prepared rows, written once, and what several
classifiers derive from them.  ``CLASSIFIERS`` lists them all, and
:func:`compare_models` fits them side by side on one preparation.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import cached_property, partial

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewise.functions.ranking import global_rank, ntile_of_rank
from lapsewise.models import adaboost, boosting, knn, logistic, naive_bayes, shap, svm, trees
from lapsewise.models.common import score_column, scored, train_rows
from lapsewise.models.evaluation import fold_auc
from lapsewise.operators import prep, scoring, searchlog
from lapsewise.operators.scoring import roc_auc
from lapsewise.plans import common, prep_jobs
from lapsewise.schemas import MODEL_FEATURES
from lapsewise.session import checkpoint_once
from lapsewise.sources.tables import export_csv, replace_table


class Study:
    """Prepared rows, and what several classifiers need of them, made when first asked for."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.out_dir = spark, common.warehouse_dir(spark, data_dir)
        self.rows = prep_jobs.prepare(spark, data_dir).rows
        self.train = train_rows(self.rows)

    @cached_property
    def folds(self) -> DataFrame:
        """Training rows with their stratified ``fold``."""
        return checkpoint_once(self.train.join(_folds(self.rows).select("distributor_id", "fold"), "distributor_id"))

    @cached_property
    def sample(self) -> trees.Training:
        """Bounded sample of the training rows with their folds, and all of them if there are more."""
        sample = trees.take_sample(self.folds)
        return trees.Training(sample, self.folds if self.folds.count() > len(sample.y) else None)

    @cached_property
    def tree_depth(self) -> int:
        return _best_depth(self.spark, self.sample)


def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep_jobs.prepare(spark, data_dir).rows


def _folds(rows: DataFrame, k: int = prep.FOLDS) -> DataFrame:
    return prep.stratified_folds(train_rows(rows).select("distributor_id", "label"), k)


def score_naive_bayes(study: Study) -> DataFrame:
    return naive_bayes.fit_gaussian_nb(study.train).transform(study.rows)


def gaussian_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_naive_bayes(Study(spark, data_dir))


def naive_bayes_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _prepared(spark, data_dir)
    model = naive_bayes.fit_gaussian_nb(train_rows(rows))
    return model.parameters(spark, MODEL_FEATURES)


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes ROC-AUC per stratified fold, from one moments aggregate.

    Per-fold class moments are combined on the driver (a 10-row table) into
    the five held-out models; each row is scored by its own fold's model.
    """
    rows = _prepared(spark, data_dir)
    train = train_rows(rows).join(_folds(rows).select("distributor_id", "fold"), "distributor_id")
    moments = [r.asDict() for r in naive_bayes.class_moments(train, keys=("fold",)).collect()]
    folds = sorted({m["fold"] for m in moments})
    p = None
    for f in folds:
        model = naive_bayes.model_from_moments([m for m in moments if m["fold"] != f])
        term = model.probability(F.col("scaled"))
        p = F.when(F.col("fold") == f, term) if p is None else p.when(F.col("fold") == f, term)
    out = train.select("fold", "label", p.alias("p_churn"))
    aucs = fold_auc(out)
    return aucs.select(F.col("fold").cast("int"), F.col("roc_auc").alias("auc"),
                       F.avg("roc_auc").over(Window.partitionBy()).alias("mean_auc"))


def logistic_meta_learner(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _prepared(spark, data_dir)
    model = logistic.fit_logistic(train_rows(rows))
    return logistic.coefficients(spark, model, MODEL_FEATURES)


# ---------------------------------------------------------------- boosting

GB_PARAMS = dict(n_trees=200, learning_rate=0.05, max_depth=4)
REGULARIZED_PARAMS = dict(n_trees=1000, learning_rate=0.05, max_depth=4, subsample=0.8, colsample=0.8,
                          l1=0.1, l2=1.0, early_stopping="auc", patience=30)
LEAFWISE_PARAMS = dict(n_trees=1000, learning_rate=0.05, max_depth=None, max_leaves=31, min_child_samples=20,
                       colsample=0.8, early_stopping="logloss", patience=30)


def score_boosted(study: Study, **params) -> DataFrame:
    return boosting.fit_boosted(study.train, boosting.BoostParams(**params)).transform(study.rows)


def gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_boosted(Study(spark, data_dir), **GB_PARAMS)


def stochastic_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_boosted(Study(spark, data_dir), **GB_PARAMS, subsample=0.8)


def _early_stopped(study: Study, name: str, params: dict) -> boosting.BoostedModel:
    """A booster that stops when the validation rows (fold 1) gain nothing more."""
    parts = prep.validation_split(study.train.select("distributor_id", "label"))
    held = parts.select("distributor_id", (F.col("part") == "validation").cast("int").alias("fold"))
    model = boosting.fit_boosted(study.train.join(held, "distributor_id"), boosting.BoostParams(**params))
    print(f"{name}: best round {len(model.trees)} of {model.rounds} evaluated")
    return model


def score_regularized(study: Study) -> DataFrame:
    return _early_stopped(study, "regularized_boosting", REGULARIZED_PARAMS).transform(study.rows)


def score_leafwise(study: Study) -> DataFrame:
    return _early_stopped(study, "leafwise_boosting", LEAFWISE_PARAMS).transform(study.rows)


def regularized_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_regularized(Study(spark, data_dir))


def leafwise_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_leafwise(Study(spark, data_dir))


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    study = Study(spark, data_dir)
    model = boosting.fit_boosted(study.train, boosting.BoostParams(**GB_PARAMS, subsample=0.8))
    return shap.shap_values(model, study.train, study.rows, MODEL_FEATURES)


def shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return shap.shap_importance(shap_values(spark, data_dir))


# ---------------------------------------------------------------- adaboost

def score_adaboost(study: Study) -> DataFrame:
    return adaboost.fit_adaboost(study.train).transform(study.rows)


def adaboost_stumps(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_adaboost(Study(spark, data_dir))


def adaboost_staged_error(spark: SparkSession, data_dir: str) -> DataFrame:
    study = Study(spark, data_dir)
    return adaboost.fit_adaboost(study.train).staged_error(study.rows)


# ---------------------------------------------------------------- trees

DEPTHS = list(range(2, 20))


def _sweep_table(spark: SparkSession, values: list[float], means: list[float], smallest_wins: bool = True):
    best = max(range(len(values)), key=lambda i: (means[i], -values[i] if smallest_wins else values[i]))
    data = [(float(v), float(m), i == best) for i, (v, m) in enumerate(zip(values, means))]
    return spark.createDataFrame(data, "value double, mean_auc double, best boolean")


TREE = trees.TreeParams(min_leaf=5, min_split=10, impurity="entropy")


def _depth_means(spark: SparkSession, data: trees.Training) -> list[float]:
    found: dict[int, list[float]] = {d: [] for d in DEPTHS}
    for depth, _, auc in trees.depth_scores(spark, data.sample, TREE, DEPTHS, data.rows):
        if auc is not None:
            found[depth].append(auc)
    return [float(np.mean(found[d])) if found[d] else 0.0 for d in DEPTHS]


def _best_depth(spark: SparkSession, data: trees.Training) -> int:
    means = _depth_means(spark, data)
    return DEPTHS[means.index(max(means))]


def tree_depth_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sweep_table(spark, DEPTHS, _depth_means(spark, Study(spark, data_dir).sample))


def _decision_tree_model(study: Study) -> trees.Forest:
    return trees.fit(study.spark, study.sample.sample, replace(TREE, depth=study.tree_depth))


def score_decision_tree(study: Study) -> DataFrame:
    return _decision_tree_model(study).transform(study.rows)


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_decision_tree(Study(spark, data_dir))


def tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    study = Study(spark, data_dir)
    return trees.tree_rules(_decision_tree_model(study).trees[0], study.train, MODEL_FEATURES)


def score_bagged_trees(study: Study) -> DataFrame:
    params = trees.TreeParams(trees=50, depth=study.tree_depth, impurity="entropy", drawn=0.8)
    return trees.fit(study.spark, study.sample.sample, params).transform(study.rows)


def bagged_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_bagged_trees(Study(spark, data_dir))


GRID = [dict(trees=t, depth=d, features=f, min_leaf=m)
        for t in (100, 200, 300) for d in (10, 20, None) for f in ("sqrt", "log2") for m in (1, 5)]


def random_candidates(n: int = 20, seed: int = prep.SPLIT_SEED) -> list[dict]:
    """Seeded draws: trees 100-499, depth {5, 10, 20, 30, none}, features
    {sqrt, log2, 30%, 50%}, leaf minimum 1-9, split minimum 2-19."""
    rng = np.random.default_rng(seed)
    out = []
    for _ in range(n):
        out.append(dict(trees=int(rng.integers(100, 500)), depth=[5, 10, 20, 30, None][rng.integers(5)],
                        features=["sqrt", "log2", "0.3", "0.5"][rng.integers(4)],
                        min_leaf=int(rng.integers(1, 10)), min_split=int(rng.integers(2, 20))))
    return out


def _features_per_split(name: str) -> int:
    """Features tried per split, rounded down: with 11 features square root
    and log2 both mean 3."""
    n = len(MODEL_FEATURES)
    if name == "sqrt":
        return int(math.sqrt(n))
    if name == "log2":
        return int(math.log2(n))
    return max(1, int(float(name) * n))


def _forest(c: dict) -> trees.TreeParams:
    return trees.TreeParams(trees=c["trees"], depth=c["depth"], features=_features_per_split(c["features"]),
                            min_leaf=c["min_leaf"], min_split=c.get("min_split", 2), drawn=1.0)


def _forest_search(study: Study, candidates: list[dict], search: str) -> trees.Forest:
    """Cross-validate every candidate on the stratified folds, record the
    settings and fold scores, and refit the winner on all training rows."""
    spark, data = study.spark, study.sample
    scores = trees.cross_validate(spark, data.sample, [_forest(c) for c in candidates], data.rows)
    log = [(search, i, fold, json.dumps(candidates[i]), auc) for i, fold, auc in scores]
    trials = replace_table(
        spark.createDataFrame(log, "search string, candidate_no int, fold int, params string, score double"),
        f"{study.out_dir}/search_logs/{search}")
    best = searchlog.best_candidate(trials).first()
    winner = candidates[best["candidate_no"]]
    print(f"{search}: candidate {best['candidate_no']} {winner} mean ROC-AUC {best['mean_score']:.4f}")
    return trees.fit(spark, data.sample, _forest(winner))


def score_grid_forest(study: Study) -> DataFrame:
    return _forest_search(study, GRID, "grid_forest").transform(study.rows)


def score_random_forest(study: Study) -> DataFrame:
    return _forest_search(study, random_candidates(), "random_forest").transform(study.rows)


def random_forest_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_grid_forest(Study(spark, data_dir))


def random_forest_random_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_random_forest(Study(spark, data_dir))


# ---------------------------------------------------------------- knn and svm

KS = list(range(3, 22, 2))


def _knn_sweep(study: Study):
    train = study.folds
    nb = knn.nearest_neighbours(train, train, max(KS), exclude_same_fold=True)
    p = knn.knn_scores(nb, KS).join(train.select(F.col("distributor_id").alias("qid"), "label"), "qid")
    aucs = roc_auc(p.withColumnRenamed("qfold", "fold"), keys=("k", "fold"))
    means = {r["k"]: r["m"] for r in aucs.groupBy("k").agg(F.avg("roc_auc").alias("m")).collect()}
    values = [float(k) for k in KS]
    ms = [means.get(k, 0.0) for k in KS]
    best = max(range(len(KS)), key=lambda i: (ms[i], -KS[i]))
    return values, ms, KS[best]


def knn_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    values, means, _ = _knn_sweep(Study(spark, data_dir))
    return _sweep_table(spark, values, means)


def score_knn(study: Study) -> DataFrame:
    rows, k = study.rows, _knn_sweep(study)[2]
    nb = knn.nearest_neighbours(rows.select("distributor_id", "scaled"), train_rows(rows), k)
    p = knn.knn_scores(nb, [k]).select(F.col("qid").alias("distributor_id"), "p_churn")
    return scored(rows.select("distributor_id", "split", "label").join(p, "distributor_id"), F.col("p_churn"))


def knn_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_knn(Study(spark, data_dir))


def score_rbf_svm(study: Study) -> DataFrame:
    return svm.fit_rbf_svm(study.train).transform(study.rows)


def rbf_svm_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_rbf_svm(Study(spark, data_dir))


SVM_C = [0.1, 1.0, 10.0, 100.0]


def svm_c_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean ROC-AUC of the approximate RBF classifier per C, on 3 stratified
    folds cut in distributor-ID order without shuffling."""
    rows = _prepared(spark, data_dir)
    train = train_rows(rows)
    ranked = global_rank(train.select("distributor_id", "label"),
                         [F.col("label"), F.col("distributor_id")], "_r", group_cols=["label"])
    sizes = train.groupBy("label").agg(F.count(F.lit(1)).alias("_n"))
    folds = ranked.join(sizes, "label").select(
        "distributor_id", (ntile_of_rank(F.col("_r"), F.col("_n"), 3) - 1).alias("fold"))
    gamma = svm.scale_gamma(train)
    fmap = svm.fourier_map(gamma)
    z = svm.mapped(fmap, train.join(folds, "distributor_id"), keep=("fold",)).cache()
    sizes = {r["fold"]: r["n"] for r in z.groupBy("fold").agg(F.count(F.lit(1)).alias("n")).collect()}

    def held_out_auc(task: tuple[float, int]) -> float | None:
        c, f = task
        model = svm.fit_linear_margin(z.filter(F.col("fold") != f), c, sum(n for k, n in sizes.items() if k != f))
        held = model.transform(z.filter(F.col("fold") == f)).select(
            F.lit("x").alias("model"), "label", vector_to_array("rawPrediction")[1].alias("p_churn"))
        return roc_auc(held).first()["roc_auc"]

    with ThreadPoolExecutor(len(SVM_C) * 3) as pool:
        aucs = list(pool.map(inheritable_thread_target(spark)(held_out_auc), [(c, f) for c in SVM_C for f in range(3)]))
    by_c = [[a for a in aucs[3 * i:3 * i + 3] if a is not None] for i in range(len(SVM_C))]
    means = [float(np.mean(found)) if found else 0.0 for found in by_c]
    z.unpersist()
    return _sweep_table(spark, SVM_C, means)


# ---------------------------------------------------------------- ensembles

STACK_FOREST = dict(trees=200, depth=10, features="sqrt", min_leaf=1)
STACK_DEPTHWISE = dict(n_trees=200, learning_rate=0.05, max_depth=4, subsample=0.8, l2=1.0)
STACK_LEAFWISE = dict(n_trees=200, learning_rate=0.05, max_depth=None, max_leaves=31, min_child_samples=20)


def score_stacked(study: Study) -> DataFrame:
    """Out-of-fold probabilities of three bases, plus the features, feed a logistic regression.

    Each base is fitted without each fold, and once more on all training rows.
    The model numbered like a row's fold has not seen that row; the last one
    scores the rows for the final prediction.
    """
    spark, folds = study.spark, [*range(prep.FOLDS), None]
    sample = trees.take_sample(study.folds, boosting.FIT_ROWS)
    boosted = boosting.fit(spark, sample, [(boosting.BoostParams(**p), k) for p in (STACK_DEPTHWISE, STACK_LEAFWISE) for k in folds])
    forests = [trees.fit(spark, study.sample.sample.where(study.sample.sample.fold != k), _forest(STACK_FOREST)) for k in folds]

    def with_bases(rows: DataFrame, number: Column) -> DataFrame:
        features = F.col("features")
        bases = [score_column(spark, [partial(trees.mean_share, forest.trees) for forest in forests], features, number)]
        bases += [boosting.logistic(score_column(spark, [m.margins for m in part], features, number))
                  for part in (boosted[:len(folds)], boosted[len(folds):])]
        return checkpoint_once(rows.select("distributor_id", "split", "label", F.concat(F.array(*bases), features).alias("meta")))

    final = logistic.fit_logistic(with_bases(study.folds, F.col("fold")), col="meta")
    return logistic.score_logistic(final, with_bases(study.rows, F.lit(prep.FOLDS)), col="meta")


def stacked_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_stacked(Study(spark, data_dir))


CASCADE_LOW, CASCADE_HIGH = 0.2, 0.8
CASCADE_SECOND = STACK_LEAFWISE


def score_cascade(study: Study) -> DataFrame:
    """Naive Bayes decides confident rows; a best-leaf-first booster trained on
    the uncertain training rows decides the rest.  No probability is output."""
    first = naive_bayes.fit_gaussian_nb(study.train).probability(F.col("scaled"))
    uncertain = (first > CASCADE_LOW) & (first < CASCADE_HIGH)
    sample = trees.take_sample(study.train.where(uncertain), boosting.FIT_ROWS)
    if len(sample.y) > 10:
        second = boosting.fit(study.spark, sample, [(boosting.BoostParams(**CASCADE_SECOND), None)])[0].probability(study.spark, F.col("features"))
    else:
        second = first
    return study.rows.select("distributor_id", "split", "label", first.alias("_first"), second.alias("_second"), uncertain.alias("_uncertain")).select(
        "distributor_id", "split", "label", F.lit(None).cast("double").alias("p_churn"),
        F.when(F.col("_uncertain"), F.col("_second") > 0.5).otherwise(F.col("_first") >= CASCADE_HIGH).cast("int").alias("prediction"),
        F.when(F.col("_uncertain"), 2).otherwise(1).alias("stage"))


def cascade_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_cascade(Study(spark, data_dir))


# ---------------------------------------------------------------- importances

def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importances of the tree, the better forest (test ROC-AUC, ties to the
    random search), the regularized booster (gain) and the leafwise booster
    (split counts), ranked within each model."""
    study = Study(spark, data_dir)
    tree = _decision_tree_model(study)
    grid = _forest_search(study, GRID, "grid_forest")
    rand = _forest_search(study, random_candidates(), "random_forest")

    def test_auc(model: trees.Forest) -> float:
        sc = model.transform(study.rows).filter(F.col("split") == "test")
        return roc_auc(sc.withColumn("model", F.lit("x"))).first()["roc_auc"] or 0.0

    forest, forest_name = (grid, "rf_grid") if test_auc(grid) > test_auc(rand) else (rand, "rf_random")
    reg = _early_stopped(study, "regularized_boosting", REGULARIZED_PARAMS)
    leaf = _early_stopped(study, "leafwise_boosting", LEAFWISE_PARAMS)
    tables = [("decision_tree", tree.importances(len(MODEL_FEATURES))), (forest_name, forest.importances(len(MODEL_FEATURES))),
              ("regularized_boosting", list(reg.gain_importance())),
              ("leafwise_boosting", list(leaf.split_counts()))]
    data = []
    for model, imp in tables:
        order = sorted(range(len(imp)), key=lambda j: (-imp[j], MODEL_FEATURES[j]))
        for rank, j in enumerate(order, start=1):
            data.append((model, MODEL_FEATURES[j], float(imp[j]), rank))
    return spark.createDataFrame(data, "model string, feature string, importance double, rank int")


# ---------------------------------------------------------------- comparison

CLASSIFIERS: dict[str, Callable[[Study], DataFrame]] = {
    "knn_classifier": score_knn,
    "gaussian_naive_bayes": score_naive_bayes,
    "rbf_svm_approx": score_rbf_svm,
    "decision_tree": score_decision_tree,
    "bagged_trees": score_bagged_trees,
    "random_forest_grid_search": score_grid_forest,
    "random_forest_random_search": score_random_forest,
    "adaboost_stumps": score_adaboost,
    "gradient_boosting": partial(score_boosted, **GB_PARAMS),
    "stochastic_gradient_boosting": partial(score_boosted, **GB_PARAMS, subsample=0.8),
    "regularized_boosting": score_regularized,
    "leafwise_boosting": score_leafwise,
    "stacked_ensemble": score_stacked,
    "cascade_classifier": score_cascade,
}
#: Classifiers that are fitted at the same time.
FITS_AT_ONCE = 4


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """All classifiers, fitted on one preparation and ranked by ROC-AUC on its test rows.

    The test scores are written first, with the columns of the stored model
    scores, and every figure is derived from them.  Report and confusion
    counts are printed; ROC curve points and the comparison are written beside
    the scores.
    """
    study = Study(spark, data_dir)
    study.tree_depth  # with the folds and the sample: made once, before the classifiers need it
    folder = f"{study.out_dir}/comparison-{uuid.uuid4().hex}"

    def write_scores(name: str) -> None:
        found = CLASSIFIERS[name](study).where("split = 'test'")
        found.select(F.lit(name).alias("model"), "distributor_id", "label", "p_churn", "prediction").write.parquet(f"{folder}/scores/{name}")

    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        list(pool.map(inheritable_thread_target(spark)(write_scores), CLASSIFIERS))
    schema = "model string, distributor_id string, label int, p_churn double, prediction int"
    scores = spark.read.schema(schema).parquet(*[f"{folder}/scores/{name}" for name in CLASSIFIERS])
    scoring.classification_report(scores).orderBy("model", "row").show(100, truncate=False)
    scoring.confusion_matrix(scores).orderBy("model").show(truncate=False)
    scoring.roc_curves(scores).write.parquet(f"{folder}/roc_curves")
    names = spark.createDataFrame([(name,) for name in CLASSIFIERS], "model string")
    ranked = scoring.leaderboard(names.join(scoring.classification_metrics(scores), "model", "left"))
    return spark.read.schema(ranked.schema).option("header", True).csv(export_csv(ranked, f"{folder}/comparison"))
