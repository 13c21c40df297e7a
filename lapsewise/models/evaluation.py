"""Cross-validation helpers over fold-labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lapsewise.operators.scoring import roc_auc


def fold_auc(scored_by_fold: DataFrame) -> DataFrame:
    """ROC-AUC per fold of rows carrying ``fold, label, p_churn``."""
    return roc_auc(scored_by_fold, keys=("fold",)).select("fold", "roc_auc")
