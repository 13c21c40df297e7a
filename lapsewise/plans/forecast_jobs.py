"""Forecast jobs: alerts for today, and a check of the forecast on past dates.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.operators import features, forecast, scoring
from lapsewise.plans import common

ALERT_COLUMNS = ("distributor_id string, risk_rank int, p_churn double, recency_days int, monetary decimal(22,2), "
                 "main_reason string, contributions array<double>, base_value double")
BACKTEST_DATES = ("2010-12-01", "2011-03-01", "2011-06-01", "2011-09-01")
METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc")


def churn_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which active distributors will probably not order again soon, and why."""
    known = common.purchase_history(common.raw_lines(spark, data_dir))
    today = known.orders.agg(F.date_add(F.max("order_date"), 1)).first()[0]
    if today is None:
        return spark.createDataFrame([], ALERT_COLUMNS)
    return forecast.risk_alerts(known, today)


def forecast_backtest(spark: SparkSession, data_dir: str, dates: tuple[str, ...] = BACKTEST_DATES) -> DataFrame:
    """How good the forecast would have been at each of ``dates``."""
    return backtest(common.purchase_history(common.raw_lines(spark, data_dir)), dates)


def backtest(lines: DataFrame | features.History, dates: tuple[str, ...]) -> DataFrame:
    """One row per date; the metrics are null where no model could be fitted or nobody was active."""
    known, days = features.history(lines), [dt.date.fromisoformat(d) for d in dates]
    spark = known.orders.sparkSession
    with ThreadPoolExecutor(len(days)) as pool:
        found = list(pool.map(inheritable_thread_target(spark)(lambda day: forecast.score_past(known, day)), days))
    scores = reduce(DataFrame.unionByName, [rows for _, rows in found])
    trained = spark.createDataFrame([(day, n) for day, (n, _) in zip(days, found)], "as_of date, train_rows long")
    counts = scores.groupBy("as_of").agg(F.count(F.lit(1)).alias("test_rows"), F.sum("label").alias("churned"))
    metrics = scoring.classification_metrics(scores.where("p_churn IS NOT NULL"), keys=("as_of",))
    filled = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("test_rows", "churned")]
    return trained.join(counts, "as_of", "left").join(metrics, "as_of", "left").select("as_of", "train_rows", *filled, *METRICS)
