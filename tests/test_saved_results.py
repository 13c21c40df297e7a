"""Saved preparations, exports and approximate quartiles on small tables; a plain session can use fitted trees."""

import numpy as np
from pyspark.sql import functions as F

from lapsewise.models import trees
from lapsewise.operators import reports
from lapsewise.plans import prep_jobs
from lapsewise.sources.tables import export_csv


def test_a_second_preparation_leaves_the_first_readable(spark, small_dir, out_dir):
    first = prep_jobs.model_data_preparation(spark, small_dir, out_dir, report=False)
    before = sorted(map(str, first.collect()))
    second = prep_jobs.model_data_preparation(spark, small_dir, out_dir, report=False)
    assert sorted(map(str, first.collect())) == before == sorted(map(str, second.collect()))


def test_exports_stay_apart(spark, out_dir):
    one, two = (export_csv(spark.range(n), out_dir) for n in (2, 3))
    assert [spark.read.option("header", True).csv(p).count() for p in (one, two)] == [2, 3]


def test_approximate_quartiles_of_few_rows_are_exact(spark):
    rng = np.random.default_rng(0)
    for n in (1, 2, 7, 50):
        values = rng.normal(size=n).round(3)
        rows = spark.createDataFrame([(float(v),) for v in values], "x double")
        found = reports.approx_quartiles(rows, ["x"]).first()
        assert np.allclose([found["q1"], found["q3"]], np.quantile(values, [0.25, 0.75]))


def test_trees_are_fitted_without_arrow(spark):
    key = "spark.sql.execution.arrow.pyspark.enabled"
    rows = spark.createDataFrame([(f"d{i:02d}", int(i > 9), [float(i)]) for i in range(20)], "distributor_id string, label int, features array<double>")
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        forest = trees.fit(spark, trees.take_sample(rows), trees.TreeParams(trees=3))
        scores = rows.select("label", forest.probability(F.col("features")).alias("p")).collect()
    finally:
        spark.conf.set(key, before)
    assert all(r["p"] == r["label"] for r in scores)
