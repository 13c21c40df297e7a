"""The feature store's view: exact scores on every read, for any number and mix of distributors."""

import random

from pyspark.sql import functions as F

from lapsewise.plans.store_view import publish_feature_store
from lapsewise.schemas import FEATURE_STORE_COLUMNS
from lapsewise.sources.live import write_load

_REST = [c for c in FEATURE_STORE_COLUMNS if not c.startswith("r") and c not in (
    "distributor_id", "frequency", "monetary", "f_score", "m_score")]


def _features(spark, rows):
    table = spark.createDataFrame(rows, "distributor_id string, recency_days int, frequency long, monetary double")
    return table.withColumn("monetary", F.col("monetary").cast("decimal(22,2)")).withColumns({c: F.lit(0) for c in _REST})


def _expected(rows):
    """Fifths as NTILE cuts them, from a plain sort."""
    scores = {r[0]: [] for r in rows}
    for key in (lambda r: (r[1] is not None, -(r[1] or 0)), lambda r: r[2], lambda r: r[3]):
        ordered = sorted(rows, key=lambda r: (key(r), r[0]))
        size, larger = divmod(len(rows), 5)
        tiles = [t + 1 for t in range(5) for _ in range(size + (t < larger))]
        for row, tile in zip(ordered, tiles):
            scores[row[0]].append(tile)
    return {k: tuple(v) for k, v in scores.items()}


def _read(spark, name):
    return {r[0]: tuple(r[1:]) for r in spark.sql(f"SELECT distributor_id, r_score, f_score, m_score FROM {name}").collect()}


def test_view_shows_each_new_load_with_exact_scores(spark, out_dir):
    draw = random.Random(5)
    path = f"{out_dir}/features"
    loads = [[(f"{i:04d}é"[draw.randrange(2):], draw.choice([None, 3, draw.randrange(700)]),
               1 if draw.random() < 0.6 else draw.randrange(50), draw.choice([9.99, draw.randrange(10**6) / 100]))
              for i in range(n)] for n in (1203, 1, 3, 7, 100, 0)]
    for number, load in enumerate(loads):
        rows = list({r[0]: r for r in load}.values())
        write_load(_features(spark, rows), path)
        if number == 0:
            publish_feature_store(spark, path, "scored_store")
        assert _read(spark, "scored_store") == _expected(rows)


def test_a_load_cut_short_is_not_shown(spark, out_dir):
    path = f"{out_dir}/features"
    write_load(_features(spark, [("a", 1, 1, 1.0), ("b", 2, 2, 2.0)]), path)
    publish_feature_store(spark, path, "whole_store")
    _features(spark, [("c", 1, 1, 1.0)]).write.parquet(f"{path}/rows/load=9")
    assert set(_read(spark, "whole_store")) == {"a", "b"}
