"""Steps that keep their memory and traffic small on large tables, on small made-up rows."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from lapsewise.llm import personal_data
from lapsewise.operators import cleaning, returns
from lapsewise.schemas import RAW_COLUMNS
from lapsewise.session import checkpoint_once


def _raw(spark, n=40, parts=3):
    rows = spark.range(0, n, 1, parts)
    return rows.select(
        F.concat(F.lit("5"), (F.col("id") % 7).cast("string")).alias("invoice_no"), F.col("id").cast("string").alias("stock_code"),
        F.lit("MUG").alias("description"), F.lit(2.0).alias("quantity"), F.lit(dt.datetime(2011, 5, 2, 9)).cast("timestamp_ntz").alias("invoice_date"),
        F.lit(1.5).alias("unit_price"), F.lit("17").alias("distributor_id"), F.lit("France").alias("country")).select(*RAW_COLUMNS)


def test_lines_that_are_summed_up_travel_without_their_texts(spark, capsys):
    texts = [("MUG", None), (None, "MUG"), (None, None), ("", None), ("MUG", "France"), ("MUG", "France")]
    row = _raw(spark, 1).drop("description", "country")
    raw = row.crossJoin(spark.createDataFrame(texts, "description string, country string")).select(*RAW_COLUMNS)
    lines = cleaning.brief_lines(raw)
    assert lines.count() == cleaning.clean_lines(raw).count() == 5
    lines.explain("formatted")
    dealt = capsys.readouterr().out.split(") Exchange\n")[1].split("\n")[0]
    assert "invoice_no" in dealt and "description" not in dealt and "country" not in dealt


def test_returns_are_matched_without_sums_of_money(spark, capsys):
    returns.net_order_values(_raw(spark)).explain("formatted")
    dealt = [part.split("\n")[0] for part in capsys.readouterr().out.split(") Exchange\n")[1:]]
    matched = [columns for columns in dealt if "source_price" in columns]
    assert matched and not any(name in columns for columns in matched for name in ("gross", "unit_price", "revenue", "sum("))


def test_more_input_is_dealt_to_more_parts(spark):
    raw = _raw(spark, parts=9)
    assert cleaning.by_invoice(raw).rdd.getNumPartitions() == 9 * cleaning.PARTS_PER_SPLIT
    assert cleaning.quarantine_lines(raw.unionByName(raw)).where("reason = 'duplicate'").count() == 40


def test_small_results_are_stored_in_few_parts(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        stored = checkpoint_once(spark.range(1000).groupBy((F.col("id") % 100).alias("k")).count())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert stored.rdd.getNumPartitions() <= 4 and stored.agg(F.sum("count")).first()[0] == 1000


def test_line_keys_are_short_and_tell_lines_apart(spark):
    keys = [bytes(r[0]) for r in _raw(spark).select(cleaning.line_key()).collect()]
    assert len(set(keys)) == 40 and {len(k) for k in keys} == {16}


def test_personal_data_is_learnt_from_every_labelled_span(spark):
    spans = spark.range(50_000).select(  # numbers made up for the test
        F.col("id").alias("row"), F.lit("card").alias("kind"), F.format_string("4000 0000 0000 %04d", F.col("id") % 100).alias("value"),
        F.lit("card ").alias("before"), F.lit(False).alias("well_formed"), F.lit(0.0).alias("label"))
    examples = personal_data._examples(spans).groupBy("half").agg(F.sum("weight").alias("n"), F.count(F.lit(1)).alias("kinds")).collect()
    assert [r["n"] for r in examples] == [25_000, 25_000] and max(r["kinds"] for r in examples) <= 2
