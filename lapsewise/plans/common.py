"""Shared pieces of the end-to-end jobs: input readers and output locations."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from lapsewise.operators import cleaning, features, segments
from lapsewise.session import checkpoint_once, shared_dir
from lapsewise.sources.sheets import read_invoice_sheets, table_path


def warehouse_dir(spark: SparkSession, data_dir: str) -> str:
    """Folder for tables written from one data folder, inside the shared folder.

    The folder name is derived from the input path so that loads of different
    inputs never overwrite each other, while a rerun on the same input
    replaces its own earlier tables.
    """
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return os.path.join(shared_dir(spark), "warehouse", tag)


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_invoice_sheets(spark, data_dir)


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_lines(raw_lines(spark, data_dir))


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced order lines of both sheets, without description and country, built in memory."""
    return cleaning.with_revenue(cleaning.brief_lines(raw_lines(spark, data_dir)))


def purchase_history(raw: DataFrame) -> features.History:
    """What features are made from, in one pass over the raw lines for the orders and a narrow one for the products.

    Both parts are stored, as they are small and read for every date; the lines are not.
    """
    orders = checkpoint_once(features.order_summary(cleaning.with_revenue(cleaning.brief_lines(raw))))
    return features.History(orders, checkpoint_once(first_purchases(raw)))


def first_purchases(raw: DataFrame) -> DataFrame:
    """First purchases of products, without looking for copies of lines, which change nothing here."""
    bought = cleaning.normalize_lines(cleaning.passing_lines(raw)).select("distributor_id", "stock_code", "invoice_date")
    return features.first_purchases(cleaning.dealt_by(bought, "distributor_id"))


def distributor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-distributor feature table, checkpointed once.

    Ranks, counts and joins downstream all read it; the checkpoint (one row
    per distributor, in the shared folder) keeps them from rebuilding it from
    the raw lines and cuts the lineage a lost executor would replay.
    """
    return checkpoint_once(features.distributor_features(purchase_history(raw_lines(spark, data_dir))))


def feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.feature_store(distributor_features(spark, data_dir))


def read_named(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
