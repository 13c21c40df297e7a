"""From raw documents to training tokens.

Each stage takes the documents that the one before kept, written as Parquet
and read again:

1. language: drop texts in no recognised language, fill in missing labels;
2. exact copies: keep one of equal texts;
3. near copies: keep one of each group of near copies;
4. mix: repeat or thin out documents so that sources get their target weights;
5. encode: piece IDs of every document.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lapsewise.llm import exact_copies, language, mixing, pieces, simhash
from lapsewise.session import ensure_checkpoint_dir, shared_dir


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return language.keep_identified(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.mix_sources(docs).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pieces.encode_texts(docs, pieces.default_model(), keep=("doc_id", "lang", "source"))


STAGES = [
    ("language", keep_identified),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    ensure_checkpoint_dir(spark)
    folder = f"{shared_dir(spark)}/corpus/pipeline-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
