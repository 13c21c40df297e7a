"""Stored tables: replace, append, read back, export.

Tables are Parquet folders under a warehouse root that lives in the shared
folder of the cluster.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the newest load of the table at ``path`` and return it read back.

    Every load has a folder of its own, so DataFrames that still read an
    earlier load keep working.  :func:`latest_load` reads the newest one.
    """
    folder = f"{path}/load-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def latest_load(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete load that :func:`replace_table` wrote to ``path``."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    done = sorted(f.getPath().getParent().toString() for f in files.globStatus(spark._jvm.org.apache.hadoop.fs.Path(f"{path}/load-*/_SUCCESS")) or [])
    if not done:
        raise FileNotFoundError(f"no complete load in {path}")
    return spark.read.parquet(done[-1])


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to the table at ``path`` (Spark batches the writes)."""
    df.write.mode("append").parquet(path)


def read_table(spark: SparkSession, source: str) -> DataFrame:
    """A catalog table or view by name, or a Parquet table by path."""
    if os.sep in source or source.endswith(".parquet"):
        return spark.read.parquet(source)
    return spark.table(source)


def export_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as one CSV file with a header row (small result tables only).

    Each export has a folder of its own in ``path``, which is returned.
    """
    folder = f"{path}/export-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.coalesce(1).write.option("header", True).csv(folder)
    return folder


VERSION_COL = "version"


def current_version(spark: SparkSession, base: str) -> int | None:
    """Highest committed version number of a versioned table, or None.

    Versions live in ``base/version=N`` folders; a write that failed before
    its commit leaves no data files, so it never counts as a version.
    """
    try:
        versions = spark.read.parquet(base).select(VERSION_COL).distinct()
        top = versions.agg(F.max(VERSION_COL)).first()[0]
    except AnalysisException:
        return None
    return None if top is None else int(top)


def read_version(spark: SparkSession, base: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{base}/{VERSION_COL}={version}")


def write_version(df: DataFrame, base: str, version: int) -> DataFrame:
    """Write ``df`` as version ``version`` (overwriting a failed attempt)."""
    path = f"{base}/{VERSION_COL}={version}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
