"""Raw invoice sheets and the late-line feed.

Each workbook sheet is stored as one Parquet table with the export's
lower-case headers.  Reading applies a fixed schema (IDs stay text) and
renames the headers to the canonical names the rest of the package uses.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.schemas import (
    LATE_LINES_SCHEMA, RAW_COLUMNS, RAW_SHEET_SCHEMA, SOURCE_TO_CANONICAL,
)

DEFAULT_SHEETS = ("sheet_2009_2010", "sheet_2010_2011")


def table_path(data_dir: str, name: str) -> str:
    """Path of a stored table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_sheet(spark: SparkSession, path: str) -> DataFrame:
    """One sheet with the fixed source schema (only the eight source columns)."""
    df = spark.read.schema(RAW_SHEET_SCHEMA).parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in RAW_SHEET_SCHEMA.fields])


def rename_columns(df: DataFrame, mapping: Mapping[str, str] = SOURCE_TO_CANONICAL) -> DataFrame:
    """Map source headers to canonical names, keeping the canonical order."""
    return df.withColumnsRenamed(dict(mapping)).select(*mapping.values())


def union_periods(*frames: DataFrame) -> DataFrame:
    """Union-all by column name; overlapping periods are removed later by dedupe."""
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def read_invoice_sheets(spark: SparkSession, data_dir: str,
                        sheets: Sequence[str] = DEFAULT_SHEETS) -> DataFrame:
    """Both sheets, every row, under canonical names; values and types unchanged."""
    frames = [rename_columns(read_sheet(spark, table_path(data_dir, s))) for s in sheets]
    return union_periods(*frames).select(*RAW_COLUMNS)


def read_late_lines(spark: SparkSession, data_dir: str, with_delivery: bool = False) -> DataFrame:
    """The late-line feed as a batch table, renamed like the sheets.

    With ``with_delivery`` the ``batch_id`` and ``received_at`` columns are kept
    in front of the eight line columns.
    """
    df = spark.read.schema(LATE_LINES_SCHEMA).parquet(table_path(data_dir, "late_lines"))
    renamed = df.withColumnsRenamed(SOURCE_TO_CANONICAL)
    cols = (["batch_id", "received_at"] if with_delivery else []) + RAW_COLUMNS
    return renamed.select(*cols)
