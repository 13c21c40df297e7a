"""Tables whose SQL views show each new load as soon as it is complete.

Every load is a ``load=...`` partition of the table's rows.  Once it is whole,
its name is added to the list of loads, so a reader sees the load before or the
new one, never a part.  A view names the table by path and picks the newest
listed load when it is read; Spark then reads that partition alone.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_load(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the newest load of the live table at ``path`` and return it read back."""
    spark = df.sparkSession
    load = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    folder = f"{path}/rows/load={load}"
    df.write.parquet(folder)
    spark.range(1).select(F.lit(load)).coalesce(1).write.mode("append").text(f"{path}/loads")
    return spark.read.parquet(folder)


def newest_load(path: str) -> str:
    """SQL query for the rows of the newest load, resolved anew on each read of a view."""
    return f"SELECT * EXCEPT (load) FROM parquet.`{path}/rows` WHERE load = (SELECT max(value) FROM text.`{path}/loads`)"
