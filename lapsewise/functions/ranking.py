"""Exact global ranks and prefix sums without a single-partition window.

A window with no partition key (``ntile``, ``row_number`` over the whole
table) moves every row into one task.  Instead the rows are range-partitioned
on the full sort key, sorted inside each partition, and given a running total
per partition; the partition totals (one row per partition, a size set by
the partition count) are turned into offsets and broadcast back.

The range-partitioned table is checkpointed before its totals are taken, so
the offsets and the running totals are computed from the very same partition
contents even if a stage is re-run after an executor loss.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsewise.session import checkpoint_once, ensure_checkpoint_dir

_PID = "__pid"


def _local_running_sums(value_cols: Sequence[str], out_cols: Sequence[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = np.zeros(len(value_cols), dtype=np.int64)
        for pdf in batches:
            if pdf.empty:
                yield pdf.assign(**{o: pd.Series(dtype="int64") for o in out_cols})
                continue
            vals = pdf[list(value_cols)].to_numpy(dtype=np.int64)
            cums = np.cumsum(vals, axis=0) + carry
            carry = cums[-1].copy()
            for i, o in enumerate(out_cols):
                pdf[o] = cums[:, i]
            yield pdf
    return run


def prefix_sums(df: DataFrame, order: Sequence[Column], values: dict[str, Column],
                group_cols: Sequence[str] = (), num_partitions: int | None = None) -> DataFrame:
    """Add inclusive running sums of integer ``values`` in the global ``order``.

    ``order`` must be a total order (end it with a unique key) so the result
    is deterministic.  With ``group_cols`` the sums restart for each group;
    the groups must lead the sort order.  Output columns are named after the
    keys of ``values``; values must be non-negative integers.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = [num_partitions] if num_partitions else []  # by default as many as the data need
    tmp = {f"__v_{k}": v.cast("long") for k, v in values.items()}
    cum_cols = list(values.keys())
    staged = df.withColumns(tmp)
    ranged = (staged.repartitionByRange(*parts, *order)
              .sortWithinPartitions(*order)
              .withColumn(_PID, F.spark_partition_id()))
    schema = T.StructType(ranged.schema.fields + [T.StructField(c, T.LongType()) for c in cum_cols])
    local = ranged.mapInPandas(_local_running_sums(list(tmp), cum_cols), schema)
    local = checkpoint_once(local)

    totals = local.groupBy(_PID).agg(*[F.sum(t).alias(t) for t in tmp])
    w = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_PID, *[F.coalesce(F.sum(t).over(w), F.lit(0)).alias(f"__off_{t}")
                                    for t in tmp])
    out = local.join(F.broadcast(offsets), _PID, "left")
    out = out.withColumns({c: F.col(c) + F.col(f"__off_{t}") for c, t in zip(cum_cols, tmp)})
    if group_cols:
        starts = out.groupBy(*group_cols).agg(
            *[F.min(F.col(c) - F.col(t)).alias(f"__start_{c}") for c, t in zip(cum_cols, tmp)])
        out = out.join(starts, list(group_cols), "left").withColumns(
            {c: F.col(c) - F.col(f"__start_{c}") for c in cum_cols})
        out = out.drop(*[f"__start_{c}" for c in cum_cols])
    return out.drop(_PID, *tmp, *[f"__off_{t}" for t in tmp])


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
                group_cols: Sequence[str] = (), num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based row number in ``order`` (restarting per ``group_cols``)."""
    return prefix_sums(df, order, {rank_col: F.lit(1)}, group_cols, num_partitions)


def ntile_of_rank(rank: Column, n: Column, tiles: int) -> Column:
    """Tile (1..tiles) of a 1-based rank among n rows, as SQL ``NTILE`` assigns:
    consecutive tiles whose sizes differ by at most one, larger tiles first."""
    b = F.floor(n / tiles).cast("long")
    e = (n - b * tiles).cast("long")
    c = e * (b + 1)
    first = F.floor((rank - 1) / (b + 1)) + 1
    rest = e + F.floor((rank - 1 - c) / F.when(b == 0, F.lit(1)).otherwise(b)) + 1
    return F.when(rank <= c, first).otherwise(rest).cast("int")
