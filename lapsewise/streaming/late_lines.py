"""Structured Streaming ingest of late-delivered invoice lines.

Late lines arrive in delivery batches after the sheets were exported.  Each
micro-batch applies the row rules of cleaning and drops every line that was
delivered before, however long ago: it is compared with the source lines that
earlier batches landed, which are partitioned by invoice day, so only the days
in the batch are read.  What is new is landed, normalised, priced and written
to the batch's own folder of the order-line table.  A batch that is replayed
after a restart sees the same earlier batches and overwrites its own folders,
so nothing is lost or written twice.

A second stream keeps the distributor registry current: for the distributors
in a batch's new lines, the totals of all landed lines are merged with the
registry as it was first stored.  The result does not depend on how the feed
is cut into batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lapsewise.functions.exact import PRICE_EXACT, exact_price
from lapsewise.operators import cleaning
from lapsewise.schemas import LATE_LINES_SCHEMA, RAW_COLUMNS, REGISTRY_SCHEMA, SOURCE_TO_CANONICAL
from lapsewise.sources.tables import current_version, read_version, write_version

EPOCH, DAY = "epoch", "invoice_day"


def read_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The late-line feed as a stream of canonical columns plus delivery columns."""
    reader = spark.readStream.schema(LATE_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source).withColumnsRenamed(SOURCE_TO_CANONICAL)


def passing_lines(feed: DataFrame) -> DataFrame:
    """The source columns of the feed lines that pass the row rules."""
    return (feed.filter(F.col("distributor_id").isNotNull())
            .filter(~cleaning.is_cancellation())
            .filter(~cleaning.has_bad_quantity())
            .filter(~cleaning.has_bad_price())
            .select(*RAW_COLUMNS))


def land_new_lines(batch: DataFrame, landed_dir: str, epoch: int) -> DataFrame:
    """Write the batch's lines that no earlier batch landed, and return them."""
    spark = batch.sparkSession
    lines = batch.dropDuplicates(RAW_COLUMNS).withColumn(DAY, F.coalesce(F.to_date("invoice_date").cast("string"), F.lit("none")))
    if epoch > 0:
        before = landed_lines(spark, landed_dir, lines.schema, epoch - 1)
        same = F.lit(True)
        for c in (DAY, *RAW_COLUMNS):
            same = same & lines[c].eqNullSafe(before[c])
        lines = lines.join(before, same, "left_anti")
    path = os.path.join(landed_dir, f"{EPOCH}={epoch}")
    lines.write.mode("overwrite").partitionBy(DAY).parquet(path)
    return spark.read.schema(lines.schema).parquet(path).select(*RAW_COLUMNS)


def landed_lines(spark: SparkSession, landed_dir: str, schema: T.StructType, epoch: int) -> DataFrame:
    """Source lines landed by batches up to ``epoch``."""
    stored = T.StructType([*schema.fields, T.StructField(EPOCH, T.IntegerType())])
    return spark.read.schema(stored).parquet(landed_dir).filter(F.col(EPOCH) <= epoch).drop(EPOCH)


def ingest_late_lines(spark: SparkSession, source: str, sink_dir: str, checkpoint_dir: str,
                      max_files_per_trigger: int | None = None, run_to_end: bool = True) -> StreamingQuery:
    """Start the late-line stream into the order-line folder ``sink_dir``.

    The landed source lines lie beside it, in ``<sink_dir>_source``.  With
    ``run_to_end`` the query processes everything available and stops
    (``availableNow``); otherwise it keeps running on new deliveries.
    """
    def append(batch: DataFrame, epoch: int) -> None:
        new = land_new_lines(batch, f"{sink_dir}_source", epoch)
        lines = cleaning.price_lines(cleaning.normalize_lines(new))
        lines.write.mode("overwrite").parquet(os.path.join(sink_dir, f"{EPOCH}={epoch}"))

    writer = (passing_lines(read_feed_stream(spark, source, max_files_per_trigger))
              .writeStream.foreachBatch(append).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if run_to_end else writer.trigger(processingTime="1 minute")
    return writer.start()


def late_order_lines(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The order lines that the stream has written."""
    return spark.read.parquet(sink_dir).drop(EPOCH)


def feed_aggregates(lines: DataFrame) -> DataFrame:
    """Per distributor over clean feed lines: dates, distinct invoices, revenue
    from the unrounded prices, and the most frequent country (ties: smallest)."""
    revenue = F.col("quantity").cast("decimal(10,0)") * exact_price("unit_price").cast(PRICE_EXACT)
    return lines.groupBy("distributor_id").agg(
        F.to_date(F.min("invoice_date")).alias("feed_first"),
        F.to_date(F.max("invoice_date")).alias("feed_last"),
        F.count_distinct("invoice_no").alias("feed_orders"),
        F.sum(revenue).alias("feed_revenue"),
        F.mode("country", True).alias("feed_country"))


def upsert_registry(registry: DataFrame, agg: DataFrame) -> DataFrame:
    """Registry rows updated with feed aggregates; new distributors inserted."""
    r = registry.alias("r")
    j = r.join(agg, "distributor_id", "full_outer")
    has_feed = F.col("feed_orders").isNotNull()
    stored_rev = F.coalesce(F.col("total_revenue"), F.lit(0)).cast(PRICE_EXACT)
    new_rev = F.round(stored_rev + F.col("feed_revenue"), 2).cast("decimal(12,2)")
    cols = [
        "distributor_id",
        F.when(has_feed & F.col("country").isNull(), F.col("feed_country"))
        .otherwise(F.col("country")).alias("country"),
        F.when(has_feed, F.least("first_seen_date", "feed_first")).otherwise(F.col("first_seen_date"))
        .alias("first_seen_date"),
        F.when(has_feed, F.greatest("last_seen_date", "feed_last")).otherwise(F.col("last_seen_date"))
        .alias("last_seen_date"),
        F.when(has_feed, F.coalesce(F.col("total_orders"), F.lit(0)) + F.col("feed_orders"))
        .otherwise(F.col("total_orders")).cast("int").alias("total_orders"),
        F.when(has_feed, new_rev).otherwise(F.col("total_revenue")).alias("total_revenue"),
        F.coalesce(F.col("created_at"), F.current_timestamp()).alias("created_at"),
    ]
    return j.select(*cols).select(*[F.col(f.name).cast(f.dataType) for f in REGISTRY_SCHEMA])


class RegistryUpserter:
    """``foreachBatch`` handler that lands feed lines and versions the registry."""

    def __init__(self, registry_dir: str, lines_dir: str):
        self.registry_dir = registry_dir
        self.lines_dir = lines_dir

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        new = cleaning.normalize_lines(land_new_lines(batch, self.lines_dir, epoch))
        schema = T.StructType([*batch.schema.fields, T.StructField(DAY, T.StringType())])
        landed = cleaning.normalize_lines(landed_lines(spark, self.lines_dir, schema, epoch).select(*RAW_COLUMNS))
        first, previous = (read_version(spark, self.registry_dir, v) for v in (0, epoch))
        affected = new.select("distributor_id").distinct()
        agg = feed_aggregates(landed.join(affected, "distributor_id", "left_semi"))
        # The totals cover the whole feed, so they are added to the registry as first stored.
        touched = upsert_registry(first.join(affected, "distributor_id", "left_semi"), agg)
        untouched = previous.join(affected, "distributor_id", "left_anti")
        write_version(untouched.unionByName(touched), self.registry_dir, epoch + 1)


def start_registry_upsert(spark: SparkSession, source: str, registry: DataFrame, work_dir: str,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream late lines into a versioned copy of ``registry`` under ``work_dir``.

    Version 0 is the registry as given; the stream's checkpoint lives beside
    the versions, so a restart resumes from the last committed batch.
    """
    registry_dir = os.path.join(work_dir, "registry")
    if current_version(spark, registry_dir) is None:
        write_version(registry.select(*[F.col(f.name).cast(f.dataType) for f in REGISTRY_SCHEMA]),
                      registry_dir, 0)
    lines = passing_lines(read_feed_stream(spark, source, max_files_per_trigger))
    handler = RegistryUpserter(registry_dir, os.path.join(work_dir, "feed_lines"))
    return (lines.writeStream.foreachBatch(handler)
            .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
            .trigger(availableNow=True).start())


def current_registry(spark: SparkSession, work_dir: str) -> DataFrame:
    registry_dir = os.path.join(work_dir, "registry")
    return read_version(spark, registry_dir, current_version(spark, registry_dir))
