"""Exact deduplication with frequent texts taken out before the shuffle.

Texts are compared by the SHA-256 of their normalised form.  A Misra-Gries
sketch finds the digests that may be frequent, an exact count verifies them,
and their winners (a table bounded by the sketch) are broadcast, so all other
copies leave in the map stage.  The remaining digests, none of them frequent,
are resolved by ordinary shuffling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewise.llm.common import read_table, stored

#: Digests that are taken out before the shuffle, at most; also bounds the broadcast table.
FREQUENT = 1000
#: Counters of the Misra-Gries sketch: a digest with more than 1 in 8,192 of all rows is never missed.
COUNTERS = 8192


def normalised(text: Column) -> Column:
    """Runs of ASCII white space become one space; null becomes the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def digest(text: Column) -> Column:
    return F.sha2(normalised(text).cast("binary"), 256)


def frequent_winners(digests: DataFrame) -> DataFrame:
    """``digest, winner, copies`` of the frequent digests: at most ``FREQUENT`` rows.

    ``digests`` has the columns ``id`` and ``digest``.
    """
    top = digests.agg(F.call_function("approx_top_k", F.col("digest"), F.lit(FREQUENT), F.lit(COUNTERS)).alias("top"))
    candidates = top.select(F.explode("top.item").alias("digest"))
    return (digests.join(F.broadcast(candidates), "digest", "left_semi")
            .groupBy("digest").agg(F.min("id").alias("winner"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def assign_groups(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per input row: ``key, keep_id, group_size, kept, text_sha256``.

    The smallest key of equal texts stays; a null key is larger than any
    other.  Where the same key and text occur in several rows, one of them is
    kept.
    """
    digests = stored(docs.select(F.col(key).alias("id"), digest(F.col(text)).alias("digest")), "digests")
    winners = stored(frequent_winners(digests), "frequent-digests")
    marked = digests.join(F.broadcast(winners), "digest", "left")
    settled = marked.where("winner is not null and (id is null or id <> winner)").select(
        "id", "winner", "copies", F.lit(False).alias("kept"), "digest")
    group = Window.partitionBy("digest")
    rest = marked.where("winner is null or id = winner").select(
        "id", F.coalesce("winner", F.min("id").over(group)).alias("winner"),
        F.coalesce("copies", F.count(F.lit(1)).over(group)).alias("copies"),
        (F.row_number().over(group.orderBy(F.asc_nulls_last("id"))) == 1).alias("kept"), "digest")
    return settled.unionByName(rest).select(
        F.col("id").alias(key), F.col("winner").alias("keep_id"), F.col("copies").alias("group_size"), "kept",
        F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` without exact copies, by the rule of :func:`assign_groups`."""
    columns = docs.columns
    marked = docs.withColumn("__digest", digest(F.col(text)))
    winners = stored(frequent_winners(marked.select(F.col(key).alias("id"), F.col("__digest").alias("digest"))), "frequent-digests")
    winners = winners.select(F.col("digest").alias("__digest"), F.col("winner").alias("__winner"))
    left = marked.join(F.broadcast(winners), "__digest", "left").where(
        F.col("__winner").isNull() | (F.col(key) == F.col("__winner")))
    order = Window.partitionBy("__digest").orderBy(F.asc_nulls_last(key))
    return left.withColumn("__place", F.row_number().over(order)).where("__place = 1").select(*columns)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of every group of equal documents."""
    return assign_groups(read_table(spark, data_dir, "documents"))
