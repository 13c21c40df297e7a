"""Mixing sources to target weights by Poisson replication.

Every source has a target share of the mixed corpus, measured in characters.
A document of a source that must be repeated r times on average is repeated
k times, where k is Poisson-distributed with mean r and found by inverting
the distribution at a number hashed from the seed and the document.  Copies
are then dealt out and ordered by another hash, which shuffles the corpus
globally and gives the same mix on every run.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.llm.common import read_table, stored

#: Without explicit weights a source's share is its size to this power, made to sum to one.
TEMPERATURE = 0.7
#: Source tables up to this many rows are broadcast; a larger one is joined by shuffling.
BROADCAST_SOURCES = 10_000
#: Distributions are tabulated up to this many standard deviations above the mean.
TAIL = 12


def poisson_steps(mean: Column) -> Column:
    """P(k or less) for k = 0, 1, ... up to where it is one in double precision."""
    last = F.ceil(mean + TAIL * F.sqrt(mean) + 20).cast("int")
    # The state holds ln P(k), which cannot underflow, and the steps so far.
    start = F.struct((-mean).alias("ln"), F.array(F.exp(-mean)).alias("steps"))
    def add(state: Column, k: Column) -> Column:
        ln = state["ln"] + F.ln(mean) - F.ln(k.cast("double"))
        return F.struct(ln.alias("ln"), F.concat(state["steps"], F.array(F.element_at(state["steps"], -1) + F.exp(ln))).alias("steps"))
    return F.when(mean > 0, F.aggregate(F.sequence(F.lit(1), last), start, add)["steps"]).otherwise(F.array(F.lit(1.0)))


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, text: str = "text",
                     source: str = "source", temperature: float = TEMPERATURE) -> DataFrame:
    """``source, size, rate``: how often each source's documents are repeated on average.

    The mixed corpus is as large as the given one.  ``weights`` maps sources
    to relative shares and leaves out every source it does not name; without
    it the shares follow the sizes to the power ``temperature``.  Documents
    without a source form a source of their own.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.sum(F.length(F.coalesce(text, F.lit("")))).cast("double").alias("size"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("size", F.lit(temperature)))
    else:
        named = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "name string, weight double")
        sizes = sizes.join(F.broadcast(named), F.col("source") == F.col("name"), "left").drop("name").na.fill(0.0, ["weight"])
    sizes = stored(sizes, "source-sizes")
    size, weight = sizes.where("size > 0").agg(F.sum("size"), F.sum("weight")).first()
    rate = F.when(F.col("size") > 0, F.col("weight") / F.lit(weight) * F.lit(size) / F.col("size")) if weight else F.lit(0.0)
    return sizes.select("source", "size", F.coalesce(rate, F.lit(0.0)).alias("rate"))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, seed: int = 17, text: str = "text",
                source: str = "source", key: str = "doc_id", temperature: float = TEMPERATURE) -> DataFrame:
    """The mixed corpus in random order: the columns of ``docs`` and ``copy_no`` from 1.

    A column of ``docs`` that is itself named ``copy_no`` is replaced.

    Equal rows get equal numbers of copies.  A source of empty texts only has
    no size that could be weighed, and is left out.
    """
    columns = [c for c in docs.columns if c != "copy_no"]
    rates = stored(repetition_rates(docs, weights, text, source, temperature)
                   .select(F.col("source").alias("__source"), poisson_steps(F.col("rate")).alias("__steps")), "source-rates")
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    draw = F.xxhash64(F.lit(seed), F.col(key), F.col(text))
    unit = F.shiftrightunsigned(F.col("__draw"), 11) * F.lit(2.0 ** -53)
    copies = F.size(F.filter("__steps", lambda step: step <= F.col("__unit")))
    return (docs.withColumn("__draw", draw).withColumn("__unit", unit)
            .join(rates, F.col(source).eqNullSafe(F.col("__source")))
            .withColumn("__copies", copies).where("__copies > 0")
            .withColumn("copy_no", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
            .withColumn("__place", F.xxhash64("__draw", "copy_no", F.lit(seed + 1)))
            .repartition("__place").sortWithinPartitions("__place", "copy_no")
            .select(*columns, "copy_no"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed so that small sources weigh more than their size."""
    return mix_sources(read_table(spark, data_dir, "documents"))
