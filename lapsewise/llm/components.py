"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of the edge table ``a, b`` (long columns).

    Each round maps every node to the neighbour (or itself) whose hash is
    least and replaces the edges by edges between those leaders, which
    removes a constant share of the nodes; rounds grow with the logarithm of
    the longest path.  The hash changes each round, so no order of the keys is
    slow.  Nodes are mapped by joins and aggregated minima only: a component
    of any size never meets in one task.
    """
    links = stored(edges.where("a <> b").select("a", "b").distinct(), "links")
    steps: list[DataFrame] = []
    while not links.isEmpty():
        rank = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(len(steps))).alias("hash"), F.col(c).alias("node"))
        both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        leaders = both.groupBy(F.col("a").alias("node")).agg(F.min(rank("b")).alias("best")).select(
            "node", F.least("best", rank("node"))["node"].alias("leader"))
        leaders = stored(leaders, "leaders")
        steps.append(leaders)
        of_a = leaders.select(F.col("node").alias("a"), F.col("leader").alias("la"))
        of_b = leaders.select(F.col("node").alias("b"), F.col("leader").alias("lb"))
        links = stored(links.join(of_a, "a").join(of_b, "b").where("la <> lb")
                       .select(F.least("la", "lb").alias("a"), F.greatest("la", "lb").alias("b")).distinct(), "links")
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = steps[0].select("node", F.col("leader").alias("root"))
    for leaders in steps[1:]:
        up = leaders.select(F.col("node").alias("root"), "leader")
        found = found.join(up, "root", "left").select("node", F.coalesce("leader", "root").alias("root"))
    return found
