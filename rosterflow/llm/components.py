"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.storage import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node reachable) of edges ``a``, ``b``.

    Every round hangs the neighbours of a node on the smallest of them, first the larger ones,
    then the smaller ones, until each component is a star around its smallest node. The number
    of rounds grows with the logarithm of the graph, and each round is written to the shared
    folder. An edge of a node with itself is allowed; nodes without an edge are not returned."""
    stars = written(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
                    .filter("node != low").distinct(), "edges")
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("low").alias("node"), F.col("node").alias("low")))
        lowest = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("root"))
        larger = (both.join(lowest, "node").filter("low > node")
                  .select(F.col("low").alias("node"), F.col("root").alias("low")).distinct())
        root = larger.groupBy("node").agg(F.min("low").alias("root"))
        smaller = larger.join(root, "node")
        stars = written(smaller.select(F.col("low").alias("node"), F.col("root").alias("low"))
                        .filter("node != low").unionByName(root.withColumnRenamed("root", "low"))
                        .distinct(), "edges")
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    members = stars.select("node", F.col("low").alias("component"))
    roots = stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return members.unionByName(roots)
